"""Packing documents into training sequences of a fixed length: concatenate and cut.

All documents' tokens form one long stream, which is cut every ``length`` tokens;
only the last sequence can come out short. The stream is never built. Each
document is tokenised once and stored with its offset in its partition. A second
pass adds up the partitions' totals, one row each, so every document knows its
offset in the stream, and with it the sequences it falls into.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm import memo
from sluice.llm.tables import read_table, small_side, staged

# Punctuation behind a Latin, Greek, Cyrillic or Han letter or a digit is always apart from it. U+0130 is
# left out: in lower case it ends in a mark that belongs to the punctuation.
PUNCTUATION = r"([0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{391}-\x{3A1}\x{3A3}-\x{3CE}\x{400}-\x{481}\x{48A}-\x{4FF}\x{4E00}-\x{9FFF}])([.,;:!?)])"
# Bytes of text whose words are looked up at once, unless one text has more.
TOGETHER_BYTES = 1 << 22
# Characters of words whose ids a Python worker remembers.
KNOWN_CHARACTERS = 4_000_000
# Tokens per stored batch, and per stored row: longer documents take several.
BATCH_TOKENS, ROW_TOKENS = 2_000_000, 1 << 16
TOKENS = "doc_id long, part long, before long, doc_tokens long, start long, n long, ids binary"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


class WordTokens:
    """Encodes texts word by word, for a vocabulary of lower-case words without tokens over white space.

    Arrow splits the texts, finds their distinct words and puts the words' ids
    together, so that Python sees each word of a stretch of texts only once.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        one, other = (self._ids(self.tokenizer, [t])[0] for t in ("It is.", "it \n is ."))
        if one != other:
            raise ValueError(f"{path} tells white space or case apart; texts can't be encoded word by word")
        # Lower-case words of letters only need no more than this, which costs less.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        ids = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(ids.values()) + 1, bool)
        self.closing[[i for token, i in ids.items() if token.endswith("</w>")]] = True
        self.words = memo.RecentWords(self._encode, KNOWN_CHARACTERS)

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Those of letters only are encoded as one text, which costs half as much."""
        spelled = [word for word in words if word.isalpha()]
        plain = unicodedata.normalize("NFC", " ".join(spelled))
        # A letter can become several characters, of which some are none; and Python's lower-case sigma depends on its place.
        if "\u03a3" in plain or not (plain := plain.lower()).replace(" ", "").isalpha():
            return self._bytes(words)
        ids = np.array(self._ids(self.letters, [plain])[0], "<u4")
        ends = 4 * (np.flatnonzero(self.closing[ids]) + 1)
        whole, starts = ids.tobytes(), [0, *ends.tolist()]
        found = dict(zip(spelled, (whole[a:b] for a, b in zip(starts, starts[1:])), strict=True))
        others = [word for word in words if word not in found]
        found.update(zip(others, self._bytes(others)))
        return [found[word] for word in words]

    def _bytes(self, words: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self._ids(self.tokenizer, words)]

    @staticmethod
    def _ids(tokenizer, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        """Each text's token ids as little-endian 32-bit numbers; none for an empty or NULL one."""
        texts = pa.array(texts, pa.large_string()).fill_null("")
        ends = np.append(0, np.cumsum(pc.binary_length(texts)))
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + TOGETHER_BYTES, "right")) - 1)
            words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts[first:last], PUNCTUATION, r"\1 \2"))
            used = words.flatten().dictionary_encode()
            # Names of special tokens are told apart by case.
            either = pc.and_not(pc.string_is_ascii(used.dictionary), pc.match_substring(used.dictionary, "<|"))
            lower = pc.if_else(either, pc.ascii_lower(used.dictionary), used.dictionary).dictionary_encode()
            known = pa.array(self.words(lower.dictionary.to_pylist()), pa.large_binary())
            found = known.take(lower.indices.take(used.indices))
            bounds = np.append(0, np.cumsum(pc.binary_length(found)))[np.asarray(words.offsets)].tolist()
            whole = memoryview(found.buffers()[2] or b"")
            yield from (bytes(whole[a:b]) for a, b in zip(bounds, bounds[1:]))
            first = last


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One encoder per Python worker."""
    return WordTokens(path)


def tokenise(documents: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", end: int = END_OF_DOCUMENT) -> DataFrame:
    """Every document's token ids, closed by ``end``, as little-endian 32-bit numbers in ``ids``.

    ``part`` is the partition and ``before`` the number of tokens before the row in it.
    A row holds the ``n`` tokens from ``start`` on: all of a document's, unless it is very long.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, before = word_tokens(vocabulary), TaskContext.get().partitionId(), 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 6, pa.binary()])], [c.split()[0] for c in TOKENS.split(", ")])

        rows, size = [], 0
        for number, ids in ((n, i) for batch in batches for n, i in zip(batch.column(0).to_pylist(), model.ids(batch.column(1)))):
            ids += end.to_bytes(4, "little")
            total = len(ids) // 4
            for start in range(0, total, ROW_TOKENS):
                n = min(ROW_TOKENS, total - start)
                rows.append((number, part, before, total, start, n, ids[4 * start : 4 * (start + n)]))
                before += n
            size += total
            if size > BATCH_TOKENS:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode, TOKENS)


def pack_documents(documents: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """The pieces that documents are cut into, and where each goes.

    Returns ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the piece's place in its sequence). Sequences are numbered from 0 and
    filled without gaps; all but the last are full.

    ``vocabulary`` is a file of the tokenizers library that drops white space, at a
    path that every executor can read. A NULL or empty text is just the ``end``
    token. There is at least one piece per input row, repeated rows and rows without
    an id included. Other columns are ignored.
    """
    tokens = staged(tokenise(documents, vocabulary, doc_id, text, end), "document_tokens")
    # One row per partition, so the running total is cheap in one task.
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))
    bases = staged(totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base")), "partition_offsets")
    first = F.col("base") + F.col("before")
    rows = tokens.join(small_side(bases, 32), "part").withColumn("first", first)
    into = F.sequence(F.floor(F.col("first") / length), F.floor((F.col("first") + F.col("n") - 1) / length))
    skipped = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("first"))
    stop = F.least(F.col("n"), (F.col("sequence_id") + 1) * length - F.col("first"))
    pieces = rows.withColumn("sequence_id", F.explode(into)).withColumn("skipped", skipped).withColumn("length", stop - F.col("skipped"))
    return pieces.select(
        "doc_id",
        (F.col("start") + F.col("skipped")).alias("start"),
        "length",
        F.substring("ids", (F.col("skipped") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (F.col("first") + F.col("skipped") - F.col("sequence_id") * length).alias("offset"),
    )


def padded_sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS, padding: int = 0) -> DataFrame:
    """The sequences that ``pieces`` form: ``sequence_id``, ``n_tokens`` and ``ids``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    joined = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(F.sort_array(F.collect_list(F.struct("offset", "ids"))), F.lit(b""), lambda whole, p: F.concat(whole, p["ids"])).alias("ids"),
    )
    missing = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(length - F.col("n_tokens")).cast("int")
    filler = F.unhex(F.repeat(F.lit(padding.to_bytes(4, "little").hex()), missing))
    return joined.select("sequence_id", "n_tokens", F.concat("ids", filler).alias("ids"))


def packed_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The folder's documents packed into sequences of 4,096 tokens, with a checksum of each piece.

    ``tokenizers`` is the folder of the vocabulary files, ``TOKENIZER_DIR`` by default.
    """
    where = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, folder, "documents"), f"{where}/word_bpe_49k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
