"""Aligning two tokenizers: which tokens of one cover the bytes of which tokens of the other.

Both tokenizers cut the same bytes. The ends of their tokens, as byte offsets, go
into one dictionary each, from end to index; the ends that both know, in order,
cut the two id lists into groups that cover the same bytes. Within a group, every
pair of tokens that share a byte is a link.

Neither tokenizer joins anything over a single space between two other
characters, so texts are cut there first. Each distinct stretch is aligned once
per Python worker and looked up afterwards, which makes common words cheap.

Link counts over the whole corpus are too many for one task or a broadcast.
Documents are therefore written in blocks; a block lists its distinct links once,
and only these lists meet the corpus-wide counts, not every document's links.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import memo
from sluice.llm.tables import read_table, staged

# A space that both tokenizers put at the beginning of the word behind it.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
SPACE_MARK = "▁"
# Links that share one list of distinct links; a longer document is a block of its own.
BLOCK_LINKS = 1_000_000
# How byte-level vocabularies cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of aligned stretches that a Python worker remembers.
KNOWN_CHARACTERS = 2_000_000
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, links array<int>, "
    "block_links array<long>, block_documents array<int>"
)


def common_slices(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Where two token lists begin and end between the ends they have in common: ``a`` from, to, ``b`` from, to."""
    index_a = dict(zip(ends_a, range(1, len(ends_a) + 1)))
    index_b = dict(zip(ends_b, range(1, len(ends_b) + 1)))
    a = b = 0
    for end in sorted(index_a.keys() & index_b.keys()):
        next_a, next_b = index_a[end], index_b[end]
        yield a, next_a, b, next_b
        a, b = next_a, next_b


def overlapping(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int]]:
    """Indexes of the tokens that share a byte, for two lists that cover the same bytes."""
    a = b = 0
    while a < len(ends_a) and b < len(ends_b):
        yield a, b
        end_a, end_b = ends_a[a], ends_b[b]
        a += end_a <= end_b
        b += end_b <= end_a


def _byte_alphabet() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Aligns texts by a byte-level BPE (``a``) and a SentencePiece model with byte fallback (``b``)."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        alphabet = _byte_alphabet()
        ids = self.a.get_vocab(with_added_tokens=False)
        ordinary = {token: i for token, i in ids.items() if all(c in alphabet for c in token) and i not in self.a.get_added_tokens_decoder()}
        self.bytes_a = {i: bytes(alphabet[c] for c in token) for token, i in ordinary.items()}
        self.bytes_b = {i: self._piece(i) for i in range(self.b.get_piece_size())}
        # The same merges in a faster encoder: ids follow the order of merges.
        self.quick_a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks={token: i for i, token in self.bytes_a.items()}, special_tokens={})
        self.stretches = memo.RecentWords(self._align, KNOWN_CHARACTERS)

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if SPACE_MARK in piece.lstrip(SPACE_MARK):
            raise ValueError(f"piece {piece!r} reaches over a space; texts can't be cut there")
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def _encode_a(self, text: str) -> list[int]:
        # Very long runs of white space overflow the quick encoder's stack.
        return self.quick_a.encode_ordinary(text) if len(text) < 1000 else self.a.encode(text, add_special_tokens=False).ids

    def _align(self, stretches: list[str]) -> list[tuple]:
        """Per stretch its token counts, groups, their text and its links; empty if the tokens' bytes differ from it.

        Stretches are aligned as one text; each one's end is an end that both sides know.
        """
        spaced = [" " + s for s in stretches]
        by_a, by_b = [self._encode_a(s) for s in spaced], self.b.encode(stretches, num_threads=1)
        ids_a, ids_b = list(chain.from_iterable(by_a)), list(chain.from_iterable(by_b))
        parts_a, parts_b = [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        whole = "".join(spaced).encode()
        if b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            return [()] if len(stretches) == 1 else [self._align([s])[0] for s in stretches]
        ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
        found, groups, links, first_a, first_b = [], [], [], 0, 0
        last_a = len(by_a[0]) if by_a else 0
        for a, to_a, b, to_b in common_slices(ends_a, ends_b):
            if to_a - a == to_b - b == 1:
                groups.append(f"{ids_a[a]}|{ids_b[b]}")
                links.append(ids_a[a] << 32 | ids_b[b])
            else:
                groups.append(",".join(map(str, ids_a[a:to_a])) + "|" + ",".join(map(str, ids_b[b:to_b])))
                links += [ids_a[a + i] << 32 | ids_b[b + j] for i, j in overlapping(ends_a[a:to_a], ends_b[b:to_b])]
            if to_a == last_a:
                found.append((to_a - first_a, to_b - first_b, len(groups), ";".join(groups), array("q", links).tobytes()))
                groups, links, first_a, first_b = [], [], to_a, to_b
                last_a += len(by_a[len(found)]) if len(found) < len(by_a) else 0
        return found

    def documents(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Per text the token counts of both sides, the number of groups, their text, and all links as ``a << 32 | b``."""
        for found in self.stretches.texts(texts, WORD_GAP.split):
            if found and () not in found:
                n_a, n_b, n_groups, groups, links = zip(*found)
                yield sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), np.frombuffer(b"".join(links), np.int64)
            else:
                yield 0, 0, 0, "", np.zeros(0, np.int64)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(byte_level, pieces)


def _as_lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(arrays), kind))


def _block(number: int, rows: list[tuple]) -> pa.RecordBatch:
    """The rows of a block, with the links as places in the list of distinct links that its first row holds."""
    doc_id, n_a, n_b, n_groups, groups, links = zip(*rows)
    distinct, place = np.unique(np.concatenate(links), return_inverse=True)
    sizes = np.array([len(x) for x in links])
    owner = np.repeat(np.arange(len(rows)), sizes)
    holders = np.bincount(np.unique(owner * max(1, len(distinct)) + place) % max(1, len(distinct)), minlength=len(distinct))
    none = [None] * (len(rows) - 1)
    columns = [
        pa.array(doc_id, pa.int64()), *(pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups, sizes)), pa.array(groups, pa.string()),
        pa.array([number] * len(rows), pa.int64()), _as_lists(np.split(place, np.cumsum(sizes)[:-1]), pa.int32()),
        pa.array([distinct, *none], pa.list_(pa.int64())), pa.array([holders, *none], pa.list_(pa.int32())),
    ]
    return pa.record_batch(columns, [c.split()[0] for c in ALIGNED.split(", ")])


def align_tokens(documents: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's tokens by both tokenizers, grouped where they cover the same bytes.

    ``byte_level`` is a byte-level BPE file of the tokenizers library and ``pieces``
    a SentencePiece BPE model, as paths that every executor can read. Both encode the
    text behind one space, without special tokens. ``groups`` lists the token ids as
    ``a1,a2|b1;a3|b2,b3``. ``links`` are the pairs of tokens that share bytes, as
    places in ``block_links`` (``a << 32 | b``), which the first row of each
    ``block`` holds with the number of its documents that have the link.

    There is one output row per input row, repeated rows and rows without an id
    included. A NULL or empty text, or one that a tokenizer does not keep byte for
    byte, has no tokens. Other columns are ignored. Stage the result before reading it twice.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(byte_level, pieces)
        number, rows, size = TaskContext.get().partitionId() << 32, [], 0
        for doc, found in memo.rows(batches, model.documents):
            rows.append((doc, *found))
            size += len(found[-1])
            if size >= BLOCK_LINKS or len(rows) >= BLOCK_LINKS // 50:
                yield _block(number, rows)
                number, rows, size = number + 1, [], 0
        if rows:
            yield _block(number, rows)

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(align, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """For every link of every block: in how many documents of the corpus it occurs, and whether that is its ``a`` token's most.

    Returns ``block``, ``place``, ``link``, ``documents`` and ``best``.
    """
    held = aligned.where("block_links IS NOT NULL").select(
        "block", F.posexplode(F.arrays_zip(F.col("block_links").alias("link"), F.col("block_documents").alias("n"))).alias("place", "held")
    ).select("block", "place", "held.link", "held.n")
    counts = held.groupBy("link").agg(F.sum("n").alias("documents")).withColumn("a", F.shiftright("link", 32))
    # One row per id of a vocabulary, whatever the corpus.
    most = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("most")))
    ranked = counts.join(most, "a").select("link", "documents", (F.col("documents") == F.col("most")).alias("best"))
    return held.select("block", "place", "link").join(ranked, "link").select("block", "place", "link", "documents", "best")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Per document of a staged ``align_tokens`` result: ``n_best`` and ``count_sum``, beside all its other columns.

    ``count_sum`` adds up, over the document's links, the number of documents that
    have the link; ``n_best`` counts the links that no other one of the same
    ``a`` token exceeds in that.
    """
    kept = [c for c in aligned.columns if c not in ("block", "links", "block_links", "block_documents")]
    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema

    def weigh(documents: pa.Table, counts: pa.Table) -> pa.Table:
        documents, counts = documents.combine_chunks(), counts.sort_by("place")
        links = documents.column("links").combine_chunks()
        place, ends = links.values.to_numpy(), links.offsets.to_numpy()
        table = documents.select(kept)
        for name, column in (("n_best", "best"), ("count_sum", "documents")):
            value = counts.column(column).to_numpy().astype(np.int64)
            total = np.concatenate([[0], np.cumsum(value[place])])
            table = table.append_column(name, pa.array(total[ends[1:]] - total[ends[:-1]], pa.int64()))
        return table

    documents = aligned.select(*kept, "block", "links").groupBy("block")
    counts = count_links(aligned).select(F.col("block").alias("counted_block"), "place", "documents", "best").groupBy("counted_block")
    return documents.cogroup(counts).applyInArrow(weigh, schema)


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The folder's documents aligned between two public vocabularies, as counts and a digest of the groups.

    ``tokenizers`` is the folder of the vocabulary files, ``TOKENIZER_DIR`` by default.
    """
    where = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, folder, "documents"), f"{where}/byte_bpe_50k.json", f"{where}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    weighed = weigh_links(staged(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "aligned_tokens"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
