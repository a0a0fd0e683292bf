"""Tokenizer alignment, fill-in-the-middle texts and packing against plain Python, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import fill_in_middle, packing, token_alignment
from sluice.llm.tables import ROW

# doc_id, text, and columns whose names the tools use themselves.
DOCS = "doc_id long, text string, n string, links string, part string, _row string"
VOCABULARIES = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES, WORDS = (f"{VOCABULARIES}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"))


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    bits = ["the", "of", "Überzug", "ñandú", "x1", "'s", "漢字", "😀", " ", "  ", "\n", "\t ", "\x1c", "\x85", "é", " ́", "Σ", ".", "<P", "S>", "<", "<|endoftext|>", "</s>"]
    odd = [None, "", " ", "\n", "a", "word " * 9000, "y" * 150_000, "▁ mark", "uses <M> itself", "a\0b", "ΣΑΣ ΑΣ", "</s>[INST] <unk> <0x41>"]
    texts = odd + ["".join(rng.choice(bits) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    # Repeated rows, and rows without an id.
    return [*enumerate(texts), (7, texts[7]), (7, texts[7]), (None, "no id"), (None, "no id")]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame([(i, t, "n", "l", "p", "r") for i, t in rows], DOCS).repartition(5).write.parquet(path)
    return spark.read.parquet(path)


def sorted_rows(found) -> list[tuple]:
    return sorted(map(tuple, found), key=repr)


def test_alignment_equals_whole_text_encoding(docs, rows):
    model = token_alignment.Aligner(BYTE_LEVEL, PIECES)

    def plain(text):
        if not text:
            return 0, 0, "", []
        a, b = model.a.encode(" " + text, add_special_tokens=False).ids, model.b.encode(text)
        parts = [[model.bytes_a[i] for i in a], [model.bytes_b[i] for i in b]]
        if any(b"".join(p) != (" " + text).encode() for p in parts):
            return 0, 0, "", []
        ends = [np.cumsum([len(x) for x in p]) for p in parts]
        # Between two neighbouring ends of either side lies exactly one pair of tokens that overlap.
        every = np.union1d(*ends)
        links = [(a[i], b[j]) for i, j in zip(*(np.searchsorted(e, every) for e in ends))]
        cuts = [[0, *(np.searchsorted(e, np.intersect1d(*ends)) + 1)] for e in ends]
        groups = [",".join(map(str, a[i:j])) + "|" + ",".join(map(str, b[k:m])) for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        return len(a), len(b), ";".join(groups), links

    plain_rows = [(i, *plain(t)) for i, t in rows]
    documents: dict[tuple, int] = {}
    for *_, links in plain_rows:
        for link in set(links):
            documents[link] = documents.get(link, 0) + 1
    most: dict[int, int] = {}
    for (a, _), n in documents.items():
        most[a] = max(n, most.get(a, 0))
    want = [
        (i, n_a, n_b, len(groups.split(";")) if groups else 0, len(links), groups, sum(documents[x] == most[x[0]] for x in links), sum(documents[x] for x in links))
        for i, n_a, n_b, groups, links in plain_rows
    ]
    aligned = token_alignment.staged(token_alignment.align_tokens(docs, BYTE_LEVEL, PIECES), "aligned")
    assert sorted_rows(token_alignment.weigh_links(aligned).collect()) == sorted_rows(want)
    assert token_alignment.weigh_links(aligned.limit(0)).count() == 0


def test_documents_in_several_blocks_share_their_counts(spark):
    model = token_alignment.Aligner(BYTE_LEVEL, PIECES)
    texts = ["the house", "the", None, "the house of the"] * 3
    blocks = [token_alignment._block(k, [(i, *found) for i, found in enumerate(model.documents(texts))]) for k in range(4)]
    aligned = spark.createDataFrame([row for b in blocks for row in map(lambda r: tuple(r.values()), b.to_pylist())], token_alignment.ALIGNED)
    found = {(r.doc_id, r.n_best, r.count_sum) for r in token_alignment.weigh_links(aligned).collect()}
    # " the" is in 9 of the 12 texts, " house" in 6 and " of" in 3, each in all of 4 blocks.
    assert {f[1:] for f in found if f[0] == 0} == {(2, 4 * (9 + 6))}
    assert {f[1:] for f in found if f[0] == 3} == {(4, 4 * (9 + 6 + 3 + 9))}


def test_middle_texts_are_cut_and_restored_exactly(docs, rows):
    def plain(doc_id, text):
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
        n = len(units)
        h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
            return doc_id, n, "plain", None, None, text
        if h4 % 100 < 20:
            return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"

    chunks = fill_in_middle.fill_in_middle(docs)
    digests = [tuple(r) for r in fill_in_middle.text_digests(fill_in_middle.in_original_order(chunks)).collect()]
    want = [(*plain(i, t)[:5], *(hashlib.sha256(x.encode()).hexdigest() for x in (plain(i, t)[5], t or ""))) for i, t in rows]
    assert sorted_rows(digests) == sorted_rows(want)
    assert {r[2] for r in digests} == {"plain", "psm", "spm"}
    whole = chunks.groupBy(ROW, "doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "chunk"))).alias("c")).collect()
    assert sorted_rows((r.doc_id, "".join(x.chunk for x in r.c)) for r in whole) == sorted_rows((i, plain(i, t)[5]) for i, t in rows)
    assert fill_in_middle.text_digests(fill_in_middle.in_original_order(fill_in_middle.fill_in_middle(docs.limit(0)))).count() == 0


def test_packed_pieces_hold_every_token_once(docs, rows):
    tokenizer = packing.WordTokens(WORDS).tokenizer
    want = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t in rows)
    pieces = packing.staged(packing.pack_documents(docs, WORDS, length=512), "pieces")
    found = pieces.collect()
    sequences: dict[int, dict[int, list[int]]] = {}
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences.setdefault(r.sequence_id, {})[r.offset] = ids
    stream = []
    for number in range(len(sequences)):
        whole = []
        for offset, ids in sorted(sequences[number].items()):
            assert offset == len(whole)
            whole += ids
        assert len(whole) == 512 or number == len(sequences) - 1 and len(whole) < 512
        stream += whole
    # Documents follow one another in the stream; the closing token is an ordinary one elsewhere.
    starts = sorted((r.sequence_id * 512 + r.offset, r.doc_tokens) for r in found if r.start == 0)
    assert sorted(stream[at : at + n] for at, n in starts) == want
    assert sum(len(x) for x in want) == len(stream)
    padded = {r.sequence_id: r for r in packing.padded_sequences(pieces, 512).collect()}
    last = padded[len(sequences) - 1]
    assert np.frombuffer(last.ids, "<u4").tolist()[: last.n_tokens] == stream[-last.n_tokens :]
    assert all(len(r.ids) == 4 * (r.n_tokens if bin(r.n_tokens).count("1") == 1 else 512) for r in padded.values())
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


def test_word_by_word_encoding_equals_whole_texts():
    model, rng = packing.WordTokens(WORDS), random.Random(5)
    bits = [*"ab'sΣσ1é. \n\t́\x1c\x85　", "<|endoftext|>", "<|startoftext|>", "'re", "İ", "ß", "👩‍👩‍👧", "A", "Z", ".", ",)", "²", "<|EndOfText|>"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 20))) for _ in range(3000)]
    # Alone and together with others.
    for found in (model.ids(texts), (next(packing.WordTokens.ids(model, [t])) for t in texts)):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [model.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_each_word_is_looked_up_once(monkeypatch):
    model, seen = packing.WordTokens(WORDS), []
    monkeypatch.setattr(model, "words", lambda words, look_up=model.words: seen.extend(words) or look_up(words))
    assert len(list(model.ids(["The end. The end, the END!"] * 100))) == 100
    assert sorted(seen) == ["!", ",", ".", "end", "the"]
