"""Fill-in-the-middle training texts: documents cut in three and put together in another order.

A document is cut between units (a run of the letters A to Z, or any other single
character) into prefix, middle and suffix, and written with a mark before each
part. Where to cut and which order to use follow from a digest of its id, so
reruns agree.

A document never has to be assembled in memory. It travels as chunks keyed by
document and place in the output; partitioning by document and sorting within
partitions brings the chunks of each one together, in order, to be streamed into
a file or a digest. Restoring sorts the same chunks by their place in the
original text. Sorting spills to disk, so neither a long document nor many
documents in one partition need memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import ROW, read_table, with_row_key

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
# Per form the marks in the order of the output.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# Characters per chunk.
CHUNK = 1 << 16
PLANNED = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
CHUNKS = f"{ROW} long, place long, last boolean, chunk string, {PLANNED}"


def unit_starts(text: str) -> np.ndarray:
    """Where each unit of ``text`` begins, in code points, and its end."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lower = codes | np.uint32(32)
    letter = (lower >= 97) & (lower <= 122)
    begins = np.ones(len(codes) + 1, bool)
    begins[1:-1] = ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def plan(doc_id: int | None, text: str, plain_share: int = 10, suffix_first_share: int = 20) -> tuple[int, str, int, int]:
    """Units, form, and the places of both cuts in code points.

    ``plain_share`` per cent of the documents stay as they are, as do empty ones and
    those that hold a mark; of the others, ``suffix_first_share`` per cent begin with the suffix.
    """
    starts = unit_starts(text)
    n = len(starts) - 1
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, keep, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    cuts = sorted((first % (n + 1), second % (n + 1)))
    if not text or any(mark in text for mark in MARKS) or keep % 100 >= 100 - plain_share:
        return n, "plain", 0, 0
    return n, "spm" if order % 100 < suffix_first_share else "psm", int(starts[cuts[0]]), int(starts[cuts[1]])


def output_chunks(text: str, form: str, first: int, second: int, size: int = CHUNK) -> Iterator[str]:
    """The output in order, in chunks; a mark is never cut and always begins a chunk."""
    parts = {"": text} if form == "plain" else {PREFIX: text[:first], MIDDLE: text[first:second], SUFFIX: text[second:]}
    for mark in ORDERS.get(form, ("",)):
        part = parts[mark]
        yield mark + part[:size]
        yield from (part[at : at + size] for at in range(size, len(part), size))


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a few chunks' size at most."""
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = [{"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[kind] for kind in kinds]
    at = names.index("chunk") if "chunk" in names else None
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 if at is None else 100 + len(row[at])
        if size > 16 * CHUNK:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def fill_in_middle(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The training text of every document as chunks, together and in order within a partition.

    Returns ``_row`` (the document's number), ``place``, ``last``, ``chunk``,
    ``doc_id``, ``n`` (units), ``form`` (``psm``, ``spm`` or ``plain``),
    ``prefix_chars`` and ``middle_chars`` (NULL if plain). The chunks of a document
    joined by ``place`` are its text.

    A NULL text is empty; an empty one has one empty chunk. Repeated rows are
    documents of their own; rows without an id are all cut alike. Other columns are
    ignored. Rows are numbered by their place in the input: give a stored table.
    """

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, number, said in rows:
            n, form, first, second = plan(number, said)
            planned = (number, n, form, *((None, None) if form == "plain" else (first, second - first)))
            chunks = list(output_chunks(said, form, first, second))
            for place, chunk in enumerate(chunks, 1):
                yield row, place, place == len(chunks), chunk, *planned

    texts = with_row_key(documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")))
    chunks = texts.select(ROW, "doc_id", "text").mapInArrow(lambda batches: _batches(cut(_rows(batches)), CHUNKS), CHUNKS)
    return chunks.repartition(ROW).sortWithinPartitions(ROW, "place")


def in_original_order(chunks: DataFrame) -> DataFrame:
    """The chunks of ``fill_in_middle`` as those of the original texts: without marks, and in order within a partition.

    Chunks have to arrive as ``fill_in_middle`` leaves them; repartition and sort
    stored ones by ``_row`` and ``place`` first. Only their text and form are used to
    restore. The last chunk of each output brings its digest as ``output_sha256``.
    """
    schema = f"{CHUNKS}, output_sha256 string"

    def restore(rows: Iterator[tuple]) -> Iterator[tuple]:
        part, digest = 0, hashlib.sha256()
        for row, place, last, chunk, number, n, form, *lengths in rows:
            digest.update(chunk.encode())
            if form != "plain" and chunk.startswith(MARKS):
                part = (PREFIX, MIDDLE, SUFFIX).index(chunk[: len(PREFIX)])
                chunk = chunk[len(PREFIX) :]
            yield row, part << 40 | place, last, chunk, number, n, form, *lengths, digest.hexdigest() if last else None
            if last:
                part, digest = 0, hashlib.sha256()

    restored = chunks.mapInArrow(lambda batches: _batches(restore(_rows(batches)), schema), schema)
    # Each document's chunks are in one partition already.
    return restored.sortWithinPartitions(ROW, "place")


def text_digests(restored: DataFrame) -> DataFrame:
    """One row per document of ``in_original_order``: its plan, and digests of its output and of the restored text."""
    schema = f"{PLANNED}, output_sha256 string, restored_sha256 string"

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, document in groupby(rows, lambda r: r[0]):
            whole, output = hashlib.sha256(), None
            for _, _, last, chunk, *planned, made in document:
                whole.update(chunk.encode())
                output = made if last else output
            yield *planned, output, whole.hexdigest()

    return restored.mapInArrow(lambda batches: _batches(digest(_rows(batches)), schema), schema)


def middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents as fill-in-the-middle texts: how each was cut, and digests of its output and the text restored from it."""
    digests = text_digests(in_original_order(fill_in_middle(read_table(spark, folder, "documents"))))
    return digests.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
