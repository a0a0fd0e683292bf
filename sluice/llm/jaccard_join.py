"""Near-duplicate documents: a Jaccard join of word shingle sets by T-occurrence search.

Two texts are linked when their shingle sets are similar enough. A document
linked with one of ``n`` shingles must share at least ``T`` of them, so it occurs
``T`` times in the inverted lists of those shingles. DivideSkip finds such
documents by merging the short lists, keeping what occurs often enough there, and
probing the few longest lists for the rest by binary search.
Where so many sets share a document's shingles that this would cost more than
counting its overlap with all sets, a matrix product counts them.

The lists are never built for the whole corpus. First, documents that can't be
linked are set aside: one of ``n`` shingles may have ``n - T`` that no other document
holds, and most documents have more. They are counted on a fixed share of all
shingles (those with the smallest hashes), so a count is never too high. The
shingles of the rest are dealt into slightly more parts than linked documents can
have differences, so such documents agree in a whole part. A passage that many
documents quote is hardly ever a whole part, so it does not bring them together.
Documents that agree in a part, directly or through others, form a group; groups are
spread over the cluster and searched on their own. Groups with too many shingles for
one task are cut into blocks by the size of the sets, and every pair of blocks whose
sets are similar in size is searched.

Documents with equal shingle sets are one class from the start, so thousands of
copies cost as much as one. Every link between classes is verified and counted
with the sizes of both; only one link per class goes on to form the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.shingles import mix, shingle_sets
from sluice.llm.tables import ROW, read_table, small_side, staged, with_row_key

# Shingles that one task indexes at once.
BLOCK_SHINGLES = 4_000_000
# Weight of the longest list in the share of lists that are probed instead of merged.
PROBE_WEIGHT = 0.05


def least_overlap(n: int, percent: int) -> int:
    """Shingles a set must share with one of ``n`` to be ``percent`` similar, whatever its size."""
    return -(-percent * n // 100)


def _sampled(found: np.ndarray, percent: int) -> np.ndarray:
    """The shingles among the smallest hashes: a share well above what similar documents may not share."""
    return found[: np.searchsorted(found, np.uint64(int(2**64 * min(0.99, 1.6 * (100 - percent) / 100 + 0.01))))]


def _digests(found: np.ndarray) -> tuple[int, int]:
    """Two numbers that tell a shingle set from others."""
    once = mix(found)
    return int(once.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mix(once)).view(np.int64))


def _signatures(size: int, percent: int):
    """Per document the digest of its text, its set size, two digests of the set, and how many of its shingles are sampled."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch.column(1), size):
                rows.append((len(found), *_digests(found), len(_sampled(found, percent))))
            columns = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch([batch.column(0), batch.column(2), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "digest", "n", "a", "b", "sampled"])

    return sign


def _postings(size: int, percent: int):
    """Sampled shingles and a document holding each, combined per stretch of documents.

    A row (shingle, document, 0) stands for one occurrence. Where several documents
    of the stretch share a shingle, one row (shingle, document, -1) tells the others,
    and rows (any, document, n) carry how many shared ones are counted already. So a
    shingle of very many documents makes one row per stretch.
    """

    def combine(held: list[np.ndarray], docs: list[int]) -> pa.RecordBatch:
        shingle = np.concatenate(held)
        doc = np.repeat(np.array(docs, np.int64), [len(x) for x in held])
        order = np.argsort(shingle, kind="stable")
        shingle, doc = shingle[order], doc[order]
        first = np.ones(len(shingle), bool)
        first[1:] = shingle[1:] != shingle[:-1]
        many = ~(first & np.append(first[1:], True))
        counted, n = np.unique(doc[many], return_counts=True)
        key = np.concatenate([shingle[first].view(np.int64), mix(counted.view(np.uint64)).view(np.int64)])
        return pa.record_batch(
            [key, np.concatenate([doc[first], counted]), np.concatenate([-many[first].astype(np.int64), n])], ["shingle", "doc_id", "n"]
        )

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, total = [], [], 0
        for batch in batches:
            for doc, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size)):
                held.append(_sampled(found, percent).copy())
                docs.append(doc)
                total += len(held[-1])
                if total >= 1_000_000:
                    yield combine(held, docs)
                    held, docs, total = [], [], 0
        if held:
            yield combine(held, docs)

    return post


def _shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document how many of its sampled shingles others hold, from postings sorted by shingle."""
    last = None
    for batch in batches:
        if last is not None:
            batch = pa.concat_batches([last, batch])
        shingle, doc, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        # The last shingle may go on in the next batch, with at most one row per stretch.
        whole = int(np.searchsorted(shingle, shingle[-1])) if len(shingle) else 0
        last = batch.slice(whole)
        yield _count(shingle[:whole], doc[:whole], n[:whole])
    if last is not None:
        yield _count(*(last.column(i).to_numpy(zero_copy_only=False) for i in range(3)))


def _count(shingle: np.ndarray, doc: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    posted = n <= 0
    same = shingle[posted][1:] == shingle[posted][:-1]
    shared = np.append(same, False) | np.insert(same, 0, False) if posted.any() else np.zeros(0, bool)
    new = doc[posted][shared & (n[posted] == 0)]
    docs, place = np.unique(np.concatenate([new, doc[~posted]]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([np.ones(len(new)), n[~posted]]), len(docs)).astype(np.int64)
    return pa.record_batch([docs, counts], ["doc_id", "shared"])


def _sets(size: int):
    """Each document's shingles, and their digests, instead of its text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                sets = list(shingle_sets(part.column(1), size))
                ends = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
                values = np.concatenate(sets).view(np.int64)
                a, b = (pa.array(c, pa.int64()) for c in zip(*map(_digests, sets)))
                yield pa.record_batch([part.column(0), a, b, pa.ListArray.from_arrays(ends, values)], ["doc_id", "a", "b", "shingles"])

    return build


def _arrays(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of a column of shingle sets."""
    return np.asarray(column.offsets), np.asarray(column.values).view(np.uint64)


def _size_bounds(percent: int) -> list[int]:
    """Least sizes of size classes so wide that linked sets are in the same or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 2**40:
        bounds.append(max(100 * bounds[-1] // percent + 1, 9 * bounds[-1] // 8))
    return bounds


def part_keys(found: np.ndarray, percent: int, bounds: list[int]) -> np.ndarray:
    """Keys of a sorted shingle set, of which it has at least one in common with every set it is linked with.

    A key stands for all shingles that the set has in one part. The number of parts
    depends on the size class, so a set is dealt once for its own class with the next
    one and once for the class below with its own.
    """
    own = int(np.searchsorted(bounds, len(found), "right")) - 1
    mixed, keys = mix(found), []
    for lower in {max(0, own - 1), own}:
        # Most shingles that only one of two linked sets holds, and so most parts in which they differ.
        differing = 2 * (bounds[lower + 2] - 1) * (100 - percent) // (100 + percent)
        parts = differing + differing // 32 + 2
        part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        keys.append(np.add.reduceat(mixed, starts))
        if len(starts) <= differing:
            # Two such sets may agree in empty parts only, but share one of so many of their smallest shingles.
            keys.append(mixed[: len(found) - least_overlap(len(found), percent) + 1])
    return np.unique(np.concatenate(keys))


def _parts(percent: int):
    """Pass on each document's row key with its part keys."""
    bounds = _size_bounds(percent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, values = _arrays(batch.column(1))
            keys = [part_keys(values[a:b], percent, bounds) for a, b in zip(ends[:-1], ends[1:])]
            docs = np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])
            yield pa.record_batch([docs, np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)], [ROW, "part"])

    return deal


def linked_sets(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``sets``, how many documents hold a similar one, and a set that stands for all it is joined with.

    ``copies`` says how many documents hold each set. Sets of the same ``side`` are
    not compared, unless it is negative.
    """
    total = len(sets)
    sizes = np.array([len(s) for s in sets])
    # Four bytes an item are enough for what is derived from the shingles, and one sorting serves both directions.
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable").astype(np.int32)
    every = every[order]
    new = np.ones(len(every), bool)
    new[1:] = every[1:] != every[:-1]
    del every
    begin = np.append(np.flatnonzero(new), len(new))
    length = np.diff(begin)
    shingle = np.empty(len(new), np.int32)
    shingle[order] = np.cumsum(new, dtype=np.int32) - 1
    owner = np.repeat(np.arange(total, dtype=np.int32), sizes)
    lists = owner[order]
    del order, new
    ends = np.cumsum(sizes)
    root = np.arange(total)
    near = np.zeros(total, np.int64)
    # Shingles that over a quarter of the sets hold, as a table: its product with itself counts those that two sets share.
    usual = 4 * length > total
    column = np.cumsum(usual) - 1
    table = np.zeros((total, np.count_nonzero(usual)), np.float32)
    table[owner[usual[shingle]], column[shingle[usual[shingle]]]] = 1
    product, stretch = table[:0], -1

    def merged(ones: np.ndarray) -> np.ndarray:
        span = length[ones]
        return lists[np.repeat(begin[ones] - np.cumsum(span) + span, span) + np.arange(span.sum())]

    for query, n in enumerate(sizes):
        own = shingle[ends[query] - n : ends[query]]
        own = own[np.argsort(length[own], kind="stable")]
        needed = least_overlap(int(n), percent)
        probed = min(needed - 1, int(needed / (PROBE_WEIGHT * np.log2(length[own[-1]] + 1) + 1)))
        short, long = own[: n - probed], own[n - probed :]
        short = short[length[short] > 1]
        if not len(short):
            continue
        few = length[short].sum() <= total
        if few:
            found, overlap = np.unique(merged(short), return_counts=True)
            found, overlap = found[overlap >= needed - probed], overlap[overlap >= needed - probed]
            few = len(found) * len(long) <= total
        if few:
            for one in long:
                items = lists[begin[one] : begin[one + 1]]
                at = np.minimum(np.searchsorted(items, found), len(items) - 1)
                overlap += items[at] == found
        else:
            # So many sets hold these shingles that counting the overlap with all sets is cheaper.
            if query // 128 != stretch:
                stretch = query // 128
                product = table[128 * stretch : 128 * (stretch + 1)] @ table.T
            overlap = product[query % 128].astype(np.int64) + np.bincount(merged(own[~usual[own]]), minlength=total)
            found = np.flatnonzero(overlap >= needed)
            overlap = overlap[found]
        fits = (found != query) & ((side[found] != side[query]) | (side[query] < 0))
        similar = found[fits & (100 * overlap >= percent * (n + sizes[found] - overlap))]
        near[query] = copies[similar].sum()
        for other in similar[root[similar] != root[query]]:
            if root[other] != root[query]:
                root[root == root[other]] = root[query]
    return near, root


def _search(percent: int):
    """Search every cell of a partition sorted by cell and digests."""
    names = ["doc_id", "n", "a", "b", "near", "joined"]

    def links_of(rows: list[tuple], sets: list[np.ndarray]) -> pa.RecordBatch:
        if len(rows) < 2:
            return pa.record_batch([pa.array([], pa.int64())] * len(names), names)
        doc, a, b, copies, side = np.array(rows, np.int64).T
        near, root = linked_sets(sets, copies, side, percent)
        columns = doc, np.array([len(s) for s in sets]), a, b, near, doc[root]
        return pa.record_batch([pa.array(c[near > 0]) for c in columns], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last, rows, sets = None, None, [], []
        for batch in batches:
            ends, values = _arrays(batch.column(6))
            for at, (cell, *row) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(6)))):
                if cell != current:
                    yield links_of(rows, sets)
                    current, last, rows, sets = cell, None, [], []
                # Rows that repeat an id and its text are one set, counted in its copies.
                if row[1:3] != last:
                    last = row[1:3]
                    rows.append(tuple(row))
                    sets.append(values[ends[at] : ends[at + 1]].copy())
        yield links_of(rows, sets)

    return search


def _size_class(percent: int) -> Column:
    """A class of set sizes; linked sets are in the same one or in neighbouring ones.

    Classes are a little wider than linked sets can differ, so that rounding never puts these two classes apart.
    """
    return F.floor(F.log("n") / math.log(100.1 / percent))


def _cells(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sets and the cells they are searched in: their group, or their block with each block that may hold similar sets.

    A group that one task can't index is cut into blocks of sets of about the same
    size, two of which fit one task. As linked sets differ little in size, a block only
    meets those of its own size class and of the two next to it. In the cell of two
    blocks, ``side`` tells them apart: pairs within a block are searched only in the
    block's own cell, where ``side`` is -1.
    """
    members = sizes.join(groups, sizes[ROW] == groups.node).drop("node")
    total = members.groupBy("component").agg(F.sum("n").alias("total"))
    fits = F.col("total") <= BLOCK_SHINGLES
    members = members.join(total, "component").withColumn("class", F.when(fits, 0).otherwise(F.col("class")))
    blocks = members.groupBy("component", "class").agg(F.when(F.first(fits), 1).otherwise(F.ceil(2 * F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    near = blocks.select("component", F.col("class").alias("near_class"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("near_block"))
    own, other = F.struct("class", "block"), F.struct(F.col("near_class").alias("class"), F.col("near_block").alias("block"))
    return (
        members.join(blocks, ["component", "class"])
        .withColumn("block", F.pmod(F.xxhash64("a", "b"), F.col("blocks")))
        .withColumn("near_class", F.explode(F.when(fits, F.array("class")).otherwise(F.sequence(F.col("class") - 1, F.col("class") + 1))))
        .join(near, ["component", "near_class"])
        .select(
            ROW,
            "copies",
            F.xxhash64("component", F.least(own, other), F.greatest(own, other)).alias("cell"),
            F.when(own == other, -1).otherwise((own < other).cast("long")).alias("side"),
        )
    )


def find_near_copies(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group near copies: ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``.

    Texts are compared by their sets of ``words`` neighbouring words, A-Z
    lower-cased; they are linked when the sets have at least ``percent`` per cent of
    their union in common. ``component_id`` is the least id reachable over links,
    ``n_links`` the number of other rows whose text is linked with this row's.

    A text of fewer words has one shingle; an empty or NULL one has none and is
    linked with nothing. There is one output row per input row. Rows that share an
    id are in one component; rows without an id are linked with nothing and have
    no component. Other columns are ignored.
    """
    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).withColumn("digest", F.xxhash64("text"))
    signed = staged(source.mapInArrow(_signatures(words, percent), "doc_id long, digest long, n long, a long, b long, sampled long"), "signatures")
    identified = signed.where("n > 0 AND doc_id IS NOT NULL")
    classes = staged(
        identified.groupBy("n", "a", "b").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"),
        "equal_sets",
    )
    equal = small_side(classes, 112)
    copies = staged(
        identified.select("doc_id", "digest", "n", "a", "b").join(equal, ["n", "a", "b"]).select("doc_id", "digest", "first").where("doc_id != first"),
        "copies",
    )
    # An id may come with several texts, of which only some are copies.
    text_key = ["doc_id", "digest"]
    known = small_side(copies.select(text_key), 80)
    firsts = source.where("doc_id IS NOT NULL").join(known, text_key, "left_anti").select("doc_id", "text", "digest")

    # Set aside documents with more shingles of their own than a linked one can have.
    postings = firsts.mapInArrow(_postings(words, percent), "shingle long, doc_id long, n long")
    shared = (
        postings.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_shared_counts, "doc_id long, shared long")
        .groupBy("doc_id").agg(F.sum("shared").alias("shared"))
    )
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100)
    open_ids = staged(
        identified.join(known, text_key, "left_anti").join(shared, "doc_id", "left")
        .where(F.col("sampled") - F.coalesce("shared", F.lit(0)) <= spare).select(text_key),
        "open_documents",
    )
    sets = staged(
        firsts.join(small_side(open_ids, 80), text_key, "left_semi").select("doc_id", "text").mapInArrow(_sets(words), "doc_id long, a long, b long, shingles array<long>").transform(with_row_key),
        "shingle_sets",
    )

    dealt = sets.select(ROW, "shingles").mapInArrow(_parts(percent), f"{ROW} long, part long")
    met = staged(
        dealt.groupBy("part").agg(F.min(ROW).alias("first"), F.max(ROW).alias("last")).where("first < last").drop("last"),
        "shared_parts",
    )
    meetings = dealt.join(small_side(met, 48), "part").select(F.col("first").alias("a"), F.col(ROW).alias("b"))
    groups = connected_components(meetings)
    sizes = sets.select(ROW, F.size("shingles").cast("long").alias("n"), "a", "b").join(equal, ["n", "a", "b"], "left")
    cells = staged(_cells(groups, sizes.withColumn("copies", F.coalesce("copies", F.lit(1))).withColumn("class", _size_class(percent))), "cells")
    searched = (
        sets.join(small_side(cells, 96), ROW).select("cell", "doc_id", "a", "b", "copies", "side", "shingles")
        .repartition("cell").sortWithinPartitions("cell", "a", "b")
    )
    linked = staged(searched.mapInArrow(_search(percent), "doc_id long, n long, a long, b long, near long, joined long"), "linked_sets")
    links = linked.select(F.col("doc_id").alias("a"), F.col("joined").alias("b"))
    found = connected_components(links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    counts = staged(
        linked.select("n", "a", "b", "near").unionByName(classes.select("n", "a", "b", (F.col("copies") - 1).alias("near")))
        .groupBy("n", "a", "b").agg(F.sum("near").alias("n_links")),
        "link_counts",
    )
    return (
        signed.join(small_side(found, 64).withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(small_side(counts, 96), ["n", "a", "b"], "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
            F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
        )
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents grouped by 85 per cent similarity of their four-word shingles."""
    return find_near_copies(read_table(spark, folder, "documents"), words=4, percent=85)
