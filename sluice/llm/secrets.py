"""Secret scan: credentials in texts, with weak parts reported only where they complete each other.

Some strings are secrets on their own: a value assigned to a word like
``password``, an access key id, a long hexadecimal string. Others mean something
only together: an account name, an unlabelled random-looking token, a service
address. Such weak parts are reported when their complements stand within the
same scope: at most ``scope`` characters lie between the two, and they don't overlap,
so that no string completes itself:

* a ``token`` needs an identifier (an access key id or an account),
* an ``account`` needs a secret (assigned value, hexadecimal string or token) and an endpoint,
* an ``endpoint`` needs an identifier and a secret.

The parts are joined with the intervals before and after them by range windows over
their starts and ends, so the work grows with the number of parts and no pairs are
formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import ROW, read_table, with_row_key

ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
# Kind, pattern, and the group that must have a least number of characters, in reporting order.
STRONG = [
    ("assign", ASSIGN, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
WEAK = [
    ("account", r"(?i:user_?name|user|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9._@-]+)", 1, 3),
    # A whole run of such characters with a capital, a small letter and a digit: neither a path nor a hexadecimal string.
    ("token", r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]++", 0, 40),
    ("endpoint", r"(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|amqp|redis|s3)://[A-Za-z0-9.:@-]+", 0, 10),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]
# A cheap test that lets most texts skip a kind's exact search: what every accepted match contains.
HINTS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"[0-9a-f]{24}",
    "account": r"(?i:user|user_?name|login|client_?id|account)[\"']?\x20*[:=]",
    "token": r"[A-Za-z0-9+/]{40}",
    "endpoint": r"[a-z0-9]://[A-Za-z0-9.:@-]",
}
SPAN = "array<struct<start:int,kind:int,end:int>>"


def matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters.

    Splitting by the pattern gives the texts between the matches, so the running
    sum of both lengths gives each match's place in code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern), F.char_length).alias("gap"),
        F.transform(found, F.char_length).alias("long"),
        F.transform(found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length).alias("part"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(acc: Column, m: Column) -> Column:
        begin = acc["at"] + m["gap"]
        end = begin + F.coalesce(m["long"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(m["part"] >= least, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    exact = F.aggregate(lengths, start, step, lambda acc: acc["spans"])
    return F.when(text.rlike(HINTS[KINDS[kind]]), exact).otherwise(F.array().cast(SPAN))


def find_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = 400) -> DataFrame:
    """Secrets of every text: ``doc_id`` and ``spans``, an array of (start, kind, end).

    ``start`` and ``end`` (exclusive) count code points; ``kind`` is a position in
    ``KINDS``. Spans are sorted by start, then kind. There is one output row per
    input row, repeated rows and rows without an id included; NULL and empty
    texts have no spans. Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    parts = F.concat(*(matches(body, k, *rule[1:]) for k, rule in enumerate(STRONG + WEAK)))
    rows = with_row_key(documents.select(F.col(doc_id).alias("doc_id"), parts.alias("parts")))
    # Each part stands twice, at its start and at its end: the one looks back for ends, the other ahead for starts.
    edges = F.flatten(
        F.transform("parts", lambda p: F.array(*(F.struct(p[at].alias("at"), F.lit(at == "end").alias("closes"), p.alias("span")) for at in ("start", "end"))))
    )
    spans = rows.select(ROW, "doc_id", F.explode_outer(edges).alias("edge")).select(ROW, "doc_id", "edge.at", "edge.closes", "edge.span.*")
    by_place = Window.partitionBy(ROW).orderBy("at")
    before, after = by_place.rangeBetween(-scope, 0), by_place.rangeBetween(0, scope)

    def is_kind(*names: str) -> Column:
        return F.col("kind").isin([KINDS.index(n) for n in names])

    def seen(*names: str) -> Column:
        ended = F.max(is_kind(*names) & F.col("closes")).over(before)
        begun = F.max(is_kind(*names) & ~F.col("closes")).over(after)
        return F.coalesce(F.when(F.col("closes"), begun).otherwise(ended), F.lit(False))

    linked = (
        spans.withColumn("identifier", seen("access", "account"))
        .withColumn("secret", seen("assign", "hex", "token"))
        .withColumn("address", seen("endpoint"))
        .groupBy(ROW, "doc_id", "start", "kind", "end")
        .agg(*(F.max(name).alias(name) for name in ("identifier", "secret", "address")))
    )
    reported = (
        is_kind("assign", "access", "hex")
        | (is_kind("token") & F.col("identifier"))
        | (is_kind("account") & F.col("secret") & F.col("address"))
        | (is_kind("endpoint") & F.col("identifier") & F.col("secret"))
    )
    return linked.groupBy(ROW, "doc_id").agg(
        F.sort_array(F.collect_list(F.when(reported, F.struct("start", "kind", "end")))).alias("spans")
    ).select("doc_id", "spans")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the folder: counts per strong kind, their digest, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, (kind, *_) in enumerate(STRONG)),
        F.sha2(spans_text(F.filter("spans", lambda s: s["kind"] < len(STRONG))), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
