"""URL filter: hand-written rules, and trust spread over the host graph where no rule fits.

Rules name a host and the beginning of a path; the longest fitting one decides.
Other pages are judged by their host. Trust starts at hosts with allowed pages
and follows links (a host vouches for what it links to); distrust starts at hosts
with blocked pages and follows links backwards (linking to a bad host is
suspicious). Both are personalised PageRanks. Subdomains count as linked with
their parent domain in both directions, level by level, so hosts of one owner share a verdict
even where pages link to no other host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import ascii_lower, read_table, small_side, staged
from sluice.operators.joins import fits_broadcast

DAMPING = 0.85
# Steps between two looks at the ranks. They sum to 1 a graph at most, and are final once such a round adds less than this in all.
STEPS_AT_ONCE = 6
TOLERANCE = 1e-3
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^\s"'<>]+)"""


@dataclass(frozen=True)
class Rule:
    """Allow or block urls on ``host`` and its subdomains whose path starts with ``path``."""

    allow: bool
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.concat(F.lit("."), F.col("host"))
        return host.endswith(f".{self.host}") & F.col("path").startswith(self.path)


RULES = (
    Rule(True, "com"),
    Rule(False, "example.com", "/en/"),
    Rule(True, "www.example.com", "/en/"),
    Rule(False, "net", "/es/"),
    Rule(False, "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def parent_steps(hosts: DataFrame) -> DataFrame:
    """Every step ``from`` a domain ``to`` its parent on the way up from the hosts, once each.

    a.blog.example.org leads to blog.example.org and that to example.org, whether or
    not they have pages. A top-level domain is nobody's host, and numeric addresses
    have no parents.
    """
    deep = hosts.where(r"size(split(host, '[.]')) > 2 AND NOT host RLIKE '^[0-9.]+(:|$)'")
    steps = "transform(sequence(3, size(split(host, '[.]'))), k -> struct(substring_index(host, '.', -k) AS from, substring_index(host, '.', 1 - k) AS to))"
    return deep.select(F.explode(F.expr(steps)).alias("step")).select("step.*").where("from NOT LIKE '.%' AND to RLIKE '^[^.]+[.].'").distinct()


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts with their numbers: from the pages' markup, and between domains and subdomains.

    ``pages`` has ``host`` and ``html``.
    """
    urls = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1))
    # Links may leave out the scheme.
    hosts = F.transform(urls, lambda u: host_of(F.when(u.startswith("//"), F.concat(F.lit("http:"), u)).otherwise(u)))
    found = pages.select("host", F.explode(F.array_distinct(hosts)).alias("to"))
    links = staged(
        found.where("host != '' AND to != '' AND host != to").groupBy(F.col("host").alias("from"), "to").agg(F.count(F.lit(1)).alias("n")),
        "page_links",
    )
    up = parent_steps(pages.select("host").unionByName(links.select(F.col("to").alias("host"))).distinct()).withColumn("n", F.lit(1).cast("long"))
    return links.unionByName(up).unionByName(up.select(F.col("to").alias("from"), F.col("from").alias("to"), "n"))


def personalised_rank(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of hosts when every walk starts at a seed, for several graphs at once: ``graph``, ``host``, ``rank``.

    ``links`` (``graph``, ``from``, ``to``, ``n``) and ``seeds`` (``graph``, ``host``, ``weight``) are staged tables.
    Ranks only grow from step to step, each time by at most ``DAMPING`` of the time before,
    so the steps end whatever the graph.
    """
    outgoing = links.groupBy("graph", "from").agg(F.sum("n").alias("all"))
    shares = staged(
        links.join(small_side(outgoing, 160), ["graph", "from"]).select("graph", "from", "to", (F.col("n") / F.col("all")).alias("share")),
        "link_shares",
    )
    totals = seeds.groupBy("graph").agg(F.sum("weight").alias("all"))
    start = staged(
        seeds.join(F.broadcast(totals), "graph").select("graph", "host", ((1 - DAMPING) * F.col("weight") / F.col("all")).alias("rank")),
        "seed_ranks",
    )
    # No more hosts than these can ever have a rank.
    hosts = start.count() + shares.count()
    rank, before = start, 0.0
    while (total := rank.agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]) - before >= tolerance:
        before = total
        for _ in range(STEPS_AT_ONCE):
            givers = rank.withColumnRenamed("host", "from")
            given = shares.join(F.broadcast(givers) if fits_broadcast(hosts * 160) else givers, ["graph", "from"])
            passed = given.select("graph", F.col("to").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
            rank = start.unionByName(passed).groupBy("graph", "host").agg(F.sum("rank").alias("rank"))
        rank = staged(rank, "host_ranks")
    return rank


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, page_id: str = "page_id", url: str = "url", html: str = "html", most_distrust: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``distrust`` of every page.

    Where no rule fits, a page is blocked if distrust makes up more than
    ``most_distrust`` of what its host received; a host that received neither is
    allowed. There is one output row per input row. A NULL url or one without
    ``://`` has an empty host and path and is allowed. Other columns are ignored.
    """
    read = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(html).alias("html"))
    named = F.lit(None).cast("struct<name:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        named = F.when(rule.fits(), F.struct(F.lit(rule.name).alias("name"), F.lit(rule.allow).alias("allow"))).otherwise(named)
    judged = read.drop("html").withColumn("rule", named)
    # Trust follows links and distrust follows them backwards: two graphs, ranked together.
    seeds = staged(
        judged.where("rule IS NOT NULL AND host != ''")
        .groupBy(F.when(F.col("rule.allow"), "trust").otherwise("distrust").alias("graph"), "host")
        .agg(F.count(F.lit(1)).cast("double").alias("weight")),
        "seed_hosts",
    )
    links = staged(host_links(read), "host_links")
    forwards = links.select(F.lit("trust").alias("graph"), "from", "to", "n")
    backwards = links.select(F.lit("distrust").alias("graph"), F.col("to").alias("from"), F.col("from").alias("to"), "n")
    ranks = personalised_rank(forwards.unionByName(backwards), seeds)
    against = F.sum(F.when(F.col("graph") == "distrust", F.col("rank")).otherwise(0.0))
    distrust = staged(ranks.groupBy("host").agg((against / F.sum("rank")).alias("distrust")), "host_distrust")
    blocked = F.when(F.col("rule").isNotNull(), ~F.col("rule.allow")).otherwise(F.coalesce(F.col("distrust") > most_distrust, F.lit(False)))
    return judged.join(small_side(distrust, 128), "host", "left").select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"), F.when(blocked, "block").otherwise("allow").alias("verdict"), "distrust"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the folder allowed or blocked by its url."""
    return judge_urls(read_table(spark, folder, "pages"))
