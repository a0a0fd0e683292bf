"""Secret parts, page texts, host trust, passages and mixes against plain Python or stated answers, on rows made up here."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from sluice.llm import decontamination, html_text, mixing, secrets, url_filter
from sluice.llm.tables import staged
from sluice.operators import joins

LONG = "This paragraph has enough words in it to read like the body of an article about nothing at all."
P = f"<p>{LONG}</p>"
MENU = "<ul><li><a href=a>Home</a></li><li><a href=b>News</a></li><li><a href=c>About us</a></li></ul>"
PAGES = {
    "a wrapper that has a sidebar": (f"<div class='site has-sidebar'><article><h1>T</h1>{P}</article><div class=sidebar>{P}</div></div>", ["T", LONG]),
    "a wrapper named for the layout": (f"<div class=sidebar-page><article>{P}<p>End.</p></article></div>", [LONG, "End."]),
    "a section about search": (f"<article>{P}<div class='section search'>{P}</div>{P}</article>", [LONG] * 3),
    "a search box": (f"<article>{P}<div class=search><a href=x>Search</a></div>{P}</article>", [LONG] * 2),
    "a menu inside the article": (f"<article><h1>T</h1>{MENU}{P}<p><a href=x>One link</a></p>{P}</article>", ["T", LONG, "One link", LONG]),
    "reader comments inside the article": (f"<article>{P}<section class=post-comments>{P}</section></article>", [LONG]),
    "related articles": (f"<main>{P}</main><section class=related-posts><article>{P}</article></section>", [LONG]),
    "a closing list, no article": (f"{MENU}<h1>Some title</h1>{P}{P}<ul><li>First short item</li><li>Second one</li><li>Third one</li></ul>", ["Some title", LONG, LONG, "First short item", "Second one", "Third one"]),
    "menu and footer, no article": (f"<div id=nav>{MENU}</div><div>{P}{P}</div><div class=footer>Copyright us</div>", [LONG] * 2),
    "a table layout": (f"<table><tr><td>{MENU}<td>{P}<p>{LONG}</table><div class=cookie-notice>{P}</div>", [LONG] * 2),
    "a page without comments": (f"<div class='page no-comments'><h2>Head</h2>{P}<p>Short one.</p>{P}</div>{MENU}", ["Head", LONG, "Short one.", LONG]),
    "a very long page": (f"<article>{P * 5000}</article>", [LONG] * 5000),
}


def test_pages_give_their_article(spark):
    rows = [(i, None, html) for i, (html, _) in enumerate(PAGES.values())] + [(0, None, PAGES["a search box"][0]), (None, "u", None)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))).collect()
    texts = [(r.page_id, r.text) for r in found]
    for i, (name, (_, want)) in enumerate(PAGES.items()):
        assert (i, "\n".join(want)) in texts, name
    assert len(texts) == len(rows) and (None, "") in texts


def plain_secrets(text: str, scope: int) -> list[tuple[int, int, int]]:
    """Every part, and of the weak ones those with complements near them, by looking at all pairs."""
    parts = []
    for kind, (_, pattern, group, least) in enumerate(secrets.STRONG + secrets.WEAK):
        parts += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]

    def near(part, *names):
        return any(
            secrets.KINDS[k] in names and (0 <= start - part[2] <= scope or 0 <= part[0] - end <= scope) for start, k, end in parts
        )

    def reported(part):
        name, secret = secrets.KINDS[part[1]], near(part, "assign", "hex", "token")
        identifier = near(part, "access", "account")
        return {"token": identifier, "account": secret and near(part, "endpoint"), "endpoint": identifier and secret}.get(name, True)

    return sorted(p for p in parts if reported(p))


def test_secret_parts_equal_all_pairs(spark):
    # The credentials are made up for this test.
    rng = random.Random(7)
    token, key = "aB3" * 15, "AKIA" + "Q7" * 20
    pieces = [token, token * 10, key, f"user: {'Xy4' * 16}", "user: bob", "password=hunter22", "https://db.example.org", "/usr/local/lib/python/site/packages/numpy/core", "0a" * 14, "é" * 30, "w " * 60]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(1, 7))) for _ in range(300)]
    texts += [key, pieces[3], f"user: bob {pieces[7]}", token * 10 + " " + key, "", "x" * 200_000, texts[0]]
    rows = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)] + [(None, None, None)], "doc_id long, text string, spans string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(rows, scope=100).collect()}
    assert len(found) == len(texts) + 1 and found[None] == []
    assert {i: plain_secrets(t, 100) for i, t in enumerate(texts)} == {i: s for i, s in found.items() if i is not None}
    names = [[secrets.KINDS[k] for _, k, _ in found[i]] for i in range(300, 304)]
    assert names == [["access"], [], [], ["token", "access"]]


def test_passages_are_found_without_broadcasts(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 120))) for _ in range(60)]
    items = [(i, " ".join(t.split()[5:25])) for i, t in enumerate(texts[::6])] + [(90, "w1 w2"), (91, None)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (1, texts[1])], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once = sorted(map(str, decontamination.find_contamination(docs, benchmark).collect()))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    assert sorted(map(str, decontamination.find_contamination(docs, benchmark).collect())) == once
    assert sum("contaminated=True" in r for r in once) >= 10


@pytest.mark.parametrize("bucket", [256, 7])
def test_rows_without_id_are_mixed_alike(spark, monkeypatch, bucket):
    monkeypatch.setattr(mixing, "BUCKET", bucket)
    rng = random.Random(5)
    rows = [(None if i % 3 else 8, "w " * rng.randint(0, 40), f"s{i % 2}") for i in range(900)] + [(4, "same text here", "s0")] * 400
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(5, F.rand(1))).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))
    assert len(mixed) == len(rows)
    for target in {r.target for r in mixed}:
        assert abs(sum(r.copies * r.size for r in mixed if r.target == target) - target) < 0.02 * target


def test_distrust_follows_long_chains(spark):
    # Made-up hosts: each links to the next without a scheme, and the last one is blocked.
    rows = [(i, f"http://h{i}.org/", f"<a href='//h{i + 1}.org/x'>") for i in range(13)] + [(13, "http://h13.org/", None), (99, "http://far.org/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("?"))
    rules = (url_filter.Rule(False, "h13.org"),)
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {i: "block" for i in range(14)} | {99: "allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_staging_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {path for path in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in path}

    before = shuffled()
    staged(spark.range(1_000).repartition(7, "id"), "numbers")
    # Spark deletes them in the background.
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
