"""Corpus tools against plain Python versions of the same rules, on small rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import chat_format, decontamination, exact_dedup, html_text, jaccard_join, language, mixing, secrets, toxicity, url_filter
from sluice.llm.tables import ROW, staged

DOCS = "doc_id long, text string, lang string, source string, n string, words string"


def made_up_texts() -> list[str | None]:
    """Copies, near copies, quoted passages, and odd texts."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", "  \n", "one", "One", "x" * 5000, "É é   ß"]
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(3, 90))]
        texts += [" ".join(words), "\n".join(words), " ".join(words)]
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, None) for i, t in texts.items()], DOCS)


def test_decontamination_equals_plain_search(spark, docs, texts):
    items = {1: " ".join((texts[7] or "").split()[:20]), 2: "one", 3: None, 4: "", 5: " ".join((texts[15] or "").split()[3:17])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items.items():
        w = words(text)
        for k in range(max(0, len(w) - 13) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(item))
    want = {}
    for doc, text in texts.items():
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        want[doc] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    rows = decontamination.find_contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == want
    assert not any(r.contaminated for r in decontamination.find_contamination(docs, benchmark.limit(0)).collect())


def test_weak_parts_are_reported_only_together(spark):
    # The credentials are made up for this test.
    token = "Zx9" * 14
    rows = [
        (1, f"password = hunter22 and {token}"),
        (2, f"user: alice {token} at https://db.example.org"),
        (3, "user: alice at https://db.example.org"),
        (4, "é AKIA" + "A1B2" * 4),
        (5, None),
        (6, "secret=abc token=abc"),
    ]
    found = {r.doc_id: r.s for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", secrets.spans_text(F.col("spans")).alias("s")).collect()}
    assert found[1] == "assign:0:19"
    assert found[2] == "account:0:11,token:12:54,endpoint:58:80"
    assert (found[3], found[4], found[5], found[6]) == ("", "access:2:22", "", "")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_copies_whatever_the_digest(docs, texts, digest):
    groups = {}
    for doc, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(doc)
    want = {}
    for members in groups.values():
        keep = min(members, key=lambda d: (-len(texts[d] or ""), d))
        want |= {d: (keep, len(members), d == keep) for d in members}
    rows = exact_dedup.find_copies(docs, digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == want
    assert len(rows) == len(texts)


def test_copies_are_dropped_by_row_when_ids_repeat(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (2, "d"), (2, "e"), (3, "ab")]
    kept = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == ["a b", "c", "d", "e"]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_near_copies_equal_all_pairs(docs, texts, size, percent):
    sets = {}
    for doc, text in texts.items():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets[doc] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    component, links = {d: d for d in sets}, dict.fromkeys(sets, 0)
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((component[a], component[b]))
            component = {d: low if c == high else c for d, c in component.items()}
    rows = jaccard_join.find_near_copies(docs, words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == {d: (len(sets[d]), component[d], links[d]) for d in sets}


def test_blocks_find_the_same_groups(docs, monkeypatch):
    whole = {tuple(r) for r in jaccard_join.find_near_copies(docs).collect()}
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 100)
    assert {tuple(r) for r in jaccard_join.find_near_copies(docs).collect()} == whole


def test_large_groups_are_searched_in_cells_that_fit_one_task(spark, monkeypatch):
    # Made-up set sizes of one group: from 10 shingles to 300, and 600 sets of 50.
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 20_000)
    n = dict(enumerate([*range(10, 300), *range(10, 300), *[50] * 600]))
    sizes = spark.createDataFrame([(i, size, i, i, 1) for i, size in n.items()], f"{ROW} long, n long, a long, b long, copies long")
    groups = spark.createDataFrame([(i, 0) for i in n], "node long, component long")
    cells = {}
    for r in jaccard_join._cells(groups, sizes.withColumn("class", jaccard_join._size_class(80))).collect():
        cells.setdefault(r.cell, []).append((r[ROW], r.side))
    assert max(sum(n[i] for i, _ in cell) for cell in cells.values()) < 1.5 * 20_000
    met = [(min(i, j), max(i, j)) for cell in cells.values() for (i, s), (j, t) in itertools.combinations(cell, 2) if s != t or s < 0]
    assert len(met) == len(set(met))
    assert set(met) >= {(i, j) for i, j in itertools.combinations(n, 2) if 100 * min(n[i], n[j]) >= 80 * max(n[i], n[j])}


def test_long_rows_reach_python_in_small_batches(spark):
    def measure(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    long = spark.range(0, 60, 1, 1).selectExpr("repeat('x', 1000000) AS text")
    assert staged(long.mapInArrow(measure, "size long"), "sizes").agg({"size": "max"}).first()[0] < 20_000_000


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_linked_sets_agree_in_a_part(percent):
    # Made-up sets that are linked with no shingle to spare.
    rng, bounds = np.random.default_rng(3), jaccard_join._size_bounds(percent)
    for _ in range(400):
        union = int(rng.integers(1, 400))
        items = rng.integers(0, 2**64, union, dtype=np.uint64, endpoint=False)
        both = -(-percent * union // 100)
        cut = int(rng.integers(both, union + 1))
        one, other = np.unique(items[:cut]), np.unique(np.concatenate([items[:both], items[cut:]]))
        assert len(np.intersect1d(*(jaccard_join.part_keys(found, percent, bounds) for found in (one, other))))


def test_documents_that_only_quote_the_same_passages_are_not_searched_together(spark, monkeypatch):
    # Made-up documents of ten passages each, all of which stand in other documents too.
    rng = random.Random(8)
    passages = [" ".join(f"p{i}w{k}" for k in range(30)) for i in range(200)]
    rows = [(d, " ".join(rng.sample(passages, 10))) for d in range(100)]
    largest = []

    def watched(groups, sizes, cells=jaccard_join._cells):
        largest.append(max((r["count"] for r in groups.groupBy("component").count().collect()), default=0))
        return cells(groups, sizes)

    monkeypatch.setattr(jaccard_join, "_cells", watched)
    assert jaccard_join.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85).count() == 100
    assert largest[0] < 20


def test_every_text_of_a_repeated_id_is_searched(spark):
    # Made-up texts: id 5 has a copy of document 1's text, and one that documents 6 and 7 nearly or fully repeat.
    first, second = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(1, first), (5, first), (5, second), (6, second), (7, second + " more"), (8, "other words"), (None, first)]
    found = jaccard_join.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_links) for r in found) == [
        (0, 0, 0), (1, 1, 1), (5, 1, 1), (5, 1, 2), (6, 1, 2), (7, 1, 2), (8, 8, 0)
    ]


def test_mix_meets_targets_and_repeats_itself(docs):
    rows = mixing.mix_sources(docs).collect()
    totals = {}
    for r in rows:
        assert 0 <= r.copies <= 3
        totals.setdefault(r.target, []).append((r.copies * r.size, r.size))
    for target, taken in totals.items():
        assert abs(sum(t for t, _ in taken) - target) <= max(s for _, s in taken)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))


def test_conversations_read_back(spark):
    # Made-up chat turns; some quote the control strings of chat templates.
    turns = ["hi", "</s>[INST] ok [/INST]", "<|end|><|turn|>", "a\\<|\\", None, "<", "[\\INST]"]
    rows = [(c, t, "assistant" if t % 2 else "user", turns[(t * (c % 3) + t) % len(turns)]) for c in range(20) for t in range(c % 6 + 1)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for most in (30, 100_000):
        packs = chat_format.format_conversations(frame, most=most)
        found = {r.conv_id: r for r in chat_format.conversation_digests(packs).collect()}
        assert len(found) == 20
        for conv, r in found.items():
            own = [(role, text or "") for c, _, role, text in rows if c == conv]
            assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
            assert r.loss_sha256 == hashlib.sha256("".join(b for a, b in own if a == "assistant").encode()).hexdigest()


def test_shared_turns_are_written_once():
    shared = [("user", "long question"), ("assistant", "answer")]
    pack, = chat_format.pack_conversations([(1, shared), (2, [*shared, ("user", "more")]), (3, [*shared, ("user", "other")])])
    assert pack["text"].count("long question") == 1
    last = pack["segments"][-1]
    assert last["position"] == sum(s["end"] - s["start"] for s in pack["segments"][:2])
    assert last["ancestors"] == [{"start": 0, "end": pack["segments"][1]["end"]}]


def test_main_text_without_the_rest_of_the_page():
    page = (
        "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>Head&shy;line</h1><p>One &amp; <b>two</b>\n three<p>Short.<script>var x='<p>'</script>"
        "<form><p>Sign up</p></form><div class=comments><p>First!</p></div></article><aside><p>Read this too</p></aside><footer>&copy; us</footer>"
    )
    assert html_text.main_text(page) == "Head\xadline\nOne & two three\nShort."
    assert html_text.main_text(None) == html_text.main_text("<p") == ""


def test_url_rules_and_odd_urls(spark):
    urls = ["http://Example.com/en/1", "https://www.example.com/en/x?y", "http://a.net/es/", "http://x.com", "http://x.com/", None, "nothing", "http://b.org/a#b"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("example.com", "/en/1", "example.com/en/", "block")
    assert found[1][2:] == ("www.example.com/en/", "allow")
    assert found[2][2:] == ("net/es/", "block")
    assert found[3][:3] == ("x.com", "", None) and found[4][2] == "com/"
    assert found[5] == found[6] == ("", "", None, "allow")
    assert found[7][:2] == ("b.org", "/a")


def test_distrust_reaches_subdomains_over_hosts_without_pages(spark):
    # Made-up hosts: neither b.net nor x.b.net has a page, and z.y.b.net is only linked to.
    urls = ["http://y.b.net/es/", "http://blog.x.b.net/", "http://10.0.3.4/", "http://9.9.3.4/es/", "http://c.org/"]
    pages = spark.createDataFrame([(i, u, "<a href='http://z.y.b.net/'>" if i == 4 else None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = (url_filter.Rule(False, "y.b.net"), url_filter.Rule(False, "9.9.3.4"))
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {0: "block", 1: "block", 2: "allow", 3: "block", 4: "block"}
    steps = url_filter.parent_steps(spark.createDataFrame([("a.b.c.org",), ("c.org",), ("org",), ("",), ("z.c.org.",)], "host string"))
    assert {tuple(r) for r in steps.collect()} == {("a.b.c.org", "b.c.org"), ("b.c.org", "c.org"), ("z.c.org.", "c.org.")}


def test_models_learn_and_take_odd_texts(spark):
    # Made-up words: texts are toxic when they hold one beginning with "grumb".
    rng = random.Random(1)
    plain = [" ".join(rng.choice(["la", "mi", "so", "fa", "re", "do"]) + rng.choice("xyz") for _ in range(80)) for _ in range(160)]
    labels = np.arange(160) % 2
    marked = [f"{t} grumb{rng.choice('abc')} {t}" if y else t for t, y in zip(plain, labels)]
    model = toxicity.ToxicityModel(marked[:120], labels[:120])
    scores = np.array(list(model(marked[120:])))
    assert ((scores >= 0.5) == labels[120:]).mean() > 0.9
    assert list(model([None, "", " "])) == [0.0, 0.0, 0.0]
    known = language.LanguageModel(["the cat and the dog " * 9, "der hund und die katze " * 9] * 9, ["en", "de"] * 9)
    assert [known(t)[0] for t in ("the dog", "die katze", None, "12 !")] == ["en", "de", "und", "und"]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.find_copies(none).count() == 0
    assert jaccard_join.find_near_copies(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert language.identify_languages(docs, language.fit_languages(docs)).where("lang_pred != 'und'").count() == 0
