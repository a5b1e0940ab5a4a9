"""Corpus operators against plain versions of their rules, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (
    components, contamination, language, main_text, mixing, quality, repeats, simhash, suffix_tree, token_totals,
)

random.seed(3)
WORDS = ["".join(random.choices("abcdeilmnorst", k=random.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


PASSAGE = prose(70)
EDITED = " ".join("edited" if i in (12, 40) else w for i, w in enumerate(PASSAGE.split()))
LONG = prose(20_000)
ROWS = [
    (1, f"{prose(60)} {PASSAGE} {prose(20)}", "en", "a"), (2, f"{prose(30)} {EDITED}", "en", "a"), (3, PASSAGE, None, None),
    (3, PASSAGE, None, None), (4, None, "en", "b"), (5, "", None, "b"), (None, PASSAGE, "en", None), (6, LONG, "en", "a"),
    (7, " \t\n", "en", "c"), (8, "Ünïcode ÄÖ " * 30, "de", "a"), (9, "same line\nsame line\n" * 20, "en", "a"), (10, LONG + " end", "en", "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, size int, ledger int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "clash", 1, 1) for r in ROWS], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_near_duplicates_link_all_close_fingerprints(docs, nothing):
    prints = simhash.fingerprints(pa.array([r[1] for r in ROWS])).tolist()
    label = list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    label[i] = label[j] = min(label[i], label[j])
    least = {c: min((r[0] for r, x in zip(ROWS, label) if x == c and r[0]), default=None) for c in label}
    want = Counter((r[0], f"{p:016x}", least[c]) for r, p, c in zip(ROWS, prints, label))
    assert rows(simhash.near_duplicates(docs)) == want
    assert simhash.keep_one_each(docs).count() == len(set(label))
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_duplicates_in_slices(spark):
    values = [int(x) for x in np.random.default_rng(1).integers(0, 1 << 40, 60)]
    values = sorted({v ^ (1 << b) ^ (1 << (b * 3 % 50)) for v in values for b in range(12)})
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), slice_rows=50)
    got = components.merge(np.arange(len(values)), *(np.searchsorted(values, [r[k] for r in found.collect()]) for k in (0, 1)))
    array = np.array(values, dtype=np.uint64)
    a, b = np.nonzero(np.bitwise_count(array[:, None] ^ array) <= 4)
    assert np.array_equal(got, components.merge(np.arange(len(values)), a, b))


def test_components_of_long_chains(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").where("a <> 150")
    found = components.connected_components(links, last_links=20)
    assert sorted(r.n for r in found.groupBy("component").agg({"node": "count"}).toDF("c", "n").collect()) == [150, 151]


def test_repeated_bytes(docs, nothing):
    first, want = {}, Counter()
    order = lambda i: math.inf if i is None else i
    texts = [(r[0], (r[1] or "").encode()) for r in ROWS]
    for i, t in texts:
        for k in range(len(t) - 49):
            first[t[k : k + 50]] = min(order(i), first.get(t[k : k + 50], math.inf))
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < order(i):
                gone[k : k + 50] = b"x" * 50
        kept = bytes(c for c, g in zip(t, gone) if not g)
        want[i, len(t), sum(map(bool, gone)), len(re.findall(b"x+", bytes(gone))), hashlib.sha256(kept).hexdigest()] += 1
    assert rows(repeats.repeated_bytes(docs)) == want
    assert repeats.repeated_bytes(nothing).count() == 0


def test_quality_measures(docs, nothing):
    def measure(text):
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
        seen = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        inside = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
        return len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside)

    got = quality.ledger(docs).select("doc_id", *(f"ledger.{x}" for x in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")))
    assert rows(got) == Counter((r[0], *measure(r[1])) for r in ROWS)
    assert {r.doc_id for r in quality.accepted(docs.drop("ledger")).collect()} == {1, 2, 3, None, 6, 10}
    assert quality.ledger(nothing).count() == 0


def test_languages(spark, nothing):
    text = lambda letters: " ".join("".join(random.choices(letters, k=5)) for _ in range(30))
    made = [(i, text("abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two", i > 40) for i in range(60)] + [(99, "12 34", "one", True), (98, None, None, True)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, held_out boolean")
    got = {r.doc_id: r.lang_pred for r in language.predict(docs, language.train(docs.where("not held_out"))).collect()}
    assert got == {r[0]: r[2] for r in made} | {98: "und", 99: "und"}


def test_main_text():
    html = ('<html><head><title>No</title></head><body><nav><a href="/">Menu</a></nav><article><h1>Head &amp; line</h1><p>One\n two <b>three</b>'
            '<div class="ad box">Buy</div><p>Four</article><section class="comments"><p>First!</p></section><footer>Foot</footer>')
    assert main_text.extract(html, {}).endswith("Four")
    weights = dict.fromkeys(("p", "h1", "b", "article"), 0.01) | {"div": 0.5}
    assert main_text.extract(html, weights) == "Head & line\nOne two three\nFour"
    assert main_text.extract(None, weights) == main_text.extract("<p>", weights) == ""


@pytest.mark.parametrize("html", [
    '<div class="content-sidebar-wrap"><main><p>Some text</p></main></div>', '<div class="has-sidebar"><p>Some text</p></div>',
    '<form id="menu"><div class="sidebar"><article><p>Some text</p></article></div></form>', '<h2 id="social">Some text</h2>',
    '<section id="related-work"><p>Some text</p></section>', '<main><p>Some text</p></main><div class="related"><article>Other</article></div>',
])
def test_main_text_keeps_articles_in_elements_with_other_names(html):
    assert main_text.extract(html, {}) == "Some text"


@pytest.mark.parametrize("name", [
    "ad-unit", "ads-box", "ad_slot-3", "sponsored-content", "cookie-bar", "subscribe-box", "post-comments", "comment-section", "wide sidebar-left",
])
def test_main_text_leaves_out_elements_by_parts_of_their_names(name):
    html = f'<p>One two three</p><div class="{name}">Not this</div><p>four five</p>'
    assert main_text.extract(html, {"p": 0.01, "div": 0.01}) == "One two three\nfour five"


@pytest.mark.parametrize("piece", ["<a ", "<a<b", "<!x ", '<a x="', "<a x=\"y>", "<a =\'\">", "<div>", "</script ", "<p class=ad>x"])
def test_main_text_of_long_broken_pages_takes_little_time(piece):
    started = time.monotonic()
    main_text.extract(piece * (1_000_000 // len(piece)), {})
    assert time.monotonic() - started < 20


def test_main_text_reads_tags_with_odd_quotes():
    html = """<p title="a > b">One</p><p class=it's>two</p><a href='x"'>three</a> 4 < 5 <p title="left open>six"""
    assert main_text.extract(html, {}) == """One\ntwo\nthree 4 < 5\nsix"""


def test_rare_tags_share_a_learned_weight(spark, monkeypatch):
    page = "<x-teaser>a</x-teaser>" * 9 + "<article>" + "<p>b</p>" * 9 + "</article>" + "<q>c</q>" * 5
    pages = spark.createDataFrame([(page,)], "html string")
    assert main_text.tag_weights(pages)["other"] > 1
    monkeypatch.setattr(main_text, "MOST_TAGS", 1)
    weights = main_text.tag_weights(pages)
    assert "q" not in weights and weights["other"] > 1
    assert main_text.extract("<p>one two</p><x-teaser></x-teaser><p>three</p>", {"p": 0.01, "other": 3.0}) == "one two"


def test_mix_meets_targets(spark):
    made = [(i, "abc"[min(2, i % 10 // 4)] if i % 17 else None, i * 7 % 90) for i in range(4000)]
    got = mixing.planned(spark.createDataFrame(made, "doc_id long, source string, size_ long")).collect()
    total = Counter()
    for r in got:
        total[r.source] += r.copies_ * r.size_
        assert 0 <= r.copies_ <= 3
    targets = {r.source: r.target_ for r in got}
    assert sum(targets.values()) == pytest.approx(sum(r[2] for r in made))
    assert all(total[s] == pytest.approx(t, rel=0.03) for s, t in targets.items())


def test_benchmark_passages(spark, docs, nothing):
    item = " ".join(PASSAGE.split()[5:20])
    benchmark = spark.createDataFrame([("x", item), ("y", "Ünïcode"), ("z", None), (None, "no such words here")], "item_id string, text string")
    for size in (1 << 20, 40):  # at once, and in blocks
        got = contamination.marked(docs, benchmark, block_bytes=size)
        assert {r.doc_id: (r.n_hit_, r.items_) for r in got.where("n_hit_ > 0").collect()} == {
            1: (15, ["x"]), 3: (15, ["x"]), None: (15, ["x"]), 8: (30, ["y"])}
    assert contamination.clean(nothing, benchmark).count() == 0


def test_scores(docs, nothing):
    marked = docs.selectExpr("doc_id", "text", "coalesce(doc_id, 0) in (2, 8) as held_out")
    split = lambda t: (t or "").encode().lower().split() + [None]
    counts = Counter(w for r in ROWS if r[0] not in (2, 8) for w in split(r[1]))
    n, v = sum(counts.values()), len(counts)
    want = Counter((r[0], len(split(r[1])), sum(counts[w] > 0 for w in split(r[1])), n,
                    round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in split(r[1])), 5)) for r in ROWS)
    got = suffix_tree.scores(marked).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert suffix_tree.scores(nothing.selectExpr("doc_id", "text", "true as held_out")).count() == 0


def test_histories_hold_the_bytes_before_each_byte():
    texts = [b"abcdefghij\n", b"\n", b"kl m\n"]
    want = [(b"\n" + t)[max(0, i - suffix_tree.DEPTH) : i + 1] for t in texts for i in range(1, len(t) + 1)]
    got = suffix_tree.histories(np.frombuffer(b"".join(texts), np.uint8))
    assert [int.from_bytes(w, "big") for w in want] == got.tolist()


def test_counts_do_not_depend_on_how_often_a_task_passes_them_on(monkeypatch):
    batches = [pa.record_batch({"text": [prose(50)]}) for _ in range(30)]

    def totals():
        found = Counter()
        for part in suffix_tree._counter(3)(iter(batches)):
            for kind, keys, counts in zip(*(part.column(c).to_pylist() for c in ("kind", "keys", "counts"))):
                for key, n in zip(np.frombuffer(keys, np.uint64).tolist(), np.frombuffer(counts, np.int64).tolist()):
                    found[kind, key] += n
        return found

    at_once = totals()
    monkeypatch.setattr(suffix_tree, "_MOST_STRINGS", 10)
    assert totals() == at_once


def test_scores_are_the_same_in_many_slices_that_are_each_sorted_once(monkeypatch):
    texts = [" ".join(hashlib.sha256(f"{i} {k}".encode()).hexdigest()[:9] for k in range(50)) + "\n" for i in range(40)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    docs = np.zeros(len(texts), dtype=suffix_tree._DOC)
    docs["id"], docs["has_id"], docs["size"] = range(len(texts)), True, [len(t) for t in texts]
    words = np.unique(suffix_tree._owned_words(data, np.append(0, np.cumsum(docs["size"])))[0])
    strings = np.unique(suffix_tree._strings(data))
    packed = pa.compress(data.tobytes(), "zstd", asbytes=True)
    unit = suffix_tree._work([
        (0, 0, suffix_tree._TEXTS, len(data), docs.tobytes(), packed),
        (0, 0, suffix_tree._WORDS, len(words), None, suffix_tree._pack(np.arange(len(words), dtype=np.float64))),
        (0, 0, suffix_tree._STRINGS, len(strings), None, suffix_tree._pack(-np.arange(len(strings), dtype=np.float32))),
    ])
    sizes, tally = [], suffix_tree._tally
    monkeypatch.setattr(suffix_tree, "_tally", lambda keys: sizes.append(len(keys)) or tally(keys))
    whole = [r for b in suffix_tree._finish(100, 10)(iter([unit])) for r in b.to_pylist()]
    monkeypatch.setattr(suffix_tree, "_SLICE_BYTES", 1000)
    sizes.clear()
    sliced = [r for b in suffix_tree._finish(100, 10)(iter([unit])) for r in b.to_pylist()]
    assert sliced == whole and len(sliced) == len(texts)
    # What earlier slices had is not sorted again with each slice.
    assert len(sizes) > 10 and sum(sizes) < 6 * len(data)


def test_suffix_tree_predicts_unseen_texts_better_than_words(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet")
    marked = docs.select("doc_id", "text", F.expr(suffix_tree.HELD_OUT).alias("held_out"))
    unseen = suffix_tree.scores(marked).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > unseen[1]


def test_suffix_tree_scores_follow_its_rule(spark, docs):
    """Against the rule written out for one context after another, with several ranges and units."""
    learned = [b"\n" + " ".join((r[1] or "").split()).lower().encode() + b"\n" for r in ROWS if r[0] not in (2, 8)]
    seen = {}
    for text in learned:
        for i in range(1, len(text)):
            for k in range(min(i, suffix_tree.DEPTH) + 1):
                seen.setdefault(text[i - k : i], Counter())[text[i]] += 1
    total = sum(seen[b""].values())
    known = {b"": [(seen[b""][x] + 0.5) / (total + 128) for x in range(256)]}
    suffix = lambda c: next(c[i:] for i in range(len(c) + 1) if c[i:] in known)
    for context in sorted(seen, key=len)[1:]:
        found, shorter = seen[context], known[suffix(context)]
        n, new = sum(found.values()), len(found)
        smooth = [(found[x] + new * shorter[x]) / (n + new) for x in range(256)]
        if n >= suffix_tree.LEAST_COUNT and n * sum(a * math.log(a / b) for a, b in zip(smooth, shorter)) >= suffix_tree.LEAST_GAIN:
            known[context] = smooth
    text = b"\n" + EDITED.encode() + b"\n"
    want = sum(math.log10(known[suffix(text[max(0, i - suffix_tree.DEPTH) : i])][text[i]]) for i in range(1, len(text)))
    marked = docs.selectExpr("doc_id", "text", "coalesce(doc_id, 0) in (2, 8) as held_out").union(spark.createDataFrame([(99, EDITED, True)], "a long, b string, c boolean"))
    got = {r.doc_id: r.score for r in suffix_tree.scores(marked.repartition(3)).collect()}
    assert got[99] == pytest.approx(want, abs=1e-3)


def test_suffix_tree_remembers_rare_contexts_however_large_the_corpus(spark):
    filler = spark.range(2000).select("id", F.lit(prose(1700)).alias("text"), F.lit(False).alias("held_out"))
    rare = spark.range(5000, 5061).select("id", F.lit("qzxjvkwyq").alias("text"), (F.col("id") == 5060).alias("held_out"))
    got = suffix_tree.scores(filler.union(rare).withColumnRenamed("id", "doc_id")).where("held_out").first()
    assert got.score > -8


def test_token_totals_follow_changes(spark, tmp_path):
    kind = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    old = spark.createDataFrame([(1, "a", "en", "v1", 5), (2, "a", None, "v1", 7), (3, "b", "en", "v1", 1)], kind)
    ledger = str(tmp_path / "ledger")
    assert token_totals.commit(token_totals.inserts(old), ledger, "1")
    assert not token_totals.commit(token_totals.inserts(old), ledger, "1")
    new = spark.createDataFrame([(1, "a", "en", "v1", 9)], kind)
    changes = token_totals.revisions(old.where("doc_id = 1"), new).unionByName(token_totals.deletes(old.where("doc_id = 3")))
    assert token_totals.commit(changes, ledger, "2")
    assert rows(token_totals.totals(spark, ledger)) == Counter({("a", "en", "v1", 1, 9): 1, ("a", None, "v1", 1, 7): 1})
