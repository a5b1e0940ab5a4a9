"""Audits of filters and sources against plain versions of their rules, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from tidewater.llm import filter_audit, source_divergence

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "ü", "ONE")]
SCHEMA = "doc_id long, text string, lang string, source string, part int, n long, mask string"


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def made_up_documents():
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.choice((3, 40, 120))), rng.choice(("en", "de", None)), rng.choice(("a", "b", "c", None))) for i in range(90)]
    distinct = " ".join(f"w{i}" for i in range(150))
    rows += [(200 + i, distinct + "!" * (i % 2), rng.choice(("en", "de")), "a") for i in range(12)]
    return rows + [
        (300, None, "en", "a"), (301, "", None, None), (302, None, "", "d"), (303, distinct + " # ", "fr", "a"), (303, distinct, "fr", "a"),
        (None, distinct, "fr", "b"), (304, "word word " * 30_000, "en", "b"), (305, "Ä ß 中文 ", "fr", "b"), (306, "A\x0bB\x1cC", "xx", "a"),
    ]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "clash") for r in rows], SCHEMA)


def test_every_step_of_every_order_is_counted(spark):
    rows = made_up_documents()
    labels = [(i, i % 3 % 2, int(i % 7 == 0)) for i in range(0, 310, 2)] + [(4, 1, 1), (4, None, 0), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    failed = []
    for i, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        order = float("inf") if i is None else i
        copy = any((t or "") == text and (float("inf") if j is None else j) < order for j, t, *_ in rows)
        tests = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": copy,
        }
        failed.append((lang or "", {f for f, fails in tests.items() if fails}, i in good, i in toxic))
    assert {f for _, fails, *_ in failed for f in fails} == set("ABCDE")
    want, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, *_ in failed}:
            left = [d for d in failed if d[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[part, f] += len(out)
                want[part, order, step] = [
                    len(left), len(out), sum(f in d[1] for d in gone), sum(d[1] == {f} for d in failed if d[0] == part),
                    sum(d[2] for d in out), sum(d[3] for d in out),
                ]
                gone += out
    found = filter_audit.audit(frame(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == ["part", "filter_order", "step", *filter_audit.OUTCOMES, "shapley"]
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in found.collect()}
    assert got == {key: [*counts, shapley[key[0], key[1][key[2] - 1]]] for key, counts in want.items()}


def test_fields_hold_very_large_counts():
    many = (1 << 62) + 3
    counts = filter_audit.unpacked(many * filter_audit.packed(0b00011, True, False))
    assert counts.max() == many and counts.min() == 0
    assert counts[0].tolist() == [[0, many, 0, 0, many, 0], [0, 0, many, 0, 0, 0]] + [[0] * 6] * 3


def divergences_of(rows):
    count, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        count[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= 10}
        sources = [s for ln, s in count if ln == lang]
        every = sum((count[lang, s] for s in sources), Counter())
        n = {s: sum(count[lang, s][t] for t in kept) for s in sources}
        share = lambda c, total: 1 + 10**9 * (c + 2) // (total + 2 * len(kept))
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            p = {t: share(count[lang, s][t], n[s]) for t in kept}
            pairs = [(-sum(far(p[t], share(count[lang, o][t], n[o])) for t in kept), o.encode()) for o in sources if o != s]
            q = {t: share(every[t], sum(n.values())) for t in kept}
            terms = [(-far(p[t], q[t]), t.encode()) for t in kept if count[lang, s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


def test_divergences_between_sources(spark, monkeypatch):
    rows = made_up_documents()
    want = sorted(divergences_of(rows))
    assert {r[2] for r in want} == {"pair", "term"} and any(r[4] == 0 for r in want)
    found = source_divergence.divergences(frame(spark, rows))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == want
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", 40)
    assert sorted(map(tuple, source_divergence.divergences(frame(spark, rows)).collect())) == want


def test_shares_do_not_overflow():
    counts = source_divergence.np.array([0, 5, 3 * 10**14])
    total = 4 * 10**14 + 7
    assert source_divergence._shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 2) // total for c in counts]


def test_audits_of_nothing(spark):
    nothing = frame(spark, [])
    assert filter_audit.audit(nothing, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert source_divergence.divergences(nothing).count() == 0
