"""Policies over the rule ledger; the texts are made up."""

from tidewater.llm import quality

WORDS = [f"word{i}" for i in range(60)]
TEXTS = {
    1: " ".join(WORDS),
    2: " ".join(WORDS[:40]),
    3: " ".join(WORDS[:20] * 3),
    4: " ".join(WORDS[:10] * 3),
    5: " ".join(WORDS).upper(),
    6: None,
    7: "",
    8: " ".join(w + "$" for w in WORDS),
}


def docs(spark):
    return spark.createDataFrame([(i, t, f"kept {i}") for i, t in TEXTS.items()], "doc_id long, text string, ledger string")


def test_accepted_documents_keep_all_their_columns(spark):
    got = quality.accepted(docs(spark))
    assert got.columns == ["doc_id", "text", "ledger"]
    assert [tuple(r) for r in got.collect()] == [(1, TEXTS[1], "kept 1")]
    assert sorted(r["doc_id"] for r in quality.accepted(docs(spark), "base").collect()) == [1, 5, 8]


def test_what_each_rule_contributes(spark):
    rows = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.ablation(quality.ledger(docs(spark)), "base").collect()}
    assert rows == {"few_words": (4, 3), "repeated_windows": (2, 1)}


def test_symbols_are_counted(spark):
    found = quality.ledger(docs(spark)).select("doc_id", "ledger.n_symbols").collect()
    assert {r[0]: r[1] for r in found} == {i: (t or "").count("$") for i, t in TEXTS.items()}
