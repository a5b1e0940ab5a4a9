"""The quality classifier on texts made up for the test: prose as good ones, shouting and repetition as bad ones."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import text_quality

SCHEMA = "doc_id long, text string, score string, quality int, predicted int"
WORDS = [a + b + c for a in "bdfgklmnprst" for b in ("a", "e", "io", "ü") for c in ("", "n", "st", "ller")]


def made_up(i):
    rng = random.Random(i)
    words = rng.choices(WORDS, k=rng.randint(20, 90))
    if i % 4:
        return " ".join(words) + ".", 1
    return (" ".join(w.upper() + "!!" for w in words) if i % 8 else " ".join([words[0]] * 40 + words[:9])), 0


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, *made_up(i)) for i in range(600)]
    # Words get their vectors from all texts; those from 1000 on have no labels.
    unseen = [(i, made_up(i)[0], None) for i in range(1000, 1400)]
    rows += [(600, None, 0), (601, "", 0), (602, "word " * 40_000, 0), (602, "word " * 40_000, 0), (None, "no id", 1)]
    docs = spark.createDataFrame([(i, text, "clash", 7, 7) for i, text, _ in rows + unseen], SCHEMA)
    labels = spark.createDataFrame([(i, q, "clash") for i, _, q in rows] + [(3, None, "")], "doc_id long, quality int, text string")
    return text_quality.learn(docs, labels)


def test_unseen_texts_are_told_apart(spark, model):
    want = {i: made_up(i)[1] for i in range(1000, 1400)}
    docs = spark.createDataFrame([(i, made_up(i)[0], True) for i in want], "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in text_quality.scored(docs, model).collect()}
    assert set(got) == set(want)
    assert np.mean([got[i].predicted == q for i, q in want.items()]) > 0.97
    # Probabilities mean what they say: on average they meet the share of good texts.
    assert abs(np.mean([r.score for r in got.values()]) - 0.75) < 0.05


def test_odd_texts_get_a_score(spark, model):
    texts = [None, "", " \n\t", "x", "中文 ß", "a\x00b", "long " * 100_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    got = [r.score for r in text_quality.scored(docs, model).sort("doc_id").collect()]
    assert all(0 <= s <= 1 for s in got) and got[0] == got[1] == got[2] and got[-1] == got[-2]


def test_word_buckets_follow_the_words_alone():
    texts = ["the cat, the  dog", None, "", "dog!!", "Dog", "the"]
    words, first = text_quality.word_buckets(pa.array(texts))
    assert first.tolist() == [0, 5, 5, 5, 7, 8, 9]
    assert words[0] == words[3] == words[8] and words[4] == words[5] != words[7] and len(set(words.tolist())) == 6


def test_contexts_are_counted_over_all_batches():
    texts = pa.array(["a b", "b a c", None, "a"])
    whole = list(text_quality._gather([pa.record_batch({"text": texts})]))
    parts = [b for i in range(4) for b in text_quality._gather([pa.record_batch({"text": texts[i : i + 1]})])]
    assert pa.Table.from_batches(text_quality._add_up(parts)) == pa.Table.from_batches(whole)
    beside = {"a": "bbc", "b": "aa", "c": "a"}
    bucket = {w: int(text_quality.word_buckets(pa.array([w]))[0][0]) for w in beside}
    found = {r["bucket"]: np.frombuffer(r["contexts"], np.int64) for r in whole[0].to_pylist()}
    for word, near in beside.items():
        want = np.zeros(text_quality.DIMENSIONS)
        for w in near:
            np.add.at(want, text_quality._PLACES[bucket[w]], text_quality._SIGNS[bucket[w]])
        assert np.array_equal(found[bucket[word]], want)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string").selectExpr("*", "true as held_out")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = text_quality.learn(docs, none)
    assert [round(r.score, 6) for r in text_quality.scored(docs, model).collect()] == [0.5]
    model = text_quality.learn(docs.limit(0), none)
    assert text_quality.scored(docs.limit(0), model).count() == 0
