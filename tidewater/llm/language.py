"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training adds up n-gram counts by language over all labelled texts. The model is one
matrix of log probabilities, languages by buckets, whose size does not depend on the
data; every task gets it and scores whole batches of texts in numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables, utf8

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
UNKNOWN = "und"
HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 4) = 2"
SLICE_BYTES = 1 << 20


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all texts, text after text, and where each text starts."""
    points = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    sizes = np.array([len(p) for p in points], dtype=np.int64)
    starts = np.append(0, np.cumsum(sizes))[:-1]
    data = np.concatenate(points).astype(np.uint64)
    out = np.zeros((len(data), len(SIZES)), dtype=np.int32)
    key = np.zeros(len(data), dtype=np.uint64)
    for i, n in enumerate(range(1, max(SIZES) + 1)):
        # An n-gram is filed under its last character; at a text's start it may reach into the one before.
        key = np.append(np.uint64(0), key[:-1]) * np.uint64(0x9E3779B97F4A7C15) + data + np.uint64(n)
        if n in SIZES:
            out[:, SIZES.index(n)] = (key * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKETS.bit_length() + 1)
            for back in range(n - 1):
                out[starts + back, SIZES.index(n)] = out[starts, 0]
    return out.ravel(), starts * len(SIZES)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + 1, dtype=np.int64))
    for batch in utf8.slices(batches, "text", SLICE_BYTES):
        by_lang = defaultdict(list)
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            by_lang[lang].append(text)
        for lang, texts in by_lang.items():
            counts[lang][:BUCKETS] += np.bincount(grams(texts)[0], minlength=BUCKETS)
            counts[lang][BUCKETS] += len(texts)
    for lang, found in counts.items():
        there = np.flatnonzero(found)
        yield pa.record_batch({"lang": pa.array([lang] * len(there), pa.string()), "bucket": there.astype(np.int32), "n": found[there]})


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their log priors and the matrix of log probabilities, from columns text and lang.

    Rows without a text or a lang teach nothing.
    """
    known = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    rows = known.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(rows.column("lang").to_pylist()))
    counts = np.zeros((len(langs), BUCKETS + 1))
    row = np.searchsorted(np.array(langs, dtype=object), np.array(rows.column("lang").to_pylist(), dtype=object)) if langs else []
    counts[row, rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    priors = np.log(counts[:, BUCKETS] / max(1, counts[:, BUCKETS].sum()))
    smooth = counts[:, :BUCKETS] + 0.1
    return langs, priors, np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` (doc_id, held_out, text) with lang_pred and score in place of the text.

    ``score`` is the probability of the language predicted. A text that is null or has
    no letter is ``und`` with score 0, as is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, priors, weights = shared.value
        for batch in utf8.slices(batches, "text", SLICE_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if langs:
                buckets, starts = grams(texts)
                sums = np.stack([np.add.reduceat(w[buckets], starts, dtype=np.float64) for w in weights], axis=1) + priors
                best = sums.argmax(axis=1)
                score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                readable = np.array([has_letter(t) for t in texts])
                lang = [langs[b] if ok else UNKNOWN for b, ok in zip(best, readable)]
                score = np.where(readable, score, 0.0)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "lang_pred": pa.array(lang, pa.string()), "score": score,
            })

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each of all ``documents``, learned from the labels of three quarters of them."""
    docs = tables.read(spark, data_dir, "documents")
    marked = docs.select("doc_id", "text", "lang", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"))
    return predict(marked, train(marked.where("not held_out")))
