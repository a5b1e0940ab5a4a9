"""How text filters interact: what each one removes, in every order they can be applied in.

The filters a document fails make up its mask. From the mask alone follows what happens
to the document at each step of each order, so a mask is mapped to one big integer that
has a field for every outcome of every step. Adding up the integers of many documents
counts all outcomes at once; a field is wide enough never to run over into the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables

#: A: few words, B: few different words, C: many capitals, D: symbols, E: copy of an earlier document.
#: A filter's bit in a mask is its place here.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
#: Counts of documents stay far below the 64 bits of a field.
FIELD_BYTES = 8

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
#: Bytes that go on with a character of UTF-8; all others start one.
CONTINUATIONS = bytes(range(0x80, 0xC0))


def text_mask(text: bytes) -> int:
    """The bits of the filters A to D that a text in UTF-8 fails."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * capitals > 10 * len(text.translate(None, CONTINUATIONS)),
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(failed << bit for bit, failed in enumerate(fails))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(text.as_py() or "").encode("utf-8", "surrogatepass") for text in batch.column("text")]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "part": batch.column("part"),
            "text_id": pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary()),
            "mask": pa.array(map(text_mask, texts), pa.int32()),
        })


def masks(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, part, mask), one for each document; part is its lang, null as the empty string.

    A null text is an empty one. Of equal texts all but those with the smallest doc_id
    fail filter E; a null doc_id comes after all others, and rows that share a doc_id are
    no copies of each other.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"))
    marks = tables.checkpointed(rows.mapInArrow(_mark, "doc_id long, part string, text_id binary, mask int"))
    first = marks.groupBy("text_id").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("text_id", "first_text")
    # The document belongs to the key, so that a text with very many copies is spread over all tasks.
    found = marks.join(first, (F.col("text_id") == F.col("first_text")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    copy = F.when(F.col("first_text").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return found.select("doc_id", "part", F.col("mask").bitwiseOR(copy).alias("mask"))


@cache
def packed(mask: int, good: bool, toxic: bool) -> int:
    """What happens to one such document at every step of every order, as fields of one integer."""
    fields = []
    for order in ORDERS:
        gone = False
        for name in order:
            bit = 1 << FILTERS.index(name)
            fails = bool(mask & bit)
            removed = fails and not gone
            fields.append((not gone and not fails, removed, fails and gone, mask == bit, removed and good, removed and toxic))
            gone |= fails
    return int.from_bytes(np.array(fields, f"<u{FIELD_BYTES}").tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum of such integers: orders by steps by outcomes."""
    shape = len(ORDERS), len(FILTERS), len(OUTCOMES)
    return np.frombuffer(total.to_bytes(int(np.prod(shape)) * FIELD_BYTES, "little"), f"<i{FIELD_BYTES}").reshape(shape)


def _report(classes: pa.Table) -> pa.Table:
    rows = classes.to_pylist()
    counts = unpacked(sum(r["n"] * packed(r["mask"], r["good"], r["toxic"]) for r in rows))
    letters = np.array([list(order) for order in ORDERS])
    removed = counts[:, :, OUTCOMES.index("removed")]
    shapley = np.zeros_like(removed)
    for name in FILTERS:
        shapley[letters == name] = removed[letters == name].sum()
    steps = len(FILTERS)
    return pa.table({
        "part": pa.array([rows[0]["part"]] * letters.size, pa.string()),
        "filter_order": np.repeat(ORDERS, steps).tolist(),
        "step": np.tile(np.arange(1, steps + 1, dtype=np.int32), len(ORDERS)),
        **{name: counts[:, :, i].ravel() for i, name in enumerate(OUTCOMES)},
        "shapley": shapley.ravel(),
    })


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each part of the documents.

    Returns part, filter_order, step, kept (documents left after the step), removed (by
    this step), redundant (that fail the filter but were removed before), unique_fails
    (that fail no other filter), good_lost and toxic_lost (removed here and labelled so)
    and shapley (removed by the step's filter, added up over all orders). Without
    documents there are no rows. A document without labels is neither good nor toxic; of
    repeated labels one that says so is enough.
    """
    is_one = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
    marks = labels.groupBy("doc_id").agg(is_one("quality"), is_one("toxic"))
    known = lambda name, to: F.coalesce(name, F.lit(False)).alias(to)
    classes = masks(docs).join(marks, "doc_id", "left").groupBy("part", "mask", known("quality", "good"), known("toxic", "toxic"))
    # A part has few classes, at most 128, however many documents it has.
    counts = ", ".join(f"{name} long" for name in (*OUTCOMES, "shapley"))
    return classes.agg(F.count("*").alias("n")).groupBy("part").applyInArrow(_report, f"part string, filter_order string, step int, {counts}")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interactions of all filters over the whole ``documents`` table, by language."""
    return audit(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels"))
