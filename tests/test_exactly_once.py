"""Delivery that survives failures: transactions to a topic and the archive of topic records."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.sinks import archive, transactions

SCHEMA = "seq bigint, value string"


def visible(spark, topic):
    return sorted(map(tuple, transactions.delivered(spark, topic, SCHEMA).collect()))


def deliver(spark, work, broken=None):
    """Deliver what has landed; with ``broken``, a made-up failure stops the task that holds this row."""
    rows = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(f"{work}/in")
    value = F.when(F.col("seq") == F.lit(broken), F.raise_error(F.lit("made-up failure"))).otherwise(F.col("value"))
    query = transactions.deliver(rows.select("seq", value.alias("value")), f"{work}/topic", "levels", f"{work}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def land(spark, work, start, end):
    spark.range(start, end, 1, 2).select(F.col("id").alias("seq"), F.format_string("v%d", "id").alias("value")).write.mode("append").parquet(
        f"{work}/in"
    )


def test_a_failed_batch_is_delivered_once_after_a_restart(spark):
    work = tempfile.mkdtemp(prefix="tidewater-test-")
    land(spark, work, 0, 10)
    deliver(spark, work)
    assert visible(spark, f"{work}/topic") == [(i, f"v{i}") for i in range(10)]
    land(spark, work, 10, 20)
    with pytest.raises(Exception, match="made-up failure"):
        deliver(spark, work, broken=19)
    assert len(visible(spark, f"{work}/topic")) == 10
    deliver(spark, work)
    assert visible(spark, f"{work}/topic") == [(i, f"v{i}") for i in range(20)]


def test_a_batch_shown_before_a_failure_is_not_shown_again(spark):
    """The stream stops after the transaction, before it has noted the batch as done."""
    work = tempfile.mkdtemp(prefix="tidewater-test-")
    land(spark, work, 0, 10)
    deliver(spark, work)
    last = max(f for f in os.listdir(f"{work}/checkpoint/commits") if f.isdigit())
    for name in (last, f".{last}.crc"):
        os.remove(f"{work}/checkpoint/commits/{name}")
    files = len(os.listdir(f"{work}/topic/records"))
    deliver(spark, work)
    assert visible(spark, f"{work}/topic") == [(i, f"v{i}") for i in range(10)]
    assert len(os.listdir(f"{work}/topic/records")) == files


def test_batch_writes_are_known_by_their_number(spark):
    topic = f"{tempfile.mkdtemp(prefix='tidewater-test-')}/topic"
    assert visible(spark, topic) == []
    sink = transactions.delivery_sink(topic, "levels", lambda batch: batch.where("seq < 5"))
    rows = spark.createDataFrame([(1, "a"), (2, None), (9, "left out")], SCHEMA)
    for batch_id in (0, 0, 1):
        sink(rows, batch_id)
    sink(rows.limit(0), 2)
    got = [tuple(r) for r in transactions.delivered(spark, topic, SCHEMA).collect()]
    assert sorted(got, key=str) == [(1, "a"), (1, "a"), (2, None), (2, None)]


TOPIC_ROWS = [
    ("levels", p, o, None if o % 3 else f"k{o}", v, f"2026-01-01 0{o % 3}:59:59.999")
    for p in (0, 1)
    for o, v in enumerate(["", None, "a\nb\r\n\tc", "é é   中", "x" * 3000, '{"vc": null}', " ", *["y" * 200] * 30])
]


def test_archive_gives_every_record_back(spark, monkeypatch):
    monkeypatch.setattr(archive, "RUN_OFFSETS", 20)
    schema = "topic string, partition int, offset bigint, key string, value string, timestamp string"
    rows = spark.createDataFrame(TOPIC_ROWS, schema).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    out = tempfile.mkdtemp(prefix="tidewater-test-")
    sink = archive.archive_sink(out)
    for batch_id, part in ((0, "offset < 15"), (0, "offset < 15"), (1, "offset >= 15")):  # the second time as a retry
        sink(rows.where(part), batch_id)
    got = archive.archived(spark, out).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(r[:3] for r in TOPIC_ROWS)
    want = {r[:3]: (*r[3:5], f"{r[5][:10]}--{r[5][11:13]}") for r in TOPIC_ROWS}
    assert {tuple(r)[:3]: tuple(r)[3:6] for r in got} == want
    files = {}
    for r in got:
        files.setdefault((r.bucket, r.file_name), []).append(len((r.record_value or "").encode()))
        assert r.file_name.startswith("archive") and r.file_name.endswith(".log")
    assert all(sum(sizes) - max(sizes) <= 1024 for sizes in files.values())
    assert max(map(len, files.values())) > 3
