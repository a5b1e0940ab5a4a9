import os
import tempfile

from pyspark.sql import functions as F

from tidewater.sinks.files import write_result
from tidewater.sinks.jdbc import with_retries
from tidewater.sinks.topics import publish, unique_messages
from tidewater.sources.generator import sequence_table


def test_sequence_table(spark):
    rows = [r.value for r in sequence_table(spark, 10).collect()]
    assert sorted(rows, key=lambda s: int(s.split()[-1])) == [f"Number: {i}" for i in range(10)]


def test_result_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tidewater-test-"), "t")
    df = sequence_table(spark, 1000)
    write_result(df, out)
    back = spark.read.parquet(out)
    assert back.count() == 1000 and back.distinct().count() == 1000


def test_jdbc_sink_retries_a_failed_batch(spark):
    calls = []

    def flaky(batch):
        calls.append(batch.count())
        if len(calls) < 4:
            raise RuntimeError("connection refused")  # a made-up failure for the test

    with_retries(flaky, retries=3, wait_s=0)(spark.range(5).withColumn("id", F.col("id")), 0)
    assert calls == [5, 5, 5, 5]


def test_jdbc_sink_gives_up_after_retries(spark):
    def broken(batch):
        raise RuntimeError("down")  # a made-up failure for the test

    try:
        with_retries(broken, retries=3, wait_s=0)(spark.range(1), 0)
    except RuntimeError:
        return
    raise AssertionError("the failure was not raised")


def test_published_records_survive_a_restart_once(spark):
    """A folder stands in for the topic; row 2 is delivered again after the restart."""
    work = tempfile.mkdtemp(prefix="tidewater-test-")
    for start, end in ((0, 3), (2, 6)):
        rows = spark.range(start, end).select(F.col("id").alias("seq"), F.format_string("v%d", "id").alias("value"))
        rows.write.mode("append").parquet(f"{work}/in")
        messages = spark.readStream.schema("seq bigint, value string").parquet(f"{work}/in")
        query = publish(messages, "levels", f"{work}/checkpoint", {"path": f"{work}/topic"}, fmt="parquet")
        query.processAllAvailable()
        query.stop()
    got = unique_messages(spark.read.parquet(f"{work}/topic")).orderBy("seq").collect()
    assert [(r.seq, r.value) for r in got] == [(i, f"v{i}") for i in range(6)]
