"""Structured Streaming jobs: sources, stateful operators and restartable sinks.

Every job checkpoints its progress (and state) under a caller-given folder, so a
stopped job restarts where it left off: file sinks commit through their
``_spark_metadata`` log, and ``foreachBatch`` sinks write each micro-batch to a
folder named by its batch id with overwrite, so a retried batch replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.time import utc_hour_bucket
from tidewater.operators import parse
from tidewater.operators.readings import unique_deliveries
from tidewater.operators.text import running_counts_from_totals, word_counts, words
from tidewater.operators.segments import plan_segments, running_max_before
from tidewater.operators.watermarks import tag_windows
from tidewater.session import use_rocksdb_state, use_utc
from tidewater.sinks.files import move_folders
from tidewater.streaming import keyed_state
from tidewater.streaming.versions import SeenNumbers, Versions, outside

READINGS_SCHEMA = "seq bigint, id string, ts bigint, vc int, proc_time timestamp"


def landing_stream(
    spark: SparkSession, landing: str, schema: str, max_files: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """New files of a landing folder as an unbounded stream, oldest first.

    A micro-batch takes all new files, or ``max_files`` at most. Keyed results skip rows that
    come behind their key's last one, so they need a limit that keeps arrival order."""
    files = spark.readStream.format(fmt).schema(schema)
    return (files.option("maxFilesPerTrigger", max_files) if max_files else files).load(landing)


def text_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Lines of text files as a stream (``value``), one record per line; ``max_files`` as for a landing folder."""
    files = spark.readStream.option("lineSep", "\n")
    return (files.option("maxFilesPerTrigger", max_files) if max_files else files).text(path)


def run(
    df: DataFrame,
    checkpoint: str,
    sink: Callable | None = None,
    path: str | None = None,
    fmt: str = "parquet",
    mode: str = "append",
    partition_by: list[str] | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start ``df`` into a file sink at ``path`` or a ``foreachBatch`` ``sink``.

    With ``available_now`` the query processes what is there and stops (a bounded
    run); otherwise it runs with a processing-time ``interval``."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        w = w.format(fmt).option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval or "10 seconds")
    return w.start()


def run_to_end(*args, **kwargs) -> None:
    """Run a bounded stream to the end of its input."""
    q = run(*args, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Tables kept by a stream ---------------------------------------------------------


def running_words_sink(out_dir: str, line: str = "value") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that stores, for every word occurrence, the word's count so far under
    ``out_dir/counts``.

    A batch counts its words first, so a frequent word reaches the totals as one number for each
    task. The totals after each batch are kept under ``out_dir/totals``; the next batch goes on
    from there, and a retried one replaces what it wrote."""
    versions = Versions(f"{out_dir}/totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = word_counts(batch, line)
        before = versions.before(batch.sparkSession, batch_id)
        if before is None:
            before = counts.limit(0)
        counts = counts.join(before.withColumnRenamed("n", "before"), "word", "full").na.fill(0, ["n", "before"]).persist()
        running = running_counts_from_totals(counts.where(F.col("n") > 0))
        running.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")
        versions.write(counts.select("word", (F.col("n") + F.col("before")).alias("n")), batch_id)
        counts.unpersist()

    return write


def newest_readings_sink(out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that keeps a table of every sensor's newest reading: the largest ``ts``,
    then the largest ``seq``, then the one with ``preferred`` true.

    Each batch writes the whole table anew under its batch id, from the version before and its
    own newest readings, so late readings, copies and retries change nothing.
    ``newest_readings`` reads the current version."""
    versions = Versions(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("vc").isNotNull()).select("id", "ts", "seq", "preferred", "vc")
        before = versions.before(batch.sparkSession, batch_id)
        if before is not None:
            rows = rows.unionByName(before)
        newest = rows.groupBy("id").agg(F.max(F.struct("ts", "seq", "preferred", "vc")).alias("_r"))
        versions.write(newest.select("id", "_r.*"), batch_id)

    return write


def newest_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current version of the table that ``newest_readings_sink`` keeps."""
    versions = spark.read.parquet(out_dir)
    current = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(current)).select("id", "ts", "vc", "seq")


def event_timers(readings: DataFrame, deadline_ms: int = 5000, delay: str = "2 seconds") -> DataFrame:
    """Per-key event-time timers on a readings stream, one row per firing; rows
    behind the watermark are dropped by the engine."""
    use_rocksdb_state(readings.sparkSession)
    timed = (
        readings.where(F.col("vc").isNotNull())
        .withColumn("event_time", F.timestamp_seconds("ts"))
        .withWatermark("event_time", delay)
        .select("id", "event_time")
    )
    processor = keyed_state.EventTimer(deadline_ms)
    return timed.groupBy("id").transformWithStateInPandas(
        processor, keyed_state.EventTimer.SCHEMA, "append", "EventTime"
    )


# Engine-native windows -------------------------------------------------------------


def native_event_windows(readings: DataFrame, size: str = "10 seconds", delay: str = "3 seconds") -> DataFrame:
    """Event-time windows with the engine's watermark; a window is emitted once
    the watermark passes its end, and rows behind it are dropped."""
    return (
        readings.where(F.col("vc").isNotNull())
        .withColumn("event_time", F.timestamp_seconds("ts"))
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["seq"])
        .groupBy("id", F.window("event_time", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("sum_vc"))
        .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "sum_vc")
    )


def native_sessions(readings: DataFrame, gap: str = "3 seconds", delay: str = "3 seconds") -> DataFrame:
    """Per-key gap sessions closed by the engine's watermark."""
    return (
        readings.where(F.col("vc").isNotNull())
        .withColumn("event_time", F.timestamp_seconds("ts"))
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["seq"])
        .groupBy("id", F.session_window("event_time", gap).alias("s"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "n")
    )


def live_windows_sink(out_dir: str, size: str = "10 seconds") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that counts each key's readings in windows of wall-clock processing
    time, the time at which the batch runs. ``added_up`` gives the counts so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        windows = batch.where(F.col("vc").isNotNull()).groupBy("id", F.window(F.current_timestamp(), size).alias("w"))
        counts = windows.agg(F.count(F.lit(1)).alias("n"))
        counts.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def words_per_window(lines: DataFrame, time_col: str = "arrived_at", size: str = "1 minute") -> DataFrame:
    """Word counts per tumbling window of arrival time."""
    return (
        words(lines, "line", keep=(time_col,))
        .groupBy(F.window(time_col, size).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n")
    )


def window_words_sink(out_dir: str, size: str = "1 minute") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that stores each batch's own word counts under its batch id.

    No state is kept, so a line counts however late it arrives; ``added_up`` gives the
    counts so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        words_per_window(batch, size=size).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def added_up(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The sums of ``n`` over all stored batches."""
    return spark.read.parquet(out_dir).groupBy(*keys).agg(F.sum("n").alias("n"))


# Side outputs -----------------------------------------------------------------------


def late_split_sink(
    out_dir: str, size: int = 10, delay: int = 3, lateness: int = 2
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that splits readings into those kept for their window
    and a side output of those too late, by the table rule of
    :mod:`tidewater.operators.watermarks`.

    ``prev_max`` of a reading is the greater of the high-water mark stored with
    the previous batch and the running maximum of earlier rows in this batch. The
    batch's outputs and its new mark are written under its batch id with
    overwrite, so a retried batch replaces them."""
    marks = Versions(f"{out_dir}/marks")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = marks.before(spark, batch_id)
        mark = before.first()[0] if before is not None else None
        b = batch.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
        segments = plan_segments(b, "seq")
        b = running_max_before(b, "seq", "ts", "_in_batch", segments)
        b = b.withColumn("prev_max", F.greatest(F.col("_in_batch"), F.lit(mark).cast("bigint")))
        t = tag_windows(b, size, delay, lateness).withColumn("window_start", F.timestamp_seconds("_ws")).persist()
        cols = ["seq", "id", "ts", "vc", "window_start"]
        t.where(~F.col("late")).select(*cols).write.mode("overwrite").parquet(f"{out_dir}/kept/batch_id={batch_id}")
        t.where(F.col("late")).select(*cols).write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}")
        new_mark = t.agg(F.max("ts")).first()[0]
        t.unpersist()
        high = max((x for x in (mark, new_mark) if x is not None), default=None)
        marks.write(spark.createDataFrame([(high,)], "mark bigint"), batch_id)

    return write


def ingest_lines_sink(out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink of the line parser: valid readings to
    ``out_dir/readings`` and invalid lines with their reason to
    ``out_dir/quarantine``, each under the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        c = parse.classify_lines(batch).persist()
        c.where(F.col("outcome") == parse.OUTCOME_OK).select("seq", "id", "ts", "vc").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/readings/batch_id={batch_id}")
        c.where(F.col("outcome") != parse.OUTCOME_OK).select(
            "seq", "line", F.col("outcome").alias("reason")
        ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        c.unpersist()

    return write


def ingest_topic_sink(out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink of the topic parser: accepted readings and rejected
    records (with partition and offset), each under the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse.parse_json_readings(batch, "value")
        good.write.mode("overwrite").parquet(f"{out_dir}/readings/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    return write


def once_each(write: Callable[[DataFrame, int], None], seen_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that passes every ``seq`` to ``write`` once, however late a row or its copy arrives.

    The ``seq`` values passed on so far are kept as ranges. Rows above all of them are new; only
    the others are looked up. A batch reads the ranges that earlier ones left, so a retried batch
    ignores its own."""
    numbers = SeenNumbers(seen_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        unique = fresh = unique_deliveries(batch).persist()
        seen = numbers.before(batch.sparkSession, batch_id)
        if seen is not None:
            # Files whose ranges all end before the batch's first number are not read.
            seen = seen.where(F.col("high") >= F.lit(unique.agg(F.min("seq")).first()[0]))
            mark = seen.agg(F.max("high")).first()[0]
            if mark is not None:
                behind = F.col("seq") <= mark
                fresh = unique.where(~behind).unionByName(outside(unique.where(behind), seen)).persist()
        write(fresh, batch_id)
        numbers.add(fresh, batch_id)
        fresh.unpersist()
        unique.unpersist()

    return sink


def hour_folders_sink(out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink for raw lines as text files in ``out_dir/<yyyy-MM-dd--HH>/<batch id>``,
    by UTC hour of arrival. ``hour_folders`` reads them back.

    A batch is written whole to a working folder and its hours are then moved to their places. A
    retry finds the hours that were moved before in place and moves the others."""

    def write(batch: DataFrame, batch_id: int) -> None:
        working = f"{out_dir}/_working/{batch_id}"
        hour_folder_lines(batch).write.mode("overwrite").partitionBy("bucket").text(working)
        move_folders(batch.sparkSession, working, out_dir, str(batch_id))

    return write


def hour_folders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that ``hour_folders_sink`` wrote, with the name of their hour's folder."""
    lines = spark.read.option("lineSep", "\n").text(f"{out_dir}/[0-9]*/*")
    hour = F.element_at(F.split("_metadata.file_path", "/"), -3)
    return lines.select(hour.alias("bucket"), F.col("value").alias("line"))


def hour_folder_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with their UTC arrival-hour folder, for the hourly text sink."""
    use_utc(lines.sparkSession)
    return lines.select(F.col("line").alias("value"), utc_hour_bucket(F.col("arrived_at")).alias("bucket"))
