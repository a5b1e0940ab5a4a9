"""Time windows, session windows, gaps and per-window summaries.

Tumbling and sliding windows are Spark's ``window`` grouping after copies are
removed; the aggregates are partial-then-final, so a hot key adds no skew.
Sessions and silence gaps need each key's readings in time order; like the keyed
running operators they run on time segments (see
:mod:`tidewater.operators.segments`) so a hot key is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import floor_to, utc_day
from tidewater.operators.readings import readings, with_level
from tidewater.operators.segments import (
    SEGMENT,
    UNBOUNDED,
    across_segments,
    drop_copies,
    layout,
    plan_segments,
    segment_window,
)


def _bounds(df: DataFrame, window_col: str = "window") -> DataFrame:
    return df.withColumn("window_start", F.col(f"{window_col}.start")).withColumn(
        "window_end", F.col(f"{window_col}.end")
    )


def tumbling_counts(df: DataFrame, time_col: str = "proc_time", size: str = "10 seconds") -> DataFrame:
    """Readings per key in tumbling windows of ``time_col``; empty windows give no row."""
    g = readings(df).groupBy("id", F.window(time_col, size).alias("window")).agg(F.count(F.lit(1)).alias("n"))
    return _bounds(g).select("id", "window_start", "window_end", "n")


def tumbling_sums(df: DataFrame, time_col: str = "proc_time", size: str = "10 seconds") -> DataFrame:
    """64-bit level sum per key in tumbling windows of ``time_col``."""
    g = readings(df).groupBy("id", F.window(time_col, size).alias("window")).agg(
        F.sum(F.col("vc").cast("bigint")).alias("sum_vc")
    )
    return _bounds(g).select("id", "window_start", "window_end", "sum_vc")


def window_fold(df: DataFrame, time_col: str = "proc_time", size: str = "10 seconds") -> DataFrame:
    """Fold each key's window in arrival order: ids joined by ``_``, the first
    reading's ts and the last reading's level. Each part is an order-insensitive
    aggregate (``min_by``/``max_by`` on the arrival order), so it combines
    partially like any other aggregate."""
    g = readings(df).groupBy("id", F.window(time_col, size).alias("window")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("ts", "seq").alias("first_ts"),
        F.max_by("vc", "seq").alias("last_vc"),
    )
    return _bounds(g).select(
        "id",
        "window_start",
        "window_end",
        F.array_join(F.array_repeat(F.col("id"), F.col("_n").cast("int")), "_").alias("joined_ids"),
        "first_ts",
        "last_vc",
    )


def sliding_counts(df: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Readings per key in overlapping event-time windows; nothing is dropped."""
    r = readings(df).withColumn("event_time", F.timestamp_seconds("ts"))
    g = r.groupBy("id", F.window("event_time", size, slide).alias("window")).agg(F.count(F.lit(1)).alias("n"))
    return _bounds(g).select("id", "window_start", "window_end", "n")


def hourly_summary(df: DataFrame) -> DataFrame:
    """Per key and event-time UTC hour: readings, lowest, highest and mean level
    (the mean from an exact 64-bit sum)."""
    r = readings(df).withColumn("_h", floor_to(F.col("ts"), 3600))
    return r.groupBy("id", "_h").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"),
        (F.sum(F.col("vc").cast("bigint")) / F.count(F.lit(1))).alias("avg_vc"),
    ).select("id", F.timestamp_seconds("_h").alias("hour_start"), "n", "min_vc", "max_vc", "avg_vc")


def level_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile level per key and UTC day.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a hot
    key is combined from partial summaries; rank error is about 1/accuracy."""
    r = readings(df).withColumn("day", utc_day(F.col("ts")))
    q = r.groupBy("id", "day").agg(F.percentile_approx("vc", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select(
        "id", "day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def distinct_sensors_per_hour(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys reporting per event-time UTC hour (HyperLogLog++).

    Distinct counting ignores copies, so no copy removal (and no shuffle on the
    order column) is needed."""
    r = with_level(df).withColumn("_h", floor_to(F.col("ts"), 3600))
    g = r.groupBy("_h").agg(F.approx_count_distinct("id", rsd).alias("n_sensors_est"))
    return g.select(F.timestamp_seconds("_h").alias("hour_start"), "n_sensors_est")


def _previous_in_time(df: DataFrame, key: str, ts: str, order: str | None):
    """Rows laid out by (key, time segment) with ``_prev``: the key's previous ``ts``."""
    segments = plan_segments(df, ts)
    laid = layout(df, [key], segments)
    sort = [ts] + ([order] if order else [])
    d = drop_copies(laid, [key], sort) if order else laid
    w = segment_window([key], sort)
    d = d.withColumn("_prev_in", F.lag(ts).over(w))
    seg_max = d.groupBy(key, SEGMENT).agg(F.max(ts).alias("_mx"))
    before = seg_max.select(key, SEGMENT, F.lag("_mx").over(across_segments([key])).alias("_prev_seg"))
    d = d.join(before, [key, SEGMENT], "inner").withColumn("_prev", F.coalesce("_prev_in", "_prev_seg"))
    return d.drop("_prev_in", "_prev_seg"), w


def sessions(df: DataFrame, gap: int = 3, key: str = "id", ts: str = "ts", order: str = "seq") -> DataFrame:
    """Event-time sessions per key: sorted by time, neighbours at most ``gap``
    seconds apart share a session. Ends are the last reading plus ``gap``."""
    r = with_level(df).select(key, ts, order)
    d, w = _previous_in_time(r, key, ts, order)
    d = d.withColumn("_new", F.col("_prev").isNull() | (F.col(ts) - F.col("_prev") > F.lit(gap)))
    start_mark = F.when(F.col("_new"), F.col(ts))
    d = d.withColumn("_start_in", F.max(start_mark).over(w.rowsBetween(UNBOUNDED, Window.currentRow)))
    seg_start = d.groupBy(key, SEGMENT).agg(F.max(start_mark).alias("_ms"))
    carried = seg_start.select(
        key,
        SEGMENT,
        F.max("_ms").over(across_segments([key]).rowsBetween(UNBOUNDED, -1)).alias("_start_before"),
    )
    d = d.join(carried, [key, SEGMENT], "inner").withColumn(
        "_start", F.coalesce("_start_in", "_start_before")
    )
    g = d.groupBy(key, "_start").agg(F.max(ts).alias("_end"), F.count(F.lit(1)).alias("n"))
    return g.select(
        key,
        F.timestamp_seconds("_start").alias("session_start"),
        F.timestamp_seconds(F.col("_end") + F.lit(gap)).alias("session_end"),
        "n",
    )


def silence_gaps(df: DataFrame, timeout: int = 300, key: str = "id", ts: str = "ts") -> DataFrame:
    """Stretches of more than ``timeout`` seconds between a key's neighbouring
    distinct event times. Copies and equal times give a zero gap, so no copy
    removal is needed."""
    r = with_level(df).select(key, ts)
    d, _ = _previous_in_time(r, key, ts, None)
    gap = F.col(ts) - F.col("_prev")
    return d.where(gap > F.lit(timeout)).select(
        key,
        F.timestamp_seconds("_prev").alias("silent_from"),
        F.timestamp_seconds(ts).alias("silent_until"),
        gap.alias("gap_s"),
    )
