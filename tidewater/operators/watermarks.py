"""Watermarks, lateness and event-time timers on tables.

A stream's watermark is assigned before the stream is keyed, so it spans all keys:
with readings in arrival order, the watermark a reading meets is the largest event
time among all earlier readings (``prev_max``) minus the disorder tolerance. That
running maximum is one segmented scan over the arrival order (see
:mod:`tidewater.operators.segments`); everything else here is window arithmetic on
it, so a table gives the same, deterministic answer a stream would.

Rules (times in epoch seconds, windows half-open and aligned to the epoch):

* a reading is out of order when ``ts < prev_max``;
* it is behind a watermark with tolerance ``delay`` when ``ts < prev_max - delay``;
* it is late for its window, and dropped, when
  ``prev_max - delay >= window_end + lateness``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import floor_to, utc_day
from tidewater.operators.readings import with_level
from tidewater.operators.segments import (
    SEGMENT,
    UNBOUNDED,
    Segments,
    bounded_broadcast,
    plan_segments,
    running_max_before,
)


def with_prev_max(
    df: DataFrame,
    columns: tuple[str, ...] = ("seq", "id", "ts", "vc"),
    order: str = "seq",
    ts: str = "ts",
    value: str = "vc",
    segments: Segments | None = None,
) -> DataFrame:
    """Unique readings (``columns``) with ``prev_max``: the largest ``ts`` among
    readings of any key that arrived earlier (null for the first)."""
    r = with_level(df, value).select(*columns)
    segments = segments or plan_segments(r, order)
    return running_max_before(r, order, ts, "prev_max", segments)


def is_late(prev_max: Column, end: Column, delay: int, lateness: int = 0) -> Column:
    """True when the watermark has passed ``end + lateness``; false for the first row."""
    return F.coalesce(prev_max - F.lit(delay) >= end + F.lit(lateness), F.lit(False))


def out_of_order_flags(df: DataFrame) -> DataFrame:
    p = with_prev_max(df)
    return p.select(
        "seq", "id", "ts", "prev_max", F.coalesce(F.col("ts") < F.col("prev_max"), F.lit(False)).alias("out_of_order")
    )


def watermark_marks(df: DataFrame, delay: int = 3) -> DataFrame:
    p = with_prev_max(df)
    wm = F.col("prev_max") - F.lit(delay)
    return p.select("seq", "id", "ts", wm.alias("watermark"), F.coalesce(F.col("ts") < wm, F.lit(False)).alias("behind"))


def tag_windows(df: DataFrame, size: int, delay: int, lateness: int = 0, ts: str = "ts") -> DataFrame:
    """Add ``window_start``, ``window_end`` (epoch seconds) and ``late`` to rows
    carrying ``prev_max``."""
    start = floor_to(F.col(ts), size)
    return (
        df.withColumn("_ws", start)
        .withColumn("_we", start + F.lit(size))
        .withColumn("late", is_late(F.col("prev_max"), F.col("_we"), delay, lateness))
    )


def windowed(df: DataFrame, size: int, delay: int, lateness: int = 0) -> tuple[DataFrame, Segments]:
    """Unique readings with their windows, and the segments in which they lie."""
    segments = plan_segments(with_level(df), "seq")
    return tag_windows(with_prev_max(df, segments=segments), size, delay, lateness), segments


def by_window(df: DataFrame, segments: Segments, start: str = "_ws") -> DataFrame:
    """Bring each key's window to one partition, of which there are as many as segments.

    Without a number, Spark would merge them by compressed size, and a task's windows would grow with the table."""
    return df.repartition(segments.segments, "id", start)


def event_window_counts(df: DataFrame, size: int = 5, delay: int = 0) -> DataFrame:
    """Readings per key and event-time window, without readings that came after
    their window closed. End of input closes every window."""
    t, segments = windowed(df, size, delay)
    return by_window(t.where(~F.col("late")), segments).groupBy("id", "_ws").agg(F.count(F.lit(1)).alias("n")).select(
        "id",
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + F.lit(size)).alias("window_end"),
        "n",
    )


def event_window_collect(df: DataFrame, size: int = 10, delay: int = 3) -> DataFrame:
    """Each key's kept readings per event-time window, as (seq, ts, vc) by seq."""
    t, segments = windowed(df, size, delay)
    return by_window(t.where(~F.col("late")), segments).groupBy("id", "_ws").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("seq", "ts", "vc"))).alias("readings"),
    ).select(
        "id",
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + F.lit(size)).alias("window_end"),
        "n",
        "readings",
    )


def split_late(
    df: DataFrame, size: int = 10, delay: int = 3, lateness: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Readings kept for their window, and the side output of readings too late
    even with the allowed lateness. Both carry ``window_start`` as a timestamp."""
    t, segments = windowed(df, size, delay, lateness)
    t = t.withColumn("window_start", F.timestamp_seconds("_ws"))
    kept = by_window(t.where(~F.col("late")).select("seq", "id", "ts", "vc", "window_start"), segments, "window_start")
    late = t.where(F.col("late")).select("seq", "id", "ts", "vc", "window_start")
    return kept, late


def window_results(kept: DataFrame, size: int = 10) -> DataFrame:
    """On-time window results of kept readings: count and level sum per key and window."""
    return kept.groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("sum_vc")
    ).withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size} SECONDS"))


def window_corrections(df: DataFrame, out_dir: str, size: int = 10, delay: int = 3) -> DataFrame:
    """Windows whose published count and level sum missed late readings, with the complete values.

    Writes the results as published to ``out_dir/results``, a table with a folder for each day,
    and then replaces the days that hold a corrected window; their other windows keep their values."""
    level, on_time = F.col("vc").cast("bigint"), ~F.col("late")
    t, segments = windowed(df, size, delay)
    complete = by_window(t, segments).groupBy("id", "_ws").agg(
        F.count(F.when(on_time, 1)).alias("published_n"),
        F.sum(F.when(on_time, level)).alias("published_sum"),
        F.count(F.lit(1)).alias("full_n"),
        F.sum(level).alias("full_sum"),
    )
    complete = complete.select(
        "id",
        F.timestamp_seconds("_ws").alias("window_start"),
        "published_n", "published_sum", "full_n", "full_sum",
        utc_day(F.col("_ws")).alias("day"),
    )
    complete.write.parquet(f"{out_dir}/windows")
    stored = df.sparkSession.read.parquet(f"{out_dir}/windows")

    def results(windows: DataFrame, kind: str) -> DataFrame:
        return windows.select("id", "window_start", F.col(f"{kind}_n").alias("n"), F.col(f"{kind}_sum").alias("sum_vc"), "day")

    corrected = stored.where(F.col("full_n") > F.col("published_n"))
    published = results(stored.where(F.col("published_n") > 0), "published")
    published.write.partitionBy("day").parquet(f"{out_dir}/results")
    replaced = results(stored.join(corrected.select("day").distinct(), "day", "left_semi"), "full")
    replaced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(
        f"{out_dir}/results"
    )
    return corrected.drop("day")


def late_rates(df: DataFrame, size: int = 10, delay: int = 3) -> DataFrame:
    """Per key: readings, out-of-order readings and readings too late for their window."""
    t = tag_windows(with_prev_max(df), size, delay)
    return t.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("ts") < F.col("prev_max"), 1)).alias("n_out_of_order"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
    )


def watermark_lag(df: DataFrame) -> DataFrame:
    """Per minute of arrival: readings, the largest and mean lag of arrival behind
    event time in seconds, and readings that arrived out of order."""
    p = with_prev_max(df, columns=("seq", "id", "ts", "vc", "proc_time"))
    lag_us = F.unix_micros("proc_time") - F.col("ts") * F.lit(1_000_000)
    minute = floor_to(F.unix_seconds("proc_time"), 60)
    return (
        p.withColumn("_lag", lag_us)
        .groupBy(minute.alias("_m"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.max("_lag") / F.lit(1_000_000.0)).alias("max_lag_s"),
            (F.sum("_lag") / F.count(F.lit(1)) / F.lit(1_000_000.0)).alias("avg_lag_s"),
            F.count(F.when(F.col("ts") < F.col("prev_max"), 1)).alias("n_out_of_order"),
        )
        .select(F.timestamp_seconds("_m").alias("minute_start"), "n", "max_lag_s", "avg_lag_s", "n_out_of_order")
    )


def timer_firings(df: DataFrame, deadline: int = 5, delay: int = 2) -> DataFrame:
    """Event-time timers: every reading sets its key's timer at the absolute instant
    ``deadline``; a set timer fires at the first reading, at or after the one that
    set it, that advances the watermark past the deadline, and is then cleared.

    The firing reading of every reading is the next qualifying advance in arrival
    order: a reverse running minimum, computed by segments like ``prev_max``. One
    row per distinct (key, firing); a null ``fired_seq`` fires at end of input.
    """
    r = with_level(df).select("seq", "id", "ts", "vc")
    segments = plan_segments(r, "seq")
    u = running_max_before(r, "seq", "ts", "prev_max", segments)
    max_now = F.greatest(F.col("prev_max"), F.col("ts"))
    advances = F.col("prev_max").isNull() | (max_now > F.col("prev_max"))
    fires = advances & (max_now - F.lit(delay) > F.lit(deadline))
    u = u.withColumn("_q", F.when(fires, F.col("seq")))
    # A running minimum in descending order: a frame that runs to the end of the
    # partition would be re-evaluated for every row.
    ahead = Window.partitionBy(SEGMENT).orderBy(F.col("seq").desc()).rowsBetween(UNBOUNDED, Window.currentRow)
    u = u.withColumn("_next_in", F.min("_q").over(ahead))
    seg_next = u.groupBy(SEGMENT).agg(F.min("_q").alias("_seg_next"))
    after = seg_next.select(
        SEGMENT,
        F.min("_seg_next")
        .over(Window.orderBy(F.col(SEGMENT).desc()).rowsBetween(UNBOUNDED, -1))
        .alias("_after"),
    )
    after = bounded_broadcast(after, segments.segments + 2)
    fired = u.join(after, SEGMENT, "left").select(
        "id", F.coalesce(F.col("_next_in"), F.col("_after")).alias("fired_seq")
    )
    return fired.distinct().select(
        "id", F.timestamp_seconds(F.lit(deadline)).alias("deadline"), "fired_seq"
    )


def lateness_refires(df: DataFrame, size: int = 10, delay: int = 3, lateness: int = 2) -> DataFrame:
    """Event-time windows with allowed lateness: a key's window fires once the
    watermark reaches its end, then again for each late reading that is not too
    late; a window the watermark never reaches fires once at end of input. One row
    per firing with the window's readings so far.

    The firing reading of window end ``e`` is the first reading whose running
    maximum reaches ``e + delay``. The running maximum is monotone, so each
    watermark advance covers a range of window ends; exploding the ends that readings
    can have gives at most a few rows for each advance, however far it jumps.

    Readings are shuffled by window end once, for the join and for all windows, into as many
    partitions as they have segments.
    """
    segments = plan_segments(with_level(df), "seq")
    p = with_prev_max(df, segments=segments)
    ma = F.greatest(F.col("prev_max"), F.col("ts"))
    t = tag_windows(p, size, delay, lateness).withColumn("_ma", ma).where(~F.col("late"))

    adv = p.where(F.col("prev_max").isNotNull() & (F.col("ts") > F.col("prev_max")))
    lo = floor_to(F.col("prev_max") - F.lit(delay), size) + F.lit(size)
    hi = floor_to(F.col("ts") - F.lit(delay), size)
    # Readings kept so far lie at or before the old maximum, and later ones within the allowed
    # lateness of the new one, so the ends in the middle of a long jump belong to no reading.
    step = F.lit(size).cast("bigint")
    near_old = F.sequence(lo, F.least(hi, floor_to(F.col("prev_max"), size) + F.lit(size)), step)
    near_new = F.sequence(F.greatest(lo, floor_to(F.col("ts") - F.lit(delay + lateness), size)), hi, step)
    ends = F.when(lo <= hi, F.array_union(near_old, near_new))
    reach = adv.select(F.explode(ends).alias("_we"), F.col("seq").alias("_reach_seq"))

    w_all = Window.partitionBy("id", "_we")
    w_first = w_all.orderBy("seq")
    by_end = segments.segments, "_we"
    t = (
        t.repartition(*by_end).join(reach.repartition(*by_end), "_we", "left")
        .withColumn("_first_seq", F.min("seq").over(w_all))
        .withColumn("_first_ma", F.first("_ma").over(w_first))
    )
    fire_at = F.when(F.col("_first_ma") - F.lit(delay) >= F.col("_we"), F.col("_first_seq")).otherwise(
        F.col("_reach_seq")
    )
    t = t.withColumn("_fire", fire_at)
    t = t.withColumn("_key", F.when(F.col("_fire").isNull(), F.lit(None)).otherwise(F.greatest("_fire", "seq")))
    w_fire = w_all.orderBy(F.col("_key").asc_nulls_last())
    so_far = w_fire.rangeBetween(UNBOUNDED, Window.currentRow)
    t = t.withColumn("_seqs", F.collect_list("seq").over(so_far)).withColumn(
        "firing", F.dense_rank().over(w_fire).cast("int")
    )
    return t.select("id", "_ws", "_we", "firing", "_seqs").dropDuplicates(["id", "_we", "firing"]).select(
        "id",
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds("_we").alias("window_end"),
        "firing",
        F.size("_seqs").cast("bigint").alias("n"),
        F.sort_array("_seqs").alias("seqs"),
    )


def loss_by_delay(df: DataFrame, size: int = 10, cell: int = 1 << 16) -> DataFrame:
    """How many readings come too late, and how many windows they leave incomplete, at every
    disorder tolerance: one row for 0 and for each whole number of seconds at which fewer are late.

    A reading is late up to a tolerance of ``prev_max - window_end``. Readings are counted by that
    number; the sums over all larger ones are taken within cells of it and carried across cells."""
    p = with_prev_max(df).withColumn("_ws", floor_to(F.col("ts"), size))
    p = p.withColumn("_most", F.col("prev_max") - F.col("_ws") - F.lit(size)).where(F.col("_most") >= 0)
    counts = p.groupBy("id", "_ws", "_most").agg(F.count(F.lit(1)).alias("_n"))
    latest = F.max("_most").over(Window.partitionBy("id", "_ws")) == F.col("_most")
    counts = counts.withColumn("_last", latest.cast("bigint")).select("_most", "_n", "_last")
    # The row of -1 stands for a tolerance of 0, at which every reading counted above is late.
    none = df.sparkSession.range(1).selectExpr("-1L AS _most", "0L AS _n", "0L AS _last")
    counts = counts.unionByName(none).groupBy("_most").agg(F.sum("_n").alias("_n"), F.sum("_last").alias("_last"))
    counts = counts.withColumn("_cell", floor_to(F.col("_most"), cell))
    beyond = lambda w, order: w.orderBy(F.col(order).desc()).rowsBetween(UNBOUNDED, -1)
    within, across = beyond(Window.partitionBy("_cell"), "_most"), beyond(Window.partitionBy(), "_cell")
    cells = counts.groupBy("_cell").agg(F.sum("_n").alias("_n"), F.sum("_last").alias("_last")).select(
        "_cell", F.sum("_n").over(across).alias("_n_beyond"), F.sum("_last").over(across).alias("_last_beyond")
    )
    both = lambda c: F.coalesce(F.sum(c).over(within), F.lit(0)) + F.coalesce(F.col(f"{c}_beyond"), F.lit(0))
    return counts.join(cells, "_cell").select(
        (F.col("_most") + 1).alias("delay_s"), both("_n").alias("n_late"), both("_last").alias("n_windows")
    )
