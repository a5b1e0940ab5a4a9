"""Readings set on a time axis: regular series, the latest match in a second feed.

Both jobs look only a fixed time back, so time is cut into cells and a busy sensor
spreads over as many groups as it has cells. Arrival order does not matter, and a
copy of a reading changes nothing, because every step takes a maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import floor_to
from tidewater.operators.readings import readings, with_level


def regular_series(df: DataFrame, step: int = 60, timeout: int = 300) -> DataFrame:
    """Each sensor's level at every multiple of ``step`` seconds: its latest reading at most
    ``timeout`` seconds old, with its age. Longer silences leave a gap.

    Among readings between two instants only the latest can count at any later instant, so
    they are reduced to it before they are carried on."""
    latest = F.max(F.struct("ts", "seq", "vc")).alias("_latest")
    next_instant = -floor_to(-F.col("ts"), step)
    seen = with_level(df).groupBy("id", next_instant.alias("_at")).agg(latest)
    last = floor_to(F.col("_latest.ts") + timeout, step)
    carried = seen.where(last >= F.col("_at")).select(
        "id", F.explode(F.sequence("_at", last, F.lit(step).cast("bigint"))).alias("_at"), "_latest"
    )
    return carried.groupBy("id", "_at").agg(F.max("_latest").alias("_latest")).select(
        "id",
        F.timestamp_seconds("_at").alias("at"),
        F.col("_latest.vc").alias("vc"),
        (F.col("_at") - F.col("_latest.ts")).alias("age_s"),
    )


def beside_latest(df: DataFrame, main: DataFrame, reach: int = 10) -> DataFrame:
    """Every reading of ``df`` beside the latest one of the same sensor in ``main`` that is at most
    ``reach`` seconds older, and the difference of their levels; nulls where there is none.

    The match lies in the reading's own cell of ``reach`` seconds or in the one before, so each
    reading of ``df``, the smaller feed, asks these two."""
    width = max(reach, 1)
    cell = floor_to(F.col("ts"), width)
    one_a_second = (
        with_level(main)
        .select("id", cell.alias("_cell"), F.col("ts").alias("main_ts"), F.struct("seq", "vc").alias("_main"))
        .repartition("id", "_cell")
        .groupBy("id", "_cell", "main_ts")
        .agg(F.max("_main").alias("_main"))
    )
    asking = readings(df.select("seq", "id", "ts", "vc")).withColumn(
        "_cell", F.explode(F.array(cell, cell - width))
    )
    in_reach = F.when(F.col("main_ts").between(F.col("ts") - reach, F.col("ts")), F.struct("main_ts", "_main"))
    matched = asking.join(one_a_second, ["id", "_cell"], "left")
    matched = matched.groupBy("seq", "id", "ts", "vc").agg(F.max(in_reach).alias("_m"))
    main_vc = F.col("_m._main.vc")
    return matched.select(
        "seq", "id", "ts", "vc",
        F.col("_m._main.seq").alias("main_seq"),
        F.col("_m.main_ts").alias("main_ts"),
        main_vc.alias("main_vc"),
        (F.col("vc").cast("bigint") - main_vc.cast("bigint")).alias("diff"),
    )
