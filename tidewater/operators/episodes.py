"""Floods: stretches in which a sensor's water stands well above its normal level.

A reading's steady level is the middle one of its neighbours' levels in time, so a single
glitch neither starts nor ends a flood. Time is cut into segments, and a busy sensor
spreads over as many tasks as it has segments: each segment is told the few readings around
it, finds its own pieces of floods, and only pieces at a segment's edge are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.readings import with_level
from tidewater.operators.segments import (
    CURRENT, SEGMENT, UNBOUNDED, Segments, across_segments, drop_copies, layout, plan_segments, segment_window,
)


def _middle(levels: list[Column]) -> Column:
    """The level at rank ceil(k / 2) of the k levels that are not null."""
    missing = sum((level.isNull().cast("int") for level in levels), F.lit(0))
    # Nulls are sorted first.
    return F.sort_array(F.array(*levels))[F.floor((missing + (len(levels) - 1)) / 2).cast("int")]


def steady_levels(df: DataFrame, reach: int = 2, segments: Segments | None = None) -> DataFrame:
    """Unique readings with ``steady``, the middle level among the reading and up to ``reach``
    readings of its sensor before and after it, and ``_previous``, the reading before it."""
    in_time = segment_window(["id"], ["ts", "seq"])
    r = with_level(df).select("seq", "id", "ts", "vc")
    row, steps = F.struct("ts", "seq", "vc"), range(1, reach + 1)
    d = drop_copies(layout(r, ["id"], segments or plan_segments(r, "ts")), ["id"], ["ts", "seq"])
    d = d.withColumns({
        "_previous": F.lag(row).over(in_time),
        **{f"_before{i}": F.lag("vc", i).over(in_time) for i in steps},
        **{f"_after{i}": F.lead("vc", i).over(in_time) for i in steps},
    })
    first, last = F.col(f"_before{reach}").isNull(), F.col(f"_after{reach}").isNull()
    edges = d.where(first | last).groupBy("id", SEGMENT).agg(
        F.array_sort(F.collect_list(F.when(first, row))).alias("_head"),
        F.array_sort(F.collect_list(F.when(last, row))).alias("_tail"),
    )
    # A segment may have a single reading, so the readings around one come from up to ``reach`` segments.
    near = across_segments(["id"])
    around = edges.select(
        "id", SEGMENT,
        F.flatten(F.collect_list("_tail").over(near.rowsBetween(-reach, -1))).alias("_earlier"),
        F.flatten(F.collect_list("_head").over(near.rowsBetween(1, reach))).alias("_later"),
    )
    d = d.join(around, ["id", SEGMENT])
    # Readings that the segment lacks are counted on from its edge: the last of the earlier ones, the first of the later ones.
    n_before, n_after = (sum((F.col(f"{side}{i}").isNotNull().cast("int") for i in steps), F.lit(0)) for side in ("_before", "_after"))
    before = [F.coalesce(f"_before{i}", F.try_element_at("_earlier", n_before - i)["vc"]) for i in steps]
    after = [F.coalesce(f"_after{i}", F.try_element_at("_later", i - n_after)["vc"]) for i in steps]
    return d.select(
        "id", SEGMENT, "ts", "seq",
        _middle([*before, F.col("vc"), *after]).alias("steady"),
        F.coalesce("_previous", F.try_element_at("_earlier", F.lit(-1))).alias("_previous"),
    )


def normal_levels(steady: DataFrame) -> DataFrame:
    """The middle one of each sensor's steady levels, from the counts of its distinct levels."""
    counts = steady.groupBy("id", "steady").agg(F.count(F.lit(1)).alias("_n"))
    by_id = Window.partitionBy("id")
    up_to = F.sum("_n").over(by_id.orderBy("steady").rowsBetween(UNBOUNDED, CURRENT))
    counts = counts.select("id", "steady", up_to.alias("_up_to"), F.sum("_n").over(by_id).alias("_all"))
    return counts.where("2 * _up_to >= _all").groupBy("id").agg(F.min("steady").alias("normal"))


def high_water(df: DataFrame, rise: int = 10, gap: int = 300, reach: int = 2) -> DataFrame:
    """One row per flood: the longest run of readings whose steady level is more than ``rise`` above
    the sensor's normal level, each at most ``gap`` seconds after the one before."""
    in_time = segment_window(["id"], ["ts", "seq"])
    r = with_level(df)
    segments = plan_segments(r, "ts")
    steady = steady_levels(r, reach, segments)
    # By sensor and segment, as the readings lie, so no task gets all readings of a busy sensor.
    normal = r.select("id", segments.expr().alias(SEGMENT)).distinct().join(normal_levels(steady), "id")
    d = steady.join(normal, ["id", SEGMENT])
    d = d.withColumn("_high", F.col("steady").cast("bigint") > F.col("normal").cast("bigint") + F.lit(rise))
    follows = F.lag("_high").over(in_time) & (F.col("ts") - F.col("_previous.ts") <= gap)
    d = d.withColumns({
        "_starts": F.col("_high") & ~F.coalesce(follows, F.lit(False)),
        "_at_edge": F.lag("ts").over(in_time).isNull() | F.lead("ts").over(in_time).isNull(),
    })
    place = F.struct("ts", "seq")
    d = d.withColumn("_start", F.max(F.when(F.col("_starts"), place)).over(in_time.rowsBetween(UNBOUNDED, CURRENT)))
    pieces = d.where("_high").groupBy("id", "_start").agg(
        F.max(place).alias("_end"), F.min_by("_previous", place).alias("_previous"), F.max("_at_edge").alias("_at_edge"),
        F.count(F.lit(1)).alias("n"), F.max("steady").alias("peak"), F.first("normal").alias("normal"),
    )
    # Pieces at edges meet by sensor; every other piece is whole and stays by itself.
    w = Window.partitionBy("id", F.when(~F.col("_at_edge"), F.col("_start.seq"))).orderBy("_start")
    goes_on = (F.lag("_end.seq").over(w) == F.col("_previous.seq")) & (F.col("_start.ts") - F.col("_previous.ts") <= gap)
    pieces = pieces.withColumn("_first", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("_start")))
    pieces = pieces.withColumn("_first", F.max("_first").over(w.rowsBetween(UNBOUNDED, CURRENT)))
    return pieces.groupBy("id", "_first").agg(
        F.max("_end.ts").alias("_until"), F.sum("n").alias("n"), F.max("peak").alias("peak"), F.first("normal").alias("normal")
    ).select(
        "id", F.col("_first.seq").alias("start_seq"), F.timestamp_seconds("_first.ts").alias("start_at"),
        F.timestamp_seconds("_until").alias("end_at"), "n", "peak", "normal",
    )
