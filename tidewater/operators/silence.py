"""Sensors that have gone silent, judged by the event time that other sensors have reached."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.readings import with_level
from tidewater.operators.segments import SEGMENT, UNBOUNDED, bounded_broadcast, plan_segments, running_max_before, segment_window


def first_beyond(times: DataFrame, readings: DataFrame) -> DataFrame:
    """The rows of ``times`` with ``passed_seq``: the smallest ``seq`` of a reading whose ``ts`` is later
    than ``at``, the one that takes event time past it. Times that no reading passes are left out.

    Readings count once for each second. The time axis is cut into segments, as arrival order is elsewhere."""
    segments = replace(plan_segments(readings, "ts"), column="at")
    seconds = readings.groupBy(F.col("ts").alias("at")).agg(F.min("seq").alias("seq"))
    row = F.struct(*times.columns)
    axis = seconds.withColumn("_row", F.lit(None).cast(times.schema)).unionByName(
        times.select("at", F.lit(None).cast("bigint").alias("seq"), row.alias("_row"))
    )
    later = segment_window([], [F.col("at").desc()]).rangeBetween(UNBOUNDED, -1)
    axis = axis.withColumn(SEGMENT, segments.expr()).withColumn("_within", F.min("seq").over(later))
    # Segments without readings have silences too.
    every = readings.sparkSession.range(segments.first, segments.last + 1).select(F.col("id").alias(SEGMENT), F.lit(None).cast("bigint").alias("seq"))
    beyond = seconds.select(segments.expr().alias(SEGMENT), "seq").unionByName(every).groupBy(SEGMENT).agg(F.min("seq").alias("_first"))
    beyond = beyond.select(SEGMENT, F.min("_first").over(Window.orderBy(F.col(SEGMENT).desc()).rowsBetween(UNBOUNDED, -1)).alias("_beyond"))
    asked = axis.where("_row IS NOT NULL")
    asked = asked.join(bounded_broadcast(beyond, segments.segments), SEGMENT, "left").withColumn("passed_seq", F.least("_within", "_beyond"))
    return asked.where("passed_seq IS NOT NULL").select("_row.*", "passed_seq")


def offline_alerts(df: DataFrame, timeout: int = 300, delay: int = 2) -> DataFrame:
    """One alert for each silence: ``id``, ``last_ts`` (the sensor's newest event time) and ``alert_seq``.

    A sensor is silent when the newest ``ts`` of all sensors so far, less the disorder tolerance
    ``delay``, is over ``timeout`` seconds past its own newest one. The alert comes with the first
    reading, in ``seq`` order, after which that is so; the end of the data raises none.

    A silence that ended shows at the reading that ended it, by the event times reached before it.
    The others are those of each sensor's newest reading. Only silences are then looked up on
    the time axis, not all readings."""
    r = with_level(df).select("seq", "id", F.col("ts").cast("bigint").alias("ts"))
    segments = plan_segments(r, "seq")
    # The newest time of a sensor, with the reading that first had it.
    newest = r.withColumn("_own", F.struct("ts", (-F.col("seq")).alias("back")))
    seen = running_max_before(newest, "seq", "ts", "_newest", segments)
    seen = running_max_before(seen, "seq", "_own", "_last", segments, keys=["id"], source=newest)
    limit = timeout + delay
    ended = seen.where((F.col("ts") > F.col("_last.ts")) & (F.col("_newest") - F.col("_last.ts") > limit)).select("id", "_last")
    lasting = newest.groupBy("id").agg(F.max("_own").alias("_last"))
    silences = ended.unionByName(lasting).select("id", F.col("_last.ts").alias("last_ts"), (-F.col("_last.back")).alias("_since"))
    silences = silences.withColumn("at", F.col("last_ts") + limit)
    return first_beyond(silences, r).select("id", "last_ts", F.greatest("_since", "passed_seq").alias("alert_seq"))
