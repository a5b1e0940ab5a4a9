"""Time-window, session and summary jobs over the water-level readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import windows
from tidewater.session import use_utc
from tidewater.sources.tables import water_readings

READINGS_WITH_TIME_CTE = (
    "r AS (SELECT DISTINCT seq, id, ts, vc, proc_time FROM water_readings WHERE vc IS NOT NULL)"
)


def proc_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 10-second processing-time windows."""
    use_utc(spark)
    return windows.tumbling_counts(water_readings(spark, data_dir), "proc_time", "10 seconds")


PROC_WINDOW_COUNTS_SQL = f"""
WITH {READINGS_WITH_TIME_CTE},
t AS (SELECT *, (epoch_us(proc_time) // 10000000) * 10 AS ws FROM r)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS n
FROM t GROUP BY id, ws
"""


def proc_window_level_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level sums per sensor in 10-second processing-time windows."""
    use_utc(spark)
    return windows.tumbling_sums(water_readings(spark, data_dir), "proc_time", "10 seconds")


PROC_WINDOW_LEVEL_SUMS_SQL = f"""
WITH {READINGS_WITH_TIME_CTE},
t AS (SELECT *, (epoch_us(proc_time) // 10000000) * 10 AS ws FROM r)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       CAST(sum(vc) AS BIGINT) AS sum_vc
FROM t GROUP BY id, ws
"""


def window_reduce_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's 10-second processing-time window folded in arrival order."""
    use_utc(spark)
    return windows.window_fold(water_readings(spark, data_dir), "proc_time", "10 seconds")


WINDOW_REDUCE_FOLD_SQL = f"""
WITH {READINGS_WITH_TIME_CTE},
t AS (SELECT *, (epoch_us(proc_time) // 10000000) * 10 AS ws FROM r)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       string_agg(id, '_') AS joined_ids, arg_min(ts, seq) AS first_ts, arg_max(vc, seq) AS last_vc
FROM t GROUP BY id, ws
"""


def sliding_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 10-second event-time windows starting every 5 seconds."""
    use_utc(spark)
    return windows.sliding_counts(water_readings(spark, data_dir), "10 seconds", "5 seconds")


SLIDING_TIME_WINDOWS_SQL = f"""
WITH {READINGS_WITH_TIME_CTE},
t AS (SELECT id, ts - ((ts % 5) + 5) % 5 AS b FROM r),
u AS (SELECT id, b AS ws FROM t UNION ALL SELECT id, b - 5 AS ws FROM t)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS n
FROM u GROUP BY id, ws
"""


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor event-time sessions split by more than 3 seconds of silence."""
    use_utc(spark)
    return windows.sessions(water_readings(spark, data_dir), gap=3)


SESSION_WINDOWS_SQL = f"""
WITH {READINGS_WITH_TIME_CTE},
t AS (SELECT id, ts, seq, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS p FROM r),
u AS (SELECT id, ts, sum(CASE WHEN p IS NULL OR ts - p > 3 THEN 1 ELSE 0 END)
             OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 3) AS session_end, count(*) AS n
FROM u GROUP BY id, sid
"""


def hourly_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event-time hour: readings and lowest, highest and mean level."""
    use_utc(spark)
    return windows.hourly_summary(water_readings(spark, data_dir))


HOURLY_LEVEL_SUMMARY_SQL = f"""
WITH {READINGS_WITH_TIME_CTE}
SELECT id, to_timestamp(ts - ((ts % 3600) + 3600) % 3600) AS hour_start, count(*) AS n,
       min(vc) AS min_vc, max(vc) AS max_vc, CAST(sum(CAST(vc AS BIGINT)) AS DOUBLE) / count(*) AS avg_vc
FROM r GROUP BY 1, 2
"""


def sensor_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches where a sensor reported nothing for more than five minutes."""
    use_utc(spark)
    return windows.silence_gaps(water_readings(spark, data_dir), timeout=300)


SENSOR_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT id, ts FROM water_readings WHERE vc IS NOT NULL),
u AS (SELECT id, ts, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS p FROM t)
SELECT id, to_timestamp(p) AS silent_from, to_timestamp(ts) AS silent_until, ts - p AS gap_s
FROM u WHERE ts - p > 300
"""


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 level per sensor and UTC day."""
    return windows.level_quantiles(water_readings(spark, data_dir))


def approx_distinct_sensors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct sensors reporting per event-time hour."""
    use_utc(spark)
    return windows.distinct_sensors_per_hour(water_readings(spark, data_dir))
