"""Keyed running jobs over the water-level readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import keyed
from tidewater.session import fresh_dir, use_utc
from tidewater.sources.tables import water_readings

# Unique readings: rows with a level, one per seq (copies are whole-row equal).
READINGS_CTE = "r AS (SELECT DISTINCT seq, id, ts, vc FROM water_readings WHERE vc IS NOT NULL)"


def level_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level moved by more than 10 since the sensor's previous one."""
    use_utc(spark)
    return keyed.jump_alerts(water_readings(spark, data_dir), threshold=10)


LEVEL_JUMP_ALERTS_SQL = f"""
WITH {READINGS_CTE},
p AS (SELECT seq, id, ts, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM r)
SELECT seq, id, ts, vc, prev_vc FROM p
WHERE abs(CAST(vc AS BIGINT) - CAST(prev_vc AS BIGINT)) > 10
"""


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed reduce: first-arrived ts and running level sum per reading."""
    return keyed.running_reduce(water_readings(spark, data_dir))


RUNNING_REDUCE_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS first_ts,
       CAST(sum(CAST(vc AS BIGINT)) OVER (PARTITION BY id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
FROM r
"""


def running_level_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum per sensor in arrival order."""
    return keyed.running_sum(water_readings(spark, data_dir))


RUNNING_LEVEL_SUM_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, id,
       CAST(sum(CAST(vc AS BIGINT)) OVER (PARTITION BY id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
FROM r
"""


def level_histogram_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, how often the sensor has shown this level so far."""
    return keyed.histogram_changes(water_readings(spark, data_dir))


LEVEL_HISTOGRAM_CHANGES_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, id, vc, CAST(row_number() OVER (PARTITION BY id, vc ORDER BY seq) AS BIGINT) AS n
FROM r
"""


def final_level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of each level per sensor."""
    return keyed.final_histogram(water_readings(spark, data_dir))


FINAL_LEVEL_HISTOGRAM_SQL = f"""
WITH {READINGS_CTE}
SELECT id, vc, count(*) AS n FROM r GROUP BY id, vc
"""


def running_level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the sensor's whole level histogram so far."""
    return keyed.running_histogram(water_readings(spark, data_dir))


RUNNING_LEVEL_HISTOGRAM_SQL = """
WITH r AS (SELECT DISTINCT seq, id, vc FROM water_readings WHERE vc IS NOT NULL),
n AS (SELECT a.seq, a.id, b.vc, count(*) AS n FROM r a JOIN r b ON a.id = b.id AND b.seq <= a.seq GROUP BY 1, 2, 3)
SELECT seq, id, map(list(vc ORDER BY vc), list(n ORDER BY vc)) AS histogram FROM n GROUP BY seq, id
"""


def running_top3_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the sensor's three highest levels so far."""
    return keyed.running_top_k(water_readings(spark, data_dir), k=3)


RUNNING_TOP3_LEVELS_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, id,
       CAST(list_slice(list_sort(list(vc) OVER (PARTITION BY id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'DESC'), 1, 3) AS INTEGER[]) AS top3
FROM r
"""


def count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows of five readings sliding by two."""
    return keyed.count_window_sliding(water_readings(spark, data_dir), size=5, slide=2)


COUNT_WINDOW_SLIDING_SQL = f"""
WITH {READINGS_CTE},
p AS (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM r)
SELECT id, seq, CAST(least(rn, 5) AS BIGINT) AS n FROM p WHERE rn % 2 = 0
"""


def count_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint groups of three readings per sensor, summed."""
    return keyed.count_window_tumbling(water_readings(spark, data_dir), size=3)


COUNT_WINDOW_TUMBLING_SQL = f"""
WITH {READINGS_CTE},
p AS (SELECT id, seq, vc, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 3 + 1 AS group_no
      FROM r)
SELECT id, CAST(group_no AS BIGINT) AS group_no, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS sum_vc
FROM p GROUP BY id, group_no HAVING count(*) = 3
"""


def global_window_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endless per-sensor window firing at every fourth reading."""
    return keyed.global_window(water_readings(spark, data_dir), every=4)


GLOBAL_WINDOW_TRIGGER_SQL = f"""
WITH {READINGS_CTE},
p AS (SELECT id, seq,
             row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
             sum(CAST(vc AS BIGINT)) OVER (PARTITION BY id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
      FROM r)
SELECT id, seq, CAST(n AS BIGINT) AS n, CAST(s AS BIGINT) AS sum_vc FROM p WHERE n % 4 = 0
"""


def key_grouped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes readings so that each sensor's rows sit in one partition file, sorted
    by arrival, and returns the written table."""
    out = fresh_dir(spark, "key-grouped")
    keyed.key_grouped(water_readings(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


KEY_GROUPED_READINGS_SQL = f"""
WITH {READINGS_CTE} SELECT seq, id, ts, vc FROM r
"""
