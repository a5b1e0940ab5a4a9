"""Jobs that set readings on a time axis: regular series, the check of one gateway by the other, floods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import episodes, series
from tidewater.session import use_utc
from tidewater.sources.tables import relay_readings, water_readings


def minute_level_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's level at every full minute, carried over silences of up to five minutes."""
    use_utc(spark)
    return series.regular_series(water_readings(spark, data_dir), step=60, timeout=300)


MINUTE_LEVEL_SERIES_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM water_readings WHERE vc IS NOT NULL),
i AS (SELECT r.*, k.minute FROM r, LATERAL (SELECT unnest(range(ts // 60 * 60, ts + 301, 60)) AS minute) k WHERE k.minute >= r.ts)
SELECT id, to_timestamp(minute) AS "at", arg_max(vc, (ts, seq)) AS vc, minute - max(ts) AS age_s
FROM i GROUP BY id, minute
"""


def gateway_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relayed readings beside the first gateway's latest reading of the sensor in the last 10 seconds."""
    return series.beside_latest(relay_readings(spark, data_dir), water_readings(spark, data_dir), reach=10)


GATEWAY_CROSS_CHECK_SQL = """
WITH m AS (SELECT DISTINCT seq, id, ts, vc FROM water_readings WHERE vc IS NOT NULL),
r AS (SELECT DISTINCT seq, id, ts, vc FROM relay_readings WHERE vc IS NOT NULL),
j AS (SELECT r.*, m.seq AS main_seq, m.ts AS main_ts, m.vc AS main_vc,
             row_number() OVER (PARTITION BY r.seq ORDER BY m.ts DESC NULLS LAST, m.seq DESC) AS k
      FROM r LEFT JOIN m ON m.id = r.id AND m.ts BETWEEN r.ts - 10 AND r.ts)
SELECT seq, id, ts, vc, main_seq, main_ts, main_vc, CAST(vc AS BIGINT) - CAST(main_vc AS BIGINT) AS diff
FROM j WHERE k = 1
"""


def high_water_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floods: stretches in which a sensor's water stood more than 10 above its normal level, glitches aside."""
    use_utc(spark)
    return episodes.high_water(water_readings(spark, data_dir), rise=10, gap=300)


HIGH_WATER_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM water_readings WHERE vc IS NOT NULL),
a AS (SELECT *, list(vc) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS near FROM r),
s AS (SELECT seq, id, ts, list_sort(near)[(len(near) + 1) // 2] AS steady FROM a),
m AS (SELECT id, list_sort(list(steady))[(count(*) + 1) // 2] AS normal FROM s GROUP BY id),
h AS (SELECT s.*, normal, CAST(steady AS BIGINT) > CAST(normal AS BIGINT) + 10 AS high FROM s JOIN m USING (id)),
f AS (SELECT *, high AND NOT coalesce(lag(high) OVER o AND ts - lag(ts) OVER o <= 300, false) AS starts
      FROM h WINDOW o AS (PARTITION BY id ORDER BY ts, seq)),
e AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY id ORDER BY ts, seq) AS k FROM f)
SELECT id, arg_min(seq, (ts, seq)) AS start_seq, to_timestamp(min(ts)) AS start_at, to_timestamp(max(ts)) AS end_at,
       count(*) AS n, max(steady) AS peak, any_value(normal) AS normal
FROM e WHERE high GROUP BY id, k
"""
