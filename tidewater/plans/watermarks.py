"""Watermark, lateness and timer jobs over the water-level readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import watermarks as wm
from tidewater.session import fresh_dir, use_utc
from tidewater.sources.tables import water_readings

# Unique readings with prev_max: the largest ts among all earlier arrivals.
PREV_MAX_CTES = """
r AS (SELECT DISTINCT seq, id, ts, vc FROM water_readings WHERE vc IS NOT NULL),
p AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM r)"""


def out_of_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrive behind a zero-tolerance watermark kept across all sensors."""
    return wm.out_of_order_flags(water_readings(spark, data_dir))


OUT_OF_ORDER_FLAGS_SQL = f"""
WITH {PREV_MAX_CTES}
SELECT seq, id, ts, prev_max, coalesce(ts < prev_max, false) AS out_of_order FROM p
"""


def bounded_watermark_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark each reading meets under a 3-second tolerance."""
    return wm.watermark_marks(water_readings(spark, data_dir), delay=3)


BOUNDED_WATERMARK_MARKS_SQL = f"""
WITH {PREV_MAX_CTES}
SELECT seq, id, ts, prev_max - 3 AS watermark, coalesce(ts < prev_max - 3, false) AS behind FROM p
"""


def event_window_counts_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second event-time window counts under a zero-tolerance watermark."""
    use_utc(spark)
    return wm.event_window_counts(water_readings(spark, data_dir), size=5, delay=0)


EVENT_WINDOW_COUNTS_ORDERED_SQL = f"""
WITH {PREV_MAX_CTES},
t AS (SELECT *, ts - ((ts % 5) + 5) % 5 AS ws FROM p)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 5) AS window_end, count(*) AS n
FROM t WHERE NOT coalesce(prev_max >= ws + 5, false) GROUP BY id, ws
"""


def event_window_collect_disordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second event-time windows with 3 s tolerance, collecting kept readings."""
    use_utc(spark)
    return wm.event_window_collect(water_readings(spark, data_dir), size=10, delay=3)


EVENT_WINDOW_COLLECT_DISORDERED_SQL = f"""
WITH {PREV_MAX_CTES},
t AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM p)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS n,
       list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY seq) AS readings
FROM t WHERE NOT coalesce(prev_max - 3 >= ws + 10, false) GROUP BY id, ws
"""


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes on-time window results and the too-late readings to two outputs and
    returns the side output of too-late readings."""
    use_utc(spark)
    kept, late = wm.split_late(water_readings(spark, data_dir), size=10, delay=3, lateness=2)
    out = fresh_dir(spark, "late-side-output")
    wm.window_results(kept).write.parquet(f"{out}/on_time")
    late.write.parquet(f"{out}/too_late")
    return spark.read.parquet(f"{out}/too_late")


LATE_SIDE_OUTPUT_SQL = f"""
WITH {PREV_MAX_CTES},
t AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM p)
SELECT seq, id, ts, vc, to_timestamp(ws) AS window_start FROM t
WHERE coalesce(prev_max - 3 >= ws + 10 + 2, false)
"""


def late_rate_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, out-of-order readings and readings too late for 10 s windows."""
    return wm.late_rates(water_readings(spark, data_dir), size=10, delay=3)


LATE_RATE_PER_SENSOR_SQL = f"""
WITH {PREV_MAX_CTES},
t AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM p)
SELECT id, count(*) AS n,
       count(*) FILTER (WHERE ts < prev_max) AS n_out_of_order,
       count(*) FILTER (WHERE prev_max - 3 >= ws + 10) AS n_late
FROM t GROUP BY id
"""


def watermark_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute: lag of arrival behind event time and out-of-order count."""
    use_utc(spark)
    return wm.watermark_lag(water_readings(spark, data_dir))


WATERMARK_LAG_REPORT_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts, vc, proc_time FROM water_readings WHERE vc IS NOT NULL),
p AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM r),
q AS (SELECT *, epoch_us(proc_time) - ts * 1000000 AS lag_us,
             (epoch_us(proc_time) // 60000000) * 60 AS m FROM p)
SELECT to_timestamp(m) AS minute_start, count(*) AS n, max(lag_us) / 1e6 AS max_lag_s,
       avg(lag_us) / 1e6 AS avg_lag_s, count(*) FILTER (WHERE ts < prev_max) AS n_out_of_order
FROM q GROUP BY m
"""


def event_timer_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firings of per-sensor event-time timers set at the absolute instant 5 s."""
    use_utc(spark)
    return wm.timer_firings(water_readings(spark, data_dir), deadline=5, delay=2)


EVENT_TIMER_FIRINGS_SQL = f"""
WITH {PREV_MAX_CTES},
q AS (SELECT *, CASE WHEN (prev_max IS NULL OR ts > prev_max)
                      AND greatest(coalesce(prev_max, ts), ts) - 2 > 5 THEN seq END AS qseq FROM p),
f AS (SELECT id, min(qseq) OVER (ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS fired_seq
      FROM q)
SELECT DISTINCT id, to_timestamp(5) AS deadline, fired_seq FROM f
"""


def allowed_lateness_refires(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s event-time windows that fire on time and again for each allowed late reading."""
    use_utc(spark)
    return wm.lateness_refires(water_readings(spark, data_dir), size=10, delay=3, lateness=2)


ALLOWED_LATENESS_REFIRES_SQL = f"""
WITH {PREV_MAX_CTES},
m AS (SELECT *, greatest(coalesce(prev_max, ts), ts) AS ma FROM p),
t AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM m),
k AS (SELECT * FROM t WHERE NOT coalesce(prev_max - 3 >= ws + 10 + 2, false)),
w AS (SELECT id, ws, min(seq) AS first_seq FROM k GROUP BY id, ws),
adv AS (SELECT ma, min(seq) AS aseq FROM m GROUP BY ma),
f AS (SELECT w.id, w.ws, w.first_seq, adv.aseq FROM w ASOF LEFT JOIN adv ON adv.ma >= w.ws + 13),
e AS (SELECT k.id, k.ws,
             CASE WHEN f.aseq IS NULL THEN NULL ELSE greatest(f.aseq, f.first_seq, k.seq) END AS fkey
      FROM k JOIN f ON k.id = f.id AND k.ws = f.ws),
g AS (SELECT DISTINCT id, ws, fkey FROM e),
h AS (SELECT g.id, g.ws, dense_rank() OVER (PARTITION BY g.id, g.ws ORDER BY g.fkey NULLS LAST) AS firing,
             (SELECT list(k.seq ORDER BY k.seq) FROM k
               WHERE k.id = g.id AND k.ws = g.ws AND (g.fkey IS NULL OR k.seq <= g.fkey)) AS seqs
      FROM g)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       CAST(firing AS INTEGER) AS firing, CAST(len(seqs) AS BIGINT) AS n, seqs
FROM h
"""


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s windows that were published without their late readings, with the complete values."""
    use_utc(spark)
    return wm.window_corrections(water_readings(spark, data_dir), fresh_dir(spark, "window-results"))


LATE_WINDOW_CORRECTIONS_SQL = f"""
WITH {PREV_MAX_CTES},
t AS (SELECT id, vc, ts - ((ts % 10) + 10) % 10 AS ws, prev_max FROM p),
l AS (SELECT *, coalesce(prev_max - 3 >= ws + 10, false) AS late FROM t)
SELECT id, to_timestamp(ws) AS window_start, count(*) FILTER (NOT late) AS published_n,
       CAST(sum(CAST(vc AS BIGINT)) FILTER (NOT late) AS BIGINT) AS published_sum,
       count(*) AS full_n, CAST(sum(CAST(vc AS BIGINT)) AS BIGINT) AS full_sum
FROM l GROUP BY id, ws HAVING bool_or(late)
"""


def late_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late readings and incomplete 10-second windows for every disorder tolerance, to choose one."""
    return wm.loss_by_delay(water_readings(spark, data_dir), size=10)


LATE_LOSS_BY_DELAY_SQL = f"""
WITH {PREV_MAX_CTES},
l AS (SELECT id, ts - ((ts % 10) + 10) % 10 AS ws, prev_max - (ts - ((ts % 10) + 10) % 10 + 10) AS most FROM p),
k AS (SELECT * FROM l WHERE most >= 0),
d AS (SELECT CAST(0 AS BIGINT) AS delay_s UNION SELECT most + 1 FROM k)
SELECT delay_s, count(most) AS n_late, count(DISTINCT CASE WHEN most IS NOT NULL THEN (id, ws) END) AS n_windows
FROM d LEFT JOIN k ON most >= delay_s GROUP BY delay_s
"""


#: Alerts of silent sensors: a sensor's newest times with the readings that set them and replaced them, each
#: beside the first reading that took event time 302 seconds past it.
SENSOR_OFFLINE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts FROM water_readings WHERE vc IS NOT NULL),
m AS (SELECT seq, id, max(ts) OVER (ORDER BY seq) AS newest, max(ts) OVER (PARTITION BY id ORDER BY seq) AS last_ts FROM r),
l AS (SELECT id, last_ts, min(seq) AS since FROM m GROUP BY id, last_ts),
s AS (SELECT *, last_ts + 302 AS past, lead(since) OVER (PARTITION BY id ORDER BY since) AS until FROM l),
a AS (SELECT newest, min(seq) AS reached FROM m GROUP BY newest)
SELECT id, to_timestamp(last_ts) AS silent_since, greatest(since, reached) AS alert_seq
FROM s ASOF JOIN a ON s.past < a.newest
WHERE until IS NULL OR greatest(since, reached) < until
"""
