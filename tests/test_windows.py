import math

import pytest

from compare import assert_same, duck
from tidewater.operators.segments import SEGMENT_ROWS_CONF
from tidewater.plans import windows as plans

CASES = [
    ("proc_window_counts", plans.PROC_WINDOW_COUNTS_SQL),
    ("proc_window_level_sums", plans.PROC_WINDOW_LEVEL_SUMS_SQL),
    ("window_reduce_fold", plans.WINDOW_REDUCE_FOLD_SQL),
    ("sliding_time_windows", plans.SLIDING_TIME_WINDOWS_SQL),
    ("session_windows", plans.SESSION_WINDOWS_SQL),
    ("hourly_level_summary", plans.HOURLY_LEVEL_SUMMARY_SQL),
    ("sensor_silence_gaps", plans.SENSOR_SILENCE_GAPS_SQL),
]


@pytest.mark.parametrize("segment_rows", ["2000000", "200"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_window_jobs_match_reference(spark, sf001, name, sql, segment_rows):
    spark.conf.set(SEGMENT_ROWS_CONF, segment_rows)
    try:
        assert_same(getattr(plans, name)(spark, sf001), duck(sf001), sql)
    finally:
        spark.conf.unset(SEGMENT_ROWS_CONF)


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {(r.id, r.day): r for r in plans.approx_level_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    groups = con.execute(
        "SELECT id, CAST(to_timestamp(ts) AS DATE) AS day, list(vc ORDER BY vc) FROM "
        "(SELECT DISTINCT seq, id, ts, vc FROM water_readings WHERE vc IS NOT NULL) GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(groups)
    for sensor, day, values in groups:
        row = got[(sensor, day)]
        n = len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (sensor, day, q, est)
            gap = 0 if ranks[0] <= exact_rank <= ranks[-1] else min(abs(ranks[0] - exact_rank), abs(ranks[-1] - exact_rank))
            assert gap <= 0.01 * n, (sensor, day, q, est, exact_rank, ranks[0], ranks[-1])


def test_distinct_sensors_within_five_percent(spark, sf01):
    got = {r.hour_start.replace(tzinfo=None): r.n_sensors_est for r in plans.approx_distinct_sensors_per_hour(spark, sf01).collect()}
    exact = duck(sf01).execute(
        "SELECT to_timestamp(ts - ts % 3600) AS h, count(DISTINCT id) FROM water_readings "
        "WHERE vc IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for hour, d in exact:
        est = got[hour.replace(tzinfo=None)]
        assert abs(est - d) <= 0.05 * d, (hour, est, d)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables_match_reference(spark, odd, name, sql):
    """Nulls, repeated rows and repeated keys, with many segments per key."""
    spark.conf.set(SEGMENT_ROWS_CONF, "300")
    try:
        assert_same(getattr(plans, name)(spark, odd), duck(odd), sql)
    finally:
        spark.conf.unset(SEGMENT_ROWS_CONF)
