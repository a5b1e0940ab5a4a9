"""Alerts of silent sensors against a plain walk through the readings, on a table and on streams cut in any way."""

import random
import tempfile

import pytest

from tidewater.operators.silence import offline_alerts
from tidewater.streaming.carried import offline_sink

SCHEMA = "seq bigint, id string, ts bigint, vc int"


def readings(seed, n=400):
    """Made-up readings with silences, stragglers and a rare jump ahead."""
    rng, now, rows = random.Random(seed), 1000, []
    for seq in range(n):
        now += rng.choice([0, 1, 5, 40]) + (2000 if rng.random() < 0.01 else 0)
        late = rng.choice([0, 0, 0, 3, 350, 700])
        rows.append((seq * 2, rng.choice(["hot"] * 6 + ["s1", "s2", "s3", ""]), now - late, rng.choice([None, 1, 2, 3])))
    return rows


def walk(rows, timeout=300, delay=2):
    newest, last, raised = None, {}, {}
    for seq, sensor, ts, vc in sorted(set(rows), key=lambda r: r[0]):
        if vc is None:
            continue
        newest = ts if newest is None else max(newest, ts)
        last[sensor] = max(last.get(sensor, ts), ts)
        for who, at in last.items():
            if newest - delay > at + timeout:
                raised.setdefault((who, at), seq)
    return sorted((*k, v) for k, v in raised.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_equal_a_plain_walk(spark, seed):
    rows = readings(seed)
    spark.conf.set("tidewater.segment.rows", "50")
    try:
        got = offline_alerts(spark.createDataFrame(rows + rows[::9], SCHEMA)).collect()
    finally:
        spark.conf.unset("tidewater.segment.rows")
    assert len(got) > 10 and sorted(map(tuple, got)) == walk(rows)


@pytest.mark.parametrize("cuts", [[0, 800], [0, 2, 300, 302, 800]])
def test_alerts_do_not_depend_on_the_cuts(spark, cuts):
    rows, out = readings(3), tempfile.mkdtemp(prefix="tidewater-test-")
    for batch_id, (start, end) in enumerate(zip(cuts, cuts[1:])):
        part = [r for r in rows if start <= r[0] < end] + [r for r in rows if r[0] < start][-5:]
        for _ in range(1 + batch_id % 2):  # every other batch runs again
            offline_sink(out)(spark.createDataFrame(part, SCHEMA), batch_id)
    got = spark.read.parquet(f"{out}/results").selectExpr("id", "unix_seconds(silent_since)", "alert_seq").collect()
    assert sorted(map(tuple, got)) == walk(rows)


def test_no_readings_no_alerts(spark):
    assert offline_alerts(spark.createDataFrame([], SCHEMA)).count() == 0
