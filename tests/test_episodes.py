import random
import re

import pytest

from compare import assert_same, duck
from tidewater.operators import episodes, watermarks
from tidewater.operators.segments import SEGMENT_ROWS_CONF
from tidewater.plans import series

SCHEMA = "seq long, id string, ts long, vc int"


@pytest.fixture(params=["1000000", "200", "1"])
def segment_rows(spark, request):
    spark.conf.set(SEGMENT_ROWS_CONF, request.param)
    yield int(request.param)
    spark.conf.unset(SEGMENT_ROWS_CONF)


def test_floods_match_reference(spark, sf001, odd, segment_rows):
    for folder in (sf001, odd) if segment_rows > 1 else ():
        assert_same(series.high_water_episodes(spark, folder), duck(folder), series.HIGH_WATER_EPISODES_SQL)


def test_glitches_neither_start_nor_end_a_flood(spark, segment_rows):
    levels = [5] * 8 + [90] + [5] * 6 + [30, 31, 32, 0, 33, 34] + [5] * 9
    rows = [(i, "a", 10 * i, v) for i, v in enumerate(levels)] + [(0, "a", 0, 5), (99, "b", 7, 50), (98, "b", 9, None)]
    got = episodes.high_water(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.id, r.start_seq, r.n, r.peak, r.normal) for r in got] == [("a", 15, 5, 32, 5)]  # the last high level has low ones after it


def test_a_long_silence_ends_a_flood(spark, segment_rows):
    rows = [(i, "a", i, 1) for i in range(20)] + [(20 + i, "a", 100 + i + (301 if i > 3 else 0), 40) for i in range(9)]
    got = episodes.high_water(spark.createDataFrame(rows, SCHEMA)).orderBy("start_seq").collect()
    assert [(r.start_seq, r.n) for r in got] == [(20, 4), (24, 5)]
    assert episodes.high_water(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("reach", [1, 2, 3])
def test_steady_levels_across_segments(spark, segment_rows, reach):
    """Each reading's neighbours are found wherever segments end; copies, and rows without a level or a sensor, do not count."""
    rng = random.Random(3)
    rows = [(i, rng.choice("aab"), rng.randint(0, 40), rng.choice([None, -9, 4, 4, 30, 2**31 - 1])) for i in range(60)] + [(60, "c", 5, 7)]
    df = spark.createDataFrame(rows + rows[:9] + [(70, None, 3, 1), (71, None, 4, 1)], SCHEMA)
    want = []
    for sensor in "abc":
        own = sorted((ts, seq, vc) for seq, of, ts, vc in rows if of == sensor and vc is not None)
        for i, (ts, seq, _) in enumerate(own):
            near = sorted(vc for _, _, vc in own[max(0, i - reach) : i + reach + 1])
            want.append((sensor, ts, seq, near[(len(near) - 1) // 2], own[i - 1] if i else None))
    got = episodes.steady_levels(df, reach).select("id", "ts", "seq", "steady", "_previous").collect()
    assert sorted((*r[:4], r[4] and tuple(r[4])) for r in got) == sorted(want)


def test_floods_shuffle_the_readings_once(spark, sf001):
    floods = series.high_water_episodes(spark, sf001)
    floods.collect()
    plan = floods._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
    shuffles = re.findall(r"(?<!Reused)Exchange hashpartitioning\(id#\d+, _segment#\d+L, \d+\), REPARTITION_BY_NUM, \[plan_id=(\d+)\]", plan)
    assert len(set(shuffles)) == 1


def test_loss_by_delay_of_readings_in_order_is_nothing(spark):
    for rows in ([], [(i, "a", 5 * i, 1) for i in range(9)]):
        assert [tuple(r) for r in watermarks.loss_by_delay(spark.createDataFrame(rows, SCHEMA)).collect()] == [(0, 0, 0)]


def test_loss_by_delay_across_cells(spark):
    times = [500, 3, 480, 4, 900, 455, 899, 12]
    df = spark.createDataFrame([(i, "a", t, 1) for i, t in enumerate(times)], SCHEMA)
    whole, cut = (sorted(map(tuple, watermarks.loss_by_delay(df, cell=c).collect())) for c in (1 << 16, 7))
    assert whole == cut == [(0, 6, 5), (1, 5, 4), (11, 4, 3), (441, 3, 2), (491, 1, 1), (881, 0, 0)]
