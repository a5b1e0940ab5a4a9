import re

import pyarrow as pa
import pytest

from compare import assert_same, duck
from tidewater.operators import keyed
from tidewater.operators.readings import readings
from tidewater.plans import keyed as plans
from tidewater.operators.segments import SEGMENT_ROWS_CONF
from tidewater.sources.tables import water_readings

CASES = [
    ("level_jump_alerts", plans.LEVEL_JUMP_ALERTS_SQL),
    ("running_reduce", plans.RUNNING_REDUCE_SQL),
    ("running_level_sum", plans.RUNNING_LEVEL_SUM_SQL),
    ("level_histogram_changes", plans.LEVEL_HISTOGRAM_CHANGES_SQL),
    ("final_level_histogram", plans.FINAL_LEVEL_HISTOGRAM_SQL),
    ("count_window_sliding", plans.COUNT_WINDOW_SLIDING_SQL),
    ("count_window_tumbling", plans.COUNT_WINDOW_TUMBLING_SQL),
    ("global_window_trigger", plans.GLOBAL_WINDOW_TRIGGER_SQL),
    ("running_top3_levels", plans.RUNNING_TOP3_LEVELS_SQL),
    ("running_level_histogram", plans.RUNNING_LEVEL_HISTOGRAM_SQL),
    ("key_grouped_readings", plans.KEY_GROUPED_READINGS_SQL),
]


@pytest.mark.parametrize("segment_rows", ["2000000", "300"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_keyed_matches_reference(spark, sf001, name, sql, segment_rows):
    """Results equal the reference SQL whether a key spans one segment or many."""
    spark.conf.set(SEGMENT_ROWS_CONF, segment_rows)
    try:
        assert_same(getattr(plans, name)(spark, sf001), duck(sf001), sql)
    finally:
        spark.conf.unset(SEGMENT_ROWS_CONF)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables_match_reference(spark, odd, name, sql):
    """Nulls, repeated rows and repeated keys, with many segments per key."""
    spark.conf.set(SEGMENT_ROWS_CONF, "300")
    try:
        assert_same(getattr(plans, name)(spark, odd), duck(odd), sql)
    finally:
        spark.conf.unset(SEGMENT_ROWS_CONF)


def test_written_readings_keep_each_sensor_in_one_sorted_file(spark, sf001):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # or all of these few rows end up in one file
    try:
        table = plans.key_grouped_readings(spark, sf001)
    finally:
        spark.conf.unset(merging)
    places = {}
    for file in table.inputFiles():
        for seq, sensor in spark.read.parquet(file).coalesce(1).select("seq", "id").collect():
            places.setdefault(sensor, []).append((file, seq))
    assert len(places) > 1 and len({file for rows in places.values() for file, _ in rows}) > 1
    for rows in places.values():
        assert len({file for file, _ in rows}) == 1 and rows == sorted(rows)


@pytest.mark.parametrize("job", [plans.running_reduce, plans.count_window_tumbling])
def test_readings_are_scanned_once(spark, sf001, job):
    result = job(spark, sf001)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "run", [keyed.count_window_tumbling, keyed.histogram_changes, keyed.count_window_sliding, keyed.global_window]
)
def test_cached_readings_are_shuffled_and_sorted_once(spark, sf001, run):
    rows = readings(water_readings(spark, sf001)).persist()
    result = run(rows, unique=True)
    found = result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(.*_segment#\d+L, \d+\), REPARTITION_BY_NUM", plan)) == 1
    assert plan.count("[row_number()") == 1
    assert sorted(found) == sorted(run(rows).collect())
    rows.unpersist()


def test_histograms_go_on_over_batches_and_start_anew_with_a_segment():
    """Neighbouring readings are folded and handed on together; levels stand in the order in which they came."""
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.map_(pa.int32(), pa.int64())]
    batches = [
        pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["id", "seq", "segment", "vc", "before"])
        for columns in [
            (["a", "a"], [1, 2], [0, 0], [9, 7], [None, None]),
            (["a", "a", "b"], [3, 4, 5], [0, 1, 1], [9, 8, 9], [None, [(9, 2), (7, 1)], None]),
        ]
    ]
    (found,) = keyed._histograms(iter(batches), "id", "seq")
    assert [(r["seq"], r["id"], r["histogram"]) for r in found.to_pylist()] == [
        (1, "a", [(9, 1)]), (2, "a", [(9, 1), (7, 1)]), (3, "a", [(9, 2), (7, 1)]),
        (4, "a", [(9, 2), (7, 1), (8, 1)]), (5, "b", [(9, 1)]),
    ]
