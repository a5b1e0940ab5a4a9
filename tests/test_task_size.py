"""A task's share of the readings stays small: partitions are not merged by their compressed size."""

import pytest

from tidewater.operators import keyed, watermarks, windows
from tidewater.operators.segments import SEGMENT_ROWS_CONF


@pytest.fixture
def readings(spark):
    """5,000 readings of seven sensors, for segments of 100 rows."""
    spark.conf.set(SEGMENT_ROWS_CONF, "100")
    yield spark.range(5000).selectExpr(
        "id AS seq", "concat('s', id % 7) AS id", "id AS ts", "CAST(id % 50 AS int) AS vc", "timestamp_seconds(id) AS proc_time"
    )
    spark.conf.unset(SEGMENT_ROWS_CONF)


def tasks(df) -> int:
    return df.rdd.getNumPartitions()


def test_sliding_count_windows(readings):
    assert tasks(keyed.count_window_sliding(readings)) >= 50


def test_histogram_changes(readings):
    assert tasks(keyed.histogram_changes(readings)) >= 50


def test_late_side_output(readings):
    assert tasks(watermarks.split_late(readings)[1]) >= 50


def test_window_results(readings):
    assert tasks(watermarks.window_results(watermarks.split_late(readings)[0])) >= 50
    assert tasks(watermarks.event_window_counts(readings)) >= 50
    assert tasks(watermarks.event_window_collect(readings)) >= 50


def test_allowed_lateness(readings):
    assert tasks(watermarks.lateness_refires(readings)) >= 50


def test_sliding_time_windows_remove_copies_in_all_partitions(spark, readings):
    unique = windows.readings(readings)
    assert tasks(unique) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_late_rates(readings):
    assert tasks(watermarks.with_prev_max(readings)) >= 50
