import pytest

from compare import assert_same, duck
from tidewater.operators.segments import SEGMENT_ROWS_CONF
from tidewater.plans import watermarks as plans

CASES = [
    ("out_of_order_flags", plans.OUT_OF_ORDER_FLAGS_SQL),
    ("bounded_watermark_marks", plans.BOUNDED_WATERMARK_MARKS_SQL),
    ("event_window_counts_ordered", plans.EVENT_WINDOW_COUNTS_ORDERED_SQL),
    ("event_window_collect_disordered", plans.EVENT_WINDOW_COLLECT_DISORDERED_SQL),
    ("late_side_output", plans.LATE_SIDE_OUTPUT_SQL),
    ("late_rate_per_sensor", plans.LATE_RATE_PER_SENSOR_SQL),
    ("watermark_lag_report", plans.WATERMARK_LAG_REPORT_SQL),
    ("event_timer_firings", plans.EVENT_TIMER_FIRINGS_SQL),
    ("allowed_lateness_refires", plans.ALLOWED_LATENESS_REFIRES_SQL),
    ("late_window_corrections", plans.LATE_WINDOW_CORRECTIONS_SQL),
    ("late_loss_by_delay", plans.LATE_LOSS_BY_DELAY_SQL),
]


@pytest.mark.parametrize("segment_rows", ["2000000", "250"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_watermark_jobs_match_reference(spark, sf001, name, sql, segment_rows):
    """Results equal the reference SQL with one segment or many."""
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
