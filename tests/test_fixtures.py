"""Semantics on small hand-made inputs: threshold ties, out-of-order arrival,
lateness boundaries, and the line-splitting and parsing edge cases."""

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import space_split
from tidewater.operators import keyed, parse, watermarks, windows
from tidewater.operators.segments import SEGMENT_ROWS_CONF, plan_segments

# Twelve readings of two sensors, arriving out of event-time order.
READINGS = [
    (1, "s1", 1, 10), (2, "s1", 2, 20), (3, "s2", 3, 7), (4, "s1", 5, 31),
    (5, "s1", 4, 20), (6, "s1", 12, 50), (7, "s2", 9, 7), (8, "s1", 13, 5),
    (9, "s1", 6, 20), (10, "s2", 16, 30), (11, "s1", 8, 25), (12, "s2", 24, 19),
]


@pytest.fixture(params=["1000000", "1"], ids=["one-segment", "many-segments"])
def readings(spark, request):
    spark.conf.set(SEGMENT_ROWS_CONF, request.param)
    # a repeated delivery and a row without a level must not change any result
    rows = READINGS + [(6, "s1", 12, 50), (13, "s1", 30, None)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int").withColumn(
        "proc_time", F.timestamp_seconds("seq")
    )
    yield df.where(F.col("seq") != 13)
    spark.conf.unset(SEGMENT_ROWS_CONF)


def by_seq(df, col):
    return {r["seq"]: r[col] for r in df.collect()}


def test_jump_alerts_skip_exact_threshold(readings):
    got = sorted(r.seq for r in keyed.jump_alerts(readings).collect())
    assert got == [4, 5, 6, 8, 9, 10, 12]


def test_running_sums(readings):
    assert by_seq(keyed.running_sum(readings), "sum_vc") == {
        1: 10, 2: 30, 3: 7, 4: 61, 5: 81, 6: 131, 7: 14, 8: 136, 9: 156, 10: 44, 11: 181, 12: 63
    }


def test_running_reduce_keeps_first_arrived_ts(spark):
    df = spark.createDataFrame([(1, "s1", 9, 1), (2, "s1", 2, 1)], "seq long, id string, ts long, vc int")
    got = [(r.seq, r.first_ts, r.sum_vc) for r in keyed.running_reduce(df).orderBy("seq").collect()]
    assert got == [(1, 9, 1), (2, 9, 2)]


def test_running_top3(readings):
    got = {k: list(v) for k, v in by_seq(keyed.running_top_k(readings), "top3").items()}
    assert got[5] == [31, 20, 20] and got[9] == [50, 31, 20] and got[11] == [50, 31, 25]
    assert got[12] == [30, 19, 7] and got[1] == [10]


def test_count_windows(readings):
    assert by_seq(keyed.count_window_sliding(readings), "n") == {2: 2, 5: 4, 7: 2, 8: 5, 11: 5, 12: 4}
    tumbling = sorted((r.id, r.sum_vc) for r in keyed.count_window_tumbling(readings).collect())
    assert tumbling == [("s1", 61), ("s1", 75), ("s2", 44)]
    endless = sorted((r.id, r.sum_vc) for r in keyed.global_window(readings).collect())
    assert endless == [("s1", 81), ("s1", 181), ("s2", 63)]


def test_final_histogram(readings):
    got = {(r.id, r.vc): r.n for r in keyed.final_histogram(readings).collect()}
    assert got[("s1", 20)] == 3 and got[("s2", 7)] == 2 and sum(got.values()) == 12


def test_prev_max_spans_sensors(readings):
    got = by_seq(watermarks.out_of_order_flags(readings), "prev_max")
    assert [got[s] for s in range(1, 13)] == [None, 1, 2, 3, 5, 5, 12, 12, 13, 13, 16, 16]


def test_event_windows_drop_closed(readings):
    counts = {(r.id, r.window_start.timestamp()): r.n for r in watermarks.event_window_counts(readings, 5, 0).collect()}
    assert counts == {("s1", 0): 2, ("s1", 5): 1, ("s1", 10): 2, ("s2", 0): 1, ("s2", 15): 1, ("s2", 20): 1}
    lists = {
        (r.id, r.window_start.timestamp()): [x.seq for x in r.readings]
        for r in watermarks.event_window_collect(readings, 10, 3).collect()
    }
    assert lists == {("s1", 0): [1, 2, 4, 5], ("s1", 10): [6, 8], ("s2", 0): [3, 7], ("s2", 10): [10], ("s2", 20): [12]}


def test_allowed_lateness(readings):
    _, late = watermarks.split_late(readings, 10, 3, 2)
    assert [r.seq for r in late.collect()] == [11]
    fired = {
        (r.id, r.window_start.timestamp(), r.firing): list(r.seqs)
        for r in watermarks.lateness_refires(readings, 10, 3, 2).collect()
    }
    assert fired[("s1", 0, 1)] == [1, 2, 4, 5]
    assert fired[("s1", 0, 2)] == [1, 2, 4, 5, 9]
    assert ("s1", 0, 3) not in fired


def test_timer_firings(readings):
    got = sorted((r.id, r.fired_seq) for r in watermarks.timer_firings(readings, deadline=5, delay=2).collect())
    assert got == [(k, s) for k in ("s1", "s2") for s in (6, 8, 10, 12)]


def test_sliding_and_session_windows(readings):
    sliding = {(r.id, r.window_start.timestamp()): r.n for r in windows.sliding_counts(readings).collect()}
    assert {k: v for k, v in sliding.items() if k[0] == "s1"} == {("s1", -5): 3, ("s1", 0): 6, ("s1", 5): 5, ("s1", 10): 2}
    sessions = sorted(
        (r.id, r.session_start.timestamp(), r.session_end.timestamp(), r.n) for r in windows.sessions(readings, 3).collect()
    )
    assert sessions[:2] == [("s1", 1, 11, 6), ("s1", 12, 16, 2)]
    assert [s[1:] for s in sessions[2:]] == [(3, 6, 1), (9, 12, 1), (16, 19, 1), (24, 27, 1)]


def test_processing_time_windows(readings):
    got = {(r.id, r.window_start.timestamp()): (r.n) for r in windows.tumbling_counts(readings).collect()}
    assert got == {("s1", 0): 7, ("s1", 10): 1, ("s2", 0): 2, ("s2", 10): 2}
    folds = {(r.id, r.window_start.timestamp()): (r.joined_ids, r.first_ts, r.last_vc) for r in windows.window_fold(readings).collect()}
    assert folds[("s1", 0)] == ("_".join(["s1"] * 7), 1, 20) and folds[("s2", 10)] == ("s2_s2", 16, 19)


@pytest.mark.parametrize(
    "line,tokens",
    [("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), ("  ", []), ("a\tb", ["a\tb"])],
)
def test_single_space_split(spark, line, tokens):
    assert spark.range(1).select(space_split(F.lit(line)).alias("t")).first().t == tokens


@pytest.mark.parametrize(
    "line,outcome,parsed",
    [
        ("s1 1 10", "ok", ("s1", 1, 10)),
        ("s1 1 10 extra", "ok", ("s1", 1, 10)),
        ("s1 -1 +5", "ok", ("s1", -1, 5)),
        (" 1 2", "ok", ("", 1, 2)),
        ("s1 1", "missing_field", None),
        ("s1,1,10", "missing_field", None),
        ("s1  1 10", "bad_ts", None),
        ("s1 1 1.5", "bad_vc", None),
        ("s1 1 5\t", "bad_vc", None),
        ("s1 1 2147483648", "bad_vc", None),
        ("s1 9223372036854775808 1", "bad_ts", None),
        ("s1 1 ٥", "bad_vc", None),
    ],
)
def test_line_parsing(spark, line, outcome, parsed):
    # sensor lines made up for the test, including deliberately malformed ones
    df = spark.createDataFrame([(1, line)], "seq long, line string")
    row = parse.classify_lines(df).first()
    assert row.outcome == outcome
    if parsed:
        assert (row.id, row.ts, row.vc) == parsed


@pytest.mark.parametrize(
    "value,ok",
    [
        ('{"id":"s1","ts":1767225601,"vc":10}', True),
        ('{ "vc": 10, "extra": [1], "id": "s\\u00e9", "ts": 5 }', True),
        ('{"id":"s1","ts":1,"vc":"10"}', False),
        ('{"id":"s1","ts":1,"vc":null}', False),
        ('{"id":"s1","ts":1.0,"vc":1}', False),
        ('{"id":"s1","ts":1e3,"vc":1}', False),
        ('{"id":1,"ts":1,"vc":1}', False),
        ('{"id":"s1","ts":1,"vc":2147483648}', False),
        ('{"id":"s1","ts":1', False),
        ("s1 1 10", False),
        ('{"id":"s1","ts":1,"vc":1} trailing', False),
        ('{"id":"s1","ts":1,"vc":1} {"id":"s2","ts":2,"vc":2}', False),
        ('{"id":"s1","ts":1,"vc":1} }', False),
        ('{"id":"s1","ts":1,"vc":1}, garbage {}', False),
        (None, False),
    ],
)
def test_json_readings(spark, value, ok):
    # message values made up for the test, including malformed ones
    df = spark.createDataFrame([(0, 1, value)], "kafka_partition int, kafka_offset long, value string")
    good, bad = parse.parse_json_readings(df)
    assert good.count() == (1 if ok else 0) and bad.count() == (0 if ok else 1)


def test_a_stray_value_leaves_segments_even(spark):
    rows = spark.range(1, 20001).select(F.col("id").alias("seq"))
    stray = rows.unionByName(spark.createDataFrame([(10**15,), (-(10**15),)], "seq long"))
    segments = plan_segments(stray, "seq", rows_per_segment=1000)
    sizes = [r["count"] for r in stray.groupBy(segments.expr()).count().collect()]
    assert max(sizes) <= 1100 and len(sizes) <= segments.segments


def test_a_far_future_reading_closes_windows_once(spark):
    """One reading thousands of years ahead ends all earlier windows without listing those between."""
    rows = [(1, "a", 1, 5), (2, "a", 12, 5), (3, "b", 200_000_000_001, 5), (4, "a", 3, 5), (5, "b", 200_000_000_002, 5)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    got = watermarks.lateness_refires(df).select("id", "firing", "seqs").collect()
    assert sorted((r.id, r.firing, list(r.seqs)) for r in got) == [("a", 1, [1]), ("a", 1, [2]), ("b", 1, [3, 5])]
