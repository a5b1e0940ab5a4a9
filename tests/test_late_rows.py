import tempfile

from tidewater.streaming import jobs



def batch(spark, rows):
    df = spark.createDataFrame(rows, "seq bigint, arrived_at string, line string")
    return df.selectExpr("seq", "cast(arrived_at as timestamp) as arrived_at", "line")


def test_late_lines_and_late_copies_come_out_once(spark):
    out = tempfile.mkdtemp(prefix="tidewater-test-")
    sink = jobs.once_each(jobs.ingest_lines_sink(out), f"{out}/seen")
    first = [(1, "2026-01-01 00:00:00", "s1 1 10"), (5, "2026-01-01 09:00:00", "s1 5 50")]
    second = [(1, "2026-01-01 00:00:00", "s1 1 10"), (3, "2026-01-01 02:00:00", "s1 3 30"), (6, "2026-01-01 09:01:00", "s1 6 60")]
    sink(batch(spark, first), 0)
    for _ in range(2):  # the second time as a retry
        sink(batch(spark, second), 1)
    got = spark.read.parquet(f"{out}/readings").orderBy("seq")
    assert [r.seq for r in got.collect()] == [1, 3, 5, 6]


def test_late_words_are_counted(spark):
    out = tempfile.mkdtemp(prefix="tidewater-test-")
    sink = jobs.window_words_sink(out)
    sink(batch(spark, [(1, "2026-01-01 09:00:00", "a b")]), 0)
    sink(batch(spark, [(2, "2026-01-01 00:00:10", "a"), (3, "2026-01-01 09:00:30", "a")]), 1)
    got = jobs.added_up(spark, out, ["window_start", "word"]).orderBy("window_start", "word").collect()
    assert [(r.window_start.hour, r.word, r.n) for r in got] == [(0, "a", 1), (9, "a", 2), (9, "b", 1)]
