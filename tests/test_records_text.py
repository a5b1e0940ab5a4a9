import pytest

from compare import assert_same, duck
from tidewater.operators.records import clean_load
from tidewater.plans import records, series, text

CASES = [
    (records, "union_reading_feeds", records.UNION_READING_FEEDS_SQL),
    (records, "connect_codes_and_notes", records.CONNECT_CODES_AND_NOTES_SQL),
    (records, "project_sensor_ids", records.PROJECT_SENSOR_IDS_SQL),
    (records, "event_time_stamp", records.EVENT_TIME_STAMP_SQL),
    (records, "duplicate_delivery_report", records.DUPLICATE_DELIVERY_REPORT_SQL),
    (records, "readings_clean_load", records.READINGS_CLEAN_LOAD_SQL),
    (records, "sensor_line_rejects", records.SENSOR_LINE_REJECTS_SQL),
    (records, "sensor_line_validation_report", records.SENSOR_LINE_VALIDATION_REPORT_SQL),
    (records, "sensor_line_readings", records.SENSOR_LINE_READINGS_SQL),
    (records, "sensor_lines_to_topic", records.SENSOR_LINES_TO_TOPIC_SQL),
    (records, "alerts_to_topic", records.ALERTS_TO_TOPIC_SQL),
    (records, "all_feeds_load", records.ALL_FEEDS_LOAD_SQL),
    (series, "minute_level_series", series.MINUTE_LEVEL_SERIES_SQL),
    (series, "gateway_cross_check", series.GATEWAY_CROSS_CHECK_SQL),
    (text, "line_tokens", text.LINE_TOKENS_SQL),
    (text, "word_count_table", text.WORD_COUNT_SQL),
    (text, "top_words", text.TOP_WORDS_SQL),
    (text, "word_count_per_file", text.WORD_COUNT_PER_FILE_SQL),
    (text, "word_count_documents", text.WORD_COUNT_DOCUMENTS_SQL),
    (text, "word_count_running", text.WORD_COUNT_RUNNING_SQL),
    (text, "file_keywords", text.FILE_KEYWORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, folder, module, name, sql):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(module, name)(spark, data_dir), duck(data_dir), sql)


def test_clean_load_reports_removed_copies(spark, tmp_path):
    rows = [(1, "a", 5, 3), (1, "a", 5, 3), (1, "a", 5, 3), (2, "a", 6, None), (2, "a", 6, None), (3, "b", 7, 1)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int").selectExpr("*", "now() AS proc_time")
    paths = clean_load(df, str(tmp_path))
    assert spark.read.parquet(paths["report"]).first().repeated_deliveries_removed == 2
    assert spark.read.parquet(paths["readings"]).count() == 2


def test_heavy_hitters_bounds(spark, sf01):
    got = {r.word: r.n_est for r in text.approx_top_words(spark, sf01).collect()}
    con = duck(sf01)
    counts = dict(con.execute(text.WORD_COUNT_SQL).fetchall())
    total = sum(counts.values())
    for w, c in counts.items():
        if c >= 0.01 * total:
            assert w in got, (w, c)
        if c < 0.009 * total:
            assert w not in got, (w, c)
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.001 * total


def test_distinct_words_per_file(spark, sf01):
    got = {r.file_name: r.n_distinct_est for r in text.approx_distinct_words_per_file(spark, sf01).collect()}
    exact = duck(sf01).execute(
        f"WITH {text.TOKENS_CTE} SELECT file_name, count(DISTINCT word) FROM t GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for f, d in exact:
        assert abs(got[f] - d) <= 0.05 * d, (f, got[f], d)
