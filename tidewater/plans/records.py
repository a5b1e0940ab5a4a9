"""Record-level jobs: unions, connected streams, projections, cleaning and parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import feeds, keyed, parse, records, recovery
from tidewater.session import fresh_dir, use_utc
from tidewater.sources.tables import read_table, relay_readings, sensor_lines, topic_records, water_readings

READING_COLUMNS = ["seq", "id", "ts", "vc", "proc_time"]


def union_reading_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of both gateway feeds, copies included."""
    return records.union_all(
        water_readings(spark, data_dir).select(*READING_COLUMNS),
        relay_readings(spark, data_dir).select(*READING_COLUMNS),
    )


UNION_READING_FEEDS_SQL = """
SELECT seq, id, ts, vc, proc_time FROM water_readings
UNION ALL
SELECT seq, id, ts, vc, proc_time FROM relay_readings
"""


def connect_codes_and_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm codes and operator notes merged into one text stream."""
    return records.connect(read_table(spark, data_dir, "alarm_codes"), read_table(spark, data_dir, "operator_notes"))


CONNECT_CODES_AND_NOTES_SQL = """
SELECT CAST(code AS VARCHAR) AS value FROM alarm_codes
UNION ALL
SELECT note AS value FROM operator_notes
"""


def project_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered reading projected to its sensor id."""
    return records.project_ids(water_readings(spark, data_dir))


PROJECT_SENSOR_IDS_SQL = "SELECT DISTINCT seq, id FROM water_readings"


def event_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered reading with its event-time instant."""
    use_utc(spark)
    return records.stamp_event_time(water_readings(spark, data_dir))


EVENT_TIME_STAMP_SQL = """
SELECT DISTINCT seq, id, ts, vc, to_timestamp(ts) AS event_time FROM water_readings
"""


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence numbers delivered more than once, with their copies."""
    return records.repeated_deliveries(water_readings(spark, data_dir))


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT seq, any_value(id) AS id, count(*) AS copies FROM water_readings GROUP BY seq HAVING count(*) > 1
"""


def readings_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads clean readings and a quarantine of rows without a level into tables,
    and returns the clean table."""
    result = records.clean_load(water_readings(spark, data_dir), fresh_dir(spark, "clean-load"))
    return spark.read.parquet(result["readings"])


READINGS_CLEAN_LOAD_SQL = """
SELECT DISTINCT seq, id, ts, vc, proc_time FROM water_readings WHERE vc IS NOT NULL
"""

# Sensor line parsing with single-space splitting (trailing empty fields dropped).
LINE_OUTCOMES_CTES = """
l AS (SELECT DISTINCT seq, line FROM sensor_lines),
f AS (SELECT seq, line,
             CASE WHEN line = '' THEN ['']
                  WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS fs
      FROM l),
c AS (SELECT seq, line, fs[1] AS id, len(fs) AS nf,
             CASE WHEN len(fs) >= 2 AND regexp_full_match(fs[2], '[+-]?[0-9]+')
                  THEN TRY_CAST(fs[2] AS BIGINT) END AS ts,
             CASE WHEN len(fs) >= 3 AND regexp_full_match(fs[3], '[+-]?[0-9]+')
                  THEN TRY_CAST(fs[3] AS INTEGER) END AS vc
      FROM f),
o AS (SELECT *, CASE WHEN nf < 3 THEN 'missing_field' WHEN ts IS NULL THEN 'bad_ts'
                     WHEN vc IS NULL THEN 'bad_vc' ELSE 'ok' END AS outcome
      FROM c)"""


def sensor_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid sensor lines with the first reason they fail."""
    return parse.rejects(parse.unique_lines(sensor_lines(spark, data_dir)))


SENSOR_LINE_REJECTS_SQL = f"""
WITH {LINE_OUTCOMES_CTES}
SELECT seq, line, outcome AS reason FROM o WHERE outcome <> 'ok'
"""


def sensor_line_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines per parse outcome with the first example of each."""
    return parse.validation_report(parse.unique_lines(sensor_lines(spark, data_dir)))


SENSOR_LINE_VALIDATION_REPORT_SQL = f"""
WITH {LINE_OUTCOMES_CTES}
SELECT outcome, count(*) AS n_lines, min(seq) AS first_seq FROM o GROUP BY outcome
"""


def sensor_lines_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sensor lines as keyless JSON records, ready to publish to a topic."""
    return records.line_messages(parse.unique_lines(sensor_lines(spark, data_dir)))


SENSOR_LINES_TO_TOPIC_SQL = f"""
WITH {LINE_OUTCOMES_CTES}
SELECT seq, CAST(json_object('id', id, 'ts', ts, 'vc', vc) AS VARCHAR) AS value FROM o WHERE outcome = 'ok'
"""


def sensor_line_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sensor lines as typed readings (the batch form of the line ingest)."""
    return parse.parse_readings(parse.unique_lines(sensor_lines(spark, data_dir)))


SENSOR_LINE_READINGS_SQL = f"""
WITH {LINE_OUTCOMES_CTES}
SELECT seq, id, ts, vc FROM o WHERE outcome = 'ok'
"""


def alerts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level jump alerts as keyless JSON records, ready to publish to a topic."""
    return records.alert_messages(keyed.jump_alerts(water_readings(spark, data_dir), threshold=10))


ALERTS_TO_TOPIC_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM water_readings WHERE vc IS NOT NULL),
p AS (SELECT seq, id, ts, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM r)
SELECT seq, CAST(json_object('id', id, 'ts', ts, 'vc', vc, 'prev_vc', prev_vc) AS VARCHAR) AS value
FROM p WHERE abs(CAST(vc AS BIGINT) - CAST(prev_vc AS BIGINT)) > 10
"""


def all_feeds_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the readings of both gateways, the line feed and the topics into one table, each reading
    once with its deliveries by feed, and sets rejected deliveries aside."""
    feeds_read = (water_readings, relay_readings, sensor_lines, topic_records)
    deliveries = feeds.all_deliveries(*(table(spark, data_dir) for table in feeds_read))
    return spark.read.parquet(feeds.load_feeds(deliveries, fresh_dir(spark, "all-feeds"))["readings"])


ALL_FEEDS_LOAD_SQL = f"""
WITH {LINE_OUTCOMES_CTES},
j AS (SELECT TRY_CAST(record_value AS JSON) AS js
      FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, record_value FROM topic_records)),
d AS (SELECT 'main' AS feed, id, ts, vc FROM (SELECT DISTINCT seq, id, ts, vc FROM water_readings WHERE vc IS NOT NULL)
      UNION ALL
      SELECT 'relay', id, ts, vc FROM (SELECT DISTINCT seq, id, ts, vc FROM relay_readings WHERE vc IS NOT NULL)
      UNION ALL
      SELECT 'lines', id, ts, vc FROM o WHERE outcome = 'ok'
      UNION ALL
      SELECT 'topic', js ->> '$.id', TRY_CAST(js ->> '$.ts' AS BIGINT), TRY_CAST(js ->> '$.vc' AS INTEGER) FROM j
      WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.id') = 'VARCHAR'
        AND json_type(js, '$.ts') IN ('BIGINT', 'UBIGINT') AND json_type(js, '$.vc') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(js ->> '$.ts' AS BIGINT) IS NOT NULL AND TRY_CAST(js ->> '$.vc' AS INTEGER) IS NOT NULL)
SELECT id, ts, vc, count(*) FILTER (feed = 'main') AS n_main, count(*) FILTER (feed = 'relay') AS n_relay,
       count(*) FILTER (feed = 'lines') AS n_lines, count(*) FILTER (feed = 'topic') AS n_topic
FROM d GROUP BY id, ts, vc
"""


def rejected_readings_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings recovered from rejected sensor lines and topic records, loaded into a table of their own."""
    records_ = recovery.quarantined(sensor_lines(spark, data_dir), topic_records(spark, data_dir))
    return recovery.recover(records_, fresh_dir(spark, "recovered"))
