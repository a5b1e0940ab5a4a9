"""Record-level operators: unions, connected streams, projections and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import parse

READING_COLUMNS = ["seq", "id", "ts", "vc", "proc_time"]


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge inputs of one type, keeping every row and copy; no order between inputs."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect(codes: DataFrame, notes: DataFrame, code: str = "code", note: str = "note") -> DataFrame:
    """Merge an integer stream and a text stream into one text stream, with one
    handler per side: a code becomes its decimal text, a note stays as it is."""
    left = codes.select(F.col(code).cast("string").alias("value"))
    right = notes.select(F.col(note).cast("string").alias("value"))
    return left.unionByName(right)


def project_ids(df: DataFrame, order: str = "seq", key: str = "id") -> DataFrame:
    """Each delivered reading projected to its key, one row per delivery."""
    return df.select(order, key).dropDuplicates([order])


def stamp_event_time(df: DataFrame) -> DataFrame:
    """Every delivered reading, null levels included, with its event-time instant."""
    return (
        df.select("seq", "id", "ts", "vc")
        .dropDuplicates(["seq"])
        .withColumn("event_time", F.timestamp_seconds("ts"))
    )


def repeated_deliveries(df: DataFrame) -> DataFrame:
    """Sequence numbers delivered more than once, with their number of copies."""
    return (
        df.groupBy("seq")
        .agg(F.first("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def clean_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per delivery with a level, and the quarantine of rows without one."""
    clean = df.where(F.col("vc").isNotNull()).select(*READING_COLUMNS).dropDuplicates(["seq"])
    quarantine = df.where(F.col("vc").isNull())
    return clean, quarantine


def clean_load(df: DataFrame, out_dir: str) -> dict[str, str]:
    """Write clean readings, the quarantine and a report under ``out_dir``; returns their paths.

    The report has one row with ``repeated_deliveries_removed``, the repeated deliveries left
    out of the clean table: the rows with a level that it does not have."""
    spark = df.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("readings", "quarantine", "report")}
    clean, quarantine = clean_split(df)
    clean.write.parquet(paths["readings"])
    quarantine.write.parquet(paths["quarantine"])
    # Both counts read next to nothing: the level alone, and the number of rows written.
    removed = df.where(F.col("vc").isNotNull()).count() - spark.read.parquet(paths["readings"]).count()
    spark.createDataFrame([(removed,)], "repeated_deliveries_removed bigint").write.parquet(paths["report"])
    return paths


def line_messages(lines: DataFrame) -> DataFrame:
    """Valid sensor lines as ``(seq, value)``, a compact JSON record to publish."""
    return parse.parse_readings(lines).select("seq", parse.to_json_record("id", "ts", "vc").alias("value"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Level jump alerts as ``(seq, value)``, a compact JSON record to publish."""
    return alerts.select("seq", parse.to_json_record("id", "ts", "vc", "prev_vc").alias("value"))
