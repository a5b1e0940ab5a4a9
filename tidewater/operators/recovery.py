"""Second reading of quarantined records: complete readings that are only oddly written are loaded after all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import parse
from tidewater.sinks.files import folder_exists

PLACE = ["source", "kafka_partition", "position"]


def quarantined(lines: DataFrame, topics: DataFrame) -> DataFrame:
    """Sensor lines and topic records that the strict parsers reject, each once, as ``source``
    (``sensor_lines`` or the topic), ``kafka_partition`` (-1 for lines), ``position`` and ``record``."""
    bad_lines = parse.rejects(parse.unique_lines(lines)).select(
        F.lit("sensor_lines").alias("source"), F.lit(-1).alias("kafka_partition"), F.col("seq").alias("position"), F.col("line").alias("record")
    )
    records = topics.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    bad_records = records.where(parse.json_reading(F.col("record_value")).isNull()).select(
        F.col("topic").alias("source"), "kafka_partition", F.col("kafka_offset").alias("position"), F.col("record_value").alias("record")
    )
    return bad_lines.unionByName(bad_records)


def reread(records: DataFrame) -> DataFrame:
    """The quarantined records with ``id``, ``ts`` and ``vc``, all null unless the reading is complete.

    Text that starts with a brace is read as JSON, but only from a topic; other text as a line, and
    from a topic as JSON if that fails. Nothing is rounded or guessed."""
    as_line = F.when(~F.col("record").startswith("{"), parse.odd_line_reading(F.col("record")))
    as_json = F.when(F.col("source") != "sensor_lines", parse.odd_json_reading(F.col("record")))
    whole = lambda r: F.when(r["id"].isNotNull() & r["ts"].isNotNull() & r["vc"].isNotNull(), r)
    return records.withColumn("_r", F.coalesce(whole(as_line), whole(as_json))).select(*records.columns, "_r.id", "_r.ts", "_r.vc")


def recover(records: DataFrame, out_dir: str) -> DataFrame:
    """Add recovered readings to the table ``out_dir/readings`` and write the rest to ``out_dir/quarantine``;
    returns the table.

    Readings that the table has already, by where they came from, are not added again, so a run may
    be repeated, also after one that failed half way."""
    spark = records.sparkSession
    read = reread(records).persist()
    new = read.where(F.col("id").isNotNull()).select(*PLACE, "id", "ts", "vc")
    table = spark.read.schema(new.schema)
    if folder_exists(spark, f"{out_dir}/readings"):
        new = new.join(table.parquet(f"{out_dir}/readings").select(*PLACE), PLACE, "left_anti")
    new.write.mode("append").parquet(f"{out_dir}/readings")
    read.where(F.col("id").isNull()).select(*PLACE, "record").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    read.unpersist()
    return table.parquet(f"{out_dir}/readings")
