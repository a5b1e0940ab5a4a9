"""Archive of topic records: named log files of limited size in folders by hour.

A record is one line of JSON, so null and empty text, line breaks and tabs come back as
they were. Files are filled in the order of the records' offsets, and a file's name says
where it starts. A batch that runs again therefore writes the same files again, each as
a whole, and neither loses nor repeats a record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import utc_hour_bucket
from tidewater.session import use_utc
from tidewater.sinks.files import write_whole

LIMIT_BYTES = 1024
#: Offsets of a topic partition that are filled into files in one go, so that no task gets a whole busy hour.
RUN_OFFSETS = 1 << 16

RECORD = "topic string, kafka_partition int, kafka_offset bigint, record_key string, record_value string"


def archive_lines(records: DataFrame, limit: int = LIMIT_BYTES) -> DataFrame:
    """Records of the topic source's columns as rows ``(bucket, file_name, kafka_offset, line)``.

    A file takes records until their values have ``limit`` bytes: those that start within
    the same ``limit`` bytes of their run share one."""
    use_utc(records.sparkSession)
    text = lambda name: F.col(name).cast("string")
    r = records.select(
        utc_hour_bucket(F.col("timestamp")).alias("bucket"), "topic", F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), text("key").alias("record_key"), text("value").alias("record_value"),
    )
    run = ["bucket", "topic", "kafka_partition", F.expr(f"kafka_offset div {RUN_OFFSETS}")]
    in_order = Window.partitionBy(*run).orderBy("kafka_offset")
    size = F.coalesce(F.octet_length("record_value"), F.lit(0)).cast("bigint")
    r = r.withColumn("_start", F.coalesce(F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    r = r.withColumn("_file", F.expr(f"_start div {limit}"))
    first = F.min("kafka_offset").over(Window.partitionBy(*run, "_file"))
    name = F.format_string("archive-%s-%d-%d.log", "topic", "kafka_partition", first)
    columns = ["topic", "kafka_partition", "kafka_offset", "record_key", "record_value"]
    line = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return r.select("bucket", name.alias("file_name"), "kafka_offset", line.alias("line"))


def archive_sink(out_dir: str, limit: int = LIMIT_BYTES) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink for records of the topic source's columns, to ``out_dir/<yyyy-MM-dd--HH>/archive-*.log``.

    A batch closes its files, so the stream's trigger interval limits their age."""

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, lines = None, []
        for batch in batches:
            for bucket, name, line in zip(*(batch.column(c).to_pylist() for c in ("bucket", "file_name", "line"))):
                if place != (bucket, name):
                    if lines:
                        write_whole(out_dir, "/".join(place), "".join(lines).encode())
                    place, lines = (bucket, name), []
                lines.append(f"{line}\n")
            yield pa.record_batch({"n": [batch.num_rows]})
        if lines:
            write_whole(out_dir, "/".join(place), "".join(lines).encode())

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = archive_lines(batch, limit).repartition("bucket", "file_name")
        lines.sortWithinPartitions("bucket", "file_name", "kafka_offset").mapInArrow(write_files, "n bigint").agg(F.sum("n")).collect()

    return write


def archived(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records of an archive as they were, with the folder and the name of their file."""
    lines = spark.read.option("lineSep", "\n").text(f"{out_dir}/*/archive*.log")
    bucket = F.element_at(F.split("_metadata.file_path", "/"), -2)
    found = lines.select(F.from_json("value", RECORD).alias("r"), bucket.alias("bucket"), F.col("_metadata.file_name").alias("file_name"))
    return found.select("r.*", "bucket", "file_name")
