"""Message-topic source and sink.

By default these speak to Kafka, for which Spark's connector must be on the classpath;
any other streaming format with the same columns can stand in, such as a folder of
Parquet files. Records carry no key; values are JSON text. Delivery is at least once: a
retried micro-batch may write a record again. Each record therefore carries the ``seq``
of its reading as a header, and ``unique_messages`` drops repeats by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

TOPIC_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


def topic_source(
    spark: SparkSession, topic: str, group_prefix: str, options: dict[str, str], fmt: str = "kafka"
) -> DataFrame:
    """Subscribe to one topic from the earliest offset under a consumer-group prefix.

    ``options`` say where it is, such as ``kafka.bootstrap.servers`` or ``path``."""
    source = spark.readStream.format(fmt)
    if fmt != "kafka":
        source = source.schema(TOPIC_SCHEMA)
    subscription = {"subscribe": topic, "startingOffsets": "earliest", "groupIdPrefix": group_prefix}
    return source.options(**subscription, **options).load()


def topic_values(records: DataFrame, topic: str) -> DataFrame:
    """Each record of ``topic`` with its partition, offset and value as text; the
    key is ignored. ``records`` has the topic source's columns."""
    return records.where(F.col("topic") == F.lit(topic)).select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("value").cast("string").alias("value"),
    )


def publish(
    messages: DataFrame, topic: str, checkpoint: str, options: dict[str, str], fmt: str = "kafka", interval: str = "2 seconds"
) -> StreamingQuery:
    """Publish a stream of ``(seq, value)`` to ``topic`` with no record key, checkpointing every ``interval``."""
    seq = F.struct(F.lit("seq").alias("key"), F.col("seq").cast("string").cast("binary").alias("value"))
    records = messages.select("value", F.array(seq).alias("headers")).writeStream.format(fmt)
    return (
        records.options(topic=topic, **options)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def unique_messages(records: DataFrame) -> DataFrame:
    """Published records as ``(seq, value)``, each ``seq`` once however often it was delivered."""
    header = F.filter("headers", lambda h: h["key"] == "seq")[0]["value"]
    return records.select(
        header.cast("string").cast("bigint").alias("seq"), F.col("value").cast("string").alias("value")
    ).dropDuplicates(["seq"])
