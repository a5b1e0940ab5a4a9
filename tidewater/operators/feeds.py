"""One clean table from feeds that deliver the same readings in different forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import parse

FEEDS = ("main", "relay", "lines", "topic")


def _deliveries(df: DataFrame, feed: str, accepted: Column, record: Column) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), "id", "ts", "vc", accepted.alias("accepted"), record.alias("record"))


def all_deliveries(main: DataFrame, relay: DataFrame, lines: DataFrame, topics: DataFrame) -> DataFrame:
    """Every delivery of the four feeds once: its ``feed``, the reading, whether it is ``accepted``, and
    the ``record`` as text. Typed readings need a level; lines and JSON records must parse."""
    typed = [
        _deliveries(df.dropDuplicates(["seq"]), feed, F.col("vc").isNotNull(), F.to_json(F.struct("seq", "id", "ts", "vc")))
        for feed, df in (("main", main), ("relay", relay))
    ]
    parsed = parse.classify_lines(parse.unique_lines(lines))
    from_lines = _deliveries(parsed, "lines", F.col("outcome") == parse.OUTCOME_OK, F.col("line"))
    records = topics.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    records = records.select("record_value", parse.json_reading(F.col("record_value")).alias("_r")).select(
        "record_value", "_r.id", "_r.ts", "_r.vc"
    )
    from_topics = _deliveries(records, "topic", F.col("vc").isNotNull(), F.col("record_value"))
    return typed[0].unionByName(typed[1]).unionByName(from_lines).unionByName(from_topics)


def load_feeds(deliveries: DataFrame, out_dir: str) -> dict[str, str]:
    """Write each reading once, with its number of deliveries in every feed, to ``out_dir/readings``
    and the rejected deliveries with their feed to ``out_dir/quarantine``; returns both paths.

    The deliveries are read and parsed once and kept under ``out_dir/deliveries``."""
    stored = f"{out_dir}/deliveries"
    # Only a rejected delivery is looked at again as it came.
    record = F.when(~F.col("accepted"), F.col("record"))
    deliveries.withColumn("record", record).write.partitionBy("accepted").parquet(stored)
    kept = deliveries.sparkSession.read.schema(deliveries.schema).parquet(stored)
    counts = [F.count(F.when(F.col("feed") == feed, 1)).alias(f"n_{feed}") for feed in FEEDS]
    tables = {
        "readings": kept.where("accepted").groupBy("id", "ts", "vc").agg(*counts),
        "quarantine": kept.where("NOT accepted").select("feed", "record"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in tables}
