"""Readings as delivered: the cleaning rules every reading job applies first.

A delivery may repeat whole (same ``seq``); rows equal in ``seq`` are one reading.
Rows without a level (null ``vc``) are not readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_level(df: DataFrame, value: str = "vc") -> DataFrame:
    """Rows that carry a level; the filter reaches the Parquet scan."""
    return df.where(F.col(value).isNotNull())


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions. A repartition that names it keeps that many:
    Spark merges partitions by their compressed size, and readings take many times that in memory."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_deliveries(df: DataFrame, order: str = "seq") -> DataFrame:
    """One row per ``order`` value. Shuffles on ``order``, which is evenly spread,
    so no key of the data can skew it. Copies are few, so they are not looked for before."""
    return df.repartition(shuffle_partitions(df), order).dropDuplicates([order])


def readings(df: DataFrame, order: str = "seq", value: str = "vc") -> DataFrame:
    """Unique readings with a level."""
    return unique_deliveries(with_level(df, value), order)


def event_time(df: DataFrame, ts: str = "ts", out: str = "event_time") -> DataFrame:
    """Attach the UTC instant ``ts`` seconds after the epoch."""
    return df.withColumn(out, F.timestamp_seconds(F.col(ts)))
