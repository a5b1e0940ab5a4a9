"""Generated sequences: ``"Number: i"`` for ``i`` from 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence_table(spark: SparkSession, count: int, prefix: str = "Number: ") -> DataFrame:
    """``count`` generated rows ``value = prefix + i``, spread over the cluster."""
    return spark.range(count).select(F.concat(F.lit(prefix), F.col("id").cast("string")).alias("value"))
