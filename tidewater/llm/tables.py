"""Documents as the operators read them, and small results kept between jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later jobs read the stored rows, so a lost executor costs a file read and not
    a repeat of the work behind it.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, the knob that follows the size of the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def words(text: str | Column) -> Column:
    """The words of a text, cut at ASCII white space; none if it is null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")
