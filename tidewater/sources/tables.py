"""Typed access to the Parquet tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_COLUMNS = ("seq", "id", "ts", "vc", "proc_time")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def water_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "water_readings")


def relay_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relay_readings")


def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")
