"""Preparation of a text corpus: each stage takes the documents that the one before kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import contamination, mixing, passages, quality, simhash, tables
from tidewater.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.accepted(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has."""
    return passages.without_repeats(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return contamination.clean(docs, tables.read(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for."""
    return mixing.mixed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", new_passages),
    ("benchmark decontamination", uncontaminated),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored and read by the next stage."""
    docs, folder = tables.read(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
