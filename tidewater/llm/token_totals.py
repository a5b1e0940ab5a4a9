"""Token totals by source, language and tokenizer version, kept up to date by changes.

Documents that come, go or change are signed rows: +1 adds a document's tokens, -1 takes
them away, and a revision does both. A batch of changes is summed up and stored under its
id. Totals are the sum over all stored batches, so no batch ever rewrites another, and a
batch that is delivered again changes nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables, utf8
from tidewater.session import fresh_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_VERSION = "byte_bpe_50k"
KEYS = ("source", "lang", "tokenizer")


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, version: str = DEFAULT_VERSION, folder: str | None = None) -> DataFrame:
    """One row per document: doc_id, source, lang, tokenizer and n_tokens; null texts have none.

    ``<folder>/<version>.tiktoken`` must be on every executor; the folder defaults to the
    environment variable TOKENIZER_DIR.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{version}.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(path).encode_ordinary
        for batch in utf8.slices(batches, "text"):
            counts = [len(encode(text)) if text else 0 for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column(c) for c in ("doc_id", "source", "lang")] + [pa.array(counts, pa.int64())],
                                  ["doc_id", "source", "lang", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col("text").cast("string"))
    counted = counted.mapInArrow(run, "doc_id long, source string, lang string, n_tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens")


def inserts(counted: DataFrame) -> DataFrame:
    return counted.withColumn("sign", F.lit(1))


def deletes(counted: DataFrame) -> DataFrame:
    return counted.withColumn("sign", F.lit(-1))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts that replace earlier ones: the old rows go, the new ones come."""
    return deletes(before).unionByName(inserts(after))


def _stored(spark: SparkSession, path: str) -> bool:
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def commit(changes: DataFrame, ledger: str, batch_id: str) -> bool:
    """Store the sums of signed rows as batch ``batch_id``; False if that batch is there already.

    A batch counts once its write has finished; one that broke off is written anew.
    """
    path = f"{ledger}/batch={batch_id}"
    if _stored(changes.sparkSession, path):
        return False
    sums = changes.groupBy(*KEYS).agg(F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
    sums.write.mode("overwrite").parquet(path)
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer; groups that are empty again are left out."""
    sums = spark.read.parquet(ledger).groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_docs <> 0 or n_tokens <> 0")


def document_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals after loading all ``documents`` as one batch into a new ledger."""
    ledger = fresh_dir(spark, "token-totals")
    commit(inserts(count_tokens(tables.read(spark, data_dir, "documents"))), ledger, "load")
    return totals(spark, ledger)
