"""Mixing sources to target weights by systematic sampling.

Sources get shares of the total size by weight. Within a source, every document is
expected the same number of times; these expectations are summed up in order of size,
shifted by one random offset, and a document is taken once for each whole number that
its part of the sum crosses. As neighbours have like sizes, the words taken come close
to the target.

The running sum is the document's rank times a constant. Ranks come from counts of
small layers (source, size class, hash of the id), so a source that holds most rows is
still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import tables

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3

#: Expected copies are whole multiples of 1 / UNIT, so that sums of them are exact.
UNIT = 1 << 24
SEED = 7
#: A source's documents of about one size are dealt out by so many hashes. The order of the
#: documents depends on it, so it is the same for every session.
HASHES = 256


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with the words to take from each as ``target``.

    Sources in order of code points, null last, take the weights in turn and share the
    total size. No target exceeds ``most`` times its source; what is cut off goes to the
    others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    weighed = weighed.withColumn("cap", (most * F.col("source_size")).cast("double"))
    # Those with the lowest cap for their weight fill up first.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("source_size").over(everything)
    earlier = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0.0))
    level = (total - earlier("cap")) / (F.sum("weight").over(everything) - earlier("weight"))
    full = weighed.withColumn("total", total).withColumn("full", F.col("cap") <= level * F.col("weight"))
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(rest * F.col("weight") / open_weight)
    return full.select("source", "source_size", target.alias("target"))


def _layer() -> dict[str, Column]:
    return {
        "source_": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
        "class_": F.floor(4 * F.log2(F.col("size_") + 1)),
        "hash_": F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)),
    }


def planned(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """Rows with columns doc_id, source and size_ plus source_size_, target_ and copies_.

    Reruns give the same copies. A null doc_id or source is a value like others; a null
    size is not allowed. Empty documents may be taken and add nothing.
    """
    keys = ["source_", "class_", "hash_"]
    rows = docs.withColumns(_layer())
    layers = tables.checkpointed(rows.groupBy(*keys).agg(F.count("*").alias("n_"), F.sum("size_").alias("sum_"), F.first("source").alias("source")))
    sources = targets(layers.groupBy("source_", "source").agg(F.sum("sum_").alias("source_size")).drop("source_"), weights, most)
    named = sources.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_"),
        F.col("source_size").alias("source_size_"), F.col("target").alias("target_"),
        F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long").alias("step_"),
    )
    order = Window.partitionBy("source_").orderBy("class_", "hash_")
    before = layers.withColumn("before_", F.sum("n_").over(order) - F.col("n_")).select(*keys, "before_").join(named, "source_")
    within = Window.partitionBy(*keys).orderBy("size_", F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    rank = F.col("before_") + F.row_number().over(within)
    offset = F.pmod(F.xxhash64("source_", F.lit(seed)), F.lit(UNIT))
    crossed = lambda n: F.shiftright(n * F.col("step_") + offset, UNIT.bit_length() - 1)
    ranked = rows.join(before, keys).withColumn("rank_", rank)
    copies = crossed(F.col("rank_")) - crossed(F.col("rank_") - 1)
    return ranked.withColumn("copies_", copies).select(*docs.columns, "source_size_", "target_", "copies_")


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """The mix itself: each document as often as it is taken, columns unchanged."""
    sized = docs.withColumn("size_", F.size(tables.words("text")).cast("long"))
    taken = planned(sized, weights, most, seed).where("copies_ > 0")
    return taken.withColumn("copy_", F.explode(F.sequence(F.lit(1), F.col("copies_")))).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each of all ``documents``, in words.

    Returns doc_id, size, source_size, target (its source's) and taken.
    """
    docs = tables.read(spark, data_dir, "documents")
    sized = tables.checkpointed(docs.select("doc_id", "source", F.size(tables.words("text")).cast("long").alias("size_")))
    return planned(sized).select(
        "doc_id", F.col("size_").alias("size"), F.col("source_size_").alias("source_size"), F.col("target_").alias("target"),
        (F.col("copies_") * F.col("size_")).alias("taken"),
    )
