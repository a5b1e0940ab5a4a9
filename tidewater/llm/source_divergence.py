"""How the wording of sources differs: divergences between the term shares of a language's sources.

Texts are cut into terms and counted in Arrow, batch by batch. The merged counts are
dealt out in shards of terms; each shard is one block of numbers, sources by terms, and
gives its part of every divergence. Shares are whole numbers of billionths, so results
are exact and do not depend on how the work was dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import tables, utf8

#: Terms are runs of letters, where every character beyond ASCII counts as a letter.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A language's terms are those in so many of its documents at least.
LEAST_DOCS = 10
TOP_TERMS = 10
#: A task adds up counts in memory until it holds so many different ones.
HELD_COUNTS = 1 << 20
#: Sources times terms in a shard.
SHARD_CELLS = 1 << 18

KEYS = ["lang", "source", "term"]


def _counted(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences ``n`` of each term and the documents ``docs`` that have it, by language and source."""
    terms = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), pattern=BETWEEN_TERMS)
    found = pa.table({"doc": pc.list_parent_indices(terms), "term": pc.list_flatten(terms).dictionary_encode()})
    by_doc = found.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    by_doc = by_doc.set_column(by_doc.column_names.index("term"), "term", by_doc.column("term").cast(pa.string()))
    by_doc = by_doc.filter(pc.not_equal(by_doc.column("term"), ""))
    named = {name: batch.column(name).take(by_doc.column("doc").combine_chunks()) for name in ("lang", "source")}
    ones = pa.array(np.ones(len(by_doc), np.int64))
    return _merged([pa.table({**named, "term": by_doc.column("term"), "n": by_doc.column("count_all"), "docs": ones})])


def _merged(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by(KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select([*KEYS, "n_sum", "docs_sum"]).rename_columns([*KEYS, "n", "docs"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in utf8.slices(batches, "text"):
        held.append(_counted(batch))
        size += len(held[-1])
        if size > HELD_COUNTS:
            held = [_merged(held)]
            size = len(held[0])
            if size > HELD_COUNTS // 2:
                yield from held.pop().to_batches()
                size = 0
    if held:
        yield from _merged(held).to_batches()


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / total), in three steps so that no product overflows."""
    share, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return share + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _diverge(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """One shard's part of each divergence between sources, and its top terms of each source."""
    sources, n_sources = groups.column("source").to_pylist(), len(groups)
    # Terms in order, so that a stable sort leaves ties in it.
    names = pc.unique(terms.column("term")).sort()
    counts = np.zeros((n_sources + 1, len(names)), np.int64)
    row = pc.index_in(terms.column("source"), groups.column("source").combine_chunks()).to_numpy()
    counts[row, pc.index_in(terms.column("term"), names).to_numpy()] = terms.column("n").to_numpy()
    counts[-1] = counts.sum(axis=0)
    totals = groups.column("total").to_numpy()
    shares = _shares(counts, np.append(totals, totals.sum())[:, None] + 2 * groups.column("n_terms").to_numpy()[0])
    out = []
    for i, source in enumerate(sources):
        far = _distance(shares[i], shares[:-1]).sum(axis=1).tolist()
        out += [(source, "pair", other, value) for j, (other, value) in enumerate(zip(sources, far)) if j != i]
        above = np.flatnonzero((counts[i] > 0) & (shares[i] > shares[-1]))
        value = _distance(shares[i, above], shares[-1, above])
        top = np.argsort(-value, kind="stable")[:TOP_TERMS]
        out += [(source, "term", names[int(above[k])].as_py(), int(value[k])) for k in top]
    lang = groups.column("lang")[0].as_py()
    columns = zip(*((lang, *found) for found in out)) if out else [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.int64()])], ["lang", "source", "part", "item", "value"])


def divergences(docs: DataFrame) -> DataFrame:
    """How far each source of a language is from its other sources, and the terms that set it apart.

    Returns lang, source, part, item, value and rank. In part ``pair`` the item is another
    source of the language and the value their divergence; in part ``term`` it is one of
    the ten terms that stand out most against the whole language. A null text, lang or
    source is an empty one. Repeated rows count as often as they occur. A language
    without terms in enough documents has pairs of value 0. Without documents there are
    no rows.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = docs.select(empty("lang"), empty("source"), "text")
    counts = rows.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    by_source = counts.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = tables.checkpointed(by_term.where(F.col("docs") >= LEAST_DOCS).select("lang", "term", "counts"))
    placed = kept.select("lang", "term", F.inline("counts"))
    groups = tables.checkpointed(
        rows.select("lang", "source").distinct()
        .join(placed.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left")
        .na.fill(0, ["total", "n_terms"])
    )
    cells = groups.groupBy("lang").agg((F.count("*") * F.max("n_terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    shards = 1 + cells // SHARD_CELLS
    dealt = placed.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards))).groupBy("lang", "shard")
    everywhere = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).groupBy("lang", "shard")
    found = dealt.cogroup(everywhere).applyInArrow(_diverge, "lang string, source string, part string, item string, value long")
    whole = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return whole.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of the whole ``documents`` table."""
    return divergences(tables.read(spark, data_dir, "documents"))
