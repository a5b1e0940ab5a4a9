"""Near-duplicate documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles; texts whose fingerprints
differ in few bits belong together. Links are found with an index over fingerprints
in Gray order: neighbours in that order share most bits, so what a group has in
common is kept once in the node above it, and a search leaves a whole group as soon
as the differences counted on the way down exceed the limit.

At scale the fingerprints, not the texts, are dealt out: two fingerprints that
differ in at most d bits agree on one of d + 1 blocks of bits, so rows meet by block
value. A block value that very many fingerprints share is dealt out as pairs of
slices. Each task returns a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables, utf8
from tidewater.llm.components import connected_components, merge

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

#: Fingerprints of one block value that are compared in one task; more are dealt out in slices.
SLICE_ROWS = 500_000
_FAN = 8
_FRONT = 1 << 20
_CHUNK = 1 << 17


def fingerprints(texts: pa.Array, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text: a bit is set if more than half the shingle hashes have it.

    A text of fewer words has one shingle, the whole of it; one without words has
    fingerprint zero.
    """
    data, bounds = utf8.text_bytes(texts)
    starts, ends, first = utf8.word_spans(data, bounds)
    keep = ~utf8.SPACE[data]
    keep[ends[ends < len(data)]] = True
    plain = utf8.LOWER[data]
    plain[utf8.SPACE[data]] = 32
    # Where a text ends with a word, the next text's first byte follows directly.
    place = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(keep, out=place[1:])
    joined = plain[keep].tobytes()
    n_words = np.diff(first)
    n_shingles = np.where(n_words > 0, np.maximum(1, n_words - words + 1), 0)
    offset = np.concatenate([[0], np.cumsum(n_shingles)])
    owner = np.repeat(np.arange(len(n_words)), n_shingles)
    head = np.arange(offset[-1]) - offset[owner] + first[owner]
    last = np.minimum(head + words, first[owner + 1]) - 1
    spans_from, spans_to = place[starts[head]], place[ends[last]]
    set_bits = np.zeros((len(n_words), 64), dtype=np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(owner), _CHUNK):
        part = slice(at, at + _CHUNK)
        pairs = zip(spans_from[part].tolist(), spans_to[part].tolist())
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in pairs])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
        rows, begins = np.unique(owner[part], return_index=True)
        set_bits[rows] += np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
    majority = 2 * set_bits > n_shingles[:, None]
    return np.packbits(majority, axis=1).view(">u8").ravel().astype(np.uint64)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of each value in the order of the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """Hierarchical index over values that are sorted by group and Gray rank.

    Level 0 holds the values; each node above stands for eight neighbours. A node's
    pattern covers the bits that all its values share; ``own`` marks those that its
    parent does not cover already, so each bit is compared once on the way down.
    """

    def __init__(self, values: np.ndarray):
        low = high = values
        self.pattern, shared = [values], [np.full(len(values), ~np.uint64(0))]
        while len(low) > _FAN:
            cuts = np.arange(0, len(low), _FAN)
            low, high = np.bitwise_and.reduceat(low, cuts), np.bitwise_or.reduceat(high, cuts)
            self.pattern.append(low)
            shared.append(~(low ^ high))
        above = [np.repeat(up, _FAN)[: len(down)] for down, up in zip(shared, shared[1:])]
        self.own = [down & ~up for down, up in zip(shared, above)] + [shared[-1]]

    def link(self, group_end: np.ndarray, distance: int) -> np.ndarray:
        """Component labels when values of a group within ``distance`` bits are linked.

        Nodes whose values all are in the searching value's component already are
        left out: they can add no new connection.
        """
        values = self.pattern[0]
        n = len(values)
        label = np.arange(n)
        for step in (1, 2, 3):
            a = np.flatnonzero(np.arange(n - step) + step < group_end[: n - step]) if n > step else np.zeros(0, np.int64)
            label = merge(label, a, a + step) if distance >= 64 else merge(
                label, *(x[np.bitwise_count(values[a] ^ values[a + step]) <= distance] for x in (a, a + step))
            )
        top = len(self.pattern) - 1
        for begin in range(0, n, 1 << 14):
            single = [label]
            for _ in range(top):
                cuts = np.arange(0, len(single[-1]), _FAN)
                low, high = np.minimum.reduceat(single[-1], cuts), np.maximum.reduceat(single[-1], cuts)
                single.append(np.where(low == high, low, -1))
            who = np.arange(begin, min(n, begin + (1 << 14)))
            who = np.repeat(who, len(self.pattern[top]))
            node = np.tile(np.arange(len(self.pattern[top])), len(who) // len(self.pattern[top]))
            work = [(top, who, node, np.zeros(len(who), dtype=np.uint8))]
            while work:
                level, who, node, seen = work.pop()
                if len(who) > _FRONT:
                    half = len(who) // 2
                    work += [(level, who[:half], node[:half], seen[:half]), (level, who[half:], node[half:], seen[half:])]
                    continue
                size = _FAN**level
                near = ((node + 1) * size > who + 1) & (node * size < group_end[who]) & (single[level][node] != label[who])
                who, node, seen = who[near], node[near], seen[near]
                seen = seen + np.bitwise_count((values[who] ^ self.pattern[level][node]) & self.own[level][node])
                near = seen <= distance
                who, node, seen = who[near], node[near], seen[near]
                if level == 0:
                    label = merge(label, who, node)
                elif len(who):
                    child = (node[:, None] * _FAN + np.arange(_FAN)).ravel()
                    there = child < len(self.pattern[level - 1])
                    work.append((level - 1, np.repeat(who, _FAN)[there], child[there], np.repeat(seen, _FAN)[there]))
        return label


def _linker(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not rows:
            return
        group, value = (np.concatenate(x) for x in zip(*rows))
        value = value.view(np.uint64)
        order = np.lexsort((gray_rank(value), group))
        group, value = group[order], value[order]
        label = GrayIndex(value).link(np.searchsorted(group, group, side="right"), distance)
        linked = np.flatnonzero(label != np.arange(len(label)))
        value = value.view(np.int64)
        yield pa.record_batch({"a": value[label[linked]], "b": value[linked]})

    return run


def links(values: DataFrame, distance: int = MAX_DISTANCE, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all values ``fp`` (distinct longs) within ``distance`` bits."""
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    blocks = F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("fp", a), 64 - b + a).alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ))
    keys = values.select("fp", F.inline(blocks))
    large = keys.groupBy("block", "bits").count().where(F.col("count") > slice_rows)
    large = large.select("block", "bits", F.ceil(F.col("count") / slice_rows).cast("int").alias("cut"))
    own = F.pmod(F.xxhash64("fp"), F.col("cut")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("cut") - 1), lambda i: F.xxhash64(F.least(i, own), F.greatest(i, own)))
    dealt = keys.join(large, ["block", "bits"], "left").select(
        "fp", "block", "bits", F.explode(F.when(F.col("cut").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("pair")
    )
    return (
        dealt.select(F.xxhash64("block", "bits", "pair").alias("place"), "fp")
        .repartition(tables.partitions(values.sparkSession), "place")
        .mapInArrow(_linker(distance), "a long, b long")
    )


def _fingerprinter(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in utf8.slices(batches, "text"):
            found = fingerprints(batch.column("text"), words).view(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "fp": found})

    return run


def grouped(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document's fingerprint, group and the group's smallest ``doc_id``.

    Returns doc_id, text_key (a hash of the text), fp, root (one fingerprint of the
    group) and component_id.
    """
    plain = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    marked = tables.checkpointed(plain.mapInArrow(_fingerprinter(words), "doc_id long, text_key long, fp long"))
    values = tables.checkpointed(marked.groupBy("fp").agg(F.min("doc_id").alias("least")))
    found = connected_components(links(values.select("fp"), distance))
    rooted = values.join(found.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.select("fp", "root").join(least, "root"), "fp")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space. Fingerprints
    within ``distance`` bits are linked, and linked documents share ``component_id``,
    the smallest doc_id among them. A null text counts as empty; texts without words
    have fingerprint zero and are linked like others. Repeated rows stay repeated. A
    null doc_id stays null and names a group only if no member has an id. No
    documents, no rows.
    """
    return grouped(docs, words, distance).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id.

    All columns stay. Rows that are equal in doc_id and text count as one document. A
    document without an id stays only if no member of its group has one.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = grouped(docs, words, distance).groupBy("root").agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key")
    )
    there = docs.withColumn("text_key_", F.xxhash64("text"))
    match = there["doc_id"].eqNullSafe(kept["kept_id"]) & (there["text_key_"] == kept["kept_key"])
    return there.join(kept, match, "left_semi").dropDuplicates(["doc_id", "text_key_"]).drop("text_key_")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(tables.read(spark, data_dir, "documents"))
