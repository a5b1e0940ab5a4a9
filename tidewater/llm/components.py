"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import checkpointed

#: So many links at most are joined up in one task; larger graphs are contracted first.
LAST_LINKS = 16_384


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking each ``a[i]`` with ``b[i]``.

    ``label`` names each node's root, the smallest node of its component.
    """
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        if len(a):
            np.minimum.at(label, high[apart], low[apart])
            while not np.array_equal(jumped := label[label], label):
                label = jumped
    return label


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if rows:
        nodes, where = np.unique(np.concatenate([x for pair in zip(*rows) for x in pair]), return_inverse=True)
        half = len(where) // 2
        label = merge(np.arange(len(nodes)), where[:half], where[half:])
        yield pa.record_batch({"node": nodes, "component": nodes[label]})


def connected_components(links: DataFrame, last_links: int = LAST_LINKS) -> DataFrame:
    """Rows ``(node, component)`` for each node of the links ``(a, b)``, which are longs.

    While there are many links, each node joins that neighbour, itself included,
    that comes first in an order drawn anew each time, and the links are rewritten
    between the nodes so chosen. That shrinks any graph, long chains too, by a
    constant share a time. A node's choice is a minimum, combined before the
    shuffle, so a node with very many links costs no more than others.
    """
    links = checkpointed(links.where("a <> b").select("a", "b").distinct())
    steps = []
    while links.count() > last_links:
        order = F.xxhash64("b", F.lit(len(steps)))
        near = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
        choice = checkpointed(near.groupBy("a").agg(F.min_by("b", order).alias("to")).withColumnRenamed("a", "node"))
        steps.append(choice)
        links = checkpointed(
            links.join(choice.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(choice.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    found = links.coalesce(1).mapInArrow(_join_up, "node long, component long")
    for choice in reversed(steps):
        onward = found.select(F.col("node").alias("to"), "component")
        found = choice.join(onward, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
