"""Segmented prefix scans: running values over an ordered column without one big task.

A running value over a key in arrival order (a running sum, the previous reading,
the position of a row) is naturally a window function partitioned by the key. At
scale that puts a hot key, or for a value across all keys the whole table, into a
single task. Here the order column is cut into contiguous ranges (segments) of
about ``rows_per_segment`` rows, and every running value is computed in two parts:

1. within ``(key, segment)``: an ordinary window function, one bounded sort each;
2. across segments: one summary row per ``(key, segment)``, scanned in segment
   order. The summary has about ``rows / rows_per_segment`` rows per key, so it is
   small, and it is joined back to the rows on ``(key, segment)``.

Segments have equal width in the order column, taken from one pass over it (outer
quantiles and count). The data is laid out once by ``(key, segment)``; later windows
and aggregates on that layout reuse it without another shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = "_segment"
SEGMENT_ROWS_CONF = "tidewater.segment.rows"
DEFAULT_SEGMENT_ROWS = 500_000
# Segment summaries with at most this many rows are broadcast; larger ones are shuffled.
BROADCAST_SUMMARY_ROWS = 2_000_000

UNBOUNDED = Window.unboundedPreceding
CURRENT = Window.currentRow


@dataclass(frozen=True)
class Segments:
    """Equal-width ranges of an integral order column; the outermost two are open-ended."""

    column: str
    width: int
    first: int
    last: int

    @property
    def segments(self) -> int:
        return self.last - self.first + 1

    def expr(self) -> Column:
        """Segment number of a row; non-decreasing in the order column, null where that is null."""
        number = F.expr(f"`{self.column}` div {self.width}L")
        within = F.greatest(F.least(number, F.lit(self.last)), F.lit(self.first))
        return F.when(F.col(self.column).isNotNull(), within.cast("bigint"))


def plan_segments(df: DataFrame, column: str, rows_per_segment: int | None = None) -> Segments:
    """Choose segment widths for ``column`` of ``df`` from its count and its outer quantiles.

    At least as many segments as the cluster has cores, so small inputs still run
    in parallel; otherwise about ``rows_per_segment`` rows per segment. A few stray
    values far outside join the outermost segments instead of stretching all of them.
    """
    spark = df.sparkSession
    if rows_per_segment is None:
        rows_per_segment = int(spark.conf.get(SEGMENT_ROWS_CONF, str(DEFAULT_SEGMENT_ROWS)))
    outer = F.percentile_approx(column, [0.001, 0.999], 10_000)
    bounds, n = df.agg(outer, F.count(column)).first()
    if not n:
        return Segments(column, 1, 0, 0)
    wanted = max(spark.sparkContext.defaultParallelism, math.ceil(n / rows_per_segment))
    lo, hi = (int(b) for b in bounds)
    width = max(1, math.ceil((hi - lo + 1) / wanted))
    # A segment more on either side takes the rows beyond the quantiles.
    return Segments(column, width, _div(lo, width) - 1, _div(hi, width) + 1)


def _div(a: int, b: int) -> int:
    """Integer division that rounds towards zero, as SQL does."""
    return a // b if a >= 0 else -(-a // b)


def bounded_broadcast(summary: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a summary whose row count is known to be at most ``max_rows``."""
    return F.broadcast(summary) if max_rows <= BROADCAST_SUMMARY_ROWS else summary


def layout(df: DataFrame, keys: list[str], segments: Segments) -> DataFrame:
    """Place each ``(key, segment)`` in one partition; the one full shuffle of a scan.

    There are as many partitions as segments, so a task's rows stay about as many however
    large the table is. Without a number, Spark would merge them by their compressed size."""
    seg = segments.expr()
    return df.where(seg.isNotNull()).withColumn(SEGMENT, seg).repartition(segments.segments, *keys, SEGMENT)


def drop_copies(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one of each group of rows equal in ``order`` within ``(key, segment)``.

    Rows equal in the order columns are whole copies of one delivery, so they sit
    next to each other in the window order and the lag test removes all but one.
    Runs on the layout of :func:`layout`, with the same sort as the later windows.
    """
    w = Window.partitionBy(*keys, SEGMENT).orderBy(*order)
    same = F.lit(True)
    for c in order:
        same = same & (F.lag(c).over(w) == F.col(c))
    marked = df.withColumn("_copy", F.coalesce(same, F.lit(False)))
    return marked.where(~F.col("_copy")).drop("_copy")


def segment_window(keys: list[str], order: list[str]) -> Window:
    return Window.partitionBy(*keys, SEGMENT).orderBy(*order)


def across_segments(keys: list[str]) -> Window:
    """Window over a summary table: one key's segments in order."""
    return Window.partitionBy(*keys).orderBy(SEGMENT)


def running_max_before(
    df: DataFrame, order: str, value: str, out: str, segments: Segments, keys: Sequence[str] = (), source: DataFrame | None = None
) -> DataFrame:
    """One row per ``order`` with ``out``: the largest ``value`` among rows with a smaller
    ``order``, over all rows or over those equal in ``keys`` (null for the first).

    Copies do not change a maximum, so the segments' maxima come straight from ``df``, by partial
    aggregates; they are scanned in one small window and broadcast back. Only the rows
    themselves are shuffled, and with keys the maxima if they are many. ``source`` has the same
    rows where ``df`` is costly to compute twice.
    """
    keys = [*keys]
    w = segment_window(keys, [order])
    d = drop_copies(layout(df, keys, segments), keys, [order])
    d = d.withColumn("_in_segment", F.max(value).over(w.rowsBetween(UNBOUNDED, -1)))
    source = df if source is None else source
    seg_max = source.where(F.col(order).isNotNull()).groupBy(*keys, segments.expr().alias(SEGMENT))
    seg_max = seg_max.agg(F.max(value).alias("_segment_max"))
    before = seg_max.select(
        *keys,
        SEGMENT,
        F.max("_segment_max").over(across_segments(keys).rowsBetween(UNBOUNDED, -1)).alias("_before_segment"),
    )
    if not keys:
        before = bounded_broadcast(before, segments.segments + 1)
    return (
        d.join(before, [*keys, SEGMENT], "left")
        .withColumn(out, F.greatest(F.col("_before_segment"), F.col("_in_segment")))
        .drop("_before_segment", "_in_segment")
    )
