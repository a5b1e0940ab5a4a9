"""Keyed running operators: per-row results of a key's rows so far, in arrival order.

A keyed stream processes each key's records one at a time and emits one result per
record: the running sum, the previous value, the position, a histogram or a top-k
so far. On a table the order is an explicit column (``seq``). Every operator here
takes the raw rows (copies and all), removes copies and computes its values with
the segmented scans of :mod:`tidewater.operators.segments`, so a hot key is spread
over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.operators.readings import readings, shuffle_partitions, with_level
from tidewater.operators.segments import (
    CURRENT,
    SEGMENT,
    UNBOUNDED,
    Segments,
    across_segments,
    drop_copies,
    layout,
    plan_segments,
    segment_window,
)


def keyed_prefix(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    first: str | None = None,
    carry: tuple[str, ...] = (),
    segments: Segments | None = None,
    in_segment: dict | None = None,
    counted: str | None = None,
    start: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Unique rows of ``df`` with running values per key, in ``order``.

    Keeps ``keys``, ``order``, ``value``, ``first`` and ``carry`` and adds
    ``position`` (1-based place within the key), ``running_sum`` (64-bit sum of
    ``value`` through the row), ``prev_value`` (``value`` of the key's previous
    row) and, if ``first`` is given, ``first_value`` (``first`` at the key's first
    row). ``in_segment`` adds window columns computed within ``(key, segment)``
    before the join, while the rows are still sorted. Unused columns are pruned by
    the optimizer.

    The rows and the segment summary share one scan and one shuffle if both need the
    same columns; otherwise Spark prunes them apart. Where only the rows need ``value``,
    naming it as ``counted`` (a column without nulls) makes the summary read it too.

    ``start`` has one row for each key with the rows ``n`` and the sum ``total`` that came
    before ``df``; positions and sums go on from there.

    ``unique`` says that ``df`` has no copies, so that the summary is aggregated before any shuffle.
    Set it for cached rows, whose shuffle Spark would run once for the rows and once for the summary.
    """
    cols = list(dict.fromkeys([*keys, order, value, *([first] if first else []), *carry]))
    df = df.select(*cols)
    segments = segments or plan_segments(df, order)
    v = F.col(value).cast("bigint")
    laid = layout(df, keys, segments)
    d = drop_copies(laid, keys, [order])
    w = segment_window(keys, [order])
    run = w.rowsBetween(UNBOUNDED, CURRENT)
    d = (
        d.withColumn("_rn_in", F.row_number().over(w))
        .withColumn("_sum_in", F.sum(v).over(run))
        .withColumn("_lag_in", F.lag(value).over(w))
    )
    for name, column in (in_segment or {}).items():
        d = d.withColumn(name, column)
    # Segment totals over unique rows. The hash aggregates run on the same layout
    # (hash partitioning on key and segment satisfies both groupings), so they add
    # no shuffle and no sort.
    row_cols = dict.fromkeys([value, *([first] if first else []), *[c for c in cols if c not in keys]])
    row = F.struct(*[c for c in row_cols if c != order])
    if unique:
        rows = df.where(F.col(order).isNotNull()).withColumns({SEGMENT: segments.expr(), "_row": row})
    else:
        rows = laid.groupBy(*keys, SEGMENT, order).agg(F.first(row).alias("_row"))
    summary = rows.groupBy(*keys, SEGMENT).agg(
        F.count(F.col("_row")[counted] if counted else F.lit(1)).alias("_n"),
        F.sum(F.col("_row")[value].cast("bigint")).alias("_s"),
        F.max_by("_row", order).alias("_last"),
        F.min_by("_row", order).alias("_first"),
    )
    kw = across_segments(keys)
    before = summary.select(
        *keys,
        SEGMENT,
        "_n",
        F.coalesce(F.sum("_n").over(kw.rowsBetween(UNBOUNDED, -1)), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(kw.rowsBetween(UNBOUNDED, -1)), F.lit(0)).alias("_s_before"),
        F.lag("_last").over(kw).alias("_last_before"),
        F.first("_first").over(kw).alias("_key_first"),
    )
    out = d.join(before, [*keys, SEGMENT], "inner")
    out = (
        out.withColumn("position", F.col("_n_before") + F.col("_rn_in"))
        .withColumn("running_sum", F.col("_s_before") + F.col("_sum_in"))
        .withColumn("prev_value", F.coalesce(F.col("_lag_in"), F.col("_last_before")[value]))
        .withColumn("_segment_rows", F.col("_n"))
    )
    if first:
        out = out.withColumn("first_value", F.col("_key_first")[first])
    if start is not None:
        out = out.join(start.select(*keys, "n", "total"), keys, "left").na.fill(0, ["n", "total"])
        out = out.withColumn("position", F.col("position") + F.col("n"))
        out = out.withColumn("running_sum", F.col("running_sum") + F.col("total")).drop("n", "total")
    return out.drop("_rn_in", "_sum_in", "_lag_in", "_n", "_s_before", "_last_before", "_key_first")


def running_reduce(
    df: DataFrame, key: str = "id", order: str = "seq", ts: str = "ts", value: str = "vc"
) -> DataFrame:
    """Per reading: the key's first-arrived ``ts`` and the running sum of ``value``.

    This is a keyed reduce that keeps the first record's time and adds the levels;
    the first-arrived time is not the smallest one.
    """
    p = keyed_prefix(with_level(df, value), [key], order, value, first=ts, carry=(ts,))
    # The first row's own time is its first value; reading it here keeps the rows and the summary on one shuffle.
    first_ts = F.when(F.col("position") == 1, F.col(ts)).otherwise(F.col("first_value"))
    return p.select(order, key, first_ts.alias("first_ts"), F.col("running_sum").alias("sum_vc"))


def running_sum(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc") -> DataFrame:
    """Per reading: the sum of the key's levels so far, as a 64-bit integer."""
    p = keyed_prefix(with_level(df, value), [key], order, value)
    return p.select(order, key, F.col("running_sum").alias("sum_vc"))


def jump_alerts(
    df: DataFrame,
    key: str = "id",
    order: str = "seq",
    ts: str = "ts",
    value: str = "vc",
    threshold: int = 10,
) -> DataFrame:
    """Readings whose level differs from the key's previous reading by more than
    ``threshold``. The previous reading is always the one just before; a key's first
    reading never alerts. Differences are taken in 64 bits."""
    p = keyed_prefix(with_level(df, value), [key], order, value, carry=(ts,))
    diff = F.abs(F.col(value).cast("bigint") - F.col("prev_value").cast("bigint"))
    return p.where(diff > F.lit(threshold)).select(
        order, key, ts, value, F.col("prev_value").cast("int").alias("prev_vc")
    )


def histogram_changes(
    df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
    start: DataFrame | None = None, unique: bool = False,
) -> DataFrame:
    """Per reading: how often its key has shown this level so far (the one entry of
    the key's level histogram that the reading changes)."""
    p = keyed_prefix(with_level(df, value), [key, value], order, value, start=start, unique=unique)
    return p.select(order, key, value, F.col("position").alias("n"))


def final_histogram(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc") -> DataFrame:
    """Count of each level per key over all readings.

    Copies are removed by a shuffle on the evenly spread order column; the count
    itself is a partial-then-final aggregate, so a hot key costs nothing extra.
    """
    return readings(df, order, value).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))


def count_window_sliding(
    df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc", size: int = 5, slide: int = 2,
    start: DataFrame | None = None, unique: bool = False,
) -> DataFrame:
    """Count windows of ``size`` readings sliding by ``slide`` per key: at every
    ``slide``-th reading, the number of readings among the key's last ``size``."""
    p = keyed_prefix(with_level(df, value), [key], order, value, start=start, unique=unique)
    return p.where(F.col("position") % slide == 0).select(
        key, order, F.least(F.col("position"), F.lit(size)).cast("bigint").alias("n")
    )


def global_window(
    df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc", every: int = 4,
    start: DataFrame | None = None, unique: bool = False,
) -> DataFrame:
    """One endless window per key, never purged, firing at every ``every``-th
    reading with the number of readings and the sum of all levels so far."""
    p = keyed_prefix(with_level(df, value), [key], order, value, start=start, unique=unique)
    return p.where(F.col("position") % every == 0).select(
        key, order, F.col("position").cast("bigint").alias("n"), F.col("running_sum").alias("sum_vc")
    )


def count_window_tumbling(
    df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc", size: int = 3, unique: bool = False
) -> DataFrame:
    """Disjoint groups of ``size`` consecutive readings per key, each summed; an
    incomplete last group never fires.

    A group that lies inside one segment is summed by a window frame over its last
    ``size`` rows and handed on as one row. Groups that straddle a segment boundary (at
    most two per segment) are handed on row by row, and one aggregate puts them together.
    ``unique`` is that of :func:`keyed_prefix`.
    """
    r = with_level(df, value)
    segments = plan_segments(r, order)
    frame = segment_window([key], [order]).rowsBetween(-(size - 1), CURRENT)
    level = F.col(value).cast("bigint")
    p = keyed_prefix(
        r, [key], order, value, segments=segments, in_segment={"_frame_sum": F.sum(level).over(frame)}, counted=value, unique=unique
    )
    group_no = F.expr(f"(position - 1) div {size}") + 1
    first_pos = (group_no - 1) * size + 1
    last_pos = group_no * size
    seg_first = F.col("_n_before") + 1
    seg_last = F.col("_n_before") + F.col("_segment_rows")
    straddles = (first_pos < seg_first) | (last_pos > seg_last)
    parts = p.where(straddles | (F.col("position") % size == 0)).select(
        key, group_no.alias("group_no"), order,
        F.when(straddles, 1).otherwise(size).alias("_k"),
        F.when(straddles, level).otherwise(F.col("_frame_sum")).alias("_sum"),
    )
    # Shuffled first: there is next to nothing to combine, and the segments' sorted rows are still in memory here.
    groups = parts.repartition(segments.segments, key, "group_no").groupBy(key, "group_no")
    groups = groups.agg(F.sum("_k").alias("_k"), F.max(order).alias("last_seq"), F.sum("_sum").alias("sum_vc"))
    return groups.where(F.col("_k") == size).drop("_k")


def _largest_so_far(df: DataFrame, value: str, in_order: WindowSpec, k: int) -> DataFrame:
    """``df`` with ``_top``: the ``k`` largest values through each row, in descending order.

    The largest is a running maximum. What a row pushes out of it, the smaller of the row's
    value and the maximum before it, feeds the running maximum of the next place, and so on."""
    fed = F.col(value)
    for i in range(k):
        df = df.withColumn("_fed", fed)
        df = df.withColumn(f"_top{i}", F.max("_fed").over(in_order.rowsBetween(UNBOUNDED, CURRENT)))
        df = df.withColumn("_was", F.lag(f"_top{i}").over(in_order))
        fed = F.when(F.col("_was").isNotNull(), F.least("_was", "_fed"))
    places = [f"_top{i}" for i in range(k)]
    return df.withColumn("_top", F.array_compact(F.array(*places))).drop("_fed", "_was", *places)


def running_top_k(
    df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc", k: int = 3
) -> DataFrame:
    """Per reading: the ``k`` largest levels of its key so far, in descending order,
    duplicates kept; all of them while fewer than ``k`` have arrived.

    Each segment hands its own ``k`` largest on; the same running maxima over these few rows
    give what the key's earlier segments held."""
    r = with_level(df, value)
    segments = plan_segments(r, order)
    d = drop_copies(layout(r, [key], segments), [key], [order]).select(key, order, value, SEGMENT)
    d = _largest_so_far(d, value, Window.partitionBy(key, SEGMENT).orderBy(order), k).drop(value)

    handed_on = d.groupBy(key, SEGMENT).agg(F.max_by("_top", order).alias("_top"))
    handed_on = handed_on.select(key, SEGMENT, F.posexplode("_top").alias("_place", "_level"))
    across = Window.partitionBy(key).orderBy(SEGMENT, "_place")
    before = _largest_so_far(handed_on, "_level", across, k).withColumn("_before", F.lag("_top").over(across))
    before = before.where(F.col("_place") == 0).select(key, SEGMENT, "_before")

    levels = F.concat(F.coalesce("_before", F.slice("_top", 1, 0)), F.col("_top"))
    return d.join(before, [key, SEGMENT]).select(
        order, key, F.slice(F.sort_array(levels, asc=False), 1, k).alias("top3")
    )


#: Map entries that the histogram fold works on at once, and gathers before it hands a batch on.
ENTRIES_A_BATCH = 1 << 18


def _histograms(batches: Iterator[pa.RecordBatch], key: str, order: str) -> Iterator[pa.RecordBatch]:
    """One map of counts for each row of ``(key, order, segment, level, counts so far or null)``.

    Rows come sorted by key, segment and order; the first row of each key and segment brings
    the counts that it starts from. Neighbouring rows are folded at once: a table with a column
    for each level holds ones where the rows have it, and its running sums are the counts."""
    group, levels, counts, parts, held = None, np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def batch() -> pa.RecordBatch:
        keys, orders, sizes, of_level, numbers = zip(*parts)
        ends = np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int32)
        maps = pa.MapArray.from_arrays(pa.array(ends), pa.array(np.concatenate(of_level)), pa.array(np.concatenate(numbers)))
        return pa.RecordBatch.from_arrays([pa.concat_arrays(orders), pa.concat_arrays(keys), maps], [order, key, "histogram"])

    for rows in batches:
        keys, orders, segments, values, befores = rows.columns
        cuts = {0, *(end for column in (keys, segments) for end in pc.run_end_encode(column).run_ends.to_pylist())}
        cuts, values = sorted(cuts), values.to_numpy(zero_copy_only=False).astype(np.int64)
        for start, end in zip(cuts, cuts[1:]):
            if group != (keys[start].as_py(), segments[start].as_py()):
                group = keys[start].as_py(), segments[start].as_py()
                levels, counts = np.array(befores[start].as_py() or [], np.int64).reshape(-1, 2).T
            # Levels stand in the order in which they were first seen.
            found, at = np.unique(values[start:end], return_index=True)
            found = found[np.argsort(at)]
            levels = np.append(levels, found[~np.isin(found, levels)])
            counts = np.append(counts, np.zeros(len(levels) - len(counts), np.int64))
            by_level = np.argsort(levels)
            places = by_level[np.searchsorted(levels, values[start:end], sorter=by_level)]
            step = max(1, ENTRIES_A_BATCH // len(levels))
            for a in range(start, end, step):
                b = min(end, a + step)
                table = np.zeros((b - a, len(levels)), np.int64)
                table[np.arange(b - a), places[a - start : b - start]] = 1
                table[0] += counts
                np.cumsum(table, axis=0, out=table)
                counts, seen = table[-1].copy(), table > 0
                of_level = np.broadcast_to(levels.astype(np.int32), table.shape)[seen]
                parts.append((keys[a:b], orders[a:b], seen.sum(axis=1), of_level, table[seen]))
                held += len(of_level)
                if held >= ENTRIES_A_BATCH:
                    yield batch()
                    parts, held = [], 0
    if parts:
        yield batch()


def running_histogram(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc") -> DataFrame:
    """Per reading: the key's whole map from level to occurrences so far.

    The output holds one map per reading, so its size is rows times distinct levels. A map is
    folded within ``(key, segment)``, from the counts that the key's earlier segments leave:
    running sums for each level, carried on to the key's next segments until they change."""
    r = with_level(df, value).select(key, order, value)
    segments = plan_segments(r, order)
    d = drop_copies(layout(r, [key], segments), [key], [order])

    in_order = Window.partitionBy(key).orderBy(SEGMENT)
    own = d.select(key, SEGMENT).distinct().withColumn("_place", F.row_number().over(in_order))
    own = own.withColumn("_last", F.count(F.lit(1)).over(Window.partitionBy(key)).cast("int"))
    level_in_order = Window.partitionBy(key, value).orderBy("_place")
    changes = d.groupBy(key, SEGMENT, value).agg(F.count(F.lit(1)).alias("_c")).join(own, [key, SEGMENT])
    changes = changes.select(
        key, value, "_place", "_last",
        F.sum("_c").over(level_in_order).alias("_sum"),
        F.lead("_place").over(level_in_order).alias("_next"),
    )
    until = F.coalesce("_next", "_last")
    carried = changes.where(F.col("_place") < until).select(
        key, F.explode(F.sequence(F.col("_place") + 1, until)).alias("_place"), F.struct(value, "_sum").alias("_entry")
    )
    before = carried.groupBy(key, "_place").agg(F.map_from_entries(F.collect_list("_entry")).alias("_before"))
    before = before.join(own, [key, "_place"]).select(key, SEGMENT, "_before")

    # Only the first row of a segment takes the map along.
    first = F.row_number().over(segment_window([key], [order])) == 1
    started = d.withColumn("_first", first).join(before, [key, SEGMENT], "left")
    rows = started.select(key, order, SEGMENT, value, F.when(F.col("_first"), F.col("_before")).alias("_before"))
    return rows.repartition(segments.segments, key, SEGMENT).sortWithinPartitions(key, SEGMENT, order).mapInArrow(
        lambda batches: _histograms(batches, key, order), f"`{order}` bigint, `{key}` string, histogram map<int,bigint>"
    )


def key_grouped(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc") -> DataFrame:
    """Readings laid out so each key's rows share a partition, sorted by ``order``.

    This is the layout keyed processing wants. Copies are removed by the same
    hash exchange on the key, so it costs one shuffle. The number of partitions is
    given, so small ones are not merged into large ones that have to be sorted.
    """
    r = with_level(df, value).select(order, key, "ts", value)
    d = r.repartition(shuffle_partitions(r), key).sortWithinPartitions(key, order)
    w = Window.partitionBy(key).orderBy(order)
    marked = d.withColumn("_copy", F.coalesce(F.lag(order).over(w) == F.col(order), F.lit(False)))
    return marked.where(~F.col("_copy")).drop("_copy")

