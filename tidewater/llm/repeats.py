"""Removal of byte passages that an earlier document holds already.

Every passage of the minimum length contains one anchor: the smallest hash among its
short substrings, which depends on the passage alone. Passages that follow each other
and share their anchor form one stretch. Stretches meet by anchor, so equal passages
always meet, whatever surrounds them:

* a stretch that an earlier document holds byte for byte is removed as it is;
* stretches that agree around an anchor but not as a whole, as at the ends of a copied
  passage, are compared passage by passage on a Burrows-Wheeler transform
  (``suffixes``).

Only fixed-size marks are shuffled for each stretch, and the texts once. Copies within
one slice of the input are settled before the shuffle, so a passage that a large share
of all documents holds arrives once a slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables, utf8
from tidewater.llm.suffixes import GAP, seen_before

MIN_BYTES = 50
ANCHOR_BYTES = 16
NO_ID = np.iinfo(np.int64).max
SLICE_BYTES = 2 << 20

#: Stretches of a place are compared in so many parts, to bound the memory of a task.
PARTS = 32

_MARKS = "place int, ids binary, keys binary, counts binary, whole binary, left binary, right binary, part binary, start binary, size binary"
_SPANS = "place int, id long, text_key long, spans binary, open binary"


def _stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The stretches of all texts, in order: owner, start, end, anchor hash and the marks compared."""
    n_starts = len(data) - length + 1
    if n_starts <= 0:
        return {}
    spans = utf8.SpanHashes(data)
    short = spans.every(ANCHOR_BYTES)
    least = (short & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(short), dtype=np.uint64)
    width, reach = length - ANCHOR_BYTES + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fits = np.ones(n_starts, dtype=bool)
    for back in range(1, length):
        at = bounds[1:-1] - back
        fits[at[(at >= 0) & (at < n_starts)]] = False
    start = np.flatnonzero(fits)
    if not len(start):
        return {}
    cut = np.flatnonzero(np.diff(anchor[start]) != 0)
    begin = start[np.concatenate([[0], cut + 1])]
    end = start[np.concatenate([cut, [len(start) - 1]])] + length
    at = anchor[begin]
    # A passage reaches this far beyond its anchor on one side at least.
    beyond = (length - ANCHOR_BYTES) // 2
    far = at + ANCHOR_BYTES + beyond
    side = {
        "left": np.where(at - beyond >= begin, spans.of(np.maximum(at - beyond, 0), at + ANCHOR_BYTES), 0),
        "right": np.where(far <= end, spans.of(at, np.minimum(far, len(data))), 0),
    }
    return {
        "owner": np.searchsorted(bounds, begin, side="right") - 1,
        "begin": begin,
        "end": end,
        "anchor": short[at],
        **{k: (v >> np.uint64(32)).astype(np.uint32) for k, v in (side | {"whole": spans.of(begin, end)}).items()},
    }


def _size_type(length: int) -> np.dtype:
    """The smallest type that holds the size of any stretch."""
    return np.min_scalar_type(2 * length)


def _packed(length: int, place: int, ids, keys, owner, start, size, marks=None) -> tuple:
    docs, counts = np.unique(owner, return_counts=True)
    empty = (b"", b"", b"", b"")
    return (
        place, ids[docs].tobytes(), keys[docs].tobytes(), counts.astype(np.int32).tobytes(),
        *([x.tobytes() for x in marks] if marks else empty), start.astype(np.int32).tobytes(), size.astype(_size_type(length)).tobytes(),
    )


def _identity(whole: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit value for a stretch's bytes. Of its three marks at most one side is missing."""
    return utf8.mix(((whole.astype(np.uint64) << np.uint64(32)) | left) ^ utf8.mix(right.astype(np.uint64)))


def _marker(length: int, places: int):
    names = [x.split()[0] for x in _MARKS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in utf8.slices(batches, "text", SLICE_BYTES):
            data, bounds = utf8.text_bytes(batch.column("text"))
            s = _stretches(data, bounds, length)
            if not s:
                continue
            ids, keys = batch.column("id").to_numpy(), batch.column("text_key").to_numpy()
            whole = _identity(s["whole"], s["left"], s["right"])
            order = np.lexsort((ids[s["owner"]], whole))
            groups = np.flatnonzero(np.append(True, np.diff(whole[order]) != 0))
            first = np.repeat(ids[s["owner"][order]][groups], np.diff(np.append(groups, len(order))))
            settled = np.zeros(len(order), dtype=bool)
            settled[order] = ids[s["owner"][order]] > first
            start, size = s["begin"] - bounds[s["owner"]], s["end"] - s["begin"]
            rows = []
            if settled.any():
                rows.append(_packed(length, int(keys[0] % places), ids, keys, s["owner"][settled], start[settled], size[settled]))
            left = np.flatnonzero(~settled)
            place = (s["anchor"][left] % np.uint64(places)).astype(np.int64)
            left = left[np.argsort(place, kind="stable")]
            cuts = np.searchsorted(np.sort(place), np.arange(places + 1))
            for p in np.flatnonzero(np.diff(cuts)):
                part = left[cuts[p] : cuts[p + 1]]
                marks = (s["whole"][part], s["left"][part], s["right"][part], (s["anchor"][part] >> np.uint64(40)).astype(np.uint8) % PARTS)
                rows.append(_packed(length, int(p), ids, keys, s["owner"][part], start[part], size[part], marks))
            yield pa.record_batch([pa.array(x, pa.int32() if k == 0 else pa.binary()) for k, x in enumerate(zip(*rows))], names)

    return run


def _span_rows(place: int, ids, keys, start, end, is_open) -> Iterator[pa.RecordBatch]:
    """One row for each document with its spans, those settled and those still open."""
    if not len(ids):
        return
    order = np.lexsort((start, keys, ids))
    ids, keys, is_open = ids[order], keys[order], is_open[order]
    spans = np.stack([start[order], end[order]], axis=1).astype(np.int32)
    heads = np.flatnonzero(np.append(True, (np.diff(ids) != 0) | (np.diff(keys) != 0)))

    def column(chosen: np.ndarray) -> pa.Array:
        before = np.append(0, np.cumsum(chosen))
        offsets = (before[np.append(heads, len(ids))] * 8).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(offsets), pa.py_buffer(spans[chosen].tobytes())])

    yield pa.record_batch({
        "place": np.full(len(heads), place, np.int32), "id": ids[heads], "text_key": keys[heads],
        "spans": column(~is_open), "open": column(is_open),
    })


def _shared(mark: np.ndarray, whole: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether stretches of other bytes, in other documents too, have the same mark."""
    order = np.argsort(mark, kind="stable")
    groups = np.flatnonzero(np.append(True, np.diff(mark[order]) != 0))
    sizes = np.diff(np.append(groups, len(order)))
    differs = [np.minimum.reduceat(x[order], groups) != np.maximum.reduceat(x[order], groups) for x in (whole, ids)]
    out = np.empty(len(order), dtype=bool)
    out[order] = np.repeat(differs[0] & differs[1], sizes)
    return out & (mark != 0)


def _settler(length: int):
    """Finds stretches held whole by an earlier document, and those that need a closer look."""
    return lambda batches: _settle(batches, _size_type(length))


def _settle(batches: Iterator[pa.RecordBatch], size_type: np.dtype) -> Iterator[pa.RecordBatch]:
    parts: dict[str, list[np.ndarray]] = {k: [] for k in ("place", "id", "key", "whole", "left", "right", "start", "size")}
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.frombuffer(row["counts"], np.int32)
            ids, keys = (np.repeat(np.frombuffer(row[k], np.int64), counts) for k in ("ids", "keys"))
            start, size = np.frombuffer(row["start"], np.int32), np.frombuffer(row["size"], size_type).astype(np.int32)
            if not row["whole"]:
                yield from _span_rows(row["place"], ids, keys, start, start + size, np.zeros(len(ids), bool))
                continue
            marks = {k: np.frombuffer(row[k], t) for k, t in (("whole", np.uint32), ("left", np.uint32), ("right", np.uint32))}
            marks["whole"] = _identity(**marks)
            place = row["place"] * PARTS + np.frombuffer(row["part"], np.uint8).astype(np.int64)
            for k, v in (marks | {"id": ids, "key": keys, "start": start, "size": size, "place": place}).items():
                parts[k].append(v)
    if not parts["id"]:
        return
    x = {k: np.concatenate(v) for k, v in parts.items()}
    order = np.argsort(x["whole"], kind="stable")
    groups = np.flatnonzero(np.append(True, np.diff(x["whole"][order]) != 0))
    first = np.empty(len(order), dtype=np.int64)
    first[order] = np.repeat(np.minimum.reduceat(x["id"][order], groups), np.diff(np.append(groups, len(order))))
    settled = x["id"] > first
    rest = np.flatnonzero(~settled)
    is_open = np.zeros(len(order), dtype=bool)
    is_open[rest] = _shared(x["left"][rest], x["whole"][rest], x["id"][rest]) | _shared(x["right"][rest], x["whole"][rest], x["id"][rest])
    some = np.flatnonzero(is_open)
    some = some[np.argsort(x["place"][some], kind="stable")]
    for part in [np.flatnonzero(settled), *np.split(some, np.flatnonzero(np.diff(x["place"][some])) + 1)]:
        if len(part):
            yield from _span_rows(int(x["place"][part[0]]), *(x[k][part] for k in ("id", "key", "start")), x["start"][part] + x["size"][part], is_open[part])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of open stretches."""
    for batch in utf8.slices(batches, "text", SLICE_BYTES):
        texts = batch.column("text").cast(pa.binary())
        rows = []
        for i, opened in enumerate(batch.column("opened").to_pylist()):
            text = memoryview(texts[i].as_buffer()) if texts[i].is_valid else memoryview(b"")
            doc = batch.column("id")[i].as_py(), batch.column("text_key")[i].as_py()
            for item in opened:
                rows += [(item["place"], *doc, a, bytes(text[a:b])) for a, b in np.frombuffer(item["open"], np.int32).reshape(-1, 2).tolist()]
        if rows:
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                                  ["place", "id", "text_key", "start", "part"])


def _comparer(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([b for b in batches if b.num_rows] or [], _comparer_schema)
        if not rows.num_rows:
            return
        rows = rows.sort_by("place").combine_chunks()
        for of_place in np.split(np.arange(rows.num_rows), np.flatnonzero(np.diff(rows.column("place").to_numpy())) + 1):
            some = rows.slice(of_place[0], len(of_place))
            ids, keys, start = (some.column(k).to_numpy() for k in ("id", "text_key", "start"))
            parts = some.column("part").to_pylist()
            data = np.frombuffer(bytes([GAP]).join(parts) + bytes([GAP]), np.uint8)
            bounds = np.append(0, np.cumsum([len(x) + 1 for x in parts]))
            found = seen_before(data, bounds, ids, length)
            owner = np.searchsorted(bounds, found, side="right") - 1
            begin = found - bounds[owner] + start[owner]
            yield from _span_rows(0, ids[owner], keys[owner], begin, begin + length, np.zeros(len(found), bool))

    return run


_comparer_schema = pa.schema([("place", pa.int32()), ("id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("part", pa.binary())])


def _covered(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes and bounds, and which bytes the spans cover."""
    data, bounds = utf8.text_bytes(batch.column("text"))
    lists = batch.column("spans").fill_null([])
    blobs = lists.flatten()
    owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
    spans = np.frombuffer(b"".join(blobs.to_pylist()), np.int32).reshape(-1, 2)
    shift = bounds[np.repeat(owner, [len(x) // 8 for x in blobs.to_pylist()])]
    change = np.bincount(spans[:, 0] + shift, minlength=len(data) + 1) - np.bincount(spans[:, 1] + shift, minlength=len(data) + 1)
    return data, bounds, np.cumsum(change)[:-1] > 0


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in utf8.slices(batches, "text", SLICE_BYTES):
        data, bounds, gone = _covered(batch)
        before = np.append(0, np.cumsum(gone))
        heads = gone & ~np.append(False, gone[:-1])
        firsts = bounds[:-1][np.diff(bounds) > 0]
        heads[firsts] = gone[firsts]
        runs = np.append(0, np.cumsum(heads))
        kept, at = data[~gone].tobytes(), bounds - before[bounds]
        digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(at, at[1:])]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_bytes": np.diff(bounds), "n_removed": np.diff(before[bounds]),
            "n_spans": np.diff(runs[bounds]), "kept_sha256": pa.array(digests, pa.string()),
        })


def with_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """The documents with column ``spans``, a list of packed (start, end) pairs in bytes.

    Together the spans cover exactly the bytes of passages of ``length`` bytes that also
    start in a document with a smaller doc_id. The spans may overlap.
    """
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID)))
    keyed = docs.select(id_.alias("id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    places = tables.partitions(docs.sparkSession)
    settled = tables.checkpointed(
        keyed.mapInArrow(_marker(length, places), _MARKS)
        .repartition(places, "place").mapInArrow(_settler(length), _SPANS)
    )
    opened = settled.where(F.length("open") > 0).groupBy("id", "text_key").agg(F.collect_list(F.struct("place", "open")).alias("opened"))
    compared = (
        keyed.join(opened, ["id", "text_key"]).select("id", "text_key", "text", "opened")
        .mapInArrow(_cut_out, "place int, id long, text_key long, start int, part binary")
        .repartition(places, "place").mapInArrow(_comparer(length), _SPANS)
    )
    spans = settled.where(F.length("spans") > 0).union(compared).groupBy("id", "text_key").agg(F.collect_list("spans").alias("spans"))
    # Both joins read the same columns, so the texts are shuffled once.
    return keyed.join(spans, ["id", "text_key"], "left").select(F.nullif("id", F.lit(int(NO_ID))).alias("doc_id"), "text", "spans")


def repeated_bytes(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """What removing repeated passages does to each document.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal runs removed) and kept_sha256
    of the bytes that remain. A null text is empty. A document without an id comes
    after all others. Rows with equal doc_id never take from each other, so repeated
    rows get equal results. No documents, no rows.
    """
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return with_repeats(docs, length).mapInArrow(_report, schema)


def repeated_document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 bytes that earlier documents hold, over the whole ``documents`` table."""
    return repeated_bytes(tables.read(spark, data_dir, "documents"))
