"""Passages of benchmark items in documents, by Wu-Manber multi-pattern search.

All windows of ten words of all items are searched at once. A table over short blocks
of text tells how far the search may jump; where it can't jump, the block selects the
few windows that may end there, and these are compared directly. Most of a clean text
is never looked at.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables, utf8

WINDOW_WORDS = 10
#: Items are searched for in blocks of so many bytes, each block in a pass of its own.
BLOCK_BYTES = 16 << 20

_WORD = [i >= 128 or chr(i).isalnum() for i in range(256)]
_FACTOR, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
_TO_SPACES = bytes(utf8.LOWER[i] if _WORD[i] else 32 for i in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_TO_SPACES).split()


class Windows:
    """Every window of a block of items, as positions in one byte buffer of words between spaces.

    An item of fewer words is one window. Equal windows are kept once; ``named`` tells
    whose they are.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], size: int = WINDOW_WORDS):
        ids, lines, counts = [], [], []
        for item_id, text in items:
            if words := plain_words(text):
                ids.append(item_id)
                lines.append(b" %b " % b" ".join(words))
                counts.append(len(words))
        self.ids, self.text = pa.array(ids, pa.string()), b"".join(lines)
        del lines
        n_words = np.array(counts, dtype=np.int64)
        n_windows = np.maximum(1, n_words - size + 1)
        spaces = np.flatnonzero(np.frombuffer(self.text, np.uint8) == 32)
        item = np.repeat(np.arange(len(ids), dtype=np.int32), n_windows)
        start = np.arange(len(item)) + (np.cumsum(n_words + 1) - n_words - 1 - np.cumsum(n_windows) + n_windows)[item]
        words = np.minimum(n_words, size)[item]
        starts, ends = spaces[start], spaces[start + words] + 1
        order, new = self._distinct(starts, ends)
        self.starts, self.ends = starts[order][new].astype(np.int32), ends[order][new].astype(np.int32)
        self.words = words[order][new].astype(np.int32)
        self.owners, self.first_owner = item[order], np.append(np.flatnonzero(new), len(order)).astype(np.int32)

    def _distinct(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An order in which equal windows follow each other, and which of them differ from the one before."""
        hashes = utf8.SpanHashes(np.frombuffer(self.text, np.uint8)).of(starts, ends)
        order = np.argsort(hashes, kind="stable")
        new = np.ones(len(order), dtype=bool)
        new[1:] = hashes[order][1:] != hashes[order][:-1]
        for i in np.flatnonzero(~new).tolist():
            a, b = order[i - 1], order[i]
            new[i] = self.text[starts[a] : ends[a]] != self.text[starts[b] : ends[b]]
        return order, new

    def named(self, found: set[int]) -> set[str | None]:
        """The ids of the items that have any of these windows."""
        owners = [self.owners[self.first_owner[w] : self.first_owner[w + 1]] for w in found]
        return set(self.ids.take(pa.array(np.unique(np.concatenate(owners)))).to_pylist()) if owners else set()


class Search:
    """Finds the chosen windows in texts. Its tables are flat arrays, a few bytes for each byte of the items."""

    def __init__(self, windows: Windows, chosen: np.ndarray):
        starts, ends = windows.starts[chosen], windows.ends[chosen]
        self.reach = int((ends - starts).min())
        self.block = min(8, (self.reach + 1) // 2)
        self.most = min(255, self.reach - self.block + 1)
        bits = max(12, int(4 * min(len(windows.text), len(chosen) * self.most)).bit_length())
        self.drop = 64 - bits
        jump = np.full(1 << bits, self.most, dtype=np.uint8)
        data = np.frombuffer(windows.text, np.uint8)
        for i in range(self.most):
            grams = np.zeros(len(starts), dtype=np.uint64)
            for k in range(self.block):
                grams |= data[starts + i + k].astype(np.uint64) << np.uint64(8 * k)
            jump[grams * np.uint64(_FACTOR) >> np.uint64(self.drop)] = self.most - 1 - i
        self.jump = jump.tobytes()
        text, reach = windows.text, self.reach
        keys = np.fromiter((crc32(text[s : s + reach]) for s in starts.tolist()), np.uint32, len(starts))
        self.shift = 32 - min(32, max(4, len(keys).bit_length()))
        keys >>= np.uint32(self.shift)
        order = np.argsort(keys, kind="stable")
        self.bucket = array("i", np.searchsorted(keys[order], np.arange((1 << 32 - self.shift) + 1)).astype(np.int32).tobytes())
        self.window, self.start, self.end = (array("i", x[order].astype(np.int32).tobytes()) for x in (chosen, starts, ends))

    def find(self, text: bytes, items: bytes) -> Iterator[tuple[int, int]]:
        """Where a window stands in ``text``, and which; ``items`` is the buffer of all windows."""
        jump, most, block, drop, number = self.jump, self.most, self.block, self.drop, int.from_bytes
        at, end = most - 1, len(text) - block
        while at <= end:
            step = jump[(number(text[at : at + block], "little") * _FACTOR & _MASK) >> drop]
            if step:
                at += step
                continue
            start = at - most + 1
            key = crc32(text[start : start + self.reach]) >> self.shift
            for i in range(self.bucket[key], self.bucket[key + 1]):
                if text.startswith(items[self.start[i] : self.end[i]], start):
                    yield start, self.window[i]
            at += 1


def searches(windows: Windows, size: int = WINDOW_WORDS) -> list[Search]:
    """One search for all whole windows, and others for short items by length, which allow smaller jumps only."""
    kind = np.where(windows.words == size, 0, np.frexp(windows.ends - windows.starts)[1])
    return [Search(windows, np.flatnonzero(kind == k)) for k in np.unique(kind)]


def _union(spans: np.ndarray, n_words: int) -> np.ndarray:
    change = np.bincount(spans[:, 0], minlength=n_words + 1) - np.bincount(spans[:, 1], minlength=n_words + 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0, [0]])))
    return edges.reshape(-1, 2).astype(np.int32)


def marked(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with columns n_words_, hits_ (packed word spans), n_hit_ and items_.

    ``items_`` has the item_id, as text, of every item with a window in the document. A
    null text has no words. Items without words occur nowhere; an item without an id
    counts as a hit and is not listed.
    """
    spark = docs.sparkSession
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    added = {"n_words_": "bigint", "hits_": "binary", "n_hit_": "bigint", "items_": "array<string>"}
    out = docs.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()})
    for block in range(n_blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        windows = Windows(items.select(F.col("item_id").cast("string"), "text").toLocalIterator(), size)
        out = out.mapInArrow(_marker(spark.sparkContext.broadcast((windows, searches(windows, size)))), out.schema)
    return out


def _marker(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, finders = shared.value
        for batch in utf8.slices(batches, "text"):
            n_words, hits, n_hit, items = [], [], [], []
            for text, old, named in zip(*(batch.column(c).to_pylist() for c in ("text", "hits_", "items_"))):
                words = plain_words(text)
                line = b" %b " % b" ".join(words)
                found = [x for finder in finders for x in finder.find(line, windows.text)]
                spans = np.frombuffer(old or b"", np.int32).reshape(-1, 2)
                if found:
                    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
                    first = np.searchsorted(spaces, [at for at, _ in found])
                    new = np.stack([first, first + windows.words[[w for _, w in found]]], axis=1)
                    spans = _union(np.concatenate([spans, new]), len(words))
                ids = set(named or ()) | windows.named({w for _, w in found}) - {None}
                n_words.append(len(words))
                hits.append(spans.tobytes())
                n_hit.append(int((spans[:, 1] - spans[:, 0]).sum()))
                items.append(sorted(ids))
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                "n_words_": pa.array(n_words, pa.int64()), "hits_": pa.array(hits, pa.binary()),
                "n_hit_": pa.array(n_hit, pa.int64()), "items_": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.record_batch(list(columns.values()), list(columns))

    return run


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of a benchmark item, columns unchanged."""
    return marked(docs, benchmark).where("n_hit_ = 0").select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each of all ``documents``.

    Returns doc_id, n_words, n_hit (words inside passages), n_items, items_sha256 (of
    the sorted, comma-joined item ids) and contaminated.
    """
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return marked(docs, tables.read(spark, data_dir, "benchmark")).select(
        "doc_id", F.col("n_words_").alias("n_words"), F.col("n_hit_").alias("n_hit"), F.size("items_").cast("long").alias("n_items"),
        F.sha2(F.array_join("items_", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit_") > 0).alias("contaminated"),
    )
