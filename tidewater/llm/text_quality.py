"""A classifier of text quality on word vectors made by random indexing.

Every word has a fixed sparse random vector, its index. Over all texts, a word gathers
the indexes of the words beside it; index and gathered contexts together are its vector.
A document is the mean of its words' vectors, with two numbers that are large where words
repeat: the length of that mean, and how much words are like the ones beside them. A small network, trained on labelled documents, turns
that into a probability, and a temperature fitted on documents left out of the training
keeps the network from being too sure of itself.

Words are filed under a fixed number of hashes, so the model has one size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables, utf8

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 32
#: The mean vector, its squared length and the mean product of neighbours.
FEATURES = DIMENSIONS + 2
#: Entries of an index vector that are not zero, each 1 or -1.
ENTRIES = 2
HIDDEN = 32
#: The network learns from about so many labelled documents at most, chosen by a hash of doc_id.
SAMPLE_DOCS = 20_000
THRESHOLD = 0.3
HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 5) = 0"
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(12)
_PLACES = _random.integers(0, DIMENSIONS, (BUCKETS, ENTRIES))
_SIGNS = _random.choice([-1.0, 1.0], (BUCKETS, ENTRIES))
_FIRST = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
_PAIRS = _random.integers(0, 1 << 63, 1 << 16, dtype=np.uint64)

#: White space, characters of words, and all others. A word is a run of one of the latter two kinds.
_KIND = np.full(256, 2, np.uint8)
_KIND[utf8.SPACE] = 0
_KIND[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of all texts, and for each text the index of its first word."""
    data, bounds = utf8.text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros_like(bounds)
    kind = _KIND[data]
    new = np.append(True, kind[1:] != kind[:-1])
    new[bounds[bounds < len(data)]] = True
    edges = np.append(np.flatnonzero(new), len(data))
    word = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][word], edges[1:][word]
    # A word's hash adds up a value for its first byte and for each two bytes side by side.
    sums = np.zeros(len(data), np.uint64)
    np.cumsum(_PAIRS[data[:-1].astype(np.uint16) << 8 | data[1:]], out=sums[1:])
    hashes = utf8.mix(_FIRST[data[starts]] + sums[ends - 1] - sums[starts])
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.searchsorted(starts, bounds)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    contexts, counts = np.zeros(BUCKETS * DIMENSIONS), np.zeros(BUCKETS, np.int64)
    for batch in utf8.slices(batches, "text", SLICE_BYTES):
        words, first = word_buckets(batch.column("text"))
        counts += np.bincount(words, minlength=BUCKETS)
        inside = np.ones(len(words), bool)
        inside[first[first < len(words)]] = False
        left, right = words[:-1][inside[1:]], words[1:][inside[1:]]
        for word, beside in ((left, right), (right, left)):
            for k in range(ENTRIES):
                contexts += np.bincount(word * DIMENSIONS + _PLACES[beside, k], _SIGNS[beside, k], BUCKETS * DIMENSIONS)
    yield from _context_rows(np.flatnonzero(counts), contexts.reshape(BUCKETS, DIMENSIONS).astype(np.int64), counts)


def _context_rows(found: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    if len(found):
        sums = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(8 * DIMENSIONS), len(found), [None, pa.py_buffer(np.ascontiguousarray(contexts[found]))]
        )
        yield pa.record_batch({"bucket": found.astype(np.int32), "n": counts[found], "contexts": sums.cast(pa.binary())})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    contexts, counts = np.zeros((BUCKETS, DIMENSIONS), np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        np.add.at(counts, buckets, batch.column("n").to_numpy())
        np.add.at(contexts, buckets, _sums(batch.column("contexts")))
    yield from _context_rows(np.flatnonzero(counts), contexts, counts)


def _sums(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for each bucket of words, from the contexts of all words of all texts."""
    schema = "bucket int, n long, contexts binary"
    found = docs.select("text").mapInArrow(_gather, schema).repartition("bucket").mapInArrow(_add_up, schema).toArrow().combine_chunks()
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    if len(found):
        own = _unit(_sums(found.column("contexts")))
        # What words share says nothing about one of them; each counts once here, however often it occurs.
        vectors[found.column("bucket").to_numpy()] = _unit(own - own.mean(axis=0))
    for k in range(ENTRIES):
        vectors[np.arange(BUCKETS), _PLACES[:, k]] += _SIGNS[:, k] / np.sqrt(ENTRIES)
    return _unit(vectors).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row for each text, zeros if it has no words; see ``FEATURES``."""
    words, first = word_buckets(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if start < end:
            own = vectors[words[start:end]]
            mean = own.sum(axis=0) / len(own)
            out[row, :DIMENSIONS] = mean
            out[row, DIMENSIONS:] = mean @ mean, np.vdot(own[:-1], own[1:]) / len(own)
    return out


class Network(NamedTuple):
    """Two layers; ``scale`` and ``centre`` bring the inputs to one size, ``temperature`` divides the output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def inputs(self, x: np.ndarray) -> np.ndarray:
        """Values far from the usual ones count as 3 deviations, so that no odd text outweighs what was learned.

        The numbers on repetition weigh as much as the whole mean vector.
        """
        weight = np.append(np.ones(DIMENSIONS), np.full(FEATURES - DIMENSIONS, (DIMENSIONS / 2) ** 0.5))
        return np.clip((x - self.centre) / self.scale, -3, 3) * weight

    def logits(self, x: np.ndarray) -> np.ndarray:
        weights, bias, out, out_bias = self.layers
        return (np.tanh(self.inputs(x) @ weights + bias) @ out + out_bias) / self.temperature

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -500, 500)))


def train(x: np.ndarray, y: np.ndarray, steps: int = 800, rate: float = 0.01, seed: int = 12) -> Network:
    """A network that gives the probability of label 1; every fifth row only sets the temperature.

    With labels of one kind alone, or none, it gives their mean (or one half) for any input.
    """
    width = x.shape[1]
    if len(np.unique(y)) < 2:
        mean = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log(mean / (1 - mean))])
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    calibration, learning = order[::5], np.delete(order, np.s_[::5])
    layers = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    network = Network(x[learning].mean(axis=0), x[learning].std(axis=0) + 1e-6, layers)
    ready = network.inputs(x)
    means, squares = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        rows = random.choice(learning, 512)
        # Noise on the inputs keeps a network with few examples from learning them by heart.
        inputs = ready[rows] + random.normal(0, 0.5, (len(rows), width))
        hidden = np.tanh(inputs @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[rows]) / len(rows)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        gradients = [inputs.T @ back + 1e-3 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-3 * layers[2], error.sum(keepdims=True)]
        for i, gradient in enumerate(gradients):
            means[i] = 0.9 * means[i] + 0.1 * gradient
            squares[i] = 0.999 * squares[i] + 0.001 * gradient**2
            layers[i] = layers[i] - rate * means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    signed = np.where(y[calibration] == 1, 1, -1) * network.logits(x[calibration])
    loss = lambda t: np.logaddexp(0, -signed / t).mean()
    # Not below 1: where all are told apart, ever lower ones would only look better.
    return network._replace(temperature=min(np.geomspace(1, 20, 100), key=loss))


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[np.ndarray, Network]:
    """Word vectors from all of ``docs`` and a network from those with a label (doc_id, quality).

    Labels that are null teach nothing, and repeated ones as often as they occur.
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in utf8.slices(batches, "text", SLICE_BYTES):
            rows = pooled(batch.column("text"), shared.value)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "quality": batch.column("quality"), "x": pa.array([r.tobytes() for r in rows], pa.binary()),
            })

    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = min(1.0, sample_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    found = rows.mapInArrow(run, "doc_id long, quality int, x binary").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    x = np.frombuffer(b"".join(found.column("x").to_pylist()), np.float32).reshape(-1, FEATURES)
    return vectors, train(x.astype(float), found.column("quality").to_numpy().astype(float))


def scored(docs: DataFrame, model: tuple[np.ndarray, Network]) -> DataFrame:
    """``docs`` (doc_id, held_out, text) with score, the probability of label 1, and predicted in place of the text.

    A null text is scored like an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in utf8.slices(batches, "text", SLICE_BYTES):
            score = network.probability(pooled(batch.column("text"), vectors))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": score,
                "predicted": (score >= THRESHOLD).astype(np.int32),
            })

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each of all ``documents``, learned from the labels of four fifths of them."""
    docs, labels = (tables.read(spark, data_dir, name) for name in ("documents", "labels"))
    marked = docs.select("doc_id", "text", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"))
    return scored(marked, learn(marked, labels.where(f"not ({HELD_OUT})")))
