"""Language-model scores of texts from a probabilistic suffix tree.

The model predicts the next byte from the longest remembered suffix of the text so far.
A context is remembered if it was seen often enough and its next bytes differ, by their
divergence, from what its own suffix predicts. Both are absolute measures, so the model
grows with the corpus and never has to fit into one task:

* Each byte and the bytes before it, nearest first, are one number. In the order of
  these numbers all places where a context occurs are neighbours, so the order is cut
  into ranges of equal work and each task learns the contexts of one range.
* The few contexts that reach over a cut are learned beforehand and given to all tasks.
* Texts are taken in units. A unit asks each range once for each different number in it,
  and says how often its training texts have it. The answers meet the unit's texts again.

For comparison each text also gets the score of a plain word model with add-one
smoothing. Words are counted and looked up in the same way, by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables, utf8

DEPTH = 7
#: A context must have been seen so often to be remembered.
LEAST_COUNT = 4
#: Its divergence from what its own suffix predicts, times its count, must reach this.
LEAST_GAIN = 8.0
HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 7) = 2"

#: A task passes its counts on when it holds this many different strings.
_MOST_STRINGS = 1 << 21
_SLICE_BYTES = 2 << 20
_UNIT_BYTES = 32 << 20
#: For even ranges, one in so many different strings is looked at, in one in so many slices.
_SAMPLE_STEP, _SAMPLE_SLICES = 1 << 12, 8
_END = 10
_END_WORD = np.uint64(1)
_NEXT = np.uint64(0xFF)
_TEXTS, _WORDS, _STRINGS = range(3)
_COUNTS = "place int, kind int, keys binary, counts binary"
_DOC = np.dtype([("id", "<i8"), ("has_id", "?"), ("held_out", "?"), ("size", "<i8")])
_WORK = "place int, unit long, kind int, n long, keys binary, counts binary"


def plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as bytes in lower case (A-Z), one space between words and an end mark after each, and their bounds."""
    lines = [b" ".join((t or b"").lower().split()) + b"\n" for t in texts.cast(pa.binary()).to_pylist()]
    return np.frombuffer(b"".join(lines), np.uint8), np.append(0, np.cumsum([len(x) for x in lines]))


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word."""
    starts, ends, first = utf8.word_spans(data, bounds)
    return utf8.SpanHashes(data).of(starts, ends), first


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    heads = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    return key[heads], np.add.reduceat(count, heads) if len(key) else count


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], np.diff(np.append(heads, len(keys)))


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of the keys, nearly in their order, which a search needs to be fast; one plain sort takes far less time than argsort."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    return (np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)


def histories(data: np.ndarray) -> np.ndarray:
    """Each byte with the DEPTH bytes before it as one number, the byte itself last.

    What stands before the end mark of the text before is left out, as zeros.
    """
    stream = np.concatenate([np.zeros(DEPTH, np.uint8), np.array([_END], np.uint8), np.maximum(data, 1)])
    # The eight bytes up to each one, read as a number.
    code = np.ndarray(len(data) + 1, ">u8", stream, strides=(1,)).astype(np.uint64)
    ends = np.flatnonzero(stream[DEPTH:] == _END)
    for back in range(1, DEPTH):
        code[ends[ends < len(code) - back] + back] &= np.uint64((1 << 8 * (back + 1)) - 1)
    return code[1:]


def nearest_first(codes: np.ndarray) -> np.ndarray:
    """Histories with the nearest byte before each byte in front, then those further back; the byte itself stays last."""
    turned = codes.byteswap()
    out = turned << np.uint64(8)
    turned >>= np.uint64(56)
    out |= turned
    return out


def _strings(data: np.ndarray) -> np.ndarray:
    return nearest_first(histories(data))


def _context(keys: np.ndarray, length: int) -> np.ndarray:
    """The nearest ``length`` bytes of each string's context, the others as zeros."""
    return keys & np.uint64((1 << 64) - (1 << 8 * (8 - length)))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for i, batch in enumerate(utf8.slices(batches, "text", _SLICE_BYTES)):
        if i % _SAMPLE_SLICES == 0:
            keys, _ = _tally(_strings(plain(batch.column("text"))[0]))
            yield pa.record_batch({"key": keys[min(len(keys), _SAMPLE_STEP) // 2 :: _SAMPLE_STEP].view(np.int64)})


def _counter(places: int, edges: np.ndarray = np.zeros(0, np.uint64)):
    """Counts words, and next bytes between each two edges in the order of strings (as cell * 256 + byte)."""

    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        place = utf8.mix(keys) % np.uint64(places)
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(places + 1, dtype=np.uint64))
        there = np.flatnonzero(np.diff(cuts))
        part = [order[cuts[p] : cuts[p + 1]] for p in there]
        return pa.record_batch({
            "place": there.astype(np.int32), "kind": np.full(len(there), kind, np.int32),
            "keys": pa.array([keys[x].tobytes() for x in part], pa.binary()), "counts": pa.array([counts[x].tobytes() for x in part], pa.binary()),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {_WORDS: ([], []), _STRINGS: ([], [])}
        for batch in utf8.slices(batches, "text", _SLICE_BYTES):
            data, bounds = plain(batch.column("text"))
            words, _ = tokens(data, bounds)
            keys, counts = _tally(_strings(data))
            cells = (np.searchsorted(edges, keys, side="right").astype(np.uint64) << np.uint64(8)) | (keys & _NEXT)
            for kind, found in ((_WORDS, _tally(np.append(words, np.full(batch.num_rows, _END_WORD)))), (_STRINGS, _add_up([cells], [counts]))):
                for part, new in zip(held[kind], found):
                    part.append(new)
                if len(held[kind][0]) > 8:
                    held[kind] = tuple([x] for x in _add_up(*held[kind]))
                    if len(held[kind][0][0]) > _MOST_STRINGS:
                        yield rows(kind, held[kind][0][0], held[kind][1][0])
                        held[kind] = [], []
        for kind, part in held.items():
            if part[0]:
                yield rows(kind, *_add_up(*part))

    return run


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of next bytes; of words only how many there are, different ones (key 0) and all (key 1)."""
    parts: dict[tuple[int, int], tuple[list, list]] = {}
    for batch in batches:
        for place, kind, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
            part = parts.setdefault((place, kind), ([], []))
            part[0].append(np.frombuffer(keys, np.uint64))
            part[1].append(np.frombuffer(counts, np.int64))
    for (_, kind), part in parts.items():
        keys, counts = _add_up(*part)
        if kind == _WORDS:
            keys, counts = np.arange(2, dtype=np.uint64), np.array([len(keys), counts.sum()])
        yield pa.record_batch({"kind": np.full(len(keys), kind, np.int32), "key": keys.view(np.int64), "n": counts})


def _edges(cuts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1, the contexts that hold a cut: where they start and end in the order of strings."""
    out = []
    for length in range(1, DEPTH + 1):
        start = np.unique(_context(cuts, length))
        out.append((start, start + np.uint64(1 << 8 * (8 - length))))
    return out


def _remembered(count: np.ndarray, gain: np.ndarray) -> np.ndarray:
    return (count >= LEAST_COUNT) & (gain >= LEAST_GAIN)


def wide_contexts(cuts: np.ndarray, edges: np.ndarray, cells: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from 0, the contexts that hold a cut and the probabilities of all next bytes after them."""
    sums = np.zeros((len(edges) + 2, 256))
    np.add.at(sums, ((cells >> np.uint64(8)).astype(np.int64) + 1, (cells & _NEXT).astype(np.int64)), counts)
    sums = np.cumsum(sums, axis=0)
    out = [(np.zeros(1, np.uint64), (sums[-1:] + 0.5) / (sums[-1].sum() + 128))]
    for length, (start, end) in enumerate(_edges(cuts), 1):
        found = sums[np.searchsorted(edges, end, side="right")] - sums[np.searchsorted(edges, start, side="right")]
        shorter = out[-1][1][np.searchsorted(out[-1][0], _context(start, length - 1))]
        total, new = found.sum(axis=1, keepdims=True), np.count_nonzero(found, axis=1)[:, None]
        smooth = (found + new * shorter) / np.maximum(total + new, 1)
        gain = total * (smooth * np.log(np.where(total > 0, smooth, 1) / shorter)).sum(axis=1, keepdims=True)
        is_real = (start >> np.uint64(8 * (8 - length))) & _NEXT != 0
        out.append((start, np.where(_remembered(total, gain) & is_real[:, None], smooth, shorter)))
    return out


def probabilities(keys: np.ndarray, counts: np.ndarray, wide: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each string, how probable its last byte is after the longest remembered suffix of its context.

    ``keys`` are sorted and hold all strings with counts of their range; contexts that
    reach beyond it are in ``wide``. Strings never counted may be among them.
    """
    levels = [(keys, counts, None)]
    for length in range(DEPTH - 1, -1, -1):
        longer, n, _ = levels[-1]
        short, to = np.unique(_context(longer, length) | (longer & _NEXT), return_inverse=True)
        levels[-1] = longer, n, to
        levels.append((short, np.bincount(to, weights=n, minlength=len(short)), None))
    out = wide[0][1][0, (levels.pop()[0] & _NEXT).astype(np.int64)]
    for length in range(1, DEPTH + 1):
        string, n, to = levels.pop()
        context, shorter = string >> np.uint64(8), out[to]
        heads = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
        sizes = np.diff(np.append(heads, len(string)))
        total, new = np.add.reduceat(n, heads), np.add.reduceat((n > 0).astype(np.int64), heads)
        smooth = (n + np.repeat(new, sizes) * shorter) / np.repeat(np.maximum(total + new, 1), sizes)
        # Bytes never seen after the context keep their proportions, so they count as one.
        seen = np.where(n > 0, shorter, 0.0)
        unseen = new / np.maximum(total + new, 1)
        gain = np.add.reduceat(np.where(n > 0, smooth * np.log(np.where(n > 0, smooth, 1) / shorter), 0.0), heads)
        gain += np.maximum(1 - np.add.reduceat(seen, heads), 0) * unseen * np.log(np.where(new > 0, unseen, 1))
        is_real = (string[heads] >> np.uint64(8 * (8 - length))) & _NEXT != 0
        out = np.where(np.repeat(_remembered(total, total * gain) & is_real, sizes), smooth, shorter)
        starts, known = wide[length]
        first, last = np.searchsorted(string, starts), np.searchsorted(string, starts | _NEXT, side="right")
        for i in np.flatnonzero(last > first):
            out[first[i] : last[i]] = known[i, (string[first[i] : last[i]] & _NEXT).astype(np.int64)]
    return out


def _pack(values: np.ndarray) -> bytes:
    """Values compressed, first bytes first, then all second bytes and so on."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, n).T).view(kind).ravel()


def _work(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], [x.split()[0] for x in _WORK.split(", ")])


def _owned_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with the end of each text as one more, and the text of each."""
    words, first = tokens(data, bounds)
    texts = np.arange(len(bounds) - 1)
    return np.append(words, np.full(len(texts), _END_WORD)), np.append(np.repeat(texts, np.diff(first)), texts)


def _asker(places: int, cuts: np.ndarray):
    """Puts texts into units; each unit asks for its words and strings, with their counts in its training texts."""
    ranges = {_WORDS: np.array([(p << 64) // places for p in range(1, places)], np.uint64), _STRINGS: cuts}

    def rows(unit: int, docs: list, texts: list, asked: dict) -> Iterator[pa.RecordBatch]:
        data = b"".join(texts)
        yield _work([(unit % places, unit, _TEXTS, len(data), np.concatenate(docs).tobytes(), pa.compress(data, "zstd", asbytes=True))])
        for kind, part in asked.items():
            keys, counts = _add_up(*part)
            bounds = np.concatenate([[0], np.searchsorted(keys, ranges[kind]), [len(keys)]])
            yield _work([
                (int(p), unit, kind, int(bounds[p + 1] - bounds[p]), _pack(np.diff(keys[bounds[p] : bounds[p + 1]], prepend=np.uint64(0))),
                 _pack(counts[bounds[p] : bounds[p + 1]].astype(np.uint32)))
                for p in np.flatnonzero(np.diff(bounds))
            ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        unit = (task.partitionId() if task else 0) << 32
        docs, texts, asked = [], [], {_WORDS: ([], []), _STRINGS: ([], [])}
        for batch in utf8.slices(batches, "text", _SLICE_BYTES):
            data, bounds = plain(batch.column("text"))
            doc = np.zeros(batch.num_rows, dtype=_DOC)
            ids = batch.column("doc_id")
            doc["id"], doc["has_id"] = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
            doc["held_out"], doc["size"] = batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(bounds)
            docs.append(doc)
            texts.append(data.tobytes())
            words, owner = _owned_words(data, bounds)
            for kind, keys, held_out in ((_WORDS, words, doc["held_out"][owner]), (_STRINGS, _strings(data), np.repeat(doc["held_out"], doc["size"]))):
                (learned, counts), (others, _) = _tally(keys[~held_out]), _tally(keys[held_out])
                asked[kind][0].extend([learned, others])
                asked[kind][1].extend([counts, np.zeros(len(others), np.int64)])
                if len(asked[kind][0]) > 8:
                    asked[kind] = tuple([x] for x in _add_up(*asked[kind]))
            if sum(map(len, texts)) >= _UNIT_BYTES:
                yield from rows(unit, docs, texts, asked)
                unit, docs, texts, asked = unit + 1, [], [], {_WORDS: ([], []), _STRINGS: ([], [])}
        if docs:
            yield from rows(unit, docs, texts, asked)

    return run


def _answerer(shared):
    """Answers with the counts of words and the log10 probabilities of strings, in the order asked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[tuple[int, int], list] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[2] == _TEXTS:
                    yield _work([row])
                else:
                    parts.setdefault((row[0], row[2]), []).append(row)
        while parts:
            (place, kind), asked = parts.popitem()
            keys = np.concatenate([np.cumsum(_unpack(row[4], row[3], "<u8"), dtype=np.uint64) for row in asked])
            counts = np.concatenate([_unpack(row[5], row[3], "<u4") for row in asked])
            key, to = np.unique(keys, return_inverse=True)
            del keys
            found = np.bincount(to, weights=counts, minlength=len(key))
            found = found if kind == _WORDS else np.log10(probabilities(key, found, shared.value)).astype(np.float32)
            at = 0
            for _, unit, _, n, _, _ in asked:
                yield _work([(place, unit, kind, n, None, _pack(found[to[at : at + n]]))])
                at += n

    return run


def _finish(n_tokens: int, n_distinct: int):
    """Scores of each unit's texts from the answers, which stand in the order of its words and strings."""

    def look_up(among: np.ndarray, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        order = _order(keys)
        out = np.empty(len(keys))
        out[order] = values[np.searchsorted(among, keys[order])]
        return out

    def distinct(parts: Iterator[np.ndarray]) -> np.ndarray:
        held: list[np.ndarray] = []
        for part in parts:
            held.append(_tally(part)[0])
            if len(held) > 8:
                held = [_tally(np.concatenate(held))[0]]
        return _tally(np.concatenate(held))[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units: dict[int, list] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                units.setdefault(row[1], []).append(row)
        while units:
            answers = sorted(units.popitem()[1], key=lambda row: (row[2], row[0]))
            docs, data = np.frombuffer(answers[0][4], _DOC), np.frombuffer(pa.decompress(answers[0][5], answers[0][3], "zstd", asbytes=True), np.uint8)
            counts, logs = (np.concatenate([_unpack(row[5], row[3], t) for row in answers if row[2] == kind]) for kind, t in ((_WORDS, "<f8"), (_STRINGS, "<f4")))
            bounds = np.append(0, np.cumsum(docs["size"]))
            cuts = np.unique(np.append(np.searchsorted(bounds, np.arange(0, len(data), _SLICE_BYTES)), len(docs)))
            slices = [(a, b, data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]) for a, b in zip(cuts, cuts[1:])]
            owned = [_owned_words(text, ends) for _, _, text, ends in slices]
            words, strings = distinct(said for said, _ in owned), distinct(_strings(text) for _, _, text, _ in slices)
            for (a, b, text, ends), (said, owner) in zip(slices, owned):
                count, size = look_up(words, counts, said), np.bincount(owner, minlength=b - a)
                some = docs[a:b]
                yield pa.record_batch({
                    "doc_id": pa.array(some["id"], mask=~some["has_id"]), "held_out": pa.array(some["held_out"]), "n_tokens": size,
                    "n_known": np.bincount(owner[count > 0], minlength=b - a), "train_tokens": np.full(b - a, n_tokens),
                    "base_score": np.bincount(owner, weights=np.log10(count + 1), minlength=b - a) - size * np.log10(n_tokens + n_distinct + 1),
                    "score": np.add.reduceat(look_up(strings, logs, _strings(text)), ends[:-1]),
                })

    return run


def scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents under models learned from those not held out.

    ``docs`` has doc_id, text and held_out. Returns doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score and score, both log10 probabilities. Texts are lower-cased
    (A-Z) and cut into words at ASCII white space; each ends with an end token. A null
    text is empty. Repeated rows count and are scored as often as they stand there. With
    nothing to learn from, all bytes are equally likely.
    """
    spark, places = docs.sparkSession, tables.partitions(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    sample = np.sort(docs.select("text").mapInArrow(_sample, "key long").toArrow().column("key").to_numpy().view(np.uint64))
    cuts = np.unique(_context(sample[np.arange(1, places) * len(sample) // places], DEPTH)) if len(sample) else sample
    edges = np.unique(np.concatenate([x for pair in _edges(cuts) for x in pair]))
    counted = (
        docs.where("not held_out").select("text").mapInArrow(_counter(places, edges), _COUNTS)
        .repartition(places, "place").mapInArrow(_sum_counts, "kind int, key long, n long")
        .groupBy("kind", "key").agg(F.sum("n").alias("n")).toArrow()
    )
    kind, key, n = (counted.column(c).to_numpy() for c in ("kind", "key", "n"))
    n_distinct, n_tokens = (int(n[(kind == _WORDS) & (key == k)].sum()) for k in (0, 1))
    wide = wide_contexts(cuts, edges, key[kind == _STRINGS].view(np.uint64), n[kind == _STRINGS])
    shared = spark.sparkContext.broadcast(wide)
    answered = docs.mapInArrow(_asker(places, cuts), _WORK).repartition(places, "place").mapInArrow(_answerer(shared), _WORK)
    return answered.repartition(places, "unit").mapInArrow(
        _finish(n_tokens, n_distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``, learned from six sevenths of them."""
    docs = tables.read(spark, data_dir, "documents")
    return scores(docs.select("doc_id", "text", F.expr(HELD_OUT).alias("held_out")))
