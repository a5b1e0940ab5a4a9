"""What streams keep between batches stays small and still gives right results."""

import os
import random
import tempfile

from tidewater.streaming import jobs
from tidewater.streaming.versions import Versions, outside, with_numbers

SCHEMA = "seq bigint, word string"


def test_seen_numbers_are_kept_as_merged_ranges(spark, monkeypatch):
    monkeypatch.setattr("tidewater.streaming.versions.CELL_BITS", 5)
    rng = random.Random(2)
    ranges, seen = None, set()
    for size in (40, 1, 60, 80):
        numbers = [rng.randint(-40, 120) for _ in range(size)]
        rows = spark.createDataFrame([(n, f"w{i}") for i, n in enumerate(numbers)], SCHEMA)
        if ranges is not None:
            new = outside(rows, ranges)
            assert new.columns == rows.columns
            assert sorted(r.seq for r in new.collect()) == sorted(n for n in numbers if n not in seen)
        seen |= set(numbers)
        found = with_numbers(ranges, rows).collect()
        assert sorted(n for r in found for n in range(r.low, r.high + 1)) == sorted(seen)
        joined = sorted((r.low, r.high) for r in found)
        assert all(b[0] > a[1] + 1 or b[0] % 32 == 0 for a, b in zip(joined, joined[1:]))
        ranges = spark.createDataFrame(found, "cell bigint, low bigint, high bigint")


def test_late_rows_come_out_once_over_many_batches(spark):
    out = tempfile.mkdtemp(prefix="tidewater-test-")
    got = []
    sink = jobs.once_each(lambda batch, _: got.extend(r.seq for r in batch.collect()), f"{out}/seen")
    rng = random.Random(4)
    order = sorted(range(60), key=lambda n: n + rng.randint(0, 25))
    for batch_id in range(6):
        part = order[batch_id * 10 : batch_id * 10 + 10]
        part += part[:3] + order[: batch_id * 10 : 7]  # copies in this batch and of earlier ones
        sink(spark.createDataFrame([(n, "w") for n in part], SCHEMA), batch_id)
    assert sorted(got) == list(range(60))
    assert sorted(f for f in os.listdir(f"{out}/seen")) == ["batch_id=4", "batch_id=5"]
    assert spark.read.parquet(f"{out}/seen/batch_id=5").count() == 1


def test_numbers_with_gaps_are_not_written_again_by_every_batch(spark, monkeypatch):
    monkeypatch.setattr("tidewater.streaming.versions.MOST_RANGES", 15, raising=False)
    out = tempfile.mkdtemp(prefix="tidewater-test-")
    got, written = [], []
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7):  # one batch runs again, each time after a restart
        sink = jobs.once_each(lambda batch, i: got.extend((i, r.seq) for r in batch.collect()), f"{out}/seen")
        own = [n * 1_000_000 for n in range(batch_id * 10, batch_id * 10 + 10)]
        late = [n * 1_000_000 for n in range(0, batch_id * 10, 7)] + [batch_id * 1_000_000 - 5]
        sink(spark.createDataFrame([(n, "w") for n in own + late], SCHEMA), batch_id)
        written.append(spark.read.parquet(f"{out}/seen/batch_id={batch_id}").count())
    want = [n * 1_000_000 for n in range(80)] + [n * 1_000_000 - 5 for n in range(8)]
    assert sorted(n for _, n in set(got)) == sorted(want)
    assert len(got) == len(want) + 11
    assert max(written) <= 15 + 11


def test_word_totals_keep_two_versions(spark):
    out = tempfile.mkdtemp(prefix="tidewater-test-")
    sink = jobs.running_words_sink(out, "word")
    for batch_id in (0, 1, 2, 2, 3):  # one batch runs again
        sink(spark.createDataFrame([(batch_id, "a b a")], SCHEMA), batch_id)
    got = sorted((r.word, r.n) for r in spark.read.parquet(f"{out}/counts").select("word", "n").collect())
    assert got == [("a", n) for n in range(1, 9)] + [("b", n) for n in range(1, 5)]
    assert sorted(os.listdir(f"{out}/totals")) == ["batch_id=2", "batch_id=3"]


def test_versions_of_an_earlier_run_are_left_alone(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-test-")
    for run in ((0, 1, 2), (3, 4, 5)):
        versions = Versions(folder)
        for batch_id in run:
            versions.write(spark.range(batch_id), batch_id)
    assert versions.before(spark, 5).count() == 4
    assert sorted(os.listdir(folder)) == [f"batch_id={i}" for i in (1, 2, 4, 5)]
