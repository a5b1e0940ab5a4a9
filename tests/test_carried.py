"""Running results of a stream equal those of the batch operators, however the stream is cut."""

import random
import tempfile

import pytest

from tidewater.operators.keyed import count_window_tumbling
from tidewater.streaming.carried import COUNTED, FOLDS, carried_sink, counted_sink, tumbling_sink

SCHEMA = "seq bigint, id string, ts bigint, vc int"


def readings(n=300):
    rng = random.Random(9)
    rows = [(i, rng.choice(["hot", "hot", "hot", "s1", "s2", "S2"]), rng.randint(0, 50), rng.choice([None, -5, 3, 3, 20, 2**31 - 1])) for i in range(n)]
    return [r for r in rows if r[1] != "s2" or r[0] > 150]


@pytest.mark.parametrize("fold", [*FOLDS, *COUNTED, "count_tumbling"])
def test_batches_add_up_to_the_whole(spark, fold):
    rows = readings()
    out = tempfile.mkdtemp(prefix="tidewater-test-")
    if fold == "count_tumbling":
        sink, run = tumbling_sink(out), count_window_tumbling
    else:
        sink = carried_sink(fold, out) if fold in FOLDS else counted_sink(fold, out)
        run = FOLDS[fold].run if fold in FOLDS else COUNTED[fold][0]
    spark.conf.set("tidewater.segment.rows", "40")
    try:
        want = run(spark.createDataFrame(rows, SCHEMA)).collect()
        cuts = [0, 1, 160, 300]
        for batch_id, (start, end) in enumerate(zip(cuts, cuts[1:])):
            part = [r for r in rows if start <= r[0] < end]
            late = [r for r in rows if r[1] == "hot" and r[0] < start][-5:]  # copies of rows of earlier batches
            for _ in range(1 + (batch_id == 2)):  # one batch runs again
                sink(spark.createDataFrame(part + part[:2] + late, SCHEMA), batch_id)
    finally:
        spark.conf.unset("tidewater.segment.rows")
    got = spark.read.parquet(f"{out}/results").drop("batch_id")
    assert sorted(map(str, got.select(*want[0].asDict()).collect())) == sorted(map(str, want))


def test_groups_of_three_over_thin_batches(spark):
    """Batches may be empty, bring a sensor one reading at a time, or hold readings without a sensor, which form no group."""
    batches = [
        [(1, "a", 0, 1), (2, None, 0, 5), (3, None, 0, 5), (4, None, 0, 5)],
        [],
        [(5, "a", 0, 2), (6, "b", 0, 7)],
        [(7, "a", 0, 4), (8, None, 0, 5), (1, "a", 0, 1), (9, "a", 0, None)],
        [(10, "a", 0, 8), (11, "a", 0, 16), (12, "a", 0, 32), (13, "a", 0, 64), (14, "b", 0, 7)],
    ]
    out = tempfile.mkdtemp(prefix="tidewater-test-")
    sink = tumbling_sink(out)
    for batch_id, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, SCHEMA), batch_id)
    got = spark.read.parquet(f"{out}/results").select("id", "group_no", "last_seq", "sum_vc")
    assert sorted(map(tuple, got.collect())) == [("a", 1, 7, 7), ("a", 2, 12, 56)]
    carried = spark.read.parquet(f"{out}/carried/batch_id=4").where("id IS NOT NULL")
    assert sorted((r.id, r.seq, r.done, sorted(map(tuple, r.open))) for r in carried.collect()) == [
        ("a", 13, 2, [(13, 64)]), ("b", 14, 0, [(6, 7), (14, 7)]),
    ]
