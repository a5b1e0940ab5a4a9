"""Keyed running results of a stream, computed by the batch operators.

What a sensor's readings so far amount to is carried from batch to batch as a few rows
that stand for them, such as one reading whose level is the sum so far. A batch's results
are those of the batch operator over these rows and the new ones. The operators cut a
busy sensor's readings into segments, so no task gets all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import keyed, silence
from tidewater.operators.readings import unique_deliveries
from tidewater.operators.segments import bounded_broadcast
from tidewater.streaming.versions import Versions


@dataclass(frozen=True)
class Fold:
    """A batch operator and the rows that stand for a sensor's readings so far.

    ``levels`` and ``ts`` are expressions over the newest result, or over the newest reading
    if ``of_results`` is false."""

    run: Callable[[DataFrame], DataFrame]
    levels: str
    ts: str = "NULL"
    of_results: bool = True


FOLDS = {
    "running_sum": Fold(keyed.running_sum, "array(sum_vc)"),
    "running_reduce": Fold(keyed.running_reduce, "array(sum_vc)", "first_ts"),
    "top3": Fold(lambda r: keyed.running_top_k(r).withColumn("top3", F.col("top3").cast("array<int>")), "top3"),
    "jump_alerts": Fold(
        lambda r: keyed.jump_alerts(r).withColumn("vc", F.col("vc").cast("int")), "array(vc)", "ts", of_results=False
    ),
}


def carried_sink(fold: str, out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that stores the results of a fold for each batch under ``out_dir/results``.

    Readings that come behind their sensor's last one of an earlier batch are skipped. A
    batch that runs again replaces what it wrote."""
    f, versions = FOLDS[fold], Versions(f"{out_dir}/carried")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where(F.col("vc").isNotNull()).select("seq", "id", "ts", F.col("vc").cast("bigint").alias("vc"))
        carried = versions.before(spark, batch_id)
        if carried is None:
            results = f.run(new.persist())
        else:
            last = bounded_broadcast(carried.select("id", F.col("seq").alias("_last")), carried.count())
            new = new.join(last, "id", "left").where("_last IS NULL OR seq > _last").drop("_last").persist()
            # Several levels of one sensor need different order numbers.
            rows = carried.select("id", "ts", "seq", F.posexplode("levels").alias("_i", "vc"))
            results = f.run(new.unionByName(rows.select((F.col("seq") - F.col("_i")).alias("seq"), "id", "ts", "vc")))
            results = results.join(last, "id", "left").where("_last IS NULL OR seq > _last").drop("_last")
        path = f"{out_dir}/results/batch_id={batch_id}"
        results.write.mode("overwrite").parquet(path)

        source = spark.read.parquet(path) if f.of_results else new
        newest = source.select("id", "seq", F.expr(f.ts).cast("bigint").alias("ts"), F.expr(f.levels).cast("array<bigint>").alias("levels"))
        newest = newest if carried is None else newest.unionByName(carried)
        versions.write(newest.groupBy("id").agg(F.max(F.struct("seq", "ts", "levels")).alias("_r")).select("id", "_r.*"), batch_id)
        new.unpersist()

    return write


#: Batch operators that go on from a count and a sum for each of these keys.
COUNTED = {
    "count_sliding": (keyed.count_window_sliding, ["id"]),
    "global_window": (keyed.global_window, ["id"]),
    "histogram_changes": (keyed.histogram_changes, ["id", "vc"]),
}


def counted_sink(fold: str, out_dir: str) -> Callable[[DataFrame, int], None]:
    """Like ``carried_sink``, for results that depend on how many readings came before and on their sum."""
    (run, keys), versions = COUNTED[fold], Versions(f"{out_dir}/carried")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = unique_deliveries(batch.where(F.col("vc").isNotNull()).select("seq", "id", "vc"))
        carried = start = versions.before(batch.sparkSession, batch_id)
        if carried is not None:
            n_carried = carried.count()
            last = bounded_broadcast(carried.groupBy("id").agg(F.max("seq").alias("_last")), n_carried)
            new = new.join(last, "id", "left").where("_last IS NULL OR seq > _last").drop("_last")
            start = bounded_broadcast(carried, n_carried)
        new = new.persist()
        run(new, start=start, unique=True).write.mode("overwrite").parquet(f"{out_dir}/results/batch_id={batch_id}")

        own = new.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(F.col("vc").cast("bigint")).alias("total"), F.max("seq").alias("seq"))
        both = own if carried is None else own.unionByName(carried)
        versions.write(both.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("seq").alias("seq")), batch_id)
        new.unpersist()

    return write


def tumbling_sink(out_dir: str, size: int = 3) -> Callable[[DataFrame, int], None]:
    """Like ``carried_sink``, for disjoint groups of ``size`` readings of a sensor, each summed when complete.

    The readings of a sensor's open group are carried, fewer than ``size``, and the number of its groups so far."""
    versions = Versions(f"{out_dir}/carried")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = unique_deliveries(batch.where(F.col("vc").isNotNull()).select("seq", "id", F.col("vc").cast("bigint").alias("vc")))
        carried = versions.before(spark, batch_id)
        if carried is None:
            carried = spark.createDataFrame([], "id string, seq bigint, done bigint, open array<struct<seq: bigint, vc: bigint>>")
        n_carried = carried.count()
        last = bounded_broadcast(carried.select("id", F.col("seq").alias("_last"), F.col("done").alias("_done")), n_carried)
        rows = rows.join(last, "id", "left").where("_last IS NULL OR seq > _last").select("seq", "id", "vc")
        rows = rows.unionByName(carried.select("id", F.inline("open"))).persist()
        groups = keyed.count_window_tumbling(rows, size=size, unique=True).join(last, "id", "left")
        groups = groups.withColumn("group_no", F.col("group_no") + F.coalesce("_done", F.lit(0))).drop("_last", "_done")
        path = f"{out_dir}/results/batch_id={batch_id}"
        groups.write.mode("overwrite").parquet(path)

        complete = spark.read.parquet(path).groupBy("id").agg(F.max("last_seq").alias("seq"), F.max("group_no").alias("done")).persist()
        ends = bounded_broadcast(complete.select("id", F.col("seq").alias("_end")), complete.count())
        # The open groups of earlier batches are among the rows.
        left = rows.join(ends, "id", "left").where("_end IS NULL OR seq > _end").select("id", "seq", F.struct("seq", "vc").alias("_open"))
        both = left.unionByName(complete, allowMissingColumns=True).unionByName(carried.drop("open"), allowMissingColumns=True)
        versions.write(
            both.groupBy("id").agg(
                F.max("seq").alias("seq"), F.coalesce(F.max("done"), F.lit(0)).alias("done"), F.collect_list("_open").alias("open")
            ),
            batch_id,
        )
        complete.unpersist()
        rows.unpersist()

    return write


def offline_sink(out_dir: str, timeout: int = 300, delay: int = 2) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that stores the alerts of sensors gone silent under ``out_dir/results``.

    Each sensor's newest reading is carried, so an alert comes with the batch whose readings show
    the silence, also for sensors that it has no reading of. Readings that come behind those of
    an earlier batch are skipped, and a batch that runs again replaces what it wrote."""
    versions = Versions(f"{out_dir}/carried")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
        carried = versions.before(batch.sparkSession, batch_id)
        through = carried.agg(F.max("through")).first()[0] if carried is not None else None
        if through is not None:
            rows = rows.where(F.col("seq") > through).unionByName(carried.select("seq", "id", "ts", "vc"))
        rows = rows.persist()
        alerts = silence.offline_alerts(rows, timeout, delay)
        if through is not None:
            alerts = alerts.where(F.col("alert_seq") > through)
        alerts = alerts.select("id", F.timestamp_seconds("last_ts").alias("silent_since"), "alert_seq")
        alerts.write.mode("overwrite").parquet(f"{out_dir}/results/batch_id={batch_id}")

        newest = rows.groupBy("id").agg(F.max(F.struct("ts", (-F.col("seq")).alias("back"), "vc")).alias("_r"))
        now = max((x for x in (through, rows.agg(F.max("seq")).first()[0]) if x is not None), default=None)
        versions.write(
            newest.select("id", (-F.col("_r.back")).alias("seq"), "_r.ts", "_r.vc", F.lit(now).cast("bigint").alias("through")), batch_id
        )
        rows.unpersist()

    return write
