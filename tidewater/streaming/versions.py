"""Small tables that a stream keeps between its batches, and the order numbers it has seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.segments import bounded_broadcast
from tidewater.sinks.files import remove_folder

#: Ranges are cut at multiples of this many order numbers, so that looking them up is spread over tasks.
CELL_BITS = 16
#: A table of seen ranges with more rows than this is not written again.
MOST_RANGES = 1_000_000


class Versions:
    """A table that every batch writes anew, as one folder for each batch id.

    A batch reads the version before its own, also when it runs again. Older ones are
    removed if this object wrote them; the last two of an earlier run stay."""

    def __init__(self, folder: str):
        self.folder = folder
        self._written: set[int] = set()

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The version that the batch before wrote; None for the first batch."""
        return spark.read.parquet(self._path(batch_id - 1)) if batch_id > 0 else None

    def write(self, table: DataFrame, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(self._path(batch_id))
        self._written.add(batch_id)
        for old in [b for b in self._written if b < batch_id - 1]:
            remove_folder(table.sparkSession, self._path(old))
            self._written.remove(old)

    def keep(self, batch_id: int) -> None:
        """Never remove this version."""
        self._written.discard(batch_id)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"


class SeenNumbers:
    """The order numbers that a stream's batches have had, as ranges merged where they touch.

    A batch writes its own together with those of the version before. Numbers with gaps do not
    merge, so a version that has grown past ``MOST_RANGES`` stays as it is and the next one
    begins anew: what a batch writes does not grow with the stream."""

    def __init__(self, folder: str):
        self._versions = Versions(folder)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """All ranges that earlier batches wrote, some perhaps twice; None for the first batch."""
        if batch_id == 0:
            return None
        ranges = spark.read.schema("cell bigint, low bigint, high bigint, batch_id bigint").parquet(self._versions.folder)
        return ranges.where(F.col("batch_id") < batch_id).drop("batch_id")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        last = self._versions.before(rows.sparkSession, batch_id)
        if last is not None and last.count() > MOST_RANGES:
            self._versions.keep(batch_id - 1)
            last = None
        self._versions.write(with_numbers(last, rows), batch_id)


def _cell(number: str) -> Column:
    return F.shiftright(number, CELL_BITS).alias("cell")


def outside(rows: DataFrame, ranges: DataFrame, order: str = "seq") -> DataFrame:
    """The rows whose ``order`` lies in none of the ranges ``(cell, low, high)``.

    Within a cell, rows and ranges are sorted together, and a row is inside if a range
    that starts before it reaches it. Ranges in cells without rows are left out first."""
    cells = bounded_broadcast(rows.select(_cell(order)).distinct(), rows.count())
    marks = ranges.join(cells, "cell", "left_semi").select("cell", F.col("low").alias("_at"), "high", F.lit(None).cast(rows.schema).alias("_row"))
    candidates = rows.select(_cell(order), F.col(order).alias("_at"), F.lit(None).cast("bigint").alias("high"), F.struct("*").alias("_row"))
    before = Window.partitionBy("cell").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = marks.unionByName(candidates).withColumn("_reach", F.max("high").over(before))
    return reached.where("_row is not null and (_reach is null or _reach < _at)").select("_row.*")


def with_numbers(ranges: DataFrame | None, rows: DataFrame, order: str = "seq") -> DataFrame:
    """The ranges that cover ``ranges`` and the order numbers of ``rows``, merged where they touch."""
    both = rows.select(_cell(order), F.col(order).alias("low"), F.col(order).alias("high"))
    if ranges is not None:
        both = both.unionByName(ranges)
    in_order = Window.partitionBy("cell").orderBy("low", "high")
    reach = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = both.withColumn("_starts", F.when(F.col("low") <= reach + 1, 0).otherwise(1))
    numbered = starts.withColumn("_range", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("cell", "_range").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("_range")
