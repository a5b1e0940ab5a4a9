"""Appending readings to a relational table in batches, with bounded retries.

Plain inserts, no upsert: equal readings from different lines are separate rows,
and a retried batch can insert its rows again (at-least-once).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame


def jdbc_append(url: str, table: str, properties: dict, batch_rows: int = 100) -> Callable[[DataFrame], None]:
    """Writer appending a DataFrame to ``table`` in JDBC batches of ``batch_rows``."""

    def write(df: DataFrame) -> None:
        (
            df.select("id", "ts", "vc")
            .write.option("batchsize", batch_rows)
            .option("createTableColumnTypes", "id VARCHAR(1024), ts BIGINT, vc INT")
            .jdbc(url, table, mode="append", properties=properties)
        )

    return write


def with_retries(write: Callable[[DataFrame], None], retries: int = 3, wait_s: float = 1.0):
    """``foreachBatch`` sink calling ``write`` once per batch and again after a failure, up to ``retries`` times."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        for attempt in range(retries + 1):
            try:
                write(batch)
                return
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(wait_s)

    return sink


def stream_to_jdbc(readings: DataFrame, write: Callable[[DataFrame], None], checkpoint: str, interval: str = "3 seconds"):
    """Flush a readings stream to JDBC every ``interval`` with retried batches."""
    return (
        readings.writeStream.foreachBatch(with_retries(write))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
