"""A message topic with transactions: each record becomes visible exactly once, even after failures.

The topic is a folder on any file system that all tasks reach. Tasks write their records
aside, to files under ``records`` that nobody reads yet. Once all of a batch is written,
one small file under ``commits`` names them, and by appearing it shows the whole batch at
once. A batch that fails before leaves files that stay unseen; one that is run again
after it was shown finds its name under ``commits`` and adds nothing.

A batch is known by its producer's name and its number. A producer belongs to one stream
checkpoint: a stream that starts over with a new one needs a new name.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery

from tidewater.sinks.files import exists, file_system, write_whole


@dataclass
class Written(WriterCommitMessage):
    """The file that a task wrote aside, or None if it had no records."""

    name: str | None


class _Aside:
    """What batch and stream writers share: writing aside, showing and discarding."""

    def __init__(self, options: dict[str, str]):
        self.path, self.producer, self.batch = options["path"], options["producer"], options.get("batch")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = file_system(self.path)
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if writer is None:
                files.create_dir(f"{root}/records")
                writer = pq.ParquetWriter(f"{root}/records/{name}", batch.schema, filesystem=files)
            writer.write_batch(batch)
        if writer is None:
            return Written(None)
        writer.close()
        return Written(name)

    def show(self, messages: list[Written | None], batch_id: int | str) -> None:
        commit = f"commits/{self.producer}-{batch_id}.json"
        if exists(self.path, commit):
            self.discard(messages)
        else:
            names = [m.name for m in messages if m and m.name]
            write_whole(self.path, commit, json.dumps({"files": names}).encode())

    def discard(self, messages: list[Written | None]) -> None:
        """Remove what the tasks of this very attempt wrote."""
        files, root = file_system(self.path)
        for message in messages:
            if message and message.name:
                files.delete_file(f"{root}/records/{message.name}")


class _BatchWriter(_Aside, DataSourceArrowWriter):
    def commit(self, messages: list[Written | None]) -> None:
        self.show(messages, self.batch)

    def abort(self, messages: list[Written | None]) -> None:
        self.discard(messages)


class _StreamWriter(_Aside, DataSourceStreamArrowWriter):
    def commit(self, messages: list[Written | None], batchId: int) -> None:
        self.show(messages, batchId)

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        self.discard(messages)


class TransactionalTopic(DataSource):
    """Spark format ``transactional-topic`` with options ``path`` and ``producer``.

    A batch write also needs ``batch``, its number; a stream numbers its own."""

    @classmethod
    def name(cls) -> str:
        return "transactional-topic"

    def writer(self, schema, overwrite):
        if "batch" not in self.options:
            raise ValueError("a batch write needs the option 'batch', the number by which a repeat is known")
        return _BatchWriter(dict(self.options))

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(dict(self.options))


def deliver(messages: DataFrame, path: str, producer: str, checkpoint: str, interval: str = "2 seconds") -> StreamingQuery:
    """Deliver a stream of messages to the topic at ``path``, each micro-batch as one transaction."""
    messages.sparkSession.dataSource.register(TransactionalTopic)
    writer = messages.writeStream.format(TransactionalTopic.name()).options(path=path, producer=producer)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def delivery_sink(path: str, producer: str, message: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that delivers ``message(batch)`` as one transaction."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.dataSource.register(TransactionalTopic)
        topic = message(batch).write.format(TransactionalTopic.name()).mode("append")
        topic.options(path=path, producer=producer, batch=batch_id).save()

    return write


def delivered(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The records that are visible in the topic at ``path``: those of all transactions shown so far."""
    commits = spark.read.schema("files array<string>").json(f"{path}/commits/*.json") if exists(path, "commits") else None
    names = [r.name for r in commits.select(F.explode("files").alias("name")).collect()] if commits else []
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/records/{name}" for name in names))
