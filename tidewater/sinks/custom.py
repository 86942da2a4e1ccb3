"""User-written sinks: open once per task, write each row, close once.

A sink subclasses :class:`RowSink`.  On a table, :func:`write_with_sink`
runs it in every task through ``foreachPartition``; on a stream,
:func:`start_sink_stream` uses ``writeStream.foreach`` with the same hooks.
``open`` runs before the task's first row and ``close`` after its last --
also for a task without rows, and with the error when the task fails.

:class:`JsonLineSink` is a ready-made sink that writes each task's rows as
JSON lines of one file per task, through ``pyarrow``'s file systems (local,
HDFS or object stores); JSON keeps every value exact, ``\r`` included.
It names files by partition, so a retried task replaces the failed
attempt's file instead of adding a second one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.lifecycle import TaskInfo, current_task


class RowSink:
    """Hooks of a user sink."""

    def open(self, task: TaskInfo, epoch: int) -> None:
        """Runs once per task before its first row."""

    def process(self, row: Row) -> None:
        """One row; read its fields by attribute (``row.value``)."""
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        """Runs once per task after its last row, or when it fails."""


def write_with_sink(df: DataFrame, sink: RowSink, epoch: int = 0) -> None:
    """Hand every row of ``df`` to ``sink``, task by task.

    Rows reach the task as Arrow batches and are handed to ``process`` one
    at a time as named tuples (read fields by attribute).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sink.open(current_task(), epoch)
        error: BaseException | None = None
        rows = 0
        try:
            for batch in batches:
                for row in batch.itertuples(index=False, name="Row"):
                    sink.process(row)
                    rows += 1
        except BaseException as exc:
            error = exc
            raise
        finally:
            sink.close(error)
        yield pd.DataFrame({"rows": [rows]})

    df.mapInPandas(run, "rows long").agg(F.sum("rows")).collect()


class _ForeachAdapter:
    def __init__(self, sink: RowSink):
        self.sink = sink

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.sink.open(current_task(), epoch_id)
        return True

    def process(self, row: Row) -> None:
        self.sink.process(row)

    def close(self, error) -> None:
        self.sink.close(error)


def start_sink_stream(stream: DataFrame, sink: RowSink, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Hand every row of a stream to ``sink``, micro-batch by micro-batch."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreach(_ForeachAdapter(sink))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


class JsonLineSink(RowSink):
    """Writes the ``column`` of each row as one JSON line of a per-task file."""

    def __init__(self, folder: str, column: str = "value"):
        self.folder = folder.rstrip("/")
        self.column = column

    def _fs(self):
        import pyarrow.fs as pafs

        root = self.folder
        if root.startswith("file:") or "://" not in root:
            return pafs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
        return pafs.FileSystem.from_uri(root)

    def open(self, task: TaskInfo, epoch: int) -> None:
        fs, base = self._fs()
        fs.create_dir(base, recursive=True)
        self._out = fs.open_output_stream(f"{base}/epoch-{epoch:06d}-part-{task.partition:05d}.json")

    def process(self, row: Row) -> None:
        line = json.dumps({self.column: getattr(row, self.column)}, ensure_ascii=False)
        self._out.write(line.encode("utf-8") + b"\n")

    def close(self, error: BaseException | None) -> None:
        self._out.close()
