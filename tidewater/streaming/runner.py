"""Running streaming jobs: checkpointed sinks and idempotent micro-batches.

Every job here keeps its progress in a checkpoint folder, so it can stop
anywhere and restart without losing or repeating input:

* :func:`start_to_files` appends to a file sink, whose own log records
  which files belong to which committed micro-batch;
* :func:`start_for_each_batch` hands each micro-batch to a function that
  writes it *idempotently*: its output for batch ``b`` goes to a folder
  named after ``b`` and is overwritten if the batch is replayed after a
  failure;
* :func:`drain` runs a started job until the input available now is
  consumed (``trigger(availableNow=True)``), the way a scheduled
  incremental job or a test runs it.  A long-running job passes a
  processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    mode: str = "append",
    partition_by: Sequence[str] = (),
    trigger: str | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Start appending ``stream`` to files under ``path``."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start()


def start_for_each_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    trigger: str | None = None,
) -> StreamingQuery:
    """Start calling ``fn(batch, batch_id)`` for every micro-batch."""
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
    )
    return _trigger(writer, trigger).start()


def drain(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` job to finish; re-raise its failure.

    Waits as long as the job takes unless ``timeout_s`` is given.
    """
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"streaming job {query.name or query.id} did not finish")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")


def write_batch_folder(
    batch: DataFrame, root: str, batch_id: int, fmt: str = "parquet"
) -> None:
    """Write one micro-batch to ``root/batch=<id>``, replacing a replayed attempt."""
    batch.write.mode("overwrite").format(fmt).save(f"{root}/batch={batch_id}")


def read_batch_folders(spark: SparkSession, root: str, schema, fmt: str = "parquet") -> DataFrame:
    """All micro-batch folders under ``root`` as one table (with ``batch``)."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    return spark.read.schema(full).option("basePath", root).format(fmt).load(root)
