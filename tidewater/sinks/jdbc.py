"""Inserting readings into a relational table over JDBC.

Rows are inserted by position as ``(id, ts, vc)`` -- text, 64-bit and 32-bit
integer columns -- in batches of at most ``batch_size`` rows, with plain
inserts (no update, merge or de-duplication).  Every task commits its rows in
one transaction, and Spark retries a failed task, so nothing here repeats a
write whose other tasks have committed.  Connection settings are parameters; none
is built in.  On a stream, :func:`start_jdbc_stream` writes every trigger
interval (3 s by default) through ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

WS_COLUMNS = ("id", "ts", "vc")
WS_COLUMN_TYPES = "ts BIGINT, vc INTEGER"


def rows_for_table(readings: DataFrame) -> DataFrame:
    """The readings as the table's positional columns: id, ts, vc."""
    return readings.select(
        readings["id"].cast("string"), readings["ts"].cast("bigint"), readings["vc"].cast("int")
    )


def write_jdbc(
    readings: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 100,
) -> None:
    """Append the readings to ``table`` in batches of ``batch_size`` rows."""
    (
        rows_for_table(readings)
        .write.mode("append")
        .option("batchsize", batch_size)
        .option("createTableColumnTypes", WS_COLUMN_TYPES)
        .jdbc(url, table, properties=properties)
    )


def start_jdbc_stream(
    readings: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    checkpoint: str,
    trigger: str = "3 seconds",
    batch_size: int = 100,
) -> StreamingQuery:
    """Insert a stream of readings every ``trigger``, at least once."""
    return (
        readings.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda batch, _: write_jdbc(batch, url, table, properties, batch_size)
        )
        .trigger(processingTime=trigger)
        .start()
    )
