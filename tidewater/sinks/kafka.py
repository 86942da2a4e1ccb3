"""Publishing lines to Kafka.

:func:`unkeyed_records` and :func:`keyed_records` build the records a
producer sends -- ``key`` and ``value`` as UTF-8 bytes, values unchanged
(a trailing ``\\r`` included).  :func:`write_kafka` and
:func:`start_kafka_stream` publish them with Spark's Kafka sink.

Spark's Kafka sink delivers at least once: after a failure a micro-batch
may be sent again.  :func:`with_record_id` gives each record a stable
``record-id`` header (the input's own unique id), by which consumers can drop
what was sent twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import key_before_first_comma, utf8_bytes


def unkeyed_records(lines: DataFrame, line: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One record per line: null key, the line's bytes as value, and ``keep`` columns."""
    return lines.select(F.lit(None).cast("binary").alias("key"), utf8_bytes(line).alias("value"), *keep)


def keyed_records(lines: DataFrame, line: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One record per line keyed by the text before its first comma.

    A line without a comma is its own key; a line that starts with a comma
    (or is empty) gets an empty key.  Nothing is trimmed or case-folded.
    """
    return lines.select(
        utf8_bytes(key_before_first_comma(F.col(line))).alias("key"),
        utf8_bytes(line).alias("value"),
        *keep,
    )


def with_record_id(records: DataFrame, record_id: Column) -> DataFrame:
    """Attach a stable id header for consumer-side de-duplication."""
    header = F.struct(F.lit("record-id").alias("key"), record_id.cast("string").cast("binary").alias("value"))
    return records.withColumn("headers", F.array(header))


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str, options: dict | None = None) -> None:
    """Publish a batch of ``key``/``value`` records to ``topic``."""
    writer = (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("includeHeaders", "headers" in records.columns)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def start_kafka_stream(
    records: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    trigger: str = "2 seconds",
) -> StreamingQuery:
    """Publish a stream of records to ``topic``, checkpointed every trigger."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("includeHeaders", "headers" in records.columns)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )
