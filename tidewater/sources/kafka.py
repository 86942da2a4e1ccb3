"""Kafka records: subscribing to topics and decoding values.

:func:`read_kafka` subscribes with Spark's Kafka source (which needs the
``spark-sql-kafka`` package on the cluster).  Every other function takes a
DataFrame with the Kafka source's schema -- ``key``, ``value`` (binary),
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType`` --
so the same code runs on a live subscription or on stored records.

Progress is kept in the streaming checkpoint, per topic partition and
offset; a restarted job resumes after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import utf8_text
from tidewater.operators.transforms import parse_sensor_lines

RECORD_ID = ("topic", "partition", "offset")


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Sequence[str],
    group_id: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` under consumer group ``group_id`` as a stream."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics if isinstance(topics, str) else ",".join(topics))
        .option("kafka.group.id", group_id)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def once_by_id(records: DataFrame, within: str = "10 minutes") -> DataFrame:
    """Records without those that a producer sent again under the same ``record-id`` header.

    Together with :func:`tidewater.sinks.kafka.with_record_id` this makes delivery
    exactly once.  On a stream, ids are remembered for ``within``, in the
    checkpointed state.  Records without the header all stay.
    """
    header = F.filter("headers", lambda h: h["key"] == "record-id")
    own = F.concat_ws(":", "topic", "partition", "offset")
    named = records.withColumn("_id", F.coalesce(F.concat(F.lit("id:"), F.hex(F.get(header, 0)["value"])), own))
    if records.isStreaming:
        return named.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(["_id"]).drop("_id")
    return named.dropDuplicates(["_id"]).drop("_id")


def record_values(records: DataFrame) -> DataFrame:
    """Each record's id and value as UTF-8 text: topic, partition, offset, value.

    Invalid UTF-8 becomes U+FFFD per maximal invalid subsequence; a null
    value (tombstone) stays null.
    """
    return records.select(*RECORD_ID, utf8_text("value").alias("value"))


def parsed_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records with their value decoded and parsed as an ``id,ts,vc`` line.

    Adds ``valid``, ``id``, ``ts``, ``vc``; tombstones are invalid.
    """
    decoded = records.select(*RECORD_ID, *keep, utf8_text("value").alias("value"))
    return parse_sensor_lines(decoded)
