"""Jobs over Kafka records (table ``kafka_records`` holds records exactly as
the Kafka source returns them; on a cluster the same jobs take
:func:`tidewater.sources.kafka.read_kafka`).

Record values are decoded as UTF-8 (invalid bytes become U+FFFD) and, for
the sensor jobs, parsed as ``id,ts,vc`` lines; tombstones and invalid
values are quarantined with their topic, partition and offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import utf8_text
from tidewater.operators.running import keyed_running
from tidewater.operators.transforms import malformed_lines, valid_readings
from tidewater.session import run_folder
from tidewater.sinks.files import hour_bucket, read_text_buckets
from tidewater.sinks.kafka import keyed_records, start_kafka_stream, unkeyed_records, with_record_id
from tidewater.sources.kafka import RECORD_ID, parsed_records, record_values
from tidewater.sources.tables import BATCH_BYTES, stream_table, stream_table_in_order
from tidewater.streaming.runner import (
    drain,
    read_batch_folders,
    start_for_each_batch,
    start_to_files,
    write_batch_folder,
)
from tidewater.streaming.carried import running_sum_job
from tidewater.streaming.versioned import KeyedTable

KAFKA_ORDER = ("timestamp", "topic", "partition", "offset")

READING_FIELDS = [
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
]


def kafka_value_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value as UTF-8 text: topic, partition, offset, value.

    Records are read as a stream whose checkpoint keeps the offsets, so a
    restart goes on after the last committed batch.
    """
    folder = run_folder(spark, "kafka-values")
    values = record_values(stream_table(spark, data_dir, "kafka_records"))
    drain(start_to_files(values, f"{folder}/out", f"{folder}/checkpoint"))
    return spark.read.schema(values.schema).parquet(f"{folder}/out")


def publish_lines_job(
    lines: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
    keyed: bool = False, record_id: str = "line_id", publish: Callable[..., StreamingQuery] = start_kafka_stream,
) -> StreamingQuery:
    """Publish a stream of lines to one topic, each with its id as a header.

    Keyed records have the text before the line's first comma as their key.
    ``publish`` starts the stream that sends them.
    """
    records = (keyed_records if keyed else unkeyed_records)(lines, keep=[record_id])
    sent = with_record_id(records, F.col(record_id)).drop(record_id)
    return publish(sent, bootstrap_servers, topic, checkpoint)


def kafka_ingest_job(
    records: DataFrame, readings: str, quarantine: str, checkpoint: str, trigger: str | None = None,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Decode and parse a record stream; append readings, quarantine the rest.

    Readings have their record's id and the columns in ``keep``.

    Each micro-batch writes both outputs to their ``batch=<b>`` folders,
    replaced if the batch is replayed; the checkpoint keeps the offsets, so
    a restart resumes after the last committed batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_records(batch, keep).persist()
        try:
            write_batch_folder(valid_readings(parsed, keep=(*RECORD_ID, *keep)), readings, batch_id)
            write_batch_folder(malformed_lines(parsed, keep=(*RECORD_ID, *keep, "value")), quarantine, batch_id)
        finally:
            parsed.unpersist()

    return start_for_each_batch(records, write, checkpoint, trigger=trigger)


def kafka_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every valid record: topic, partition, offset, id, ts, vc."""
    records = stream_table(spark, data_dir, "kafka_records", BATCH_BYTES)
    folder = run_folder(spark, "kafka-ingest")
    drain(kafka_ingest_job(records, f"{folder}/readings", f"{folder}/quarantine", f"{folder}/checkpoint"))
    return read_batch_folders(spark, f"{folder}/readings", T.StructType(READING_FIELDS)).drop("batch")


def sensor_readings_from_kafka_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their record's key, and whether key and id are the same text.

    ``agrees`` is null for records without a key.
    """
    records = stream_table(spark, data_dir, "kafka_records", BATCH_BYTES)
    folder = run_folder(spark, "kafka-keyed")
    drain(
        kafka_ingest_job(
            records, f"{folder}/readings", f"{folder}/quarantine", f"{folder}/checkpoint", keep=["key"]
        )
    )
    schema = T.StructType([*READING_FIELDS, T.StructField("key", T.BinaryType())])
    readings = read_batch_folders(spark, f"{folder}/readings", schema).withColumn("key", utf8_text("key"))
    return readings.select(*RECORD_ID, "key", "id", "ts", "vc", (F.col("key") == F.col("id")).alias("agrees"))


MESSAGE_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def retry_filter_job(
    records: DataFrame, out: str, checkpoint: str, minutes: int = 10, trigger: str | None = "2 seconds"
) -> StreamingQuery:
    """Append each message unless the same one came at most ``minutes`` before.

    Records come in the order of their timestamps.  The same message has the same
    topic, partition, key and value, byte for byte; tombstones are never retries.
    When each message last came is remembered by a digest of it, and forgotten
    once the time is over.
    """
    state_schema = T.StructType([T.StructField("message", T.StringType()), T.StructField("last", T.TimestampType())])
    state = KeyedTable(records.sparkSession, f"{checkpoint}-messages", state_schema, "message")
    parts = ["topic", F.col("partition").cast("string"), F.coalesce(F.hex("key"), F.lit("-")), F.hex("value")]
    message = F.when(F.col("value").isNotNull(), F.sha2(F.concat_ws(",", *parts), 256))
    retry_time = F.make_dt_interval(mins=F.lit(minutes))

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("message", message).persist()
        try:
            sent = rows.filter("message is not null")
            before = sent.select("message").distinct().join(state.read_before(batch_id), "message")
            last = {"own_last": ("last", F.col("timestamp"))}
            at = F.unix_micros("timestamp")
            paired = keyed_running(sent, ["message"], list(KAFKA_ORDER), last, order_value=at, include_current=False)
            paired = paired.join(before, "message", "left").withColumn("earlier", F.coalesce("own_last", "last"))
            new = paired.filter(F.col("earlier").isNull() | (F.col("timestamp") - F.col("earlier") > retry_time))
            columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
            tombstones = rows.filter("message is null").select(*columns)
            write_batch_folder(new.select(*columns).union(tombstones), out, batch_id)
            newest = rows.agg(F.max("timestamp")).first()[0]
            latest = sent.groupBy("message").agg(F.max("timestamp").alias("last"))
            # Later records can't be retries of messages that are older than this.
            fresh = F.col("last") >= F.lit(newest) - retry_time
            state.write(latest.filter(fresh), batch_id, keep=fresh)
        finally:
            rows.unpersist()

    return start_for_each_batch(records, step, checkpoint, trigger=trigger)


def kafka_retry_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message once, without what producers sent again within ten minutes."""
    folder = run_folder(spark, "kafka-retries")
    records = stream_table_in_order(spark, data_dir, "kafka_records", KAFKA_ORDER)
    drain(retry_filter_job(records, f"{folder}/out", f"{folder}/checkpoint", trigger=None))
    schema = T.StructType.fromDDL(MESSAGE_SCHEMA)
    return read_batch_folders(spark, f"{folder}/out", schema).drop("batch")


def kafka_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum per sensor at every record, as a stream.

    One query keeps each sensor's running total across micro-batches (see
    :mod:`tidewater.streaming.carried`); a second one quarantines tombstones
    and invalid values.
    """
    folder = run_folder(spark, "kafka-running-sum")
    records = stream_table_in_order(spark, data_dir, "kafka_records", KAFKA_ORDER)
    parsed = parsed_records(records, keep=("timestamp",))
    readings = valid_readings(parsed, keep=(*RECORD_ID, "timestamp"))
    bad = malformed_lines(parsed, keep=(*RECORD_ID, "value"))
    queries = [
        running_sum_job(
            readings, "id", list(KAFKA_ORDER), "vc", f"{folder}/out", f"{folder}/checkpoint",
            carry_first=["ts"], keep=list(RECORD_ID), order_value=F.unix_micros("timestamp"),
        ),
        start_to_files(bad, f"{folder}/quarantine", f"{folder}/quarantine-checkpoint"),
    ]
    for q in queries:
        drain(q)
    schema = T.StructType(READING_FIELDS[:4] + [T.StructField("ts", T.LongType()), T.StructField("vc", T.LongType())])
    return read_batch_folders(spark, f"{folder}/out", schema).select(*RECORD_ID, "id", "ts", "vc")


def kafka_lines_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record values archived as text, one folder per UTC hour of broker time."""
    folder = run_folder(spark, "kafka-hourly")
    records = stream_table(spark, data_dir, "kafka_records", BATCH_BYTES)
    lines = records.filter(F.col("value").isNotNull()).select(
        utf8_text("value").alias("value"), hour_bucket("timestamp").alias("bucket")
    )
    drain(
        start_to_files(lines, f"{folder}/out", f"{folder}/checkpoint", fmt="text", partition_by=["bucket"])
    )
    return read_text_buckets(spark, f"{folder}/out")
