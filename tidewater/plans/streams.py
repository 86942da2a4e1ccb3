"""Streaming jobs: ingest, stateful running results, stream joins and
watermarked windows.

Every job takes its input as a stream (a watched folder of files, a table
read file by file, or Kafka records), keeps its progress in a checkpoint
and writes to an output folder, so it can be stopped and restarted at any
point without losing or repeating rows.  The ``*_job`` functions start a
job and return the running query; the ``(spark, data_dir)`` functions run
one to completion on the tables and return its output as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.joins import hot_keys
from tidewater.operators.lateness import mark_late
from tidewater.operators.transforms import malformed_lines, parse_sensor_lines, valid_readings
from tidewater.operators.windows import count_and_sum, event_time, event_windows, windowed
from tidewater.operators.words import tokenize
from tidewater.plans.joins import join_sides
from tidewater.session import run_folder
from tidewater.sinks.files import read_partitioned
from tidewater.sources.tables import BATCH_BYTES, read_table, stream_table, stream_table_in_order
from tidewater.sources.text import ANY_AGE, read_line_stream
from tidewater.streaming.runner import (
    drain,
    read_batch_folders,
    start_for_each_batch,
    start_to_files,
    write_batch_folder,
)
from tidewater.streaming.carried import (
    count_windows_job,
    running_sum_job,
    sliding_count_windows_job,
    trigger_windows_job,
)
from tidewater.streaming.versioned import KeyedTable, VersionedTable

READING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
    ]
)

RUNNING_SUM_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.LongType()),
    ]
)

COUNT_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("window_no", T.LongType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("vc_sum", T.LongType()),
    ]
)

SLIDING_FIRE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("fire_no", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("vc_sum", T.LongType()),
    ]
)


def _run_to_files(stream: DataFrame, label: str, mode: str = "append", **kw) -> tuple[SparkSession, str]:
    spark = stream.sparkSession
    folder = run_folder(spark, label)
    drain(start_to_files(stream, f"{folder}/out", f"{folder}/checkpoint", mode=mode, **kw))
    return spark, f"{folder}/out"


def _read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# -- watched folders of line files ---------------------------------------------

def line_ingest_job(
    spark: SparkSession, watched: str, out: str, checkpoint: str,
    max_files_per_trigger: int = 1000, trigger: str | None = None,
) -> StreamingQuery:
    """Append every line of every new file in ``watched`` to ``out``: source, value."""
    lines = read_line_stream(spark, watched, max_files_per_trigger).withColumnRenamed("file", "source")
    return start_to_files(lines, out, checkpoint, trigger=trigger)


def sensor_ingest_job(
    spark: SparkSession, watched: str, readings: str, quarantine: str, checkpoint: str,
    max_files_per_trigger: int = 1000, trigger: str | None = None,
) -> StreamingQuery:
    """Parse new line files; append readings, quarantine malformed lines.

    One pass per micro-batch feeds both outputs.  Each output of batch
    ``b`` is written to its own ``batch=b`` folder and replaced if the batch
    is replayed, so a restart never duplicates rows.
    """
    lines = read_line_stream(spark, watched, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_sensor_lines(batch).persist()
        try:
            write_batch_folder(valid_readings(parsed), readings, batch_id)
            write_batch_folder(malformed_lines(parsed, keep=("file", "value")), quarantine, batch_id)
        finally:
            parsed.unpersist()

    return start_for_each_batch(lines, write, checkpoint, trigger=trigger)


def read_readings(spark: SparkSession, readings: str) -> DataFrame:
    """The readings table written by :func:`sensor_ingest_job`."""
    return read_batch_folders(spark, readings, READING_SCHEMA).select("id", "ts", "vc")


def quarantine_job(
    spark: SparkSession, watched: str, quarantine: str, checkpoint: str,
    max_files_per_trigger: int = 1000, trigger: str | None = "2 seconds",
) -> StreamingQuery:
    """Append the malformed lines of new line files to ``quarantine``: file, value."""
    parsed = parse_sensor_lines(read_line_stream(spark, watched, max_files_per_trigger))
    return start_to_files(malformed_lines(parsed, keep=("file", "value")), quarantine, checkpoint, trigger=trigger)


def window_counts_upsert_job(
    spark: SparkSession, watched: str, updates: str, checkpoint: str,
    size_seconds: int = 10, max_files_per_trigger: int = 1000, trigger: str | None = "2 seconds",
) -> StreamingQuery:
    """Per sensor event-time window counts and sums; no reading is ever late.

    Without a watermark every window stays open, so the job runs in update
    mode: each micro-batch writes the windows it changed, with their new
    totals, to ``updates/batch=<b>`` (replaced on replay).  The newest
    version of each window is the result (:func:`latest_window_counts`).
    Progress and window state are checkpointed at every trigger.  Malformed lines
    are left to :func:`quarantine_job`.
    """
    lines = read_line_stream(spark, watched, max_files_per_trigger, with_file=False)
    readings = valid_readings(parse_sensor_lines(lines))
    counts = event_windows(readings, ["id"], "ts", size_seconds, count_and_sum())
    return start_for_each_batch(
        counts, lambda b, i: write_batch_folder(b, updates, i), checkpoint, mode="update", trigger=trigger
    )


WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("vc_sum", T.LongType()),
    ]
)


def latest_window_counts(spark: SparkSession, updates: str) -> DataFrame:
    """One row per window: its version from the latest micro-batch.

    Windows out of the range of timestamps have bounds of null but their own number.
    """
    schema = T.StructType([*WINDOW_COUNT_SCHEMA.fields, T.StructField("window_no", T.LongType())])
    latest = F.max_by(F.struct("window_end", "cnt", "vc_sum"), F.col("batch"))
    versions = read_batch_folders(spark, updates, schema).groupBy("id", "window_no", "window_start")
    return versions.agg(latest.alias("v")).select("id", "window_start", "v.window_end", "v.cnt", "v.vc_sum")


def counts_to_occurrences(counts: DataFrame, key: str, chunk: int = 100_000) -> DataFrame:
    """Rows ``(key, cnt)`` for ``cnt`` in ``base + 1 .. base + n`` per key.

    ``counts`` has ``key``, ``n`` (new occurrences) and ``base`` (earlier
    total).  A key with many new occurrences is cut into chunks that are
    spread over tasks before the rows are generated.
    """
    chunks = counts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / chunk).cast("long")))
    )
    first = F.col("base") + 1 + F.col("_chunk") * chunk
    last = F.least(F.col("base") + F.col("n"), F.col("base") + (F.col("_chunk") + 1) * chunk)
    return chunks.repartition(key, "_chunk").select(key, F.explode(F.sequence(first, last)).alias("cnt"))


def add_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """New counts (``word``, ``n``) with each word's earlier total as ``base``.

    The tables meet in a shuffle: broadcasting either would bring the vocabulary to
    the driver at every micro-batch.
    """
    base = F.coalesce(F.col("total"), F.lit(0)).alias("base")
    return counts.join(totals.hint("merge"), "word", "left").select("word", "n", base)


def word_count_stream_job(
    spark: SparkSession, watched: str, out: str, checkpoint: str,
    max_files_per_trigger: int = 1000, trigger: str | None = None,
) -> StreamingQuery:
    """Running count of each word at every occurrence, over new line files.

    Each micro-batch counts its words (a grouped count, combined per task
    before the shuffle), adds the totals of earlier batches from a
    versioned totals table, writes one ``(word, cnt)`` row per occurrence to
    ``out/batch=<b>`` and the new totals as the next version.  Both writes
    are replaced if the batch is replayed.  Occurrences of a word within one
    micro-batch get consecutive counts in no particular order.
    """
    lines = read_line_stream(spark, watched, max_files_per_trigger, with_file=False)
    totals_schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("total", T.LongType())])
    totals = KeyedTable(spark, f"{checkpoint}-totals", totals_schema, "word")

    def step(batch: DataFrame, batch_id: int) -> None:
        counts = tokenize(batch, "value").groupBy("word").agg(F.count(F.lit(1)).alias("n")).persist()
        try:
            before = totals.read_before(batch_id)
            based = add_totals(counts, before)
            write_batch_folder(counts_to_occurrences(based, "word"), out, batch_id)
            totals.write(based.select("word", (F.col("base") + F.col("n")).alias("total")), batch_id)
        finally:
            counts.unpersist()

    return start_for_each_batch(lines, step, checkpoint, trigger=trigger)


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """The ``(word, cnt)`` rows written by :func:`word_count_stream_job`."""
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])
    return read_batch_folders(spark, out, schema).select("word", "cnt")


LATE_MARKED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        *READING_SCHEMA.fields,
        T.StructField("max_ts", T.LongType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("late", T.BooleanType()),
    ]
)


def late_rule_job(
    lines: DataFrame, parsed: str, readings: str, checkpoint: str,
    delay_seconds: int, size_seconds: int = 10, trigger: str | None = None,
) -> StreamingQuery:
    """Parse a stream of sensor lines and mark readings whose window has closed.

    Micro-batches come in arrival order.  Each is parsed once into
    ``parsed/batch=<b>``, with malformed lines in quarantine under
    ``valid=false``; its readings go to ``readings/batch=<b>``, marked by the
    exact late-data rule (:func:`tidewater.operators.lateness.mark_late`).
    The largest event time so far is carried from batch to batch, so the marks
    don't depend on where batches end, and a replayed batch replaces its own.
    """
    spark = lines.sparkSession
    newest = VersionedTable(spark, f"{checkpoint}-newest", T.StructType([T.StructField("max_ts", T.LongType())]))

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = parse_sensor_lines(batch).select("line_id", "arrived_at", "value", "valid", "id", "ts", "vc")
        folder = f"{parsed}/batch={batch_id}"
        rows.write.mode("overwrite").partitionBy("valid").parquet(folder)
        valid = read_partitioned(spark, folder, rows.schema, "valid").filter("valid = 'true'").drop("value", "valid")
        before = newest.read_before(batch_id).first()
        seen = before.max_ts if before else None
        marked = mark_late(valid, size_seconds=size_seconds, delay_seconds=delay_seconds, seen=seen)
        write_batch_folder(marked, readings, batch_id)
        latest = F.greatest(F.max("ts"), F.lit(seen).cast("long"))
        newest.write(valid.agg(latest.alias("max_ts")), batch_id)

    return start_for_each_batch(lines, step, checkpoint, trigger=trigger)


def read_late_marked(spark: SparkSession, readings: str) -> DataFrame:
    """The readings written by :func:`late_rule_job`."""
    return read_batch_folders(spark, readings, LATE_MARKED_SCHEMA).drop("batch")


def watermark_window_counts(lines: DataFrame, delay: str = "3 seconds", size: str = "10 seconds") -> DataFrame:
    """Per sensor event-time window counts of a stream of sensor lines.

    A watermark ``delay`` behind the largest event time seen closes
    windows: each is emitted once, after the watermark passes its end, and
    rows for already-closed windows are dropped.  Which rows count as late
    depends on where micro-batches end, as the watermark moves between
    batches.
    """
    readings = valid_readings(parse_sensor_lines(lines)).withColumn("event_time", event_time("ts"))
    return windowed(
        readings.withWatermark("event_time", delay), ["id"], F.col("event_time"), size, count_and_sum()
    )


def run_watermark_window_counts(spark: SparkSession, slices: str, delay: str = "3 seconds") -> DataFrame:
    """Run :func:`watermark_window_counts` over a folder of line tables, file by file."""
    schema = spark.read.parquet(slices).schema
    lines = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", 1).parquet(slices)
    spark, out = _run_to_files(watermark_window_counts(lines, delay), "watermark-windows")
    return _read_sink(spark, out, WINDOW_COUNT_SCHEMA)


# -- tables read as streams ------------------------------------------------------

def sensor_running_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum per sensor, one output per reading, as a stream."""
    readings = stream_table_in_order(spark, data_dir, "sensor_readings", ["seq"])
    folder = run_folder(spark, "running-sum")
    drain(
        running_sum_job(
            readings, "id", ["seq"], "vc", f"{folder}/out", f"{folder}/checkpoint",
            carry_first=["ts"], keep=["seq"],
        )
    )
    return read_batch_folders(spark, f"{folder}/out", RUNNING_SUM_SCHEMA).select("seq", "id", "ts", "vc")


def count_window_tumbling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows of five readings per sensor, as a stream."""
    readings = stream_table_in_order(spark, data_dir, "sensor_readings", ["seq"])
    folder = run_folder(spark, "count-windows")
    drain(count_windows_job(readings, "id", "seq", 5, f"{folder}/out", f"{folder}/checkpoint"))
    return read_batch_folders(spark, f"{folder}/out", COUNT_WINDOW_SCHEMA).drop("batch")


def keyed_stream_join_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-stream inner join on k; each pair emitted once, kept forever.

    Adaptive execution can't split a busy key of a stream, so those of the recorded
    history are split from the start.
    """
    left = stream_table(spark, data_dir, "left_tuples", BATCH_BYTES)
    right = stream_table(spark, data_dir, "right_tuples", BATCH_BYTES)
    pairs = join_sides(left, right, hot_keys(read_table(spark, data_dir, "left_tuples"), "k"))
    spark, out = _run_to_files(pairs, "stream-join")
    return _read_sink(spark, out, pairs.schema)


def live_clock_window_counts_job(
    lines: DataFrame, updates: str, checkpoint: str, size: str = "5 seconds", trigger: str | None = "1 second"
) -> StreamingQuery:
    """Per sensor tumbling windows of the wall clock as lines reach the job.

    Each valid reading is stamped with the time its micro-batch runs
    (``current_timestamp()``), so all readings of one micro-batch share an
    arrival time and event time plays no part.  Windows are counted in
    update mode; each micro-batch writes the windows it changed to
    ``updates/batch=<b>`` (replaced on replay), and the newest version of
    each window is the result (:func:`latest_window_counts`).  The state of
    windows that ended over an hour ago is dropped, as the clock has passed them.
    """
    readings = valid_readings(parse_sensor_lines(lines)).withColumn("arrival", F.current_timestamp())
    readings = readings.withWatermark("arrival", "1 hour")
    counts = windowed(readings, ["id"], F.col("arrival"), size, count_and_sum())
    return start_for_each_batch(
        counts, lambda b, i: write_batch_folder(b, updates, i), checkpoint, mode="update", trigger=trigger
    )


def live_clock_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock windows of 5 s per sensor over the lines as they stream in."""
    folder = run_folder(spark, "live-clock")
    lines = stream_table(spark, data_dir, "sensor_lines", BATCH_BYTES)
    drain(live_clock_window_counts_job(lines, f"{folder}/updates", f"{folder}/checkpoint", trigger=None))
    return latest_window_counts(spark, f"{folder}/updates")


def count_window_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, at every second reading, the last five readings, as a stream."""
    readings = stream_table_in_order(spark, data_dir, "sensor_readings", ["seq"])
    folder = run_folder(spark, "sliding-count-windows")
    drain(sliding_count_windows_job(readings, "id", "seq", 5, 2, f"{folder}/out", f"{folder}/checkpoint"))
    return read_batch_folders(spark, f"{folder}/out", SLIDING_FIRE_SCHEMA).drop("batch")


def global_window_trigger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor open window that fires and clears when vc % 3 == 0, as a stream."""
    readings = stream_table_in_order(spark, data_dir, "sensor_readings", ["seq"])
    folder = run_folder(spark, "trigger-windows")
    drain(
        trigger_windows_job(
            readings, "id", "seq", F.col("vc") % 3 == 0, f"{folder}/out", f"{folder}/checkpoint"
        )
    )
    return read_batch_folders(spark, f"{folder}/out", SLIDING_FIRE_SCHEMA).drop("batch")
