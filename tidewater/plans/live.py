"""Live jobs that keep something about each sensor: open sessions, the current
level, the level before.

Like the other streaming jobs, the ``*_job`` functions start a job on any
stream and the ``(spark, data_dir)`` functions run one to its end on the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.running import previous_value
from tidewater.operators.transforms import malformed_lines, parse_sensor_lines, valid_readings
from tidewater.operators.windows import count_and_sum, sessions
from tidewater.plans.sensors import PARSED_LINES_SQL
from tidewater.session import run_folder
from tidewater.sinks.archive import read_archive, start_text_archive
from tidewater.sinks.files import hour_bucket
from tidewater.sources.tables import BATCH_BYTES, stream_table, stream_table_in_order
from tidewater.streaming.runner import (
    drain,
    read_batch_folders,
    start_for_each_batch,
    start_to_files,
    write_batch_folder,
)
from tidewater.streaming.versioned import KeyedTable

SESSION_SCHEMA = "id string, session_start timestamp, session_end timestamp, cnt long, vc_sum long"

LEVEL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line_id", T.LongType()),
    ]
)

JUMP_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("prev_vc", T.IntegerType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("change", T.LongType()),
    ]
)

# Expected-result SQL (DuckDB).
SENSOR_LATEST_LEVELS_SQL = f"""
SELECT id, ts, vc, arrived_at FROM ({PARSED_LINES_SQL}) WHERE valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, arrived_at DESC, line_id DESC) = 1
"""

LEVEL_JUMP_ALERTS_SQL = """
SELECT seq, id, ts, prev_vc, vc, CAST(vc AS BIGINT) - prev_vc AS change
FROM (SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
      FROM sensor_readings WHERE id IS NOT NULL AND vc IS NOT NULL)
WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 20
"""


def clock(spark: SparkSession) -> DataFrame:
    """The time, once a second, as a stream with the column ``arrived_at``."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("arrived_at"))


def arrival_sessions_job(
    lines: DataFrame, ticks: DataFrame, out: str, checkpoint: str,
    gap: str = "5 seconds", trigger: str | None = "1 second",
) -> StreamingQuery:
    """Append each sensor's session of arrivals once it has been silent for ``gap``.

    ``lines`` come in arrival order; ``ticks`` (``arrived_at``) tell the time while
    no lines come, as :func:`clock` does.  Open sessions are in Spark's
    checkpointed state, and tasks merge those of a busy sensor before they meet.
    """
    readings = valid_readings(parse_sensor_lines(lines), keep=("arrived_at",)).select("id", "arrived_at", "vc")
    nobody = ticks.select(F.lit(None).cast("string").alias("id"), "arrived_at", F.lit(None).cast("int").alias("vc"))
    # A reading exactly one gap after the last still belongs to the session, so
    # sessions end a moment later than the gap.
    timed = readings.unionByName(nobody).withWatermark("arrived_at", "1 millisecond")
    found = sessions(timed, ["id"], F.col("arrived_at"), gap, [*count_and_sum(), F.count("id").alias("of_sensor")])
    return start_to_files(found.filter("of_sensor > 0").drop("of_sensor"), out, checkpoint, trigger=trigger)


def set_aside_job(lines: DataFrame, quarantine: str, checkpoint: str, trigger: str | None = "1 second") -> StreamingQuery:
    """Append the rows of lines that don't parse to ``quarantine``."""
    return start_to_files(malformed_lines(parse_sensor_lines(lines), keep=lines.columns), quarantine, checkpoint, trigger=trigger)


def arrival_session_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of arrivals per sensor, closed by 5 s of silence, as a stream.

    The recorded lines are followed by one tick of today's clock, which closes the
    sessions that are open at their end.
    """
    folder = run_folder(spark, "live-sessions")
    lines = stream_table_in_order(spark, data_dir, "sensor_lines", ["arrived_at", "line_id"])
    now = spark.range(1).select(F.current_timestamp().alias("arrived_at"))
    now.limit(0).write.parquet(f"{folder}/ticks")
    ticks = spark.readStream.schema(now.schema).parquet(f"{folder}/ticks")
    job = (lines, ticks, f"{folder}/out", f"{folder}/checkpoint")
    drain(arrival_sessions_job(*job, trigger=None))
    now.write.mode("append").parquet(f"{folder}/ticks")
    drain(arrival_sessions_job(*job, trigger=None))
    drain(set_aside_job(lines, f"{folder}/quarantine", f"{folder}/quarantine-checkpoint", trigger=None))
    return spark.read.schema(SESSION_SCHEMA).parquet(f"{folder}/out")


def latest_levels(spark: SparkSession, table: str) -> KeyedTable:
    """The table of current levels under ``table``: each sensor's newest reading.

    The newest has the largest ``ts``, and arrived last among equal ones.
    """
    return KeyedTable(spark, table, LEVEL_SCHEMA, "id", newest=("ts", "arrived_at", "line_id"))


def latest_levels_job(
    lines: DataFrame, table: str, quarantine: str, checkpoint: str, trigger: str | None = "1 second"
) -> StreamingQuery:
    """Keep each sensor's newest reading in ``table``; set malformed lines aside.

    A micro-batch adds the newest reading of each sensor in it, and readers take
    the newest of all.  So the table doesn't depend on the order of lines, and a
    batch costs as much as it holds, however many sensors there are.
    """
    levels = latest_levels(lines.sparkSession, table)

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_sensor_lines(batch).persist()
        try:
            newest = F.max_by(F.struct("ts", "vc", "arrived_at", "line_id"), F.struct("ts", "arrived_at", "line_id"))
            per_sensor = parsed.filter("valid").groupBy("id").agg(newest.alias("newest"))
            levels.write(per_sensor.select("id", "newest.*"), batch_id)
            write_batch_folder(malformed_lines(parsed, keep=batch.columns), quarantine, batch_id)
        finally:
            parsed.unpersist()

    return start_for_each_batch(lines, step, checkpoint, trigger=trigger)


def sensor_latest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's current level, from a stream of lines out of order."""
    folder = run_folder(spark, "latest-levels")
    lines = stream_table(spark, data_dir, "sensor_lines", BATCH_BYTES)
    drain(latest_levels_job(lines, f"{folder}/levels", f"{folder}/quarantine", f"{folder}/checkpoint", trigger=None))
    return latest_levels(spark, f"{folder}/levels").read().drop("line_id")


def level_jumps_job(
    readings: DataFrame, out: str, checkpoint: str, limit: int = 20, trigger: str | None = "1 second"
) -> StreamingQuery:
    """Append an alert whenever a level differs by more than ``limit`` from the one before.

    Readings come in the order of ``seq``; those without a sensor or a level are
    passed over.  A busy sensor's readings are spread over tasks, and its last level
    is carried to the next micro-batch.
    """
    state_schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("last_vc", T.IntegerType())])
    state = KeyedTable(readings.sparkSession, f"{checkpoint}-last", state_schema, "id")

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter("id is not null and vc is not null").select("seq", "id", "ts", "vc").persist()
        try:
            before = rows.select("id").distinct().join(state.read_before(batch_id), "id")
            paired = previous_value(rows, "id", "seq", "vc", "own_prev").join(before, "id", "left")
            paired = paired.withColumn("prev_vc", F.coalesce("own_prev", "last_vc"))
            change = F.col("vc").cast("bigint") - F.col("prev_vc")
            jumps = paired.withColumn("change", change).filter(F.abs("change") > limit)
            write_batch_folder(jumps.select(*JUMP_SCHEMA.names), out, batch_id)
            state.write(rows.groupBy("id").agg(F.max_by("vc", "seq").alias("last_vc")), batch_id)
        finally:
            rows.unpersist()

    return start_for_each_batch(readings, step, checkpoint, trigger=trigger)


def level_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels that differ by more than 20 from their sensor's level before."""
    folder = run_folder(spark, "level-jumps")
    readings = stream_table_in_order(spark, data_dir, "sensor_readings", ["seq"])
    drain(level_jumps_job(readings, f"{folder}/out", f"{folder}/checkpoint", trigger=None))
    return read_batch_folders(spark, f"{folder}/out", JUMP_SCHEMA).drop("batch")


def sensor_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines archived from a stream, in a folder per UTC hour of arrival and files of 1 MiB."""
    folder = run_folder(spark, "archive")
    lines = stream_table(spark, data_dir, "sensor_lines", BATCH_BYTES)
    drain(start_text_archive(lines, f"{folder}/out", f"{folder}/checkpoint", hour_bucket("arrived_at"), trigger=None))
    return read_archive(spark, f"{folder}/out")
