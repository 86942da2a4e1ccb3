"""Output jobs over ``sensor_lines``: hour-bucketed and rolling text files,
Kafka records, JDBC rows and a user-written sink.

Each job writes its output and returns what was written (read back from
the files, or the exact records handed to a sink that needs an external
system).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.sensors import SENSOR_READINGS_SQL, parsed_sensor_lines
from tidewater.session import run_folder
from tidewater.sinks.custom import JsonLineSink, write_with_sink
from tidewater.sinks.files import (
    hour_bucket,
    read_text_buckets,
    set_aside_invalid,
    write_rolling_text,
    write_text_buckets,
    written_files,
)
from tidewater.sinks.jdbc import rows_for_table
from tidewater.sinks.kafka import keyed_records, unkeyed_records
from tidewater.sources.tables import read_table

# Expected-result SQL (DuckDB).  A line read back from a text file loses a trailing "\r",
# which ends the line together with the newline written after it.
SENSOR_LINES_HOURLY_FILES_SQL = r"""
SELECT strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS bucket,
       regexp_replace(value, '\r$', '') AS value
FROM sensor_lines
"""

LINES_TO_KAFKA_SQL = "SELECT NULL::BLOB AS key, encode(value) AS value FROM sensor_lines"

LINES_TO_KAFKA_KEYED_SQL = """
SELECT encode(split_part(value, ',', 1)) AS key, encode(value) AS value FROM sensor_lines
"""

LINES_TO_CUSTOM_SINK_SQL = "SELECT value FROM sensor_lines"

JDBC_ROWS_SQL = SENSOR_READINGS_SQL


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def sensor_lines_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines written as text, one folder per UTC hour of arrival."""
    lines = _lines(spark, data_dir).select("value", hour_bucket("arrived_at").alias("bucket"))
    out = write_text_buckets(lines, run_folder(spark, "hourly"))
    return read_text_buckets(spark, out)


def rolling_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines written as part files rolling at 1 MiB: file, bytes, lines."""
    out = write_rolling_text(_lines(spark, data_dir), run_folder(spark, "rolling"), ["line_id"])
    return written_files(spark, out)


def lines_to_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unkeyed records publishing each raw line: key (null), value."""
    ordered = _lines(spark, data_dir).select("arrived_at", "line_id", "value")
    return unkeyed_records(ordered)


def lines_to_kafka_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records keyed by the text before each line's first comma: key, value."""
    return keyed_records(_lines(spark, data_dir))


def sensor_lines_to_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the JDBC job inserts into table ws: id, ts, vc.

    Malformed lines go to quarantine, and only the others are inserted.
    """
    parsed = parsed_sensor_lines(spark, data_dir)
    return rows_for_table(set_aside_invalid(parsed, run_folder(spark, "jdbc-lines")))


def lines_to_custom_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line handed to a user sink; returns what the sink wrote."""
    folder = run_folder(spark, "custom-sink")
    write_with_sink(_lines(spark, data_dir).select("value"), JsonLineSink(folder))
    return spark.read.schema("value string").json(folder)

