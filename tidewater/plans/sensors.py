"""Sensor jobs: parsing and quarantine, projection, filters, routing and
running aggregates over ``sensor_lines`` and ``sensor_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.running import final_per_key, running_reduce, running_sum
from tidewater.operators.transforms import (
    filter_equals,
    flat_map_by_case,
    malformed_lines,
    parse_sensor_lines,
    route_first_match,
    valid_readings,
)
from tidewater.session import run_folder
from tidewater.sinks.files import read_partitioned, set_aside_invalid, write_partitioned
from tidewater.sources.tables import read_table

# Expected-result SQL (DuckDB) for line validation: split at commas after dropping
# trailing empty fields; ts and vc are a sign plus ASCII digits in range.
PARSED_LINES_SQL = r"""
WITH f AS (
  SELECT line_id, arrived_at, source, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS parts
  FROM sensor_lines
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS pts,
    CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS pvc
  FROM f
)
SELECT line_id, arrived_at, source, value,
       coalesce(len(parts) >= 3 AND pts IS NOT NULL AND pvc IS NOT NULL, false) AS valid,
       parts[1] AS id, pts AS ts, pvc AS vc
FROM p
"""

SENSOR_LINES_PARSE_SQL = f"""
SELECT line_id, arrived_at, id, ts, vc FROM ({PARSED_LINES_SQL}) WHERE valid
"""

SENSOR_BAD_LINES_SQL = f"""
SELECT line_id, value FROM ({PARSED_LINES_SQL}) WHERE NOT valid
"""

SENSOR_READINGS_SQL = f"SELECT id, ts, vc FROM ({PARSED_LINES_SQL}) WHERE valid"

SIDE_OUTPUT_ROUTING_SQL = f"""
SELECT line_id,
       CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route,
       id, ts, vc
FROM ({PARSED_LINES_SQL}) WHERE valid
"""

ID_PROJECTION_SQL = "SELECT seq, id FROM sensor_readings"

FILTER_EQUALS_SQL = "SELECT seq, id, ts, vc FROM sensor_readings WHERE id = 's1'"

FLATMAP_CONDITIONAL_SQL = """
SELECT seq, 1 AS pos, CAST(vc AS VARCHAR) AS value FROM sensor_readings WHERE id = 's1'
UNION ALL
SELECT seq, 1 AS pos, CAST(ts AS VARCHAR) AS value FROM sensor_readings WHERE id = 's2'
UNION ALL
SELECT seq, 2 AS pos, CAST(vc AS VARCHAR) AS value FROM sensor_readings WHERE id = 's2'
"""

RUNNING_SUM_SQL = """
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc
FROM sensor_readings WHERE id IS NOT NULL
"""

FINAL_SUM_SQL = """
SELECT id, first(ts ORDER BY seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc
FROM sensor_readings WHERE id IS NOT NULL GROUP BY id
"""


def parsed_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``sensor_lines`` with its parse: valid, id, ts, vc."""
    return parse_sensor_lines(read_table(spark, data_dir, "sensor_lines"))


def sensor_readings_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid lines as typed readings: line_id, arrived_at, id, ts, vc."""
    return valid_readings(parsed_sensor_lines(spark, data_dir), keep=("line_id", "arrived_at"))


def sensor_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the valid sensor lines; malformed lines go to quarantine."""
    parsed = parsed_sensor_lines(spark, data_dir)
    return set_aside_invalid(parsed, run_folder(spark, "parsed-lines")).select("line_id", "arrived_at", "id", "ts", "vc")


def sensor_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that do not parse as id,ts,vc: line_id, value."""
    return malformed_lines(parsed_sensor_lines(spark, data_dir), keep=("line_id", "value"))


def route_sensor_lines(parsed: DataFrame) -> DataFrame:
    """Each line gets one route: s1, s2, main, or quarantine if malformed."""
    return route_first_match(
        parsed,
        [
            ("quarantine", ~F.col("valid")),
            ("s1", F.col("id") == "s1"),
            ("s2", F.col("id") == "s2"),
        ],
        default="main",
    )


def sensor_side_output_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid lines to s1, s2 or main, each written to its own output.

    One pass writes every route -- and the quarantined lines -- into its own
    folder; the result reads the three reading routes back.
    """
    routed = route_sensor_lines(parsed_sensor_lines(spark, data_dir)).select(
        "line_id", "value", "route", "id", "ts", "vc"
    )
    out = write_partitioned(routed, run_folder(spark, "routes"), "route")
    return (
        read_partitioned(spark, out, routed.schema, "route")
        .filter(F.col("route") != "quarantine")
        .select("line_id", "route", "id", "ts", "vc")
    )


def sensor_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def sensor_id_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading mapped to its sensor id: seq, id."""
    return sensor_readings_table(spark, data_dir).select("seq", "id")


def sensor_filter_equals(spark: SparkSession, data_dir: str, sensor: str = "s1") -> DataFrame:
    """The readings of one sensor id, compared exactly."""
    return filter_equals(sensor_readings_table(spark, data_dir), "id", sensor).select(
        "seq", "id", "ts", "vc"
    )


def sensor_flatmap_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """s1 emits its level; s2 emits its time and level; others nothing."""
    readings = sensor_readings_table(spark, data_dir)
    return flat_map_by_case(
        readings,
        [
            (F.col("id") == "s1", [F.col("vc")]),
            (F.col("id") == "s2", [F.col("ts"), F.col("vc")]),
        ],
        keep=("seq",),
    )


def sensor_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum per sensor at every reading, with the first ts."""
    readings = sensor_readings_table(spark, data_dir)
    return running_sum(readings, "id", "seq", "vc", carry_first=("ts",)).select(
        "seq", "id", "ts", "vc"
    )


def sensor_running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fold per sensor: keep the first reading's ts, add levels."""
    readings = sensor_readings_table(spark, data_dir)
    return running_reduce(readings, "id", "seq", {"ts": "first", "vc": "sum"}).select(
        "seq", "id", "ts", "vc"
    )


def sensor_final_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the final level total per sensor, with its first reading's ts."""
    readings = sensor_readings_table(spark, data_dir)
    return final_per_key(readings, "id", "seq", "vc", carry_first=("ts",)).select(
        "id", "ts", "vc"
    )
