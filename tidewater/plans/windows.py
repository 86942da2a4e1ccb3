"""Window jobs: event-time, arrival-time, session, count and trigger windows,
and the late-data rule of event-time windows with a watermark.

Arrival-time ("processing-time") windows use the recorded arrival time
``arrived_at`` of each line, which makes them repeatable; a live job would
use the clock as lines reach it (see :mod:`tidewater.plans.streams`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.running import order_bounds
from tidewater.operators.windows import (
    count_and_sum,
    count_windows,
    event_time,
    event_windows,
    last_arrived_and_sum,
    report_elements,
    sessions,
    sliding_count_windows,
    sum_as_text,
    trigger_windows,
    window_bounds,
    window_number,
    windowed,
)
from tidewater.plans.sensors import (
    PARSED_LINES_SQL,
    sensor_readings_from_lines,
    sensor_readings_table,
)
from tidewater.plans.streams import late_rule_job, read_late_marked
from tidewater.session import run_folder
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming.runner import drain

ARRIVAL = ("arrived_at", "line_id")

# Valid readings of the sensor lines, for the expected-result SQL below.
_VALID = f"(SELECT line_id, arrived_at, id, ts, vc FROM ({PARSED_LINES_SQL}) WHERE valid)"


def _arrival_window_sql(seconds: int, select: str) -> str:
    us = seconds * 1_000_000
    return f"""
SELECT id, make_timestamp(w) AS window_start, make_timestamp(w + {us}) AS window_end, {select}
FROM (SELECT *, epoch_us(arrived_at) // {us} * {us} AS w FROM {_VALID})
GROUP BY id, w
"""


ARRIVAL_WINDOW_REDUCE_SQL = _arrival_window_sql(
    5, "arg_max(ts, (arrived_at, line_id)) AS ts, CAST(sum(vc) AS BIGINT) AS vc"
)
ARRIVAL_WINDOW_AGGREGATE_SQL = _arrival_window_sql(
    5, "CAST(CAST(sum(vc) AS BIGINT) AS VARCHAR) AS vc_sum"
)
ARRIVAL_WINDOW_AGGREGATE_REPORT_SQL = _arrival_window_sql(
    10, "CAST(CAST(sum(vc) AS BIGINT) AS VARCHAR) AS vc_sum"
)
ARRIVAL_WINDOW_REPORT_SQL = _arrival_window_sql(
    10,
    "count(*) AS cnt, list({'id': id, 'ts': ts, 'vc': vc} ORDER BY arrived_at, line_id) AS elements",
)

ARRIVAL_SESSION_SQL = f"""
WITH v AS (SELECT * FROM {_VALID}),
g AS (
  SELECT *, CASE WHEN lag(arrived_at) OVER w IS NULL
                   OR arrived_at - lag(arrived_at) OVER w > INTERVAL 5 SECOND THEN 1 ELSE 0 END AS new_s
  FROM v WINDOW w AS (PARTITION BY id ORDER BY arrived_at, line_id)
),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY id ORDER BY arrived_at, line_id) AS sid FROM g)
SELECT id, min(arrived_at) AS session_start, max(arrived_at) + INTERVAL 5 SECOND AS session_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM s GROUP BY id, sid
"""

WINDOW_ALL_EVENT_SQL = """
SELECT make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 10) * 1000000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT *, ts - ts % 10 AS w FROM sensor_readings WHERE ts IS NOT NULL)
GROUP BY w
"""

EVENT_WINDOW_TUMBLING_SQL = """
SELECT id, make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 10) * 1000000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT *, ts - ts % 10 AS w FROM sensor_readings WHERE ts IS NOT NULL AND id IS NOT NULL)
GROUP BY id, w
"""

EVENT_WINDOW_SLIDING_SQL = """
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 10) * 1000000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT r.*, (r.ts - r.ts % 2) - 2 * k AS s
      FROM sensor_readings r, range(0, 5) AS t(k)
      WHERE r.ts IS NOT NULL AND r.id IS NOT NULL)
GROUP BY id, s
"""

COUNT_WINDOW_TUMBLING_SQL = """
SELECT id, (rn - 1) // 5 + 1 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
      FROM sensor_readings WHERE id IS NOT NULL)
GROUP BY id, (rn - 1) // 5 + 1 HAVING count(*) = 5
"""

COUNT_WINDOW_SLIDING_SQL = """
SELECT id, rn // 2 AS fire_no, seq AS last_seq, cnt, vc_sum
FROM (SELECT id, seq,
             row_number() OVER w AS rn,
             count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS cnt,
             CAST(sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
      FROM sensor_readings WHERE id IS NOT NULL
      WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE rn % 2 = 0
"""

GLOBAL_WINDOW_TRIGGER_SQL = """
WITH m AS (
  SELECT *, CASE WHEN vc IS NOT NULL AND vc % 3 = 0 THEN 1 ELSE 0 END AS fire
  FROM sensor_readings WHERE id IS NOT NULL
), c AS (
  SELECT *, sum(fire) OVER (PARTITION BY id ORDER BY seq) - fire + 1 AS fire_no FROM m
)
SELECT id, CAST(fire_no AS BIGINT) AS fire_no, max(seq) AS last_seq, count(*) AS cnt,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM c GROUP BY id, fire_no HAVING max(fire) = 1
"""


def _late_marked_sql(delay: int) -> str:
    return f"""
SELECT *, ts - ts % 10 AS ws, ts - ts % 10 + 10 AS we,
       coalesce(ts - ts % 10 + 10 <= max_ts - {delay}, false) AS late
FROM (SELECT *, max(ts) OVER (ORDER BY arrived_at, line_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_ts
      FROM {_VALID})
"""


def _late_report_sql(delay: int) -> str:
    return f"""
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
       count(*) AS cnt, list({{'id': id, 'ts': ts, 'vc': vc}} ORDER BY arrived_at, line_id) AS elements
FROM ({_late_marked_sql(delay)}) WHERE NOT late GROUP BY id, ws, we
"""


EVENT_WINDOW_MONOTONIC_REPORT_SQL = _late_report_sql(0)
EVENT_WINDOW_BOUNDED_REPORT_SQL = _late_report_sql(3)

EVENT_WINDOW_BOUNDED_REDUCE_SQL = f"""
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
       arg_max(ts, (arrived_at, line_id)) AS ts, CAST(sum(vc) AS BIGINT) AS vc
FROM ({_late_marked_sql(3)}) WHERE NOT late GROUP BY id, ws, we
"""

LATE_ROWS_REPORT_SQL = f"""
SELECT line_id, id, ts, vc, make_timestamp(we * 1000000) AS window_end, max_ts
FROM ({_late_marked_sql(3)}) WHERE late
"""

LATE_WINDOW_CORRECTIONS_SQL = f"""
SELECT id, ws // 10 AS window_no, make_timestamp(ws * 1000000) AS window_start,
       count(*) FILTER (NOT late) AS old_cnt, CAST(sum(vc) FILTER (NOT late) AS BIGINT) AS old_sum,
       count(*) AS new_cnt, CAST(sum(vc) AS BIGINT) AS new_sum
FROM ({_late_marked_sql(3)}) GROUP BY id, ws HAVING count(*) FILTER (late) > 0
"""


# -- arrival-time windows ----------------------------------------------------

def _arrival_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_readings_from_lines(spark, data_dir)


def arrival_bounds(spark: SparkSession, data_dir: str) -> tuple | None:
    """Range of arrival times (epoch micros) of all lines, valid or not.

    Taken from the raw column, so it costs a one-column scan instead of a
    second pass of the line parser.
    """
    lines = read_table(spark, data_dir, "sensor_lines")
    return order_bounds(lines, F.unix_micros("arrived_at"))


def arrival_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 5 s arrival window: last-arrived ts and level sum."""
    readings = _arrival_readings(spark, data_dir)
    return windowed(readings, ["id"], F.col("arrived_at"), "5 seconds", last_arrived_and_sum(ARRIVAL))


def arrival_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 5 s arrival window: level sum as a decimal string."""
    readings = _arrival_readings(spark, data_dir)
    return windowed(readings, ["id"], F.col("arrived_at"), "5 seconds", sum_as_text())


def arrival_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10 s arrival window: bounds, count and every reading."""
    readings = _arrival_readings(spark, data_dir)
    return windowed(readings, ["id"], F.col("arrived_at"), "10 seconds", report_elements(ARRIVAL))


def arrival_window_aggregate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10 s arrival window: key, bounds and level sum as text."""
    readings = _arrival_readings(spark, data_dir)
    return windowed(readings, ["id"], F.col("arrived_at"), "10 seconds", sum_as_text())


def arrival_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor arrival sessions closed by a gap over 5 s: count and sum."""
    readings = _arrival_readings(spark, data_dir)
    return sessions(
        readings, ["id"], F.col("arrived_at"), "5 seconds", count_and_sum(),
        order=["line_id"], bounds=arrival_bounds(spark, data_dir),
    )


# -- event-time windows over the complete readings table ---------------------

def window_all_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s event-time windows over all sensors together: count and sum."""
    readings = sensor_readings_table(spark, data_dir).filter(F.col("ts").isNotNull())
    return event_windows(readings, [], "ts", 10, count_and_sum()).drop("window_no")


def _keyed_event_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_readings_table(spark, data_dir).filter(
        F.col("id").isNotNull() & F.col("ts").isNotNull()
    )


def event_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor 10 s tumbling event-time windows: count and sum."""
    readings = _keyed_event_readings(spark, data_dir)
    return event_windows(readings, ["id"], "ts", 10, count_and_sum()).drop("window_no")


def event_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor 10 s event-time windows every 2 s: count and sum."""
    readings = _keyed_event_readings(spark, data_dir)
    return event_windows(readings, ["id"], "ts", 10, count_and_sum(), slide=2).drop("window_no")


# -- count and trigger windows ------------------------------------------------

def count_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor windows of five readings; a short tail never fires."""
    readings = sensor_readings_table(spark, data_dir)
    return count_windows(readings, "id", "seq", 5).select(
        "id", "window_no", "first_seq", "last_seq", "vc_sum"
    )


def count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: at every second reading, the last five readings."""
    readings = sensor_readings_table(spark, data_dir)
    return sliding_count_windows(readings, "id", "seq", 5, 2).select(
        "id", "fire_no", "last_seq", "cnt", "vc_sum"
    )


def global_window_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor open window that fires and clears when vc % 3 == 0."""
    readings = sensor_readings_table(spark, data_dir)
    return trigger_windows(readings, "id", "seq", F.col("vc") % 3 == 0).select(
        "id", "fire_no", "last_seq", "cnt", "vc_sum"
    )


# -- event-time windows with the late-data rule --------------------------------

def late_marked_readings(spark: SparkSession, data_dir: str, delay_seconds: int) -> DataFrame:
    """Valid readings of the stream of sensor lines, marked late by the watermark rule."""
    folder = run_folder(spark, "late-rule")
    lines = stream_table(spark, data_dir, "sensor_lines")
    drain(late_rule_job(lines, f"{folder}/parsed", f"{folder}/readings", f"{folder}/checkpoint", delay_seconds))
    return read_late_marked(spark, f"{folder}/readings")


def _kept_windows(spark: SparkSession, data_dir: str, delay_seconds: int, aggs) -> DataFrame:
    kept = late_marked_readings(spark, data_dir, delay_seconds).filter(~F.col("late"))
    grouped = kept.groupBy("id", "window_start", "window_end").agg(*aggs)
    return grouped.withColumn("window_start", event_time("window_start")).withColumn(
        "window_end", event_time("window_end")
    )


def event_window_bounded_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s event windows, 3 s disorder: last-arrived ts and level sum."""
    return _kept_windows(spark, data_dir, 3, last_arrived_and_sum(ARRIVAL)).select(
        "id", "window_start", "window_end", "ts", "vc"
    )


def event_window_monotonic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s event windows, no disorder allowed: bounds, count and readings."""
    return _kept_windows(spark, data_dir, 0, report_elements(ARRIVAL)).select(
        "id", "window_start", "window_end", "cnt", "elements"
    )


def event_window_bounded_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s event windows, 3 s disorder: bounds, count and readings."""
    return _kept_windows(spark, data_dir, 3, report_elements(ARRIVAL)).select(
        "id", "window_start", "window_end", "cnt", "elements"
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the 3 s window job drops as late, with the time that did it."""
    late = late_marked_readings(spark, data_dir, 3).filter(F.col("late"))
    return late.select(
        "line_id", "id", "ts", "vc", event_time("window_end").alias("window_end"), "max_ts"
    )


def corrected_windows(marked: DataFrame, size: int = 10) -> DataFrame:
    """Windows whose published results lack late readings, with old and new results.

    ``marked`` has the readings with their ``late`` mark.  Old results are null
    (the count is 0) for a window that was never published.  One grouped aggregate
    gives both, so a correction costs no second look at the readings.
    """
    in_time = F.when(~F.col("late"), F.col("vc"))
    grouped = marked.groupBy("id", window_number("ts", size).alias("window_no")).agg(
        F.count(F.when(~F.col("late"), 1)).alias("old_cnt"),
        F.sum(in_time.cast("bigint")).alias("old_sum"),
        F.count(F.lit(1)).alias("new_cnt"),
        F.sum(F.col("vc").cast("bigint")).alias("new_sum"),
    )
    start, _ = window_bounds("window_no", size, size)
    return grouped.filter("new_cnt > old_cnt").select(
        "id", "window_no", start, "old_cnt", "old_sum", "new_cnt", "new_sum"
    )


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s event windows that lost readings to the 3 s rule: published and full results."""
    return corrected_windows(late_marked_readings(spark, data_dir, 3))


# -- arrival delay, for choosing a watermark delay ----------------------------

DELAY_BOUNDS = (3, 10, 300)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: how late readings arrive relative to their event time.

    ``delay`` is ``arrived_at - ts`` in seconds (negative when a sender's
    clock runs ahead).  One row per sensor: ``readings``, ``p50``, ``p90`` and
    ``p99`` of the delay (approximate percentiles), ``max_delay``, and for
    each bound in :data:`DELAY_BOUNDS` how many readings arrived more than
    that many seconds after their event time -- the readings a watermark of
    that delay could drop.  A grouped aggregate with partial aggregation,
    so a busy sensor is combined per task before the shuffle.
    """
    readings = sensor_readings_from_lines(spark, data_dir)
    delay = F.unix_micros("arrived_at") / F.lit(1_000_000.0) - F.col("ts")
    with_delay = readings.select("id", delay.alias("delay"))
    quantiles = F.percentile_approx("delay", [0.5, 0.9, 0.99], 1000)
    over = [
        F.count(F.when(F.col("delay") > b, 1)).alias(f"over_{b}s") for b in DELAY_BOUNDS
    ]
    return (
        with_delay.groupBy("id")
        .agg(F.count(F.lit(1)).alias("readings"), quantiles.alias("q"), F.max("delay").alias("max_delay"), *over)
        .select(
            "id", "readings",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
            "max_delay", *[f"over_{b}s" for b in DELAY_BOUNDS],
        )
    )
