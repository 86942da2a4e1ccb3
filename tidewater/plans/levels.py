"""Jobs over the history of each sensor's level: alarms, faulty readings, regular
series, and collectors compared with Kafka.

A sensor may have a third of all readings.  What a reading needs from those
before it comes from :func:`tidewater.operators.running.keyed_running`, which
spreads a sensor over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.running import keyed_running
from tidewater.operators.windows import window_number
from tidewater.plans.sensors import sensor_readings_from_lines, sensor_readings_table
from tidewater.sources.kafka import parsed_records
from tidewater.sources.tables import read_table

LONGEST = 2**63 - 1

# Expected-result SQL (DuckDB).
HIGH_WATER_ALARMS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN vc >= 80 THEN 1 WHEN vc < 70 THEN 0 END AS sign
  FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
), s AS (
  SELECT *, coalesce(last_value(sign IGNORE NULLS) OVER w, 0) AS open,
         coalesce(last_value(sign IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
), n AS (
  SELECT *, sum(CASE WHEN open = 1 AND before = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ts, seq) AS alarm
  FROM s WHERE open = 1 OR before = 1
)
SELECT id, arg_min(seq, (ts, seq)) AS start_seq, min(ts) FILTER (open = 1) AS start_ts,
       min(ts) FILTER (open = 0) AS end_ts, count(*) FILTER (open = 1) AS readings,
       max(vc) FILTER (open = 1) AS peak_vc
FROM n GROUP BY id, alarm
"""

LEVEL_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND vc IS NOT NULL),
m AS (SELECT id, median(vc) AS median FROM r GROUP BY id),
d AS (SELECT r.*, median, abs(vc - median) AS off FROM r JOIN m USING (id)),
s AS (SELECT id, median(off) AS spread FROM d GROUP BY id)
SELECT seq, id, ts, vc, median, spread FROM d JOIN s USING (id) WHERE off > 6 * spread
"""

SENSOR_MINUTE_LEVELS_SQL = """
WITH r AS (
  SELECT id, ts, arg_max(vc, seq) AS vc FROM sensor_readings
  WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL GROUP BY id, ts
), n AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS following FROM r)
SELECT id, t AS minute_ts, vc, t - ts AS age
FROM (SELECT *, (ts + 59) // 60 * 60 + 60 * k AS t FROM n, range(0, 11) AS g(k))
WHERE t <= ts + 600 AND (following IS NULL OR t < following)
"""


def high_water_alarms(spark: SparkSession, data_dir: str, limit: int = 80, clear: int = 70) -> DataFrame:
    """Each alarm of a sensor: from the reading at ``limit`` to the first under ``clear``.

    Readings between the two limits change nothing, so whether an alarm is open is
    decided by the last reading outside them.  ``end_ts`` is null while it lasts.
    """
    readings = sensor_readings_table(spark, data_dir).filter("id is not null and ts is not null and vc is not null")
    sign = F.when(F.col("vc") >= limit, 1).when(F.col("vc") < clear, 0)
    by_time = ["ts", "seq"]
    marked = readings.select("id", "seq", "ts", "vc", sign.alias("sign"))
    marked = keyed_running(marked, ["id"], by_time, {"before": ("last", F.col("sign"))}, include_current=False)
    before = F.coalesce("before", F.lit(0))
    marked = marked.withColumns({"open": F.coalesce("sign", before), "before": before})
    # Of all readings, those of an alarm and the one that ends it.
    own = marked.filter("open = 1 or before = 1").withColumn("starts", (F.col("before") == 0).cast("int"))
    numbered = keyed_running(own, ["id"], by_time, {"alarm": ("sum", F.col("starts"))})
    is_open = F.col("open") == 1
    return numbered.groupBy("id", "alarm").agg(
        F.min_by("seq", F.struct(*by_time)).alias("start_seq"),
        F.min(F.when(is_open, F.col("ts"))).alias("start_ts"),
        F.min(F.when(~is_open, F.col("ts"))).alias("end_ts"),
        F.count(F.when(is_open, 1)).alias("readings"),
        F.max(F.when(is_open, F.col("vc"))).alias("peak_vc"),
    ).drop("alarm")


def level_outliers(spark: SparkSession, data_dir: str, factor: int = 6) -> DataFrame:
    """Readings far from their sensor's median, by the median of such distances.

    Both medians are exact.  Tasks combine equal levels before they meet, so a busy
    sensor costs as much as it has different levels.
    """
    readings = sensor_readings_table(spark, data_dir).filter("id is not null and vc is not null")
    usual = readings.groupBy("id").agg(F.median("vc").alias("median"))
    apart = readings.join(usual, "id").withColumn("apart", F.abs(F.col("vc") - F.col("median")))
    spread = apart.groupBy("id").agg(F.median("apart").alias("spread"))
    return apart.join(spread, "id").filter(F.col("apart") > factor * F.col("spread")).select(
        "seq", "id", "ts", "vc", "median", "spread"
    )


def sensor_minute_levels(spark: SparkSession, data_dir: str, step: int = 60, longest: int = 600) -> DataFrame:
    """Each sensor's level at every multiple of ``step`` seconds, at most ``longest`` old."""
    readings = sensor_readings_table(spark, data_dir).filter("id is not null and ts is not null and vc is not null")
    # One reading for each time: the last to arrive.  Its level holds until the next.
    current = readings.groupBy("id", "ts").agg(F.max_by("vc", "seq").alias("vc"))
    backwards = current.withColumn("from_end", F.bitwise_not("ts"))
    held = keyed_running(backwards, ["id"], ["from_end"], {"next_ts": ("last", F.col("ts"))}, include_current=False)
    until = F.least(
        F.coalesce(F.col("next_ts") - 1, F.lit(LONGEST)), F.coalesce(F.try_add("ts", F.lit(longest)), F.lit(LONGEST))
    )
    first = window_number("ts", step) + F.when(F.col("ts") % step != 0, 1).otherwise(0)
    spans = held.select("id", "ts", "vc", first.alias("first"), window_number(until, step).alias("last"))
    times = spans.filter("first <= last").select("id", "ts", "vc", F.explode(F.sequence("first", "last")).alias("n"))
    minute = F.col("n") * step
    return times.select("id", minute.alias("minute_ts"), "vc", (minute - F.col("ts")).alias("age"))


def compared_readings(collected: DataFrame, records: DataFrame, oldest: int = 60) -> DataFrame:
    """Each collected reading beside the latest Kafka reading of its sensor.

    The latest has the largest ``ts`` up to the reading's own, at most ``oldest``
    seconds before it, and came last among equal ones.  Both inputs go through one
    order of times, in which Kafka's readings come first among equals.
    """
    record = ["timestamp", "topic", "partition", "offset"]
    order = ["ts", "collected", *record, "line_id"]
    nothing = [F.lit(None).cast(records.schema[c].dataType).alias(c) for c in record]
    both = collected.select("line_id", "id", "ts", "vc", F.lit(1).alias("collected"), *nothing).unionByName(
        records.select(F.lit(None).cast("long").alias("line_id"), "id", "ts", "vc", F.lit(0).alias("collected"), *record)
    )
    reading = F.when(F.col("collected") == 0, F.struct("ts", "vc"))
    matched = keyed_running(both, ["id"], order, {"partner": ("last", reading)}).filter("collected = 1")
    near = F.try_subtract("ts", "partner.ts") <= oldest
    partner = {f"kafka_{c}": F.when(near, F.col(f"partner.{c}")) for c in ("ts", "vc")}
    matched = matched.withColumns(partner)
    return matched.select(
        "line_id", "id", "ts", "vc", "kafka_ts", "kafka_vc", (F.col("vc").cast("long") - F.col("kafka_vc")).alias("diff")
    )


def feed_kafka_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collectors' readings beside those of Kafka, at most 60 s older."""
    records = parsed_records(read_table(spark, data_dir, "kafka_records"), keep=["timestamp"]).filter("valid")
    return compared_readings(sensor_readings_from_lines(spark, data_dir), records)
