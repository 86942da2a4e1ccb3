"""One clean history of readings from all the ways they came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.sensors import parsed_sensor_lines
from tidewater.session import run_folder
from tidewater.sinks.files import set_aside_invalid
from tidewater.sources.generate import generate
from tidewater.sources.kafka import parsed_records
from tidewater.sources.tables import read_table


def merge_readings(lines: DataFrame, records: DataFrame) -> DataFrame:
    """One row for each different reading, whichever way its copies came.

    Both inputs have ``id, ts, vc`` and ``seen_at``.  Adds when the first copy was
    seen, and how many came as lines and as records.  Copies are combined in each
    task first, so a reading that is sent again and again costs no more.
    """
    one, none = F.lit(1), F.lit(0)
    both = lines.select("id", "ts", "vc", "seen_at", one.alias("line"), none.alias("record")).unionByName(
        records.select("id", "ts", "vc", "seen_at", none.alias("line"), one.alias("record"))
    )
    return both.groupBy("id", "ts", "vc").agg(
        F.min("seen_at").alias("first_seen"),
        F.sum("line").alias("line_copies"),
        F.sum("record").alias("kafka_copies"),
    )


def reading_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings of collectors and Kafka as one table without copies.

    Lines and records that don't parse are set aside.
    """
    folder = run_folder(spark, "history")
    lines = set_aside_invalid(parsed_sensor_lines(spark, data_dir), f"{folder}/lines")
    records = parsed_records(read_table(spark, data_dir, "kafka_records"), keep=["timestamp"])
    records = set_aside_invalid(records, f"{folder}/records")
    merged = merge_readings(
        lines.withColumnRenamed("arrived_at", "seen_at"), records.withColumnRenamed("timestamp", "seen_at")
    )
    merged.write.parquet(f"{folder}/history")
    return spark.read.schema(merged.schema).parquet(f"{folder}/history")


def source_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many numbered test lines as there are sensor lines."""
    return generate(spark, read_table(spark, data_dir, "sensor_lines").count())


# Expected-result SQL (DuckDB).
SOURCE_SEQUENCE_SQL = """
SELECT 'Number:' || i AS value FROM range((SELECT count(*) FROM sensor_lines)) AS r(i)
"""
