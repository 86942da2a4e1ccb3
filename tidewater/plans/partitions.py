"""Layout jobs over ``sensor_readings``: each returns where rows landed.

The outputs report placement (rows per partition, partitions per key), the
observable effect of a layout; which concrete partition a hashed key lands
in is Spark's choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.partitioning import (
    at_random,
    broadcast_rows,
    by_key,
    partition_sizes,
    rescale,
    round_robin,
    single,
    with_partition,
)
from tidewater.plans.sensors import sensor_readings_table

PARTITION_BY_KEY_SQL = """
SELECT id, count(*) AS rows, 1 AS partitions FROM sensor_readings GROUP BY id
"""


def partition_by_key(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """All readings of a sensor in one partition: id, rows, partitions (always 1)."""
    placed = with_partition(by_key(sensor_readings_table(spark, data_dir), partitions, "id"))
    return placed.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("partition").cast("int").alias("partitions"),
    )


def partition_random(spark: SparkSession, data_dir: str, partitions: int = 16) -> DataFrame:
    """Readings spread over random partitions, repeatably: partition, rows."""
    placed = at_random(sensor_readings_table(spark, data_dir), partitions, row_id="seq")
    return partition_sizes(placed, n=partitions)


def partition_round_robin(spark: SparkSession, data_dir: str, partitions: int = 16) -> DataFrame:
    """Readings dealt round-robin over the partitions: partition, rows."""
    dealt = round_robin(sensor_readings_table(spark, data_dir), partitions)
    return partition_sizes(dealt, n=partitions)


def partition_rescale(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Neighbouring partitions merged down, no shuffle: partition, rows."""
    return partition_sizes(rescale(sensor_readings_table(spark, data_dir), partitions))


def partition_broadcast(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Every reading copied into every partition: partition, seq."""
    readings = sensor_readings_table(spark, data_dir).select("seq")
    placed = broadcast_rows(readings, partitions, copy="target")
    return with_partition(placed).select("partition", "seq")


def partition_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings in partition 0: partition, rows."""
    return partition_sizes(single(sensor_readings_table(spark, data_dir)))
