"""Explicit layouts of rows over partitions.

Spark shuffles implicitly for grouping and joins; these are the calls a
job uses when the layout itself is the goal: all rows of a key together,
an even spread of a skewed input, fewer partitions without a shuffle, a
copy of every row in every partition, everything in one partition, or a
partition chosen by the job's own rule.

:func:`partition_sizes` and :func:`with_partition` report where rows
physically are, from ``spark_partition_id()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition so that equal keys (null included) share a partition."""
    return df.repartition(n, *keys)


def at_random(df: DataFrame, n: int, row_id: str | None = None, seed: int = 42) -> DataFrame:
    """Send each row to a partition drawn at random, repeatably.

    The draw hashes the row's unique id with ``seed``, so a retried task
    places its rows exactly as the first attempt did.  Without an id it
    uses ``rand(seed)``, which is repeatable as long as the input
    partitions are read in the same order.
    """
    draw = F.xxhash64(F.col(row_id), F.lit(seed)) if row_id else F.floor(F.rand(seed) * 2**62)
    return df.repartitionById(n, F.pmod(draw, F.lit(n)).cast("int"))


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Deal rows in turn over ``n`` partitions, whatever their values."""
    return df.repartition(n)


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Merge neighbouring partitions down to ``n`` without a shuffle."""
    return df.coalesce(n)


def broadcast_rows(df: DataFrame, n: int, copy: str = "partition") -> DataFrame:
    """Copy every row into each of ``n`` partitions; ``copy`` is its target."""
    copies = df.withColumn(copy, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return copies.repartitionById(n, F.col(copy))


def single(df: DataFrame) -> DataFrame:
    """All rows in partition 0.  Upstream stages stay parallel."""
    return df.repartition(1)


def by_rule(df: DataFrame, n: int, target: Column) -> DataFrame:
    """Place each row in the partition ``target`` picks, taken modulo ``n``.

    ``target`` is an integer; negative values wrap into ``0 .. n-1``.
    """
    return df.repartitionById(n, F.pmod(target, F.lit(n)).cast("int"))


def with_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """Add the id of the partition that physically holds each row."""
    return df.withColumn(name, F.spark_partition_id())


def partition_sizes(df: DataFrame, name: str = "partition", n: int | None = None) -> DataFrame:
    """One row per partition: its id and row count.

    With their number ``n`` given, empty partitions have a row as well.
    """
    sizes = with_partition(df, name).groupBy(name).agg(F.count(F.lit(1)).alias("rows"))
    if n is None:
        return sizes
    every = df.sparkSession.range(n).select(F.col("id").cast("int").alias(name))
    return every.join(sizes, name, "left").select(name, F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))
