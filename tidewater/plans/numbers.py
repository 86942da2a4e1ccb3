"""Jobs over integer lines from three feeds (table ``number_lines``):
merging, mapping two differently typed feeds into one, an even/odd split,
a map with task setup and teardown, and placement by the value's own rule.

A value is an integer when it is an optional sign then ASCII digits within
signed 32 bits, with nothing else; other lines are set aside.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import strict_int
from tidewater.operators import lifecycle
from tidewater.operators.lifecycle import TaskInfo, TaskLifecycle
from tidewater.operators.partitioning import by_rule, with_partition
from tidewater.operators.transforms import parse_int_lines, split_branches
from tidewater.session import run_folder
from tidewater.sinks.files import read_partitioned, set_aside_invalid, write_partitioned
from tidewater.sources.tables import read_table

# Expected-result SQL (DuckDB): the integer lines, parsed strictly.
INT_LINES_SQL = """
SELECT seq, channel, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+')
                          THEN TRY_CAST(value AS INTEGER) END AS v
FROM number_lines
"""

UNION_NUMBER_STREAMS_SQL = f"SELECT seq, channel, v AS value FROM ({INT_LINES_SQL}) WHERE v IS NOT NULL"

CONNECT_NUMBER_TEXT_SQL = f"""
SELECT seq, CAST(v AS VARCHAR) AS value FROM ({INT_LINES_SQL}) WHERE channel = 'a' AND v IS NOT NULL
UNION ALL
SELECT seq, value FROM number_lines WHERE channel = 'c'
"""

EVEN_ODD_SPLIT_SQL = f"""
SELECT seq, 'even' AS branch, v AS value FROM ({INT_LINES_SQL}) WHERE v % 2 = 0
UNION ALL
SELECT seq, 'odd' AS branch, v AS value FROM ({INT_LINES_SQL}) WHERE v % 2 = 1
"""

MAP_WITH_LIFECYCLE_SQL = f"SELECT seq, CAST(v AS BIGINT) + 1 AS result FROM ({INT_LINES_SQL}) WHERE v IS NOT NULL"

PARTITION_CUSTOM_SQL = f"""
SELECT seq, v AS value, CAST(((v % 2) + 2) % 2 AS INTEGER) AS partition
FROM ({INT_LINES_SQL}) WHERE v IS NOT NULL
"""


def integer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number line with ``valid`` and its strictly parsed ``value``."""
    return parse_int_lines(read_table(spark, data_dir, "number_lines"))


def checked_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer lines as seq, value; other lines are written apart as they came."""
    lines = read_table(spark, data_dir, "number_lines").withColumnRenamed("value", "line")
    parsed = parse_int_lines(lines, "line", "value")
    return set_aside_invalid(parsed, run_folder(spark, "integers")).select("seq", "value")


def union_number_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three feeds merged into one integer stream: seq, channel, value.

    The feeds are the channels of one table, so the merge is one pass that
    converts every feed's text to integers and keeps duplicates.
    """
    return integer_lines(spark, data_dir).filter("valid").select("seq", "channel", "value")


def connect_number_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed a (integers, as canonical text) and feed c (text, unchanged).

    Each feed goes through its own mapping; both come out as strings.
    """
    lines = read_table(spark, data_dir, "number_lines").filter(F.col("channel").isin("a", "c"))
    as_text = F.when(F.col("channel") == "a", strict_int("value").cast("string")).otherwise(
        F.col("value")
    )
    return lines.select("seq", as_text.alias("value")).filter(F.col("value").isNotNull())


def even_odd_branches(lines: DataFrame) -> DataFrame:
    """Branch ``even`` (v % 2 == 0), ``odd`` (v % 2 == 1), or ``set_aside``.

    The two tests are independent and ``%`` keeps the sign, so a negative
    odd number is in neither branch.  Lines that are not integers go to
    ``set_aside``.
    """
    return split_branches(
        lines,
        {
            "even": F.col("valid") & (F.col("value") % 2 == 0),
            "odd": F.col("valid") & (F.col("value") % 2 == 1),
            "set_aside": ~F.col("valid"),
        },
    )


def number_even_odd_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even and odd branches, each written to its own output in one pass."""
    lines = read_table(spark, data_dir, "number_lines").withColumnRenamed("value", "line")
    parsed = parse_int_lines(lines, "line", "value")
    branched = even_odd_branches(parsed).select("seq", "line", "value", "branch")
    out = write_partitioned(branched, run_folder(spark, "branches"), "branch")
    return (
        read_partitioned(spark, out, branched.schema, "branch")
        .filter(F.col("branch") != "set_aside")
        .select("seq", "branch", "value")
    )


class PlusOne(TaskLifecycle):
    """Adds one to each value as a 64-bit integer; knows its task."""

    def setup(self, task: TaskInfo) -> None:
        self.task = task
        self.increment = 1

    def map(self, batch: pd.DataFrame, task: TaskInfo) -> pd.DataFrame:
        return pd.DataFrame(
            {"seq": batch["seq"], "result": batch["value"].astype("int64") + self.increment}
        )

    def teardown(self, task: TaskInfo, error: BaseException | None) -> None:
        self.increment = None


def map_with_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """value + 1 for every integer line, inside per-task setup and teardown."""
    ints = checked_integers(spark, data_dir)
    return lifecycle.map_with_lifecycle(ints, PlusOne(), "seq bigint, result bigint")


def partition_custom(spark: SparkSession, data_dir: str, partitions: int = 2) -> DataFrame:
    """Each integer placed in partition ``value mod partitions`` (wrapping negatives)."""
    ints = checked_integers(spark, data_dir)
    placed = by_rule(ints, partitions, F.col("value"))
    return with_partition(placed).select("seq", "value", "partition")
