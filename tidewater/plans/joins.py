"""Join jobs over the two keyed inputs ``left_tuples`` and ``right_tuples``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.joins import keyed_join
from tidewater.sources.tables import read_table

KEYED_JOIN_SQL = """
SELECT l.k, l.seq AS left_seq, l.left_label, r.seq AS right_seq, r.right_label, r.n
FROM left_tuples l JOIN right_tuples r ON l.k = r.k
"""

JOIN_COLUMNS = ("k", "left_seq", "left_label", "right_seq", "right_label", "n")


def join_sides(left: DataFrame, right: DataFrame, hot: Sequence[int] = (), salts: int = 8) -> DataFrame:
    """Every pair of a left and right row with equal non-null ``k``.

    The rows of ``hot`` keys are dealt to ``salts`` tasks each.
    """
    return keyed_join(
        left.withColumnRenamed("seq", "left_seq"),
        right.withColumnRenamed("seq", "right_seq"),
        "k",
        left_cols=("left_seq", "left_label"),
        right_cols=("right_seq", "right_label", "n"),
        salts=salts if hot else 1,
        hot=hot,
    ).select(*JOIN_COLUMNS)


def keyed_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner many-to-many join of the two keyed inputs over all history."""
    return join_sides(read_table(spark, data_dir, "left_tuples"), read_table(spark, data_dir, "right_tuples"))
