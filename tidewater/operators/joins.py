"""Keyed equi-joins of two inputs, batch or streaming.

An inner join over all history emits every pair of a left and a right row
with equal, non-null keys.  On tables Spark plans a sort-merge (or, for a
side it measures as small, broadcast) join; with adaptive execution a key
whose rows overflow one task is split automatically (skew join).  On two
streams the same call becomes a symmetric hash join that keeps both sides
as state and emits each pair once, when its later row arrives.

For a key known to be hot, :func:`keyed_join` can also salt explicitly:
the left rows of every key are dealt over ``salts`` sub-keys and each right
row is copied once per sub-key, so one key's pairs are produced by
``salts`` tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys with at least about ``share`` of all rows: at most ``1 / share`` of them.

    Found by a sketch of the most frequent keys, in one pass whose result has a fixed size.
    """
    most = int(1 / share)
    sketch = F.expr(f"approx_top_k(`{key}`, {most}, {100 * most})").alias("top")
    row = df.filter(F.col(key).isNotNull()).agg(sketch, F.count("*").alias("n")).first()
    return sorted(item["item"] for item in row["top"] or () if item["count"] >= share * row["n"])


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_cols: Sequence[str] = (),
    right_cols: Sequence[str] = (),
    salts: int = 1,
    salt_by: str | None = None,
    hot: Sequence = (),
) -> DataFrame:
    """Inner equi-join on ``key``: one row per matching pair.

    Output: ``key``, then ``left_cols`` and ``right_cols`` (which must not
    clash).  Null keys never match.  ``salt_by`` names a left column whose
    hash picks the salt (defaults to the first of ``left_cols``).  With ``hot``
    keys (see :func:`hot_keys`) only those are split, so the right rows of all
    others aren't copied.  On streams, the same ``hot`` and ``salts`` must be given
    at every restart, as they are part of the kept state.
    """
    lsel = left.select(key, *left_cols).filter(F.col(key).isNotNull())
    rsel = right.select(key, *right_cols).filter(F.col(key).isNotNull())
    if salts <= 1:
        return lsel.join(rsel, key, "inner").select(key, *left_cols, *right_cols)
    pick = F.col(salt_by or left_cols[0])
    split = F.col(key).isin(*hot) if hot else F.lit(True)
    salt = F.when(split, F.pmod(F.xxhash64(pick), F.lit(salts)).cast("int")).otherwise(0)
    copies = F.when(split, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    lsalted = lsel.withColumn("__salt", salt)
    rsalted = rsel.withColumn("__salt", F.explode(copies))
    return lsalted.join(rsalted, [key, "__salt"], "inner").select(key, *left_cols, *right_cols)
