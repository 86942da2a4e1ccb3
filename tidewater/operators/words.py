"""Tokenizing and word counts: final counts and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_words
from tidewater.operators.running import default_buckets, keyed_row_number


def tokenize(df: DataFrame, line: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (1-based) and ``word``.

    Tokens follow :func:`tidewater.functions.text.split_words`.  A
    whitespace-only line yields no row; repeated lines are tokenized again.
    """
    return df.select(
        *keep, F.posexplode(split_words(F.col(line))).alias("pos", "word")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_counts(tokens: DataFrame, word: str = "word") -> DataFrame:
    """One row per distinct word with ``cnt``, its number of occurrences.

    A grouped count: Spark counts per partition before the shuffle, so a
    very common word costs one partial count per task, not one row each.
    """
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("cnt"))


def common_words(tokens: DataFrame, parts: int) -> list[str]:
    """Words that make up one of ``parts`` equal parts of all tokens or more: at most ``parts``."""
    counts = word_counts(tokens.filter("word is not null"))
    total = counts.agg(F.sum("cnt").alias("total"))
    # One row with the number of tokens goes to every task.
    found = counts.join(F.broadcast(total)).filter(F.col("cnt") * parts >= F.col("total"))
    return [row.word for row in found.select("word").collect()]


def running_word_counts(
    tokens: DataFrame, order: tuple[str, ...] = ("line_id", "pos"), bounds: tuple | None = None
) -> DataFrame:
    """At every occurrence of a word, its count so far in ``order``.

    The running count is a per-word row number; :mod:`running` spreads a
    common word over many tasks instead of giving it one.  Most words are rare:
    they take less than a tenth of a task's share, and are not split.  ``bounds``
    optionally covers the first order column.
    """
    common = common_words(tokens, 4 * default_buckets(tokens))
    return keyed_row_number(tokens, ["word"], list(order), name="cnt", bounds=bounds, hot=common)
