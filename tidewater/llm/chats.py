"""Chat formatting: logged conversations become training texts.

Chat services often log a conversation again at every turn, so the log holds
each conversation many times, every time a little longer.  Only the longest
one is worth training on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["turn", "role", "turn_hash", "turn_check"]


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with two independent hashes and the key of their conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.xxhash64(F.lit(1), role, text).alias("turn_hash"),
        F.xxhash64(F.lit(2), text, role).alias("turn_check"),
    )
    alone = F.concat_ws(":", F.lit("alone"), "turn_hash", "turn_check")
    return hashed.withColumn("conv_key", F.coalesce(F.col("conv_id").cast("string"), alone))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation as ``n_turns, prefix, prefix_check``.

    A prefix's hash is the exclusive or of its turns' hashes, each mixed with
    the turn's position, so one pass in turn order gives all of them.
    ``is_whole`` marks the prefix that is the full conversation.
    """
    order = Window.partitionBy("conv_key").orderBy(*ORDER)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.row_number().over(order)
    return (
        turns.select("conv_key", "conv_id", *ORDER)
        .distinct()
        .withColumn("n_turns", at)
        .withColumn("is_whole", F.lead("n_turns").over(order).isNull())
        .select(
            "conv_key",
            "conv_id",
            "n_turns",
            "is_whole",
            F.bit_xor(F.xxhash64("n_turns", "turn_hash")).over(so_far).alias("prefix"),
            F.bit_xor(F.xxhash64("n_turns", "turn_check")).over(so_far).alias("prefix_check"),
        )
    )


def maximal_conversations(hashes: DataFrame) -> DataFrame:
    """The conversations that are not the beginning of a longer one.

    Of equal conversations the one with the smallest id stays, with
    ``n_copies`` counting them.
    """
    same = ["n_turns", "prefix", "prefix_check"]
    whole = (
        hashes.filter("is_whole")
        .groupBy(*same)
        .agg(
            F.min(F.struct(F.col("conv_id").isNull(), "conv_id", "conv_key")).alias("kept"),
            F.count("*").alias("n_copies"),
        )
    )
    begun = hashes.filter("not is_whole").select(*same).distinct()
    return whole.join(begun, same, "left_anti").select("kept.conv_key", "n_turns", "n_copies")


def chatml(turn: Column) -> Column:
    """One turn in ChatML; markers inside the text are broken up."""
    text = F.replace(turn["text"], F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One rendered text per maximal conversation.

    ``turns`` has ``conv_id, turn, role, text``.  Returns ``conv_id,
    n_turns, n_copies, text``.  A turn logged twice in a conversation counts
    once; different turns with one number go by role, then by hash.  Null
    roles and texts are empty ones.  A turn without ``conv_id`` is a
    conversation of its own.  A null ``turn`` comes first.
    """
    turns = _turns(turns)
    kept = maximal_conversations(prefix_hashes(turns))
    said = F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-(2**63))), *ORDER[1:], "text")))
    return (
        turns.join(kept, "conv_key")
        .groupBy("conv_key", "conv_id", "n_turns", "n_copies")
        .agg(said.alias("said"))
        .select(
            "conv_id",
            F.col("n_turns").cast("long").alias("n_turns"),
            "n_copies",
            F.array_join(F.transform("said", chatml), "").alias("text"),
        )
    )
