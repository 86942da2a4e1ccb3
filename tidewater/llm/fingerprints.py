"""Document fingerprints by SimHash, and search within a Hamming radius.

Every occurrence of a word shingle votes with the bits of its hash, so a
shingle weighs as much as it is frequent; a fingerprint bit is set where most
votes are.  Texts that share most shingles differ in few bits.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.adjacent import with_next
from tidewater.llm.tables import stored

#: A sum counts the votes for bit i in its low and for bit i + 32 in its high half.
PAIR = 0x0000000100000001
LOW = 0xFFFFFFFF


def shingle_hashes(text: Column, words: int = 5) -> Column:
    """Hashes of all runs of ``words`` words, lower-cased.

    Runs reach beyond both ends of the text, so a text of few words has
    several shingles too, and a text without words has one at least.
    """

    def runs(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1 - words), F.size(tokens) - 1)
        return F.transform(
            starts, lambda at: F.xxhash64(*[F.get(tokens, at + i) for i in range(words)])
        )

    # The outer array of one element binds the words, so they are split once.
    return F.transform(F.array(F.split(F.lower(text), r"\s+")), runs)[0]


def vote(rows: DataFrame, keys: list[str], shingles: str) -> DataFrame:
    """The 128-bit fingerprint of the hashes in ``shingles``, for each key.

    Returns the keys, the fingerprint as two longs ``high`` and ``low``, and
    ``copies``, the number of rows with these keys.
    """
    hashes = rows.select(*keys, F.posexplode(shingles).alias("at", "low"))
    hashes = hashes.withColumn("high", F.xxhash64(F.lit(1), "low"))
    sums = [
        F.sum(F.shiftrightunsigned(half, i).bitwiseAND(F.lit(PAIR))).alias(f"{half}_{i}")
        for half in ("high", "low")
        for i in range(32)
    ]
    counted = hashes.groupBy(*keys).agg(
        F.count("*").alias("votes"), F.count_if(F.col("at") == 0).alias("copies"), *sums
    )

    def bits(half: str) -> Column:
        total = F.lit(0).cast("long")
        for i in range(64):
            ones = F.shiftrightunsigned(f"{half}_{i % 32}", i // 32 * 32).bitwiseAND(F.lit(LOW))
            bit = F.shiftleft(F.lit(1).cast("long"), i)
            total = total.bitwiseOR(F.when(2 * ones > F.col("votes"), bit).otherwise(F.lit(0)))
        return total.alias(half)

    return counted.select(*keys, "copies", bits("high"), bits("low"))


def distance(a: str, b: str) -> Column:
    """In how many of 128 bits two fingerprints (prefixes of their columns) differ."""
    halves = [F.bit_count(F.col(a + h).bitwiseXOR(F.col(b + h))) for h in ("high", "low")]
    return halves[0] + halves[1]


def likeness(a: str, b: str) -> Column:
    """Estimated cosine similarity of the texts behind two fingerprints, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(math.pi / 128) * distance(a, b)))


def as_text(prefix: str = "") -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    halves = [F.lpad(F.hex(prefix + half), 16, "0") for half in ("high", "low")]
    return F.lower(F.concat(*halves))


def within_radius(prints: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart.

    ``prints`` has ``high`` and ``low``.  Fingerprints are cut into
    ``blocks`` equal blocks.  ``radius`` changed bits leave ``blocks -
    radius`` of them untouched, so one table for every choice of that many
    blocks finds every pair.  Returns both directions of each pair, as
    ``high, low, other_high, other_low``.
    """
    width = 32 // blocks
    some = combinations(range(blocks), blocks - radius)
    chosen = [
        F.concat(F.lit(f"{i}:"), *[F.substring(as_text(), 1 + b * width, width) for b in kept])
        for i, kept in enumerate(some)
    ]
    table = prints.select("high", "low").distinct().withColumn("block", F.explode(F.array(*chosen)))
    others = table.select(F.col("high").alias("other_high"), F.col("low").alias("other_low"), "block")
    close = distance("", "other_").between(1, radius)
    return table.join(others, "block").filter(close).drop("block").distinct()


def edited_fingerprints(docs: DataFrame, words: int = 5, radius: int = 3) -> DataFrame:
    """How fingerprints follow an edit that replaces half of every text.

    The last half of a document gives way to the beginning of the next one
    (by ``doc_id``; the first follows the last).  Returns one row per input
    row: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next`` and ``n_near``, the number of other fingerprints
    in the table within ``radius`` bits.  Null texts are empty ones.  Null
    ids come last in the order.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    kept = F.substring("text", F.lit(1), F.length("text") - half)
    rows = (
        with_next(rows, "doc_id", "text_hash", {"next_text": F.col("text")})
        .withColumn("edited", F.concat(kept, F.substring("next_text", F.lit(1), half)))
        .select(
            "doc_id",
            "text_hash",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            F.posexplode(F.array("text", "edited")).alias("version", "text"),
        )
        .withColumn("shingles", shingle_hashes(F.col("text"), words))
    )
    keys = ["doc_id", "text_hash", "n_chars", "edited_sha256"]
    voted = vote(rows, [*keys, "version"], "shingles")
    own, edited = F.col("version") == 0, F.col("version") == 1
    prints = stored(
        voted.groupBy(*keys).agg(
            F.max("copies").alias("copies"),
            *[F.max(F.when(own, F.col(h))).alias(h) for h in ("high", "low")],
            *[F.max(F.when(edited, F.col(h))).alias(f"edited_{h}") for h in ("high", "low")],
        ),
        "fingerprints",
    )
    near = within_radius(prints, radius).groupBy("high", "low").agg(F.count("*").alias("n_near"))
    every = prints.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    following = {"next_high": F.col("high"), "next_low": F.col("low")}
    return (
        with_next(every, "doc_id", "text_hash", following)
        .join(near, ["high", "low"], "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text().alias("fingerprint"),
            as_text("edited_").alias("edited_fingerprint"),
            likeness("", "edited_").alias("near_edited"),
            likeness("", "next_").alias("near_next"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        )
    )
