"""Near-duplicate documents: an exact Jaccard join on word shingles.

1. Every document becomes a set of shingle hashes; equal sets are one set.
2. Sets are cut into so many parts by hash that two similar sets must have
   some equal parts.  Sets with an equal, rare part are put into one block.
3. In each block an inverted index answers, for one set after the other,
   which sets share enough shingles with it (the T-occurrence problem).
   Short lists are merged; the longest ones are only probed for ids that can
   still reach the number.  Large blocks are dealt out to several tasks.
4. The links found join the documents into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.tables import in_small_batches, stored

U = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

#: What a worker has computed already: powers by base, size classes by size.
POWERS: dict[int, np.ndarray] = {}
CLASSES: dict[tuple[int, int], tuple[int, int, int]] = {}

#: About how many sets of a block meet in one task.
BLOCK_SETS = 128

#: About how many sets of a larger block go to all of its tasks.
PIVOTS = 8


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hashes spread evenly over 64 bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _powers(base: int, size: int) -> np.ndarray:
    """At least the first ``size`` powers of ``base``."""
    if len(POWERS.get(base, ())) < max(size, 1):
        powers = np.full(1 << size.bit_length(), base, U)
        powers[0] = 1
        POWERS[base] = np.multiply.accumulate(powers)
    return POWERS[base]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end in a text's bytes, and a hash of each word.

    White space (space, tab to carriage return) separates words.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    starts, ends = edge[::2], edge[1::2]
    # A word's hash is a difference of prefix sums, moved to position 0.
    sums = np.zeros(len(data) + 1, U)
    np.cumsum((data.astype(U) + U(1)) * _powers(BASE, len(data))[: len(data)], out=sums[1:])
    return starts, ends, _mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(data))[starts])


def run_hashes(hashes: np.ndarray, run: int, seed: int = 0) -> np.ndarray:
    """A hash of every ``run`` neighbouring words."""
    count = len(hashes) - run + 1
    runs = np.full(count, seed, U)
    for i in range(run):
        runs = runs * U(BASE) + hashes[i : count + i]
    return _mixed(runs)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, with A-Z in lower case.

    A shorter text is one run; one without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    lower = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    _, _, hashes = word_hashes(lower)
    if not len(hashes):
        return np.empty(0, U)
    run = min(words, len(hashes))
    return np.unique(run_hashes(hashes, run, len(hashes) if run < words else 0))


def size_class(size: int, percent: int) -> tuple[int, int, int]:
    """Number, largest size and parts of the class that sets of a size belong to.

    A set can only resemble sets of its own and of the neighbouring classes.
    """
    if (size, percent) in CLASSES:
        return CLASSES[size, percent]
    number, low = 0, 1
    while True:
        high = max(low, low * 100 // percent)
        if size <= high:
            break
        number, low = number + 1, high + 1
    parts = 2 * high * (100 - percent) // (100 + percent) + 1
    empty = parts * np.exp(-0.9 * high / parts)
    parts += int(np.ceil(empty + 3 * np.sqrt(empty))) if parts > 1 else 0
    CLASSES[size, percent] = number, high, parts
    return CLASSES[size, percent]


def part_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set's parts, and of how many any similar, different set shares.

    Sets differ in at most ``(100 - percent) / (100 + percent)`` of their
    summed sizes, and each difference changes one part.  Parts are made for
    the set's own size class and for the next one, where its larger partners
    are.  Empty parts count only if a set has so many that they could be all
    that it shares.

    The second array holds twice the number of parts shared at least, plus one
    for parts of the next class.
    """
    n, keys, needs = len(shingles), [np.empty(0, U)], [np.empty(0, np.int64)]
    own = size_class(n, percent)
    for following, (number, high, parts) in enumerate((own, size_class(own[1] + 1, percent))):
        if parts == 1:
            continue
        part = ((shingles >> U(32)) * U(parts)) >> U(32)
        bounds = np.searchsorted(part, np.arange(parts + 1, dtype=U))
        sums = np.concatenate([np.zeros(1, U), np.cumsum(_mixed(shingles + U(1)))])
        key = _mixed(sums[bounds[1:]] - sums[bounds[:-1]] + U(number << 32) + np.arange(parts, dtype=U))
        filled = np.diff(bounds) > 0
        most = (n + min(high, n * 100 // percent)) * (100 - percent) // (100 + percent)
        shared = int(filled.sum()) - most
        keys.append(key[filled] if shared > 0 else key)
        needs.append(np.full(len(keys[-1]), 2 * max(shared, 1) + following))
    return np.concatenate(keys), np.concatenate(needs)


class InvertedIndex:
    """For each shingle, the ascending numbers of the sets that have it."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray, percent: int):
        self.percent, self.width = percent, len(sets)
        self.sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate([sets[i] for i in members])
        self.tokens, rank = np.unique(tokens, return_inverse=True)
        # One sorted array of all lists: the shingle's rank, then the set.
        self.entries = np.sort(rank * self.width + np.repeat(members, self.sizes[members]))
        self.starts = np.searchsorted(self.entries, np.arange(len(self.tokens) + 1) * self.width)

    def similar(self, query: np.ndarray) -> np.ndarray:
        """The sets that share enough shingles with ``query``.

        Any similar set shares ``needed`` of them.  With the longest lists
        set aside, it is still in ``needed`` less their number of the others.
        """
        rank = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        rank = rank[self.tokens[rank] == query]
        needed = -(-self.percent * len(query) // 100)
        if len(rank) < needed:
            return np.empty(0, np.int64)
        lengths = self.starts[rank + 1] - self.starts[rank]
        # The longer the lists, the fewer are set aside for each shingle needed.
        aside = min(needed - 1, int(needed / (np.log2(lengths.max()) + 1)))
        order = np.argsort(lengths, kind="stable")
        short, long = order[: len(order) - aside], order[len(order) - aside :]
        ends = np.cumsum(lengths[short])
        at = np.arange(ends[-1]) + np.repeat(self.starts[rank[short]] - ends + lengths[short], lengths[short])
        shared = np.bincount(self.entries[at] % self.width, minlength=self.width)
        found = np.flatnonzero(shared >= needed - aside)
        probes = rank[long][:, None] * self.width + found
        hits = self.entries[np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)] == probes
        shared = shared[found] + hits.sum(0)
        union = len(query) + self.sizes[found] - shared
        return found[100 * shared >= self.percent * union]


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which similar ones connect.

    Searches from one set among those not yet reached, then from those it
    found.  Links between sets that are connected already are not looked for.
    """
    waiting, reached, indexed = np.ones(len(sets), bool), [], 0
    while (left := int(waiting.sum())) and (left > 1 or reached):
        if not reached:
            reached = [int(waiting.argmax())]
            waiting[reached[0]] = False
        if not indexed or 2 * left < indexed:
            index, indexed = InvertedIndex(sets, np.flatnonzero(waiting), percent), left
        query = reached.pop()
        found = index.similar(sets[query])
        for other in found[waiting[found]].tolist():
            waiting[other] = False
            reached.append(other)
            yield query, other


def shingled(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles`` and ``set_key``, equal for equal sets.

    Empty sets have no key.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch.pop("text")]
            keys = [int((_mixed(s + U(1)).sum(dtype=U)).view(np.int64)) if len(s) else None for s in sets]
            yield batch.assign(n_shingles=[len(s) for s in sets], set_key=pd.array(keys, "Int64"))

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    described = rows.mapInPandas(describe, "doc_id string, text_hash long, n_shingles long, set_key long")
    return described.withColumn("doc_id", F.col("doc_id").cast("long"))


def sharing_parts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: sets and the smallest set that they share a rare part with.

    A set that must share ``k`` parts with any similar one does without its
    ``k - 1`` most common parts: the rarest part that two similar sets share
    is never among them.  So a passage in many texts doesn't bring them
    together.
    """

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()  # a task gives copies out once
        for batch in batches:
            for at in range(0, len(batch), 500):
                keys, needs, ids = [np.empty(0, U)], [np.empty(0, np.int64)], [np.empty(0, U)]
                for text in batch["text"].iloc[at : at + 500]:
                    if text is None or (shingles := shingle_set(text, words)).size == 0:
                        continue
                    set_key = _mixed(shingles + U(1)).sum(dtype=U)
                    if set_key not in seen:
                        seen.add(set_key)
                        key, need = part_keys(shingles, percent)
                        keys.append(key)
                        needs.append(need)
                        ids.append(np.full(len(key), set_key, U))
                yield pd.DataFrame(
                    {
                        "part": np.concatenate(keys).view(np.int64),
                        "a": np.concatenate(ids).view(np.int64),
                        "need": np.concatenate(needs),
                    }
                )

    same = Window.partitionBy("part")
    made = docs.select("text").mapInPandas(parts, "part long, a long, need long")
    over_same = {"b": F.min("a"), "c": F.max("a"), "n": F.count("*")}
    shared = made.select("*", *[value.over(same).alias(name) for name, value in over_same.items()])
    common_first = Window.partitionBy("a", "need").orderBy(F.desc("n"), "part")
    rare = (
        shared.filter("b != c")
        .select("part", "a", "need", F.dense_rank().over(common_first).alias("place"))
        .filter("place >= need div 2")
        .select("part", "a", F.min("a").over(same).alias("b"))
    )
    return rare.filter("a != b").select("a", "b").distinct()


def compared(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the similar sets among those that meet.

    ``members`` names one document (``id``, ``text_hash``) for each set, and
    the ``meetings`` (``i``, ``j``) of its ``block`` that the set goes to.
    """

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key")
        keys = group["set_key"].to_numpy()
        found = list(linked([shingle_set(text, words) for text in group["text"]], percent))
        at = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": keys[at[:, 0]], "b": keys[at[:, 1]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_hash"), "text")
    # Members grow with the documents, so they are never sent to all tasks.
    return (
        texts.join(members.hint("merge"), F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")))
        .select("block", "set_key", "text", F.explode("meetings").alias("meeting"))
        .select("block", "meeting.*", "set_key", "text")
        .groupBy("block", "i", "j")
        .applyInPandas(search, "a long, b long")
    )


def _meetings(count: Column, meeting: Callable[[Column], tuple[Column, Column]]) -> Column:
    """An array of ``count`` meetings, each made from its number."""

    def numbered(number: Column) -> Column:
        i, j = meeting(number)
        return F.struct(i.cast("long").alias("i"), j.cast("long").alias("j"))

    return F.transform(F.sequence(F.lit(0).cast("long"), count - 1), numbered)


def similar_sets(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, component`` for all sets that are similar to a different one.

    ``sets`` is ``shingled(docs, words)``.  A block of more than
    ``BLOCK_SETS`` sets is dealt out to several tasks.  A few of its sets, the
    pivots, go to all of them and so connect what resembles them.  Only sets
    that are then still apart from the block's largest group meet all others,
    so a large group of near-copies costs no comparison of all its pairs.
    """
    blocks = components(sharing_parts(docs, words, percent)).withColumnRenamed("component", "block")
    sizes = blocks.groupBy("block").agg(F.count("*").alias("size"))
    one = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), "text_hash"))
    named = sets.groupBy("set_key").agg(one.alias("one")).select("set_key", "one.id", "one.text_hash")
    members = stored(
        blocks.join(sizes, "block").join(named, F.col("node") == F.col("set_key")).drop("node"), "members"
    )

    draw, zero = F.xxhash64("set_key"), F.lit(0)
    tasks = F.ceil(F.col("size") / BLOCK_SETS)
    pivot = (F.col("set_key") == F.col("block")) | (F.pmod(F.xxhash64("set_key", "block"), "size") < PIVOTS)
    dealt = F.when(pivot, _meetings(tasks, lambda n: (zero, n))).otherwise(
        _meetings(F.lit(1), lambda n: (zero, F.pmod(draw, tasks)))
    )
    first = components(compared(docs, members.withColumn("meetings", dealt), words, percent))

    grouped = members.filter(F.col("size") > BLOCK_SETS).join(first, F.col("set_key") == F.col("node"), "left")
    grouped = grouped.withColumn("group", F.coalesce("component", "set_key")).drop("node", "component")
    counts = grouped.groupBy("block", "group").agg(F.count("*").alias("n"))
    largest = counts.groupBy("block").agg(
        F.max(F.struct("n", "group"))["group"].alias("largest"), (F.sum("n") - F.max("n")).alias("apart")
    )
    open_blocks = stored(grouped.join(largest.filter("apart > 0"), "block"), "apart")
    if open_blocks.isEmpty():
        return first
    all_parts, apart_parts = F.ceil(F.col("size") * 2 / BLOCK_SETS), F.ceil(F.col("apart") * 2 / BLOCK_SETS)
    with_apart = _meetings(apart_parts, lambda n: (n, F.pmod(draw, all_parts)))
    with_all = _meetings(all_parts, lambda n: (F.pmod(draw, apart_parts), n))
    meetings = F.when(F.col("group") == F.col("largest"), with_apart).otherwise(F.array_union(with_apart, with_all))
    second = compared(docs, open_blocks.withColumn("meetings", meetings), words, percent)
    return components(first.toDF("a", "b").union(second))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; groups are what links
    connect.  Returns one row per input row: ``doc_id, text_hash, n_shingles,
    group_key`` (null for documents without words, which link with nothing)
    and ``component_id``, the smallest ``doc_id`` of the group.
    """
    docs = in_small_batches(docs)
    sets = stored(shingled(docs, words), "shingled")
    joined = similar_sets(docs, sets, words, percent)
    # One row for each set, then for each group, so that only the last join has
    # a row for each document.  Its sides are stored: Spark splits a busy key
    # of a join only where both sides come straight from a shuffle.
    smallest = sets.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    group_key = F.coalesce("component", "set_key").alias("group_key")
    grouped = smallest.join(joined, F.col("set_key") == F.col("node"), "left").select("set_key", "id", group_key)
    grouped = stored(grouped, "grouped")
    first = stored(grouped.groupBy("group_key").agg(F.min("id").alias("smallest")), "first")
    named = stored(grouped.join(first, "group_key").select("set_key", "group_key", "smallest"), "named")
    return sets.join(named, "set_key", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        "group_key",
        F.when(F.col("group_key").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: that of the smallest id.

    Documents without words all stay.  Null ids come after all others.
    """
    found = near_duplicates(docs, words, percent).filter("group_key is not null")
    rows = found.groupBy("group_key", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "copies")).alias("first")
    kept = stored(rows.groupBy("group_key").agg(first).select("first.doc_id", "first.text_hash", "first.copies"), "kept")
    # The row is one column here, so its columns can have any names.
    own = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_hash")
    )
    one = own.join(kept.hint("merge"), F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")))
    once = one.filter("copies = 1").union(one.filter("copies > 1").dropDuplicates(["own_id", "own_hash"]))
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return once.select("row.*").union(docs.filter(wordless))
