"""Passages that an earlier document has already, word by word.

A passage is at least a window of ``window`` words.  All documents can't be
compared with all others, so windows are first sent where equal ones must meet:

1. Every window has an anchor, the run of eight of its words with the smallest
   hash.  Equal windows have equal anchors.  Most anchors occur in one document
   only, and their windows can't repeat.
2. Neighbouring windows with the same other anchor are one segment of text.
   Segments are dealt to shards by anchor.  An anchor with very many segments
   is cut into single windows, which are dealt out by their own words.
3. Each shard has an FM-index of its different segments: the Burrows-Wheeler
   transform of their words in a wavelet matrix.  Backward search follows all
   windows at once, word by word, and gives how far each one matches and where.
   Where a whole window matches, the smallest document there is known.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.near_duplicates import run_hashes, word_hashes
from tidewater.llm.tables import in_small_batches, stored
from tidewater.session import shuffle_partitions

#: Words of an anchor, about how many words a shard indexes, and how many
#: documents an anchor has before its windows go separate ways.
ANCHOR_WORDS = 8
SHARD_WORDS = 1_000_000
BUSY = 50_000

#: The share of documents in which busy anchors are looked for.
SAMPLE = 0.01

SEGMENT = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "text_hash", "start", "anchor")] + [("words", pa.binary())]
)
NO_DOC = np.iinfo(np.int64).max


class WaveletMatrix:
    """Numbers below ``2 ** levels`` that are counted up to any position.

    One bit of every number is kept for each level, with a count for every 64.
    """

    def __init__(self, numbers: np.ndarray):
        self.levels = max(1, int(numbers.max(initial=0)).bit_length())
        self.words, self.counts, self.zeros = [], [], []
        for level in range(self.levels - 1, -1, -1):
            bits = (numbers >> level & 1).astype(bool)
            padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
            padded[: len(bits)] = bits
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            self.words.append(words)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            self.zeros.append(int(len(bits) - bits.sum()))
            numbers = np.concatenate([numbers[~bits], numbers[bits]])
        self.starts = self._walk(np.arange(1 << self.levels), np.zeros(1 << self.levels, np.int64))

    def _walk(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where ``at`` leads when each level sorts by the next bit of ``numbers``."""
        for depth in range(self.levels):
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.counts[depth][word] + np.bitwise_count(self.words[depth][word] & below)
            bit = numbers >> (self.levels - 1 - depth) & 1
            at = np.where(bit, self.zeros[depth] + ones, at - ones)
        return at

    def count(self, numbers: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each number occurs before a position."""
        return self._walk(numbers, before) - self.starts[numbers]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``text`` start, in their order (by prefix doubling)."""
    rank, width = text.astype(np.int64), 1
    while True:
        following = np.concatenate([rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64)])
        keys = rank * (max(len(rank), int(rank.max())) + 2) + following
        order = np.argsort(keys, kind="stable")
        new = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        width *= 2


class PassageIndex:
    """An FM-index of passages (arrays of words' numbers from 1), each of a document.

    It reads passages backwards, so that a search can go forwards.
    """

    def __init__(self, passages: list[np.ndarray], docs: np.ndarray):
        text = np.concatenate([part for p in passages for part in (p[::-1], [0])] + [[0]]).astype(np.int64)
        order = suffix_order(text)
        self.tree = WaveletMatrix(text[order - 1])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.tree.levels))])
        owner = np.repeat(np.append(docs, NO_DOC), [*(len(p) + 1 for p in passages), 1])
        self.docs = np.append(owner[order], NO_DOC)

    def matches(self, text: np.ndarray, starts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """How many words from each of ``starts`` match any passage, up to ``longest``.

        The second array is the smallest document where all ``longest`` match.
        """
        length, alive = np.zeros(len(starts), np.int64), np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.docs) - 1)
        for step in range(longest):
            alive = alive[starts[alive] + step < len(text)]
            word = text[starts[alive] + step]
            known = (word > 0) & (word < len(self.first) - 1)
            alive, word = alive[known], word[known]
            both = self.tree.count(np.tile(word, 2), np.concatenate([low[alive], high[alive]]))
            both += np.tile(self.first[word], 2)
            low[alive], high[alive] = both[: len(alive)], both[len(alive) :]
            alive = alive[low[alive] < high[alive]]
            length[alive] += 1
        earliest = np.full(len(starts), NO_DOC)
        if len(alive):
            # Matches of one length are in the same rows of the index or in others.
            rows, at = np.unique(low[alive], return_inverse=True)
            ends = np.zeros(len(rows), np.int64)
            ends[at] = high[alive]
            earliest[alive] = np.minimum.reduceat(self.docs, np.stack([rows, ends], 1).ravel())[::2][at]
        return length, earliest


def anchored(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The segments of a text: anchor, first word and number of windows; words' starts and ends."""
    starts, ends, hashes = word_hashes(np.frombuffer(text, np.uint8))
    if len(hashes) < window:
        none = np.empty(0, np.int64)
        return none, none, none, starts, ends
    size = min(ANCHOR_WORDS, window)
    runs = run_hashes(hashes, size)
    at = np.lib.stride_tricks.sliding_window_view(runs, window - size + 1).argmin(1)
    at += np.arange(len(at))
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return runs[at[first]].view(np.int64), first, np.diff(first, append=len(at)), starts, ends


def busy_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Anchors that very many documents seem to have, judged by a sample of them.

    They are only dealt out differently, so any choice gives the same results.
    """
    found = document_anchors(docs.select("doc_id", "text").sample(SAMPLE, seed=1), window)
    often = found.groupBy("anchor").count().filter(F.col("count") > BUSY * SAMPLE)
    return stored(often.select("anchor", F.lit(True).alias("busy")), "busy-anchors")


def document_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``anchor, doc_id``: the different anchors of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchored(text.as_py(), window)[0]) for text in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(a) for a in found])
            yield pa.record_batch({"anchor": np.concatenate(found), "doc_id": ids})

    return docs.select("doc_id", "text").mapInArrow(find, "anchor long, doc_id long")


def shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, anchors, busy``: those anchors of each document that others have too.

    Anchors meet their like in one shuffle.  Busy ones are shared in any case, so
    their rows needn't meet and go to many tasks.
    """
    found = document_anchors(docs, window).join(busy_anchors(docs, window), "anchor", "left")
    same = Window.partitionBy("anchor", F.when(F.col("busy"), F.pmod(F.xxhash64("doc_id"), F.lit(1024))))
    same = same.orderBy("doc_id")
    others = (F.lag("doc_id").over(same) < F.col("doc_id")) | (F.lead("doc_id").over(same) > F.col("doc_id"))
    shared = found.select("*", others.alias("others")).filter("busy or others")
    return shared.groupBy("doc_id").agg(
        F.collect_list("anchor").alias("anchors"),
        F.collect_list(F.when(F.col("busy"), F.col("anchor"))).alias("busy"),
    )


def segments(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_hash, start, anchor, words``: text around shared anchors.

    ``start`` is the number of the first word; ``words`` are joined by spaces.
    Each window of a busy anchor is a segment with an anchor of its own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = defaultdict(list)
            for doc_id, text_hash, text, shared, busy in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                anchor, first, count, _, _ = anchored(text, window)
                keep = np.isin(anchor, np.array(shared, np.int64))
                anchor, first, count = anchor[keep], first[keep], count[keep]
                single = np.isin(anchor, np.array(busy, np.int64))
                parts = np.where(single, count, 1)
                within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                starts = (np.repeat(first, parts) + within).tolist()
                sizes = np.repeat(np.where(single, 1, count) + window - 1, parts).tolist()
                words = text.split()
                rows["doc_id"] += [doc_id] * len(starts)
                rows["text_hash"] += [text_hash] * len(starts)
                rows["start"] += starts
                rows["anchor"] += np.where(np.repeat(single, parts), None, np.repeat(anchor, parts)).tolist()
                rows["words"] += [b" ".join(words[i : i + n]) for i, n in zip(starts, sizes, strict=True)]
            arrays = [pa.array(values, t) for values, t in zip(rows.values(), SEGMENT.types, strict=True)]
            yield pa.record_batch(arrays, schema=SEGMENT)

    with_anchors = docs.join(shared_anchors(docs, window).hint("merge"), "doc_id")
    rows = with_anchors.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", "anchors", "busy")
    found = rows.mapInArrow(cut, "doc_id long, text_hash long, start long, anchor long, words binary")
    return found.withColumn("anchor", F.coalesce("anchor", F.xxhash64("words")))


def earlier_windows(found: DataFrame, window: int) -> DataFrame:
    """``anchor, code, earliest``: the smallest document with each window of a segment.

    ``code`` is a hash of the segment's words.  Segments without a window that
    some document repeats are left out.  Copies of a segment count as one, and one
    that is alone with its anchor has nothing to be compared with.
    """

    def search(shard: pa.Table) -> pa.Table:
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = lambda: len(numbers) + 1
        passages = []
        for words in shard["words"]:
            own = words.as_py().split()
            passages.append(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)))
        docs, last = shard["first"].to_numpy(), shard["last"].to_numpy()
        lengths = np.array([len(p) for p in passages])
        counts = lengths - window + 1
        offsets = np.concatenate([[0], np.cumsum(counts)])
        earliest = np.repeat(docs, counts)

        _, group, size = np.unique(shard["anchor"].to_numpy(), return_inverse=True, return_counts=True)
        met = np.flatnonzero(size[group] > 1)
        if len(met):
            index = PassageIndex([passages[i] for i in met], docs[met])
            before = np.repeat(np.cumsum(lengths[met]) - lengths[met], counts[met])
            within = np.arange(len(before)) - np.repeat(np.cumsum(counts[met]) - counts[met], counts[met])
            _, found = index.matches(np.concatenate([passages[i] for i in met]), before + within, window)
            earliest[np.repeat(offsets[met], counts[met]) + within] = found
        repeated = np.minimum.reduceat(earliest, offsets[:-1]) < last
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(earliest))
        return shard.select(["anchor", "code"]).append_column("earliest", lists).filter(pa.array(repeated))

    different = found.groupBy("anchor", F.xxhash64("words").alias("code"), "words").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    different = stored(different, "different-segments", compression="zstd")
    shards = 1 + different.count() * (window + ANCHOR_WORDS) // SHARD_WORDS
    dealt = different.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    dealt = dealt.repartition(shuffle_partitions(found.sparkSession), "shard")
    return dealt.groupBy("shard").applyInArrow(search, "anchor long, code long, earliest array<long>")


def repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, text_hash, starts``: windows that an earlier document has too.

    ``starts`` are the numbers of their first words, from 0; ``docs`` has the
    columns ``doc_id`` (not null) and ``text`` (binary).
    """
    # Neighbouring segments overlap, which Zstandard sees and the default doesn't.
    found = stored(segments(docs, window), "segments", compression="zstd")
    known = stored(earlier_windows(found, window), "earlier-windows", compression="zstd")
    places = found.select("doc_id", "text_hash", "start", "anchor", F.xxhash64("words").alias("code"))
    at = F.posexplode("earliest").alias("i", "earliest")
    repeated = places.join(known, ["anchor", "code"]).select("doc_id", "text_hash", "start", at)
    repeated = repeated.filter("earliest < doc_id").withColumn("start", F.col("start") + F.col("i"))
    return repeated.groupBy("doc_id", "text_hash").agg(F.collect_list("start").alias("starts"))


def kept_words(text: bytes, starts: np.ndarray, window: int) -> tuple[int, int, bytes]:
    """Number of words, of those in any window, and all others joined by spaces."""
    data = np.frombuffer(text + b" ", np.uint8)
    first, last, _ = word_hashes(data)
    covered = np.zeros(len(first) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    keep = np.cumsum(covered)[:-1] == 0
    # Each kept word with the byte after it, which becomes a space.
    edges = np.zeros(len(data) + 1, np.int8)
    edges[first[keep]] += 1
    edges[last[keep] + 1] -= 1
    kept = np.where((data >= 9) & (data <= 13), 32, data).astype(np.uint8)[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    return len(first), int(len(first) - keep.sum()), kept.tobytes()[:-1]


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Every document without the passages that an earlier one has already.

    Returns one row per input row: ``doc_id, n_words, n_removed`` and ``kept``,
    the other words joined by single spaces (as bytes).  A word goes if it is in
    a window of ``window`` words that also occurs in a document with a smaller
    id.  Windows are judged on the input, not on what is left.

    Words are what white space separates; case and signs count.  Null, empty and
    short texts have no windows.  Rows without an id have no earlier document and
    are none.  Rows with equal ids aren't earlier than each other.  Very long
    texts are cut like others.  Other columns play no part, and an empty table
    gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                kept_words(text.as_py() or b"", np.array(starts.as_py() or [], np.int64), window)
                for text, starts in zip(batch["text"], batch["starts"], strict=True)
            ]
            n_words, n_removed, kept = zip(*found, strict=True) if found else ((), (), ())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                    "kept": pa.array(kept, pa.binary()),
                }
            )

    rows = in_small_batches(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    repeated = repeated_passages(rows.filter("doc_id is not null and text is not null"), window)
    marked = rows.withColumn("text_hash", F.xxhash64("text")).join(repeated.hint("merge"), ["doc_id", "text_hash"], "left")
    return marked.select("doc_id", "text", "starts").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept binary"
    )
