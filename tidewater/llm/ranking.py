"""Ranked search for words: the best documents for every query, by BM25.

``index_terms`` cuts the documents into shards and lists, for each term of a
shard, the documents that hold it.  Lists are compressed in blocks, and each
block knows the highest part of a score that it can give (Block-Max).

``search`` answers blocks of queries in every shard.  A query's lists are
ordered by what they can add to a score (MaxScore).  Once ten documents are
found, those lists that together can't reach the tenth score are no longer
read for new documents.  They are only asked about documents that others found,
and only if the block in question could still lift them high enough.  The
shards' best documents are then merged.

Scores are whole numbers.  With ``N`` documents that have terms, ``L`` terms in
all, ``n`` in one document, ``tf`` times the term and ``df`` documents with it::

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    share  = 1000000000 * tf div (1000 * tf + 8 * (10 + 90 * n * N div L))
    score  = sum of weight * share over the query's different terms
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import in_small_batches, stored
from tidewater.session import shuffle_partitions

#: Terms consist of letters, digits and everything beyond ASCII.  The pattern lists all
#: other characters one by one: Java looks those up at once, but tries range after range.
TERM = "[^" + "".join(f"\\x{b:02X}" for b in range(128) if not chr(b).isalnum()) + "]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: For each byte, what it becomes: small letters, and spaces between terms.
BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: A shard is full with so many documents or words.
SHARD_DOCS = 1 << 16
SHARD_WORDS = 4_000_000

#: Documents in a block of a list, bytes of text split at once, queries answered together.
BLOCK = 128
PIECE = 1 << 22
QUERIES = 500

INDEX = (
    "shard long, term binary, df long, best long, last array<int>, tops array<long>, "
    "ends array<int>, postings binary, doc_ids array<long>"
)
SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("term", pa.binary()),
        ("df", pa.int64()),
        ("best", pa.int64()),
        ("last", pa.list_(pa.int32())),
        ("tops", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int32())),
        ("postings", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
    ]
)


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as few bytes as each needs, seven bits a byte, and where each ends."""
    size = 1 + sum((values >> (7 * i) > 0).astype(np.int64) for i in range(1, 9))
    ends = np.cumsum(size)
    data = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(size.max(initial=0)):
        has = size > i
        more = (size[has] > i + 1).astype(np.int64) << 7
        data[ends[has] - size[has] + i] = (values[has] >> (7 * i) & 127) | more
    return data, ends


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers in ``packed`` bytes."""
    last = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], last[:-1] + 1])
    within = np.arange(len(data)) - np.repeat(starts, last - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * within), starts)


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece."""
    at = 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and BYTES[text[end]] != 32:
            end += 1
        yield text[at:end].translate(BYTES).split()
        at = end


class Shard:
    """Documents that are indexed together."""

    def __init__(self, docs: int, terms: int):
        self.docs, self.terms = docs, terms
        self.clear()

    def clear(self) -> None:
        self.vocabulary: defaultdict[bytes, int] = defaultdict()
        self.vocabulary.default_factory = self.vocabulary.__len__
        self.ids: list[int] = []
        self.sizes: list[int] = []
        self.found: list[np.ndarray] = []  # term and document as one number
        self.words = 0

    def add(self, doc_id: int, text: bytes) -> None:
        number, size = len(self.ids), 0
        for words in words_of(text):
            terms = np.fromiter(map(self.vocabulary.__getitem__, words), np.int64, len(words))
            self.found.append(terms * SHARD_DOCS + number)
            size += len(words)
        self.ids.append(doc_id)
        self.sizes.append(size)
        self.words += size

    def full(self) -> bool:
        return len(self.ids) == SHARD_DOCS or self.words >= SHARD_WORDS

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        """A row for each term's list, and one with the documents' ids."""
        if not self.words:
            return
        keys, tf = np.unique(np.concatenate(self.found), return_counts=True)
        term, doc = keys // SHARD_DOCS, keys % SHARD_DOCS
        length = 10 + 90 * np.array(self.sizes)[doc] * self.docs // self.terms
        share = 1_000_000_000 * tf // (1000 * tf + 8 * length)

        lists = np.flatnonzero(np.diff(term, prepend=-1))
        df = np.diff(lists, append=len(term))
        first = (np.arange(len(term)) - np.repeat(lists, df)) % BLOCK == 0
        blocks = np.flatnonzero(first)
        gaps = np.where(first, doc, np.diff(doc, prepend=0))
        data, ends = packed(np.stack([gaps, tf], 1).ravel())
        ends = np.concatenate([[0], ends[1::2]])  # where each posting starts, and the end
        block_ends = np.append(blocks[1:], len(term))
        in_list = term[blocks]
        offsets = pa.array(np.searchsorted(in_list, np.arange(len(lists) + 1)), pa.int32())
        list_bytes = ends[np.append(lists, len(term))]

        n = len(lists)
        columns = [
            pa.array(np.full(n, shard)),
            pa.array(list(self.vocabulary), pa.binary()),
            pa.array(df, pa.int64()),
            pa.array(np.maximum.reduceat(share, lists), pa.int64()),
            pa.ListArray.from_arrays(offsets, pa.array(doc[block_ends - 1], pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(np.maximum.reduceat(share, blocks), pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(ends[block_ends] - list_bytes[in_list], pa.int32())),
            pa.Array.from_buffers(
                pa.binary(), n, [None, pa.py_buffer(list_bytes.astype(np.int32)), pa.py_buffer(data)]
            ),
            pa.nulls(n, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, schema=SCHEMA)
        # The documents' lengths follow their ids, so postings need not repeat them.
        own = self.ids + (10 + 90 * np.array(self.sizes) * self.docs // self.terms).tolist()
        yield pa.RecordBatch.from_pylist([{"shard": shard, "doc_ids": own}], schema=SCHEMA)


def collection_size(docs: DataFrame) -> tuple[int, int]:
    """How many documents have terms, and how many terms they have."""
    n = F.regexp_count("text", F.lit(TERM))
    row = docs.select(n.alias("n")).filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    return row[0], row[1] or 0


def index_terms(docs: DataFrame, size: tuple[int, int]) -> DataFrame:
    """The lists of all terms of ``docs``, whose ``collection_size`` is ``size``.

    One row for each shard and term: ``df``, the highest ``best`` share of a
    score, and for each block of the list its ``last`` document, its highest
    share (``tops``) and where its bytes end (``ends``).  A row without a term
    holds the ids of the shard's documents, then their lengths.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = Shard(*size), TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                shard.add(doc_id, text.as_py())
                if shard.full():
                    yield from shard.rows(number)
                    shard.clear()
                    number += 1
        yield from shard.rows(number)

    rows = docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    return in_small_batches(rows).mapInArrow(build, INDEX)


class Postings:
    """One term's list in a shard, read block by block."""

    def __init__(self, row: dict, lengths: np.ndarray):
        self.weight, self.bound = row["weight"], row["weight"] * row["best"]
        self.last, self.tops = np.array(row["last"]), row["weight"] * np.array(row["tops"])
        self.ends = np.array([0, *row["ends"]])
        self.data, self.lengths = np.frombuffer(row["postings"], np.uint8), lengths

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in ``blocks``, ascending, and what the term adds to their scores."""
        if not len(blocks):
            return blocks, blocks
        spans = [self.data[self.ends[b] : self.ends[b + 1]] for b in blocks.tolist()]
        gaps, tf = unpacked(np.concatenate(spans)).reshape(-1, 2).T
        # All blocks but a list's last are full, so each starts at a multiple.
        reach = np.cumsum(gaps)
        before = (reach - gaps)[::BLOCK]
        docs = reach - np.repeat(before, BLOCK)[: len(reach)]
        return docs, self.weight * (1_000_000_000 * tf // (1000 * tf + 8 * self.lengths[docs]))


def best_documents(lists: list[Postings], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of a shard with the highest scores, as ids and scores."""
    lists = sorted(lists, key=lambda p: p.bound)
    reach = np.cumsum([0] + [p.bound for p in lists])  # what the lists before each can add together
    top_ids, top_scores, needed = np.empty(0, np.int64), np.empty(0, np.int64), 1
    start, width = 0, 512
    while start < len(ids):
        essential = int(np.searchsorted(reach[1:], needed))
        if essential == len(lists):
            break
        end = min(start + width, len(ids))
        scores = np.zeros(end - start, np.int64)
        for postings in lists[essential:]:
            first, last = np.searchsorted(postings.last, [start, end - 1])
            docs, added = postings.read(np.arange(first, min(last + 1, len(postings.last))))
            inside = (docs >= start) & (docs < end)
            scores[docs[inside] - start] += added[inside]
        found = np.flatnonzero(scores)
        for i in range(essential - 1, -1, -1):
            postings, found = lists[i], found[scores[found] + reach[i + 1] >= needed]
            block = np.searchsorted(postings.last, found + start)
            tops = np.append(postings.tops, 0)[block]
            hopeful = scores[found] + tops + reach[i] >= needed
            found, block = found[hopeful], block[hopeful]
            docs, added = postings.read(np.unique(block[block < len(postings.last)]))
            if len(docs):
                at = np.minimum(np.searchsorted(docs, found + start), len(docs) - 1)
                scores[found] += np.where(docs[at] == found + start, added[at], 0)
        found = found[scores[found] >= needed]
        top_ids = np.concatenate([top_ids, ids[found + start]])
        top_scores = np.concatenate([top_scores, scores[found]])
        order = np.lexsort([top_ids, -top_scores])[:k]
        top_ids, top_scores = top_ids[order], top_scores[order]
        if len(order) == k:
            needed = max(needed, int(top_scores[-1]))
        start, width = end, 2 * width
    return top_ids, top_scores


def search(index: DataFrame, queries: DataFrame, docs: int, k: int = 10) -> DataFrame:
    """The ``k`` best documents of an index for each item: ``item_id, rank, doc_id, score``.

    ``queries`` has the columns ``item_id, text``; ``docs`` is how many indexed
    documents have terms.
    """

    def answer(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        own = np.array(next(r["doc_ids"] for r in rows if r["doc_ids"] is not None))
        ids, lengths = own[: len(own) // 2], own[len(own) // 2 :]
        lists = defaultdict(list)
        for row in rows:
            if row["doc_ids"] is None:
                postings = Postings(row, lengths)
                for item in row["items"]:
                    lists[item].append(postings)
        found = [(item, *best_documents(own_lists, ids, k)) for item, own_lists in lists.items()]
        return pa.table(
            {
                "item_id": pa.array([item for item, docs, _ in found for _ in docs], pa.int64()),
                "doc_id": pa.array([d for _, docs, _ in found for d in docs.tolist()], pa.int64()),
                "score": pa.array([s for _, _, scores in found for s in scores.tolist()], pa.int64()),
            }
        )

    terms = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    terms = F.explode(terms.cast("array<binary>")).alias("term")
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), terms)
    asked = stored(asked.distinct(), "query-terms")
    parts = 1 + asked.select("item_id").distinct().count() // QUERIES
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part")
    # Terms of the queries only: one row for each, however many documents there are.
    df = index.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2 * docs + 2) / (2 * F.col("df") + 1))).cast("long").alias("weight")
    # A null item is an item too, which collect_list alone would leave out.
    items = F.collect_list(F.struct("item_id"))["item_id"].alias("items")
    wanted = asked.groupBy("term", part).agg(items).join(df.select("term", weight), "term")
    fields = ["shard", "part", "weight", "items", "best", "last", "tops", "ends", "postings", "doc_ids"]
    lists = index.join(wanted, "term").select(*fields)
    shards = index.filter("term is null").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    empty = {"weight": F.lit(None).cast("long"), "items": F.lit(None).cast("array<long>")}
    together = lists.unionByName(shards.withColumns(empty).select(*fields))
    # A fixed number of tasks: lists are small for the work that they cause, so
    # Spark would put many shards into one.
    spread = together.repartition(shuffle_partitions(index.sparkSession), "shard", "part")
    best = spread.groupBy("shard", "part").applyInArrow(answer, "item_id long, doc_id long, score long")
    highest = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(highest)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score"
    )


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    Equal scores rank by ascending id.  An item gets fewer rows if fewer
    documents share a term with it, and none if it has no terms.  Rows with the
    same ``item_id`` (null is one too) are one item with the terms of all.
    Documents without an id or text take no part; repeated rows are documents of
    their own.  Very long texts are split piece by piece.  Other columns play no
    part, and empty tables give no rows.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    size = collection_size(docs)
    return search(stored(index_terms(docs, size), "terms"), queries, size[0], k)
