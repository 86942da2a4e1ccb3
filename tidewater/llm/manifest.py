"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree for each language, and the trees' roots are the
leaves of a last tree.  A row's proof lists the digests beside its way to the
root, so anyone with the root can check a single row.

Digests travel through a tree as messages in an order of node labels
(time-forward processing).  Upwards, each digest is a message to the parent;
nodes take theirs from a priority queue, smallest label first.  Downwards the
order is reversed: each parent sends its children what lies beside the way
above them.  A task holds the queue of one block of neighbouring leaves only.
Messages that leave a block go through a table that Spark sorts by label and
spills to disk, so neither a tree nor one of its levels has to fit anywhere.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored

#: Children of a node, and how many levels of a tree a task builds at once.
WIDTH = 8
LEVELS = 4
BLOCK = WIDTH**LEVELS

#: About how many leaves one task puts in order.
ORDERED_ROWS = 1_000_000

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PROOF = "array<struct<before:string,after:string>>"
PROOF_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each value after its size in bytes, ``-`` for a null."""

    def sized(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[sized(f) for f in fields]), 256)


def joined_digest(digests: list[str]) -> str:
    """SHA-256 of digests written one after the other."""
    return sha256("".join(digests).encode()).hexdigest()


def levels_above(nodes: int) -> int:
    """How many levels a tree over so many leaves has above them."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // WIDTH), levels + 1
    return levels


def children_by_node(leaves: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top digest of a block, and the digests of each node's children.

    A node's label is its level and its place there.  The queue holds messages
    ``(level, place, child, digest)`` and gives out the smallest first.
    """
    if not levels:
        return leaves[0], {}
    queue = [(1, i // WIDTH, i, digest) for i, digest in enumerate(leaves)]
    heapq.heapify(queue)
    children: dict[tuple[int, int], list[str]] = {}
    while True:
        level, place = label = queue[0][:2]
        inbox = []
        while queue and queue[0][:2] == label:
            inbox.append(heapq.heappop(queue)[3])
        children[label] = inbox
        digest = joined_digest(inbox)
        if level == levels:
            return digest, children
        heapq.heappush(queue, (level + 1, place // WIDTH, place, digest))


def leaf_proofs(children: dict[tuple[int, int], list[str]], levels: int, above: list, leaves: int) -> list[list]:
    """The proof of every leaf of a block, given that of the block's top.

    Nodes send in reversed order of labels, so each has its own proof before
    its children need theirs.
    """
    proofs = {(levels, 0): above}
    for level, place in sorted(children, reverse=True):
        own = proofs.pop((level, place))
        digests = children[level, place]
        for i in range(len(digests)):
            beside = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1 :])}
            proofs[level - 1, place * WIDTH + i] = [beside, *own]
    return [proofs[0, i] for i in range(leaves)]


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree`` and the tree's ``size``.

    Leaves ascend by ``key``, nulls first, then by ``digest``.  Each task sorts a
    range of all rows; a small table of what each range holds of each tree turns
    places in a range into places in a tree.
    """
    order = ["tree", "key", "digest", "row"]
    sorted_ranges = (
        leaves.withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange(1 + leaves.count() // ORDERED_ROWS, *order)
        .sortWithinPartitions(*order)
        .drop("row")
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("range", F.shiftright("at", 33))
    )
    in_order = stored(sorted_ranges, "ordered-leaves")
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    held = in_order.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    shifts = held.select(
        "tree",
        "range",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    found = in_order.join(shifts, ["tree", "range"])
    return found.withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def upward(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, then the nodes that are left after every ``LEVELS`` levels.

    ``leaves`` has the columns ``tree, key, digest`` and any others; the last
    table has one node for each tree.
    """

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        first = block.slice(0, 1).to_pylist()[0]
        levels = min(LEVELS, levels_above(first["size"]))
        digest, _ = children_by_node(block["digest"].to_pylist(), levels)
        size, place = -(-first["size"] // WIDTH**levels), first["place"] // BLOCK
        return pa.table({"tree": [first["tree"]], "size": [size], "place": [place], "digest": [digest]})

    passes = [stored(placed(leaves), "leaves")]
    while not passes[-1].filter("size > 1").isEmpty():
        blocks = passes[-1].select("tree", "size", "place", "digest").groupBy("tree", F.expr(f"place div {BLOCK}"))
        passes.append(stored(blocks.applyInArrow(top, "tree string, size long, place long, digest string"), "nodes"))
    return passes


def downward(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``upward`` with their ``subroot``, ``root`` and ``proof``.

    ``tops`` has these columns for the top of each ``tree``.
    """

    def deliver(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, sent = nodes.sort_by("place"), above.to_pylist()[0]
        levels = min(LEVELS, levels_above(nodes["size"][0].as_py()))
        _, children = children_by_node(nodes["digest"].to_pylist(), levels)
        proofs = leaf_proofs(children, levels, sent["proof"], len(nodes))
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([sent[name]] * len(nodes), pa.string()))
        return nodes.append_column("proof", pa.array(proofs, PROOF_TYPE))

    found = tops.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(passes[:-1] or passes):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = found.select("tree", "place", "subroot", "root", "proof").groupBy("tree", "place")
        below = nodes.groupBy("tree", F.expr(f"place div {BLOCK}"))
        found = below.cogroup(above).applyInArrow(deliver, f"{fields}, subroot string, root string, proof {PROOF}")
    return found


def manifest(docs: DataFrame, kept: dict[str, Column] | None = None) -> DataFrame:
    """A digest and a proof for every document, and the root of them all.

    Returns one row per input row: ``doc_id, leaf`` (the row's digest),
    ``subroot`` (of its language's tree), ``root``, ``proof`` (the digests before
    and after the way to the root, from the leaf upwards) and the ``kept``
    values, strings by name.

    Every field may be null.  Rows with a null ``doc_id`` come first in their
    language; rows that share one are ordered by their digests.  Equal rows have
    equal leaves but a proof each.  Very long texts are only hashed.  Other columns
    play no part.  An empty table has no root and gives no rows.
    """
    kept = kept or {}
    # The null language sorts before all others, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"),
        F.col("doc_id").cast("long").alias("key"),
        row_digest([F.col(f) for f in FIELDS]).alias("digest"),
        *[value.alias(f"kept_{name}") for name, value in kept.items()],
    )
    trees = upward(stored(leaves, "digests"))
    forest = upward(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"))
    no_proof = F.array().cast(PROOF).alias("proof")
    root = forest[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), no_proof)
    tops = downward(forest, root).select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return downward(trees, tops).select(
        F.col("key").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
        *[F.col(f"kept_{name}").alias(name) for name in kept],
    )


def beside(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf upwards."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def with_lower_case_letters(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, UPPER, LOWER)
