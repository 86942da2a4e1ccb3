"""The manifest against a tree built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import tidewater.llm.manifest as module
from tidewater.llm.manifest import FIELDS, folded, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, proof int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    fields = [row[f] for f in FIELDS]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def tree(nodes):
    """The root over ``nodes`` and the digests beside each one's way to it."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                beside = ("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1]))
                for member in members[i]:
                    proofs[member].append(beside)
        nodes = [digest("".join(nodes[run[0] : run[-1] + 1])) for run in runs]
        members = [[m for i in run for m in members[i]] for run in runs]
    return nodes[0], proofs


def expected(rows):
    languages = defaultdict(list)
    for row in rows:
        languages[row["lang"]].append(row)
    order = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = []
    for lang in order:
        own = sorted((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)) for r in languages[lang])
        built.append((own, *tree([x for *_, x in own])))
    root, above = tree([subroot for _, subroot, _ in built])
    return [
        (i if known else None, x, subroot, root, tuple(proof + upper))
        for (own, subroot, proofs), upper in zip(built, above, strict=True)
        for (known, i, x), proof in zip(own, proofs, strict=True)
    ]


@pytest.mark.parametrize("levels", [1, 4])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    """Odd rows: nulls, repeats, a language of one, ids beyond the precision of doubles."""
    monkeypatch.setattr(module, "LEVELS", levels)
    monkeypatch.setattr(module, "BLOCK", 8**levels)
    monkeypatch.setattr(module, "ORDERED_ROWS", 40)
    rows = [(2**60 - i, "s", "en", i, f"Text {i}", "x", 1) for i in range(150)]
    rows += [(i, None, None, None, None, None, None) for i in range(9)]
    rows += [(7, "é", "", 1, "x" * 100_000, "", 0), (None, "s", "en", 1, "a", "", 0), (5, "s", "en", 1, "b", "", 0)]
    rows += [(5, "s", "en", 1, "b", "", 0)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    got = [
        (r.doc_id, r.leaf, r.subroot, r.root, tuple((p.before, p.after) for p in r.proof))
        for r in manifest(docs).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected([r.asDict() for r in docs.collect()]), key=repr)


def test_proofs_lead_to_the_root_only_from_their_own_leaf(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, f"t{i}", "", 0) for i in range(20)], SCHEMA)
    found = manifest(docs, {"other": F.sha2("text", 256)})
    checked = found.select(
        (folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("own"),
        (folded(F.col("other"), F.col("proof")) == F.col("root")).alias("other"),
    )
    assert {tuple(r) for r in checked.collect()} == {(True, False)}


def test_a_single_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "t", "", 0)], SCHEMA)
    row = manifest(docs).first()
    assert (row.leaf, row.proof) == (row.root, []) and row.leaf == row.subroot


def test_an_empty_table_has_no_rows(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
