"""Ranked search against scores computed document by document."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import tidewater.llm.ranking as module
from tidewater.llm.ranking import packed, rank_documents, unpacked

DOCS = "doc_id long, text string, score string, rank int"
ITEMS = "item_id long, text string, doc_id int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k=10):
    """Scores of all documents by the formula, one after the other."""
    counts = [(i, Counter(terms(text))) for i, text, *_ in docs if i is not None]
    df = Counter(t for _, c in counts for t in c)
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    asked, found = defaultdict(set), set()
    for item, text, *_ in items:
        asked[item].update(terms(text))
    for item, own in asked.items():
        scores = []
        for i, c in counts:
            length = 10 + 90 * c.total() * n_docs // n_terms
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in own & c.keys()}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, w in weights.items())
            scores += [(-score, i)] if score > 0 else []
        found |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize(("block", "shard_words"), [(128, 4_000_000), (2, 3000)])
def test_equals_scoring_every_document(spark, monkeypatch, block, shard_words):
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(module, "QUERIES", 4)
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(400)] + ["É", "日本語", "X-ray", "don't"])
    chance = 1 / np.arange(1, len(words) + 1)

    def text(size):
        return " ".join(rng.choice(words, size, p=chance / chance.sum()))

    docs = [(i, text(int(rng.integers(1, 60))), "clash", 1) for i in range(1500)]
    docs += [(i, docs[3][1], "", 0) for i in range(2000, 2030)]  # ties
    docs += [(3000, None, "", 0), (3001, "", "", 0), (3002, " .,- ", "", 0), (None, text(9), "", 0)]
    docs += [(3003, text(20_000), "", 0), (3004, "W1 É é", "", 0)]
    items = [(i, text(12), 0) for i in range(9)]
    items += [(9, docs[3][1], 0), (10, None, 0), (11, "", 0), (12, "nowhere", 0), (None, "w7 É", 0), (0, "w99", 0)]
    got = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert {tuple(r) for r in got.collect()} == expected(docs, items)


def test_terms_are_counted_character_by_character(spark):
    """All of ASCII, letters beyond it, and rows without text, without terms or that come twice."""
    texts = [*map(chr, range(128)), "".join(map(chr, range(1, 256))), "É日本 𝒳-ray", "a b", "a b", "", " .\n", None]
    rows = spark.createDataFrame([(i % 9, text) for i, text in enumerate(texts)], "doc_id long, text string")
    sizes = [len(terms(text)) for text in texts]
    assert module.collection_size(rows) == (sum(n > 0 for n in sizes), sum(sizes))
    assert module.collection_size(rows.limit(0)) == (0, 0)
    # Java looks up listed characters in a table, but not ranges of them.
    assert re.fullmatch(r"\[\^(\\x[0-7][0-9A-F])+\]\+", module.TERM)


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(module, "PIECE", 7)
    text = "Aaaa bb, cccccccccccccccccc dd é-é".encode()
    assert [w for piece in module.words_of(text) for w in piece] == [t.encode() for t in terms(text.decode())]


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 300, 2**21, 2**40])
    assert unpacked(packed(values)[0]).tolist() == values.tolist()


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a", "", 0)], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
