"""Repeated passages against a search through all windows in order of ids."""

import re

import numpy as np
import pytest

import tidewater.llm.repeats as module
from tidewater.llm.repeats import NO_DOC, PassageIndex, WaveletMatrix, without_repeats

SCHEMA = "doc_id long, text string, starts int, anchor string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    """For each row, its words, how many go, and the rest."""
    first, found = {}, []
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = WORD.findall(text or "")
        gone = np.zeros(len(words), bool)
        for s in range(len(words) - window + 1):
            own = tuple(words[s : s + window])
            if i is not None and first.setdefault(own, i) < i:
                gone[s : s + window] = True
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        found.append((i, len(words), int(gone.sum()), kept))
    return sorted(found, key=repr)


@pytest.mark.parametrize(("busy", "shard_words", "window"), [(50_000, 1_000_000, 13), (5, 400, 13), (3, 1000, 4)])
def test_equals_a_search_in_order(spark, monkeypatch, busy, shard_words, window):
    """Busy anchors and many shards lose no window."""
    monkeypatch.setattr(module, "BUSY", busy)
    monkeypatch.setattr(module, "SAMPLE", 1.0)
    monkeypatch.setattr(module, "SHARD_WORDS", shard_words)
    rng = np.random.default_rng(7)
    pool = [f"w{i}" for i in range(300)] + ["É", "日本", "W1", "w1,"]
    passages = [" ".join(rng.choice(pool, int(n))) for n in rng.integers(10, 60, 12)]

    def text():
        parts = [" ".join(rng.choice(pool, int(rng.integers(0, 40)))) for _ in range(4)]
        return "\t\n".join([parts[0], passages[int(rng.integers(12))], parts[1], passages[0], *parts[2:]])

    rows = [(i * 3, text(), 1, "clash") for i in range(120)]
    rows += [(1000 + i, rows[5][1], 1, "") for i in range(10)]  # copies
    rows += [(4, "a " * 500, 0, ""), (5, "a " * 40 + "b " * 40, 0, ""), (2000, " ".join(passages * 30), 0, "")]
    rows += [(6, None, 0, ""), (7, "", 0, ""), (8, " \r\n", 0, ""), (9, "one", 0, ""), (None, passages[0], 0, "")]
    rows += [(3000, passages[1], 0, ""), (3000, passages[1], 0, ""), (3000, "x " + passages[2], 0, "")]
    found = without_repeats(spark.createDataFrame(rows, SCHEMA), window)
    got = [(r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in found.collect()]
    assert sorted(got, key=repr) == expected(rows, window)


def test_matching_statistics_equal_a_plain_search():
    rng = np.random.default_rng(2)
    passages = [rng.integers(1, 4, int(n)) for n in rng.integers(1, 30, 40)]
    docs = rng.integers(0, 1000, 40)
    stream = np.concatenate([rng.integers(1, 6, 300), passages[3]])
    length, earliest = PassageIndex(passages, docs).matches(stream, np.arange(len(stream)), 5)
    plain = ["".join(map(str, p)) for p in passages]
    text = "".join(map(str, stream))
    for i in range(len(stream)):
        longest = max(k for k in range(6) if i + k <= len(text) and any(text[i : i + k] in p for p in plain))
        holders = [d for d, p in zip(docs, plain, strict=True) if longest == 5 and text[i : i + 5] in p]
        assert (length[i], earliest[i]) == (longest, min(holders, default=NO_DOC))


def test_counts_in_a_wavelet_matrix():
    numbers = np.random.default_rng(1).integers(0, 37, 1000)
    tree = WaveletMatrix(numbers)
    for number in (0, 5, 36):
        for before in (0, 1, 64, 999, 1000):
            assert tree.count(np.array([number]), np.array([before]))[0] == (numbers[:before] == number).sum()


def test_an_empty_table_has_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
