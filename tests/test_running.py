import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.running import (
    final_per_key,
    keyed_row_number,
    keyed_running,
    running_reduce,
    running_sum,
)
from tidewater.operators.words import common_words, running_word_counts, tokenize, word_counts

READINGS = "seq long, id string, ts long, vc int"


def _readings(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], READINGS)


def test_running_sum_keeps_first_ts(spark):
    df = _readings(spark, [("s1", 1, 1), ("s1", 2, 55), ("s3", 3, 3), ("s4", 4, 4)])
    got = sorted(tuple(r) for r in running_sum(df, "id", "seq", "vc", carry_first=("ts",)).select("seq", "id", "ts", "vc").collect())
    assert got == [(0, "s1", 1, 1), (1, "s1", 1, 56), (2, "s3", 3, 3), (3, "s4", 4, 4)]


def test_final_sum(spark):
    df = _readings(spark, [("s1", 1, 1), ("s1", 2, 55), ("s3", 3, 3), ("s4", 4, 4), (None, 5, 5)])
    got = sorted(tuple(r) for r in final_per_key(df, "id", "seq", "vc", carry_first=("ts",)).select("id", "ts", "vc").collect())
    assert got == [("s1", 1, 56), ("s3", 3, 3), ("s4", 4, 4)]


def test_sums_do_not_wrap_and_nulls_add_nothing(spark):
    df = _readings(spark, [("a", None, None), ("a", 7, 2147483647), ("a", 8, 1), ("a", 9, None)])
    got = [tuple(r) for r in running_reduce(df, "id", "seq", {"ts": "first", "vc": "sum"}).orderBy("seq").select("ts", "vc").collect()]
    assert got == [(None, None), (None, 2147483647), (None, 2147483648), (None, 2147483648)]


def _brute(rows):
    """Per-key running values computed row by row, in order."""
    state, out = {}, {}
    for order, key, value in sorted(rows, key=lambda r: r[0]):
        s = state.setdefault(key, {"sum": None, "count": 0, "max": None, "first": value, "seen": False})
        if value is not None:
            s["sum"] = value if s["sum"] is None else s["sum"] + value
            s["count"] += 1
            s["max"] = value if s["max"] is None else max(s["max"], value)
        out[order] = (s["sum"], s["count"], s["max"], s["first"])
    return out


@settings(max_examples=15, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50))),
        min_size=1,
        max_size=60,
    ),
    buckets=st.integers(1, 7),
)
def test_keyed_running_equals_row_by_row(spark, rows, buckets):
    orders = random.Random(len(rows)).sample(range(10_000), len(rows))
    data = [(o, k, v) for o, (k, v) in zip(orders, rows)]
    df = spark.createDataFrame(data, "o long, k string, v int")
    got = keyed_running(
        df, ["k"], ["o"],
        {"s": ("sum", F.col("v").cast("bigint")), "c": ("count", F.col("v")),
         "m": ("max", F.col("v")), "f": ("first", F.col("v"))},
        n_buckets=buckets,
    ).collect()
    want = _brute(data)
    assert {r.o: (r.s, r.c, r.m, r.f) for r in got} == want


def test_global_running_max_before_each_row(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate([1, 12, 5, 13, 6, 7, 23])], "o long, ts long")
    got = keyed_running(df, [], ["o"], {"m": ("max", F.col("ts"))}, include_current=False, n_buckets=3)
    assert [r.m for r in got.orderBy("o").collect()] == [None, 1, 12, 12, 13, 13, 13]


def test_row_numbers_of_hot_key_across_buckets(spark):
    df = spark.range(0, 500).select(F.col("id").alias("o"), F.when(F.col("id") % 10 < 8, "hot").otherwise("cold").alias("k"))
    got = keyed_row_number(df, ["k"], ["o"], n_buckets=16).collect()
    for key in ("hot", "cold"):
        rows = sorted((r.o, r.rn) for r in got if r.k == key)
        assert [rn for _, rn in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("hot", [None, [], ["hot"], ["hot", "cold", "absent"]])
def test_only_keys_that_are_listed_as_hot_are_split(spark, hot):
    """Rows without a key are left out, those without an order come first."""
    keys = ["hot"] * 4 + ["cold"]
    rows = [(i, keys[i % 5]) for i in range(200)] + [(None, "hot"), (None, "cold"), (3, None)]
    df = spark.createDataFrame(rows, "o long, k string")
    got = keyed_row_number(df, ["k"], ["o"], n_buckets=16, hot=hot)
    # A row without an order is the first of its key, and counts for all that follow.
    expected = {(o, k, 1 + sum(other == k for _, other in rows[: o + 1])) for o, k in rows[:200]}
    expected |= {(None, "hot", 1), (None, "cold", 1)}
    assert {(r.o, r.k, r.rn) for r in got.collect()} == expected


def test_hot_keys_are_refused_where_all_keys_need_totals(spark):
    df = spark.createDataFrame([(1, "a")], "o long, k string")
    with pytest.raises(ValueError, match="hot keys"):
        keyed_running(df, ["k"], ["o"], {"f": ("first", F.col("o"))}, hot=["a"])


def test_rare_words_are_counted_whole(spark):
    """Only totals of common words are shuffled, and repeated or empty words count like others."""
    texts = ["flow flow", "", None, " flow", *(f"flow w{i}" for i in range(600))]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(texts)], "line_id long, value string")
    tokens = tokenize(lines, "value", keep=("line_id",))
    assert common_words(tokens, 10) == ["flow"]
    assert common_words(tokens.limit(0), 10) == []
    counted, seen = running_word_counts(tokens), Counter()
    expected = set()
    for r in sorted(tokens.collect()):
        seen[r.word] += 1
        expected.add((r.line_id, r.pos, r.word, seen[r.word]))
    assert {(r.line_id, r.pos, r.word, r.cnt) for r in counted.collect()} == expected
    assert " IN (flow)" in counted._jdf.queryExecution().analyzed().toString()


def test_word_counts_on_text_file(spark):
    lines = ["hello rain", "hello river", "hello lake", "hello tide", "hello c"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    tokens = tokenize(df, "value", keep=("line_id",))
    assert tokens.count() == 10
    counts = {r.word: r.cnt for r in word_counts(tokens).collect()}
    assert counts == {"hello": 5, "rain": 1, "river": 1, "lake": 1, "tide": 1, "c": 1}
    running = sorted((r.word, r.cnt) for r in running_word_counts(tokens).collect())
    assert [c for w, c in running if w == "hello"] == [1, 2, 3, 4, 5]
    assert len(running) == 10
