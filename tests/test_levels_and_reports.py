"""Jobs over levels and reports, against loops over small made-up rows."""

import math

from pyspark.sql import functions as F

from tidewater import session
from tidewater.operators.joins import hot_keys
from tidewater.plans.joins import join_sides
from tidewater.plans.kafka import KAFKA_ORDER, MESSAGE_SCHEMA, retry_filter_job
from tidewater.plans.levels import compared_readings
from tidewater.plans.reports import index_words, text_search_index
from tidewater.sinks.kafka import with_record_id
from tidewater.sources.kafka import once_by_id
from tidewater.streaming.runner import drain, start_to_files
from test_live import NOON, dt


def test_readings_beside_the_latest_of_kafka(spark):
    low = -(2**63)
    lines = [(1, "a", 100), (2, "a", 161), (3, "a", 40), (4, "b", 100), (5, "a", 100), (6, "a", low), (7, "", 5)]
    records = [("a", 100, 5, 1), ("a", 100, 6, 0), ("a", 99, 7, 9), ("a", 2**62, 1, 1), ("", 5, 3, 1)]
    collected = spark.createDataFrame([(*r, 10) for r in lines], "line_id long, id string, ts long, vc int")
    came = [(i, ts, vc, NOON + dt.timedelta(seconds=at), "t", 0, n) for n, (i, ts, vc, at) in enumerate(records)]
    schema = "id string, ts long, vc int, timestamp timestamp, topic string, partition int, offset long"
    found = compared_readings(collected, spark.createDataFrame(came, schema)).collect()
    assert {r.line_id: (r.kafka_ts, r.kafka_vc, r["diff"]) for r in found} == {
        1: (100, 5, 5), 5: (100, 5, 5), 7: (5, 3, 7), **{i: (None, None, None) for i in (2, 3, 4, 6)},
    }


def test_words_are_weighed_by_how_few_files_hold_them(spark):
    lines = [("a", 1, "x y x"), ("a", 1, "x y x"), ("a", 2, " y"), ("b", 3, "y"), ("c", 1, "  ")]
    found = index_words(spark.createDataFrame(lines, "path string, line_no int, value string")).collect()
    assert {(r.path, r.word): (r.cnt, r.first_line, r.files, round(r.weight, 9)) for r in found} == {
        ("a", "x"): (2, 1, 1, round(2 * math.log(3), 9)),
        ("a", "y"): (2, 1, 2, round(2 * math.log(1.5), 9)),
        ("b", "y"): (1, 3, 2, round(math.log(1.5), 9)),
    }


def test_words_of_files_are_counted_once_for_the_index(spark, capsys):
    """Also with repeated lines, and lines without a path or text."""
    lines = [("a", 1, "x x"), ("a", 1, "x x"), (None, 1, "x"), (None, None, "x"), ("b", None, None), ("b", None, "y")]
    found = index_words(spark.createDataFrame(lines, "path string, line_no int, value string"))
    assert {(r.path, r.word, r.cnt, r.first_line, r.files) for r in found.collect()} == {
        ("a", "x", 2, 1, 2), (None, "x", 2, 1, 2), ("b", "y", 1, None, 1),
    }
    found.explain()
    assert "posexplode" not in capsys.readouterr().out


def test_the_index_is_written_in_more_parts_for_more_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "PART_BYTES", 100)
    lines = [(i, f"f{i}", 1, f"w{i} flow " * 5) for i in range(40)]
    spark.createDataFrame(lines, "line_id long, path string, line_no int, value string").write.parquet(f"{tmp_path}/text_lines.parquet")
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled"]
    before = [spark.conf.get(key) for key in keys]
    try:
        for key, value in zip(keys, ["2", "false"], strict=True):
            spark.conf.set(key, value)
        found = text_search_index(spark, str(tmp_path))
        assert found.count() == 80 and len(found.inputFiles()) > 2
        assert spark.conf.get(keys[0]) == "2"
    finally:
        for key, value in zip(keys, before, strict=True):
            spark.conf.set(key, value)


def test_messages_sent_again_pass_once(spark, tmp_path):
    """Also when the first and the second came in different runs."""
    minutes = [0, 5, 14, 25, 25, 26, 27, 28, 40]
    messages = [(b"k", b"v")] * 4 + [(None, b"v"), (b"", b"v"), (None, None), (None, None), (b"k", b"v")]
    rows = [("t", 0, i, NOON + dt.timedelta(minutes=m), *kv) for i, (m, kv) in enumerate(zip(minutes, messages, strict=True))]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in (rows[:1], rows[1:5], rows[5:]):
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
        drain(retry_filter_job(stream, out, str(tmp_path / "ckpt"), trigger=None))
    # The third is a retry of the second, which is one itself; the fourth comes too late for that.
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [0, 3, 4, 5, 6, 7, 8]
    assert KAFKA_ORDER[0] == "timestamp"


def test_a_batch_that_is_published_twice_reads_back_once(spark, tmp_path):
    schema = "topic string, partition int, offset long, timestamp timestamp, line_id long, value binary"
    rows = [("t", 0, i, NOON + dt.timedelta(seconds=i), i % 5, b"same") for i in range(10)]
    records = with_record_id(spark.createDataFrame(rows, schema), F.col("line_id")).drop("line_id")
    source = str(tmp_path / "in")
    records.filter("offset < 5").coalesce(1).write.parquet(source)
    stream = once_by_id(spark.readStream.schema(records.schema).parquet(source))
    job = (str(tmp_path / "out"), str(tmp_path / "ckpt"))
    drain(start_to_files(stream, *job))
    records.filter("offset >= 5").coalesce(1).write.mode("append").parquet(source)  # sent again after a failure
    drain(start_to_files(stream, *job))
    assert spark.read.parquet(job[0]).count() == 5
    assert once_by_id(records).count() == 5


def test_only_hot_keys_are_split(spark):
    left = spark.range(3000).select(F.col("id").alias("seq"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).cast("int").alias("k"), F.lit("l").alias("left_label"))
    right = spark.range(20).select(F.col("id").alias("seq"), (F.col("id") % 10).cast("int").alias("k"), F.lit("r").alias("right_label"), F.lit(1).alias("n"))
    assert hot_keys(left, "k", 0.1) == [7]
    assert hot_keys(left.limit(0), "k") == []
    split, plain = join_sides(left, right, [7]), join_sides(left, right)
    assert split.exceptAll(plain).isEmpty() and split.count() == plain.count()
