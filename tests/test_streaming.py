"""Streaming operators: results equal the batch operators for any split into
micro-batches, and a stop and restart neither loses nor repeats rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tidewater.operators.running import running_sum
from tidewater.operators.windows import count_windows
from tidewater.plans.joins import join_sides
from tidewater.plans.streams import (
    latest_window_counts,
    line_ingest_job,
    read_readings,
    read_word_counts,
    sensor_ingest_job,
    window_counts_upsert_job,
    word_count_stream_job,
)
from tidewater.streaming.runner import drain, start_to_files

READINGS = pa.schema([("seq", pa.int64()), ("id", pa.string()), ("ts", pa.int64()), ("vc", pa.int32())])


def _readings_rows():
    ids = ["hot", "a", "hot", "b", None, "hot", "a", "hot", "hot", "b", "hot", "a"]
    rows = []
    for i, k in enumerate(ids * 3):
        vc = None if i % 7 == 3 else (2147483647 if i == 5 else i - 4)
        rows.append((i, k, None if i == 1 else 100 + i, vc))
    return rows


def _write_slices(folder, rows, schema, sizes):
    os.makedirs(folder, exist_ok=True)
    start = 0
    for n, size in enumerate(sizes):
        chunk = rows[start:start + size]
        start += size
        cols = list(zip(*chunk)) if chunk else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, cols)})
        path = os.path.join(folder, f"part-{n:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    return start


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_join_emits_each_pair_once(spark, tmp_path):
    left_rows = [(0, 1, "a1"), (2, 1, "a2"), (4, 2, "b"), (6, None, "n"), (8, 3, "c")]
    right_rows = [(1, 1, "aa1", 1), (3, 2, "bb", 1), (5, 1, "aa2", 2), (7, 3, "cc", 1), (9, None, "nn", 1)]
    ls = pa.schema([("seq", pa.int64()), ("k", pa.int32()), ("left_label", pa.string())])
    rs = pa.schema([("seq", pa.int64()), ("k", pa.int32()), ("right_label", pa.string()), ("n", pa.int32())])
    _write_slices(str(tmp_path / "l"), left_rows, ls, [2, 3])
    _write_slices(str(tmp_path / "r"), right_rows, rs, [1, 4])
    left = _stream(spark, str(tmp_path / "l"), "seq long, k int, left_label string")
    right = _stream(spark, str(tmp_path / "r"), "seq long, k int, right_label string, n int")
    drain(start_to_files(join_sides(left, right), str(tmp_path / "out"), str(tmp_path / "ckpt")))
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == sorted([
        (1, 0, "a1", 1, "aa1", 1), (1, 0, "a1", 5, "aa2", 2), (1, 2, "a2", 1, "aa1", 1),
        (1, 2, "a2", 5, "aa2", 2), (2, 4, "b", 3, "bb", 1), (3, 8, "c", 7, "cc", 1),
    ])


def _line_files(folder, files):
    for n, (name, lines) in enumerate(files):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write("".join(line + "\n" for line in lines).encode("utf-8"))
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def test_watched_folder_ingest_survives_restart(spark, tmp_path):
    watched = str(tmp_path / "watched")
    # Made-up sensor lines, some malformed on purpose.
    first = [("feed-00/chunk-00000.txt", ["s1,1,2", "bad line", "s2,3,4\r"]), ("feed-01/chunk-00000.txt", ["", "s1,+5,-6"])]
    second = [("feed-00/chunk-00001.txt", ["s3,7,8", "s3,7,8", "s1, 9,1"])]
    _line_files(watched, first)
    out, ckpt = str(tmp_path / "readings"), str(tmp_path / "ckpt")
    quarantine = str(tmp_path / "quarantine")
    drain(sensor_ingest_job(spark, watched, out, quarantine, ckpt, max_files_per_trigger=1))
    _line_files(watched, second)
    drain(sensor_ingest_job(spark, watched, out, quarantine, ckpt, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in read_readings(spark, out).collect())
    assert got == [("s1", 1, 2), ("s1", 5, -6), ("s2", 3, 4), ("s3", 7, 8), ("s3", 7, 8)]
    bad = sorted(r.value for r in spark.read.parquet(quarantine).collect())
    assert bad == ["", "bad line", "s1, 9,1"]

    lines_out = str(tmp_path / "lines")
    drain(line_ingest_job(spark, watched, lines_out, str(tmp_path / "ckpt2")))
    lines = sorted(tuple(r) for r in spark.read.parquet(lines_out).collect())
    assert ("feed-00/chunk-00001.txt", "s3,7,8") in lines and len(lines) == 8


def test_window_counts_upsert_keeps_latest_version(spark, tmp_path):
    watched = str(tmp_path / "watched")
    _line_files(watched, [("a.txt", ["s1,1,2", "s1,11,1"]), ("b.txt", ["s1,2,5", "s1,300,1"]), ("c.txt", ["s1,3,1"])])
    updates = str(tmp_path / "updates")
    drain(window_counts_upsert_job(spark, watched, updates, str(tmp_path / "ckpt"), max_files_per_trigger=1, trigger=None))
    got = sorted((r.window_start.second + 60 * r.window_start.minute, r.cnt, r.vc_sum) for r in latest_window_counts(spark, updates).collect())
    assert got == [(0, 3, 8), (10, 1, 1), (300, 1, 1)]


def test_word_count_stream_job(spark, tmp_path):
    watched = str(tmp_path / "watched")
    _line_files(watched, [("d/1.txt", ["hello rain", "hello river"]), ("d/2.txt", ["hello lake", "", "  "])])
    out = str(tmp_path / "out")
    drain(word_count_stream_job(spark, watched, out, str(tmp_path / "ckpt"), max_files_per_trigger=1))
    got = sorted(tuple(r) for r in read_word_counts(spark, out).collect())
    assert got == [("", 1), ("hello", 1), ("hello", 2), ("hello", 3), ("lake", 1), ("rain", 1), ("river", 1)]


def test_word_count_stream_restart_neither_loses_nor_recounts(spark, tmp_path):
    watched = str(tmp_path / "watched")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _line_files(watched, [("1.txt", ["a b a"]), ("2.txt", ["b a"])])
    drain(word_count_stream_job(spark, watched, out, ckpt, max_files_per_trigger=1))
    _line_files(watched, [("3.txt", ["a c"])])
    os.utime(os.path.join(watched, "3.txt"), (1_700_000_100, 1_700_000_100))
    drain(word_count_stream_job(spark, watched, out, ckpt, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in read_word_counts(spark, out).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 1), ("b", 2), ("c", 1)]


def test_carried_running_sum_job_equals_batch_across_restarts(spark, tmp_path):
    from tidewater.streaming.carried import running_sum_job

    rows = _readings_rows()
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    spark_schema = "seq long, id string, ts long, vc int"
    _write_slices(src, rows[:20], READINGS, [5, 1, 14])
    drain(running_sum_job(_stream(spark, src, spark_schema), "id", ["seq"], "vc", out, ckpt, carry_first=["ts"], keep=["seq"]))
    _write_slices(src + "2", rows[20:], READINGS, [3, len(rows) - 23])
    for name in sorted(os.listdir(src + "2")):
        os.rename(os.path.join(src + "2", name), os.path.join(src, "z" + name))
    drain(running_sum_job(_stream(spark, src, spark_schema), "id", ["seq"], "vc", out, ckpt, carry_first=["ts"], keep=["seq"]))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("seq", "id", "ts", "vc").collect())
    batch = spark.createDataFrame(rows, spark_schema)
    want = sorted(tuple(r) for r in running_sum(batch, "id", "seq", "vc", carry_first=("ts",)).select("seq", "id", "ts", "vc").collect())
    assert got == want


def test_carried_count_windows_job_equals_batch_across_restarts(spark, tmp_path):
    from tidewater.streaming.carried import count_windows_job

    rows = _readings_rows()
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "seq long, id string, ts long, vc int"
    _write_slices(src, rows[:17], READINGS, [4, 9, 4])
    drain(count_windows_job(_stream(spark, src, schema), "id", "seq", 5, out, ckpt))
    _write_slices(src + "2", rows[17:], READINGS, [2, len(rows) - 19])
    for name in sorted(os.listdir(src + "2")):
        os.rename(os.path.join(src + "2", name), os.path.join(src, "z" + name))
    drain(count_windows_job(_stream(spark, src, schema), "id", "seq", 5, out, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("id", "window_no", "first_seq", "last_seq", "vc_sum").collect())
    batch = spark.createDataFrame(rows, schema)
    want = sorted(tuple(r) for r in count_windows(batch, "id", "seq", 5).select("id", "window_no", "first_seq", "last_seq", "vc_sum").collect())
    assert got == want


def _stream_vs_batch(spark, tmp_path, start_job, batch_result, columns, sizes):
    rows = _readings_rows()
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "seq long, id string, ts long, vc int"
    first = sum(sizes[:2])
    _write_slices(src, rows[:first], READINGS, sizes[:2])
    drain(start_job(_stream(spark, src, schema), out, ckpt))
    _write_slices(src + "2", rows[first:], READINGS, [len(rows) - first])
    for name in sorted(os.listdir(src + "2")):
        os.rename(os.path.join(src + "2", name), os.path.join(src, "z" + name))
    drain(start_job(_stream(spark, src, schema), out, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*columns).collect())
    want = sorted(tuple(r) for r in batch_result(spark.createDataFrame(rows, schema)).select(*columns).collect())
    assert got == want


def test_trigger_windows_job_equals_batch(spark, tmp_path):
    from pyspark.sql import functions as F

    from tidewater.operators.windows import trigger_windows
    from tidewater.streaming.carried import trigger_windows_job

    fires = F.col("vc") % 3 == 0
    _stream_vs_batch(
        spark, tmp_path,
        lambda s, out, ckpt: trigger_windows_job(s, "id", "seq", fires, out, ckpt),
        lambda df: trigger_windows(df, "id", "seq", fires),
        ["id", "fire_no", "last_seq", "cnt", "vc_sum"],
        [7, 6],
    )


def test_sliding_count_windows_job_equals_batch(spark, tmp_path):
    from tidewater.operators.windows import sliding_count_windows
    from tidewater.streaming.carried import sliding_count_windows_job

    _stream_vs_batch(
        spark, tmp_path,
        lambda s, out, ckpt: sliding_count_windows_job(s, "id", "seq", 5, 2, out, ckpt),
        lambda df: sliding_count_windows(df, "id", "seq", 5, 2),
        ["id", "fire_no", "last_seq", "cnt", "vc_sum"],
        [3, 8],
    )
