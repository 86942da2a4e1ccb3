import datetime as dt
import time

from pyspark.sql import functions as F

from tidewater.operators.transforms import parse_sensor_lines
from tidewater.sinks.custom import JsonLineSink, RowSink, write_with_sink
from tidewater.sinks.files import (
    hour_bucket,
    read_text_buckets,
    set_aside_invalid,
    write_rolling_text,
    write_text_buckets,
    written_files,
)
from tidewater.sinks.jdbc import rows_for_table
from tidewater.sinks.kafka import keyed_records, unkeyed_records


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_hour_buckets_read_back(spark, tmp_path):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 5, 4, 6, 59, 59), "a"), (dt.datetime(2026, 5, 4, 7, 0, 0), "b\r"), (dt.datetime(2026, 5, 4, 7, 30), "")],
        "t timestamp, value string",
    )
    out = write_text_buckets(df.select("value", hour_bucket("t").alias("bucket")), str(tmp_path / "hourly"))
    got = sorted(tuple(r) for r in read_text_buckets(spark, out).collect())
    assert got == [("2026-05-04 06", "a"), ("2026-05-04 07", ""), ("2026-05-04 07", "b")]


def test_rolling_files_stay_under_the_limit(spark, tmp_path):
    values = [("x" * (i % 37)) for i in range(2000)] + ["é" * 300]
    df = _lines(spark, values)
    out = write_rolling_text(df, str(tmp_path / "rolling"), ["line_id"], max_bytes=4096)
    files = written_files(spark, out).collect()
    total = sum(len(v.encode("utf-8")) + 1 for v in values)
    assert sum(f.lines for f in files) == len(values)
    assert sum(f.bytes for f in files) == total
    assert max(f.bytes for f in files) <= 4096 + 601
    assert len(files) >= total // 4096
    assert all(f.file.startswith("part") and f.file.endswith(".txt") for f in files)


def test_kafka_records(spark):
    df = _lines(spark, ["s1,5,7", " s1,5,7", "abc", ",,,", "", "x\r"])
    keyed = [(bytes(r.key), bytes(r.value)) for r in keyed_records(df).collect()]
    assert keyed == [(b"s1", b"s1,5,7"), (b" s1", b" s1,5,7"), (b"abc", b"abc"), (b"", b",,,"), (b"", b""), (b"x\r", b"x\r")]
    unkeyed = [(r.key, bytes(r.value)) for r in unkeyed_records(df).collect()]
    assert unkeyed[0] == (None, b"s1,5,7") and unkeyed[-1] == (None, b"x\r")


def test_jdbc_rows_are_positional(spark):
    df = spark.createDataFrame([("s1", 1, 2)], "id string, ts long, vc int")
    assert [tuple(r) for r in rows_for_table(df).collect()] == [("s1", 1, 2)]
    assert rows_for_table(df).dtypes == [("id", "string"), ("ts", "bigint"), ("vc", "int")]


def test_malformed_lines_are_set_aside(spark, tmp_path):
    # The third line is malformed on purpose.
    parsed = parse_sensor_lines(_lines(spark, ["s1,5,7", "s2,6,8", "s3,x,9"]))
    kept = rows_for_table(set_aside_invalid(parsed, str(tmp_path / "lines")))
    assert sorted(map(tuple, kept.collect())) == [("s1", 5, 7), ("s2", 6, 8)]
    aside = spark.read.parquet(str(tmp_path / "lines" / "valid=false"))
    assert [r.value for r in aside.collect()] == ["s3,x,9"]


def test_custom_sink_opens_and_closes_once_per_task(spark, tmp_path):
    values = ["a", "b\r", "", "é", "a"]
    df = _lines(spark, values).select("value").repartition(3)
    out = str(tmp_path / "sink")
    write_with_sink(df, JsonLineSink(out))
    got = sorted(r.value for r in spark.read.schema("value string").json(out).collect())
    assert got == sorted(values)

    marks = tmp_path / "marks"
    marks.mkdir()

    class Marking(RowSink):
        def open(self, task, epoch):
            (marks / f"open-{task.partition}").write_text("x")

        def process(self, row):
            pass

        def close(self, error):
            (marks / f"close-{self_partition()}").write_text("x")

    def self_partition():
        from pyspark import TaskContext

        return TaskContext.get().partitionId()

    write_with_sink(spark.range(0, 10).repartition(4).filter(F.col("id") < 0), Marking())
    assert sorted(p.name for p in marks.iterdir()) == sorted([f"open-{i}" for i in range(4)] + [f"close-{i}" for i in range(4)])


def test_generated_records_start_at_zero(spark):
    from tidewater.sources.generate import generate

    assert [r.value for r in generate(spark, 10).collect()] == [f"Number:{i}" for i in range(10)]


def test_the_stream_of_generated_records_ends_and_restarts(spark, tmp_path):
    from tidewater.sources.generate import generate_stream, run_to_end

    def run(count):
        numbers = generate_stream(spark, count, rows_per_second=200)
        writer = numbers.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ckpt"))
        run_to_end(writer.start(str(tmp_path / "out")))
        return sorted(int(r.value.removeprefix("Number:")) for r in spark.read.parquet(str(tmp_path / "out")).collect())

    started = time.monotonic()
    assert run(300) == list(range(300))
    assert time.monotonic() - started > 1  # no faster than its rate
    assert run(400) == list(range(400))


def test_rolling_text_stream_rolls_per_micro_batch(spark, tmp_path):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tidewater.sinks.files import start_rolling_text_stream

    src = tmp_path / "in"
    src.mkdir()
    for n, chunk in enumerate([["a", "b", "c"], ["d", "e"]]):
        path = str(src / f"part-{n}.parquet")
        pq.write_table(pa.table({"value": chunk}), path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    lines = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(str(src))
    query = start_rolling_text_stream(lines, str(tmp_path / "out"), str(tmp_path / "ckpt"), max_records_per_file=2, idle_roll="1 second")
    query.processAllAvailable()
    query.stop()
    files = [f for f in os.listdir(tmp_path / "out") if f.endswith(".txt")]
    assert len(files) >= 3
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == ["a", "b", "c", "d", "e"]
