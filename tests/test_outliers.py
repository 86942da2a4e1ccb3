"""Rows far from all others: old files, outlying times, extreme event times."""

import os
import time
from collections import Counter

from pyspark.sql import functions as F

from tidewater.operators.lateness import mark_late
from tidewater.operators.running import with_range_bucket
from tidewater.operators.windows import count_and_sum, event_time, event_windows
from tidewater.plans.windows import corrected_windows
from tidewater.sinks.files import hour_bucket
from tidewater.sources.text import read_line_stream
from tidewater.streaming.runner import drain, start_to_files


def test_a_file_that_arrives_with_an_old_time_is_read(spark, tmp_path):
    watched, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    watched.mkdir()

    def run():
        drain(start_to_files(read_line_stream(spark, str(watched)), out, ckpt))
        return sorted(r.value for r in spark.read.parquet(out).collect())

    (watched / "new.txt").write_text("new\n")
    assert run() == ["new"]
    (watched / "old.txt").write_text("old\n")
    month_ago = time.time() - 30 * 86_400
    os.utime(watched / "old.txt", (month_ago, month_ago))
    assert run() == ["new", "old"]


def test_an_outlier_does_not_fill_one_range(spark):
    rows = spark.range(10_000).union(spark.createDataFrame([(-(10**12),)], "id long"))
    sizes = [r["count"] for r in with_range_bucket(rows, "b", F.col("id"), 50).groupBy("b").count().collect()]
    assert max(sizes) < 4 * 10_000 / 50


def test_extreme_event_times_fail_nothing(spark):
    rows = [(1, 100), (2, 2**63 - 1), (3, -(2**63)), (4, 200)]
    marked = mark_late(spark.createDataFrame(rows, "line_id long, ts long"), ["line_id"])
    shown = marked.withColumn("end", event_time("window_end")).orderBy("line_id").collect()
    assert [r.late for r in shown] == [False, False, True, True]
    assert shown[1].end is None and shown[0].end is not None


def test_hours_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(hour_bucket(F.timestamp_seconds(F.lit(1793514600))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.h == "2026-11-01 06"


def test_event_windows_keep_every_reading(spark):
    """Times that no timestamp can hold have windows of their own."""
    times = [-(2**63), 5, 9, -1, 253_402_300_800, 253_402_300_805, 2**62, 2**63 - 1]
    rows = spark.createDataFrame([("a", t, 1) for t in times], "id string, ts long, vc int")
    found = event_windows(rows, ["id"], "ts", 10, count_and_sum()).collect()
    assert sorted((r.window_no, r.cnt) for r in found) == sorted(Counter(t // 10 for t in times).items())
    assert {r.window_no for r in found if r.window_start is not None} == {0, -1}
    sliding = event_windows(rows, ["id"], "ts", 10, count_and_sum(), slide=2)
    assert sliding.agg(F.sum("cnt")).first()[0] == 5 * len(times)


def test_corrections_of_windows_with_late_readings(spark):
    times = [1, 12, 5, 13, 6, 7, 23, 2**62, -(2**63), 24]
    rows = [(i, "a", t, i) for i, t in enumerate(times)]
    marked = mark_late(spark.createDataFrame(rows, "line_id long, id string, ts long, vc int"), ["line_id"])
    found = {r.window_no: tuple(r)[3:] for r in corrected_windows(marked).collect()}
    # Window 2 was published with the reading at 23, and the lowest time never was.
    assert found == {0: (2, 2, 4, 11), -(2**63) // 10: (0, None, 1, 8), 2: (1, 6, 2, 15)}
