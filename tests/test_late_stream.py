"""The late-data rule on a stream: the same marks for any split and across a restart."""

import datetime as dt

import pytest

from tidewater.plans.streams import late_rule_job, read_late_marked
from tidewater.streaming.runner import drain

SCHEMA = "line_id long, arrived_at timestamp, value string"
EXTREME = 2**63 - 1


def expected(lines, delay):
    """Which readings are late, going through the lines one by one."""
    newest, marks = None, {}
    for line_id, value in enumerate(lines):
        fields = value.split(",")
        if len(fields) < 3:
            continue
        ts = int(fields[1])
        marks[line_id] = newest is not None and ts - ts % 10 + 10 <= newest - delay
        newest = ts if newest is None else max(newest, ts)
    return marks


@pytest.mark.parametrize("delay", [0, 3])
@pytest.mark.parametrize("cuts", [[20], [1, 2, 9, 20], [4, 5, 20]])
def test_late_marks_do_not_depend_on_micro_batches(spark, tmp_path, delay, cuts):
    # Made-up lines; the broken one goes to quarantine.
    times = [1, 12, 5, 13, 6, 7, 23, 11, 30, 19, 29, 44, 31, 30, 60, 45, 49, 50, 3]
    lines = [f"s{t % 2},{t},1" for t in times] + ["broken"]
    rows = [(i, dt.datetime(2024, 1, 1, 0, 0, i), line) for i, line in enumerate(lines)]
    source, start = str(tmp_path / "lines"), 0
    out = [str(tmp_path / name) for name in ("parsed", "readings", "checkpoint")]
    for end in cuts:  # each run of the job is a restart that finds new lines
        spark.createDataFrame(rows[start:end], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        drain(late_rule_job(spark.readStream.schema(SCHEMA).parquet(source), *out, delay_seconds=delay))
        start = end
    got = {r.line_id: r.late for r in read_late_marked(spark, out[1]).collect()}
    assert got == expected(lines, delay)
    bad = spark.read.option("basePath", out[0]).parquet(out[0]).filter("not valid").collect()
    assert [r.value for r in bad] == ["broken"]


def test_extreme_event_times_are_kept(spark, tmp_path):
    lines = [f"s1,{EXTREME},1", f"s1,{-EXTREME - 1},1", "s1,5,1"]
    rows = [(i, dt.datetime(2024, 1, 1, 0, 0, i), line) for i, line in enumerate(lines)]
    source = str(tmp_path / "lines")
    spark.createDataFrame(rows, SCHEMA).write.parquet(source)
    out = [str(tmp_path / name) for name in ("parsed", "readings", "checkpoint")]
    drain(late_rule_job(spark.readStream.schema(SCHEMA).parquet(source), *out, delay_seconds=3))
    assert read_late_marked(spark, out[1]).count() == 3
