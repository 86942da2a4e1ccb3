"""Live keyed jobs against plain loops: any cut into micro-batches, and a restart at every cut."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.plans.history import merge_readings
from tidewater.plans.live import (
    JUMP_SCHEMA,
    arrival_sessions_job,
    latest_levels,
    latest_levels_job,
    level_jumps_job,
)
from tidewater.sinks.archive import LISTS, read_archive, start_text_archive
from tidewater.streaming.runner import drain, read_batch_folders
from tidewater.streaming.versioned import KeyedTable

LINES = "line_id long, arrived_at timestamp, value string"
NOON = dt.datetime(2024, 1, 1, 12)
CUTS = [[60], [1, 2, 30, 60], [20, 40, 60]]


def sensor_lines():
    """Made-up lines in arrival order: a busy sensor, ties, gaps of 5 s, late times and bad lines."""
    rng, rows, at = np.random.default_rng(4), [], 0.0
    for i in range(60):
        at += float(rng.choice([0, 0, 0.5, 2, 5, 6]))
        sensor = rng.choice(["hot", "hot", "a", "A", ""])
        value = "bad,line" if i % 13 == 5 else f"{sensor},{int(rng.integers(0, 9))},{i}"
        rows.append((i, NOON + dt.timedelta(seconds=at), value))
    return rows


def run_in_parts(spark, folder, rows, schema, cuts, job):
    """Run ``job`` on the rows up to each cut; each run is a restart that finds new rows."""
    start = 0
    for end in cuts:
        spark.createDataFrame(rows[start:end], schema).coalesce(1).write.mode("append").parquet(folder)
        drain(job(spark.readStream.schema(schema).parquet(folder)))
        start = end


def readings(rows):
    for line_id, at, value in rows:
        if value != "bad,line":
            sensor, ts, vc = value.split(",")
            yield sensor, int(ts), int(vc), at, line_id


@pytest.mark.parametrize("cuts", CUTS)
def test_sessions_appear_once_and_in_full(spark, tmp_path, cuts):
    rows, gap, found, last = sensor_lines(), dt.timedelta(seconds=5), [], {}
    for sensor, _, vc, at, _ in readings(rows):
        if sensor not in last or at - last[sensor][2] > gap:
            last[sensor] = [sensor, at, at, 0, 0]
            found.append(last[sensor])
        last[sensor][2:] = at, last[sensor][3] + 1, last[sensor][4] + vc
    expected = sorted((s, a, b + gap, n, total) for s, a, b, n, total in found)

    ticks, out = str(tmp_path / "ticks"), str(tmp_path / "out")
    tick = spark.createDataFrame([(NOON + dt.timedelta(hours=1),)], "arrived_at timestamp")
    tick.limit(0).write.parquet(ticks)

    def job(lines):
        clock = spark.readStream.schema(tick.schema).parquet(ticks)
        return arrival_sessions_job(lines, clock, out, str(tmp_path / "ckpt"), trigger=None)

    run_in_parts(spark, str(tmp_path / "in"), rows, LINES, cuts, job)
    before = spark.read.parquet(out).count()
    tick.write.mode("append").parquet(ticks)  # time goes on, but no sensor sends anything
    drain(job(spark.readStream.schema(LINES).parquet(str(tmp_path / "in"))))
    got = spark.read.parquet(out).select("id", "session_start", "session_end", "cnt", "vc_sum").collect()
    assert sorted(map(tuple, got)) == expected
    assert before < len(expected)


@pytest.mark.parametrize("cuts", CUTS)
@pytest.mark.parametrize("shuffled", [False, True])
def test_latest_levels_do_not_depend_on_order(spark, tmp_path, cuts, shuffled):
    rows = sensor_lines()
    newest = {}
    for sensor, ts, vc, at, line_id in readings(rows):
        newest[sensor] = max(newest.get(sensor, ((-1,),)), ((ts, at, line_id), vc))
    if shuffled:
        np.random.default_rng(1).shuffle(rows)
        rows = [(int(i), at, str(value)) for i, at, value in rows]
    table, bad = str(tmp_path / "levels"), str(tmp_path / "bad")
    run_in_parts(
        spark, str(tmp_path / "in"), rows, LINES, cuts,
        lambda lines: latest_levels_job(lines, table, bad, str(tmp_path / "ckpt"), trigger=None),
    )
    got = {r.id: ((r.ts, r.arrived_at, r.line_id), r.vc) for r in latest_levels(spark, table).read().collect()}
    assert got == newest
    assert spark.read.option("basePath", bad).parquet(bad).count() == len(rows) - len(list(readings(rows)))


@pytest.mark.parametrize("cuts", CUTS)
def test_level_jumps_equal_a_loop(spark, tmp_path, cuts):
    rng = np.random.default_rng(9)
    sensors, levels = ["hot"] * 5 + ["a", "b", None], [0, 20, 21, 41, -5, 2**31 - 1, -(2**31), None]
    rows = [(i, sensors[rng.integers(8)], None, levels[rng.integers(8)]) for i in range(60)]
    last, expected = {}, []
    for seq, sensor, ts, vc in rows:
        if sensor is not None and vc is not None:
            if sensor in last and abs(vc - last[sensor]) > 20:
                expected.append((seq, sensor, ts, last[sensor], vc, vc - last[sensor]))
            last[sensor] = vc
    out = str(tmp_path / "out")
    run_in_parts(
        spark, str(tmp_path / "in"), rows, "seq long, id string, ts long, vc int", cuts,
        lambda stream: level_jumps_job(stream, out, str(tmp_path / "ckpt"), trigger=None),
    )
    assert sorted(map(tuple, read_batch_folders(spark, out, JUMP_SCHEMA).drop("batch").collect())) == expected


def test_a_keyed_table_writes_changed_keys_only(spark, tmp_path):
    def rows(values):
        return spark.createDataFrame(values, "k string, n long")

    table = KeyedTable(spark, str(tmp_path / "t"), rows([]).schema, "k", merge_every=3)
    assert table.read().count() == 0
    table.write(rows([(str(i), 0) for i in range(100)]), 0)
    for version in range(1, 9):
        table.write(rows([("5", version), (f"new{version}", 1)]), version)
        assert spark.read.parquet(table.changes.path(version)).count() == 2
    table.write(rows([("5", 80), ("new8", 1)]), 8)  # a replay replaces the version
    found = {r.k: r.n for r in table.read().collect()}
    assert len(found) == 108 and found["5"] == 80
    assert {r.k: r.n for r in table.read_before(8).collect()}["5"] == 7


@pytest.mark.parametrize("cuts", [[60], [7, 8, 60]])
def test_the_archive_rolls_files_and_repeats_nothing(spark, tmp_path, cuts):
    # Made-up lines: long ones, empty ones, repeats and one that ends in a carriage return.
    values = ["x" * 40, "", "é,1,2", "same", "same", "end\r", "y" * 300] * 9
    rows = [(i, NOON + dt.timedelta(minutes=5 * i), v) for i, v in enumerate(values[:60])]
    path, ckpt = str(tmp_path / "out"), tmp_path / "ckpt"

    def job(lines):
        hour = F.date_format("arrived_at", "yyyy-MM-dd HH")
        return start_text_archive(lines, path, str(ckpt), hour, prefix="lines", max_bytes=100, trigger=None)

    run_in_parts(spark, str(tmp_path / "in"), rows, LINES, cuts, job)
    # The last batch was written, but a crash kept the checkpoint from knowing.
    last = max((ckpt / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    drain(job(spark.readStream.schema(LINES).parquet(str(tmp_path / "in"))))
    got = read_archive(spark, path).collect()
    assert Counter((r.bucket, r.value) for r in got) == Counter((f"{t:%Y-%m-%d %H}", v.rstrip("\r")) for _, t, v in rows)
    files = [p for p in (tmp_path / "out").glob("*/*.txt")]
    assert all(p.name.startswith("lines-") for p in files) and {p.name for p in files} == {r.file for r in got}
    assert all(p.stat().st_size <= 100 or p.read_text().count("\n") == 1 for p in files)
    assert len(list((tmp_path / "out" / LISTS).glob("*.json"))) == len(cuts)


def test_readings_merge_with_their_copies(spark):
    schema = "id string, ts long, vc int, seen_at timestamp"
    later = NOON + dt.timedelta(seconds=1)
    lines = spark.createDataFrame([("a", 1, 1, later), ("a", 1, 1, later), ("A", 1, 1, NOON)], schema)
    records = spark.createDataFrame([("a", 1, 1, NOON), ("", 1, 1, later)], schema)
    assert {tuple(r) for r in merge_readings(lines, records).collect()} == {
        ("a", 1, 1, NOON, 2, 1), ("A", 1, 1, NOON, 1, 0), ("", 1, 1, later, 0, 1),
    }
