import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.lateness import mark_late
from tidewater.operators.windows import (
    count_and_sum,
    count_windows,
    event_time,
    last_arrived_and_sum,
    report_elements,
    sessions,
    sliding_count_windows,
    trigger_windows,
    windowed,
)

UTC = dt.timezone.utc


def _secs(t):
    return int(t.replace(tzinfo=UTC).timestamp())


def _readings(spark, ts_list, vc_list=None, key="s1"):
    vc_list = vc_list or [1] * len(ts_list)
    return spark.createDataFrame(
        [(i, key, t, v) for i, (t, v) in enumerate(zip(ts_list, vc_list))], "seq long, id string, ts long, vc int"
    )


def test_tumbling_boundaries_are_half_open(spark):
    df = _readings(spark, [1, 9, 10])
    got = sorted((_secs(r.window_start), r.cnt) for r in windowed(df, ["id"], event_time("ts"), "10 seconds", count_and_sum()).collect())
    assert got == [(0, 2), (10, 1)]


def test_sliding_windows_cover_each_row_five_times(spark):
    df = _readings(spark, [1])
    got = sorted(_secs(r.window_start) for r in windowed(df, ["id"], event_time("ts"), "10 seconds", count_and_sum(), slide="2 seconds").collect())
    assert got == [-8, -6, -4, -2, 0]


def test_sessions_merge_rows_one_gap_apart(spark):
    df = _readings(spark, [0, 5, 11])
    got = sorted(
        (_secs(r.session_start), _secs(r.session_end), r.cnt)
        for r in sessions(df, ["id"], event_time("ts"), "5 seconds", count_and_sum()).collect()
    )
    assert got == [(0, 10, 2), (11, 16, 1)]


def test_window_reduce_keeps_last_arrived_ts(spark):
    df = spark.createDataFrame([(0, "s1", 4, 1), (1, "s1", 2, 5)], "seq long, id string, ts long, vc int")
    got = windowed(df, ["id"], F.lit(dt.datetime(2024, 1, 1)), "10 seconds", last_arrived_and_sum(["seq"])).collect()
    assert [(r.ts, r.vc) for r in got] == [(2, 6)]


def test_report_elements_in_arrival_order(spark):
    df = spark.createDataFrame([(1, "s1", 5, 1), (0, "s1", 7, 2)], "seq long, id string, ts long, vc int")
    row = windowed(df, ["id"], event_time("ts"), "10 seconds", report_elements(["seq"])).collect()[0]
    assert row.cnt == 2
    assert [(e.id, e.ts, e.vc) for e in row.elements] == [("s1", 7, 2), ("s1", 5, 1)]


def test_count_windows(spark):
    df = _readings(spark, list(range(7)), list(range(1, 8)))
    tumbling = count_windows(df, "id", "seq", 5).collect()
    assert [(r.window_no, r.vc_sum, r.first_seq, r.last_seq) for r in tumbling] == [(1, 15, 0, 4)]
    sliding = sorted((r.fire_no, r.cnt, r.vc_sum) for r in sliding_count_windows(df, "id", "seq", 5, 2).collect())
    assert sliding == [(1, 2, 3), (2, 4, 10), (3, 5, 20)]


def test_trigger_windows_fire_and_clear(spark):
    df = _readings(spark, list(range(7)), list(range(1, 8)))
    got = sorted((r.fire_no, r.cnt, r.vc_sum, r.last_seq) for r in trigger_windows(df, "id", "seq", F.col("vc") % 3 == 0).collect())
    assert got == [(1, 3, 6, 2), (2, 3, 15, 5)]


def test_trigger_on_negative_and_zero_multiples(spark):
    df = _readings(spark, [0, 1, 2, 3], [1, -3, None, 0])
    got = sorted((r.fire_no, r.cnt, r.vc_sum) for r in trigger_windows(df, "id", "seq", F.col("vc") % 3 == 0).collect())
    assert got == [(1, 2, -2), (2, 2, 0)]


def _late(spark, delay):
    arrivals = [1, 12, 5, 13, 6, 7, 23]
    df = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1, 0, 0, i), "k", t, 1) for i, t in enumerate(arrivals)],
        "line_id long, arrived_at timestamp, id string, ts long, vc int",
    )
    rows = mark_late(df, delay_seconds=delay, n_buckets=3).collect()
    kept = sorted((r.window_start, r.ts) for r in rows if not r.late)
    dropped = sorted(r.ts for r in rows if r.late)
    return kept, dropped


def test_late_rule_with_three_seconds_of_disorder(spark):
    kept, dropped = _late(spark, 3)
    assert [t for w, t in kept if w == 0] == [1, 5]
    assert [t for w, t in kept if w == 10] == [12, 13]
    assert dropped == [6, 7]


def test_late_rule_without_disorder(spark):
    kept, dropped = _late(spark, 0)
    assert [t for w, t in kept if w == 0] == [1]
    assert dropped == [5, 6, 7]


def test_arrival_delay_profile_counts_late_arrivals(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tidewater.plans.windows import arrival_delay_profile

    base = dt.datetime(2026, 5, 4, 6, 0, 0, tzinfo=UTC)
    # Made-up sensor lines: event time 0 s after base, arriving 1, 5, 20 and 400 s later.
    ts = int(base.timestamp())
    rows = [(i, base + dt.timedelta(seconds=d), "f", f"s1,{ts},1") for i, d in enumerate([1, 5, 20, 400])]
    rows.append((9, base, "f", "not a reading"))
    table = pa.table({
        "line_id": pa.array([r[0] for r in rows], pa.int64()),
        "arrived_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        "source": [r[2] for r in rows],
        "value": [r[3] for r in rows],
    })
    pq.write_table(table, str(tmp_path / "sensor_lines.parquet"))
    row = arrival_delay_profile(spark, str(tmp_path)).collect()[0]
    assert (row.id, row.readings, row.max_delay) == ("s1", 4, 400.0)
    assert (row.over_3s, row.over_10s, row.over_300s) == (3, 2, 1)


def test_process_windows_runs_user_code_per_window(spark):
    import pandas as pd

    from tidewater.operators.windows import process_windows

    df = _readings(spark, [1, 4, 9, 12, 15], [5, 1, 3, 7, 2])

    def spread(start, end, rows):
        return pd.DataFrame({
            "id": [rows["id"].iloc[0]],
            "start": [int(pd.Timestamp(start).timestamp())],
            "spread": [int(rows["vc"].max() - rows["vc"].min())],
        })

    got = sorted(tuple(r) for r in process_windows(df, ["id"], event_time("ts"), "10 seconds", spread, "id string, start long, spread long").collect())
    assert got == [("s1", 0, 4), ("s1", 10, 5)]

