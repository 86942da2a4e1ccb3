"""Tables read as streams: few micro-batches for many files, and rows in order."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.plans.live import level_jump_alerts
from tidewater.plans.streams import add_totals, count_window_tumbling_stream, sensor_running_sum_stream
from tidewater.sources.tables import BATCH_BYTES, stream_table, stream_table_in_order
from tidewater.streaming.runner import drain, start_for_each_batch


@pytest.fixture
def base(tmp_path):
    """Readings in ten files, of which the newest file holds the earliest rows."""
    folder = tmp_path / "sensor_readings.parquet"
    folder.mkdir()
    for n in range(10):
        seq = range(7 * n, 7 * n + 7)
        rows = pa.table(
            {
                "seq": pa.array(seq, pa.int64()),
                "id": ["s1"] * 7,
                "ts": pa.array([100 + i for i in seq], pa.int64()),
                "vc": pa.array([30 * (i % 2) for i in seq], pa.int32()),
            }
        )
        path = folder / f"part-{n}.parquet"
        pq.write_table(rows, path)
        os.utime(path, (1_700_000_000 - n, 1_700_000_000 - n))
    return str(tmp_path)


def _batches(stream, checkpoint):
    found = []
    drain(start_for_each_batch(stream, lambda b, _: found.append(sorted(r.seq for r in b.collect())), checkpoint))
    return [b for b in found if b]


def test_small_files_share_a_micro_batch(spark, base, tmp_path):
    batches = _batches(stream_table(spark, base, "sensor_readings", BATCH_BYTES), str(tmp_path / "checkpoint"))
    assert batches == [list(range(70))]


def test_micro_batches_follow_each_other_in_order(spark, base, tmp_path):
    stream = stream_table_in_order(spark, base, "sensor_readings", ["seq"], max_bytes_per_trigger=6000)
    batches = _batches(stream, str(tmp_path / "checkpoint"))
    assert len(batches) > 1
    assert [seq for batch in batches for seq in batch] == list(range(70))


def test_jobs_take_rows_in_order_whatever_the_age_of_files(spark, base):
    sums = {r.seq: (r.ts, r.vc) for r in sensor_running_sum_stream(spark, base).collect()}
    assert sums == {i: (100, 30 * ((i + 1) // 2)) for i in range(70)}
    windows = {(r.window_no, r.first_seq, r.last_seq) for r in count_window_tumbling_stream(spark, base).collect()}
    assert windows == {(n + 1, 5 * n, 5 * n + 4) for n in range(14)}
    assert {r.seq for r in level_jump_alerts(spark, base).collect()} == set(range(1, 70))


def test_word_totals_are_not_broadcast(spark):
    counts = spark.createDataFrame([("a", 2), ("b", 1)], "word string, n long")
    totals = spark.createDataFrame([("a", 5)], "word string, total long")
    found = add_totals(counts, totals)
    assert {tuple(r) for r in found.collect()} == {("a", 2, 5), ("b", 1, 0)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
