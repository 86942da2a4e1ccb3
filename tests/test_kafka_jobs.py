"""Kafka jobs against rows worked out in plain Python from the same records."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tidewater.plans import history, kafka, partitions
from tidewater.plans.streams import live_clock_window_counts
from tidewater.streaming.runner import drain, start_to_files


def reading(text):
    """(id, ts, vc) of a valid line, else None."""
    fields = (text or "").rstrip(",").split(",")
    if text is None or len(fields) < 3 or not all(re.fullmatch("[+-]?[0-9]+", f) for f in fields[1:3]):
        return None
    ts, vc = int(fields[1]), int(fields[2])
    return (fields[0], ts, vc) if -(2**63) <= ts < 2**63 and -(2**31) <= vc < 2**31 else None


@pytest.fixture(scope="module")
def records(sf0001):
    rows = pq.read_table(f"{sf0001}/kafka_records.parquet").to_pylist()
    for r in rows:
        r["text"] = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        r["at"] = (r["topic"], r["partition"], r["offset"])
    return sorted(rows, key=lambda r: (r["timestamp"], r["at"]))


def test_values_are_decoded(spark, sf0001, records):
    got = Counter(map(tuple, kafka.kafka_value_read(spark, sf0001).collect()))
    assert got == Counter((*r["at"], r["text"]) for r in records)


def test_keyed_readings_show_where_key_and_id_disagree(spark, sf0001, records):
    got = Counter(map(tuple, kafka.sensor_readings_from_kafka_keyed(spark, sf0001).collect()))
    expected = Counter()
    for r in records:
        if found := reading(r["text"]):
            key = None if r["key"] is None else r["key"].decode("utf-8", "replace")
            expected[*r["at"], key, *found, None if key is None else key == found[0]] += 1
    assert got == expected


def test_history_has_each_reading_once(spark, sf0001, records):
    """Copies add up to the valid lines and records."""
    got = [tuple(r) for r in history.reading_history_merge(spark, sf0001).collect()]
    seen = defaultdict(lambda: [[], 0, 0])
    for r in records:
        if found := reading(r["text"]):
            seen[found][0].append(r["timestamp"])
            seen[found][2] += 1
    for r in pq.read_table(f"{sf0001}/sensor_lines.parquet").to_pylist():
        if found := reading(r["value"]):
            seen[found][0].append(r["arrived_at"])
            seen[found][1] += 1
    at = {k: (min(t.replace(tzinfo=None) for t in times), n, m) for k, (times, n, m) in seen.items()}
    assert {r[:3]: r[3:] for r in got} == at and len(got) == len(at)


def test_records_become_readings(spark, sf0001, records):
    got = Counter(map(tuple, kafka.kafka_sensor_ingest(spark, sf0001).collect()))
    assert got == Counter((*r["at"], *found) for r in records if (found := reading(r["text"])))


def test_running_sum_follows_record_order(spark, sf0001, records):
    first, total, want = {}, Counter(), set()
    for r in records:
        if found := reading(r["text"]):
            sensor, ts, vc = found
            first.setdefault(sensor, ts)
            total[sensor] += vc
            want.add((*r["at"], sensor, first[sensor], total[sensor]))
    assert set(map(tuple, kafka.kafka_running_sum(spark, sf0001).collect())) == want


def test_values_are_archived_by_hour(spark, sf0001, records):
    got = Counter((r.bucket, r.value) for r in kafka.kafka_lines_hourly_files(spark, sf0001).collect())
    whole = [(r["timestamp"].strftime("%Y-%m-%d %H"), r["text"]) for r in records if r["text"] is not None]
    assert got == Counter((hour, text.removesuffix("\r")) for hour, text in whole)


def test_clock_windows_count_every_reading(spark, sf0001):
    lines = pq.read_table(f"{sf0001}/sensor_lines.parquet", columns=["value"])["value"].to_pylist()
    valid = [found for line in lines if (found := reading(line))]
    rows = live_clock_window_counts(spark, sf0001).collect()
    assert (sum(r.cnt for r in rows), sum(r.vc_sum for r in rows)) == (len(valid), sum(v[2] for v in valid))
    assert all((r.window_end - r.window_start).total_seconds() == 5 for r in rows)


@pytest.mark.parametrize("keyed", [False, True])
def test_published_records_carry_their_line_id(spark, tmp_path, keyed):
    lines, sent = str(tmp_path / "lines"), str(tmp_path / "sent")
    spark.createDataFrame([(7, "s1,1,2\r"), (8, "")], "line_id long, value string").write.parquet(lines)

    def to_files(records, servers, topic, checkpoint):
        assert (servers, topic) == ("broker:9092", "lines")
        return start_to_files(records, sent, checkpoint)

    stream = spark.readStream.schema("line_id long, value string").parquet(lines)
    drain(kafka.publish_lines_job(stream, "broker:9092", "lines", str(tmp_path / "c"), keyed, publish=to_files))
    got = [(r.key, r.value, *r.headers[0]) for r in spark.read.parquet(sent).orderBy("value").collect()]
    keys = (b"", b"s1") if keyed else (None, None)
    assert got == [(keys[0], b"", "record-id", b"8"), (keys[1], b"s1,1,2\r", "record-id", b"7")]


def test_rows_spread_evenly(spark, sf0001):
    n = pq.read_metadata(f"{sf0001}/sensor_readings.parquet").num_rows
    for job in (partitions.partition_random, partitions.partition_round_robin):
        rows = {r.partition: r.rows for r in job(spark, sf0001).collect()}
        assert sorted(rows) == list(range(16)) and sum(rows.values()) == n
        assert all(abs(size - n / 16) <= 5 * (n / 16) ** 0.5 for size in rows.values())


def test_partitions_without_rows_have_a_row(spark):
    few = spark.createDataFrame([(1,)], "seq long")
    sizes = partitions.partition_sizes(few.repartition(4), n=4).collect()
    assert sorted(r.rows for r in sizes) == [0, 0, 0, 1]
