"""The ready-made jobs against their expected-result SQL, on the sf0.01 tables and
on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from oracle import assert_same
from conftest import data_root
from tidewater.plans import (
    history,
    joins,
    levels,
    live,
    numbers,
    outputs,
    partitions,
    reports,
    sensors,
    windows,
    words,
)

CASES = {
    "text_tokenize": (words.text_tokens, words.TOKENS_SQL),
    "word_count_batch": (words.word_count_batch, words.WORD_COUNT_SQL),
    "word_count_running": (words.word_count_running, words.RUNNING_WORD_COUNT_SQL),
    "sensor_lines_parse": (sensors.sensor_lines_parse, sensors.SENSOR_LINES_PARSE_SQL),
    "sensor_bad_lines": (sensors.sensor_bad_lines, sensors.SENSOR_BAD_LINES_SQL),
    "sensor_side_output_routing": (sensors.sensor_side_output_routing, sensors.SIDE_OUTPUT_ROUTING_SQL),
    "sensor_id_projection": (sensors.sensor_id_projection, sensors.ID_PROJECTION_SQL),
    "sensor_filter_equals": (sensors.sensor_filter_equals, sensors.FILTER_EQUALS_SQL),
    "sensor_flatmap_conditional": (sensors.sensor_flatmap_conditional, sensors.FLATMAP_CONDITIONAL_SQL),
    "sensor_running_sum": (sensors.sensor_running_sum, sensors.RUNNING_SUM_SQL),
    "sensor_running_reduce": (sensors.sensor_running_reduce, sensors.RUNNING_SUM_SQL),
    "sensor_final_sum": (sensors.sensor_final_sum, sensors.FINAL_SUM_SQL),
    "window_all_event": (windows.window_all_event, windows.WINDOW_ALL_EVENT_SQL),
    "event_window_tumbling": (windows.event_window_tumbling, windows.EVENT_WINDOW_TUMBLING_SQL),
    "event_window_sliding": (windows.event_window_sliding, windows.EVENT_WINDOW_SLIDING_SQL),
    "arrival_window_reduce": (windows.arrival_window_reduce, windows.ARRIVAL_WINDOW_REDUCE_SQL),
    "arrival_window_aggregate": (windows.arrival_window_aggregate, windows.ARRIVAL_WINDOW_AGGREGATE_SQL),
    "arrival_window_report": (windows.arrival_window_report, windows.ARRIVAL_WINDOW_REPORT_SQL),
    "arrival_window_aggregate_report": (windows.arrival_window_aggregate_report, windows.ARRIVAL_WINDOW_AGGREGATE_REPORT_SQL),
    "arrival_session_windows": (windows.arrival_session_windows, windows.ARRIVAL_SESSION_SQL),
    "count_window_tumbling": (windows.count_window_tumbling, windows.COUNT_WINDOW_TUMBLING_SQL),
    "count_window_sliding": (windows.count_window_sliding, windows.COUNT_WINDOW_SLIDING_SQL),
    "global_window_trigger": (windows.global_window_trigger, windows.GLOBAL_WINDOW_TRIGGER_SQL),
    "event_window_monotonic_report": (windows.event_window_monotonic_report, windows.EVENT_WINDOW_MONOTONIC_REPORT_SQL),
    "event_window_bounded_report": (windows.event_window_bounded_report, windows.EVENT_WINDOW_BOUNDED_REPORT_SQL),
    "event_window_bounded_reduce": (windows.event_window_bounded_reduce, windows.EVENT_WINDOW_BOUNDED_REDUCE_SQL),
    "late_window_corrections": (windows.late_window_corrections, windows.LATE_WINDOW_CORRECTIONS_SQL),
    "arrival_session_windows_stream": (live.arrival_session_windows_stream, windows.ARRIVAL_SESSION_SQL),
    "sensor_latest_levels": (live.sensor_latest_levels, live.SENSOR_LATEST_LEVELS_SQL),
    "level_jump_alerts": (live.level_jump_alerts, live.LEVEL_JUMP_ALERTS_SQL),
    "source_sequence": (history.source_sequence, history.SOURCE_SEQUENCE_SQL),
    "high_water_alarms": (levels.high_water_alarms, levels.HIGH_WATER_ALARMS_SQL),
    "level_outliers": (levels.level_outliers, levels.LEVEL_OUTLIERS_SQL),
    "sensor_minute_levels": (levels.sensor_minute_levels, levels.SENSOR_MINUTE_LEVELS_SQL),
    "feed_quality_hourly": (reports.feed_quality_hourly, reports.FEED_QUALITY_SQL),
    "late_rows_report": (windows.late_rows_report, windows.LATE_ROWS_REPORT_SQL),
    "keyed_stream_join": (joins.keyed_stream_join, joins.KEYED_JOIN_SQL),
    "union_number_streams": (numbers.union_number_streams, numbers.UNION_NUMBER_STREAMS_SQL),
    "connect_number_text": (numbers.connect_number_text, numbers.CONNECT_NUMBER_TEXT_SQL),
    "number_even_odd_split": (numbers.number_even_odd_split, numbers.EVEN_ODD_SPLIT_SQL),
    "map_with_lifecycle": (numbers.map_with_lifecycle, numbers.MAP_WITH_LIFECYCLE_SQL),
    "partition_custom": (numbers.partition_custom, numbers.PARTITION_CUSTOM_SQL),
    "partition_by_key": (partitions.partition_by_key, partitions.PARTITION_BY_KEY_SQL),
    "sensor_lines_hourly_files": (outputs.sensor_lines_hourly_files, outputs.SENSOR_LINES_HOURLY_FILES_SQL),
    "lines_to_kafka": (outputs.lines_to_kafka, outputs.LINES_TO_KAFKA_SQL),
    "lines_to_kafka_keyed": (outputs.lines_to_kafka_keyed, outputs.LINES_TO_KAFKA_KEYED_SQL),
    "sensor_lines_to_jdbc": (outputs.sensor_lines_to_jdbc, outputs.JDBC_ROWS_SQL),
    "lines_to_custom_sink": (outputs.lines_to_custom_sink, outputs.LINES_TO_CUSTOM_SINK_SQL),
}

# The odd tables: a small copy with nulls, repeated rows and repeated keys.
ODD_CASES = [
    "sensor_lines_parse", "sensor_running_sum", "sensor_final_sum", "count_window_sliding",
    "global_window_trigger", "event_window_bounded_report", "late_rows_report", "keyed_stream_join",
    "word_count_running", "arrival_session_windows", "partition_custom", "late_window_corrections",
    "arrival_session_windows_stream", "sensor_latest_levels", "level_jump_alerts", "high_water_alarms",
    "level_outliers", "sensor_minute_levels", "feed_quality_hourly",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_tables(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)
