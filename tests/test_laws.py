"""Laws that tie the jobs together, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from tidewater.plans import sensors, windows, words


def test_every_line_is_parsed_or_quarantined_once(spark, sf001):
    good = sensors.sensor_lines_parse(spark, sf001).select("line_id")
    bad = sensors.sensor_bad_lines(spark, sf001).select("line_id")
    both = good.unionAll(bad)
    total = spark.read.parquet(f"{sf001}/sensor_lines.parquet").count()
    assert both.count() == total
    assert both.distinct().count() == total


def test_last_running_sum_equals_final_sum(spark, sf001):
    running = sensors.sensor_running_sum(spark, sf001)
    last = running.groupBy("id").agg(F.max_by(F.struct("ts", "vc"), "seq").alias("r")).select("id", "r.ts", "r.vc")
    final = sensors.sensor_final_sum(spark, sf001)
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, final.collect()))


def test_largest_running_word_count_is_the_batch_count(spark, sf001):
    running = words.word_count_running(spark, sf001).groupBy("word").agg(
        F.max("cnt").alias("cnt"), F.count(F.lit(1)).alias("n")
    )
    assert running.filter(F.col("cnt") != F.col("n")).count() == 0
    batch = words.word_count_batch(spark, sf001)
    assert sorted(map(tuple, running.select("word", "cnt").collect())) == sorted(map(tuple, batch.collect()))


def test_late_and_kept_readings_are_all_valid_readings(spark, sf001):
    late = windows.late_rows_report(spark, sf001).count()
    kept = windows.event_window_bounded_report(spark, sf001).agg(F.sum("cnt")).first()[0]
    valid = sensors.sensor_lines_parse(spark, sf001).count()
    assert late + kept == valid


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, windows.count_window_sliding(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(map(tuple, windows.count_window_sliding(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
