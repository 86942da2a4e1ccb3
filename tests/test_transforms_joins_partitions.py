from pyspark.sql import functions as F

from tidewater.operators.joins import keyed_join
from tidewater.operators.lifecycle import FunctionLifecycle, map_with_lifecycle
from tidewater.operators.partitioning import (
    at_random,
    broadcast_rows,
    by_key,
    by_rule,
    partition_sizes,
    rescale,
    round_robin,
    single,
    with_partition,
)
from tidewater.operators.transforms import (
    connect_map,
    filter_equals,
    flat_map_by_case,
    route_first_match,
    split_branches,
    union_all,
)
from tidewater.plans.numbers import even_odd_branches
from tidewater.plans.sensors import route_sensor_lines

SENSORS = [("s1", 1, 1), ("s2", 2, 2), ("s3", 3, 3), ("s4", 4, 4)]


def _sensors(spark):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(SENSORS)], "seq long, id string, ts long, vc int")


def test_project_filter_flatmap(spark):
    df = _sensors(spark)
    assert [r.id for r in df.select("id").collect()] == ["s1", "s2", "s3", "s4"]
    assert [tuple(r) for r in filter_equals(df, "id", "s1").select("id", "ts", "vc").collect()] == [("s1", 1, 1)]
    flat = flat_map_by_case(df, [(F.col("id") == "s1", [F.col("vc")]), (F.col("id") == "s2", [F.col("ts"), F.col("vc")])], keep=("seq",))
    assert sorted(r.value for r in flat.collect()) == ["1", "2", "2"]


def test_routes_are_first_match_and_exclusive(spark):
    df = _sensors(spark)
    routed = route_first_match(df, [("s1", F.col("id") == "s1"), ("s2", F.col("id") == "s2")])
    assert {r.seq: r.route for r in routed.collect()} == {0: "s1", 1: "s2", 2: "main", 3: "main"}


def test_sensor_line_routes_include_quarantine(spark):
    from tidewater.operators.transforms import parse_sensor_lines

    lines = spark.createDataFrame([(0, "s1,1,1"), (1, "S1,1,1"), (2, "bad"), (3, "s2,1,1")], "line_id long, value string")
    got = {r.line_id: r.route for r in route_sensor_lines(parse_sensor_lines(lines)).collect()}
    assert got == {0: "s1", 1: "main", 2: "quarantine", 3: "s2"}


def test_even_odd_branches_keep_sign(spark):
    df = spark.createDataFrame([(i, str(v)) for i, v in enumerate([-3, -2, 0, 1])] + [(9, "x")], "seq long, line string")
    from tidewater.operators.transforms import parse_int_lines

    got = sorted((r.branch, r.value) for r in even_odd_branches(parse_int_lines(df, "line", "value")).collect() if r.branch != "set_aside")
    assert got == [("even", -2), ("even", 0), ("odd", 1)]


def test_split_branches_may_repeat_or_skip(spark):
    df = spark.range(0, 6)
    got = split_branches(df, {"a": F.col("id") < 3, "b": F.col("id") > 1}).collect()
    assert sorted((r.id, r.branch) for r in got) == [(0, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "b"), (5, "b")]


def test_union_and_connect(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "value int")
    b = spark.createDataFrame([(11,), (22,), (33,)], "value int")
    c = spark.createDataFrame([("11",), ("222",), ("333",)], "value string").select(F.col("value").cast("int"))
    merged = sorted(r.value for r in union_all(a, b, c).collect())
    assert merged == [1, 2, 3, 11, 11, 22, 33, 222, 333]
    s = spark.createDataFrame([("a",), ("b",), ("c",)], "value string")
    connected = connect_map(a, [F.col("value").cast("string").alias("value")], s, [F.col("value")])
    assert sorted(r.value for r in connected.collect()) == ["1", "2", "3", "a", "b", "c"]


def test_many_to_many_join_and_salting(spark):
    left = spark.createDataFrame([(1, "a1"), (1, "a2"), (2, "b"), (3, "c"), (None, "n")], "k int, left_label string")
    right = spark.createDataFrame([(1, "aa1", 1), (1, "aa2", 2), (2, "bb", 1), (3, "cc", 1), (None, "nn", 1)], "k int, right_label string, n int")
    want = [(1, "a1", "aa1", 1), (1, "a1", "aa2", 2), (1, "a2", "aa1", 1), (1, "a2", "aa2", 2), (2, "b", "bb", 1), (3, "c", "cc", 1)]
    for salts in (1, 3):
        got = keyed_join(left, right, "k", ("left_label",), ("right_label", "n"), salts=salts).collect()
        assert sorted(tuple(r) for r in got) == want


def test_custom_partition_wraps_negatives(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 1, 2, 3]], "v int")
    got = {r.v: r.partition for r in with_partition(by_rule(df, 2, F.col("v"))).collect()}
    assert got == {-1: 1, 0: 0, 1: 1, 2: 0, 3: 1}


def test_layouts_keep_every_row(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") % 7).cast("string"))
    for laid_out in (by_key(df, 4, "k"), at_random(df, 4, "id"), round_robin(df, 4), rescale(df.repartition(8), 3), single(df)):
        assert laid_out.count() == 1000
    per_key = with_partition(by_key(df, 4, "k")).groupBy("k").agg(F.count_distinct("partition").alias("p"))
    assert {r.p for r in per_key.collect()} == {1}
    assert [tuple(r) for r in partition_sizes(single(df)).collect()] == [(0, 1000)]
    assert len(partition_sizes(rescale(df.repartition(8), 3)).collect()) <= 3
    copies = with_partition(broadcast_rows(df.select("id"), 3)).collect()
    assert sorted((r.partition, r.id) for r in copies) == sorted((p, i) for p in range(3) for i in range(1000))
    again = {r.id: r.partition for r in with_partition(at_random(df, 4, "id")).collect()}
    assert again == {r.id: r.partition for r in with_partition(at_random(df, 4, "id")).collect()}


def test_map_with_lifecycle_runs_hooks_once_per_task(spark, tmp_path):
    marks = tmp_path / "marks"
    marks.mkdir()

    def setup(task):
        (marks / f"setup-{task.partition}").write_text("x")

    def teardown(task, error):
        (marks / f"teardown-{task.partition}").write_text("x")

    def plus_one(batch, task):
        return batch.assign(result=batch["value"].astype("int64") + 1)[["value", "result"]]

    df = spark.createDataFrame([(v,) for v in [1, 2147483647, -5]] , "value int").repartition(3)
    out = map_with_lifecycle(df, FunctionLifecycle(plus_one, setup, teardown), "value int, result long")
    assert sorted(tuple(r) for r in out.collect()) == [(-5, -4), (1, 2), (2147483647, 2147483648)]
    names = sorted(p.name for p in marks.iterdir())
    assert names == sorted([f"setup-{i}" for i in range(3)] + [f"teardown-{i}" for i in range(3)])


def test_task_code_unpickles_where_the_package_is_not_installed(tmp_path):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from tidewater.plans.numbers import PlusOne
    from tidewater.sinks.custom import JsonLineSink

    payload = tmp_path / "hooks.pkl"
    payload.write_bytes(cloudpickle.dumps([PlusOne(), JsonLineSink(str(tmp_path / "out"))]))
    probe = (
        "import pickle, sys\n"
        "assert not any(p.endswith('repo') for p in sys.path)\n"
        f"hooks = pickle.loads(open({str(payload)!r}, 'rb').read())\n"
        "print(type(hooks[0]).__name__, type(hooks[1]).__name__)\n"
    )
    env = {"PATH": "/usr/bin:/bin", "PYTHONPATH": ""}
    done = subprocess.run([sys.executable, "-c", probe], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
    assert done.stdout.split() == ["PlusOne", "JsonLineSink"]
