from pyspark.sql import functions as F

from tidewater.functions.text import key_before_first_comma, split_words, utf8_text
from tidewater.operators.transforms import parse_int_lines, parse_sensor_lines


def _parse(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    rows = parse_sensor_lines(df).orderBy("line_id").collect()
    return [(r.valid, r.id, r.ts, r.vc) for r in rows]


def test_valid_sensor_lines(spark):
    got = _parse(spark, ["s7,+17,-3", "s7,17,3,extra", "s7,17,3,", ",17,3", "s1,1,2", "s7,17,3,\r", "s7,17,3,,x"])
    assert got == [
        (True, "s7", 17, -3),
        (True, "s7", 17, 3),
        (True, "s7", 17, 3),
        (True, "", 17, 3),
        (True, "s1", 1, 2),
        (True, "s7", 17, 3),
        (True, "s7", 17, 3),
    ]


def test_invalid_sensor_lines(spark):
    bad = [
        "", ",,,", "s7,17", "s7, 17,3", "s7,17,3.0", "s7,17,3\r", "s7,17,2147483648",
        "s7;17;3", "s7,17,,", "s7,1e3,3", "s7,0x1,3", "s7,--1,3", "s7,9223372036854775808,1",
        " s7,17,3 ", "s1,1", None,
    ]
    assert all(valid is False and i is None for valid, i, _, _ in _parse(spark, bad))


def test_number_limits(spark):
    got = _parse(spark, ["a,9223372036854775807,2147483647", "a,-9223372036854775808,-2147483648", "a,007,-0"])
    assert got == [
        (True, "a", 9223372036854775807, 2147483647),
        (True, "a", -9223372036854775808, -2147483648),
        (True, "a", 7, 0),
    ]


def test_integer_lines(spark):
    values = ["12", "+7", "-0", "007", " 1", "1.0", "1e3", "0x10", "--1", "+", "-", "", "2147483647",
              "2147483648", "-2147483649", "12345678901234567890", "word"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.value for r in parse_int_lines(df, "value", "n").collect()]
    parsed = {v: r for v, r in zip(values, [r.n for r in parse_int_lines(df, "value", "n").collect()])}
    assert got == values
    assert parsed == {
        "12": 12, "+7": 7, "-0": 0, "007": 7, " 1": None, "1.0": None, "1e3": None, "0x10": None,
        "--1": None, "+": None, "-": None, "": None, "2147483647": 2147483647, "2147483648": None,
        "-2147483649": None, "12345678901234567890": None, "word": None,
    }


def test_split_words_java_semantics(spark):
    cases = {
        " a b ": ["", "a", "b"],
        "": [""],
        "  ": [],
        "\t\x0b\f\r\n": [],
        "hello java": ["hello", "java"],
        "a b c": ["a b", "c"],
        "x　y": ["x　y"],
        "Flow, flow": ["Flow,", "flow"],
        "a\x0bb": ["a", "b"],
        "a \r": ["a"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: list(r.words) for r in df.select("value", split_words("value").alias("words")).collect()}
    assert got == cases


def test_utf8_decoding_replaces_each_invalid_run(spark):
    samples = [
        b"ok", b"", b"caf\xc3\xa9", b"\xff", b"a\xe2\x82", b"\xf0\x9f\x98", b"\xc3\x28",
        b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"x\r", b"\x80\x80abc\xc0\xaf", None,
    ]
    df = spark.createDataFrame([(b,) for b in samples], "value binary")
    got = [r.text for r in df.select(utf8_text("value").alias("text")).collect()]
    want = [None if b is None else b.decode("utf-8", "replace") for b in samples]
    assert got == want


def test_key_before_first_comma(spark):
    lines = ["s1,5,7", " s1,5,7", "abc", ",1,2", "", ",,,"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r.k for r in df.select(key_before_first_comma(F.col("value")).alias("k")).collect()]
    assert got == ["s1", " s1", "abc", "", "", ""]
