"""Reports about the inputs: how good the collectors' lines are, and a search index
of the text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import sensor_field_texts, strict_int, strict_long
from tidewater.operators.words import tokenize
from tidewater.plans.sensors import PARSED_LINES_SQL
from tidewater.plans.words import TOKENS_SQL
from tidewater.session import run_folder, small_shuffle_parts
from tidewater.sources.tables import read_table

# Expected-result SQL (DuckDB).
FEED_QUALITY_SQL = f"""
WITH p AS (
  SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM ({PARSED_LINES_SQL})
), r AS (
  SELECT *, CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS pts,
         split_part(source, '/', 1) AS feed, date_trunc('hour', arrived_at AT TIME ZONE 'UTC') AS hour,
         row_number() OVER (PARTITION BY value ORDER BY arrived_at, line_id) AS nth
  FROM p
)
SELECT feed, hour, count(*) AS lines, count(*) FILTER (valid) AS valid,
       count(*) FILTER (len(parts) < 3) AS bad_shape,
       count(*) FILTER (len(parts) >= 3 AND pts IS NULL) AS bad_ts,
       count(*) FILTER (len(parts) >= 3 AND pts IS NOT NULL AND NOT valid) AS bad_vc,
       count(*) FILTER (valid AND nth > 1) AS resent, count(DISTINCT id) FILTER (valid) AS sensors
FROM r GROUP BY feed, hour
"""

TEXT_SEARCH_INDEX_SQL = f"""
WITH l AS (SELECT path, line_no, value, min(line_id) AS line_id FROM text_lines GROUP BY ALL),
t AS (SELECT l.path, l.line_no, t.word FROM ({TOKENS_SQL}) t JOIN l USING (line_id) WHERE t.word != ''),
w AS (SELECT path, word, count(*) AS cnt, min(line_no) AS first_line FROM t GROUP BY ALL)
SELECT path, word, cnt, first_line, count(*) OVER (PARTITION BY word) AS files
FROM w
"""


def feed_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and hour: lines, what was wrong with bad ones, re-sent lines and sensors.

    A line is re-sent if an earlier one has the same text.  Only the first of each text
    is looked up, and the rest follow from the counts.
    """
    lines = read_table(spark, data_dir, "sensor_lines").select(
        F.substring_index("source", "/", 1).alias("feed"),
        F.timestamp_seconds(F.floor(F.unix_seconds("arrived_at") / 3600) * 3600).alias("hour"),
        "arrived_at",
        "line_id",
        "value",
        # Empty fields at the end are none.
        sensor_field_texts(F.regexp_replace("value", r",+\z", "")).alias("fields"),
    )
    shape, ts = F.size("fields") >= 3, strict_long(F.get("fields", 1)).isNotNull()
    vc = strict_int(F.get("fields", 2)).isNotNull()
    fault = F.when(~shape, "shape").when(~ts, "ts").when(~vc, "vc").otherwise("none")
    judged = lines.select("feed", "hour", "arrived_at", "line_id", "value", fault.alias("fault"), F.get("fields", 0).alias("id"))

    def number(kind: str):
        return F.count(F.when(F.col("fault") == kind, 1))

    counts = judged.groupBy("feed", "hour").agg(
        F.count("*").alias("lines"),
        number("none").alias("valid"),
        number("shape").alias("bad_shape"),
        number("ts").alias("bad_ts"),
        number("vc").alias("bad_vc"),
    )
    good = judged.filter("fault = 'none'")
    first = good.groupBy("value").agg(F.min_by(F.struct("feed", "hour"), F.struct("arrived_at", "line_id")).alias("at"))
    new = first.groupBy("at.feed", "at.hour").agg(F.count("*").alias("new"))
    sensors = good.select("feed", "hour", "id").distinct().groupBy("feed", "hour").agg(F.count("*").alias("sensors"))
    joined = counts.join(new, ["feed", "hour"], "left").join(sensors, ["feed", "hour"], "left")
    return joined.select(
        "feed", "hour", "lines", "valid", "bad_shape", "bad_ts", "bad_vc",
        (F.col("valid") - F.coalesce("new", F.lit(0))).alias("resent"),
        F.coalesce("sensors", F.lit(0)).alias("sensors"),
    )


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of this run and read back."""
    out = run_folder(df.sparkSession, label)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def index_words(lines: DataFrame) -> DataFrame:
    """For each word, the files that hold it, and how telling it is there.

    ``lines`` has ``path, line_no, value``; a line that was read twice counts once.
    The weight is the word's count in the file times the logarithm of how rare files
    with it are.

    The words of each file are needed twice, to count files and for the index, so they
    are stored.  How many files hold a word is stored too: Spark then knows its size,
    and can split a word that most files hold among tasks.
    """
    lines = lines.select("path", "line_no", "value").distinct()
    words = tokenize(lines, "value", keep=("path", "line_no")).filter("word != ''")
    counts = words.groupBy("path", "word").agg(F.count("*").alias("cnt"), F.min("line_no").alias("first_line"))
    found = _written(counts, "words-of-files")
    files = _written(found.groupBy("word").agg(F.count("*").alias("files")), "files-of-words")
    paths = lines.agg(F.count_distinct("path").alias("paths"))
    weight = F.col("cnt") * F.log(F.col("paths") / F.col("files"))
    # One row with the number of files goes to every task.
    return found.join(files, "word").join(F.broadcast(paths)).select(
        "path", "word", "cnt", "first_line", "files", weight.alias("weight")
    )


def text_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index of all text files, as a table.

    Counting words takes many times the memory of the shuffled text, so tasks get small parts.
    """
    lines = read_table(spark, data_dir, "text_lines")
    size = lines.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    with small_shuffle_parts(spark, size):
        return _written(index_words(lines), "search-index")
