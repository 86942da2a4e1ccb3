"""Word-count jobs over the lines of text files (table ``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.running import order_bounds
from tidewater.operators.words import running_word_counts, tokenize, word_counts
from tidewater.session import run_folder
from tidewater.sources.tables import read_table
from tidewater.sources.text import read_text_files

# Expected-result SQL (DuckDB) for the tokenizer: Java-style split on runs of the six ASCII
# whitespace characters, with a leading empty token, trailing empties
# dropped and whitespace-only lines giving nothing.
TOKENS_SQL = r"""
WITH lines AS (
  SELECT line_id, value FROM text_lines
), pieces AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(value, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''),
                                         '[ \t\n\x0B\f\r]+')
         END AS words
  FROM lines
)
SELECT line_id, CAST(i AS INTEGER) AS pos, words[i] AS word
FROM pieces, range(1, len(words) + 1) AS r(i)
"""

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM ({TOKENS_SQL}) GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS BIGINT) AS cnt
FROM ({TOKENS_SQL})
"""


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line: line_id, pos, word."""
    lines = read_table(spark, data_dir, "text_lines")
    return tokenize(lines, "value", keep=("line_id",))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per distinct word over all lines, as an output table: word, cnt."""
    counts, out = word_counts(text_tokens(spark, data_dir)), run_folder(spark, "word-counts")
    counts.write.parquet(out)
    return spark.read.schema(counts.schema).parquet(out)


def count_words_in_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Final count per distinct word of all text files under ``folder``, written to ``out``."""
    counts = word_counts(tokenize(read_text_files(spark, folder), "value"))
    counts.write.parquet(out)
    return spark.read.schema(counts.schema).parquet(out)


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running count of a word at each occurrence: line_id, pos, word, cnt.

    The line-id range comes from the raw lines, not from the tokens.
    """
    bounds = order_bounds(read_table(spark, data_dir, "text_lines"), F.col("line_id"))
    return running_word_counts(text_tokens(spark, data_dir), bounds=bounds).select(
        "line_id", "pos", "word", "cnt"
    )
