"""From raw documents to packed training sequences, stage by stage.

``run(spark, data_dir)`` reads the ``documents`` table of a folder and applies
all stages.  Each stage is written as Parquet and read back by the next, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.languages import identify, language_samples
from tidewater.llm.near_duplicates import without_near_duplicates
from tidewater.llm.packing import pack
from tidewater.llm.personal import redact
from tidewater.llm.tables import read_table, stored, tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    judged = identify(docs, language_samples(docs))
    return judged.filter("not lang_rejected").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redact(docs).withColumn("n_chars", length)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All tokens packed into sequences of 4096."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
