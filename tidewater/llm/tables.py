"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage where several jobs use a result, so a lost executor
    costs a read and not a recomputation.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame, size: int = 4 << 20) -> DataFrame:
    """``docs``, with its session set to pass Python about ``size`` bytes at once.

    Ten thousand texts, Spark's usual batch, can be more than a worker's memory.
    A longer text still comes whole, in a batch of its own.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    return docs


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary_words(path: str, shortest: int = 3) -> list[str]:
    """The whole words of letters a to z in a vocabulary with word ends."""
    with open(path, encoding="utf-8") as f:
        pieces = json.load(f)["model"]["vocab"]
    words = (piece.removesuffix("</w>") for piece in pieces if piece.endswith("</w>"))
    return [word for word in words if len(word) >= shortest and word.isascii() and word.isalpha()]
