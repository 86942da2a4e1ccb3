"""Reading the Parquet tables the jobs run on, as batches or as streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import run_folder
from tidewater.sources.text import ANY_AGE

#: Bytes of files that one micro-batch of a table takes.  Every micro-batch has fixed
#: costs, so a table in many small files mustn't need one for each.
BATCH_BYTES = 128 << 20


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def _located(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and its path there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The same table read as a stream of its files.

    The schema is fixed from the table's footer (streams never infer).  A
    table may be a single file or a folder of files; a single file is read
    through its folder with a glob filter, since a stream source needs a
    folder.  A micro-batch takes whole files, up to
    ``max_bytes_per_trigger``, or all of them.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    fs, place = _located(spark, path)
    if fs.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(
        base_dir.rstrip("/")
    )


def stream_table_in_order(
    spark: SparkSession,
    base_dir: str,
    name: str,
    order: Sequence[str],
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """The table as a stream whose micro-batches follow each other in ``order``.

    A stream takes files by their age, which needn't be the order of their rows.
    So a table of more than one micro-batch is first sorted into files of
    consecutive ranges, in a new folder of this run, whose times rise with the rows.
    """
    fs, place = _located(spark, table_path(base_dir, name))
    size = fs.getContentSummary(place).getLength()
    if size <= max_bytes_per_trigger:
        return stream_table(spark, base_dir, name, max_bytes_per_trigger)
    folder = run_folder(spark, f"ordered-{name}")
    files = 8 * -(-size // max_bytes_per_trigger)
    ordered = table_path(folder, name)
    read_table(spark, base_dir, name).repartitionByRange(files, *order).write.parquet(ordered)
    fs, place = _located(spark, ordered)
    parts = [s.getPath() for s in fs.listStatus(place) if s.getPath().getName().startswith("part-")]
    for i, part in enumerate(sorted(parts, key=lambda p: p.getName())):
        fs.setTimes(part, 1_700_000_000_000 + i * 1000, -1)
    return stream_table(spark, folder, name, max_bytes_per_trigger)
