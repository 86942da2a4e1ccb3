"""File outputs: partitioned tables, hour-bucketed text and rolling text files.

Writers take the output folder as an argument.  Text outputs hold one
newline-terminated UTF-8 line per row; reading them back ends lines at
``\\n``, ``\\r\\n`` or a lone ``\\r``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.running import keyed_running

MIB = 1 << 20


def write_partitioned(df: DataFrame, path: str, column: str, fmt: str = "parquet") -> str:
    """Write ``df`` with one sub-folder per value of ``column``; returns ``path``.

    Each value (a route, a branch, an hour) becomes its own output, written
    in the same single pass over the input.
    """
    df.write.mode("errorifexists").partitionBy(column).format(fmt).save(path)
    return path


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, column: str, fmt: str = "parquet"
) -> DataFrame:
    """Read a folder written by :func:`write_partitioned`.

    The partition column is read as text exactly as written (no type
    inference turns an hour like ``2026-05-04 06`` into a timestamp).
    """
    fields = [f for f in schema.fields if f.name != column]
    full = T.StructType(fields + [T.StructField(column, T.StringType())])
    return spark.read.schema(full).option("basePath", path).format(fmt).load(path)


def set_aside_invalid(parsed: DataFrame, path: str) -> DataFrame:
    """Write rows that are ``valid`` and those that aren't apart, in one pass.

    Returns the valid ones as written; the others stay under
    ``valid=false`` in ``path`` for whoever looks after them.
    """
    write_partitioned(parsed, path, "valid")
    return read_partitioned(parsed.sparkSession, path, parsed.schema, "valid").filter("valid = 'true'").drop("valid")


def hour_bucket(ts: Column | str, zone: str = "UTC") -> Column:
    """The hour of ``ts`` in ``zone`` as text ``yyyy-MM-dd HH``.

    Independent of the session time zone.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    # Count from an instant, since local times repeat when summer time ends.
    in_utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_micros(t) / F.lit(1_000_000))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), in_utc)
    return F.date_format(local, "yyyy-MM-dd HH")


def write_text_buckets(df: DataFrame, path: str, bucket: str = "bucket", line: str = "value") -> str:
    """Write ``line`` as text, one folder per value of ``bucket``.

    Rows are not shuffled by bucket: every task writes its own rows of each
    bucket, so a busy hour is written by many tasks in parallel rather than
    funnelled through one.
    """
    out = df.select(line, bucket)
    out.write.mode("errorifexists").partitionBy(bucket).text(path)
    return path


def read_text_buckets(spark: SparkSession, path: str, bucket: str = "bucket") -> DataFrame:
    """Lines of a folder written by :func:`write_text_buckets`: bucket, value."""
    schema = T.StructType(
        [T.StructField("value", T.StringType()), T.StructField(bucket, T.StringType())]
    )
    return spark.read.schema(schema).option("basePath", path).text(path).select(bucket, "value")


def roll_groups(
    df: DataFrame,
    order: list[str],
    line: str = "value",
    max_bytes: int = MIB,
    n_buckets: int | None = None,
) -> DataFrame:
    """Number the rows into file groups of at most ``max_bytes`` each.

    Each row costs its UTF-8 length plus one newline.  A running byte total
    in ``order`` (see :mod:`tidewater.operators.running`) gives each row the
    group ``floor(bytes before it / max_bytes)``, so a group exceeds the
    limit only by its last line.
    """
    sized = df.withColumn("__bytes", F.octet_length(F.col(line)) + F.lit(1))
    totals = keyed_running(
        sized, [], order, {"__upto": ("sum", F.col("__bytes"))}, n_buckets=n_buckets
    )
    return totals.withColumn(
        "roll", F.floor((F.col("__upto") - F.col("__bytes")) / F.lit(max_bytes)).cast("long")
    ).drop("__bytes", "__upto")


def write_rolling_text(
    df: DataFrame,
    path: str,
    order: list[str],
    line: str = "value",
    max_bytes: int = MIB,
    prefix: str = "part",
) -> str:
    """Write ``line`` as text part files that roll at about ``max_bytes``.

    Rows are grouped by :func:`roll_groups`; each group is written by
    exactly one task into its own folder ``<prefix>=<group>``, so every file
    is one group.  Spark tasks each write many groups, so the number of
    tasks does not grow with the number of files.
    """
    grouped = roll_groups(df, order, line, max_bytes)
    n_tasks = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (
        grouped.repartitionByRange(n_tasks, "roll")
        .sortWithinPartitions("roll", *order)
        .select(line, F.format_string("%08d", F.col("roll")).alias(prefix))
        .write.mode("errorifexists")
        .partitionBy(prefix)
        .text(path)
    )
    return path


def written_files(spark: SparkSession, path: str, suffix: str = ".txt") -> DataFrame:
    """One row per data file under ``path``: file (relative path), bytes, lines.

    Sizes come from the file listing; line counts from reading the files.
    """
    lines = (
        spark.read.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .load(path)
        .select(F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_size").alias("bytes"))
        .groupBy("uri", "bytes")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    root = path.rstrip("/") + "/"
    rel = F.regexp_extract(F.col("uri"), r"([^/]+/[^/]+)$", 1)
    return lines.select(
        F.when(F.col("uri").contains(root), F.substring_index(F.col("uri"), root, -1)).otherwise(rel).alias("file"),
        F.col("bytes").cast("bigint").alias("bytes"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def start_rolling_text_stream(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    line: str = "value",
    max_records_per_file: int = 100_000,
    idle_roll: str = "10 seconds",
):
    """Append a stream of lines as text part files.

    Spark's file sink starts new files at every micro-batch, so a file is
    rolled after at most ``idle_roll`` (the trigger interval), and within a
    micro-batch after ``max_records_per_file`` lines.  The sink's own log
    records which files belong to committed micro-batches, so a restart
    neither loses nor repeats lines.
    """
    return (
        lines.select(line)
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_records_per_file)
        .trigger(processingTime=idle_roll)
        .start()
    )
