"""Text files as lines: a batch scan of a folder, or a watched folder as a stream.

Lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r`` and lose their
terminator; no other character changes.  The schema is always the fixed
one-column ``value string`` (nothing is inferred), plus, on request, the
file each line came from, relative to the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "value string"


def relative_file(folder: str) -> Column:
    """The path of a row's file relative to ``folder`` (URI-decoded)."""
    root = folder.rstrip("/") + "/"
    uri = F.col("_metadata.file_path")
    tail = F.substring_index(uri, root, -1)
    # A literal "+" in a URI path is not a space; keep it through decoding.
    return F.url_decode(F.replace(tail, F.lit("+"), F.lit("%2B")))


def read_text_files(spark: SparkSession, folder: str, with_file: bool = False) -> DataFrame:
    """Every line of every file under ``folder`` (searched recursively)."""
    lines = spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").text(folder)
    if with_file:
        return lines.select(relative_file(folder).alias("file"), "value")
    return lines


#: Streams skip files older than this, counted from the newest; so none is skipped.
ANY_AGE = "36500d"


def read_line_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int = 1000,
    with_file: bool = True,
    archive: str | None = None,
) -> DataFrame:
    """Lines of files as they appear in a watched ``folder``, as a stream.

    Files are taken oldest first, at most ``max_files_per_trigger`` per
    micro-batch, and each file exactly once: the stream's checkpoint
    records which files were consumed.  Files must appear complete (moved
    in, not written in place); how old they are doesn't matter.  With an
    ``archive`` folder, consumed files are moved there, which keeps the
    listing of ``folder`` short.
    """
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .option("recursiveFileLookup", "true")
    )
    if archive:
        lines = lines.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    lines = lines.text(folder)
    if with_file:
        return lines.select(relative_file(folder).alias("file"), "value")
    return lines
