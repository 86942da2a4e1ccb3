"""A stream of lines archived as text files that roll by size.

Every line goes to a part file in the folder of its bucket, such as the hour it
arrived.  A file is closed before it would exceed ``max_bytes``, and at the
end of its micro-batch, so a trigger of ten seconds also rolls files that get
no more lines.

A file counts once its micro-batch is committed: the list of a batch's files is
written last, in one step, and :func:`read_archive` reads listed files only.
What a failed task or a replayed batch left behind is never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery

from tidewater.sinks.files import MIB

#: The sub-folder that holds each micro-batch's list of files.
LISTS = "_committed"


def file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder, and the folder's path there."""
    if folder.startswith("file:") or "://" not in folder:
        return pafs.LocalFileSystem(), "/" + folder.removeprefix("file:").strip("/")
    return pafs.FileSystem.from_uri(folder.rstrip("/"))


@dataclass
class WrittenFiles(WriterCommitMessage):
    """The files that one task wrote, relative to the archive."""

    files: list[str]


class ArchiveWriter(DataSourceStreamArrowWriter):
    """Writes micro-batches with the columns ``bucket`` and ``value``."""

    def __init__(self, folder: str, prefix: str, max_bytes: int):
        self.folder, self.prefix, self.max_bytes = folder, prefix, max_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        fs, base = file_system(self.folder)
        names: list[str] = []
        open_files: dict[str, tuple[pa.NativeFile, int]] = {}  # one for each bucket, with its size
        try:
            for batch in iterator:
                for bucket in pc.unique(batch["bucket"]).to_pylist():
                    for value in batch.filter(pc.equal(batch["bucket"], bucket))["value"]:
                        line = value.as_py().encode() + b"\n"
                        out, size = open_files.get(bucket, (None, 0))
                        if out is None or size + len(line) > self.max_bytes and size:
                            if out is not None:
                                out.close()
                            fs.create_dir(f"{base}/{bucket}", recursive=True)
                            names.append(f"{bucket}/{self.prefix}-{uuid.uuid4().hex}.txt")
                            out, size = fs.open_output_stream(f"{base}/{names[-1]}"), 0
                        out.write(line)
                        open_files[bucket] = out, size + len(line)
        finally:
            for out, _ in open_files.values():
                out.close()
        return WrittenFiles(names)

    def _delete(self, messages: list[WrittenFiles | None]) -> None:
        fs, base = file_system(self.folder)
        for message in messages:
            for name in message.files if message else ():
                fs.delete_file(f"{base}/{name}")

    def commit(self, messages: list[WrittenFiles | None], batchId: int) -> None:
        fs, base = file_system(self.folder)
        target = f"{base}/{LISTS}/{batchId:012d}.json"
        if fs.get_file_info(target).type != pafs.FileType.NotFound:
            # The batch was committed before a restart; this is its replay.
            self._delete(messages)
            return
        fs.create_dir(f"{base}/{LISTS}", recursive=True)
        draft = f"{base}/{LISTS}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(draft) as out:
            for message in messages:
                for name in message.files if message else ():
                    out.write(json.dumps({"file": name}).encode() + b"\n")
        fs.move(draft, target)

    def abort(self, messages: list[WrittenFiles | None], batchId: int) -> None:
        self._delete(messages)


class TextArchive(DataSource):
    """The format ``text_archive`` for ``writeStream``: ``path``, ``prefix``, ``max_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "text_archive"

    def streamWriter(self, schema, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(
            self.options["path"], self.options.get("prefix", "part"), int(self.options.get("max_bytes", MIB))
        )


def start_text_archive(
    lines: DataFrame, path: str, checkpoint: str, bucket: Column,
    prefix: str = "part", max_bytes: int = MIB, trigger: str | None = "10 seconds",
) -> StreamingQuery:
    """Archive the ``value`` of a stream's rows, with one folder per ``bucket``."""
    lines.sparkSession.dataSource.register(TextArchive)
    writer = (
        lines.select(bucket.alias("bucket"), "value")
        .writeStream.format("text_archive")
        .option("path", path)
        .option("prefix", prefix)
        .option("max_bytes", max_bytes)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived line: ``bucket``, ``file`` (its name) and ``value``."""
    committed = spark.read.schema("file string").json(f"{path}/{LISTS}").withColumnRenamed("file", "committed")
    lines = spark.read.schema("value string").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt")
    # Buckets may hold characters that a URI escapes.
    place = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    found = lines.text(path).select(F.substring_index(place, "/", -2).alias("place"), "value")
    found = found.join(committed, F.col("place") == F.col("committed"), "left_semi")
    return found.select(
        F.substring_index("place", "/", 1).alias("bucket"), F.substring_index("place", "/", -1).alias("file"), "value"
    )
