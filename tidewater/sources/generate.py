"""Generated records: an index mapped through an expression.

A bounded batch is ``spark.range(count)`` mapped to a record.  As a stream, a
source of its own gives out ``rows_per_second`` indexes up to the same end, and
its checkpoint remembers how many; :func:`run_to_end` runs a query over it.
Indexes start at 0.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.streaming import StreamingQuery

#: Indexes in one row of the streaming source.
RANGE = 100_000


def numbered_text(index: Column, prefix: str = "Number:") -> Column:
    """``<prefix><index>`` as text."""
    return F.concat(F.lit(prefix), index.cast("string"))


def generate(
    spark: SparkSession,
    count: int,
    make: Callable[[Column], Column] = numbered_text,
    name: str = "value",
) -> DataFrame:
    """``count`` records ``make(i)`` for ``i`` in ``0 .. count - 1``."""
    return spark.range(count).select(make(F.col("id")).alias(name))


class NumberStream(SimpleDataSourceStreamReader):
    """Gives out ranges of indexes; an offset is the next index, and the last is ``count``.

    Ranges are a few numbers for any rate; tasks turn them into rows.
    """

    def __init__(self, count: int, rate: float):
        self.count, self.rate, self.last_read = count, rate, time.monotonic()

    def initialOffset(self) -> dict:
        return {"next": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple[int, int]], dict]:
        if start["next"] >= self.count:
            return iter(()), start
        # Wait until one is due, so the stream has no pause that looks like its end.
        while (due := int((time.monotonic() - self.last_read) * self.rate)) < 1:
            time.sleep(min(1 / self.rate, 0.1))
        self.last_read += due / self.rate
        end = {"next": min(start["next"] + due, self.count)}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple[int, int]]:
        return iter([(i, min(i + RANGE, end["next"]) - 1) for i in range(start["next"], end["next"], RANGE)])


class NumberSource(DataSource):
    """The format ``bounded_numbers`` for ``readStream``: ``count``, ``rowsPerSecond``."""

    @classmethod
    def name(cls) -> str:
        return "bounded_numbers"

    def schema(self) -> str:
        return "first long, last long"

    def simpleStreamReader(self, schema) -> NumberStream:
        return NumberStream(int(self.options["count"]), float(self.options.get("rowsPerSecond", 1)))


def generate_stream(
    spark: SparkSession,
    count: int,
    rows_per_second: float = 1,
    make: Callable[[Column], Column] = numbered_text,
    name: str = "value",
) -> DataFrame:
    """The same records as a stream at ``rows_per_second`` that has an end."""
    spark.dataSource.register(NumberSource)
    numbers = spark.readStream.format("bounded_numbers").option("count", count).option("rowsPerSecond", rows_per_second)
    index = F.explode(F.sequence("first", "last")).alias("index")
    return numbers.load().select(index).select(make(F.col("index")).alias(name))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query has all records of a stream with an end, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
