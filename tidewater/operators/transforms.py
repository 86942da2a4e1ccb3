"""Stateless operators: parse, project, filter, flat-map, route and merge.

None of these keep state, so each works unchanged on a batch table and on
a streaming DataFrame.  All are Column expressions: they stay inside
Spark's generated code and push filters and column pruning to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import sensor_field_texts, strict_int, strict_long


def parse_sensor_lines(df: DataFrame, line: str = "value") -> DataFrame:
    """Add ``valid``, ``id``, ``ts`` and ``vc`` parsed from ``line``.

    Every input row stays, so one pass can feed both the readings
    (:func:`valid_readings`) and the quarantine (:func:`malformed_lines`).
    The split and the two number checks are separate projection steps, so
    each runs once per row rather than once per output column.
    """
    keep = [c for c in df.columns if c not in ("valid", "id", "ts", "vc")]
    fields = df.select(*keep, sensor_field_texts(F.col(line)).alias("__fields"))
    numbers = fields.select(
        *keep,
        F.get(F.col("__fields"), 0).alias("__id"),
        strict_long(F.get(F.col("__fields"), 1)).alias("__ts"),
        strict_int(F.get(F.col("__fields"), 2)).alias("__vc"),
        (F.size(F.col("__fields")) >= 3).alias("__three"),
    )
    valid = F.coalesce(
        F.col("__three") & F.col("__ts").isNotNull() & F.col("__vc").isNotNull(), F.lit(False)
    )
    return numbers.select(
        *keep,
        valid.alias("valid"),
        F.when(valid, F.col("__id")).alias("id"),
        F.when(valid, F.col("__ts")).alias("ts"),
        F.when(valid, F.col("__vc")).alias("vc"),
    )


def valid_readings(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The rows of valid lines: ``keep`` columns then id, ts, vc."""
    return parsed.filter(F.col("valid")).select(*keep, "id", "ts", "vc")


def malformed_lines(parsed: DataFrame, keep: Sequence[str] = ("value",)) -> DataFrame:
    """The rows of lines that did not parse, with the ``keep`` columns."""
    return parsed.filter(~F.col("valid")).select(*keep)


def parse_int_lines(df: DataFrame, line: str = "value", out: str = "value") -> DataFrame:
    """Add ``valid`` and the strictly parsed 32-bit integer ``out``."""
    parsed = df.withColumn("__int", strict_int(F.col(line)))
    return (
        parsed.withColumn("valid", F.col("__int").isNotNull())
        .withColumn(out, F.col("__int"))
        .drop("__int")
    )


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    return df.filter(F.col(column) == F.lit(value))


def flat_map_by_case(
    df: DataFrame,
    cases: Sequence[tuple[Column, Sequence[Column]]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Zero to many outputs per row, chosen by the first matching case.

    ``cases`` pairs a predicate with the values to emit, in order; a row
    that matches no case emits nothing.  Output: ``keep`` columns, ``pos``
    (1-based) and ``value`` (string).
    """
    chosen = F.array().cast("array<string>")
    for pred, values in reversed(list(cases)):
        chosen = F.when(pred, F.array(*[v.cast("string") for v in values])).otherwise(chosen)
    return df.select(*keep, F.posexplode(chosen).alias("pos", "value")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def route_first_match(
    df: DataFrame,
    routes: Sequence[tuple[str, Column]],
    default: str = "main",
    name: str = "route",
) -> DataFrame:
    """Give each row exactly one route: the first whose predicate holds.

    A null predicate counts as false, so every row gets a route.
    """
    label: Column = F.lit(default)
    for route, pred in reversed(list(routes)):
        label = F.when(F.coalesce(pred, F.lit(False)), F.lit(route)).otherwise(label)
    return df.withColumn(name, label)


def split_branches(
    df: DataFrame, branches: Mapping[str, Column], name: str = "branch"
) -> DataFrame:
    """Independent tests over one input, in one pass.

    A row appears once for every branch whose predicate holds, so it may
    appear in several branches or in none.
    """
    hits = F.array_compact(
        F.array(*[F.when(pred, F.lit(b)) for b, pred in branches.items()])
    )
    return df.withColumn(name, F.explode(hits))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge same-typed inputs by column name, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def connect_map(
    left: DataFrame,
    left_map: Sequence[Column],
    right: DataFrame,
    right_map: Sequence[Column],
) -> DataFrame:
    """Merge two differently typed inputs, each through its own mapping.

    Both mappings must produce the same column names and types.
    """
    return left.select(*left_map).unionByName(right.select(*right_map))
