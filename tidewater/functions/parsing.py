"""Strict parsing of sensor lines and integer lines as Column expressions.

A sensor line is ``<id>,<ts>,<vc>``.  The rules follow Java's
``String.split(",")`` followed by ``Long.parseLong``/``Integer.parseInt``:

* the line is split at every comma and trailing empty fields are dropped
  (only the first three fields matter, so :func:`sensor_field_texts`
  splits into at most four);
* at least three fields must remain; the first (possibly empty) is the id,
  kept exactly; fields after the third are ignored;
* ts is an optional sign and ASCII digits within signed 64 bits, vc the
  same within signed 32 bits.  Nothing is trimmed, so spaces, ``\\r``,
  decimals or exponents make a line invalid.

Everything stays in JVM expressions (regex match plus ``try_cast``), so
parsing runs inside whole-stage code generation and streams unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign then one or more ASCII digits, anchored with \A and \z
# (Java's "$" would also accept a trailing "\r" or "\n").
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

SENSOR_SCHEMA = "id string, ts bigint, vc int"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: Column | str) -> Column:
    """``text`` as a bigint if it is a signed ASCII integer in range, else null."""
    t = _col(text)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))


def strict_int(text: Column | str) -> Column:
    """``text`` as an int if it is a signed ASCII integer in 32-bit range, else null."""
    t = _col(text)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))


def sensor_field_texts(line: Column | str) -> Column:
    """The line split into at most four comma fields.

    Java drops only *trailing* empty fields, so the first three fields of a
    line are the same whether or not the rest is split further: splitting
    into ``id``, ``ts``, ``vc`` and "the rest" needs no trailing-comma pass.
    """
    return F.split(_col(line), ",", 4)


def sensor_fields(line: Column | str) -> Column:
    """Parse an ``id,ts,vc`` line into ``struct<valid, id, ts, vc>``.

    ``valid`` is never null; ``id``, ``ts`` and ``vc`` are null when the
    line is invalid.
    """
    fields = sensor_field_texts(line)
    ts = strict_long(F.get(fields, 1))
    vc = strict_int(F.get(fields, 2))
    valid = F.coalesce(
        (F.size(fields) >= 3) & ts.isNotNull() & vc.isNotNull(), F.lit(False)
    )
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.get(fields, 0)).alias("id"),
        F.when(valid, ts).alias("ts"),
        F.when(valid, vc).alias("vc"),
    )
