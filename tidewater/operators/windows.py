"""Windows over keyed readings: time, session, count and trigger windows.

Time windows are half-open ``[start, end)`` and aligned to the epoch; a
window that holds no row emits nothing.  Every window here is a grouped
aggregate on ``(key, window)``, so Spark combines partial results before
the shuffle and a busy key is split across its many windows.

Count and trigger windows need a per-key row number or running count,
taken from :mod:`tidewater.operators.running`, after which they are plain
grouped aggregates too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.running import default_buckets, keyed_running, with_range_bucket

READING = ("id", "ts", "vc")


def event_time(ts_seconds: Column | str) -> Column:
    """Epoch seconds as a timestamp; null outside the years 1 to 9999."""
    t = F.col(ts_seconds) if isinstance(ts_seconds, str) else ts_seconds
    return F.when(t.between(-62_135_596_800, 253_402_300_799), F.timestamp_seconds(t))


def windowed(
    df: DataFrame,
    keys: Sequence[str],
    time: Column,
    size: str,
    aggs: Sequence[Column],
    slide: str | None = None,
) -> DataFrame:
    """Group by ``keys`` and the time windows of ``time``.

    Output: keys, ``window_start``, ``window_end`` and the ``aggs``.  With
    ``slide`` the windows overlap and a row belongs to every window that
    covers it.
    """
    w = F.window(time, size, slide) if slide else F.window(time, size)
    grouped = df.groupBy(*keys, w.alias("__w")).agg(*aggs)
    rest = [c for c in grouped.columns if c not in (*keys, "__w")]
    return grouped.select(
        *keys,
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        *rest,
    )


def window_number(ts: Column | str, size: int) -> Column:
    """The number of the window of ``size`` seconds that holds epoch second ``ts``.

    Window ``n`` starts at ``n * size``.  Any 64-bit time has a number, also one that
    no timestamp can hold.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.call_function("div", t, F.lit(size)) - F.when(t % size < 0, 1).otherwise(0)


def window_bounds(number: Column | str, step: int, size: int) -> tuple[Column, Column]:
    """Start and end of windows of ``size`` seconds every ``step``; null outside the years 1 to 9999."""
    start = F.try_multiply(F.col(number) if isinstance(number, str) else number, F.lit(step))
    return event_time(start).alias("window_start"), event_time(F.try_add(start, F.lit(size))).alias("window_end")


def event_windows(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size: int,
    aggs: Sequence[Column],
    slide: int | None = None,
) -> DataFrame:
    """Group by ``keys`` and the event-time windows of ``ts``, in epoch seconds.

    Output: keys, ``window_no`` (see :func:`window_number`, counted in slides),
    ``window_start``, ``window_end`` and the ``aggs``.  Rows are grouped by number,
    so none is lost or merged with others because its time is out of the range of
    timestamps.  With ``slide``, which divides ``size``, windows overlap.
    """
    step = slide or size
    if size % step:
        raise ValueError("the slide must divide the size")
    last = window_number(ts, step)
    first = last - (size // step - 1)
    number = last if step == size else F.explode(F.sequence(first, last))
    grouped = df.withColumn("window_no", number).groupBy(*keys, "window_no").agg(*aggs)
    rest = [c for c in grouped.columns if c not in (*keys, "window_no")]
    return grouped.select(*keys, "window_no", *window_bounds("window_no", step, size), *rest)


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    time: Column,
    gap: str,
    aggs: Sequence[Column],
    order: Sequence[str] = (),
    bounds: tuple | None = None,
) -> DataFrame:
    """Per-key sessions of ``time``: a gap longer than ``gap`` starts a new one.

    Each row opens ``[time, time + gap)``; overlapping or touching
    intervals merge.  Output: keys, ``session_start`` (first time),
    ``session_end`` (last time + gap) and the ``aggs``.

    Spark's ``session_window`` merges sessions after shuffling every row of
    a key to one task; that suits a stream's micro-batches, and is what this
    uses on streaming input.  On a table, :func:`gap_sessions` does the same
    without gathering a key.
    """
    if df.isStreaming:
        grouped = df.groupBy(*keys, F.session_window(time, gap).alias("__s")).agg(*aggs)
        rest = [c for c in grouped.columns if c not in (*keys, "__s")]
        return grouped.select(
            *keys,
            F.col("__s.start").alias("session_start"),
            F.col("__s.end").alias("session_end"),
            *rest,
        )
    return gap_sessions(df, keys, time, gap, aggs, order, bounds=bounds)


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time: Column,
    gap: str,
    aggs: Sequence[Column],
    order: Sequence[str] = (),
    n_buckets: int | None = None,
    bounds: tuple | None = None,
) -> DataFrame:
    """Sessions of a table, numbered without gathering a key in one task.

    A row starts a new session when the previous time of its key is more
    than ``gap`` before it (or there is none); the running count of starts
    numbers the sessions, and each session is then a grouped aggregate.

    The time order is cut into ranges (as in
    :func:`tidewater.operators.running.keyed_running`).  Inside a
    ``(key, range)`` a window finds each row's previous time and counts
    session starts.  A small table with one row per ``(key, range)`` carries
    what a range needs from earlier ones -- the last time before it and the
    number of sessions started before it.  ``order`` breaks ties between
    equal times.  ``bounds`` optionally covers ``time`` in epoch micros.
    """
    keys = list(keys)
    gap_us = F.expr(f"INTERVAL {gap}")
    gap_micros = F.unix_micros(F.lit("1970-01-01 00:00:00").cast("timestamp") + gap_us)
    stamped = df.withColumn("_t", time).withColumn("_tus", F.unix_micros(F.col("_t")))
    for k in keys:
        stamped = stamped.filter(F.col(k).isNotNull())
    if n_buckets is None:
        n_buckets = default_buckets(stamped)
    stamped = with_range_bucket(stamped, "_b", F.col("_tus"), n_buckets, bounds)

    w_in = Window.partitionBy(*keys, "_b").orderBy("_tus", *order)
    prev_t = F.lag("_tus").over(w_in)
    inner = stamped.withColumn(
        "_local", F.when(prev_t.isNotNull() & (F.col("_tus") - prev_t > gap_micros), 1).otherwise(0)
    ).withColumn(
        "_local_run", F.sum("_local").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    per_range = inner.groupBy(*keys, "_b").agg(
        F.min("_tus").alias("_first_t"), F.max("_tus").alias("_last_t"), F.sum("_local").alias("_starts_in")
    )
    w_ranges = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.withColumn("_before_t", F.max("_last_t").over(w_ranges)).withColumn(
        "_opens",
        F.when(F.col("_before_t").isNull() | (F.col("_first_t") - F.col("_before_t") > gap_micros), 1).otherwise(0),
    )
    carried = carried.withColumn(
        "_sessions_before", F.coalesce(F.sum(F.col("_opens") + F.col("_starts_in")).over(w_ranges), F.lit(0))
    ).select(
        *[F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)],
        F.col("_b").alias("_cb"),
        (F.col("_sessions_before") + F.col("_opens")).alias("_offset"),
    )
    cond = [F.col(k) == F.col(f"_ck{i}") for i, k in enumerate(keys)] + [F.col("_b") == F.col("_cb")]
    numbered = inner.join(carried, cond, "left").withColumn(
        "_session", F.col("_offset") + F.col("_local_run")
    )
    return numbered.groupBy(*keys, "_session").agg(
        F.min("_t").alias("session_start"), (F.max("_t") + gap_us).alias("session_end"), *aggs
    ).drop("_session")


def count_and_sum(value: str = "vc") -> list[Column]:
    """``cnt`` (rows, nulls and repeats included) and bigint ``vc_sum``."""
    return [
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.col(value).cast("bigint")).alias("vc_sum"),
    ]


def last_arrived_and_sum(order: Sequence[str], ts: str = "ts", value: str = "vc") -> list[Column]:
    """Fold of a window: ``ts`` of the last-arrived row, bigint sum ``vc``."""
    return [
        F.max_by(F.col(ts), F.struct(*[F.col(o) for o in order])).alias(ts),
        F.sum(F.col(value).cast("bigint")).alias(value),
    ]


def sum_as_text(value: str = "vc", name: str = "vc_sum") -> list[Column]:
    """The exact bigint sum of ``value`` written as a decimal string."""
    return [F.sum(F.col(value).cast("bigint")).cast("string").alias(name)]


def report_elements(order: Sequence[str], fields: Sequence[str] = READING) -> list[Column]:
    """``cnt`` and ``elements``: the window's rows as structs, in ``order``.

    Holds a whole window in one row; use it when the rows are the report.
    """
    tagged = F.struct(
        *[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)],
        *[F.col(f) for f in fields],
    )
    ordered = F.array_sort(F.collect_list(tagged))
    return [
        F.count(F.lit(1)).alias("cnt"),
        F.transform(ordered, lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(
            "elements"
        ),
    ]


def count_windows(
    df: DataFrame,
    key: str,
    order: str,
    size: int,
    value: str = "vc",
) -> DataFrame:
    """Tumbling count windows: every ``size`` rows of a key fire once.

    Rows are numbered per key in ``order``; rows ``1..size`` form window 1
    and so on.  A tail shorter than ``size`` never fires.  Output: key,
    window_no, first_seq, last_seq and vc_sum (bigint, null if all null).
    """
    numbered = keyed_running(df, [key], [order], {"_rn": ("count", F.lit(1))})
    return (
        numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / size).cast("long") + 1)
        .groupBy(key, "window_no")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.min(order).alias("first_seq"),
            F.max(order).alias("last_seq"),
            F.sum(F.col(value).cast("bigint")).alias("vc_sum"),
        )
        .filter(F.col("__n") == size)
        .drop("__n")
    )


def sliding_count_windows(
    df: DataFrame,
    key: str,
    order: str,
    size: int,
    slide: int,
    value: str = "vc",
) -> DataFrame:
    """Sliding count windows: fire at every ``slide``-th row over the last ``size``.

    Firing ``f`` happens at row ``r = f * slide`` and covers rows
    ``max(1, r - size + 1) .. r``.  Each row is copied to the (at most
    ``ceil(size / slide)``) firings that cover it, and each firing is a
    small grouped aggregate, so no key is gathered in one task.  Output:
    key, fire_no, last_seq, cnt and vc_sum.
    """
    numbered = keyed_running(df, [key], [order], {"_rn": ("count", F.lit(1))})
    rn = F.col("_rn")
    first_fire = F.ceil(rn / slide).cast("long")
    last_fire = F.floor((rn + size - 1) / slide).cast("long")
    fires = numbered.withColumn(
        "fire_no", F.explode(F.sequence(first_fire, F.greatest(first_fire, last_fire)))
    ).filter(F.col("fire_no") * slide <= rn + size - 1)
    return (
        fires.groupBy(key, "fire_no")
        .agg(
            F.max(rn).alias("__last_rn"),
            F.max_by(F.col(order), rn).alias("last_seq"),
            F.count(F.lit(1)).alias("cnt"),
            F.sum(F.col(value).cast("bigint")).alias("vc_sum"),
        )
        .filter(F.col("__last_rn") == F.col("fire_no") * slide)
        .drop("__last_rn")
    )


def trigger_windows(
    df: DataFrame,
    key: str,
    order: str,
    fires: Column,
    value: str = "vc",
) -> DataFrame:
    """One open window per key that fires and clears on a predicate.

    Rows gather in order; a row for which ``fires`` holds joins the window,
    fires it and empties it.  Rows after a key's last firing never fire.
    The window of a row is one more than the number of firing rows before
    it.  Output: key, fire_no, last_seq, cnt and vc_sum.
    """
    marked = df.withColumn("_fire", F.coalesce(fires, F.lit(False)).cast("int"))
    counted = keyed_running(marked, [key], [order], {"_fired": ("sum", F.col("_fire"))})
    return (
        counted.withColumn("fire_no", (F.col("_fired") - F.col("_fire") + 1).cast("long"))
        .groupBy(key, "fire_no")
        .agg(
            F.max("_fire").alias("__closed"),
            F.max(order).alias("last_seq"),
            F.count(F.lit(1)).alias("cnt"),
            F.sum(F.col(value).cast("bigint")).alias("vc_sum"),
        )
        .filter(F.col("__closed") == 1)
        .drop("__closed")
    )


def process_windows(
    df: DataFrame,
    keys: Sequence[str],
    time: Column,
    size: str,
    fn,
    schema: str,
) -> DataFrame:
    """Run user code over the rows of each key and tumbling time window.

    ``fn(window_start, window_end, rows)`` gets one window's rows as a pandas
    DataFrame (with the key columns) and returns a pandas DataFrame matching
    ``schema``.  One group is one key's window, so its size is bounded by
    the window length.  Use the built-in aggregates above when they can
    express the result; this is for logic they cannot.
    """
    import pandas as pd

    w = F.window(time, size)
    grouped = df.withColumn("_window_start", w.start).withColumn("_window_end", w.end)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        start, end = pdf["_window_start"].iloc[0], pdf["_window_end"].iloc[0]
        return fn(start, end, pdf.drop(columns=["_window_start", "_window_end"]))

    return grouped.groupBy(*keys, "_window_start", "_window_end").applyInPandas(run, schema)
