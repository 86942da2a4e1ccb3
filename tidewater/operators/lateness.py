"""The exact late-data rule of an event-time window job, replayed on a log.

A streaming window job with a watermark that lags the largest event time
seen by ``delay`` drops a reading when its window has already closed::

    late  <=>  window_end <= M - delay

where ``M`` is the largest event time of all readings that arrived before
it, over all keys (the very first reading is never late).  A reading
behind ``M`` in a still-open window counts.

``M`` is a running maximum over one global order.  It is computed without
a single task: the arrival order is cut into time ranges
(:func:`tidewater.operators.running.keyed_running` with no key), each
range computes its own running maximum, and a broadcast table of one row
per range carries the maximum of all earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.running import keyed_running


def mark_late(
    df: DataFrame,
    arrival_order: Sequence[str] = ("arrived_at", "line_id"),
    ts: str = "ts",
    size_seconds: int = 10,
    delay_seconds: int = 3,
    n_buckets: int | None = None,
    bounds: tuple | None = None,
    seen: int | None = None,
) -> DataFrame:
    """Add ``window_start``/``window_end`` (epoch seconds), ``max_ts`` and ``late``.

    ``arrival_order`` orders all rows uniquely; its first column is a
    timestamp (or number) that never decreases along it.  Windows are
    tumbling windows of ``size_seconds`` on ``ts`` (epoch seconds).
    ``bounds`` optionally covers the arrival order's first column (micros
    for a timestamp), e.g. from the raw table before parsing.  ``seen`` is the
    largest event time of what arrived before all of ``df``, if anything did.
    """
    order = list(arrival_order)
    first = df.schema[order[0]].dataType.typeName()
    order_value = F.unix_micros(F.col(order[0])) if first.startswith("timestamp") else F.col(order[0])
    marked = keyed_running(
        df,
        [],
        order,
        {"max_ts": ("max", F.col(ts))},
        order_value=order_value,
        include_current=False,
        n_buckets=n_buckets,
        bounds=bounds,
    )
    if seen is not None:
        marked = marked.withColumn("max_ts", F.greatest("max_ts", F.lit(seen)))
    t = F.col(ts)
    # Bounds beyond the 64-bit range are null.  The end doesn't depend on the start,
    # as the lowest times have an end but no start; a window without end is never over.
    past = F.pmod(t, F.lit(size_seconds))
    return (
        marked.withColumn("window_start", F.try_subtract(t, past))
        .withColumn("window_end", F.try_add(t, F.lit(size_seconds) - past))
        .withColumn(
            "late",
            F.coalesce(F.col("window_end") <= F.try_subtract("max_ts", F.lit(delay_seconds)), F.lit(False)),
        )
    )
