"""Running (per-record) aggregates over an ordered, keyed table.

A keyed stream that emits its aggregate after every record is, on a table,
a running frame ``ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW`` per
key.  Written naively as one ``Window.partitionBy(key)`` it puts every row
of a key into one task, and a sensor or word that carries a third of the
data would then serialize the whole job.

:func:`keyed_running` splits the order into contiguous ranges ("buckets")
instead:

1. each row gets the bucket of its order value;
2. a window per ``(key, bucket)`` computes the running value inside the
   bucket -- the hot key is now spread over all buckets;
3. a small table of per-``(key, bucket)`` totals gets, per key, the combined
   total of all *earlier* buckets (one row per bucket, so even the hot key
   has only as many rows there as there are buckets);
4. joining the two on ``(key, bucket)`` and combining gives the exact
   running value.  The big side is already partitioned on that join key by
   step 2, so the join adds no shuffle of the big side.

Supported running aggregates: ``sum`` and ``count`` (of non-null values),
``max``, ``min``, ``first`` (the value of the key's first row by the
order, which may be null) and ``last`` (the latest value that isn't null).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shuffle_partitions

_BUCKET = "__bucket"

#: The number of cut points that ranges are chosen from.
CUTS = 1024

KINDS = ("sum", "count", "max", "min", "first", "last")


def _first_by(value: Column, order: Sequence[str]) -> Column:
    """Aggregate: ``value`` of the row first in ``order`` (null if that value is)."""
    if len(order) == 1:
        return F.min_by(value, F.col(order[0]))
    return F.min(F.struct(*[F.col(o) for o in order], value.alias("__x")))["__x"]


def default_buckets(df: DataFrame) -> int:
    """Enough buckets that a hot key spreads over every shuffle partition."""
    return max(64, 4 * shuffle_partitions(df.sparkSession))


def order_bounds(df: DataFrame, order_value: Column) -> tuple | None:
    """Cut points of ``order_value`` that leave about as many rows between each two.

    Any cut points give right results, so callers may take them from a
    cheaper superset -- the raw column of the table a derived input comes
    from -- instead of re-running the derivation.
    """
    shares = [i / CUTS for i in range(1, CUTS)]
    cuts = df.agg(F.percentile_approx(order_value.cast("double"), shares, 20 * CUTS)).first()[0]
    return None if cuts is None else tuple(cuts)


def with_range_bucket(
    df: DataFrame, name: str, order_value: Column, n_buckets: int, bounds: tuple | None = None
) -> DataFrame:
    """Add a bucket number that never decreases as ``order_value`` grows.

    Buckets lie between cut points of ``bounds`` (computed with
    :func:`order_bounds` when not given), so a few values far from all others
    don't push the rest into one bucket.  Null values have no bucket.
    """
    cuts = order_bounds(df, order_value) if bounds is None else bounds
    chosen = sorted(set((cuts or ())[:: max(1, CUTS // n_buckets)]))
    if not chosen:
        return df.withColumn(name, F.lit(0).cast("long"))
    value, found = f"{name}_value", f"{name}_found"
    ranges = Bucketizer(
        splits=[float("-inf"), *chosen, float("inf")], inputCol=value, outputCol=found, handleInvalid="keep"
    )
    bucket = F.when(F.col(value).isNotNull(), F.col(found).cast("long"))
    placed = ranges.transform(df.withColumn(value, order_value.cast("double")))
    return placed.withColumn(name, bucket).drop(value, found)


def keyed_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, tuple[str, Column]],
    order_value: Column | None = None,
    include_current: bool = True,
    n_buckets: int | None = None,
    bounds: tuple | None = None,
    hot: Sequence | None = None,
) -> DataFrame:
    """Add one running-aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, value)``, ``kind`` in
    :data:`KINDS`.  Rows are ordered by ``order`` (which must be unique
    within a key) within each key of ``keys`` (``[]`` for one global
    order).  ``order_value`` is a numeric column that never decreases along
    ``order``; it defaults to the first order column.  With
    ``include_current=False`` the frame ends just before the current row.
    ``bounds`` optionally gives a range covering ``order_value`` (see
    :func:`order_bounds`).

    Every key is split into buckets unless ``hot`` lists those of a single key
    column that need it, because they hold much of the data.  All others then
    stay whole, and have no totals to carry.  Any list gives the same results;
    ``"first"`` needs totals of all keys, so it takes none.

    Rows with a null key have no key and are left out.
    """
    for kind, _ in aggs.values():
        if kind not in KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    keys = list(keys)
    order = list(order)
    if hot is not None and (len(keys) != 1 or any(kind == "first" for kind, _ in aggs.values())):
        raise ValueError("hot keys need a single key column and no 'first'")
    if order_value is None:
        order_value = F.col(order[0])
    if n_buckets is None:
        n_buckets = default_buckets(df)
    for k in keys:
        df = df.filter(F.col(k).isNotNull())

    vals = {name: f"__v_{i}" for i, name in enumerate(aggs)}
    base = with_range_bucket(df, _BUCKET, order_value, n_buckets, bounds)
    for name, (_, value) in aggs.items():
        base = base.withColumn(vals[name], value)
    split = base
    if hot is not None:
        is_hot = F.col(keys[0]).isin(*hot)
        split = base.filter(is_hot)
        base = base.withColumn(_BUCKET, F.when(is_hot, F.col(_BUCKET)).otherwise(-1))

    # Step 2: running values inside each (key, bucket).
    last = Window.currentRow if include_current else -1
    w_in = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, last)
    )
    inner = base
    for name, (kind, _) in aggs.items():
        v = F.col(vals[name])
        if kind == "sum":
            expr = F.sum(v)
        elif kind == "count":
            expr = F.count(v)
        elif kind == "max":
            expr = F.max(v)
        elif kind == "min":
            expr = F.min(v)
        elif kind == "last":
            expr = F.last(v, ignorenulls=True)
        else:  # first: taken from the totals table below
            continue
        inner = inner.withColumn(f"__in_{vals[name]}", expr.over(w_in))

    # Step 3: per (key, bucket) totals, then the total of earlier buckets.
    total_exprs = []
    for name, (kind, _) in aggs.items():
        v = F.col(vals[name])
        if kind == "first":
            total_exprs.append(_first_by(v, order).alias(f"__tot_{vals[name]}"))
        elif kind == "last":
            place = F.when(v.isNotNull(), F.struct(*[F.col(o) for o in order]))
            total_exprs.append(F.max_by(v, place).alias(f"__tot_{vals[name]}"))
        else:
            fn = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind]
            total_exprs.append(fn(v).alias(f"__tot_{vals[name]}"))
    totals = split.groupBy(*keys, _BUCKET).agg(*total_exprs)
    w_prev = Window.partitionBy(*keys).orderBy(_BUCKET)
    w_before = w_prev.rowsBetween(Window.unboundedPreceding, -1)
    w_upto = w_prev.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry_cols = []
    for name, (kind, _) in aggs.items():
        tot = F.col(f"__tot_{vals[name]}")
        out = f"__carry_{vals[name]}"
        if kind == "first":
            expr = F.first(tot, ignorenulls=False).over(w_upto)
        elif kind in ("sum", "count"):
            expr = F.sum(tot).over(w_before)
        elif kind == "max":
            expr = F.max(tot).over(w_before)
        elif kind == "last":
            expr = F.last(tot, ignorenulls=True).over(w_before)
        else:
            expr = F.min(tot).over(w_before)
        carry_cols.append(expr.alias(out))
    # Renamed keys keep the join unambiguous: both sides share one lineage.
    carries = totals.select(
        *[F.col(k).alias(f"__ck{i}") for i, k in enumerate(keys)],
        F.col(_BUCKET).alias("__cb"),
        *carry_cols,
    )
    if not keys:
        # One row per bucket: bounded by n_buckets, so safe to broadcast.
        carries = F.broadcast(carries)

    # Step 4: combine.
    cond = [F.col(k) == F.col(f"__ck{i}") for i, k in enumerate(keys)]
    cond += [F.col(_BUCKET) == F.col("__cb")]
    joined = inner.join(carries, cond, "left")
    for name, (kind, _) in aggs.items():
        inner_v = F.col(f"__in_{vals[name]}")
        carry = F.col(f"__carry_{vals[name]}")
        if kind == "first":
            result = carry
        elif kind == "sum":
            result = F.when(
                carry.isNull() & inner_v.isNull(), F.lit(None)
            ).otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(inner_v, F.lit(0)))
        elif kind == "count":
            result = F.coalesce(carry, F.lit(0)) + inner_v
        elif kind == "max":
            result = F.greatest(carry, inner_v)
        elif kind == "last":
            result = F.coalesce(inner_v, carry)
        else:
            result = F.least(carry, inner_v)
        joined = joined.withColumn(name, result)
    own = {_BUCKET, "__cb", *[f"__ck{i}" for i in range(len(keys))]}
    for v in vals.values():
        own |= {v, f"__in_{v}", f"__carry_{v}"}
    return joined.drop(*[c for c in joined.columns if c in own])


def keyed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "rn",
    order_value: Column | None = None,
    n_buckets: int | None = None,
    bounds: tuple | None = None,
    hot: Sequence | None = None,
) -> DataFrame:
    """``row_number()`` per key in ``order``, without a task per key."""
    return keyed_running(
        df,
        keys,
        order,
        {name: ("count", F.lit(1))},
        order_value=order_value,
        n_buckets=n_buckets,
        bounds=bounds,
        hot=hot,
    )


def previous_value(df: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the latest ``value`` that isn't null before each row of its ``key``."""
    return keyed_running(df, [key], [order], {name: ("last", F.col(value))}, include_current=False)


def running_sum(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    carry_first: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """One output per input: the running sum of ``value`` per ``key``.

    Rows with a null key have no key and give no row.  Each output keeps
    its own ``key`` and ``order``; the columns in ``carry_first`` are those
    of the key's first row (as a keyed stream's ``sum`` keeps them), and
    ``value`` becomes the bigint sum of the non-null values so far (null
    while there are none).  Sums are 64-bit, so 32-bit inputs never wrap.
    """
    folds = {value: "sum", **{c: "first" for c in carry_first}}
    return running_reduce(df, key, order, folds, n_buckets=n_buckets)


def running_reduce(
    df: DataFrame,
    key: str,
    order: str,
    folds: Mapping[str, str],
    n_buckets: int | None = None,
) -> DataFrame:
    """A running fold per key, one output per input, column by column.

    ``folds`` maps each column to how the previous result and the new row
    combine: ``"sum"`` (add as bigint; nulls add nothing, and the result is
    null only while all values so far are null), ``"min"``, ``"max"``,
    ``"first"`` (keep the previous result's value, so the first row's) or
    ``"last"`` (take the new row's value).  The first row of a key passes
    unchanged.  Rows with a null key give no row.
    """
    aggs: dict[str, tuple[str, Column]] = {}
    for c, how in folds.items():
        if how == "last":
            continue
        if how not in ("sum", "min", "max", "first"):
            raise ValueError(f"unknown fold {how!r}")
        value = F.col(c).cast("bigint") if how == "sum" else F.col(c)
        aggs[c] = (how, value)
    keyed = df.filter(F.col(key).isNotNull())
    return keyed_running(keyed, [key], [order], aggs, n_buckets=n_buckets)


def final_per_key(df: DataFrame, key: str, order: str, value: str, carry_first: Sequence[str] = ()) -> DataFrame:
    """The keyed sum in batch mode: only each key's last running value.

    One row per non-null key: the ``carry_first`` columns of its first row
    by ``order`` and the bigint sum of ``value``.  A plain grouped
    aggregate, so Spark combines partial sums before the shuffle and a hot
    key costs nothing extra.
    """
    firsts = [_first_by(F.col(c), [order]).alias(c) for c in carry_first]
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*firsts, F.sum(F.col(value).cast("bigint")).alias(value))
    )
