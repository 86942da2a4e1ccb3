"""Per-key running results across micro-batches, computed with batch operators.

Each micro-batch is a table: its running values come from
:func:`tidewater.operators.running.keyed_running`, which spreads a busy key
over many tasks, and what earlier micro-batches left behind (per-key totals,
pending rows) is a table with one row for each key
(:class:`tidewater.streaming.versioned.KeyedTable`), joined in by key.  A
micro-batch writes the rows of its own keys only.  Outputs go to
``out/batch=<b>`` and state to version ``b``; both are replaced if a batch is
replayed, so restarts neither lose nor repeat rows.  Joins by key let adaptive execution broadcast the state when it
is small and split a skewed key when it is not.

Results equal the batch operators when micro-batches arrive in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.running import keyed_row_number, keyed_running
from tidewater.streaming.runner import start_for_each_batch, write_batch_folder
from tidewater.streaming.versioned import KeyedTable


def running_sum_job(
    stream: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    checkpoint: str,
    carry_first: Sequence[str] = (),
    keep: Sequence[str] = (),
    order_value: Column | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Running bigint sum of ``value`` per ``key`` at every input row.

    Writes ``keep`` columns, ``key``, the ``carry_first`` columns of the
    key's first row ever, and ``value`` (null while all values so far are
    null).  Rows with a null key are dropped.
    """
    order, carry_first, keep = list(order), list(carry_first), list(keep)
    schema = stream.schema
    state_schema = T.StructType(
        [
            T.StructField(key, schema[key].dataType),
            T.StructField("_total", T.LongType()),
            T.StructField("_seen", T.LongType()),
        ]
        + [T.StructField(f"_first_{c}", schema[c].dataType) for c in carry_first]
    )
    state = KeyedTable(stream.sparkSession, f"{checkpoint}-state", state_schema, key)
    firsts = {f"_bf_{c}": ("first", F.col(c)) for c in carry_first}

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col(key).isNotNull()).persist()
        try:
            before = state.read_before(batch_id).withColumn("_had", F.lit(True))
            running = keyed_running(
                rows,
                [key],
                order,
                {"_bsum": ("sum", F.col(value).cast("bigint")), "_bseen": ("count", F.col(value)), **firsts},
                order_value=order_value,
            )
            joined = running.join(before, key, "left")
            total = F.coalesce("_total", F.lit(0)) + F.coalesce("_bsum", F.lit(0))
            seen = F.coalesce("_seen", F.lit(0)) + F.col("_bseen")
            outputs = joined.select(
                *keep,
                key,
                *[
                    F.when(F.col("_had"), F.col(f"_first_{c}")).otherwise(F.col(f"_bf_{c}")).alias(c)
                    for c in carry_first
                ],
                F.when(seen > 0, total).alias(value),
            )
            write_batch_folder(outputs, out, batch_id)

            first_exprs = [
                F.min_by(F.col(c), F.struct(*[F.col(o) for o in order])).alias(f"_bf_{c}") for c in carry_first
            ]
            added = rows.groupBy(key).agg(
                F.sum(F.col(value).cast("bigint")).alias("_bsum"),
                F.count(F.col(value)).alias("_bseen"),
                *first_exprs,
            )
            updated = added.join(before, key, "left").select(
                key,
                (F.coalesce("_total", F.lit(0)) + F.coalesce("_bsum", F.lit(0))).alias("_total"),
                (F.coalesce("_seen", F.lit(0)) + F.coalesce("_bseen", F.lit(0))).alias("_seen"),
                *[
                    F.when(F.col("_had").isNotNull(), F.col(f"_first_{c}")).otherwise(F.col(f"_bf_{c}")).alias(f"_first_{c}")
                    for c in carry_first
                ],
            )
            state.write(updated, batch_id)
        finally:
            rows.unpersist()

    return start_for_each_batch(stream, step, checkpoint, trigger=trigger)


def count_windows_job(
    stream: DataFrame,
    key: str,
    order: str,
    size: int,
    out: str,
    checkpoint: str,
    value: str = "vc",
    trigger: str | None = None,
) -> StreamingQuery:
    """Tumbling count windows of ``size`` rows per key across micro-batches.

    Pending rows (the last ``size - 1`` or fewer of a key) and the number of
    fired windows are carried for each key.  Writes key, window_no,
    first_seq, last_seq and vc_sum for every window that fills.
    """
    schema = stream.schema
    row = T.StructType([schema[order], schema[value]])
    state_schema = T.StructType(
        [schema[key], T.StructField("_fired", T.LongType()), T.StructField("_pending", T.ArrayType(row))]
    )
    state = KeyedTable(stream.sparkSession, f"{checkpoint}-state", state_schema, key)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col(key).isNotNull()).select(key, order, value).persist()
        keys = rows.select(key).distinct()
        before = keys.join(state.read_before(batch_id), key, "left").persist()
        fired = before.select(key, F.coalesce("_fired", F.lit(0)).alias("_fired"))
        pending = before.select(key, F.inline("_pending"))
        numbered = keyed_row_number(rows.unionByName(pending), [key], [order], name="_rn")
        numbered = numbered.withColumn("_w", F.floor((F.col("_rn") - 1) / size).cast("long")).persist()
        try:
            groups = numbered.groupBy(key, "_w").agg(
                F.count(F.lit(1)).alias("_n"),
                F.min(order).alias("first_seq"),
                F.max(order).alias("last_seq"),
                F.sum(F.col(value).cast("bigint")).alias("vc_sum"),
            )
            full = groups.filter(F.col("_n") == size)
            windows = full.join(fired, key).select(
                key,
                (F.col("_fired") + F.col("_w") + 1).alias("window_no"),
                "first_seq",
                "last_seq",
                "vc_sum",
            )
            write_batch_folder(windows, out, batch_id)
            # Fewer rows than a window holds are left over for each key.
            open_groups = groups.filter(F.col("_n") < size).select(key, "_w")
            left_over = numbered.join(open_groups, [key, "_w"]).groupBy(key)
            left_over = left_over.agg(F.collect_list(F.struct(order, value)).alias("_pending"))
            new_fired = full.groupBy(key).agg(F.count(F.lit(1)).alias("_new"))
            updated = fired.join(new_fired, key, "left").join(left_over, key, "left")
            total = (F.col("_fired") + F.coalesce("_new", F.lit(0))).alias("_fired")
            state.write(updated.select(key, total, "_pending"), batch_id)
        finally:
            numbered.unpersist()
            before.unpersist()
            rows.unpersist()

    return start_for_each_batch(stream, step, checkpoint, trigger=trigger)


def trigger_windows_job(
    stream: DataFrame,
    key: str,
    order: str,
    fires: Column,
    out: str,
    checkpoint: str,
    value: str = "vc",
    trigger: str | None = None,
) -> StreamingQuery:
    """Per-key open windows that fire and clear when ``fires`` holds, as a stream.

    The carry per key is the number of firings so far and the open window's
    count, sum and non-null count.  Writes key, fire_no, last_seq, cnt and
    vc_sum for every window that fires.
    """
    schema = stream.schema
    state_schema = T.StructType(
        [schema[key]]
        + [T.StructField(n, T.LongType()) for n in ("_fired", "_ocnt", "_osum", "_oseen")]
    )
    state = KeyedTable(stream.sparkSession, f"{checkpoint}-state", state_schema, key)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = (
            batch.filter(F.col(key).isNotNull())
            .withColumn("_fire", F.coalesce(fires, F.lit(False)).cast("int"))
            .persist()
        )
        before = state.read_before(batch_id)
        numbered = keyed_running(rows, [key], [order], {"_fired_in": ("sum", F.col("_fire"))})
        groups = (
            numbered.withColumn("_local", F.col("_fired_in") - F.col("_fire"))
            .groupBy(key, "_local")
            .agg(
                F.count(F.lit(1)).alias("_cnt"),
                F.sum(F.col(value).cast("bigint")).alias("_sum"),
                F.count(F.col(value)).alias("_seen"),
                F.max(order).alias("last_seq"),
                F.max("_fire").alias("_closed"),
            )
        )
        continues = F.col("_local") == 0
        merged = groups.join(before, key, "left").select(
            key,
            "_local",
            "_closed",
            "last_seq",
            (F.col("_cnt") + F.when(continues, F.coalesce("_ocnt", F.lit(0))).otherwise(0)).alias("cnt"),
            (F.coalesce("_sum", F.lit(0)) + F.when(continues, F.coalesce("_osum", F.lit(0))).otherwise(0)).alias("_s"),
            (F.col("_seen") + F.when(continues, F.coalesce("_oseen", F.lit(0))).otherwise(0)).alias("_sn"),
            F.coalesce("_fired", F.lit(0)).alias("_prev"),
        ).persist()
        try:
            closed = merged.filter(F.col("_closed") == 1).select(
                key,
                (F.col("_prev") + F.col("_local") + 1).alias("fire_no"),
                "last_seq",
                "cnt",
                F.when(F.col("_sn") > 0, F.col("_s")).alias("vc_sum"),
            )
            write_batch_folder(closed, out, batch_id)
            last = F.max_by(F.struct("_closed", "cnt", "_s", "_sn"), F.col("_local"))
            summary = merged.groupBy(key).agg(F.sum("_closed").alias("_new"), last.alias("_last"))
            is_open = F.col("_last._closed") == 0
            updated = summary.join(before, key, "left").select(
                key,
                (F.coalesce("_fired", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias("_fired"),
                *[
                    F.when(is_open, F.col(f"_last.{new}")).otherwise(F.lit(0)).cast("long").alias(old)
                    for old, new in (("_ocnt", "cnt"), ("_osum", "_s"), ("_oseen", "_sn"))
                ],
            )
            state.write(updated, batch_id)
        finally:
            merged.unpersist()
            rows.unpersist()

    return start_for_each_batch(stream, step, checkpoint, trigger=trigger)


def sliding_count_windows_job(
    stream: DataFrame,
    key: str,
    order: str,
    size: int,
    slide: int,
    out: str,
    checkpoint: str,
    value: str = "vc",
    trigger: str | None = None,
) -> StreamingQuery:
    """Sliding count windows per key as a stream: fire at every ``slide``-th
    row over the last ``size`` rows.

    The carry per key is its row count and its last ``size - 1`` rows.
    Writes key, fire_no, last_seq, cnt and vc_sum.
    """
    schema = stream.schema
    row = T.StructType([schema[order], schema[value], T.StructField("_rn", T.LongType())])
    state_schema = T.StructType(
        [schema[key], T.StructField("_count", T.LongType()), T.StructField("_tail", T.ArrayType(row))]
    )
    state = KeyedTable(stream.sparkSession, f"{checkpoint}-state", state_schema, key)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col(key).isNotNull()).select(key, order, value).persist()
        before = rows.select(key).distinct().join(state.read_before(batch_id), key).persist()
        counts = before.select(key, "_count")
        tail = before.select(key, F.inline("_tail"))
        local = keyed_row_number(rows, [key], [order], name="_local")
        fresh = local.join(counts, key, "left").select(
            key, order, value, (F.coalesce("_count", F.lit(0)) + F.col("_local")).alias("_rn")
        )
        numbered = fresh.withColumn("_new", F.lit(True)).unionByName(tail.withColumn("_new", F.lit(False))).persist()
        try:
            rn = F.col("_rn")
            first_fire = F.ceil(rn / slide).cast("long")
            last_fire = F.floor((rn + size - 1) / slide).cast("long")
            fired = (
                numbered.withColumn("fire_no", F.explode(F.sequence(first_fire, F.greatest(first_fire, last_fire))))
                .filter(F.col("fire_no") * slide <= rn + size - 1)
                .groupBy(key, "fire_no")
                .agg(
                    F.max(rn).alias("_last_rn"),
                    F.max_by(F.col("_new"), rn).alias("_last_new"),
                    F.max_by(F.col(order), rn).alias("last_seq"),
                    F.count(F.lit(1)).alias("cnt"),
                    F.sum(F.col(value).cast("bigint")).alias("vc_sum"),
                )
                .filter((F.col("_last_rn") == F.col("fire_no") * slide) & F.col("_last_new"))
                .select(key, "fire_no", "last_seq", "cnt", "vc_sum")
            )
            write_batch_folder(fired, out, batch_id)
            totals = numbered.groupBy(key).agg(F.max("_rn").alias("_count"))
            kept = numbered.join(totals.withColumnRenamed("_count", "_top"), key).filter(
                F.col("_rn") > F.col("_top") - max(size - 1, 1)
            )
            last_rows = F.collect_list(F.struct(order, value, "_rn")).alias("_tail")
            state.write(kept.groupBy(key).agg(F.max("_top").alias("_count"), last_rows), batch_id)
        finally:
            numbered.unpersist()
            before.unpersist()
            rows.unpersist()

    return start_for_each_batch(stream, step, checkpoint, trigger=trigger)
