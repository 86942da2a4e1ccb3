"""The next row in a global order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shuffle_partitions


def with_next(rows: DataFrame, key: str, tie: str, values: dict[str, Column]) -> DataFrame:
    """``rows`` with values of the row that follows by ``(key, tie)``.

    ``values`` maps new column names to expressions over the next row.  The
    last row is followed by the first; nulls come last.  ``key`` is a number
    that few rows share; ``tie`` orders those.

    Cut points from the keys' quantiles split the order into ranges of about
    equal size.  A copy of each range's first row closes the range before it.
    """
    pieces = 4 * shuffle_partitions(rows.sparkSession)
    number = F.col(key).cast("double")
    shares = [i / pieces for i in range(1, pieces)]
    cuts = rows.agg(F.percentile_approx(number, shares, 100 * pieces)).first()[0] or [0.0]
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    ranges = Bucketizer(
        splits=splits, inputCol="next_key", outputCol="next_range", handleInvalid="keep"
    )
    placed = ranges.transform(rows.withColumn("next_key", number))
    placed = placed.withColumn("next_range", F.coalesce("next_range", F.lit(float(len(splits)))))

    # One row for each range: small, however many rows there are.
    firsts = placed.groupBy("next_range").agg(F.min(F.struct(F.col(key).isNull(), key)).alias("first"))
    in_order = Window.orderBy("next_range")
    to_end = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select(
        "next_range",
        F.col(f"first.{key}").alias("first_key"),
        F.coalesce(F.lag("next_range").over(in_order), F.last("next_range").over(to_end)).alias("before"),
    )
    starts = F.col(key).eqNullSafe(F.col("first_key"))
    places = F.array_compact(
        F.array(
            F.struct(F.lit(False).alias("closing"), F.col("next_range").alias("range")),
            F.when(starts, F.struct(F.lit(True).alias("closing"), F.col("before").alias("range"))),
        )
    )
    following = Window.partitionBy("place.range").orderBy(
        "place.closing", F.col(key).asc_nulls_last(), tie
    )
    return (
        placed.join(F.broadcast(firsts), "next_range")
        .withColumn("place", F.explode(places))
        .withColumns({name: F.lead(value).over(following) for name, value in values.items()})
        .filter("not place.closing")
        .drop("next_key", "next_range", "first_key", "before", "place")
    )
