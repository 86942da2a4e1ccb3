"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (columns ``a``, ``b``).

    A component is named by its smallest node.  Every round first hangs the
    larger neighbours of each node on its smallest one, then the smaller
    ones, until all nodes hang on their component's smallest; long chains
    shorten to a fraction in each round.
    """
    ordered = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = stored(links.filter("a != b").select(*ordered).distinct(), "links")
    state = None
    while True:
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = new
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        lower = links.join(least, "a").filter("b != least").select("b", "least")
        links = stored(lower.union(least).toDF("a", "b").distinct(), "links")
