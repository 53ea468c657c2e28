"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates large-star and small-star steps, which turn every component into a star around
    its smallest node in a number of rounds that grows with the logarithm of its size. Loops
    and null ends are ignored, repeated edges count once, and no edges give no rows.
    """
    stars = (edges.select("a", "b", F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .filter("a IS NOT NULL AND b IS NOT NULL AND u > v")
             .select("u", "v").distinct().checkpoint())
    state = None
    while True:
        found = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if found == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = found
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
