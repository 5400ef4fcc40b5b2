"""Connected components of a large graph, found by contracting stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (columns ``a`` and ``b``): ``id`` and ``component``, the smallest id it reaches.

    Each pass hangs the larger neighbours of an id, then the id itself, on
    the smallest one that it knows. Paths at least halve, so few passes
    suffice. Passes are stored, and nothing but two sums reaches the Spark driver.
    """
    links = stored(links.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.where("b > a").join(least, "a").selectExpr("b a", "least b").union(least.where("least < a"))
        links = links.distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").where("b != least").selectExpr("b a", "least b").union(least).distinct()
        links = stored(links, "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.selectExpr("a id", "b component").union(links.selectExpr("b id", "b component").distinct())
