"""How far two sets of rows have moved apart, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DECIMALS = 4
VALUES_PER_BLOCK = 1 << 16


def feature_drift(training: DataFrame, requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: row counts and means of both inputs, and the greatest gap between their distributions.

    The gap is the Kolmogorov-Smirnov distance of the values rounded to four
    decimals: the largest difference, over all values, between the shares of
    rows at or below it. Both inputs shrink to counts per distinct value
    before anything is shuffled. Running counts are then taken in blocks of
    neighbouring values and put together from one row for each block, so that
    no task sorts a whole feature. The features must not be null. Statistics
    of an empty input, and the gap to it, are null.
    """
    long = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    rows = training.select(F.lit(1).alias("trained"), F.explode(F.array(*long)).alias("f")).union(
        requests.select(F.lit(0).alias("trained"), F.explode(F.array(*long)).alias("f"))
    )
    trained, value = F.col("trained") == 1, F.col("f.value")
    values = rows.groupBy("f.feature", F.round(value, DECIMALS).alias("value")).agg(
        F.count_if(trained).alias("a"), F.count_if(~trained).alias("b"), F.sum(F.when(trained, value)).alias("a_sum"), F.sum(F.when(~trained, value)).alias("b_sum")
    )
    # Rounded values lie at least 0.0001 apart, which bounds a block.
    values = values.withColumn("block", F.floor(F.col("value") * (10**DECIMALS / VALUES_PER_BLOCK)))
    here = Window.partitionBy("feature", "block").orderBy("value")
    values = values.withColumns({"a_here": F.sum("a").over(here), "b_here": F.sum("b").over(here)})

    blocks = values.groupBy("feature", "block").agg(*(F.sum(c).alias(c) for c in ("a", "b", "a_sum", "b_sum")))
    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = {f"{c}_all": F.sum(c).over(whole) for c in ("a", "b", "a_sum", "b_sum")}
    blocks = blocks.withColumns({c: F.coalesce(F.sum(c[0]).over(earlier), F.lit(0)) for c in ("a_before", "b_before")} | totals)
    blocks = blocks.select("feature", "block", "a_before", "b_before", *totals)

    share_a = F.try_divide(F.col("a_before") + F.col("a_here"), F.col("a_all"))
    share_b = F.try_divide(F.col("b_before") + F.col("b_here"), F.col("b_all"))
    drift = values.select("feature", "block", "a_here", "b_here").join(blocks, ["feature", "block"]).groupBy("feature")
    drift = drift.agg(*(F.first(c).alias(c) for c in totals), F.max(F.abs(share_a - share_b)).alias("ks_distance"))
    found = drift.select(
        "feature",
        F.col("a_all").alias("training_rows"),
        F.col("b_all").alias("request_rows"),
        F.try_divide("a_sum_all", "a_all").alias("training_mean"),
        F.try_divide("b_sum_all", "b_all").alias("request_mean"),
        "ks_distance",
    )
    every = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return every.join(found, "feature", "left").fillna(0, ["training_rows", "request_rows"])
