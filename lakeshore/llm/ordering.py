"""Positions and running sums over orders that no single task could hold.

Rows get dense numbers in their order. The number divided by ``BLOCK`` then
names a block of bounded size, whatever the keys, so that work on a group, a
conversation with a third of all turns say, is done block by block and put
together from one small row for each group and block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import stored

BLOCK = 1 << 16
END = -1


def numbered(rows: DataFrame, by: list[Column | str], name: str = "n") -> DataFrame:
    """``rows`` with their number from 0 in the order of ``by``; equal rows in any order."""
    placed = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("at", 33)
    sizes = placed.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("size"))
    # One row for each task of the sort.
    before = F.coalesce(F.sum("size").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = sizes.select("task", before.alias("base"))
    return placed.withColumn("task", task).join(F.broadcast(bases), "task").withColumn(name, F.col("base") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("at", "task", "base")


def _follow(links: pd.DataFrame, values: list[str]) -> pd.DataFrame:
    """The links of one block, each with the first of its run and the sums over the run before it."""
    links = links.sort_values("id", ignore_index=True)
    ids, after = links["id"].to_numpy(), links["next"].to_numpy()
    at = np.minimum(np.searchsorted(ids, after), len(ids) - 1)
    inside = ids[at] == after
    first = np.arange(len(ids))
    first[at[inside]] = np.flatnonzero(inside)
    own = links[values].to_numpy()
    before = np.where((first != np.arange(len(ids)))[:, None], own[first], 0)
    while (first != first[first]).any():
        before, first = before + before[first], first[first]
    out = pd.DataFrame({"id": ids, "first": ids[first], "next": after, "last": ~inside})
    for i, name in enumerate(values):
        out[name], out[f"{name}_with"] = before[:, i], before[:, i] + own[:, i]
    return out


def _runs(links: DataFrame, block: Column, values: list[str]) -> DataFrame:
    schema = T.StructType.fromDDL("id long, first long, next long, last boolean, " + ", ".join(f"{v} long, {v}_with long" for v in values))
    return links.groupBy(block.alias("block")).applyInPandas(lambda one: _follow(one[["id", "next", *values]], values), schema)


def _joined_in_pairs(runs: DataFrame, values: list[str], turn: int) -> tuple[DataFrame, DataFrame]:
    """About a quarter of the runs join the run before them: the shorter list, and those that joined."""

    def coin(name: str) -> Column:
        return F.xxhash64(F.col(name), F.lit(turn)).bitwiseAND(1) == 0

    takes = coin("id") & ~coin("next") & (F.col("next") != END)
    takers = runs.where(takes).select(F.col("id").alias("taker"), F.col("next").alias("id"), *(F.col(v).alias(f"{v}_before") for v in values))
    met = stored(runs.where(~coin("id")).join(takers, "id", "left"), "runs")
    joined = met.where("taker is not null")
    longer = joined.select(F.col("taker").alias("id"), "next", *((F.col(v) + F.col(f"{v}_before")).alias(v) for v in values))
    shorter = longer.union(met.where("taker is null").select(runs.columns)).union(runs.where(coin("id") & ~takes))
    return stored(shorter, "runs"), joined.select("id", "taker", *(F.col(f"{v}_before").alias(v) for v in values))


def sums_before(links: DataFrame, values: list[str], block: int = BLOCK) -> DataFrame:
    """For each element of one linked list, the sums of ``values`` over all elements before it.

    ``links`` has id (dense, from 0), next (an id, or -1 at the list's end)
    and ``values`` (long). Each block of consecutive ids first shrinks to its
    runs. While more than ``block`` runs are left, neighbours join in pairs
    that coins pick, which needs no order among ids. The rest fits one task,
    and all steps are then undone in reverse. Returns id and ``values``.
    """
    placed = stored(_runs(links, F.floor(F.col("id") / block), values), "list")
    runs = stored(placed.where("last").select(F.col("first").alias("id"), "next", *(F.col(f"{v}_with").alias(v) for v in values)), "runs")
    joined = []
    while runs.count() > block:
        runs, gone = _joined_in_pairs(runs, values, len(joined))
        joined.append(gone)
    ranked = stored(_runs(runs, F.lit(0), values).select("id", *values), "ranked")

    def onto(rows: DataFrame, key: str) -> DataFrame:
        base = ranked.select(F.col("id").alias(key), *(F.col(v).alias(f"{v}_base") for v in values))
        return rows.join(base, key).select("id", *((F.col(v) + F.col(f"{v}_base")).alias(v) for v in values))

    for gone in reversed(joined):
        ranked = stored(ranked.union(onto(gone, "taker")), "ranked")
    return onto(placed, "first")
