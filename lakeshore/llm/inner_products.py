"""Exact search for the largest inner products with an M-tree.

With one more component that gives all vectors the same length, the largest
inner product is the smallest distance. The vectors are spread over shards.
Each shard builds a tree of pages. A page stores its centre, the radius that
covers all vectors under it and, for each entry, the distance to the centre.
A query visits pages best first. The triangle inequality on the stored
distances spares it most computations on entries that can't be near enough.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import groups, short_batches, stored

FAN, PAGE = 16, 256
ROWS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 512
EXACT = 1 << 53


class Page:
    """Entries near a centre: vectors in a leaf, else pages."""

    def __init__(self, tree: MTree, rows: np.ndarray, centre: np.ndarray, rng: np.random.Generator):
        self.centre = centre
        away = np.sqrt(((tree.points[rows] - centre) ** 2).sum(1))
        self.radius = away.max()
        self.pages: list[Page] = []
        if len(rows) > PAGE:
            centres = tree.points[rng.choice(rows, FAN, replace=False)]
            near = (((centres**2).sum(1)) - 2 * (tree.points[rows] @ centres.T)).argmin(1)
            if np.bincount(near).max() == len(rows):  # equal vectors; any split serves
                near = np.arange(len(rows)) % FAN
            self.pages = [Page(tree, rows[near == k], centres[k], rng) for k in np.unique(near)]
            self.away = np.sqrt(((np.array([p.centre for p in self.pages]) - centre) ** 2).sum(1))
            self.radii = np.array([p.radius for p in self.pages])
            self.centres = np.array([p.centre for p in self.pages])
        else:
            order = np.argsort(away)
            self.rows, self.away = rows[order], away[order]
            self.vectors, self.ids = tree.vectors[self.rows], tree.ids[self.rows]


class MTree:
    """The integer ``vectors`` of one shard, with their ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        top = float(np.abs(vectors).max(initial=1))
        # Sums of products are exact in doubles as long as they stay below 2**53.
        self.vectors = vectors.astype(np.float64) if vectors.shape[1] * top * top < EXACT else vectors
        points = vectors.astype(np.float64)
        size = (points**2).sum(1)
        self.size = size.max()
        self.points = np.concatenate([points, np.sqrt(self.size - size)[:, None]], 1)
        self.root = Page(self, np.arange(len(ids)), self.points.mean(0), np.random.default_rng(1))

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` largest (score, -id) but that of the ``own`` id."""
        wide = np.append(query.astype(np.float64), 0.0)
        exact = self.vectors.dtype == np.float64 and len(query) * np.abs(wide).max() * np.abs(self.vectors).max(initial=0) < EXACT
        size = (wide**2).sum() + self.size
        slack = 1e-6 * (1 + np.sqrt(size))
        best: list[tuple[int, int]] = []
        reach = np.inf
        todo = [(0.0, 0, float(np.linalg.norm(wide - self.root.centre)), self.root)]
        pushed = 1
        while todo:
            least, _, away, page = heapq.heappop(todo)
            if least > reach:
                break
            if page.pages:
                # |d(query, centre) - d(entry, centre)| is at most d(query, entry).
                open_ = np.flatnonzero(np.abs(away - page.away) - page.radii <= reach)
                far = np.sqrt(((page.centres[open_] - wide) ** 2).sum(1))
                for i, d in zip(open_.tolist(), far.tolist(), strict=True):
                    if (bound := max(0.0, d - page.radii[i])) <= reach:
                        heapq.heappush(todo, (bound, pushed, d, page.pages[i]))
                        pushed += 1
                continue
            low, high = np.searchsorted(page.away, [away - reach, away + reach + 1e-9])
            some = page.vectors[low:high]
            scores = some @ wide[:-1] if exact else some.astype(np.int64) @ query
            ids = page.ids[low:high]
            if len(best) == k:
                open_ = scores >= best[0][0]
                scores, ids = scores[open_], ids[open_]
            for score, i in zip(scores.tolist(), ids.tolist(), strict=True):
                if i != own:
                    entry = (int(score), -i)
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
            if len(best) == k:
                reach = np.sqrt(max(0.0, size - 2.0 * best[0][0])) + slack
        return best


def searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answers of each shard: its vectors arrive first, then blocks of queries."""
    tree, shard = None, None
    for group in groups(batches, ["shard", "block"]):
        here, block = group.column("shard")[0].as_py(), group.column("block")[0].as_py()
        ids = group.column("vec_id").to_numpy()
        values = group.column("vector").combine_chunks()
        sizes = np.diff(values.offsets.to_numpy())
        vectors = np.zeros((len(ids), max(1, int(sizes.max(initial=0)))), np.int64)
        vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = values.flatten().to_numpy()
        if block < 0:
            tree, shard = MTree(ids, vectors), here
            continue
        if shard != here:
            continue
        width = tree.vectors.shape[1]
        vectors = np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))
        rows = [(q, -i, s) for q, v in zip(ids.tolist(), vectors, strict=True) for s, i in tree.search(v, q, k)]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"])


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query: query_id, rank, vec_id and score.

    Both tables have vec_id and vector, an array of whole numbers; a query's own vec_id is no answer.
    Equal scores rank by vec_id; with fewer than ``k`` vectors, all are returned. Missing last
    components count as 0. Of several rows of one vec_id the smallest vector counts. Rows
    with a null id, vector or component take no part.
    """
    spark = vectors.sparkSession
    short_batches(spark, 4096)
    valid = F.col("vec_id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    vectors, queries = (stored(t.where(valid).groupBy("vec_id").agg(F.min("vector").alias("vector")), "search_vectors") for t in (vectors, queries))
    shards = max(1, ceil(vectors.count() / ROWS_PER_SHARD))
    blocks = max(1, ceil(queries.count() / QUERIES_PER_BLOCK))
    sharded = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(-1).alias("block"), "vec_id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "vector")
    together = sharded.union(asked).repartition(max(shards, 1), "shard").sortWithinPartitions("shard", "block")
    found = together.mapInArrow(lambda b: searched(b, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
