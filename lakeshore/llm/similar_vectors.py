"""Vectors of high cosine, found by counting collisions of their projections.

All vectors are projected on many directions, and each projection is sorted.
The window around a vector's own place then holds those that collide with it.
Two near vectors collide on most projections, and two others on few. A pair
whose collisions reach a count that almost every near pair reaches is verified
by its cosine.

A window of one projection holds a fixed share of all vectors. So the lists
are first cut into cells by the signs of some projections, and sorted within
these. A pair is counted in the first list where it shares a cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import acos, ceil, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import groups, in_block_pairs, short_batches, stored
from .components import smallest_reachable

PROJECTIONS = 32
MISSED = 0.002  # of the pairs at the least cosine
ROWS_PER_BLOCK = 4096
ROWS_PER_CELL = 2048  # large cells need few lists, and each list sends every vector once
MOST_SENT = 500_000  # cells, of 16 bytes each


def directions(seed: int, width: int, n: int) -> np.ndarray:
    """``n`` random unit directions, orthogonal as far as ``width`` allows."""
    rng = np.random.default_rng(seed)
    parts = [np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(-(-n // width))]
    return np.concatenate(parts, 1)[:, :n]


@cache
def calibrated(width: int, cosine: float) -> tuple[float, int]:
    """Half a window's width, and the collisions that all but ``MISSED`` of the pairs at ``cosine`` have."""
    apart = sqrt(2 - 2 * cosine)
    window = 1.5 * apart / sqrt(width)
    rng = np.random.default_rng(3)
    between = rng.normal(size=(20_000, width))
    between *= apart / np.linalg.norm(between, axis=1, keepdims=True)
    counts = (np.abs(between @ directions(1, width, PROJECTIONS)) <= window).sum(1)
    return window, int(np.quantile(counts, MISSED / 2, method="lower"))


def cells_of(vectors: np.ndarray, signs: int, lists: int) -> np.ndarray:
    """The cell of each vector in each list."""
    out = np.empty((len(vectors), lists), np.int64)
    for i in range(lists):
        above = vectors @ directions(100 + i, vectors.shape[1], signs) > 0
        out[:, i] = above @ (1 << np.arange(signs))
    return out


def unit_rows(column: pa.Array, kind: str) -> np.ndarray:
    """Vectors of length 1, in double precision, from rows of little-endian ``kind``."""
    x = np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def windows(around: np.ndarray, places: np.ndarray, window: float) -> np.ndarray:
    """For each place in ``around``, a bitmap of the ``places`` no further away than ``window``.

    A window is a run of the sorted places, so its bitmap is the difference of those of two beginnings.
    """
    order = np.argsort(places)
    beginnings = np.zeros((len(places) + 1, -(-len(places) // 64)), np.uint64)
    beginnings[np.arange(1, len(places) + 1), order >> 6] = np.uint64(1) << (order & 63).astype(np.uint64)
    np.bitwise_or.accumulate(beginnings, 0, out=beginnings)
    ordered = places[order]
    return beginnings[np.searchsorted(ordered, around + window, "right")] ^ beginnings[np.searchsorted(ordered, around - window, "left")]


def colliding(rows: np.ndarray, others: np.ndarray, window: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row and another whose projections, one per column, collide at least ``least`` times.

    All pairs are counted at once, in bitmaps of the binary digits of their counts. The counts start so far below a
    power of two that those which reach ``least`` have its digit.
    """
    top = (rows.shape[1] + 1).bit_length()
    shape = len(rows), -(-len(others) // 64)
    start = (1 << top) - least
    digits = [[np.full(shape, ~np.uint64(0))] if start >> k & 1 else [] for k in range(top + 1)]

    def add(k: int, bitmap: np.ndarray) -> None:
        digits[k].append(bitmap)
        if len(digits[k]) == 3 and k < top:
            a, b, c = digits[k]
            odd = a ^ b
            digits[k] = [odd ^ c]
            add(k + 1, a & b | odd & c)

    for around, places in zip(rows.T, others.T, strict=True):
        add(0, windows(around, places, window))
    for k in range(top):
        if len(digits[k]) == 2:
            add(k, np.zeros(shape, np.uint64))
    reached = np.bitwise_or.reduce([np.zeros(shape, np.uint64), *digits[top]])
    row, word = np.nonzero(reached)
    at, bit = np.nonzero(np.unpackbits(reached[row, word].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[at], word[at] * 64 + bit


def links_of(batches: Iterator[pa.RecordBatch], cosine: float, kind: str) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks: each vector's number of linked rows (``a`` and ``n``), and links that connect what all links connect (``a`` and ``b``)."""

    def out(a: np.ndarray, b: np.ndarray | None, n: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b) if b is not None else pa.nulls(len(a), pa.int64()), pa.array(n) if n is not None else pa.nulls(len(a), pa.int64())], ["a", "b", "n"])

    for group in groups(batches, ["list", "cell", "low", "high"]):
        rep, weight, block = (group.column(c).to_numpy() for c in ("rep", "n_rows", "block"))
        which, low, high = (group.column(c)[0].as_py() for c in ("list", "low", "high"))
        vectors = unit_rows(group.column("vector").combine_chunks(), kind)
        cells = np.frombuffer(b"".join(group.column("cells").to_pylist()), "<i4").reshape(len(rep), -1)
        window, least = calibrated(vectors.shape[1], cosine)
        places = vectors @ directions(1, vectors.shape[1], PROJECTIONS)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found_a, found_b = [], []
        for at in range(0, len(left), 1024):
            rows, others = left[at : at + 1024], right[at if low == high else 0 :]
            i, j = colliding(places[rows], places[others], window, least)
            i, j = rows[i], others[j]
            once = i < j if low == high else np.ones(len(i), bool)
            once &= ~(cells[i, :which] == cells[j, :which]).any(1)
            i, j = i[once], j[once]
            for k in range(0, len(i), 65536):
                a, b = i[k : k + 65536], j[k : k + 65536]
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
                found_a.append(a[near])
                found_b.append(b[near])
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found_a, found_b))
        if not len(a):
            continue
        n = (np.bincount(a, weight[b], len(rep)) + np.bincount(b, weight[a], len(rep))).astype(np.int64)
        yield out(rep[n > 0], None, n[n > 0])
        label = np.arange(len(rep))
        while True:  # the smallest place that links reach within the group
            new = label.copy()
            np.minimum.at(new, a, label[b])
            np.minimum.at(new, b, label[a])
            new = new[new]
            if (new == label).all():
                break
            label = new
        linked = np.flatnonzero(label != np.arange(len(rep)))
        yield out(rep[linked], rep[label[linked]], None)


def near_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``embeddings`` (vec_id, embedding).

    Rows are linked if the cosine of their vectors in double precision is at least ``cosine``.
    n_links counts the other rows linked directly, component_id is the smallest vec_id that links reach, and a row
    is kept if that is its own. Equal vectors are compared once. A vector that is null,
    zero or empty, or has a null or non-finite component, links with nothing, nor do vectors of different lengths or
    those without a vec_id.
    """
    short_batches(embeddings.sparkSession, 4096)
    single = isinstance(embeddings.schema["embedding"].dataType.elementType, T.FloatType)
    kind, element = ("<f4", "float") if single else ("<f8", "double")
    fine = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element}>").alias("embedding"))
    rows = rows.withColumn("embedding", F.when(fine & F.col("vec_id").isNotNull(), F.transform("embedding", lambda x: x + F.lit(0.0).cast(element))))
    digest = F.sha2(F.array_join(F.transform("embedding", lambda x: x.cast("string")), ","), 256)
    rows = rows.withColumn("digest", digest)
    kinds = rows.where("digest is not null").groupBy("digest").agg(F.min(F.struct("vec_id", "embedding")).alias("x"), F.count("*").alias("n_rows"))
    kinds = stored(kinds.selectExpr("digest", "x.vec_id rep", "x.embedding", "size(x.embedding) width", "n_rows"), "vector_kinds")
    # More vectors need more signs for cells of the same size, and more lists for the same recall.
    signs = max(1, ceil(log(max(2, kinds.count()) / ROWS_PER_CELL, 2)))
    lists = ceil(log(MISSED / 2) / log(1 - (1 - acos(cosine) / pi) ** signs))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column("width").to_numpy()
            for w in np.unique(width).tolist():
                some = batch.filter(pa.array(width == w))
                own = pa.array([r.tobytes() for r in some.column("embedding").flatten().to_numpy().astype(kind).reshape(-1, w)])
                cells = cells_of(unit_rows(own, kind), signs, lists)
                yield pa.RecordBatch.from_arrays(
                    [some.column("rep"), some.column("n_rows"), some.column("width"), own, pa.array([r.tobytes() for r in cells.astype("<i4")]), pa.array(cells.tolist(), pa.list_(pa.int32()))],
                    ["rep", "n_rows", "width", "vector", "cells", "signs"],
                )

    schema = "rep long, n_rows long, width int, vector binary, cells binary, signs array<int>"
    vectors = stored(kinds.select("rep", "n_rows", "width", "embedding").mapInArrow(placed, schema), "vector_cells")
    cells = vectors.select("*", F.posexplode("signs").alias("list", "sign")).withColumn("cell", F.col("sign").cast("long") * 65536 + F.col("width")).drop("signs", "sign", "width")
    key = ["list", "cell"]
    blocks = cells.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key, F.ceil(F.col("n") / ROWS_PER_BLOCK).cast("int").alias("blocks"))
    task = [*key, "low", "high"]
    # A small list of cells goes to every task, so that the vectors are sent once; a long one is joined by key.
    blocks = stored(blocks, "vector_blocks")
    if blocks.count() <= MOST_SENT:
        blocks = F.broadcast(blocks)
    paired = in_block_pairs(cells.join(blocks, key), "cell", "blocks", F.xxhash64("rep")).drop("blocks")
    links = paired.repartition(*task).sortWithinPartitions(*task).mapInArrow(lambda b: links_of(b, cosine, kind), "a long, b long, n long")
    links = stored(links, "vector_links")
    reached = smallest_reachable(links.where("b is not null").select("a", "b"))
    counts = links.where("n is not null").groupBy("a").agg(F.sum("n").alias("linked"))
    found = kinds.select("digest", "rep", "n_rows").join(counts, F.col("rep") == F.col("a"), "left").join(reached, F.col("rep") == F.col("id"), "left")
    found = found.select("digest", (F.coalesce("linked", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component"))
    joined = rows.select("vec_id", "digest").join(found, "digest", "left")
    joined = joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
