"""Texts whose word shingles have a high Jaccard similarity, joined over signature trees.

Most similar texts meet by the smallest hashes of their shingles. Those that
don't are then found by parts of their sets, one of which any two similar sets
have in common; only parts that stand in several components count there, and
parities of hashed shingles rule out most pairs.
Where texts meet, a tree stands over their signatures, bitmaps of hashed
shingles: each node has the union of the bitmaps under it and their range of
sizes. Two nodes are compared only if some pair under them could share
enough, and two texts by their exact shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import carried, groups, in_block_pairs, short_batches, stored, unpacked, with_text_columns
from .components import smallest_reachable
from .words import mixed, word_hashes, words_of

BANDS, HASHES = 9, 3  # two texts of similarity 0.9 share no band once in 100,000 times, of 0.8 once in 700; they meet by parts
FACTORS = np.random.default_rng(97).integers(1, 2**62, (BANDS, HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FAN = 8
TEXTS_PER_BLOCK, SHINGLES_PER_BLOCK = 2048, 2_000_000


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words of each text, A-Z as a-z.

    A text with fewer words has one of all of them; one without words has none.
    """
    words = words_of(column)
    hashes = word_hashes(words)
    first = np.searchsorted(words.text, np.arange(len(column) + 1))
    joined = hashes
    for k in range(1, size):
        joined = mixed(joined[: len(hashes) - k] + np.uint64(k)) ^ hashes[k:]
    joined = mixed(joined)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(joined[a : b - size + 1]))
        else:
            out.append(np.frombuffer(blake2b(hashes[a:b].tobytes(), digest_size=8).digest(), np.uint64) if b > a else hashes[:0])
    return out


def most_unshared(a: int, b: int, percent: int) -> int:
    """How many shingles at most stand in only one of two similar sets of ``a`` and ``b`` shingles."""
    return (100 - percent) * (a + b) // (100 + percent)


def common_parts(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, at least one of which every other similar set has too.

    Sets meet in the range of sizes, between powers of two, that the larger one is in. There each is cut into
    the same number of parts by its shingles' values. If d shingles are unshared, at most d parts differ, so among
    the first d + 1 parts of each set, in one order for all, is a common one. Large parts come first: they are rarely
    shared by chance.
    """
    n, out = len(shingles), [shingles[:0]]
    largest = 100 * n // percent
    for power in range(n.bit_length(), largest.bit_length() + 1):
        top = (1 << power) - 1
        unshared = most_unshared(n, min(top, largest), percent)
        if not unshared:  # only an equal set is similar
            continue
        count = 5 * (most_unshared(top, top, percent) + 1) // 4
        place = (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        at = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        keys = mixed(np.add.reduceat(shingles, at) + np.uint64(power))
        out.append(keys[np.lexsort([keys, -np.diff(at, append=n)])[: unshared + 1]])
        if len(at) <= unshared:  # empty parts come last in the order
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), place[at])
            out.append(mixed(empty + np.uint64(power << 32)))
    return np.concatenate(out)


def parities(shingles: np.ndarray) -> bytes:
    """A bitmap of which places an odd number of shingles fall on; those of two sets differ in no more bits than the sets in shingles."""
    bits = max(64, 2 << len(shingles).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def close_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs from different components, within each group of sets that arrive together, that could be similar by size and parities."""
    for group in groups(batches, ["band", "low", "high"]):
        group = group.sort_by("n_shingles")
        node, size, component, block = (group.column(c).to_numpy() for c in ("node", "n_shingles", "component", "block"))
        maps = [np.frombuffer(m, np.uint64) for m in group.column("parities").to_pylist()]
        width = min(map(len, maps))
        # Folded to half its bits, a bitmap is that of half as many places.
        bitmap = np.stack([np.bitwise_xor.reduce(m.reshape(-1, width), 0) for m in maps])
        same = group.column("low")[0].as_py() == group.column("high")[0].as_py()
        ends = np.searchsorted(size, 100 * size // percent, "right")
        found = [(node[:0], node[:0])]
        for i, end in enumerate(ends.tolist()):
            others = np.arange(i + 1, end)
            others = others[(component[i + 1 : end] != component[i]) & (same | (block[i + 1 : end] != block[i]))]
            apart = np.bitwise_count(bitmap[others] ^ bitmap[i]).sum(1, dtype=np.int64)
            others = others[apart <= most_unshared(size[i], size[others], percent)]
            found.append((np.full(len(others), node[i]), node[others]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def sketched(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_id (a digest of the set, null for an empty one), bands, parts and parities of every row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), size)
            full = [s for s in sets if len(s)]
            bands: Iterator = iter(())
            if full:
                flat, at = np.concatenate(full), np.cumsum([0, *map(len, full[:-1])])
                keys = np.empty((len(full), BANDS), np.uint64)
                for i, factors in enumerate(FACTORS):
                    key = np.full(len(full), i, np.uint64)
                    for f in factors:
                        key = mixed(key) ^ np.minimum.reduceat(flat * f, at)
                    keys[:, i] = mixed(key)
                bands = iter(keys.view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([common_parts(s, percent).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([parities(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "text_hash", "n_shingles", "set_id", "bands", "parts", "parities"],
            )

    return documents.withColumn("text_hash", F.xxhash64("text")).mapInArrow(sketch, "doc_id long, text_hash long, n_shingles long, set_id binary, bands array<long>, parts array<long>, parities binary")


class SignatureTree:
    """Shingle sets under nodes that hold the union of their bitmaps, their sizes' range and how far sizes exceed bits."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.sets = sets
        own = np.zeros((len(sets), bits // 64), np.uint64)
        for i, s in enumerate(sets):
            place = s & np.uint64(bits - 1)
            np.bitwise_or.at(own[i], place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
        size = np.array([len(s) for s in sets])
        self.levels = [(own, size, size, size - np.bitwise_count(own).sum(1).astype(np.int64))]
        while len(self.levels[-1][0]) > 1:
            bitmap, low, high, excess = self.levels[-1]
            at = np.arange(0, len(low), FAN)
            self.levels.append((np.bitwise_or.reduceat(bitmap, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(excess, at)))

    def children(self, level: int, node: int) -> np.ndarray:
        return np.arange(node * FAN, min((node + 1) * FAN, len(self.levels[level - 1][0])))


def forest(left: SignatureTree, right: SignatureTree, percent: int, same: bool) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all texts which similar pairs connect.

    Walks both trees together from their roots. A pair of nodes is left out if no two
    sets under it can share enough: the sets share at most the common bits and, for
    either one, the shingles that exceed its bits. It is also left out once all its texts are connected.
    """
    n = len(left.sets)
    parent = list(range(n + (0 if same else len(right.sets))))
    shift = 0 if same else n

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def labels() -> tuple[list, list]:
        """For each node of both trees: the component of all its texts, or a negative number if they are in several."""
        own = np.array(parent)
        while (up := own[own]).tolist() != own.tolist():
            own = up
        out = []
        for tree, low in ((left, own[:n]), (right, own[shift : shift + len(right.sets)])):
            high, levels = low, [low]
            for level in tree.levels[1:]:
                at = np.arange(len(level[0])) * FAN
                low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
                levels.append(np.where(low == high, low, -1 - (tree is right)))
            out.append(levels)
        return out[0], out[1]

    found, todo = [], [(len(left.levels) - 1, 0, len(right.levels) - 1, 0)]
    known, steps, fresh = labels(), 0, 0
    while todo:
        i, a, j, b = todo.pop()
        steps += 1
        if steps % 256 == 0 and len(found) > fresh:
            known, fresh = labels(), len(found)
        if i == j == 0:
            ra, rb = root(a), root(b + shift)
            if ra != rb:
                x, y = left.sets[a], right.sets[b]
                both = len(x) + len(y) - len(np.union1d(x, y))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    parent[max(ra, rb)] = min(ra, rb)
                    found.append((a, b))
            continue
        down = i >= j
        tree, level, node = (left, i, a) if down else (right, j, b)
        other = right.levels[j] if down else left.levels[i]
        at = b if down else a
        below = tree.children(level, node)
        bitmap, low, high, excess = (x[below] for x in tree.levels[level - 1])
        shared = np.bitwise_count(bitmap & other[0][at]).sum(1).astype(np.int64)
        most = np.minimum(np.minimum(high, other[2][at]), shared + np.minimum(excess, other[3][at]))
        # Sets of sizes x and y that are similar share at least percent / (100 + percent) * (x + y).
        fits = most * (100 + percent) >= percent * (low + other[1][at])
        fits &= (100 * high >= percent * other[1][at]) & (100 * other[2][at] >= percent * low)
        mine, its = (known[0][i - 1][below], known[1][j][b]) if down else (known[1][j - 1][below], known[0][i][a])
        fits &= (mine != its) | (mine < 0)
        for k in below[fits].tolist():
            pair = (i - 1, k, j, b) if down else (i, a, j - 1, k)
            if not same or pair[1] * FAN ** pair[0] < (pair[3] + 1) * FAN ** pair[2]:  # each pair once
                todo.append(pair)
    return found


def similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of shingle sets that arrive together."""
    ids_a, ids_b = [], []
    for group in groups(batches, ["region", "low", "high"]):
        block, node = group.column("block").to_numpy(), group.column("node").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        bits = max(256, 1 << int(8 * max(map(len, sets)) - 1).bit_length())
        sides = []
        for side in sorted({*block.tolist()}):
            at = np.flatnonzero(block == side)
            at = at[np.lexsort([node[at], [int(sets[i][0]) for i in at], [len(sets[i]) for i in at]])]
            sides.append((node[at], SignatureTree([sets[i] for i in at], min(bits, 1 << 16))))
        same = group.column("low")[0].as_py() == group.column("high")[0].as_py()
        if same or len(sides) == 2:
            (left, tree), (right, other) = sides[0], sides[-1]
            for a, b in forest(tree, other, percent, same):
                ids_a.append(int(left[a]))
                ids_b.append(int(right[b]))
        if len(ids_a) > 10_000:
            yield pa.RecordBatch.from_pydict({"a": ids_a, "b": ids_b})
            ids_a, ids_b = [], []
    yield pa.RecordBatch.from_arrays([pa.array(ids_a, pa.int64()), pa.array(ids_b, pa.int64())], ["a", "b"])


def linked_sets(documents: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sketches of all rows of ``documents`` (doc_id, text), and for each set_id its smallest doc_id ``rep`` and ``component``.

    Components are numbers of sets, not doc_ids: different texts may have the same doc_id.
    """
    rows = stored(sketched(documents, size, percent), "text_sketches")
    sets = rows.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "bands")).alias("x"))
    sets = sets.selectExpr("set_id", "x.doc_id rep", "x.text_hash", "x.n_shingles", "x.bands", "monotonically_increasing_id() node")
    sets = stored(sets, "text_sets")
    links = links_where_met(documents, sets, sets.select("node", "n_shingles", F.explode("bands").alias("band")), size, percent)
    reached = smallest_reachable(links)

    def with_components(some: DataFrame) -> DataFrame:
        return some.join(reached, F.col("node") == F.col("id"), "left").withColumn("component", F.coalesce("component", "node")).drop("id")

    # Of the rows with equal sets, only the one that stands for them gives its parts.
    own = ["set_id", "doc_id", "text_hash"]
    parted = with_components(sets.withColumnRenamed("rep", "doc_id").select(*own, "node", "n_shingles")).join(rows.select(*own, "parts", "parities"), own)
    parts = parted.select("node", "n_shingles", "component", F.explode("parts").alias("band"))
    between = parts.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    met = stored(parts.join(between, "band").select("node", "n_shingles", "band").distinct(), "text_parts")
    task = ["band", "low", "high"]
    members = where_met(met).join(parted.select("node", "component", "parities"), "node").repartition(*task).sortWithinPartitions(*task)
    pairs = stored(members.mapInArrow(lambda b: close_pairs(b, percent), "a long, b long").distinct(), "text_pairs")
    if not pairs.isEmpty():
        ends = pairs.select(F.xxhash64("a", "b").alias("band"), F.explode(F.array("a", "b")).alias("node"))
        more = links_where_met(documents, sets, ends.join(sets.select("node", "n_shingles"), "node"), size, percent)
        reached = smallest_reachable(reached.selectExpr("id a", "component b").union(more))
    return rows, with_components(sets).select("set_id", "rep", "component")


def where_met(banded: DataFrame) -> DataFrame:
    """The rows of ``banded`` (node, n_shingles, band) whose band has several nodes, sent to pairs of blocks."""
    met = banded.groupBy("band").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.min("node").alias("first"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"))
    # Near copies meet in many bands; a band with the same members as another one adds nothing.
    regions = met.where("n > 1").groupBy("n", "shingles", "first", "members").agg(F.min("band").alias("band"))
    regions = regions.select("band", F.ceil(F.greatest(F.col("n") / TEXTS_PER_BLOCK, F.col("shingles") / SHINGLES_PER_BLOCK)).cast("int").alias("blocks"))
    return in_block_pairs(banded.join(regions, "band"), "band", "blocks", F.xxhash64("node"))


def links_where_met(documents: DataFrame, sets: DataFrame, banded: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between the nodes of ``banded`` (node, n_shingles, band) that have a band in common."""
    members = where_met(banded)
    wanted = members.groupBy("node").agg(F.collect_set(F.struct(F.col("band").alias("region"), "low", "high", "block")).alias("places"))
    wanted = wanted.join(sets.select("node", "rep", "text_hash", "set_id"), "node")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            # Another text may have the same doc_id and hash.
            same = [blake2b(s, digest_size=16).digest() == i for s, i in zip(found, batch.column("set_id").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("places"), pa.array(found, pa.binary())], ["node", "places", "shingles"]).filter(pa.array(same, pa.bool_()))

    texts = documents.selectExpr("doc_id rep", "xxhash64(text) text_hash", "text").join(wanted, ["rep", "text_hash"]).select("node", "places", "set_id", "text")
    place = "struct<region:long,low:int,high:int,block:int>"
    placed = texts.mapInArrow(with_sets, f"node long, places array<{place}>, shingles binary")
    placed = placed.select("node", "shingles", F.explode("places").alias("place")).select("place.*", "node", "shingles")
    task = ["region", "low", "high"]
    return placed.repartition(*task).sortWithinPartitions(*task).mapInArrow(lambda b: similar(b, percent), "a long, b long")


def join_similar(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents``.

    Two rows are linked if their sets of ``size``-word shingles share at least ``percent`` in a
    hundred of their union; component_id is the smallest doc_id that links reach. Equal sets
    are joined first and count once after that, however often they stand. A row
    without words is linked with nothing, nor is one with a null doc_id, whose component_id is null.
    """
    short_batches(documents.sparkSession)
    rows, parts = linked_sets(documents.selectExpr("cast(doc_id as long) doc_id", "text"), size, percent)
    parts = parts.join(parts.groupBy("component").agg(F.min("rep").alias("smallest")), "component").select("set_id", "smallest")
    joined = rows.select("doc_id", "n_shingles", "set_id").join(parts, "set_id", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return joined.select("doc_id", "n_shingles", own.alias("component_id"))


def one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of similar texts, that of the smallest doc_id.

    Rows without words all stay. A row with a null doc_id takes part under a hash of its text.
    """
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    _, parts = linked_sets(documents.select(own.alias("doc_id"), "text"), size, percent)
    first = parts.groupBy("component").agg(F.min(F.struct("rep", "set_id")).alias("x")).selectExpr("x.rep first_id", "x.set_id first_set")

    def digests(text: pa.Array) -> list[pa.Array]:
        return [pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in shingle_sets(text, size)], pa.binary())]

    used, columns = ["doc_id", "text"], documents.columns
    rows = with_text_columns(carried(documents, used), digests, "shingle_set binary")
    kept = rows.join(first, (F.col("shingle_set") == F.col("first_set")) & (own == F.col("first_id")), "left_semi").dropDuplicates(["shingle_set"])
    kept = kept.union(rows.where("shingle_set is null"))
    return kept.select(*unpacked(kept, used, columns))
