"""The tree of all beginnings that conversations share, with what caching each would save.

A node stands for a sequence of first turns; its members are the
conversations that begin with it. A walk around the tree enters and leaves
every node once. The walk is kept as a linked list of these steps and ranked
as one, so that a subtree's sums are differences of two running sums and no
task ever holds a subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import short_batches, stored
from .ordering import BLOCK, END, numbered, sums_before

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "name", "name2"]
ENDS_JOINED = 4096


def turn_keys(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with a key in place of role and text, and the text's ``words``.

    Equal turns have equal keys; null role and text count as empty. ``rank``
    orders turns of one number: by role, then text (its first 64 characters,
    then its hash).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    halves = [F.conv(F.substring(digest, at, 15), 16, 10).cast("long") for at in (1, 16)]
    rank = F.struct(role.alias("role"), F.substring(text, 1, 64).alias("opening"), halves[0].alias("hash"))
    return turns.select("conv_id", "turn", rank.alias("rank"), halves[0].alias("key"), halves[1].alias("key2"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))


def with_places(keys: DataFrame) -> DataFrame:
    """``keys`` with ``n``, the turn's number in all, ``part``, its block, and ``place``, its place from 0 in its conversation.

    Turns without a number come first.
    """
    rows = stored(numbered(keys, ["conv_id", F.col("turn").asc_nulls_first(), "rank"]).withColumn("part", F.floor(F.col("n") / BLOCK)), "turns")
    parts = rows.groupBy("conv_id", "part").agg(F.min("n").alias("start"))
    parts = parts.withColumn("start", F.min("start").over(Window.partitionBy("conv_id")))
    return rows.join(parts, ["conv_id", "part"]).withColumn("place", F.col("n") - F.col("start")).drop("start")


def _beginnings(keys: DataFrame) -> DataFrame:
    """A row for each conversation and depth, named by all turns up to there.

    A name is the exclusive or of two 64-bit hashes of each turn with its
    depth, so it can be put together from parts of a conversation.
    """
    rows = with_places(keys).withColumn("depth", F.col("place") + 1)
    rows = rows.withColumns({"own": F.xxhash64("key", "key2", "depth"), "own2": F.xxhash64("depth", "key2", "key")})
    sums = [F.bit_xor("own").alias("name"), F.bit_xor("own2").alias("name2")]
    parts = rows.groupBy("conv_id", "part").agg(*sums)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_base") for c in ("name", "name2")), F.lead("part").over(Window.partitionBy("conv_id").orderBy("part")).isNull().alias("ends"))
    here = Window.partitionBy("conv_id", "part").orderBy("n")
    rows = rows.withColumns({"name": F.bit_xor("own").over(here), "name2": F.bit_xor("own2").over(here), "last": F.lead("n").over(here).isNull()})
    rows = rows.join(parts, ["conv_id", "part"])
    name, name2 = F.col("name").bitwiseXOR(F.col("name_base")), F.col("name2").bitwiseXOR(F.col("name2_base"))
    return rows.select("conv_id", "n", "depth", "words", name.alias("name"), name2.alias("name2"), name.bitwiseXOR(F.col("own")).alias("up"), name2.bitwiseXOR(F.col("own2")).alias("up2"), (F.col("last") & F.col("ends")).alias("last"))


def _linked(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the numbers of parent, first child and next sibling, and the parent's conv_id.

    The children of one node may be a third of all nodes. They are linked in
    blocks, and the blocks by one row each.
    """
    up = ["up_depth", "up", "up2"]
    children = nodes.where("depth > 0").select("node", (F.col("depth") - 1).alias("up_depth"), "up", "up2", F.floor(F.col("node") / BLOCK).alias("part"))
    blocks = Window.partitionBy(*up).orderBy("part")
    parts = children.groupBy(*up, "part").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.withColumn("next_first", F.lead("first").over(blocks))
    parents = nodes.select(F.col("depth").alias("up_depth"), F.col("name").alias("up"), F.col("name2").alias("up2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parts = stored(parts.join(parents, up), "siblings")
    after = F.lead("node").over(Window.partitionBy(*up, "part").orderBy("node"))
    siblings = children.withColumn("after", after).join(parts, [*up, "part"]).select("node", "parent", "parent_conv_id", F.coalesce("after", "next_first").alias("sibling"))
    families = parts.groupBy(F.col("parent").alias("node")).agg(F.min("first").alias("child"), F.sum("n").alias("n_children"))
    return nodes.join(siblings, "node", "left").join(families, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))


def _end_hashes(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    ``n`` numbers the rows in that order. Ids are joined in blocks before they
    meet, and a node's blocks then stream through the hash one after another.
    """
    texts = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    blocks = ends.groupBy(*NODE, F.floor(F.col("n") / ENDS_JOINED).alias("block")).agg(F.concat_ws(",", texts).alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for *node, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == last:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append([*last, state.hexdigest()])
                last, state = node, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*NODE, "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in [*last, state.hexdigest()]], [*NODE, "ends_sha256"])

    short_batches(ends.sparkSession)
    ordered = blocks.select(*NODE, "block", "ids").repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return ordered.mapInArrow(digest, "depth long, name long, name2 long, ends_sha256 string")


def prefix_tree(keys: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node of the tree of ``conversations`` (conv_id), whose turns are ``keys`` (see ``turn_keys``).

    The root has depth 0 and all conversations as members, those without
    turns too. Returns conv_id (the smallest member), depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (childless nodes of the
    subtree, itself included), saved_tokens (over the subtree, the words of
    each node's last text times its members but one) and ends_sha256 (of the
    ids of members that end here). No conversations give no rows. A null
    conv_id takes no part.
    """
    keys = keys.where("conv_id is not null")
    conversations = stored(conversations.where("conv_id is not null").select("conv_id").union(keys.select("conv_id")).distinct(), "conversations")
    rows = stored(_beginnings(keys), "beginnings")
    nodes = rows.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"), F.max("up").alias("up"), F.max("up2").alias("up2"))
    zero = F.lit(0).cast("long")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(*(zero.alias(c) for c in NODE), "conv_id", "n_convs", *(zero.alias(c) for c in ("words", "up", "up2")))
    nodes = stored(numbered(nodes.union(root), ["conv_id", "depth"], "node"), "nodes")
    linked = stored(_linked(nodes), "linked")

    enter, leave = 2 * F.col("node"), 2 * F.col("node") + 1
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    steps = F.explode(
        F.array(
            F.struct(enter.alias("id"), F.coalesce(2 * F.col("child"), leave).alias("next"), leaf.alias("leaves"), saved.alias("saved")),
            F.struct(leave.alias("id"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1, F.lit(END)).alias("next"), zero.alias("leaves"), zero.alias("saved")),
        )
    )
    before = sums_before(linked.select(steps.alias("step")).select("step.*"), ["leaves", "saved"])
    inside = [(F.max(c) - F.min(c)).alias(name) for c, name in (("leaves", "n_leaves"), ("saved", "saved_tokens"))]
    subtrees = before.groupBy(F.shiftright("id", 1).alias("node")).agg(*inside)

    turnless = numbered(conversations.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti"), ["conv_id"])
    ends = rows.where("last").select(*NODE, "conv_id", "n").union(turnless.select(*(zero.alias(c) for c in NODE), "conv_id", "n"))
    tree = linked.join(subtrees, "node").join(_end_hashes(ends), NODE, "left")
    none = F.lit(hashlib.sha256().hexdigest())
    return tree.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))
