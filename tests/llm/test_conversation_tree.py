"""List ranking and the tree of shared beginnings against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from lakeshore.llm import conversation_tree, ordering

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def tree_of(spark, rows, ids=()):
    keys = conversation_tree.turn_keys(spark.createDataFrame(rows, COLUMNS).repartition(3))
    return conversation_tree.prefix_tree(keys, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()


def test_sums_along_a_shuffled_list(spark):
    rng = random.Random(9)
    order = rng.sample(range(700), 700)
    rows = [(a, b, rng.randrange(9), 1) for a, b in zip(order, [*order[1:], ordering.END])]
    found = ordering.sums_before(spark.createDataFrame(rows, "id long, next long, weight long, one long"), ["weight", "one"], block=50)
    sums, total = {}, 0
    for place, (i, _, weight, _) in enumerate(rows):
        sums[i], total = (total, place), total + weight
    assert {r.id: (r.weight, r.one) for r in found.collect()} == sums


def test_numbers_are_dense_and_ordered(spark):
    rows = spark.range(1000).selectExpr("id * 37 % 101 key").repartition(7)
    found = sorted(ordering.numbered(rows, ["key"]).collect(), key=lambda r: r.n)
    assert [r.n for r in found] == list(range(1000)) and [r.key for r in found] == sorted(r.key for r in found)


def test_tree_equals_plain_python_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "BLOCK", 7)
    monkeypatch.setattr(conversation_tree, "ENDS_JOINED", 3)
    rng = random.Random(10)
    turns = defaultdict(list)
    for c in range(0, 240, 2):  # many share the first turn, some are copies, one is very long
        size = 60 if c == 8 else rng.randrange(1, 5)
        turns[c] = [("user", "hi there") if rng.random() < 0.8 else (None, None)] + [(rng.choice(["user", ""]), rng.choice(["a", "b c", ""])) for _ in range(size)]
    rows = [(c, i if i else None, *t, "clash") for c, own in turns.items() for i, t in enumerate(own)]
    found = tree_of(spark, [*rows, (None, 1, "user", "x", "")], ids=[3, 5, 5, None])
    turns[3], turns[5] = [], []
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(turns):
        path = tuple((role or "", text or "") for role, text in turns[c])
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].append(c)

    def below(node):
        return [node] + [x for child in children[node] for x in below(child)]

    want = {}
    for n, own in members.items():
        inside = below(n)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in inside if x)
        end = hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()
        want[own[0], len(n)] = (members[n[:-1]][0] if n else None, len(own), len(children[n]), sum(not children[x] for x in inside), saved, end)
    assert len(found) == len(want) and {(r.conv_id, r.depth): tuple(r[2:]) for r in found} == want


def test_no_turns_leave_at_most_a_root(spark):
    assert tree_of(spark, []) == []
    assert [tuple(r)[:7] for r in tree_of(spark, [], ids=[4, 2])] == [(2, 0, None, 2, 0, 1, 0)]
