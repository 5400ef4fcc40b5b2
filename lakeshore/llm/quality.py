"""Text quality as a sparse ensemble of rules over text statistics.

Shallow trees propose rules: every path from a root is a conjunction of
bounds on statistics. A lasso logistic regression weighs the rules and drops
most. What is left becomes one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import carried, stored, unpacked, with_text_columns
from .words import mixed, word_hashes, words_of

STATISTICS = ["n_words", "mean_length", "distinct_words", "commonest_word", "distinct_triples", "capitals", "digits", "marks", "symbols", "breaks", "long_words", "wide"]
BYTES = np.arange(256)
CLASSES = {
    "capitals": (BYTES >= 65) & (BYTES <= 90),
    "digits": (BYTES >= 48) & (BYTES <= 57),
    "marks": np.isin(BYTES, [*b"!?.,;:'\"()-"]),
    "symbols": np.isin(BYTES, [*b"#$%&*+/<=>@[\\]^_`{|}~"]),
    "breaks": BYTES == 10,
    "wide": BYTES >= 128,
}
LONG = 20
MOST_LABELLED = 50_000

Rule = tuple[tuple[int, bool, float], ...]  # of bounds: number of the statistic, whether it must be above, the bound


def shares_of_kinds(text: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` texts, how many distinct ``keys`` it has and how often the commonest stands, as shares of its keys."""
    total = np.maximum(np.bincount(text, minlength=n), 1)
    _, first, count = np.unique(keys ^ mixed(text.astype(np.uint64)), return_index=True, return_counts=True)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, text[first], count)
    return np.bincount(text[first], minlength=n) / total, most / total


def statistics(column: pa.Array) -> list[np.ndarray]:
    """The ``STATISTICS`` of each text; those of a null or empty text are 0."""
    n = len(column)
    words = words_of(column)
    size = np.maximum(np.diff(words.offsets), 1)
    count = np.bincount(words.text, minlength=n)
    length = words.ends - words.starts
    hashes = word_hashes(words)
    distinct, commonest = shares_of_kinds(words.text, hashes, n)
    inside = words.text[2:] == words.text[:-2]
    triples = mixed(mixed(hashes[:-2] + np.uint64(1)) ^ hashes[1:-1]) ^ hashes[2:] if len(hashes) > 2 else hashes[:0]
    found = {
        "n_words": count.astype(float),
        "mean_length": np.bincount(words.text, length, n) / np.maximum(count, 1),
        "distinct_words": distinct,
        "commonest_word": commonest,
        "distinct_triples": shares_of_kinds(words.text[2:][inside], triples[inside], n)[0],
        "long_words": np.bincount(words.text, length > LONG, n) / np.maximum(count, 1),
    }
    for name, members in CLASSES.items():
        at = np.flatnonzero(members[words.data])
        found[name] = np.diff(np.searchsorted(at, words.offsets)) / size
    return [found[name] for name in STATISTICS]


def with_statistics(documents: DataFrame, keep_text: bool = False) -> DataFrame:
    """``documents`` with ``text_statistics``, an array of the ``STATISTICS`` of the whole text."""

    def measure(text: pa.Array) -> list[pa.Array]:
        values = np.stack(statistics(text), 1).ravel()
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32) * len(STATISTICS)), pa.array(values))]

    return with_text_columns(documents, measure, "text_statistics array<double>", keep_text)


def paths(node, above: Rule = ()) -> Iterator[Rule]:
    """The conjunction that leads to each node under ``node`` of an MLlib tree."""
    if node.subtreeDepth():
        split = node.split()
        for child, high in ((node.leftChild(), False), (node.rightChild(), True)):
            rule = (*above, (split.featureIndex(), high, split.threshold()))
            yield rule
            yield from paths(child, rule)


def holds(rule: Rule) -> Column:
    """1 where the statistics meet the rule, else 0."""
    statistic = F.col("text_statistics")
    return reduce(lambda a, b: a & b, (statistic[i] > x if high else statistic[i] <= x for i, high, x in rule)).cast("double")


def fit(measured: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Column:
    """A column expression over ``text_statistics``: the probability of label 1.

    Learns from all labelled rows of ``measured``, or from about ``most`` of them, picked by a
    hash. With labels of one kind only, the probability is theirs; without any, 0.5.
    """
    rows = measured.join(labels, "doc_id")
    kinds = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return F.lit(float(next(iter(kinds), 0.5)))
    part = min(1.0, most / sum(kinds.values()))
    rows = stored(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000), "quality_labelled")
    rows = rows.select("label", "text_statistics", array_to_vector("text_statistics").alias("features")).cache()
    forest = RandomForestClassifier(labelCol="label", numTrees=16, maxDepth=3, featureSubsetStrategy="onethird", subsamplingRate=0.7, seed=11).fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in paths(tree._call_java("rootNode"))})
    if not rules:
        rows.unpersist()
        return F.lit(kinds[1] / sum(kinds.values()))
    ruled = rows.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features"))
    model = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=0.002, maxIter=60, standardization=False).fit(ruled)
    rows.unpersist()
    kept = [(rule, float(w)) for rule, w in zip(rules, model.coefficients.toArray(), strict=True) if w]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, (holds(rule) * w for rule, w in kept), F.lit(float(model.intercept)))))


def score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and quality ``score`` (0 to 1) of every row of ``documents``.

    ``labels`` has one row per doc_id with ``label`` 0 or 1, for the documents to learn from.
    Every whole text is measured once; empty and null texts are scored like any other.
    """
    measured = stored(with_statistics(documents.selectExpr("cast(doc_id as long) doc_id", "text")), "quality_statistics")
    return measured.select("doc_id", fit(measured, labels).alias("score"))


def accepted(documents: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """The rows of ``documents`` whose quality is at least ``least``, in the same columns.

    It learns from up to ``MOST_LABELLED`` labelled rows first, picked by a
    hash, and measures the others only as it filters them.
    """
    # 50,000 pairs of numbers at most.
    labels = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))
    known = documents.selectExpr("cast(doc_id as long) doc_id", "text").join(labels.select("doc_id"), "doc_id", "left_semi")
    score = fit(stored(with_statistics(known), "quality_statistics"), labels)
    good = with_statistics(carried(documents, ["text"]), keep_text=True).where(score >= least)
    return good.select(*unpacked(good, ["text"], documents.columns))
