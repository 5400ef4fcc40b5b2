"""Mixing of sources to target shares by entropy balancing.

Every document gets a rate, the copies of it that the mix should hold. Of all
rates between 0 and ``MOST`` that give each source its target of words, those
of greatest entropy are the exponentially tilted ones, with odds
``exp(tilt * size)``. Newton steps find the tilt of each source. The rates
are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import carried, stored, unpacked, with_text_columns
from .words import word_counts

MOST = 2
STEPS = 16
SALTS = 256


def sized(documents: DataFrame, keep_text: bool) -> DataFrame:
    """``documents`` with ``size``, the number of words of the whole text (0 for a null text)."""
    return with_text_columns(documents, lambda text: [pa.array(word_counts(text))], "size long", keep_text)


def targets(sources: pd.DataFrame, weights: tuple[float, ...], share: float) -> np.ndarray:
    """Words that each source should give, for rows with ``total`` in the order of the sources.

    The weights repeat along the rows. A target stops at ``MOST`` times its
    source's total, and what it leaves is shared anew by weight.
    """
    total = sources["total"].to_numpy(float)
    weight = np.resize(np.array(weights, float), len(total))
    out, left, open_ = np.zeros(len(total)), share * total.sum(), total > 0
    while open_.any():
        given = left * weight / weight[open_].sum()
        over = open_ & (given >= MOST * total)
        if not over.any():
            out[open_] = given[open_]
            break
        out[over] = MOST * total[over]
        left -= out[over].sum()
        open_ &= ~over
    return out


def balanced(classes: DataFrame) -> DataFrame:
    """``classes`` (source_no, target, size, n) with the ``rate`` of their documents.

    The convex dual has one tilt per source. Each Newton step sums rates and
    slopes over the source's classes. From 0 the steps approach the root from
    one side, so they need no safeguard. The classes lie together by source, so that
    all steps run in one stage.
    """
    source = Window.partitionBy("source_no")
    words = F.col("n") * F.col("size")
    state = classes.withColumns({"scale": F.sum(words).over(source) / F.sum("n").over(source), "total": F.sum(words).over(source), "tilt": F.lit(0.0)})
    rate = MOST / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("scale")))
    for _ in range(STEPS):
        state = state.withColumn("rate", rate)
        state = state.withColumns({"given": F.sum(words * F.col("rate")).over(source), "slope": F.sum(words * F.col("rate") * (1 - F.col("rate") / MOST) * F.col("size") / F.col("scale")).over(source)})
        state = state.withColumn("tilt", F.col("tilt") + F.coalesce(F.try_divide(F.col("target") - F.col("given"), F.col("slope")), F.lit(0.0)))
    # A source that has to give all it can has no finite tilt.
    return state.select("source_no", "target", "size", "n", F.when(F.col("target") >= MOST * F.col("total"), float(MOST)).otherwise(rate).alias("rate"))


def whole_copies(classes: pd.DataFrame) -> pd.DataFrame:
    """Copies that the documents of each size give together, for the classes of one source.

    From the largest size down, each class takes the whole number of copies
    that brings the words so far closest to those of the rates. So the source
    ends within half its smallest document of the target, unless no copies are left.
    """
    classes = classes.sort_values("size", ascending=False)
    ahead, out = float((classes["n"] * classes["rate"] * classes["size"]).sum() - classes["target"].iloc[0]), []
    for size, n, rate in zip(classes["size"].tolist(), classes["n"].tolist(), classes["rate"].tolist(), strict=True):
        copies = min(max(round((n * rate * size - ahead) / size), 0), MOST * n)
        ahead += copies * size - n * rate * size
        out.append(copies)
    return classes[["source_no", "size", "n"]].assign(copies=out)


def mix(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, keep_text: bool = False) -> DataFrame:
    """How often each document goes into a mix whose sources have the ``weights``.

    Sources stand in the order of their code points, null last; the weights
    repeat along them. The mix aims at ``share`` times the words of all
    documents. Returns the columns of ``documents``, text only with ``keep_text``, and size
    (words), source_size (of all its source), target (words that the mix
    should take from the source) and copies (0 to 2). An empty document has no
    words to give and gets one copy. Equal rows may get different copies; a
    second run gives the same ones. Columns of ``documents`` named like a result are replaced.
    """
    used, results = ["doc_id", "source", "text"], ["size", "source_size", "target", "copies"]
    names = [c for c in documents.columns if c not in results and (keep_text or c != "text")]
    documents = carried(documents, used)
    rows = stored(sized(documents.select("doc_id", "source", "text") if keep_text else documents, False), "mixing_sizes")
    classes = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    # One row per source, and one per source and size: summaries, however many documents there are.
    totals = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("total"), F.sum("n").alias("n"))
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    numbered = totals.withColumn("source_no", F.row_number().over(order) - 1)

    def aim(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        all_ = pd.concat([pd.DataFrame({"source": [], "total": [], "n": [], "source_no": []}), *frames]).sort_values("source_no")
        yield all_.assign(target=targets(all_, weights, share))

    sources = stored(numbered.coalesce(1).mapInPandas(aim, "source string, total long, n long, source_no int, target double"), "mixing_targets")
    same = F.col("c.source").eqNullSafe(F.col("s.source"))
    classes = classes.alias("c").join(sources.alias("s"), same).where("size > 0").select("source_no", "target", "size", "c.n")
    copies = balanced(classes).groupBy("source_no").applyInPandas(whole_copies, "source_no int, size long, n long, copies long")
    dealt = share_copies(sized(documents, True) if keep_text else rows, sources, copies)
    return dealt.select(*unpacked(dealt, used, names), *results)


def share_copies(rows: DataFrame, sources: DataFrame, copies: DataFrame) -> DataFrame:
    """Deal the ``copies`` of each source and size out to its documents, as evenly as whole copies allow.

    Documents of one source and size are split by a hash of their ids, so that
    no task has to number a size that very many documents share.
    """
    kept = rows.columns
    rows = rows.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))).select("r.*", "source_no", F.col("total").alias("source_size"), "target")
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(SALTS)))
    key = ["source_no", "size"]
    parts = rows.where("size > 0").groupBy(*key, "salt").agg(F.count(F.lit(1)).alias("here"))
    before = F.coalesce(F.sum("here").over(Window.partitionBy(*key).orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.withColumn("before", before).join(copies, key)
    # The first `before` documents of a size get floor(copies * before / n) copies together.
    upto = F.expr("(before * cast(copies as decimal(38,0))) div n")
    parts = parts.withColumns({"due": F.expr("((before + here) * cast(copies as decimal(38,0))) div n") - upto})
    place = F.row_number().over(Window.partitionBy(*key, "salt").orderBy(F.xxhash64("doc_id"), "doc_id"))
    dealt = rows.withColumn("place", place).join(parts.select(*key, "salt", "here", "due"), [*key, "salt"], "left")
    given = F.expr("due div here + if(place <= due % here, 1, 0)")
    return dealt.select(*kept, "source_size", "target", F.coalesce(given, F.lit(1)).cast("int").alias("copies"))


def repeated(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """Each row of ``documents`` as often as ``mix`` takes it, in the same columns."""
    used = ["doc_id", "source", "text"]
    mixed = mix(carried(documents, used), weights, share, keep_text=True)
    times = mixed.where("copies > 0").withColumn("time", F.explode(F.expr("sequence(1, copies)")))
    return times.select(*unpacked(times, used, documents.columns))
