"""Keep the newest row of each key.

Copies of one key are reduced with ``max`` over a struct of the ordering
columns followed by the rest of the row. Unlike ``row_number`` over a window,
this is an ordinary aggregate: each task folds its own copies before the
shuffle, so a key held by millions of rows costs no more than one row per
task after the map side. Struct comparison orders nulls lowest, which is the
tie rule the staging layers want.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

LATEST = "__latest"
# Hashes of repeated keys that go to every task, at most: about 60 bytes each in memory.
REPEATS_SENT = 3_000_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the greatest by ``order``, then by the other columns in table order.

    All comparisons are descending with nulls lowest. Rows equal in every
    column are interchangeable. Null keys form their own group.
    """
    keys, order = list(keys), list(order)
    columns = df.columns
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    reduced = df.groupBy(*keys).agg(F.max(packed).alias(LATEST))
    return reduced.select(*keys, *[F.col(f"{LATEST}.{c}").alias(c) for c in order + rest]).select(*columns)


def rows_of_latest(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """All rows of each key whose ``by`` value is the key's greatest; copies are kept.

    This is what loading deliveries one after another with a keyed replace
    leaves behind, computed in one pass: the last delivery holding a key
    replaces every earlier row of it. Keys compare null-safely.
    """
    keys = list(keys)
    latest = df.groupBy(*keys).agg(F.max(by).alias("__latest_by"))
    cond = [df[k].eqNullSafe(latest[k]) for k in keys] + [df[by] == latest["__latest_by"]]
    return df.join(latest, cond, "left_semi")


def reduce_repeated(df: DataFrame, keys: Sequence[str], reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``reduce(df)``, for a ``reduce`` that handles each key on its own and keeps a key's only row as it is.

    Where few keys repeat, only their rows are reduced, and all others stay
    where they are. Keys are first counted by hash: keys that share one are
    reduced too, which leaves them as they are. Reads ``df`` several times.
    """
    code = F.xxhash64(*keys)
    repeats = df.groupBy(code.alias("__code")).count().where("count > 1").select("__code").limit(REPEATS_SENT + 1)
    ensure_checkpoint_dir(df.sparkSession)
    repeats = repeats.checkpoint(eager=True)
    if repeats.count() > REPEATS_SENT:
        return reduce(df)
    repeats = F.broadcast(repeats)
    repeated = df.join(repeats, code == F.col("__code"), "left_semi")
    return df.join(repeats, code == F.col("__code"), "left_anti").unionByName(reduce(repeated))
