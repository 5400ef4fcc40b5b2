"""Delivery loads: load-time stamps and replay of keyed loads.

A loader takes deliveries in order and, for each, removes stored rows whose
key the delivery holds before appending all of its rows. Replaying a whole
history that way leaves, for every key, all rows of the last delivery that
holds it. ``replay_keyed_loads`` computes that state in one aggregation and
one semi join instead of one rewrite per delivery.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .dedup import rows_of_latest


FILES_SENT = 100_000


def _as_column(load_start: dt.datetime | str | Column | None) -> Column:
    if load_start is None:
        return F.current_timestamp()
    if isinstance(load_start, Column):
        return load_start
    return F.lit(load_start).cast("timestamp")


def stamp_deliveries(rows: DataFrame, load_start=None, file_col: str = "source_file", step_seconds: int = 1, files: DataFrame | None = None) -> DataFrame:
    """Add ``loaded_at``: equal within a delivery and strictly increasing with its name.

    The n-th delivery in name order is stamped ``load_start + n * step``. The
    numbering runs over the distinct delivery names only, one row per file.
    Up to ``FILES_SENT`` names go to every task, so that the rows stay where
    they are; a longer list is joined by a shuffle. ``files`` names the
    deliveries where ``rows`` holds only some.
    """
    files = (rows if files is None else files).select(file_col).where(F.col(file_col).isNotNull()).distinct()
    names = sorted(r[0] for r in files.limit(FILES_SENT + 1).collect())
    if len(names) <= FILES_SENT:
        numbered = F.broadcast(rows.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names, 1)], f"{file_col} string, __ordinal long"))
    else:
        numbered = files.withColumn("__ordinal", F.row_number().over(Window.orderBy(file_col)))
    start = _as_column(load_start)
    stamped = numbered.select(
        file_col,
        (F.unix_micros(start) + F.col("__ordinal") * F.lit(step_seconds * 1_000_000)).alias("__micros"),
    ).select(file_col, F.timestamp_micros("__micros").alias("loaded_at"))
    return rows.join(stamped, file_col)


def replay_keyed_loads(rows: DataFrame, keys: Sequence[str], delivery_order: str) -> DataFrame:
    """State after loading every delivery in ``delivery_order`` with a keyed replace."""
    return rows_of_latest(rows, keys, delivery_order)
