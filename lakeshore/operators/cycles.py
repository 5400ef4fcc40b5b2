"""Engine cycles: keyed loads, staging, per-series features and fleet summaries.

A series is one engine unit within one delivered file; unit numbers restart
in every file, so every window and group below is keyed by
``source_file, unit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CYCLE_COLUMNS, DELTA_COLUMNS, FEATURE_COLUMNS, MODEL_FEATURES, ROLLMEAN_COLUMNS, SENSOR_COLUMNS, SERIES_KEYS
from .dedup import latest_per_key, rows_of_latest

CYCLE_KEYS = ["unit", "cycle", "source_file"]
ROLLING_ROWS = 5


def replay_cycle_loads(parsed: DataFrame) -> DataFrame:
    """Raw cycles after loading deliveries in landing order, each replacing stored rows by unit, cycle and file.

    For every key the rows of its latest delivery survive, repeats included;
    rows a later delivery does not mention stay.
    """
    return rows_of_latest(parsed, CYCLE_KEYS, "loaded_at").select(*CYCLE_COLUMNS)


def stage_cycles(raw: DataFrame) -> DataFrame:
    """One row per unit, cycle and file: the latest loaded, ties by the other columns in table order, descending."""
    return latest_per_key(raw.select(*CYCLE_COLUMNS), CYCLE_KEYS, ["loaded_at"])


def engine_features(staged: DataFrame, series_keys: list[str] | None = None) -> DataFrame:
    """Per staged row: remaining-life label, nine readings, their changes and five-row rolling means.

    All 19 window expressions share one partitioning and ordering, so they
    plan as a single shuffle and sort.
    """
    keys = SERIES_KEYS if series_keys is None else series_keys
    series = Window.partitionBy(*keys)
    ordered = series.orderBy("cycle")
    trailing = ordered.rowsBetween(-(ROLLING_ROWS - 1), 0)
    cols = {"rul": (F.max("cycle").over(series) - F.col("cycle")).cast("int")}
    for s, d, m in zip(SENSOR_COLUMNS, DELTA_COLUMNS, ROLLMEAN_COLUMNS):
        cols[d] = F.col(s) - F.lag(s).over(ordered)
        cols[m] = F.avg(s).over(trailing)
    return staged.select("source_file", "unit", "cycle", *SENSOR_COLUMNS).withColumns(cols).select(*FEATURE_COLUMNS)


def complete_rows(features: DataFrame) -> DataFrame:
    """Feature rows without a null in any column (each series' first row has null deltas)."""
    return features.dropna(how="any")


def scoreable_rows(features: DataFrame) -> DataFrame:
    """Rows whose 27 model inputs are all present."""
    return features.dropna(how="any", subset=MODEL_FEATURES)


def unit_lifetimes(raw: DataFrame) -> DataFrame:
    """Last non-null cycle of every series with a non-null unit."""
    return raw.where(F.col("unit").isNotNull()).groupBy(*SERIES_KEYS).agg(F.max("cycle").alias("max_cycle"))


def fleet_profile(raw: DataFrame) -> DataFrame:
    """Rows, distinct non-null series and distinct files of the raw cycles."""
    series = F.when(F.col("unit").isNotNull() & F.col("source_file").isNotNull(), F.struct(*SERIES_KEYS))
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(series).alias("units"),
        F.count_distinct("source_file").alias("files"),
    )


def series_starts(staged: DataFrame) -> DataFrame:
    """Series whose lowest staged cycle is not 1, ignoring rows with a null unit or cycle."""
    rows = staged.where(F.col("unit").isNotNull() & F.col("cycle").isNotNull())
    return rows.groupBy(*SERIES_KEYS).agg(F.min("cycle").alias("min_cycle")).where(F.col("min_cycle") != 1)


def payload_json(features: DataFrame) -> DataFrame:
    """Keys and a JSON payload of the 27 model inputs, nulls written as null."""
    payload = F.to_json(F.struct(*MODEL_FEATURES), {"ignoreNullFields": "false"})
    return features.select("source_file", "unit", "cycle", payload.alias("payload"))
