"""Event staging and the daily event marts.

All marts count by UTC event date, never by file date, so a late event
lands on its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import rounded_ratio
from ..functions.times import day, elapsed_micros, elapsed_seconds
from ..schemas import COUNTED_EVENT_TYPES, EVENT_COLUMNS
from .dedup import latest_per_key, reduce_repeated

# Order of preference among copies of one event: newest load first.
STAGING_ORDER = ["loaded_at", "source_file", "ingested_at_utc"]


def stage_events(raw: DataFrame, through: str | None = None, few_copies: bool = False) -> DataFrame:
    """One row per non-null event_id: the latest delivered copy, event type lower-cased (not trimmed).

    Copies are compared by ``STAGING_ORDER`` and then by the other columns
    in table order, so the columns after ``through`` in that order can only
    break ties between copies that already agree on every earlier column.
    Passing ``through`` drops them: the kept columns are the same as in the
    full staging, and the scan and the shuffle carry less. With ``few_copies``,
    events with a single copy aren't shuffled; ``raw`` should be stored then.
    """
    ordered = [c for c in EVENT_COLUMNS if c != "event_id"]
    ordered = STAGING_ORDER + [c for c in ordered if c not in STAGING_ORDER]
    columns = ["event_id"] + (ordered if through is None else ordered[: ordered.index(through) + 1])
    rows = raw.where(F.col("event_id").isNotNull()).select(*columns)
    reduce = lambda copies: latest_per_key(copies, ["event_id"], STAGING_ORDER)
    latest = reduce_repeated(rows, ["event_id"], reduce) if few_copies else reduce(rows)
    latest = latest.select(*[c for c in EVENT_COLUMNS if c in columns])
    if "event_type" in columns:
        latest = latest.withColumn("event_type", F.lower("event_type"))
    return latest


def dated(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("event_time_utc").isNotNull()).withColumn("date_utc", day(F.col("event_time_utc")))


def daily_metrics(staged: DataFrame) -> DataFrame:
    """Per event date: total events, distinct users, four type counts and the error rate."""
    counts = {name: F.count_if(F.col("event_type") == value).alias(name) for name, value in COUNTED_EVENT_TYPES.items()}
    agg = dated(staged).groupBy("date_utc").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("active_users"),
        *counts.values(),
    )
    return agg.withColumn("error_rate", rounded_ratio(F.col("errors"), F.col("total_events")))


def error_codes_daily(staged: DataFrame) -> DataFrame:
    """Error events per date and code; a null code is its own group."""
    errors = dated(staged).where(F.col("event_type") == "error")
    return errors.groupBy("date_utc", "error_code").agg(F.count(F.lit(1)).alias("errors"))


def arrival_lag_daily(staged: DataFrame, lag_limit_seconds: int = 3600) -> DataFrame:
    """Per event date: events, events that arrived more than the limit after they happened, longest delay."""
    rows = dated(staged).where(F.col("ingested_at_utc").isNotNull())
    lag_us = elapsed_micros(F.col("event_time_utc"), F.col("ingested_at_utc"))
    return rows.groupBy("date_utc").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_us > F.lit(lag_limit_seconds * 1_000_000)).alias("late_events"),
        F.max(elapsed_seconds(F.col("event_time_utc"), F.col("ingested_at_utc"))).alias("max_lag_seconds"),
    )


def daily_active_users_approx(staged: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per event date: exact event count and a HyperLogLog++ estimate of distinct users."""
    return dated(staged).groupBy("date_utc").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.approx_count_distinct("user_id", rsd=relative_sd).cast("double").alias("active_users_estimate"),
    )
