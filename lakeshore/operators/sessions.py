"""Inactivity sessions that stay parallel for very active users.

A plain ``Window.partitionBy(user)`` sorts each user's whole history in one
task, so one automated user holding a large share of all events would run
in a single task. Instead events are cut into (user, time bucket) groups:

1. Inside each bucket, ``lag`` over the bucket finds local session starts
   and a running sum numbers the local sessions.
2. Each bucket shrinks to one row (first and last time, local session count).
   A window over those rows per user decides whether the bucket's first local
   session continues the previous bucket's last one, and a running sum gives
   each bucket its numbering offset. These rows are few: one per user-bucket.
3. Offsets join back, and the session summary is a plain aggregate, which
   folds partial results on the map side even for a single huge session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import elapsed_seconds
from ..session import ensure_checkpoint_dir

SESSION_GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 60 * 60


def number_sessions(
    events: DataFrame,
    user_col: str = "user_id",
    time_col: str = "event_time_utc",
    tie_col: str = "event_id",
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Events with non-null user and time, each with its user's ``session_number`` (from 1).

    Events are ordered by time, then ``tie_col``. An event starts a session
    when it is the user's first or follows the previous one by more than the
    gap, compared in microseconds; a gap of exactly the limit continues it.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    rows = (
        events.where(F.col(user_col).isNotNull() & F.col(time_col).isNotNull())
        .withColumn("__us", F.unix_micros(F.col(time_col)))
        .withColumn("__bucket", F.floor(F.col("__us") / F.lit(bucket_seconds * 1_000_000)))
    )
    in_bucket = Window.partitionBy(user_col, "__bucket").orderBy("__us", tie_col)
    prev = F.lag("__us").over(in_bucket)
    rows = rows.withColumn("__start", F.when(prev.isNull() | (F.col("__us") - prev > gap), 1).otherwise(0))
    rows = rows.withColumn("__local", F.sum("__start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    # Both the bucket summary and the final numbering read these rows; keep
    # them once instead of recomputing staging and the bucket windows twice.
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)

    buckets = rows.groupBy(user_col, "__bucket").agg(
        F.min("__us").alias("__first"), F.max("__us").alias("__last"), F.max("__local").alias("__n")
    )
    per_user = Window.partitionBy(user_col).orderBy("__bucket")
    prev_last = F.lag("__last").over(per_user)
    buckets = buckets.withColumn(
        "__cont", F.when(prev_last.isNotNull() & (F.col("__first") - prev_last <= gap), 1).otherwise(0)
    )
    buckets = buckets.withColumn(
        "__offset",
        F.coalesce(
            F.sum(F.col("__n") - F.col("__cont")).over(per_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select(user_col, "__bucket", "__cont", "__offset")

    numbered = rows.join(buckets, [user_col, "__bucket"])
    numbered = numbered.withColumn(
        "session_number", (F.col("__offset") + F.col("__local") - F.col("__cont")).cast("bigint")
    )
    return numbered.drop("__us", "__bucket", "__start", "__local", "__cont", "__offset")


def summarize_sessions(numbered: DataFrame, user_col: str = "user_id", time_col: str = "event_time_utc") -> DataFrame:
    """One row per user and session: first and last event, event count, duration in seconds."""
    agg = numbered.groupBy(user_col, "session_number").agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        F.count(F.lit(1)).alias("events_in_session"),
    )
    return agg.withColumn(
        "session_duration_seconds", elapsed_seconds(F.col("session_start"), F.col("session_end"))
    ).select(user_col, "session_number", "session_start", "session_end", "events_in_session", "session_duration_seconds")


def user_sessions(staged: DataFrame, **kwargs) -> DataFrame:
    """Sessions of staged events. Only the columns that sessions depend on are moved and stored on the way.

    Events of a user at the same time are always in one session, so their order doesn't matter here.
    """
    return summarize_sessions(number_sessions(staged.select("user_id", "event_time_utc"), tie_col="event_time_utc", **kwargs))


def daily_session_metrics(sessions: DataFrame) -> DataFrame:
    """Per UTC start date: sessions, their users, single-event sessions, mean size and duration."""
    return (
        sessions.withColumn("date_utc", F.to_date("session_start"))
        .groupBy("date_utc")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(F.col("events_in_session") == 1).alias("single_event_sessions"),
            F.avg("events_in_session").alias("avg_events_per_session"),
            F.avg("session_duration_seconds").alias("avg_duration_seconds"),
        )
    )


def user_activity_summary(numbered: DataFrame) -> DataFrame:
    """Per user: events, sessions, first and last event time, distinct active UTC dates."""
    return numbered.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("session_number").alias("sessions"),
        F.min("event_time_utc").alias("first_seen"),
        F.max("event_time_utc").alias("last_seen"),
        F.count_distinct(F.to_date("event_time_utc")).alias("active_days"),
    )


def session_duration_quantiles_approx(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC start date: exact session count and approximate 50th, 90th and 99th duration percentiles."""
    q = F.percentile_approx("session_duration_seconds", [0.5, 0.9, 0.99], accuracy)
    agg = sessions.groupBy(F.to_date("session_start").alias("date_utc")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("__q")
    )
    return agg.select(
        "date_utc",
        "sessions",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )
