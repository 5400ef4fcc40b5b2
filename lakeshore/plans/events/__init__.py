"""The event flow: delivered event files to staged events, daily metrics and sessions.

Every function here takes a session and the folder that holds the input
tables and returns a lazy DataFrame. ``event_log`` holds one row per
delivered JSON line with the name of its delivery file; replaying those
deliveries in name order, with a keyed replace by ``event_id``, gives the
raw table, and the newest copy of each event gives the staging table.

Replays stamp each delivery with a fixed clock, ``REPLAY_CLOCK`` plus one
second per file in name order, so that repeated runs give equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators import audience
from ...operators import events as ev
from ...operators import quality as dq
from ...operators import sessions as ss
from ...operators.loads import replay_keyed_loads, stamp_deliveries
from ...schemas import EVENT_COLUMNS
from ...session import job_dir, utc
from ...sources.events import read_event_log, typed_events

REPLAY_CLOCK = "2024-06-01 00:00:00"


def timed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered row with a non-null event_id, times parsed, without its load time."""
    utc(spark)
    rows = read_event_log(spark, f"{tables}/event_log.parquet")
    return typed_events(rows.where(F.col("event_id").isNotNull()))


def delivered_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered row with a non-null event_id, times parsed, stamped with its delivery's load time."""
    return stamp_deliveries(timed_rows(spark, tables), REPLAY_CLOCK).select(*EVENT_COLUMNS)


def event_files_load(spark: SparkSession, tables: str) -> DataFrame:
    """Raw events: for every event_id, all rows of the last delivery (by file name) that holds it."""
    return replay_keyed_loads(delivered_rows(spark, tables), ["event_id"], "source_file")


def event_staging(spark: SparkSession, tables: str, through: str | None = None) -> DataFrame:
    """One row per event_id: the latest delivered copy, times typed, event type lower-cased.

    The newest load of a key is always one of the rows the raw table keeps,
    so staging reduces the delivered rows directly, in one aggregation.
    ``through`` keeps only the leading columns a mart needs (see
    ``operators.events.stage_events``).

    Load times rise with the file name, so copies are ordered by file alone.
    The load time is looked up after that, and not for marts, where it is null.
    """
    rows = timed_rows(spark, tables)
    staged = ev.stage_events(rows.withColumn("loaded_at", F.lit(None).cast("timestamp")), through)
    if through is not None:
        return staged
    return stamp_deliveries(staged.drop("loaded_at"), REPLAY_CLOCK, files=rows).select(*EVENT_COLUMNS)


# Marts over time, user and type need staging only through event_type.
MART_COLUMNS = "event_type"


def daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return ev.daily_metrics(event_staging(spark, tables, MART_COLUMNS))


def error_codes_daily(spark: SparkSession, tables: str) -> DataFrame:
    return ev.error_codes_daily(event_staging(spark, tables, "error_code"))


def event_arrival_lag_daily(spark: SparkSession, tables: str) -> DataFrame:
    return ev.arrival_lag_daily(event_staging(spark, tables, "event_time_utc"))


def daily_active_users_approx(spark: SparkSession, tables: str) -> DataFrame:
    return ev.daily_active_users_approx(event_staging(spark, tables, "user_id"))


def user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return ss.user_sessions(event_staging(spark, tables, "user_id"))


def daily_session_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return ss.daily_session_metrics(user_sessions(spark, tables))


def user_activity_summary(spark: SparkSession, tables: str) -> DataFrame:
    return ss.user_activity_summary(ss.number_sessions(event_staging(spark, tables, "user_id")))


def session_duration_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    return ss.session_duration_quantiles_approx(user_sessions(spark, tables))


def dq_duplicate_events(spark: SparkSession, tables: str) -> DataFrame:
    """Event ids held by more than one raw row (retries repeat ids within a delivery)."""
    return dq.duplicate_keys(replay_keyed_loads(timed_rows(spark, tables), ["event_id"], "source_file"), ["event_id"])


def dq_missing_event_fields(spark: SparkSession, tables: str) -> DataFrame:
    staged = event_staging(spark, tables, "user_id")
    return dq.rows_with_nulls(staged, ["event_id", "user_id", "event_time_utc"])


def dq_negative_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return dq.negative(user_sessions(spark, tables), "session_duration_seconds")


def event_checks(staged: DataFrame, sessions: DataFrame) -> list[dq.Check]:
    """The event checks: duplicates and negative sessions are fatal, missing fields advisory."""
    return [
        dq.Check("duplicate_events", dq.FATAL, dq.duplicate_keys(staged, ["event_id"])),
        dq.Check(
            "missing_event_fields",
            dq.ADVISORY,
            dq.rows_with_nulls(staged, ["event_id", "user_id", "event_time_utc"]),
            count_col="missing_rows",
        ),
        dq.Check("negative_sessions", dq.FATAL, dq.negative(sessions, "session_duration_seconds")),
    ]


def events_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Summary of the event checks over staging and sessions; a fatal finding fails the run, after the summary is stored."""
    staged = dq.materialize(event_staging(spark, tables, "user_id"))
    return dq.run_gate(event_checks(staged, ss.user_sessions(staged)), f"{job_dir(spark, 'events_quality_gate', tables)}/summary")


MART_EXPORT_SCHEMA = "mart string, format string, rows bigint"


def export_event_marts(spark: SparkSession, tables: str, target: str) -> DataFrame:
    """Run the event checks; when they pass, export the daily metrics and sessions marts under ``target``.

    Returns one row per written copy; raises ``QualityGateError`` without
    writing anything when a fatal check fails.
    """
    from ...sinks.exports import export_table

    staged = dq.materialize(event_staging(spark, tables, MART_COLUMNS))
    sessions = dq.materialize(ss.user_sessions(staged))
    dq.run_gate(event_checks(staged, sessions))
    written = []
    for mart, df, keys in [
        ("daily_metrics", ev.daily_metrics(staged), ["date_utc"]),
        ("sessions", sessions, ["user_id", "session_number"]),
    ]:
        written += [(mart, fmt, rows) for fmt, rows in export_table(df, f"{target}/{mart}", keys)]
    return spark.createDataFrame(written, MART_EXPORT_SCHEMA)


def event_marts_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export both event marts once the checks pass, over the last export of the same tables; no rows when they fail."""
    try:
        return export_event_marts(spark, tables, job_dir(spark, "event_marts_export", tables))
    except dq.QualityGateError:
        return spark.createDataFrame([], MART_EXPORT_SCHEMA)


def staged_events_jsonl_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write staged events with an event time as JSON lines, one ``events_YYYYMMDD`` folder per event date."""
    from ...sinks.exports import write_jsonl_by_day

    root = job_dir(spark, "staged_events_jsonl_export", tables)
    staged = event_staging(spark, tables).where(F.col("event_time_utc").isNotNull())
    staged.withColumn("event_date", F.to_date("event_time_utc")).write.mode("overwrite").partitionBy("event_date").parquet(f"{root}/staged")
    stored = spark.read.parquet(f"{root}/staged")
    written = write_jsonl_by_day(stored, f"{root}/jsonl", "event_date")
    return spark.createDataFrame(written, "date_utc date, rows bigint")


def event_device_country_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC event date, device and country: staged events and their distinct users; null device or country is its own group."""
    staged = ev.dated(event_staging(spark, tables, "country"))
    return staged.groupBy("date_utc", "device", "country").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def session_funnel_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC date: sessions, and those with a page view, then a click, then a signup."""
    return audience.session_funnel_daily(ss.number_sessions(event_staging(spark, tables, MART_COLUMNS)))


def rolling_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct users of the last 1, 7 and 28 days, for every date."""
    return audience.rolling_active_users(event_staging(spark, tables, "user_id"))


def user_retention_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Share of the users first seen on a day that are active again on each later day."""
    return audience.retention_cohorts(event_staging(spark, tables, "user_id"))
