"""Event queries against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from lakeshore.plans import events

PKG = "lakeshore.plans.events"

QUERIES = [
    "event_files_load",
    "event_staging",
    "daily_metrics",
    "error_codes_daily",
    "event_arrival_lag_daily",
    "user_sessions",
    "daily_session_metrics",
    "user_activity_summary",
    "dq_duplicate_events",
    "dq_missing_event_fields",
    "dq_negative_sessions",
    "events_quality_gate",
    "event_device_country_daily",
    "session_funnel_daily",
    "rolling_active_users",
    "user_retention_cohorts",
]


def test_estimated_daily_users_are_within_five_percent(spark, tables):
    exact = {r["date_utc"]: r["active_users"] for r in events.daily_metrics(spark, tables).collect()}
    estimated = {r["date_utc"]: r["active_users_estimate"] for r in events.daily_active_users_approx(spark, tables).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[d] - n) <= max(1, 0.05 * n) for d, n in exact.items())


def test_estimated_session_quantiles_stand_at_their_rank(spark, tables):
    sessions = events.user_sessions(spark, tables).toPandas()
    days = sessions.groupby(sessions["session_start"].dt.date)["session_duration_seconds"]
    rows = events.session_duration_quantiles_approx(spark, tables).collect()
    assert len(rows) == len(days)
    for row in rows:
        durations = days.get_group(row["date_utc"])
        assert row["sessions"] == len(durations)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            slack = 1 / len(durations) + 0.001
            assert (durations < row[name]).mean() - slack <= share <= (durations <= row[name]).mean() + slack
