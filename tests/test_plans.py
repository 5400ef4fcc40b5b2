"""Physical plans: shuffle counts, column pruning and where Python runs."""

from __future__ import annotations

import contextlib
import io
import re

from lakeshore.plans import events, sensors, weather

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_feature_windows_share_one_shuffle(spark, tables):
    plan = plan_text(sensors.engine_features(spark, tables))
    assert len(re.findall(r"Exchange hashpartitioning\(source_file#\d+, unit#\d+", plan)) == 1


def test_event_marts_run_without_python_and_prune_columns(spark, tables):
    for df in (events.daily_metrics(spark, tables), events.user_sessions(spark, tables)):
        assert not any(node in plan_text(df) for node in PYTHON_NODES)
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan_text(events.daily_metrics(spark, tables)))
    assert scans and all("page" not in s and "error_code" not in s for s in scans)


def test_daily_metrics_dedups_once_before_the_daily_aggregate(spark, tables):
    plan = plan_text(events.daily_metrics(spark, tables))
    assert len(re.findall(r"Exchange hashpartitioning\(event_id#\d+", plan)) == 1


def test_python_only_opens_archives(spark, tables):
    plan = plan_text(weather.weather_daily(spark, tables))
    assert plan.count("MapInPandas") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
