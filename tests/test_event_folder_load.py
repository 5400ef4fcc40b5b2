"""The daily event job on made-up landed files."""

from __future__ import annotations

import json
import os

import pytest

from lakeshore.operators import quality as dq
from lakeshore.plans.events import folder_load
from lakeshore.schemas import EVENT_FIELDS
from lakeshore.sinks.exports import read_csv

from .oracle import assert_same_rows


def land(folder, day, *rows):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/events_{day}.jsonl", "w") as f:
        f.writelines(json.dumps(dict.fromkeys(EVENT_FIELDS) | {"event_type": "Click"} | row) + "\n" for row in rows)


def event(key, time, user="u1"):
    return {"event_id": key, "event_time_utc": f"2024-01-{time}Z", "user_id": user}


@pytest.fixture()
def landing(scratch_dir):
    land(f"{scratch_dir}/in", "20240101", event("a", "01T10:00:00"), event("a", "01T10:00:00"), event("b", "01T10:20:00"), event(None, "01T10:00:00"))
    land(f"{scratch_dir}/in", "20240102", event("b", "01T12:00:00"), event("c", "02T09:00:00", 'a "b", c'), event("d", "02T09:00:00", ""))
    return f"{scratch_dir}/in"


def test_all_layers_are_stored_and_exported(spark, landing, scratch_dir):
    root = f"{scratch_dir}/out"
    report = {(r.stage, r.name): r["rows"] for r in folder_load.load_landed_events(spark, landing, root).collect()}
    assert report == {
        ("raw", "events"): 5,
        ("staging", "events"): 4,
        ("mart", "daily_metrics"): 2,
        ("mart", "sessions"): 4,
        ("check", "duplicate_events"): 0,
        ("check", "missing_event_fields"): 0,
        ("check", "negative_sessions"): 0,
        **{("export", f"daily_metrics.{kind}"): 2 for kind in ("parquet", "csv")},
        **{("export", f"sessions.{kind}"): 4 for kind in ("parquet", "csv")},
    }
    first = spark.read.parquet(f"{root}/exports/sessions/parquet").toPandas()
    again = folder_load.load_landed_events(spark, landing, root)
    assert {(r.stage, r.name): r["rows"] for r in again.collect()} == report
    copy = spark.read.parquet(f"{root}/exports/sessions/parquet")
    assert_same_rows(copy.toPandas(), first)
    assert_same_rows(read_csv(spark, f"{root}/exports/sessions/csv", copy.schema).toPandas(), first)


def test_a_fatal_finding_stops_the_job_before_exports(spark, landing, scratch_dir, monkeypatch):
    failing = [dq.Check("made_up", dq.FATAL, spark.range(2)), dq.Check("fine", dq.FATAL, spark.range(0))]
    monkeypatch.setattr(folder_load, "event_checks", lambda *_: failing)
    with pytest.raises(dq.QualityGateError, match="made_up"):
        folder_load.load_landed_events(spark, landing, f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out/exports")
    assert spark.read.parquet(f"{scratch_dir}/out/checks").count() == 2


def test_an_empty_landing_folder_fails(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        folder_load.load_landed_events(spark, scratch_dir, f"{scratch_dir}/out")
