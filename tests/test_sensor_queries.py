"""Sensor queries against their reference SQL, and the model's behaviour."""

from __future__ import annotations

import json

import pytest

from lakeshore.plans import sensors
from lakeshore.plans.reference import reference_sql
from lakeshore.schemas import MODEL_FEATURES

from .oracle import check_against_sql

PKG = "lakeshore.plans.sensors"

QUERIES = [
    "cycle_files_load",
    "cycle_staging",
    "engine_features",
    "dq_duplicate_cycles",
    "dq_missing_cycle_keys",
    "dq_series_start",
    "sensors_quality_gate",
    "fleet_profile",
    "layer_row_counts",
    "unit_lifetimes",
    "longest_lived_units",
    "closest_to_failure",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, tables, name):
    check_against_sql(getattr(sensors, name)(spark, tables), tables, reference_sql(PKG, name))


@pytest.mark.parametrize("name", ["cycle_files_load", "cycle_staging", "engine_features"])
def test_redelivered_file_matches_reference_sql(spark, small_tables, name):
    check_against_sql(getattr(sensors, name)(spark, small_tables), small_tables, reference_sql(PKG, name))


def test_degradation_slopes_match_reference_sql(spark, tables):
    df = sensors.unit_degradation_slopes(spark, tables)
    check_against_sql(df, tables, reference_sql(PKG, "unit_degradation_slopes"), rel=1e-7, abs_tol=1e-9)


def test_scoreable_sample_payload(spark, tables):
    rows = sensors.scoreable_feature_sample(spark, tables).collect()
    assert len(rows) == 1
    feats = sensors.engine_features(spark, tables)
    first = feats.where("cycle >= 2 AND sensor_2_delta IS NOT NULL").orderBy("source_file", "unit", "cycle").first()
    payload = json.loads(rows[0]["payload"])
    assert list(payload) == MODEL_FEATURES
    for name in MODEL_FEATURES:
        assert payload[name] == pytest.approx(first[name])
    assert (rows[0]["source_file"], rows[0]["unit"], rows[0]["cycle"]) == (first["source_file"], first["unit"], first["cycle"])
