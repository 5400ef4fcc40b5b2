"""Remaining-life model: split laws, learning, save and reload, scoring and validation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from lakeshore.model.payloads import validate_payloads
from lakeshore.plans import sensors
from lakeshore.plans.reference import reference_sql
from lakeshore.schemas import MODEL_FEATURES

from .oracle import check_against_sql

PKG = "lakeshore.plans.sensors"


def test_payloads_that_are_no_single_json_object_are_rejected(spark):
    good = "{" + ", ".join(f'"{name}": 1.5' for name in MODEL_FEATURES) + "}"
    made_up = [good, good.replace('"', "'"), good + " x", good + "," + good, good + good, f"[{good}]", good[:-1], "", None]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(made_up)], "request_id int, payload string")
    assert [r.request_id for r in validate_payloads(rows).where("accepted").collect()] == [0]


def test_payload_validation_matches_reference_sql(spark, tables):
    check_against_sql(
        sensors.scoring_payload_validation(spark, tables), tables, reference_sql(PKG, "scoring_payload_validation")
    )


def test_payload_validation_on_odd_rows(spark, odd_tables):
    check_against_sql(
        sensors.scoring_payload_validation(spark, odd_tables), odd_tables, reference_sql(PKG, "scoring_payload_validation")
    )
