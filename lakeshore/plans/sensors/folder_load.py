"""The training job of the sensor flow: landed run-to-failure files in, stored layers, checks and a saved model out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...files import fingerprint
from ...model import forest
from ...operators import cycles as cy
from ...operators import quality as dq
from ...session import utc
from ...sources.cycles import parse_cycle_lines, read_landed_cycles
from ...tables import Warehouse
from . import holdout_predictions, sensor_checks, split_features

RAW_CYCLES, STAGED_CYCLES, FEATURES = ("raw", "cycles"), ("stg", "cycles"), ("features", "engine_features")
REPORT_SCHEMA = "stage string, name string, rows bigint, mae double"


def train_from_landed(spark: SparkSession, landing: str, root: str, params: forest.ForestParams = forest.ForestParams()) -> DataFrame:
    """Load all files of ``landing``, store every layer under ``root``, check staging, then train, evaluate and save the model.

    Each layer is built from the stored one before it. A fatal finding fails
    the run before training, after the check summary is stored. Models lie in
    a folder named by the state of the landed files, so a changed delivery
    never meets a model that learnt from another. Returns the report: rows of
    each layer and set, violations of each check, and the held-out error.
    """
    utc(spark)
    tables = Warehouse(spark, f"{root}/warehouse")
    tables.overwrite(*RAW_CYCLES, cy.replay_cycle_loads(parse_cycle_lines(read_landed_cycles(spark, landing))))
    tables.overwrite(*STAGED_CYCLES, cy.stage_cycles(tables.read(*RAW_CYCLES)))
    staged = tables.read(*STAGED_CYCLES)
    tables.overwrite(*FEATURES, cy.engine_features(staged))
    features = tables.read(*FEATURES)
    report = [(stage, name, tables.read(*table).count(), None) for stage, name, table in [("raw", "cycles", RAW_CYCLES), ("staging", "cycles", STAGED_CYCLES), ("features", "engine_features", FEATURES)]]

    checks = dq.run_gate(sensor_checks(staged), f"{root}/checks")
    report += [("check", r["check"], r["violations"], None) for r in checks.collect()]
    split = split_features(features)
    folder = f"{root}/models/{fingerprint(spark, landing)}"
    model = forest.load(forest.save(forest.train(split.where(F.col("split") == "train"), params), folder))
    mae = forest.error_metrics(holdout_predictions(split, model)).first()["mae"]
    rows = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    report += [("model", "train", rows["train"], None), ("model", "test", rows["test"], mae)]
    return spark.createDataFrame(report, REPORT_SCHEMA)
