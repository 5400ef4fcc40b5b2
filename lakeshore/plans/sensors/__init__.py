"""The sensor flow: run-to-failure text deliveries to features, checks and a remaining-life model.

``cycle_lines`` holds one row per delivered text line; every distinct
``source_file, landed_at`` pair is one delivery. Replaying the deliveries in
landing order with a keyed replace gives the raw cycles; the newest row of
each unit, cycle and file gives staging; per-series windows give features.

The model is trained once per input folder and kept under the session's
shared folder; scoring queries load that saved copy and train it first
only when it is absent.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...files import fingerprint
from ...model.payloads import accepted, rejected, validate_payloads
from ...operators import cycles as cy
from ...operators import quality as dq
from ...operators.drift import feature_drift
from ...schemas import FEATURE_KEYS, MODEL_FEATURES, SENSOR_COLUMNS, SERIES_KEYS
from ...session import job_dir, shared_root, utc
from ...sources.cycles import parse_cycle_lines, read_cycle_lines
from ...tables import Warehouse

log = logging.getLogger(__name__)

TRAIN_SHARE = 0.8


def cycle_rows(spark: SparkSession, tables: str) -> DataFrame:
    utc(spark)
    return parse_cycle_lines(read_cycle_lines(spark, f"{tables}/cycle_lines.parquet"))


def cycle_files_load(spark: SparkSession, tables: str) -> DataFrame:
    return cy.replay_cycle_loads(cycle_rows(spark, tables))


def cycle_staging(spark: SparkSession, tables: str) -> DataFrame:
    return cy.stage_cycles(cycle_files_load(spark, tables))


def engine_features(spark: SparkSession, tables: str) -> DataFrame:
    return cy.engine_features(cycle_staging(spark, tables))


def dq_duplicate_cycles(spark: SparkSession, tables: str) -> DataFrame:
    """Unit, cycle and file combinations on more than one raw row: the 10 lowest by file, unit, cycle."""
    dups = dq.duplicate_keys(cycle_files_load(spark, tables), ["source_file", "unit", "cycle"])
    return dups.orderBy(*[F.col(c).asc_nulls_last() for c in ["source_file", "unit", "cycle"]]).limit(10)


def dq_missing_cycle_keys(spark: SparkSession, tables: str) -> DataFrame:
    return dq.rows_with_nulls(cycle_staging(spark, tables), ["unit", "cycle"])


def dq_series_start(spark: SparkSession, tables: str) -> DataFrame:
    starts = cy.series_starts(cycle_staging(spark, tables))
    return starts.orderBy("min_cycle", "source_file", "unit").limit(20).select("source_file", "unit", "min_cycle")


def sensor_checks(staged: DataFrame) -> list[dq.Check]:
    """Duplicate keys are fatal; missing keys and series not starting at cycle 1 are advisory."""
    return [
        dq.Check("duplicate_cycles", dq.FATAL, dq.duplicate_keys(staged, ["unit", "cycle", "source_file"])),
        dq.Check("missing_cycle_keys", dq.ADVISORY, dq.rows_with_nulls(staged, ["unit", "cycle"]), count_col="missing_rows"),
        dq.Check("series_start", dq.ADVISORY, cy.series_starts(staged)),
    ]


def sensors_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Summary of the sensor checks over staging; a fatal finding fails the run, after the summary is stored."""
    checks = sensor_checks(dq.materialize(cycle_staging(spark, tables)))
    return dq.run_gate(checks, f"{job_dir(spark, 'sensors_quality_gate', tables)}/summary")


def fleet_profile(spark: SparkSession, tables: str) -> DataFrame:
    return cy.fleet_profile(cycle_files_load(spark, tables))


def layer_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    raw = cycle_files_load(spark, tables)
    staged = cy.stage_cycles(raw)
    features = cy.engine_features(staged)
    parts = [
        layer.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
        for name, layer in [("raw", raw), ("staging", staged), ("features", features)]
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def unit_lifetimes(spark: SparkSession, tables: str) -> DataFrame:
    return cy.unit_lifetimes(cycle_files_load(spark, tables))


def longest_lived_units(spark: SparkSession, tables: str) -> DataFrame:
    lives = unit_lifetimes(spark, tables)
    return lives.orderBy(F.col("max_cycle").desc_nulls_last(), "source_file", "unit").limit(10)


def closest_to_failure(spark: SparkSession, tables: str) -> DataFrame:
    features = engine_features(spark, tables)
    return features.orderBy(F.col("rul").asc_nulls_last(), "source_file", "unit", "cycle").limit(5)


def scoreable_feature_sample(spark: SparkSession, tables: str) -> DataFrame:
    """The first row, by file, unit and cycle, past its series' first cycle, rendered as a scoring payload."""
    features = engine_features(spark, tables)
    first = features.where((F.col("cycle") >= 2) & F.col("sensor_2_delta").isNotNull())
    first = first.orderBy("source_file", "unit", "cycle").limit(1)
    return cy.payload_json(first)


def scoring_payload_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Every request with its verdict and inputs. Rejected ones are also stored with their payload."""
    utc(spark)
    requests = spark.read.parquet(f"{tables}/scoring_requests.parquet").select("request_id", "received_at", "payload")
    validated = dq.materialize(validate_payloads(requests))
    rejects = rejected(validated).select("request_id", "received_at", "payload")
    Warehouse(spark, job_dir(spark, "scoring_payload_validation", tables)).overwrite("rejects", "scoring_requests", rejects)
    return validated.select("request_id", "received_at", "accepted", *MODEL_FEATURES)


def cycle_stream_features(spark: SparkSession, tables: str) -> DataFrame:
    """Features without the label after streaming every delivery of ``cycle_lines``."""
    from ...session import run_dir
    from ...streaming.common import landed_table
    from ...streaming.cycles import cycle_line_stream, stream_cycle_features

    utc(spark)
    root = run_dir(spark, "cycle_stream_features")
    folder = landed_table(f"{tables}/cycle_lines.parquet")
    store = stream_cycle_features(cycle_line_stream(spark, folder), f"{root}/warehouse", f"{root}/checkpoint")
    return store.features()


def unit_degradation_slopes(spark: SparkSession, tables: str) -> DataFrame:
    """Per engine series: its staged cycle count and the least-squares slope of each model sensor against cycle.

    Slopes compare how fast engines drift toward failure; they come from
    plain aggregates, so a long series is folded on the map side.
    """
    staged = cycle_staging(spark, tables).where(F.col("unit").isNotNull() & F.col("cycle").isNotNull())
    slopes = [F.regr_slope(F.col(s), F.col("cycle").cast("double")).alias(f"{s}_slope") for s in SENSOR_COLUMNS]
    return staged.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("cycles"), *slopes)
