"""Cycle stream: deliveries update raw and staged cycles, and the features of the series they touch.

Features here have no remaining-life label, which needs a series' last cycle.
A delivery that corrects a reading changes its row and the following rows
whose windows include it, so each touched series is recomputed whole; series
are bounded by an engine's life, and the features table is partitioned by
file so a delivery rewrites only its own file's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cycles as cy
from ..schemas import CYCLE_SCHEMA, FEATURE_COLUMNS, SERIES_KEYS
from ..session import ensure_checkpoint_dir
from ..sources.cycles import parse_cycle_lines
from ..tables import Warehouse
from .common import file_stream, run_available

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
RAW_CYCLES = ("raw", "cycles")
STREAM_FEATURES = ("features", "cycle_stream")
STREAM_FEATURE_COLUMNS = [c for c in FEATURE_COLUMNS if c != "rul"]


class CycleTables:
    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.wh.create_if_absent(*RAW_CYCLES, CYCLE_SCHEMA)
        sample = cy.engine_features(warehouse.spark.createDataFrame([], CYCLE_SCHEMA)).drop("rul")
        self.wh.create_if_absent(*STREAM_FEATURES, sample.schema)

    def apply_lines(self, lines: DataFrame) -> None:
        ensure_checkpoint_dir(self.wh.spark)
        batch = cy.replay_cycle_loads(parse_cycle_lines(lines)).checkpoint(eager=True)
        self.wh.replace_by_key(*RAW_CYCLES, batch, cy.CYCLE_KEYS, "source_file")
        touched = batch.select(*SERIES_KEYS).distinct()
        files = [r[0] for r in touched.select("source_file").distinct().collect()]
        raw = self.wh.partitions_of(*RAW_CYCLES, "source_file", files).join(touched, SERIES_KEYS, "left_semi")
        fresh = cy.engine_features(cy.stage_cycles(raw)).select(*STREAM_FEATURE_COLUMNS)
        self.wh.replace_by_key(*STREAM_FEATURES, fresh, SERIES_KEYS, "source_file")

    def features(self) -> DataFrame:
        return self.wh.read(*STREAM_FEATURES).select(*STREAM_FEATURE_COLUMNS)


def cycle_line_stream(spark: SparkSession, folder: str, pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, LINE_SCHEMA, pattern, max_files_per_trigger)


def stream_cycle_features(stream: DataFrame, warehouse_root: str, checkpoint: str) -> CycleTables:
    tables = CycleTables(Warehouse(stream.sparkSession, warehouse_root))

    def apply(batch: DataFrame, batch_id: int) -> None:
        tables.apply_lines(batch.where(F.col("line").isNotNull()))

    run_available(stream, apply, checkpoint)
    return tables
