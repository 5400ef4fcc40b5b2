"""Scoring stream: validate arriving payloads, score the accepted ones, keep rejects apart.

Each micro-batch writes its scores and its rejects to folders named by the
batch id with overwrite, so a batch replayed after a failure replaces its
own earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..model.forest import score
from ..model.payloads import accepted, rejected, validate_payloads
from .common import file_stream, run_available

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def request_stream(spark: SparkSession, folder: str, pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, REQUEST_SCHEMA, pattern, max_files_per_trigger)


def score_stream(stream: DataFrame, model: PipelineModel, output: str, checkpoint: str) -> tuple[str, str]:
    """Score every accepted payload; returns the scores and rejects folders."""
    scores_dir, rejects_dir = f"{output}/scores", f"{output}/rejects"

    def apply(batch: DataFrame, batch_id: int) -> None:
        validated = validate_payloads(batch).persist()
        try:
            scored = score(model, accepted(validated), keep=["request_id", "received_at"])
            scored.write.mode("overwrite").parquet(f"{scores_dir}/batch={batch_id}")
            rejected(validated).select("request_id", "received_at", "payload").write.mode("overwrite").parquet(
                f"{rejects_dir}/batch={batch_id}"
            )
        finally:
            validated.unpersist()

    run_available(stream, apply, checkpoint)
    return scores_dir, rejects_dir
