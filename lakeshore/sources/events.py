"""Event deliveries: JSON-lines files and the delivered-rows table.

Each delivery is a file ``events_YYYYMMDD.jsonl`` of JSON objects whose
values are all text. Files are read with a declared schema so that no
inference pass runs over the data, and a malformed line fails the read.
"""

from __future__ import annotations

from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..files import files_below
from ..functions.times import iso_timestamp
from ..schemas import EVENT_FIELDS, EVENT_JSON_SCHEMA


def read_event_files(spark: SparkSession, path: str, pattern: str = "events_*.jsonl") -> DataFrame:
    """Rows of every matching JSON-lines file under ``path`` with ``source_file`` set to the file's base name.

    Blank lines are skipped; a malformed line fails the job; no matching file
    is an error.
    """
    if not any(fnmatch(name, pattern) for name in files_below(spark, path)):
        raise FileNotFoundError(f"no file {pattern} in {path}")
    df = (
        spark.read.schema(EVENT_JSON_SCHEMA)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .json(path)
    )
    return df.select(*EVENT_FIELDS, F.col("_metadata.file_name").alias("source_file"))


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The delivered-rows table: one row per delivered JSON line, values as text."""
    return spark.read.parquet(path).select(*EVENT_FIELDS, "source_file")


def typed_events(rows: DataFrame) -> DataFrame:
    """Parse both times of delivered rows; other values stay as delivered.

    Unparsable time text fails the job, null stays null.
    """
    return rows.withColumns(
        {
            "event_time_utc": iso_timestamp(F.col("event_time_utc")),
            "ingested_at_utc": iso_timestamp(F.col("ingested_at_utc")),
        }
    )
