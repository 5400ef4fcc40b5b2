"""Run-to-failure text deliveries: one reading per line, 26 numbers separated by white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..files import files_below
from ..functions.text import strip_whitespace, tokens
from ..schemas import CYCLE_INPUT_COLUMNS, CYCLE_VALUE_COLUMNS

FIELDS_PER_LINE = len(CYCLE_INPUT_COLUMNS)


def read_cycle_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("line_id", "source_file", "landed_at", "line")


def read_landed_cycles(spark: SparkSession, landing: str) -> DataFrame:
    """Lines of headerless text files, one folder ``landed_at=yyyy-MM-ddTHHmmss.SSSSSS`` for each delivery time (UTC).

    ``source_file`` is a file's own name, so a file delivered again keeps it.
    A folder without files is an error.
    """
    if next(files_below(spark, landing), None) is None:
        raise FileNotFoundError(f"no delivered file in {landing}")
    lines = spark.read.schema("line string, landed_at string").text(landing)
    landed_at = F.to_timestamp("landed_at", "yyyy-MM-dd'T'HHmmss.SSSSSS")
    return lines.select(F.col("_metadata.file_name").alias("source_file"), landed_at.alias("landed_at"), "line")


def parse_cycle_lines(lines: DataFrame) -> DataFrame:
    """Typed cycle rows: unit, cycle, three settings, 21 sensors, then ``source_file`` and ``loaded_at``.

    Lines are stripped and split on runs of white space; blank lines are
    skipped. A line without exactly 26 fields, or with a field that is not
    a number (unit and cycle: whole numbers), fails the job. ``loaded_at`` is
    the delivery's landing time.
    """
    rows = lines.where(strip_whitespace(F.col("line")) != "").select(
        "line", "source_file", "landed_at", tokens(F.col("line")).alias("__t")
    )
    numbers = F.transform(F.col("__t"), lambda x: x.try_cast("double"))
    rows = rows.withColumn("__v", numbers)
    whole = (F.get("__v", 0) == F.floor(F.get("__v", 0))) & (F.get("__v", 1) == F.floor(F.get("__v", 1)))
    valid = (F.size("__t") == FIELDS_PER_LINE) & F.forall("__v", lambda v: v.isNotNull() & ~F.isnan(v)) & whole
    checked = F.when(valid, F.col("__v")).otherwise(F.raise_error(F.concat(F.lit("malformed cycle line: "), F.col("line"))))
    rows = rows.withColumn("__v", checked)
    values = [F.get("__v", 0).cast("int").alias("unit"), F.get("__v", 1).cast("int").alias("cycle")] + [
        F.get("__v", i + 2).alias(name) for i, name in enumerate(CYCLE_VALUE_COLUMNS)
    ]
    return rows.select(*values, "source_file", F.col("landed_at").alias("loaded_at"))
