"""Exports of marts and staged rows: Parquet, CSV with a header, and JSON lines per day.

Every export overwrites its target folder and reports how many rows each
written copy holds, counted by reading the copy back. Copies are folders of
part files, written in key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# UTC ISO text with six fraction digits, 'Z' for the zero offset.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Keep spaces, quotes and line breaks. Null is an empty field, and empty text a pair of quotes.
CSV_OPTIONS = {
    "header": True,
    "timestampFormat": ISO_MICROS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
}
# Stands for quoted empty text while a copy is read, which Spark would take for null.
EMPTY_TEXT = "\x00"

EXPORT_SCHEMA = T.StructType([T.StructField("format", T.StringType()), T.StructField("rows", T.LongType())])


def write_parquet(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    df.orderBy(*keys).write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Comma-separated text with one header line; nulls are empty fields, times UTC ISO text."""
    (
        df.orderBy(*keys)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read such a copy back, with every value as it was."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue=EMPTY_TEXT, multiLine=True).csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def export_table(df: DataFrame, target: str, keys: Sequence[str]) -> list[tuple[str, int]]:
    """Write ``df`` as Parquet and CSV under ``target``; return (format, rows written) for each copy.

    The CSV copy is written from the Parquet copy, so the table is computed once.
    """
    spark = df.sparkSession
    schema = df.schema
    write_parquet(df, f"{target}/parquet", keys)
    stored = spark.read.schema(schema).parquet(f"{target}/parquet")
    write_csv(stored, f"{target}/csv", keys)
    return [
        ("parquet", spark.read.schema(schema).parquet(f"{target}/parquet").count()),
        ("csv", read_csv(spark, f"{target}/csv", schema).count()),
    ]


def write_jsonl_by_day(staged: DataFrame, target: str, day_col: str, prefix: str = "events_") -> list[tuple[object, int]]:
    """One folder ``{prefix}YYYYMMDD`` of JSON lines per day, nulls written out, times UTC ISO text.

    ``staged`` should be a table partitioned by ``day_col`` so that each
    day's write reads only its own partition. Returns (day, rows) per folder.
    """
    spark = staged.sparkSession
    columns = [c for c in staged.columns if c != day_col]
    days = sorted(r[0] for r in staged.select(day_col).distinct().collect() if r[0] is not None)
    written = []
    for day in days:
        folder = f"{target}/{prefix}{day.strftime('%Y%m%d')}"
        (
            staged.where(F.col(day_col) == F.lit(day))
            .select(*columns)
            .write.mode("overwrite")
            .option("ignoreNullFields", False)
            .option("timestampFormat", ISO_MICROS)
            .json(folder)
        )
        written.append((day, spark.read.text(folder).count()))
    return written
