"""Data-quality checks and the gate that runs them.

Each check is a DataFrame of offending rows (or a count). The gate counts
violations of every check over the whole input, then decides: fatal checks
with violations fail the run, advisory ones are only reported. Only the
summary, one row per check, reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FATAL = "fatal"
ADVISORY = "advisory"


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with ``cnt`` their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``missing_rows`` counts rows with a null in any of ``columns`` (once per row)."""
    return df.agg(F.count_if(any_null(columns)).alias("missing_rows"))


def outside_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose non-null ``column`` lies below ``low`` or above ``high``; the bounds pass."""
    c = F.col(column)
    return df.where(c.isNotNull() & ((c < low) | (c > high)))


def negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is below 0; nulls are not negative."""
    return df.where(F.col(column) < 0)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder, for checks that all read it."""
    from ..session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def latest(df: DataFrame, n: int, time_col: str, tie_cols: Sequence[str]) -> DataFrame:
    """The ``n`` rows with the latest ``time_col``, ties by ``tie_cols`` ascending."""
    return df.orderBy(F.col(time_col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_cols]).limit(n)


@dataclass(frozen=True)
class Check:
    name: str
    severity: str
    violations: DataFrame
    """Offending rows; the count of its rows is the violation count, unless ``count_col`` is set."""
    count_col: str | None = None


def summarize(checks: Sequence[Check]) -> DataFrame:
    """``check, severity, violations, passed`` for every check, counted before any display limit."""
    parts = []
    for check in checks:
        if check.count_col is not None:
            count = check.violations.agg(F.sum(check.count_col).alias("violations"))
        else:
            count = check.violations.agg(F.count(F.lit(1)).alias("violations"))
        parts.append(
            count.select(
                F.lit(check.name).alias("check"),
                F.lit(check.severity).alias("severity"),
                F.coalesce(F.col("violations").cast("bigint"), F.lit(0).cast("bigint")).alias("violations"),
            )
        )
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary.withColumn("passed", F.col("violations") == 0)


class QualityGateError(RuntimeError):
    """A fatal check found violations."""


def enforce(summary_rows) -> None:
    """Raise when any fatal check in a collected summary has violations."""
    failed = [r for r in summary_rows if r["severity"] == FATAL and r["violations"] > 0]
    if failed:
        names = ", ".join(f"{r['check']} ({r['violations']})" for r in failed)
        raise QualityGateError(f"{len(failed)} fatal check(s) failed: {names}")


def run_gate(checks: Sequence[Check], target: str | None = None, fail: bool = True) -> DataFrame:
    """Run every check, store the summary at ``target``, then fail on fatal violations.

    Returns the summary. A stored one replaces that of the run before, and
    stays when the run fails.
    """
    summary = summarize(checks)
    spark = summary.sparkSession
    if target is None:
        summary = spark.createDataFrame(summary.collect(), summary.schema)
    else:
        summary.coalesce(1).write.mode("overwrite").parquet(target)
        summary = spark.read.schema(summary.schema).parquet(target)
    if fail:
        enforce(summary.collect())
    return summary
