"""Hourly readings: load, publish one reading per station-hour, and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import READING_COLUMNS
from .dedup import latest_per_key

READING_KEYS = ["station_id", "datetime_utc"]
DAILY_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date_utc", T.DateType()),
        T.StructField("hours_count", T.LongType()),
        T.StructField("temp_min_c", T.DoubleType()),
        T.StructField("temp_max_c", T.DoubleType()),
        T.StructField("temp_avg_c", T.DoubleType()),
        T.StructField("humidity_avg_pct", T.DoubleType()),
    ]
)


def keep_last_in_member(readings: DataFrame) -> DataFrame:
    """Within each archive, a repeated station-hour keeps its last line."""
    return latest_per_key(readings, ["archive_id", *READING_KEYS], ["pos"])


def _latest_readings(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``latest_per_key`` for rows of which few share a key: they move to their key's task first, and are sorted only there."""
    return latest_per_key(rows.repartition(*keys), keys, order)


def load_readings(parsed: DataFrame) -> DataFrame:
    """Raw readings after loading archives in landing order (ties by archive id), each replacing stored rows by station-hour.

    Within an archive the last line of a station-hour wins, and across
    archives the latest archive wins, so the surviving row of each
    station-hour is the greatest by (landing time, archive id, line
    position): one aggregate, reading the parsed archives once. Lines with a
    null station or hour never match a later load, so each stays on its own.
    """
    solo = F.when(F.col("station_id").isNull() | F.col("datetime_utc").isNull(), F.struct("archive_id", "pos"))
    rows = parsed.withColumn("__solo", solo)
    latest = _latest_readings(rows, [*READING_KEYS, "__solo"], ["landed_at", "archive_id", "pos"])
    return latest.select(*READING_COLUMNS)


def publish_hourly(raw: DataFrame) -> DataFrame:
    """One reading per station and hour with a non-null hour: the latest loaded, ties by file then the other columns."""
    rows = raw.where(F.col("datetime_utc").isNotNull()).select(*READING_COLUMNS)
    return _latest_readings(rows, READING_KEYS, ["ingested_at", "source_file"])


def daily_weather(hourly: DataFrame) -> DataFrame:
    """Per station and UTC date: hour count (null readings included) and unrounded statistics."""
    return hourly.groupBy("station_id", F.to_date("datetime_utc").alias("date_utc")).agg(
        F.count(F.lit(1)).alias("hours_count"),
        F.min("temperature_c").alias("temp_min_c"),
        F.max("temperature_c").alias("temp_max_c"),
        F.avg("temperature_c").alias("temp_avg_c"),
        F.avg("humidity_pct").alias("humidity_avg_pct"),
    )


def station_day_coverage(hourly: DataFrame) -> DataFrame:
    """Every date of each station's reading span with its hour count, 0 for days without readings."""
    counts = hourly.groupBy("station_id", F.to_date("datetime_utc").alias("date_utc")).agg(
        F.count(F.lit(1)).alias("hours_count")
    )
    spans = counts.groupBy("station_id").agg(F.min("date_utc").alias("__first"), F.max("date_utc").alias("__last"))
    days = spans.select("station_id", F.explode(F.sequence("__first", "__last")).alias("date_utc"))
    return days.join(counts, ["station_id", "date_utc"], "left").select(
        "station_id", "date_utc", F.coalesce("hours_count", F.lit(0).cast("bigint")).alias("hours_count")
    )


def missing_hours(hourly: DataFrame, threshold_hours: int = 4) -> DataFrame:
    """Runs of more than ``threshold_hours`` hours without a reading, between a station's first and last one.

    A station has one row per hour, so even a century of them fits one task.
    """
    rows = hourly.where(F.col("station_id").isNotNull()).select("station_id", "datetime_utc")
    hour = F.expr("interval 1 hour")
    after = F.lead("datetime_utc").over(Window.partitionBy("station_id").orderBy("datetime_utc"))
    gaps = rows.select("station_id", (F.col("datetime_utc") + hour).alias("gap_start"), (after - hour).alias("gap_end"))
    length = F.timestamp_diff("HOUR", F.col("gap_start"), F.col("gap_end")) + 1
    return gaps.withColumn("missing_hours", length).where(F.col("missing_hours") > threshold_hours)


def station_temperature_quantiles_approx(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station with readings: exact count of non-null temperatures, approximate median and 95th percentile."""
    rows = hourly.where(F.col("temperature_c").isNotNull())
    agg = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature_c", [0.5, 0.95], accuracy).alias("__q"),
    )
    return agg.select("station_id", "readings", F.col("__q")[0].alias("median_c"), F.col("__q")[1].alias("p95_c"))


def latest_days(daily: DataFrame, n: int = 10) -> DataFrame:
    return daily.orderBy(F.col("date_utc").desc_nulls_last(), F.col("station_id").asc_nulls_last()).limit(n)


def hottest_days(daily: DataFrame, n: int = 10) -> DataFrame:
    return (
        daily.orderBy(F.col("temp_max_c").desc_nulls_last(), "station_id", "date_utc")
        .limit(n)
        .select("station_id", "date_utc", "temp_max_c")
    )


def coldest_days(daily: DataFrame, n: int = 10) -> DataFrame:
    return (
        daily.orderBy(F.col("temp_min_c").asc_nulls_last(), "station_id", "date_utc")
        .limit(n)
        .select("station_id", "date_utc", "temp_min_c")
    )
