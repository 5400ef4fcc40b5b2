"""The publishing job of the weather flow: implausible readings set apart, the rest published, checked and exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators import quality as dq
from ...operators import weather as wx
from ...operators.gap_fill import PLAUSIBLE_C
from ...sinks.exports import export_table
from ...tables import Warehouse
from . import weather_checks

RAW_READINGS, SPLIT_HOURLY = ("raw", "readings"), ("stg", "hourly_split")
HOURLY, QUARANTINE, DAILY = ("stg", "weather_hourly"), ("quarantine", "weather_hourly"), ("mart", "weather_daily")
PLAUSIBLE_PCT = (0.0, 100.0)


def publish_clean(readings: DataFrame, root: str) -> DataFrame:
    """Store raw ``readings`` and the layers built from them under ``root``, and export the daily mart.

    An hourly row with a temperature outside -50 to 60 degrees or a humidity
    outside 0 to 100 percent goes whole to the quarantine table; nulls and
    the bounds are fine. All other rows are published as the view
    ``weather_hourly`` and feed the mart. Hours are reduced and judged in one
    pass, which stores both kinds apart. A fatal finding among the published
    rows fails the run before the export. Returns the exported rows.
    """
    spark = readings.sparkSession
    tables = Warehouse(spark, f"{root}/warehouse")
    tables.overwrite(*RAW_READINGS, readings)
    hourly = wx.publish_hourly(tables.read(*RAW_READINGS))
    fine = F.coalesce(F.col("temperature_c").between(*PLAUSIBLE_C), F.lit(True)) & F.coalesce(F.col("humidity_pct").between(*PLAUSIBLE_PCT), F.lit(True))
    tables.define(*SPLIT_HOURLY, hourly.withColumn("plausible", fine).schema)
    tables.overwrite(*SPLIT_HOURLY, hourly.withColumn("plausible", fine), "plausible")
    for table, kept in [(HOURLY, True), (QUARANTINE, False)]:
        tables.overwrite(*table, tables.partitions_of(*SPLIT_HOURLY, "plausible", [kept]).drop("plausible"))
    published = spark.table(tables.publish_view(*HOURLY, "weather_hourly"))
    tables.overwrite(*DAILY, wx.daily_weather(published))
    dq.run_gate(weather_checks(published), f"{root}/checks")
    export_table(tables.read(*DAILY), f"{root}/exports/weather_daily", ["station_id", "date_utc"])
    return spark.read.parquet(f"{root}/exports/weather_daily/parquet")
