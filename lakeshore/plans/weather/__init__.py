"""The weather flow: station catalogue, nearest stations, archives to hourly and daily weather.

Inputs are landed files held as tables: catalogue lines (``station_list``),
listing pages (``archive_listing``), points that need a station
(``locations``) and ZIP archives (``station_archives``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators import quality as dq
from ...operators import weather as wx
from ...operators.gap_fill import filled_series
from ...operators.nearest import nearest
from ...session import job_dir, utc
from ...sources import weather as src


def station_catalog(spark: SparkSession, tables: str) -> DataFrame:
    utc(spark)
    return src.parse_station_catalogue(src.read_station_lines(spark, f"{tables}/station_list.parquet"))


def listed_station_ids(spark: SparkSession, tables: str) -> DataFrame:
    return src.listed_station_ids(src.read_listing(spark, f"{tables}/archive_listing.parquet"))


def available_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue rows whose station has a listed archive; an empty catalogue, listing or result fails the run."""
    catalogue = station_catalog(spark, tables)
    listed = listed_station_ids(spark, tables)
    if catalogue.isEmpty():
        raise RuntimeError("station catalogue parsed as empty")
    if listed.isEmpty():
        raise RuntimeError("no hourly archive named in the listing pages")
    available = catalogue.join(listed, "station_id", "left_semi")
    if available.isEmpty():
        raise RuntimeError("no catalogued station has a listed archive")
    return available


def nearest_station(spark: SparkSession, tables: str) -> DataFrame:
    """For each location with both coordinates, the nearest available station by haversine distance."""
    points = spark.read.parquet(f"{tables}/locations.parquet").select("location_id", "lat", "lon")
    found = nearest(points, available_stations(spark, tables))
    return found.select("location_id", "station_id", "name", "state", "lat", "lon", "height_m", "distance_km")


def parsed_readings(spark: SparkSession, tables: str) -> DataFrame:
    utc(spark)
    return src.archive_readings(src.read_archives(spark, f"{tables}/station_archives.parquet"))


def weather_archive_load(spark: SparkSession, tables: str) -> DataFrame:
    """Raw hourly readings after loading every archive in landing order with a replace by station-hour."""
    return wx.load_readings(parsed_readings(spark, tables))


def weather_hourly(spark: SparkSession, tables: str) -> DataFrame:
    return wx.publish_hourly(weather_archive_load(spark, tables))


def weather_daily(spark: SparkSession, tables: str) -> DataFrame:
    return wx.daily_weather(weather_hourly(spark, tables))


def station_day_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return wx.station_day_coverage(weather_hourly(spark, tables))


def station_temperature_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    return wx.station_temperature_quantiles_approx(weather_hourly(spark, tables))


def latest_days(spark: SparkSession, tables: str) -> DataFrame:
    return wx.latest_days(weather_daily(spark, tables))


def hottest_days(spark: SparkSession, tables: str) -> DataFrame:
    return wx.hottest_days(weather_daily(spark, tables))


def coldest_days(spark: SparkSession, tables: str) -> DataFrame:
    return wx.coldest_days(weather_daily(spark, tables))


def location_daily_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Daily weather of each location's nearest available station; no fallback to the next closest."""
    near = nearest_station(spark, tables).select(
        "location_id", "station_id", "distance_km", F.col("station_id").cast("string").alias("__station_text")
    )
    daily = weather_daily(spark, tables).withColumnRenamed("station_id", "__station_text")
    return near.join(daily, "__station_text").select(
        "location_id",
        "station_id",
        "distance_km",
        "date_utc",
        "hours_count",
        "temp_min_c",
        "temp_max_c",
        "temp_avg_c",
        "humidity_avg_pct",
    )


def dq_duplicate_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Station-hours held by more than one parsed line, before any dedup: the 20 most repeated."""
    dups = dq.duplicate_keys(parsed_readings(spark, tables), wx.READING_KEYS)
    return dups.orderBy(F.col("cnt").desc(), F.col("station_id").asc_nulls_last(), F.col("datetime_utc").asc_nulls_last()).limit(20)


def incomplete_days(hourly: DataFrame, min_hours: int = 20) -> DataFrame:
    counts = hourly.groupBy("station_id", F.to_date("datetime_utc").alias("date_utc")).agg(
        F.count(F.lit(1)).alias("hours_count")
    )
    return counts.where(F.col("hours_count") < min_hours)


def dq_incomplete_days(spark: SparkSession, tables: str) -> DataFrame:
    return dq.latest(incomplete_days(weather_hourly(spark, tables)), 30, "date_utc", ["station_id"])


def temperature_out_of_range(hourly: DataFrame) -> DataFrame:
    return dq.outside_range(hourly, "temperature_c", -50.0, 60.0).select("station_id", "datetime_utc", "temperature_c")


def humidity_out_of_range(hourly: DataFrame) -> DataFrame:
    return dq.outside_range(hourly, "humidity_pct", 0.0, 100.0).select("station_id", "datetime_utc", "humidity_pct")


def dq_temperature_range(spark: SparkSession, tables: str) -> DataFrame:
    return dq.latest(temperature_out_of_range(weather_hourly(spark, tables)), 20, "datetime_utc", ["station_id"])


def dq_humidity_range(spark: SparkSession, tables: str) -> DataFrame:
    return dq.latest(humidity_out_of_range(weather_hourly(spark, tables)), 20, "datetime_utc", ["station_id"])


def weather_checks(hourly: DataFrame) -> list[dq.Check]:
    """Duplicate station-hours and out-of-range readings are fatal; incomplete days advisory."""
    return [
        dq.Check("duplicate_observations", dq.FATAL, dq.duplicate_keys(hourly, wx.READING_KEYS)),
        dq.Check("incomplete_days", dq.ADVISORY, incomplete_days(hourly)),
        dq.Check("temperature_range", dq.FATAL, temperature_out_of_range(hourly)),
        dq.Check("humidity_range", dq.FATAL, humidity_out_of_range(hourly)),
    ]


def weather_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Summary of the weather checks over the published hourly readings.

    A report on stations as they are: it stores and returns its findings, and
    the jobs that publish or export readings fail on them.
    """
    hourly = dq.materialize(weather_hourly(spark, tables))
    return dq.run_gate(weather_checks(hourly), f"{job_dir(spark, 'weather_quality_gate', tables)}/summary", fail=False)


def weather_archive_stream_load(spark: SparkSession, tables: str) -> DataFrame:
    """Raw readings after streaming every archive of ``station_archives`` into a fresh table."""
    from ...session import run_dir
    from ...streaming.common import landed_table
    from ...streaming.weather import archive_stream, load_archive_stream

    utc(spark)
    root = run_dir(spark, "weather_archive_stream_load")
    folder = landed_table(f"{tables}/station_archives.parquet")
    store = load_archive_stream(archive_stream(spark, folder), f"{root}/warehouse", f"{root}/checkpoint")
    return wx.publish_hourly(store.readings())


def weather_late_archive_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Load every archive but the latest landed, build the daily mart, then apply the latest and restate its days."""
    from ...session import run_dir
    from ...streaming.weather import STATION_GROUP, ReadingTables, stored_schema, with_station_group
    from ...tables import Warehouse

    utc(spark)
    archives = src.read_archives(spark, f"{tables}/station_archives.parquet")
    last = archives.orderBy(F.col("landed_at").desc(), F.col("archive_id").desc()).select("archive_id").first()[0]
    wh = Warehouse(spark, f"{run_dir(spark, 'weather_late_archive_restatement')}/warehouse")
    store = ReadingTables(wh)
    wh.define("mart", "weather_daily", stored_schema(wx.DAILY_WEATHER_SCHEMA))
    store.apply_archives(archives.where(F.col("archive_id") != last))
    wh.overwrite("mart", "weather_daily", with_station_group(wx.daily_weather(wx.publish_hourly(store.readings()))), STATION_GROUP)
    touched = store.apply_archives(archives.where(F.col("archive_id") == last))
    restate_daily_weather(wh, store, touched)
    return wh.read("mart", "weather_daily").select(
        "station_id", "date_utc", "hours_count", "temp_min_c", "temp_max_c", "temp_avg_c", "humidity_avg_pct"
    )


def restate_daily_weather(wh, store, touched: DataFrame) -> None:
    """Rebuild the daily rows of the touched station-days; other days keep their stored values.

    Only the numbers of the station groups to rewrite reach the Spark driver.
    """
    from ...streaming.weather import RAW_READINGS, STATION_GROUP, with_station_group

    pairs = touched.where(F.col("station_id").isNotNull())
    groups = sorted(r[0] for r in with_station_group(pairs).select(STATION_GROUP).distinct().collect())
    if not groups:
        return
    readings = wh.partitions_of(*RAW_READINGS, STATION_GROUP, groups)
    readings = readings.join(pairs.select("station_id").distinct(), "station_id", "left_semi")
    fresh = wx.daily_weather(wx.publish_hourly(readings)).join(pairs, ["station_id", "date_utc"], "left_semi")
    kept = wh.partitions_of("mart", "weather_daily", STATION_GROUP, groups).join(pairs, ["station_id", "date_utc"], "left_anti")
    wh.replace_partitions("mart", "weather_daily", kept.unionByName(with_station_group(fresh)), STATION_GROUP, groups)


def export_weather_mart(spark: SparkSession, tables: str, target: str) -> DataFrame:
    """Run the weather checks; when they pass, export the daily mart under ``target`` as Parquet and CSV."""
    from ...sinks.exports import EXPORT_SCHEMA, export_table

    hourly = dq.materialize(weather_hourly(spark, tables))
    dq.run_gate(weather_checks(hourly))
    written = export_table(wx.daily_weather(hourly), target, ["station_id", "date_utc"])
    return spark.createDataFrame(written, EXPORT_SCHEMA)


def weather_mart_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the daily weather mart once the checks pass, over the last export of the same tables; no rows when they fail."""
    from ...sinks.exports import EXPORT_SCHEMA

    try:
        return export_weather_mart(spark, tables, job_dir(spark, "weather_mart_export", tables))
    except dq.QualityGateError:
        return spark.createDataFrame([], EXPORT_SCHEMA)


def station_monthly_climate(spark: SparkSession, tables: str) -> DataFrame:
    """Per station and calendar month: days with readings, hours covered, and means of the daily minimum and maximum."""
    daily = weather_daily(spark, tables)
    return daily.groupBy("station_id", F.date_trunc("month", "date_utc").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("hours_count").alias("hours"),
        F.avg("temp_min_c").alias("mean_daily_min_c"),
        F.avg("temp_max_c").alias("mean_daily_max_c"),
    )


def station_gap_report(spark: SparkSession, tables: str, threshold_hours: int = 4) -> DataFrame:
    """Per station, every run of more than ``threshold_hours`` consecutive hours without a reading."""
    return wx.missing_hours(weather_hourly(spark, tables), threshold_hours)


def weather_hourly_gap_filled(spark: SparkSession, tables: str) -> DataFrame:
    """Every hour of each station's reading span, missing temperatures taken from the nearest station that has one."""
    catalogue = station_catalog(spark, tables).groupBy("station_id").agg(F.min(F.struct("line_id", "lat", "lon")).alias("first"))
    return filled_series(weather_hourly(spark, tables), catalogue.select("station_id", "first.lat", "first.lon"))


def weather_clean_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Daily weather of plausible hours only, as exported once the checks pass."""
    from .clean_publish import publish_clean

    return publish_clean(weather_archive_load(spark, tables), job_dir(spark, "weather_clean_publish", tables))


def archive_fetch_list(spark: SparkSession, tables: str) -> DataFrame:
    """The archives that the locations' nearest stations need, by file name, and whether each has landed."""
    needed = nearest_station(spark, tables).groupBy("station_id").agg(F.count(F.lit(1)).alias("locations"))
    needed = needed.withColumn("archive_name", F.format_string("stundenwerte_TU_%05d_akt.zip", "station_id"))
    landed = spark.read.parquet(f"{tables}/station_archives.parquet").select("archive_name").distinct()
    found = needed.join(landed.withColumn("landed", F.lit(True)), "archive_name", "left")
    return found.select("station_id", "archive_name", "locations", F.coalesce("landed", F.lit(False)).alias("landed"))
