"""Complete hourly temperature series, gaps filled from the nearest station that has a value for the hour.

The nearest station often lacks the same hour, so each station has a list of
neighbours by distance. Missing hours try the first few neighbours, and only
those still missing go further down the list, then on to wider areas. A
neighbour counts once no closer one can have been overlooked, so the result
is exact, while an hour meets only the stations around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .nearest import bound_km, candidates, grid_widths
from .quality import materialize

PLAUSIBLE_C = (-50.0, 60.0)
HOUR = ["station_id", "datetime_utc"]
FIRST_NEIGHBOURS = 8
# Stations in a cell of the first grid: its blocks should show most stations their first neighbours.
CROWD = 32


def neighbours(stations: DataFrame, around: DataFrame, cell: float, beyond: float | None) -> DataFrame:
    """Other stations for each of ``around``, ranked by distance, as far as a grid of ``cell`` degrees shows all of them.

    Those that a grid of ``beyond`` degrees has shown already are left out.
    """
    points = around.select("station_id", F.col("lat").alias("point_lat"), F.col("lon").alias("point_lon"))
    others = stations.select(F.col("station_id").alias("donor"), "lat", "lon")
    near = candidates(points, others, cell).where("donor != station_id and distance_km < bound_km")
    if beyond is not None:
        near = near.where(F.col("distance_km") >= bound_km(F.col("point_lat"), F.col("point_lon"), beyond))
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("distance_km", "donor"))
    return near.select("station_id", "donor", "distance_km", rank.alias("rank"))


def filled_series(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station and hour from its first to its last reading: ``temperature_c`` and ``filled_from``.

    ``hourly`` holds one row per station_id (text) and datetime_utc. A value
    that is null or outside -50 to 60 degrees is missing, and comes from the
    nearest other station that has one for that hour, ties from the lower
    integer id. ``stations`` (integer station_id, lat, lon; one row each)
    names those that can give and receive. What nobody can fill stays null.
    Readings without a station are left out.
    """
    plausible = F.when(F.col("temperature_c").between(*PLAUSIBLE_C), F.col("temperature_c"))
    readings = materialize(hourly.where(F.col("station_id").isNotNull()).select(*HOUR, plausible.alias("temperature_c")))
    spans = readings.groupBy("station_id").agg(F.min("datetime_utc").alias("first"), F.max("datetime_utc").alias("last"))
    hours = spans.select("station_id", F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("datetime_utc"))
    series = materialize(hours.join(readings, HOUR, "left"))

    stations = materialize(stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    numbers = stations.select(F.col("station_id").alias("number"), F.col("station_id").cast("string").alias("station_id"))
    placed = series.join(numbers, "station_id").select(F.col("number").alias("station_id"), "datetime_utc", "temperature_c")
    given = materialize(placed.where("temperature_c is not null").withColumnRenamed("station_id", "donor"))
    missing = placed.where("temperature_c is null").drop("temperature_c")
    missing = materialize(missing.join(given.select("datetime_utc").distinct(), "datetime_utc", "left_semi"))

    found = given.where("false").select(F.col("donor").alias("station_id"), "datetime_utc", F.struct(F.lit(0.0).alias("distance_km"), "donor", "temperature_c").alias("best"))
    widths = grid_widths(stations, CROWD)
    for cell, beyond in zip(widths, (None, *widths)):
        lacking = stations.join(missing.select("station_id").distinct(), "station_id", "left_semi")
        near = materialize(neighbours(stations, lacking, cell, beyond))
        for some in (F.col("rank") <= FIRST_NEIGHBOURS, F.col("rank") > FIRST_NEIGHBOURS):
            tried = missing.join(near.where(some), "station_id").join(given, ["donor", "datetime_utc"])
            best = materialize(tried.groupBy(*HOUR).agg(F.min(F.struct("distance_km", "donor", "temperature_c")).alias("best")))
            found = found.unionByName(best)
            missing = materialize(missing.join(best, HOUR, "left_anti"))
        if missing.isEmpty():
            break
    found = found.select(F.col("station_id").cast("string").alias("station_id"), "datetime_utc", F.col("best.temperature_c").alias("given_c"), F.col("best.donor").cast("string").alias("filled_from"))
    return series.join(found, HOUR, "left").select(*HOUR, F.coalesce("temperature_c", "given_c").alias("temperature_c"), "filled_from")
