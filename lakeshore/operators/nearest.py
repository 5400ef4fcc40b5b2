"""Exact nearest station by great-circle distance, without a cross join.

Stations are placed in a latitude/longitude grid, each one in its own cell and
in the eight around it, so that a point meets all stations of its block of
nine cells through its own cell alone. Points are never copied. A best
candidate is final when it is strictly closer than the nearest place outside
the block could be; other points retry in a coarser grid, until one cell
covers the globe. That bound is the smaller of the distances to the block's
bounding parallels (along the meridian) and to its bounding meridians
(``asin(cos(lat) * sin(dlon))``). The more crowded the stations, the finer the
first grid, so that a point meets about as many of them in any network.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..session import ensure_checkpoint_dir

# Widths of a grid's cells in degrees. Each divides a full circle, so that no block is cut short at the date line.
CELLS = (1.0, 3.0, 9.0, 30.0, 90.0, 360.0)
# Stations that share a cell of the first grid, at most, as seen by an average station.
CROWD = 8
# Halvings of one degree down to cells of about two metres.
FINEST = 16


def grid_widths(stations: DataFrame, crowd: int = CROWD) -> tuple[float, ...]:
    """Widths of the grids to search one after another: finer ones before ``CELLS`` where stations are crowded."""
    lat, lon = (F.floor(F.col(c)).alias(c) for c in ("lat", "lon"))
    held = stations.groupBy(lat, lon).count()
    met = held.agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 0
    halvings = min(FINEST, math.ceil(math.log(max(met / crowd, 1), 4)))
    return (*(2.0**-k for k in range(halvings, 0, -2)), *CELLS)


def _cells(cell_degrees: float) -> tuple[int, int]:
    return math.ceil(180.0 / cell_degrees), math.ceil(360.0 / cell_degrees)


def _lat_cell(lat: Column, cell: float, n_lat: int) -> Column:
    return F.least(F.greatest(F.floor((lat + 90.0) / cell), F.lit(0)), F.lit(n_lat - 1)).cast("int")


def _lon_cell(lon: Column, cell: float, n_lon: int) -> Column:
    return F.pmod(F.floor((lon + 180.0) / cell), F.lit(n_lon)).cast("int")


def _search_bound_km(lat: Column, lon: Column, r: int, cell: float, n_lat: int, n_lon: int) -> Column:
    """Least distance from the point to anything outside the block of cells within ``r`` of its cell."""
    inf = F.lit(float("inf"))
    lc = _lat_cell(lat, cell, n_lat)
    south = (lc - r) * cell - 90.0
    north = (lc + r + 1) * cell - 90.0
    to_south = F.when(lc - r <= 0, inf).otherwise(F.radians(lat - south) * EARTH_RADIUS_KM)
    to_north = F.when(lc + r >= n_lat - 1, inf).otherwise(F.radians(north - lat) * EARTH_RADIUS_KM)
    if 2 * r + 1 >= n_lon:
        lon_bound = inf
    else:
        oc = F.floor((lon + 180.0) / cell)
        west = (oc - r) * cell - 180.0
        east = (oc + r + 1) * cell - 180.0

        def to_meridian(dlon_deg: Column) -> Column:
            d = F.radians(dlon_deg)
            across = F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(d))) * EARTH_RADIUS_KM
            over_pole = (F.lit(math.pi / 2) - F.abs(F.radians(lat))) * EARTH_RADIUS_KM
            return F.when(dlon_deg <= 90.0, across).otherwise(over_pole)

        lon_bound = F.least(to_meridian(lon - west), to_meridian(east - lon))
    return F.least(to_south, to_north, lon_bound)


def _neighbour_cells(lat: Column, lon: Column, r: int, cell: float, n_lat: int, n_lon: int) -> Column:
    lc = _lat_cell(lat, cell, n_lat)
    oc = _lon_cell(lon, cell, n_lon)
    rows = F.sequence(F.greatest(lc - r, F.lit(0)), F.least(lc + r, F.lit(n_lat - 1)))
    if 2 * r + 1 >= n_lon:
        cols = F.sequence(F.lit(0), F.lit(n_lon - 1))
    else:
        cols = F.transform(F.sequence(oc - r, oc + r), lambda c: F.pmod(c, F.lit(n_lon)))
    return F.flatten(F.transform(rows, lambda a: F.transform(cols, lambda b: F.struct(a.alias("lat_cell"), b.alias("lon_cell")))))


def bound_km(lat: Column, lon: Column, cell: float) -> Column:
    """No station outside a point's block of ``cell`` degrees is closer than that."""
    return _search_bound_km(lat, lon, 1, cell, *_cells(cell))


def candidates(points: DataFrame, stations: DataFrame, cell: float) -> DataFrame:
    """Each point (``point_lat``, ``point_lon``) with every station (``lat``, ``lon``) of its block of cells.

    Adds ``distance_km`` and ``bound_km`` (see there).
    """
    n_lat, n_lon = _cells(cell)
    lat, lon = F.col("point_lat"), F.col("point_lon")
    placed = stations.withColumn("__cell", F.explode(_neighbour_cells(F.col("lat"), F.col("lon"), 1, cell, n_lat, n_lon)))
    own = F.struct(_lat_cell(lat, cell, n_lat).alias("lat_cell"), _lon_cell(lon, cell, n_lon).alias("lon_cell"))
    pairs = points.withColumn("__cell", own).join(placed, "__cell").drop("__cell")
    return pairs.withColumns({"distance_km": haversine_km(lat, lon, F.col("lat"), F.col("lon")), "bound_km": bound_km(lat, lon, cell)})


def nearest(
    points: DataFrame,
    stations: DataFrame,
    point_key: str = "location_id",
    station_cols: tuple[str, ...] = ("station_id", "line_id", "name", "state", "lat", "lon", "height_m"),
) -> DataFrame:
    """For each point with non-null lat and lon, the station at least distance; ties go to the lower station_id, then line_id.

    ``points`` needs ``point_key, lat, lon``; ``stations`` needs ``station_cols``
    with ``station_id`` and ``line_id`` first. Returns ``point_key``, the
    station columns and ``distance_km``.
    """
    ensure_checkpoint_dir(points.sparkSession)
    # Of stations at one place, only the first by id can be nearest.
    stations = stations.groupBy("lat", "lon").agg(F.min(F.struct(*station_cols)).alias("first")).select("first.*").checkpoint(eager=True)
    pending = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        point_key, F.col("lat").alias("point_lat"), F.col("lon").alias("point_lon")
    )
    found = []
    for cell in grid_widths(stations):
        near = candidates(pending, stations, cell)
        best = near.groupBy(point_key).agg(
            F.min(F.struct("distance_km", *station_cols)).alias("__best"), F.first("bound_km").alias("bound_km")
        )
        settled = best.where(F.col("__best.distance_km") < F.col("bound_km"))
        settled = settled.select(point_key, *[F.col(f"__best.{c}").alias(c) for c in station_cols], F.col("__best.distance_km").alias("distance_km"))
        settled = settled.checkpoint(eager=True)
        found.append(settled)
        if cell == CELLS[-1]:
            break
        pending = pending.join(settled.select(point_key), point_key, "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
