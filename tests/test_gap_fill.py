"""Gap-filled temperature series against a search through all stations, on made-up stations and hours."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from lakeshore.operators.gap_fill import filled_series
from lakeshore.plans import weather

START = dt.datetime(2024, 1, 1)


def distance(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def filled_by_search(readings, places):
    """Rows of (station, hour) to (temperature, filled_from), looking at every other station for each gap."""
    values = {(s, t): c for s, t, c in readings if c is not None and -50 <= c <= 60}
    order = {s: sorted((distance(at, b), int(o), o) for o, b in places.items() if o != s) for s, at in places.items()}
    want = {}
    for s in {s for s, _, _ in readings}:
        times = [t for o, t, _ in readings if o == s]
        t = min(times)
        while t <= max(times):
            donors = [] if (s, t) in values else [o for _, _, o in order.get(s, []) if (o, t) in values]
            want[s, t] = (values[s, t], None) if (s, t) in values else (values[donors[0], t], donors[0]) if donors else (None, None)
            t += dt.timedelta(hours=1)
    return want


def found_rows(frame):
    rows = frame.collect()
    found = {(r.station_id, r.datetime_utc): (r.temperature_c, r.filled_from) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_gaps_take_the_nearest_value_of_the_hour(spark, seed):
    rng = random.Random(seed)
    places = {str(i): (rng.uniform(47, 55), rng.uniform(6, 15)) for i in range(1, 30)}
    places |= {"30": places["4"], "31": (-40.0, 179.9), "32": (-41.0, -179.9), "33": (89.9, 10.0)}
    readings = []
    for s in [*places, "77"]:  # 77 is in no catalogue
        for h in range(30):
            if rng.random() < (0.9 if h == 7 else 0.4):
                continue
            readings.append((s, START + dt.timedelta(hours=h), rng.choice([None, 85.3, -50.0, 60.0, rng.uniform(-5, 9)]) if h != 8 else None))
    hourly = spark.createDataFrame([*readings, (None, START, 1.0)], "station_id string, datetime_utc timestamp, temperature_c double")
    stations = spark.createDataFrame([(int(s), *at) for s, at in places.items()] + [(99, None, 1.0)], "station_id int, lat double, lon double")
    assert found_rows(filled_series(hourly, stations)) == filled_by_search(readings, places)


def test_stored_archives_are_filled_as_by_search(spark, tables):
    readings = [(r.station_id, r.datetime_utc, r.temperature_c) for r in weather.weather_hourly(spark, tables).collect()]
    places = {}
    for r in weather.station_catalog(spark, tables).orderBy("line_id").collect():
        places.setdefault(str(r.station_id), (r.lat, r.lon))
    found = found_rows(weather.weather_hourly_gap_filled(spark, tables))
    assert found == filled_by_search(readings, {s: at for s, at in places.items() if None not in at})
    assert any(donor for _, donor in found.values())
