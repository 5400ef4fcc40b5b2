"""Operator edge cases on small rows built here, and brute-force cross-checks."""

from __future__ import annotations

import datetime as dt
import io
import math
import random
import zipfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshore.functions.geo import haversine_km
from lakeshore.functions.numeric import reading, rounded_ratio
from lakeshore.operators import cycles as cy
from lakeshore.operators import dedup
from lakeshore.operators import quality as dq
from lakeshore.operators import sessions as ss
from lakeshore.operators import weather as wx
from lakeshore.operators.dedup import latest_per_key, reduce_repeated, rows_of_latest
from lakeshore.operators.drift import feature_drift
from lakeshore.operators.nearest import candidates, grid_widths, nearest
from lakeshore.schemas import CYCLE_SCHEMA
from lakeshore.sources.weather import _extract_members, archive_readings, choose_member, parse_station_catalogue

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id string, user_id string, event_time_utc timestamp")


def test_session_gap_boundary(spark):
    rows = [
        ("a", "u1", T0),
        ("b", "u1", T0 + dt.timedelta(minutes=30)),
        ("c", "u1", T0 + dt.timedelta(hours=1, microseconds=1)),
    ]
    got = ss.user_sessions(_events(spark, rows)).orderBy("session_number").collect()
    assert [(r.session_number, r.events_in_session, r.session_duration_seconds) for r in got] == [(1, 2, 1800.0), (2, 1, 0.0)]


def test_sessions_leave_other_columns_alone(spark):
    events = _events(spark, [("a", "u1", T0)]).withColumn("page", F.raise_error(F.lit("page is not needed")).cast("string"))
    assert ss.user_sessions(events).count() == 1


def test_sessions_do_not_depend_on_event_ids(spark):
    events = _events(spark, [("a", "u1", T0), ("b", "u1", T0)]).withColumn("event_id", F.raise_error(F.lit("ids are not needed")).cast("string"))
    assert [r.events_in_session for r in ss.user_sessions(events).collect()] == [2]


def test_late_event_merges_sessions(spark):
    rows = [("a", "u1", T0.replace(hour=10)), ("b", "u1", T0.replace(hour=10, minute=50))]
    assert ss.user_sessions(_events(spark, rows)).count() == 2
    rows.append(("c", "u1", T0.replace(hour=10, minute=25)))
    got = ss.user_sessions(_events(spark, rows)).collect()
    assert len(got) == 1 and got[0].events_in_session == 3


def _plain_sessions(events, gap_us=1800 * 1_000_000):
    w = Window.partitionBy("user_id").orderBy("event_time_utc", "event_id")
    prev = F.lag(F.unix_micros("event_time_utc")).over(w)
    flag = F.when(prev.isNull() | (F.unix_micros("event_time_utc") - prev > gap_us), 1).otherwise(0)
    numbered = events.withColumn("__f", flag).withColumn("session_number", F.sum("__f").over(w))
    return ss.summarize_sessions(numbered)


def test_bucketed_sessions_equal_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        user = "hot" if rng.random() < 0.4 else f"u{rng.randint(1, 30)}"
        step = rng.choice([0, 1, 59, 60, 1799, 1800, 1801, 3600, 7200])
        rows.append((f"e{i}", user, T0 + dt.timedelta(seconds=rng.randint(0, 3 * 86400) // max(step, 1) * max(step, 1))))
    rows += [("x1", "u1", T0), ("x2", "u1", T0)]
    events = _events(spark, rows)
    for bucket in [60, 600, 3600, 86400]:
        got = ss.summarize_sessions(ss.number_sessions(events, bucket_seconds=bucket)).toPandas()
        exp = _plain_sessions(events).toPandas()
        key = ["user_id", "session_number"]
        pd.testing.assert_frame_equal(
            got.sort_values(key).reset_index(drop=True), exp.sort_values(key).reset_index(drop=True), check_dtype=False
        )


def test_rounded_ratio_half_cases(spark):
    df = spark.createDataFrame([(57, 800), (0, 5), (1, 3), (5, 0)], "e long, t long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("e"), F.col("t"))).collect()]
    assert got == [0.0712, 0.0, 0.3333, None]


def test_missing_value_markers(spark):
    df = spark.createDataFrame([("-999",), ("abc",), ("NAN",), ("-999.00",), (" 4.5 ",), ("",), (None,), ("NaN",)], "v string")
    got = [r[0] for r in df.select(reading(F.col("v"))).collect()]
    assert got == [None, None, None, -999.0, 4.5, None, None, None]


def test_haversine_reference_points(spark):
    df = spark.createDataFrame([(53.5, 10.0, 53.5, 10.0), (0.0, 0.0, 0.0, 180.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(20015.087, abs=1e-3)


def _stations(spark, rows):
    return spark.createDataFrame(
        rows, "station_id int, line_id long, name string, state string, lat double, lon double, height_m int"
    )


def _brute_nearest(points, stations):
    best = {}
    for pid, plat, plon in points:
        if plat is None or plon is None:
            continue
        cands = []
        for sid, lid, name, state, lat, lon, h in stations:
            p1, p2 = math.radians(plat), math.radians(lat)
            a = math.sin(math.radians(lat - plat) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon - plon) / 2) ** 2
            a = min(max(a, 0.0), 1.0)
            cands.append((2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a)), sid, lid))
        best[pid] = min(cands)
    return best


def test_nearest_matches_brute_force_everywhere(spark):
    rng = random.Random(3)
    stations = [(i, 100 + i, f"s{i}", "x", rng.uniform(-89, 89), rng.uniform(-180, 180), 1) for i in range(1, 40)]
    stations.append((99, 999, "dup", "x", stations[0][4], stations[0][5], 1))
    points = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(300)]
    points += [(1000, 89.9, 179.9), (1001, -89.9, -179.9), (1002, 0.0, 180.0), (1003, None, 5.0)]
    got = nearest(spark.createDataFrame(points, "location_id long, lat double, lon double"), _stations(spark, stations))
    got = {r.location_id: (r.distance_km, r.station_id, r.line_id) for r in got.collect()}
    exp = _brute_nearest(points, stations)
    assert set(got) == set(exp)
    for pid, (d, sid, lid) in exp.items():
        assert got[pid][1:] == (sid, lid)
        assert got[pid][0] == pytest.approx(d, rel=1e-12)


def test_nearest_ties_go_to_lower_id(spark):
    stations = [(7, 1, "b", "x", 50.0, 10.0, 1), (3, 2, "a", "x", 50.0, 10.0, 1), (1, 3, "far", "x", 40.0, 10.0, 1)]
    pts = spark.createDataFrame([(1, 50.1, 10.0)], "location_id long, lat double, lon double")
    assert nearest(pts, _stations(spark, stations)).first().station_id == 3


def test_crowded_stations_are_searched_by_a_finer_grid(spark):
    rng = random.Random(5)
    stations = [(i, i, "s", "x", rng.uniform(50, 52), rng.uniform(9, 11), 1) for i in range(3000)]
    points = [(i, rng.uniform(49, 53), rng.uniform(8, 12)) for i in range(60)]
    placed = _stations(spark, stations)
    found = nearest(spark.createDataFrame(points, "location_id long, lat double, lon double"), placed).collect()
    assert {r.location_id: r.station_id for r in found} == {k: v[1] for k, v in _brute_nearest(points, stations).items()}
    met = candidates(spark.createDataFrame(points, "location_id long, point_lat double, point_lon double"), placed, grid_widths(placed)[0])
    assert met.count() < 60 * 100


def test_station_catalogue_rules(spark):
    # Made-up catalogue lines for the test.
    lines = [
        (1, "Stations_id von_datum bis_datum Stationshoehe geoBreite geoLaenge Stationsname Bundesland Abgabe"),
        (2, "----------- --------- --------- ------------- --------- --------- ------------ ---------- ------"),
        (3, "00101 19900101 20240131 12 53.6000 10.0000 Alte Mühle Nord Hamburg Frei"),
        (4, "00101 19900101 20240131 12 53.6000 10.0000 Alte Mühle Nord"),
        (5, "00102 19900101 20240131 12 53.6 10.0"),
        (6, "00103 19900101 20240131 12 n/a 10.0 Name Land Frei"),
        (7, "\t00104 19900101 20240131 k.A. 53.6 10.0 Ort Land Frei  "),
        (8, "00105 19900101 20240131 12 53.6 10.0 Land Frei"),
        (9, "   "),
    ]
    got = {r.line_id: r for r in parse_station_catalogue(spark.createDataFrame(lines, "line_id long, line string")).collect()}
    assert sorted(got) == [3, 4, 7, 8]
    assert (got[3].name, got[3].state, got[3].release, got[3].station_id) == ("Alte Mühle Nord", "Hamburg", "Frei", 101)
    assert (got[4].name, got[4].state, got[4].release) == ("Alte", "Mühle", "Nord")
    assert got[7].height_m is None and got[7].station_id == 104
    assert got[8].name == ""


def test_choose_member():
    assert choose_member(["b.txt", "PRODUKT_2.txt"]) == "PRODUKT_2.txt"
    assert choose_member(["b.txt", "a.txt"]) == "a.txt"
    with pytest.raises(ValueError):
        choose_member([])


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text.encode("latin-1"))
    return buf.getvalue()


def test_archives_are_unzipped_one_at_a_time():
    blobs = [_zip({"produkt.txt": f"made up {i}"}) for i in range(3)]
    frames = list(_extract_members(iter([pd.DataFrame({"archive_id": [1, 2, 3], "landed_at": [T0] * 3, "archive_bytes": blobs})])))
    assert [[(r.archive_id, r.member_bytes) for r in f.itertuples()] for f in frames] == [[(i + 1, b"made up %d" % i)] for i in range(3)]


def test_archive_parsing_rules(spark):
    # Made-up archive members for the test.
    member = (
        "STATIONS_ID;MESS_DATUM; QN; TT_TU;END\r\n"
        "        101;2024010100; 1;   1.0;END\r\n"
        "        101;2024010101; 1;  -999;END\r\n"
        "        101;2024010100; 1;   2.0;END\r\n"
        "\r\n"
    )
    blob = _zip({"meta.txt": "x", "produkt_a.txt": member})
    archives = spark.createDataFrame([(1, "a.zip", T0, blob)], "archive_id long, archive_name string, landed_at timestamp, archive_bytes binary")
    rows = wx.load_readings(archive_readings(archives)).orderBy("datetime_utc").collect()
    assert [(r.station_id, r.temperature_c, r.humidity_pct, r.source_file) for r in rows] == [
        ("101", 2.0, None, "produkt_a.txt"),
        ("101", None, None, "produkt_a.txt"),
    ]
    bad = _zip({"produkt_b.txt": "STATIONS_ID;TT_TU\r\n1;2.0\r\n"})
    archives = spark.createDataFrame([(2, "b.zip", T0, bad)], "archive_id long, archive_name string, landed_at timestamp, archive_bytes binary")
    with pytest.raises(Exception):
        archive_readings(archives).collect()


def test_feature_windows_on_doubling_readings(spark):
    base = {c.name: 0.0 for c in CYCLE_SCHEMA.fields if c.dataType.typeName() == "double"}
    rows = []
    for i, v in enumerate([1, 2, 4, 8, 16, 32], start=1):
        r = dict(base, unit=1, cycle=i, source_file="f", loaded_at=T0, sensor_2=float(v))
        rows.append(tuple(r[c.name] for c in CYCLE_SCHEMA.fields))
    feats = cy.engine_features(spark.createDataFrame(rows, CYCLE_SCHEMA)).orderBy("cycle").collect()
    assert [r.rul for r in feats] == [5, 4, 3, 2, 1, 0]
    assert [r.sensor_2_delta for r in feats] == [None, 1, 2, 4, 8, 16]
    means = [r.sensor_2_rollmean_5 for r in feats]
    assert means == pytest.approx([1, 1.5, 7 / 3, 3.75, 6.2, 12.4])


def test_latest_per_key_prefers_non_null_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [("k", 1, None), ("k", 1, "b"), ("k", 0, "z"), (None, 5, "n1"), (None, 5, "n2")], "key string, o int, v string"
    )
    got = {r.key: r.v for r in latest_per_key(df, ["key"], ["o"]).collect()}
    assert got == {"k": "b", None: "n2"}


def test_rows_of_latest_keeps_copies_of_last_delivery(spark):
    df = spark.createDataFrame([("e1", "A", 1), ("e1", "B", 2), ("e1", "B", 3), ("e2", "A", 4)], "event_id string, f string, x int")
    got = sorted(r.x for r in rows_of_latest(df, ["event_id"], "f").collect())
    assert got == [2, 3, 4]


@pytest.mark.parametrize("sent", [0, 10])
def test_only_rows_of_repeated_keys_are_reduced(spark, monkeypatch, sent):
    monkeypatch.setattr(dedup, "REPEATS_SENT", sent)
    df = spark.createDataFrame([("k", 1), ("k", 2), ("k", 2), ("a", 5), (None, 3), (None, 4), ("", 0)], "key string, x int")
    seen = []

    def reduce(rows):
        seen.append(sorted(r.x for r in rows.collect()))
        return rows_of_latest(rows, ["key"], "x")

    assert sorted(r.x for r in reduce_repeated(df, ["key"], reduce).collect()) == [0, 2, 2, 4, 5]
    assert seen == [[1, 2, 2, 3, 4] if sent else [0, 1, 2, 2, 3, 4, 5]]


def test_gate_fails_only_on_fatal(spark):
    bad = spark.createDataFrame([(1,)], "x int")
    none = spark.createDataFrame([], "x int")
    ok = dq.run_gate([dq.Check("a", dq.ADVISORY, bad), dq.Check("b", dq.FATAL, none)])
    assert {r["check"]: r["passed"] for r in ok.collect()} == {"a": False, "b": True}
    with pytest.raises(dq.QualityGateError, match="1 fatal"):
        dq.run_gate([dq.Check("a", dq.ADVISORY, bad), dq.Check("b", dq.FATAL, bad)])


def test_range_bounds_pass(spark):
    df = spark.createDataFrame([(-50.0,), (60.0,), (None,), (60.1,), (-50.5,)], "t double")
    assert sorted(r.t for r in dq.outside_range(df, "t", -50, 60).collect()) == [-50.5, 60.1]


def test_drift_is_the_greatest_gap_between_distributions(spark):
    rng = np.random.default_rng(3)
    a = {"x": rng.normal(0, 1, 900), "y": rng.integers(0, 4, 900) / 3, "z": np.full(900, 5.0), "w": [1, 2, 3, 4] * 225}
    b = {"x": rng.normal(0.4, 2, 700), "y": rng.integers(1, 5, 700) / 3, "z": np.full(700, 1e12), "w": [3, 4, 5, 6] * 175}
    frames = [spark.createDataFrame(pd.DataFrame(one).astype(float)) for one in (a, b)]
    for r in feature_drift(*frames, list(a)).collect():
        one, other = (np.sort(np.round(s[r.feature], 4)) for s in (a, b))
        every = np.union1d(one, other)
        gap = np.abs(np.searchsorted(one, every, "right") / len(one) - np.searchsorted(other, every, "right") / len(other)).max()
        assert (r.training_rows, r.request_rows) == (900, 700) and r.ks_distance == pytest.approx(gap, abs=1e-9)
        assert r.training_mean == pytest.approx(np.mean(a[r.feature])) and r.request_mean == pytest.approx(np.mean(b[r.feature]))
    assert {r.ks_distance for r in feature_drift(frames[0], frames[0], list(a)).collect()} == {0.0}
    empty = feature_drift(frames[0], frames[1].limit(0), list(a)).collect()
    assert {(r.request_rows, r.request_mean, r.ks_distance) for r in empty} == {(0, None, None)}
