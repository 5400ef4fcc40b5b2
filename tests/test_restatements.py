"""Restatements and streams over the whole tables equal the batch rebuilds."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from lakeshore.plans import  weather
from lakeshore.streaming import weather as wx_stream
from lakeshore.tables import Warehouse


def archive(archive_id, landed, *lines):
    """A made-up archive of the given data lines."""
    zipped = io.BytesIO()
    with zipfile.ZipFile(zipped, "w") as z:
        z.writestr("produkt.txt", "\n".join(["MESS_DATUM;TT_TU;STATIONS_ID", *lines]))
    return archive_id, f"{archive_id}.zip", landed, zipped.getvalue()


def test_late_archive_reads_and_names_only_what_it_touches(spark, scratch_dir, monkeypatch):
    """Stations without news are not searched for replaced readings, and lines without a station stay."""
    wh = Warehouse(spark, scratch_dir)
    store = wx_stream.ReadingTables(wh)
    first = [archive(i, dt.datetime(2024, 1, 2), f"2024010100;1.0;{i}", "2024010100;5.0") for i in range(8)]
    store.apply_archives(spark.createDataFrame(first, wx_stream.ARCHIVE_SCHEMA))
    searched = []
    rows_in = Warehouse._rows_in
    monkeypatch.setattr(Warehouse, "_rows_in", lambda self, *a: searched.append(a[2]) or rows_in(self, *a))
    late = [archive(9, dt.datetime(2024, 1, 3), "2024010100;2.0; 3 ", "2024010200;3.0;3")]
    touched = store.apply_archives(spark.createDataFrame(late, wx_stream.ARCHIVE_SCHEMA))
    assert searched and all(len(folders) == 1 for folders in searched)
    assert sorted(map(tuple, touched.collect())) == [("3", dt.date(2024, 1, 1)), ("3", dt.date(2024, 1, 2))]
    stored = sorted((r.station_id or "", r.temperature_c) for r in store.readings().collect())
    assert stored == [("", 5.0)] * 8 + [(str(i), 1.0) for i in (0, 1, 2)] + [("3", 2.0), ("3", 3.0)] + [(str(i), 1.0) for i in (4, 5, 6, 7)]


def test_hour_stamps_are_parsed_once(spark, small_tables):
    plan = weather.parsed_readings(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp(") == 1


def test_readings_are_stored_by_groups_of_stations(spark, scratch_dir):
    """Made-up archives of many stations fill a bounded number of folders."""
    store = wx_stream.ReadingTables(Warehouse(spark, scratch_dir))
    archives = []
    for i in range(150):
        zipped = io.BytesIO()
        with zipfile.ZipFile(zipped, "w") as z:
            z.writestr("produkt.txt", f"STATIONS_ID;MESS_DATUM;TT_TU\n{i};2024010100;1.0")
        archives.append((i, f"{i}.zip", dt.datetime(2024, 1, 2), zipped.getvalue()))
    store.apply_archives(spark.createDataFrame(archives, wx_stream.ARCHIVE_SCHEMA))
    assert store.readings().count() == 150
    assert len(store.wh._folders(*wx_stream.RAW_READINGS)) <= wx_stream.STATION_GROUPS
