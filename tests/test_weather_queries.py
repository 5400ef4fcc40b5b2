"""Weather queries: reference SQL where DuckDB can read the input, otherwise a plain-Python rebuild.

The archives are ZIP files, which DuckDB cannot open, so the hourly and
daily results are checked against ``python_readings``: an independent,
row-by-row reading of every archive with ``zipfile`` and pandas.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import os
import zipfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from lakeshore.operators import quality as dq
from lakeshore.plans import weather
from lakeshore.plans.reference import reference_sql
from lakeshore.plans.weather.clean_publish import publish_clean
from lakeshore.sinks.exports import read_csv
from lakeshore.tables import Warehouse

from .oracle import assert_same_rows, check_against_sql

PKG = "lakeshore.plans.weather"
MARKERS = {"-999", "-999.0", "", "nan", "NaN", "None"}


def _value(text):
    if text is None:
        return None
    t = text.strip()
    if t in MARKERS:
        return None
    try:
        v = float(t)
    except ValueError:
        return None
    return None if math.isnan(v) else v


def python_lines(tables: str) -> pd.DataFrame:
    archives = pq.read_table(os.path.join(tables, "station_archives.parquet")).to_pandas()
    rows = []
    for rec in archives.itertuples():
        z = zipfile.ZipFile(io.BytesIO(rec.archive_bytes))
        names = sorted(z.namelist())
        marked = [n for n in names if "produkt" in n.lower()]
        member = marked[0] if marked else names[0]
        lines = z.read(member).decode("latin-1").splitlines()
        header = [h.strip() for h in lines[0].split(";")]
        at = {name: header.index(name) if name in header else None for name in ["STATIONS_ID", "MESS_DATUM", "TT_TU", "RF_TU"]}
        for pos, line in enumerate(lines[1:], start=1):
            if not line.strip():
                continue
            f = line.split(";")

            def get(name):
                i = at[name]
                return f[i] if i is not None and i < len(f) else None

            stamp = get("MESS_DATUM")
            rows.append(
                {
                    "archive_id": rec.archive_id,
                    "landed_at": rec.landed_at,
                    "pos": pos,
                    "station_id": get("STATIONS_ID").strip(),
                    "datetime_utc": dt.datetime.strptime(stamp.strip(), "%Y%m%d%H"),
                    "temperature_c": _value(get("TT_TU")),
                    "humidity_pct": _value(get("RF_TU")),
                    "source_file": member,
                    "ingested_at": rec.landed_at,
                }
            )
    return pd.DataFrame(rows)


def python_hourly(tables: str) -> pd.DataFrame:
    lines = python_lines(tables)
    last_in_member = lines.sort_values("pos").groupby(["archive_id", "station_id", "datetime_utc"]).tail(1)
    ordered = last_in_member.sort_values(["landed_at", "archive_id"])
    raw = ordered.groupby(["station_id", "datetime_utc"]).tail(1)
    cols = ["station_id", "datetime_utc", "temperature_c", "humidity_pct", "source_file", "ingested_at"]
    raw = raw[cols].copy()
    raw["ingested_at"] = pd.to_datetime(raw["ingested_at"]).dt.tz_convert("UTC").dt.tz_localize(None)
    return raw.reset_index(drop=True)


def python_daily(hourly: pd.DataFrame) -> pd.DataFrame:
    h = hourly.assign(date_utc=hourly["datetime_utc"].dt.date)
    g = h.groupby(["station_id", "date_utc"])
    out = pd.DataFrame(
        {
            "hours_count": g.size(),
            "temp_min_c": g["temperature_c"].min(),
            "temp_max_c": g["temperature_c"].max(),
            "temp_avg_c": g["temperature_c"].mean(),
            "humidity_avg_pct": g["humidity_pct"].mean(),
        }
    ).reset_index()
    out["date_utc"] = pd.to_datetime(out["date_utc"])
    return out


@pytest.fixture(scope="module")
def expected_hourly(tables):
    return python_hourly(tables)


@pytest.mark.parametrize("name", ["station_catalog", "listed_station_ids", "nearest_station", "archive_fetch_list"])
def test_matches_reference_sql(spark, tables, name):
    check_against_sql(getattr(weather, name)(spark, tables), tables, reference_sql(PKG, name))


def test_nearest_station_on_odd_rows(spark, odd_tables):
    check_against_sql(weather.nearest_station(spark, odd_tables), odd_tables, reference_sql(PKG, "nearest_station"))


def test_hourly_matches_python_rebuild(spark, tables, expected_hourly):
    actual = weather.weather_hourly(spark, tables).toPandas()
    assert_same_rows(actual, expected_hourly)


def test_raw_load_equals_hourly_here(spark, tables, expected_hourly):
    actual = weather.weather_archive_load(spark, tables).toPandas()
    assert_same_rows(actual, expected_hourly)


def test_daily_matches_python_rebuild(spark, tables, expected_hourly):
    actual = weather.weather_daily(spark, tables).toPandas()
    assert_same_rows(actual, python_daily(expected_hourly), rel=1e-9)


def test_coverage_fills_missing_days(spark, tables, expected_hourly):
    cov = weather.station_day_coverage(spark, tables).toPandas()
    daily = python_daily(expected_hourly)
    per_station = daily.groupby("station_id")["hours_count"].sum()
    got = cov.groupby("station_id")["hours_count"].sum()
    assert per_station.to_dict() == got.to_dict()
    for sid, g in cov.groupby("station_id"):
        days = pd.to_datetime(g["date_utc"]).sort_values()
        assert (days.diff().dropna() == pd.Timedelta(days=1)).all()
        assert len(days) == (days.max() - days.min()).days + 1


def test_top_days(spark, tables, expected_hourly):
    daily = python_daily(expected_hourly)
    hot = weather.hottest_days(spark, tables).toPandas()
    exp = daily.sort_values(["temp_max_c", "station_id", "date_utc"], ascending=[False, True, True], na_position="last")
    assert_same_rows(hot, exp[["station_id", "date_utc", "temp_max_c"]].head(10))
    cold = weather.coldest_days(spark, tables).toPandas()
    exp = daily.sort_values(["temp_min_c", "station_id", "date_utc"], ascending=[True, True, True], na_position="last")
    assert_same_rows(cold, exp[["station_id", "date_utc", "temp_min_c"]].head(10))
    latest = weather.latest_days(spark, tables).toPandas()
    exp = daily.sort_values(["date_utc", "station_id"], ascending=[False, True])
    assert_same_rows(latest, exp.head(10))


def test_range_checks_and_gate(spark, tables, expected_hourly):
    h = expected_hourly
    temp_bad = h[h.temperature_c.notna() & ((h.temperature_c < -50) | (h.temperature_c > 60))]
    hum_bad = h[h.humidity_pct.notna() & ((h.humidity_pct < 0) | (h.humidity_pct > 100))]
    got = weather.dq_temperature_range(spark, tables).toPandas()
    exp = temp_bad.sort_values(["datetime_utc", "station_id"], ascending=[False, True]).head(20)
    assert_same_rows(got, exp[["station_id", "datetime_utc", "temperature_c"]])
    got = weather.dq_humidity_range(spark, tables).toPandas()
    exp = hum_bad.sort_values(["datetime_utc", "station_id"], ascending=[False, True]).head(20)
    assert_same_rows(got, exp[["station_id", "datetime_utc", "humidity_pct"]])
    daily = python_daily(h)
    gate = {r["check"]: r for r in weather.weather_quality_gate(spark, tables).collect()}
    assert gate["duplicate_observations"]["violations"] == 0
    assert gate["incomplete_days"]["violations"] == int((daily.hours_count < 20).sum())
    assert gate["temperature_range"]["violations"] == len(temp_bad)
    assert gate["humidity_range"]["violations"] == len(hum_bad)
    assert gate["incomplete_days"]["severity"] == "advisory"


def test_duplicate_observations_before_dedup(spark, tables):
    lines = python_lines(tables)
    counts = lines.groupby(["station_id", "datetime_utc"]).size().rename("cnt").reset_index()
    counts = counts[counts.cnt > 1].sort_values(["cnt", "station_id", "datetime_utc"], ascending=[False, True, True]).head(20)
    got = weather.dq_duplicate_observations(spark, tables).toPandas()
    assert_same_rows(got, counts)


def test_location_daily_weather_joins_nearest(spark, tables, expected_hourly):
    got = weather.location_daily_weather(spark, tables).toPandas()
    near = weather.nearest_station(spark, tables).toPandas()
    daily = python_daily(expected_hourly)
    near["station_text"] = near["station_id"].astype(str)
    exp = near.merge(daily, left_on="station_text", right_on="station_id", suffixes=("", "_d"))
    exp = exp[list(got.columns)]
    assert_same_rows(got, exp)


def test_monthly_climate_from_daily(spark, tables, expected_hourly):
    daily = python_daily(expected_hourly)
    daily["month"] = daily["date_utc"].dt.to_period("M").dt.to_timestamp()
    g = daily.groupby(["station_id", "month"])
    exp = pd.DataFrame(
        {
            "days": g.size(),
            "hours": g["hours_count"].sum(),
            "mean_daily_min_c": g["temp_min_c"].mean(),
            "mean_daily_max_c": g["temp_max_c"].mean(),
        }
    ).reset_index()
    got = weather.station_monthly_climate(spark, tables).toPandas()
    assert_same_rows(got, exp)


@pytest.mark.parametrize("threshold", [0, 4])
def test_gaps_are_the_hours_without_a_reading(spark, tables, expected_hourly, threshold):
    rows = []
    for station, hours in expected_hourly.groupby("station_id")["datetime_utc"]:
        present, run = set(hours), []
        for hour in pd.date_range(hours.min(), hours.max(), freq="h"):
            if hour not in present:
                run.append(hour)
                continue
            if len(run) > threshold:
                rows.append((station, run[0], run[-1], len(run)))
            run = []
    expected = pd.DataFrame(rows, columns=["station_id", "gap_start", "gap_end", "missing_hours"])
    assert_same_rows(weather.station_gap_report(spark, tables, threshold).toPandas(), expected)


def test_estimated_temperature_quantiles_stand_at_their_rank(spark, tables, expected_hourly):
    stations = expected_hourly.dropna(subset=["temperature_c"]).groupby("station_id")["temperature_c"]
    rows = weather.station_temperature_quantiles_approx(spark, tables).collect()
    assert len(rows) == len(stations)
    for row in rows:
        values = stations.get_group(row["station_id"])
        assert row["readings"] == len(values)
        for name, share in (("median_c", 0.5), ("p95_c", 0.95)):
            slack = 1 / len(values) + 0.001
            assert (values < row[name]).mean() - slack <= share <= (values <= row[name]).mean() + slack


def test_incomplete_days_are_the_latest_short_ones(spark, tables, expected_hourly):
    daily = python_daily(expected_hourly)
    short = daily[daily["hours_count"] < 20].sort_values(["date_utc", "station_id"], ascending=[False, True]).head(30)
    assert_same_rows(weather.dq_incomplete_days(spark, tables).toPandas(), short[["station_id", "date_utc", "hours_count"]])


def test_clean_publish_sets_implausible_hours_apart(spark, tables, scratch_dir):
    hourly = weather.weather_hourly(spark, tables).toPandas()
    exported = publish_clean(weather.weather_archive_load(spark, tables), scratch_dir)
    bad = ~hourly.temperature_c.fillna(0).between(-50, 60) | ~hourly.humidity_pct.fillna(0).between(0, 100)
    assert bad.any()
    stored = Warehouse(spark, f"{scratch_dir}/warehouse")
    assert_same_rows(stored.read("quarantine", "weather_hourly").toPandas(), hourly[bad])
    assert_same_rows(spark.table("weather_hourly").toPandas(), hourly[~bad])
    rest = hourly[~bad].assign(date_utc=hourly.datetime_utc.dt.date).groupby(["station_id", "date_utc"])
    want = rest.agg(hours_count=("datetime_utc", "size"), temp_min_c=("temperature_c", "min"), temp_max_c=("temperature_c", "max"), temp_avg_c=("temperature_c", "mean"), humidity_avg_pct=("humidity_pct", "mean"))
    assert_same_rows(exported.toPandas(), want.reset_index())
    assert_same_rows(read_csv(spark, f"{scratch_dir}/exports/weather_daily/csv", exported.schema).toPandas(), exported.toPandas())


def test_export_stops_on_planted_spikes(spark, tables, scratch_dir):
    with pytest.raises(dq.QualityGateError):
        weather.export_weather_mart(spark, tables, scratch_dir)
    assert not os.listdir(scratch_dir) and weather.weather_mart_export(spark, tables).count() == 0
