"""Keyed-replace tables and archive naming."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.schemas import EVENT_SCHEMA
from lakeshore.sources.weather import hourly_archive_name
from lakeshore.tables import Warehouse

from .oracle import assert_same_rows


def test_keyed_replace_is_idempotent_and_empties_partitions(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.create_if_absent("raw", "events", EVENT_SCHEMA)
    t = dt.datetime(2024, 1, 1)

    def batch(ids, file, ts):
        return spark.createDataFrame(
            [(i, t, t, "u", "click", None, None, None, None, None, file, ts) for i in ids], EVENT_SCHEMA
        )

    wh.replace_by_key("raw", "events", batch(["a", "b"], "f1", t), ["event_id"], "source_file")
    wh.replace_by_key("raw", "events", batch(["a", "b", "b"], "f2", t + dt.timedelta(days=1)), ["event_id"], "source_file")
    once = wh.read("raw", "events").toPandas()
    wh.replace_by_key("raw", "events", batch(["a", "b", "b"], "f2", t + dt.timedelta(days=1)), ["event_id"], "source_file")
    twice = wh.read("raw", "events").toPandas()
    assert sorted(once.event_id) == ["a", "b", "b"] and set(once.source_file) == {"f2"}
    assert_same_rows(twice, once)
    wh.publish_view("raw", "events", "raw_events_view")
    assert spark.sql("SELECT count(*) FROM raw_events_view").first()[0] == 3


def test_archive_names_pad_station_ids(spark):
    df = spark.createDataFrame([(1,), (12345,), (123456,)], "station_id int")
    got = [r[0] for r in df.select(hourly_archive_name(F.col("station_id"))).collect()]
    assert got == ["stundenwerte_TU_00001_akt.zip", "stundenwerte_TU_12345_akt.zip", "stundenwerte_TU_123456_akt.zip"]


def test_a_stop_in_mid_write_leaves_the_old_rows(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    schema = T.StructType.fromDDL("key string, value long, day string")
    wh.create_if_absent("raw", "t", schema)
    wh.replace_by_key("raw", "t", spark.createDataFrame([("a", 1, "x"), ("b", 1, "x"), ("c", 1, None)], schema), ["key"], "day")
    before = wh.read("raw", "t")
    old = [("a", 1, "x"), ("b", 1, "x"), ("c", 1, None)]
    batch = spark.createDataFrame([("a", 2, "y"), ("c", 2, "x=1/2")], schema)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "_publish", stop)
        with pytest.raises(RuntimeError):
            wh.replace_by_key("raw", "t", batch, ["key"], "day")
        with pytest.raises(RuntimeError):
            wh.overwrite("raw", "t", batch, "day")
    assert sorted(map(tuple, wh.read("raw", "t").collect())) == old
    wh.replace_by_key("raw", "t", batch, ["key"], "day")
    assert sorted(map(tuple, wh.read("raw", "t").collect())) == [("a", 2, "y"), ("b", 1, "x"), ("c", 2, "x=1/2")]
    assert sorted(map(tuple, before.collect())) == old


def test_a_list_without_its_mark_is_no_version(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.overwrite("mart", "t", spark.range(3))
    with open(f"{wh.path('mart', 't')}/versions/{wh.version('mart', 't') + 1:09d}", "w"):
        pass
    assert wh.read("mart", "t").count() == 3
    wh.overwrite("mart", "t", spark.range(4))
    assert wh.read("mart", "t").count() == 4


def test_keyed_replace_computes_a_batch_once_and_rewrites_only_replaced_partitions(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    schema = T.StructType.fromDDL("key string, value long, day string")
    wh.create_if_absent("raw", "t", schema)
    wh.replace_by_key("raw", "t", spark.createDataFrame([("a", 1, "x"), ("b", 1, "y"), ("c", 1, "z")], schema), ["key"], "day")
    before = {f.split("/")[-1]: f for f in wh._folders("raw", "t")}
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        computed.add(1)
        return value

    batch = spark.createDataFrame([("a", 2, "y"), ("d", 2, "z")], schema).withColumn("value", counted("value")).select(*schema.fieldNames())
    wh.replace_by_key("raw", "t", batch, ["key"], "day", among=["x"])
    assert computed.value == 2
    assert sorted(map(tuple, wh.read("raw", "t").collect())) == [("a", 2, "y"), ("b", 1, "y"), ("c", 1, "z"), ("d", 2, "z")]
    after = wh._folders("raw", "t")
    assert before["day=x"] not in after and before["day=y"] in after and before["day=z"] in after
