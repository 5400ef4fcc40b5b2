"""Streams resume without loss or repeats; exports and sources round-trip exactly."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lakeshore.plans import events
from lakeshore.schemas import EVENT_FIELDS, EVENT_SCHEMA
from lakeshore.sinks.exports import export_table, read_csv, write_jsonl_by_day
from lakeshore.sources.events import read_event_files

from .oracle import assert_same_rows


def _land_by_file(src: str, landing: str, names: list[str]) -> None:
    """Copy the rows of the given delivery files into one Parquet file each, as a landing folder would receive them."""
    table = pq.read_table(src)
    df = table.to_pandas()
    os.makedirs(landing, exist_ok=True)
    for name in names:
        part = df[df.source_file == name]
        pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False), f"{landing}/{name}.parquet")


def test_mart_export_round_trip(spark, small_tables, scratch_dir):
    mart = events.user_sessions(spark, small_tables)
    written = dict(export_table(mart, scratch_dir, ["user_id", "session_number"]))
    assert written == {"parquet": mart.count(), "csv": mart.count()}
    back = read_csv(spark, f"{scratch_dir}/csv", mart.schema)
    assert_same_rows(back.toPandas(), mart.toPandas())
    header = spark.read.text(f"{scratch_dir}/csv").first()[0]
    assert header == ",".join(mart.columns)


def test_event_marts_export_writes_after_gate(spark, small_tables):
    rows = {(r.mart, r.format): r.rows for r in events.event_marts_export(spark, small_tables).collect()}
    assert rows[("daily_metrics", "parquet")] == events.daily_metrics(spark, small_tables).count()
    assert rows[("sessions", "csv")] == events.user_sessions(spark, small_tables).count()


def test_jsonl_export_reads_back_as_staged_rows(spark, small_tables, scratch_dir):
    staged = events.event_staging(spark, small_tables).where(F.col("event_time_utc").isNotNull())
    staged.withColumn("d", F.to_date("event_time_utc")).write.partitionBy("d").parquet(f"{scratch_dir}/staged")
    written = write_jsonl_by_day(spark.read.parquet(f"{scratch_dir}/staged"), f"{scratch_dir}/out", "d")
    assert sum(n for _, n in written) == staged.count()
    back = (
        spark.read.schema(EVENT_SCHEMA)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(f"{scratch_dir}/out/events_*")
    )
    assert_same_rows(back.toPandas(), staged.toPandas())
    line = spark.read.text(f"{scratch_dir}/out/{os.listdir(scratch_dir + '/out')[0]}").first()[0]
    assert '"error_code":null' in line or '"page":null' in line or line.count(":") >= len(EVENT_SCHEMA.fields)


def test_jsonl_source_skips_blank_lines_and_fails_on_broken(spark, scratch_dir):
    # Made-up event lines for the test.
    good = '{"event_id": "e1", "event_time_utc": "2024-01-01T10:00:00Z", "user_id": "user_00007", "event_type": "click"}'
    with open(f"{scratch_dir}/events_20240101.jsonl", "w") as f:
        f.write(good + "\n\n" + good.replace("e1", "e2") + "\n")
    rows = read_event_files(spark, scratch_dir).collect()
    assert sorted(r.event_id for r in rows) == ["e1", "e2"]
    assert {r.source_file for r in rows} == {"events_20240101.jsonl"}
    assert set(read_event_files(spark, scratch_dir).columns) == set(EVENT_FIELDS) | {"source_file"}
    with open(f"{scratch_dir}/events_20240102.jsonl", "w") as f:
        f.write('{"event_id": "e3", "event_time_utc": \n')
    with pytest.raises(Exception):
        read_event_files(spark, scratch_dir).collect()
