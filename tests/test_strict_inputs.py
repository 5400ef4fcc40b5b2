"""Whole tables in streams, strict numbers and archives, and exports that keep every value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.numeric import lenient_double
from lakeshore.plans import events
from lakeshore.sinks.exports import export_table, read_csv
from lakeshore.sources.weather import member_lines, parse_readings


def test_marts_scan_the_log_once_and_never_shuffle_it_by_file(spark, small_tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = events.daily_metrics(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(source_file" not in plan and plan.count("FileScan") == 1


def test_only_plain_numbers_are_read(spark):
    texts = ["1d", "1f", " 2.5 ", "-3e2", "NaN", "x", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in rows.select(lenient_double(F.col("t"))).collect()] == [None, None, 2.5, -300.0, None, None, None, None]


@pytest.mark.parametrize("text", ["STATIONS_ID;TT_TU;END\r\n", "STATIONS_ID;MESS_DATUM;TT_TU\r\n44\r\n", "STATIONS_ID;MESS_DATUM;TT_TU\r\n44;;1.0\r\n"])
def test_archives_without_hours_fail(spark, text):
    member = spark.createDataFrame([(1, None, "produkt.txt", bytearray(text.encode()))], "archive_id long, landed_at timestamp, member_name string, member_bytes binary")
    with pytest.raises(Exception, match="lacks STATIONS_ID|hour stamp"):
        parse_readings(member_lines(member)).collect()


def test_exported_text_reads_back_equal(spark, scratch_dir):
    values = [" a ", "", None, 'say "hi"', "two\nlines", "a,b", "back\\slash", "'"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value string")
    export_table(rows, scratch_dir, ["id"])
    assert [r.value for r in read_csv(spark, f"{scratch_dir}/csv", rows.schema).orderBy("id").collect()] == values
