"""Weather inputs: landed ZIP archives of hourly readings, the station catalogue and listing pages.

Spark has no ZIP reader, so one ``mapInPandas`` step opens each archive and
hands back the bytes of its data member; decoding, line splitting, header
mapping and typing are Spark column expressions. Archives are independent,
so the Python step parallelises across files.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import lenient_double, reading
from ..functions.text import join_middle, strip_whitespace, token, tokens
from ..functions.times import hour_stamp

# Substring (any case) that marks the data member of an archive.
DATA_MEMBER_MARK = "produkt"
# Header names of the four columns read from a data member.
STATION_FIELD, TIME_FIELD, TEMPERATURE_FIELD, HUMIDITY_FIELD = "STATIONS_ID", "MESS_DATUM", "TT_TU", "RF_TU"
# Catalogue lines to skip: the header and the ruler below it.
CATALOGUE_SKIP_PREFIXES = ["Stations_id", "-----------"]
# Archive names of hourly temperature data in listing pages; the group is the station id.
HOURLY_ARCHIVE_PATTERN = r"stundenwerte_TU_(\d{5})_akt\.zip"

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("member_bytes", T.BinaryType()),
    ]
)


def choose_member(names: list[str]) -> str:
    """The alphabetically first member whose name contains the data mark in any case, else the first of all."""
    files = sorted(n for n in names if not n.endswith("/"))
    if not files:
        raise ValueError("archive holds no member")
    marked = [n for n in files if DATA_MEMBER_MARK in n.lower()]
    return marked[0] if marked else files[0]


def _extract_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The data member of each archive in a frame of its own, so that a worker never holds more than one unzipped."""
    for batch in batches:
        for i, blob in enumerate(batch["archive_bytes"]):
            with zipfile.ZipFile(io.BytesIO(blob)) as archive:
                name = choose_member(archive.namelist())
                member = archive.read(name)
            yield batch.iloc[i : i + 1][["archive_id", "landed_at"]].assign(member_name=name, member_bytes=[member])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("archive_id", "archive_name", "landed_at", "archive_bytes")


def data_members(archives: DataFrame) -> DataFrame:
    """One row per archive: its id, landing time, chosen member name and member bytes.

    Archives are spread over all task slots first: a table of a few large
    binary rows is often a single file split, and unzipping is the slow step.
    """
    slots = archives.sparkSession.sparkContext.defaultParallelism
    spread = archives.select("archive_id", "landed_at", "archive_bytes").repartition(slots, "archive_id")
    return spread.mapInPandas(_extract_members, MEMBER_SCHEMA)


def member_lines(members: DataFrame) -> DataFrame:
    """Data lines of each member with their 0-based position and the member's header positions.

    The header's names are trimmed; a member without STATIONS_ID or MESS_DATUM
    fails the job. Absent optional columns get position -1.
    """
    lines = F.split(F.decode(F.col("member_bytes"), "ISO-8859-1"), r"\r?\n")
    header = F.transform(F.split(F.get(F.col("__lines"), 0), ";"), lambda x: strip_whitespace(x))

    def position(name: str):
        return (F.array_position(F.col("__header"), F.lit(name)) - 1).cast("int")

    # Decode and split once per member, and find the header positions before
    # exploding, so that exploded rows carry only their own line.
    per_member = members.select("archive_id", "landed_at", "member_name", lines.alias("__lines")).withColumn("__header", header)
    fault = F.raise_error(F.concat(F.lit("member lacks STATIONS_ID or MESS_DATUM: "), F.col("member_name")))
    complete = F.array_contains("__header", STATION_FIELD) & F.array_contains("__header", TIME_FIELD)
    # The lines depend on the header check, so that a member without data lines fails as well.
    per_member = per_member.withColumn("__lines", F.when(complete, F.col("__lines")).otherwise(fault)).select(
        "archive_id",
        "landed_at",
        "member_name",
        "__lines",
        position(STATION_FIELD).alias("__station_at"),
        position(TIME_FIELD).alias("__time_at"),
        position(TEMPERATURE_FIELD).alias("__temp_at"),
        position(HUMIDITY_FIELD).alias("__hum_at"),
    )
    rows = per_member.select(
        "archive_id",
        "landed_at",
        "member_name",
        "__station_at",
        "__time_at",
        "__temp_at",
        "__hum_at",
        # The outer form: the other first filters members by the size of their lines, and splits them again for that.
        F.posexplode_outer("__lines"),
    )
    return rows.where((F.col("pos") > 0) & (strip_whitespace(F.col("col")) != "")).withColumnRenamed("col", "line")


def parse_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of member lines, with their line position for in-member ordering.

    station_id is the trimmed text; the hour stamp must parse; missing markers,
    unparsable values and NaN become null.
    """

    def field(at: str):
        return strip_whitespace(F.when(F.col(at) >= 0, F.get("__fields", F.col(at))))

    # Lines are split, and fields trimmed, in steps of their own: the expressions that use them would each repeat it.
    split = lines.withColumn("__fields", F.split(F.col("line"), ";"))
    texts = split.select(
        "archive_id",
        "landed_at",
        "pos",
        "member_name",
        field("__station_at").alias("__station"),
        field("__time_at").alias("__time"),
        field("__temp_at").alias("__temp"),
        field("__hum_at").alias("__hum"),
    )
    return texts.select(
        "archive_id",
        "landed_at",
        "pos",
        F.col("__station").alias("station_id"),
        hour_stamp(F.coalesce("__time", F.lit(""))).alias("datetime_utc"),
        reading(F.col("__temp")).alias("temperature_c"),
        reading(F.col("__hum")).alias("humidity_pct"),
        F.col("member_name").alias("source_file"),
        F.col("landed_at").alias("ingested_at"),
    )


def archive_readings(archives: DataFrame) -> DataFrame:
    """Every data line of every archive, parsed, before any dedup."""
    return parse_readings(member_lines(data_members(archives)))


def read_station_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("line_id", "line")


def parse_station_catalogue(lines: DataFrame) -> DataFrame:
    """Typed station rows from whitespace-aligned catalogue lines.

    Skips blank, header and ruler lines and lines under 8 tokens. The first
    six tokens are id, from and to date, height, latitude and longitude; the
    last two are state and release flag; the name is what lies between. Rows
    whose id, latitude or longitude is not a number are dropped; a
    non-numeric height gives null.
    """
    stripped = strip_whitespace(F.col("line"))
    skip = stripped == ""
    for prefix in CATALOGUE_SKIP_PREFIXES:
        skip = skip | stripped.startswith(prefix)
    rows = lines.where(~skip).withColumn("__t", tokens(F.col("line"))).where(F.size("__t") >= 8)
    t = F.col("__t")
    parsed = rows.select(
        "line_id",
        lenient_double(token(t, 0)).try_cast("int").alias("station_id"),
        token(t, 1).alias("from_date"),
        token(t, 2).alias("to_date"),
        lenient_double(token(t, 3)).try_cast("int").alias("height_m"),
        lenient_double(token(t, 4)).alias("lat"),
        lenient_double(token(t, 5)).alias("lon"),
        join_middle(t, 6, 2).alias("name"),
        token(t, -2).alias("state"),
        token(t, -1).alias("release"),
    )
    return parsed.dropna(subset=["station_id", "lat", "lon"])


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("page_id", "url", "html")


def listed_station_ids(pages: DataFrame) -> DataFrame:
    """Distinct station ids of hourly temperature archives named anywhere in the pages."""
    ids = pages.select(F.explode(F.regexp_extract_all(F.col("html"), F.lit(HOURLY_ARCHIVE_PATTERN), 1)).alias("id"))
    return ids.select(F.col("id").cast("int").alias("station_id")).distinct()


def hourly_archive_name(station_id: Column) -> Column:
    """Archive file name of a station's recent hourly temperatures: the id padded to five digits."""
    return F.concat(F.lit("stundenwerte_TU_"), F.format_string("%05d", station_id), F.lit("_akt.zip"))


def archives_of(stations: DataFrame, archives: DataFrame) -> DataFrame:
    """Landed archives of the given stations, matched by archive name."""
    names = stations.select(hourly_archive_name(F.col("station_id")).alias("archive_name")).distinct()
    return archives.join(names, "archive_name", "left_semi")
