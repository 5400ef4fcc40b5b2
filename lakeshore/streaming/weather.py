"""Archive stream: each landed archive is parsed and applied to the raw readings with a keyed replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import weather as wx
from ..schemas import READING_SCHEMA
from ..sources.weather import archive_readings
from ..tables import Warehouse
from .common import file_stream, run_available

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("archive_bytes", T.BinaryType()),
    ]
)
RAW_READINGS = ("raw", "readings")
# Stored tables are cut into this many groups of stations. A folder for each station would make files as small as
# its data and as many as there are stations.
STATION_GROUPS, STATION_GROUP = 64, "station_group"


def with_station_group(rows: DataFrame) -> DataFrame:
    """``rows`` as they are stored: with the group of their station, null for those without one."""
    group = F.when(F.col("station_id").isNotNull(), F.pmod(F.hash("station_id"), F.lit(STATION_GROUPS)))
    return rows.withColumn(STATION_GROUP, group)


def stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(STATION_GROUP, T.IntegerType())])


class ReadingTables:
    """Raw hourly readings, partitioned by groups of stations so that an archive rewrites only its station's group."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.wh.create_if_absent(*RAW_READINGS, stored_schema(READING_SCHEMA))

    def apply_archives(self, archives: DataFrame) -> DataFrame:
        """Parse archives and replace stored readings by station-hour; returns the touched (station, date) pairs.

        A replaced reading has the station and hour of a new one, so the new
        readings name all touched pairs. These stay a DataFrame over the stored
        batch: they are only joined against, never collected.
        """
        batch = with_station_group(wx.load_readings(archive_readings(archives)))
        written = self.wh.replace_by_key(*RAW_READINGS, batch, wx.READING_KEYS, STATION_GROUP, keys_stay=True)
        return written.select("station_id", F.to_date("datetime_utc").alias("date_utc")).distinct()

    def readings(self) -> DataFrame:
        return self.wh.read(*RAW_READINGS).select(*READING_SCHEMA.fieldNames())


def archive_stream(spark: SparkSession, folder: str, pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, ARCHIVE_SCHEMA, pattern, max_files_per_trigger)


def load_archive_stream(stream: DataFrame, warehouse_root: str, checkpoint: str) -> ReadingTables:
    """Apply every landed archive, in landing order within each micro-batch, to the raw readings."""
    tables = ReadingTables(Warehouse(stream.sparkSession, warehouse_root))

    def apply(batch: DataFrame, batch_id: int) -> None:
        tables.apply_archives(batch)

    run_available(stream, apply, checkpoint)
    return tables
