"""Layered Parquet tables that change from one whole version to the next.

A warehouse root holds one folder per layer (``raw``, ``stg``, ``mart``,
``features``) and one folder per table inside it. Every change writes its rows
into a folder of their own, beside those that readers use. A small list of
folders then makes them part of the table's next version, in one step: a job
that stops earlier leaves the table as it was, and a frame that reads an older
version goes on reading it. Loads replace stored rows by key the way a
``DELETE ... USING`` followed by ``INSERT`` would, but write only the
partitions that they touch; the next version takes the others over.

One job at a time may change a table. Folders of older versions stay until
someone who knows that no reader needs them deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import exists, names_in

# Characters that Spark escapes in partition folder names (as %XX).
_PATH_ESCAPES = set('"#%\'*/:=?\\\x7f{[]^')
LOAD = "load_id"
CODEC = "zstd"


def _escape_partition_value(value: str) -> str:
    out = []
    for ch in value:
        if ch in _PATH_ESCAPES or ord(ch) < 0x20:
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return "".join(out)


def _partition_folders(column: str, values: Sequence) -> set[str]:
    return {f"{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else _escape_partition_value(str(v))}" for v in values}


class Warehouse:
    """Tables stored as Parquet folders under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas: dict[tuple[str, str], T.StructType] = {}

    def define(self, layer: str, table: str, schema: T.StructType) -> None:
        """Declare a table's schema (partition columns included), so that even an empty table reads."""
        self.schemas[(layer, table)] = schema

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def version(self, layer: str, table: str) -> int | None:
        """The number of the table's newest complete version; none if there is no table."""
        versions = f"{self.path(layer, table)}/versions"
        for name in sorted(names_in(self.spark, versions), reverse=True):
            if exists(self.spark, f"{versions}/{name}/_SUCCESS"):
                return int(name)
        return None

    def exists(self, layer: str, table: str) -> bool:
        return self.version(layer, table) is not None

    def _folders(self, layer: str, table: str) -> list[str]:
        """The folders that the newest version consists of, one for each load and partition."""
        version = self.version(layer, table)
        if version is None:
            return []
        listed = self.spark.read.schema("folder string").parquet(f"{self.path(layer, table)}/versions/{version:09d}")
        return sorted(r[0] for r in listed.collect())

    def _publish(self, layer: str, table: str, folders: Sequence[str]) -> None:
        """Make ``folders`` the next version. Spark marks its list as complete last, with one file."""
        versions = f"{self.path(layer, table)}/versions"
        number = max((int(name) for name in names_in(self.spark, versions)), default=-1) + 1
        # From Arrow, Spark reads the list without starting Python workers.
        listed = self.spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))
        listed.coalesce(1).write.parquet(f"{versions}/{number:09d}")

    def _write(self, layer: str, table: str, rows: DataFrame, partition_by: str | None) -> list[str]:
        """Store ``rows`` beside the table's versions; returns their folders."""
        load = f"{LOAD}={uuid.uuid4().hex}"
        target = f"{self.path(layer, table)}/data/{load}"
        if partition_by is None:
            rows.write.parquet(target, compression=CODEC)
            return [load]
        rows.write.partitionBy(partition_by).parquet(target, compression=CODEC)
        return [f"{load}/{name}" for name in names_in(self.spark, target) if name.startswith(f"{partition_by}=")]

    def create_if_absent(self, layer: str, table: str, schema: T.StructType) -> None:
        """Create an empty table with a declared schema unless it exists."""
        self.define(layer, table, schema)
        if not self.exists(layer, table):
            self._publish(layer, table, [])

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's newest version, as it is now."""
        schema = schema or self.schemas.get((layer, table))
        return self._rows_in(layer, table, self._folders(layer, table), schema)

    def _rows_in(self, layer: str, table: str, folders: Sequence[str], schema: T.StructType | None) -> DataFrame:
        data = f"{self.path(layer, table)}/data"
        folders = [f"{data}/{f}" for f in folders]
        if schema is None:
            return self.spark.read.option("basePath", data).parquet(*folders).drop(LOAD)
        if not folders:
            # With a limit of 0, Spark knows before it runs that there are no rows, and leaves out joins with them.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).option("basePath", data).parquet(*folders).select(*schema.fieldNames())

    def overwrite(self, layer: str, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Rebuild a table in full."""
        self._publish(layer, table, self._write(layer, table, df, partition_by))

    def append(self, layer: str, table: str, rows: DataFrame, partition_by: str | None = None) -> None:
        self._publish(layer, table, self._folders(layer, table) + self._write(layer, table, rows, partition_by))

    def replace_partitions(self, layer: str, table: str, rows: DataFrame, partition_by: str, touched: Sequence) -> None:
        """Replace the ``touched`` partitions by ``rows``, which may read the table; those without rows become empty."""
        fresh = self._write(layer, table, rows, partition_by)
        gone = _partition_folders(partition_by, touched) | {f.split("/")[-1] for f in fresh}
        self._publish(layer, table, [f for f in self._folders(layer, table) if f.split("/")[-1] not in gone] + fresh)

    def replace_by_key(
        self,
        layer: str,
        table: str,
        batch: DataFrame,
        keys: Sequence[str],
        partition_by: str,
        among: Sequence | None = None,
        keys_stay: bool = False,
    ) -> DataFrame:
        """Remove stored rows whose ``keys`` appear in ``batch``, then append every batch row.

        Null keys never match. Copies inside the batch all survive. The batch is
        computed once and stored in folders of its own; of the others, only
        partitions that hold replaced rows are rewritten. ``among`` names the
        partitions that can hold such rows, where the caller knows them. With
        ``keys_stay``, a key always lies in the same partition, so that only
        the batch's own partitions are searched. Returns the batch as stored.
        """
        keys = list(keys)
        held = self._folders(layer, table)
        fresh = self._write(layer, table, batch, partition_by)
        written = self._rows_in(layer, table, fresh, batch.schema)
        own = {f.split("/")[-1] for f in fresh}
        searched = [f for f in held if f.split("/")[-1] in own] if keys_stay else held
        if searched and fresh:
            stored = self._rows_in(layer, table, searched, self.schemas.get((layer, table))).select(*batch.columns)
            if among is not None:
                stored = stored.where(in_partitions(partition_by, among))
            batch_keys = written.select(*keys).distinct()
            touched = [r[0] for r in stored.join(batch_keys, keys, "left_semi").select(partition_by).distinct().collect()]
            if touched:
                kept = stored.where(in_partitions(partition_by, touched)).join(batch_keys, keys, "left_anti")
                gone = _partition_folders(partition_by, touched)
                held = [f for f in held if f.split("/")[-1] not in gone] + self._write(layer, table, kept, partition_by)
        self._publish(layer, table, held + fresh)
        return written

    def publish_view(self, layer: str, table: str, name: str | None = None) -> str:
        """Register the table's newest version as a temporary view; publish again after a change."""
        view = name or f"{layer}_{table}"
        self.read(layer, table).createOrReplaceTempView(view)
        return view

    def partitions_of(self, layer: str, table: str, partition_by: str, values: Sequence) -> DataFrame:
        """Rows of the given partitions only (pruned at the scan)."""
        return self.read(layer, table).where(in_partitions(partition_by, values))


def in_partitions(column: str, values: Sequence):
    """``column`` is one of ``values``; a None among them matches null."""
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond
