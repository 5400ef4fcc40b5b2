"""Helpers that the corpus operators share: inputs, stored steps and grouped streams."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import run_dir

TEXTS_PER_BATCH = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def short_batches(spark: SparkSession, rows: int = TEXTS_PER_BATCH) -> None:
    """Send at most ``rows`` rows at once to Python, so that long texts fit a worker's memory.

    The setting is read when a plan runs, so it stays with the session.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def with_text_columns(documents: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], added: str, keep_text: bool = True) -> DataFrame:
    """``documents`` with the columns ``added`` that ``compute`` derives from a batch of whole texts.

    Columns of the same names are replaced. Without ``keep_text``, text is left out.
    """
    short_batches(documents.sparkSession)
    new = T.StructType.fromDDL(added)
    documents = documents.drop(*new.names)
    names = [n for n in documents.columns if keep_text or n != "text"]

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *compute(batch.column("text"))], [*names, *new.names])

    return documents.mapInArrow(derive, T.StructType([*(documents.schema[n] for n in names), *new.fields]))


def carried(documents: DataFrame, used: list[str]) -> DataFrame:
    """The columns ``used``, and all of ``documents`` in one struct where an operator's own columns can't clash with them."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in used]
    return documents.select(*used, F.struct(*(others or [F.lit(0)])).alias("carried_columns"))


def unpacked(rows: DataFrame, used: list[str], names: list[str]) -> list[Column]:
    """The columns ``names`` of documents that were ``carried`` with ``used``, for a select."""
    return [rows[c] if c in used else F.col(f"carried_columns.`{c}`") for c in names]


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def labels_of(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """One 0/1 ``label`` per doc_id outside the held-out fifth; repeated labels count by majority, ties as 1."""
    rows = table(spark, folder, "labels").where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    return rows.groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("label"))


def groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``keys`` as one table each.

    The rows must arrive sorted by ``keys``. Only one group is held at a time.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        at = 0
        rows = list(zip(*columns, strict=True))
        for i, key in enumerate(rows):
            if key != last:
                if i > at:
                    held.append(batch.slice(at, i - at))
                if held:
                    yield pa.Table.from_batches(held)
                held, last, at = [], key, i
        held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)


def in_block_pairs(members: DataFrame, key: str, blocks: str, salt) -> DataFrame:
    """Cut each group of ``key`` into ``blocks`` blocks and send every member to each pair of blocks it is in.

    A group of one block stays one task. A larger one becomes a task per pair
    of blocks, so that its rows are never gathered in one place. Adds ``low``
    and ``high``, the pair's blocks, and ``block``, the member's own.
    """
    placed = members.withColumn("block", F.pmod(salt, F.col(blocks)).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
    return placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
