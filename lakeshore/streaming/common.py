"""Shared pieces of the streaming jobs.

Every job reads a folder of landed files as a file stream, applies each
micro-batch to Parquet tables with ``foreachBatch``, and records progress in
a checkpoint folder. Each batch's effect on the tables depends only on the
rows it holds and the tables' contents, and applying the same batch twice
leaves the tables as applying it once; so a batch replayed after a failure,
or after a stop and restart from the checkpoint, is neither lost nor doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Files landing in ``folder`` (matching ``pattern``) as an unbounded table, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def run_available(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything that has landed so far, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def landed_table(path: str) -> str:
    """A stored table as the source of a file stream, whether it is one file or a folder of part files.

    A file stream wants a folder or a pattern. The pattern made here fits ``path`` alone.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
