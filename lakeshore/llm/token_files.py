"""Token ids of a corpus in flat binary files, read back through memory maps.

A folder holds, for each part ``k`` of the corpus in ascending doc_id order:

* ``k.tokens``: ids one after the other, little-endian, 16 bits each if all ids of the tokenizer fit, else 32;
* ``k.offsets``: where each document starts in ``k.tokens`` and the end of the last, unsigned 64-bit;
* ``k.documents``: the documents' ids, signed 64-bit; those of null id come first and hold 0;

and ``parts.json``: the width of an id and, for each part, its number of
documents, of null ids and of tokens, and the tokens in all parts before it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import short_batches
from .tokens import encode_with_end, encoder

DOCUMENTS_PER_BATCH = 512


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole ``text`` and write the ids with ``end_id`` after each document.

    ``folder`` is a path or URI that all executors reach. A null or empty text
    has only the end id. Rows of equal doc_id stand side by side, in the order
    of their texts' hashes. An empty table gives no parts. Each part is
    written under another name first, so a repeated task replaces it whole.
    """
    spark = documents.sparkSession
    short_batches(spark)
    largest = max(end_id, *encoder(tokenizer).tokenizer.get_vocab(with_added_tokens=True).values())
    kind = "<u2" if largest < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        part = f"{root}/{task.partitionId():06d}"
        ids, starts, nulls, total = [], [np.zeros(1, "<u8")], 0, 0
        own = f"{part}.tokens.{task.taskAttemptId()}"
        with store.open_output_stream(own) as out:
            for batch in batches:
                tokens, at = encode_with_end(batch.column("text"), tokenizer, end_id)
                out.write(tokens.astype(kind).tobytes())
                starts.append((at[1:] + total).astype("<u8"))
                total += int(at[-1])
                doc_ids = batch.column("doc_id")
                nulls += doc_ids.null_count
                ids.append(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
        count = sum(map(len, ids))
        for name, arrays in (("offsets", starts), ("documents", ids)):
            with store.open_output_stream(f"{part}.{name}.{task.taskAttemptId()}") as out:
                for x in arrays:
                    out.write(x.tobytes())
            store.move(f"{part}.{name}.{task.taskAttemptId()}", f"{part}.{name}")
        store.move(own, f"{part}.tokens")
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "documents": [count], "null_ids": [nulls], "tokens": [total]})

    rows = documents.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.monotonically_increasing_id())
    rows = rows.repartitionByRange("doc_id", F.xxhash64("text"), "row").sortWithinPartitions("doc_id", F.xxhash64("text"), "row")
    done = rows.select("doc_id", "text").mapInArrow(write, "part long, documents long, null_ids long, tokens long").collect()
    parts = sorted((r.asDict() for r in done if r["documents"]), key=lambda r: r["part"])
    for r, base in zip(parts, accumulate((r["tokens"] for r in parts), initial=0), strict=False):
        r["base"] = base
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    with store.open_output_stream(f"{root}/parts.json") as out:
        out.write(json.dumps({"id_type": kind, "parts": parts}).encode())


def opened(store: fs.FileSystem, path: str) -> pa.NativeFile:
    """A file that is read in place: memory-mapped where the store is a file system."""
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder``: doc_id, start (ids before it in the corpus), n_tokens and ids.

    ``ids`` is binary, little-endian unsigned 32-bit. One task reads one part.
    """
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/parts.json") as f:
        about = json.loads(f.read())
    parts, kind = about["parts"], np.dtype(about["id_type"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for k in (k for b in batches for k in b.column(0).to_pylist()):
            part = parts[k]
            path = f"{root}/{part['part']:06d}"
            with opened(store, f"{path}.tokens") as tokens, opened(store, f"{path}.offsets") as offsets, opened(store, f"{path}.documents") as ids:
                for at in range(0, part["documents"], DOCUMENTS_PER_BATCH):
                    n = min(DOCUMENTS_PER_BATCH, part["documents"] - at)
                    starts = np.frombuffer(offsets.read_at(8 * (n + 1), 8 * at), "<u8").astype(np.int64)
                    size = int(starts[-1] - starts[0])
                    own = np.frombuffer(tokens.read_at(size * kind.itemsize, int(starts[0]) * kind.itemsize), kind).astype("<u4")
                    where = pa.py_buffer((4 * (starts - starts[0])).astype(np.int64).tobytes())
                    packed = pa.Array.from_buffers(pa.large_binary(), n, [None, where, pa.py_buffer(own.tobytes())]).cast(pa.binary())
                    doc_ids = np.frombuffer(ids.read_at(8 * n, 8 * at), "<i8")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=np.arange(at, at + n) < part["null_ids"]), pa.array(starts[:-1] + part["base"]), pa.array(np.diff(starts)), packed],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
