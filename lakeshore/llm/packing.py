"""Packing of tokenized documents into sequences of one length with little padding.

Minimum bin slack: of the lengths that wait, the longest opens a sequence, and
a subset-sum over a bitset of reachable fills picks the others that come
closest to filling it. If they leave a gap, another piece is cut to close it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .common import short_batches
from .tokens import encode_with_end

WAITING = 16_384


def fullest(counts: dict[int, int], capacity: int) -> tuple[dict[int, int], int]:
    """The lengths, with how often each is taken, whose sum is the largest up to ``capacity``, and that sum.

    ``counts`` says how many pieces of each length there are. The longest one is always taken.
    """
    first = max(counts)
    room = capacity - first
    mask = (2 << room) - 1
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == first), room // length)
        many = 1
        while left > 0 and not reach >> room & 1:
            many = min(many, left)
            steps.append((length, many, reach))
            reach |= reach << length * many & mask
            left -= many
            many *= 2
    at = fill = reach.bit_length() - 1
    taken = {first: 1}
    for length, many, before in reversed(steps):
        if not before >> at & 1:
            at -= length * many
            taken[length] = taken.get(length, 0) + many
    return taken, fill + first


def pack(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Encode every whole ``text``, add ``end_id`` and place all ids in sequences of at most ``capacity``.

    A document fills whole sequences alone; what is left of it is one piece
    that shares a sequence with others, cut again only where no whole pieces
    fill one. Each task packs the documents that it reads, so nothing is
    shuffled, and only the last sequence of a task may not be full. Returns a row per piece: doc_id, start (the document's ids
    before it), length, doc_tokens, sequence_id, offset (in its sequence) and
    ids (binary, little-endian unsigned 32-bit). A null or empty text is a
    piece of one end id; repeated rows are packed each.
    """
    short_batches(documents.sparkSession)
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    names = [c.split()[0] for c in schema.split(", ")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        waiting: dict[int, list[tuple]] = {}
        count = 0

        def filled(cut: bool, last: bool = False) -> Iterator[tuple]:
            """Pieces that wait, placed in full sequences, with ``cut`` by cutting some; the last call places all."""
            nonlocal sequence, count
            counts = {k: len(v) for k, v in waiting.items()}
            while counts:
                taken, fill = fullest(counts, capacity)
                if gap := capacity - fill:
                    # Every other piece is longer than the gap, or it would have been taken.
                    longest = max((k for k, n in counts.items() if n > taken.get(k, 0)), default=0)
                    if cut and longest:
                        doc_id, start, total, ids = waiting[longest].pop()
                        counts[longest] -= 1
                        if not counts[longest]:
                            del counts[longest], waiting[longest]
                        for length, piece in ((longest - gap, (doc_id, start + gap, total, ids[4 * gap :])), (gap, (doc_id, start, total, ids[: 4 * gap]))):
                            waiting.setdefault(length, []).append(piece)
                            counts[length] = counts.get(length, 0) + 1
                        count += 1
                        taken[gap] = taken.get(gap, 0) + 1
                    elif not last:
                        break
                for _ in range(min(counts[k] // n for k, n in taken.items())):
                    offset = 0
                    for length, n in taken.items():
                        for _ in range(n):
                            doc_id, start, total, ids = waiting[length].pop()
                            yield doc_id, start, length, total, sequence, offset, ids
                            offset += length
                            counts[length] -= 1
                            count -= 1
                    sequence += 1
                for length in taken:
                    if not counts[length]:
                        del counts[length], waiting[length]

        def rows_of(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if n == "ids" else pa.int64()) for n, x in zip(names, zip(*pieces, strict=True), strict=True)], names)

        for batch in batches:
            ids, at = encode_with_end(batch.column("text"), tokenizer, end_id)
            data, pieces = ids.astype("<u4").tobytes(), []
            for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                total = end - begin
                rest = total % capacity
                for start in range(0, total - rest, capacity):
                    pieces.append((doc_id, start, capacity, total, sequence, 0, data[4 * (begin + start) : 4 * (begin + start + capacity)]))
                    sequence += 1
                if rest:
                    waiting.setdefault(rest, []).append((doc_id, total - rest, total, data[4 * (end - rest) : 4 * end]))
                    count += 1
            if count >= WAITING:
                pieces += filled(False)
                if count >= WAITING:  # lengths that don't fill a sequence together
                    pieces += filled(True)
            if pieces:
                yield rows_of(pieces)
        if pieces := list(filled(True, last=True)):
            for at in range(0, len(pieces), 4096):
                yield rows_of(pieces[at : at + 4096])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(place, schema)
