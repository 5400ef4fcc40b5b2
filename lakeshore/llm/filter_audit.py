"""What each of several document filters removes, in every order that they could be applied in.

A filter's worth depends on what ran before it. Each document is read once,
which gives the set of filters that it fails. All orders then follow from how
many documents fail each set, so neither texts nor documents are read again.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, with_text_columns
from .words import BYTES_AT_ONCE, WORD_CODES, run_hashes, text_bytes

FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
SHORT_WORD = 64

# The transducer's state is whether it is inside a word. Both tables are indexed by 256 * state + byte. An output
# holds two counts, one in each half: words begun and code points, or capitals and symbols.
_BYTE = np.arange(512) % 256
_SPACE = np.isin(_BYTE, [0x20, *range(0x09, 0x0E)])
_BEGINS = ~_SPACE & (np.arange(512) < 256)
_WORDS_AND_POINTS = (_BEGINS.astype(np.int64) << 32) + ((_BYTE & 0xC0) != 0x80)
_CAPITALS_AND_SYMBOLS = (((_BYTE >= 0x41) & (_BYTE <= 0x5A)).astype(np.int64) << 32) + np.isin(_BYTE, [*SYMBOLS])
_STATE = np.where(_SPACE[:256], 0, 256).astype(np.int16)
# The first n bytes of eight, as a number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _per_text(outputs: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of both halves of ``outputs`` for each text."""
    full = np.diff(offsets) > 0
    sums = np.zeros(len(full), np.int64)
    if full.any():
        sums[full] = np.add.reduceat(outputs, offsets[:-1][full])
    return sums >> 32, sums & 0xFFFFFFFF


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """True where the ``size`` bytes from ``a`` and from ``b`` are equal. ``data`` has eight spare bytes at its end."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    same = np.ones(len(a), bool)
    left = np.flatnonzero(size <= SHORT_WORD)
    for at in range(0, SHORT_WORD, 8):
        left = left[size[left] > at]
        if not len(left):
            break
        kept = _FIRST_BYTES[np.minimum(size[left] - at, 8)]
        equal = (eights[a[left] + at] ^ eights[b[left] + at]) & kept == 0
        same[left[~equal]] = False
        left = left[equal]
    for i in np.flatnonzero(size > SHORT_WORD).tolist():
        same[i] = np.array_equal(data[a[i] : a[i] + size[i]], data[b[i] : b[i] + size[i]])
    return same


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, texts: int, hashes: np.ndarray | None = None) -> np.ndarray:
    """The number of different words in each text.

    All spans go into one open hash table at once. A span that finds its slot
    taken is compared with the holder byte by byte: it ends there if they are
    the same word of the same text, and else tries the next slot.
    """
    if not len(starts):
        return np.zeros(texts, np.int64)
    if hashes is None:
        hashes = run_hashes(data, starts, WORD_CODES)
    data = np.append(data, np.zeros(8, np.uint8))
    last = (1 << int(2 * len(starts)).bit_length()) - 1
    slot = ((hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) >> np.uint64(7)).astype(np.int64) & last
    size = ends - starts
    table = np.full(last + 1, -1, np.int64)
    found = np.zeros(texts, np.int64)
    waiting = np.arange(len(starts))
    while len(waiting):
        at = slot[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        holder = table[at]
        new = holder == waiting
        found += np.bincount(text[waiting[new]], minlength=texts)
        maybe = np.flatnonzero(~new & (text[holder] == text[waiting]) & (size[holder] == size[waiting]))
        done = new
        done[maybe] = _same_bytes(data, starts[holder[maybe]], starts[waiting[maybe]], size[waiting[maybe]])
        waiting = waiting[~done]
        slot[waiting] = slot[waiting] + 1 & last
    return found


def text_counts(column: pa.Array) -> list[pa.Array]:
    """Of each text: words, different words, code points, capitals A-Z and symbols.

    A pass takes several times the memory of its texts, so long ones get a pass of their own.
    """
    data, offsets = text_bytes(column)
    counts, at = [np.zeros((5, 0), np.int64)], 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BYTES_AT_ONCE, "right")) - 1)
        counts.append(_counted(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]))
        at = to
    return [pa.array(x) for x in np.hstack(counts)]


def _counted(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The five counts of ``text_counts`` for texts that start at ``offsets``."""
    state = np.zeros(len(data), np.int16)
    state[1:] = _STATE[data[:-1]]
    state[offsets[:-1][np.diff(offsets) > 0]] = 0
    state += data
    words, points = _per_text(_WORDS_AND_POINTS[state], offsets)
    capitals, symbols = _per_text(_CAPITALS_AND_SYMBOLS[state], offsets)
    starts = np.flatnonzero(_BEGINS[state])
    space = np.append(np.flatnonzero(_SPACE[data]), len(data))
    text = np.repeat(np.arange(len(words)), words)
    ends = np.minimum(space[np.searchsorted(space, starts)], offsets[text + 1])
    return np.stack([words, distinct_words(data, starts, ends, text, len(words)), points, capitals, symbols])


def failed_filters(documents: DataFrame) -> DataFrame:
    """``documents`` without text, with ``failed``: a bit for each filter that a whole text fails, A the lowest.

    A: under 100 words. B: under four fifths of the words are different.
    C: over a tenth of the code points are capitals A-Z. D: holds one of
    ``#$%&*|``. E: another row with a smaller doc_id has the same text. A null
    text is empty. A null doc_id is neither smaller nor larger than another.
    """
    names = [n for n in documents.columns if n not in ("text", "failed")]
    keyed = documents.select("doc_id", F.struct(*names).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    counted = with_text_columns(keyed.withColumn("same", F.unhex(F.sha2("text", 256))), text_counts, "words long, different long, points long, capitals long, symbols long", keep_text=False)
    fails = [F.col("words") < 100, 100 * F.col("different") < 80 * F.col("words"), 100 * F.col("capitals") > 10 * F.col("points"), F.col("symbols") > 0]
    bits = sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))
    rows = stored(counted.select("doc_id", "same", "row", bits.alias("bits")), "filters")
    # Matching on both columns spreads the copies of one text, however many, over all tasks.
    first = rows.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(0))
    rows = rows.join(first, ["same", "doc_id"], "left")
    copied = F.coalesce("first", F.col("doc_id").isNotNull().cast("int") * (1 << 4))
    return rows.select("row.*", (F.col("bits") + copied).alias("failed"))


def audit(rows: DataFrame) -> DataFrame:
    """The effect of every filter at every step of every order, for each ``part`` of ``rows``.

    ``rows`` has the columns part, failed (see ``failed_filters``), good and
    toxic (boolean). Returns part, filter_order, step (from 1) and the numbers
    of rows kept after the step, removed in it, redundant (failing its filter,
    removed earlier), unique_fails (failing no other filter), good_lost and
    toxic_lost (removed in it), and shapley: those that its filter removes,
    summed over all orders. Rows whose ``good`` or ``toxic`` is null count as false.
    """
    cells = rows.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    # What a filter does at a step depends only on which filters ran before it, in whatever order.
    cases = [(own, before) for own in bit.values() for before in range(1 << len(FILTERS)) if not before & own]
    case = F.explode(F.array(*(F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in cases)))
    cells = cells.withColumn("case", case).select("*", "case.*")
    fails, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition, of: str = "n"):
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    effects = cells.groupBy("part", "own", "before").agg(
        total(~fails & ~earlier).alias("kept"),
        total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~earlier, "good").alias("good_lost"),
        total(fails & ~earlier, "toxic").alias("toxic_lost"),
    )
    steps = [("".join(order), i + 1, bit[name], sum(bit[x] for x in order[:i])) for order in permutations(FILTERS) for i, name in enumerate(order)]
    orders = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    results = effects.join(F.broadcast(orders), ["own", "before"])
    shapley = results.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return results.join(shapley, ["part", "own"]).select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
