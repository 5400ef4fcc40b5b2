"""Token counts by a sentence-piece BPE vocabulary, from merges on whole arrays of words.

The distinct words of a batch lie in one flat array of symbols. In each round
every word applies its best-ranked pair at once; a word without such a pair
is done, and its symbols are counted.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .common import with_text_columns
from .words import CODES, run_hashes, text_bytes

KEPT_WORDS = 1_000_000
LONG_WORD = 256
NONE = np.int64(1) << 40


class PieceCounter:
    """Counts the tokens of texts as the library does, without begin or end tokens.

    ``▁`` stands for a space; one more stands before a text. Pieces must hold
    ``▁`` only in front, as in any vocabulary that was split at white space.
    Characters outside the vocabulary count a token for each UTF-8 byte.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        number = {}
        for i in range(model.vocab_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
                number[model.id_to_piece(i)] = i
        if any("▁" in piece.lstrip("▁") or len(piece) > piece.count("▁") > 1 for piece in number):
            raise ValueError("the vocabulary has pieces that reach over white space")
        if "".join(model.encode(" x  y ", out_type=str)) != "▁▁x▁▁y▁":
            raise ValueError("the model must keep white space and put one space before a text")
        self.number = number
        # White space that no piece holds stands alone.
        self.lone = [c for c in b"\t\n\v\f\r" if not any(chr(c) in piece for piece in number)]
        scores = {i: model.get_score(i) for i in number.values()}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = {}
        for piece, i in number.items():
            for cut in range(1, len(piece)):
                if (a := number.get(piece[:cut])) is not None and (b := number.get(piece[cut:])) is not None:
                    pairs[a << 32 | b] = (ranks[scores[i]], i)
        keys = sorted(pairs)
        self.pairs = pairs
        self.keys = np.array([*keys, np.iinfo(np.int64).max])
        self.ranks = np.array([*(pairs[k][0] for k in keys), NONE])
        self.made = np.array([*(pairs[k][1] for k in keys), -1])
        self.known: dict[int, int] = {}

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; a negative symbol joins with nothing."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NONE), self.made[at]

    def symbols(self, word: str) -> list[int]:
        """A piece id for each character, or minus its number of bytes."""
        return [self.number.get(c, -len(c.encode())) for c in word]

    def count_long(self, word: str) -> int:
        """The same merges for one long word, over a heap of pairs."""
        symbols: list[int | None] = [*self.symbols(word)]
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(symbols) and symbols[i] >= 0 and symbols[j] >= 0 and (pair := self.pairs.get(symbols[i] << 32 | symbols[j])):
                heapq.heappush(heap, (pair[0], i, symbols[i], symbols[j]))

        for i in range(len(symbols) - 1):
            offer(i)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
                continue
            symbols[i], symbols[j] = self.pairs[a << 32 | b][1], None
            after[i] = after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return sum(1 if s >= 0 else -s for s in symbols if s is not None)

    def count_words(self, words: list[str]) -> np.ndarray:
        """The tokens of each word; in each round all words merge their best pair."""
        out = np.zeros(len(words), np.int64)
        for i, w in enumerate(words):
            if len(w) > LONG_WORD:
                out[i] = self.count_long(w)
        rows = [i for i, w in enumerate(words) if 0 < len(w) <= LONG_WORD]
        if not rows:
            return out
        joined = "".join([words[i] for i in rows])
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        chars, each = np.unique(points, return_inverse=True)
        symbol = np.array(self.symbols("".join(map(chr, chars))), np.int64)[each]
        word = np.repeat(np.array(rows), [len(words[i]) for i in rows])
        rank, made = self.look_up(symbol[:-1], symbol[1:])
        rank, made = np.append(np.where(word[:-1] == word[1:], rank, NONE), NONE), np.append(made, -1)
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank << 22 | np.arange(len(rank)) - np.repeat(starts, np.diff(starts, append=len(rank))), starts)
            going = best >> 22 < NONE
            ended = ~np.repeat(going, np.diff(starts, append=len(rank)))
            out += np.bincount(word[ended], np.where(symbol[ended] >= 0, 1, -symbol[ended]), len(out)).astype(np.int64)
            at = (starts + (best & (1 << 22) - 1))[going]
            symbol[at] = made[at]
            keep = ~ended
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            at = place[at]
            symbol, word, rank, made = symbol[keep], word[keep], rank[keep], made[keep]
            for i in (at, at[at > 0] - 1):
                j = np.minimum(i + 1, len(symbol) - 1)
                found, piece = self.look_up(symbol[i], symbol[j])
                rank[i], made[i] = np.where((i < j) & (word[i] == word[j]), found, NONE), piece
        return out

    def count(self, column: pa.Array) -> np.ndarray:
        """The tokens of each text; none for a null or empty one."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(len(column), np.int64)
        if "▁".encode() in data.tobytes():  # the model reads it as a space
            data, offsets = text_bytes(pc.replace_substring(column, "▁", " "))
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 0x20)
        offsets = offsets + np.append(0, np.cumsum(full))
        space, lone = data == 0x20, np.isin(data, self.lone)
        cut = lone.copy()
        cut[1:] |= lone[:-1] | space[1:] & ~space[:-1]
        cut[offsets[:-1][full]] = True
        starts = np.flatnonzero(cut)
        hashes, first, each = np.unique(run_hashes(data, starts, CODES), return_index=True, return_inverse=True)
        keys, text, ends = hashes.tolist(), data.tobytes(), np.append(starts[1:], len(data))
        missing = [i for i, h in enumerate(keys) if h not in self.known]
        if len(self.known) + len(missing) > KEPT_WORDS:
            self.known.clear()
            missing = list(range(len(keys)))
        at = first[missing]
        words = [text[a:b].decode().replace(" ", "▁") for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
        self.known.update(zip([keys[i] for i in missing], self.count_words(words).tolist(), strict=True))
        sizes = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[each]
        return np.diff(np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    """One counter per file and worker."""
    return PieceCounter(path)


def count_tokens(documents: DataFrame, model: str) -> DataFrame:
    """``documents`` without text, with n_bytes (UTF-8) and n_tokens of the whole text; 0 for a null text."""
    return with_text_columns(documents, lambda text: [pa.array(np.diff(text_bytes(text)[1])), pa.array(counter(model).count(text))], "n_bytes long, n_tokens long", keep_text=False)
