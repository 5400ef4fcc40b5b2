"""Sentence-piece ids of whole texts and back, by a table of each prefix's last piece.

Byte-pair merging never looks past a place that it won't merge over. So the
ids of a text's beginning are a beginning of the text's ids, and two pieces
may stand side by side exactly if merging the two alone leaves them whole.
Hence each beginning of a word has one last piece: the piece that ends there
and fits the last piece of what comes before it. One pass over all pieces that
an automaton finds fills a table of them, and the ids are read off backwards.
The work grows with the length of a word, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .common import short_batches, with_text_columns
from .tokens import TextEncoder
from .words import text_bytes

KEPT_PAIRS = 2_000_000
NEVER = float("inf")


class PieceTexts(TextEncoder):
    """Ids of texts by a sentence-piece BPE model, equal to the library's, and the texts of ids.

    ``▁`` stands for a space; one more stands before a text. Pieces may hold
    ``▁`` only in front, as in any vocabulary that was split at white space.
    A character outside the vocabulary becomes an id for each UTF-8 byte.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        self.text = {i: model.id_to_piece(i) for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.piece = {piece: i for i, piece in self.text.items()}
        if any("▁" in piece.lstrip("▁") for piece in self.piece) or not all(c in self.piece for piece in self.piece for c in piece):
            raise ValueError("pieces must be made of known characters and not reach over white space")
        if "".join(model.encode(" x  y ", out_type=str)) != "▁▁x▁▁y▁":
            raise ValueError("the model must keep white space and put one space before a text")
        self.score = {i: -model.get_score(i) for i in self.text}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        self.steps: dict[int, list[tuple[float, str, str]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        # White space that no piece holds stands alone.
        self.lone = [c for c in b"\t\n\v\f\r" if not any(chr(c) in piece for piece in self.piece)]
        self.spaced = True
        self.forget()
        parts = [b"" if model.is_control(i) else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else self.text[i].replace("▁", " ").encode() if i in self.text else model.decode([i]).encode() for i in every]
        self.letters = np.frombuffer(b"".join(parts), np.uint8)
        self.letters_end = np.cumsum([len(p) for p in parts])
        self.led = np.array([self.text.get(i, "").startswith("▁") for i in every])

    @cached_property
    def automaton(self):
        """Finds all pieces in a text, made when the first text is encoded."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for piece, i in self.piece.items():
            if self.merges(i)[-1][1] == piece:  # pieces that merging never makes can't occur
                automaton.add_word(piece, (i, len(piece)))
        automaton.make_automaton()
        return automaton

    def merges(self, piece: int) -> list[tuple[float, str, str]]:
        """How merging builds a piece: before each merge, its score with the first and the last symbol."""
        if piece not in self.steps:
            symbols, steps = [*self.text[piece]], []
            while len(symbols) > 1:
                best, at = min((self.score.get(self.piece.get(a + b), NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
                if best == NEVER:
                    break
                steps.append((best, symbols[0], symbols[-1]))
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            self.steps[piece] = [*steps, (NEVER, symbols[0], symbols[-1])]
        return self.steps[piece]

    def fit(self, left: int, right: int) -> bool:
        """True if merging leaves two neighbouring pieces as they are.

        Both are built merge by merge, the better score first and of equal
        ones the left. They don't fit if a merge over their border comes first.
        """
        a, b = iter(self.merges(left)), iter(self.merges(right))
        (next_a, _, end), (next_b, begin, _) = next(a), next(b)
        while True:
            over = self.score.get(self.piece.get(end + begin), NEVER)
            if over < next_a and over <= next_b:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                next_a, _, end = next(a)
            else:
                next_b, begin, _ = next(b)

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word, in which ``▁`` stands for a space."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        fits = self.fits
        for end, found in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - found[1]]
                if before is not None:  # None: the word's start, or a character outside the vocabulary
                    pair = before[0], found[0]
                    fitting = fits.get(pair)
                    if fitting is None:
                        fitting = fits[pair] = self.fit(*pair)
                    if not fitting:
                        continue
                last[end + 1] = found
        ids, end = [], len(word)
        while end:
            if (piece := last[end]) is None:
                ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                end -= 1
            else:
                ids.append(piece[0])
                end -= piece[1]
        return ids[::-1]

    def ids_of(self, words: list[str]) -> list[list[int]]:
        if len(self.fits) > KEPT_PAIRS:
            self.fits.clear()
        return [self.word_ids(w.replace(" ", "▁")) for w in words]

    def units(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = text_bytes(column)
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
        return data, offsets, starts, np.append(starts[1:], len(data))

    def whole(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        return []

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        ids, at = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        at = at - at[0]
        sizes = np.diff(self.letters_end, prepend=0)[ids]
        ends = np.cumsum(sizes)
        data = self.letters[np.repeat(self.letters_end[ids] - ends, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.append(0, ends)[at]
        filled = np.diff(bounds) > 0
        first = np.searchsorted(ends, bounds[:-1][filled], "right")  # the first id of each text that has letters
        dropped = bounds[:-1][filled][self.led[ids[first]]]
        data = np.delete(data, dropped)
        bounds = bounds - np.searchsorted(dropped, bounds)
        texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # stray bytes
            texts = pa.array([self.model.decode(x) if x else "" for x in column.to_pylist()], pa.large_string())
        return texts


@lru_cache(maxsize=2)
def pieces(path: str) -> PieceTexts:
    """One table per file and worker."""
    return PieceTexts(path)


def encode_pieces(documents: DataFrame, model: str, end: bool = True) -> DataFrame:
    """``documents`` with ``ids`` in place of ``text``: the ids of the whole text, and the model's end id.

    A null text counts as empty. A column ``ids`` of ``documents`` is replaced.
    """

    def encode(text: pa.Array) -> list[pa.Array]:
        own = pieces(model)
        ids, at = own.encode(text)
        if end:
            ids, at = np.insert(ids, at[1:], own.model.eos_id()), at + np.arange(len(at))
        return [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))]

    return with_text_columns(documents, encode, "ids array<int>", keep_text=False)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``text``, the text of its ``ids`` as the library decodes them; empty for null ids.

    A column ``text`` of ``encoded`` is replaced. White space comes back as
    it was, and ``▁`` as a space.
    """
    short_batches(encoded.sparkSession)
    encoded = encoded.drop("text")
    names = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("ids"), pa.scalar([], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces(model).decode(ids).cast(pa.string())], [*names, "text"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))
