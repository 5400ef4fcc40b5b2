"""Token ids of whole texts by a public tokenizer file, encoded once per distinct word.

Byte-pair tokenizers split a text before they merge, and they always split at
white space. So a text's ids are the ids of its white-space separated words,
one after the other. Each worker keeps the ids of the words it has met and
lays them out in numpy, many times faster than to encode each text as a whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .words import CODES, SPACE, run_hashes, text_bytes, words_of

KEPT_WORDS = 1_000_000
WORDS_JOINED = 64
WIDE = "\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WHITE = "\\t-\\r " + WIDE
# First bytes of the white space characters outside ASCII.
WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Batches of texts to ids, equal to the tokenizer's own ids for each whole text.

    Special strings inside a text get their special ids, which is the
    tokenizer's default; such texts, and those that mix kinds of white space,
    are encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies give white space ids and join one space to the word after it; the others drop it.
        self.spaced = self.tokenizer.normalizer is None
        self.between = "\n" if self.spaced else " | "
        self.between_id = self.tokenizer.encode(self.between, add_special_tokens=False).ids[0]
        self.joins_badly = re.compile(f".[{WHITE}]|^[\\t-\\r{WIDE}]|^ ?$|[|]", re.DOTALL).search
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.mixed_space = re.compile(f"[{WHITE}][{WIDE}]|[{WIDE}][{WHITE}]").search
        self.forget()

    def forget(self) -> None:
        self.number: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(KEPT_WORDS + 1, np.int64)

    def ids_of(self, words: list[str]) -> list[list[int]]:
        """The ids of each word.

        Words are joined in groups and their ids cut at the separator, as the
        library takes longer over many short texts. Words that could merge
        with a separator, and groups that don't come apart again, are encoded
        word by word.
        """
        alone = [i for i, w in enumerate(words) if self.joins_badly(w)]
        joined = sorted(set(range(len(words))) - set(alone))
        groups = [joined[at : at + WORDS_JOINED] for at in range(0, len(joined), WORDS_JOINED)]
        out: list[list[int]] = [[]] * len(words)
        texts = [self.between.join([words[i] for i in group]) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = [*found.ids, self.between_id]
            if ids.count(self.between_id) != len(group):
                alone += group
                continue
            at = 0
            for i in group:
                end = ids.index(self.between_id, at)
                out[i], at = ids[at:end], end + 1
        for i, found in zip(alone, self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False), strict=True):
            out[i] = found.ids
        return out

    def learn(self, hashes: list[int], words: list[str]) -> None:
        """Keep the ids of new words."""
        for at in range(0, len(words), 4096):
            found = self.ids_of(words[at : at + 4096])
            first, begin = len(self.number), self.ends[len(self.number)]
            ends = begin + np.cumsum([len(x) for x in found])
            while ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[begin : ends[-1]] = [i for x in found for i in x]
            self.ends[first + 1 : first + 1 + len(found)] = ends
            self.number.update(zip(hashes[at : at + 4096], range(first, first + len(found)), strict=True))

    def units(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes and text offsets of ``column``, and where the parts that are encoded alone start and end."""
        words = words_of(column)
        data, offsets, starts, ends = words[:4]
        if not self.spaced:
            return data, offsets, starts, ends
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        cut[ends] = True
        begins = cut[starts]  # no white space before the word
        before = starts[~begins] - 1
        cut[before] = True
        cut[before[data[before] != 0x20] + 1] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        return data, offsets, starts, np.append(starts[1:], len(data))

    def whole(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """The texts that can't be put together from their words."""
        found: set[int] = set()
        text = data.tobytes()
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                found.add(int(np.searchsorted(offsets, at, "right")) - 1)
                at = text.find(special, at + 1)
        if self.spaced:
            for i in np.unique(np.searchsorted(offsets, np.flatnonzero(WIDE_SPACE[data]), "right") - 1).tolist():
                if i not in found and self.mixed_space(text[offsets[i] : offsets[i + 1]].decode()):
                    found.add(i)
        return sorted(found)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts of ``column``, and where each text's ids start (one more entry than texts)."""
        data, offsets, starts, ends = self.units(column)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        codes = CODES if self.spaced else np.where(SPACE, np.uint64(0), CODES)
        hashes, first, each = np.unique(run_hashes(data, starts, codes), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        missing = [i for i, h in enumerate(keys) if h not in self.number]
        if len(self.number) + len(missing) > KEPT_WORDS:
            self.forget()
            missing = list(range(len(keys)))
        if len(missing) > KEPT_WORDS:
            half = len(column) // 2
            if half:
                parts = [self.encode(column[:half]), self.encode(column[half:])]
                return np.concatenate([p[0] for p in parts]), np.append(parts[0][1], parts[1][1][1:] + parts[0][1][-1])
            self.ends = np.zeros(len(missing) + 1, np.int64)
        at = first[missing]
        text = data.tobytes()
        self.learn([keys[i] for i in missing], [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        number = np.fromiter(map(self.number.__getitem__, keys), np.int64, len(keys))[each]
        begin, size = self.ends[number], self.ends[number + 1] - self.ends[number]
        done = np.cumsum(size)
        ids = self.ids[np.repeat(begin - done + size, size) + np.arange(done[-1])]
        at = np.append(0, done)[np.searchsorted(starts, offsets)]
        if odd := self.whole(data, offsets):
            parts, sizes = [], np.diff(at)
            last = 0
            for i in odd:
                own = self.tokenizer.encode(text[offsets[i] : offsets[i + 1]].decode(), add_special_tokens=False).ids
                parts += [ids[at[last] : at[i]], np.array(own, np.uint32)]
                sizes[i], last = len(own), i + 1
            ids, at = np.concatenate([*parts, ids[at[last] :]]), np.append(0, np.cumsum(sizes))
        return ids, at


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per file and worker."""
    return TextEncoder(path)


def encode_with_end(column: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``TextEncoder.encode``, with ``end_id`` after each text's ids."""
    ids, at = encoder(path).encode(column)
    return np.insert(ids, at[1:], end_id), at + np.arange(len(at))
