"""Toxic texts found by a bidirectional recurrent network, trained and run in numpy.

A word enters the network as an embedding of the word and one of its first
characters. Gated recurrent units read each window of words in both
directions, attention pools what they say, and the worst window of a text
decides its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import carried, unpacked, with_text_columns
from .words import CODES, LOWER, Words, mixed, run_hashes, text_bytes

WINDOW, STEP = 32, 24
BUCKETS, WIDTH, HIDDEN = 1 << 15, 8, 12  # bucket 0 stands for what a training step hides
HIDDEN_PART = 0.4
STARTS = (3, 4, 5, 6, 7, 8)  # numbers of first characters that are looked up together
MOST_TEXTS, MOST_BYTES = 2000, 20_000
AT_ONCE = 2048

BYTES = np.arange(256)
MARKS = (BYTES < 128) & ~np.isin(BYTES, [*b"'0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"])
SPOKEN_CODES = np.where(MARKS, np.uint64(0), CODES)[LOWER]
THAI = [0xB8, 0xB9]

Model = dict[str, np.ndarray]


def spoken(column: pa.Array) -> Words:
    """Where the words of each text lie, without the marks around them.

    ASCII marks other than the apostrophe end a word. Characters from E2 80 80
    in UTF-8 up to the end of its three-byte range, and Thai ones, each stand
    alone: they are marks, or belong to scripts that put no space between words.
    """
    data, offsets = text_bytes(column)
    alone = np.flatnonzero((data >= 0xE2) & (data < 0xF0) | (data == 0xE0) & np.isin(np.append(data[1:], np.zeros(1, np.uint8))[: len(data)], THAI))
    inside = ~MARKS[data]
    begins = np.zeros(len(data) + 3, bool)
    begins[offsets] = True
    begins[alone] = True
    begins[alone + 3] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | begins[1 : len(data)]
    last[:-1] &= ~inside[1:] | begins[1 : len(data)]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of the texts as buckets (word, then its starts), the number of each word, and the words' texts."""
    words = spoken(column)
    hashes, first, each = np.unique(run_hashes(words.data, words.starts, SPOKEN_CODES), return_index=True, return_inverse=True)
    start, size = words.starts[first], (words.ends - words.starts)[first]
    out = np.empty((len(hashes), 1 + len(STARTS)), np.int64)
    out[:, 0] = hashes % np.uint64(BUCKETS - 1) + np.uint64(1)
    h = np.zeros(len(hashes), np.uint64)
    for k in range(max(STARTS)):
        inside = size > k
        h = mixed(h + np.where(inside, LOWER[words.data[np.where(inside, start + k, 0)]], 0).astype(np.uint64) + np.uint64(1)) if len(h) else h
        if k + 1 in STARTS:
            out[:, 1 + STARTS.index(k + 1)] = h % np.uint64(BUCKETS - 1) + np.uint64(1)
    return out, each, words.text


def windows(text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Word places of every window (-1 after a text's end) and the windows' texts; each word is in one or two."""
    count = np.bincount(text, minlength=n)
    begin = np.cumsum(count) - count
    many = np.maximum(1, -(-(count - (WINDOW - STEP)) // STEP))
    owner = np.repeat(np.arange(n), many)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)) * STEP
    at = place[:, None] + np.arange(WINDOW)
    return np.where(at < count[owner][:, None], begin[owner][:, None] + at, -1), owner


def inputs(model: Model, buckets: np.ndarray) -> np.ndarray:
    """What the network reads of each distinct word, and of no word at the end."""
    x = np.concatenate([model["words"][buckets[:, 0]], model["starts"][buckets[:, 1:]].sum(1)], 1)
    return np.concatenate([x, np.zeros((1, x.shape[1]), x.dtype)])


def squash(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def read(model: Model, side: str, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of one direction, for projected inputs ``x`` of shape (time, windows, 3 * HIDDEN)."""
    u, v = model[f"{side}_gates"], model[f"{side}_new"]
    h, out, steps = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)) if side == "ahead" else reversed(range(len(x))):
        gates = squash(x[t, :, : 2 * HIDDEN] + h @ u)
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[t, :, 2 * HIDDEN :] + (r * h) @ v)
        if keep:
            steps.append((t, h, z, r, new))
        h = h + z * (new - h)
        out[t] = h
    return out, steps


def pooled(model: Model, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of each window, with the attention and the pooled states it comes from."""
    weight = np.where(inside, states @ model["look"], -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pool = np.einsum("tb,tbh->bh", weight, states)
    return pool @ model["out"] + model["bias"][0], weight, pool


def window_scores(model: Model, buckets: np.ndarray, each: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log odds of every window."""
    x = inputs(model, buckets)
    sides = [x @ model[f"{s}_in"] + model[f"{s}_bias"] for s in ("ahead", "back")]
    word = np.append(each, len(x) - 1)
    out = np.empty(len(at), np.float32)
    for i in range(0, len(at), AT_ONCE):
        some = at[i : i + AT_ONCE].T
        which = word[some]
        states = np.concatenate([read(model, s, p[which], False)[0] for s, p in zip(("ahead", "back"), sides, strict=True)], 2)
        out[i : i + AT_ONCE] = pooled(model, states, some >= 0)[0]
    return out


def gradients(model: Model, buckets: np.ndarray, label: np.ndarray, inside: np.ndarray) -> Model:
    """Slopes of the log loss for windows of ``buckets``, of shape (time, windows, kinds)."""
    x = np.concatenate([model["words"][buckets[..., 0]], model["starts"][buckets[..., 1:]].sum(2)], 2) * inside[..., None]
    sides = {s: read(model, s, x @ model[f"{s}_in"] + model[f"{s}_bias"], True) for s in ("ahead", "back")}
    states = np.concatenate([sides["ahead"][0], sides["back"][0]], 2)
    logit, weight, pool = pooled(model, states, inside)
    d = ((squash(logit) - label) / len(label)).astype(np.float32)
    g = {"out": d @ pool, "bias": np.array([d.sum()])}
    dpool = d[:, None] * model["out"]
    dstates = weight[..., None] * dpool
    dlook = weight * (np.einsum("tbh,bh->tb", states, dpool) - (pool * dpool).sum(1))
    g["look"] = np.einsum("tb,tbh->h", dlook, states)
    dstates += dlook[..., None] * model["look"]
    dx = np.zeros_like(x)
    for k, side in enumerate(("ahead", "back")):
        u, v = model[f"{side}_gates"], model[f"{side}_new"]
        gu, gv, dh = np.zeros_like(u), np.zeros_like(v), np.zeros_like(sides[side][0][0])
        dp = np.empty((*x.shape[:2], 3 * HIDDEN), np.float32)
        for t, h, z, r, new in reversed(sides[side][1]):
            dh = dh + dstates[t, :, k * HIDDEN : (k + 1) * HIDDEN]
            dnew = dh * z * (1 - new * new)
            back = dnew @ v.T
            dgates = np.concatenate([dh * (new - h) * z * (1 - z), back * h * r * (1 - r)], 1)
            gv += (r * h).T @ dnew
            gu += h.T @ dgates
            dh = dh * (1 - z) + back * r + dgates @ u.T
            dp[t] = np.concatenate([dgates, dnew], 1)
        g |= {f"{side}_gates": gu, f"{side}_new": gv, f"{side}_bias": dp.sum((0, 1)), f"{side}_in": np.einsum("tbi,tbj->ij", x, dp, optimize=True)}
        dx += dp @ model[f"{side}_in"].T
    dx *= inside[..., None]
    for name, rows, slope in (("words", buckets[..., :1], dx[..., :WIDTH]), ("starts", buckets[..., 1:], dx[..., WIDTH:])):
        flat, n = rows.reshape(-1), rows.shape[-1]
        slope = np.repeat(slope.reshape(-1, WIDTH), n, 0)
        g[name] = np.stack([np.bincount(flat, slope[:, j], BUCKETS) for j in range(WIDTH)], 1)
    return g


def started(buckets: np.ndarray, each: np.ndarray, text: np.ndarray, label: np.ndarray, rng: np.random.Generator) -> tuple[Model, np.ndarray]:
    """An untrained network whose embeddings hold each bucket's log odds in toxic texts, and those of each distinct word."""
    i = 2 * HIDDEN
    model = {"look": rng.normal(0, 0.3, i), "out": rng.normal(0, 0.3, i), "bias": np.zeros(1)}
    for side in ("ahead", "back"):
        model |= {f"{side}_in": rng.normal(0, 0.25, (2 * WIDTH, 3 * HIDDEN)), f"{side}_bias": np.zeros(3 * HIDDEN), f"{side}_gates": rng.normal(0, 0.2, (HIDDEN, 2 * HIDDEN)), f"{side}_new": rng.normal(0, 0.2, (HIDDEN, HIDDEN))}
    total = np.zeros(len(buckets))
    sizes = np.bincount(label, minlength=2)
    for name, kinds in (("words", [0]), ("starts", range(1, 1 + len(STARTS)))):
        table = rng.normal(0, 0.05, (BUCKETS, WIDTH))
        for k in kinds:
            pair = np.unique(text * BUCKETS + buckets[each, k])
            seen = np.stack([np.bincount(pair[label[pair // BUCKETS] == c] % BUCKETS, minlength=BUCKETS) for c in (0, 1)])
            odds = np.log((seen[1] + 0.3) / (sizes[1] + 0.6)) - np.log((seen[0] + 0.3) / (sizes[0] + 0.6))
            odds = np.where(seen.sum(0) > 1, odds, 0)
            here = np.bincount(buckets[:, k], minlength=BUCKETS) > 0
            table[here, 0] = (np.clip(odds, -4, 8) / 4)[here]
            total = np.maximum(total, odds[buckets[:, k]])
        model[name] = table
    return {k: v.astype(np.float32) for k, v in model.items()}, total


def train(texts: list[str], labels: list[int], rounds: int = 4, windows_a_round: int = 16_000, seed: int = 5) -> Model:
    """A network fitted to whole labelled texts.

    Only the worst window of a toxic text has to be toxic. It is first the one with the most telling word,
    and in later rounds the one that the network scores highest. Clean texts give random windows and their worst.
    """
    rng = np.random.default_rng(seed)
    label = np.array(labels)
    buckets, each, text = features(pa.array(texts))
    at, owner = windows(text, len(texts))
    model, odds = started(buckets, each, text, label, rng)
    score = np.append(odds[each], 0.0)[at].max(1)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    step = 0
    for _ in range(rounds):
        order = np.lexsort((score, owner))
        worst = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]
        clean = np.flatnonzero(label[owner] == 0)
        chosen = np.concatenate([worst, rng.choice(clean, min(len(clean), 2 * len(texts)), replace=False)])
        for _ in range(max(1, windows_a_round // len(chosen))):
            rng.shuffle(chosen)
            for i in range(0, len(chosen), 256):
                some = at[chosen[i : i + 256]].T
                step += 1
                # Without some of the inputs it can't learn single words by heart, and reads how words begin.
                shown = buckets[each[some]] * (rng.random((*some.shape, buckets.shape[1])) >= HIDDEN_PART)
                for k, g in gradients(model, shown, label[owner[chosen[i : i + 256]]], some >= 0).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    model[k] -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        score = window_scores(model, buckets, each, at)
    top = np.full(len(texts), -np.inf)
    np.maximum.at(top, owner, score)
    # The odds of a text follow from those of its worst window.
    slope, shift = 1.0, 0.0
    for _ in range(200):
        off = squash(slope * top + shift) - label
        slope, shift = max(slope - 0.02 * (off * top).mean(), 0.1), shift - 0.2 * off.mean()
    return model | {"text": np.array([slope, shift])}


def text_scores(model: Model, column: pa.Array) -> np.ndarray:
    """The probability that each text is toxic, from all its windows; that of a text without words is 0."""
    buckets, each, text = features(column)
    out = np.zeros(len(column))
    if len(each):
        at, owner = windows(text, len(column))
        top = np.full(len(column), -np.inf)
        np.maximum.at(top, owner, window_scores(model, buckets, each, at))
        out = np.where(np.bincount(text, minlength=len(column)) > 0, squash(model["text"][0] * top + model["text"][1]), 0.0)
    return out


def fit(documents: DataFrame, labels: DataFrame, most: int = MOST_TEXTS) -> Model | float:
    """Train on up to ``most`` texts of each label, picked by a hash, of at most ``MOST_BYTES`` bytes.

    With labels of one kind only, it gives that label; without any, 0.5.
    """
    picked = [labels.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for c, n in ((0, 2 * most), (1, most))]
    picked = F.broadcast(picked[0].union(picked[1]))  # 3 * most rows of two numbers
    rows = documents.where(F.octet_length("text").between(1, MOST_BYTES)).join(picked, "doc_id").select("doc_id", "text", "label")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("doc_id", "text", "label")), strict=True)]
        found.sort()
        kinds = {r[2] for r in found}
        model = train([r[1] for r in found], [r[2] for r in found]) if len(kinds) == 2 else {"only": np.array([*kinds, 0.5][:1], float)}
        np.savez(out := BytesIO(), **model)
        yield pa.RecordBatch.from_pydict({"model": [out.getvalue()]})

    # The sample is bounded, so one task can learn from it and leave the Spark driver's memory alone.
    learnt = rows.repartition(1).mapInArrow(learn, "model binary").collect()
    model = dict(np.load(BytesIO(learnt[0]["model"]))) if learnt else {"only": np.array([0.5])}
    return float(model["only"][0]) if "only" in model else model


def score(documents: DataFrame, labels: DataFrame, keep_text: bool = False) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) of every row; text only with ``keep_text``.

    ``labels`` has one row per doc_id with ``label`` 0 or 1, for the documents to learn from.
    """
    model = fit(documents.selectExpr("cast(doc_id as long) doc_id", "text"), labels)
    judge = (lambda text: [pa.array(np.full(len(text), model))]) if isinstance(model, float) else (lambda text: [pa.array(text_scores(model, text))])
    return with_text_columns(documents, judge, "toxicity double", keep_text)


def harmless(documents: DataFrame, labels: DataFrame, below: float) -> DataFrame:
    """The rows of ``documents`` whose toxicity is lower than ``below``, in the same columns."""
    used = ["doc_id", "text"]
    scored = score(carried(documents, used), labels, keep_text=True).where(F.col("toxicity") < below)
    return scored.select(*unpacked(scored, used, documents.columns))
