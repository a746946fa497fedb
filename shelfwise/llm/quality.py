"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded, gated attention weighs the passages of
a document against each other, and the weighted sum is scored.  Only documents are labelled; which
passages matter is learned with them.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from shelfwise.llm.batches import annotate, utf8_buffer

PASSAGE_BYTES = 512
TRAIN_DOCS = 8_000
"""Most labelled documents that a model is fitted on; every document is scored."""
HIDDEN, STEPS, STEP_DOCS = 16, 400, 512

# Kinds of bytes: white space, line feed, lower-case, capital, digit, beyond ASCII, full stop,
# comma, exclamation mark, bar, other symbols, other.
_KINDS = np.full(256, 11)
for _kind, _bytes in enumerate((b" \t\r", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789",
                                bytes(range(128, 256)), b".", b",;:", b"!?", b"|", b"#$%&*@^~<>{}[]\\/=+_`")):
    _KINDS[list(_bytes)] = _kind
_FEATURES = 12 + 5


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that describe every passage, and how many passages each text has (one at least)."""
    raw, offsets = utf8_buffer(texts)
    sizes = np.diff(offsets)
    many = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(many) - many
    starts = np.repeat(offsets[:-1], many) + (np.arange(many.sum()) - np.repeat(first, many)) * PASSAGE_BYTES
    ends = np.minimum(starts + PASSAGE_BYTES, np.repeat(offsets[1:], many))
    length = ends - starts
    passage = np.repeat(np.arange(len(starts)), length)
    kinds = _KINDS[raw]
    out = np.zeros((len(starts), _FEATURES), np.float32)
    out[:, :12] = np.bincount(passage * 12 + kinds, minlength=12 * len(starts)).reshape(-1, 12)
    out[:, :12] /= np.maximum(length, 1)[:, None]
    # Words: how long, how often one follows itself, how many differ, how many are seen in capitals.
    word = kinds > 1
    edge = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    begin, stop = edge[::2], edge[1::2]
    if len(begin):
        padded = np.concatenate([raw, np.zeros(8, np.uint8)])
        block = np.ndarray((len(raw) + 1,), "<u8", padded, strides=(1,))[begin]
        size = stop - begin
        mask = np.where(size >= 8, ~np.uint64(0), (np.uint64(1) << (np.minimum(size, 7) * 8).astype(np.uint64)) - np.uint64(1))
        key = ((block & mask) * np.uint64(0x9E3779B97F4A7C15) + size.astype(np.uint64)) >> np.uint64(24)
        at = passage[begin]
        words = np.maximum(np.bincount(at, minlength=len(starts)), 1)
        out[:, 12] = np.bincount(at, size, len(starts)) / words / 10
        again = (key[1:] == key[:-1]) & (at[1:] == at[:-1])
        out[:, 13] = np.bincount(at[1:][again], minlength=len(starts)) / words
        seen = np.unique((at.astype(np.uint64) << np.uint64(40)) | key)
        out[:, 14] = np.bincount((seen >> np.uint64(40)).astype(np.int64), minlength=len(starts)) / words
        out[:, 15] = np.bincount(at, kinds[stop - 1] > 7, len(starts)) / words
    out[:, 16] = np.log1p(length) / 6
    return out, many


@dataclass
class Attention:
    """Weights of the encoder, the gated attention and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, passages: np.ndarray, many: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (passages - self.mean) / self.scale, many)["score"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, many: np.ndarray) -> dict[str, np.ndarray]:
    first, bag = np.cumsum(many) - many, np.repeat(np.arange(len(many)), many)
    hidden = np.tanh(x @ w["encode"] + w["shift"])
    view, gate = np.tanh(hidden @ w["view"]), _sigmoid(hidden @ w["gate"])
    raw = (view * gate) @ w["attend"]
    share = np.exp(raw - np.maximum.reduceat(raw, first)[bag])
    share /= np.add.reduceat(share, first)[bag]
    whole = np.add.reduceat(hidden * share[:, None], first)
    return {"bag": bag, "first": first, "hidden": hidden, "view": view, "gate": gate, "share": share,
            "whole": whole, "score": _sigmoid(whole @ w["out"] + w["bias"])}


def fit(passages: np.ndarray, many: np.ndarray, labels: np.ndarray, seed: int = 5) -> Attention:
    """Fit to labelled bags, in any order, by stochastic gradient descent (Adam) on the log loss."""
    rng = np.random.default_rng(seed)
    mean, scale = passages.mean(0), passages.std(0) + 1e-3
    x, size = (passages - mean) / scale, passages.shape[1]
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(passages.dtype)
    labels = labels.astype(passages.dtype)
    share = np.clip(labels.mean(), 0.01, 0.99)
    w = {"encode": draw(size, HIDDEN), "shift": np.zeros(HIDDEN, passages.dtype), "view": draw(HIDDEN, HIDDEN),
         "gate": draw(HIDDEN, HIDDEN), "attend": draw(HIDDEN), "out": draw(HIDDEN) * 0.1,
         "bias": np.array(np.log(share / (1 - share)), passages.dtype)}
    speed, power = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    ends, everything, truth = np.cumsum(many), (x, many), labels
    for step in range(1, STEPS + 1):
        at = step * STEP_DOCS % max(1, len(truth) - STEP_DOCS + 1)
        labels, many = truth[at:at + STEP_DOCS], everything[1][at:at + STEP_DOCS]
        x = everything[0][ends[at] - many[0]:ends[at + len(many) - 1]]
        f = _forward(w, x, many)
        bag, share = f["bag"], f["share"]
        miss = (f["score"] - labels) / len(labels)
        d_whole = miss[:, None] * w["out"]
        d_share = (f["hidden"] * d_whole[bag]).sum(1)
        d_raw = share * (d_share - np.add.reduceat(share * d_share, f["first"])[bag])
        d_both = d_raw[:, None] * w["attend"]
        d_view = d_both * f["gate"] * (1 - f["view"] ** 2)
        d_gate = d_both * f["view"] * f["gate"] * (1 - f["gate"])
        d_hidden = share[:, None] * d_whole[bag] + d_view @ w["view"].T + d_gate @ w["gate"].T
        d_hidden *= 1 - f["hidden"] ** 2
        slope = {"encode": x.T @ d_hidden, "shift": d_hidden.sum(0), "view": f["hidden"].T @ d_view,
                 "gate": f["hidden"].T @ d_gate, "attend": (f["view"] * f["gate"]).T @ d_raw,
                 "out": f["whole"].T @ miss, "bias": miss.sum()}
        for k in w:
            g = slope[k] + 1e-4 * w[k] * (k != "bias")
            speed[k] = 0.9 * speed[k] + 0.1 * g
            power[k] = 0.99 * power[k] + 0.01 * g * g
            w[k] = w[k] - 0.03 * speed[k] / (1 - 0.9 ** step) / (np.sqrt(power[k] / (1 - 0.99 ** step)) + 1e-8)
    return Attention(mean, scale, w)


def train_quality(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text",
                  label: str = "quality", most: int = TRAIN_DOCS) -> Attention | float:
    """A model for ``label`` (0 or 1) from up to ``most`` labelled documents, picked by hash.

    Passages are described on the executors; their numbers, not the texts, come to the driver.
    Rows without an id, a label or a matching document teach nothing.  With fewer than two kinds
    of label there is nothing to tell apart, and the result is one score for all.
    """
    picked = (labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(most))
    known = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id")
    pack = lambda texts: [p.astype("<f4").tobytes() for p in np.split(*(lambda x, n: (x, np.cumsum(n)[:-1]))(*encode(texts)))]
    rows = annotate(known, "text", ["id", "label"], "passages", T.BinaryType(), pack).collect()
    # In an order that has nothing to do with the rows' contents, the same for every run.
    rows.sort(key=lambda r: (crc32(repr(r.id).encode()), r.label, bytes(r.passages)))
    truth = np.array([r.label for r in rows], np.float64)
    if len(set(truth)) < 2:
        return float((truth.sum() + 1) / (len(truth) + 2))
    bags = [np.frombuffer(r.passages, "<f4").reshape(-1, _FEATURES) for r in rows]
    return fit(np.concatenate(bags), np.array([len(b) for b in bags]), truth)


def score_quality(docs: DataFrame, model: Attention | float, keep: list[str], name: str, text: str = "text") -> DataFrame:
    """``keep`` columns plus ``name``, the probability that a document is of good quality.

    The whole text counts.  Null and empty texts are one empty passage and get its score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        if isinstance(shared.value, float):
            return pa.array(np.full(len(texts), shared.value))
        return pa.array(shared.value.score(*encode(texts)).astype(np.float64))

    return annotate(docs, text, keep, name, T.DoubleType(), score)
