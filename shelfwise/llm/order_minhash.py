"""Document fingerprints that notice moved text: MinHash over pieces of text in their order.

A text's pieces are its runs of ``PIECE`` characters, numbered where they repeat.  Each of ``PARTS``
random orders picks the two least pieces; these are put back into the order of the text and hashed
together.  Two texts agree in a part if they share both pieces in the same order, so, unlike with
plain MinHash, moving text about lowers the likeness as edits do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from shelfwise.llm.batches import text_slices

PIECE, PARTS = 16, 48
SLICE_CHARS = 1 << 17
"""Characters handled at once, so that all steps stay in the processor's cache; a longer text is a slice of its own."""
_FEW = 12
_TURNS = np.random.default_rng(11).integers(0, 1 << 32, PARTS, np.uint64).astype(np.uint32) | np.uint32(1)
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


_ROOMS: dict[str, np.ndarray] = {}


def _room(name: str, size: int, kind: type) -> np.ndarray:
    """Memory that is used again for each slice, as getting it anew takes longer than the work in it."""
    if name not in _ROOMS or len(_ROOMS[name]) < size:
        _ROOMS[name] = np.zeros(size, kind)
    return _ROOMS[name][:size]


def _stirred(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _MIX
    return x ^ x >> np.uint64(29)


def _pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pieces of all texts, and each text's number of pieces; a short text is one piece."""
    padded = [t + "\0" * (PIECE - len(t)) if 0 < len(t) < PIECE else t for t in texts]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) for t in padded])
    hashes, reach = (points.astype(np.uint64) + np.uint64(1)) * _MIX, 1
    while reach < PIECE:  # twice as long with each step
        hashes = _stirred(hashes[:-reach] * _STEP + hashes[reach:]) if len(hashes) > reach else hashes[:0]
        reach *= 2
    many = np.maximum(sizes - PIECE + 1, 0)
    first = np.cumsum(sizes) - sizes
    keep = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(many.sum())
    return hashes[keep], many


def _numbered(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes in which the second, third, ... occurrence of a piece in its text is a piece of its own."""
    own = hashes ^ (owner.astype(np.uint64) * _STEP)
    slot, here = (own * _MIX >> np.uint64(44)).astype(np.int64), np.arange(len(own), dtype=np.int32)
    # Of pieces that share a slot, the last one stays in it; the others give the slot away.
    last = _room("last", 1 << 20, np.int32)
    last[slot] = here
    shared = np.sort(slot[last[slot] != here])
    if not len(shared):
        return hashes
    crowded = _room("crowded", 1 << 20, np.bool_)
    crowded[shared] = True
    again = np.flatnonzero(crowded[slot])
    crowded[shared] = False
    again = again[np.argsort(own[again], kind="stable")]
    same = own[again]
    place = np.arange(len(same)) - np.searchsorted(same, same)
    hashes = hashes.copy()
    hashes[again] += place.astype(np.uint64) * _STEP
    return hashes


def sketch(texts: list[str]) -> np.ndarray:
    """The parts of each text's fingerprint; those of an empty text are 0."""
    pieces, many = _pieces(texts)
    out = np.zeros((len(texts), PARTS), np.uint32)
    if not len(pieces):
        return out
    owner = np.repeat(np.arange(len(texts)), many)
    order = (_stirred(_numbered(pieces, owner)) >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum(many) - many
    # The least pieces are looked for among those below a bound that a dozen should pass.
    bound = np.minimum(_FEW / np.maximum(many, 1) * 2.0 ** 32, 2.0 ** 32 - 1).astype(np.uint32)[owner]
    # Long texts would keep their room for good.
    value, low_enough = ((_room(n, len(order), k) if len(order) <= SLICE_CHARS else np.empty(len(order), k))
                         for n, k in (("value", np.uint32), ("low", np.bool_)))
    near = []
    for times in _TURNS:
        np.multiply(order, times, out=value)
        near.append(np.flatnonzero(np.less_equal(value, bound, out=low_enough)))
    part = np.repeat(np.arange(PARTS), [len(n) for n in near])
    near = np.concatenate(near)
    found = np.bincount(part * len(texts) + owner[near], minlength=PARTS * len(texts)).reshape(PARTS, -1)
    for p, text in zip(*np.nonzero(found < np.minimum(many, 2))):
        every = np.arange(first[text], first[text] + many[text])
        near, part = np.concatenate([near, every]), np.concatenate([part, np.full(len(every), p)])
    # A piece found both ways stands twice side by side and is no pair with itself.
    group = part * len(texts) + owner[near]
    by = np.lexsort((near, order[near] * _TURNS[part], group))
    near, group = near[by], group[by]
    new = np.ones(len(near), bool)
    new[1:] = (near[1:] != near[:-1]) | (group[1:] != group[:-1])
    near, group = near[new], group[new]
    at = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    next_one = np.minimum(at + 1, len(near) - 1)
    one, two = near[at], np.where(group[next_one] == group[at], near[next_one], near[at])
    parts = _stirred(_stirred(pieces[np.minimum(one, two)]) * _STEP + pieces[np.maximum(one, two)]) >> np.uint64(32)
    out[group[at] % len(texts), group[at] // len(texts)] = parts
    return out


def fingerprint(texts: list[str]) -> list[str]:
    """The fingerprint of each text, as eight hexadecimal digits for each part."""
    out, start, size = [], 0, 0
    for at, text in enumerate([*texts, None]):
        if text is None or size and size + len(text) > SLICE_CHARS:
            digits = sketch(texts[start:at]).astype(">u4").tobytes().hex() if at > start else ""
            out += [digits[i:i + 8 * PARTS] for i in range(0, len(digits), 8 * PARTS)]
            start, size = at, 0
        size += len(text or "")
    return out


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column given, under the name that it maps to.

    Texts are read whole and equal texts have equal fingerprints; a null text counts as empty.  Of
    texts that are equal within a batch of rows, one is worked out.
    """
    source = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    at = [docs.columns.index(c) for c in columns]
    schema = T.StructType([*source.schema.fields, *[T.StructField(f"made{i}", T.StringType()) for i in range(len(at))]])

    def run(batches):
        for batch in batches:
            for start, stop in text_slices(batch.column(at[0])):
                part = batch.slice(start, stop - start)
                texts = [[t or "" for t in part.column(i).to_pylist()] for i in at]
                distinct = list(dict.fromkeys(t for column in texts for t in column))
                made = dict(zip(distinct, fingerprint(distinct)))
                yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array([made[t] for t in column], pa.string()) for column in texts]],
                                                 names=schema.names)

    return source.mapInArrow(run, schema).toDF(*docs.columns, *columns.values())


def likeness(a: Column, b: Column) -> Column:
    """The share of parts in which two fingerprints agree."""
    same = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: a.substr(i * 8 + 1, F.lit(8)) == b.substr(i * 8 + 1, F.lit(8)))
    return F.size(same) / F.lit(float(PARTS))
