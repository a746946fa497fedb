"""SimHash near-duplicates: fingerprints of word shingles, matched through vantage-point trees.

A vantage point splits fingerprints by their Hamming distance from it.  By the triangle bound,
only fingerprints near the border between the two sides can have a partner on the other side, so
those alone are also sent across.  The top of the tree deals fingerprints out to shards; inside a
shard the same split goes on until so few are left that all can be compared.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from shelfwise.llm.batches import annotate
from shelfwise.llm.graph import components, cut, forest

SHINGLE_WORDS = 3
MAX_BITS = 2
SHARD_ROWS = 8192
"""Fingerprints meant for one shard."""
SAMPLE_ROWS = 65_536
"""Most fingerprints looked at to lay out the shards; all of them are dealt out and compared."""
COMPARE = 1 << 22


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The majority, bit by bit, of the 64-bit hashes of a text's shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42)), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, keep: list[str], name: str, text: str = "text",
                      shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``keep`` columns and the fingerprint of every text, as a BIGINT."""
    return annotate(docs, text, keep, name, T.LongType(),
                    lambda texts: [fingerprint(t, shingle) for t in texts.cast(pa.large_binary()).to_pylist()])


def _apart(prints: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints ^ point).astype(np.int64)


def _sides(distance: np.ndarray, home: np.ndarray, radius: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Who goes inside and who outside: a fingerprint at home goes to its own side, and from the
    inside also as a visitor to the outside if a partner may be there; a visitor goes wherever a
    partner may be."""
    inside = np.where(home, distance <= radius, distance - bits <= radius)
    return inside, distance + bits > radius


def _plan(sample: np.ndarray, shards: int, rng: np.random.Generator) -> tuple | None:
    """A tree of (vantage point, radius, inside, outside) with about ``shards`` leaves."""
    if shards < 2 or len(sample) < 8:
        return None
    point = sample[rng.integers(len(sample))]
    distance = _apart(sample, point)
    radius = int(np.median(distance))
    inside = distance <= radius
    if inside.all():
        radius -= 1
        inside = distance <= radius
    if not inside.any():
        return None
    return (point, radius, _plan(sample[inside], shards // 2, rng), _plan(sample[~inside], shards - shards // 2, rng))


def _deal(tree: tuple | None, prints: np.ndarray, home: np.ndarray, bits: int, shard: int = 1):
    """(shard, fingerprints, whether at home there) for every leaf that gets any."""
    if not len(prints):
        return
    if tree is None:
        yield shard, prints, home
        return
    point, radius, near, far = tree
    distance = _apart(prints, point)
    inside, outside = _sides(distance, home, radius, bits)
    yield from _deal(near, prints[inside], home[inside], bits, 2 * shard)
    yield from _deal(far, prints[outside], (home & (distance > radius))[outside], bits, 2 * shard + 1)


def _linked(prints: np.ndarray, home: np.ndarray, index: np.ndarray, bits: int, rng: np.random.Generator):
    """Pairs of indexes, at least one at home here, whose fingerprints differ in ``bits`` or less."""
    own = np.flatnonzero(home)
    if not len(own):
        return
    if len(own) * len(prints) > COMPARE:
        for _ in range(4):
            distance = _apart(prints, prints[own[rng.integers(len(own))]])
            radius = int(np.median(distance[own]))
            inside, outside = _sides(distance, home, radius, bits)
            if max(inside.sum(), outside.sum()) < 0.9 * len(prints):
                yield from _linked(prints[inside], home[inside], index[inside], bits, rng)
                yield from _linked(prints[outside], (home & (distance > radius))[outside], index[outside], bits, rng)
                return
    step = max(1, COMPARE // len(prints))
    for start in range(0, len(own), step):
        rows = own[start:start + step]
        near = np.bitwise_count(prints[rows][:, None] ^ prints[None, :]) <= bits
        a, b = np.nonzero(near)
        yield index[rows[a]], index[b]


def _shard_links(bits: int):
    """Links inside each shard, as a forest: one row for each fingerprint that has a partner."""
    def links(_, table):
        prints = np.asarray(table["print"]).astype(np.int64).view("<u8")
        home = np.asarray(table["home"])
        label, rng = np.arange(len(prints)), np.random.default_rng(7)
        for a, b in _linked(prints, home, np.arange(len(prints)), bits, rng):
            label = forest(np.concatenate([a, np.arange(len(label))]), np.concatenate([b, label]), len(label))
        moved = label != np.arange(len(label))
        return pa.table({"a": prints[moved].view("<i8"), "b": prints[label[moved]].view("<i8")})
    return links


def near_groups(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """``node`` and ``component`` of every distinct fingerprint of ``prints`` (column ``print``)
    that has another one within ``bits`` differing bits, directly or through others."""
    spark = prints.sparkSession
    distinct = cut(prints.select("print").distinct())
    count = distinct.count()
    share = min(1.0, SAMPLE_ROWS / max(count, 1))
    sample = np.array([r[0] for r in distinct.sample(share * 0.9, seed=3).collect()] if share < 1
                      else [r[0] for r in distinct.collect()], np.int64).view("<u8")
    tree = spark.sparkContext.broadcast(_plan(sample, -(-count // SHARD_ROWS), np.random.default_rng(11)))

    def deal(batches):
        for batch in batches:
            values = np.asarray(batch.column(0)).astype(np.int64).view("<u8")
            for shard, part, home in _deal(tree.value, values, np.ones(len(values), bool), bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), shard)), pa.array(part.view("<i8")), pa.array(home)],
                    names=["shard", "print", "home"])

    dealt = distinct.mapInArrow(deal, "shard long, print long, home boolean")
    return components(dealt.groupBy("shard").applyInArrow(_shard_links(bits), "a long, b long"))


def mark_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", *,
                         shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``id``, ``print`` and ``component`` of every row: the least id among all texts that can be
    reached over fingerprints with at most ``bits`` differing bits.

    Equal texts always meet.  Null, empty and blank texts have fingerprint 0 and are linked like
    any other.  Rows that repeat stay.  A null id counts as larger than all others.
    """
    marked = cut(with_fingerprints(docs, [id], "print", text, shingle).toDF("id", "print"))
    least = marked.groupBy("print").agg(F.min("id").alias("least"))
    grouped = least.join(near_groups(marked, bits), F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    first = grouped.groupBy("component").agg(F.min("least").alias("first"))
    named = grouped.join(first, "component").select("print", "first")
    return marked.join(named, "print").select(F.col("id").alias(id), "print", F.col("first").alias("component"))
