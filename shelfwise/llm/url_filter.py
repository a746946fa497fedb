"""URL rules looked up in a cascade of Bloom filters.

The first filter holds the listed keys, the second those keys of the corpus that the first takes
for listed by mistake, the third the listed keys that the second takes for mistakes, and so on
until no mistake is left.  For every key that occurs in the corpus the answer is then exact, and
looking it up needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.llm.graph import cut

FILTER_BYTES = 64 << 20
"""Largest cascade that is sent to the executors; with a longer rule list, keys are joined."""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class _Filter:
    bits: np.ndarray
    size: int
    hashes: int
    level: int

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.ones(len(a), bool)
        for i in range(self.hashes):
            place = _place(a, b, i, self.level, self.size)
            found &= (self.bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
        return found


def _place(a: np.ndarray, b: np.ndarray, i: int, level: int, size: int) -> np.ndarray:
    mixed = (a ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) + np.uint64(i + 1) * (b | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class Cascade:
    """Exact membership of two-part key hashes, for the keys it was built over."""

    def __init__(self, filters: list[_Filter]):
        self.filters = filters

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = a.view(np.uint64), b.view(np.uint64)
        listed, live = np.zeros(len(a), bool), np.arange(len(a))
        for level in self.filters:
            live = live[level.holds(a[live], b[live])]
            listed[live] = level.level % 2 == 0
        return listed


def _key_hashes(key: Column) -> list[Column]:
    return [_hash_of(key, 0).alias("a"), _hash_of(key, 1).alias("b")]


def _hash_of(key: Column, part: int) -> Column:
    return F.xxhash64(F.lit("second"), key) if part else F.xxhash64(key)


def _fill(keys: DataFrame, size: int, hashes: int, level: int) -> np.ndarray:
    """The filter's 64-bit words, put together on the executors."""
    def words(batches):
        for part in batches:
            a, b = part["a"].to_numpy().view(np.uint64), part["b"].to_numpy().view(np.uint64)
            place = np.concatenate([_place(a, b, i, level, size) for i in range(hashes)])
            yield pd.DataFrame({"word": place >> 6, "bit": (np.uint64(1) << (place & 63).astype(np.uint64)).view(np.int64)})

    bits = np.zeros(size // 64 + 1, np.uint64)
    for row in keys.mapInPandas(words, "word long, bit long").groupBy("word").agg(F.bit_or("bit")).toLocalIterator():
        bits[row[0]] = np.int64(row[1]).view(np.uint64)
    return bits


def build_cascade(listed: DataFrame, universe: DataFrame, limit: int = FILTER_BYTES) -> Cascade | None:
    """A cascade for the hashed keys ``a``, ``b`` of ``listed`` over all of ``universe``; None if it
    would take more than ``limit`` bytes."""
    inside = cut(listed.select("a", "b").distinct())
    outside = cut(universe.select("a", "b").distinct().join(inside, ["a", "b"], "left_anti"))
    filters: list[_Filter] = []
    here, there, budget = inside, outside, limit
    while count := here.count():
        share = 0.5 if filters else min(0.5, math.sqrt(0.5) * count / max(outside.count(), 1))
        size = math.ceil(count * math.log2(1 / share) / math.log(2)) + 64
        budget -= size // 8
        if budget < 0:
            return None
        hashes = max(1, round(math.log2(1 / share)))
        made = _Filter(_fill(here, size, hashes, len(filters)), size, hashes, len(filters))
        filters.append(made)
        shared = here.sparkSession.sparkContext.broadcast(made)

        def mistaken(batches, shared=shared):
            for part in batches:
                yield part[shared.value.holds(part["a"].to_numpy().view(np.uint64), part["b"].to_numpy().view(np.uint64))]

        here, there = cut(there.mapInPandas(mistaken, "a long, b long")), here
    return Cascade(filters)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased, and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    return (F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", *, otherwise: str = "allow",
               limit: int = FILTER_BYTES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` in a struct column ``judged``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule
    fits its host and all subdomains where the path starts with the rule's; the longest fitting
    rule decides, of two equally long ones that with the longer host, and ``block`` if the same
    rule is listed with both verdicts.  Where none fits, ``rule`` is null and the verdict is
    ``otherwise``.  A null URL or one without ``://`` has an empty host and path.
    """
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         "verdict").where("host is not null")
    labels = [r[0] for r in rules.select(F.size(F.split("host", r"\.")).alias("n")).distinct().orderBy("n").collect()]
    lengths = [r[0] for r in rules.select(F.length("path").alias("n")).distinct().orderBy("n").collect()]
    host, path = split_url(F.col(f"`{url}`"))
    row = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    # Only suffixes with as many labels, and prefixes as long, as some rule has can be listed.
    tails = F.array_compact(F.array(*[F.when(F.size(F.split("host", r"\.")) >= n, F.substring_index("host", ".", -n))
                                      for n in labels]))
    heads = F.array_compact(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]))
    keys = F.flatten(F.transform(tails, lambda t: F.transform(heads, lambda h: F.struct(
        (F.length(t) + F.length(h)).alias("long"), F.length(t).alias("tail"), F.concat(t, h).alias("key")))))
    keys = F.reverse(F.array_sort(keys)) if labels else F.array().cast("array<struct<long:int,tail:int,key:string>>")
    row = row.withColumn("keys", F.transform(keys, lambda k: k["key"]))
    hashed = row.select(F.explode(F.array_distinct("keys")).alias("key")).select(*_key_hashes(F.col("key")))
    named = rules.select(F.concat("host", "path").alias("key"), "verdict")
    cascades = {}
    for verdict in ("block", "allow"):
        cascades[verdict] = build_cascade(named.where(F.col("verdict") == verdict).select(*_key_hashes(F.col("key"))),
                                          hashed, limit)
    if None in cascades.values():
        return _joined(row, named, otherwise)
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("string")
    def decide(a: pd.Series, b: pd.Series) -> pd.Series:
        """Position of the first listed key and its verdict, like ``2 block``; else nothing."""
        sizes = a.map(len).to_numpy()
        flat = [np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (a, b)]
        found = {v: c.holds(*flat) for v, c in shared.value.items()}
        ends = np.cumsum(sizes)
        hits = np.flatnonzero(found["block"] | found["allow"])
        at = np.searchsorted(hits, ends - sizes)
        out: list[str | None] = [None] * len(sizes)
        for i in np.flatnonzero(at < len(hits)):
            hit = hits[at[i]]
            if hit < ends[i]:
                out[i] = f"{hit - ends[i] + sizes[i]} {'block' if found['block'][hit] else 'allow'}"
        return pd.Series(out, dtype=object)

    parts = [F.transform("keys", lambda k: _hash_of(k, 0)), F.transform("keys", lambda k: _hash_of(k, 1))]
    told = F.split("told", " ")
    return row.withColumn("told", decide(*parts)).select("page.*", F.struct(
        "host", "path", F.get("keys", F.get(told, F.lit(0)).cast("int")).alias("rule"),
        F.coalesce(F.get(told, F.lit(1)), F.lit(otherwise)).alias("verdict")).alias("judged"))


def _joined(row: DataFrame, named: DataFrame, otherwise: str) -> DataFrame:
    """The same judgement by joining every key with a rule list too long for a cascade."""
    one = named.groupBy("key").agg(F.max("verdict").alias("verdict"))
    row = cut(row.withColumn("number", F.monotonically_increasing_id()))
    first = (row.select("number", F.posexplode("keys").alias("at", "key")).join(one, "key").groupBy("number")
             .agg(F.min(F.struct("at", "key", "verdict")).alias("first")))
    return row.join(first, "number", "left").select("page.*", F.struct(
        "host", "path", F.col("first.key").alias("rule"),
        F.coalesce("first.verdict", F.lit(otherwise)).alias("verdict")).alias("judged"))
