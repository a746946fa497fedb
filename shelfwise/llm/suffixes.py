"""Removal of long repeated passages by suffix sorting with difference covers.

Every 400-byte string is looked at under its anchor, the 32 bytes in it with the least hash.  Equal
strings have equal anchors, so text whose anchors occur once cannot repeat and goes no further.
The surviving stretches of text meet by anchor; there their suffixes are sorted: triples at two of
three positions first, named by rank and sorted again by their names, the remaining third merged
in.  Neighbours in that order with the same first 400 bytes are the repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from shelfwise.llm.batches import annotate, utf8_buffer
from shelfwise.llm.graph import cut

REPEAT_BYTES = 400
ANCHOR_BYTES = 32
CROWD = 2000
"""Most different stretches around one anchor that are sorted together, in one task's memory.
Beyond that, the anchor's 400-byte strings are counted by hash, which spreads over the cluster."""
SORT_BYTES = (1 << 21) - 4


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """All suffixes of an array of numbers from 1 to 2 ** 21 - 1, in order."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols, [0, 0, 0]]).astype(np.uint64)
    bits = np.uint64(21)
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    ones = len(np.arange(1, n + (n % 3 == 1), 3))
    triples = (s[sample] << bits | s[sample + 1]) << bits | s[sample + 2]
    kinds, names = np.unique(triples, return_inverse=True)
    order = np.argsort(names) if len(kinds) == len(sample) else suffix_order(names + 1)
    rank = np.zeros(n + 3, np.uint64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    rest = np.arange(0, n, 3)
    by_one = s[rest] << bits | rank[rest + 1]
    turn = np.argsort(by_one)
    rest, by_one = rest[turn], by_one[turn]
    by_two = (s[rest] << bits | s[rest + 1]) << bits | rank[rest + 2]
    ordered = sample[order]
    first, second = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    before = (np.searchsorted(s[first] << bits | rank[first + 1], by_one)
              + np.searchsorted((s[second] << bits | s[second + 1]) << bits | rank[second + 2], by_two))
    out = np.full(n + (n % 3 == 1), -1)
    out[np.arange(len(rest)) + before] = rest
    out[out < 0] = ordered
    return out[out < n]


def repeated_starts(texts: list[bytes], size: int = REPEAT_BYTES) -> np.ndarray:
    """Where, in the texts joined by one byte each, strings of ``size`` bytes start that occur twice."""
    joined = np.frombuffer(b"\0".join(texts) + bytes(9), np.uint8)
    whole = joined[:-9].astype(np.int64) + 2
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    whole[ends[:-1]] = 1
    room = np.repeat(ends, np.diff(np.concatenate([[-1], ends])))[:len(whole)] - np.arange(len(whole))
    order = suffix_order(whole)
    order = order[room[order] >= size]
    blocks = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
    same = np.arange(len(order) - 1)
    for step in [*range(0, size - 7, 8), max(size - 8, 0)]:
        same = same[blocks[order[same] + step] == blocks[order[same + 1] + step]]
    return np.unique(np.concatenate([order[same], order[same + 1]])) if len(same) else np.zeros(0, np.int64)


def _anchors(texts: pa.Array, size: int) -> list[bytes]:
    """For every text, packed: where runs of strings with one anchor start, how many strings they
    hold, and hashes of the anchor and of all their text."""
    raw, offsets = utf8_buffer(texts)
    out = [b""] * len(texts)
    if len(raw) < size:
        return out
    padded = np.concatenate([raw, np.zeros(ANCHOR_BYTES + 8, np.uint8)])
    blocks = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    grams = np.zeros(len(raw), np.uint64)
    for i in range(0, ANCHOR_BYTES, 8):
        grams = (grams ^ blocks[i:i + len(raw)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    width = size - ANCHOR_BYTES + 1
    count = -(-len(raw) // width) * width
    value = np.full(count + width, ~np.uint64(0))
    value[:len(raw)] = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(raw), dtype=np.uint64)
    table = value.reshape(-1, width)
    forth = np.minimum.accumulate(table, 1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    chosen = (np.minimum(back[:len(raw)], forth[width - 1:width - 1 + len(raw)]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    data = raw.tobytes()
    for row in np.flatnonzero(np.diff(offsets) >= size):
        begin, last = int(offsets[row]), int(offsets[row + 1]) - size + 1
        own = chosen[begin:last]
        starts = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1])
        many = np.diff(np.concatenate([starts, [last - begin]]))
        whole = [xxhash.xxh64_intdigest(data[a:b]) for a, b in
                 zip((begin + starts).tolist(), (begin + starts + many + size - 1).tolist())]
        out[row] = np.stack([starts, many, grams[own[starts]].view(np.int64), np.array(whole, np.uint64).view(np.int64)],
                            1).tobytes()
    return out


_RUN = "start long, many long, anchor long, whole long"


def _unpack(rows: DataFrame) -> DataFrame:
    """One row for each anchor run of each text."""
    def unpack(batches):
        for batch in batches:
            packed = batch.column("runs").to_pylist()
            runs = np.frombuffer(b"".join(packed), np.int64).reshape(-1, 4)
            owner = pa.array(np.repeat(np.arange(len(packed)), [len(p) // 32 for p in packed]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(owner) for c in ("own0", "own1")), *(pa.array(runs[:, i].copy()) for i in range(4))],
                names=["own0", "own1", "start", "many", "anchor", "whole"])
    return rows.mapInArrow(unpack, f"own0 long, own1 long, {_RUN}")


def _spans(starts: np.ndarray) -> list[int]:
    """First and end of each run of consecutive numbers, one after the other."""
    breaks = np.flatnonzero(np.diff(starts) > 1)
    return np.stack([starts[np.concatenate([[0], breaks + 1])], starts[np.concatenate([breaks, [len(starts) - 1]])] + 1],
                    1).ravel().tolist()


def _sort_by_anchor(size: int):
    def settle(rows):
        texts = [r[2] for r in rows]
        starts = repeated_starts(texts, size)
        first = np.cumsum([0] + [len(t) + 1 for t in texts])
        cuts = np.searchsorted(starts, first)
        made = [(a, w, _spans(starts[i:j] - f)) for (a, w, _), i, j, f in zip(rows, cuts, cuts[1:], first) if j > i]
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*made), (pa.int64(), pa.int64(), pa.list_(pa.int64())))], names=["anchor", "whole", "spans"])

    def run(batches):
        """Rows come sorted by anchor and stretch; whole groups are sorted together, several at a time.

        Of equal stretches, which documents given several times bring, one is enough.
        """
        rows, group, held = [], [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and row[0] != group[0][0]:
                    more = sum(len(r[2]) + 1 for r in group)
                    if rows and held + more > SORT_BYTES:
                        yield from settle(rows)
                        rows, held = [], 0
                    rows, held, group = rows + group if len(group) > 1 else rows, held + more * (len(group) > 1), []
                if not group or row[1] != group[-1][1]:
                    group.append(row)
        if rows and held + sum(len(r[2]) + 1 for r in group) > SORT_BYTES:
            yield from settle(rows)
            rows = []
        if len(rows) + len(group) > 1:
            yield from settle(rows + group)
    return run


def _string_hashes(size: int):
    def run(batches):
        for batch in batches:
            for anchor, whole, text in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = [xxhash.xxh64_intdigest(text[i:i + size]) for i in range(len(text) - size + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * len(hashes)), pa.array([whole] * len(hashes)), pa.array(range(len(hashes)), pa.int64()),
                     pa.array(np.array(hashes, np.uint64).view(np.int64))], names=["anchor", "whole", "at", "string"])
    return run


def _cut_out(size: int):
    """What is left of each text without the bytes of its repeated strings."""
    def run(batches):
        for batch in batches:
            made = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                kept, at, removed, spans = [], 0, 0, []
                for a, b in sorted((f["start"], f["stop"] + size - 1) for f in found or ()):
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], b)
                    else:
                        spans.append([a, b])
                for a, b in spans:
                    kept.append(text[at:a])
                    removed, at = removed + b - a, b
                kept.append(text[at:])
                made.append({"n_bytes": len(text), "n_removed": removed, "n_spans": len(spans), "kept": b"".join(kept)})
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(made, pa.struct([
                ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))],
                names=["row", "cut"])
    return run


def remove_repeats(docs: DataFrame, keep: list[str], name: str, text: str = "text", size: int = REPEAT_BYTES) -> DataFrame:
    """``keep`` columns of every document plus ``name``, what is left of its text.

    Every byte within a string of ``size`` bytes that also starts anywhere else, in the same or
    another document, is removed, the first occurrence included.  ``name`` is a struct of
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining UTF-8 bytes,
    which may start or end inside a character.  A null text is empty; texts under ``size`` bytes lose nothing;
    of rows that repeat, all lose their text.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)]).alias("row"),
                       F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("*", *[F.xxhash64(F.lit(n), "text", "row").alias(f"own{n}") for n in range(2)])
    runs = cut(_unpack(annotate(rows, "text", ["own0", "own1"], "runs", T.BinaryType(), lambda t: _anchors(t, size))))
    kinds = cut(runs.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("own0", "own1", "start", "many")).alias("at")))
    # Stretches that occur in different surroundings have to be looked at byte by byte.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = (kinds.join(mixed, "anchor").groupBy("at.own0", "at.own1")
              .agg(F.collect_list(F.struct("anchor", "whole", "at.start", "at.many", "kinds")).alias("wanted")))
    bytes_ = rows.select("own0", "own1", F.col("text").cast("binary").alias("data"))
    found = (bytes_.join(wanted, ["own0", "own1"]).select("data", F.explode("wanted").alias("w"))
             .select("w.anchor", "w.whole", "w.kinds", F.substring(
                 "data", (F.col("w.start") + 1).cast("int"), (F.col("w.many") + size - 1).cast("int")).alias("text")))
    found = cut(found)
    sorted_ = (found.where(F.col("kinds") <= CROWD).select("anchor", "whole", "text").repartition("anchor")
               .sortWithinPartitions("anchor", "whole").mapInArrow(_sort_by_anchor(size), "anchor long, whole long, spans array<long>")
               .select("anchor", "whole", F.explode(F.expr(
                   "transform(sequence(0, size(spans) - 2, 2), i -> struct(spans[i] as a, spans[i + 1] as b))")).alias("s"))
               .select("anchor", "whole", "s.a", "s.b"))
    strings = cut(found.where(F.col("kinds") > CROWD).select("anchor", "whole", "text").mapInArrow(
        _string_hashes(size), "anchor long, whole long, at long, string long"))
    counted = (strings.join(strings.groupBy("anchor", "string").count().where("count > 1"), ["anchor", "string"])
               .select("anchor", "whole", F.col("at").alias("a"), (F.col("at") + 1).alias("b")))
    alike = kinds.where("copies > 1").select("anchor", "whole", F.lit(0).cast("long").alias("a"), F.col("at.many").alias("b"))
    hits = (runs.join(alike.union(sorted_).union(counted), ["anchor", "whole"])
            .groupBy("own0", "own1").agg(F.collect_set(F.struct(
                (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b")).alias("stop"))).alias("found")))
    left = rows.join(hits, ["own0", "own1"], "left").select("row", F.col("text").cast("binary").alias("text"), "found")
    cut_schema = T.StructType([left.schema["row"], T.StructField("cut", T.StructType([
        T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())]))])
    return left.mapInArrow(_cut_out(size), cut_schema).select(
        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(keep)], F.col("cut").alias(name))
