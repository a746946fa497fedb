"""Benchmark decontamination: find passages of test items in documents by Wu-Manber search.

Every run of ``window`` consecutive words of an item (the whole item when it is shorter) is a
pattern.  The search looks at the last block of a pattern-long stretch of text; a shift table
tells how far the stretch can move on without missing a pattern, a bucket of patterns is tried
where it cannot move, and bytes are compared before anything counts as found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from shelfwise.llm.batches import annotate, utf8_buffer

WINDOW = 10
BLOCK = 8
TABLE_BITS = 18
LANE = 2048
ITEM_BYTES = 32 << 20
"""Item text sent to the executors at once; larger benchmarks are searched in several passes."""

# Letters, digits and everything beyond ASCII make words, with A-Z read as a-z.
_FOLD = np.zeros(256, np.uint8)
_FOLD[0x30:0x3A] = np.arange(0x30, 0x3A)
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_SPACE, _END = 0x20, 0x01

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _word_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words, each followed by a space and each text by an end mark; text ends."""
    raw, offsets = utf8_buffer(pc.binary_join_element_wise(texts, pa.scalar(" \x01", texts.type),
                                                           pa.scalar("", texts.type)))
    folded = _FOLD[raw]
    word = folded != 0
    keep = word.copy()
    keep[1:] |= word[:-1]
    ends = offsets[1:] - 1
    keep[ends] = True
    folded[~word] = _SPACE
    folded[ends] = _END
    return folded[keep], np.cumsum(keep)[ends]


def _blocks(stream: np.ndarray) -> np.ndarray:
    """Eight bytes from every position as one number (a view on the padded stream)."""
    return np.ndarray((len(stream) - 7,), "<u8", stream, strides=(1,))


def _slot(block: np.ndarray) -> np.ndarray:
    return ((block * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class _Tables:
    """Shift and bucket tables of patterns whose lengths lie within a factor of two."""

    def __init__(self, patterns: list[bytes], numbers: list[int]):
        self.numbers = np.array(numbers, np.int64)
        self.shortest = min(map(len, patterns))
        self.block = min(BLOCK, self.shortest)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        self.lengths = np.array([len(p) for p in patterns], np.int64)
        width = -(-int(self.lengths.max()) // 8) * 8
        grid = np.zeros((len(patterns), width), np.uint8)
        for row, p in zip(grid, patterns):
            row[:len(p)] = np.frombuffer(p, np.uint8)
        self.chunks = grid.view("<u8")
        left = np.clip(self.lengths[:, None] - 8 * np.arange(width // 8), 0, 8).astype(np.uint64)
        self.masks = np.where(left == 8, ~np.uint64(0), (np.uint64(1) << (left % 8 * 8)) - np.uint64(1))
        last = self.shortest - self.block
        self.shift = np.full(1 << TABLE_BITS, last + 1, np.int64)
        padded = np.zeros((len(patterns), width + 8), np.uint8)
        padded[:, :width] = grid
        for j in range(last + 1):
            block = np.ascontiguousarray(padded[:, j:j + 8]).view("<u8")[:, 0] & self.mask
            self.shift[_slot(block)] = last - j
        slots = _slot(block)
        self.order = np.argsort(slots, kind="stable")
        self.first = np.searchsorted(slots[self.order], np.arange((1 << TABLE_BITS) + 1))

    def search(self, stream: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where patterns start in the padded stream, and which."""
        blocks, last = _blocks(stream), self.shortest - self.block
        at = np.arange(0, length, LANE)
        ends = np.minimum(at + LANE, length)
        stops = []
        while len(at):
            step = self.shift[_slot(blocks[at + last] & self.mask)]
            stuck = step == 0
            if stuck.any():
                stops.append(at[stuck])
            at = at + np.maximum(step, 1)
            live = at < ends
            if not live.all():
                at, ends = at[live], ends[live]
        if not stops:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        starts = np.concatenate(stops)
        starts = starts[(starts == 0) | (stream[starts - 1] <= _SPACE)]
        slots = _slot(blocks[starts + last] & self.mask)
        many = self.first[slots + 1] - self.first[slots]
        where = np.repeat(starts, many)
        rank = np.arange(len(where)) - np.repeat(np.cumsum(many) - many, many)
        which = self.order[np.repeat(self.first[slots], many) + rank]
        for chunk in range(self.chunks.shape[1]):
            live = self.lengths[which] > 8 * chunk
            same = ~live
            place, mask = where[live] + 8 * chunk, self.masks[which[live], chunk]
            same[live] = (blocks[place] & mask) == self.chunks[which[live], chunk]
            where, which = where[same], which[same]
        return where, self.numbers[which]


class PassageSearch:
    """All windows of a set of items, ready to be looked for in texts."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        owners: dict[bytes, set[str]] = {}
        for item, text in items:
            stream, _ = _word_stream(pa.array([text or ""], pa.large_string()))
            words = stream[:-1].tobytes().split()
            for i in range(max(len(words) - window + 1, min(len(words), 1))):
                owners.setdefault(b" ".join(words[i:i + window]) + b" ", set()).add(item)
        self.owners = [sorted(x) for x in owners.values()]
        self.words = np.array([p.count(b" ") for p in owners], np.int64)
        self.longest = max(map(len, owners), default=0)
        classes: dict[int, list[tuple[bytes, int]]] = {}
        for number, p in enumerate(owners):
            classes.setdefault(min(len(p), 64).bit_length(), []).append((p, number))
        self.tables = [_Tables(*map(list, zip(*group))) for group in classes.values()]

    def __call__(self, texts: pa.Array) -> list[dict]:
        stream, ends = _word_stream(texts)
        length = len(stream)
        stream = np.concatenate([stream, np.zeros(self.longest + 16, np.uint8)])
        word = stream[:length] > _SPACE
        word[1:] &= stream[:length - 1] <= _SPACE
        count = np.cumsum(word)
        last = count[ends - 1]
        first = np.concatenate([[0], last[:-1]])
        found = [t.search(stream, length) for t in self.tables]
        where = np.concatenate([np.zeros(0, np.int64), *(w for w, _ in found)])
        which = np.concatenate([np.zeros(0, np.int64), *(p for _, p in found)])
        rows = np.searchsorted(ends, where, "right")
        edge = np.zeros(int(count[-1]) + 2 if length else 2, np.int64)
        begin = count[where] - 1
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + self.words[which], -1)
        covered = np.cumsum(edge) > 0
        items: dict[int, set[str]] = {}
        for row, number in set(zip(rows.tolist(), which.tolist())):
            items.setdefault(row, set()).update(self.owners[number])
        out = []
        for row, (a, b) in enumerate(zip(first.tolist(), last.tolist())):
            spans = []
            if row in items:
                hit = np.concatenate([[0], covered[a:b], [0]]).astype(np.int8)
                spans = np.flatnonzero(np.diff(hit)).tolist()
            out.append({"n_words": b - a, "n_hit": sum(spans[1::2]) - sum(spans[::2]),
                        "spans": spans, "items": sorted(items.get(row, ()))})
        return out


def _item_blocks(items: DataFrame, item_id: str, text: str, limit: int):
    """The items in blocks of about ``limit`` bytes of text."""
    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // limit + 1
    for block in range(blocks):
        yield [(r.item, r.text) for r in
               named.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]


def _merge(*found) -> dict:
    """What several blocks of items hit in one text, as one."""
    spans: list[int] = []
    for a, b in sorted(pair for f in found for pair in zip(f.spans[::2], f.spans[1::2])):
        if spans and a <= spans[-1]:
            spans[-1] = max(spans[-1], b)
        else:
            spans += [a, b]
    return {"n_words": found[0].n_words, "n_hit": sum(spans[1::2]) - sum(spans[::2]),
            "spans": spans, "items": sorted({i for f in found for i in f["items"]})}


def mark_passages(docs: DataFrame, items: DataFrame, keep: list[str], name: str, *,
                  text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``keep`` columns of every document plus ``name``, what was found in its text.

    ``name`` is a struct: ``n_words`` of the text, ``n_hit`` of them inside a found window,
    ``spans`` (first word and end of each covered run, one after the other) and ``items`` (ids
    of the items found, as sorted strings).  A null or empty text has no words and no hits; an
    item without words is never found; items with the same text are all reported; rows that
    repeat are judged one by one.  There is no shuffle: each task searches its own documents.
    A benchmark beyond ``item_bytes`` is searched in blocks, the documents being written to the
    checkpoint folder between two blocks.
    """
    spark = docs.sparkSession
    made: list[str] = []
    out = docs
    for number, block in enumerate(_item_blocks(items, item_id, item_text, item_bytes)):
        search = spark.sparkContext.broadcast(PassageSearch(block, window))
        if number:
            out = out.checkpoint()
        columns = [*(keep if text in keep else [*keep, text]), *made]
        made.append(f"{name}_{number}")
        out = annotate(out, text, columns, made[-1], HITS, lambda texts, s=search: s.value(texts))
    if len(made) == 1:
        return out.select(*keep, F.col(made[0]).alias(name))
    return out.select(*keep, F.udf(_merge, HITS)(*made).alias(name))
