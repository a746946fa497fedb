"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to groups of eight numbers, and each group is decoded to
points of the E8 lattice.  Vectors that share a cell in any table are compared by cosine.  Every
vector also enters the neighbouring cells that its second decoding names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.graph import components, cut, forest

MIN_COSINE = 0.9
TABLES = 12
GROUPS = 2
CELL = 2.0
"""Lattice spacing, in standard deviations of a projected coordinate of a random unit vector."""
BLOCK_ROWS = 4096
"""Vectors of one cell compared in one piece; fuller cells are dealt out as pairs of blocks."""
SENT_CELLS = 100_000
"""Most overfull cells whose list is sent to every executor; a longer list is joined by shuffle."""
PAIRS = 1 << 20


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number point with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(-1) % 2)
    off = (x - point)[odd]
    worst = np.abs(off).argmax(-1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def lattice_cells(vectors: np.ndarray, tables: int = TABLES, groups: int = GROUPS) -> np.ndarray:
    """For unit vectors, the hashed cells of every table: one row each, ``tables * 2 ** groups`` wide.

    E8 is the even-sum points together with the same points moved by a half; the nearest point of
    either kind is used, one of which is the cell and the other a neighbour of it.
    """
    size = vectors.shape[1]
    rng, out = np.random.default_rng(size), []
    for table in range(tables):
        plane = rng.normal(size=(size, 8 * groups))
        if size >= 8 * groups:
            plane = np.linalg.qr(plane)[0]
        else:
            plane /= np.sqrt(size)
        shifted = vectors @ plane * (np.sqrt(size) / CELL) + rng.random(8 * groups)
        keys = np.full((len(vectors), 1), table + 1, np.uint64)
        for g in range(groups):
            part = shifted[:, 8 * g:8 * g + 8]
            both = np.stack([_nearest_even(part), _nearest_even(part - 0.5) + 0.5], 1) * 2
            mix = rng.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
            hashed = (both.astype(np.int64).view(np.uint64) * mix).sum(-1, dtype=np.uint64)
            keys = (keys[:, :, None] * np.uint64(0x9E3779B97F4A7C15) + hashed[:, None, :]).reshape(len(vectors), -1)
            keys ^= keys >> np.uint64(29)
        out.append(keys)
    return np.concatenate(out, 1).view(np.int64)


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)
    return values / np.sqrt((values * values).sum(1))[:, None]


def _hash(batches):
    for batch in batches:
        sizes = np.asarray(batch.column("size"))
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            cells = lattice_cells(_matrix(part.column("vector")))
            rows = np.repeat(np.arange(len(part)), cells.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.ravel()), *(part.column(c).take(pa.array(rows)) for c in ("id", "copies", "size", "vector"))],
                names=["cell", "id", "copies", "size", "vector"])


def _first_meeting(cells: np.ndarray, a: np.ndarray, b: np.ndarray, here: np.ndarray) -> np.ndarray:
    """Whether the cell ``here`` is the least of those that rows ``a`` and ``b`` share."""
    width = 1 << GROUPS
    least = np.full(len(a), np.iinfo(np.int64).max)
    for start in range(0, cells.shape[1], width):
        x, y = cells[a, start:start + width], cells[b, start:start + width]
        for turn in range(width):
            moved = np.roll(y, turn, 1)
            least = np.minimum(least, np.where(x == moved, x, np.iinfo(np.int64).max).min(1))
    return least == here


def _pairs(lengths: np.ndarray):
    """All pairs of rows within consecutive runs of ``lengths`` rows, in bounded pieces."""
    starts = np.cumsum(lengths) - lengths
    left = np.repeat(starts + lengths, lengths) - np.arange(int(lengths.sum())) - 1
    done, ends = 0, np.cumsum(left)
    while done < len(left):
        before = ends[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(ends, before + PAIRS, "right")))
        many = left[done:stop]
        a = np.repeat(np.arange(done, stop), many)
        yield a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many)
        done = stop


def _compare(min_cosine: float):
    def compare(batches):
        """Rows come sorted by cell and piece; a cell's piece may run over several batches."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = np.stack([np.asarray(table[c]) for c in ("cell", "low", "high", "size")], 1)
            new = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            last = int(new[-1]) if len(new) else 0
            rest = table.slice(last)
            if last:
                yield from found(table.slice(0, last), keys[:last], new[:-1])
        if rest is not None and len(rest):
            keys = np.stack([np.asarray(rest[c]) for c in ("cell", "low", "high", "size")], 1)
            yield from found(rest, keys, np.zeros(0, np.int64))

    def found(table, keys, new):
        runs = np.diff(np.concatenate([[0], new, [len(keys)]]))
        sizes, ids, copies = keys[:, 3], np.asarray(table["id"]), np.asarray(table["copies"])
        block = np.asarray(table["block"])
        vectors = table["vector"].combine_chunks()
        unit, cells = np.zeros((len(keys), int(sizes.max()))), {}
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            unit[rows, :size] = _matrix(vectors.take(pa.array(rows)))
        links, near_a, near_b = np.zeros(len(keys), np.int64), [], []
        for a, b in _pairs(runs):
            # A piece of two different blocks compares across them only.
            across = (keys[a, 1] == keys[a, 2]) | (block[a] != block[b])
            a, b = a[across], b[across]
            close = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
            a, b = a[close], b[close]
            if not len(a):
                continue
            rows = np.unique(np.concatenate([a, b]))
            local = np.zeros((len(rows), TABLES << GROUPS), np.int64)
            for size in np.unique(sizes[rows]):
                at = np.flatnonzero(sizes[rows] == size)
                local[at] = lattice_cells(unit[rows[at], :size])
            first = _first_meeting(local, np.searchsorted(rows, a), np.searchsorted(rows, b), keys[a, 0])
            np.add.at(links, a[first], copies[b[first]])
            np.add.at(links, b[first], copies[a[first]])
            label = forest(np.searchsorted(rows, a), np.searchsorted(rows, b), len(rows))
            near_a.append(rows)
            near_b.append(rows[label])
        if near_a:
            a, b = np.concatenate(near_a), np.concatenate(near_b)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(np.zeros(len(a), np.int64))],
                                             names=["a", "b", "links"])
            rows = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(ids[rows]), pa.array(links[rows])],
                                             names=["a", "b", "links"])

    return compare


def link_embeddings(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", *,
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id``, ``n_links`` and ``component`` of every row.

    ``n_links`` counts the other rows found with a cosine of ``min_cosine`` or more, ``component``
    is the least id reachable over such links.  Equal vectors are compared once and counted as
    often as they occur.  Null or empty vectors, zero vectors and those with null, NaN or infinite
    numbers have no links; vectors of different lengths are never linked.  Ids must be numbers;
    rows whose id repeats count as rows of their own and share a component.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    fit = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                     & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.select("id", F.when(fit, F.col("vector")).alias("vector"))
    distinct = cut(rows.where("vector is not null and id is not null").groupBy("vector")
                   .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                   .withColumn("size", F.size("vector").cast("long"))
                   .withColumn("vector", F.col("vector").cast("array<float>") if dict(vectors.dtypes)[vector] == "array<float>"
                               else F.col("vector")))
    kind = dict(distinct.dtypes)["vector"]
    hashed = distinct.select("id", "copies", "size", "vector").mapInArrow(
        _hash, f"cell long, id long, copies long, size long, vector {kind}")
    full = cut(hashed.groupBy("cell").count().where(F.col("count") > BLOCK_ROWS)
               .select("cell", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")))
    if full.count() <= SENT_CELLS:
        full = F.broadcast(full)
    pieces = (hashed.join(full, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "id", "copies", "size", "vector"))
    order = ["cell", "low", "high", "size"]
    found = cut(pieces.repartition(*order).sortWithinPartitions(*order)
                .mapInArrow(_compare(min_cosine), "a long, b long, links long"))
    counts = found.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(found.where("links = 0").select("a", "b"))
    known = (distinct.select("id", "copies", "vector").join(counts, "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("vector").cast("array<double>").alias("vector"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component"))
