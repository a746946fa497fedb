"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Vectors are packed into tiles, and every tile of rows meets every tile of anchors once for the
positives and once for the negatives.  The highest score that each positive allows a negative splits
an anchor's scores into disjoint slots.  Tasks keep the best rows of each slot, so all positives
share one pass; the best rows under a positive's limit are then found by merging its slot with the
ones below.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.llm.graph import cut
from shelfwise.llm.top_rows import TopRows

POSITIVES, NEGATIVES = 5, 10
LOWEST, HIGHEST = 30, 90
"""Score of a negative in hundredths of its positive's."""
SCALE = 256
ROWS = 2048
_TILE = "width int, ids binary, labels binary, data binary, limits binary"


def whole_vectors(rows: DataFrame, id: str, vector: str, label: str) -> DataFrame:
    """Rows that have a label and a vector without null or non-finite components."""
    return rows.select(F.col(f"`{id}`").cast("long").alias("id"), F.xxhash64(f"`{label}`").alias("label"),
                       F.col(f"`{vector}`").cast("array<double>").alias("v"),
                       F.col(f"`{label}`").isNotNull().alias("named")).where(
        "named and id is not null and v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    ).drop("named")


def _pack(most: int):
    """Tiles of up to ``ROWS`` vectors, as whole numbers; shorter vectors end in zeros.

    ``limits`` are an anchor's highest scores for negatives, from the greatest on, ``most`` in all.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                lists = part.column("v")
                sizes = np.diff(np.asarray(lists.offsets))
                width = int(sizes.max())
                grid = np.zeros((len(sizes), width), np.int64)
                grid[np.arange(width) < sizes[:, None]] = np.floor(SCALE * np.asarray(lists.flatten()))
                limits = np.full((len(sizes), most), np.iinfo(np.int64).min)
                if most:
                    for row, given in zip(limits, part.column("limits").to_pylist()):
                        row[:len(given)] = given
                yield pa.RecordBatch.from_arrays(
                    [pa.array([width], pa.int32()), *(pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in (
                        np.asarray(part.column("id")), np.asarray(part.column("label")), grid, limits))],
                    names=["width", "ids", "labels", "data", "limits"])
    return run


def _tiles(rows: DataFrame, most: int = 0) -> DataFrame:
    return rows.mapInArrow(_pack(most), _TILE)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact scores of all rows of ``a`` with all rows of ``b``, in floating point where no sum can round."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2 ** 53 else a @ b.T


def _best(most: int, per_anchor: int, choose: Callable):
    """Each task's best rows for each anchor and slot; tiles of one set of anchors come together."""
    def unpacked(batch, side, i):
        ids, labels = (np.frombuffer(batch.column(f"{side}_{c}")[i].as_py(), np.int64) for c in ("ids", "labels"))
        width = batch.column(f"{side}_width")[i].as_py()
        return ids, labels, np.frombuffer(batch.column(f"{side}_data")[i].as_py(), np.int64).reshape(len(ids), width)

    def run(batches):
        def result():
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (
                anchors[0][top.group // per_anchor], top.group % per_anchor, top.score, top.id)],
                names=["anchor", "slot", "score", "id"])

        tile = anchors = top = None
        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column("tile")[i].as_py() != tile:
                    if top is not None:
                        yield result()
                    tile, anchors = batch.column("tile")[i].as_py(), unpacked(batch, "a", i)
                    limits = np.frombuffer(batch.column("a_limits")[i].as_py(), np.int64).reshape(len(anchors[0]), -1)
                    top = TopRows(len(anchors[0]) * per_anchor, most)
                rows = unpacked(batch, "r", i)
                scores = inner_products(rows[2], anchors[2])
                for slot, wanted in enumerate(choose(scores, rows, anchors, limits)):
                    top.add(scores, wanted, rows[0], np.arange(len(anchors[0])) * per_anchor + slot)
        if top is not None:
            yield result()
    return run


def _positives(scores, rows, anchors, limits):
    yield (rows[1][:, None] == anchors[1]) & (rows[0][:, None] != anchors[0])


def _by_slot(scores, rows, anchors, limits):
    """A slot lies between one limit and the next lower one."""
    other = rows[1][:, None] != anchors[1]
    for slot in range(limits.shape[1]):
        inside = other & (scores <= limits[:, slot])
        yield inside & (scores > limits[:, slot + 1]) if slot + 1 < limits.shape[1] else inside


def _search(rows: DataFrame, anchors: DataFrame, spots: int, most: int, per_anchor: int, choose: Callable) -> DataFrame:
    """The best rows for each anchor and slot.

    Row tiles are dealt to ``spots``, and each spot gets every tile of anchors, by an ordinary join:
    neither side has to fit into one task or the driver.
    """
    left = anchors.withColumn("tile", F.xxhash64("ids")).withColumn("spot", F.explode(F.sequence(F.lit(0), F.lit(spots - 1))))
    left = left.select("spot", "tile", *[F.col(c).alias(f"a_{c}") for c in anchors.columns])
    right = rows.select(F.pmod(F.xxhash64("ids"), F.lit(spots)).cast("int").alias("spot"),
                        *[F.col(c).alias(f"r_{c}") for c in rows.columns])
    found = left.join(right, "spot").mapInArrow(_best(most, per_anchor, choose), "anchor long, slot long, score long, id long")
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_negatives(rows: DataFrame, anchors: DataFrame, *, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in the positive's window.

    Scores are inner products of components times ``SCALE``, rounded down.  An anchor's positives are
    its best other rows of the same label; a negative scores from ``lowest`` to ``highest`` hundredths
    of the positive.  Of equal scores the lowest id comes first.  Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score, negative_score.

    Rows without id, label or vector, or with a null or non-finite component, take no part.  Repeated
    rows count once, vectors of unequal length are compared as if the shorter ended in zeros, and
    anchors without positives or negatives return nothing.  Scores have to fit a long number.
    """
    tiles = cut(_tiles(whole_vectors(rows, id, vector, label)))
    asking = whole_vectors(anchors, id, vector, label).dropDuplicates(["id"])
    spots = max(1, min(tiles.count() // 4, 4 * rows.sparkSession.sparkContext.defaultParallelism))
    good = cut(_search(tiles, _tiles(asking), spots, positives, 1, _positives).select(
        "anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("slot")))
    # Positives come in the order of their scores, and so do their limits.
    limits = good.where("positive_score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("slot", F.expr(f"positive_score * {highest} div 100").alias("limit")))),
        lambda x: x["limit"]).alias("limits"))
    found = _search(tiles, _tiles(asking.join(limits, "id"), positives), spots, negatives, positives, _by_slot)
    merged = found.select("anchor", F.col("slot").alias("from"), F.col("id").alias("negative"), F.col("score").alias("negative_score"))
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("negative_score"), "negative")
    return (good.join(merged, "anchor").where("`from` >= slot").withColumn("rank", F.row_number().over(best))
            .where((F.col("rank") <= negatives) & (F.col("negative_score") * 100 >= F.col("positive_score") * lowest))
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                    F.col("negative").alias("negative_id"), "positive_score", "negative_score"))
