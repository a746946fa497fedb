"""Ranked lexical search: the documents that fit each item of a benchmark best, by weighted terms.

The terms of the items make a compact vocabulary.  Each document becomes a short list of the terms
that it shares with it; scores are then products of dense matrices, a tile of documents with their
terms' impacts times a tile of the vocabulary with the items' weights.  A tile of terms is small
enough that no sum reaches 2 ** 53, so floating-point products are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql import types as T

from shelfwise.llm.batches import annotate
from shelfwise.llm.decontaminate import _word_stream
from shelfwise.llm.graph import cut
from shelfwise.llm.top_rows import TopRows

MOST = 50
WAVE_BYTES = 4 << 20
"""Item text that is searched for at once; more items take several passes over the documents' terms."""
TERMS, DOCS, ITEMS = 4096, 512, 512
"""Sides of the tiles.  A weight is below 44,000 for any number of documents and an impact at most
10 ** 6, so ``TERMS`` products sum up to less than 2 ** 48."""

_RANDOM = np.random.default_rng(12)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15
BAG = T.StructType([T.StructField("n", T.LongType()), T.StructField("terms", T.BinaryType())])


def _powers(step: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(count, step, np.uint64))])


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each term of all texts, in order, and the text that it is in.

    The bytes of a term, each times its place's power of one number, are summed up by differences of
    running totals; the inverse power takes the term's own place out again.
    """
    stream, ends = _word_stream(texts)
    stop = np.flatnonzero(stream == 0x20)
    text = np.searchsorted(ends, stop)
    start = np.concatenate([[0], stop[:-1] + 1])
    # An end mark may stand before a text's first term.
    marks = np.concatenate([[0], np.cumsum(stream == 1)])
    start = start + (marks[stop] - marks[start])
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[stream] * _powers(_STEP, len(stream))[:-1])])
    back = _powers(pow(_STEP, -1, 1 << 64), len(stream))
    filled = stop > start
    start, stop, text = start[filled], stop[filled], text[filled]
    return (total[stop] - total[start]) * back[start], text


def _bags(vocabulary):
    """For each text its number of terms, and those in the vocabulary with how often they occur."""
    def work(texts: pa.Array) -> list:
        hashes, text = term_hashes(texts)
        known = vocabulary.value
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[place] == hashes
        pairs, often = np.unique(text[hit] * len(known) + place[hit], return_counts=True)
        rows = np.stack([pairs % len(known), often], 1).astype(np.int32)
        cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(known))
        return [{"n": n, "terms": rows[a:b].tobytes()} for n, a, b in
                zip(np.bincount(text, minlength=len(texts)).tolist(), cuts, cuts[1:])]
    return work


def _document_counts(size: int):
    def run(batches):
        counts = np.zeros(size, np.int64)
        for batch in batches:
            terms = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32).reshape(-1, 2)[:, 0]
            counts += np.bincount(terms, minlength=size)
        term = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counts[term])], names=["term", "df"])
    return run


def _scores(shared, most: int):
    """Each task's best documents for each item."""
    def run(batches):
        weights, item_terms, item_of, items, documents, length = shared.value
        top = TopRows(items, most)
        for batch in batches:
            ids, sizes = np.asarray(batch.column("id")), np.asarray(batch.column("n"))
            bags = batch.column("terms").to_pylist()
            for at in range(0, len(ids), DOCS):
                many = np.array([len(b) // 8 for b in bags[at:at + DOCS]])
                terms, often = np.frombuffer(b"".join(bags[at:at + DOCS]), np.int32).reshape(-1, 2).T.astype(np.int64)
                rows = np.repeat(np.arange(len(many)), many)
                norm = 100 - 50 + 50 * sizes[at:at + DOCS] * documents // length
                impact = 1_000_000_000 * often // (1000 * often + 20 * norm[rows])
                for first in range(0, items, ITEMS):
                    last = min(first + ITEMS, items)
                    total = np.zeros((len(many), last - first), np.int64)
                    for low in range(0, len(weights), TERMS):
                        here = (terms >= low) & (terms < low + TERMS)
                        mine = (item_terms >= low) & (item_terms < low + TERMS) & (item_of >= first) & (item_of < last)
                        left = np.zeros((len(many), min(TERMS, len(weights) - low)))
                        left[rows[here], terms[here] - low] = impact[here]
                        right = np.zeros((left.shape[1], last - first))
                        right[item_terms[mine] - low, item_of[mine] - first] = weights[item_terms[mine]]
                        total += (left @ right).astype(np.int64)
                    top.add(total, total > 0, ids[at:at + DOCS], np.arange(first, last))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (top.group, top.score, top.id)], names=["item", "score", "id"])
    return run


def rank_documents(docs: DataFrame, items: DataFrame, *, id: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text", most: int = MOST) -> DataFrame:
    """For each item its ``most`` best documents with a score above 0: item, rank, id and score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z read as a-z.  A term
    weighs more the fewer documents have it, and counts more in a document the more often it occurs and
    the shorter the document is; of equal scores the lowest id comes first.  All texts are read whole.

    Null texts have no terms, and items without terms no documents.  Rows of one item id, null
    included, are one item with the terms of all.  Documents need ids; a repeated row counts in the
    statistics but is listed once.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(f"`{item}`").alias("item"), F.col(f"`{item_text}`").cast("string").alias("text")).where("text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    waves, kind = size // WAVE_BYTES + 1, asked.schema["item"].dataType.simpleString()
    found = None
    for wave in range(waves):
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(waves)) == wave).collect()
        names = list(dict.fromkeys(r.item for r in own))
        hashes, row = term_hashes(pa.array([r.text for r in own], pa.large_string()))
        if not len(hashes):
            continue
        known, place = np.unique(hashes, return_inverse=True)
        number = {name: i for i, name in enumerate(names)}
        pairs = np.unique(np.array([number[r.item] for r in own])[row] * len(known) + place)
        bags = cut(annotate(docs.where(F.col(f"`{id}`").isNotNull()), text, [id], "bag", BAG, _bags(spark.sparkContext.broadcast(known)))
                   .select(F.col(f"`{id}`").cast("long").alias("id"), "bag.*").where("n > 0"))
        documents, length = bags.agg(F.count("*"), F.sum("n")).first()
        weights = np.zeros(len(known), np.int64)
        for term, df in bags.select("terms").mapInArrow(_document_counts(len(known)), "term long, df long").groupBy("term").sum("df").collect():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        shared = spark.sparkContext.broadcast((weights, pairs % len(known), pairs // len(known), len(names), documents, length))
        best = bags.mapInArrow(_scores(shared, most), "item long, score long, id long").distinct().withColumn(
            "rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= most)
        named = spark.createDataFrame(list(enumerate(names)), f"item long, name {kind}")
        best = best.join(F.broadcast(named), "item").select(F.col("name").alias(item), "rank", F.col("id").alias(id), "score")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], f"`{item}` {kind}, rank int, `{id}` long, score long")
    return found
