"""Ranked search and hard negatives against plain scans of all rows."""

import math
import re
from collections import Counter

import numpy as np

from shelfwise.llm import negatives, ranking
from shelfwise.llm.negatives import mine_negatives
from shelfwise.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def _ranked(docs, items, most=50):
    bags = {i: Counter(_terms(t)) for i, t in docs if _terms(t)}
    n, total = len(bags), sum(sum(b.values()) for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(_terms(text))
    out = set()
    for item, terms in asked.items():
        scores = []
        for i, bag in bags.items():
            m = 100 - 50 + 50 * sum(bag.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in terms if bag[t])
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most])}
    return out


def test_ranks_equal_a_plain_scan(spark, sf001, odd):
    for root in (sf001, odd):
        docs, items = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("documents", "benchmark"))
        want = _ranked([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
        assert {tuple(r) for r in rank_documents(docs, items).collect()} == want and want


def test_odd_rows_ties_and_small_tiles(spark, monkeypatch):
    # Made-up texts: nulls, repeated rows, ties, a long text and one without terms.
    docs = [(i, t) for i, t in enumerate(["Red fox", "red FOX", None, "", "...", "fox " * 40_000, "Größe 7 fox", "blue", "red red fox"])]
    items = [("a", "fox red"), ("a", "Größe"), ("b", None), ("c", "!"), (None, "blue"), ("d", "nowhere")]
    made = spark.createDataFrame([(i, t, 1, "x") for i, t in docs] + [(0, "Red fox", 1, "x")], "doc_id long, text string, score int, item string")
    asked = spark.createDataFrame(items, "item_id string, text string")
    want = _ranked(docs, items)
    for name, size in (("TERMS", 2), ("DOCS", 3), ("ITEMS", 1)):
        monkeypatch.setattr(ranking, name, size)
    got = {tuple(r) for r in rank_documents(made.limit(9), asked).collect()}
    assert got == want
    twice = [tuple(r)[:3] for r in rank_documents(made, asked).collect()]
    assert len(twice) == len(set(twice))
    assert {r[0] for r in rank_documents(made.limit(9), asked, most=1).collect()} == {"a", None}
    monkeypatch.setattr(ranking, "WAVE_BYTES", 4)
    assert {tuple(r) for r in rank_documents(made.limit(9), asked).collect()} == want
    assert rank_documents(made.limit(0), asked).count() == rank_documents(made, asked.limit(0)).count() == 0


def _mined(rows, anchors):
    rows = {i: (np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows
            if v is not None and label is not None and None not in v and np.isfinite(v).all()}
    out = set()
    for a in set(anchors) & set(rows):
        scored = sorted((-int(rows[a][0] @ v), i, label) for i, (v, label) in rows.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == rows[a][1]][:5]:
            fit = [(n, s) for s, n, label in scored if label != rows[a][1] and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out |= {(a, i, rank + 1, n, -p, -s) for rank, (n, s) in enumerate(fit)}
    return out


def test_negatives_equal_a_plain_scan(spark, sf001, odd, monkeypatch):
    for root, size in ((sf001, negatives.ROWS), (odd, 7)):
        monkeypatch.setattr(negatives, "ROWS", size)
        rows = spark.read.parquet(f"{root}/embeddings.parquet")
        want = _mined([tuple(r) for r in rows.select("vec_id", "embedding", "label").collect()], range(0, 500, 10))
        assert {tuple(r) for r in mine_negatives(rows, rows.where("vec_id % 10 = 0")).collect()} == want and want


def test_negatives_with_odd_rows_and_ties(spark):
    # Made-up vectors: many equal ones, negative scores, nulls and broken components.
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, i % 3 / 4], i % 2) for i in range(60)] + [(60, None, 1), (61, [1.0, None], 1), (62, [nan, 1.0], 0), (63, [inf, 1.0], 0),
                                                               (64, [1.0, 1.0], None), (65, [-1.0, 0.0], 5), (66, [1.0, 0.0], 5), (67, [0.0, 0.0], 6), (68, [0.0, 0.0], 6)]
    made = spark.createDataFrame([(*r, 1) for r in rows] + [(3, [1.0, 0.0], 1, 1)], "vec_id long, embedding array<double>, label int, rank int")
    got = mine_negatives(made, made.where("vec_id < 5 or vec_id > 59")).collect()
    assert {tuple(r) for r in got} == _mined(rows, [0, 1, 2, 3, 4, *range(60, 69)]) and len(got) == len(set(got))
    assert mine_negatives(made.limit(0), made).count() == mine_negatives(made, made.limit(0)).count() == 0
