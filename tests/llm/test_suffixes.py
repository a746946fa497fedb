"""Repeated passages against a search that compares all strings of the given length."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from shelfwise.llm.suffixes import _sort_by_anchor, remove_repeats, suffix_order


def test_suffix_order():
    rng = random.Random(1)
    for n in [*range(1, 40), 500]:
        for kinds in (1, 2, 30):
            s = [rng.randint(1, kinds) for _ in range(n)]
            assert suffix_order(np.array(s)).tolist() == sorted(range(n), key=lambda i: s[i:])


def slow(texts, size):
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return out


def test_same_as_counting_all_strings(spark, monkeypatch):
    rng = random.Random(2)
    text = lambda n, letters="abcdefé ": "".join(rng.choice(letters) for _ in range(n))
    shared = [text(rng.randint(30, 200)) for _ in range(8)]
    texts = ["".join(rng.choice([text(rng.randint(0, 90)), rng.choice(shared)[rng.randint(0, 20):]])
                     for _ in range(rng.randint(0, 6))) for _ in range(150)]
    texts += [None, "", "a" * 39, "a" * 40, "a" * 500, text(3000, "ab"), texts[0], texts[0], text(20_000)]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    want = sorted((i // 2, *w) for i, w in enumerate(slow([(t or "").encode() for t in texts], 40)))
    for crowd in (2000, 3):  # sorted by anchor, then with most anchors counted as crowded
        monkeypatch.setattr("shelfwise.llm.suffixes.CROWD", crowd)
        rows = remove_repeats(docs, ["doc_id"], "r", size=40).collect()
        got = sorted((r.doc_id, r.r.n_bytes, r.r.n_removed, r.r.n_spans, bytes(r.r.kept)) for r in rows)
        assert got == want
    assert remove_repeats(docs.limit(0), ["doc_id"], "r").count() == 0


def test_equal_stretches_are_sorted_once():
    shared = bytes(range(50))
    rows = [(1, 10, b"x" + shared)] * 5 + [(1, 11, b"y" + shared)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["anchor", "whole", "text"])
    made = [r for b in _sort_by_anchor(40)([batch]) for r in b.to_pylist()]
    assert made == [{"anchor": 1, "whole": w, "spans": [1, 12]} for w in (10, 11)]
