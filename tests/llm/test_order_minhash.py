"""Order-aware fingerprints against a plain reading of their definition."""

import random

from shelfwise.llm import order_minhash as om
from pyspark.sql import functions as F


def _like(a, b):
    a, b = om.fingerprint([a, b])
    return sum(a[i:i + 8] == b[i:i + 8] for i in range(0, len(a), 8)) / om.PARTS


def _text(seed, words=400):
    turn = random.Random(seed)
    return " ".join("".join(turn.choices("abcdefghij", k=turn.randint(2, 9))) for _ in range(words))


def test_likeness_follows_edits_and_order():
    text, other = _text(1), _text(2)
    half = len(text) // 2
    assert _like(text, text) == 1 and _like(text, other) == 0
    slightly = text[:half] + "x" + text[half + 1:]
    assert _like(text, slightly) > 0.8
    assert _like(text, slightly) > _like(text, text[:-half] + other[:half]) > 0
    moved = text[half:] + text[:half]
    assert 0.25 < _like(text, moved) < 0.75  # both hold nearly the same pieces
    assert _like("ab" * 300, "ab" * 900) < 1  # repeated pieces count by number


def test_slices_and_neighbours_change_nothing(monkeypatch):
    texts = ["", "a", "short", "x" * 5000, "é" * 40, _text(3, 3000), _text(4), "", "😀 " * 30, "aaaaaaaaaaaaaaaab"]
    alone = [om.fingerprint([t])[0] for t in texts]
    assert om.fingerprint(texts) == alone and len(set(alone)) == len(set(texts))
    monkeypatch.setattr(om, "SLICE_CHARS", 50)
    assert om.fingerprint(texts) == alone and om.fingerprint([]) == []
    assert {len(f) for f in alone} == {8 * om.PARTS}


def test_least_pieces_in_text_order():
    """The definition, with the module's own hashes of numbered pieces."""
    import numpy as np

    text = _text(5, 60) * 2
    pieces, many = om._pieces([text])
    assert many.tolist() == [len(text) - om.PIECE + 1]
    seen, numbered = {}, []
    for piece in pieces.tolist():
        seen[piece] = seen.get(piece, -1) + 1
        numbered.append((piece + seen[piece] * int(om._STEP)) % 2 ** 64)
    order = (om._stirred(np.array(numbered, np.uint64)) >> np.uint64(32)).tolist()
    for part, times in enumerate(om._TURNS.tolist()):
        low, high = sorted(sorted(range(len(order)), key=lambda i: (order[i] * times % 2 ** 32, i))[:2])
        want = om._stirred(om._stirred(pieces[[low]]) * om._STEP + pieces[[high]]) >> np.uint64(32)
        assert om.sketch([text])[0, part] == want[0]


def test_columns_of_a_table(spark):
    rows = [(1, "one text that is long enough", None, "c0"), (2, None, "", "c0"), (2, None, "", "c0"), (3, "same", "same", None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, c0 string, made0 string")
    got = om.add_fingerprints(made, {"text": "f", "c0": "g"}).withColumn("like", om.likeness(F.col("f"), F.col("g"))).orderBy("doc_id").collect()
    assert [tuple(r)[:4] for r in got] == rows and [r.like for r in got] == [0, 1, 1, 1]
    assert om.add_fingerprints(made.limit(0), {"text": "f"}).count() == 0
