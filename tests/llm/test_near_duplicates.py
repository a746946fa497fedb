"""Near-duplicate links and groups against comparing every pair."""

import random

import numpy as np
import xxhash

from shelfwise.llm.graph import components
from shelfwise.llm.lattice import link_embeddings
from shelfwise.llm.simhash import fingerprint, mark_near_duplicates, near_groups


def least_reachable(nodes, links):
    label = {n: n for n in nodes}
    while True:
        moved = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                moved = True
        if not moved:
            return label


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    links += [(1000 + i, 1001 + i) for i in range(40)] + [(5000, 5000 - i) for i in range(50)] + [(7, 7)]
    want = least_reachable({x for pair in links for x in pair}, links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {n: want[n] for n in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_fingerprint(text, shingle=3):
    words = text.lower().split()
    if not words:
        return 0
    parts = [words[i:i + shingle] for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint():
    for text in ("", " \t", "one", "one two", "One tWo three", "Éa b c d b c d É\x85x", "a b c " * 50):
        assert fingerprint(text.encode()) == slow_fingerprint(text.encode())


def test_fingerprint_groups(spark, monkeypatch):
    """More fingerprints than a shard holds, with partners on both sides of every border."""
    monkeypatch.setattr("shelfwise.llm.simhash.SHARD_ROWS", 300)
    monkeypatch.setattr("shelfwise.llm.simhash.COMPARE", 4000)
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(1500)]
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    prints += [flip(rng.choice(prints[:1500]), rng.randint(0, 4)) for _ in range(1200)]
    prints += [flip(12345, rng.randint(0, 3)) for _ in range(600)]
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    own = np.unique(np.array(prints, np.int64))
    near = np.bitwise_count(own.view("<u8")[:, None] ^ own.view("<u8")[None]) <= 2
    links = [(int(own[a]), int(own[b])) for a, b in zip(*np.nonzero(near)) if a < b]
    want = least_reachable([int(x) for x in own], links)
    got = {r.node: r.component for r in near_groups(spark.createDataFrame([(p,) for p in prints], "print long")).collect()}
    assert got == {n: want[n] for pair in links for n in pair}


def test_documents(spark):
    long = " ".join(f"w{i}" for i in range(30_000))  # made-up text
    rows = [(5, "a b c d"), (3, "A  b\nc d"), (9, None), (8, ""), (7, "  "), (1, long), (2, long + " end"),
            (11, "something else altogether"), (11, "something else altogether")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int")
    got = sorted((r[0], r[2]) for r in mark_near_duplicates(docs).collect())
    assert got == [(1, 1), (2, 1), (3, 3), (5, 3), (7, 7), (8, 7), (9, 7), (11, 11), (11, 11)]
    assert mark_near_duplicates(docs.limit(0)).count() == 0


def test_embeddings(spark, monkeypatch):
    monkeypatch.setattr("shelfwise.llm.lattice.BLOCK_ROWS", 50)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 64))
    near = base[rng.integers(0, 100, 500)] + rng.normal(size=(500, 64)) * rng.uniform(0, 0.6, (500, 1))
    crowd = base[0] + rng.normal(size=(200, 64)) * 0.1
    x = np.concatenate([base, near, crowd, base[:40]]).astype(np.float32)
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    n = len(rows)
    rows += [(n, None), (n + 1, []), (n + 2, [0.0] * 64), (n + 3, [float("nan")] * 64), (n + 4, [None] * 64),
             (n + 5, [1.0, 2.0]), (n + 6, [2.0, 4.0]), (n + 7, [float("inf")] * 64)]
    got = {r.vec_id: (r.n_links, r.component) for r in link_embeddings(
        spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label string")).collect()}
    assert len(got) == len(rows)
    y = x.astype(np.float64)
    y /= np.linalg.norm(y, axis=1)[:, None]
    linked = (y @ y.T >= 0.9) & ~np.eye(n, dtype=bool)
    found, true = np.array([got[i][0] for i in range(n)]), linked.sum(1)
    assert (found <= true).all() and found.sum() >= 0.97 * true.sum()
    want = least_reachable(range(n), [(int(a), int(b)) for a, b in zip(*np.nonzero(linked))])
    assert np.mean([got[i][1] == want[i] for i in range(n)]) > 0.97
    assert all(got[n + i] == (0, n + i) for i in (0, 1, 2, 3, 4, 7))
    assert got[n + 5] == got[n + 6] == (1, n + 5)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert link_embeddings(empty).count() == 0
