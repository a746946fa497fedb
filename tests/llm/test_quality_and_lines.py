"""Line de-duplication against comparing all lines; quality scores on documents not learned from."""

import random

from pyspark.sql import functions as F

from shelfwise.llm import lines
from shelfwise.llm.lines import drop_repeated_lines, near_lines, within_edits
from shelfwise.llm.quality import score_quality, train_quality


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def changed(rng, text, n):
    for _ in range(n):
        i, c = rng.randrange(len(text) + 1), rng.choice("abéc ")
        text = rng.choice([text[:i] + c + text[i:], text[:i] + text[i + 1:], text[:i] + c + text[i + 1:]])
    return text


def test_edit_distance(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(0, 9)))
    pairs = [(a := word(), changed(rng, a, rng.randint(0, 4))) for _ in range(500)] + [("", ""), ("ab", ""), ("", "abc")]
    d = spark.createDataFrame(pairs, "a string, b string")
    for k in (1, 2, 3):
        for a, b, near in d.select("a", "b", within_edits(F.col("a"), F.col("b"), k)).collect():
            assert near == (edits(a, b) <= k), (a, b, k)


def test_lines(spark):
    rng = random.Random(9)
    lines = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(20, 40))) for _ in range(60)]
    lines += [changed(rng, rng.choice(lines[:40]), rng.randint(1, 4)) for _ in range(120)] + ["short", "shirts", "", " ", "}", "{", "ab", "你好，世界。"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 8)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, docs[0][1]), (102, docs[0][1]), (None, docs[1][1]), (103, "x" * 50_000)]
    full = sorted({x for _, t in docs for x in (t or "").split("\n") if x.strip()})
    links = [(a, b) for a in full for b in full if a < b and min(len(a), len(b)) > 2 and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, at int")
    pairs = near_lines(spark.createDataFrame([(x,) for x in full], "line string")).distinct()
    assert pairs.selectExpr("least(a, b)", "greatest(a, b)").distinct().count() == len(links)
    near = {x: {x} for x in full}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    stay, want = set(), []
    for i, t in sorted(set(docs), key=lambda d: (d[0] is None, d[0] or 0)):
        kept = []
        for line in (t or "").split("\n"):
            if not line.strip() or not near[line] & stay:
                kept.append(line)
                stay.update([line] if line.strip() else [])
        want += [(i, t if t is None else "\n".join(kept))] * docs.count((i, t))
    got = [(r.doc_id, r.text) for r in drop_repeated_lines(frame).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def test_a_chain_of_edits_removes_only_what_is_near_a_kept_line(spark):
    docs = spark.createDataFrame([(i, "a" * (10 + 2 * i)) for i in range(7)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert [i for i, t in sorted(got.items()) if t] == [0, 2, 4, 6]


def test_every_removed_line_has_a_kept_one_nearby(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where("doc_id < 400")
    kept, by_length, removed = set(), {}, 0
    after = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    for r in docs.orderBy("doc_id").collect():
        left = (after[r.doc_id] or "").split("\n")
        for line in (r.text or "").split("\n"):
            if left and left[0] == line:
                left.pop(0)
                if line.strip() and line not in kept:
                    kept.add(line)
                    by_length.setdefault(len(line), []).append(line)
            elif line not in kept:
                removed += 1
                assert any(edits(line, k) <= 2 for n in range(-2, 3) for k in by_length.get(len(line) + n, [])), line
        assert left in ([], [""])
    assert removed


def test_short_lines_are_compared_too(spark):
    docs = spark.createDataFrame([(1, "你好，世界。\n}\n\nab"), (2, "你好，世界。\n{\n\n}"), (3, "ab\nshort\nshorts")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines.removed) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: ("你好，世界。\n}\n\nab", 0), 2: ("{\n", 2), 3: ("short", 2)}


def test_quality_on_unseen_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality(docs, labels.where(~unseen))
    rows = score_quality(docs, model, ["doc_id"], "score").join(labels.where(unseen), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) > 0.95 * len(good) * len(bad)


def test_quality_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "a " * 60_000, 1.0), (3, "é", 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (3, 0), (None, 1), (9, 0), (2, None)], "doc_id long, quality int")
    for some in (labels, labels.limit(0), labels.where("quality = 1")):
        rows = score_quality(docs, train_quality(docs, some), ["doc_id", "score"], "s").collect()
        assert len(rows) == 4 and all(0 <= r.s <= 1 for r in rows)
        assert rows[0].s == rows[1].s
    assert score_quality(docs.limit(0), 0.5, ["doc_id"], "s").count() == 0


def test_frequent_and_rare_lines_meet_their_groups_alike(spark, monkeypatch):
    monkeypatch.setattr(lines, "SENT_LINES", 3)  # groups over a third of all rows are sent, others shuffled
    rows = spark.createDataFrame([(i, k) for i, k in enumerate("aaaaaabbcd")], "at int, k string")
    groups = rows.groupBy("k").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    got = {(r.at, r.first) for r in lines._meet(rows, groups, ["k"], 10).collect()}
    assert got == {(i, 0) for i in range(6)} | {(6, 6), (7, 6)}
