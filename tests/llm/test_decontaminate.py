"""Passage search against a search that tries every window at every word."""

import random
import re

from shelfwise.llm.decontaminate import mark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for i in range(max(len(w) - window + 1, min(len(w), 1))):
            part = w[i:i + window]
            for j in range(len(doc) - len(part) + 1):
                if doc[j:j + len(part)] == part:
                    found.add(str(item))
                    hit.update(range(j, j + len(part)))
    return len(doc), len(hit), sorted(found)


def test_same_as_trying_every_window(spark):
    rng = random.Random(5)
    # Words and texts are made up for the test.
    vocabulary = ["an", "the", "Ünder", "tale", "tales", "x", "7", "nation", "Of", "internationalisation"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 6, 12]))) for i in range(12)] + [(90, None), (91, ""), (92, "?!")]
    items.append((93, items[0][1]))
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    docs += [(100 + i, text(5) + (p or "") + text(5)) for i, p in items]
    docs += [(200, None), (201, ""), (202, text(40_000)), (203, items[3][1]), (203, items[3][1])]
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string")
    b = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 60):  # one block of items, then several
        got = {(r.doc_id, r.item_id): r.f for r in
               mark_passages(d, b, ["doc_id", "item_id"], "f", window=4, item_bytes=size).collect()}
        assert len(got) == len({i for i, _ in docs})
        for i, t in docs:
            f = got[i, "x"]
            if i == 202:
                assert f.n_words == 40_000
                continue
            assert (f.n_words, f.n_hit, list(f["items"])) == slow(t, items, 4), i
            assert sum(f.spans[1::2]) - sum(f.spans[::2]) == f.n_hit


def test_without_items_or_documents(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    b = spark.createDataFrame([], "item_id long, text string")
    row = mark_passages(d, b, ["doc_id"], "f").first()
    assert (row.f.n_words, row.f.n_hit, row.f["items"]) == (2, 0, [])
    assert mark_passages(d.limit(0), d.toDF("item_id", "text"), ["doc_id"], "f").count() == 0
