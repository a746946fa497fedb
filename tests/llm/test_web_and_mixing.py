"""URL rules, web archives and source mixing against plain Python."""

import hashlib
import random
from collections import defaultdict
from fractions import Fraction

from shelfwise.llm.mixing import mix_sources, source_targets, training_order
from shelfwise.llm.url_filter import judge_urls
from shelfwise.llm.warc import full_path, read_records, write_archives

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", "", "allow")]
URLS = ["http://x.net/", "http://net/a", "https://EXAMPLE.Net/en/1?x", "http://a.example.net/en/xy", "http://net", None, "",
        "nothing", "http://badexample.net/en/", "ftp://é.org?q=/", "http://b.a.example.net/en/#/en/x", "http://x.net?/",
        "a://b://c.net/", "http://..net/", "http://net:80/", "http://X\n.net/"]


def slow_verdict(url):
    head, mark, rest = (url or "").partition("://")
    rest = rest if mark else ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c < "\x80" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules(spark):
    urls = URLS + [f"http://h{i}.{'net' if i % 3 else 'com'}/{i}" for i in range(2000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "host int, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for limit in (1 << 20, 0):  # a cascade, then the join for lists that are too long
        got = {r[0]: tuple(r.judged) for r in judge_urls(pages, rules, limit=limit).collect()}
        assert got == {i: slow_verdict(u) for i, u in enumerate(urls)}
    assert {r.judged.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_archive_round_trip(spark):
    long = "<p>é</p>" * 40
    rows = [(1, "http://a/ b\r\nX: y", "short"), (2, None, "short"), (3, "http://c", None), (4, "u", ""), (9, "u", long),
            (5, "u", long), (7, "v", long), (8, "v", long * 3000), (6, "w", "\r\n\r\n" * 30), (10, "w", "\r\n\r\n" * 30)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, offset int")
    got = {r.page_id: r for r in read_records(write_archives(pages)).collect()}
    assert len(got) == len(rows)
    least = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        data = (html or "").encode()
        first = least.setdefault(data, i) if len(data) >= 100 else i
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert (r.payload is None) if first != i else bytes(r.payload) == data
    index = write_archives(pages)
    assert {r.page_id for r in read_records(index.where("page_id in (5, 8)")).collect()} == {5, 8}
    assert read_records(write_archives(pages.limit(0))).count() == 0


def test_archives_lie_where_spark_writes(spark):
    assert full_path(spark, "/shared/a").startswith("file:/")
    before = spark.conf.get("fs.defaultFS", None)
    spark.conf.set("fs.defaultFS", "hdfs://storage:8020")
    try:
        assert full_path(spark, "/shared/a") == "hdfs://storage:8020/shared/a"
        assert full_path(spark, "file:/shared/a").startswith("file:/")
    finally:
        spark.conf.set("fs.defaultFS", before) if before else spark.conf.unset("fs.defaultFS")


def test_reading_tasks_follow_from_the_records_length(spark, monkeypatch):
    monkeypatch.setattr("shelfwise.llm.warc.TASK_BYTES", 2000)
    pages = spark.range(300).selectExpr("id page_id", "'u' url", "sha2(string(id), 512) html")
    index = write_archives(pages)
    read = read_records(index)
    assert read.rdd.getNumPartitions() == 1 + index.groupBy().sum("length").first()[0] // 2000 > 20
    assert {r.page_id for r in read.collect()} == set(range(300))


def slow_targets(sizes):
    names = sorted([s for s in sizes if s is not None]) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, target, open_ = Fraction(3, 2) * sum(sizes.values()), {}, set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in over or open_:
            target[s] = 2 * sizes[s] if over else level * weight[s]
        left -= sum(target[s] for s in over)
        open_ = open_ - over if over else set()
    return target


def test_mix(spark):
    text = lambda n: " ".join(["w"] * n) + " \n\t"
    rows = [(i, text(i % 40), f"s{i % 7}") for i in range(400)] + [(500 + i, text(30), "s1") for i in range(300)]
    rows += [(900, None, None), (901, text(9), None), (902, "", "void"), (903, text(5000), "big"), (904, text(1), "big")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    got = {r.doc_id: r.m for r in mix_sources(docs, ["doc_id"], "m").collect()}
    again = {r.doc_id: r.m for r in mix_sources(docs.repartition(5), ["doc_id"], "m").collect()}
    assert got == again and len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, t, s in rows:
        assert got[i].size == len((t or "").split())
        assert 0 <= got[i].taken <= 2 * got[i].size
        sizes[s] += got[i].size
        taken[s] += got[i].taken
    want = slow_targets(sizes)
    for i, _, s in rows:
        assert got[i].source_size == sizes[s] and abs(got[i].target - want[s]) < 1e-6
        assert abs(taken[s] - want[s]) <= 0.5
    mix = training_order(docs).collect()
    assert sum(r.mix.words for r in mix) == sum(taken.values())
    assert [r.mix.finish for r in mix] == sorted(r.mix.finish for r in mix)
    assert mix_sources(docs.limit(0), ["doc_id"], "m").count() == 0


def test_targets(spark):
    rng = random.Random(4)
    for most in (1, 30, 100_000):
        sizes = {f"s{i}": rng.randint(most // 3, most) for i in range(20)} | {None: 5}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got, want = {r.source: r.target for r in source_targets(table).collect()}, slow_targets(sizes)
        assert all(abs(got[s] - want[s]) < 1e-6 * most for s in sizes)
