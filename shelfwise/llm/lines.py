"""Line de-duplication: drop lines that occur earlier, in the same words or a few letters apart.

Two lines within ``edits`` edits of each other share, unchanged, at least one of ``edits + 1``
segments that the shorter line is cut into, moved by no more than the edits before or after it.
Segments are indexed under the length of their line; every line probes the lengths and places
where a partner's segment can lie.  Pairs found that way are verified by a banded edit distance
whose band is kept as the bits of one number for each count of edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.llm.graph import cut

EDITS = 2
SENT_LINES = 500_000
"""Most lines listed to every executor at once, as numbers; a longer list is joined by shuffle."""
SENT_BYTES = 16 << 20
"""The same for lists of removed lines, which have no fixed length."""


def _keys(lines: DataFrame, edits: int) -> DataFrame:
    """Keys of the segments that a partner of the same length or up to ``edits`` shorter may share.

    One row for each place where such a segment can lie; ``own`` marks the line's own segments.
    """
    places = [(less, i, move) for less in range(edits + 1) for i in range(edits + 1)
              # No more edits than i can lie before the segment, nor more than the rest after it.
              for move in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1)]
    place = F.explode(F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(p, ("less", "i", "move"))]) for p in places]))
    # With four bytes for each character, a place is found without reading all that comes before it.
    rows = lines.select("id", F.encode("line", "UTF-32").alias("wide")).select("id", "wide", place.alias("p"))
    size, parts = F.expr("octet_length(wide) div 4 - p.less").cast("int"), edits + 1
    # No line is indexed that has fewer characters than segments.
    rows = rows.select("id", "wide", "p", size.alias("size")).where(F.col("size") >= parts)
    # Segments are nearly equal: the last ones take one character more where the length has a rest.
    start = F.expr(f"size div {parts} * p.i + greatest(0, p.i - {parts} + size % {parts})").cast("int")
    end = F.expr(f"size div {parts} * (p.i + 1) + greatest(0, p.i + 1 - {parts} + size % {parts})").cast("int")
    return rows.select("id", F.xxhash64("p.i", "size", F.col("wide").substr((start + F.col("p.move")) * 4 + 1, (end - start) * 4))
                       .alias("key"), F.expr("p.less = 0 and p.move = 0").alias("own"))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` single-character edits apart.

    Bit ``i`` of the number for ``d`` edits tells whether the first ``j`` characters of ``b`` can
    be had from the first ``j - edits + i`` of ``a`` with ``d`` edits; one step moves ``j`` on by one
    and the band along with it.
    """
    width = 2 * edits + 1
    whole = (1 << width) - 1
    first = [((1 << (d + 1)) - 1) << edits & whole for d in range(edits + 1)]
    state = lambda values: F.struct(*[v.cast("long").alias(f"d{d}") for d, v in enumerate(values)])

    def step(words: Column, now: Column, j: Column) -> Column:
        letter, letters = F.get(words["b"], j), words["a"]
        same = F.lit(0).cast("long")
        for i in range(width):
            same = same + F.when(F.get(letters, j - edits + i) == letter, F.lit(1 << i)).otherwise(F.lit(0))
        # Rows before the first character of ``a`` do not exist.
        real = F.lit(whole).bitwiseAND(F.call_function("shiftleft", F.lit(whole), F.greatest(F.lit(0), F.lit(edits - 1) - j)))

        def move(same: Column) -> Column:
            made = [now["d0"].bitwiseAND(same)]
            for d in range(1, edits + 1):
                before = now[f"d{d - 1}"]
                made.append(now[f"d{d}"].bitwiseAND(same).bitwiseOR(before).bitwiseOR(F.shiftright(before, 1))
                            .bitwiseOR(F.shiftleft(made[-1], 1)).bitwiseAND(real))
            return state(made)

        return _once(same, move)

    def reached(words: Column) -> Column:
        end = F.aggregate(F.sequence(F.lit(0), F.size(words["b"]) - 1), state(map(F.lit, first)),
                          lambda now, j: step(words, now, j), lambda s: s[f"d{edits}"])
        at = F.greatest(F.lit(0), F.size(words["a"]) - F.size(words["b"]) + edits)
        return F.call_function("shiftright", end, at).bitwiseAND(F.lit(1)) == 1

    lengths = F.length(a) - F.length(b)
    return (F.when(F.abs(lengths) > edits, False).when((F.length(a) == 0) | (F.length(b) == 0), True)
            .otherwise(_once(F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b")), reached)))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lines(docs: DataFrame, text: str, *columns: Column) -> DataFrame:
    """The lines of all texts, without blank ones."""
    rows = docs.select(*columns, F.col(f"`{text}`").alias("body"))
    return rows.select(*rows.columns[:-1], F.posexplode_outer(F.split("body", "\n")).alias("at", "line")).where(
        F.col("line").rlike(r"(?U)\S"))


def _only(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows whose key is wanted; a short list of keys goes to the rows, a long one meets them."""
    return rows.join(F.broadcast(wanted) if wanted.count() <= SENT_LINES else wanted, key)


def _meet(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` with the columns of their group, without bringing a large group into one task.

    ``n`` is a group's number of rows and ``total`` that of all.  Groups with more than one row in
    ``SENT_LINES`` go to every executor; there are fewer than ``SENT_LINES`` of them.
    """
    large = F.broadcast(groups.where(F.col("n") * SENT_LINES > total))
    return rows.join(large, keys).unionByName(
        rows.join(large.select(*keys), keys, "left_anti").join(groups.where(F.col("n") * SENT_LINES <= total), keys))


def _letters(line: Column) -> Column:
    """For 64 classes of characters, one bit each: whether the line has an odd number of them.

    One edit takes a character away, adds one or both, so it turns at most two bits.
    """
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, letter: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter).bitwiseAND(F.lit(63)))))


def _same_start(a: Column, b: Column) -> Column:
    """How many characters two strings have in common at their start, up to 2 ** 21 - 1."""
    return F.aggregate(F.array(*[F.lit(1 << n) for n in range(20, -1, -1)]), F.lit(0), lambda at, more: F.when(
        (at + more <= F.least(F.length(a), F.length(b))) & (a.substr(at + 1, more) == b.substr(at + 1, more)),
        at + more).otherwise(at))


def _differing(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with what two strings have in common at both ends cut off, which keeps their
    distance; both come out reversed."""
    for turn in (False, True):
        cut_off = {c: F.col(c).substr(F.col("same") + 1, F.length(c)) for c in (a, b)}
        pairs = pairs.withColumn("same", _same_start(F.col(a), F.col(b))).withColumns(
            cut_off if turn else {c: F.reverse(rest) for c, rest in cut_off.items()}).drop("same")
    return pairs


def near_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """``a`` and ``b``, hashes of distinct lines (column ``line``) at most ``edits`` apart.

    Lines of up to ``edits`` characters have no pairs: they could be turned into any other.
    Segments that only one line has are dropped first.  Of the lines that share one, only those
    whose letters nearly agree become candidates, so that many variants of one line that differ in
    whole words do not all meet.
    """
    lines = lines.select(F.xxhash64("line").alias("id"), "line")
    keys = _keys(lines, edits)
    shared = cut(keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                 .where("least <> most").select("key"))
    found = cut(_only(keys, shared, "key").select("id", "key", "own").distinct())
    texts = cut(_only(lines, cut(found.select("id").distinct()), "id").distinct())
    found = found.join(texts.select("id", F.length("line").alias("size"), _letters(F.col("line")).alias("letters")), "id")
    pairs = (found.where("own").drop("own").join(found.drop("own").toDF("other", "key", "longer", "others"), "key")
             .where("size < longer or size = longer and id < other")
             .where(F.bit_count(F.col("letters").bitwiseXOR(F.col("others"))) <= 2 * edits)
             .select("id", "other").distinct())
    pairs = pairs.join(texts.withColumnRenamed("line", "x"), "id").join(texts.toDF("other", "y"), "other")
    return (cut(_differing(pairs, "x", "y")).where(within_edits(F.col("x"), F.col("y"), edits))
            .select(F.col("id").alias("a"), F.col("other").alias("b")))


def superseded(links: DataFrame) -> DataFrame:
    """``node``: the lines to drop so that each has a kept line before it among its ``links``.

    ``links`` has ``early`` and ``late`` lines that are nearly the same.  It is as if lines came one by
    one and each was dropped if a kept one is near: lines without earlier neighbours stay, those linked
    to them go, and neither counts any more for the lines that are left, which are settled in turn.
    """
    links, gone = cut(links), None
    while not links.isEmpty():
        kept = links.select(F.col("early").alias("node")).distinct().join(links.select(F.col("late").alias("node")), "node", "left_anti")
        near = cut(links.join(kept, F.col("early") == F.col("node")).select(F.col("late").alias("node")).distinct())
        gone = near if gone is None else gone.union(near)
        open_ = links.join(near, F.col("late") == F.col("node"), "left_anti")
        links = cut(open_.join(near, F.col("early") == F.col("node"), "left_anti"))
    return links.select(F.col("late").alias("node")) if gone is None else gone


def drop_repeated_lines(docs: DataFrame, *, id: str = "doc_id", text: str = "text", edits: int = EDITS,
                        name: str = "lines") -> DataFrame:
    """``docs`` without the lines that repeat a kept earlier line, exactly or within ``edits`` edits.

    Earlier is by id and place in the text, and each removed line has such a kept line.  ``name`` is a
    new struct column with the number of lines ``all`` and ``removed``.  Lines of
    up to ``edits`` characters are compared exactly, and blank lines stay.  A null text stays null, a text that loses all its lines becomes
    empty, and no document is dropped.  Null ids come last; rows that are equal in id and text are
    the same document and keep the same lines.
    """
    own = [F.xxhash64(F.lit(n), f"`{id}`", f"`{text}`").alias(f"own{n}") for n in range(2)]
    found = cut(_lines(docs, text, F.col(f"`{id}`").alias("id"), *own).select(
        "id", "own0", "own1", "at", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check")))
    place = F.struct(F.col("id").isNull().alias("late"), "id", "own0", "own1", "at")
    pairs = cut(near_lines(_lines(docs, text), edits))
    nodes = pairs.select(F.col("a").alias("hash")).union(pairs.select("b")).distinct()
    first = cut(found.join(nodes, "hash", "left_semi").groupBy("hash").agg(F.min(place).alias("first")))
    pairs = pairs.join(first.toDF("a", "x"), "a").join(first.toDF("b", "y"), "b")
    ahead = F.col("x") < F.col("y")
    old = cut(superseded(pairs.select(F.when(ahead, F.col("a")).otherwise(F.col("b")).alias("early"),
                                      F.when(ahead, F.col("b")).otherwise(F.col("a")).alias("late"))))
    old = F.broadcast(old) if old.count() <= SENT_LINES else old
    gone = found.join(old, F.col("hash") == F.col("node"), "left_semi").select("own0", "own1", "at")
    found = found.join(old, F.col("hash") == F.col("node"), "left_anti")
    many = cut(found.groupBy("hash", "check").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"))
    gone = cut(_meet(found, many, ["hash", "check"], found.count()).where(~place.eqNullSafe(F.col("first")))
               .select("own0", "own1", "at").union(gone).groupBy("own0", "own1").agg(F.collect_set("at").alias("gone")))
    size = gone.agg(F.sum(F.size("gone") * 4 + 48)).first()[0] or 0
    gone = F.broadcast(gone) if size <= SENT_BYTES else gone
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names).select("*", *[F.xxhash64(F.lit(n), names[docs.columns.index(id)], names[docs.columns.index(text)])
                                           .alias(f"own{n}") for n in range(2)]).join(gone, ["own0", "own1"], "left")
    body = F.col(names[docs.columns.index(text)])
    left = F.array_join(F.transform(F.filter(
        F.transform(F.split(body, "\n"), lambda line, at: F.struct(line.alias("line"), at.alias("at"))),
        lambda x: ~F.array_contains("gone", x["at"])), lambda x: x["line"]), "\n")
    counts = F.struct(F.coalesce(F.size(F.split(body, "\n")), F.lit(0)).cast("long").alias("all"),
                      F.greatest(F.coalesce(F.size("gone"), F.lit(0)), F.lit(0)).cast("long").alias("removed"))
    text_at = docs.columns.index(text)
    return rows.select(*[(F.when(F.col("gone").isNull(), body).otherwise(left) if i == text_at else F.col(c)).alias(docs.columns[i])
                         for i, c in enumerate(names)], counts.alias(name))
