"""Mixing sources to target weights by weighted fair queueing.

The documents of every source stand in a shuffled queue.  A document finishes at the virtual time
``words up to its end / target of its source``, so at any moment each source has been served in
proportion to its target.  The mix is the order of finish times, cut where the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
BUCKETS = 4096
"""Parts that each queue is summed up in, so that no source's queue has to pass through one task."""


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, repeats=REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from the columns ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share`` times all
    words.  No target exceeds ``repeats`` times its source; what is over goes to the others by
    weight.  That is one level, in words per unit of weight, up to which every source is filled:
    sources are taken from the one that is full at the lowest level until the rest can hold theirs.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(everything) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn(
        "cap", F.col("source_size") * float(repeats))
    ranked = ranked.withColumn("full_at", F.col("cap") / F.col("weight"))
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    ranked = ranked.withColumn("level", level)
    # Past the first source that can hold its share the levels only fall, so the highest is right.
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(whole)
    return ranked.withColumn("level", level).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, keep: list[str], name: str, *, id: str = "doc_id", source: str = "source",
                text: str = "text", weights=WEIGHTS, share=SHARE, repeats: int = REPEATS,
                seed: int = 17) -> DataFrame:
    """``keep`` columns of every document plus ``name``, what the mix takes of it.

    ``name`` is a struct: ``size`` of the text in words, ``source_size`` and ``target`` of its
    source, ``taken`` words, repeats counted, and ``finish``, the virtual time at which its first
    copy is done (at most 1 if the mix holds all of it).  All targets together are the budget, so
    it is used up at the virtual time 1; what is being served then is cut there, and each source
    gives its target to the word.  Null and empty texts have size 0 and give nothing.  The order
    depends on ids and ``seed`` alone, so reruns agree; rows with equal ids follow each other by
    size.
    """
    turn = F.xxhash64(F.lit(seed), F.col(f"`{id}`"))
    row = docs.select(
        F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)]).alias("row") if keep
        else F.lit(None).cast("int").alias("row"),
        F.col(f"`{source}`").alias("source"), count_words(F.col(f"`{text}`")).alias("size"),
        F.col(f"`{id}`").alias("id"), turn.alias("turn"), F.pmod(turn, F.lit(BUCKETS)).alias("bucket"))
    parts = row.groupBy("source", "bucket").agg(F.sum("size").alias("part"))
    queue = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = parts.withColumn("ahead", F.coalesce(F.sum("part").over(queue), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")), weights, share, repeats)
    plan = ahead.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select(
        F.col("p.source").alias("of"), F.col("p.bucket").alias("in"), "ahead", "source_size", "target")
    within = (Window.partitionBy("source", "bucket").orderBy("turn", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    served = (row.join(plan, F.expr("source <=> of and bucket = `in`"))
              .withColumn("start", F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0))))
    due = F.round("target").cast("long")
    taken = sum((F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), due - F.col("start") - F.col("source_size") * turn))
                 for turn in range(1, repeats)),
                F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), due - F.col("start"))))
    made = F.struct("size", "source_size", "target", taken.alias("taken"),
                    F.when(F.col("target") > 0, (F.col("start") + F.col("size")) / F.col("target")).alias("finish"))
    return served.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(keep)], made.alias(name))


def training_order(docs: DataFrame, name: str = "mix", *, id: str = "doc_id", source: str = "source", text: str = "text",
                   **options) -> DataFrame:
    """The mix itself: every taken document, once for each copy, sorted over the whole cluster by the
    virtual time at which the copy is done.

    The new struct column ``name`` has ``copy``, ``finish`` and ``words`` (how many of the copy's words
    the mix takes).  The documents may have columns of any other names.
    """
    own = [f"c{i}" for i in range(len(docs.columns))]
    at = dict(zip(docs.columns, own))
    mixed = mix_sources(docs.toDF(*own), own, "mixed", id=at[id], source=at[source], text=at[text], **options)
    copies = F.when(F.col("mixed.size") > 0, F.ceil(F.col("mixed.taken") / F.col("mixed.size"))).otherwise(0)
    each = mixed.where("mixed.taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    finish = F.col("mixed.finish") + (F.col("copy") - 1) * F.col("mixed.source_size") / F.col("mixed.target")
    words = F.least(F.col("mixed.size"), F.col("mixed.taken") - (F.col("copy") - 1) * F.col("mixed.size"))
    return each.select(*own, F.struct("copy", finish.alias("finish"), words.alias("words")).alias("made")).orderBy(
        "made.finish").toDF(*docs.columns, name)
