"""Units of stock that can be settled apart: whole products, or groups of a busy product's cells.

A receipt, count, removal or withdrawal changes one balance, and a move links two cells.  Cells of a
product that no move links never influence each other, so a product with very many commands is
settled in as many tasks as it has groups of linked cells.  A shipment draws on all cells of its
product and keeps them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import round_result

BUSY_PRODUCT = 10_000
"""Commands from which on a product with moves is worth splitting; the results are the same."""

UNIT = ["product_id", "unit"]
_MOVES = "kind IN ('MOVE', 'MOVE_CHECKED')"


def assign_units(commands: DataFrame, opening: DataFrame,
                 busy: int = BUSY_PRODUCT) -> tuple[DataFrame, DataFrame, bool]:
    """Commands and opening balances with their ``unit``, and whether any move has to be checked.

    ``unit`` is 0 for all rows of a product that stays whole, else the smallest cell of the group.
    Commands need a known product and cell.
    """
    feed = commands.groupBy("product_id").agg(
        F.bool_or(F.col("kind") == "SHIP").alias("ships"), F.bool_or(F.expr(_MOVES)).alias("moves"),
        F.bool_or(F.col("kind") == "MOVE_CHECKED").alias("checked"), F.count("*").alias("n"))
    splits = ~F.col("ships") & (F.col("n") > busy)
    any_of = feed.agg(F.bool_or(F.col("ships") | F.col("moves")).alias("coupled"),
                      F.bool_or("checked").alias("checked"), F.bool_or(splits).alias("splits")).first()
    if not any_of.coupled:
        return _with_unit(commands, F.col("cell_id")), _with_unit(opening, F.col("cell_id")), False
    if not any_of.splits:
        whole = F.lit(0).cast("bigint")
        return _with_unit(commands, whole), _with_unit(opening, whole), bool(any_of.checked)

    # Few products can have that many commands.
    split = F.broadcast(feed.where(splits).select("product_id", F.lit(True).alias("_split")).checkpoint())
    links = commands.where(_MOVES).join(split, "product_id", "left_semi").select(
        "product_id", F.col("cell_id").alias("a"), F.col("to_cell_id").alias("b"))
    linked = linked_cells(links)
    groups = linked.select("product_id", F.col("a").alias("cell_id"), F.col("b").alias("_first"))

    def place(rows: DataFrame) -> DataFrame:
        unit = F.when(F.col("_split"), F.coalesce("_first", "cell_id")).otherwise(F.lit(0))
        return _with_unit(rows.join(split, "product_id", "left").join(groups, ["product_id", "cell_id"], "left"),
                          unit).drop("_split", "_first")

    placed = place(commands).checkpoint(), place(opening).checkpoint()
    linked.unpersist()
    return *placed, bool(any_of.checked)


def _with_unit(rows: DataFrame, unit: Column) -> DataFrame:
    return rows.withColumn("unit", unit.cast("bigint"))


def linked_cells(links: DataFrame) -> DataFrame:
    """Every linked cell ``a`` but the smallest of its group, with that smallest cell as ``b``.

    Links are rewired until each group is a star around its smallest cell: first a cell's larger
    neighbours, then its smaller ones are linked to the smallest of them.  The number of passes
    grows with the logarithm of the cells, not with the length of a chain of moves.  The result is cached.
    """
    at = ["product_id", "a"]

    def tidy(rows: DataFrame) -> DataFrame:
        return rows.where("a <> b").select("product_id", F.greatest("a", "b").alias("a"),
                                           F.least("a", "b").alias("b")).distinct()

    def state(rows: DataFrame):
        return rows.agg(F.count("*"), F.sum(F.xxhash64("product_id", "a", "b").cast("decimal(38,0)"))).first()

    links = round_result(tidy(links))
    before, now = None, state(links)
    while now != before:
        both = links.unionByName(links.select("product_id", F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(*at).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        last = links
        links = tidy(both.join(least, at).where("b > a").select("product_id", F.col("b").alias("a"),
                                                                F.col("m").alias("b")))
        least = links.groupBy(*at).agg(F.min("b").alias("m"))
        links = round_result(tidy(links.join(least, at).select("product_id", F.col("b").alias("a"), F.col("m").alias("b"))
                                  .unionByName(least.select("product_id", "a", F.col("m").alias("b")))), last)
        before, now = now, state(links)
    return links
