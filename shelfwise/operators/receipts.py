"""Stock commands whose guards do not depend on order: PUT, SET and REMOVE.

These need no sequential fold:

* PUT checks only static facts (quantity, known cell, known product) and only
  adds, so the result is an aggregate per (cell, product) outer-joined to the
  opening stock.
* SET never creates or deletes a balance, so whether a balance exists is
  fixed by the opening stock; the highest accepted seq per balance wins.
* REMOVE only deletes and nothing re-creates, so the lowest seq per existing
  balance is accepted and every later one finds nothing.

They return the same ``StockRun`` as the general engine, which agrees with them
on single-kind feeds (tested).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.movements import StockRun, distinct_commands, judge_static

_PAIR = ["cell_id", "product_id"]


def _verdicts(judged: DataFrame, reason) -> DataFrame:
    return judged.select(
        "seq", F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"), F.lit(None).cast("bigint").alias("available"), "kind",
        "product_id", "cell_id", "to_cell_id", "quantity", "user_id", "ts")


def _log(accepted: DataFrame, typ: str, quantity) -> DataFrame:
    return accepted.select("seq", F.lit(0).cast("bigint").alias("sub"), F.lit(typ).alias("type"),
                           "product_id", "cell_id", F.lit(None).cast("bigint").alias("to_cell_id"),
                           quantity.alias("quantity"), "user_id", "ts")


def _opening(opening: DataFrame) -> DataFrame:
    return opening.select(F.col("id").alias("balance_id"), "cell_id", "product_id", "quantity",
                          "placed_at")


def put_stock(commands: DataFrame, opening: DataFrame, cells: DataFrame,
              products: DataFrame) -> StockRun:
    """Apply every PUT: add to the balance or create it (placed_at = first receipt's ts)."""
    cmds = distinct_commands(commands.where(F.col("kind") == "PUT"))
    judged = judge_static(cmds, cells, products).checkpoint()
    accepted = judged.where(F.col("static_reason").isNull())
    added = accepted.groupBy(*_PAIR).agg(F.sum("quantity").alias("added"),
                                         F.min_by("ts", "seq").alias("first_ts"))
    o = _opening(opening)
    joined = o.join(added, _PAIR, "full_outer")
    balances = joined.select(
        "cell_id", "product_id",
        (F.coalesce("quantity", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("bigint")
        .alias("quantity"),
        F.when(F.col("balance_id").isNotNull(), F.col("placed_at")).otherwise(F.col("first_ts"))
        .alias("placed_at"),
        "balance_id")
    log = _log(accepted, "PUT", F.col("quantity"))
    return StockRun(balances=balances, verdicts=_verdicts(judged, F.col("static_reason")),
                    log=log, touched_cells=accepted.select("cell_id").distinct(), rounds=0)


def set_stock(commands: DataFrame, opening: DataFrame) -> StockRun:
    """Apply every SET: overwrite an existing balance; zero keeps the row."""
    cmds = distinct_commands(commands.where(F.col("kind") == "SET"))
    o = _opening(opening)
    exists = o.select(*_PAIR, F.lit(True).alias("_exists")).dropDuplicates(_PAIR)
    judged = cmds.join(exists, _PAIR, "left").checkpoint()
    q = F.col("quantity")
    reason = (F.when(q.isNull() | (q < 0), "invalid_quantity")
              .when(F.col("_exists").isNull(), "no_stock_row"))
    accepted = judged.where(reason.isNull())
    last = accepted.groupBy(*_PAIR).agg(F.max_by("quantity", "seq").alias("new_quantity"))
    balances = (o.join(last, _PAIR, "left")
                .select("cell_id", "product_id",
                        F.coalesce("new_quantity", "quantity").alias("quantity"), "placed_at",
                        "balance_id"))
    return StockRun(balances=balances, verdicts=_verdicts(judged, reason),
                    log=_log(accepted, "UPDATE", F.col("quantity")),
                    touched_cells=accepted.select("cell_id").distinct(), rounds=0)


def remove_stock(commands: DataFrame, opening: DataFrame) -> StockRun:
    """Apply every REMOVE: the first one per existing balance deletes it, repeats find nothing."""
    cmds = distinct_commands(commands.where(F.col("kind") == "REMOVE"))
    o = _opening(opening)
    old = o.select(*_PAIR, F.col("quantity").alias("_old")).dropDuplicates(_PAIR)
    first = Window.partitionBy(*_PAIR).orderBy("seq")
    judged = (cmds.join(old, _PAIR, "left")
              .withColumn("_rank", F.row_number().over(first)).checkpoint())
    reason = F.when(F.col("_old").isNull() | (F.col("_rank") > 1), "no_stock_row")
    accepted = judged.where(reason.isNull())
    balances = (o.join(accepted.select(*_PAIR), _PAIR, "left_anti")
                .select("cell_id", "product_id", "quantity", "placed_at", "balance_id"))
    return StockRun(balances=balances, verdicts=_verdicts(judged, reason),
                    log=_log(accepted, "REMOVE", F.col("_old")),
                    touched_cells=accepted.select("cell_id").distinct(), rounds=0)
