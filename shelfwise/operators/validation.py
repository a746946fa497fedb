"""Reference checks on stock commands and the replay of the movement log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.movements import distinct_commands


def validate_references(commands: DataFrame, cells: DataFrame, products: DataFrame) -> DataFrame:
    """Per distinct seq: whether its cells and product exist, else the first missing one.

    Existence probes are left joins against the key columns, so neither side
    is collected and a skewed product is split by adaptive execution.
    """
    cmds = distinct_commands(commands)
    # Ids are unique in cells and products: each probe matches at most one row.
    src = cells.select(F.col("id").alias("_src"))
    tgt = cells.select(F.col("id").alias("_tgt"))
    prd = products.select(F.col("id").alias("_prd"))
    j = (cmds.join(src, F.col("cell_id") == F.col("_src"), "left")
         .join(tgt, F.col("to_cell_id") == F.col("_tgt"), "left")
         .join(prd, F.col("product_id") == F.col("_prd"), "left"))
    kind = F.col("kind")
    reason = (F.when((kind != "SHIP") & F.col("_src").isNull(), "unknown_cell")
              .when(kind.isin("MOVE", "MOVE_CHECKED") & F.col("_tgt").isNull(),
                    "unknown_target_cell")
              .when(F.col("_prd").isNull(), "unknown_product"))
    return j.select("seq", reason.isNull().alias("valid"), reason.alias("reason"))


def rebuild_balances_from_log(operations: DataFrame) -> DataFrame:
    """Replay the log from empty stock, without guards, to the balances it implies.

    Each log row changes one or two (cell, product) balances independently, so
    the replay is per balance: additive steps (PUT, TAKE, both legs of MOVE)
    and resets (UPDATE sets, REMOVE deletes).  A balance ends at the value of
    its last reset plus every additive step after it; after an additive step a
    balance at exactly 0 is deleted, while an UPDATE to 0 keeps it.  One
    shuffle by balance serves both the window and the final aggregate.
    """
    t, q = F.col("type"), F.col("quantity")
    legs = F.array(
        F.struct(F.col("cell_id").alias("cell"), F.lit(0).alias("step"),
                 F.when(t == "PUT", q).when(t.isin("TAKE", "MOVE"), -q).alias("add"),
                 F.when(t == "UPDATE", F.lit("S")).when(t == "REMOVE", F.lit("R")).alias("reset"),
                 F.when(t == "UPDATE", q).alias("set_to")),
        F.struct(F.col("to_cell_id").alias("cell"), F.lit(1).alias("step"),
                 F.when((t == "MOVE") & F.col("to_cell_id").isNotNull(), q).alias("add"),
                 F.lit(None).cast("string").alias("reset"),
                 F.lit(None).cast("bigint").alias("set_to")))
    events = (operations.where(t.isin("PUT", "TAKE", "MOVE", "UPDATE", "REMOVE"))
              .select("id", "product_id", F.explode(legs).alias("e"))
              .select("id", "product_id", F.col("e.cell").alias("cell_id"), "e.step", "e.add",
                      "e.reset", "e.set_to")
              .where(F.col("add").isNotNull() | F.col("reset").isNotNull()))
    order_key = F.struct("id", "step")
    pair = Window.partitionBy("cell_id", "product_id")
    marked = events.withColumn(
        "last_reset", F.max(F.when(F.col("reset").isNotNull(), order_key)).over(pair))
    after = F.col("last_reset").isNull() | (order_key > F.col("last_reset"))
    is_last_reset = F.col("last_reset").isNotNull() & (order_key == F.col("last_reset"))
    per_pair = marked.groupBy("cell_id", "product_id").agg(
        F.sum(F.when(after & F.col("add").isNotNull(), F.col("add"))).alias("added"),
        F.count(F.when(after & F.col("add").isNotNull(), 1)).alias("adds_after"),
        F.max(F.when(is_last_reset, F.col("reset"))).alias("reset"),
        F.max(F.when(is_last_reset, F.col("set_to"))).alias("base"))
    quantity = (F.coalesce(F.when(F.col("reset") == "S", F.col("base")), F.lit(0))
                + F.coalesce("added", F.lit(0)))
    exists = F.when(F.col("adds_after") > 0, quantity != 0).otherwise(F.col("reset") == "S")
    return per_pair.where(exists).select("cell_id", "product_id",
                                         quantity.cast("bigint").alias("quantity"))
