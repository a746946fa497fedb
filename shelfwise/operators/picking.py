"""Shipment planning against opening stock, and receipts that only fill gaps.

``allocate_pick`` plans each shipment demand alone: a demand of q for product
p visits p's balances by ascending cell id, taking min(balance, remaining)
until nothing remains.  Before balance i the remaining amount is
q - before_i (the sum of earlier balances), so balance i is visited exactly
when every earlier running total P_j = before_j + b_j stayed below q, and the
demand is met at the first i whose running total reaches q.  With M_i the
running maximum of P, the stopping balance is the first i with M_i >= q.

Pairing every demand with every balance of its product would be quadratic in
a hot product.  Instead demands and balances are merged in one sort per
product on M (an as-of search by window): the stopping index of each demand
is the smallest balance index at or above its quantity.  The visited rows are
then generated by exploding 1..k per demand and equi-joining on
(product, index), so the work is proportional to the rows produced.  Running
totals are computed per chunk of cell ids with a small per-product offset
table, so a product stocked in a great many cells is spread over many tasks.
Demands of equal size share one search, so a product in very many demands
brings only its distinct quantities into a window.

``allocate_pick_by_age`` is the same plan with the oldest balances first; its
chunks are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.movements import distinct_commands


def ship_demands(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct SHIP commands with a positive quantity for a known product."""
    ships = distinct_commands(commands.where(F.col("kind") == "SHIP"))
    known = products.select(F.col("id").alias("product_id"))
    return (ships.where(F.col("quantity").isNotNull() & (F.col("quantity") > 0))
            .join(known, "product_id", "left_semi")
            .select("seq", "product_id", F.col("quantity").alias("demand")))


CELLS_PER_CHUNK = 1024


def indexed_balances(inventory: DataFrame, products_wanted: DataFrame,
                      cells_per_chunk: int = CELLS_PER_CHUNK,
                      by_age: bool = False) -> tuple[DataFrame, DataFrame]:
    """Balances of the wanted products with position and running totals, by cell id or by age.

    A product stocked in very many cells must not put all its balances in one
    task, so balances are windowed per (product, chunk of cell ids or day); a small
    table with one row per (product, chunk) carries each chunk's offsets (rows
    and quantity before it, highest running total before it).

    Returns (balances with idx, before, reach_max; chunk table with end_max).
    """
    chunk, order = F.floor(F.col("cell_id") / F.lit(cells_per_chunk)), ["cell_id", "id"]
    if by_age:
        # Balances without a date come last, in chunks of cell ids above every day.
        chunk = F.coalesce(F.unix_date(F.to_date("placed_at")).cast("bigint"), F.lit(1 << 40) + chunk)
        order = [F.asc_nulls_last("placed_at"), *order]
    inv = (inventory.select("id", "cell_id", "product_id", "quantity", "placed_at")
           .join(products_wanted, "product_id", "left_semi").withColumn("chunk", chunk))
    local = Window.partitionBy("product_id", "chunk").orderBy(*order)
    local_run = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inv = (inv.withColumn("local_idx", F.row_number().over(local))
           .withColumn("local_reach", F.sum("quantity").over(local_run))
           .withColumn("local_max", F.max("local_reach").over(local_run)))
    chunks = inv.groupBy("product_id", "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("total"),
        F.max("local_reach").alias("cmax"))
    prior = (Window.partitionBy("product_id").orderBy("chunk")
             .rowsBetween(Window.unboundedPreceding, -1))
    chunks = (chunks.withColumn("off_n", F.coalesce(F.sum("n").over(prior), F.lit(0)))
              .withColumn("off_q", F.coalesce(F.sum("total").over(prior), F.lit(0))))
    through = (Window.partitionBy("product_id").orderBy("chunk")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chunks = (chunks.withColumn("end_max", F.max(F.col("off_q") + F.col("cmax")).over(through))
              .withColumn("off_max", F.max(F.col("off_q") + F.col("cmax")).over(prior)))
    bal = (inv.join(chunks.select("product_id", "chunk", "off_n", "off_q", "off_max"),
                    ["product_id", "chunk"])
           .withColumn("idx", F.col("off_n") + F.col("local_idx"))
           .withColumn("reach", F.col("off_q") + F.col("local_reach"))
           .withColumn("before", F.col("reach") - F.col("quantity"))
           .withColumn("reach_max", F.greatest(F.coalesce("off_max", F.col("off_q")
                                                           + F.col("local_max")),
                                               F.col("off_q") + F.col("local_max"))))
    return bal, chunks.select("product_id", "chunk", "end_max")


def _plan(inventory: DataFrame, demands: DataFrame, cells_per_chunk: int = CELLS_PER_CHUNK,
          by_age: bool = False) -> tuple[DataFrame, DataFrame]:
    """(demands with stop index k or null, indexed balances of the demanded products)."""
    wanted = demands.select("product_id").distinct()
    bal, chunks = indexed_balances(inventory, wanted, cells_per_chunk, by_age)
    return stopping_balances(demands, bal, chunks), bal


def stopping_balances(demands: DataFrame, bal: DataFrame, chunks: DataFrame) -> DataFrame:
    """Demands with k, the index of the first balance whose running total reaches them, or null.

    First each demanded quantity of a product finds its chunk: the first chunk
    whose highest running total reaches it (an as-of window over the small
    chunk table).  Then, inside that chunk, the first balance whose running
    maximum reaches it (an as-of window per product and chunk).
    """
    asked = demands.select("product_id", F.col("demand").alias("key")).distinct()
    none = F.lit(None).cast("bigint")
    # Descending key: every chunk or balance that reaches the quantity is seen
    # before it, the first among them last.
    w_chunk = (Window.partitionBy("product_id")
               .orderBy(F.col("key").desc(), F.col("is_d"), F.col("chunk").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    located = (chunks.select("product_id", F.col("end_max").alias("key"), F.lit(0).alias("is_d"), "chunk")
               .unionByName(asked.select("product_id", "key", F.lit(1).alias("is_d"), none.alias("chunk")))
               .withColumn("target", F.last("chunk", ignorenulls=True).over(w_chunk))
               .where("is_d = 1 and target is not null"))
    w = (Window.partitionBy("product_id", "chunk")
         .orderBy(F.col("key").desc(), F.col("is_d"), F.col("idx").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = (bal.select("product_id", "chunk", F.col("reach_max").alias("key"),
                         F.lit(0).alias("is_d"), "idx")
              .unionByName(located.select("product_id", F.col("target").alias("chunk"), "key",
                                          "is_d", none.alias("idx"))))
    stops = (merged.withColumn("k", F.last("idx", ignorenulls=True).over(w)).where("is_d = 1")
             .select("product_id", F.col("key").alias("demand"), "k"))
    return demands.join(stops, ["product_id", "demand"], "left")


def _visits(planned: DataFrame, bal: DataFrame) -> DataFrame:
    """One row per balance that a covered demand visits, and what it takes there."""
    visits = (planned.where(F.col("k").isNotNull())
              .select("seq", "product_id", "demand",
                      F.explode(F.sequence(F.lit(1), F.col("k"))).alias("idx")))
    rows = visits.join(bal.select("product_id", "idx", "cell_id", "placed_at", "quantity", "before"),
                       ["product_id", "idx"])
    take = F.least(F.col("quantity"), F.col("demand") - F.col("before"))
    return rows.select("seq", "product_id", "cell_id", "placed_at",
                       take.cast("bigint").alias("quantity_to_take"),
                       F.col("quantity").alias("initial_quantity"))


def allocate_pick(inventory: DataFrame, demands: DataFrame,
                  cells_per_chunk: int = CELLS_PER_CHUNK) -> DataFrame:
    """Per accepted demand, one row per visited balance: how much to take from it."""
    return _visits(*_plan(inventory, demands, cells_per_chunk)).drop("placed_at")


def allocate_pick_by_age(inventory: DataFrame, demands: DataFrame) -> DataFrame:
    """As ``allocate_pick``, but the balance placed longest ago is drawn on first.

    Undated balances come last; balances of one age are visited by cell id.
    """
    return _visits(*_plan(inventory, demands, by_age=True))


def pick_shortfalls(inventory: DataFrame, demands: DataFrame,
                    cells_per_chunk: int = CELLS_PER_CHUNK) -> DataFrame:
    """Demands the opening stock cannot cover, with requested and available amounts."""
    planned, _ = _plan(inventory, demands, cells_per_chunk)
    totals = (inventory.join(demands.select("product_id").distinct(), "product_id", "left_semi")
              .groupBy("product_id").agg(F.sum("quantity").alias("available"),
                                         F.count(F.lit(1)).alias("rows")))
    short = planned.where(F.col("k").isNull()).join(totals, "product_id", "left")
    return short.select(
        "seq", "product_id", F.col("demand").alias("requested"),
        F.coalesce("available", F.lit(0)).cast("bigint").alias("available"),
        F.when(F.col("rows").isNull(), "no_stock_row").otherwise("insufficient_stock")
        .alias("reason"))


def insert_if_absent(commands: DataFrame, inventory: DataFrame) -> DataFrame:
    """Opening balances plus the first valid receipt of every pair not yet stocked."""
    pair = ["cell_id", "product_id"]
    candidates = (distinct_commands(commands.where(F.col("kind") == "PUT"))
                  .where(F.col("cell_id").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("quantity").isNotNull() & (F.col("quantity") > 0)))
    winners = (candidates.groupBy(*pair)
               .agg(F.min_by(F.struct("quantity", "ts"), "seq").alias("w"))
               .select(*pair, F.col("w.quantity").alias("quantity"),
                       F.col("w.ts").alias("placed_at")))
    fresh = winners.join(inventory.select(*pair), pair, "left_anti")
    return inventory.select(*pair, "quantity", "placed_at").unionByName(fresh)
