"""Shipments: draw quantities of a product from its balances by ascending cell id.

A shipment is accepted when the product's total covers it, whatever the cells
hold, so the verdicts need one number per product: what is left.  Accepted
shipments draw on the balances one after another, so the n-th of them ends at
the first balance whose running total reaches the sum of the first n.  The
balances themselves stay in Spark's joins and windows, in chunks of cell ids.

Negative balances count as they do one shipment at a time: they lower the total,
and a shipment that passes one has to take more from the cells behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from shelfwise.operators.movements import COMMAND_COLUMNS, StockRun, distinct_commands
from shelfwise.operators.picking import CELLS_PER_CHUNK, indexed_balances, stopping_balances


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accept or reject each product's shipments in order of arrival.

    ``drawn`` is the sum of the accepted ones, the command's own included.  Once all is drawn, a
    product has no balances left unless an earlier running total (``peak``) reached its total.
    """
    product, drawn = None, 0
    for batch in batches:
        reasons, available, ends = [], [], []
        for pid, quantity, total, peak in zip(*(batch.column(c).to_pylist() for c in
                                                ("product_id", "quantity", "total", "peak"))):
            if pid != product:
                product, drawn = pid, 0
            reason, left, end = None, None, None
            if total is None or (drawn and drawn == total and peak < total):
                reason, left = "no_stock_row", 0
            elif total - drawn < quantity:
                reason, left = "insufficient_stock", total - drawn
            else:
                drawn += quantity
                end = drawn
            reasons.append(reason)
            available.append(left)
            ends.append(end)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(reasons, pa.string()), pa.array(available, pa.int64()),
             pa.array(ends, pa.int64())], names=[*batch.schema.names, "reason", "available", "drawn"])


def ship_stock(commands: DataFrame, opening: DataFrame, products: DataFrame,
               cells_per_chunk: int = CELLS_PER_CHUNK) -> StockRun:
    """Apply every SHIP, each against the stock that earlier accepted ones left."""
    cmds = distinct_commands(commands.where(F.col("kind") == "SHIP"))
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("known"))
    q = F.col("quantity")
    static = (F.when(q.isNull() | (q <= 0), "invalid_quantity")
              .when(F.col("known").isNull(), "unknown_product"))
    cmds = cmds.join(known, "product_id", "left").select(*COMMAND_COLUMNS, static.alias("static")).checkpoint()
    eligible = cmds.where(F.col("static").isNull()).drop("static")

    bal, _ = indexed_balances(opening, eligible.select("product_id").distinct(), cells_per_chunk)
    bal = bal.select("id", "cell_id", "product_id", "quantity", "placed_at", "chunk", "idx", "before", "reach",
                     "reach_max").checkpoint()
    chunks = bal.groupBy("product_id", "chunk").agg(F.max("reach_max").alias("end_max"))
    stock = bal.groupBy("product_id").agg(F.sum("quantity").alias("total"), F.max("before").alias("peak"))

    asked = eligible.join(stock, "product_id", "left")
    schema = (StructType(list(asked.schema.fields)).add("reason", StringType())
              .add("available", LongType()).add("drawn", LongType()))
    judged = (asked.repartition("product_id").sortWithinPartitions("product_id", "seq")
              .mapInArrow(_judge, schema).checkpoint())

    # Each accepted shipment goes on where the one before it stopped.
    accepted = judged.where(F.col("reason").isNull()).select(*COMMAND_COLUMNS, F.col("drawn").alias("demand"))
    in_turn = Window.partitionBy("product_id").orderBy("seq")
    served = (stopping_balances(accepted, bal, chunks)
              .withColumn("last_k", F.lag("k").over(in_turn))
              .withColumn("last_demand", F.lag("demand").over(in_turn)).checkpoint())
    visits = (served.withColumn("idx", F.explode(F.sequence(F.coalesce("last_k", F.lit(1)), F.col("k"))))
              .join(bal.select("product_id", "idx", F.col("cell_id").alias("from_cell"), "before", "reach"),
                    ["product_id", "idx"]))
    resumed = F.col("idx").eqNullSafe(F.col("last_k"))
    taken = (F.when(F.col("idx") == F.col("k"), F.col("demand")).otherwise(F.col("reach"))
             - F.when(resumed, F.col("last_demand")).otherwise(F.col("before")))
    log = (visits.where(~resumed | (F.col("reach") > F.col("last_demand")))
           .select("seq", (F.col("idx") - F.coalesce("last_k", F.lit(1))).cast("bigint").alias("sub"),
                   F.lit("TAKE").alias("type"), "product_id", F.col("from_cell").alias("cell_id"),
                   F.lit(None).cast("bigint").alias("to_cell_id"), taken.cast("bigint").alias("quantity"),
                   "user_id", "ts"))

    # Balances before the last stop are used up; the one there keeps what was not drawn.
    ends = served.groupBy("product_id").agg(F.max("k").alias("k"), F.max("demand").alias("demand"))
    left = F.when(F.col("idx") == F.col("k"), F.col("reach") - F.col("demand")).otherwise(F.col("quantity"))
    drawn_on = (bal.join(ends, "product_id", "left")
                .where(F.col("k").isNull() | (F.col("idx") > F.col("k"))
                       | ((F.col("idx") == F.col("k")) & (F.col("reach") > F.col("demand"))))
                .select("cell_id", "product_id", left.cast("bigint").alias("quantity"), "placed_at",
                        F.col("id").alias("balance_id")))
    others = opening.join(bal.select("product_id").distinct(), "product_id", "left_anti").select(
        "cell_id", "product_id", "quantity", "placed_at", F.col("id").alias("balance_id"))

    def verdicts(rows: DataFrame, reason: str, available) -> DataFrame:
        return rows.select("seq", F.when(F.col(reason).isNull(), "accepted").otherwise("rejected").alias("status"),
                           F.col(reason).alias("reason"), available.cast("bigint").alias("available"), "kind",
                           "product_id", "cell_id", "to_cell_id", "quantity", "user_id", "ts")

    return StockRun(balances=others.unionByName(drawn_on),
                    verdicts=verdicts(cmds.where(F.col("static").isNotNull()), "static", F.lit(None))
                    .unionByName(verdicts(judged, "reason", F.col("available"))),
                    log=log, touched_cells=log.select("cell_id").distinct(), rounds=0)
