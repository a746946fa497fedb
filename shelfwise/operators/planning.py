"""Stock planning: capacity forecasts, stock history, issue classes and catalogue merging."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.ids import assign_ids

FORECAST_DAYS = 30


def cell_capacity_forecast(zones: DataFrame, cells: DataFrame, operations: DataFrame,
                           days: int = FORECAST_DAYS) -> DataFrame:
    """Per zone: free capacity, daily net inflow over the last ``days`` days, days until full.

    The latest movement is looked up first, so that the scan skips older rows.  Movements are
    summed per cell before they meet the cells.
    """
    latest = operations.agg(F.max("created_at").cast("string")).first()[0]
    since = F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS")
    kind, quantity = F.col("type"), F.col("quantity")
    whole_move = (kind == "MOVE") & F.col("to_cell_id").isNotNull()
    sides = F.array(
        F.struct(F.col("cell_id").alias("id"),
                 F.when(kind == "PUT", quantity).when((kind == "TAKE") | whole_move, -quantity).alias("change")),
        F.struct(F.col("to_cell_id").alias("id"), F.when(whole_move, quantity).alias("change")))
    flow = (operations.where(F.col("created_at") > since).where(kind.isin("PUT", "TAKE", "MOVE"))
            .select(F.inline(sides)).where("change is not null").groupBy("id").agg(F.sum("change").alias("change")))
    per_zone = (cells.join(flow, "id", "left").groupBy("zone_id")
                .agg(F.sum(F.col("capacity") - F.col("current_fill")).alias("free"), F.sum("change").alias("net")))
    free = F.coalesce("free", F.lit(0)).cast("bigint")
    inflow = F.coalesce("net", F.lit(0)) / F.lit(float(days))
    return zones.join(per_zone, zones["id"] == per_zone["zone_id"], "left").select(
        zones["id"].alias("zone_id"), zones["name"].alias("zone_name"), free.alias("free_capacity"),
        inflow.alias("daily_net_inflow"),
        F.when(free <= 0, F.lit(0.0)).when(inflow > 0, free / inflow).alias("days_until_full"))


def daily_stock_levels(operations: DataFrame) -> DataFrame:
    """Units of each product held at the end of every day on which the log names it.

    A balance (cell and product) is followed alone: a day of it is summed up as the last quantity
    it was set to, if any, and the changes after that.  Days are then chained per balance and their
    changes added up per product, so that no window holds more than one balance's rows of a day, or
    one row a day.
    """
    kind, quantity = F.col("type"), F.col("quantity")
    moved_to = (kind == "MOVE") & F.col("to_cell_id").isNotNull()
    none = F.lit(None).cast("bigint")
    sides = F.array(
        F.struct(F.col("cell_id").alias("cell"),
                 F.when(kind == "UPDATE", quantity).when(kind == "REMOVE", 0).otherwise(none).alias("set_to"),
                 F.when(kind == "PUT", quantity).when(kind.isin("TAKE", "MOVE"), -quantity).otherwise(0).alias("change")),
        F.struct(F.col("to_cell_id").alias("cell"), none.alias("set_to"), F.when(moved_to, quantity).alias("change")))
    steps = (operations.where("created_at is not null")
             .select("id", "product_id", "created_at", F.to_date("created_at").alias("day"), F.inline(sides))
             .where("change is not null"))
    later = (Window.partitionBy("product_id", "cell", "day").orderBy(F.desc("created_at"), F.desc("id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    days = (steps.withColumn("resets_after", F.count("set_to").over(later)).where("resets_after = 0")
            .groupBy("product_id", "cell", "day").agg(F.max("set_to").alias("set_to"), F.sum("change").alias("change")))
    balance = Window.partitionBy("product_id", "cell").orderBy("day")
    through = balance.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since_reset = (Window.partitionBy("product_id", "cell", "resets").orderBy("day")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = (days.withColumn("resets", F.count("set_to").over(through))
              .withColumn("level", F.sum(F.coalesce("set_to", F.lit(0)) + F.col("change")).over(since_reset))
              .withColumn("step", F.col("level") - F.lag("level", 1, 0).over(balance)))
    product = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (levels.groupBy("product_id", "day").agg(F.sum("step").alias("step"))
            .select("product_id", "day", F.sum("step").over(product).cast("bigint").alias("closing_units")))


def product_abc_classes(operations: DataFrame, products: DataFrame) -> DataFrame:
    """Products ranked by units issued: A up to 80% of all units, B up to 95%, C the rest.

    Ranks come from a sort spread over the cluster.  Running totals need only the distinct numbers
    of units, of which there are few: n different ones add up to at least n * (n + 1) / 2 units.
    """
    issued = (operations.where(F.col("type") == "TAKE").groupBy("product_id")
              .agg(F.sum("quantity").alias("units_issued")).where("units_issued > 0"))
    ranked = assign_ids(issued, [F.desc("units_issued"), F.asc("product_id")], 1, "issue_rank").checkpoint()
    above = Window.orderBy(F.desc("units_issued")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ties = (ranked.groupBy("units_issued").agg(F.min("issue_rank").alias("first_rank"), F.count("*").alias("n"))
            .withColumn("units", F.col("units_issued").cast("decimal(38,0)") * F.col("n"))
            .select("units_issued", "first_rank", F.coalesce(F.sum("units").over(above), F.lit(0)).cast("decimal(38,0)").alias("more"),
                    F.sum("units").over(whole).cast("decimal(38,0)").alias("total")))
    before = (F.col("more") + (F.col("issue_rank") - F.col("first_rank")) * F.col("units_issued")).cast("decimal(36,0)")
    total = F.col("total").cast("decimal(36,0)")
    grade = F.when(before * 5 < total * 4, "A").when(before * 20 < total * 19, "B").otherwise("C")
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return ranked.join(ties, "units_issued").join(names, "product_id", "left").select(
        "product_id", "product_name", "units_issued", "issue_rank", grade.alias("abc_class"))


def rejected_command_summary(verdicts: DataFrame, commands: DataFrame) -> DataFrame:
    """Per day, kind and reason: the number of rejected commands (``commands`` has one row per seq)."""
    return (verdicts.where(F.col("status") == "rejected").select("seq", "reason")
            .join(commands.select("seq", "kind", F.to_date("ts").alias("day")), "seq")
            .groupBy("day", "kind", "reason").agg(F.count(F.lit(1)).alias("rejected")))


@F.pandas_udf(T.StringType())
def _plain(texts: pd.Series) -> pd.Series:
    """Composed (NFC), lower-case text with single blanks; Spark has no function that composes."""
    return texts.map(lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).lower().split()))


def duplicate_products(products: DataFrame) -> DataFrame:
    """``merged_id`` and ``surviving_id`` of products entered twice.

    Products are the same if name and unit agree but for case, blanks and the composition of
    letters; the smallest id survives.  A product with a blank name has no duplicates.
    """
    named = (products.select("id", _plain(F.col("name")).alias("name"), _plain(F.col("unit")).alias("unit"))
             .where("name <> ''").select("id", F.sha2(F.to_json(F.struct("name", "unit")), 256).alias("same")))
    first = (named.groupBy("same").agg(F.min("id").alias("surviving_id"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return named.join(first, "same").where("id <> surviving_id").select(F.col("id").alias("merged_id"), "surviving_id")


def with_survivors(rows: DataFrame, merged: DataFrame, column: str = "product_id") -> DataFrame:
    """``rows`` with merged product ids replaced by the surviving ones."""
    survivor: Column = F.coalesce("surviving_id", column).alias(column)
    return rows.join(merged, rows[column] == merged["merged_id"], "left").select(
        *[survivor if c == column else rows[c] for c in rows.columns])


def merge_balances(inventory: DataFrame, merged: DataFrame) -> DataFrame:
    """Balances passed on to surviving products; those that meet in a cell become one."""
    return (with_survivors(inventory, merged).groupBy("cell_id", "product_id")
            .agg(F.min("id").alias("id"), F.sum("quantity").alias("quantity"), F.min("placed_at").alias("placed_at"))
            .select(*inventory.columns))
