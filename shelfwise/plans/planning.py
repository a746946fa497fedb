"""Planning jobs over the stock tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import planning as P
from shelfwise.operators.movements import distinct_commands
from shelfwise.operators.picking import allocate_pick_by_age, ship_demands
from shelfwise.plans.stock import run_stock_command_verdicts
from shelfwise.session import checkpoint_dir, output_root
from shelfwise.sources.snapshots import commit, read_committed, read_manifest, source_fingerprint
from shelfwise.sources.tables import scan_table


def run_allocate_pick_by_age(spark: SparkSession, root: str) -> DataFrame:
    """The pick plan of every SHIP demand, oldest balances first."""
    demands = ship_demands(scan_table(spark, root, "commands"), scan_table(spark, root, "products"))
    return allocate_pick_by_age(scan_table(spark, root, "inventory"), demands)


def run_cell_capacity_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Days until each zone is full at its recent net inflow."""
    return P.cell_capacity_forecast(*[scan_table(spark, root, n) for n in ("zones", "cells", "operations")])


def run_daily_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    """Closing stock of each product on every day that it moved."""
    return P.daily_stock_levels(scan_table(spark, root, "operations"))


def run_product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked and classed by units issued."""
    checkpoint_dir(spark)
    return P.product_abc_classes(scan_table(spark, root, "operations"), scan_table(spark, root, "products"))


def run_rejected_command_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected stock commands per day, kind and reason."""
    return P.rejected_command_summary(run_stock_command_verdicts(spark, root),
                                      distinct_commands(scan_table(spark, root, "commands")))


def run_merge_duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    """Merge products entered twice; commit catalogue, balances, log and the map of merged ids."""
    folder = f"{output_root(spark)}/masterdata/merge-products-{source_fingerprint(spark, root)}"
    if read_manifest(spark, folder) is None:
        checkpoint_dir(spark)
        products = scan_table(spark, root, "products")
        merged = P.duplicate_products(products).checkpoint()
        commit(spark, folder, {
            "products": products.join(merged, products["id"] == merged["merged_id"], "left_anti"),
            "inventory": P.merge_balances(scan_table(spark, root, "inventory"), merged),
            "operations": P.with_survivors(scan_table(spark, root, "operations"), merged),
            "merged_products": merged})
    return read_committed(spark, folder, "inventory").select("cell_id", "product_id", "quantity", "placed_at")
