"""Report jobs: each reads the stock tables under ``root`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import reports as R
from shelfwise.sources.tables import scan_table, try_scan_table
from shelfwise.schema import STOCK_TABLES


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)


def run_list_zones(spark: SparkSession, root: str) -> DataFrame:
    return R.list_zones(_t(spark, root, "zones"))


def run_list_users(spark: SparkSession, root: str, role: str | None = None) -> DataFrame:
    return R.list_users(_t(spark, root, "users"), role)


def run_list_categories(spark: SparkSession, root: str) -> DataFrame:
    return R.list_categories(_t(spark, root, "categories"))


def run_cells_with_zone(spark: SparkSession, root: str) -> DataFrame:
    return R.cells_with_zone(_t(spark, root, "cells"), _t(spark, root, "zones"))


def run_empty_cells(spark: SparkSession, root: str) -> DataFrame:
    return R.empty_cells(_t(spark, root, "cells"), _t(spark, root, "zones"))


def run_cell_utilization(spark: SparkSession, root: str) -> DataFrame:
    return R.cell_utilization(_t(spark, root, "cells"), _t(spark, root, "zones"))


def run_cell_labels(spark: SparkSession, root: str) -> DataFrame:
    return R.cell_labels(_t(spark, root, "cells"), _t(spark, root, "zones"))


def run_product_labels(spark: SparkSession, root: str) -> DataFrame:
    return R.product_labels(_t(spark, root, "products"))


def run_products_with_category(spark: SparkSession, root: str) -> DataFrame:
    return R.products_with_category(_t(spark, root, "products"), _t(spark, root, "categories"))


def run_product_picklist(spark: SparkSession, root: str) -> DataFrame:
    return R.product_picklist(_t(spark, root, "products"), _t(spark, root, "categories"))


def run_inventory_detail(spark: SparkSession, root: str) -> DataFrame:
    return R.inventory_detail(_t(spark, root, "inventory"), _t(spark, root, "products"),
                              _t(spark, root, "cells"), _t(spark, root, "zones"))


def run_operations_log(spark: SparkSession, root: str) -> DataFrame:
    return R.operations_log(_t(spark, root, "operations"), _t(spark, root, "users"),
                            _t(spark, root, "products"), _t(spark, root, "cells"),
                            _t(spark, root, "zones"))


def run_operations_history(spark: SparkSession, root: str, start: str | None = "2025-06-01",
                           end: str | None = "2025-06-30", type_: str | None = "TAKE"
                           ) -> DataFrame:
    return R.operations_history(_t(spark, root, "operations"), _t(spark, root, "users"),
                                _t(spark, root, "products"), _t(spark, root, "cells"),
                                _t(spark, root, "zones"), start, end, type_)


def run_storage_map(spark: SparkSession, root: str) -> DataFrame:
    return R.storage_map(_t(spark, root, "cells"), _t(spark, root, "zones"),
                         _t(spark, root, "inventory"), _t(spark, root, "products"))


def run_occupied_cells(spark: SparkSession, root: str) -> DataFrame:
    return R.occupied_cells(_t(spark, root, "cells"), _t(spark, root, "zones"),
                            _t(spark, root, "inventory"), _t(spark, root, "products"))


def run_product_locations(spark: SparkSession, root: str) -> DataFrame:
    """Locations of every product that a SHIP command of the feed asks for."""
    ships = _t(spark, root, "commands").where(F.col("kind") == "SHIP")
    return R.product_locations(ships, _t(spark, root, "inventory"), _t(spark, root, "cells"),
                               _t(spark, root, "zones"))


def run_overfull_cells(spark: SparkSession, root: str) -> DataFrame:
    return R.overfull_cells(_t(spark, root, "cells"), _t(spark, root, "inventory"),
                            _t(spark, root, "zones"))


def run_fill_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return R.fill_drift_report(_t(spark, root, "cells"), _t(spark, root, "inventory"))


def run_zone_statistics(spark: SparkSession, root: str) -> DataFrame:
    return R.zone_statistics(_t(spark, root, "zones"), _t(spark, root, "cells"))


def run_category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.category_product_counts(_t(spark, root, "categories"), _t(spark, root, "products"))


def run_products_in_stock(spark: SparkSession, root: str) -> DataFrame:
    return R.products_in_stock(_t(spark, root, "products"), _t(spark, root, "categories"),
                               _t(spark, root, "inventory"))


def run_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    return R.inventory_report(_t(spark, root, "inventory"), _t(spark, root, "products"),
                              _t(spark, root, "categories"), _t(spark, root, "cells"),
                              _t(spark, root, "zones"))


def run_dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.dashboard_totals(_t(spark, root, "zones"), _t(spark, root, "cells"),
                              _t(spark, root, "products"), _t(spark, root, "inventory"))


def run_table_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return R.table_preview(_t(spark, root, "operations"), n)


def run_daily_movement_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_movement_summary(_t(spark, root, "operations"))


def run_user_activity_report(spark: SparkSession, root: str) -> DataFrame:
    return R.user_activity_report(_t(spark, root, "operations"), _t(spark, root, "users"))


def run_zone_stock_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.zone_stock_by_category(_t(spark, root, "inventory"), _t(spark, root, "cells"),
                                    _t(spark, root, "products"))


def run_approx_zone_product_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_zone_product_counts(_t(spark, root, "inventory"), _t(spark, root, "cells"))


def table_profile(spark: SparkSession, root: str,
                  names: tuple[str, ...] = STOCK_TABLES) -> DataFrame:
    """Per expected table: row count (null when absent) and status missing/empty/ok."""
    parts = []
    for name in names:
        df = try_scan_table(spark, root, name)
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                               F.lit(None).cast("bigint").alias("row_count")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("row_count").isNull(), "missing")
              .when(F.col("row_count") == 0, "empty").otherwise("ok"))
    return out.select("table_name", "row_count", status.alias("status"))


def run_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return table_profile(spark, root)
