"""Export and snapshot jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schema import STOCK_TABLES
from shelfwise.session import output_root
from shelfwise.sources import exports as X
from shelfwise.sources.snapshots import source_fingerprint, write_snapshot
from shelfwise.sources.tables import scan_table, try_scan_table


def run_export_inventory_csv(spark: SparkSession, root: str) -> DataFrame:
    """The stock list as a semicolon CSV with BOM and Russian headers, read back."""
    folder = f"{output_root(spark)}/exports/inventory_csv-{source_fingerprint(spark, root)}"
    return X.export_inventory_csv(spark, scan_table(spark, root, "inventory"),
                                  scan_table(spark, root, "products"),
                                  scan_table(spark, root, "cells"),
                                  scan_table(spark, root, "zones"), folder)


def run_export_operations_json(spark: SparkSession, root: str) -> DataFrame:
    """The movement log as JSON lines with explicit nulls, read back."""
    folder = f"{output_root(spark)}/exports/operations_json-{source_fingerprint(spark, root)}"
    return X.export_operations_json(spark, scan_table(spark, root, "operations"), folder)


def run_write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Commit the seven stock tables as a new snapshot version; rows written per table."""
    tables = {n: try_scan_table(spark, root, n) for n in STOCK_TABLES}
    return write_snapshot(spark, tables, f"{output_root(spark)}/snapshots")
