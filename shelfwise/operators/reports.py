"""Read-only reports over the stock tables.

Every report is a left outer join from the fact it lists, so rows that point at
deleted zones, cells, products or users are kept with null look-ups.  Facts are
aggregated before they meet a dimension, and the small fixed dimensions (zones,
categories, users) are left to adaptive execution, which broadcasts them once
their measured size is under the broadcast threshold and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (fill_status, location_text, percent_half_up)

ADDRESS_ORDER = ("zone_id", "row_number", "cell_number")
CELL_COLUMNS = ("id", "zone_id", "row_number", "cell_number", "capacity", "current_fill")
LOG_COLUMNS = ("id", "type", "product_id", "cell_id", "to_cell_id", "quantity", "user_id",
               "created_at")


def _zone_names(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("id").alias("_zid"), F.col("name").alias("zone_name"))


def _with_zone_name(cells: DataFrame, zones: DataFrame) -> DataFrame:
    z = _zone_names(zones)
    return cells.join(z, cells["zone_id"] == z["_zid"], "left").drop("_zid")


def list_zones(zones: DataFrame) -> DataFrame:
    """Every zone exactly as stored."""
    return zones.select("id", "name", "description")


def list_users(users: DataFrame, role: str | None = None) -> DataFrame:
    """Accounts without password hashes; optional byte-exact role filter."""
    out = users.select("id", "login", "full_name", "role")
    if role is not None:
        out = out.where(F.col("role") == F.lit(role))
    return out


def list_categories(categories: DataFrame) -> DataFrame:
    """All categories by name (byte order), then id."""
    return categories.select("id", "name", "description", "created_at").orderBy("name", "id")


def cells_with_zone(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Every cell with the name of its zone (null for a missing zone)."""
    return _with_zone_name(cells.select(*CELL_COLUMNS), zones)


def empty_cells(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Cells whose stored fill is zero, in address order."""
    return (cells_with_zone(cells.where(F.col("current_fill") == 0), zones)
            .orderBy(*ADDRESS_ORDER, "id"))


def cell_utilization(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Every cell with stored fill as a percentage of capacity (half up, two places)."""
    return cells_with_zone(cells, zones).withColumn(
        "fill_percentage", percent_half_up(F.col("current_fill"), F.col("capacity")))


def cell_labels(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """'Z - Ряд r, Ячейка c (fill/capacity)' per cell; Z is 'N/A' for a missing or empty name."""
    c = cells_with_zone(cells, zones)
    zone = F.coalesce(F.nullif(F.col("zone_name"), F.lit("")), F.lit("N/A"))
    label = F.concat(zone, F.lit(" - Ряд "), F.col("row_number").cast("string"),
                     F.lit(", Ячейка "), F.col("cell_number").cast("string"), F.lit(" ("),
                     F.col("current_fill").cast("string"), F.lit("/"),
                     F.col("capacity").cast("string"), F.lit(")"))
    return c.select("id", label.alias("label"))


def product_labels(products: DataFrame) -> DataFrame:
    """'name (sku)' per product, text as stored."""
    return products.select(
        "id", F.concat(F.col("name"), F.lit(" ("), F.col("sku"), F.lit(")")).alias("label"))


def products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with its category name (null when none or missing)."""
    k = categories.select(F.col("id").alias("_kid"), F.col("name").alias("category_name"))
    return (products.select("id", "name", "sku", "category_id", "unit")
            .join(k, F.col("category_id") == k["_kid"], "left").drop("_kid"))


def product_picklist(products: DataFrame, categories: DataFrame) -> DataFrame:
    """id, name, sku, unit, category name; by name then id."""
    return (products_with_category(products, categories)
            .select("id", "name", "sku", "unit", "category_name").orderBy("name", "id"))


def inventory_detail(inventory: DataFrame, products: DataFrame, cells: DataFrame,
                     zones: DataFrame) -> DataFrame:
    """Every balance with product name and sku, cell address and zone name."""
    p = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"), "sku")
    c = _with_zone_name(cells.select(F.col("id").alias("_cid"), "zone_id", "row_number",
                                     "cell_number"), zones)
    return (inventory.select("id", "cell_id", "product_id", "quantity", "placed_at")
            .join(p, F.col("product_id") == p["_pid"], "left")
            .join(c, F.col("cell_id") == c["_cid"], "left")
            .select("id", "cell_id", "product_id", "quantity", "placed_at", "product_name", "sku",
                    "row_number", "cell_number", "zone_name"))


def _enriched_log(operations: DataFrame, users: DataFrame, products: DataFrame,
                  cells: DataFrame, zones: DataFrame, with_sku: bool) -> DataFrame:
    u = users.select(F.col("id").alias("_uid"), F.col("full_name").alias("user_name"))
    pcols = [F.col("id").alias("_pid"), F.col("name").alias("product_name")]
    if with_sku:
        pcols.append("sku")
    p = products.select(*pcols)
    c = _with_zone_name(cells.select(F.col("id").alias("_cid"), "zone_id", "row_number",
                                     "cell_number"), zones)
    extra = ["user_name", "product_name"] + (["sku"] if with_sku else []) + \
        ["row_number", "cell_number", "zone_name"]
    return (operations.select(*LOG_COLUMNS)
            .join(u, F.col("user_id") == u["_uid"], "left")
            .join(p, F.col("product_id") == p["_pid"], "left")
            .join(c, F.col("cell_id") == c["_cid"], "left")
            .select(*LOG_COLUMNS, *extra))


def operations_log(operations: DataFrame, users: DataFrame, products: DataFrame,
                   cells: DataFrame, zones: DataFrame) -> DataFrame:
    """The movement log with user, product and source-cell details, newest first."""
    return (_enriched_log(operations, users, products, cells, zones, with_sku=False)
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()))


def operations_history(operations: DataFrame, users: DataFrame, products: DataFrame,
                       cells: DataFrame, zones: DataFrame, start: str | None = None,
                       end: str | None = None, type_: str | None = None) -> DataFrame:
    """The enriched log filtered by inclusive time bounds and a movement type, newest first.

    A bare date bound means midnight at its start.  A type outside the five log
    types filters nothing.  The filters apply to the log before the joins, so
    they reach the Parquet scan.
    """
    from shelfwise.schema import LOG_TYPES

    log = operations
    if start:
        log = log.where(F.col("created_at") >= F.to_timestamp_ntz(F.lit(start)))
    if end:
        log = log.where(F.col("created_at") <= F.to_timestamp_ntz(F.lit(end)))
    if type_ in LOG_TYPES:
        log = log.where(F.col("type") == F.lit(type_))
    return (_enriched_log(log, users, products, cells, zones, with_sku=True)
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()))


def _cells_with_balances(cells: DataFrame, zones: DataFrame, inventory: DataFrame,
                         products: DataFrame, with_sku: bool) -> DataFrame:
    inv = inventory.select(F.col("cell_id").alias("_icell"), "product_id", "quantity")
    pcols = [F.col("id").alias("_pid"), F.col("name").alias("product_name")]
    if with_sku:
        pcols.append("sku")
    p = products.select(*pcols)
    return (_with_zone_name(cells.select(*CELL_COLUMNS), zones)
            .join(inv, F.col("id") == inv["_icell"], "left")
            .join(p, F.col("product_id") == p["_pid"], "left")
            .drop("_icell", "_pid"))


def storage_map(cells: DataFrame, zones: DataFrame, inventory: DataFrame,
                products: DataFrame) -> DataFrame:
    """Every cell with status and zone; one row per balance it holds, or one if none."""
    out = _cells_with_balances(cells, zones, inventory, products, with_sku=False)
    return (out.select(*CELL_COLUMNS,
                       fill_status(F.col("current_fill"), F.col("capacity")).alias("status"),
                       "zone_name", "product_id", "quantity", "product_name")
            .orderBy(*ADDRESS_ORDER, "id", "product_id"))


def occupied_cells(cells: DataFrame, zones: DataFrame, inventory: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Cells with stored fill above zero, one row per balance (or one if none)."""
    out = _cells_with_balances(cells.where(F.col("current_fill") > 0), zones, inventory,
                               products, with_sku=True)
    return (out.select(*CELL_COLUMNS, "zone_name", "product_id", "quantity", "product_name",
                       "sku")
            .orderBy(*ADDRESS_ORDER, "id", "product_id"))


def product_locations(product_ids: DataFrame, inventory: DataFrame, cells: DataFrame,
                      zones: DataFrame) -> DataFrame:
    """For each requested product, the balances holding it with cell and zone details."""
    wanted = product_ids.select("product_id").where(F.col("product_id").isNotNull())
    inv = inventory.select("cell_id", "product_id", "quantity").join(
        wanted, "product_id", "left_semi")
    c = _with_zone_name(cells.select(*CELL_COLUMNS), zones)
    return (inv.join(c, inv["cell_id"] == c["id"], "left")
            .select("product_id", F.col("id").alias("cell_id"), "zone_id", "row_number",
                    "cell_number", "capacity", "current_fill", "quantity", "zone_name")
            .orderBy("product_id", *ADDRESS_ORDER, "cell_id"))


def true_fill_by_cell(inventory: DataFrame) -> DataFrame:
    """cell_id -> sum of all its balances (partial aggregation before any shuffle)."""
    return inventory.groupBy("cell_id").agg(F.sum("quantity").alias("true_fill"))


def recompute_cell_fill(cells: DataFrame, inventory: DataFrame,
                        touched: DataFrame | None = None) -> DataFrame:
    """Cells with current_fill refreshed to the sum of their balances (0 when none).

    With ``touched`` (a frame of cell_id), only those cells are refreshed and
    the others keep their stored fill.
    """
    fills = true_fill_by_cell(inventory)
    if touched is not None:
        fills = fills.join(touched.select("cell_id").distinct(), "cell_id", "right")
    joined = cells.join(fills, cells["id"] == fills["cell_id"], "left")
    refreshed = F.coalesce(F.col("true_fill"), F.lit(0)).cast("bigint")
    if touched is not None:
        new_fill = F.when(F.col("cell_id").isNotNull(), refreshed).otherwise(F.col("current_fill"))
    else:
        new_fill = refreshed
    return joined.select("id", "zone_id", "row_number", "cell_number", "capacity",
                         new_fill.alias("current_fill"))


def overfull_cells(cells: DataFrame, inventory: DataFrame, zones: DataFrame) -> DataFrame:
    """Cells whose summed balances exceed capacity, with the excess."""
    joined = (cells.join(true_fill_by_cell(inventory), cells["id"] == F.col("cell_id"), "left")
              .withColumn("true_fill", F.coalesce("true_fill", F.lit(0)).cast("bigint"))
              .where(F.col("true_fill") > F.col("capacity")))
    return (_with_zone_name(joined, zones)
            .select("id", "zone_name", "capacity", "current_fill", "true_fill",
                    (F.col("true_fill") - F.col("capacity")).alias("excess")))


def fill_drift_report(cells: DataFrame, inventory: DataFrame) -> DataFrame:
    """Cells whose stored fill differs from the sum of their balances."""
    joined = (cells.join(true_fill_by_cell(inventory), cells["id"] == F.col("cell_id"), "left")
              .withColumn("true_fill", F.coalesce("true_fill", F.lit(0)).cast("bigint")))
    return (joined.where(F.col("current_fill") != F.col("true_fill"))
            .select("id", "zone_id", "current_fill", "true_fill",
                    (F.col("current_fill") - F.col("true_fill")).alias("drift")))


def zone_statistics(zones: DataFrame, cells: DataFrame) -> DataFrame:
    """Per zone: cell counts by fill state, total fill and capacity, fill percentage.

    Cells are aggregated per zone first (a map-side partial aggregate), so only
    one small row per zone meets the zones table.
    """
    fill, cap = F.col("current_fill"), F.col("capacity")
    per_zone = cells.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("total_cells"),
        F.sum(F.when(fill == 0, 1).otherwise(0)).alias("empty_cells"),
        F.sum(F.when((fill > 0) & (fill < cap), 1).otherwise(0)).alias("partially_filled_cells"),
        F.sum(F.when(fill >= cap, 1).otherwise(0)).alias("full_cells"),
        F.sum(fill).alias("total_current_fill"),
        F.sum(cap).alias("total_capacity"))
    counts = ("total_cells", "empty_cells", "partially_filled_cells", "full_cells")
    out = zones.join(per_zone, zones["id"] == per_zone["zone_id"], "left")
    return (out.select(
        "id", F.col("name").alias("zone_name"), "description",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.col("total_current_fill").cast("bigint").alias("total_current_fill"),
        F.col("total_capacity").cast("bigint").alias("total_capacity"),
        percent_half_up(F.col("total_current_fill"), F.col("total_capacity"))
        .alias("fill_percentage"))
        .orderBy("zone_name", "id"))


def category_product_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every category with its number of products (0 if unused), by name then id."""
    counts = (products.where(F.col("category_id").isNotNull()).groupBy("category_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return (categories.join(counts, categories["id"] == counts["category_id"], "left")
            .select("id", "name", "description", "created_at",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("products_count"))
            .orderBy("name", "id"))


def products_in_stock(products: DataFrame, categories: DataFrame,
                      inventory: DataFrame) -> DataFrame:
    """Products whose balances sum above zero, with category name and total."""
    totals = (inventory.groupBy("product_id").agg(F.sum("quantity").alias("total_quantity"))
              .where(F.col("total_quantity") > 0))
    p = products_with_category(products, categories)
    return (p.join(totals, p["id"] == totals["product_id"], "inner")
            .select("id", "name", "sku", "unit", "category_name",
                    F.col("total_quantity").cast("bigint").alias("total_quantity"))
            .orderBy("name", "id"))


def inventory_report(inventory: DataFrame, products: DataFrame, categories: DataFrame,
                     cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Per product with any balance: total, number of balances and locations in address order.

    Grouping is on inventory.product_id, so balances of deleted products still
    form one row each.  A balance whose cell or zone is missing adds no text.
    """
    c = _with_zone_name(cells.select(F.col("id").alias("_cid"), "zone_id", "row_number",
                                     "cell_number"), zones)
    located = (inventory.select("cell_id", "product_id", "quantity")
               .join(c, F.col("cell_id") == c["_cid"], "left")
               .withColumn("loc", location_text(F.col("zone_name"), F.col("row_number"),
                                                F.col("cell_number"))))
    per_product = located.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).cast("bigint").alias("locations_count"),
        F.expr("listagg(loc, ', ') WITHIN GROUP "
               "(ORDER BY zone_id, row_number, cell_number, cell_id)").alias("locations"))
    p = products_with_category(products, categories).select(
        F.col("id").alias("_pid"), F.col("name").alias("product_name"), "sku", "unit",
        "category_name")
    return (per_product.join(p, per_product["product_id"] == p["_pid"], "left")
            .select("product_id", "product_name", "sku", "unit", "category_name",
                    "total_quantity", "locations_count", "locations")
            .orderBy("product_name", "product_id"))


def dashboard_totals(zones: DataFrame, cells: DataFrame, products: DataFrame,
                     inventory: DataFrame) -> DataFrame:
    """One row: numbers of zones, cells, products and balance rows.

    The four scans read no columns; one global aggregate counts them all.
    """
    tagged = (zones.select(F.lit(0).alias("t"))
              .unionAll(cells.select(F.lit(1).alias("t")))
              .unionAll(products.select(F.lit(2).alias("t")))
              .unionAll(inventory.select(F.lit(3).alias("t"))))
    names = ("zones", "cells", "products", "inventory_rows")
    return tagged.agg(*[F.count(F.when(F.col("t") == i, 1)).cast("bigint").alias(n)
                        for i, n in enumerate(names)])


def table_preview(df: DataFrame, n: int = 5, key: str = "id") -> DataFrame:
    """The n rows with the smallest key (a top-n, not a full sort)."""
    return df.orderBy(key).limit(n)


def daily_movement_summary(operations: DataFrame) -> DataFrame:
    """Per calendar day (UTC) and type: rows, units and distinct products."""
    return (operations.where(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("day"), "type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("movements"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.countDistinct("product_id").cast("bigint").alias("products")))


def user_activity_report(operations: DataFrame, users: DataFrame) -> DataFrame:
    """Per acting user id: movements by type and units, with name and role when known."""
    t = F.col("type")
    per_user = operations.groupBy("user_id").agg(
        *[F.sum(F.when(t == k, 1).otherwise(0)).cast("bigint").alias(name)
          for k, name in (("PUT", "puts"), ("TAKE", "takes"), ("MOVE", "moves"),
                          ("UPDATE", "updates"), ("REMOVE", "removes"))],
        F.sum("quantity").cast("bigint").alias("units"))
    u = users.select(F.col("id").alias("_uid"), F.col("full_name").alias("user_name"), "role")
    return (per_user.join(u, per_user["user_id"] == u["_uid"], "left")
            .select("user_id", "user_name", "role", "puts", "takes", "moves", "updates",
                    "removes", "units"))


def zone_stock_by_category(inventory: DataFrame, cells: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Units, balance rows and distinct products per (zone, category) of the stock."""
    c = cells.select(F.col("id").alias("_cid"), "zone_id")
    p = products.select(F.col("id").alias("_pid"), "category_id")
    placed = (inventory.select("cell_id", "product_id", "quantity")
              .join(c, F.col("cell_id") == c["_cid"], "left")
              .join(p, F.col("product_id") == p["_pid"], "left"))
    return (placed.groupBy("zone_id", "category_id")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.count(F.lit(1)).cast("bigint").alias("balances"),
                 F.countDistinct("product_id").cast("bigint").alias("products")))


def approx_zone_product_counts(inventory: DataFrame, cells: DataFrame,
                               relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct products in stock per zone (HyperLogLog++).

    Only balances above zero in existing cells count.  The sketch is merged
    map-side, so each task ships one small register array per zone.
    """
    c = cells.select(F.col("id").alias("_cid"), "zone_id")
    stocked = (inventory.where(F.col("quantity") > 0).select("cell_id", "product_id")
               .join(c, F.col("cell_id") == c["_cid"], "inner"))
    return (stocked.groupBy("zone_id")
            .agg(F.approx_count_distinct("product_id", rsd=relative_error)
                 .cast("double").alias("estimated_products")))
