"""Exports: the stock list as a Russian-headed semicolon CSV, the log as JSON lines.

Both are written by Spark's own writers into a new folder and read back with
a declared schema, so the returned frame is exactly what a consumer of the
files would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import location_text
from shelfwise.schema import OPERATIONS
from shelfwise.session import checkpoint_dir
from shelfwise.sources.snapshots import commit_with

# Column titles of the stock CSV: product, SKU, total quantity, locations, last update.
CSV_HEADER = ("Продукт", "Артикул", "Общее количество", "Местоположения",
              "Последнее обновление")
BOM = "\ufeff"  # UTF-8 byte-order mark, first character of the file

CSV_WRITE_OPTIONS = {
    "sep": ";", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "nullValue": "",
    "encoding": "UTF-8", "lineSep": "\n",
}
CSV_READ_SCHEMA = ("product_name STRING, sku STRING, total_quantity STRING, location STRING, "
                   "last_updated STRING")

TIMESTAMP_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def inventory_csv_lines(inventory: DataFrame, products: DataFrame, cells: DataFrame,
                        zones: DataFrame) -> DataFrame:
    """One row per balance with the five CSV fields as text, plus sort keys."""
    p = products.select(F.col("id").alias("_pid"), F.col("name").alias("_name"), "sku")
    c = cells.select(F.col("id").alias("_cid"), "zone_id", "row_number", "cell_number")
    z = zones.select(F.col("id").alias("_zid"), F.col("name").alias("_zone"))
    j = (inventory.select(F.col("id").alias("_iid"), "cell_id", "product_id", "quantity",
                          "placed_at")
         .join(p, F.col("product_id") == p["_pid"], "left")
         .join(c, F.col("cell_id") == c["_cid"], "left")
         .join(z, F.col("zone_id") == z["_zid"], "left"))
    return j.select(
        F.coalesce("_name", F.lit("")).alias("c1"),
        F.coalesce("sku", F.lit("")).alias("c2"),
        F.col("quantity").cast("string").alias("c3"),
        F.coalesce(location_text(F.col("_zone"), F.col("row_number"), F.col("cell_number")),
                   F.lit("")).alias("c4"),
        F.coalesce(F.date_format("placed_at", "yyyy-MM-dd HH:mm:ss"), F.lit("")).alias("c5"),
        F.lit(1).alias("_h"), F.coalesce("_name", F.lit("")).alias("_k1"),
        F.col("_iid").alias("_k2"))


def export_inventory_csv(spark: SparkSession, inventory: DataFrame, products: DataFrame,
                         cells: DataFrame, zones: DataFrame, folder: str) -> DataFrame:
    """Write the stock list as one CSV file (BOM, Russian header) and read it back.

    Lines are sorted by product name (byte order), then inventory id; the header
    is a first row carrying the byte-order mark.  Many tasks sort a range of
    names each and store it; one task then writes the ranges in their order,
    because one file is the product.
    """
    checkpoint_dir(spark)
    header = spark.createDataFrame(
        [(BOM + CSV_HEADER[0], *CSV_HEADER[1:], 0, "", 0)],
        "c1 STRING, c2 STRING, c3 STRING, c4 STRING, c5 STRING, _h INT, _k1 STRING, _k2 BIGINT")
    lines = header.unionByName(inventory_csv_lines(inventory, products, cells, zones))
    ordered = lines.orderBy("_h", "_k1", "_k2").select("c1", "c2", "c3", "c4", "c5")
    data = _write_csv(spark, folder, ordered.checkpoint().coalesce(1))
    texts = products.select("name").unionAll(products.select("sku")).unionAll(zones.select("name"))
    return read_inventory_csv(spark, data, not texts.where(F.col("name").rlike(r"[\r\n]")).isEmpty())


def _write_csv(spark: SparkSession, folder: str, df: DataFrame) -> str:
    data = commit_with(spark, folder,
                       lambda d: df.write.options(**CSV_WRITE_OPTIONS).csv(f"{d}/inventory_csv"),
                       extra={"format": "csv"})
    return f"{data}/inventory_csv"


def read_inventory_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read an exported stock CSV back into typed columns (empty text stays empty).

    Many tasks share the file if no text in it has ``line_breaks``; else one task has to read it all.
    """
    raw = (spark.read.schema(CSV_READ_SCHEMA)
           .options(sep=";", quote='"', escape='"', header="true", multiLine=line_breaks,
                    encoding="UTF-8", ignoreLeadingWhiteSpace="false",
                    ignoreTrailingWhiteSpace="false")
           .csv(path))
    return raw.select(
        F.coalesce("product_name", F.lit("")).alias("product_name"),
        F.coalesce("sku", F.lit("")).alias("sku"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        F.coalesce("location", F.lit("")).alias("location"),
        F.coalesce("last_updated", F.lit("")).alias("last_updated"))


def export_json_lines(spark: SparkSession, df: DataFrame, folder: str) -> str:
    """Write any frame as JSON lines with null fields kept; returns the data folder."""
    def write(data: str) -> None:
        (df.write.option("ignoreNullFields", "false")
         .option("timestampNTZFormat", TIMESTAMP_ISO).option("timestampFormat", TIMESTAMP_ISO)
         .json(f"{data}/records"))
    return commit_with(spark, folder, write, extra={"format": "json"}) + "/records"


def export_operations_json(spark: SparkSession, operations: DataFrame, folder: str) -> DataFrame:
    """Export the log as JSON lines and read it back with the log's schema."""
    data = export_json_lines(spark, operations, folder)
    return (spark.read.schema(OPERATIONS).option("timestampNTZFormat", TIMESTAMP_ISO)
            .json(data))
