"""Scans of the stock tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from shelfwise.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (columns pruned lazily by Spark)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table without rows, which Spark knows to be empty and drops from its plans."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def try_scan_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Like scan_table, but None when the table does not exist."""
    try:
        df = scan_table(spark, root, name)
        df.schema  # resolve the relation: a missing path fails here, not at run time
        return df
    except AnalysisException:
        return None


@dataclass(frozen=True)
class StockTables:
    """The seven stock tables of one snapshot."""

    users: DataFrame
    zones: DataFrame
    cells: DataFrame
    products: DataFrame
    categories: DataFrame
    inventory: DataFrame
    operations: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "StockTables":
        return cls(**{n: scan_table(spark, root, n) for n in
                      ("users", "zones", "cells", "products", "categories", "inventory",
                       "operations")})
