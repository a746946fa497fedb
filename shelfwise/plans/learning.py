"""Learning jobs over the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.classify import predict_categories
from shelfwise.session import checkpoint_dir, output_root
from shelfwise.sources.snapshots import commit, read_committed, read_manifest, source_fingerprint
from shelfwise.sources.tables import scan_table


def run_predict_product_category(spark: SparkSession, root: str) -> DataFrame:
    """A proposed category for every product, learned from the names of labelled products.

    Proposals are committed as a side table; the products table is not changed.
    """
    checkpoint_dir(spark)
    folder = f"{output_root(spark)}/learning/product_category-{source_fingerprint(spark, root)}"
    if read_manifest(spark, folder) is None:
        proposals = predict_categories(scan_table(spark, root, "products"),
                                       scan_table(spark, root, "categories"))
        commit(spark, folder, {"proposals": proposals})
    return read_committed(spark, folder, "proposals").select("id", "predicted_category_id")
