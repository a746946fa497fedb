"""Category prediction: held-out accuracy and invariance to surface differences of names."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import functions as F

from shelfwise.operators.classify import predict_categories
from shelfwise.schema import PRODUCTS


def test_held_out_accuracy_and_valid_ids(spark, sf001):
    products = spark.read.parquet(f"{sf001}/products.parquet")
    categories = spark.read.parquet(f"{sf001}/categories.parquet")
    p = predict_categories(products, categories).cache()
    assert p.count() == products.count()
    ids = {r.id for r in categories.collect()}
    assert {r.predicted_category_id for r in p.collect()} <= ids
    labelled = p.where("labelled")
    accuracy = labelled.where(F.col("predicted_category_id") == F.col("label")).count() / \
        labelled.count()
    assert accuracy >= 0.85


def test_surface_variants_get_the_same_prediction(spark, sf001):
    products = spark.read.parquet(f"{sf001}/products.parquet")
    categories = spark.read.parquet(f"{sf001}/categories.parquet")
    sample = [r for r in products.where("category_id IS NULL").limit(20).collect()]
    # Made-up variants of existing names: other case, extra blanks, decomposed letters.
    variants = []
    for i, r in enumerate(sample):
        name = unicodedata.normalize("NFD", "  " + r.name.upper().replace(" ", "   ") + "\t")
        variants.append((10 ** 9 + i, name, f"VARIANT-{i}", None, r.unit))
    extended = products.unionByName(spark.createDataFrame(variants, PRODUCTS))
    pred = {r.id: r.predicted_category_id
            for r in predict_categories(extended, categories).collect()}
    for i, r in enumerate(sample):
        assert pred[10 ** 9 + i] == pred[r.id]


def test_products_are_never_joined_with_each_other(spark, sf001, capsys):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    predict_categories(read("products"), read("categories")).explain()
    plan = capsys.readouterr().out
    # Such a join may send all products to the driver to be broadcast.
    assert "Join [" in plan and not re.search(r"Join \[id#", plan)
