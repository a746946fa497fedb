"""Shipments settled from product totals equal the same shipments applied one at a time."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.shipping import ship_stock
from shelfwise.schema import COMMANDS, INVENTORY, PRODUCTS
from tests.stock_model import apply_sequentially

T = dt.datetime(2025, 3, 1)


def _compare(commands, opening, products, **options):
    run = ship_stock(commands, opening, products, **options)
    rows = lambda df: [r.asDict() for r in df.collect()]
    want, reasons, log = apply_sequentially(rows(commands.where("kind = 'SHIP'")), rows(opening), {},
                                            {r.id for r in products.select("id").collect()})
    balances = run.balances.collect()
    assert len(balances) == len(want)
    assert {(r.cell_id, r.product_id): [r.quantity, r.placed_at] for r in balances} == want
    assert {r.seq: r.reason for r in run.verdicts.collect()} == reasons
    got = sorted(run.log.collect(), key=lambda r: (r.seq, r.sub))
    assert [(r.seq, r.type, r.product_id, r.cell_id, r.to_cell_id, r.quantity) for r in got] == log
    return run, reasons


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shipments_equal_the_sequential_model(spark, scale):
    read = lambda n: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{n}.parquet"))
    _, reasons = _compare(read("commands"), read("inventory"), read("products"))
    assert {None, "insufficient_stock", "no_stock_row", "invalid_quantity"} <= set(reasons.values())


def test_zero_and_negative_balances_over_many_chunks(spark):
    pick = random.Random(5)
    products = spark.createDataFrame([(p, f"p{p}", f"s{p}", None, "pcs") for p in range(40)], PRODUCTS)
    opening = spark.createDataFrame(
        [(p * 100 + c, c, p, pick.choice([0, 0, 1, 2, 5, 9, -3]), T) for p in range(38)
         for c in pick.sample(range(60), pick.randrange(1, 14))], INVENTORY)
    commands = spark.createDataFrame(
        [(s, T, "SHIP", pick.randrange(42), None, None, pick.choice([None, 0, 1, 1, 2, 3, 7, 20]), 1)
         for s in range(900)], COMMANDS)
    _, reasons = _compare(commands, opening, products, cells_per_chunk=8)
    assert sum(r is None for r in reasons.values()) > 100


def test_rejections_name_what_is_left_and_empty_feeds_change_nothing(spark):
    products = spark.createDataFrame([(1, "Cable", "C-1", None, "m")], PRODUCTS)
    opening = spark.createDataFrame([(1, 10, 1, 4, T), (2, 11, 1, 3, T)], INVENTORY)
    ship = lambda seq, n: {"seq": seq, "ts": T, "kind": "SHIP", "product_id": 1, "quantity": n}
    commands = spark.createDataFrame([ship(1, 5), ship(2, 9), ship(3, 2), ship(4, 1)], COMMANDS)
    run, _ = _compare(commands, opening, products)
    assert {r.seq: r.available for r in run.verdicts.where(F.col("status") == "rejected").collect()} == {2: 2, 4: 0}
    _compare(commands.limit(0), opening, products)
