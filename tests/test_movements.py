"""The stock-command engine against hand-worked cases and a sequential model."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pytest

from shelfwise.operators import stock_fold
from shelfwise.operators.movements import apply_commands
from shelfwise.operators.stock_units import assign_units, linked_cells
from shelfwise.schema import CELLS, COMMANDS, INVENTORY, PRODUCTS
from tests.stock_model import apply_sequentially

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def _fixture(spark):
    cells = spark.createDataFrame(
        [(1, 1, 1, 1, 20, 15), (2, 1, 1, 2, 10, 10), (3, 1, 2, 1, 0, 0), (4, 2, 1, 1, 30, 0),
         (5, 2, 1, 2, 5, 8)], CELLS)
    products = spark.createDataFrame(
        [(1, "Laptop", "L-1", 1, "pcs"), (2, 'Paper "A4"; white', "P-2", 2, "pack"),
         (3, "Cable", "C-3", None, "m")], PRODUCTS)
    inventory = spark.createDataFrame(
        [(1, 1, 1, 5, T0), (2, 1, 2, 10, T0), (3, 2, 1, 10, T0), (4, 5, 1, 8, T0)], INVENTORY)
    ts = [T0 + dt.timedelta(minutes=i) for i in range(12)]
    commands = spark.createDataFrame([
        (1, ts[1], "TAKE", 1, 1, None, 8, 1),
        (2, ts[2], "TAKE", 1, 1, None, 5, 1),
        (3, ts[3], "MOVE_CHECKED", 2, 1, 2, 1, 1),
        (4, ts[4], "MOVE", 2, 1, 2, 1, 1),
        (4, ts[4], "MOVE", 2, 1, 2, 1, 1),  # a repeated delivery of seq 4
        (5, ts[5], "SHIP", 1, None, None, 12, 1),
        (6, ts[6], "MOVE_CHECKED", 2, 1, 2, 9, 1),
        (7, ts[7], "PUT", 3, 3, None, 4, 1),
        (8, ts[8], "SET", 1, 5, None, 0, 1),
        (9, ts[9], "REMOVE", 3, 3, None, None, 1),
        (10, ts[10], "PUT", 9, 9, None, 1, 1),
    ], COMMANDS)
    return commands, inventory, cells, products


def test_hand_worked_sequence(spark):
    commands, inventory, cells, products = _fixture(spark)
    run = apply_commands(commands, inventory, cells, products)
    balances = sorted((r.cell_id, r.product_id, r.quantity) for r in run.balances.collect())
    assert balances == [(2, 2, 10), (5, 1, 0)]
    verdicts = {r.seq: r.reason for r in run.verdicts.collect()}
    assert verdicts == {1: "insufficient_stock", 2: None, 3: "no_capacity", 4: None, 5: None,
                        6: None, 7: None, 8: None, 9: None, 10: "unknown_cell"}
    log = sorted((r.seq, r.sub, r.type, r.cell_id, r.quantity) for r in run.log.collect())
    assert log == [(2, 0, "TAKE", 1, 5), (4, 0, "MOVE", 1, 1), (5, 0, "TAKE", 2, 10),
                   (5, 1, "TAKE", 5, 2), (6, 0, "MOVE", 1, 9), (7, 0, "PUT", 3, 4),
                   (8, 0, "UPDATE", 5, 0), (9, 0, "REMOVE", 3, 4)]
    assert run.rounds >= 2


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_engine_equals_sequential_model(spark, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    read = lambda n: spark.read.parquet(f"{root}/{n}.parquet")
    commands, inventory, cells, products = (read("commands"), read("inventory"), read("cells"),
                                            read("products"))
    run = apply_commands(commands, inventory, cells, products)
    got_bal = {(r.cell_id, r.product_id): r.quantity for r in run.balances.collect()}
    got_verdicts = {r.seq: r.reason for r in run.verdicts.collect()}

    capacity = {r.id: r.capacity for r in cells.select("id", "capacity").collect()}
    pids = {r.id for r in products.select("id").collect()}
    bal, verdicts, log = apply_sequentially(_rows(commands), _rows(inventory), capacity, pids)
    assert got_verdicts == verdicts
    assert got_bal == {k: v[0] for k, v in bal.items()}
    assert run.log.count() == len(log)
    accepted = sum(1 for v in verdicts.values() if v is None)
    assert 0 < accepted < len(verdicts)


@pytest.mark.parametrize("kinds", [("TAKE",), ("PUT", "TAKE", "SET", "REMOVE", "MOVE", "MOVE_CHECKED"), None])
def test_splitting_busy_products_changes_nothing(spark, kinds):
    """Half of the feed is on one product whose cells fall into several groups."""
    pick = random.Random(11)
    cells = spark.createDataFrame([(c, 1, 1, c, 40, 0) for c in range(1, 41)], CELLS)
    products = spark.createDataFrame([(p, f"p{p}", f"s{p}", None, "pcs") for p in range(1, 9)], PRODUCTS)
    opening = spark.createDataFrame([(p * 100 + c, c, p, pick.randrange(12), T0) for p in range(1, 9)
                                     for c in range(1, 41, pick.choice([1, 3]))], INVENTORY)
    rows = []
    for seq in range(3000):
        kind = pick.choice(kinds or ("PUT", "TAKE", "MOVE", "MOVE_CHECKED", "SHIP"))
        product, cell = pick.choice([1, pick.randrange(2, 9)]), pick.randrange(1, 41)
        if kind == "SHIP" and product == 1:
            kind = "PUT"
        target = cell // 8 * 8 + pick.randrange(1, 8) if kind.startswith("MOVE") else None
        rows.append((seq, T0, kind, product, cell, target, pick.randrange(0, 9), 1))
    commands = spark.createDataFrame(rows, COMMANDS)
    run = apply_commands(commands, opening, cells, products, busy=500)
    bal, verdicts, log = apply_sequentially(_rows(commands), _rows(opening), {c: 40 for c in range(1, 41)},
                                            set(range(1, 9)))
    assert {(r.cell_id, r.product_id): r.quantity for r in run.balances.collect()} == {k: v[0] for k, v in bal.items()}
    assert {r.seq: r.reason for r in run.verdicts.collect()} == verdicts
    assert run.log.count() == len(log)
    split = assign_units(commands.where("product_id = 1 AND kind <> 'SHIP'"), opening, busy=500)[0]
    assert split.select("unit").distinct().count() > 4


def test_moves_that_wait_for_each_other_settle_in_as_few_parts(spark):
    """Each move has room only once the one before it has left, so every round of checks frees one more."""
    last = 6
    cells = spark.createDataFrame([(c, 1, 1, c, 10, 0) for c in range(1, last + 2)], CELLS)
    products = spark.createDataFrame([(p, f"p{p}", f"s{p}", None, "pcs") for p in range(1, last + 1)], PRODUCTS)
    opening = spark.createDataFrame([(p, p, p, 10, T0) for p in range(1, last + 1)], INVENTORY)
    commands = spark.createDataFrame([(last - p, T0, "MOVE_CHECKED", p, p, p + 1, 10, 1) for p in range(1, last + 1)],
                                     COMMANDS)
    run = apply_commands(commands, opening, cells, products, partitions=2)
    assert {(r.cell_id, r.product_id, r.quantity) for r in run.balances.collect()} == {(p + 1, p, 10)
                                                                                       for p in range(1, last + 1)}
    assert run.rounds == last
    assert run.log.rdd.getNumPartitions() <= 4


def test_linked_cells_form_groups_around_the_smallest(spark):
    chain = [(1, c, c + 1) for c in range(10, 60)]
    links = spark.createDataFrame([*chain, (1, 3, 90), (1, 90, 70), (1, 5, 5), (2, 12, 11), (2, 12, 11)],
                                  "product_id long, a long, b long")
    got = {(r.product_id, r.a): r.b for r in linked_cells(links).collect()}
    assert got == {**{(1, c): 10 for c in range(11, 61)}, (1, 90): 3, (1, 70): 3, (2, 12): 11}


def test_fold_of_a_product_that_spans_batches():
    big, long, when = (1 << 60) + 1, pa.int64(), pa.timestamp("us")
    types = [long, long, pa.int32(), long, pa.string(), long, long, long, when, long, pa.bool_(), when, long]
    rows = [(1, 0, 0, None, None, 7, None, 5, None, None, None, T0, 3),
            (1, 0, 1, big, "MOVE_CHECKED", 7, 8, 2, T0, None, True, None, None),
            (1, 0, 1, big + 1, "SHIP", None, None, 4, None, 9, None, None, None),
            (1, 0, 1, big + 2, "TAKE", 7, None, 1, None, 9, None, None, None)]

    def batch(part):
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*part), types)],
                                          names=list(stock_fold.FOLD_INPUT_COLUMNS))

    out = pa.Table.from_batches(stock_fold.fold_partitions(iter([batch(rows[:2]), batch(rows[2:])]))).to_pylist()
    got = {(r["rec"], r["seq"], r["sub"], r["cell_id"], r["quantity"], r["change"], r["reason"], r["user_id"]) for r in out}
    assert got == {("V", big, 0, 7, 2, -2, None, None), ("L", big + 1, 0, 7, 3, -3, None, 9), ("L", big + 1, 1, 8, 1, -1, None, 9),
                   ("V", big + 1, 0, None, 4, None, None, 9), ("V", big + 2, 0, 7, 1, None, "no_stock_row", 9),
                   ("B", None, None, 8, 1, None, None, None)}
    assert [r["placed_at"] for r in out if r["rec"] == "B"] == [T0]
