"""Reports that add names to balances and log rows, on small hand-worked tables."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise import schema as S
from shelfwise.operators import reports as R

DAY = [dt.datetime(2026, 1, d) for d in range(1, 5)]


@pytest.fixture(scope="module")
def tables(spark):
    rows = {
        "users": (S.USERS, [(1, "ann", "-", "worker", "Ann"), (2, "bo", "-", "admin", "Bo")]),
        "zones": (S.ZONES, [(1, "North", None)]),
        "cells": (S.CELLS, [(10, 1, 3, 4, 50, 0), (11, 9, 5, 6, 50, 0)]),
        "products": (S.PRODUCTS, [(100, "Bolt", "B-1", None, "pcs")]),
        "inventory": (S.INVENTORY, [(1, 10, 100, 7, DAY[0]), (2, 11, 100, 0, None), (3, 12, 101, 2, DAY[1])]),
        "operations": (S.OPERATIONS, [(1, "PUT", 100, 10, None, 7, 1, DAY[0]), (2, "MOVE", 100, 10, 11, 2, 2, DAY[2]),
                                      (3, "PUT", 101, 12, None, 2, 3, DAY[1]), (4, "TAKE", 100, 11, None, 2, 1, None)]),
    }
    return {name: spark.createDataFrame(r, s) for name, (s, r) in rows.items()}


def test_balances_keep_unknown_cells_and_products(tables):
    got = R.inventory_detail(*[tables[n] for n in ("inventory", "products", "cells", "zones")]).orderBy("id").collect()
    assert [tuple(r)[:4] + tuple(r)[5:] for r in got] == [
        (1, 10, 100, 7, "Bolt", "B-1", 3, 4, "North"), (2, 11, 100, 0, "Bolt", "B-1", 5, 6, None),
        (3, 12, 101, 2, None, None, None, None, None)]


def test_log_is_newest_first_with_names(tables):
    log = [tables[n] for n in ("operations", "users", "products", "cells", "zones")]
    got = R.operations_log(*log).collect()
    assert [r.id for r in got] == [2, 3, 1, 4]
    assert [(r.product_name, r.zone_name, r.row_number, r.cell_number) for r in got] == [
        ("Bolt", "North", 3, 4), (None, None, None, None), ("Bolt", "North", 3, 4), ("Bolt", None, 5, 6)]


def test_history_bounds_include_their_moment(tables):
    log = [tables[n] for n in ("operations", "users", "products", "cells", "zones")]
    ids = lambda **options: [r.id for r in R.operations_history(*log, **options).collect()]
    assert ids(start="2026-01-02", end="2026-01-03") == [2, 3]
    assert ids(type_="PUT") == [3, 1] and ids(end="2026-01-02", type_="PUT") == [3, 1]
    assert ids(type_="other") == ids() == [2, 3, 1, 4]
