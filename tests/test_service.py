"""Replays of API logs against a model that takes one request after the other."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from shelfwise.plans.service import run_process_api_requests
from shelfwise.plans.site import run_create_accounts, run_replay_site_log
from shelfwise.session import output_root
from shelfwise.sources.snapshots import read_committed
from tests.service_model import Service

SITE_CHANGES = {(t, op) for t in ("users", "cells", "products") for op in ("create", "delete")}


def _rows(spark, root, name):
    return sorted((r.asDict() for r in spark.read.parquet(f"{root}/{name}.parquet").collect()),
                  key=lambda r: r[next(iter(r))])


def _by_id(spark, root, name):
    return {r.pop("id"): r for r in _rows(spark, root, name)}


def _commit(spark, area, kind):
    """The newest commit folder of one kind of job."""
    base = f"{output_root(spark)}/{area}".removeprefix("file://").removeprefix("file:")
    return max((f"{base}/{d}" for d in os.listdir(base) if d.startswith(kind)), key=os.path.getmtime)


def _service(spark, root):
    stock = {(r["cell_id"], r["product_id"]): [r["quantity"], r["placed_at"]] for r in _rows(spark, root, "inventory")}
    return Service(False, stock=stock, **{n: _by_id(spark, root, n) for n in ("users", "zones", "cells", "categories", "products")})


def test_created_and_deleted_rows_affect_later_requests(spark, tiny, scratch_dir):
    from shelfwise.schema import REQUESTS, STOCK_TABLES

    for name in STOCK_TABLES:
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    tables = {n: _by_id(spark, scratch_dir, n) for n in ("users", "cells", "products")}
    admin = min(i for i, u in tables["users"].items() if u["role"] == "admin")
    new, cell = max(tables["products"]) + 1, min(tables["cells"])
    put = f'{{"cell_id": {cell}, "product_id": {new}, "quantity": 3}}'
    # Made-up requests: a product is received before, while and after it exists, then its cell goes.
    steps = [("POST", "/api/inventory", put), ("POST", "/api/products", '{"name": "n", "sku": "made-up", "unit": "u"}'),
             ("POST", "/api/inventory", put), ("GET", f"/api/inventory/{cell}/{new}", None), ("DELETE", f"/api/cells/{cell}", None),
             ("POST", "/api/inventory", put), ("DELETE", f"/api/products/{new}", None), ("GET", f"/api/products/{new}", None)]
    rows = [(i, dt.datetime(2026, 1, 1), m, p, str(admin), b) for i, (m, p, b) in enumerate(steps)]
    spark.createDataFrame(rows, REQUESTS).write.parquet(f"{scratch_dir}/requests.parquet")
    got = [(r.reason, r.status_code) for r in run_process_api_requests(spark, scratch_dir).orderBy("request_id").collect()]
    assert got == [("unknown_product", 404), (None, 201), (None, 201), (None, 200), (None, 200), ("unknown_cell", 404),
                   (None, 200), ("not_found", 404)]


def test_refusals_along_a_long_chain_of_accounts(spark):
    from shelfwise.operators.site import create_accounts
    from shelfwise.schema import REQUESTS, USERS

    users = spark.createDataFrame([(1, "root", "x", "admin", "Root")], USERS)
    # Made-up requests: nobody is account 99, so each next account lacks its creator, one round after the other.
    rows = [(i, dt.datetime(2026, 1, 1), "POST", "/api/users", str(i - 1),
             f'{{"login": "made-up-{i}", "password": "made-up", "full_name": "n", "role": "admin"}}') for i in range(100, 118)]
    accounts = create_accounts(spark.createDataFrame(rows, REQUESTS), users)
    assert {r.reason for r in accounts.verdicts.collect()} == {"unknown_user"}
    assert [r.id for r in accounts.remaining().collect()] == [1]
