"""Stock jobs: per-kind jobs agree with the engine, commits are idempotent, log replay."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import receipts
from shelfwise.operators.movements import apply_commands
from shelfwise.operators.validation import rebuild_balances_from_log
from shelfwise.plans import stock as S


def _read(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("kind", ["PUT", "SET", "REMOVE"])
def test_order_free_kinds_agree_with_engine(spark, sf001, kind):
    cmds = _read(spark, sf001, "commands").where(F.col("kind") == kind)
    inv, cells, products = (_read(spark, sf001, n) for n in ("inventory", "cells", "products"))
    if kind == "PUT":
        simple = receipts.put_stock(cmds, inv, cells, products)
        opening = inv
    else:
        opening = S.put_stock_balances(spark, sf001)
        simple = (receipts.set_stock if kind == "SET" else receipts.remove_stock)(cmds, opening)
    engine = apply_commands(cmds, opening, cells, products)
    key = lambda r: (r.cell_id, r.product_id, r.quantity, r.placed_at)
    assert sorted(map(key, simple.balances.collect())) == sorted(map(key, engine.balances.collect()))
    v = lambda df: sorted((r.seq, r.reason) for r in df.select("seq", "reason").collect())
    assert v(simple.verdicts) == v(engine.verdicts)
    statuses = {r.status for r in simple.verdicts.collect()}
    assert statuses == {"accepted", "rejected"}


def test_apply_job_commits_once_and_log_ids_follow_seq(spark, sf001):
    first = S.run_append_operations(spark, sf001).collect()
    again = S.run_append_operations(spark, sf001).collect()
    assert sorted(first) == sorted(again)  # the rerun found the commit
    max_old = _read(spark, sf001, "operations").agg(F.max("id")).first()[0]
    ids = [r.id for r in first]
    assert len(set(ids)) == len(ids) and min(ids) > max_old
    verdicts = S.run_stock_command_verdicts(spark, sf001)
    n_seq = _read(spark, sf001, "commands").select("seq").distinct().count()
    assert verdicts.count() == n_seq


def _replay(rows):
    bal = {}
    for r in sorted(rows, key=lambda r: r["id"]):
        t, p, c, to, q = r["type"], r["product_id"], r["cell_id"], r["to_cell_id"], r["quantity"]

        def add(cell, d):
            bal[(cell, p)] = bal.get((cell, p), 0) + d
            if bal[(cell, p)] == 0:
                del bal[(cell, p)]
        if t == "PUT":
            add(c, q)
        elif t == "TAKE":
            add(c, -q)
        elif t == "MOVE":
            add(c, -q)
            if to is not None:
                add(to, q)
        elif t == "UPDATE":
            bal[(c, p)] = q
        elif t == "REMOVE":
            bal.pop((c, p), None)
    return bal


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuild_balances_equals_plain_replay(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ops = _read(spark, root, "operations")
    got = {(r.cell_id, r.product_id): r.quantity
           for r in rebuild_balances_from_log(ops).collect()}
    want = _replay([r.asDict() for r in ops.collect()])
    assert got == want


def test_rebuild_handles_update_to_zero_and_self_move(spark):
    from shelfwise.schema import OPERATIONS
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "PUT", 1, 10, None, 5, 1, t), (2, "UPDATE", 1, 10, None, 0, 1, t),
            (3, "MOVE", 1, 10, 10, 3, 1, t), (4, "PUT", 2, 11, None, 4, 1, t),
            (5, "TAKE", 2, 11, None, 4, 1, t), (6, "PUT", 3, 12, None, 2, 1, t),
            (7, "REMOVE", 3, 12, None, 2, 1, t), (8, "PUT", 3, 12, None, 1, 1, t),
            (9, "UPDATE", 4, 13, None, 0, 1, t)]
    got = {(r.cell_id, r.product_id): r.quantity
           for r in rebuild_balances_from_log(spark.createDataFrame(rows, OPERATIONS)).collect()}
    # update to 0 keeps the row, the self-move (-3 then +3 from 0) ends at 0 and is deleted
    assert got == {(12, 3): 1, (13, 4): 0}


def test_table_profile_reports_missing_and_empty(spark, tiny):
    import tempfile
    from shelfwise.plans.reports import table_profile
    from shelfwise.schema import USERS
    root = tempfile.mkdtemp(prefix="profile-")
    _read(spark, tiny, "zones").write.parquet(f"{root}/zones.parquet")
    spark.createDataFrame([], USERS).write.parquet(f"{root}/users.parquet")
    got = {r.table_name: (r.row_count, r.status) for r in table_profile(spark, root).collect()}
    assert got["zones"] == (_read(spark, tiny, "zones").count(), "ok")
    assert got["users"] == (0, "empty")
    assert got["cells"] == (None, "missing")
    assert set(got) == {"users", "zones", "cells", "products", "categories", "inventory",
                        "operations"}
