"""Planning jobs against plain replays of their rules."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from shelfwise.operators.movements import distinct_commands
from shelfwise.plans import planning as P
from shelfwise.plans.stock import run_stock_command_verdicts
from shelfwise.sources.tables import scan_table


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_daily_levels_equal_a_row_by_row_replay(spark, request, scale):
    root = request.getfixturevalue(scale)
    rows = [r for r in scan_table(spark, root, "operations").collect() if r.created_at is not None]
    stock, want = defaultdict(lambda: defaultdict(int)), {}
    for r in sorted(rows, key=lambda r: (r.created_at, r.id)):
        held = stock[r.product_id]
        if r.type == "PUT":
            held[r.cell_id] += r.quantity
        elif r.type in ("TAKE", "MOVE"):
            held[r.cell_id] -= r.quantity
            if r.type == "MOVE" and r.to_cell_id is not None:
                held[r.to_cell_id] += r.quantity
        elif r.type in ("UPDATE", "REMOVE"):
            held[r.cell_id] = r.quantity if r.type == "UPDATE" else 0
        want[r.product_id, r.created_at.date()] = sum(held.values())
    got = {(r.product_id, r.day): r.closing_units for r in P.run_daily_stock_levels(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_merged_products_pass_on_their_stock(spark, request, scale):
    root = request.getfixturevalue(scale)
    plain = lambda t: " ".join(unicodedata.normalize("NFC", t).lower().split())
    groups = defaultdict(list)
    for r in scan_table(spark, root, "products").collect():
        groups[(plain(r.name), plain(r.unit)) if plain(r.name) else r.id].append(r.id)
    survivor = {i: min(ids) for ids in groups.values() for i in ids}
    want = {}
    for r in scan_table(spark, root, "inventory").collect():
        key = r.cell_id, survivor.get(r.product_id, r.product_id)
        quantity, placed = want.get(key, (0, None))
        want[key] = quantity + r.quantity, min(filter(None, (placed, r.placed_at)), default=None)
    got = P.run_merge_duplicate_products(spark, root).collect()
    assert {(r.cell_id, r.product_id): (r.quantity, r.placed_at) for r in got} == want
    assert len(got) == len(want)


def test_rejected_summary_counts_every_rejected_command(spark, odd):
    when = {r.seq: (r.ts and r.ts.date(), r.kind) for r in distinct_commands(scan_table(spark, odd, "commands")).collect()}
    want = defaultdict(int)
    for r in run_stock_command_verdicts(spark, odd).where("status = 'rejected'").collect():
        want[*when[r.seq], r.reason] += 1
    got = {(r.day, r.kind, r.reason): r.rejected for r in P.run_rejected_command_summary(spark, odd).collect()}
    assert got == want and want
