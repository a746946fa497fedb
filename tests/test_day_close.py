"""The daily close equals the feed applied one command at a time, then summed by zone."""

from __future__ import annotations

import glob
from collections import defaultdict

from shelfwise.plans.stock import run_end_of_day_close
from shelfwise.session import output_root
from tests.stock_model import apply_sequentially


def test_close_refreshes_touched_cells_and_sums_zones(spark, tiny):
    rows = lambda name: [r.asDict() for r in spark.read.parquet(f"{tiny}/{name}.parquet").collect()]
    cells = {c["id"]: c for c in rows("cells")}
    balances, _, log = apply_sequentially(rows("commands"), rows("inventory"), {i: c["capacity"] for i, c in cells.items()},
                                          {p["id"] for p in rows("products")})
    held = defaultdict(int)
    for (cell, _), (quantity, _) in balances.items():
        held[cell] += quantity
    for cell in {c for _, _, _, source, target, _ in log for c in (source, target)} & set(cells):
        cells[cell]["current_fill"] = held[cell]

    want = {}
    for zone in rows("zones"):
        inside = [(c["current_fill"], c["capacity"]) for c in cells.values() if c["zone_id"] == zone["id"]]
        want[zone["id"]] = (len(inside), sum(f == 0 for f, _ in inside), sum(0 < f < c for f, c in inside),
                            sum(f >= c for f, c in inside), sum(f for f, _ in inside) if inside else None,
                            sum(c for _, c in inside) if inside else None)
    got = {r.id: (r.total_cells, r.empty_cells, r.partially_filled_cells, r.full_cells, r.total_current_fill,
                  r.total_capacity) for r in run_end_of_day_close(spark, tiny).collect()}
    assert got == want

    exported = glob.glob(f"{output_root(spark)}/stock/apply_stock_commands-*/**/inventory_csv/part-*.csv", recursive=True)
    assert len(balances) in {spark.read.csv(f, sep=";", header=True, quote='"', escape='"', multiLine=True).count()
                             for f in exported}
