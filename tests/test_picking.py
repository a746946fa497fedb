"""Pick planning with small cell-id chunks equals the reference SQL (many chunk borders)."""

from __future__ import annotations

import pytest

from shelfwise.operators.picking import allocate_pick, pick_shortfalls, ship_demands
from shelfwise.reference_sql import reference_sql
from tests.helpers import assert_same_rows, duckdb_over


@pytest.mark.parametrize("chunk", [1, 3, 64])
def test_chunked_plan_matches_sql(spark, sf001, chunk):
    read = lambda n: spark.read.parquet(f"{sf001}/{n}.parquet")
    demands = ship_demands(read("commands"), read("products"))
    con = duckdb_over(sf001)
    assert_same_rows(allocate_pick(read("inventory"), demands, chunk),
                     con.sql(reference_sql("allocate_pick")).df())
    assert_same_rows(pick_shortfalls(read("inventory"), demands, chunk),
                     con.sql(reference_sql("pick_shortfalls")).df())
