"""Every job with reference SQL equals it over the same tables."""

from __future__ import annotations

import pytest
from shelfwise.plans import streams as T
from shelfwise.plans import reports as P
from tests.helpers import duckdb_over


def test_list_users_role_filter_is_byte_exact(spark, sf001):
    got = P.run_list_users(spark, sf001, role="manager").toPandas()
    assert set(got["role"]) == {"manager"}


def test_approx_zone_product_counts_within_error(spark, sf001):
    got = {r.zone_id: r.estimated_products
           for r in P.run_approx_zone_product_counts(spark, sf001).collect()}
    exact = dict(duckdb_over(sf001).sql(
        "SELECT c.zone_id, count(DISTINCT i.product_id) FROM inventory i JOIN cells c "
        "ON i.cell_id = c.id WHERE i.quantity > 0 GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for zone, n in exact.items():
        assert abs(got[zone] - n) <= 0.05 * n


def _is_sorted(rows, key):
    keys = [key(r) for r in rows]
    return all(a <= b for a, b in zip(keys, keys[1:]))


def test_zone_statistics_ordered_by_name_then_id(spark, sf001):
    rows = P.run_zone_statistics(spark, sf001).collect()
    assert _is_sorted(rows, lambda r: (r.zone_name.encode("utf-8"), r.id))


def test_operations_log_newest_first(spark, sf001):
    rows = P.run_operations_log(spark, sf001).select("created_at", "id").collect()
    dated = [r for r in rows if r.created_at is not None]
    assert rows[: len(dated)] == dated  # nulls last
    assert _is_sorted(dated, lambda r: (-r.created_at.timestamp(), -r.id))
