"""Plan shape: reports stay in the JVM, filters and column pruning reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from shelfwise.plans import reports as P

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [n for n in dir(P) if n.startswith("run_")])
def test_reports_run_without_python(spark, sf001, name):
    plan = _plan(getattr(P, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_history_filters_reach_the_scan(spark, sf001):
    plan = _plan(P.run_operations_history(spark, sf001))
    assert "GreaterThanOrEqual(created_at" in plan
    assert "LessThanOrEqual(created_at" in plan
    assert "EqualTo(type,TAKE)" in plan


def test_counts_read_no_columns(spark, sf001):
    plan = _plan(P.run_dashboard_totals(spark, sf001))
    assert "ReadSchema: struct<>" in plan


def test_label_report_reads_only_needed_columns(spark, sf001):
    plan = _plan(P.run_product_labels(spark, sf001))
    assert "ReadSchema: struct<id:bigint,name:string,sku:string>" in plan
