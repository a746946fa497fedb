"""Jobs follow their tables: changed rows, tables kept as folders, very large ids."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import reports as R
from shelfwise.operators.movements import apply_commands
from shelfwise.plans import exports, reports, stock, streams
from shelfwise.schema import TABLE_SCHEMAS

DAY = dt.datetime(2025, 1, 2)


@pytest.fixture()
def folder(tiny, tmp_path):
    """A copy of the tables with the inventory and the feeds stored as folders of several files."""
    for name in TABLE_SCHEMAS:
        if (source := Path(tiny) / f"{name}.parquet").exists():
            shutil.copy(source, tmp_path / source.name)
    return tmp_path


def _rewrite(spark, folder, name, change=lambda df: df, files=3):
    target = folder / f"{name}.parquet"
    change(spark.read.parquet(str(target))).repartition(files).write.parquet(f"{folder}/new-{name}")
    target.unlink() if target.is_file() else shutil.rmtree(target)
    (folder / f"new-{name}").rename(target)


def test_results_follow_changed_balances(spark, folder):
    jobs = [stock.run_put_stock, stock.run_take_stock, exports.run_export_inventory_csv]
    before = [sorted(map(str, job(spark, str(folder)).collect())) for job in jobs]
    fill = stock.run_recompute_cell_fill(spark, str(folder)).agg(F.sum("current_fill")).first()[0]
    _rewrite(spark, folder, "inventory", lambda df: df.withColumn("quantity", F.col("quantity") + 1000))
    after = [sorted(map(str, job(spark, str(folder)).collect())) for job in jobs]
    assert all(a != b for a, b in zip(before, after))
    assert stock.run_recompute_cell_fill(spark, str(folder)).agg(F.sum("current_fill")).first()[0] > fill


def test_streams_read_tables_kept_as_folders(spark, folder):
    for name in ("operations", "requests"):
        _rewrite(spark, folder, name)
    key = lambda df: sorted(map(str, df.collect()))
    assert key(streams.run_stream_movement_summary(spark, str(folder))) == key(
        reports.run_daily_movement_summary(spark, str(folder)).select(
            *streams.run_stream_movement_summary(spark, str(folder)).columns))
    assert streams.run_stream_request_ingest(spark, str(folder)).count() > 0


@pytest.mark.parametrize("job", ["take_stock", "move_stock", "ship_product", "move_stock_checked"])
def test_balance_ids_stay_unique(spark, tiny, job):
    getattr(stock, f"run_{job}")(spark, tiny)
    balances = stock.read_committed(spark, stock._stock_folder(spark, job, tiny), "inventory")
    assert balances.count() == balances.select("id").distinct().count()


def test_large_ids_stay_exact(spark):
    big = 2 ** 53
    table = lambda name, rows: spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    inventory = table("inventory", [(big + 5, big + 1, big + 7, 9, DAY), (big + 6, big + 3, big + 7, 4, None)])
    cells = table("cells", [(big + i, 1, 1, i, 50, 0) for i in (1, 3, 5)])
    products = table("products", [(big + 7, "n", "s", None, "u")])
    commands = table("commands", [(big + 11, DAY, "TAKE", big + 7, big + 1, None, 2, big + 9),
                                  (big + 13, None, "MOVE", big + 7, big + 3, big + 5, 4, None)])
    run = apply_commands(commands, inventory, cells, products)
    got = {(r.cell_id, r.product_id, r.quantity, r.balance_id, r.placed_at) for r in run.balances.collect()}
    assert {g[:4] for g in got} == {(big + 1, big + 7, 7, big + 5), (big + 5, big + 7, 4, None)}
    assert {g[4] for g in got if g[0] == big + 1} == {DAY}
    assert {r.seq for r in run.verdicts.collect()} == {big + 11, big + 13}


def test_cell_reports_by_hand(spark):
    table = lambda name, rows: spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    cells = table("cells", [(1, 1, 1, 2, 10, 0), (2, 1, 1, 1, 10, 4), (3, 9, 1, 1, 10, 10), (4, 1, 2, 1, 0, 0)])
    zones = table("zones", [(1, "A", None)])
    stocked = table("inventory", [(1, 2, 5, 3, None), (2, 2, 6, 1, None), (3, 1, 5, 2, None), (4, 77, 5, 2, None)])
    products = table("products", [(5, "Nut", "N-5", None, "u")])
    rows = lambda df, *columns: [tuple(r) for r in df.select(*columns).collect()]
    assert rows(R.empty_cells(cells, zones), "id", "zone_name") == [(1, "A"), (4, "A")]
    assert rows(R.storage_map(cells, zones, stocked, products), "id", "status", "zone_name", "product_id", "quantity",
                "product_name") == [(2, "partial", "A", 5, 3, "Nut"), (2, "partial", "A", 6, 1, None),
                                    (1, "empty", "A", 5, 2, "Nut"), (4, "empty", "A", None, None, None),
                                    (3, "full", None, None, None, None)]
    assert rows(R.occupied_cells(cells, zones, stocked, products), "id", "zone_name", "product_id", "sku") == [
        (2, "A", 5, "N-5"), (2, "A", 6, None), (3, None, None, None)]
