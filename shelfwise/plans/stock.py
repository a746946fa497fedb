"""Stock-movement jobs: apply command feeds, commit the results, report them.

Each job reads the tables under ``root``, applies its commands, and commits
new inventory, refreshed cell fills, appended log rows, verdicts and rejects
as one version (see ``shelfwise.sources.snapshots``).  The commit folder is
named by a fingerprint of the job and its inputs, so running the same job on
the same feed again finds the commit and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import receipts, shipping
from shelfwise.operators.ids import assign_ids, next_id
from shelfwise.operators.movements import StockRun, apply_commands
from shelfwise.operators.reports import recompute_cell_fill, zone_statistics
from shelfwise.session import checkpoint_dir, output_root
from shelfwise.sources.snapshots import commit, read_committed, read_manifest, source_fingerprint
from shelfwise.sources.tables import scan_table

BALANCE_COLUMNS = ("cell_id", "product_id", "quantity", "placed_at")
LOG_COLUMNS = ("id", "type", "product_id", "cell_id", "to_cell_id", "quantity", "user_id",
               "created_at")


def new_log_rows(log: DataFrame, operations: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """The movement-log rows of a run, numbered on from ``operations``, with their day."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    created = F.coalesce(F.col("ts"), F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz"))
    return assign_ids(log, ["seq", "sub"], next_id(operations)).select(
        "id", "type", "product_id", "cell_id", "to_cell_id", "quantity", "user_id", created.alias("created_at"),
        F.to_date(created).alias("op_date"))


def commit_stock_run(spark: SparkSession, folder: str, run: StockRun, opening: DataFrame,
                     cells: DataFrame, operations: DataFrame) -> None:
    """Write the outputs of one application as a single commit.

    * inventory: every final balance; surviving balances keep their id, new
      ones get fresh ids above every id in use.
    * cells: current_fill refreshed for the cells the feed touched.
    * operations_new: the appended log rows, ids above every existing log id
      and increasing with seq, partitioned by day of created_at.
    * verdicts and rejected: the verdict on every command.
    """
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    new_log = new_log_rows(run.log, operations, run_time)
    balances = run.balances.checkpoint()
    kept = balances.where(F.col("balance_id").isNotNull())
    fresh = assign_ids(balances.where(F.col("balance_id").isNull()), ["cell_id", "product_id"],
                       next_id(opening), id_col="balance_id")
    new_inventory = kept.unionByName(fresh).select(
        F.col("balance_id").alias("id"), "cell_id", "product_id", "quantity", "placed_at")
    new_cells = recompute_cell_fill(cells, balances, touched=run.touched_cells)
    manifest_extra = {"rounds": run.rounds, "run_time": run_time.isoformat()}
    commit(spark, folder, {
        "inventory": new_inventory, "cells": new_cells, "operations_new": new_log,
        "verdicts": run.verdicts,
        "rejected": lambda data: spark.read.parquet(f"{data}/verdicts").where(F.col("status") == "rejected"),
    }, partition_by={"operations_new": ["op_date"]}, extra=manifest_extra)


def _stock_folder(spark: SparkSession, job: str, root: str) -> str:
    return f"{output_root(spark)}/stock/{job}-{source_fingerprint(spark, root, job)}"


def _tables(spark: SparkSession, root: str):
    return tuple(scan_table(spark, root, n) for n in
                 ("commands", "inventory", "cells", "products", "operations"))


def _apply_job(spark: SparkSession, root: str, job: str, kinds: tuple[str, ...] | None,
               opening_from_puts: bool) -> str:
    """Run (or find) one committed application; return its commit folder."""
    checkpoint_dir(spark)
    commands, inventory, cells, products, operations = _tables(spark, root)
    if kinds is not None:
        commands = commands.where(F.col("kind").isin(*kinds))
    folder = _stock_folder(spark, job, root)
    if read_manifest(spark, folder) is not None:
        return folder
    opening = inventory
    if opening_from_puts:
        opening = put_stock_balances(spark, root)
    if kinds == ("PUT",):
        run = receipts.put_stock(commands, opening, cells, products)
    elif kinds == ("SET",):
        run = receipts.set_stock(commands, opening)
    elif kinds == ("REMOVE",):
        run = receipts.remove_stock(commands, opening)
    elif kinds == ("SHIP",):
        run = shipping.ship_stock(commands, opening, products)
    else:
        run = apply_commands(commands, opening, cells, products)
    commit_stock_run(spark, folder, run, opening, cells, operations)
    return folder


def put_stock_balances(spark: SparkSession, root: str) -> DataFrame:
    """Opening stock after every PUT of the feed (id, cell_id, product_id, quantity, placed_at)."""
    folder = _apply_job(spark, root, "put_stock", ("PUT",), opening_from_puts=False)
    return read_committed(spark, folder, "inventory")


def _balances(spark: SparkSession, folder: str) -> DataFrame:
    return read_committed(spark, folder, "inventory").select(*BALANCE_COLUMNS)


def run_apply_stock_commands(spark: SparkSession, root: str) -> DataFrame:
    """Final balances after the whole feed, applied in seq order to the inventory."""
    return _balances(spark, _apply_job(spark, root, "apply_stock_commands", None, False))


def run_stock_command_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, or rejected with the first failing reason, for every distinct seq."""
    folder = _apply_job(spark, root, "apply_stock_commands", None, False)
    return read_committed(spark, folder, "verdicts").select("seq", "status", "reason")


def run_append_operations(spark: SparkSession, root: str) -> DataFrame:
    """The log rows that applying the feed appends."""
    folder = _apply_job(spark, root, "apply_stock_commands", None, False)
    return read_committed(spark, folder, "operations_new").select(*LOG_COLUMNS)


def run_put_stock(spark: SparkSession, root: str) -> DataFrame:
    return _balances(spark, _apply_job(spark, root, "put_stock", ("PUT",), False))


def run_set_stock(spark: SparkSession, root: str) -> DataFrame:
    return _balances(spark, _apply_job(spark, root, "set_stock", ("SET",), True))


def run_remove_stock(spark: SparkSession, root: str) -> DataFrame:
    return _balances(spark, _apply_job(spark, root, "remove_stock", ("REMOVE",), True))


def run_take_stock(spark: SparkSession, root: str) -> DataFrame:
    return _balances(spark, _apply_job(spark, root, "take_stock", ("TAKE",), True))


def run_move_stock(spark: SparkSession, root: str) -> DataFrame:
    return _balances(spark, _apply_job(spark, root, "move_stock", ("MOVE",), True))


def run_move_stock_checked(spark: SparkSession, root: str) -> DataFrame:
    return _balances(spark, _apply_job(spark, root, "move_stock_checked", ("MOVE_CHECKED",),
                                       True))


def run_ship_product(spark: SparkSession, root: str) -> DataFrame:
    return _balances(spark, _apply_job(spark, root, "ship_product", ("SHIP",), True))


def run_end_of_day_close(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed, refresh touched cells, and report zone statistics on the result."""
    from shelfwise.sources.exports import export_inventory_csv

    folder = _apply_job(spark, root, "apply_stock_commands", None, False)
    cells = read_committed(spark, folder, "cells")
    inventory = read_committed(spark, folder, "inventory")
    csv_folder = f"{read_manifest(spark, folder)['data']}/inventory_csv"
    export_inventory_csv(spark, inventory, scan_table(spark, root, "products"), cells,
                         scan_table(spark, root, "zones"), csv_folder)
    return zone_statistics(scan_table(spark, root, "zones"), cells)


def run_validate_references(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct seq: do its cells and product exist, else the first missing one."""
    from shelfwise.operators.validation import validate_references

    return validate_references(scan_table(spark, root, "commands"),
                               scan_table(spark, root, "cells"),
                               scan_table(spark, root, "products"))


def run_allocate_pick(spark: SparkSession, root: str) -> DataFrame:
    """The pick plan of every SHIP demand against opening stock."""
    from shelfwise.operators.picking import allocate_pick, ship_demands

    demands = ship_demands(scan_table(spark, root, "commands"), scan_table(spark, root, "products"))
    return allocate_pick(scan_table(spark, root, "inventory"), demands)


def run_pick_shortfalls(spark: SparkSession, root: str) -> DataFrame:
    """SHIP demands opening stock cannot cover."""
    from shelfwise.operators.picking import pick_shortfalls, ship_demands

    demands = ship_demands(scan_table(spark, root, "commands"), scan_table(spark, root, "products"))
    return pick_shortfalls(scan_table(spark, root, "inventory"), demands)


def run_insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Opening balances plus the first receipt of every pair not yet stocked."""
    from shelfwise.operators.picking import insert_if_absent

    return insert_if_absent(scan_table(spark, root, "commands"), scan_table(spark, root, "inventory"))


def run_rebuild_balances_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Balances implied by replaying the whole log from empty stock."""
    from shelfwise.operators.validation import rebuild_balances_from_log

    return rebuild_balances_from_log(scan_table(spark, root, "operations"))


def run_recompute_cell_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every cell with current_fill refreshed to the sum of its balances, committed as a version."""
    cells, inventory = scan_table(spark, root, "cells"), scan_table(spark, root, "inventory")
    folder = f"{output_root(spark)}/cells/refresh-{source_fingerprint(spark, root)}"
    if read_manifest(spark, folder) is None:
        commit(spark, folder, {"cells": recompute_cell_fill(cells, inventory)})
    return read_committed(spark, folder, "cells")
