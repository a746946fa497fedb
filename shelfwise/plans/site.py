"""Jobs on the API log of a new site, committed under the output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.reports import recompute_cell_fill
from shelfwise.operators.site import create_accounts, replay_site
from shelfwise.operators.timeline import CREATE
from shelfwise.plans.stock import BALANCE_COLUMNS, new_log_rows
from shelfwise.schema import OPERATIONS
from shelfwise.session import checkpoint_dir, output_root, small_broadcasts
from shelfwise.sources.snapshots import commit, read_committed, read_manifest, source_fingerprint
from shelfwise.sources.tables import empty_table, scan_table


def run_create_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every account that an administrator asks for.

    Commits the accounts that remain, and the rejected requests without their passwords.
    """
    checkpoint_dir(spark)
    folder = f"{output_root(spark)}/site/accounts-{source_fingerprint(spark, root)}"
    if read_manifest(spark, folder) is None:
        accounts = create_accounts(scan_table(spark, root, "site_requests"), scan_table(spark, root, "users"))
        ok = F.col("reason").isNull()
        asked = accounts.verdicts.where(F.col("op") == CREATE)
        commit(spark, folder, {
            "users": accounts.remaining(),
            "verdicts": asked.select("request_id", F.when(ok, "created").otherwise("rejected").alias("status"), "reason",
                                     *[F.when(ok, F.col(f)["v"]).alias(f) for f in ("login", "role")]),
            "rejected": accounts.verdicts.where(~ok).select(
                "request_id", "op", "reason", "actor", "target", *[F.col(f)["v"].alias(f) for f in ("login", "role", "full_name")])})
    return read_committed(spark, folder, "verdicts")


def run_replay_site_log(spark: SparkSession, root: str) -> DataFrame:
    """The balances that a new site's log leads to.

    Commits the accounts, cells and products that remain, the movement log and the answer to every
    request.
    """
    checkpoint_dir(spark)
    folder = f"{output_root(spark)}/site/replay-{source_fingerprint(spark, root)}"
    if read_manifest(spark, folder) is None:
        with small_broadcasts(spark):
            run = replay_site(*[scan_table(spark, root, n) for n in ("site_requests", "users", "zones")])
            balances = run.stock.balances.select(*BALANCE_COLUMNS).checkpoint()
            cells = run.cells.remaining().withColumn("current_fill", F.lit(0).cast("long"))
            commit(spark, folder, {
                "inventory": balances, "users": run.accounts.remaining(), "cells": recompute_cell_fill(cells, balances),
                "products": run.products.remaining(), "answers": run.answers,
                "operations": new_log_rows(run.stock.log, empty_table(spark, OPERATIONS)).drop("op_date")})
    return read_committed(spark, folder, "inventory")
