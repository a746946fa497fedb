"""Replay of the whole API request log, as the service would answer it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.service import replay_service
from shelfwise.plans.stock import commit_stock_run
from shelfwise.session import checkpoint_dir, output_root, small_broadcasts
from shelfwise.sources.snapshots import commit, read_committed, read_manifest, source_fingerprint
from shelfwise.sources.tables import scan_table

TABLES = ("users", "zones", "cells", "products", "categories", "inventory", "operations")


def run_process_api_requests(spark: SparkSession, root: str) -> DataFrame:
    """One answer for each request: request_id, method, path, verdict, family, outcome, reason, status_code.

    Commits the stock, log and master data that the requests leave behind.
    """
    checkpoint_dir(spark)
    folder = f"{output_root(spark)}/service/replay-{source_fingerprint(spark, root)}"
    if read_manifest(spark, f"{folder}/answers") is None:
        with small_broadcasts(spark):
            tables = {n: scan_table(spark, root, n) for n in TABLES}
            run = replay_service(scan_table(spark, root, "requests"), tables)
            cells = run.timelines["cells"].remaining().join(tables["cells"].select("id", "current_fill"), "id", "left").withColumn(
                "current_fill", F.coalesce("current_fill", F.lit(0)))
            if read_manifest(spark, f"{folder}/stock") is None:
                commit_stock_run(spark, f"{folder}/stock", run.stock, tables["inventory"], cells, tables["operations"])
            commit(spark, f"{folder}/answers", {"answers": run.answers} | {
                n: run.timelines[n].remaining() for n in ("users", "zones", "products", "categories")})
    return read_committed(spark, f"{folder}/answers", "answers")
