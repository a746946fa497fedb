"""Streaming jobs over the tables under ``root``, each run until the available data is consumed.

Each job keeps its stream checkpoint and committed batches in its own folder
under the output root; running it again resumes from the checkpoint, so no
input row is applied, counted or emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import checkpoint_dir, output_root
from shelfwise.sources.snapshots import fingerprint
from shelfwise.sources.tables import scan_table
from shelfwise.streaming import jobs as J


def _where(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    checkpoint_dir(spark)
    base = f"{output_root(spark)}/streams/{job}-{fingerprint(root)}"
    return f"{base}/out", f"{base}/checkpoint"


def run_stream_stock_movements(spark: SparkSession, root: str) -> DataFrame:
    """Balances after streaming the whole command feed onto the inventory."""
    out, ck = _where(spark, "stock_movements", root)
    feed = J.read_stream(spark, root, "commands")
    return J.run_stock_stream(spark, feed, scan_table(spark, root, "inventory"),
                              scan_table(spark, root, "cells"), scan_table(spark, root, "products"),
                              scan_table(spark, root, "operations"), out, ck)


def run_stream_cell_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every cell's fill and status after streaming the movement log's changes."""
    out, ck = _where(spark, "cell_fill", root)
    log = J.read_stream(spark, root, "operations")
    return J.run_cell_fill_stream(spark, log, scan_table(spark, root, "cells"), out, ck)


def run_stream_request_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed commands decoded from the streamed request log."""
    out, ck = _where(spark, "request_ingest", root)
    requests = J.read_stream(spark, root, "requests")
    return J.run_request_ingest_stream(spark, requests, out, ck)


def run_stream_movement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-day, per-type movement summary maintained from the streamed log."""
    out, ck = _where(spark, "movement_summary", root)
    log = J.read_stream(spark, root, "operations")
    return J.run_movement_summary_stream(spark, log, out, ck)
