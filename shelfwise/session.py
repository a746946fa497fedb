"""Spark session settings and shared storage locations.

Jobs never hard-code a storage folder.  Lineage cuts go to the folder the
cluster names in ``spark.checkpoint.dir``; job outputs (snapshots, logs,
reject tables, exports) go to ``spark.shelfwise.output.dir`` when a caller
does not pass a path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.shelfwise.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC session time (stored timestamps mean UTC),
# adaptive execution for runtime join selection, partition coalescing and
# skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Naming the Python line in error messages doubles the time that building a large plan takes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # MIN/MAX/COUNT over Parquet answered from file footers (used for id high-water marks).
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, wiring it into the SparkContext.

    The folder the cluster names in ``spark.checkpoint.dir`` wins.  When it is
    unset, a folder under the session's warehouse (shared storage on a
    cluster) is used, never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_shelfwise/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def round_result(frame: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Checkpoint what one round of a loop leaves for the next, and let go of the round ``before``.

    A checkpoint keeps the size that was estimated for its plan, and a join's estimate is the product
    of its sides'.  Over many rounds of joins that number grows until it fills the driver's memory.
    A cached frame is planned with its measured size instead, so the estimates stay small; the first
    action on the result measures it.
    """
    result = frame.checkpoint().persist()
    if before is not None:
        before.unpersist()
    return result


BROADCAST_CONF = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"  # follows the other one unless set
SMALL_BROADCAST = 1 << 20


@contextmanager
def small_broadcasts(spark: SparkSession, limit: int = SMALL_BROADCAST) -> Iterator[None]:
    """Meanwhile broadcast only tables of up to ``limit`` bytes; larger ones are shuffled to their join.

    Spark's driver builds the hash table of each broadcast.  Compressed ids take many times their size
    there, and a job of many joins has several such tables in memory at once.  Where the session's own
    limit is lower, or broadcasts are off, that stays.
    """
    previous = {BROADCAST_CONF: spark.conf.get(BROADCAST_CONF)}
    if (adaptive := spark.conf.get(ADAPTIVE_BROADCAST_CONF, None)) is not None:
        previous[ADAPTIVE_BROADCAST_CONF] = adaptive
    for conf, value in previous.items():
        number = value.rstrip("bB")
        if not number.lstrip("-").isdigit() or int(number) > limit:
            spark.conf.set(conf, str(limit))
    try:
        yield
    finally:
        for conf, value in previous.items():
            spark.conf.set(conf, value)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their outputs when no path is given.

    ``spark.shelfwise.output.dir`` when set; else a folder beside the
    configured checkpoints (or under the warehouse), stable across sessions so
    that a rerun finds the commits of an earlier run.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shelfwise"
    return base.rstrip("/") + "/shelfwise-output"


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh, never-reused folder for one run of a job."""
    root = (base or output_root(spark)).rstrip("/")
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"
