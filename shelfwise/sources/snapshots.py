"""Versioned snapshots: every commit writes a new folder and a manifest last.

Parquet tables cannot be updated in place, so a change to the stock is a new
version folder holding the changed tables.  The manifest is written after
every table, so a reader that finds it sees a complete version, and a job that
finds its own commit already present skips the work (a rerun changes
nothing).  Nothing is ever written over a folder being read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.schema import STOCK_TABLES, TABLE_SCHEMAS

MANIFEST = "_manifest"


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    """The manifest of a commit, or None while the commit is incomplete or absent."""
    try:
        rows = spark.read.schema("manifest STRING").json(f"{folder}/{MANIFEST}").collect()
    except AnalysisException:
        return None
    return json.loads(rows[0]["manifest"]) if rows else None


def fingerprint(*parts: object) -> str:
    """Stable short hash of the inputs that identify one commit."""
    return hashlib.sha1(json.dumps([str(p) for p in parts]).encode()).hexdigest()[:16]


def source_fingerprint(spark: SparkSession, root: str, *parts: object) -> str:
    """Fingerprint of ``parts`` and of the tables under ``root`` as they are now.

    Path, size and modification time of every Parquet file count, so a job whose tables changed
    in any way does not take an earlier result for its own.  File contents are not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")))
    return fingerprint(root, *parts, *files.agg(F.count("*"), F.sum("h")).first())


def committed(spark: SparkSession, folder: str) -> bool:
    return read_manifest(spark, folder) is not None


def commit(spark: SparkSession, folder: str, tables: dict[str, DataFrame | Callable[[str], DataFrame]],
           partition_by: dict[str, list[str]] | None = None,
           extra: dict | None = None, count_rows: bool = False) -> dict[str, int]:
    """Write each frame under a fresh data folder, then the manifest; return row counts.

    A table that follows from one written before it may be given as a function of the data folder.
    An attempt that dies before its manifest leaves only an unreferenced data
    folder, so a retry starts clean in a new one.
    """
    data = f"{folder}/data-{uuid.uuid4().hex[:12]}"
    counts: dict[str, int] = {}
    for name, df in tables.items():
        target = f"{data}/{name}"
        if not isinstance(df, DataFrame):
            df = df(data)
        writer = df.write.mode("errorifexists")
        parts = (partition_by or {}).get(name)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(target)
        if count_rows:
            counts[name] = spark.read.parquet(target).count()
        else:
            counts[name] = -1  # not counted
    manifest = json.dumps({"data": data, "tables": counts, **(extra or {})}, ensure_ascii=False)
    (spark.createDataFrame([(manifest,)], "manifest STRING").coalesce(1)
     .write.mode("errorifexists").json(f"{folder}/{MANIFEST}"))
    return counts


def new_data_folder(folder: str) -> str:
    """A fresh, never-reused data folder inside a commit folder."""
    return f"{folder}/data-{uuid.uuid4().hex[:12]}"


def write_manifest(spark: SparkSession, folder: str, manifest: dict) -> None:
    """Write a commit's manifest; a commit is complete once this exists."""
    text = json.dumps(manifest, ensure_ascii=False)
    (spark.createDataFrame([(text,)], "manifest STRING").coalesce(1)
     .write.mode("errorifexists").json(f"{folder}/{MANIFEST}"))


def commit_with(spark: SparkSession, folder: str, write, extra: dict | None = None) -> str:
    """Run ``write(data_folder)`` into a fresh data folder, then write the manifest.

    Returns the committed data folder; when ``folder`` already holds a
    complete commit, nothing is written and its data folder is returned.
    """
    manifest = read_manifest(spark, folder)
    if manifest is not None:
        return manifest["data"]
    data = f"{folder}/data-{uuid.uuid4().hex[:12]}"
    write(data)
    text = json.dumps({"data": data, **(extra or {})}, ensure_ascii=False)
    (spark.createDataFrame([(text,)], "manifest STRING").coalesce(1)
     .write.mode("errorifexists").json(f"{folder}/{MANIFEST}"))
    return data


def read_committed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    manifest = read_manifest(spark, folder)
    if manifest is None:
        raise FileNotFoundError(f"no complete commit in {folder}")
    return spark.read.parquet(f"{manifest['data']}/{name}")


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame | None],
                   root: str) -> DataFrame:
    """Commit the seven stock tables as one new version under ``root``.

    A table missing from ``tables`` (or None) is written empty with its declared
    schema.  Returns (table_name, rows_written) per table, read from the manifest.
    """
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"  # never over a version in use
    frames = {}
    for name in STOCK_TABLES:
        schema = TABLE_SCHEMAS[name]
        df = tables.get(name)
        if df is None:
            df = spark.createDataFrame([], schema)
        frames[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    counts = commit(spark, version, frames, extra={"version": version}, count_rows=True)
    return spark.createDataFrame([(n, counts[n]) for n in STOCK_TABLES],
                                 "table_name STRING, rows_written BIGINT")
