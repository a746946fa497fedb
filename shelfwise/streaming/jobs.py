"""Structured Streaming jobs over the command feed, the request log and the movement log.

Every job writes through ``foreachBatch`` into folders keyed by the micro-batch
id and commits each batch with a manifest written last, so a batch replayed
after a failure or restart overwrites nothing and is not counted twice; the
stream's own checkpoint folder makes the source resume where it stopped.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.operators.movements import apply_commands, distinct_commands
from shelfwise.operators.reports import fill_status
from shelfwise.schema import TABLE_SCHEMAS
from shelfwise.sources.tables import table_path
from shelfwise.sources.requests import ingest_requests
from shelfwise.sources.snapshots import commit, read_manifest


def utc_instant(wall_clock_utc):
    """The instant of a TIMESTAMP_NTZ that holds UTC wall-clock time, whatever the session zone.

    The wall clock is written out with an explicit UTC offset and read back, which is
    exact in every zone, daylight-saving changes included.
    """
    text = F.concat(F.date_format(wall_clock_utc, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("Z"))
    return F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss.SSSSSSX")


def read_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Stream one table of the folder ``root``, kept as a single Parquet file or as a folder of them.

    A stream takes a plain path for a folder; as a pattern, the same path may name a file too.
    """
    return stream_files(spark, f"{table_path(root, table)[:-1]}[t]", table)


def stream_files(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` (read with its declared schema) from ``folder``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batches/batch={batch_id:012d}"


def _manifests(spark: SparkSession, out: str) -> dict[int, dict]:
    """The manifest of every batch whose commit is complete."""
    try:
        found = (spark.read.schema("manifest STRING").json(f"{out}/batches/*/_manifest")
                 .select("manifest", F.input_file_name().alias("file")).collect())
    except AnalysisException:
        return {}
    return {int(re.search(r"/batch=(\d+)/", r.file)[1]): json.loads(r.manifest) for r in found}


def _committed_batches(spark: SparkSession, out: str) -> list[int]:
    """Ids of batches whose commit is complete, in order."""
    return sorted(_manifests(spark, out))


def _read_batches(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """One table of all committed batches, as a single scan however many there are."""
    paths = [f"{m['data']}/{name}" for _, m in sorted(_manifests(spark, out).items())
             if name in m.get("tables", {})]
    return spark.read.parquet(*paths) if paths else None


# ------------------------------------------------------------ stock stream

SEQ_BUCKET = 1 << 20  # seqs per partition of the seen-seq set
SEEN_SCHEMA = "seq BIGINT, seq_bucket BIGINT"
TOUCHED_SCHEMA = "product_id BIGINT"
FILLS_SCHEMA = "id BIGINT, current_fill BIGINT"
COMPACT_EVERY = 16  # batches between full snapshots of the balances


class StockState:
    """Current balances of a stock stream: a full snapshot plus per-batch deltas.

    A batch writes only the balances of the products it touched (a delta);
    every few batches a full snapshot is written and the deltas restart.  A
    product's current balances come from the newest delta that touched it,
    else from the snapshot, so reading the state for a set of products or
    cells never scans more than one snapshot and a bounded run of deltas.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, deltas: list[tuple[int, str]]):
        self.spark, self.base, self.deltas = spark, base, deltas

    def balances(self, products: DataFrame | None = None,
                 cells: DataFrame | None = None) -> DataFrame:
        """Current balances (id, cell_id, product_id, quantity, placed_at), optionally filtered."""
        def narrow(df: DataFrame) -> DataFrame:
            if products is not None:
                df = df.join(products, "product_id", "left_semi")
            if cells is not None:
                df = df.join(cells, "cell_id", "left_semi")
            return df

        cols = ("id", "cell_id", "product_id", "quantity", "placed_at")
        if not self.deltas:
            return narrow(self.base.select(*cols))
        owners = None
        for b, folder in self.deltas:
            touched = (self.spark.read.schema(TOUCHED_SCHEMA)
                       .parquet(f"{folder}/touched_products").withColumn("batch", F.lit(b)))
            owners = touched if owners is None else owners.unionByName(touched)
        latest = owners.groupBy("product_id").agg(F.max("batch").alias("batch"))
        out = narrow(self.base.select(*cols)).join(latest.select("product_id"), "product_id",
                                                   "left_anti")
        for b, folder in self.deltas:
            mine = latest.where(F.col("batch") == b).select("product_id")
            part = narrow(self.spark.read.schema(TABLE_SCHEMAS["inventory"])
                          .parquet(f"{folder}/balances").select(*cols)).join(
                mine, "product_id", "left_semi")
            out = out.unionByName(part)
        return out


def run_stock_stream(spark: SparkSession, commands: DataFrame, inventory: DataFrame,
                     cells: DataFrame, products: DataFrame, operations: DataFrame, out: str,
                     checkpoint: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Apply a stream of stock commands batch by batch; return the latest balances.

    Each micro-batch drops seqs seen in earlier batches (the seen-seq sets are
    partitioned by seq bucket, so only the batch's buckets are read), applies
    the rest in seq order to the current balances of the products it names,
    and commits its own folder: the new balances of those products, the
    refreshed fill of every cell it touched, its log rows, verdicts and seqs;
    the manifest, written last, names the state.  Every few batches balances
    and seen seqs are compacted into a snapshot.  Balances never expire.
    """
    from shelfwise.operators.ids import assign_ids, next_id
    from shelfwise.sources.snapshots import new_data_folder, write_manifest

    def latest_manifest():
        done = _committed_batches(spark, out)
        return read_manifest(spark, _batch_folder(out, done[-1])) if done else None

    def state_of(manifest) -> StockState:
        if manifest is None or manifest["base"] is None:
            base = inventory
        else:
            base = spark.read.schema(TABLE_SCHEMAS["inventory"]).parquet(manifest["base"])
        deltas = [] if manifest is None else [tuple(d) for d in manifest["deltas"]]
        return StockState(spark, base, deltas)

    def seen_paths(manifest) -> list[str]:
        if manifest is None:
            return []
        paths = [manifest["base_seen"]] if manifest["base_seen"] else []
        return paths + [f"{d}/seen" for _, d in manifest["deltas"]]

    def process(batch: DataFrame, batch_id: int) -> None:
        folder = _batch_folder(out, batch_id)
        if read_manifest(spark, folder) is not None:
            return  # replay of a committed batch
        manifest = latest_manifest()
        state = state_of(manifest)
        if manifest is None:
            next_log, next_bal = next_id(operations), next_id(inventory)
            fills = cells.select("id", "current_fill")
        else:
            next_log, next_bal = manifest["next_log_id"], manifest["next_balance_id"]
            fills = spark.read.schema(FILLS_SCHEMA).parquet(manifest["fills"])
        fresh = distinct_commands(batch).withColumn(
            "seq_bucket", F.floor(F.col("seq") / F.lit(SEQ_BUCKET)).cast("bigint"))
        buckets = [r[0] for r in fresh.select("seq_bucket").distinct().collect()]
        for path in seen_paths(manifest):
            seen = (spark.read.schema(SEEN_SCHEMA).parquet(path)
                    .where(F.col("seq_bucket").isin(buckets)))
            fresh = fresh.join(seen.select("seq"), "seq", "left_anti")
        fresh = fresh.checkpoint()
        named = (fresh.select("product_id").where(F.col("product_id").isNotNull()).distinct()
                 .checkpoint())
        # Capacity checks weigh every product in a target cell, so those balances
        # come along; only the named products' balances are written back.
        targets = (fresh.where(F.col("kind") == "MOVE_CHECKED")
                   .select(F.col("to_cell_id").alias("cell_id")).distinct())
        opening = (state.balances(products=named)
                   .unionByName(state.balances(cells=targets)
                                .join(named, "product_id", "left_anti"))
                   .checkpoint())
        run = apply_commands(fresh.drop("seq_bucket"), opening, cells, products,
                             already_distinct=True)
        balances = run.balances.join(named, "product_id", "left_semi").checkpoint()
        kept = balances.where(F.col("balance_id").isNotNull())
        new_rows = assign_ids(balances.where(F.col("balance_id").isNull()),
                              ["cell_id", "product_id"], next_bal, id_col="balance_id")
        new_bal = kept.unionByName(new_rows).select(
            F.col("balance_id").alias("id"), "cell_id", "product_id", "quantity", "placed_at")
        log = assign_ids(run.log, ["seq", "sub"], next_log).checkpoint()
        touched = run.touched_cells.checkpoint()
        # A touched cell's fill: the balances of every product there, this batch's included.
        others = state.balances(cells=touched).join(named, "product_id", "left_anti")
        in_cells = others.select("cell_id", "quantity").unionByName(
            new_bal.join(touched, "cell_id", "left_semi").select("cell_id", "quantity"))
        refreshed = (in_cells.groupBy("cell_id").agg(F.sum("quantity").alias("_fill"))
                     .join(touched, "cell_id", "right").withColumnRenamed("cell_id", "_tc"))
        new_fills = (fills.join(refreshed, F.col("id") == F.col("_tc"), "left")
                     .select("id", F.when(F.col("_tc").isNotNull(),
                                          F.coalesce("_fill", F.lit(0)))
                             .otherwise(F.col("current_fill")).cast("bigint")
                             .alias("current_fill")))
        n_log, n_new = log.count(), new_rows.count()
        run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        created = F.coalesce(F.col("ts"), F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz"))

        data = new_data_folder(folder)
        new_bal.write.parquet(f"{data}/balances")
        named.write.parquet(f"{data}/touched_products")
        new_fills.write.parquet(f"{data}/fills")
        log.select("id", "type", "product_id", "cell_id", "to_cell_id", "quantity", "user_id",
                   created.alias("created_at")).write.parquet(f"{data}/operations_new")
        run.verdicts.write.parquet(f"{data}/verdicts")
        fresh.select("seq", "seq_bucket").write.partitionBy("seq_bucket").parquet(f"{data}/seen")
        deltas = [] if manifest is None else [list(d) for d in manifest["deltas"]]
        deltas.append([batch_id, data])
        base = None if manifest is None else manifest["base"]
        base_seen = None if manifest is None else manifest["base_seen"]
        if len(deltas) >= compact_every:
            merged = StockState(spark, state.base, [tuple(d) for d in deltas])
            merged.balances().write.parquet(f"{data}/snapshot")
            seen_all = None
            for path in seen_paths({"base_seen": base_seen, "deltas": deltas}):
                part = spark.read.schema(SEEN_SCHEMA).parquet(path)
                seen_all = part if seen_all is None else seen_all.unionByName(part)
            seen_all.write.partitionBy("seq_bucket").parquet(f"{data}/snapshot_seen")
            base, base_seen, deltas = f"{data}/snapshot", f"{data}/snapshot_seen", []
        write_manifest(spark, folder, {
            "data": data, "batch_id": batch_id, "next_log_id": next_log + n_log,
            "next_balance_id": next_bal + n_new, "fills": f"{data}/fills", "base": base,
            "base_seen": base_seen, "deltas": deltas})

    query = (commands.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    state = state_of(latest_manifest())
    return state.balances().select("cell_id", "product_id", "quantity", "placed_at")


# ------------------------------------------------------------- cell fills


def signed_changes(operations: DataFrame) -> DataFrame:
    """cell_id, delta per log row: PUT adds, TAKE subtracts, MOVE moves (to_cell when known)."""
    t, q = F.col("type"), F.col("quantity")
    legs = F.array(
        F.struct(F.col("cell_id").alias("cell_id"),
                 F.when(t == "PUT", q).when(t.isin("TAKE", "MOVE"), -q).alias("delta")),
        F.struct(F.col("to_cell_id").alias("cell_id"),
                 F.when((t == "MOVE") & F.col("to_cell_id").isNotNull(), q).alias("delta")))
    return (operations.where(q.isNotNull()).select(F.explode(legs).alias("c"))
            .select("c.cell_id", "c.delta").where(F.col("delta").isNotNull()))


def run_cell_fill_stream(spark: SparkSession, operations: DataFrame, cells: DataFrame,
                         out: str, checkpoint: str) -> DataFrame:
    """Keep every cell's fill current from the log stream; return the fills.

    A streaming aggregation (state store, update mode) keeps the running
    change per cell; each batch's updated totals are committed under its id,
    and a cell's current total is the one from its latest batch.
    """
    totals = signed_changes(operations).groupBy("cell_id").agg(F.sum("delta").alias("change"))

    def process(batch: DataFrame, batch_id: int) -> None:
        folder = _batch_folder(out, batch_id)
        if read_manifest(spark, folder) is None:
            commit(spark, folder, {"totals": batch.withColumn("batch_id", F.lit(batch_id))},
                   extra={"batch_id": batch_id})

    query = (totals.writeStream.outputMode("update").foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_fills(spark, cells, _read_batches(spark, out, "totals"))


def current_fills(spark: SparkSession, cells: DataFrame, totals: DataFrame | None) -> DataFrame:
    c = cells.select(F.col("id").alias("cell_id"), "current_fill", "capacity")
    if totals is None:
        latest = spark.createDataFrame([], "cell_id BIGINT, change BIGINT")
    else:
        latest = totals.groupBy("cell_id").agg(F.max_by("change", "batch_id").alias("change"))
    fill = (F.col("current_fill") + F.coalesce("change", F.lit(0))).cast("bigint")
    return (c.join(latest, "cell_id", "left")
            .select("cell_id", fill.alias("fill"), "capacity",
                    fill_status(fill, F.col("capacity"), unknown=False).alias("status")))


# ---------------------------------------------------------- request stream


def run_request_ingest_stream(spark: SparkSession, requests: DataFrame, out: str,
                              checkpoint: str) -> DataFrame:
    """Decode the request stream into typed commands; return all commands so far.

    Requests have ids of their own, so none is dropped, however late it comes.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        folder = _batch_folder(out, batch_id)
        if read_manifest(spark, folder) is None:
            commands, quarantine = ingest_requests(batch)
            commit(spark, folder, {"commands": commands, "quarantine": quarantine},
                   extra={"batch_id": batch_id})

    query = (requests.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    done = _read_batches(spark, out, "commands")
    if done is None:
        return spark.createDataFrame([], TABLE_SCHEMAS["commands"])
    return done


# ------------------------------------------------------ movement summary


def run_movement_summary_stream(spark: SparkSession, operations: DataFrame, out: str,
                                checkpoint: str, lateness: str = "1 day") -> DataFrame:
    """Per-day, per-type movement summary kept current from the log stream.

    The stream aggregates per (day, type, product) with an event-time
    watermark of one day: a day's groups are final, and their state dropped,
    once event time passes the day's end by more than the lateness.  Counting
    product groups per (day, type) then gives the exact distinct products.
    """
    # A row at or below the watermark is dropped, so a minute of margin keeps
    # rows that are exactly the stated lateness behind.
    events = (operations.where(F.col("created_at").isNotNull())
              .withColumn("_event", utc_instant(F.col("created_at")))
              .withWatermark("_event", f"{lateness} 1 minute"))
    grouped = events.groupBy(F.window("_event", "1 day").alias("w"), "type", "product_id").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("quantity").alias("units"))
    # Windows are aligned on UTC days; the day is read from the epoch, not the session zone.
    day = F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / F.lit(86400)).cast("int"))

    def process(batch: DataFrame, batch_id: int) -> None:
        folder = _batch_folder(out, batch_id)
        if read_manifest(spark, folder) is None:
            commit(spark, folder, {"groups": batch.select(
                day.alias("day"), "type", "product_id", "movements",
                "units", F.lit(batch_id).alias("batch_id"))}, extra={"batch_id": batch_id})

    query = (grouped.writeStream.outputMode("update").foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    groups = _read_batches(spark, out, "groups")
    if groups is None:
        return spark.createDataFrame(
            [], "day DATE, type STRING, movements BIGINT, units BIGINT, products BIGINT")
    latest = groups.groupBy("day", "type", "product_id").agg(
        F.max_by(F.struct("movements", "units"), "batch_id").alias("g"))
    return latest.groupBy("day", "type").agg(
        F.sum("g.movements").cast("bigint").alias("movements"),
        F.sum("g.units").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("products"))
