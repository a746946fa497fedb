"""Stock movements: apply a feed of stock commands to opening balances.

Contract: the result equals applying the commands one at a time in ``seq``
order, each against the stock left by the earlier accepted ones; a rejected
command changes nothing and gets the first failing guard as its reason.

Plan
----
1. Repeated deliveries of a command (rows equal in ``seq``) collapse to one.
2. Static guards -- quantity, known cell, known target, known product, kind --
   are left joins of the feed against ``cells`` and ``products``; they need no
   order, so Spark evaluates them fully in parallel.
3. Commands that pass go to the fold (``stock_fold``), one unit at a time: a
   product, or a group of a busy product's cells (``stock_units``).  Spark
   hash-partitions them with the opening balances of the same units, sorts each
   partition, and a ``mapInArrow`` streams the sorted rows.  Units without
   commands never leave the JVM.
4. MOVE_CHECKED compares the target cell's content across *all* products, so
   units are coupled through cells.  The first fold checks each move against its
   target's opening content; a window over the accepted signed changes per cell
   then gives the content that the move really met.  Units whose verdicts change
   are folded again, and what this alters in the cells corrects the contents,
   until no verdict changes.  A verdict depends only on earlier commands, so each
   round fixes at least the earliest wrong verdict and the fixed point is the
   sequential answer.  Each round is checkpointed to the shared checkpoint
   folder to cut lineage.
"""

from __future__ import annotations

import logging
import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import stock_fold as SF
from shelfwise.operators.stock_units import BUSY_PRODUCT, UNIT, assign_units
from shelfwise.operators.timeline import at_moment, lifetime
from shelfwise.session import checkpoint_dir, round_result

logger = logging.getLogger(__name__)


# Guards per kind, in the order they are checked; the fold adds the stock guards.
STATIC_GUARDS: dict[str, tuple[str, ...]] = {
    "PUT": ("quantity:positive", "unknown_cell", "unknown_product"),
    "SET": ("quantity:non_negative", "no_stock_row:null_ids"),
    "REMOVE": ("no_stock_row:null_ids",),
    "TAKE": ("quantity:positive", "unknown_cell", "unknown_product"),
    "MOVE": ("quantity:positive", "unknown_cell", "unknown_target_cell", "unknown_product"),
    "MOVE_CHECKED": ("quantity:positive", "unknown_cell", "unknown_target_cell",
                     "unknown_product"),
    "SHIP": ("quantity:positive", "unknown_product"),
}

MOVES = ("MOVE", "MOVE_CHECKED")

COMMAND_COLUMNS = ("seq", "ts", "kind", "product_id", "cell_id", "to_cell_id", "quantity",
                   "user_id")


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per seq (repeated deliveries are identical copies)."""
    return commands.select(*COMMAND_COLUMNS).dropDuplicates(["seq"])


def _guard_failed(guard: str) -> Column:
    q = F.col("quantity")
    if guard == "quantity:positive":
        return q.isNull() | (q <= 0)
    if guard == "quantity:non_negative":
        return q.isNull() | (q < 0)
    if guard == "unknown_cell":
        return F.col("_cell_ok").isNull()
    if guard == "unknown_target_cell":
        return F.col("_target_ok").isNull()
    if guard == "unknown_product":
        return F.col("_product_ok").isNull()
    if guard == "no_stock_row:null_ids":
        return F.col("cell_id").isNull() | F.col("product_id").isNull()
    raise ValueError(guard)


def _guard_reason(guard: str) -> str:
    if guard.startswith("quantity:"):
        return "invalid_quantity"
    return guard.split(":")[0]


def static_reason() -> Column:
    """First failing static guard of a command, by its kind (null when all pass)."""
    by_kind = None
    for kind, guards in STATIC_GUARDS.items():
        chain = None
        for g in guards:
            cond, reason = _guard_failed(g), F.lit(_guard_reason(g))
            chain = F.when(cond, reason) if chain is None else chain.when(cond, reason)
        by_kind = (F.when(F.col("kind") == kind, chain) if by_kind is None
                   else by_kind.when(F.col("kind") == kind, chain))
    return by_kind.otherwise(F.lit("unknown_kind"))


def judge_static(cmds: DataFrame, cells: DataFrame, products: DataFrame) -> DataFrame:
    """Commands with ``static_reason`` and the target cell's capacity.

    Where ``cells`` and ``products`` have lifetimes (``since``, ``until``), a command finds those that
    exist at its moment.

    Three left joins; adaptive execution broadcasts a side whose measured size
    is small and splits skewed partitions (a hot product) otherwise.
    """
    src = cells.select(F.col("id").alias("_cell_key"), F.lit(True).alias("_cell_ok"), *lifetime(cells, "_cell_"))
    tgt = cells.select(F.col("id").alias("_target_key"), F.lit(True).alias("_target_ok"),
                       F.col("capacity").alias("target_capacity"), *lifetime(cells, "_target_"))
    prd = products.select(F.col("id").alias("_product_key"), F.lit(True).alias("_product_ok"),
                          *lifetime(products, "_product_"))
    # Cell and product ids are unique, so each probe finds at most one row and
    # the dimensions are joined as they are, without a de-duplicating shuffle.
    seq = F.col("seq")
    joined = (cmds
              .join(src, (F.col("cell_id") == F.col("_cell_key")) & at_moment(cells, seq, "_cell_"), "left")
              .join(tgt, (F.col("to_cell_id") == F.col("_target_key")) & at_moment(cells, seq, "_target_"), "left")
              .join(prd, (F.col("product_id") == F.col("_product_key")) & at_moment(products, seq, "_product_"), "left"))
    return joined.select(*COMMAND_COLUMNS, "target_capacity",
                         static_reason().alias("static_reason"))


@dataclass
class StockRun:
    """Everything one application of a command feed produces (all lazy frames)."""

    balances: DataFrame  # cell_id, product_id, quantity, placed_at, balance_id
    verdicts: DataFrame  # seq, status, reason, available, + command columns
    log: DataFrame  # seq, sub, type, product_id, cell_id, to_cell_id, quantity, user_id, ts
    touched_cells: DataFrame  # cell_id of every cell an accepted command changed
    rounds: int
    changes: DataFrame | None = None  # seq, kind, product_id, cell_id, quantity (signed)


def _fold_input(others: DataFrame, checked: DataFrame | None, opening: DataFrame) -> DataFrame:
    """Opening balances and commands as rows of the fold; checked moves tell whether their target has room."""
    def command_rows(commands: DataFrame, cap_ok: Column) -> DataFrame:
        return commands.select(
            *UNIT, F.lit(SF.COMMAND).alias("row_kind"), "seq", "kind", "cell_id",
            "to_cell_id", "quantity", "ts", "user_id", cap_ok.alias("cap_ok"),
            F.lit(None).cast("timestamp_ntz").alias("placed_at"),
            F.lit(None).cast("bigint").alias("balance_id"))

    open_rows = opening.select(
        *UNIT, F.lit(SF.OPENING).alias("row_kind"), F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("string").alias("kind"), "cell_id",
        F.lit(None).cast("bigint").alias("to_cell_id"), "quantity",
        F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("boolean").alias("cap_ok"), "placed_at",
        F.col("id").alias("balance_id"))
    rows = command_rows(others, F.lit(None).cast("boolean")).unionByName(open_rows)
    return rows if checked is None else rows.unionByName(command_rows(checked, F.expr(HAS_ROOM)))


_COALESCE_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


@contextmanager
def _exact_partitions(spark):
    """Keep adaptive execution from regrouping the fold's shuffle partitions.

    The fold needs every row of a unit -- opening balances and commands --
    in one partition, in order.  Adaptive coalescing may read the shuffle of a
    union in groups that split a unit, so it is switched off while the fold
    runs and restored afterwards.
    """
    previous = spark.conf.get(_COALESCE_CONF, None)
    spark.conf.set(_COALESCE_CONF, "false")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_COALESCE_CONF)
        else:
            spark.conf.set(_COALESCE_CONF, previous)


def _run_fold(rows: DataFrame, partitions: int) -> DataFrame:
    """Fold the rows and materialise the result (a checkpoint in the shared folder).

    The shuffle key is a hash of the unit computed above the union of
    balances and commands, so no planner rule can take the inputs' own
    partitioning as already satisfying it: every unit's rows always meet in
    one partition.
    """
    ordered = (rows.withColumn("_fold_key", F.xxhash64(*UNIT))
               .repartition(partitions, "_fold_key")
               .sortWithinPartitions(*UNIT, "row_kind", "seq")
               .drop("_fold_key"))
    with _exact_partitions(rows.sparkSession):
        return ordered.mapInArrow(SF.fold_partitions, SF.FOLD_OUTPUT_DDL).checkpoint()


def _changes(fold: DataFrame) -> DataFrame:
    """Signed change of every cell by every accepted command: unit, seq, kind, cell_id, quantity."""
    source = F.struct("cell_id", F.col("change").alias("quantity"))
    target = F.struct(F.col("to_cell_id").alias("cell_id"), "quantity")
    sides = F.when(F.col("kind").isin(*MOVES), F.array(source, target)).otherwise(F.array(source))
    return fold.where(F.col("change").isNotNull()).select(*UNIT, "seq", "kind", F.inline(sides))


def _log(fold: DataFrame) -> DataFrame:
    """The log entries of accepted commands; a shipment has one for each cell that it draws on."""
    kind = F.col("kind")
    moves = kind.isin(*MOVES)
    return fold.where(F.col("change").isNotNull()).select(
        "seq", "sub", F.when(kind == "SET", "UPDATE").when(moves, "MOVE").when(kind == "SHIP", "TAKE").otherwise(kind)
        .alias("type"), "product_id", "cell_id", F.when(moves, F.col("to_cell_id")).alias("to_cell_id"),
        F.when(kind == "REMOVE", -F.col("change")).otherwise(F.col("quantity")).alias("quantity"), "user_id", "ts")


HAS_ROOM = "target_capacity >= content + quantity"


def _judge_room(checked: DataFrame, changes: DataFrame) -> DataFrame:
    """Checked moves with their target's ``content`` corrected by ``changes``, and whether that flips the check.

    A move meets every change to its target with a smaller seq, of any product: a running sum over a
    window per cell, where the move sorts before changes of the same seq.
    """
    events = (checked.select(*COMMAND_COLUMNS, "unit", "target_capacity", "content")
              .withColumn("_change", F.lit(None).cast("bigint"))
              .unionByName(changes.select(F.col("cell_id").alias("to_cell_id"), "seq", F.col("quantity").alias("_change")),
                           allowMissingColumns=True))
    w = (Window.partitionBy("to_cell_id").orderBy("seq", F.col("_change").isNotNull())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("_changed", F.coalesce(F.sum("_change").over(w), F.lit(0)))
            .where(F.col("_change").isNull()).withColumn("_had_room", F.expr(HAS_ROOM))
            .withColumn("content", F.col("content") + F.col("_changed"))
            .withColumn("flipped", F.col("_had_room") != F.expr(HAS_ROOM)).drop("_change", "_changed", "_had_room"))


def _settle_capacity(others: DataFrame, checked: DataFrame, opening: DataFrame, base: DataFrame,
                     n: int) -> tuple[DataFrame, int]:
    """Iterate capacity verdicts to their fixed point; return the settled fold and rounds.

    Only changes at target cells of checked moves matter.  Each round folds only the units whose
    verdicts changed and passes on only what that alters in the target cells.  These partial results
    are kept as pieces and the settled fold is assembled once.
    """
    targets = round_result(checked.select(F.col("to_cell_id").alias("cell_id")).distinct())
    targets.count()

    def target_changes(fold: DataFrame) -> DataFrame:
        return (_changes(fold).join(targets, "cell_id", "left_semi")
                .select(*UNIT, "cell_id", "seq", "quantity"))

    altered = target_changes(base).checkpoint()
    changes = altered  # with what later rounds alter, the sum of a unit's rows is its present change
    pieces: list[tuple[DataFrame, DataFrame]] = []
    while True:
        started = time.perf_counter()
        checked = _judge_room(checked, altered).checkpoint()
        dirty = round_result(checked.where("flipped").select(*UNIT).distinct())
        units = dirty.count()
        if not units:
            dirty.unpersist()
            break
        again = [rows.join(dirty, UNIT, "left_semi") for rows in (others, checked, opening)]
        refolded = _run_fold(_fold_input(*again), min(n, units))
        undone = changes.join(dirty, UNIT, "left_semi").withColumn("quantity", -F.col("quantity"))
        altered = (target_changes(refolded).unionByName(undone).groupBy(*UNIT, "cell_id", "seq")
                   .agg(F.sum("quantity").alias("quantity")).where("quantity <> 0").checkpoint())
        changes = changes.unionByName(altered)
        pieces.append((dirty, refolded))
        logger.info("capacity round %d: re-folded %d changed units in %.2fs", len(pieces), units,
                    time.perf_counter() - started)
    targets.unpersist()
    if not pieces:
        return base, 1
    latest = None
    for r, (dirty, _) in enumerate(pieces):
        tagged = dirty.withColumn("round", F.lit(r))
        latest = tagged if latest is None else latest.unionByName(tagged)
    latest = round_result(latest.groupBy(*UNIT).agg(F.max("round").alias("round")))
    latest.count()
    corrected = None
    for r, (dirty, refolded) in enumerate(pieces):
        newest = refolded.join(latest.where(F.col("round") == r), UNIT, "left_semi")
        corrected = newest if corrected is None else corrected.unionByName(newest)
        dirty.unpersist()
    # However many rounds there were, the result has at most twice the partitions of one fold.
    settled = base.join(latest, UNIT, "left_anti").unionByName(corrected.coalesce(n)).checkpoint()
    latest.unpersist()
    return settled, len(pieces) + 1


def apply_commands(commands: DataFrame, opening: DataFrame, cells: DataFrame,
                   products: DataFrame, partitions: int | None = None,
                   already_distinct: bool = False, busy: int = BUSY_PRODUCT) -> StockRun:
    """Apply a command feed to opening balances; see the module docstring for the plan.

    ``opening`` needs id, cell_id, product_id, quantity and placed_at.  Products with more than
    ``busy`` commands are split into groups of cells where they can be.
    """
    spark = commands.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cmds = commands if already_distinct else distinct_commands(commands)
    started = time.perf_counter()
    judged = judge_static(cmds, cells, products).checkpoint()
    logger.info("static guards judged in %.2fs", time.perf_counter() - started)

    static_rejects = judged.where(F.col("static_reason").isNotNull())
    eligible = judged.where(F.col("static_reason").isNull())
    opening = opening.select("id", "cell_id", "product_id", "quantity", "placed_at")
    eligible, opening, any_checked = assign_units(eligible, opening, busy)
    named = eligible.select(*UNIT).distinct().withColumn("named", F.lit(True))
    opening = opening.join(named, UNIT, "left").checkpoint()
    fold_opening = opening.where("named")

    others, checked = eligible, None
    if any_checked:
        # First guess: each checked move against its target's opening content.  The
        # fixed-point rounds then only correct the moves that earlier changes flip.
        is_checked = F.col("kind") == "MOVE_CHECKED"
        opening_content = opening.groupBy(F.col("cell_id").alias("to_cell_id")).agg(F.sum("quantity").alias("_open"))
        others = eligible.where(~is_checked)
        checked = (eligible.where(is_checked).join(opening_content, "to_cell_id", "left")
                   .withColumn("content", F.coalesce("_open", F.lit(0))).drop("_open").checkpoint())
    started = time.perf_counter()
    folded = _run_fold(_fold_input(others, checked, fold_opening), n)
    logger.info("first fold in %.2fs", time.perf_counter() - started)
    rounds = 1

    if any_checked:
        folded, rounds = _settle_capacity(others, checked, fold_opening, folded, n)

    fold_verdicts = folded.where(F.col("rec") == SF.VERDICT)
    verdicts = (static_rejects.select(
        "seq", F.lit("rejected").alias("status"), F.col("static_reason").alias("reason"),
        F.lit(None).cast("bigint").alias("available"), "kind", "product_id", "cell_id",
        "to_cell_id", "quantity", "user_id", "ts")
        .unionByName(fold_verdicts.select(
            "seq", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
            .alias("status"), "reason", "available", "kind", "product_id", "cell_id",
            "to_cell_id", "quantity", "user_id", "ts")))
    log = _log(folded)
    untouched = opening.where(F.col("named").isNull()).select(
        "cell_id", "product_id", "quantity", "placed_at", F.col("id").alias("balance_id"))
    balances = untouched.unionByName(folded.where(F.col("rec") == SF.BALANCE).select(
        "cell_id", "product_id", "quantity", "placed_at", "balance_id"))
    touched = log.select(F.explode(F.array("cell_id", "to_cell_id")).alias("cell_id")).where("cell_id IS NOT NULL").distinct()
    return StockRun(balances=balances, verdicts=verdicts, log=log, touched_cells=touched,
                    rounds=rounds, changes=_changes(folded).drop("unit"))
