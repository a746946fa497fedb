"""Rows that come, change and go while a request log is replayed.

A request that creates, changes or deletes a row is judged on the rows of its moment, so its verdict
depends on earlier verdicts.  ``settle`` finds all verdicts at once, in rounds: it lays out the
lifetimes of all rows that the accepted changes imply, judges every change against them, and starts
over with the new verdicts until none changes.  A verdict depends on earlier requests only, so each
round rights at least the earliest wrong one, and what does not change any more equals the answer of
a service that takes one request after the other.

The result is a timeline: each version of each row with the requests between which it holds.  Any
other request finds the rows of its moment by a join on the id and that interval.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ids import assign_ids, next_id
from shelfwise.operators.masterdata import first_reason
from shelfwise.session import checkpoint_dir, round_result

CREATE, CHANGE, DELETE = "create", "change", "delete"
START, END = -(1 << 63), (1 << 63) - 1


@dataclass
class Timeline:
    """``verdicts``: every change with its ``reason`` (null when accepted) and the ``id`` it is about.

    ``rows``: every version of every row with ``since`` and ``until``; it is what requests above
    ``since`` and up to ``until`` see.
    """

    verdicts: DataFrame
    rows: DataFrame

    def remaining(self) -> DataFrame:
        """The rows that are left at the end."""
        return self.rows.where(F.col("until") == END).drop("since", "until")


def lasting(table: DataFrame) -> DataFrame:
    """A table whose rows hold during the whole log."""
    return table.select("*", F.lit(START).alias("since"), F.lit(END).alias("until"))


def lifetime(rows: DataFrame, prefix: str = "") -> list[Column]:
    """The lifetime columns of ``rows``, if it has any, named for a join with ``at_moment``."""
    return [F.col(c).alias(prefix + c) for c in ("since", "until") if c in rows.columns]


def at_moment(rows: DataFrame, moment: Column, prefix: str = "") -> Column:
    """Whether a version of ``rows`` is the one that a request sees; always true without lifetimes."""
    if "since" not in rows.columns:
        return F.lit(True)
    return (F.col(f"{prefix}since") < moment) & (moment <= F.col(f"{prefix}until"))


def set_to(value: Column) -> Column:
    """A field's new value in a change; a field that is null instead of this keeps its value."""
    return F.struct(value.alias("v"))


def _versions(opening: DataFrame, accepted: DataFrame, fields: list[str]) -> DataFrame:
    first = opening.select("id", F.lit(START).alias("at"), F.lit(False).alias("gone"),
                           *[set_to(F.col(f)).alias(f) for f in fields])
    later = accepted.select("id", F.col("request_id").alias("at"), (F.col("op") == DELETE).alias("gone"), *fields)
    life = Window.partitionBy("id").orderBy("at")
    so_far = life.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return first.unionByName(later).select(
        "id", F.col("at").alias("since"), F.coalesce(F.lead("at").over(life), F.lit(END)).alias("until"), "gone",
        *[F.last(f, ignorenulls=True).over(so_far)["v"].alias(f) for f in fields]).where(~F.col("gone")).drop("gone")


def _held_by_others(changes: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Requests whose value of ``key`` another row holds at their moment.

    Of the versions before a request, the one that lasts longest tells whether the value is free.
    """
    held = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("k"), F.col("since").alias("at"), F.struct("until", "id").alias("hold"),
        F.lit(None).cast("long").alias("own"))
    asked = changes.where(F.col(key)["v"].isNotNull()).select(
        F.col(key)["v"].alias("k"), F.col("request_id").alias("at"), F.lit(None).alias("hold"), F.col("target").alias("own"))
    before = (Window.partitionBy("k").orderBy("at", F.col("hold").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (held.unionByName(asked).withColumn("last", F.max("hold").over(before)).where(F.col("hold").isNull())
            .where((F.col("last.until") >= F.col("at")) & ~F.col("last.id").eqNullSafe(F.col("own")))
            .select(F.col("at").alias("request_id"), F.lit(True).alias("_taken")))


def _judge(changes: DataFrame, versions: DataFrame, key: str | None, taken: str, unknown: str) -> DataFrame:
    rid = F.col("request_id")
    own = versions.select(F.col("id").alias("_own"), *lifetime(versions, "_own_"))
    judged = changes.join(own, (F.col("target") == F.col("_own")) & at_moment(versions, rid, "_own_"), "left")
    access = F.lit(False)
    checks = [(F.col("bad"), "bad_body")]
    if "gated" in changes.columns:
        who = versions.select(F.col("id").alias("_who"), F.col("role").alias("_role"), *lifetime(versions, "_who_"))
        judged = judged.join(who, (F.col("actor") == F.col("_who")) & at_moment(versions, rid, "_who_"), "left")
        access = F.col("gated")
        checks += [(access & ~F.col("given"), "unauthenticated"), (access & F.col("_who").isNull(), "unknown_user"),
                   (access & ~F.col("_role").eqNullSafe(F.lit("admin")), "forbidden")]
    checks.append(((F.col("op") != CREATE) & F.col("_own").isNull(), unknown))
    reason = F.coalesce(first_reason(*checks), F.col("before"))
    if key:
        judged = judged.join(_held_by_others(changes, versions, key), "request_id", "left")
        reason = F.coalesce(reason, F.when(F.col("_taken"), taken))
    return judged.select(*changes.columns, F.coalesce(reason, F.col("after")).alias("reason"))


def _numbered(judged: DataFrame, first_id: int | None) -> DataFrame:
    """Changes with the ``id`` of their row; new rows count on from ``first_id``, else are named by their request."""
    if first_id is None:
        return judged.withColumn("id", F.when(F.col("op") == CREATE, F.col("request_id")).otherwise(F.col("target")))
    new = assign_ids(judged.where((F.col("op") == CREATE) & F.col("reason").isNull()).select("request_id"),
                     ["request_id"], first_id, "_new")
    return judged.join(new, "request_id", "left").withColumn("id", F.coalesce("_new", "target")).drop("_new")


def settle(changes: DataFrame, opening: DataFrame, fields: list[str], key: str | None = None, taken: str = "taken",
           unknown: str = "not_found", named_by_request: bool = True) -> Timeline:
    """Judge all ``changes`` of one table as if they came one after the other.

    ``changes`` has one row for each request: ``request_id``, ``op``, ``target`` (the row to change or
    delete), ``bad`` (unreadable body), ``before`` and ``after`` (reasons known beforehand that rank
    before and after a taken ``key``), and the new values of ``fields`` as made by ``set_to``.  With the columns
    ``gated``, ``given`` and ``actor``, the rows are accounts, and a gated change needs an actor who is
    an administrator at that moment.  New rows are named by their request, or else get the next ids.
    """
    checkpoint_dir(changes.sparkSession)
    changes = changes.checkpoint()
    # Only rows that some change names can matter to a verdict; all others last as they are.
    names = changes.select(F.col("target").alias("id"))
    if "actor" in changes.columns:
        names = names.union(changes.select("actor"))
    first_id = None if named_by_request else next_id(opening)
    known = opening.join(names.distinct(), "id", "left_semi")
    if key:
        claimed = changes.select(F.col(key)["v"].alias(key)).distinct()
        known = known.unionByName(opening.join(claimed, key, "left_semi")).dropDuplicates(["id"])
    known = known.select("id", *fields).checkpoint()
    fine = (F.col("op") == CREATE) & ~F.col("bad") & F.col("before").isNull() & F.col("after").isNull()
    verdicts = _numbered(changes.withColumn("reason", F.when(~fine, F.lit("open"))), first_id)
    state = before = None
    while True:
        versions = _versions(known, verdicts.where(F.col("reason").isNull()), fields)
        verdicts = _judge(changes, versions, key, taken, unknown)
        # Numbering counts the accepted changes first, so their verdicts must not be worked out twice.
        verdicts = _numbered(verdicts if first_id is None else verdicts.checkpoint(), first_id)
        before = verdicts = round_result(verdicts, before)
        now = verdicts.agg(F.count("*"), F.sum(F.xxhash64("request_id", "reason", "id").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    verdicts.unpersist()
    versions = _versions(known, verdicts.where(F.col("reason").isNull()), fields)
    others = lasting(opening.select("id", *fields).join(known.select("id"), "id", "left_anti"))
    # Later steps look rows up many times; each plan would otherwise lay out all lifetimes again.
    return Timeline(verdicts, others.unionByName(versions.select(*others.columns)).checkpoint())
