"""The whole API log of a running service, replayed with every request's effect on later ones.

Accounts are settled first, since they decide who may do what; then zones, cells, categories and
products, each against the timelines before it; then the stock commands, which meet the cells and
products of their moment.  Reads look records up as they were when asked for.  All tables share one
clock, the request number, so no step sees a later change or misses an earlier one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.access import LOOKUP_ENTITIES, authorize_requests, lookup_by_key
from shelfwise.operators.changes import (settle_accounts, settle_categories, settle_cells, settle_products,
                                         settle_zones)
from shelfwise.operators.history import answer_history_requests
from shelfwise.operators.ids import assign_ids, next_id
from shelfwise.operators.movements import StockRun, apply_commands
from shelfwise.operators.timeline import END, START, Timeline, lasting
from shelfwise.sources.requests import ingest_requests, route_path

_NOT_FOUND = ("not_found", "no_stock_row", "unknown_cell", "unknown_target_cell", "unknown_product", "unknown_zone",
              "unknown_user")


@dataclass
class ServiceRun:
    """What replaying the log leaves behind; ``answers`` has one row for each request."""

    timelines: dict[str, Timeline]
    stock: StockRun
    answers: DataFrame


def balance_lifetimes(opening: DataFrame, changes: DataFrame) -> DataFrame:
    """When each balance exists: ``cell_id``, ``product_id``, ``id`` (0 if it is new), ``since``, ``until``.

    Takes, moves and shipments drop a balance that they empty; a count of zero keeps it.
    """
    pair = ["cell_id", "product_id"]
    kept = F.col("kind").isin("PUT", "SET") | F.col("kind").isin("MOVE", "MOVE_CHECKED") & (F.col("quantity") > 0)
    events = changes.groupBy(*pair, F.col("seq").alias("since")).agg(
        F.sum("quantity").alias("quantity"), F.max(kept).alias("kept"), F.max(F.lit(0).cast("long")).alias("id"))
    first = opening.join(changes.select(*pair).distinct(), pair, "left_semi").select(
        *pair, F.lit(START).alias("since"), "quantity", F.lit(True).alias("kept"), "id")
    life = Window.partitionBy(*pair).orderBy("since")
    moved = events.unionByName(first).select(
        *pair, F.max("id").over(life).alias("id"), "since", F.coalesce(F.lead("since").over(life), F.lit(END)).alias("until"),
        (F.col("kept") | (F.sum("quantity").over(life) != 0)).alias("there")).where("there").drop("there")
    return moved.unionByName(lasting(opening.join(changes.select(*pair).distinct(), pair, "left_anti").select(*pair, "id")))


def replay_service(requests: DataFrame, tables: dict[str, DataFrame]) -> ServiceRun:
    """Answer every request as the service would, one after the other.

    New rows get the ids that follow the highest one of their table.  History searches count the log
    as it was at the start.
    """
    accounts = settle_accounts(requests, tables["users"], named_by_request=False)
    auth = authorize_requests(requests, accounts.rows).checkpoint()
    allowed = requests.join(auth.where("verdict = 'allowed'").select("request_id"), "request_id", "left_semi").checkpoint()

    zones = settle_zones(allowed, tables["zones"], named_by_request=False)
    cells = settle_cells(allowed, tables["cells"], zones.rows, named_by_request=False)
    categories = settle_categories(allowed, tables["categories"], named_by_request=False)
    products = settle_products(allowed, tables["products"], categories.rows, named_by_request=False)
    commands, unread = ingest_requests(allowed)
    stock = apply_commands(commands, tables["inventory"], cells.rows, products.rows, already_distinct=True)

    timelines = {"users": accounts, "zones": zones, "cells": cells, "categories": categories, "products": products}
    written = assign_ids(stock.log.select("seq", "sub"), ["seq", "sub"], next_id(tables["operations"]))
    log = lasting(tables["operations"].select("id")).unionByName(
        written.select("id", F.col("seq").alias("since"), F.lit(END).alias("until")))
    seen = {n: t.rows for n, t in timelines.items()} | {
        "operations": log, "inventory": balance_lifetimes(tables["inventory"], stock.changes)}
    assert set(LOOKUP_ENTITIES) <= set(seen)
    # Each family is answered on its own: one plan of them all takes the driver hundreds of megabytes to compile.
    lookups = lookup_by_key(allowed, seen).checkpoint()
    history = answer_history_requests(allowed, tables["operations"]).checkpoint()

    route = F.when(F.col("route") == "/api/users/register", "register").otherwise(F.regexp_extract("route", r"^/api/(\w+)", 1))
    changed = None
    for name, timeline in timelines.items():
        own = timeline.verdicts.select("request_id", F.lit(name).alias("table"), F.lit("change").alias("family"), "reason")
        changed = own if changed is None else changed.unionByName(own)
    # A category that a product request names has a verdict of its own, which is not the request's.
    asked = requests.select("request_id", "method", "path", route_path().alias("route")).withColumn("table", route)
    changed = changed.join(asked.select("request_id", F.when(F.col("table") == "register", "users").otherwise(F.col("table"))
                                        .alias("table")), ["request_id", "table"]).drop("table")
    outcomes = (changed
                .unionByName(stock.verdicts.select(F.col("seq").alias("request_id"), F.lit("movement").alias("family"), "reason"))
                .unionByName(unread.select("request_id", F.lit("movement").alias("family"), F.lit("bad_body").alias("reason")))
                .unionByName(history.select("request_id", F.lit("history").alias("family"),
                                            F.when(F.col("status") != "ok", F.col("status")).alias("reason")))
                .unionByName(lookups.select("request_id", F.lit("lookup").alias("family"),
                                            F.when(~F.col("found"), "not_found").alias("reason"))))
    v = F.col("verdict")
    reason = F.when(v != "allowed", v).otherwise(F.col("reason"))
    status = (F.when(v == "bad_request", 400).when(v == "not_found", 404)
              .when(v.isin("unauthenticated", "unknown_user"), 401).when(v == "forbidden", 403)
              .when(F.col("reason").isNull(), F.when((F.col("method") == "POST") & F.col("family").isin("change", "movement"), 201)
                    .otherwise(200))
              .when(F.col("reason").isin(*_NOT_FOUND), 404).otherwise(400))
    answers = (asked.join(auth, "request_id").join(outcomes, "request_id", "left").select(
        "request_id", "method", "path", "verdict", F.coalesce("family", F.lit("read")).alias("family"),
        F.when(reason.isNull(), "done").otherwise("refused").alias("outcome"), reason.alias("reason"),
        status.alias("status_code")))
    return ServiceRun(timelines, stock, answers)
