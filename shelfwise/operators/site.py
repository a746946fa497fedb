"""The stock of a new site, worked out by replaying its API log.

The site starts with accounts and zones alone.  Accounts, cells and products that requests create
serve later requests, until they are deleted.  Each table's timeline is settled first; every stock
request then meets the accounts, cells and products of its moment in joins on id and lifetime, and
what remains is a feed of stock commands like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.access import authorize_requests
from shelfwise.operators.changes import settle_accounts, settle_cells, settle_products
from shelfwise.operators.movements import StockRun, apply_commands
from shelfwise.operators.timeline import Timeline
from shelfwise.schema import CELLS, INVENTORY, PRODUCTS
from shelfwise.sources.requests import ingest_requests, route_path
from shelfwise.sources.tables import empty_table

ACCOUNT_ROUTES = (("POST", r"^/api/users$"), ("DELETE", r"^/api/users/[^/]+$"))
SITE_ROUTES = (*ACCOUNT_ROUTES, ("POST", r"^/api/(cells|products)$"), ("DELETE", r"^/api/(cells|products)/[^/]+$"))


def on_routes(requests: DataFrame, routes: tuple[tuple[str, str], ...]) -> DataFrame:
    """Requests whose method and path (query string ignored) are among ``routes``."""
    match = F.lit(False)
    for method, pattern in routes:
        match = match | (F.col("method") == method) & route_path().rlike(pattern)
    return requests.where(match)


def create_accounts(requests: DataFrame, users: DataFrame) -> Timeline:
    """Accounts over time, as administrators create and delete them."""
    return settle_accounts(on_routes(requests, ACCOUNT_ROUTES), users)


@dataclass
class SiteRun:
    """What replaying a site's log leaves behind."""

    accounts: Timeline
    cells: Timeline
    products: Timeline
    stock: StockRun
    answers: DataFrame  # request_id, status ('done' or 'refused'), reason


def replay_site(requests: DataFrame, users: DataFrame, zones: DataFrame) -> SiteRun:
    """Replay the log of a site that starts without cells, products and stock."""
    spark = requests.sparkSession
    accounts = create_accounts(requests, users)
    auth = authorize_requests(requests, accounts.rows).checkpoint()
    allowed = requests.join(auth.where("verdict = 'allowed'").select("request_id"), "request_id", "left_semi")
    made = on_routes(allowed, SITE_ROUTES).checkpoint()
    cells = settle_cells(made, empty_table(spark, CELLS), zones)
    products = settle_products(made, empty_table(spark, PRODUCTS))
    commands, unread = ingest_requests(allowed)
    stock = apply_commands(commands, empty_table(spark, INVENTORY), cells.rows, products.rows,
                           already_distinct=True)
    reasons = accounts.verdicts.select("request_id", "reason")
    for part in (cells.verdicts.select("request_id", "reason"), products.verdicts.select("request_id", "reason"),
                 stock.verdicts.select("seq", "reason"), unread.select("request_id", F.lit("bad_body"))):
        reasons = reasons.union(part)
    answers = (auth.join(reasons, "request_id", "left")
               .withColumn("reason", F.coalesce("reason", F.when(F.col("verdict") != "allowed", F.col("verdict"))))
               .select("request_id", F.when(F.col("reason").isNull(), "done").otherwise("refused").alias("status"), "reason"))
    return SiteRun(accounts, cells, products, stock, answers)
