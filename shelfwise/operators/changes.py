"""Changes to accounts, zones, cells, categories and products, read from a request log.

Each function lists the creates, updates and deletes of one table in the form that
``shelfwise.operators.timeline.settle`` judges.  Bodies are parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.masterdata import _counted, first_reason
from shelfwise.operators.timeline import CHANGE, CREATE, DELETE, Timeline, at_moment, lifetime, set_to, settle
from shelfwise.sources.requests import (actor_given, actor_id, field_int, field_present, field_text, field_truthy,
                                        route_path, with_body)

ACCOUNT_FIELDS = ["login", "password_hash", "role", "full_name"]
ZONE_FIELDS = ["name", "description"]
CELL_FIELDS = ["zone_id", "row_number", "cell_number", "capacity"]
CATEGORY_FIELDS = ["name", "description", "created_at"]
PRODUCT_FIELDS = ["name", "sku", "category_id", "unit"]


def _requests_to(requests: DataFrame, entity: str) -> DataFrame:
    """Requests that create, update or delete rows of one table, with parsed bodies."""
    pattern = rf"^/api/{entity}(?:/([^/]+))?$"
    op = F.when(F.col("method") == "DELETE", DELETE).when(F.col("method") == "PUT", CHANGE).otherwise(CREATE)
    at = F.regexp_extract("route", pattern, 1)
    named = at != ""
    found = (requests.withColumn("route", route_path()).where(F.col("route").rlike(pattern))
             .where(F.when(named & (F.col("route") != "/api/users/register"), F.col("method").isin("PUT", "DELETE"))
                    .otherwise(F.col("method") == "POST")))
    return (with_body(found).withColumn("op", op).withColumn("target", F.when(op != CREATE, at.try_cast("bigint")))
            .withColumn("bad", F.col("body_state").isin("invalid", "other")))


def _missing(*fields: str) -> Column:
    """The reason of a create or update that lacks a required field."""
    lacks = F.lit(False)
    for f in fields:
        lacks = lacks | ~field_present(f)
    return F.when((F.col("op") != DELETE) & F.coalesce(lacks, F.lit(True)), "missing_field")


def _given(value: Column) -> Column:
    return F.when(F.col("op") != DELETE, set_to(value))


def _changes(reqs: DataFrame, before: Column, after: Column, fields: dict[str, Column], *more: Column) -> DataFrame:
    return reqs.select("request_id", "op", "target", "bad", before.cast("string").alias("before"),
                       after.cast("string").alias("after"), *[value.alias(name) for name, value in fields.items()], *more)


def settle_accounts(requests: DataFrame, users: DataFrame, named_by_request: bool = True) -> Timeline:
    """Accounts over time: created by administrators or by registration, updated and deleted.

    An administrator must be one at the moment of the request, so an account can act as soon as it
    exists and no longer once it is deleted.  Who registers has no need of an account, but cannot
    become an administrator that way.  Passwords are kept as SHA-256 digests.
    """
    reqs = _requests_to(requests, "users")
    register = F.col("route") == "/api/users/register"
    patch = F.col("op") == CHANGE
    field = lambda name: F.when(patch, _counted(name)).otherwise(field_text(name))
    role = field_text("role")
    role = (F.when(patch, _counted("role")).when(register & (role.isNull() | role.isin("", "admin")), "worker")
            .otherwise(role))
    put = lambda value: F.when(~patch | value.isNotNull(), _given(value))
    required = F.when(patch, None).when(register, _missing("login", "password", "full_name")).otherwise(
        _missing("login", "password", "full_name", "role"))
    changes = _changes(reqs, F.lit(None), required, {
        "login": put(field("login")), "password_hash": put(F.sha2(field("password"), 256)), "role": put(role),
        "full_name": put(field("full_name"))}, (~register).alias("gated"), actor_given().alias("given"),
        actor_id().alias("actor"))
    return settle(changes, users, ACCOUNT_FIELDS, "login", "login_taken", named_by_request=named_by_request)


def settle_zones(allowed: DataFrame, zones: DataFrame, named_by_request: bool = True) -> Timeline:
    """Zones over time; ``allowed`` holds requests whose actor may make them."""
    return settle(_changes(_requests_to(allowed, "zones"), _missing("name"), F.lit(None), {
        "name": _given(field_text("name")), "description": _given(field_text("description"))}),
        zones, ZONE_FIELDS, named_by_request=named_by_request)


def settle_cells(allowed: DataFrame, cells: DataFrame, zones: DataFrame, named_by_request: bool = True) -> Timeline:
    """Cells over time; a cell needs a zone (``zones`` may have lifetimes) that exists at that moment.

    A capacity that is no whole number counts as unknown, and no checked move finds room there.
    """
    reqs = _requests_to(allowed, "cells").withColumn("zone_id", field_int("zone_id"))
    places = zones.select(F.col("id").alias("_zone"), *lifetime(zones))
    reqs = reqs.join(places, (F.col("zone_id") == F.col("_zone")) & at_moment(zones, F.col("request_id")), "left")
    # An update may leave the zone's check to the required fields; a create may not.
    asks = (F.col("op") == CREATE) | (F.col("op") == CHANGE) & field_truthy("zone_id")
    before = F.coalesce(first_reason((asks & F.col("_zone").isNull(), "unknown_zone")), _missing(*CELL_FIELDS))
    return settle(_changes(reqs, before, F.lit(None), {
        "zone_id": _given(F.col("zone_id")), **{f: _given(field_int(f)) for f in CELL_FIELDS[1:]}}),
        cells, CELL_FIELDS, named_by_request=named_by_request)


def _wanted_category() -> Column:
    """The category that a product request names by text, where it gives no id."""
    return F.when(~F.col("bad") & (F.col("op") != DELETE) & ~field_truthy("category_id") & field_truthy("category"),
                  field_text("category"))


def settle_categories(allowed: DataFrame, categories: DataFrame, named_by_request: bool = True) -> Timeline:
    """Categories over time, with those that product requests create by naming them.

    A product request that names a category is refused here as ``name_taken`` where it exists.
    """
    own = _changes(_requests_to(allowed, "categories"), _missing("name"), F.lit(None), {
        "name": _given(field_text("name")), "description": _given(field_text("description")),
        "created_at": F.when(F.col("op") == CREATE, set_to(F.col("received_at")))})
    named = _requests_to(allowed, "products").withColumn("_name", _wanted_category()).where(F.col("_name").isNotNull())
    named = _changes(named.withColumn("op", F.lit(CREATE)).withColumn("target", F.lit(None).cast("long")),
                     F.lit(None), F.lit(None), {
        "name": set_to(F.col("_name")), "description": set_to(F.lit(None).cast("string")),
        "created_at": set_to(F.col("received_at"))})
    return settle(own.unionByName(named), categories, CATEGORY_FIELDS, "name", "name_taken",
                  named_by_request=named_by_request)


def settle_products(allowed: DataFrame, products: DataFrame, categories: DataFrame | None = None,
                    named_by_request: bool = True) -> Timeline:
    """Products over time.  With the timeline of ``categories``, one named by text gives its id."""
    reqs = (_requests_to(allowed, "products").withColumn("_name", _wanted_category())
            .withColumn("_given_id", F.when(field_truthy("category_id"), field_int("category_id"))))
    if categories is None:
        reqs = reqs.withColumn("_found", F.lit(None).cast("long"))
    else:
        # A category that the request itself creates begins with it.
        named = categories.select(F.col("name").alias("_named"), F.col("id").alias("_found"), "since", "until")
        named = reqs.where(F.col("_name").isNotNull()).select("request_id", "_name").join(
            named, (F.col("_name") == F.col("_named")) & (F.col("request_id") >= F.col("since"))
            & (F.col("request_id") <= F.col("until"))).groupBy("request_id").agg(F.min("_found").alias("_found"))
        reqs = reqs.join(named, "request_id", "left")
    return settle(_changes(reqs, _missing("name", "sku", "unit"), F.lit(None), {
        "name": _given(field_text("name")), "sku": _given(field_text("sku")),
        "category_id": _given(F.coalesce("_given_id", "_found")), "unit": _given(field_text("unit"))}),
        products, PRODUCT_FIELDS, "sku", "sku_taken", named_by_request=named_by_request)
