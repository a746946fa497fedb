"""Declared schemas of the stock tables and of operator inputs and outputs.

Parquet does not keep NOT NULL or UNIQUE; those rules are checked by
``shelfwise.operators.masterdata.check_constraints``.  Timestamps are TIMESTAMP_NTZ holding UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _TS, _B = T.LongType(), T.StringType(), T.TimestampNTZType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


USERS = _struct(("id", _L, False), ("login", _S, False), ("password_hash", _S, False),
                ("role", _S, False), ("full_name", _S, False))
ZONES = _struct(("id", _L, False), ("name", _S, False), ("description", _S, True))
CELLS = _struct(("id", _L, False), ("zone_id", _L, False), ("row_number", _L, False),
                ("cell_number", _L, False), ("capacity", _L, False), ("current_fill", _L, False))
PRODUCTS = _struct(("id", _L, False), ("name", _S, False), ("sku", _S, False),
                   ("category_id", _L, True), ("unit", _S, False))
INVENTORY = _struct(("id", _L, False), ("cell_id", _L, False), ("product_id", _L, False),
                    ("quantity", _L, False), ("placed_at", _TS, True))
CATEGORIES = _struct(("id", _L, False), ("name", _S, False), ("description", _S, True),
                     ("created_at", _TS, True))
OPERATIONS = _struct(("id", _L, False), ("type", _S, False), ("product_id", _L, False),
                     ("cell_id", _L, False), ("to_cell_id", _L, True), ("quantity", _L, False),
                     ("user_id", _L, False), ("created_at", _TS, True))

# Operator inputs.
COMMANDS = _struct(("seq", _L, False), ("ts", _TS, True), ("kind", _S, False),
                   ("product_id", _L, True), ("cell_id", _L, True), ("to_cell_id", _L, True),
                   ("quantity", _L, True), ("user_id", _L, True))
REQUESTS = _struct(("request_id", _L, False), ("received_at", _TS, False), ("method", _S, False),
                   ("path", _S, False), ("user_header", _S, True), ("body", _S, True))
LEGACY_PRODUCTS = _struct(("id", _L, False), ("name", _S, False), ("sku", _S, False),
                          ("category", _S, True), ("category_id", _L, True), ("unit", _S, False))
KEYWORD_RULES = _struct(("priority", _L, False), ("keyword", _S, True), ("category", _S, False),
                        ("create_if_missing", _B, False), ("description", _S, True))

# Output of every stock-movement operator: one row per balance.
BALANCES = _struct(("cell_id", _L, False), ("product_id", _L, False), ("quantity", _L, False),
                   ("placed_at", _TS, True))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS, "zones": ZONES, "cells": CELLS, "products": PRODUCTS,
    "inventory": INVENTORY, "categories": CATEGORIES, "operations": OPERATIONS,
    "commands": COMMANDS, "requests": REQUESTS, "site_requests": REQUESTS, "legacy_products": LEGACY_PRODUCTS,
    "keyword_rules": KEYWORD_RULES,
}

# The seven tables of a stock snapshot, in the order reports list them.
STOCK_TABLES = ("users", "zones", "cells", "products", "categories", "inventory", "operations")

# Movement types the log accepts.
LOG_TYPES = ("PUT", "TAKE", "MOVE", "UPDATE", "REMOVE")

# Stock command kinds.
COMMAND_KINDS = ("PUT", "SET", "REMOVE", "TAKE", "MOVE", "MOVE_CHECKED", "SHIP")
