"""A plain model of the service: requests are taken one after the other and change dictionaries."""

from __future__ import annotations

import re

from tests.request_model import actor, body_of, ingest, read_int
from tests.stock_model import apply_sequentially

OPEN_READS = ("/api/zones", "/api/cells", "/api/products", "/api/inventory")


def text(value):
    if isinstance(value, bool):
        return "true" if value else "false"
    return None if value is None else str(value)


def truthy(value):
    return value not in (None, "", 0, False, "0")


class Service:
    """``tables``: users, zones, cells, products and categories by id, and ``stock`` by (cell, product)."""

    def __init__(self, named_by_request, **tables):
        self.named, self.t = named_by_request, tables
        self.top = {n: max(t, default=0) for n, t in tables.items() if n != "stock"}
        self.log = []

    def add(self, table, rid, row):
        if self.named:
            new = rid
        else:
            self.top[table] += 1
            new = self.top[table]
        self.t[table][new] = row

    def taken(self, table, field, value, own=None):
        return value is not None and any(r[field] == value and i != own for i, r in self.t[table].items())

    def category(self, rid, body):
        if truthy(body.get("category_id")):
            return read_int(body["category_id"])
        name = text(body.get("category"))
        if not truthy(body.get("category")) or "categories" not in self.t:
            return None
        if not self.taken("categories", "name", name):
            self.add("categories", rid, {"name": name})
        return min(i for i, r in self.t["categories"].items() if r["name"] == name)

    def account(self, rid, op, target, state, body, given, who, register):
        users = self.t["users"]
        if state in ("invalid", "other"):
            return "bad_body"
        if not register:
            if not given:
                return "unauthenticated"
            if who not in users:
                return "unknown_user"
            if users[who]["role"] != "admin":
                return "forbidden"
        if op != "create" and target not in users:
            return "not_found"
        if op == "delete":
            del users[target]
            return None
        if op == "change":
            new = {f: text(v) for f, v in body.items() if f in ("login", "role", "full_name") and v not in (None, "", False)}
            if self.taken("users", "login", new.get("login"), target):
                return "login_taken"
            users[target].update(new)
            return None
        row = {f: text(body.get(f)) for f in ("login", "role", "full_name", "password")}
        if self.taken("users", "login", row["login"]):
            return "login_taken"
        if register and row["role"] in (None, "", "admin"):
            row["role"] = "worker"
        if None in row.values():
            return "missing_field"
        self.add("users", rid, {f: row[f] for f in ("login", "role", "full_name")})
        return None

    def master(self, rid, table, op, target, state, body):
        rows = self.t[table]
        if state in ("invalid", "other"):
            return "bad_body"
        resolved = self.category(rid, body) if table == "products" and op != "delete" else None
        if op != "create" and target not in rows:
            return "not_found"
        if op == "delete":
            del rows[target]
            return None
        fields = {"zones": ("name",), "cells": ("zone_id", "row_number", "cell_number", "capacity"), "categories": ("name",),
                  "products": ("name", "sku", "unit")}[table]
        if table == "cells" and (op == "create" or truthy(body.get("zone_id"))) and read_int(body.get("zone_id")) not in self.t["zones"]:
            return "unknown_zone"
        if any(body.get(f) is None for f in fields):
            return "missing_field"
        row = {f: (read_int if table == "cells" else text)(body.get(f)) for f in fields}
        key = {"categories": "name", "products": "sku"}.get(table)
        if key and self.taken(table, key, row[key], target):
            return {"name": "name_taken", "sku": "sku_taken"}[key]
        if table == "products":
            row["category_id"] = resolved
        if op == "create":
            self.add(table, rid, row)
        else:
            rows[target] = row
        return None

    def move(self, command):
        """Apply one stock command through the stock model, on the balances that it can touch."""
        stock, cap = self.t["stock"], {i: c["capacity"] for i, c in self.t["cells"].items()}
        near = {k: v for k, v in stock.items() if k[1] == command["product_id"] or k[0] == command["to_cell_id"]}
        left, verdicts, log = apply_sequentially(
            [command], [dict(cell_id=c, product_id=p, quantity=q, placed_at=at) for (c, p), (q, at) in near.items()],
            cap, self.t["products"])
        for k in near:
            del stock[k]
        stock.update(left)
        self.log += log
        return verdicts[command["seq"]]

    def take(self, r, verdict_of, only=None):
        """The reason of a refusal, or None; ``verdict_of(request, users)`` is the access gate."""
        state, body = body_of(r["body"])
        body = body if isinstance(body, dict) else {}
        route = re.split(r"[?#]", r["path"])[0]
        given, who = actor(body, r["path"], r["user_header"])
        m = re.fullmatch(r"/api/(users|zones|cells|categories|products)(?:/([^/]+))?", route)
        op = {"POST": "create", "PUT": "change", "DELETE": "delete"}.get(r["method"])
        register = route == "/api/users/register"
        if m and op and ((m[2] is None) == (op == "create") or register) and not (register and op != "create"):
            target = read_int(m[2]) if op != "create" else None
            if only and (m[1], op) not in only:
                return verdict_of(r, self.t["users"])
            if m[1] == "users":
                return self.account(r["request_id"], op, target, state, body, given, who, register)
            return verdict_of(r, self.t["users"]) or self.master(r["request_id"], m[1], op, target, state, body)
        refused = verdict_of(r, self.t["users"])
        if refused:
            return refused
        command = ingest(r)
        if command == "quarantine":
            return "bad_body"
        if command:
            return self.move(command)
        m = re.fullmatch(r"/api/inventory/([0-9]+)/([0-9]+)", route)
        if m and r["method"] == "GET":
            return None if (int(m[1]), int(m[2])) in self.t["stock"] else "not_found"
        m = re.fullmatch(r"/api/(users|zones|cells|categories|products)/([0-9]+)", route)
        if m and r["method"] == "GET":
            return None if int(m[2]) in self.t[m[1]] else "not_found"
        return None


def gate(route_gates):
    """The access gate as a function of a request and the accounts of its moment."""
    def verdict(r, users):
        state, body = body_of(r["body"])
        route = re.split(r"[?#]", r["path"])[0]
        need = next((g for method, pattern, g in route_gates if method == r["method"] and re.fullmatch(pattern, route)), None)
        given, who = actor(body if isinstance(body, dict) else {}, r["path"], r["user_header"])
        if state == "invalid":
            return "bad_request"
        if need is None:
            return "not_found"
        if need == "none" or not given and r["method"] == "GET" and route in OPEN_READS:
            return None
        if not given:
            return "unauthenticated"
        if who not in users:
            return "unknown_user"
        role = users[who]["role"]
        if need == "admin" and role != "admin" or need == "manager" and role not in ("admin", "manager"):
            return "forbidden"
        return None
    return verdict
