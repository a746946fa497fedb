"""Sequential plain-Python models of the master-data rules, for tests.

Each walks the requests in request_id order against dict-based tables,
exactly as a one-request-at-a-time service would.
"""

from __future__ import annotations

import re

from tests.request_model import body_of, read_int


def _route(path):
    return path.split("?")[0].split("#")[0]


def _text(v):
    """A scalar JSON field as text, the way the jobs read it."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return None
    return str(v) if not isinstance(v, str) else v


def _truthy(v):
    return not (v is None or v == "" or v is False or v == "0"
                or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0))


def insert_rows(requests, zone_ids, category_names):
    zone_ids, names = set(zone_ids), set(category_names)
    next_zone = max(zone_ids, default=0) + 1
    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        m = re.fullmatch(r"/api/(zones|cells|categories)", _route(r["path"]))
        if r["method"] != "POST" or not m:
            continue
        entity = m.group(1)
        state, body = body_of(r["body"])
        body = body or {}
        if state in ("invalid", "other"):
            reason = "bad_body"
        elif entity == "cells" and read_int(body.get("zone_id")) not in zone_ids:
            reason = "unknown_zone"
        elif entity in ("zones", "categories") and body.get("name") is None:
            reason = "missing_field"
        elif entity == "cells" and any(body.get(f) is None for f in
                                       ("row_number", "cell_number", "capacity")):
            reason = "missing_field"
        elif entity == "categories" and _text(body.get("name")) in names:
            reason = "name_taken"
        else:
            reason = None
            if entity == "zones":
                zone_ids.add(next_zone)
                next_zone += 1
            if entity == "categories":
                names.add(_text(body.get("name")))
        out[r["request_id"]] = (entity, "inserted" if reason is None else "rejected", reason)
    return out


def register_users(requests, logins):
    logins = set(logins)
    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        if r["method"] != "POST" or _route(r["path"]) != "/api/users/register":
            continue
        state, body = body_of(r["body"])
        body = body or {}
        login = _text(body.get("login"))
        if state in ("invalid", "other"):
            reason = "bad_body"
        elif login is not None and login in logins:
            reason = "login_taken"
        elif any(body.get(f) is None for f in ("login", "password", "full_name")):
            reason = "missing_field"
        else:
            reason = None
            logins.add(login)
        role = _text(body.get("role"))
        role = "worker" if role in (None, "", "admin") else role
        ok = reason is None
        out[r["request_id"]] = ("registered" if ok else "rejected", reason,
                                login if ok else None, role if ok else None)
    return out


def patch_users(requests, users):
    """users: id -> dict(login, full_name, role). Returns the new users dict."""
    users = {k: dict(v) for k, v in users.items()}
    held = {}
    for uid, u in sorted(users.items()):
        held.setdefault(u["login"], uid)
    claimed = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        m = re.fullmatch(r"/api/users/([^/]+)", _route(r["path"]))
        if r["method"] != "PUT" or not m:
            continue
        uid = read_int(m.group(1))
        state, body = body_of(r["body"])
        body = body or {}
        fields = {f: _text(body.get(f)) for f in ("login", "full_name", "role")
                  if body.get(f) is not None and body.get(f) != "" and body.get(f) is not False}
        if state in ("invalid", "other") or uid not in users:
            continue
        new_login = fields.get("login")
        if new_login is not None:
            owner = held.get(new_login, claimed.get(new_login))
            if owner is not None and owner != uid:
                continue
            claimed.setdefault(new_login, uid)
        users[uid].update(fields)
    return users


def delete_rows(requests, ids):
    ids = {k: set(v) for k, v in ids.items()}
    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        m = re.fullmatch(r"/api/(users|zones|cells|products|categories)/([^/]+)", _route(r["path"]))
        if r["method"] != "DELETE" or not m:
            continue
        entity, target = m.group(1), read_int(m.group(2))
        ok = target in ids[entity]
        if ok:
            ids[entity].discard(target)
        out[r["request_id"]] = (entity, target, "deleted" if ok else "rejected",
                                None if ok else "not_found")
    return out


def load_products(requests, skus, categories):
    """categories: id -> name. Returns request_id -> (status, reason, created, category_name)."""
    skus = set(skus)
    cats = dict(categories)
    by_name = {}
    for cid, name in sorted(cats.items()):
        by_name.setdefault(name, cid)
    next_cat = max(cats, default=0) + 1
    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        if r["method"] != "POST" or _route(r["path"]) != "/api/products":
            continue
        state, body = body_of(r["body"])
        if state in ("invalid", "other"):
            out[r["request_id"]] = ("rejected", "bad_body", None, None)
            continue
        body = body or {}
        created, cat_name = None, None
        if _truthy(body.get("category_id")):
            cid = read_int(body.get("category_id"))
            cat_name = cats.get(cid)
        elif _truthy(body.get("category")):
            name = _text(body.get("category"))
            if name not in by_name:
                by_name[name] = next_cat
                cats[next_cat] = name
                next_cat += 1
                created = name
            cat_name = name
        sku = _text(body.get("sku"))
        if any(body.get(f) is None for f in ("name", "sku", "unit")):
            reason = "missing_field"
        elif sku in skus:
            reason = "sku_taken"
        else:
            reason = None
            skus.add(sku)
        out[r["request_id"]] = ("created" if reason is None else "rejected", reason, created,
                                cat_name)
    return out


def categorize(products, categories, rules):
    """products: id -> (name, category_id); categories: id -> name; rules: dicts."""
    cats = dict(categories)
    by_name = {}
    for cid, name in sorted(cats.items()):
        by_name.setdefault(name, cid)
    fallback = min(cats) if cats else None
    ordered = sorted((r for r in rules if r["keyword"] is not None),
                     key=lambda r: (r["priority"], r["keyword"].encode(), r["category"].encode()))
    next_cat = max(cats, default=0) + 1
    out = {}
    for pid, (name, cat) in sorted(products.items()):
        low = name.lower()
        rule = next((r for r in ordered if r["keyword"] in low), None)
        if rule is None:
            out[pid] = fallback
        elif rule["category"] in by_name:
            out[pid] = by_name[rule["category"]]
        elif rule["create_if_missing"]:
            by_name[rule["category"]] = next_cat
            cats[next_cat] = rule["category"]
            next_cat += 1
            out[pid] = by_name[rule["category"]]
        else:
            out[pid] = cat
    return out, cats
