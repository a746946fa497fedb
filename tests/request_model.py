"""Plain-Python readings of raw API requests, for tests (json.loads, re, dicts)."""

from __future__ import annotations

import datetime as dt
import json
import re

INT_TEXT = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*$")
LIMIT = 2 ** 63


def body_of(text):
    """('absent', None) | ('object', dict) | ('other', value) | ('invalid', None)."""
    if text is None or text.strip() == "":
        return "absent", None
    try:
        value = json.loads(text)
    except ValueError:
        return "invalid", None
    return ("object", value) if isinstance(value, dict) else ("other", value)


def read_int(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if -LIMIT <= value < LIMIT else None
    if isinstance(value, str):
        m = INT_TEXT.match(value)
        if m:
            v = int(m.group(1))
            return v if -LIMIT <= v < LIMIT else None
    return None


def query_user(path):
    m = re.search(r"[?&]user_id=([^&#]*)", path)
    return m.group(1) if m else None


def actor(body, path, header, false_is_falsy=True):
    """(given, id) for the first truthy of body user_id, query user_id, header."""
    b = body.get("user_id") if isinstance(body, dict) else None
    falsy = (b is None or b == "" or b == "0" or (isinstance(b, (int, float))
             and not isinstance(b, bool) and b == 0))
    if false_is_falsy and b is False:
        falsy = True
    if not falsy:
        return True, read_int(b)
    for text in (query_user(path), header):
        if text is not None and text not in ("", "0"):
            return True, read_int(text)
    return False, None


KINDS = [("POST", r"/api/inventory", "PUT"), ("PUT", r"/api/inventory/([^/]+)/([^/]+)", "SET"),
         ("DELETE", r"/api/inventory/([^/]+)/([^/]+)", "REMOVE"), ("POST", r"/api/take", "TAKE"),
         ("POST", r"/api/move", "MOVE"), ("POST", r"/api/move/simple", "MOVE_CHECKED"),
         ("POST", r"/api/take/simple", "SHIP")]


def ingest(req):
    """The typed command of a movement request, 'quarantine', or None when not a movement."""
    route = req["path"].split("?")[0].split("#")[0]
    for method, pattern, kind in KINDS:
        m = re.fullmatch(pattern, route)
        if req["method"] == method and m:
            break
    else:
        return None
    state, body = body_of(req["body"])
    if state in ("invalid", "other"):
        return "quarantine"
    body = body or {}
    if kind in ("SET", "REMOVE"):
        cell, product = read_int(m.group(1)), read_int(m.group(2))
    else:
        product = read_int(body.get("product_id"))
        cell = read_int(body.get("from_cell_id" if kind in ("MOVE", "MOVE_CHECKED") else "cell_id"))
    return dict(seq=req["request_id"], ts=req["received_at"], kind=kind, product_id=product,
                cell_id=cell, to_cell_id=read_int(body.get("to_cell_id")),
                quantity=read_int(body.get("quantity")),
                user_id=actor(body, req["path"], req["user_header"], false_is_falsy=False)[1])


def parse_bound(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M",
                "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text.strip(), fmt)
        except ValueError:
            continue
    return None


def history_count(req, log_rows):
    """(status, rows_matched) of one history search over the log (a brute-force scan)."""
    state, body = body_of(req["body"])
    if state in ("invalid", "other"):
        return "bad_body", None
    body = body or {}
    bounds = []
    for f in ("start_date", "end_date"):
        v = body.get(f)
        if v is None or v == "":
            bounds.append(None)
            continue
        t = parse_bound(v) if isinstance(v, str) else None
        if t is None:
            return "bad_body", None
        bounds.append(t)
    typ = body.get("type")
    typ = typ if typ in ("PUT", "TAKE", "MOVE", "UPDATE", "REMOVE") else None
    start, end = bounds
    n = 0
    for r in log_rows:
        if typ and r["type"] != typ:
            continue
        c = r["created_at"]
        if start is not None and (c is None or c < start):
            continue
        if end is not None and (c is None or c > end):
            continue
        n += 1
    return "ok", n
