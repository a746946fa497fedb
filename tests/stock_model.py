"""A plain sequential model of the stock-command contract, for tests.

It applies commands one at a time in seq order against a dict of balances.
It is deliberately simple and slow; the Spark engine must agree with it.
"""

from __future__ import annotations


def apply_sequentially(commands, opening, cell_capacity: dict, product_ids: set):
    """commands: dicts with seq, ts, kind, product_id, cell_id, to_cell_id, quantity.

    opening: dicts with cell_id, product_id, quantity, placed_at.
    Returns (balances dict (cell, product) -> [qty, placed_at], verdicts seq -> reason|None,
    log list of (seq, type, product, cell, to_cell, qty)).
    """
    bal = {}
    for r in opening:
        bal[(r["cell_id"], r["product_id"])] = [r["quantity"], r["placed_at"]]
    cell_total = {}
    for (c, _), (q, _) in bal.items():
        cell_total[c] = cell_total.get(c, 0) + q

    def change(c, p, d):
        cell_total[c] = cell_total.get(c, 0) + d

    verdicts, log = {}, []
    seen = set()
    for cmd in sorted(commands, key=lambda r: r["seq"]):
        seq = cmd["seq"]
        if seq in seen:
            continue
        seen.add(seq)
        k, p, c, t, q, ts = (cmd["kind"], cmd["product_id"], cmd["cell_id"], cmd["to_cell_id"],
                             cmd["quantity"], cmd["ts"])
        pos = q is not None and q > 0
        reason = None
        if k == "PUT":
            if not pos:
                reason = "invalid_quantity"
            elif c not in cell_capacity:
                reason = "unknown_cell"
            elif p not in product_ids:
                reason = "unknown_product"
            else:
                if (c, p) in bal:
                    bal[(c, p)][0] += q
                else:
                    bal[(c, p)] = [q, ts]
                change(c, p, q)
                log.append((seq, "PUT", p, c, None, q))
        elif k == "SET":
            if q is None or q < 0:
                reason = "invalid_quantity"
            elif (c, p) not in bal or c is None or p is None:
                reason = "no_stock_row"
            else:
                change(c, p, q - bal[(c, p)][0])
                bal[(c, p)][0] = q
                log.append((seq, "UPDATE", p, c, None, q))
        elif k == "REMOVE":
            if (c, p) not in bal or c is None or p is None:
                reason = "no_stock_row"
            else:
                old = bal.pop((c, p))[0]
                change(c, p, -old)
                log.append((seq, "REMOVE", p, c, None, old))
        elif k in ("TAKE", "MOVE", "MOVE_CHECKED"):
            is_move = k != "TAKE"
            if not pos:
                reason = "invalid_quantity"
            elif c not in cell_capacity:
                reason = "unknown_cell"
            elif is_move and t not in cell_capacity:
                reason = "unknown_target_cell"
            elif p not in product_ids:
                reason = "unknown_product"
            elif k == "MOVE_CHECKED" and cell_capacity[t] < cell_total.get(t, 0) + q:
                reason = "no_capacity"
            elif (c, p) not in bal:
                reason = "no_stock_row"
            elif bal[(c, p)][0] < q:
                reason = "insufficient_stock"
            else:
                bal[(c, p)][0] -= q
                change(c, p, -q)
                if bal[(c, p)][0] == 0:
                    del bal[(c, p)]
                if is_move:
                    if (t, p) in bal:
                        bal[(t, p)][0] += q
                    else:
                        bal[(t, p)] = [q, ts]
                    change(t, p, q)
                    log.append((seq, "MOVE", p, c, t, q))
                else:
                    log.append((seq, "TAKE", p, c, None, q))
        elif k == "SHIP":
            cells = sorted(cc for (cc, pp) in bal if pp == p)
            if not pos:
                reason = "invalid_quantity"
            elif p not in product_ids:
                reason = "unknown_product"
            elif not cells:
                reason = "no_stock_row"
            elif sum(bal[(cc, p)][0] for cc in cells) < q:
                reason = "insufficient_stock"
            else:
                remaining = q
                for cc in cells:
                    if remaining <= 0:
                        break
                    b = bal[(cc, p)]
                    take = min(b[0], remaining)
                    b[0] -= take
                    remaining -= take
                    change(cc, p, -take)
                    log.append((seq, "TAKE", p, cc, None, take))
                    if b[0] == 0:
                        del bal[(cc, p)]
        else:
            reason = "unknown_kind"
        verdicts[seq] = reason
    return bal, verdicts, log
