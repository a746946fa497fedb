"""Sequential application of stock commands, one unit of stock at a time.

Guards such as "take no more than the balance holds" depend on every earlier
command for the same balance, so they are a fold, not a prefix sum: with 5 in
stock, "take 8, take 3" rejects the first and accepts the second.  A unit is a
product, or some of its cells if no command reaches from them to its other
cells, so units fold independently.

``fold_partitions`` is the body of a ``mapInArrow`` over rows that Spark has
hash-partitioned by unit and sorted by (product_id, unit, row kind, seq): the
opening balances of a unit come first, then its commands in seq order.  The
fold streams through the Arrow batches and keeps only the current unit's
balances in memory, so a unit with a very long command history needs memory
for its balances, not for its history.

Only commands that passed the static checks (quantity, known cells and
product) arrive here; those checks are joins done by Spark beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Row kinds of the fold input.
OPENING, COMMAND = 0, 1

# Record kinds of the fold output: a command's verdict, one draw of a shipment, a final balance.
VERDICT, DRAW, BALANCE = "V", "L", "B"

FOLD_INPUT_COLUMNS = ("product_id", "unit", "row_kind", "seq", "kind", "cell_id", "to_cell_id",
                      "quantity", "ts", "user_id", "cap_ok", "placed_at", "balance_id")

# ``change`` is what an accepted command or a draw adds to its cell; a move adds ``quantity`` to its target too.
FOLD_OUTPUT_DDL = ("rec STRING, product_id BIGINT, seq BIGINT, sub BIGINT, kind STRING, "
                   "cell_id BIGINT, to_cell_id BIGINT, quantity BIGINT, ts TIMESTAMP_NTZ, "
                   "user_id BIGINT, reason STRING, placed_at TIMESTAMP_NTZ, balance_id BIGINT, "
                   "available BIGINT, unit BIGINT, change BIGINT")

_ARROW = {"STRING": pa.string(), "BIGINT": pa.int64(), "TIMESTAMP_NTZ": pa.timestamp("us")}
_OUT_SCHEMA = pa.schema([(name, _ARROW[kind]) for name, kind in
                         (column.split() for column in FOLD_OUTPUT_DDL.split(", "))])
_COMMAND_COLUMNS = ("product_id", "unit", "seq", "kind", "cell_id", "to_cell_id", "quantity", "ts", "user_id")
_BALANCE_COLUMNS = ("product_id", "unit", "cell_id", "quantity", "placed_at", "balance_id")


class _Unit:
    """Balances of one product in the unit's cells: cell -> [quantity, placed_at, balance_id]."""

    __slots__ = ("pid", "unit", "bal", "queue", "queued", "total")

    def __init__(self, pid, unit):
        self.pid = pid
        self.unit = unit
        self.bal: dict[int, list] = {}
        # Cells by ascending id for shipments.  A dropped cell stays until a shipment comes by it.
        self.queue: list[int] = []
        self.queued: set[int] = set()
        self.total = 0

    def _place(self, cell, balance):
        self.bal[cell] = balance
        if cell not in self.queued:
            self.queued.add(cell)
            heappush(self.queue, cell)

    def add_opening(self, cell, qty, placed_at, balance_id):
        if cell in self.bal:  # a repeated (cell, product) pair: merge into one balance
            self.bal[cell][0] += qty
        else:
            self._place(cell, [qty, placed_at, balance_id])
        self.total += qty

    def credit(self, cell, qty, ts):
        b = self.bal.get(cell)
        if b is None:
            self._place(cell, [qty, ts, None])
        else:
            b[0] += qty
        self.total += qty

    def debit(self, cell, qty):
        """Take ``qty`` from a cell, whose balance goes when it is used up; else the reason why not."""
        b = self.bal.get(cell)
        if b is None:
            return "no_stock_row"
        if b[0] < qty:
            return "insufficient_stock"
        b[0] -= qty
        self.total -= qty
        if b[0] == 0:
            del self.bal[cell]
        return None

    def ship(self, qty):
        """Draw ``qty`` from the cells by ascending id: (cell, quantity taken there) for each one passed."""
        draws = []
        while qty > 0 and self.bal:
            cell = self.queue[0]
            b = self.bal.get(cell)
            if b is not None:
                take = min(b[0], qty)
                b[0] -= take
                self.total -= take
                qty -= take
                draws.append((cell, take))
                if b[0]:
                    break
                del self.bal[cell]
            heappop(self.queue)
            self.queued.remove(cell)
        return draws


def _apply(p: _Unit, kind, cell, to_cell, qty, ts, cap_ok):
    """Apply one command other than a shipment to unit p: (reason, change of its cell)."""
    if kind == "PUT":
        p.credit(cell, qty, ts)
        return None, qty
    if kind == "TAKE":
        reason = p.debit(cell, qty)
        return reason, None if reason else -qty
    if kind in ("MOVE", "MOVE_CHECKED"):
        if kind == "MOVE_CHECKED" and not cap_ok:
            return "no_capacity", None
        reason = p.debit(cell, qty)
        if reason:
            return reason, None
        p.credit(to_cell, qty, ts)
        return None, -qty
    if kind not in ("SET", "REMOVE"):
        return "unknown_kind", None
    b = p.bal.get(cell)
    if b is None:
        return "no_stock_row", None
    if kind == "SET":
        change, b[0] = qty - b[0], qty
    else:
        change = -p.bal.pop(cell)[0]
    p.total += change
    return None, change


def _values(column: pa.Array) -> list:
    """Python values of a column; moments and truth values stay numbers, which are much faster to make."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        coded = column.dictionary_encode()
        names = np.array([*coded.dictionary.to_pylist(), None], dtype=object)
        return names[coded.indices.fill_null(len(names) - 1).to_numpy(zero_copy_only=False)].tolist()
    numbers = column.cast(pa.int64())
    if not numbers.null_count:
        return numbers.to_numpy().tolist()
    values = numbers.fill_null(0).to_numpy(zero_copy_only=False).astype(object)
    values[numbers.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()


def fold_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: fold each unit's sorted rows, streaming batch by batch.

    Arrow keeps BIGINT values exact beside nulls, which pandas would turn into floats.  A verdict
    repeats its command's columns, which therefore pass from batch to batch without becoming Python values.
    """
    current: _Unit | None = None
    for batch in batches:
        verdicts: list = []
        draws: list = []
        balances: list = []
        cols = [_values(batch.column(c)) for c in FOLD_INPUT_COLUMNS]
        for (pid, unit, row_kind, seq, kind, cell, to_cell, qty, ts, user, cap_ok, placed,
             bid) in zip(*cols):
            if current is None or current.pid != pid or current.unit != unit:
                if current is not None:
                    balances += _final_balances(current)
                current = _Unit(pid, unit)
            if row_kind == OPENING:
                current.add_opening(cell, qty, placed, bid)
                continue
            available = None
            if kind == "SHIP":
                reason, change = None, None
                if not current.bal:
                    reason, available = "no_stock_row", 0
                elif current.total < qty:
                    reason, available = "insufficient_stock", current.total
                else:
                    for sub, (source, take) in enumerate(current.ship(qty)):
                        draws.append((pid, unit, seq, sub, source, take, -take, ts, user))
            else:
                reason, change = _apply(current, kind, cell, to_cell, qty, ts, cap_ok)
            verdicts.append((reason, available, change))
        if verdicts:
            commands = batch.filter(pc.equal(batch.column("row_kind"), COMMAND))
            asked = {c: commands.column(c) for c in _COMMAND_COLUMNS}
            yield _frame(VERDICT, verdicts, ("reason", "available", "change"), sub=pa.repeat(0, len(verdicts)), **asked)
        if draws:
            yield _frame(DRAW, draws, ("product_id", "unit", "seq", "sub", "cell_id", "quantity", "change", "ts", "user_id"),
                         kind=pa.repeat("SHIP", len(draws)))
        if balances:
            yield _frame(BALANCE, balances, _BALANCE_COLUMNS)
    if current is not None and current.bal:
        yield _frame(BALANCE, _final_balances(current), _BALANCE_COLUMNS)


def _final_balances(p: _Unit) -> list:
    return [(p.pid, p.unit, cell, *balance) for cell, balance in p.bal.items()]


def _frame(rec: str, records: list, names: tuple[str, ...], **columns: pa.Array) -> pa.RecordBatch:
    """Output rows of one kind from ``records`` and whole ``columns``; all other columns are null."""
    for name, values in zip(names, zip(*records)):
        columns[name] = pa.array(values, pa.string() if name == "reason" else pa.int64())
    columns["rec"] = pa.repeat(rec, len(records))
    return pa.RecordBatch.from_arrays(
        [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(len(records), f.type) for f in _OUT_SCHEMA],
        schema=_OUT_SCHEMA)
