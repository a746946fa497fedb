"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each statement lives in its own ``.sql`` file beside the code of the job it
describes, named for what it computes.  Tests run the statement over the same
Parquet tables, registered as views under their table names, and compare.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _PACKAGE.rglob("*.sql"))


def reference_sql(name: str) -> str:
    matches = list(_PACKAGE.rglob(f"{name}.sql"))
    if len(matches) != 1:
        raise KeyError(f"no single reference statement named {name!r}")
    return matches[0].read_text(encoding="utf-8")
