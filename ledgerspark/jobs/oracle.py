"""Plain-SQL statements of what some jobs return, for DuckDB over the same tables.

Each ``<name>.sql`` beside this module states one job's result in the most
literal form (cross joins, correlated lookups, global row numbers) so that it
checks the Spark rewrites independently.  Table names are the input tables.
A statement may build on others by naming them in a first line
``-- uses: a, b``; :func:`statements` then inlines them as common table
expressions, so every returned statement is self-contained.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _raw() -> dict[str, str]:
    out = {}
    for fn in sorted(os.listdir(SQL_DIR)):
        if fn.endswith(".sql"):
            with open(os.path.join(SQL_DIR, fn), encoding="utf-8") as fh:
                out[fn[:-4]] = fh.read()
    return out


def _uses(sql: str) -> list[str]:
    first = sql.lstrip().splitlines()[0] if sql.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(name: str, raw: dict[str, str], seen: list[str]) -> None:
    for dep in _uses(raw[name]):
        if dep not in seen:
            _order(dep, raw, seen)
    if name not in seen:
        seen.append(name)


def statements() -> dict[str, str]:
    """Job name -> self-contained SQL text."""
    raw = _raw()
    out = {}
    for name, sql in raw.items():
        deps: list[str] = []
        for dep in _uses(sql):
            _order(dep, raw, deps)
        if not deps:
            out[name] = sql
            continue
        ctes = ",\n".join(f"{d} AS (\n{raw[d].strip().rstrip(';')}\n)" for d in deps)
        out[name] = f"WITH {ctes}\nSELECT * FROM (\n{sql.strip().rstrip(';')}\n)"
    return out
