"""Reference SQL (DuckDB dialect) stating what some queries return, over tables registered as views.

Each ``tickerlake/sql/{name}.sql`` computes the same rows as the query of that
name; the test suite runs both and compares them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
