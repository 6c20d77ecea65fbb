"""Reference SQL, in DuckDB's dialect, stating what some jobs return over the raw tables.

Each file is named after the job it describes; tests run it over the same
Parquet tables (registered as views under their table names) and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
