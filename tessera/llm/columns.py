"""Names for helper columns in tables whose own columns may have any name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(df: DataFrame, *names: str) -> tuple[str, ...]:
    """The given names, behind as many underscores as it takes for none to be a column of ``df``."""
    taken, mark = {c.lower() for c in df.columns}, "_"
    while any(mark + name.lower() in taken for name in names):
        mark += "_"
    return tuple(mark + name for name in names)
