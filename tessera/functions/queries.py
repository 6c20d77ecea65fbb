"""Column rules for query logs: signatures, tuning hints, previews and readable byte sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNATURE_LENGTH = 300
PREVIEW_LENGTH = 300
HIGH_SCAN_PER_ROW = 50_000

# Tuning hints in the order they are reported; the last one is given only when no other applies.
HINT_SELECT_STAR = "Project only needed columns (avoid SELECT *)."
HINT_JOIN = "Verify join keys/selectivity; consider pre-aggregations."
HINT_HIGH_SCAN = "High scan-to-row: push filters down; consider clustering on filter columns."
HINT_ORDER_BY = "Avoid unnecessary ORDER BY or sort late."
HINT_GROUP_BY = "Consider incremental/summary models in dbt."
HINT_FALLBACK = "Consider clustering, incremental dbt models, and avoiding full scans."

# Size units in steps of 1024.
BYTE_UNITS = ["B", "KB", "MB", "GB", "TB", "PB", "EB"]


def query_signature(text: Column) -> Column:
    """Quoted literals and standalone digit runs become ``?``; white space collapses; lower-case; 300 chars."""
    s = F.coalesce(text, F.lit(""))
    s = F.regexp_replace(s, r"'[^']*'", "?")
    s = F.regexp_replace(s, r"(?U)\b\d+\b", "?")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.substring(F.lower(F.trim(s)), 1, SIGNATURE_LENGTH)


def preview(text: Column) -> Column:
    """The text on one line: white-space runs as one space, trimmed, first 300 characters; NULL as empty."""
    s = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)\s+", " ")
    return F.substring(F.trim(s), 1, PREVIEW_LENGTH)


def scan_per_row(bytes_scanned: Column, rows_produced: Column) -> Column:
    """Bytes per produced row (NULL bytes as 0); infinite when no rows were produced."""
    b = F.coalesce(bytes_scanned, F.lit(0)).cast("double")
    return F.when(F.coalesce(rows_produced, F.lit(0)) == 0, F.lit(float("inf"))).otherwise(b / rows_produced)


def tuning_hints(text: Column, ratio: Column) -> Column:
    t = F.lower(F.coalesce(text, F.lit("")))
    found = F.array_compact(F.array(
        F.when(t.contains("select *"), F.lit(HINT_SELECT_STAR)),
        F.when(t.contains(" join "), F.lit(HINT_JOIN)),
        F.when(ratio > HIGH_SCAN_PER_ROW, F.lit(HINT_HIGH_SCAN)),
        F.when(t.contains("order by"), F.lit(HINT_ORDER_BY)),
        F.when(t.contains("group by"), F.lit(HINT_GROUP_BY))))
    return F.when(F.size(found) == 0, F.array(F.lit(HINT_FALLBACK))).otherwise(found)


def readable_bytes(bytes_col: Column) -> Column:
    """``n`` divided by 1024 until below 1024 (EB at most), one decimal rounded half to even, then the unit.

    The digit is computed exactly in integer arithmetic: tenths = bytes * 10 /
    1024^e rounded half to even, which is what formatting the binary quotient
    to one decimal gives.
    """
    b = bytes_col.cast("decimal(38,0)")
    exponent = sum((F.when(b >= F.lit(1024 ** k), 1).otherwise(0) for k in range(1, len(BYTE_UNITS))), F.lit(0))
    divisor = F.pow(F.lit(1024), exponent).cast("decimal(38,0)")
    num = (b * 10).cast("decimal(38,0)")
    rem = (num % divisor).cast("decimal(38,0)")
    quot = F.floor((num - rem) / divisor).cast("decimal(38,0)")
    twice = (rem * 2).cast("decimal(38,0)")
    tenths = (F.when(twice > divisor, quot + 1)
              .when((twice == divisor) & (quot % 2 == 1), quot + 1)
              .otherwise(quot)).cast("long")
    sign = F.when(tenths < 0, F.lit("-")).otherwise(F.lit(""))
    mag = F.abs(tenths)
    unit = F.element_at(F.array(*[F.lit(u) for u in BYTE_UNITS]), exponent + 1)
    return F.concat(sign, (mag / 10).cast("long").cast("string"), F.lit("."), (mag % 10).cast("string"), unit)
