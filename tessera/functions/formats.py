"""Report strings for monitoring views: money, percent, latency, verdict and byte sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.queries import readable_bytes

# Verdict labels shown for flagged and passed transactions.
FRAUD_LABEL = "suspected fraud"
LEGIT_LABEL = "no finding"


def money_text(amount: Column) -> Column:
    """Dollars with thousands separators and two decimals, e.g. $1,234.50."""
    return F.concat(F.lit("$"), F.format_number(amount.cast("double"), 2))


def percent_text(share: Column) -> Column:
    """A share in [0, 1] as a percent with one decimal, e.g. 12.3%."""
    return F.when(share.isNotNull(), F.format_string("%.1f%%", share.cast("double") * 100))


def latency_text(ms: Column) -> Column:
    """Milliseconds with two decimals, e.g. 4.20ms."""
    return F.when(ms.isNotNull(), F.format_string("%.2fms", ms.cast("double")))


def verdict_text(flagged: Column) -> Column:
    """The fraud label when flagged, otherwise (also when unknown) the legitimate label."""
    return F.when(F.coalesce(flagged, F.lit(False)), F.lit(FRAUD_LABEL)).otherwise(F.lit(LEGIT_LABEL))


FORMATS = {"money": money_text, "percent": percent_text, "latency": latency_text, "verdict": verdict_text,
           "bytes": readable_bytes}


def with_report_formats(df: DataFrame, formats: dict[str, str]) -> DataFrame:
    """Replace each named column by its report string; ``formats`` maps column to one of FORMATS."""
    unknown = sorted(set(formats.values()) - set(FORMATS))
    if unknown:
        raise ValueError(f"unknown report formats: {unknown}")
    return df.select(*[FORMATS[formats[c]](F.col(c)).alias(c) if c in formats else F.col(c) for c in df.columns])
