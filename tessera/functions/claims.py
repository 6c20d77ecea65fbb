"""Column rules of the claims model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Age groups by calendar-year difference: under 18, under 65, everything else (NULL birth date too).
AGE_CHILD, AGE_ADULT, AGE_SENIOR = "CHILD", "ADULT", "SENIOR"


def live(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Rows that are not soft-deleted; a NULL flag counts as not deleted."""
    return df.filter(~F.coalesce(F.col(flag), F.lit(False)))


def current(df: DataFrame, flag: str = "is_current") -> DataFrame:
    """Dimension rows meant as current: the flag is true or NULL."""
    return df.filter(F.coalesce(F.col(flag), F.lit(True)))


def standard_code(col: str) -> Column:
    """Trim leading and trailing spaces (tabs stay) and upper-case; NULL stays NULL."""
    return F.upper(F.trim(F.col(col)))


def cents(col: str) -> Column:
    """Round half away from zero to cents, as decimal(18,2)."""
    return F.round(F.col(col), 2).cast(MONEY)


def age_group(dob: str, at: str) -> Column:
    years = F.year(F.col(at)) - F.year(F.col(dob))
    return (F.when(years < 18, F.lit(AGE_CHILD))
            .when(years < 65, F.lit(AGE_ADULT))
            .otherwise(F.lit(AGE_SENIOR)))


def month_start(col: str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.col(col), "month")
