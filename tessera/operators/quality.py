"""Declarative data-quality checks.

Every check is an aggregation over one table that returns a small DataFrame
of results; checks over many tables are unioned so one Spark job computes
them all.  Repeated-key checks aggregate per key first (map-side combine) and
then count keys, so a hot key costs no more than any other.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type families used when comparing schemas: precision and width are ignored.
FAMILY_OF = [
    ((T.ByteType, T.ShortType, T.IntegerType, T.LongType), "integral"),
    ((T.DecimalType,), "decimal"),
    ((T.FloatType, T.DoubleType), "floating"),
    ((T.StringType, T.VarcharType, T.CharType), "text"),
    ((T.BooleanType,), "boolean"),
    ((T.DateType,), "date"),
    ((T.TimestampType, T.TimestampNTZType), "timestamp"),
]


def type_family(dtype: T.DataType) -> str:
    for classes, family in FAMILY_OF:
        if isinstance(dtype, classes):
            return family
    return dtype.simpleString()


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _lit_ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp")


def row_count(df: DataFrame, table: str, minimum: int = 1) -> DataFrame:
    """Rows, repeats included; passes at or above ``minimum``."""
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(table).alias("table_name"), F.col("observed").cast("bigint").alias("observed"),
        (F.col("observed") >= minimum).alias("passed"))


def null_counts(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """NULLs per column in one scan; NaN and empty strings are values."""
    columns = columns or df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
                      for c in columns])
    return agg.select(F.explode(pairs).alias("p")).select(
        F.lit(table).alias("table_name"), "p.column_name", "p.null_count", (F.col("p.null_count") == 0).alias("passed"))


def repeated_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """One-row count of key combinations (NULLs equal) that occur on more than one row."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).cast("bigint").alias("observed"))


def unique(df: DataFrame, table: str, column: str) -> DataFrame:
    return repeated_keys(df, [column]).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "observed",
        (F.col("observed") == 0).alias("passed"))


def compound_unique(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    return repeated_keys(df, columns).select(
        F.lit(table).alias("table_name"), F.array(*[F.lit(c) for c in columns]).alias("grain"), "observed",
        (F.col("observed") == 0).alias("passed"))


def outside_values(column: str, values: list[str]) -> Column:
    """NULL or not exactly one of ``values``."""
    return F.col(column).isNull() | ~F.col(column).isin(*values)


def accepted_values(df: DataFrame, table: str, column: str, values: list[str]) -> DataFrame:
    return df.agg(F.count_if(outside_values(column, values)).cast("bigint").alias("observed")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "observed",
        (F.col("observed") == 0).alias("passed"))


def orphans(child: DataFrame, column: str, parent: DataFrame, ref_column: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key (an anti join against distinct parent keys)."""
    keys = parent.select(F.col(ref_column).alias(column)).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame, ref_table: str,
                ref_column: str) -> DataFrame:
    return orphans(child.select(column), column, parent, ref_column).agg(
        F.count(F.lit(1)).cast("bigint").alias("observed")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(ref_table).alias("ref_table"),
        F.lit(ref_column).alias("ref_column"), "observed", (F.col("observed") == 0).alias("passed"))


def freshness(df: DataFrame, table: str, column: str, as_of: str, max_hours: float = 24.0) -> DataFrame:
    """Fractional hours from the newest timestamp to ``as_of``; no timestamp fails, a future one passes."""
    newest = F.max(F.col(column).cast("timestamp"))
    agg = df.agg(newest.alias("newest"))
    age = (F.unix_micros(_lit_ts(as_of)) - F.unix_micros(F.col("newest"))) / F.lit(3.6e9)
    return agg.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "newest",
                      age.alias("age_hours"), F.coalesce(age <= max_hours, F.lit(False)).alias("passed"))


def partition_coverage(df: DataFrame, table: str, column: str, as_of_date: date, days: int = 7) -> DataFrame:
    """Dates of the last ``days`` days (``as_of_date`` included) with no row; NULL dates are ignored.

    The filter on the raw column reaches the Parquet scan, and the distinct
    dates seen are at most ``days`` values.
    """
    first = as_of_date - timedelta(days=days - 1)
    after = as_of_date + timedelta(days=1)
    col = F.col(column)
    if isinstance(df.schema[column].dataType, T.DateType):
        in_window = (col >= F.lit(first)) & (col < F.lit(after))
        day = col
    else:
        in_window = (col >= _lit_ts(datetime.combine(first, datetime.min.time()))) & \
                    (col < _lit_ts(datetime.combine(after, datetime.min.time())))
        day = F.to_date(col)
    seen = df.filter(in_window).agg(F.collect_set(day).alias("seen"))
    missing = F.array_sort(F.array_except(F.sequence(F.lit(first), F.lit(as_of_date)), F.col("seen")))
    return seen.select(F.lit(table).alias("table_name"), F.size(missing).cast("bigint").alias("missing_days"),
                       missing.alias("missing_dates"), (F.size(missing) == 0).alias("passed"))


def schema_drift(actual: T.StructType, expected: T.StructType) -> tuple[list[str], list[str], list[str]]:
    """(missing, extra, retyped) column names, lower-case and sorted; case, order and precision ignored."""
    have = {f.name.lower(): type_family(f.dataType) for f in actual.fields}
    want = {f.name.lower(): type_family(f.dataType) for f in expected.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    retyped = sorted(c for c in set(have) & set(want) if have[c] != want[c])
    return missing, extra, retyped


def schema_drift_check(df: DataFrame, table: str, expected: T.StructType) -> DataFrame:
    missing, extra, retyped = schema_drift(df.schema, expected)
    spark = df.sparkSession
    return spark.createDataFrame(
        [(table, missing, extra, retyped, not (missing or extra or retyped))],
        "table_name string, missing array<string>, extra array<string>, retyped array<string>, passed boolean")


def out_of_range(column: str, low=None, high=None) -> Column:
    """Non-NULL, non-NaN values below ``low`` or above ``high`` (both inclusive bounds)."""
    col = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (col < F.lit(low))
    if high is not None:
        cond = cond | (col > F.lit(high))
    known = col.isNotNull()
    if isinstance(col, Column):
        known = known & ~F.isnan(col.cast("double"))
    return known & cond


def between(df: DataFrame, table: str, column: str, low=None, high=None) -> DataFrame:
    return df.agg(F.count_if(out_of_range(column, low, high)).cast("bigint").alias("observed")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "observed",
        (F.col("observed") == 0).alias("passed"))


def median_of(values: Column) -> Column:
    """Exact median of a short numeric array, averaging the two middle values."""
    s = F.array_sort(values)
    n = F.size(s)
    mid = F.floor(n / 2).cast("int")
    odd = F.element_at(s, mid + 1).cast("double")
    even = (F.element_at(s, F.greatest(mid, F.lit(1))).cast("double") + F.element_at(s, mid + 1).cast("double")) / 2
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, odd).otherwise(even)


def pct_change(current: Column, median: Column) -> Column:
    return F.abs(current - median) / median * 100


def baseline_passed(current: Column, median: Column, tolerance: float = 50.0) -> Column:
    """No history or a zero median passes; otherwise the change must stay within the tolerance."""
    return F.when(median.isNull() | (median == 0), F.lit(True)).otherwise(pct_change(current, median) <= tolerance)


def counts_before(df: DataFrame, column: str, days: list[date]) -> DataFrame:
    """One scan: rows with ``column`` before the day after each date, as (metric_date, value) rows."""
    exprs = [F.count_if(F.col(column) < _lit_ts(datetime.combine(d + timedelta(days=1), datetime.min.time())))
             .alias(f"d{i}") for i, d in enumerate(days)]
    agg = df.agg(*exprs)
    pairs = F.array(*[F.struct(F.lit(d).alias("metric_date"), F.col(f"d{i}").cast("bigint").alias("value"))
                      for i, d in enumerate(days)])
    return agg.select(F.explode(pairs).alias("p")).select("p.*")


def scalar_check(df: DataFrame, check: dict, as_of: str, as_of_date: date):
    """(check name, aggregate, observed from the aggregate, verdict from observed) for a check that one
    aggregation answers, or None.  All such checks of a table then share a single scan."""
    kind = check["type"]
    if kind == "row_count_min":
        minimum = check["value"]
        return ("row_count_min", F.count(F.lit(1)), lambda a: a.cast("double"), lambda o: o >= minimum)
    if kind == "not_null":
        c = check["column"]
        return (f"not_null:{c}", F.count_if(F.col(c).isNull()), lambda a: a.cast("double"), lambda o: o == 0)
    if kind == "accepted_values":
        c = check["column"]
        return (f"accepted_values:{c}", F.count_if(outside_values(c, check["values"])), lambda a: a.cast("double"),
                lambda o: o == 0)
    if kind == "between":
        c = check["column"]
        return (f"between:{c}", F.count_if(out_of_range(c, check.get("min"), check.get("max"))),
                lambda a: a.cast("double"), lambda o: o == 0)
    if kind == "freshness":
        c, hours = check["column"], check["max_age_hours"]
        age = lambda a: (F.unix_micros(_lit_ts(as_of)) - F.unix_micros(a)) / F.lit(3.6e9)
        return (f"freshness:{c}", F.max(F.col(c).cast("timestamp")), age,
                lambda o: F.coalesce(o <= hours, F.lit(False)))
    if kind == "partition_coverage":
        c, days = check["date_column"], check["days"]
        first = as_of_date - timedelta(days=days - 1)
        col = F.col(c)
        day = col if isinstance(df.schema[c].dataType, T.DateType) else F.to_date(col)
        in_window = (day >= F.lit(first)) & (day <= F.lit(as_of_date))
        missing = lambda a: F.size(F.array_except(F.sequence(F.lit(first), F.lit(as_of_date)), a)).cast("double")
        return (f"partition_coverage:{c}", F.collect_set(F.when(in_window, day)), missing, lambda o: o == 0)
    return None


def scalar_checks(df: DataFrame, table: str, specs: list) -> DataFrame:
    """Results of ``scalar_check`` specs over ``df`` in one aggregation, one row per check."""
    agg = df.agg(*[expr.alias(f"_a{i}") for i, (_, expr, _, _) in enumerate(specs)])
    rows = []
    for i, (name, _, observe, verdict) in enumerate(specs):
        observed = observe(F.col(f"_a{i}"))
        rows.append(F.struct(F.lit(name).alias("check_name"), observed.alias("observed"),
                             verdict(observed).alias("passed")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.check_name", "r.observed", "r.passed")
