"""Global order without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  Here rows are
cut into value-range buckets instead: each bucket is ranked by its own window
task, and per-bucket counts and sums (a table with one row per bucket) give
the offsets that turn bucket-local positions and running sums into global
ones.  The order column must be unique within each group, or made so by the
caller with a tie-breaker.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows one window task sorts per bucket; bucket counts grow with the data to keep this bound.
ROWS_PER_BUCKET = 2_000_000


def bucket_count(rows: int, least: int = 64) -> int:
    """Value-range buckets for ``rows`` rows: about ROWS_PER_BUCKET each, ``least`` or more."""
    return max(least, math.ceil(rows / ROWS_PER_BUCKET))


def hash_bits(rows: int) -> int:
    """Top hash bits giving about ROWS_PER_BUCKET rows per hash bucket, 6 or more."""
    return max(6, math.ceil(math.log2(max(rows, 1) / ROWS_PER_BUCKET)))


def with_quantile_bucket(df: DataFrame, column: str, buckets: int, name: str) -> DataFrame:
    """Add a bucket number by approximate quantile boundaries of ``column``, found by binary search.

    The relative error shrinks with the bucket count so that neighbouring
    boundaries stay distinct.  NULL comes first and NaN last, as in Spark's order.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.approxQuantile(column, probs, min(0.001, 0.1 / buckets))
    bounds = sorted({b for b in bounds if b is not None and math.isfinite(b)})
    value = F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))
    if not bounds:
        return df.withColumn(name, F.isnan(value).cast("double"))
    search = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="__gp_value", outputCol=name,
                        handleInvalid="keep")
    return search.transform(df.withColumn("__gp_value", value)).drop("__gp_value")


def hash_buckets(column: str, bits: int = 6) -> Column:
    """Ordered buckets of a signed 64-bit hash column from its top bits."""
    return F.shiftright(F.col(column), 64 - bits) + F.lit(1 << (bits - 1))


def global_positions(df: DataFrame, order: list[str], groups: list[str] | None = None,
                     sums: list[str] | None = None, bucket: Column | None = None,
                     buckets: int = 64, position: str = "position") -> DataFrame:
    """Add the 1-based position in ``order`` within ``groups`` and inclusive running sums of ``sums``.

    ``bucket`` must be non-decreasing in ``order``; by default it comes from
    quantiles of the first order column.  Helper columns carry a ``__gp_``
    prefix so they cannot clash with the caller's columns.
    """
    groups = groups or []
    sums = sums or []
    if bucket is None:
        b = with_quantile_bucket(df, order[0], buckets, "__gp_bucket")
    else:
        b = df.withColumn("__gp_bucket", bucket)
    per = b.groupBy(*groups, "__gp_bucket").agg(F.count(F.lit(1)).alias("__gp_n"),
                                            *[F.sum(s).alias(f"__gp_t_{s}") for s in sums])
    before = Window.partitionBy(*groups).orderBy("__gp_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(*groups, "__gp_bucket",
                         F.coalesce(F.sum("__gp_n").over(before), F.lit(0)).alias("__gp_off_n"),
                         *[F.coalesce(F.sum(f"__gp_t_{s}").over(before), F.lit(0)).alias(f"__gp_off_{s}") for s in sums])
    inside = Window.partitionBy(*groups, "__gp_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.select("*", F.count(F.lit(1)).over(inside).alias("__gp_local_n"),
                     *[F.coalesce(F.sum(s).over(inside), F.lit(0)).alias(f"__gp_ls_{s}") for s in sums])
    joined = local.join(offsets, groups + ["__gp_bucket"])
    out = joined.select(*df.columns, (F.col("__gp_off_n") + F.col("__gp_local_n")).alias(position),
                        *[(F.col(f"__gp_off_{s}") + F.col(f"__gp_ls_{s}")).alias(f"cum_{s}") for s in sums])
    return out
