"""Drift of the fraud model's inputs: monthly population stability of each feature against a reference month.

Everything follows from one count per feature, month and bin, which tasks add
up before the shuffle.  Bin edges are exact deciles of the reference month,
found over its distinct values in global order, not in one task.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.claims import month_start
from tessera.functions.transactions import day_of_week, hour_written
from tessera.operators.ordering import bucket_count, global_positions
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

NUMERIC = ["amount", "latitude", "longitude"]
DISCRETE = ["category", "hour", "day_of_week"]
REFERENCE_MONTH = date(2024, 1, 1)
LEAST_SHARE = 0.0001


def decile_edges(rows: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Per column the distinct values at which a tenth, two tenths, ... of its non-NULL values are reached."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                for c in columns])).alias("p")
    values = cut_lineage(rows.select(pairs).select("p.*").filter(F.col("value").isNotNull())
                         .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("copies")))
    totals = values.groupBy("feature").agg(F.sum("copies").alias("total"))
    ranked = global_positions(values, ["value"], groups=["feature"], sums=["copies"], buckets=bucket_count(values.count()))
    reached = ranked.join(F.broadcast(totals), "feature")  # one row per feature
    edges = reached.groupBy("feature").agg(F.array(*[
        F.min(F.when(F.col("cum_copies") * 10 >= F.col("total") * k, F.col("value"))) for k in range(1, 10)]).alias("edges"))
    found = {r["feature"]: sorted(set(r["edges"])) for r in edges.collect()}
    return {c: found.get(c, []) for c in columns}


def stability_index(counts: DataFrame, reference: date) -> DataFrame:
    """Population stability per feature and month from counts per feature, month and bin (NULL is a bin)."""
    month_rows = counts.groupBy("feature", "month").agg(F.sum("n").alias("rows"))
    known = counts.filter(F.col("month") == F.lit(reference)).select("feature", "bin", F.col("n").alias("reference_n"))
    every_bin = counts.select("feature", "bin").distinct()
    grid = month_rows.join(every_bin, "feature").alias("g")
    same_bin = (F.col("g.feature") == F.col("c.feature")) & F.col("g.bin").eqNullSafe(F.col("c.bin"))
    both = grid.join(counts.alias("c"), same_bin & (F.col("g.month") == F.col("c.month")), "left").select(
        "g.*", F.coalesce("c.n", F.lit(0)).alias("n")).alias("g")
    both = both.join(known.alias("c"), same_bin, "left").select("g.*", F.coalesce("reference_n", F.lit(0)).alias("reference_n"))
    # The reference month's own total, seen on each of its bins.
    reference_rows = month_rows.filter(F.col("month") == F.lit(reference)).select("feature", F.col("rows").alias("reference_rows"))
    both = both.join(reference_rows, "feature")
    a = F.greatest(F.col("n") / F.col("rows"), F.lit(LEAST_SHARE))
    e = F.greatest(F.col("reference_n") / F.col("reference_rows"), F.lit(LEAST_SHARE))
    return both.groupBy("feature", "month", "rows").agg(F.sum((a - e) * F.log(a / e)).alias("psi"))


def feature_drift(transactions: DataFrame, reference: date = REFERENCE_MONTH) -> DataFrame:
    """Population stability of the model's inputs per month; no rows when the reference month has none."""
    rows = transactions.select(
        month_start("timestamp").alias("month"), *NUMERIC, "category", hour_written(F.col("timestamp")).alias("hour"),
        day_of_week(F.col("timestamp")).alias("day_of_week")).filter(F.col("month").isNotNull())
    edges = decile_edges(rows.filter(F.col("month") == F.lit(reference)), NUMERIC)
    bins = {c: F.when(F.col(c).isNotNull(), reduce(lambda n, edge: n + (F.col(c) > edge).cast("int"), edges[c], F.lit(0)))
            for c in NUMERIC} | {c: F.col(c) for c in DISCRETE}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), b.cast("string").alias("bin"))
                                for c, b in bins.items()])).alias("p")
    counts = cut_lineage(rows.select("month", pairs).groupBy("p.feature", "month", "p.bin").agg(F.count(F.lit(1)).alias("n")))
    return stability_index(counts, reference).select("feature", "month", "rows", "psi")


def fraud_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_drift(read_table(spark, tables_dir, "card_transactions"))
