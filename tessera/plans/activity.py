"""Card activity of any range of dates, answered from one small summary per day."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage, run_folder
from tessera.sources.tables import read_table, replace_partition

# Sketch sizes: distinct users within about 0.8 percent, ranks of amounts within about 0.4 percent.
USERS_LOG_SIZE = 14
AMOUNTS_SIZE = 800
PERCENTILES = {"amount_p50": 0.5, "amount_p95": 0.95, "amount_p99": 0.99}
SUMMARY_SCHEMA = "transactions long, users binary, amounts binary, day date"


def daily_summaries(tx: DataFrame) -> DataFrame:
    """Per day the number of transactions and mergeable sketches of users and amounts (without NULL and NaN)."""
    return tx.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.hll_sketch_agg("user_id", USERS_LOG_SIZE).alias("users"),
        F.kll_sketch_agg_double(F.when(~F.isnan("amount"), F.col("amount")), AMOUNTS_SIZE).alias("amounts"))


def store_summaries(tx: DataFrame, path: str, days: list[date] | None = None) -> None:
    """Replace the stored summaries of the days in ``tx``, and of those in ``days``, which may have no rows any more."""
    summaries = daily_summaries(tx if days is None else tx.where(F.to_date("timestamp").isin(days)))
    if days is not None:
        summaries = cut_lineage(summaries)
        for gone in set(days) - {r.day for r in summaries.select("day").collect()}:
            replace_partition(summaries.limit(0), path, "day", gone)
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def activity_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Transactions, distinct users and amount percentiles of each row first_day, last_day of ``ranges``."""
    days = ranges.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(summaries, "day", "left").groupBy("first_day", "last_day").agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"), F.hll_union_agg("users").alias("users"),
        F.kll_merge_agg_double("amounts").alias("amounts"))
    return merged.select(
        "first_day", "last_day", "transactions", F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias("active_users"),
        *[F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(p))).alias(name)
          for name, p in PERCENTILES.items()])


def month_ranges(first: date, months: int) -> list[tuple[date, date]]:
    """First and last day of every run of whole months among ``months`` from ``first`` on."""
    starts = [date(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1) for k in range(months + 1)]
    return [(starts[i], starts[k] - timedelta(days=1)) for i in range(months) for k in range(i + 1, months + 1)]


def card_activity_by_range(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Activity in every run of whole months of the first half of 2024."""
    path = path or os.path.join(run_folder(spark, "card_activity"), "days")
    store_summaries(read_table(spark, tables_dir, "card_transactions"), path)
    ranges = spark.createDataFrame(month_ranges(date(2024, 1, 1), 6), "first_day date, last_day date")
    return activity_in_ranges(spark.read.schema(SUMMARY_SCHEMA).parquet(path), ranges)
