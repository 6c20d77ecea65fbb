"""Monthly return on ad spend per platform and campaign."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.claims import month_start
from tessera.operators.quality import schema_drift
from tessera.session import cut_lineage, run_folder
from tessera.sources.tables import path_exists, read_table, replace_partition

ROI_SCHEMA = ("month date, platform string, campaign string, spend double, revenue double, roi double, "
              "conversions bigint, cost_per_conversion double")
ROI_COLUMNS = ["month", "platform", "campaign", "spend", "revenue", "conversions", "roi", "cost_per_conversion"]
REQUIRED = ["date", "platform", "conversions"]


def campaign_key(name: Column) -> Column:
    """A campaign's name without regard to case and spacing; accents count."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


def campaign_roi(metrics: DataFrame) -> DataFrame:
    """Spend, revenue and their ratio per month, platform and campaign.

    Rows equal in all columns are redeliveries and count once; rows without a
    campaign name are left out.  Ratios come from the sums and are NULL when
    their divisor is 0.
    """
    sums = metrics.filter(F.col("campaign_name").isNotNull()).distinct().groupBy(
        month_start("date").alias("month"), "platform", campaign_key(F.col("campaign_name")).alias("campaign")).agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.sum("conversions").alias("conversions"))
    return sums.withColumns({
        "roi": F.when(F.col("spend") != 0, (F.col("revenue") - F.col("spend")) / F.col("spend")),
        "cost_per_conversion": F.when(F.col("conversions") != 0, F.col("spend") / F.col("conversions")),
    }).select(*ROI_COLUMNS)


def publish_campaign_roi(metrics: DataFrame, path: str, first_month: date | None = None) -> None:
    """Replace the published months from ``first_month`` on by what the metrics table now says.

    ``metrics`` is the whole table, corrections included, so every month that is
    written is complete.  Raises before writing if a required column is missing,
    has another type or holds NULL.
    """
    wanted = metrics.sparkSession.createDataFrame([], "date date, platform string, campaign_name string, spend double, "
                                                      "revenue double, conversions bigint").schema
    missing, _, retyped = schema_drift(metrics.schema, wanted)
    if missing or retyped:
        raise ValueError(f"campaign metrics lack {missing} and have other types in {retyped}")
    if first_month is not None:
        metrics = metrics.filter(F.col("date") >= F.lit(first_month.replace(day=1)))
    nulls = metrics.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED]).first().asDict()
    if any(nulls.values()):
        raise ValueError(f"campaign metrics hold NULLs: {nulls}")
    spark, roi = metrics.sparkSession, cut_lineage(campaign_roi(metrics))
    if path_exists(spark, path):
        # Months that the source no longer has stay in the table without rows.
        published = spark.read.schema(ROI_SCHEMA).parquet(path).select("month").distinct()
        if first_month is not None:
            published = published.filter(F.col("month") >= F.lit(first_month.replace(day=1)))
        for row in published.join(roi, "month", "left_anti").collect():
            replace_partition(roi.limit(0), path, "month", row["month"])
    roi.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def campaign_roi_publish(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish all months of the daily metrics and return the published table."""
    path = path or os.path.join(run_folder(spark, "campaign_roi"), "campaign_roi")
    publish_campaign_roi(read_table(spark, tables_dir, "campaign_metrics"), path)
    return spark.read.schema(ROI_SCHEMA).parquet(path).select(*ROI_COLUMNS)
