"""Where claims drop out between the raw tables and the monthly fact, and how much billed money arrives."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.claims import MONEY, cents, current, month_start
from tessera.plans.claims import FACT_KEY, assemble_claims, enrich_claims, normalize_claims, split_publishable
from tessera.session import run_folder
from tessera.sources.tables import read_table

# What stops a header row, in the order of the tests; the last one is no stop.
OUTCOMES = ["header_deleted", "no_live_line", "no_member", "no_provider", "no_month", "published"]
NO_HEADER = "no_header"


def billed_in_fact(headers: DataFrame, lines: DataFrame, members: DataFrame, providers: DataFrame,
                   adjustments: DataFrame) -> DataFrame:
    """Per claim, its part of the published fact's billed amount, with every repetition the joins make."""
    enriched = enrich_claims(assemble_claims(normalize_claims(headers, lines)), members, providers, adjustments)
    published, _ = split_publishable(enriched.withColumn("month_ending_date", month_start("service_end_date"))
                                     .select("claim_number", "total_billed", *FACT_KEY))
    return published.groupBy("claim_number").agg(F.sum("total_billed").alias("in_fact"))


def reconcile_claims(headers: DataFrame, lines: DataFrame, members: DataFrame, providers: DataFrame,
                     adjustments: DataFrame) -> DataFrame:
    """One row per claim number of headers or lines: how far it gets, and its billed money before and after.

    Of several header rows the one that gets furthest decides.
    """
    source = lines.groupBy("claim_number").agg(
        F.count_if(~F.coalesce("is_deleted", F.lit(False))).alias("live_lines"),
        F.sum(F.when(~F.coalesce("is_deleted", F.lit(False)), cents("billed_amount"))).alias("billed_source"))
    member = current(members).select(F.col("member_natural_key").alias("member_id"), F.lit(True).alias("member")).distinct()
    provider = current(providers).select(F.col("provider_natural_key").alias("provider_id"),
                                         F.lit(True).alias("provider")).distinct()
    # Line counts join after the headers are folded, so the tests around them are kept as two numbers.
    checked = headers.join(member, "member_id", "left").join(provider, "provider_id", "left")
    after_lines = (F.when(F.col("member").isNull(), 2).when(F.col("provider").isNull(), 3)
                   .when(F.col("service_end_date").isNull(), 4).otherwise(5))
    reached = checked.groupBy("claim_number").agg(
        F.max(F.when(~F.coalesce("is_deleted", F.lit(False)), after_lines)).alias("reached"),
        F.lit(True).alias("has_header"))
    claims = (reached.join(source, "claim_number", "full")
              .join(billed_in_fact(headers, lines, members, providers, adjustments), "claim_number", "left"))
    stop = (F.when(F.col("reached").isNull(), 0).when(F.coalesce("live_lines", F.lit(0)) == 0, 1)
            .otherwise(F.col("reached")))
    outcome = F.when(F.col("has_header").isNull(), F.lit(NO_HEADER)).otherwise(
        F.element_at(F.array(*[F.lit(o) for o in OUTCOMES]), stop + 1))
    return claims.filter(F.col("claim_number").isNotNull()).select(
        "claim_number", outcome.alias("outcome"), F.col("billed_source").cast(MONEY).alias("billed_source"),
        F.coalesce("in_fact", F.lit(0)).cast(MONEY).alias("billed_in_fact"))


def outcome_totals(claims: DataFrame) -> DataFrame:
    """Claims and both billed totals per outcome."""
    return claims.groupBy("outcome").agg(F.count(F.lit(1)).alias("claims"), F.sum("billed_source").alias("billed_source"),
                                         F.sum("billed_in_fact").alias("billed_in_fact"))


def claims_fact_reconciliation(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Reconcile all claims; the rows go to ``path/claims`` and the totals per outcome to ``path/outcomes``."""
    path = path or run_folder(spark, "claims_reconciliation")
    tables = [read_table(spark, tables_dir, t)
              for t in ("claim_headers", "claim_lines", "members", "providers", "payment_adjustments")]
    reconcile_claims(*tables).write.mode("overwrite").parquet(os.path.join(path, "claims"))
    claims = spark.read.parquet(os.path.join(path, "claims"))
    outcome_totals(claims).coalesce(1).write.mode("overwrite").json(os.path.join(path, "outcomes"))
    return claims
