"""Vendor ad feeds under a data contract, the curated campaign table and its KPIs.

Quality statistics of a feed are computed in one fused aggregation: a first
level per (vendor, campaign_id) does the map-side work and also yields the
duplicate counts, a second level per vendor folds those partials.  A hot
vendor therefore never lands whole in one task.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import cut_lineage, run_folder
from tessera.sources.feeds import (CONTRACT_COLUMNS, CONTRACT_TYPES, CURATED_SCHEMA, FEED_CONTRACT, feed_rows, read_csv,
                                   write_csv, write_quality_reports)
from tessera.sources.tables import read_table

AS_OF = "2024-07-01 00:00:00"
FRESHNESS_SLA_HOURS = 24.0

# Contract type names and the Spark type families that satisfy them.
_FAMILIES = {
    "string": (T.StringType, T.VarcharType, T.CharType),
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "float": (T.FloatType, T.DoubleType, T.DecimalType),
}


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def feed_statistics(rows: DataFrame) -> DataFrame:
    """Per vendor: rows, NULLs per contract column, range breaks, duplicates and validity counts."""
    present = [c for c in CONTRACT_COLUMNS if c in rows.columns]
    cid = F.col("campaign_id")
    spend = F.col("spend") if "spend" in rows.columns else F.lit(None).cast("double")
    imps = F.col("impressions") if "impressions" in rows.columns else F.lit(None).cast("bigint")
    clicks = F.col("clicks") if "clicks" in rows.columns else F.lit(None).cast("bigint")
    valid = cid.isNotNull() & F.coalesce(spend >= 0, F.lit(False)) & F.coalesce(imps > 0, F.lit(False))
    partial = rows.groupBy("vendor", "campaign_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[_count_if(F.col(c).isNull()).alias(f"null_{c}") for c in present],
        _count_if(spend < 0).alias("spend_negative"),
        _count_if(imps <= 0).alias("impressions_nonpositive"),
        _count_if(clicks > imps).alias("clicks_over_impressions"),
        _count_if(valid).alias("kept_rows"))
    sums = [F.sum(f"null_{c}").alias(f"null_{c}") for c in present]
    for c in CONTRACT_COLUMNS:
        if c not in present:
            sums.append(F.sum("n").alias(f"null_{c}"))
    return partial.groupBy("vendor").agg(
        F.sum("n").alias("total_rows"), *sums,
        F.sum("spend_negative").alias("spend_negative"),
        F.sum("impressions_nonpositive").alias("impressions_nonpositive"),
        F.sum("clicks_over_impressions").alias("clicks_over_impressions"),
        (F.sum("n") - F.count(F.lit(1))).alias("surplus_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_values"),
        F.sum("kept_rows").alias("kept_rows"),
        (F.sum("n") - F.sum("kept_rows")).alias("dropped_rows"))


def quality_report(stats: DataFrame) -> DataFrame:
    """PASS or FAIL per vendor with the list of columns holding NULLs and the range-rule counts."""
    null_cols = F.array_sort(F.array_compact(F.array(
        *[F.when(F.col(f"null_{c}") > 0, F.lit(c)) for c in CONTRACT_COLUMNS])))
    issues = (F.size(null_cols)
              + F.when(F.col("surplus_rows") > 0, 1).otherwise(0)
              + F.when(F.col("spend_negative") > 0, 1).otherwise(0)
              + F.when(F.col("impressions_nonpositive") > 0, 1).otherwise(0)
              + F.when(F.col("clicks_over_impressions") > 0, 1).otherwise(0)).cast("int")
    return stats.select(
        "vendor", F.col("total_rows").cast("bigint").alias("total_rows"), null_cols.alias("null_columns"),
        F.col("surplus_rows").cast("bigint").alias("duplicate_rows"),
        F.col("spend_negative").cast("bigint").alias("spend_negative"),
        F.col("impressions_nonpositive").cast("bigint").alias("impressions_nonpositive"),
        F.col("clicks_over_impressions").cast("bigint").alias("clicks_over_impressions"),
        issues.alias("issue_count"),
        F.when(issues == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"))


def null_profile(stats: DataFrame) -> DataFrame:
    """Long form: one row per vendor and contract column, zero counts included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null_{c}").cast("bigint").alias("null_count"))
                      for c in CONTRACT_COLUMNS])
    return stats.select("vendor", F.col("total_rows").cast("bigint").alias("total_rows"),
                        F.explode(pairs).alias("p")).select(
        "vendor", "p.column_name", "total_rows", "p.null_count")


def duplicate_keys(stats: DataFrame) -> DataFrame:
    return stats.select("vendor", F.col("surplus_rows").cast("bigint").alias("surplus_rows"),
                        F.col("repeated_values").cast("bigint").alias("repeated_values"))


def _family_matches(dtype: T.DataType, contract_type: str) -> bool:
    families = _FAMILIES.get(contract_type)
    return True if families is None else isinstance(dtype, families)


def contract_columns(rows: DataFrame, contract: list[tuple[str, str, bool]] = FEED_CONTRACT) -> DataFrame:
    """Missing, extra and mistyped columns per vendor, judged on delivered (non-NULL) values.

    ``contract`` lists (name, type, required) of the columns that a feed promises.
    """
    fields = {f.name: f.dataType for f in rows.schema.fields}
    names = [name for name, _, _ in contract]
    present = [c for c in names if c in fields]
    per_vendor = rows.groupBy("vendor").agg(*[F.count(c).alias(f"has_{c}") for c in present])
    delivered = {c: (F.col(f"has_{c}") > 0) if c in present else F.lit(False) for c in names}
    extras = [c for c in fields if c not in names and c not in ("vendor", "source_file")]
    mismatch = [F.when(delivered[name] & F.lit(not _family_matches(fields[name], kind)), F.lit(name))
                for name, kind, _ in contract if name in present]
    return per_vendor.select(
        "vendor",
        F.array_compact(F.array(*[F.when(~delivered[c], F.lit(c)) for c in names])).alias("missing_columns"),
        F.array(*[F.lit(c) for c in extras]).cast("array<string>").alias("extra_columns"),
        (F.array_compact(F.array(*mismatch)) if mismatch else F.array().cast("array<string>")).alias("type_mismatches"))


# What the common feed contract demands beyond its columns: fields without NULL, and least values.
FEED_RULES = [("not_null", "campaign_id", None), ("not_null", "impressions", None), ("not_null", "spend", None),
              ("min_value", "spend", 0)]


def enforce_contract_rules(raw: DataFrame, as_of: str = AS_OF, sla_hours: float = FRESHNESS_SLA_HOURS,
                           rules: list[tuple[str, str, float | None]] = FEED_RULES) -> DataFrame:
    """Rows per vendor that break each of a contract's rules, and freshness from the date in each feed's file name.

    A rule is (kind, field, value) with the kind ``not_null`` or ``min_value``,
    which NULLs do not break.
    """
    feed_ts = F.try_to_timestamp(F.regexp_extract(F.col("source_file"), r"(\d{4}-\d{2}-\d{2})", 1),
                                 F.lit("yyyy-MM-dd"))
    rows = feed_rows(raw.withColumn("feed_ts", feed_ts), keep=["feed_ts"])
    broken = {f"{kind}:{field}": F.col(field).isNull() if kind == "not_null" else F.col(field) < value
              for kind, field, value in rules}
    agg = rows.groupBy("vendor").agg(*[F.count_if(condition).alias(name) for name, condition in broken.items()],
                                     F.max("feed_ts").alias("newest"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("newest"))) / F.lit(3.6e9)

    def rule(name, observed, passed):
        return F.struct(F.lit(name).alias("rule"), observed.cast("double").alias("observed"),
                        F.coalesce(passed, F.lit(False)).alias("passed"))
    return agg.select("vendor", F.explode(F.array(
        *[rule(name, F.col(name), F.col(name) == 0) for name in broken], rule("freshness", age, age <= sla_hours)))
        .alias("r")).select("vendor", "r.*")


def conform_to_contract(rows: DataFrame, contract: list[tuple[str, str, bool]] = FEED_CONTRACT) -> DataFrame:
    """``vendor`` then the columns of ``contract`` (name, type, required) in its order; absent ones become NULL."""
    return rows.select("vendor", *[F.col(name) if name in rows.columns else F.lit(None).cast(CONTRACT_TYPES[kind]).alias(name)
                                   for name, kind, _ in contract])


def filter_valid_campaigns(rows: DataFrame) -> DataFrame:
    """Rows with a campaign id, spend >= 0 and impressions > 0; NULL fails each rule."""
    return rows.filter(F.col("campaign_id").isNotNull()
                       & F.coalesce(F.col("spend") >= 0, F.lit(False))
                       & F.coalesce(F.col("impressions") > 0, F.lit(False)))


def curated_rows(raw: DataFrame) -> DataFrame:
    return filter_valid_campaigns(conform_to_contract(feed_rows(raw)))


def unify_feeds(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; columns a feed lacks become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def vendor_summary(curated: DataFrame) -> DataFrame:
    return (curated.groupBy("vendor").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in
          (("impressions", "bigint"), ("clicks", "bigint"), ("spend", "double"), ("conversions", "bigint"))])
        .orderBy(F.col("spend").desc(), F.col("vendor").asc()))


def vendor_performance(curated: DataFrame) -> DataFrame:
    """Means of per-row ratios (not ratios of sums); zero-click rows leave the conversion mean."""
    return curated.groupBy("vendor").agg(
        F.avg(F.try_divide(F.col("clicks"), F.col("impressions"))).alias("ctr"),
        F.avg(F.when(F.col("clicks") > 0, F.try_divide(F.col("conversions"), F.col("clicks")))).alias("conversion_rate"),
        F.avg("spend").alias("avg_spend"))


def top_products(curated: DataFrame, k: int = 5) -> DataFrame:
    sums = (curated.filter(F.col("product").isNotNull()).groupBy("vendor", "product")
            .agg(F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("conversions")))
    top = sums.orderBy(F.col("conversions").desc(), "vendor", "product").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("conversions").desc(), "vendor", "product"))
                      .cast("int").alias("rank"), "vendor", "product", "conversions")


def curated_quality_summary(curated: DataFrame) -> DataFrame:
    cols = curated.columns
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    row_nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    agg = curated.agg(F.count(F.lit(1)).alias("_rows"), *nulls,
                      F.count_if(row_nulls == 0).alias("_complete"))
    null_cells = sum((F.col(c) for c in cols), F.lit(0))
    return agg.select(
        F.col("_rows").cast("bigint").alias("total_rows"),
        sum((F.when(F.col(c) > 0, 1).otherwise(0) for c in cols), F.lit(0)).cast("int").alias("columns_with_nulls"),
        null_cells.cast("bigint").alias("null_cells"),
        (F.col("_rows") - null_cells).cast("bigint").alias("valid_rows"),
        F.col("_complete").cast("bigint").alias("complete_rows"))


def top_campaign_rows(metrics: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("revenue").desc(), F.col("date").asc(), F.col("platform").asc(),
             F.col("campaign_name").asc_nulls_last()]
    top = metrics.filter(F.col("revenue").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "date", "platform", "campaign_name", "revenue")


def revenue_by_campaign(metrics: DataFrame) -> DataFrame:
    return (metrics.filter(F.col("campaign_name").isNotNull()).groupBy("campaign_name")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))


# ---------------------------------------------------------------- read-only SQL over the metrics table

# Functions that run any method of a Java class; refused wherever their names stand.
UNSAFE_FUNCTIONS = re.compile("reflect|java_method", re.IGNORECASE)


def run_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run analyst SQL over ``tables``, which are registered as views; raises ValueError for anything but reading them.

    The text runs as a subquery, which Spark's grammar allows for queries only.
    The files that it would read must be those of the tables.
    """
    if UNSAFE_FUNCTIONS.search(sql):
        raise ValueError("functions that run Java methods are not allowed")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    allowed = {file for df in tables.values() for file in df.inputFiles()}
    setting = "spark.sql.runSQLOnFiles"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = spark.sql(f"SELECT * FROM (\n{sql}\n)")
        others = set(found.inputFiles()) - allowed
    except AnalysisException as error:
        raise ValueError(f"not a query over {', '.join(tables)}: {error}") from error
    finally:
        spark.conf.set(setting, before)
    if others:
        raise ValueError(f"the query reads more than {', '.join(tables)}")
    return found


# ---------------------------------------------------------------- jobs over a tables folder

CONSOLE_SQL = """
SELECT platform,
       count(*) AS metric_rows,
       sum(impressions) AS impressions,
       sum(clicks) AS clicks,
       round(sum(spend), 2) AS spend,
       round(sum(revenue), 2) AS revenue,
       round(try_divide(sum(revenue), sum(spend)), 4) AS return_on_spend
FROM campaign_metrics
GROUP BY platform
ORDER BY revenue DESC, platform
"""


def _feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_feed_rows")


def curate_feeds(raw: DataFrame, out_dir: str) -> dict:
    """Report quality, conform, drop invalid rows and publish the curated CSV table.

    Writes ``dq_reports`` (per vendor and combined JSON), ``row_counts`` (kept
    and dropped rows per vendor, JSON) and ``curated`` (CSV with a header)
    below ``out_dir``.  Nothing is published when no feed has rows.
    """
    # One row per vendor, read by the summary and both reports: computed from the feeds once.
    stats = cut_lineage(feed_statistics(feed_rows(raw)))
    summary = stats.select("vendor", "total_rows", "kept_rows", "dropped_rows").collect()
    spark = raw.sparkSession
    small = spark.createDataFrame(summary, "vendor string, total_rows bigint, kept_rows bigint, dropped_rows bigint")
    write_quality_reports(quality_report(stats), os.path.join(out_dir, "dq_reports"))
    small.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "row_counts"))
    published = False
    if sum(r["total_rows"] for r in summary) > 0:
        published = write_csv(curated_rows(raw), os.path.join(out_dir, "curated"))
    return {"published": published,
            "counts": {r["vendor"]: (int(r["kept_rows"]), int(r["dropped_rows"])) for r in summary}}


def vendor_feed_curation(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "vendor_feeds")
    curate_feeds(_feeds(spark, tables_dir), out)
    return read_csv(spark, os.path.join(out, "curated"), CURATED_SCHEMA)


def vendor_feed_quality_report(spark: SparkSession, tables_dir: str, reports_path: str | None = None) -> DataFrame:
    """Check every vendor's feed; JSON reports, one per vendor and a combined one, go to ``reports_path``."""
    report = cut_lineage(quality_report(feed_statistics(feed_rows(_feeds(spark, tables_dir)))))
    write_quality_reports(report, reports_path or run_folder(spark, "feed_quality"))
    return report


def feed_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(feed_statistics(feed_rows(_feeds(spark, tables_dir))))


def feed_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_keys(feed_statistics(feed_rows(_feeds(spark, tables_dir))))


def feed_contract_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = _feeds(spark, tables_dir)
    return contract_columns(feed_rows(feeds, keep=[c for c in feeds.columns if c not in CONTRACT_COLUMNS]))


def contract_rule_enforcement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enforce_contract_rules(_feeds(spark, tables_dir))


def vendor_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_summary(curated_rows(_feeds(spark, tables_dir)))


def vendor_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_performance(curated_rows(_feeds(spark, tables_dir)))


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(curated_rows(_feeds(spark, tables_dir)))


def curated_quality_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated_quality_summary(curated_rows(_feeds(spark, tables_dir)))


def top_campaign_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_campaign_rows(read_table(spark, tables_dir, "campaign_metrics"))


def revenue_by_campaign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_campaign(read_table(spark, tables_dir, "campaign_metrics"))


def metrics_sql_console(spark: SparkSession, tables_dir: str, sql: str = CONSOLE_SQL) -> DataFrame:
    return run_query(spark, sql, {"campaign_metrics": read_table(spark, tables_dir, "campaign_metrics")})
