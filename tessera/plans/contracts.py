"""Vendor feeds against each vendor's own contract, judged on the JSON records as they were delivered."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.plans.campaigns import conform_to_contract, unify_feeds
from tessera.session import cut_lineage
from tessera.sources.feeds import CURATED_SCHEMA, contract_schema, read_json_feeds, write_quality_reports

log = logging.getLogger(__name__)

CONTRACT_SCHEMA = ("vendor string, fields array<struct<name: string, type: string, required: boolean>>, "
                   "rules array<struct<rule: string, field: string, value: double>>")
# JSON types that satisfy a declared type; a float takes any number.
INTEGRAL = "^(TINYINT|SMALLINT|INT|BIGINT)$"
FITS = {"string": "^STRING$", "integer": INTEGRAL, "float": r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$",
        "boolean": "^BOOLEAN$"}


def read_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per vendor: its name, the declared fields with type and required flag, and its rules.

    The rule ``not_null`` requires a field, ``min_value`` sets its least value.
    """
    return spark.read.schema(CONTRACT_SCHEMA).option("multiLine", True).json(folder).select("vendor", "fields", "rules")


def read_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """``vendor`` and ``record``: JSON Lines as text, from a folder ``vendor=<name>`` for each vendor.

    Records stay text, so no schema drops extra fields or mistyped values.
    """
    return spark.read.schema("value string, vendor string").text(folder).select("vendor", F.col("value").alias("record"))


def delivered_fields(records: DataFrame) -> DataFrame:
    """Non-null values per vendor, field and JSON type; one row with a NULL field counts the vendor's records."""
    parsed = records.select("vendor", F.try_parse_json("record").alias("_record"))
    fields = parsed.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("_record").outer())).select(
        "vendor", F.col("key").alias("field"), F.schema_of_variant("value").alias("kind")).filter("kind != 'VOID'")
    counted = parsed.select("vendor", F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("kind"))
    return fields.unionByName(counted).groupBy("vendor", "field", "kind").agg(F.count(F.lit(1)).alias("n"))


def audit_feeds(records: DataFrame, contracts: DataFrame) -> DataFrame:
    """One finding per vendor and field that its contract declares or its records hold.

    Vendors without a contract are skipped with a warning.
    """
    counts = cut_lineage(delivered_fields(records))
    totals = counts.filter(F.col("field").isNull()).select("vendor", F.col("n").alias("records"))
    for row in totals.join(contracts, "vendor", "left_anti").collect():
        log.warning("no contract for vendor %s: %d records not checked", row["vendor"], row["records"])
    declared = contracts.select("vendor", F.inline("fields")).withColumnRenamed("name", "field")
    fits = F.coalesce(*[F.when(F.col("type") == kind, F.col("kind").rlike(pattern)) for kind, pattern in FITS.items()],
                      F.lit(True))
    found = counts.filter(F.col("field").isNotNull()).join(declared, ["vendor", "field"], "full").groupBy(
        "vendor", "field", "type", "required").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("present"), F.coalesce(F.sum(F.when(~fits, F.col("n"))), F.lit(0)).alias("mistyped"))
    known = found.join(totals, "vendor").join(contracts.select("vendor"), "vendor", "left_semi")
    absent = F.col("records") - F.col("present")
    finding = (F.when(F.col("type").isNull(), "extra").when(F.col("present") == 0, "missing")
               .when(F.col("mistyped") > 0, "mistyped").when(F.col("required") & (absent > 0), "required").otherwise("ok"))
    return known.select("vendor", "field", "records", absent.alias("absent"), "mistyped", finding.alias("finding"))


def audit_vendor_contracts(spark: SparkSession, feeds: str, contracts: str, reports: str) -> DataFrame:
    """Check the feeds in a folder against the contracts in another; JSON reports per vendor and a combined one are written."""
    report = cut_lineage(audit_feeds(read_feed_records(spark, feeds), read_contracts(spark, contracts)))
    write_quality_reports(report, reports)
    return report


def broken_rule(contract: Row) -> Column:
    """The first of a contract's demands that a record breaks, as ``kind:field``; NULL if it keeps them all."""
    required = [f.name for f in contract.fields if f.required] + [
        r.field for r in contract.rules or [] if r.rule == "not_null"]
    least = [F.when(F.col(r.field) < r.value, F.lit(f"min_value:{r.field}")) for r in contract.rules or [] if r.rule == "min_value"]
    return F.coalesce(*[F.when(F.col(name).isNull(), F.lit(f"not_null:{name}")) for name in dict.fromkeys(required)], *least,
                      F.lit(None).cast("string"))


def load_vendor_feeds(spark: SparkSession, feeds: str, contracts: str, table: str) -> DataFrame:
    """Read each vendor's JSON Lines under its own contract and write the accepted records as one table.

    ``feeds`` holds a folder ``vendor=<name>`` per vendor.  Feeds without a
    contract are not read.  Fields that a contract does not declare are left out,
    and columns that a vendor lacks are NULL.  Rejected records go to
    ``<table>_rejects`` with the rule they break, and ``<table>_loads`` reports
    how many of each vendor's records were accepted and rejected.
    """
    delivered = []
    for contract in read_contracts(spark, contracts).collect():
        declared = [(f.name, f.type, f.required) for f in contract.fields]
        feed = read_json_feeds(spark, os.path.join(feeds, f"vendor={contract.vendor}"), "*", False, contract_schema(declared))
        rows = conform_to_contract(feed.withColumn("vendor", F.lit(contract.vendor)), declared)
        delivered.append(rows.withColumn("broken_rule", broken_rule(contract)))
    records = cut_lineage(unify_feeds([spark.createDataFrame([], CURATED_SCHEMA).withColumn(
        "broken_rule", F.lit(None).cast("string")), *delivered]))
    accepted = records.where("broken_rule is null").drop("broken_rule")
    accepted.write.mode("overwrite").parquet(table)
    records.where("broken_rule is not null").write.mode("overwrite").parquet(f"{table}_rejects")
    records.groupBy("vendor").agg(F.count_if(F.col("broken_rule").isNull()).alias("accepted"),
                                  F.count("broken_rule").alias("rejected")).coalesce(1).write.mode("overwrite").json(f"{table}_loads")
    return spark.read.schema(accepted.schema).parquet(table)
