"""Quality jobs over the raw tables: single checks, quarantine, row-count baselines and the suite.

The suite is declared as data (tables, their expected schema and a list of
checks); every check runs, none stops the others, and one row per check plus
an overall verdict comes back.
"""

from __future__ import annotations

import os
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import quality as q
from tessera.operators.upsert import upsert_partitions
from tessera.session import cut_lineage, run_folder
from tessera.sources.tables import read_table, replace_partition

AS_OF = "2024-07-01 00:00:00"
AS_OF_DATE = date(2024, 7, 1)

RAW_TABLES = ["claim_headers", "claim_lines", "members", "providers", "payment_adjustments", "ad_feed_rows",
              "campaign_metrics", "card_transactions", "account_events", "query_log", "warehouse_load",
              "warehouse_metering"]

# Accepted codes per coded column, compared exactly.
CLAIM_STATUSES = ["PAID", "DENIED", "PENDING", "ADJUSTED"]
CLAIM_TYPES = ["PROFESSIONAL", "INSTITUTIONAL", "DENTAL", "PHARMACY"]
NETWORK_TIERS = ["TIER_1", "TIER_2", "TIER_3"]
CATEGORIES = ["grocery", "restaurant", "gas_station", "online_retail", "entertainment", "travel", "healthcare",
              "utilities"]
EVENT_TYPES = ["usage", "billing_charge", "support_ticket", "cancel_request", "plan_change", "login_admin"]
QUERY_STATUSES = ["SUCCESS", "FAIL", "INCIDENT"]

ACCEPTED = [
    ("claim_headers", "claim_status", CLAIM_STATUSES),
    ("claim_headers", "claim_type", CLAIM_TYPES),
    ("providers", "network_tier", NETWORK_TIERS),
    ("card_transactions", "category", CATEGORIES),
    ("account_events", "event_type", EVENT_TYPES),
    ("query_log", "execution_status", QUERY_STATUSES),
]

RELATIONS = [
    ("claim_headers", "member_id", "members", "member_natural_key"),
    ("claim_headers", "provider_id", "providers", "provider_natural_key"),
    ("claim_lines", "claim_number", "claim_headers", "claim_number"),
    ("payment_adjustments", "claim_number", "claim_headers", "claim_number"),
]

FRESHNESS = [("account_events", "event_time"), ("query_log", "start_time"), ("card_transactions", "timestamp"),
             ("warehouse_metering", "start_time")]

COVERAGE = [("claim_headers", "service_start_date"), ("campaign_metrics", "date"), ("account_events", "event_time"),
            ("query_log", "start_time")]

RANGES = [("claim_lines", "billed_amount", 0), ("claim_lines", "allowed_amount", 0), ("claim_lines", "paid_amount", 0),
          ("ad_feed_rows", "spend", 0)]

GRAINS = [("claim_lines", ["claim_number", "line_number"]), ("warehouse_metering", ["warehouse_name", "start_time"]),
          ("campaign_metrics", ["date", "campaign_name"])]


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


# The schemas the source systems declare for each raw table.
EXPECTED_SCHEMAS = {
    "claim_headers": "claim_number string, claim_type string, member_id string, provider_id string, "
                     "service_start_date date, service_end_date date, claim_status string, is_deleted boolean",
    "claim_lines": "claim_number string, line_number int, icd_code string, cpt_code string, "
                   "billed_amount decimal(18,4), allowed_amount decimal(18,4), paid_amount decimal(18,4), "
                   "is_deleted boolean, member_id string, provider_id string, service_start_date date, "
                   "service_end_date date",
    "card_transactions": "transaction_id string, user_id string, amount double, merchant string, category string, "
                         "timestamp timestamp_ntz, latitude double, longitude double, device_id string, "
                         "ip_address string, is_fraud boolean",
    "account_events": "event_time timestamp, account_id string, user_id string, event_type string, payload string",
    "query_log": "query_id string, user_name string, warehouse_name string, database_name string, schema_name string, "
                 "execution_time bigint, bytes_scanned bigint, rows_produced bigint, start_time timestamp, "
                 "query_text string, execution_status string",
    "warehouse_load": "warehouse_name string, start_time timestamp, avg_running double, avg_queued_load double, "
                      "avg_queued_provisioning double",
    "warehouse_metering": "warehouse_name string, start_time timestamp, credits_used decimal(18,6), "
                          "credits_used_compute decimal(18,6), credits_used_cloud_services decimal(18,6)",
}


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.union_all([q.row_count(_t(spark, tables_dir, t), t, 1) for t in RAW_TABLES])


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.union_all([q.null_counts(_t(spark, tables_dir, t), t) for t in RAW_TABLES])


def unique_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = []
    for t in RAW_TABLES:
        df = _t(spark, tables_dir, t)
        frames.append(q.unique(df, t, df.columns[0]))
        if t == "card_transactions":
            frames.append(q.unique(df, t, "arrival_seq"))
    return q.union_all(frames)


def accepted_values_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.union_all([q.accepted_values(_t(spark, tables_dir, t), t, c, v) for t, c, v in ACCEPTED])


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.union_all([q.foreign_key(_t(spark, tables_dir, t), t, c, _t(spark, tables_dir, rt), rt, rc)
                        for t, c, rt, rc in RELATIONS])


def freshness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.union_all([q.freshness(_t(spark, tables_dir, t), t, c, AS_OF, 24.0) for t, c in FRESHNESS])


def partition_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.union_all([q.partition_coverage(_t(spark, tables_dir, t), t, c, AS_OF_DATE, 7) for t, c in COVERAGE])


def schema_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.union_all([q.schema_drift_check(_t(spark, tables_dir, t), t, _schema(ddl))
                        for t, ddl in EXPECTED_SCHEMAS.items()])


def between_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.union_all([q.between(_t(spark, tables_dir, t), t, c, low) for t, c, low in RANGES])


def compound_unique_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.union_all([q.compound_unique(_t(spark, tables_dir, t), t, cols) for t, cols in GRAINS])


# ---------------------------------------------------------------- quarantine

# The checks of claim headers whose failing rows are set aside.
HEADER_CHECKS = [
    {"type": "accepted_values", "column": "claim_status", "values": CLAIM_STATUSES},
    {"type": "foreign_key", "column": "member_id", "ref_table": "members", "ref_column": "member_natural_key"}]

def failing_rows(table: str, checks: list[dict], tables: dict[str, DataFrame]) -> DataFrame | None:
    """Rows failing an accepted-values or foreign-key check, one row per failed check; None without such checks."""
    df, found = tables[table], []
    for check in checks:
        column = check.get("column")
        if check["type"] == "accepted_values":
            bad = df.filter(q.outside_values(column, check["values"]))
        elif check["type"] == "foreign_key":
            bad = q.orphans(df, column, tables[check["ref_table"]], check["ref_column"])
        else:
            continue
        found.append(bad.select(*df.columns, F.lit(f"{check['type']}:{column}").alias("check")))
    return reduce(DataFrame.unionByName, found) if found else None


def quarantine(failing: DataFrame, errors_path: str, run_id: str) -> DataFrame:
    """Write the failing rows to the errors table, replacing this run's partition; the source is untouched."""
    replace_partition(failing, errors_path, "run_id", run_id)
    tagged = failing.withColumn("run_id", F.lit(run_id))
    return failing.sparkSession.read.schema(tagged.schema).parquet(errors_path).filter(F.col("run_id") == run_id) \
        .select(*tagged.columns)


def quality_quarantine(spark: SparkSession, tables_dir: str, run_id: str = "2024-07-01") -> DataFrame:
    path = os.path.join(run_folder(spark, "quality"), "claim_headers_errors")
    tables = {name: _t(spark, tables_dir, name) for name in ("claim_headers", "members")}
    return quarantine(failing_rows("claim_headers", HEADER_CHECKS, tables), path, run_id)


def offending_values(errors: DataFrame, table: str, checks: list[dict]) -> DataFrame:
    """Rows set aside per column, check and distinct value that failed; NULL is one value."""
    tag = {f"{c['type']}:{c['column']}": c for c in checks}
    value = F.coalesce(*[F.when(F.col("check") == t, F.col(c["column"]).cast("string")) for t, c in tag.items()])
    return errors.groupBy("check", value.alias("bad_value")).agg(F.count(F.lit(1)).alias("failed_rows")).select(
        F.lit(table).alias("table_name"), F.substring_index("check", ":", -1).alias("column_name"),
        F.substring_index("check", ":", 1).alias("check_name"), "bad_value", "failed_rows")


def failed_rows_quarantine(spark: SparkSession, tables_dir: str, run_id: str = "2024-07-01",
                           path: str | None = None) -> DataFrame:
    """Set aside the failing rows of every table with accepted values or foreign keys; return the values at fault.

    Each source table has its own errors table ``<table>_errors`` below
    ``path``.  A rerun with the same ``run_id`` replaces its rows there.
    """
    path, checks = path or run_folder(spark, "quarantine"), {}
    for table, column, values in ACCEPTED:
        checks.setdefault(table, []).append({"type": "accepted_values", "column": column, "values": values})
    for table, column, parent, key in RELATIONS:
        checks.setdefault(table, []).append({"type": "foreign_key", "column": column, "ref_table": parent,
                                             "ref_column": key})
    tables = {name: _t(spark, tables_dir, name) for name in {*checks, *(parent for _, _, parent, _ in RELATIONS)}}
    return q.union_all([
        offending_values(quarantine(failing_rows(table, found, tables), os.path.join(path, f"{table}_errors"), run_id),
                         table, found) for table, found in checks.items()])


# ---------------------------------------------------------------- metric history and baselines

HISTORY_KEY = ["metric_date", "db", "schema", "table", "metric"]
HISTORY_SCHEMA = "metric_date date, db string, schema string, table string, metric string, value decimal(38,0)"


def record_metric(metrics: DataFrame, history_path: str) -> None:
    """Upsert (metric_date, db, schema, table, metric) -> value; a rerun replaces, never adds."""
    upsert_partitions(metrics.select(*HISTORY_KEY, F.col("value").cast("decimal(38,0)").alias("value")),
                      history_path, HISTORY_KEY, "metric_date")


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path).select(*HISTORY_KEY, "value")


def trailing_baseline(history: DataFrame, days: int = 7, tolerance: float = 50.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per history row: the exact median of the same metric's values dated ``days`` before through that day.

    ``keep`` names columns of the history to put in front.
    """
    w = (Window.partitionBy("db", "schema", "table", "metric").orderBy(F.unix_date(F.col("metric_date")))
         .rangeBetween(-days, 0))
    values = F.collect_list(F.col("value").cast("double")).over(w)
    med = q.median_of(values)
    cur = F.col("value").cast("double")
    return history.select(
        *keep, "metric_date", F.col("value").cast("bigint").alias("value"), F.size(values).cast("int").alias("history_values"),
        med.alias("median"),
        F.when(med.isNull() | (med == 0), F.lit(None).cast("double")).otherwise(q.pct_change(cur, med)).alias("pct_change"),
        q.baseline_passed(cur, med, tolerance).alias("passed"))


def _event_counts(events: DataFrame, days: list[date]) -> DataFrame:
    return q.counts_before(events, "event_time", days).select(
        "metric_date", F.lit("raw").alias("db"), F.lit("events").alias("schema"),
        F.lit("account_events").alias("table"), F.lit("row_count").alias("metric"), "value")


def daily_quality_backfill(spark: SparkSession, tables_dir: str, first: date = date(2024, 6, 1),
                           last: date = date(2024, 6, 30)) -> DataFrame:
    """Daily row counts of the event log through June, upserted into the history and checked against it."""
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    history_path = os.path.join(run_folder(spark, "metric_history"), "metric_history")
    record_metric(_event_counts(_t(spark, tables_dir, "account_events"), days), history_path)
    history = read_history(spark, history_path).filter(
        (F.col("table") == "account_events") & (F.col("metric") == "row_count"))
    return trailing_baseline(history).filter(F.col("metric_date").between(F.lit(first), F.lit(last)))


def row_count_baseline_check(spark: SparkSession, tables_dir: str, as_of_date: date = AS_OF_DATE,
                             tolerance: float = 50.0) -> DataFrame:
    """Today's event-log count against the median of the eight counts dated a week back through today."""
    days = [as_of_date - timedelta(days=i) for i in range(7, -1, -1)]
    counts = q.counts_before(_t(spark, tables_dir, "account_events"), "event_time", days)
    agg = counts.agg(F.max(F.when(F.col("metric_date") == F.lit(as_of_date), F.col("value"))).alias("current"),
                     F.collect_list(F.col("value").cast("double")).alias("values"))
    med = q.median_of(F.col("values"))
    cur = F.col("current").cast("double")
    return agg.select(F.col("current").cast("bigint").alias("current"), med.alias("median"),
                      F.when(med.isNull() | (med == 0), F.lit(None).cast("double"))
                      .otherwise(q.pct_change(cur, med)).alias("pct_change"),
                      q.baseline_passed(cur, med, tolerance).alias("passed"))


# Log tables of the nightly run, with their time columns.
NIGHTLY = [("account_events", "event_time"), ("card_transactions", "timestamp"), ("query_log", "start_time"),
           ("warehouse_metering", "start_time")]


def nightly_metrics(df: DataFrame, column: str, first: date, last: date, days: int = 7) -> DataFrame:
    """What a run at the end of each date from ``first`` to ``last`` sees: rows, newest time, days without a row.

    The table is folded to one row per day first; each day then counts for all
    runs after it.
    """
    end = _night(F.lit(last))
    daily = df.select(F.col(column).cast("timestamp").alias("at")).filter(F.col("at") < end).groupBy(
        F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("newest"))
    runs = df.sparkSession.createDataFrame([(first + timedelta(days=i),) for i in range((last - first).days + 1)],
                                           "run_date date")
    seen = daily.select("*", F.explode(F.sequence(F.greatest("day", F.lit(first)), F.lit(last))).alias("run_date"))
    folded = seen.groupBy("run_date").agg(
        F.sum("n").alias("row_count"), F.max("newest").alias("newest"),
        F.count_if(F.col("day") > F.date_sub("run_date", days)).alias("present"))
    age = (F.unix_micros(_night(F.col("run_date"))) - F.unix_micros("newest")) / F.lit(3.6e9)
    return runs.join(folded, "run_date", "left").select(
        "run_date", F.coalesce("row_count", F.lit(0)).alias("row_count"), age.alias("age_hours"),
        (F.lit(days) - F.coalesce("present", F.lit(0))).cast("int").alias("missing_days"))


def _night(day):
    """Midnight after a date."""
    return F.date_add(day, 1).cast("timestamp")


def nightly_log_quality(spark: SparkSession, tables_dir: str, first: date = date(2024, 6, 1),
                        last: date = date(2024, 6, 30), history_path: str | None = None) -> DataFrame:
    """The nightly checks of the log tables for each date: row count against its baseline, freshness, day coverage.

    Row counts are recorded in the metric history at ``history_path``, which
    outlives the run; repeating a night replaces its values.
    """
    history_path = history_path or os.path.join(run_folder(spark, "nightly_quality"), "metric_history")
    nights = cut_lineage(q.union_all([nightly_metrics(_t(spark, tables_dir, t), c, first, last).withColumn("table", F.lit(t))
                                      for t, c in NIGHTLY]))
    record_metric(nights.select(F.col("run_date").alias("metric_date"), F.lit("raw").alias("db"),
                                F.lit("logs").alias("schema"), "table", F.lit("row_count").alias("metric"),
                                F.col("row_count").alias("value")), history_path)
    history = read_history(spark, history_path).filter((F.col("schema") == "logs") & (F.col("metric") == "row_count"))
    baselines = trailing_baseline(history, keep=("table",)).select(
        "table", F.col("metric_date").alias("run_date"), F.col("median").alias("baseline"), F.col("passed").alias("steady"))
    fresh = F.coalesce(F.col("age_hours") <= 24, F.lit(False))
    return nights.join(baselines, ["table", "run_date"]).select(
        F.col("table").alias("table_name"), "run_date", "row_count", "baseline", "age_hours", "missing_days",
        ((F.col("row_count") >= 1) & F.col("steady") & fresh & (F.col("missing_days") == 0)).alias("passed"))


# ---------------------------------------------------------------- the suite

SUITE = {
    "tables": [
        {"name": "claim_headers", "database": "raw", "schema": "claims",
         "expect_schema": "claim_headers",
         "checks": [{"type": "row_count_min", "value": 1, "tolerance_pct": 50},
                    {"type": "not_null", "column": "claim_number"},
                    {"type": "not_null", "column": "member_id"},
                    {"type": "unique", "column": "claim_number"},
                    *HEADER_CHECKS,
                    {"type": "partition_coverage", "date_column": "service_start_date", "days": 7}]},
        {"name": "claim_lines", "database": "raw", "schema": "claims",
         "checks": [{"type": "not_null", "column": "claim_number"},
                    {"type": "foreign_key", "column": "claim_number", "ref_table": "claim_headers",
                     "ref_column": "claim_number"},
                    {"type": "between", "column": "billed_amount", "min": 0}]},
        {"name": "account_events", "database": "raw", "schema": "events",
         "checks": [{"type": "freshness", "column": "event_time", "max_age_hours": 24},
                    {"type": "accepted_values", "column": "event_type", "values": EVENT_TYPES}]},
        {"name": "query_log", "database": "raw", "schema": "audit",
         "checks": [{"type": "unique", "column": "query_id"},
                    {"type": "freshness", "column": "start_time", "max_age_hours": 24}]},
    ]
}

RESULT_SCHEMA = "table_name string, check_name string, observed double, passed boolean"


def _result(df: DataFrame, table: str, name: str, observed: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                     F.col(observed).cast("double").alias("observed"), F.col("passed"))


def _check(spark, tables: dict, table: str, check: dict, as_of: str, as_of_date: date) -> DataFrame:
    df = tables[table]
    kind = check["type"]
    if kind == "row_count_min":
        return _result(q.row_count(df, table, check["value"]), table, "row_count_min", "observed")
    if kind == "not_null":
        c = check["column"]
        r = q.null_counts(df, table, [c])
        return _result(r, table, f"not_null:{c}", "null_count")
    if kind == "unique":
        return _result(q.unique(df, table, check["column"]), table, f"unique:{check['column']}", "observed")
    if kind == "accepted_values":
        return _result(q.accepted_values(df, table, check["column"], check["values"]), table,
                       f"accepted_values:{check['column']}", "observed")
    if kind == "foreign_key":
        r = q.foreign_key(df, table, check["column"], tables[check["ref_table"]], check["ref_table"],
                          check["ref_column"])
        return _result(r, table, f"foreign_key:{check['column']}", "observed")
    if kind == "freshness":
        r = q.freshness(df, table, check["column"], as_of, check["max_age_hours"])
        return _result(r, table, f"freshness:{check['column']}", "age_hours")
    if kind == "partition_coverage":
        r = q.partition_coverage(df, table, check["date_column"], as_of_date, check["days"])
        return _result(r, table, f"partition_coverage:{check['date_column']}", "missing_days")
    if kind == "between":
        r = q.between(df, table, check["column"], check.get("min"), check.get("max"))
        return _result(r, table, f"between:{check['column']}", "observed")
    return spark.createDataFrame([(table, f"unknown:{kind}", None, False)], RESULT_SCHEMA)


def run_quality_suite(spark: SparkSession, tables: dict[str, DataFrame], suite: dict, out_dir: str,
                      as_of: str = AS_OF, as_of_date: date = AS_OF_DATE, run_id: str | None = None,
                      fail_on_error: bool = False, history_path: str | None = None) -> DataFrame:
    """Run every declared check and write the results; raise afterwards if any failed and asked to.

    Below ``out_dir`` stand the results, the rows that failed an accepted-values
    or foreign-key check (``<table>_errors``), and in ``baselines`` today's row
    counts against those of the last week.  Give every run the same
    ``history_path``; without one a run knows only its own counts.
    """
    frames = []
    run_id = run_id or as_of_date.isoformat()
    for spec in suite["tables"]:
        name = spec["name"]
        df = tables[name]
        if "expect_schema" in spec:
            missing, extra, retyped = q.schema_drift(df.schema, _schema(EXPECTED_SCHEMAS[spec["expect_schema"]]))
            drift = len(missing) + len(extra) + len(retyped)
            frames.append(spark.createDataFrame([(name, "schema_drift", float(drift), drift == 0)], RESULT_SCHEMA))
        scalar = [sc for sc in (q.scalar_check(df, c, as_of, as_of_date) for c in spec["checks"]) if sc]
        if scalar:
            frames.append(q.scalar_checks(df, name, scalar))
        for check in spec["checks"]:
            if q.scalar_check(df, check, as_of, as_of_date) is None:
                frames.append(_check(spark, tables, name, check, as_of, as_of_date))
        failing = failing_rows(name, spec["checks"], tables)
        if failing is not None:
            quarantine(failing, os.path.join(out_dir, f"{name}_errors"), run_id)
    results = q.union_all(frames)
    results.write.mode("overwrite").parquet(os.path.join(out_dir, "results_detail"))
    detail = spark.read.schema(RESULT_SCHEMA).parquet(os.path.join(out_dir, "results_detail"))
    # Today's row counts go into the metric history from the stored results, without another scan.
    counted = {spec["name"]: (spec.get("database", ""), spec.get("schema", "")) for spec in suite["tables"]
               if any(c["type"] == "row_count_min" for c in spec["checks"])}
    jumped = 0
    if counted:
        def place(i: int):
            pairs = [x for n, p in counted.items() for x in (F.lit(n), F.lit(p[i]))]
            return F.element_at(F.create_map(*pairs), F.col("table_name"))
        metrics = detail.filter(F.col("check_name") == "row_count_min").select(
            F.lit(as_of_date).alias("metric_date"), place(0).alias("db"), place(1).alias("schema"),
            F.col("table_name").alias("table"), F.lit("row_count").alias("metric"),
            F.col("observed").cast("bigint").alias("value"))
        history_path = history_path or os.path.join(out_dir, "metric_history")
        record_metric(metrics, history_path)
        history = read_history(spark, history_path).filter(F.col("metric") == "row_count")
        baselines = [trailing_baseline(history.filter(F.col("table") == spec["name"]), tolerance=c["tolerance_pct"], keep=("table",))
                     for spec in suite["tables"] for c in spec["checks"] if c.get("tolerance_pct") is not None]
        if baselines:
            reduce(DataFrame.unionByName, baselines).filter(F.col("metric_date") == F.lit(as_of_date)).write.mode(
                "overwrite").parquet(os.path.join(out_dir, "baselines"))
            jumped = spark.read.parquet(os.path.join(out_dir, "baselines")).filter(~F.col("passed")).count()
    verdict = detail.agg(F.count_if(~F.col("passed")).cast("double").alias("observed")).select(
        F.lit("*").alias("table_name"), F.lit("suite").alias("check_name"), "observed",
        (F.col("observed") == 0).alias("passed"))
    final = detail.unionByName(verdict)
    final.write.mode("overwrite").parquet(os.path.join(out_dir, "results"))
    stored = spark.read.schema(RESULT_SCHEMA).parquet(os.path.join(out_dir, "results"))
    if fail_on_error and (jumped or not stored.filter(~F.col("passed")).isEmpty()):
        raise RuntimeError("data-quality suite failed")
    return stored


def quality_suite_run(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """The declared suite over the raw tables; runs that share ``history_path`` are compared with each other's counts."""
    names = ["claim_headers", "claim_lines", "members", "providers", "account_events", "query_log"]
    tables = {n: _t(spark, tables_dir, n) for n in names}
    return run_quality_suite(spark, tables, SUITE, run_folder(spark, "quality_suite"), history_path=history_path)
