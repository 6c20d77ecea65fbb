import pytest

from tessera.plans import quality

JOBS = ["row_count_check", "not_null_check", "unique_check", "accepted_values_check", "foreign_key_check",
        "freshness_check", "partition_coverage_check", "between_check", "compound_unique_check",
        "quality_quarantine", "row_count_baseline_check", "daily_quality_backfill", "schema_drift_check",
        "quality_suite_run"]


def test_schema_drift_lists_extra_and_missing_columns(spark, sf001):
    rows = {r["table_name"]: r for r in quality.schema_drift_check(spark, sf001).collect()}
    assert rows["claim_headers"]["passed"]
    assert rows["card_transactions"]["extra"] == ["arrival_seq"]
    assert rows["warehouse_load"]["extra"] == ["end_time"] and not rows["warehouse_load"]["missing"]
    assert rows["query_log"]["passed"]


def test_suite_reports_every_check_and_a_verdict(spark, sf001):
    out = quality.quality_suite_run(spark, sf001)
    rows = {(r["table_name"], r["check_name"]): r for r in out.collect()}
    assert ("claim_headers", "schema_drift") in rows
    assert ("claim_lines", "between:billed_amount") in rows
    failed = sum(1 for k, r in rows.items() if k[0] != "*" and not r["passed"])
    assert rows[("*", "suite")]["observed"] == failed
    assert len(rows) == 1 + 1 + 7 + 3 + 2 + 2
