"""What jobs leave in storage: upserts that survive trouble, curated text, reports, rejects and histories."""

import os
from datetime import date

import pytest
from pyspark.sql import DataFrame
from tessera.plans import campaigns, quality
from tessera.sources.feeds import CURATED_SCHEMA, read_csv, read_json_feeds, vendor_of, write_csv


def table(spark, rows):
    return spark.createDataFrame(rows, "k int, v string, part string")


def stored(spark, path):
    return sorted((r.k, r.v, r.part) for r in spark.read.parquet(path).collect())


def test_curated_text_survives_the_csv_round_trip(spark, tmp_path):
    values = [" c1 ", "", None, 'say "hi"', "back\\slash", "ends with \\", "two\nlines", "a,b", "\ttab\t", '"', "line\r\nbreak", "NULL"]
    rows = [("V", v, v, i, None, 0.5, None) for i, v in enumerate(values)]
    assert write_csv(spark.createDataFrame(rows, CURATED_SCHEMA), str(tmp_path / "c"))
    assert sorted((tuple(r) for r in read_csv(spark, str(tmp_path / "c")).collect()), key=lambda r: r[3]) == rows


def test_feeds_are_held_against_their_own_contracts(spark, tmp_path):
    (tmp_path / "one_ads_sample.json").write_text('[{"id": "a", "cost": "12"}, {"id": "b", "cost": "13", "note": "n"}]')
    (tmp_path / "two_ads_sample.json").write_text('[{"campaign": 5, "views": 7}]')
    found = {}
    for name, contract in (("one", [("id", "string", True), ("cost", "float", True), ("day", "string", False)]),
                           ("two", [("campaign", "string", True), ("views", "integer", True)])):
        feed = read_json_feeds(spark, str(tmp_path), f"{name}_ads_sample.json", schema=None)
        row = campaigns.contract_columns(feed.withColumn("vendor", vendor_of(feed.source_file)), contract).first()
        found[row.vendor] = (row.missing_columns, row.extra_columns, row.type_mismatches)
    assert found == {"One": (["day"], ["note"], ["cost"]), "Two": ([], [], ["campaign"])}


def test_console_takes_queries_only(spark):
    numbers = {"numbers": spark.range(3)}
    ask = lambda sql: campaigns.run_query(spark, sql, numbers).collect()
    assert ask("SELECT replace('a-b', '-', '+') AS c, 'insert; drop' AS d FROM numbers LIMIT 1") == [("a+b", "insert; drop")]
    assert ask("WITH t AS (SELECT max(id) AS m FROM numbers) SELECT m FROM t -- the largest") == [(2,)]
    for sql in ("WITH t AS (SELECT '/*' AS c) INSERT INTO target SELECT '*/' AS c", "DROP VIEW numbers", "SET a = 1", "SELECT 1; SELECT 2",
                "CREATE TABLE t AS SELECT 1", "FROM numbers INSERT INTO t SELECT id", "", "CACHE TABLE numbers"):
        with pytest.raises(ValueError):
            ask(sql)


def small_suite(spark, n):
    tables = {"orders": spark.createDataFrame([(i, i % 7, "new" if i else "odd") for i in range(n)], "id int, customer int, state string"),
              "customers": spark.createDataFrame([(i, "x" if i == 3 else "a") for i in range(6)], "id int, kind string")}
    suite = {"tables": [
        {"name": "orders", "checks": [
            {"type": "row_count_min", "value": 1, "tolerance_pct": 50}, {"type": "accepted_values", "column": "state", "values": ["new"]},
            {"type": "foreign_key", "column": "customer", "ref_table": "customers", "ref_column": "id"}, {"type": "no_such_check"}]},
        {"name": "customers", "checks": [{"type": "accepted_values", "column": "kind", "values": ["a"]}]}]}
    return tables, suite


def test_suite_compares_counts_and_sets_failing_rows_aside(spark, tmp_path):
    history = str(tmp_path / "history")
    for day, n in ((1, 70), (2, 70), (3, 700)):
        tables, suite = small_suite(spark, n)
        out = str(tmp_path / f"run{day}")
        results = quality.run_quality_suite(spark, tables, suite, out, f"2024-07-0{day} 00:00:00", date(2024, 7, day), history_path=history)
        assert {r.check_name: r.passed for r in results.collect()}["unknown:no_such_check"] is False
        assert [r.passed for r in spark.read.parquet(f"{out}/baselines").collect()] == [day < 3]
    errors = spark.read.parquet(f"{tmp_path}/run1/orders_errors").groupBy("check").count().collect()
    assert {r.check: r["count"] for r in errors} == {"accepted_values:state": 1, "foreign_key:customer": 10}
    assert spark.read.parquet(f"{tmp_path}/run1/customers_errors").count() == 1
    with pytest.raises(RuntimeError):
        quality.run_quality_suite(spark, tables, suite, str(tmp_path / "strict"), fail_on_error=True)
    assert isinstance(spark.read.parquet(f"{tmp_path}/strict/results"), DataFrame)
