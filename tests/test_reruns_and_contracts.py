"""Reruns with corrected input, feeds loaded under their contracts, the layered models and the console's limits."""

import json
from datetime import date

import pytest

from tessera.plans import campaigns, quality, returns
from tessera.plans.contracts import load_vendor_feeds


def test_quarantine_forgets_rows_that_were_corrected(spark, tmp_path):
    rows = lambda *states: spark.createDataFrame([(i, s) for i, s in enumerate(states)], "id int, state string")
    checks = [{"type": "accepted_values", "column": "state", "values": ["new"]}]
    path = str(tmp_path / "errors")
    for run, table, failing in (("a b/1", rows("new", "odd"), 1), ("2", rows("odd", "odd"), 2), ("a b/1", rows("new", "new"), 0)):
        assert quality.quarantine(quality.failing_rows("t", checks, {"t": table}), path, run).count() == failing
    assert {r.run_id for r in spark.read.parquet(path).collect()} == {"2"}


def test_months_that_left_the_source_leave_the_published_returns(spark, tmp_path):
    path = str(tmp_path / "roi")

    def publish(*days, first=None):
        rows = [(date(2024, *day), "p", "c", 10, 1, 2.0, 1, 4.0) for day in days]
        metrics = spark.createDataFrame(rows, "date date, platform string, campaign_name string, impressions long, clicks long, "
                                              "spend double, conversions long, revenue double")
        returns.publish_campaign_roi(metrics, path, first)
        return {r.month.month: r.spend for r in spark.read.schema(returns.ROI_SCHEMA).parquet(path).collect()}

    assert publish((1, 5), (2, 5), (3, 5)) == {1: 2, 2: 2, 3: 2}
    assert publish((1, 5), (3, 5), (3, 6)) == {1: 2, 3: 4}
    assert publish((4, 5), first=date(2024, 3, 1)) == {1: 2, 4: 2}


def test_suite_runs_with_one_history_are_compared(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "run_quality_suite", lambda *args, history_path: seen.append(history_path))
    quality.quality_suite_run(spark, sf001, "kept/history")
    assert seen == ["kept/history"]


def test_feeds_are_loaded_under_their_own_contracts(spark, tmp_path):
    feeds = {"One": ['{"id":"a","cost":1.5}', '{"id":"b","cost":-1}', '{"id":"c"}', '{"cost":2}', '{"id":"d","cost":"text"}', "broken"],
             "Two": ['{"id":"a","views":3,"cost":9}', '{"id":"b"}'], "Three": ['{"id":"z"}']}
    field = lambda name, kind, required=False: {"name": name, "type": kind, "required": required}
    contracts = [{"vendor": "One", "fields": [field("id", "string", True), field("cost", "float")],
                  "rules": [{"rule": "min_value", "field": "cost", "value": 0}]},
                 {"vendor": "Two", "fields": [field("id", "string", True), field("views", "integer")]}]
    for vendor, lines in feeds.items():
        (tmp_path / "feeds" / f"vendor={vendor}").mkdir(parents=True)
        (tmp_path / "feeds" / f"vendor={vendor}" / "a.json").write_text("\n".join(lines))
    (tmp_path / "contracts").mkdir()
    for c in contracts:
        (tmp_path / "contracts" / f"{c['vendor']}.json").write_text(json.dumps(c))
    table = str(tmp_path / "table")
    found = load_vendor_feeds(spark, str(tmp_path / "feeds"), str(tmp_path / "contracts"), table)
    assert sorted((r.vendor, r.id, r.cost, r.views) for r in found.collect()) == [
        ("One", "a", 1.5, None), ("One", "c", None, None), ("One", "d", None, None), ("Two", "a", None, 3), ("Two", "b", None, None)]
    rejects = spark.read.parquet(f"{table}_rejects").collect()
    assert sorted((r.vendor, r.broken_rule) for r in rejects) == [("One", "min_value:cost"), ("One", "not_null:id"), ("One", "not_null:id")]
    assert {(r.vendor, r.accepted, r.rejected) for r in spark.read.json(f"{table}_loads").collect()} == {("One", 3, 3), ("Two", 2, 0)}


def test_console_reads_its_tables_and_nothing_else(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "known"))
    spark.range(5).write.parquet(str(tmp_path / "other"))
    spark.read.parquet(str(tmp_path / "other")).createOrReplaceTempView("other")
    tables = {"known": spark.read.parquet(str(tmp_path / "known"))}
    assert campaigns.run_query(spark, "SELECT replace(max(id), '2', 'two') AS m FROM known", tables).first().m == "two"
    for sql in ("SELECT reflect('java.lang.Math', 'abs', -1)", "SELECT `Java_Method`('java.lang.Math', 'abs', -1)", "SELECT * FROM other",
                f"SELECT * FROM parquet.`{tmp_path}/other`", f"SELECT * FROM parquet.`{tmp_path}/known`", "SELECT 1) UNION ALL SELECT * FROM (other"):
        with pytest.raises(ValueError):
            campaigns.run_query(spark, sql, tables)
