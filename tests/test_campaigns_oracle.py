import pytest

from tessera.plans import campaigns

JOBS = {
    "vendor_feed_curation": campaigns.vendor_feed_curation,
    "vendor_feed_quality_report": campaigns.vendor_feed_quality_report,
    "feed_null_profile": campaigns.feed_null_profile,
    "feed_duplicate_keys": campaigns.feed_duplicate_keys,
    "feed_contract_columns": campaigns.feed_contract_columns,
    "contract_rule_enforcement": campaigns.contract_rule_enforcement,
    "vendor_summary": campaigns.vendor_summary_job,
    "vendor_performance": campaigns.vendor_performance_job,
    "top_products": campaigns.top_products_job,
    "curated_quality_summary": campaigns.curated_quality_summary_job,
    "top_campaign_rows": campaigns.top_campaign_rows_job,
    "revenue_by_campaign": campaigns.revenue_by_campaign_job,
}


def test_feed_reader_takes_matching_files_and_tolerates_missing_folders(spark, tmp_path):
    import json

    from tessera.sources.feeds import read_csv, read_json_feeds
    # Made-up vendor feed and an unrelated file in the same folder.
    (tmp_path / "acme_ads_sample.json").write_text(json.dumps(
        [{"campaign_id": "c1", "product": "p", "impressions": 10, "clicks": 1, "spend": 2.0, "conversions": 0}]))
    (tmp_path / "notes.json").write_text(json.dumps([{"campaign_id": "x"}]))
    rows = read_json_feeds(spark, str(tmp_path)).collect()
    assert [(r["source_file"], r["campaign_id"]) for r in rows] == [("acme_ads_sample.json", "c1")]
    assert read_json_feeds(spark, str(tmp_path / "missing")).count() == 0
    assert read_csv(spark, str(tmp_path / "missing")).count() == 0
