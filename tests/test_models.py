"""Model jobs: held-out quality floors, reload determinism and the scoring rules."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import campaigns, fraud


def test_fraud_model_meets_its_floor_and_reloads(spark, sf001):
    metrics = {r["metric"]: r["value"] for r in fraud.fraud_model_training(spark, sf001).collect()}
    assert set(metrics) == {"roc_auc", "average_precision", "accuracy", "precision_1", "recall_1", "f1_1",
                            "test_rows", "positives"}
    assert metrics["roc_auc"] >= 0.85
    tx = spark.read.parquet(f"{sf001}/card_transactions.parquet")
    a, _ = fraud.score_transactions(fraud.stored_fraud_model(spark, sf001), tx)
    b, _ = fraud.score_transactions(fraud.stored_fraud_model(spark, sf001), tx)
    assert a.exceptAll(b).count() == 0


def test_fraud_training_stores_no_tree_position_for_every_row(spark):
    assert not fraud.fraud_pipeline().getStages()[-1].getCacheNodeIds()


def test_feature_importance_table(spark, sf001):
    rows = fraud.fraud_feature_importance(spark, sf001).orderBy("rank").collect()
    assert len(rows) == 9
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert [r["rank"] for r in rows] == list(range(1, 10))
    assert all(r["importance"] >= 0 for r in rows)
    assert all(x["importance"] >= y["importance"] for x, y in zip(rows, rows[1:]))


def test_batch_scoring_rows_and_rule(spark, sf001):
    scored = fraud.fraud_batch_scoring(spark, sf001)
    tx = spark.read.parquet(f"{sf001}/card_transactions.parquet")
    _, rejected = fraud.split_scorable(tx, fraud.stored_fraud_model(spark, sf001).codes)
    assert scored.count() + rejected.count() == tx.count()
    assert scored.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0
    assert scored.filter(F.col("is_fraud_predicted") != (F.col("fraud_probability") > 0.5)).count() == 0


@pytest.mark.parametrize("sql", ["DELETE FROM campaign_metrics", "SELECT 1; DROP TABLE campaign_metrics",
                                 "INSERT INTO campaign_metrics SELECT * FROM campaign_metrics", "SET x = 1"])
def test_console_refuses_writes_and_commands(spark, sf001, sql):
    with pytest.raises(ValueError):
        campaigns.metrics_sql_console(spark, sf001, sql)


def test_console_runs_a_query(spark, sf001):
    got = campaigns.metrics_sql_console(
        spark, sf001, "SELECT platform, count(*) AS n FROM campaign_metrics GROUP BY platform -- per platform")
    total = sum(r["n"] for r in got.collect())
    assert total == spark.read.parquet(f"{sf001}/campaign_metrics.parquet").count()
