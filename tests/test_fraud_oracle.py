import pytest
from pyspark.sql import functions as F

from tessera.plans import fraud

JOBS = {
    "category_encoding": fraud.category_encoding,
    "transaction_features": fraud.transaction_features_job,
    "scoring_row_validation": fraud.scoring_row_validation,
    "fraud_class_balance": fraud.fraud_class_balance,
    "amount_histogram_by_class": fraud.amount_histogram_by_class,
    "fraud_rule_flags": fraud.fraud_rule_flags,
    "rule_flag_confusion": fraud.rule_flag_confusion,
    "rule_flag_classification_report": fraud.rule_flag_classification_report,
    "amount_score_auc": fraud.amount_score_auc,
    "amount_score_average_precision": fraud.amount_score_average_precision,
    "last_transactions_per_user": fraud.last_transactions_per_user,
    "recent_predictions": fraud.recent_predictions_job,
    "running_score_metrics": fraud.running_score_metrics_job,
    "transaction_velocity": fraud.transaction_velocity_job,
    "impossible_travel": fraud.impossible_travel_job,
}


def test_stratified_split_counts_and_stability(spark, sf001):
    a = fraud.stratified_split_job(spark, sf001)
    per = {(r["is_fraud"], r["split"]): r["count"] for r in a.groupBy("is_fraud", "split").count().collect()}
    for label in (False, True):
        n = per.get((label, "test"), 0) + per.get((label, "train"), 0)
        assert per.get((label, "test"), 0) == int(0.2 * n + 0.5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = fraud.stratified_split_job(spark, sf001)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
