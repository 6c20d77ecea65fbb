"""Feeds followed batch by batch, merged stores, and activity answered from daily sketches."""

import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import activity


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_ranges_from_daily_summaries_are_near_the_exact_figures(spark, sf001, odd_dir, size):
    folder = sf001 if size == "sf0.01" else odd_dir
    tx = spark.read.parquet(f"{folder}/card_transactions.parquet").select("user_id", "amount", F.to_date("timestamp").alias("day")).toPandas()
    found = activity.card_activity_by_range(spark, folder).collect()
    assert len(found) == 21
    for r in found:
        rows = tx[(tx.day >= r.first_day) & (tx.day <= r.last_day)]
        assert r.transactions == len(rows)
        assert abs(r.active_users - rows.user_id.nunique()) <= max(1, 0.05 * rows.user_id.nunique())
        amounts = rows.amount.dropna().to_numpy()
        for p, value in ((0.5, r.amount_p50), (0.95, r.amount_p95), (0.99, r.amount_p99)):
            assert np.mean(amounts < value) <= p + 0.01 and np.mean(amounts <= value) >= p - 0.01


def test_a_corrected_day_replaces_its_own_summary(spark, tmp_path):
    path = str(tmp_path / "days")

    def tx(*rows):
        return spark.createDataFrame([(u, a, datetime(2024, 1, d)) for u, a, d in rows], "user_id string, amount double, timestamp timestamp")

    def ask(first, last):
        ranges = spark.createDataFrame([(date(2024, 1, first), date(2024, 1, last))], "first_day date, last_day date")
        return tuple(activity.activity_in_ranges(spark.read.schema(activity.SUMMARY_SCHEMA).parquet(path), ranges).first())[2:5]

    activity.store_summaries(tx(("a", 1.0, 1), ("a", 2.0, 2), ("b", None, 3)), path)
    assert ask(1, 3) == (3, 2, 1.0) and ask(3, 3) == (1, 1, None) and ask(8, 9) == (0, 0, None)
    activity.store_summaries(tx(("c", 9.0, 2), ("c", 9.0, 1)), path, [date(2024, 1, 2), date(2024, 1, 3)])
    assert ask(1, 3) == (2, 2, 1.0) and ask(2, 2) == (1, 1, 9.0) and ask(3, 3) == (0, 0, None)
