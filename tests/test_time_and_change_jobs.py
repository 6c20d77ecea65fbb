"""Joins on time, comparison of versions and the jobs built on them, against SQL and plain loops."""

import json
import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tessera.operators.timejoins import join_latest, join_overlapping, join_within
from tessera.plans import  fraud


def test_rows_within_a_span(spark):
    rng = random.Random(1)
    rows = [[(i, rng.choice(["a", "b", None]), rng.choice([None, rng.randrange(-60, 60)])) for i in range(150)] for _ in range(2)]
    left, right = (spark.createDataFrame(r, "id int, k string, t long") for r in rows)
    got = sorted((r.left.id, r.right.id) for r in join_within(left, right, "k", "t", 10).collect())
    assert got == sorted((a, b) for a, k, t in rows[0] for b, m, u in rows[1]
                         if k and k == m and t is not None and u is not None and abs(t - u) <= 10)


def test_latest_row_before_each_row(spark):
    rng, start = random.Random(2), datetime(2024, 1, 1)
    times = lambda n: [start + timedelta(hours=rng.randrange(400)) for _ in range(n)]
    left = [(i, rng.choice(["a", "b", "c", None]), t) for i, t in enumerate([*times(200), None])]
    right = sorted({(k, t, i % 7 or None) for i, (k, t) in enumerate((rng.choice(["a", "b", None]), t) for t in times(40))}, key=str)
    right = list({(k, t): (k, t, v) for k, t, v in right}.values())
    found = join_latest(spark.createDataFrame(left, "id int, k string, t timestamp"),
                        spark.createDataFrame(right, "k string, t timestamp, v int"), "k", "t").collect()
    assert len(found) == len(left)
    for r in found:
        earlier = [x for x in right if r.k and r.t and x[0] == r.k and x[1] <= r.t]
        assert (tuple(r.latest) if r.latest else None) == max(earlier, key=lambda x: x[1], default=None)


def test_overlapping_periods_of_any_length(spark):
    rng, start = random.Random(3), date(1960, 1, 1)
    rows = [(i, "hot" if i % 3 else rng.choice(["a", None]), start + timedelta(days=rng.randrange(9000))) for i in range(400)]
    rows = [(i, k, a, a + timedelta(days=rng.choice([-1, 0, 0, 1, 6, 7, 8, 30, 63, 64, 700, 20_000]))) for i, k, a in rows]
    table = spark.createDataFrame(rows + rows[:20] + [(900, "a", start, None)], "id int, k string, a date, b date")
    got = [(*sorted((r.left.id, r.right.id)), r.overlap_start, r.overlap_end) for r in join_overlapping(table, "k", "a", "b").collect()]
    want = [(x[0], y[0], max(x[2], y[2]), min(x[3], y[3])) for x in rows for y in rows
            if x[0] < y[0] and x[1] and x[1] == y[1] and x[2] <= x[3] and y[2] <= y[3] and max(x[2], y[2]) <= min(x[3], y[3])]
    assert sorted(got) == sorted(want)


def test_spend_halves_with_age(spark):
    rows = [("u", 100.0, "2024-06-01 00:00:00", 1), ("u", 40.0, "2024-05-02 00:00:00", 2), ("u", 40.0, "2024-05-02 00:00:00", 3),
            ("u", float("nan"), "2024-05-02 00:00:00", 4), ("v", 5.0, "2024-07-01 00:00:00", 5)]
    tx = spark.createDataFrame(rows, "user_id string, amount double, at string, arrival_seq long").withColumn(
        "timestamp", F.col("at").cast("timestamp_ntz"))
    assert [tuple(r) for r in fraud.spend_profile(tx).collect()] == [("u", 2, pytest.approx(60), pytest.approx(80))]
