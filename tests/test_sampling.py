import math
import random

import pytest


def _brute(points, k):
    out = {}
    for i, (pid, x) in enumerate(points):
        d = sorted((math.dist(x, y), qid) for qid, y in points if qid != pid)
        out[pid] = [round(v, 9) for v, _ in d[:k]]
    return out


def test_bucket_sizes_grow_with_rows():
    from tessera.operators.ordering import ROWS_PER_BUCKET, bucket_count, hash_bits
    assert bucket_count(1000) == 64 and hash_bits(1000) == 6
    assert bucket_count(1000 * ROWS_PER_BUCKET) == 1000
    assert bucket_count(10 ** 15) * ROWS_PER_BUCKET >= 10 ** 15
    assert 2 ** hash_bits(100 * 2 ** 30) * ROWS_PER_BUCKET >= 100 * 2 ** 30
    assert 2 ** hash_bits(10 ** 15) * ROWS_PER_BUCKET >= 10 ** 15


def test_trailing_mean_keeps_its_digits_after_very_large_values(spark):
    from tessera.plans.fraud import running_score_metrics
    rows = [(i, False, 1e18 if i <= 50 else 5.0) for i in range(1, 301)]
    out = running_score_metrics(spark.createDataFrame(rows, "arrival_seq long, is_fraud_predicted boolean, latency_ms double"))
    assert {r.avg_latency_ms for r in out.collect() if r.rows_so_far >= 150} == {5.0}
