"""Explanations of fraud flags against the average over all orders, taken one by one."""

from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tessera.plans import fraud
from tessera.plans.explanations import INPUTS, explain_flags, typical_transaction


@pytest.fixture(scope="module")
def model_and_rows(spark, sf001, tmp_path_factory):
    tx = spark.read.parquet(f"{sf001}/card_transactions.parquet")
    path = str(tmp_path_factory.mktemp("model") / "fraud")
    fraud.train_fraud_model(tx, path, max_iter=4)
    return fraud.FraudModel.load(spark, path), tx


def test_contributions_average_over_all_orders(spark, model_and_rows):
    model, tx = model_and_rows
    good, _ = fraud.split_scorable(tx, model.codes)
    rows = good.select("arrival_seq", "is_fraud", *[F.col(f).cast("double").alias(f) for f in model.features])
    base = typical_transaction(rows).asDict()
    assert base["is_fraud"] is False
    flagged = [r.asDict() for r in fraud.score(model, rows).where("predicted").orderBy("arrival_seq").limit(12).collect()]
    mixtures = [(r["arrival_seq"], ",".join(sorted(own)), *[float((r if any(f in INPUTS[i] for i in own) else base)[f])
                                                             for f in model.features])
                for r in flagged for own in {frozenset(order[:k]) for order in permutations(INPUTS) for k in range(5)}]
    table = spark.createDataFrame(mixtures, ["arrival_seq", "own", *model.features])
    chance = {(r.arrival_seq, r.own): r.probability_1 for r in fraud.score(model, table).collect()}
    want = defaultdict(float)
    for r in flagged:
        for order in permutations(INPUTS):
            for k, name in enumerate(order):
                before, after = [chance[r["arrival_seq"], ",".join(sorted(order[:n]))] for n in (k, k + 1)]
                want[r["arrival_seq"], name] += (after - before) / 24
    chosen = {r["arrival_seq"] for r in flagged}
    got = {(r.arrival_seq, r.input): r for r in explain_flags(model, tx).collect() if r.arrival_seq in chosen}
    assert got.keys() == want.keys()
    for key, r in got.items():
        assert r.contribution == pytest.approx(want[key], abs=1e-12)
        assert (r.fraud_probability, r.baseline_probability) == (chance[key[0], "amount,category,place,time"], chance[key[0], ""])


def test_every_flagged_transaction_is_explained_in_full(model_and_rows):
    model, tx = model_and_rows
    scored, _ = fraud.score_transactions(model, tx)
    flagged = {r.arrival_seq: r.fraud_probability for r in scored.where("is_fraud_predicted").collect()}
    parts = defaultdict(list)
    for r in explain_flags(model, tx).collect():
        parts[r.arrival_seq].append(r)
    assert flagged and parts.keys() == flagged.keys()
    for seq, rows in parts.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3, 4] and {r.input for r in rows} == set(INPUTS)
        assert rows == sorted(rows, key=lambda r: (-r.contribution, r.input))
        assert rows[0].fraud_probability == flagged[seq]
        assert sum(r.contribution for r in rows) == pytest.approx(flagged[seq] - rows[0].baseline_probability, abs=1e-12)


def test_no_legitimate_transaction(model_and_rows):
    model, tx = model_and_rows
    with pytest.raises(ValueError, match="legitimate"):
        explain_flags(model, tx.where("is_fraud"))
