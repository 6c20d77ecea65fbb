"""Why the fraud model flags a transaction: how much each of its inputs adds to the fraud probability.

A flagged transaction is compared with a typical legitimate one, the baseline.
Starting from the baseline, its inputs are exchanged for the transaction's one
after another.  An input's contribution is the change in probability at its
exchange, averaged over all orders, so the contributions add up to the whole
difference between both transactions.  All mixtures of a transaction and the
baseline are scored as columns of the transaction's own row, without a shuffle.
"""

from __future__ import annotations

from itertools import combinations
from math import factorial

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.plans.fraud import FraudModel, score, split_scorable, stored_fraud_model
from tessera.sources.tables import read_table

# The model's features by what they tell about a transaction.
INPUTS = {
    "amount": ("amount", "amount_log"),
    "category": ("category_code",),
    "time": ("hour", "day_of_week", "is_night", "is_weekend"),
    "place": ("latitude", "longitude"),
}


def typical_transaction(rows: DataFrame) -> Row | None:
    """The legitimate one of ``rows`` whose amount is nearest to their median; None without a legitimate row."""
    legitimate = rows.where(~F.col("is_fraud"))
    middle = legitimate.agg(F.percentile_approx("amount", 0.5)).first()[0]
    return legitimate.orderBy(F.abs(F.col("amount") - F.lit(middle)), "arrival_seq").first()


def mixture_probabilities(model: FraudModel, rows: DataFrame, baseline: Row) -> tuple[DataFrame, dict[frozenset, str]]:
    """Add the fraud probability of every mixture of a row and the baseline.

    Returns the rows and, for each set of inputs taken from the row, the name of its column.
    """
    classifier, names = model.pipeline.stages[-1], {}
    for size in range(len(INPUTS) + 1):
        for own in combinations(INPUTS, size):
            taken = {feature for name in own for feature in INPUTS[name]}
            name = names[frozenset(own)] = "_".join(("with", *own))
            mixed = F.array(*[F.col(f) if f in taken else F.lit(baseline[f]) for f in model.features])
            rows = classifier.transform(rows.withColumn("mixture", array_to_vector(mixed)), {
                classifier.featuresCol: "mixture", classifier.probabilityCol: name,
                classifier.rawPredictionCol: "", classifier.predictionCol: ""})
            rows = rows.withColumn(name, vector_to_array(name)[1]).drop("mixture")
    return rows, names


def explain_flags(model: FraudModel, tx: DataFrame) -> DataFrame:
    """One row per flagged transaction and input, ranked by contribution."""
    good, _ = split_scorable(tx, model.codes)
    rows = good.select("arrival_seq", "is_fraud", *[F.col(f).cast("double").alias(f) for f in model.features])
    baseline = typical_transaction(rows)
    if baseline is None:
        raise ValueError("explanations need a legitimate transaction to compare with")
    flagged = score(model, rows).where("predicted").select("arrival_seq", *model.features)
    mixed, names = mixture_probabilities(model, flagged, baseline)

    def contribution(name: str):
        # The share of orders in which exactly these inputs are exchanged before this one.
        share = lambda before: factorial(len(before)) * factorial(len(INPUTS) - 1 - len(before)) / factorial(len(INPUTS))
        return sum(F.lit(share(before)) * (F.col(names[before | {name}]) - F.col(column))
                   for before, column in names.items() if name not in before)

    # Sorted by the negated contribution, then by name.
    parts = F.array_sort(F.array(*[F.struct((-contribution(name)).alias("falling"), F.lit(name).alias("input"))
                                   for name in INPUTS]))
    return mixed.select(
        "arrival_seq", F.col(names[frozenset(INPUTS)]).alias("fraud_probability"),
        F.col(names[frozenset()]).alias("baseline_probability"), F.posexplode(parts).alias("place_in_order", "part")).select(
        "arrival_seq", "part.input", (F.col("place_in_order") + 1).alias("rank"), (-F.col("part.falling")).alias("contribution"),
        "fraud_probability", "baseline_probability")


def fraud_flag_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain every card transaction that the stored fraud model flags."""
    return explain_flags(stored_fraud_model(spark, tables_dir), read_table(spark, tables_dir, "card_transactions"))
