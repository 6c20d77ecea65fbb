"""Card-fraud jobs: features, encoding, split, oversampling, training, scoring and rule monitors.

Per-user computations avoid windows over a whole user: one test user holds a
few percent of all rows, and a window partitioned by user alone would put all
of them in one task.  Velocity windows are partitioned by (user, hour) with
the previous hour's rows copied in; the previous transaction is found within
(user, day) and, for a day's first row, from a one-row-per-user-day summary.
The last ten arrivals per user use a ranking filter that Spark applies
before the shuffle, so each map task forwards at most ten rows per user.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.transactions import (FEATURES, all_features_present, arrival_time, haversine_km,
                                            high_amount, hour_written, micros, unusual_hour, with_features)
from tessera.operators.boosting import BoostedClassifier
from tessera.operators.metrics import (class_balance, classification_report, confusion_matrix, histogram_by_class,
                                       ranking_metrics)
from tessera.operators.ordering import bucket_count, global_positions
from tessera.operators.sampling import smote, stratified_split
from tessera.operators.timejoins import join_within
from tessera.session import cut_lineage, run_folder, shared_dir
from tessera.sources.tables import path_exists, read_table, table_version

SEED = 42
THRESHOLD = 0.5
VELOCITY_SECONDS = 3600
VELOCITY_COUNT = 5
MAX_KMH = 900.0
AS_OF = "2024-07-01 00:00:00"


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_transactions")


# ---------------------------------------------------------------- encoding and features

def encode_categories(df: DataFrame, column: str = "category") -> DataFrame:
    """Distinct non-NULL values in code-point order mapped to 0..n-1.

    The ranking window runs over the distinct values only, whose number is
    bounded by the category vocabulary, not by the data.
    """
    distinct = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return distinct.select(F.col(column).alias("category"),
                           (F.dense_rank().over(Window.orderBy(column)) - 1).cast("int").alias("code"))


def transaction_features(tx: DataFrame, codes: DataFrame) -> DataFrame:
    return with_features(tx, codes).select("arrival_seq", "amount", "amount_log", "category_code", "hour",
                                           "day_of_week", "is_night", "is_weekend", "latitude", "longitude")


# Request fields a scoring call must supply, in the order they are checked.
REQUEST_FIELDS = ["transaction_id", "amount", "category", "hour", "day_of_week", "latitude", "longitude"]


def validate_scoring_rows(tx: DataFrame) -> DataFrame:
    """valid when all seven request fields are present; otherwise the first missing one is named."""
    df = tx.withColumn("hour", hour_written(F.col("timestamp"))).withColumn(
        "day_of_week", F.weekday(F.to_date(F.col("timestamp"))))
    reason = F.lit(None).cast("string")
    for name in reversed(REQUEST_FIELDS):
        reason = F.when(F.col(name).isNull(), F.lit(f"missing:{name}")).otherwise(reason)
    return df.select("arrival_seq", reason.isNull().alias("valid"), reason.alias("reject_reason"))


def labelled_rows(tx: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows with a label and all nine features, with ``label`` 1.0 for fraud."""
    return (with_features(tx.filter(F.col("is_fraud").isNotNull()), codes, "inner")
            .filter(all_features_present())
            .select("arrival_seq", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                    F.col("is_fraud").cast("double").alias("label")))


# ---------------------------------------------------------------- model

@dataclass
class FraudModel:
    pipeline: PipelineModel
    codes: DataFrame
    features: list[str]
    threshold: float

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(os.path.join(path, "pipeline"))
        self.codes.write.mode("overwrite").parquet(os.path.join(path, "categories"))
        meta = {"features": self.features, "threshold": self.threshold}
        self.codes.sparkSession.createDataFrame([(json.dumps(meta),)], "meta string") \
            .coalesce(1).write.mode("overwrite").text(os.path.join(path, "meta"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FraudModel":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        return FraudModel(PipelineModel.load(os.path.join(path, "pipeline")),
                          spark.read.parquet(os.path.join(path, "categories")), meta["features"], meta["threshold"])


def fraud_pipeline(max_iter=100, depth=6, step=0.1) -> Pipeline:
    """The classifier, not yet fitted.  Its trees are shallow: finding a row's node anew costs less than storing it."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error"),
        BoostedClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=depth, stepSize=step,
                          lossType="logistic", seed=SEED, cacheNodeIds=False, checkpointInterval=10)])


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("probability_1", vector_to_array(F.col("probability"))[1])


def score(model: FraudModel, features: DataFrame) -> DataFrame:
    """Positive-class probability and the strict verdict ``probability > threshold``."""
    scored = positive_probability(model.pipeline.transform(features))
    return scored.withColumn("predicted", F.col("probability_1") > F.lit(model.threshold))


def evaluation(scored: DataFrame, label: str = "label") -> DataFrame:
    """Hold-out metrics as (metric, value) rows."""
    rank = ranking_metrics(scored, "probability_1", label).first()
    conf = {(r["actual"], r["predicted"]): r["rows"] for r in
            confusion_matrix(scored, label, "predicted").collect()}
    tp, fp, fn, tn = conf[(True, True)], conf[(False, True)], conf[(True, False)], conf[(False, False)]
    total = tp + fp + fn + tn
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    rows = [("roc_auc", rank["roc_auc"]), ("average_precision", rank["average_precision"]),
            ("accuracy", (tp + tn) / total if total else 0.0), ("precision_1", prec), ("recall_1", rec),
            ("f1_1", f1), ("test_rows", float(total)), ("positives", float(tp + fn))]
    return scored.sparkSession.createDataFrame(rows, "metric string, value double")


def train_fraud_model(tx: DataFrame, path: str, max_iter: int = 100) -> DataFrame:
    """Encode, split 80/20 by class, oversample the training fraud rows, fit, store; returns test metrics."""
    codes = cut_lineage(encode_categories(tx))
    rows = labelled_rows(tx, codes)
    split = cut_lineage(stratified_split(rows, "label", "arrival_seq", 0.2, SEED))
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    synthetic = smote(train, FEATURES, "label", "arrival_seq", k=5, seed=SEED)
    fit_rows = train.select(*FEATURES, "label").unionByName(synthetic.select(*FEATURES, "label"))
    pipeline = fraud_pipeline(max_iter=max_iter).fit(fit_rows)
    model = FraudModel(pipeline, codes, list(FEATURES), THRESHOLD)
    model.save(path)
    scored = score(FraudModel.load(tx.sparkSession, path), test).select("probability_1", "predicted", "label")
    metrics = evaluation(cut_lineage(scored))
    metrics.write.mode("overwrite").parquet(os.path.join(path, "test_metrics"))
    return tx.sparkSession.read.parquet(os.path.join(path, "test_metrics"))


def model_path(spark: SparkSession, tables_dir: str, name: str, table: str = "card_transactions") -> str:
    """Where what was made from a table's current files is stored, below the shared folder."""
    return os.path.join(shared_dir(spark), "models", f"{name}-{table_version(spark, tables_dir, table)}")


def stored_fraud_model(spark: SparkSession, tables_dir: str) -> FraudModel:
    """The stored model for these tables, trained first when none is stored yet."""
    path = model_path(spark, tables_dir, "fraud")
    if not path_exists(spark, os.path.join(path, "meta", "_SUCCESS")):
        train_fraud_model(_tx(spark, tables_dir), path)
    return FraudModel.load(spark, path)


def split_scorable(tx: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a known category and every feature, rejected rows with a reason)."""
    feats = with_features(tx, codes, "left")
    # The first feature that is missing, in model order; a code is missing when its category is or is new.
    missing = {c: [(F.col(c).isNull(), f"missing:{c}")] for c in FEATURES}
    missing["category_code"] = [(F.col("category").isNull(), "missing:category"),
                                (F.col("category_code").isNull(), "unseen:category")]
    reason = F.coalesce(*[F.when(gone, F.lit(text)) for c in FEATURES for gone, text in missing[c]])
    feats = feats.withColumn("reject_reason", reason)
    good = feats.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    return good, feats.filter(F.col("reject_reason").isNotNull())


def score_transactions(model: FraudModel, tx: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(scored rows, rejected rows); ``keep`` names input columns carried onto the scored rows."""
    good, rejected = split_scorable(tx, model.codes)
    inputs = good.select("arrival_seq", "transaction_id", "user_id", "is_fraud", *keep,
                         *[F.col(c).cast("double").alias(c) for c in FEATURES])
    scored = score(model, inputs).select(
        "arrival_seq", "transaction_id", "user_id", "amount", F.col("probability_1").alias("fraud_probability"),
        F.col("predicted").alias("is_fraud_predicted"), F.col("is_fraud").alias("actual_fraud"), *keep)
    return scored, rejected


def feature_importance(model: FraudModel) -> DataFrame:
    gbt = model.pipeline.stages[-1]
    imp = gbt.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    spark = model.codes.sparkSession
    df = spark.createDataFrame([(f, float(v) / total) for f, v in zip(model.features, imp)],
                               "feature string, importance double")
    return df.select("feature", "importance", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int").alias("rank"))


# ---------------------------------------------------------------- per-user history and rules

def last_n_per_user(tx: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("arrival_seq").desc())
    return (tx.select("user_id", "arrival_seq", "amount", "timestamp", "category")
            .withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
            .select("user_id", F.col("position").cast("int"), "arrival_seq", "amount", "timestamp", "category"))


def rule_flags(tx: DataFrame) -> DataFrame:
    return tx.select("arrival_seq", high_amount(F.col("amount")).alias("high_amount"),
                     unusual_hour(F.col("timestamp")).alias("unusual_hour"))


def transaction_velocity(tx: DataFrame, seconds: int = VELOCITY_SECONDS, count: int = VELOCITY_COUNT) -> DataFrame:
    """Rows of the same user with timestamp in [t - seconds, t], the row itself and ties included."""
    span = seconds * 1_000_000
    base = tx.select("arrival_seq", "user_id", micros(F.col("timestamp")).alias("_us")) \
        .withColumn("_slot", F.floor(F.col("_us") / F.lit(span)))
    copies = base.select("*", F.explode(F.array(
        F.struct(F.col("_slot").alias("_g"), F.lit(True).alias("_self")),
        F.struct((F.col("_slot") + 1).alias("_g"), F.lit(False).alias("_self")))).alias("_c")) \
        .select("arrival_seq", "user_id", "_us", "_c._g", "_c._self")
    w = Window.partitionBy("user_id", "_g").orderBy("_us").rangeBetween(-span, 0)
    counted = copies.withColumn("tx_last_hour", F.count(F.lit(1)).over(w)).filter("_self")
    return counted.select("arrival_seq", "user_id", F.col("tx_last_hour").cast("bigint"),
                          (F.col("tx_last_hour") >= count).alias("flagged"))


def impossible_travel(tx: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Great-circle speed from the user's previous transaction in (timestamp, arrival_seq) order."""
    day = 86_400_000_000
    base = tx.select("arrival_seq", "user_id", "latitude", "longitude", micros(F.col("timestamp")).alias("_us")) \
        .withColumn("_day", F.floor(F.col("_us") / F.lit(day)))
    w = Window.partitionBy("user_id", "_day").orderBy("_us", "arrival_seq")
    prev = F.lag(F.struct("_us", "arrival_seq", "latitude", "longitude")).over(w)
    with_prev = base.withColumn("_prev", prev)
    last_of_day = base.groupBy("user_id", "_day").agg(
        F.max(F.struct("_us", "arrival_seq", "latitude", "longitude")).alias("_last"))
    carry = last_of_day.select("user_id", "_day", F.lag("_last").over(
        Window.partitionBy("user_id").orderBy("_day")).alias("_carry"))
    joined = with_prev.join(carry, ["user_id", "_day"], "left").withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.col("_carry")))
    p = F.col("_prev")
    dist = haversine_km(p.getField("latitude"), p.getField("longitude"), F.col("latitude"), F.col("longitude"))
    hours = (F.col("_us") - p.getField("_us")) / F.lit(3.6e9)
    speed = (F.when(dist.isNull(), F.lit(None).cast("double"))
             .when(hours == 0, F.when(dist > 0, F.lit(float("inf"))).otherwise(F.lit(0.0)))
             .otherwise(dist / hours))
    return joined.select("arrival_seq", "user_id", p.getField("arrival_seq").alias("prev_arrival_seq"),
                         dist.alias("distance_km"), hours.alias("hours"), speed.alias("speed_kmh"),
                         (speed > max_kmh).alias("flagged"))


def travel_between(tx: DataFrame, others: DataFrame, max_kmh: float = MAX_KMH, hours: int = 24) -> DataFrame:
    """Transactions of one user in two feeds, up to ``hours`` apart, that lie too far from each other for that time."""
    def located(feed: DataFrame) -> DataFrame:
        finite = [F.abs(F.col(c)) < float("inf") for c in ("latitude", "longitude")]
        return feed.where(finite[0] & finite[1]).select(
            "arrival_seq", "user_id", "latitude", "longitude", micros(F.col("timestamp")).alias("us"))

    a, b = F.col("left"), F.col("right")
    pairs = join_within(located(tx), located(others), "user_id", "us", hours * 3_600_000_000).select(
        a["arrival_seq"].alias("card_arrival_seq"), b["arrival_seq"].alias("partner_arrival_seq"), a["user_id"].alias("user_id"),
        (F.abs(a["us"] - b["us"]) / F.lit(3.6e9)).alias("hours"),
        haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"]).alias("distance_km"))
    speed = F.when(F.col("hours") > 0, F.col("distance_km") / F.col("hours")).when(
        F.col("distance_km") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
    return pairs.withColumn("speed_kmh", speed).where(F.col("speed_kmh") > max_kmh)


def spend_profile(tx: DataFrame, as_of: str = AS_OF, half_life_days: float = 30.0) -> DataFrame:
    """Each user's spending before ``as_of``; a transaction's weight halves with every ``half_life_days`` of its age.

    Messages that agree in all but ``arrival_seq`` are one transaction.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    used = tx.where((F.col("timestamp") < end) & (F.abs(F.col("amount")) < float("inf"))).drop("arrival_seq").distinct()
    age = (micros(end) - micros(F.col("timestamp"))) / F.lit(half_life_days * 86_400_000_000)
    weighed = used.select("user_id", "amount", F.pow(F.lit(0.5), age).alias("weight"))
    spend = F.sum(F.col("weight") * F.col("amount"))
    return weighed.groupBy("user_id").agg(F.count(F.lit(1)).alias("transactions"), spend.alias("weighted_spend"),
                                          (spend / F.sum("weight")).alias("typical_amount"))


def recent_predictions(predictions: DataFrame, buffer: int = 100, k: int = 10) -> DataFrame:
    """Of the last ``buffer`` arrivals, the ``k`` with the newest transaction time."""
    last = predictions.orderBy(F.col("arrival_seq").desc()).limit(buffer)
    order = [F.col("timestamp").desc(), F.col("arrival_seq").desc()]
    top = last.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "arrival_seq",
                      "transaction_id", "user_id", "amount", "is_fraud_predicted", "timestamp")


def running_score_metrics(predictions: DataFrame, flag: str = "is_fraud_predicted", latency: str = "latency_ms",
                          every: int = 10, window: int = 100) -> DataFrame:
    """At every ``every``-th prediction in arrival order: rows so far, cumulative flagged percent and the
    mean latency of the last ``window`` predictions.

    Global positions and running sums come from the bucketed ordering; the
    trailing mean is a difference of running sums, joined on position.  Latencies
    are summed as decimals, which keep their digits beside far larger sums.
    """
    base = predictions.select("arrival_seq", F.col(flag).cast("int").alias("_f"),
                              F.col(latency).cast("decimal(28,6)").alias("_l"))
    base = base.withColumn("_ln", F.col("_l").isNotNull().cast("int")).withColumn(
        "_l", F.coalesce(F.col("_l"), F.lit(0).cast("decimal(28,6)")))
    pos = global_positions(base, ["arrival_seq"], sums=["_f", "_l", "_ln"], buckets=bucket_count(base.count()))
    marks = pos.filter(F.col("position") % every == 0)
    earlier = pos.select((F.col("position") + window).alias("position"), F.col("cum__l").alias("_pl"),
                         F.col("cum__ln").alias("_pn"))
    j = marks.join(earlier, "position", "left")
    lat_sum = F.col("cum__l") - F.coalesce(F.col("_pl"), F.lit(0).cast("decimal(38,6)"))
    lat_n = F.col("cum__ln") - F.coalesce(F.col("_pn"), F.lit(0))
    return j.select(F.col("position").alias("rows_so_far"), "arrival_seq",
                    (F.col("cum__f") * 100.0 / F.col("position")).alias("fraud_pct"),
                    F.when(lat_n > 0, lat_sum.cast("double") / lat_n).alias("avg_latency_ms"))


# ---------------------------------------------------------------- jobs over a tables folder

def category_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_categories(_tx(spark, tables_dir))


def transaction_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir)
    return transaction_features(tx, encode_categories(tx))


def scoring_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_scoring_rows(_tx(spark, tables_dir))


def fraud_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_balance(_tx(spark, tables_dir).filter(F.col("is_fraud").isNotNull()), "is_fraud")


def amount_histogram_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _tx(spark, tables_dir).filter(F.col("is_fraud").isNotNull() & F.col("amount").isNotNull())
    return histogram_by_class(rows, "amount", "is_fraud", 50)


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _tx(spark, tables_dir).filter(F.col("is_fraud").isNotNull()).select("arrival_seq", "is_fraud")
    return stratified_split(rows, "is_fraud", "arrival_seq", 0.2, SEED)


def minority_oversampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir)
    split = stratified_split(labelled_rows(tx, encode_categories(tx)), "label", "arrival_seq", 0.2, SEED)
    train = cut_lineage(split.filter(F.col("split") == "train"))
    return smote(train, FEATURES, "label", "arrival_seq", k=5, seed=SEED)


def fraud_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_fraud_model(_tx(spark, tables_dir), model_path(spark, tables_dir, "fraud"))


def fraud_batch_scoring(spark: SparkSession, tables_dir: str, reject_path: str | None = None) -> DataFrame:
    """Score all transactions; rows that can't be scored are written to ``reject_path`` with their reason."""
    scored, rejected = score_transactions(stored_fraud_model(spark, tables_dir), _tx(spark, tables_dir))
    rejected.select("arrival_seq", "transaction_id", "user_id", "category", "reject_reason").write.mode(
        "overwrite").parquet(reject_path or os.path.join(run_folder(spark, "fraud_scoring"), "rejects"))
    return scored


def fraud_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_importance(stored_fraud_model(spark, tables_dir))


def fraud_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_flags(_tx(spark, tables_dir))


def _rule_predictions(spark, tables_dir):
    tx = _tx(spark, tables_dir).filter(F.col("is_fraud").isNotNull())
    return tx.select(F.col("is_fraud").alias("actual"), high_amount(F.col("amount")).alias("predicted"))


def rule_flag_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_matrix(_rule_predictions(spark, tables_dir), "actual", "predicted")


def rule_flag_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_report(confusion_matrix(_rule_predictions(spark, tables_dir), "actual", "predicted"))


def amount_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking_metrics(_tx(spark, tables_dir), "amount", "is_fraud").select("roc_auc", "positives", "negatives")


def amount_score_average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking_metrics(_tx(spark, tables_dir), "amount", "is_fraud").select("average_precision")


def last_transactions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_n_per_user(_tx(spark, tables_dir), 10)


def transaction_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_velocity(_tx(spark, tables_dir))


def impossible_travel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impossible_travel(_tx(spark, tables_dir))


def rule_predictions(tx: DataFrame) -> DataFrame:
    """Stand-in predictions from the high-amount rule, with arrival delay as the monitored latency."""
    delay_ms = (micros(arrival_time(F.col("transaction_id"))) - micros(F.col("timestamp"))) / 1000.0
    return tx.select("arrival_seq", "transaction_id", "user_id", "amount", "timestamp",
                     high_amount(F.col("amount")).alias("is_fraud_predicted"), delay_ms.alias("latency_ms"))


def recent_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_predictions(rule_predictions(_tx(spark, tables_dir)))


def running_score_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_score_metrics(rule_predictions(_tx(spark, tables_dir)))


def cross_feed_impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card and partner transactions of one user, within a day, that no traveller could both have made."""
    return travel_between(_tx(spark, tables_dir), read_table(spark, tables_dir, "partner_transactions"))


def user_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_profile(_tx(spark, tables_dir))
