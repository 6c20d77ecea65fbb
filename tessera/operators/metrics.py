"""Class balance, histograms and exact ranking metrics as distributed aggregations.

ROC AUC and average precision group rows by distinct score first, so the
ordered pass runs over distinct scores only, and that pass is itself
bucketed (see :mod:`tessera.operators.ordering`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_small
from tessera.operators.ordering import bucket_count, global_positions


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per class and each class's share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(label, "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


def histogram_by_class(df: DataFrame, value: str, label: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over each class's own range; the last bin holds the maximum; empty bins are 0."""
    bounds = broadcast_small(df.groupBy(label).agg(F.min(value).alias("lo"), F.max(value).alias("hi")))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = df.join(bounds, label).select(
        label, F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col(value) - F.col("lo")) / width) + 1, F.lit(bins))).cast("int").alias("bin"))
    counts = binned.groupBy(label, "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = bounds.select(label, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [label, "bin"], "left").select(
        label, "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
        (F.col("lo") + F.col("bin") * width).alias("bin_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def _score_table(scored: DataFrame, score: str, label: str, rows: int) -> DataFrame:
    """Per distinct score: positives, negatives and their running sums in score order.

    There are at most ``rows`` distinct scores, which sizes the ordering buckets.
    """
    positive = F.col(label).cast("boolean")
    per_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))
    return global_positions(per_score, ["s"], sums=["pos", "neg"], buckets=bucket_count(rows))


def ranking_metrics(scored: DataFrame, score: str, label: str) -> DataFrame:
    """One row: roc_auc (ties count half), average_precision, positives, negatives.

    AUC = sum over distinct scores of pos * (negatives below + neg / 2) / (P * N).
    AP = sum over distinct scores, descending, of precision at that threshold
    times the recall it adds (its positives / P).
    """
    rows = scored.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    positive = F.col(label).cast("boolean")
    totals = rows.agg(F.count_if(positive).alias("P"), F.count_if(~positive).alias("N")).first()
    P, N = int(totals["P"]), int(totals["N"])
    spark = scored.sparkSession
    if P == 0 or N == 0:
        return spark.createDataFrame([(None if N == 0 or P == 0 else 0.0, None if P == 0 else 1.0, P, N)],
                                     "roc_auc double, average_precision double, positives bigint, negatives bigint")
    t = _score_table(rows, score, label, P + N)
    neg_below = F.col("cum_neg") - F.col("neg")
    tp = F.lit(P) - (F.col("cum_pos") - F.col("pos"))
    fp = F.lit(N) - (F.col("cum_neg") - F.col("neg"))
    agg = t.agg(F.sum(F.col("pos") * (neg_below + F.col("neg") / 2.0)).alias("auc_num"),
                F.sum(F.when(F.col("pos") > 0, tp / (tp + fp) * F.col("pos"))).alias("ap_num"))
    return agg.select((F.col("auc_num") / F.lit(float(P) * float(N))).alias("roc_auc"),
                      (F.coalesce(F.col("ap_num"), F.lit(0.0)) / F.lit(float(P))).alias("average_precision"),
                      F.lit(P).cast("bigint").alias("positives"), F.lit(N).cast("bigint").alias("negatives"))


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Four rows, one per (actual, predicted) pair of booleans, zero-filled."""
    a, p = F.col(actual).cast("boolean"), F.col(predicted).cast("boolean")
    agg = df.agg(*[F.count_if((a == F.lit(x)) & (p == F.lit(y))).alias(f"c{int(x)}{int(y)}")
                   for x in (False, True) for y in (False, True)])
    cells = F.array(*[F.struct(F.lit(x).alias("actual"), F.lit(y).alias("predicted"),
                               F.col(f"c{int(x)}{int(y)}").cast("bigint").alias("rows"))
                      for x in (False, True) for y in (False, True)])
    return agg.select(F.explode(cells).alias("c")).select("c.*")


def _div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and weighted means; 0/0 is 0."""
    wide = confusion.agg(*[F.sum(F.when((F.col("actual") == x) & (F.col("predicted") == y), F.col("rows")))
                           .alias(f"c{int(x)}{int(y)}") for x in (False, True) for y in (False, True)])
    c = {k: F.coalesce(F.col(k), F.lit(0)) for k in ("c00", "c01", "c10", "c11")}
    total = c["c00"] + c["c01"] + c["c10"] + c["c11"]

    def cls(tp, fp, fn, support):
        prec, rec = _div(tp, tp + fp), _div(tp, tp + fn)
        return prec, rec, _div(2 * prec * rec, prec + rec), support
    p0, r0, f0, s0 = cls(c["c00"], c["c10"], c["c01"], c["c00"] + c["c01"])
    p1, r1, f1, s1 = cls(c["c11"], c["c01"], c["c10"], c["c10"] + c["c11"])
    acc = _div(c["c00"] + c["c11"], total)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))
    w = lambda a, b: _div(a * s0 + b * s1, total)
    return wide.select(F.explode(F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1), row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), total))).alias("r")).select("r.*")


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """rmse, mae, r2 and row count in one aggregation."""
    err = F.col(prediction) - F.col(label)
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                     F.sum(err * err).alias("sse"), F.var_pop(label).alias("var"))
    return agg.select(F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("var") > 0, 1 - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"),
                      F.col("n").cast("double").alias("test_rows"))
