"""Classification metrics as grouped aggregates.

Confusion counts are plain conditional counts.  The exact AUC (the chance
that a random positive outscores a random negative, ties counting half) is
computed from per-score class counts: a running sum of negatives in
ascending score order gives, for each score, the negatives strictly below
it, so AUC = sum(pos * (neg_below + neg / 2)) / (P * N).  The window spans
one group's distinct scores only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, by: list[str], label: str, prediction: str) -> DataFrame:
    """(by..., n, tp, fp, tn, fn, pos, neg, predicted) per group."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((y == 1) & (p == 1), True)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), True)).alias("fp"),
        F.count(F.when((y == 0) & (p == 0), True)).alias("tn"),
        F.count(F.when((y == 1) & (p == 0), True)).alias("fn"),
        F.count(F.when(p == 1, True)).alias("predicted"),
    )


def exact_auc(df: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    """(by..., pos, neg, auc_raw) per group; auc_raw is NULL unless both classes are present."""
    per_score = df.groupBy(*by, F.col(score).alias("_s")).agg(
        F.count(F.when(F.col(label) == 1, True)).alias("_pos"),
        F.count(F.when(F.col(label) == 0, True)).alias("_neg"),
    )
    below = Window.partitionBy(*by).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    won = F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)
    agg = ranked.groupBy(*by).agg(
        F.sum("_pos").alias("pos"),
        F.sum("_neg").alias("neg"),
        F.sum(won).alias("_won"),
    )
    return agg.select(
        *by,
        "pos",
        "neg",
        F.when((F.col("pos") > 0) & (F.col("neg") > 0), F.col("_won") / (F.col("pos") * F.col("neg"))).alias("auc_raw"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def rounded_metrics(places: int = 4) -> list[Column]:
    """Accuracy, AUC, precision, recall, F1 (class 1; 0 on a zero denominator) and rates, rounded."""
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    return [
        F.round((tp + tn) / n, places).alias("accuracy"),
        F.round("auc_raw", places).alias("auc"),
        F.round(_ratio(tp, tp + fp), places).alias("precision"),
        F.round(_ratio(tp, tp + fn), places).alias("recall"),
        F.round(_ratio(2 * tp, 2 * tp + fp + fn), places).alias("f1"),
        F.round(F.col("pos") / n, places).alias("default_rate_actual"),
        F.round(F.col("predicted") / n, places).alias("default_rate_predicted"),
    ]
