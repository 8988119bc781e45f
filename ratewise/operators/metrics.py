"""Classification quality as aggregates: confusion counts, per-label F1, weighted F1.

The scored rows are reduced to one count per (group, label, prediction) with a
map-side partial aggregate; everything after that works on a table of at most
groups x labels x labels rows, so the metric costs one small shuffle however
large the scored table is.  The weighted F1 equals MLlib's
``MulticlassClassificationEvaluator(metricName="f1")``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(
    scored: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Rows per (group, label, prediction) that occurs."""
    return scored.groupBy(
        *by, F.col(label).alias("label"), F.col(prediction).alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def per_label_f1(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Support, TP, FP, FN and F1 for each label that occurs as a label.

    Predicted values that are never labels only add false positives to the
    labels they were mistaken for, and get no row of their own.
    """
    by = list(by)
    truth = confusion.groupBy(*by, "label").agg(
        F.sum("n_rows").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n_rows")).otherwise(0)).alias("tp"),
    )
    predicted = confusion.groupBy(*by, F.col("prediction").alias("label")).agg(
        F.sum("n_rows").alias("n_predicted")
    )
    joined = truth.join(predicted, on=[*by, "label"], how="left")
    tp, support = F.col("tp"), F.col("support")
    n_pred = F.coalesce(F.col("n_predicted"), F.lit(0))
    denom = support + n_pred
    return joined.select(
        *by,
        F.col("label"),
        support.alias("support"),
        tp.alias("tp"),
        (n_pred - tp).alias("fp"),
        (support - tp).alias("fn"),
        F.when(denom > 0, 2.0 * tp / denom).otherwise(F.lit(0.0)).alias("f1"),
    )


def weighted_f1_from_labels(per_label: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Support-weighted mean of per-label F1, with the row count, per group."""
    return per_label.groupBy(*by).agg(
        F.sum("support").alias("n_rows"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"),
    )


def weighted_f1(
    scored: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Weighted F1 of ``prediction`` against ``label`` per group of ``by``."""
    return weighted_f1_from_labels(per_label_f1(confusion_counts(scored, by, label, prediction), by), by)


def majority_label(train: DataFrame, label: str = "rating") -> DataFrame:
    """The most common label of a table (ties: the smaller label), one row."""
    return (
        train.groupBy(F.col(label).alias("majority"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("majority"))
        .limit(1)
        .select("majority")
    )
