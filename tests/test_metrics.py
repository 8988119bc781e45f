"""Weighted F1 from aggregates equals a brute-force count and MLlib's evaluator."""

from fractions import Fraction

from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from ratewise.operators import metrics


def _brute(pairs):
    labels = {label for label, _ in pairs}
    total = Fraction(0)
    for lab in labels:
        tp = sum(1 for a, b in pairs if a == lab and b == lab)
        fp = sum(1 for a, b in pairs if b == lab and a != lab)
        fn = sum(1 for a, b in pairs if a == lab and b != lab)
        f1 = Fraction(2 * tp, 2 * tp + fp + fn) if (2 * tp + fp + fn) else Fraction(0)
        total += Fraction(sum(1 for a, _ in pairs if a == lab), len(pairs)) * f1
    return float(total)


def test_weighted_f1_worked_example(spark):
    pairs = [(5, 5), (5, 5), (5, 4), (4, 4), (4, 5), (1, 5), (1, 2)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    row = metrics.weighted_f1(df).first()
    assert row["n_rows"] == 7
    assert abs(row["weighted_f1"] - 19 / 49) < 1e-12


def test_weighted_f1_by_group_matches_brute_force_and_mllib(spark):
    groups = {
        "a": [(1, 1), (1, 2), (2, 2), (3, 1), (3, 3), (3, 3)],
        "b": [(4, 4), (4, 4), (4, 4)],
        "c": [(2, 5), (5, 2)],
    }
    rows = [(g, a, b) for g, ps in groups.items() for a, b in ps]
    df = spark.createDataFrame(rows, "g string, label int, prediction int")
    got = {r["g"]: r["weighted_f1"] for r in metrics.weighted_f1(df, by=["g"]).collect()}
    evaluator = MulticlassClassificationEvaluator(metricName="f1")
    for g, ps in groups.items():
        assert abs(got[g] - _brute(ps)) < 1e-12
        part = df.filter(df.g == g).selectExpr("cast(label as double) label", "cast(prediction as double) prediction")
        assert abs(got[g] - evaluator.evaluate(part)) < 1e-12


def test_per_label_rows_only_for_true_labels(spark):
    df = spark.createDataFrame([(1, 1), (1, 9)], "label int, prediction int")
    per = metrics.per_label_f1(metrics.confusion_counts(df)).collect()
    assert [(r["label"], r["support"], r["tp"], r["fp"], r["fn"]) for r in per] == [(1, 2, 1, 0, 1)]
