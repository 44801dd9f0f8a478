"""Model inputs, splits and metrics."""

from __future__ import annotations

import pytest
from retainlens.operators import evaluation, features, splits


def test_quotas_follow_largest_remainder():
    assert splits.class_quotas({0: 5174, 1: 1869}) == {0: 1035, 1: 374}
    assert sum(splits.class_quotas({0: 5174, 1: 1869}).values()) == 1409
    assert splits.class_quotas({0: 3, 1: 1}) == {0: 1, 1: 0}


def _auc_bruteforce(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_exact_matches_bruteforce_with_ties(spark):
    pairs = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5), (1, 0.2), (0, 0.2), (1, None), (0, 0.95)] * 3
    df = spark.createDataFrame(pairs, "label int, score double").repartition(4)
    row = evaluation.roc_auc(df).first()
    clean = [(y, s) for y, s in pairs if s is not None]
    assert row.positives == 9 and row.negatives == 15
    assert row.auc == pytest.approx(_auc_bruteforce(clean), abs=1e-12)


def test_auc_empty_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    row = evaluation.roc_auc(df).first()
    assert row.auc is None and row.positives == 2 and row.negatives == 0


def test_approx_auc_within_bound(spark):
    import random

    rng = random.Random(7)
    pairs = [(int(rng.random() < 0.3), round(rng.gauss(0, 1), 3)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "label int, score double")
    exact = evaluation.roc_auc(df).first().auc
    approx = evaluation.approx_roc_auc(df, bins=64).first().auc
    assert abs(exact - approx) <= 0.001


def test_binary_metrics_known_counts(spark):
    rows = [(1, 1)] * 373 + [(1, 0)] * 1 + [(0, 0)] * 1035
    df = spark.createDataFrame(rows, "label int, prediction int")
    r = evaluation.binary_metrics(df).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (373, 0, 1, 1035)
    assert (r.accuracy, r.precision, r.recall, r.f1) == (0.9993, 1.0, 0.9973, 0.9987)


def test_missing_required_column_is_named(spark, sf_dir):
    from retainlens.sources.tables import read_table

    acc = read_table(spark, sf_dir, "accounts").drop("plan_type")
    with pytest.raises(ValueError, match="plan_type"):
        features.scoring_features(acc)
    no_tier = read_table(spark, sf_dir, "accounts").drop("platform_tier")
    r = features.scoring_features(no_tier).agg({"tier_Free": "max", "tier_Premium": "max"}).first()
    assert tuple(r) == (0.0, 0.0)


def test_approx_auc_on_subscribers_within_bound(spark, sf_dir):
    from pyspark.sql import functions as F

    from retainlens.sources.tables import read_table

    raw = read_table(spark, sf_dir, "subscriber_file")
    pairs = raw.select(
        F.coalesce((F.col("Churn") == "Yes").cast("int"), F.lit(0)).alias("label"), F.col("MonthlyCharges").alias("score")
    )
    exact = evaluation.roc_auc(pairs).first()
    approx = evaluation.approx_roc_auc(pairs).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.auc - exact.auc) <= 0.001


def test_quota_total_is_exact():
    assert sum(splits.class_quotas({0: 1000, 1: 5}).values()) == 201
    assert sum(splits.class_quotas({0: 3, 1: 2}).values()) == 1
