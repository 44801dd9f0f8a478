"""Tree ensembles, attributions and scoring on a small fixed model."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlens.operators import boosting, evaluation, model
from retainlens.operators.trees import TreeEnsemble
from retainlens.plans import training
from retainlens.schema import FEATURES

FI = {f: i for i, f in enumerate(FEATURES)}
V, D, T, E = (FI[c] for c in ("support_ticket_velocity", "days_since_last_login", "tenure_months", "events_per_month_trend"))

# Three trees in log-odds with covers; the second splits twice on tenure.
FIXED_NODES = [
    (0, 0, V, 1.5, 1, 2, 0.0, 100.0), (0, 1, D, 30.0, 3, 4, 0.0, 60.0), (0, 2, D, 30.0, 5, 6, 0.0, 40.0),
    (0, 3, -1, 0.0, -1, -1, -2.0, 50.0), (0, 4, -1, 0.0, -1, -1, 0.5, 10.0),
    (0, 5, -1, 0.0, -1, -1, 0.4, 10.0), (0, 6, -1, 0.0, -1, -1, 2.0, 30.0),
    (1, 0, T, 12.0, 1, 2, 0.0, 100.0), (1, 1, -1, 0.0, -1, -1, 0.6, 30.0), (1, 2, T, 36.0, 3, 4, 0.0, 70.0),
    (1, 3, -1, 0.0, -1, -1, -0.1, 40.0), (1, 4, -1, 0.0, -1, -1, -0.5, 30.0),
    (2, 0, E, -0.5, 1, 2, 0.0, 100.0), (2, 1, -1, 0.0, -1, -1, 0.8, 25.0), (2, 2, -1, 0.0, -1, -1, -0.2, 75.0),
]
ROWS = [(8.5, 45, 26, -1), (1.5, 30, 40, 1), (1.0, 45, 24, 0)]
EXPECTED = [
    (2.7, 0.9370, "Critical", [1.405, 0.905, -0.09, 0.75]),
    (-2.7, 0.0630, "Low", [-1.116667, -0.573333, -0.49, -0.25]),
    (0.2, 0.5498, "High", [-0.936667, 1.746667, -0.09, -0.25]),
]


def fixed_bundle() -> model.Bundle:
    ens = TreeEnsemble.from_rows(FIXED_NODES, len(FEATURES))
    return model.Bundle(list(FEATURES), *model.identity_scaler(), ens, "fixed", None)


def _matrix():
    x = np.zeros((len(ROWS), len(FEATURES)))
    for r, (v, d, t, e) in enumerate(ROWS):
        x[r, [V, D, T, E]] = [v, d, t, e]
    return x


def brute_force_shapley(ens: TreeEnsemble, x: np.ndarray) -> np.ndarray:
    """Shapley values by enumerating feature subsets of the cover-weighted game."""

    def expect(node, row, subset):
        if ens.left[node] < 0:
            return ens.value[node]
        f = ens.feature[node]
        if f in subset:
            nxt = ens.left[node] if row[f] <= ens.threshold[node] else ens.right[node]
            return expect(nxt, row, subset)
        lc, rc = ens.left[node], ens.right[node]
        return (ens.cover[lc] * expect(lc, row, subset) + ens.cover[rc] * expect(rc, row, subset)) / ens.cover[node]

    used = sorted(set(int(f) for f in ens.feature if f >= 0))
    out = np.zeros((x.shape[0], ens.n_features))
    for r in range(x.shape[0]):
        def value(subset):
            return sum(expect(root, x[r], subset) for root in ens.roots)

        m = len(used)
        for i in used:
            others = [f for f in used if f != i]
            for size in range(m):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                for s in itertools.combinations(others, size):
                    out[r, i] += w * (value(set(s) | {i}) - value(set(s)))
    return out


def test_fixed_model_margin_probability_and_shapley():
    b = fixed_bundle()
    x = _matrix()
    assert b.ensemble.expected_margin() == pytest.approx(-0.27)
    margins = b.ensemble.margin(x)
    phi = b.ensemble.shap_values(x)
    for r, (m, p, _, s) in enumerate(EXPECTED):
        assert margins[r] == pytest.approx(m)
        assert 1 / (1 + math.exp(-margins[r])) == pytest.approx(p, abs=5e-5)
        assert phi[r, [V, D, T, E]] == pytest.approx(s, abs=1e-6)
        assert phi[r].sum() + b.ensemble.expected_margin() == pytest.approx(m)
    assert np.allclose(phi, brute_force_shapley(b.ensemble, x))


def test_random_deep_trees_match_brute_force():
    rng = np.random.default_rng(3)
    rows = []
    for t in range(3):
        nodes = [(0, 4)]
        cover = {0: 100.0}
        nid = 1
        out = []
        while nodes:
            node, depth = nodes.pop()
            if depth == 0 or rng.random() < 0.15:
                out.append((t, node, -1, 0.0, -1, -1, float(rng.normal()), cover[node]))
                continue
            lc, rc = nid, nid + 1
            nid += 2
            share = float(rng.uniform(0.2, 0.8))
            cover[lc], cover[rc] = cover[node] * share, cover[node] * (1 - share)
            out.append((t, node, int(rng.integers(0, 4)), float(rng.normal()), lc, rc, 0.0, cover[node]))
            nodes += [(lc, depth - 1), (rc, depth - 1)]
        rows += out
    ens = TreeEnsemble.from_rows(rows, 5)
    x = rng.normal(size=(20, 5))
    phi = ens.shap_values(x)
    assert np.allclose(phi, brute_force_shapley(ens, x))
    assert np.allclose(phi.sum(axis=1) + ens.expected_margin(), ens.margin(x))


def _accounts(spark):
    data = []
    for i, (v, d, t, e) in enumerate(ROWS, start=1):
        trend = {-1: "Declining", 0: "Stable", 1: "Increasing"}[e]
        data.append((i, f"Account {i}", t, 0.0, 0.0, d, trend, v, "Starter"))
    return spark.createDataFrame(
        data,
        "id long, name string, tenure_months int, monthly_charges double, annual_revenue double, "
        "days_since_last_login int, events_per_month_trend string, support_ticket_velocity double, plan_type string",
    )


def test_score_accounts_on_fixed_model(spark):
    got = {r.id: r for r in model.score_accounts(_accounts(spark), fixed_bundle(), "2026-06-29T00:00:00Z").collect()}
    for i, (_, p, tier, s) in enumerate(EXPECTED, start=1):
        r = got[i]
        assert float(r.churn_probability) == pytest.approx(p)
        assert r.risk_tier == tier
        assert len(r.churn_drivers) == 3
        ranked = sorted(zip(["support_ticket_velocity", "days_since_last_login", "tenure_months", "events_per_month_trend"], s),
                        key=lambda kv: -abs(kv[1]))
        assert [d.driver for d in r.churn_drivers] == [k for k, _ in ranked[:3]]
    none = model.score_accounts(_accounts(spark), fixed_bundle(), "2026-06-29T00:00:00Z", compute_drivers=False).collect()
    assert all(r.churn_drivers is None for r in none)


def test_top_driver_ties_prefer_later_feature(spark):
    df = spark.createDataFrame([(1, [0.5, -0.5, 0.1] + [0.0] * 16)], "id long, attributions array<double>")
    r = df.select(model.top_driver_column(df.attributions, list(FEATURES), 2).alias("d")).first().d
    assert [(x.driver, x.impact) for x in r] == [("monthly_charges", -0.5), ("tenure_months", 0.5)]


def test_bundle_round_trip_scores_identically(spark, tmp_path):
    b = fixed_bundle()
    path = str(tmp_path / "bundle")
    model.save_bundle(spark, b, path, {"note": "fixed"})
    loaded = model.load_bundle(spark, path)
    acc = _accounts(spark)
    a = {r.id: r.probability for r in model.predict(acc, b).collect()}
    c = {r.id: r.probability for r in model.predict(acc, loaded).collect()}
    assert a == c


def test_node_table_matches_mllib_probabilities(spark, small_dir, tmp_path):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from retainlens.plans import training

    rows = training.labelled_rows(spark, small_dir).withColumn("_w", F.when(F.col("churned") == 1, 2.5).otherwise(1.0))
    fitted = model.fit_gbt(rows, "_w", {"maxIter": 5, "maxBins": 32})
    ens = model.ensemble_from_mllib(fitted, spark, str(tmp_path))
    b = model.Bundle(list(FEATURES), *model.identity_scaler(), ens, "t", None)
    mllib = fitted.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    res = mllib.select(vector_to_array("probability")[1].alias("p"), *FEATURES).collect()
    want = [r.p for r in res]
    x = np.array([[r[c] for c in FEATURES] for r in res])
    got = 1.0 / (1.0 + np.exp(-ens.margin(x)))
    assert np.allclose(got, want, atol=1e-9)
    phi = ens.shap_values(x)
    assert np.allclose(phi.sum(axis=1) + ens.expected_margin(), ens.margin(x))


def test_neighbouring_leaves_share_a_table_of_shapley_values():
    """A full tree of 32 leaves needs 8 lookups a row, with the same values."""
    draw = np.random.default_rng(3)
    cover = np.append(np.zeros(31), draw.integers(1, 9, 32))
    for node in range(30, -1, -1):
        cover[node] = cover[2 * node + 1] + cover[2 * node + 2]
    inner = [(0, n, int(draw.integers(0, 4)), float(draw.normal()), 2 * n + 1, 2 * n + 2, 0.0, cover[n]) for n in range(31)]
    leaves = [(0, n, -1, 0.0, -1, -1, float(draw.normal()), cover[n]) for n in range(31, 63)]
    ensemble, x = TreeEnsemble.from_rows(inner + leaves, 4), draw.normal(size=(20, 4))
    assert len(ensemble.leaf_tables()[0]) == 8
    assert np.allclose(ensemble.shap_values(x), brute_force_shapley(ensemble, x), atol=1e-12)


def test_folds_are_judged_in_one_pass_like_each_alone(spark):
    draw = np.random.default_rng(4)
    x = np.zeros((90, len(FEATURES)))
    x[:, V], x[:, D], x[:, T] = draw.integers(0, 4, 90), draw.integers(0, 60, 90), draw.integers(0, 60, 90)
    data = [(*map(float, values), int(draw.integers(0, 2)), k % 2) for k, values in enumerate(x)]
    rows = spark.createDataFrame(data, [*FEATURES, "churned", "fold"])
    found = training.fold_aucs(rows, [fixed_bundle()] * 3)
    assert found.keys() == {0, 1}
    for fold, auc in found.items():
        scored = model.model_outputs(rows.filter(F.col("fold") == fold), fixed_bundle(), attributions=False, keep=["churned"])
        assert auc == evaluation.roc_auc(scored, "churned", "probability").first()["auc"]


def test_training_rows_lie_in_few_partitions(spark, small_dir, monkeypatch):
    class Fitted(Exception):
        pass

    def fit(rows, *_):
        raise Fitted(rows.rdd.getNumPartitions())

    monkeypatch.setattr(boosting, "fit", fit)
    with pytest.raises(Fitted, match="^1$"):
        training.train(spark, small_dir)
