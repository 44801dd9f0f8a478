"""Trees of several training sets grown together: the same as fits of their own, in the jobs of a single fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlens.operators import boosting, model
from retainlens.schema import FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    """Inputs with many values, few values and one value, and labels that follow some of them."""
    draw = np.random.default_rng(5)
    x = np.zeros((3000, len(FEATURES)))
    x[:, 0], x[:, 1], x[:, 2] = draw.integers(0, 50, 3000), draw.integers(-20, 20, 3000) / 10, draw.integers(0, 40, 3000)
    x[:, 6:12] = draw.random((3000, 6)) < [0.5, 0.5, 0.3, 0.2, 0.1, 0.01]
    label = x[:, 0] / 30 - x[:, 1] + x[:, 6] * x[:, 7] + draw.normal(size=3000) > 1.5
    data = [(*map(float, values), int(churned), k % 3) for k, (values, churned) in enumerate(zip(x, label))]
    return spark.createDataFrame(data, [*FEATURES, "churned", "fold"]).coalesce(1).cache()


def test_fits_equal_those_of_mllib_and_leave_their_fold_out(spark, rows, tmp_path):
    spark.sparkContext.setJobGroup("boosting", "boosting")
    found = boosting.fit(rows, FEATURES, "churned", "fold", [-1, 0, 1, 2], [2.0] * 4, trees=4, depth=3, step=0.1, bins=64)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")
    spark.sparkContext.setJobGroup("tests", "tests")
    assert len(jobs) <= 4 * 3 + 8
    x = rows.select(*FEATURES).toPandas().to_numpy()
    for bins in (64, 32):
        ensemble, shares = boosting.fit(rows, FEATURES, "churned", "fold", [-1], [2.0], trees=4, depth=3, step=0.1, bins=bins)[0]
        fitted = model.fit_gbt(rows.withColumn("_w", F.col("churned") + 1.0), "_w", {"maxIter": 4, "maxDepth": 3, "maxBins": bins})
        wanted = model.ensemble_from_mllib(fitted, spark, str(tmp_path))
        assert np.allclose(ensemble.margin(x), wanted.margin(x), atol=1e-9)
        assert np.allclose(shares, fitted.featureImportances.toArray(), atol=0.02)
        assert bins == 32 or np.allclose(found[0][0].margin(x), wanted.margin(x), atol=1e-9)
    alone = boosting.fit(rows.filter("fold != 1"), FEATURES, "churned", "fold", [-1], [2.0], trees=4, depth=3, step=0.1, bins=64)
    assert np.allclose(alone[0][0].margin(x), found[2][0].margin(x), atol=1e-9)


def test_inputs_without_any_difference_give_trees_of_one_leaf(rows):
    constant = rows.select(*[F.lit(1.0).alias(name) for name in FEATURES], "churned", "fold")
    (ensemble, shares), = boosting.fit(constant, FEATURES, "churned", "fold", [-1], [1.0], trees=2, depth=3, step=0.1, bins=64)
    assert len(ensemble.tree) == 2 and not shares.any()


def test_merged_values_keep_their_weights_and_quantiles():
    values, weights = boosting.value_weights(np.arange(100_000.0), np.ones(100_000))
    assert len(values) <= boosting.SUMMARY_VALUES and weights.sum() == 100_000
    assert np.allclose(boosting.cut_points(values, weights, 4), [25_000, 50_000, 75_000], atol=50)


def test_rows_are_worked_on_in_blocks_of_bounded_size(spark):
    rows = spark.range(40_000).select(*[(F.col("id") % 7).cast("double").alias(name) for name in FEATURES], F.lit(1).alias("churned"), F.lit(0).alias("fold"))
    columns = boosting.Columns.of({0: np.arange(6) + 0.5}, 64)
    blocks = boosting.packed_blocks(rows.coalesce(1), FEATURES, "churned", "fold", columns, 2, 1)
    sizes = blocks.map(lambda block: len(block[1])).collect()
    assert sum(sizes) == 40_000 and max(sizes) <= boosting.BLOCK_ROWS


def test_rows_reach_the_leaves_of_trees_with_more_nodes_than_bits_in_a_word(rows):
    (ensemble, _), = boosting.fit(rows, FEATURES, "churned", "fold", [-1], [2.0], trees=2, depth=9, step=0.1, bins=64)
    data = rows.select(*FEATURES, "churned").toPandas().to_numpy()
    leaves, places = np.unique(ensemble.leaves_of(data[:, :-1]), return_inverse=True)
    reached = np.bincount(places.reshape(-1), np.repeat(data[:, -1] + 1.0, 2))
    assert len(leaves) > 2 * boosting.WORD and np.allclose(reached, ensemble.cover[leaves])


def test_few_rows_are_not_spread_over_many_tasks(spark):
    rows = spark.range(160_000).select(*[(F.col("id") % 7).cast("double").alias(name) for name in FEATURES], (F.col("id") % 2).alias("churned"), F.lit(0).alias("fold"))
    spark.sparkContext.setJobGroup("few rows", "few rows")
    boosting.fit(rows, FEATURES, "churned", "fold", [-1], [1.0], trees=2, depth=2, step=0.1, bins=64)
    tracker = spark.sparkContext.statusTracker()
    jobs = sorted(tracker.getJobIdsForGroup("few rows"))
    spark.sparkContext.setJobGroup("tests", "tests")
    assert [tracker.getStageInfo(max(tracker.getJobInfo(job).stageIds)).numTasks for job in jobs[-3:]] == [1, 1, 1]
