"""Ranks and AUC on more keys than one range-partition sample covers, and strict parsing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlens.functions.columns import parse_drivers
from retainlens.operators.evaluation import roc_auc
from retainlens.operators.ranking import global_rank


@pytest.fixture(scope="module")
def many(spark):
    """A million distinct scores with labels that follow them loosely, and a column nobody needs."""
    mixed = F.pmod(F.xxhash64("id"), F.lit(1_000_003))
    label = (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_003)) < mixed).cast("int")
    return spark.range(1_000_000).select("id", (mixed + F.col("id") / 1e7).alias("score"), label.alias("label"), F.lit("extra").alias("other"))


def test_exact_auc_of_a_million_scores(many):
    rows = many.select("score", "label").toPandas().sort_values("score")
    positive = rows["label"].to_numpy() == 1
    below = np.cumsum(~positive)[positive].sum()
    found = roc_auc(many).first()
    assert found.positives == positive.sum()
    assert found.auc == pytest.approx(below / (positive.sum() * (~positive).sum()), abs=1e-12)


def test_ranks_of_a_million_rows_have_no_gaps(many):
    ranked = global_rank(many, [F.col("score"), F.col("id")], "place").select("score", "place").toPandas().sort_values("score", kind="stable")
    assert (ranked["place"].to_numpy() == np.arange(1, len(ranked) + 1)).all()


@pytest.mark.parametrize("text,valid", [
    ('[{"driver": "a", "impact": 1.5}]', True),
    ("[]", True),
    ("[{'driver': 'a', 'impact': 1.5}]", False),
    ('[{"driver": "a", "impact": 1.5}] and more]', False),
    ('[{"driver": "a", "impact": 1.5}], [1]', False),
    ('{"driver": "a", "impact": 1.5}', False),
    ("", False),
    (None, False),
])
def test_only_one_json_list_counts_as_drivers(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(parse_drivers(F.col("t")).isNotNull().alias("v")).first()
    assert row.v == valid
