"""How far accounts have moved from the data that the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.operators.ranking import running_sums
from retainlens.schema import FEATURES


def feature_drift(training: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each model input the mean of both sides and the largest gap between their distributions.

    `drift` is the Kolmogorov-Smirnov distance: 0 for equal distributions, 1 for ones that don't
    overlap. A NULL input counts as 0. A side without rows has no mean, and then there is no drift.
    Both sides are first counted by input and value, so most inputs come down to a few rows.
    """

    def long(rows: DataFrame, is_training: int) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.coalesce(name, F.lit(0.0)).alias("value")) for name in FEATURES]))
        return rows.select(each.alias("x")).select("x.*", F.lit(is_training).alias("t"), F.lit(1 - is_training).alias("a"))

    counts = long(training, 1).unionByName(long(accounts, 0)).groupBy("feature", "value").agg(F.sum("t").alias("t"), F.sum("a").alias("a"))
    up_to = running_sums(counts, ["feature"], "value", ["t", "a"])
    totals = up_to.groupBy("feature").agg(
        F.sum("t").alias("ts"), F.sum("a").alias("as"), F.sum(F.col("t") * F.col("value")).alias("tv"), F.sum(F.col("a") * F.col("value")).alias("av")
    )
    gap = F.abs(F.try_divide("t_up_to", "ts") - F.try_divide("a_up_to", "as"))
    drift = up_to.join(totals, "feature").groupBy("feature").agg(F.max(gap).alias("drift"))
    names = training.sparkSession.createDataFrame([(name,) for name in FEATURES], "feature string")
    return names.join(totals, "feature", "left").join(drift, "feature", "left").select(
        "feature", F.try_divide("tv", "ts").alias("training_mean"), F.try_divide("av", "as").alias("accounts_mean"), "drift"
    )
