"""Scoring jobs: predictions, attributions, top drivers and full account scores.

Each takes the bundle trained on the same tables (trained and saved on first
use, then reloaded from the shared work folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainlens.operators import model
from retainlens.plans.clock import report_clock
from retainlens.plans.training import current_bundle
from retainlens.sources.tables import read_table


def run_predict(spark: SparkSession, tables_dir: str, bundle: model.Bundle | None = None) -> DataFrame:
    """Churn probability and predicted class of every account."""
    bundle = bundle or current_bundle(spark, tables_dir)
    return model.predict(read_table(spark, tables_dir, "accounts"), bundle)


def run_shapley_attributions(spark: SparkSession, tables_dir: str, bundle: model.Bundle | None = None) -> DataFrame:
    """Exact per-feature Shapley values of every account's score."""
    bundle = bundle or current_bundle(spark, tables_dir)
    return model.shapley_attributions(read_table(spark, tables_dir, "accounts"), bundle)


def run_top_drivers(spark: SparkSession, tables_dir: str, bundle: model.Bundle | None = None, top_n: int = 3) -> DataFrame:
    """Top churn drivers of every account."""
    bundle = bundle or current_bundle(spark, tables_dir)
    return model.top_drivers(read_table(spark, tables_dir, "accounts"), bundle, top_n)


def run_score_accounts(
    spark: SparkSession, tables_dir: str, bundle: model.Bundle | None = None, scored_at=None, compute_drivers: bool = True
) -> DataFrame:
    """Probability, tier, drivers and score time of every account."""
    bundle = bundle or current_bundle(spark, tables_dir)
    accounts = read_table(spark, tables_dir, "accounts")
    return model.score_accounts(accounts, bundle, report_clock(accounts, scored_at), compute_drivers)
