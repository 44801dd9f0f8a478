"""Score history operators against their SQL statements, and split-day edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from sql_comparison import assert_same_rows
from retainlens.operators import history
from retainlens.plans import history as plans

CASES = [
    (plans.run_latest_scores, plans.LATEST_SCORES_SQL),
    (plans.run_score_trend, plans.SCORE_TREND_SQL),
    (plans.run_tier_transitions, plans.TIER_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, run, sql):
    assert_same_rows(run(spark, sf_dir), duck, sql)


def test_previous_crosses_days_and_skips_empty_days(spark):
    t = dt.datetime
    rows = [
        (1, 7, t(2026, 1, 5, 23, 0), "Low"),
        (2, 7, t(2026, 1, 5, 23, 30), "High"),
        # a repeated delivery of score 2, identical
        (2, 7, t(2026, 1, 5, 23, 30), "High"),
        (3, 7, t(2026, 1, 9, 1, 0), "High"),
        (4, 7, t(2026, 1, 9, 1, 0), "Critical"),
        (5, 8, t(2026, 1, 9, 2, 0), "Low"),
    ]
    df = spark.createDataFrame(rows, "id long, account_id long, scored_at timestamp, risk_tier string")
    df = df.selectExpr("*", "CAST(0.5 AS DECIMAL(6,4)) AS churn_probability", "CAST(NULL AS long) AS scoring_run_id")
    got = {r.id: (r.prev_risk_tier, r.tier_changed) for r in history.score_trend(df).collect()}
    assert got == {1: (None, False), 2: ("Low", True), 3: ("High", False), 4: ("High", True), 5: (None, False)}
