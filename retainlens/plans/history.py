"""Jobs over the score history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainlens.operators import history as ops
from retainlens.sources.tables import read_table


def run_latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's latest score and the last different tier before it."""
    return ops.latest_scores(read_table(spark, tables_dir, "score_history"))


LATEST_SCORES_SQL = """
WITH s AS (SELECT DISTINCT ON (id) * FROM score_history),
o AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY scored_at DESC, id DESC) AS rn,
             count(*) OVER (PARTITION BY account_id) AS scores FROM s),
l AS (SELECT * FROM o WHERE rn = 1),
p AS (SELECT o.account_id, arg_max(o.risk_tier, (epoch_us(o.scored_at), o.id)) AS previous_risk_tier
      FROM o JOIN l ON o.account_id = l.account_id WHERE o.risk_tier IS DISTINCT FROM l.risk_tier
      GROUP BY o.account_id)
SELECT l.account_id, l.id AS score_id, l.churn_probability, l.risk_tier, l.churn_drivers, l.scored_at,
       p.previous_risk_tier, l.scores
FROM l LEFT JOIN p ON l.account_id = p.account_id
"""


def run_score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score-to-score moves of every account."""
    return ops.score_trend(read_table(spark, tables_dir, "score_history"))


SCORE_TREND_SQL = """
WITH s AS (SELECT DISTINCT ON (id) * FROM score_history),
o AS (SELECT id, account_id, scored_at, churn_probability, risk_tier,
        lag(churn_probability) OVER w AS prev_probability, lag(risk_tier) OVER w AS prev_risk_tier
      FROM s WINDOW w AS (PARTITION BY account_id ORDER BY scored_at, id))
SELECT id, account_id, scored_at, churn_probability, prev_probability, prev_risk_tier,
       CAST(churn_probability - prev_probability AS DECIMAL(7, 4)) AS delta,
       coalesce(risk_tier <> prev_risk_tier, false) AS tier_changed
FROM o
"""


def run_tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly moves between risk tiers."""
    return ops.tier_transitions(read_table(spark, tables_dir, "score_history"))


TIER_TRANSITIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (id) * FROM score_history),
o AS (SELECT account_id, scored_at, risk_tier,
        lag(risk_tier) OVER (PARTITION BY account_id ORDER BY scored_at, id) AS from_tier FROM s)
SELECT CAST(date_trunc('week', scored_at AT TIME ZONE 'UTC') AS DATE) AS week_start, from_tier,
       risk_tier AS to_tier, count(*) AS moves, count(DISTINCT account_id) AS accounts
FROM o WHERE from_tier IS NOT NULL AND from_tier <> risk_tier
GROUP BY 1, 2, 3
"""


def run_track_changes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Accounts after writing each account's latest history score, with tier tracking.

    The previous tier becomes the old tier only when the tier changes
    (NULL-safe); otherwise it is kept.
    """
    from pyspark.sql import functions as F

    from retainlens.operators import updates
    from retainlens.plans.clock import report_clock

    accounts = read_table(spark, tables_dir, "accounts")
    latest = read_table(spark, tables_dir, "score_history").select(
        "account_id", "churn_probability", "risk_tier", "churn_drivers", F.col("scored_at").alias("last_scored_at")
    )
    return updates.score_columns(updates.apply_scores(accounts, latest, report_clock(accounts, as_of)))
