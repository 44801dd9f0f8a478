"""Jobs that follow interventions up: what they changed, how well scores had foreseen churn, and open cases for their managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainlens.operators import outcomes as ops
from retainlens.operators.drift import feature_drift
from retainlens.operators.handoff import case_handoff
from retainlens.operators.history import risk_episodes
from retainlens.plans.features import run_scoring_features, run_training_features
from retainlens.sources.tables import read_table


def run_intervention_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn risk before and after every intervention."""
    return ops.intervention_impact(read_table(spark, tables_dir, "interventions"), read_table(spark, tables_dir, "score_history"))


INTERVENTION_IMPACT_SQL = """
WITH before AS (
  SELECT i.id, arg_max({'p': s.churn_probability, 't': s.risk_tier}, (epoch_us(s.scored_at), s.id)) AS score
  FROM interventions i JOIN score_history s ON s.account_id = i.account_id AND s.scored_at <= i.started_at GROUP BY i.id
), after AS (
  SELECT i.id, arg_min({'p': s.churn_probability, 't': s.risk_tier}, (epoch_us(s.scored_at), s.id)) AS score
  FROM interventions i JOIN score_history s ON s.account_id = i.account_id AND s.scored_at > i.resolved_at GROUP BY i.id
)
SELECT i.id AS intervention_id, i.account_id, i.strategy, i.outcome, before.score.p AS before_probability,
       before.score.t AS before_tier, after.score.p AS after_probability, after.score.t AS after_tier,
       after.score.p - before.score.p AS change
FROM interventions i LEFT JOIN before ON before.id = i.id LEFT JOIN after ON after.id = i.id
"""


def run_model_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly accuracy of the scores that closed interventions started from."""
    return ops.model_performance(read_table(spark, tables_dir, "interventions"), read_table(spark, tables_dir, "score_history"))


MODEL_PERFORMANCE_SQL = """
WITH judged AS (
  SELECT i.id, CAST(date_trunc('month', i.started_at AT TIME ZONE 'UTC') AS DATE) AS month, i.outcome = 'churned' AS churned,
         CAST(arg_max(s.churn_probability, (epoch_us(s.scored_at), s.id)) AS DOUBLE) AS score
  FROM interventions i JOIN score_history s ON s.account_id = i.account_id AND s.scored_at <= i.started_at
  WHERE i.outcome IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT a.month, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM judged a JOIN judged b ON a.month = b.month AND a.churned AND NOT b.churned GROUP BY a.month
)
SELECT judged.month, count(*) AS cases, count(*) FILTER (churned) AS churned, avg(CAST(churned AS INT)) AS churn_rate,
       avg(score) AS mean_score, avg((score - CAST(churned AS INT)) ** 2) AS brier_score, any_value(roc_auc) AS roc_auc
FROM judged LEFT JOIN pairs ON pairs.month = judged.month GROUP BY judged.month
"""


def run_case_handoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open cases with account profile and conversation, ready for their managers."""
    return case_handoff(*(read_table(spark, tables_dir, name) for name in ("cases", "accounts", "csm_managers", "outreach_messages")))


CASE_HANDOFF_SQL = """
SELECT c.id AS case_id, c.account_id, c.priority, m.email AS csm_email, a.name AS account_name, a.risk_tier, a.churn_drivers,
  coalesce((SELECT list({'message_id': o.id, 'sent_at': o.sent_at, 'channel': o.channel, 'subject': o.subject, 'body_html': o.body_html,
                         'replied_at': o.replied_at, 'sentiment_detected': o.sentiment_detected} ORDER BY o.sent_at, o.id)
            FROM outreach_messages o WHERE o.intervention_id = c.intervention_id AND o.sent_at IS NOT NULL), []) AS conversation
FROM cases c LEFT JOIN accounts a ON a.id = c.account_id LEFT JOIN csm_managers m ON m.id = c.assigned_to
WHERE c.status IN ('Open', 'InProgress', 'Escalated')
"""


def run_strategy_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly results of each retention strategy."""
    return ops.strategy_effectiveness(read_table(spark, tables_dir, "interventions"), read_table(spark, tables_dir, "outreach_messages"))


STRATEGY_EFFECTIVENESS_SQL = """
SELECT CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month, strategy, count(*) AS interventions,
  count(*) FILTER (id IN (SELECT intervention_id FROM outreach_messages WHERE replied_at IS NOT NULL)) AS replied,
  count(outcome) AS closed, count(*) FILTER (outcome = 'churn_prevented') AS prevented, count(*) FILTER (outcome = 'churned') AS churned,
  prevented / nullif(closed, 0) AS prevented_rate,
  coalesce(sum(trigger_arr) FILTER (outcome = 'churn_prevented'), 0) AS revenue_kept,
  coalesce(sum(trigger_arr) FILTER (outcome = 'churned'), 0) AS revenue_lost
FROM interventions GROUP BY ALL
"""


def run_risk_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells at High or Critical risk and how soon an intervention followed."""
    return risk_episodes(read_table(spark, tables_dir, "score_history"), read_table(spark, tables_dir, "interventions"))


RISK_EPISODES_SQL = """
WITH scores AS (
  SELECT DISTINCT id, account_id, scored_at, churn_probability, risk_tier IN ('High', 'Critical') AS risky FROM score_history
), ordered AS (
  SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY account_id, risky ORDER BY scored_at, id) AS island,
         lead(scored_at) OVER w AS following FROM scores WINDOW w AS (PARTITION BY account_id ORDER BY scored_at, id)
), spells AS (
  SELECT account_id, arg_min(id, (epoch_us(scored_at), id)) AS first_score_id, min(scored_at) AS started_at,
         arg_max(coalesce(epoch_us(following), -1), (epoch_us(scored_at), id)) AS ended_us, count(*) AS scores, max(churn_probability) AS peak_probability
  FROM ordered WHERE risky GROUP BY account_id, island
), tries AS (
  SELECT s.first_score_id, arg_min({'id': i.id, 'at': i.started_at}, (epoch_us(i.started_at), i.id)) AS first
  FROM spells s JOIN interventions i ON i.account_id = s.account_id AND i.started_at >= s.started_at
       AND (s.ended_us < 0 OR epoch_us(i.started_at) < s.ended_us) GROUP BY s.first_score_id
)
SELECT s.first_score_id, account_id, started_at, CASE WHEN ended_us >= 0 THEN make_timestamptz(ended_us) END AS ended_at, scores, peak_probability,
       t.first.id AS intervention_id, (epoch_us(t.first.at) - epoch_us(started_at)) / 3600000000.0 AS hours_to_intervention
FROM spells s LEFT JOIN tries t ON t.first_score_id = s.first_score_id
"""


def run_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far today's accounts have moved from the training data, input by input."""
    return feature_drift(run_training_features(spark, tables_dir), run_scoring_features(spark, tables_dir))
