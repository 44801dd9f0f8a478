"""Jobs over the account snapshot: today's alerts and the lists built from them.

Each ``run_*`` function takes a SparkSession and a folder of tables and returns
a DataFrame. The ``*_SQL`` constants state the same results as plain SQL over
the tables, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainlens.operators import alerts as ops
from retainlens.plans.clock import report_clock
from retainlens.sources.tables import read_table

# Clock used by the SQL statements: midnight UTC after the latest score.
REPORT_CLOCK_SQL = (
    "SELECT date_trunc('day', max(last_scored_at) AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS as_of FROM accounts"
)


def run_churn_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts newly at High or Critical risk with their manager's contact."""
    return ops.churn_alerts(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "csm_managers"))


def run_route_strategy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strategy, task priority and case flag of each alert."""
    return ops.route_strategy(run_churn_alerts(spark, tables_dir))


ROUTE_STRATEGY_SQL = """
SELECT id, risk_tier, annual_revenue,
  CASE WHEN risk_tier = 'Critical' AND coalesce(annual_revenue, 0) > 50000 THEN 'csm_escalation'
       WHEN risk_tier = 'Critical' THEN 'auto_outreach' ELSE 'product_tip' END AS strategy,
  CASE WHEN risk_tier = 'Critical' AND coalesce(annual_revenue, 0) > 50000 THEN 'Urgent'
       WHEN risk_tier = 'Critical' THEN 'High' ELSE 'Medium' END AS task_priority,
  (risk_tier = 'Critical' AND coalesce(annual_revenue, 0) > 50000) AS case_needed
FROM accounts
WHERE risk_tier IN ('High', 'Critical') AND intervention_status = 'None'
  AND risk_tier IS DISTINCT FROM previous_risk_tier
"""


def run_driver_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top driver, readable label and product tip of every account."""
    return ops.driver_labels(read_table(spark, tables_dir, "accounts"))


def _labels_values() -> str:
    return ", ".join(f"('{k}', '{v.replace(chr(39), chr(39) * 2)}')" for k, v in ops.DRIVER_LABELS.items())


DRIVER_LABELS_SQL = f"""
WITH d AS (
  SELECT id, coalesce(CASE WHEN json_valid(churn_drivers) AND json_type(churn_drivers) = 'ARRAY'
                           THEN json_extract_string(churn_drivers, '$[0].driver') END,
                      'days_since_last_login') AS top_driver
  FROM accounts),
labels(k, v) AS (VALUES {_labels_values()})
SELECT d.id, d.top_driver, coalesce(labels.v, replace(d.top_driver, '_', ' ')) AS driver_label,
  CASE d.top_driver WHEN 'days_since_last_login' THEN 'dashboard'
                    WHEN 'events_per_month_trend' THEN 'agenda_builder'
                    WHEN 'support_ticket_velocity' THEN 'help_centre' ELSE 'live_polling' END AS tip_key
FROM d LEFT JOIN labels ON d.top_driver = labels.k
"""


def run_ranked_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts in the order the daily run handles them."""
    return ops.ranked_alerts(run_churn_alerts(spark, tables_dir))


RANKED_ALERTS_SQL = """
SELECT id, churn_probability,
  CAST(row_number() OVER (ORDER BY churn_probability DESC NULLS FIRST, id) AS INTEGER) AS position
FROM accounts
WHERE risk_tier IN ('High', 'Critical') AND intervention_status = 'None'
  AND risk_tier IS DISTINCT FROM previous_risk_tier
"""


def run_at_risk_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High and Critical accounts not in any intervention."""
    return ops.at_risk_accounts(read_table(spark, tables_dir, "accounts"))


def run_pending_followups(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """First messages still unanswered 48 hours after sending."""
    accounts = read_table(spark, tables_dir, "accounts")
    clock = report_clock(accounts, as_of)
    return ops.pending_followups(read_table(spark, tables_dir, "outreach_messages"), accounts, clock)


def run_risk_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's tier recomputed from its stored probability."""
    return ops.risk_tiers(read_table(spark, tables_dir, "accounts"))


RISK_TIER_SQL = """
SELECT id, CASE WHEN churn_probability IS NULL THEN NULL
                WHEN churn_probability >= 0 AND churn_probability < 0.3 THEN 'Low'
                WHEN churn_probability >= 0.3 AND churn_probability < 0.5 THEN 'Medium'
                WHEN churn_probability >= 0.5 AND churn_probability < 0.7 THEN 'High'
                ELSE 'Critical' END AS tier
FROM accounts
"""


def run_attention_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's alerts in handling order, each with its strategy and top driver."""
    routed = ops.routed_alerts(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "csm_managers"))
    ranked = ops.ranked_alerts(routed)
    return ranked.join(routed.drop("churn_probability"), "id").select(
        "position", "id", "name", "risk_tier", "churn_probability", "annual_revenue", "strategy",
        "task_priority", "case_needed", "top_driver", "driver_label", "csm_name", "csm_email",
    )


ATTENTION_LIST_SQL = f"""
WITH r AS ({RANKED_ALERTS_SQL}), s AS ({ROUTE_STRATEGY_SQL}), d AS ({DRIVER_LABELS_SQL})
SELECT position, id, accounts.name, s.risk_tier, r.churn_probability, s.annual_revenue, strategy, task_priority, case_needed,
       top_driver, driver_label, owner.name AS csm_name, owner.email AS csm_email
FROM r JOIN s USING (id) JOIN d USING (id) JOIN accounts USING (id) LEFT JOIN csm_managers owner ON owner.id = accounts.csm_id
"""
