"""Jobs that summarise activity and risk: weekly counts, risk mix, run checks.

Each ``run_*`` function takes a SparkSession and a folder of tables. The
``*_SQL`` constants state the same results as plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainlens.operators import aggregates as agg
from retainlens.plans.alerts import REPORT_CLOCK_SQL
from retainlens.plans.clock import report_clock, validation_clock
from retainlens.sources.tables import read_table

# Clock used by the freshness statements: latest score rounded up to the minute.
VALIDATION_CLOCK_SQL = (
    "SELECT date_trunc('minute', max(last_scored_at) AT TIME ZONE 'UTC' - INTERVAL 1 MICROSECOND)"
    " + INTERVAL 1 MINUTE AS as_of FROM accounts"
)


def run_weekly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six intervention counts per week."""
    return agg.weekly_stats(
        read_table(spark, tables_dir, "interventions"),
        read_table(spark, tables_dir, "outreach_messages"),
        read_table(spark, tables_dir, "cases"),
    )


# Every counted event becomes a row with its intervention's Monday; weeks then count rows by kind.
WEEKLY_STATS_SQL = """
WITH opened AS (
  SELECT id, outcome, CAST(date_trunc('week', started_at AT TIME ZONE 'UTC') AS DATE) AS monday FROM interventions
), happened AS (
  SELECT monday, 'opened' AS kind FROM opened
  UNION ALL SELECT monday, 'saved' FROM opened WHERE outcome = 'churn_prevented'
  UNION ALL SELECT monday, 'escalated' FROM opened JOIN cases ON cases.intervention_id = opened.id
  UNION ALL SELECT monday, 'message ' || status FROM opened JOIN outreach_messages o ON o.intervention_id = opened.id
)
SELECT monday AS week_start,
  sum(CAST(kind = 'opened' AS INT))::BIGINT AS accounts_intercepted,
  sum(CAST(kind LIKE 'message %' AND kind <> 'message Queued' AS INT))::BIGINT AS conversations_started,
  sum(CAST(kind = 'saved' AS INT))::BIGINT AS churn_prevented,
  sum(CAST(kind = 'escalated' AS INT))::BIGINT AS csm_escalations,
  sum(CAST(kind IN ('message Sent', 'message Delivered', 'message Opened', 'message Replied') AS INT))::BIGINT AS messages_sent,
  sum(CAST(kind = 'message Replied' AS INT))::BIGINT AS messages_replied
FROM happened GROUP BY monday
"""


def run_last_week_stats(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Last week's six counts, or no row."""
    clock = report_clock(read_table(spark, tables_dir, "accounts"), as_of)
    return agg.last_week_stats(
        read_table(spark, tables_dir, "interventions"),
        read_table(spark, tables_dir, "outreach_messages"),
        read_table(spark, tables_dir, "cases"),
        clock,
    )


LAST_WEEK_STATS_SQL = f"""
WITH clock AS ({REPORT_CLOCK_SQL}), w AS ({WEEKLY_STATS_SQL})
SELECT w.* FROM w, clock
WHERE w.week_start = CAST(date_trunc('week', clock.as_of - INTERVAL 7 DAY) AS DATE)
"""


def run_risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current risk mix over scored accounts."""
    return agg.risk_distribution(read_table(spark, tables_dir, "accounts"))


RISK_DISTRIBUTION_SQL = """
SELECT count(*) FILTER (WHERE risk_tier = 'Critical') AS critical,
       count(*) FILTER (WHERE risk_tier = 'High') AS high,
       count(*) FILTER (WHERE risk_tier = 'Medium') AS medium,
       count(*) FILTER (WHERE risk_tier = 'Low') AS low,
       count(*) AS total,
       CAST(round(avg(CAST(churn_probability AS DECIMAL(18, 8))), 4) AS DECIMAL(6, 4)) AS avg_churn_probability
FROM accounts WHERE churn_probability IS NOT NULL
"""


def run_tier_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and share per risk tier."""
    return agg.tier_shares(read_table(spark, tables_dir, "accounts"))


TIER_SHARES_SQL = """
WITH d(tier, tier_order) AS (VALUES ('Low', 1), ('Medium', 2), ('High', 3), ('Critical', 4)),
c AS (SELECT risk_tier, count(*) AS n FROM accounts WHERE risk_tier IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT d.tier, CAST(d.tier_order AS INTEGER) AS tier_order, coalesce(c.n, 0) AS accounts,
       CAST(coalesce(round(CAST(100.0 * coalesce(c.n, 0) AS DECIMAL(38, 12)) / t.total, 1), 0) AS DOUBLE) AS pct
FROM d LEFT JOIN c ON d.tier = c.risk_tier, t
"""


def run_score_freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Fresh-score check of the latest nightly run."""
    accounts = read_table(spark, tables_dir, "accounts")
    return agg.score_freshness(accounts, validation_clock(accounts, as_of))


SCORE_FRESHNESS_SQL = f"""
WITH clock AS ({VALIDATION_CLOCK_SQL})
SELECT count(*) AS scored, min(last_scored_at) AS earliest_score, max(last_scored_at) AS latest_score,
       count(*) > 0 AS valid
FROM accounts, clock WHERE (last_scored_at AT TIME ZONE 'UTC') > clock.as_of - INTERVAL 30 MINUTE
"""


def run_run_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Metrics of the latest nightly run: fresh-score bounds and tier counts."""
    accounts = read_table(spark, tables_dir, "accounts")
    return agg.run_metrics(accounts, validation_clock(accounts, as_of))


RUN_METRICS_SQL = f"""
WITH clock AS ({VALIDATION_CLOCK_SQL}),
f AS (SELECT * FROM accounts, clock WHERE (last_scored_at AT TIME ZONE 'UTC') > clock.as_of - INTERVAL 30 MINUTE),
t AS (SELECT risk_tier, count(*) AS n FROM f WHERE risk_tier IS NOT NULL GROUP BY 1)
SELECT (SELECT min(last_scored_at) FROM f) AS earliest_score, (SELECT max(last_scored_at) FROM f) AS latest_score,
       coalesce((SELECT map(list(risk_tier ORDER BY risk_tier), list(n ORDER BY risk_tier)) FROM t),
                MAP {{}}::MAP(VARCHAR, BIGINT)) AS tier_distribution
"""


def run_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churned and retained subscribers and the positive-class weight."""
    return agg.class_balance(read_table(spark, tables_dir, "subscriber_file"))


CLASS_BALANCE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE Churn = 'Yes') AS positives,
       count(*) FILTER (WHERE Churn IS DISTINCT FROM 'Yes') AS negatives,
       count(*) FILTER (WHERE Churn = 'Yes') / count(*)::DOUBLE AS positive_share,
       CASE WHEN count(*) FILTER (WHERE Churn = 'Yes') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE Churn IS DISTINCT FROM 'Yes') / (count(*) FILTER (WHERE Churn = 'Yes'))::DOUBLE
       END AS scale_pos_weight
FROM subscriber_file
"""


def run_account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts in total, by tier, by plan and with a manager."""
    return agg.account_summary(read_table(spark, tables_dir, "accounts"))


ACCOUNT_SUMMARY_SQL = """
SELECT 'total' AS dimension, 'all' AS value, count(*) AS accounts FROM accounts
UNION ALL SELECT 'risk_tier', risk_tier, count(*) FROM accounts GROUP BY risk_tier
UNION ALL SELECT 'plan_type', plan_type, count(*) FROM accounts GROUP BY plan_type
UNION ALL SELECT 'with_csm', 'yes', count(*) FROM accounts WHERE csm_id IS NOT NULL
"""


def run_response_time_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies and mean response hours per intervention week."""
    return agg.response_time_weekly(
        read_table(spark, tables_dir, "interventions"), read_table(spark, tables_dir, "outreach_messages")
    )


RESPONSE_TIME_WEEKLY_SQL = """
WITH r AS (
  SELECT intervention_id, epoch_us(replied_at) - epoch_us(sent_at) AS us FROM outreach_messages
  WHERE sent_at IS NOT NULL AND replied_at IS NOT NULL AND replied_at >= sent_at)
SELECT CAST(date_trunc('week', i.started_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(r.us) AS replies,
       CAST(round(CAST(sum(r.us) AS DECIMAL(38, 6)) / (count(r.us) * 3600000000), 2) AS DECIMAL(6, 2))
         AS avg_response_time_hours
FROM interventions i LEFT JOIN r ON r.intervention_id = i.id
GROUP BY 1
"""


def run_run_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores per run by tier, from the deduplicated history."""
    return agg.run_tier_counts(read_table(spark, tables_dir, "score_history"), read_table(spark, tables_dir, "scoring_runs"))


RUN_TIER_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT ON (id) * FROM score_history WHERE scoring_run_id IS NOT NULL)
SELECT s.scoring_run_id, r.status, count(*) AS scores,
  count(*) FILTER (WHERE s.risk_tier = 'Low') AS low, count(*) FILTER (WHERE s.risk_tier = 'Medium') AS medium,
  count(*) FILTER (WHERE s.risk_tier = 'High') AS high, count(*) FILTER (WHERE s.risk_tier = 'Critical') AS critical,
  CAST(round(avg(CAST(s.churn_probability AS DECIMAL(18, 8))), 4) AS DECIMAL(6, 4)) AS avg_churn_probability,
  min(s.scored_at) AS earliest_score, max(s.scored_at) AS latest_score
FROM s LEFT JOIN scoring_runs r ON r.id = s.scoring_run_id
GROUP BY s.scoring_run_id, r.status
"""


def run_csm_workload(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """What each customer success manager has to look after."""
    names = ("csm_managers", "accounts", "tasks", "cases")
    managers, accounts, tasks, cases = (read_table(spark, tables_dir, name) for name in names)
    return agg.csm_workload(managers, accounts, tasks, cases, report_clock(accounts, as_of))


CSM_WORKLOAD_SQL = """
WITH clock AS (SELECT date_trunc('day', max(last_scored_at) AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS as_of FROM accounts),
work AS (
  SELECT csm_id AS owner, 'account' AS kind, risk_tier IN ('High', 'Critical') AS urgent, annual_revenue AS revenue FROM accounts
  UNION ALL
  SELECT assigned_to, 'task', due_date < clock.as_of AT TIME ZONE 'UTC', 0 FROM tasks, clock WHERE status IN ('Open', 'InProgress')
  UNION ALL
  SELECT assigned_to, 'case', false, 0 FROM cases WHERE status NOT IN ('Resolved', 'Closed')),
owned AS (SELECT m.id, w.* FROM work w LEFT JOIN csm_managers m ON m.id = w.owner),
owners AS (SELECT id, name FROM csm_managers UNION ALL SELECT NULL, NULL)
SELECT o.id AS csm_id, o.name,
  count(*) FILTER (kind = 'account') AS accounts,
  count(*) FILTER (kind = 'account' AND urgent) AS at_risk_accounts,
  CAST(coalesce(sum(revenue) FILTER (kind = 'account' AND urgent), 0) AS DECIMAL(22, 2)) AS at_risk_revenue,
  count(*) FILTER (kind = 'task') AS open_tasks,
  count(*) FILTER (kind = 'task' AND urgent) AS overdue_tasks,
  count(*) FILTER (kind = 'case') AS open_cases
FROM owners o LEFT JOIN owned w ON w.id IS NOT DISTINCT FROM o.id
GROUP BY o.id, o.name
"""
