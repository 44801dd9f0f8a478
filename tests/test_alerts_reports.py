"""Alert lists and activity summaries against their SQL statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retainlens.operators import aggregates
from retainlens.operators import alerts as ops
from retainlens.plans import alerts, reports
from retainlens.sources.tables import read_table
from sql_comparison import assert_same_rows

CASES = [
    (alerts.run_route_strategy, alerts.ROUTE_STRATEGY_SQL),
    (alerts.run_driver_labels, alerts.DRIVER_LABELS_SQL),
    (alerts.run_ranked_alerts, alerts.RANKED_ALERTS_SQL),
    (alerts.run_risk_tier, alerts.RISK_TIER_SQL),
    (reports.run_weekly_stats, reports.WEEKLY_STATS_SQL),
    (reports.run_last_week_stats, reports.LAST_WEEK_STATS_SQL),
    (reports.run_risk_distribution, reports.RISK_DISTRIBUTION_SQL),
    (reports.run_tier_shares, reports.TIER_SHARES_SQL),
    (reports.run_score_freshness, reports.SCORE_FRESHNESS_SQL),
    (reports.run_run_metrics, reports.RUN_METRICS_SQL),
    (reports.run_class_balance, reports.CLASS_BALANCE_SQL),
    (reports.run_account_summary, reports.ACCOUNT_SUMMARY_SQL),
    (reports.run_response_time_weekly, reports.RESPONSE_TIME_WEEKLY_SQL),
    (reports.run_run_tier_counts, reports.RUN_TIER_COUNTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, run, sql):
    assert_same_rows(run(spark, sf_dir), duck, sql)


def _accounts(spark, small_dir, rows):
    """Accounts with the given ids and columns; everything else is that of some account in the table."""
    given = spark.createDataFrame(rows, "id long, risk_tier string, previous_risk_tier string, intervention_status string, csm_id long")
    some = read_table(spark, small_dir, "accounts").orderBy("id").limit(1).drop(*given.columns)
    return given.crossJoin(some)


def test_alerts_need_a_new_tier_and_no_intervention(spark, small_dir):
    rows = [
        (1, "High", "Low", "None", 5), (2, "Critical", None, "None", 6), (3, "High", "High", "None", 5), (4, "Medium", "Low", "None", 5),
        (5, "High", "Low", "Active", 5), (6, None, "Low", "None", 5), (7, "Critical", "High", "None", None), (8, "high", "Low", "None", 5),
    ]
    accounts = _accounts(spark, small_dir, rows)
    managers = spark.createDataFrame([(5, "Ann", "ann@example.com", False)], "id long, name string, email string, is_active boolean")
    found = {row.id: (row.csm_name, row.csm_email, row.annual_revenue) for row in ops.churn_alerts(accounts, managers).collect()}
    revenue = accounts.first().annual_revenue
    assert found == {1: ("Ann", "ann@example.com", revenue), 2: (None, None, revenue), 7: (None, None, revenue)}
    assert {row.id for row in ops.at_risk_accounts(accounts).collect()} == {1, 2, 3, 7}


def test_followups_wait_more_than_48_hours(spark, small_dir):
    now, hour = dt.datetime(2026, 3, 10), dt.timedelta(hours=1)
    sent = [
        (1, 1, "Sent", False, 49.5, False), (2, 1, "Sent", False, 48, False), (3, 1, "Delivered", False, 90, False), (4, 1, "Sent", True, 90, False),
        (5, 1, "Sent", False, 90, True), (6, 9, "Sent", False, 90, False),
    ]
    rows = [(k, account, status, again, now - wait * hour, now if replied else None, 3, "Email") for k, account, status, again, wait, replied in sent]
    columns = "id long, account_id long, status string, is_followup boolean, sent_at timestamp, replied_at timestamp, intervention_id long, channel string"
    accounts = _accounts(spark, small_dir, [(1, "High", "Low", "None", 5)])
    found = ops.pending_followups(spark.createDataFrame(rows, columns), accounts, now).collect()
    assert [(row.message_id, row.intervention_id, row.risk_tier, row.hours_since_sent) for row in found] == [(1, 3, "High", 49.5)]


def test_means_are_rounded_once(spark):
    scores = spark.range(20_001).select(F.when(F.col("id") == 0, "0.1234").when(F.col("id") % 2 == 0, "0.1234").otherwise("0.1235").alias("p"))
    mean = aggregates.risk_distribution(scores.selectExpr("cast(p as decimal(6,4)) churn_probability", "'Low' risk_tier")).first()
    assert mean.avg_churn_probability == Decimal("0.1234"), "the mean is just below the middle"


def test_reply_times_may_add_up_to_more_than_a_long(spark):
    start = dt.datetime(2026, 3, 2)
    messages = spark.range(30_000).selectExpr("1L intervention_id", "timestamp'1000-01-01' sent_at", "timestamp'2026-03-02' replied_at")
    brief = spark.createDataFrame([(2, start, start + dt.timedelta(hours=k)) for k in (1, 2)], "intervention_id long, sent_at timestamp, replied_at timestamp")
    interventions = spark.createDataFrame([(2, start)], "id long, started_at timestamp")
    assert aggregates.response_time_weekly(interventions, messages.unionByName(brief)).first().avg_response_time_hours == Decimal("1.50")
