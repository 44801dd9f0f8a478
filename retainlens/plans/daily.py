"""The daily alert job and its parts, and the simple risk mail.

The alert job derives everything from one materialised frame of routed
alerts: interventions, first messages, tasks, cases and outbox rows are
appended, and the accounts snapshot with alerted accounts set Active is
written last. Ids are hashed from the account and the run clock and each table
is checked for its own, so a retry after a failure adds just the rows that are
missing, and a rerun finds no new alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.functions import html_escape, stable_id, ts_lit
from retainlens.operators import alerts, messages, updates
from retainlens.plans.clock import report_clock
from retainlens.sources.tables import new_output_dir, read_table, write_snapshot


def _inputs(spark: SparkSession, tables_dir: str, as_of):
    accounts = read_table(spark, tables_dir, "accounts")
    managers = read_table(spark, tables_dir, "csm_managers")
    return accounts, managers, report_clock(accounts, as_of)


def _routed(spark, tables_dir, as_of):
    accounts, managers, clock = _inputs(spark, tables_dir, as_of)
    return alerts.routed_alerts(accounts, managers), accounts, clock


def run_open_interventions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """New Active interventions, one per alert."""
    routed, _, clock = _routed(spark, tables_dir, as_of)
    new = updates.open_interventions(routed, read_table(spark, tables_dir, "interventions"), clock)
    return new.select("id", "account_id", "csm_id", "trigger_risk_tier", "trigger_arr", "strategy", "status", "started_at")


def run_log_outreach(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """First outreach message of each alert."""
    routed, _, clock = _routed(spark, tables_dir, as_of)
    existing = read_table(spark, tables_dir, "outreach_messages")
    msgs = updates.log_outreach(messages.outreach_outbox(routed), existing, clock)
    return msgs.select(
        "account_id", "intervention_id", "channel", "status", "recipient_email", "is_followup", "sent_at", "subject", "body_html"
    )


def run_create_tasks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One open follow-up task per alert."""
    routed, _, clock = _routed(spark, tables_dir, as_of)
    tasks = updates.create_tasks(routed, read_table(spark, tables_dir, "tasks"), clock)
    return tasks.select("account_id", "intervention_id", "assigned_to", "priority", "status", "due_date", "title", "description")


def run_open_cases(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Escalation cases of the alerts that need one."""
    routed, _, clock = _routed(spark, tables_dir, as_of)
    cases = updates.open_cases(routed, read_table(spark, tables_dir, "cases"), clock)
    return cases.select("account_id", "intervention_id", "assigned_to", "priority", "status", "escalated_at", "title")


def run_mark_intervened(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every account's status after alerted accounts are set Active."""
    accounts, _, clock = _inputs(spark, tables_dir, as_of)
    marked = updates.mark_intervened(accounts, clock)
    return marked.select("id", "intervention_status", "updated_at")


def run_outreach_outbox(spark: SparkSession, tables_dir: str, wording: messages.Wording | None = None) -> DataFrame:
    """One outreach email per alert."""
    accounts, managers, _ = _inputs(spark, tables_dir, "1970-01-01")
    return messages.outreach_outbox(alerts.routed_alerts(accounts, managers), wording)


def run_escalation_outbox(spark: SparkSession, tables_dir: str, wording: messages.Wording | None = None) -> DataFrame:
    """A notice to the manager of each alert that needs a case."""
    accounts, managers, _ = _inputs(spark, tables_dir, "1970-01-01")
    return messages.escalation_outbox(alerts.routed_alerts(accounts, managers), wording)


def run_simple_risk_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The simple daily mail to High and Critical accounts; nothing is written back."""
    return messages.risk_outbox(alerts.at_risk_accounts(read_table(spark, tables_dir, "accounts")))


def daily_churn_alerts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of=None,
    wording: messages.Wording | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Run the alert job; returns the per-alert result and the written paths.

    Written under ``output_dir``: ``alerts`` (the materialised routed alerts),
    appended rows of ``interventions``, ``outreach_messages``, ``tasks`` and
    ``cases``, the two outboxes, and finally the new ``accounts`` snapshot.
    """
    accounts, managers, clock = _inputs(spark, tables_dir, as_of)
    out = output_dir or new_output_dir(spark, "daily-alerts")
    routed = write_snapshot(alerts.routed_alerts(accounts, managers), f"{out}/alerts")
    held = {t: read_table(spark, tables_dir, t) for t in ("interventions", "outreach_messages", "tasks", "cases")}
    outreach = write_snapshot(messages.outreach_outbox(routed, wording), f"{out}/outreach_outbox")
    write_snapshot(messages.escalation_outbox(routed, wording), f"{out}/escalation_outbox")
    write_snapshot(updates.open_interventions(routed, held["interventions"], clock), f"{out}/interventions")
    write_snapshot(updates.log_outreach(outreach, held["outreach_messages"], clock), f"{out}/outreach_messages")
    write_snapshot(updates.create_tasks(routed, held["tasks"], clock), f"{out}/tasks")
    write_snapshot(updates.open_cases(routed, held["cases"], clock), f"{out}/cases")
    write_snapshot(updates.mark_intervened(accounts, clock), f"{out}/accounts")
    result = routed.select(
        F.col("id").alias("account_id"),
        updates.intervention_id(F.col("id"), clock).alias("intervention_id"),
        "strategy",
        "task_priority",
        "case_needed",
        "csm_id",
        "top_driver",
    )
    paths = {t: f"{out}/{t}" for t in ("alerts", "interventions", "outreach_messages", "tasks", "cases", "accounts")}
    return result, paths


def run_daily_churn_alerts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The daily alert job over a folder of tables, writing to a new output folder."""
    result, _ = daily_churn_alerts(spark, tables_dir, as_of=as_of)
    return result


def second_touch(pending: DataFrame, interventions: DataFrame, messages_: DataFrame, tasks_: DataFrame, as_of):
    """Second touch for unanswered first messages, and wins for answered ones.

    Returns (follow-up messages, unresolved-conversation tasks, wins). Ids
    derive from the message, and rows that `messages_` and `tasks_` already
    hold are left out, so a later run doesn't repeat them. A win is an
    intervention without an outcome that has a reply with positive sentiment.
    """
    now = ts_lit(as_of)
    iv = interventions.select(F.col("id").alias("_iid"), "csm_id")
    p = pending.join(iv, pending["intervention_id"] == iv["_iid"], "left")
    followups = p.select(
        stable_id("followup", F.col("message_id")).alias("id"),
        F.col("message_id").alias("first_message_id"),
        "intervention_id",
        "account_id",
        F.lit("Email").alias("channel"),
        F.lit("Following up on my last note").alias("subject"),
        F.concat(
            F.lit("<p>Hi "), F.coalesce(html_escape(F.substring_index(F.col("account_name"), " ", 1)), F.lit("")),
            F.lit(",</p><p>I wanted to make sure my last message reached you. Is there anything we can help with?</p>"),
        ).alias("body_html"),
        F.col("account_email").alias("recipient_email"),
        F.lit("Queued").alias("status"),
        F.lit(True).alias("is_followup"),
        now.alias("created_at"),
    )
    tasks = p.select(
        stable_id("unresolved", F.col("message_id")).alias("id"),
        F.col("message_id").alias("first_message_id"),
        "intervention_id",
        "account_id",
        F.col("csm_id").alias("assigned_to"),
        F.concat(F.lit("Unanswered outreach: "), F.col("account_name")).alias("title"),
        F.format_string("No reply %.1f hours after the first message.", F.col("hours_since_sent")).alias("description"),
        F.lit("High").alias("priority"),
        F.lit("Open").alias("status"),
        (now + F.expr("INTERVAL 2 DAYS")).alias("due_date"),
        now.alias("created_at"),
    )
    positive = (F.col("status") == F.lit("Replied")) & (F.col("sentiment_detected") == F.lit("Positive"))
    replied = messages_.filter(positive).select(F.col("intervention_id").alias("_rid")).distinct()
    wins = interventions.filter(F.col("outcome").isNull()).join(
        replied, interventions["id"] == replied["_rid"], "left_semi"
    ).select(
        F.col("id").alias("intervention_id"),
        "account_id",
        F.lit("churn_prevented").alias("outcome"),
        F.lit("Completed").alias("status"),
        now.alias("resolved_at"),
    )
    return updates.not_in(followups, messages_), updates.not_in(tasks, tasks_), wins


def run_second_touch_followups(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Follow-up messages and tasks for unanswered outreach; wins are written alongside."""
    accounts = read_table(spark, tables_dir, "accounts")
    clock = report_clock(accounts, as_of)
    msgs = read_table(spark, tables_dir, "outreach_messages")
    pending = alerts.pending_followups(msgs, accounts, clock)
    interventions, tasks = (read_table(spark, tables_dir, t) for t in ("interventions", "tasks"))
    followups, tasks, wins = second_touch(pending, interventions, msgs, tasks, clock)
    out = new_output_dir(spark, "second-touch")
    f = write_snapshot(followups, f"{out}/outreach_messages")
    t = write_snapshot(tasks, f"{out}/tasks")
    write_snapshot(wins, f"{out}/wins")
    return f.select(
        "first_message_id", F.col("id").alias("followup_message_id"), "intervention_id", "account_id",
        "recipient_email", "subject",
    ).join(t.select("first_message_id", F.col("id").alias("task_id"), "due_date"), "first_message_id", "left")


MARK_INTERVENED_SQL = """
WITH clock AS (SELECT date_trunc('day', max(last_scored_at) AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS as_of FROM accounts),
alerted AS (SELECT id FROM accounts WHERE risk_tier IN ('High', 'Critical') AND intervention_status = 'None'
            AND risk_tier IS DISTINCT FROM previous_risk_tier)
SELECT a.id,
  CASE WHEN a.id IN (SELECT id FROM alerted) THEN 'Active' ELSE a.intervention_status END AS intervention_status,
  CASE WHEN a.id IN (SELECT id FROM alerted) THEN clock.as_of AT TIME ZONE 'UTC' ELSE a.updated_at END AS updated_at
FROM accounts a, clock
"""
