"""Seeding, onboarding and manager assignment.

Names and emails below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from retainlens.operators import alerts, updates
from retainlens.plans import daily, seeding
from retainlens.sources.tables import read_table

AS_OF = dt.datetime(2026, 6, 29, tzinfo=dt.timezone.utc)

MANAGERS = [
    (1, "Mia Lead", "mia@example.com", True),
    (2, "Old Hand", "old@example.com", False),
    (3, "Ada Desk", "ada@example.com", True),
]


def _managers(spark):
    return spark.createDataFrame(MANAGERS, "id long, name string, email string, is_active boolean")


def test_resolve_manager_cases(spark):
    batch = spark.createDataFrame(
        [
            ("a@example.com", True, "ada@example.com"),
            ("b@example.com", True, "old@example.com"),
            ("c@example.com", True, None),
            ("d@example.com", False, "ada@example.com"),
            ("e@example.com", True, "nobody@example.com"),
        ],
        "email string, has_dedicated_csm boolean, csm_email string",
    )
    got = {r.email: r.csm_id for r in updates.resolve_manager(batch, _managers(spark)).collect()}
    # the default active manager is the one with the smallest email
    assert got == {"a@example.com": 3, "b@example.com": None, "c@example.com": 3, "d@example.com": None,
                   "e@example.com": None}


def test_assign_managers_is_keyed_and_complete(spark, sf_dir):
    acc = read_table(spark, sf_dir, "accounts")
    managers = read_table(spark, sf_dir, "csm_managers")
    a = {r.id: r.csm_id for r in seeding.assign_managers(acc, managers).collect()}
    b = {r.id: r.csm_id for r in seeding.assign_managers(acc.repartition(7), managers).collect()}
    assert a == b
    ids = {r.id for r in managers.collect()}
    wants = {r.id: r.has_dedicated_csm for r in acc.select("id", "has_dedicated_csm").collect()}
    for k, v in a.items():
        assert (v in ids) if wants[k] else (v is None)


def test_normalize_seed_rows(spark):
    seed = spark.createDataFrame(
        [("Ann", "ann@example.com", "1", '[{"driver": "x", "impact": 1.0}]', None),
         ("Ben", "ben@example.com", "-1.0", "{bad", "Active"),
         ("Cat", "cat@example.com", "7", None, None)],
        "name string, email string, events_per_month_trend string, churn_drivers string, intervention_status string",
    ).selectExpr(
        "*", "CAST(1200 AS DECIMAL(12,2)) AS annual_revenue", "CAST(100 AS DECIMAL(10,2)) AS monthly_charges",
        "'Pro' AS plan_type", "12 AS tenure_months", "0 AS days_since_last_login",
        "CAST(0 AS DECIMAL(5,2)) AS support_ticket_velocity", "CAST(0.5 AS DECIMAL(6,4)) AS churn_probability",
        "'High' AS risk_tier",
    )
    got = {r.name: r for r in seeding.normalize_accounts(seed).collect()}
    assert got["Ann"].events_per_month_trend == "Increasing" and got["Ann"].intervention_status == "None"
    assert got["Ben"].events_per_month_trend == "Declining" and got["Ben"].churn_drivers is None
    assert got["Ben"].intervention_status == "Active"
    assert got["Cat"].events_per_month_trend == "Stable"
    assert all(not got["Ann"][c] for c in ("payment_auto", "streaming_tv"))


def test_onboarded_accounts_are_unscored(spark, sf_dir):
    batch = spark.createDataFrame(
        [("Eve New", "eve@example.com", None, 1000.0, 80.0, "Pro", 3, "Basic", True, 10, "Stable", 0.5, "mia@example.com")],
        "name string, email string, company_name string, annual_revenue double, monthly_charges double, "
        "plan_type string, tenure_months int, platform_tier string, has_dedicated_csm boolean, "
        "days_since_last_login int, events_per_month_trend string, support_ticket_velocity double, csm_email string",
    )
    r = seeding.onboard_accounts(batch, _managers(spark), AS_OF).first()
    assert r.csm_id == 1 and r.churn_probability is None and r.risk_tier is None
    assert r.intervention_status == "None"
    assert r.last_login_at == (AS_OF - dt.timedelta(days=10)).replace(tzinfo=None)
    assert r.payment_auto is False


def test_second_touch_one_followup_and_task_per_message(spark, sf_dir):
    acc = read_table(spark, sf_dir, "accounts")
    msgs = read_table(spark, sf_dir, "outreach_messages")
    iv = read_table(spark, sf_dir, "interventions")
    pending = alerts.pending_followups(msgs, acc, AS_OF)
    held = read_table(spark, sf_dir, "tasks")
    followups, tasks, wins = daily.second_touch(pending, iv, msgs, held, AS_OF)
    n = pending.count()
    assert followups.count() == n and tasks.count() == n
    assert followups.select("id").distinct().count() == n
    replied = {r.intervention_id for r in msgs.filter("status = 'Replied' AND sentiment_detected = 'Positive'").collect()}
    for w in wins.collect():
        assert w.intervention_id in replied
    open_ids = {r.id for r in iv.filter(F.col("outcome").isNull()).collect()}
    assert {w.intervention_id for w in wins.collect()} == open_ids & replied
    sent = msgs.unionByName(followups.drop("first_message_id"), allowMissingColumns=True)
    again, more_tasks, _ = daily.second_touch(pending, iv, sent, held, AS_OF)
    assert again.count() == 0 and more_tasks.count() == n


def test_seed_rows_cover_every_subscriber(spark, small_dir):
    from test_model import fixed_bundle

    scored = seeding.scored_subscribers(spark, small_dir, fixed_bundle(), AS_OF)
    seed = seeding.seed_projection(scored)
    raw = read_table(spark, small_dir, "subscriber_file")
    assert seed.count() == raw.count()
    r = seed.filter(F.col("customer_id").isNotNull()).first()
    assert r.name == f"{seeding.NAME_PREFIX} {r.customer_id}"
    assert r.email == f"{r.customer_id.lower()}@{seeding.EMAIL_DOMAIN}"
    assert r.intervention_status == "None" and r.risk_tier in ("Low", "Medium", "High", "Critical")
    accounts = seeding.normalize_accounts(seed)
    recovered = seeding.recover_attributes(accounts, raw)
    assert recovered.count() == raw.count()
    assert recovered.filter(F.col("platform_tier").isNull()).count() == 0
    accounts = seeding.one_account_each(recovered, _managers(spark), AS_OF).collect()
    assert len(accounts) == len({r.id for r in accounts}) == raw.filter("trim(customerID) <> ''").select("customerID").distinct().count()
    assert all((r.csm_id in (1, 3)) == r.has_dedicated_csm for r in accounts)


def test_load_accounts_append_and_replace(spark, small_dir, tmp_path):
    batch = spark.createDataFrame(
        [("Gil New", "gil@example.com", 500.0, 40.0, "Starter", 1, "Basic", 3, "Stable", 0.0, None)],
        "name string, email string, annual_revenue double, monthly_charges double, plan_type string, "
        "tenure_months int, platform_tier string, days_since_last_login int, events_per_month_trend string, "
        "support_ticket_velocity double, csm_email string",
    ).withColumn("has_dedicated_csm", F.lit(False)).withColumn("company_name", F.lit(None).cast("string"))
    rows = seeding.onboard_accounts(batch, _managers(spark), AS_OF)
    before = read_table(spark, small_dir, "accounts").count()
    appended = seeding.load_accounts(spark, small_dir, rows, str(tmp_path / "a"))
    assert appended.count() == before + 1
    replaced = seeding.load_accounts(spark, small_dir, rows, str(tmp_path / "r"), replace=True)
    assert replaced.count() == 1
    for t in ("interventions", "tasks", "cases", "score_history", "csm_managers"):
        assert spark.read.parquet(str(tmp_path / "r" / t)).count() == 0


def test_only_valid_requests_become_accounts(spark, small_dir):
    requests = read_table(spark, small_dir, "account_requests")
    valid = {r.request_id for r in seeding.valid_requests(requests).collect()}
    for r in requests.collect():
        needed = (r.name, r.email, r.annual_revenue, r.monthly_charges, r.tenure_months)
        sound = r.plan_type in ("Starter", "Pro", "Enterprise") and r.platform_tier in ("Free", "Basic", "Premium")
        sound = sound and r.events_per_month_trend in (None, "Declining", "Stable", "Increasing")
        assert (r.request_id in valid) == (sound and None not in needed)
    new = seeding.run_onboard_accounts(spark, small_dir)
    assert new.select("id").distinct().count() == new.count() == len(valid)
    assert seeding.run_load_accounts(spark, small_dir).count() == read_table(spark, small_dir, "accounts").count() + len(valid)


def test_seeding_loads_accounts_and_an_initial_run(spark, small_dir, tmp_path, monkeypatch):
    from test_model import fixed_bundle

    monkeypatch.setattr(seeding, "current_bundle", lambda *_: fixed_bundle())
    monkeypatch.setattr(seeding, "new_output_dir", lambda *_: str(tmp_path / "seed"))
    accounts = seeding.run_seed_accounts(spark, small_dir)
    run = spark.read.parquet(str(tmp_path / "seed" / "scoring_runs")).collect()
    assert [(r.status, r.accounts_scored) for r in run] == [("Completed", accounts.count())]
