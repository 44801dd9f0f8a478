"""A disengaged high-value account from onboarding to escalation, and no repeat alert.

The account, its name and address are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retainlens.plans import daily, nightly, seeding
from retainlens.sources.tables import read_table
from test_model import fixed_bundle

AS_OF = dt.datetime(2026, 6, 29, 2, 0, tzinfo=dt.timezone.utc)
TABLES = ["accounts", "csm_managers", "scoring_runs", "score_history", "interventions", "outreach_messages",
          "tasks", "cases", "weekly_reports", "score_file", "subscriber_file"]


def _folder(spark, base: str, out: str, replace: dict) -> str:
    for t in TABLES:
        df = replace.get(t)
        if df is None:
            df = read_table(spark, base, t)
        df.write.parquet(f"{out}/{t}.parquet")
    return out


def test_disengaged_account_is_escalated_once(spark, small_dir, tmp_path):
    managers = read_table(spark, small_dir, "csm_managers")
    manager_email = managers.filter("is_active").orderBy("email").first().email
    batch = spark.createDataFrame(
        # A customer made up for this test.
        [("Maren Testfall", "maren.testfall@example.org", "Testfall Messebau", 63480.00, 5290.00, "Enterprise", 7,
          "Basic", False, False, True, 71, "Declining", 5.25, 31.5, manager_email)],
        "name string, email string, company_name string, annual_revenue double, monthly_charges double, "
        "plan_type string, tenure_months int, platform_tier string, payment_auto boolean, "
        "paperless_billing boolean, has_dedicated_csm boolean, days_since_last_login int, "
        "events_per_month_trend string, support_ticket_velocity double, attendee_engagement_score double, "
        "csm_email string",
    ).withColumn("events_created_this_month", F.lit(0))
    new = seeding.onboard_accounts(batch, managers, AS_OF - dt.timedelta(days=1))
    dummy_id = new.first().id
    accounts = read_table(spark, small_dir, "accounts")
    start = _folder(spark, small_dir, str(tmp_path / "t0"), {"accounts": accounts.unionByName(new)})

    result, paths = nightly.nightly_scoring(spark, start, fixed_bundle(), AS_OF, output_dir=str(tmp_path / "n1"))
    scored = {r.id: r for r in result.collect()}
    assert scored[dummy_id].risk_tier == "Critical"
    assert float(scored[dummy_id].churn_probability) == 0.9677
    runs = spark.read.parquet(paths["scoring_runs"])
    assert runs.filter("status = 'Completed'").count() == read_table(spark, small_dir, "scoring_runs").filter(
        "status = 'Completed'").count() + 1

    after_scoring = _folder(spark, start, str(tmp_path / "t1"), {"accounts": spark.read.parquet(paths["accounts"])})
    alerts, written = daily.daily_churn_alerts(spark, after_scoring, output_dir=str(tmp_path / "d1"), as_of=AS_OF)
    mine = alerts.filter(F.col("account_id") == dummy_id).collect()
    assert len(mine) == 1 and mine[0].strategy == "csm_escalation" and mine[0].case_needed
    tasks = spark.read.parquet(written["tasks"]).filter(F.col("account_id") == dummy_id).collect()
    cases = spark.read.parquet(written["cases"]).filter(F.col("account_id") == dummy_id).collect()
    assert [t.priority for t in tasks] == ["Urgent"] and len(cases) == 1

    next_day = _folder(
        spark,
        after_scoring,
        str(tmp_path / "t2"),
        {
            "accounts": spark.read.parquet(written["accounts"]),
            "interventions": read_table(spark, after_scoring, "interventions").unionByName(
                spark.read.parquet(written["interventions"])
            ),
        },
    )
    again, _ = daily.daily_churn_alerts(spark, next_day, output_dir=str(tmp_path / "d2"), as_of=AS_OF)
    assert again.count() == 0
