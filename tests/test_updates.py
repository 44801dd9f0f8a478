"""Hand-made cases for alerts, updates, outboxes, jobs and streams.

All names, emails and companies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retainlens.operators import aggregates, alerts, integrity, messages, updates
from retainlens.plans import daily, weekly
from retainlens.sources import files
from retainlens.sources.tables import read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 6, 29, tzinfo=UTC)


def _accounts(spark, sf_dir):
    return read_table(spark, sf_dir, "accounts")


def test_tier_bands(spark):
    df = spark.createDataFrame(
        [(i, p) for i, p in enumerate([0.0, 0.2999, 0.3, 0.5, 0.69996, 0.7, 1.0, float("nan"), None, -0.1])],
        "id int, churn_probability double",
    )
    got = [r.tier for r in alerts.risk_tiers(df).orderBy("id").collect()]
    assert got == ["Low", "Low", "Medium", "High", "High", "Critical", "Critical", "Critical", None, "Critical"]


def test_route_at_the_revenue_bound(spark):
    df = spark.createDataFrame(
        [(1, "Critical", "50000.00"), (2, "Critical", "50000.01"), (3, "High", "90000.00"), (4, "Critical", None)],
        "id int, risk_tier string, annual_revenue string",
    ).withColumn("annual_revenue", F.col("annual_revenue").cast("decimal(12,2)"))
    got = {r.id: (r.strategy, r.task_priority, r.case_needed) for r in alerts.route_strategy(df).collect()}
    assert got == {
        1: ("auto_outreach", "High", False),
        2: ("csm_escalation", "Urgent", True),
        3: ("product_tip", "Medium", False),
        4: ("auto_outreach", "High", False),
    }


def test_driver_label_defaults(spark):
    df = spark.createDataFrame(
        [(1, None), (2, "[]"), (3, "{bad"), (4, '[{"driver": "plan_Pro", "impact": 0.4}]'),
         (5, '[{"driver": "support_ticket_velocity", "impact": 1.2}]')],
        "id int, churn_drivers string",
    )
    got = {r.id: (r.top_driver, r.driver_label, r.tip_key) for r in alerts.driver_labels(df).collect()}
    default = alerts.DRIVER_LABELS["days_since_last_login"]
    assert got[1] == got[2] == got[3] == ("days_since_last_login", default, "dashboard")
    assert got[4] == ("plan_Pro", "plan Pro", "live_polling")
    assert got[5][2] == "help_centre"


def test_alert_needs_a_changed_tier(spark, sf_dir):
    acc = _accounts(spark, sf_dir).limit(3).select("*").drop("risk_tier", "previous_risk_tier", "intervention_status", "id")
    base = acc.withColumn("_n", F.monotonically_increasing_id()).collect()
    assert len(base) == 3
    rows = spark.createDataFrame(
        [(1, "High", None, "None"), (2, "High", "High", "None"), (3, "High", "Critical", "None"), (4, "Critical", None, "Active")],
        "id long, risk_tier string, previous_risk_tier string, intervention_status string",
    )
    frame = rows.crossJoin(acc.limit(1))
    managers = read_table(spark, sf_dir, "csm_managers")
    got = sorted(r.id for r in alerts.churn_alerts(frame, managers).collect())
    assert got == [1, 3]


def test_pending_followups_bound(spark):
    msgs = spark.createDataFrame(
        [
            (1, 10, 7, "Sent", False, AS_OF - dt.timedelta(hours=48), None),
            (2, 10, 7, "Sent", False, AS_OF - dt.timedelta(hours=48, minutes=30), None),
            (3, 10, 7, "Delivered", False, AS_OF - dt.timedelta(hours=72), None),
            (4, 10, 7, "Sent", True, AS_OF - dt.timedelta(hours=72), None),
            (5, 10, 99, "Sent", False, AS_OF - dt.timedelta(hours=72), None),
        ],
        "id long, intervention_id long, account_id long, status string, is_followup boolean, sent_at timestamp, replied_at timestamp",
    ).withColumn("channel", F.lit("Email"))
    acc = spark.createDataFrame([(7, "Ana Test", "ana@example.com", "High")], "id long, name string, email string, risk_tier string")
    got = alerts.pending_followups(msgs, acc, AS_OF).collect()
    assert [(r.message_id, r.hours_since_sent) for r in got] == [(2, 48.5)]


def test_weekly_counts_by_intervention_week(spark):
    iv = spark.createDataFrame(
        [
            (1, dt.datetime(2026, 6, 21, 23, 59, 59, tzinfo=UTC), "churn_prevented"),
            (2, dt.datetime(2026, 6, 22, 0, 0, 0, tzinfo=UTC), None),
        ],
        "id long, started_at timestamp, outcome string",
    )
    msgs = spark.createDataFrame(
        [(1, 1, "Queued"), (2, 1, "Bounced"), (3, 1, "Replied"), (4, None, "Sent")],
        "id long, intervention_id long, status string",
    )
    cases = spark.createDataFrame([(1, 1), (2, 1)], "id long, intervention_id long")
    got = {r.week_start.isoformat(): tuple(r)[1:] for r in aggregates.weekly_stats(iv, msgs, cases).collect()}
    assert got == {"2026-06-15": (1, 2, 1, 2, 1, 1), "2026-06-22": (1, 0, 0, 0, 0, 0)}


def test_weekly_report_without_interventions(spark, sf_dir):
    acc = _accounts(spark, sf_dir)
    empty_iv = read_table(spark, sf_dir, "interventions").limit(0)
    rep = weekly.weekly_report(
        empty_iv, read_table(spark, sf_dir, "outreach_messages"), read_table(spark, sf_dir, "cases"), acc, AS_OF
    ).collect()
    assert len(rep) == 1
    r = rep[0]
    assert r.week_start == dt.date(2026, 6, 22) and r.week_end == dt.date(2026, 6, 28)
    assert (r.accounts_intercepted, r.messages_sent, r.reply_rate) == (0, 0, 0.0)


def test_normalize_scores_rules(spark):
    rows = [
        (" 7 ", "Ana", "0.12345", "High", '[{"driver": "tenure_months", "impact": 0.1}]', "2026-06-28T02:00:00Z"),
        ("8", "", "n/a", "", "{bad", ""),
        ("9", "Bo", "NaN", None, None, "2026-06-28T02:00:00+00:00"),
        ("", "Cy", "0.5", "Low", None, None),
        ("x1", "Di", "0.5", "Low", None, None),
    ]
    sf = spark.createDataFrame(rows, "account_id string, name string, churn_probability string, risk_tier string, "
                                     "churn_drivers string, last_scored_at string")
    got = {r.account_id: r for r in updates.normalize_scores(sf, AS_OF).collect()}
    assert sorted(got) == [7, 8, 9]
    assert float(got[7].churn_probability) == 0.1235 and got[7].risk_tier == "High"
    assert got[8].name is None and float(got[8].churn_probability) == 0 and got[8].risk_tier == "Low"
    assert got[8].churn_drivers is None and got[8].last_scored_at == AS_OF.replace(tzinfo=None)
    assert float(got[9].churn_probability) == 0 and got[9].risk_tier == "Low"
    with pytest.raises(updates.NoValidRowsError):
        updates.require_rows(updates.normalize_scores(sf.filter("account_id = ''"), AS_OF), "score rows")


def test_tier_tracking_over_rescores(spark, sf_dir):
    acc = _accounts(spark, sf_dir).filter(F.col("id") == F.lit(1)).withColumn("risk_tier", F.lit(None).cast("string")).withColumn(
        "previous_risk_tier", F.lit(None).cast("string")
    )
    seen = []
    for i, tier in enumerate(["Low", "High", "High", "Critical"]):
        upd = spark.createDataFrame(
            [(1, 0.5, tier, None, AS_OF + dt.timedelta(days=i))],
            "account_id long, churn_probability double, risk_tier string, churn_drivers array<struct<driver:string,impact:double>>, last_scored_at timestamp",
        ).withColumn("churn_probability", F.col("churn_probability").cast("decimal(6,4)"))
        acc = spark.createDataFrame(updates.apply_scores(acc, upd, AS_OF).collect(), acc.schema)
        seen.append(acc.first().previous_risk_tier)
    assert seen == [None, "Low", "Low", "High"]
    assert acc.first().churn_drivers is None


def test_unknown_score_key_inserts_nothing(spark, sf_dir):
    acc = _accounts(spark, sf_dir)
    upd = spark.createDataFrame(
        [(-5, 0.9, "Critical", None, AS_OF)],
        "account_id long, churn_probability double, risk_tier string, churn_drivers array<struct<driver:string,impact:double>>, last_scored_at timestamp",
    )
    assert updates.apply_scores(acc, upd, AS_OF).count() == acc.count()


def test_outreach_outbox_escapes_and_falls_back(spark):
    routed = spark.createDataFrame(
        [(1, "O'Brien <Ana>", "ob@example.com", None, None, "auto_outreach", "days_since_last_login", "dashboard")],
        "id long, name string, email string, csm_name string, csm_email string, strategy string, top_driver string, tip_key string",
    )
    r = messages.outreach_outbox(routed, messages.Wording(team_address="team@example.com")).first()
    assert r.reply_to == "team@example.com" and r.first_name == "O'Brien"
    assert "O&#39;Brien" in r.body_html and "<Ana>" not in r.body_html and "'" not in r.body_html.replace("&#39;", "")


def test_simple_risk_first_names(spark):
    df = spark.createDataFrame(
        [(1, " Lead Space", "a@example.com", None, "Critical"), (2, "Bea Test", "b@example.com", "", "High")],
        "id long, name string, email string, company_name string, risk_tier string",
    )
    got = {r.account_id: (r.first_name, r.template, r.company_known) for r in messages.risk_outbox(df).collect()}
    assert got == {1: (" Lead Space", "critical", False), 2: ("Bea", "high", False)}


def test_daily_alerts_rerun_adds_nothing(spark, sf_dir, tmp_path):
    out = str(tmp_path / "run1")
    first, paths = daily.daily_churn_alerts(spark, sf_dir, output_dir=out, as_of=AS_OF)
    n = first.count()
    assert n > 0
    assert spark.read.parquet(paths["interventions"]).count() == n
    assert spark.read.parquet(paths["tasks"]).count() == n
    escalations = first.filter("case_needed").count()
    assert spark.read.parquet(paths["cases"]).count() == escalations
    new_acc = spark.read.parquet(paths["accounts"])
    managers = read_table(spark, sf_dir, "csm_managers")
    assert alerts.churn_alerts(new_acc, managers).count() == 0


def test_csv_round_trip(spark, tmp_path):
    rows = [("1", 'A "quoted", name', "x@example.com", None, "0.1000", "High", '[{"driver": "a", "impact": 1.0}]',
             "2026-06-28T02:00:00.000000Z", "None"),
            ("2", "line\nbreak", "y@example.com", "Co", "0.2000", "Low", None, "", "Active"),
            ("3", "  padded name ", "z@example.com", "O'Neil & Co", "0.3000", "High", None, "", "None")]
    cols = ["id", "name", "email", "company_name", "churn_probability", "risk_tier", "churn_drivers", "last_scored_at",
            "intervention_status"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    path = str(tmp_path / "csv")
    assert files.write_csv(df, path) == 3
    back = {r.id: tuple(r) for r in files.read_csv_text(spark, path, cols).collect()}
    want = {r[0]: tuple(None if v == "" else v for v in r) for r in rows}
    assert back == want


def test_score_payloads_bounded(spark, sf_dir):
    import json

    p = files.score_payloads(_accounts(spark, sf_dir), batch_size=100).collect()
    scored = _accounts(spark, sf_dir).filter("churn_probability IS NOT NULL").count()
    assert sum(r.n_accounts for r in p) == scored
    ids = []
    for r in p:
        body = json.loads(r.body)
        assert r.n_accounts == len(body["accounts"]) <= 100
        ids += [a["id"] for a in body["accounts"]]
        assert all("churn_drivers" in a for a in body["accounts"])
    assert len(ids) == len(set(ids))


def test_stream_tier_alerts_restart_equals_batch(spark, sf_dir, tmp_path):
    from retainlens.schema import SCORE_HISTORY_SCHEMA
    from retainlens.streaming import tier_alerts

    hist = read_table(spark, sf_dir, "score_history")
    src = str(tmp_path / "src")
    # land the history as several files, one write after another, in landing order
    ordered = hist.withColumn("_us", F.unix_micros("landed_at"))
    cuts = ordered.approxQuantile("_us", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *cuts, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = ordered
        if lo is not None:
            part = part.filter(F.col("_us") > lo)
        if hi is not None:
            part = part.filter(F.col("_us") <= hi)
        part.drop("_us").coalesce(1).write.mode("append").parquet(src)
    accounts = _accounts(spark, sf_dir)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def source():
        reader = spark.readStream.schema(SCORE_HISTORY_SCHEMA).option("maxFilesPerTrigger", 1)
        return reader, src

    tier_alerts.stream_tier_alerts(source(), accounts, sink, ckpt, stop_after_batches=1)
    tier_alerts.stream_tier_alerts(source(), accounts, sink, ckpt)
    got = sorted(tuple(r) for r in spark.read.schema(tier_alerts.MOVE_SCHEMA).parquet(sink).collect())
    want = sorted(tuple(r) for r in tier_alerts.tier_alerts_batch(spark.read.parquet(src), accounts).collect())
    assert got == want
    assert len(got) == len({g[0] for g in got})


def test_validate_accounts_flags_odd_rows(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables = {name: read_table(spark, data_dir, name) for name in ("accounts", "csm_managers")}
    conformed, violations = integrity.check_table("accounts", tables, str(tmp_path))
    rules = {r.rule for r in violations.collect()}
    assert "json" in rules
    assert conformed.count() + violations.select("id").distinct().count() >= tables["accounts"].count() - 1


def test_weekly_upsert_keeps_identity_and_replaces_counts(spark, sf_dir):
    existing = read_table(spark, sf_dir, "weekly_reports")
    first = existing.orderBy("week_start").first()
    report = spark.createDataFrame(
        [(first.week_start, first.week_end, 9, 8, 7, 6, 5, 4, 3, 2, 1, 0, 6, None)],
        "week_start date, week_end date, accounts_intercepted bigint, conversations_started bigint, "
        "churn_prevented bigint, csm_escalations bigint, messages_sent bigint, messages_replied bigint, "
        "critical bigint, high bigint, medium bigint, low bigint, total bigint, avg_churn_probability decimal(6,4)",
    )
    new_week = report.withColumn("week_start", F.lit(dt.date(2030, 1, 7))).withColumn("week_end", F.lit(dt.date(2030, 1, 13)))
    out = weekly.upsert_weekly_report(existing, report.unionByName(new_week), "lead@example.com", AS_OF)
    rows = {r.week_start: r for r in out.collect()}
    assert len(rows) == existing.count() + 1
    kept = rows[first.week_start]
    assert kept.id == first.id and kept.week_end == first.week_end and kept.sent_to == first.sent_to
    assert kept.accounts_intercepted == 9 and kept.report_data.kpis.intercepted == 9
    added = rows[dt.date(2030, 1, 7)]
    assert added.sent_to == "lead@example.com" and added.id is not None
    again = weekly.upsert_weekly_report(out, report.unionByName(new_week), "lead@example.com", AS_OF)
    assert again.count() == out.count()


def test_stream_scoring_restart_equals_batch(spark, sf_dir, tmp_path):
    from test_model import fixed_bundle

    from retainlens.operators import model
    from retainlens.streaming import scoring

    accounts = _accounts(spark, sf_dir)
    src = str(tmp_path / "src")
    for k in range(3):
        accounts.filter(F.pmod(F.col("id"), F.lit(3)) == k).coalesce(1).write.mode("append").parquet(src)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    bundle = fixed_bundle()

    def source():
        return spark.readStream.schema(accounts.schema).option("maxFilesPerTrigger", 1), src

    scoring.stream_scoring(spark, source(), bundle, AS_OF, sink, ckpt, stop_after_batches=1)
    scoring.stream_scoring(spark, source(), bundle, AS_OF, sink, ckpt)
    got = sorted((r.id, r.churn_probability, r.risk_tier) for r in scoring.read_sink(spark, sink).collect())
    want = sorted((r.id, r.churn_probability, r.risk_tier) for r in model.score_accounts(accounts, bundle, AS_OF).collect())
    assert got == want


def test_history_ingest_restart_lands_each_id_once(spark, sf_dir, tmp_path):
    from retainlens.schema import SCORE_HISTORY_SCHEMA
    from retainlens.streaming import history

    hist = read_table(spark, sf_dir, "score_history")
    src = str(tmp_path / "src")
    ordered = hist.withColumn("_us", F.unix_micros("landed_at"))
    cuts = ordered.approxQuantile("_us", [0.33, 0.66], 0.0)
    edges = [None, *cuts, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = ordered
        if lo is not None:
            part = part.filter(F.col("_us") > lo)
        if hi is not None:
            part = part.filter(F.col("_us") <= hi)
        part.drop("_us").coalesce(1).write.mode("append").parquet(src)
    # a late second delivery of early ids, landed after everything else
    hist.orderBy("landed_at").limit(50).coalesce(1).write.mode("append").parquet(src)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def source():
        return spark.readStream.schema(SCORE_HISTORY_SCHEMA).option("maxFilesPerTrigger", 1), src

    history.score_history_ingest(spark, source(), table, ckpt, stop_after_batches=2)
    history.score_history_ingest(spark, source(), table, ckpt)
    landed = spark.read.parquet(table)
    assert landed.count() == hist.select("id").distinct().count()
    assert landed.select("id").distinct().count() == landed.count()
    bad = landed.filter(F.col("score_date") != F.to_date(F.col("scored_at"))).count()
    assert bad == 0


def test_digest_numbers_are_plain(spark):
    report = spark.createDataFrame(
        [(dt.date(2026, 6, 22), 110000, 3, 1, 0, 2, 1, 50.0, 1, 0, 0, 0, 1, "0.7000")],
        "week_start date, accounts_intercepted bigint, conversations_started bigint, churn_prevented bigint, "
        "csm_escalations bigint, messages_sent bigint, messages_replied bigint, reply_rate double, critical bigint, "
        "high bigint, medium bigint, low bigint, total bigint, avg_churn_probability string",
    ).withColumn("avg_churn_probability", F.col("avg_churn_probability").cast("decimal(6,4)"))
    body = messages.digest_outbox(report, "lead@example.com").first().body_html
    assert "110000" in body and "E" not in body.replace("Escalations", "").replace("Email", "")
    assert "100.0" in body and "0.7000" in body and "50.0" in body


def test_failure_notice_uses_utc_time(spark):
    runs = spark.createDataFrame(
        [(5, "Failed", dt.datetime(2026, 6, 28, 2, 0, tzinfo=UTC), None), (6, "Completed", AS_OF, None)],
        "id long, status string, started_at timestamp, error_message string",
    )
    rows = messages.failure_outbox(runs, "data@example.com").collect()
    assert [r.run_id for r in rows] == [5] and rows[0].reason is None
    assert "2026-06-28 02:00" in rows[0].subject


def test_payload_envelopes(spark):
    # made-up API payloads in every accepted shape
    payloads = spark.createDataFrame(
        [
            ('[{"id": 1, "name": "A"}, {"id": 2, "name": "B"}]',),
            ('{"accounts": [{"id": 3, "name": "C"}]}',),
            ('{"accounts": [], "data": [{"id": 4, "name": "D"}]}',),
            ('{"results": [{"id": 5, "name": "E"}], "page": 1}',),
            ('{"accounts": []}',),
            ("not json",),
        ],
        "value string",
    )
    got = sorted(r.id for r in files.json_payload_records(payloads, "struct<id: bigint, name: string>").collect())
    assert got == [1, 2, 3, 4, 5]
