"""As-of joins against a search over all rows, and what is built on them against SQL."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from retainlens.operators.asof import nearest_rows
from retainlens.operators.evaluation import roc_auc_by_group
from retainlens.operators.handoff import case_handoff
from retainlens.operators.outcomes import intervention_impact
from retainlens.operators.drift import feature_drift
from retainlens.plans import outcomes, weekly
from retainlens.schema import FEATURES
from retainlens.sources.tables import read_table
from sql_comparison import assert_same_rows, duck_for

START = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [
    (outcomes.run_intervention_impact, outcomes.INTERVENTION_IMPACT_SQL), (outcomes.run_model_performance, outcomes.MODEL_PERFORMANCE_SQL),
    (outcomes.run_case_handoff, outcomes.CASE_HANDOFF_SQL),
    (outcomes.run_strategy_effectiveness, outcomes.STRATEGY_EFFECTIVENESS_SQL),
    (outcomes.run_risk_episodes, outcomes.RISK_EPISODES_SQL),
])
def test_matches_sql(spark, folder, run, sql):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(run(spark, path), duck_for(path), sql)


@pytest.mark.parametrize("span", [3600, 7, 10**9])
def test_nearest_rows_equal_a_search(spark, span):
    draw = random.Random(6)
    history = [(draw.choice([1, 1, 1, 2, 3]), START + dt.timedelta(minutes=draw.randrange(600)), k) for k in range(300)]
    history += history[:20] + [(None, START, 900), (1, None, 901)]
    moments = [(k, draw.choice([1, 1, 2, 4, None]), START + dt.timedelta(minutes=draw.randrange(-30, 700))) for k in range(200)] + [(200, 1, None)]
    moments += moments[:3]
    found = nearest_rows(
        spark.createDataFrame(moments, "id long, account long, at timestamp"), spark.createDataFrame(history, "account long, scored timestamp, n long"),
        "account", "at", ["scored", "n"], ["n"], span,
    )
    wanted = []
    for k, account, at in moments:
        own = sorted((time, n) for key, time, n in history if key == account and None not in (key, time, at))
        last, following = [n for time, n in own if time <= at], [n for time, n in own if time > at]
        wanted.append((k, last[-1] if last else None, following[0] if following else None))
    assert sorted((row.id, row.last and row.last.n, row.next and row.next.n) for row in found.collect()) == sorted(wanted)


def test_interventions_may_overlap_and_lack_scores(spark):
    hour = dt.timedelta(hours=1)
    scores = [(1, 7, START, "0.2", "Low"), (2, 7, START, "0.6", "High"), (3, 7, START + 5 * hour, "0.9", "Critical"), (4, 7, START + 5 * hour, "0.1", "Low")]
    history = spark.createDataFrame(scores, "id long, account_id long, scored_at timestamp, p string, risk_tier string")
    cases = [(1, 7, START, START + 2 * hour), (2, 7, START + hour, None), (3, 7, START - hour, START + 5 * hour), (4, 8, START, START)]
    interventions = spark.createDataFrame(cases, "id long, account_id long, started_at timestamp, resolved_at timestamp")
    found = intervention_impact(
        interventions.selectExpr("*", "'nurture' strategy", "null outcome"), history.selectExpr("*", "cast(p as decimal(6,4)) churn_probability")
    )
    assert {row.intervention_id: (row.before_tier, row.after_tier, row.change and float(row.change)) for row in found.collect()} == {
        1: ("High", "Critical", 0.3), 2: ("High", None, None), 3: (None, None, None), 4: (None, None, None),
    }


def test_auc_of_groups_with_ties_and_of_one_class(spark):
    rows = [("a", 1, 2, 1), ("a", 2, 1, 3), ("a", 3, 4, 0), ("b", 1, 5, 0), ("c", 1, 2, 2)]
    found = roc_auc_by_group(spark.createDataFrame(rows, "g string, s long, pos long, neg long"), ["g"]).collect()
    assert {row.g: row.auc for row in found} == {"a": (2 * 0.5 + 1 + 1.5 + 16) / 28, "b": None, "c": 0.5}


def test_cases_share_whole_conversations(spark):
    # These messages are made up for the test.
    long_body = "<p>word </p>" * 50_000
    messages = [(5, 1, START, long_body), (4, 1, START, "first"), (6, 1, None, "unsent"), (7, 2, START, "closed case"), (8, None, START, "no intervention")]
    columns = "'Email' channel, 's' subject, null replied_at, null sentiment_detected"
    cases = [(1, 1, "Open", 9), (2, 1, "Escalated", None), (3, 2, "Closed", 9), (4, None, "InProgress", 8), (5, 3, "Open", 9)]
    found = case_handoff(
        spark.createDataFrame(cases, "id long, intervention_id long, status string, assigned_to long").selectExpr("*", "7L account_id", "'High' priority"),
        spark.createDataFrame([(7, "Ann", "High", None)], "id long, name string, risk_tier string, churn_drivers string"),
        spark.createDataFrame([(9, "csm@example.com")], "id long, email string"),
        spark.createDataFrame(messages, "id long, intervention_id long, sent_at timestamp, body_html string").selectExpr("*", *columns.split(", ")),
    )
    conversations = {row.case_id: [(m.message_id, m.body_html) for m in row.conversation] for row in found.collect()}
    whole = [(4, "first"), (5, long_body)]
    assert conversations == {1: whole, 2: whole, 4: [], 5: []}


def test_drift_is_the_largest_gap_between_distributions(spark):
    draw = random.Random(7)
    sides = [[{name: draw.choice([None, 0.0, 1.0, draw.random() * 3 + side]) for name in FEATURES} for _ in range(200)] for side in (0, 1)]
    columns = ", ".join(f"{name} double" for name in FEATURES)
    training, accounts = (spark.createDataFrame([tuple(row.values()) for row in side], columns) for side in sides)
    found = {row.feature: row for row in feature_drift(training, accounts).collect()}
    for name in FEATURES:
        a, b = ([row[name] or 0.0 for row in side] for side in sides)
        gap = max(abs(sum(v <= x for v in a) - sum(v <= x for v in b)) / 200 for x in a + b)
        assert found[name].drift == pytest.approx(gap) and found[name].training_mean == pytest.approx(sum(a) / 200)
    alone = feature_drift(training, accounts.where("false")).collect()
    assert len(alone) == 19 and all(row.drift is None and row.accounts_mean is None and row.training_mean is not None for row in alone)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missing_weeks_show_the_risk_of_their_time(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = {row.week_start: row for row in weekly.run_backfill_weekly_reports(spark, path, "2026-06-29").collect()}
    saved = {row.week_start for row in read_table(spark, path, "weekly_reports").collect()}
    scores = read_table(spark, path, "score_history").select("account_id", "scored_at", "id", "risk_tier", "churn_probability").collect()
    first = min(row.started_at for row in read_table(spark, path, "interventions").collect()).date()
    week, wanted = first - dt.timedelta(days=first.weekday()), []
    while week <= dt.date(2026, 6, 22):
        wanted += [week] if week not in saved else []
        week += dt.timedelta(days=7)
    assert sorted(found) == wanted
    for week, row in found.items():
        end, last = dt.datetime.combine(week, dt.time()) + dt.timedelta(days=7), {}
        for score in sorted(scores, key=lambda s: (s.scored_at, s.id)):
            if score.scored_at < end:
                last[score.account_id] = score
        tiers = [score.risk_tier for score in last.values()]
        assert (row.critical, row.high, row.medium, row.low, row.total) == (*(tiers.count(t) for t in ("Critical", "High", "Medium", "Low")), len(last))
        mean = sum(score.churn_probability for score in last.values()) / len(last) if last else None
        assert row.avg_churn_probability == (mean and round(mean + Decimal("1e-12"), 4))
