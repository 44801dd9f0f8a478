"""Counts and summaries for the weekly report and the nightly run.

Every aggregate here is planned by Spark as a partial (map-side) plus a final
aggregate, so a hot key is combined before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.functions import as_utc, mean_half_up, round_half_up, ts_lit, utc_week_start, week_start_of
from retainlens.schema import ALERT_TIERS, RISK_TIERS

SENT_STATUSES = ["Sent", "Delivered", "Opened", "Replied"]
FRESHNESS_WINDOW_MINUTES = 30

WEEKLY_COUNTS = [
    "accounts_intercepted",
    "conversations_started",
    "churn_prevented",
    "csm_escalations",
    "messages_sent",
    "messages_replied",
]


def _per_intervention(messages: DataFrame, cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Message and case counts per intervention, aggregated before any join.

    Counting children per intervention first replaces the distinct counts over
    a messages x cases fan-out with plain sums.
    """
    msg = messages.filter(F.col("intervention_id").isNotNull()).groupBy("intervention_id").agg(
        F.count_if(F.col("status") != F.lit("Queued")).alias("_conv"),
        F.count_if(F.col("status").isin(*SENT_STATUSES)).alias("_sent"),
        F.count_if(F.col("status") == F.lit("Replied")).alias("_replied"),
    )
    cas = cases.filter(F.col("intervention_id").isNotNull()).groupBy("intervention_id").agg(
        F.count(F.lit(1)).alias("_cases")
    )
    return msg, cas


def weekly_stats(interventions: DataFrame, messages: DataFrame, cases: DataFrame) -> DataFrame:
    """Six counts per Monday-start UTC week in which interventions started.

    Messages and cases count in the week of the intervention they name.
    """
    msg, cas = _per_intervention(messages, cases)
    i = interventions.select(
        F.col("id").alias("intervention_id"),
        utc_week_start(F.col("started_at")).alias("week_start"),
        (F.col("outcome") == F.lit("churn_prevented")).alias("_prevented"),
    )
    j = i.join(msg, "intervention_id", "left").join(cas, "intervention_id", "left")
    return (
        j.groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("accounts_intercepted"),
            F.coalesce(F.sum("_conv"), F.lit(0)).cast("bigint").alias("conversations_started"),
            F.count_if(F.col("_prevented")).alias("churn_prevented"),
            F.coalesce(F.sum("_cases"), F.lit(0)).cast("bigint").alias("csm_escalations"),
            F.coalesce(F.sum("_sent"), F.lit(0)).cast("bigint").alias("messages_sent"),
            F.coalesce(F.sum("_replied"), F.lit(0)).cast("bigint").alias("messages_replied"),
        )
        .select("week_start", *WEEKLY_COUNTS)
    )


def report_week(as_of) -> tuple[dt.date, dt.datetime, dt.datetime]:
    """The Monday-to-Sunday UTC week holding ``as_of`` minus 7 days."""
    start = week_start_of(as_utc(as_of) - dt.timedelta(days=7))
    lo = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
    return start, lo, lo + dt.timedelta(days=7)


def last_week_stats(interventions: DataFrame, messages: DataFrame, cases: DataFrame, as_of) -> DataFrame:
    """The weekly_stats row of last week, or no row.

    Interventions are filtered to the week on the raw column first, so the
    filter reaches the Parquet scan and only that week's children are counted.
    """
    _, lo, hi = report_week(as_of)
    week = interventions.filter((F.col("started_at") >= ts_lit(lo)) & (F.col("started_at") < ts_lit(hi)))
    ids = week.select(F.col("id").alias("intervention_id"))
    # Only the week's children are aggregated: the semi-join keeps the
    # message and case scans from being grouped over all interventions.
    week_messages = messages.join(ids, "intervention_id", "left_semi")
    week_cases = cases.join(ids, "intervention_id", "left_semi")
    return weekly_stats(week, week_messages, week_cases)


def risk_distribution(accounts: DataFrame) -> DataFrame:
    """Tier counts, total and mean probability over scored accounts."""
    scored = accounts.filter(F.col("churn_probability").isNotNull())
    return scored.agg(
        *[F.count_if(F.col("risk_tier") == F.lit(t)).alias(t.lower()) for t in ["Critical", "High", "Medium", "Low"]],
        F.count(F.lit(1)).alias("total"),
        mean_half_up(F.col("churn_probability"), 4).cast("decimal(6,4)").alias("avg_churn_probability"),
    )


def tier_shares(accounts: DataFrame) -> DataFrame:
    """Accounts and percentage per tier, four rows, empty tiers included."""
    spark = accounts.sparkSession
    counts = accounts.filter(F.col("risk_tier").isNotNull()).groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("accounts")
    )
    total = counts.agg(F.sum("accounts").alias("_total"))
    domain = spark.createDataFrame([(t, i + 1) for i, t in enumerate(RISK_TIERS)], "tier string, tier_order int")
    j = domain.join(counts, domain["tier"] == counts["risk_tier"], "left").crossJoin(total)
    acc = F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint")
    pct = F.coalesce(round_half_up(F.try_divide(acc * F.lit(100), F.col("_total").cast("decimal(38,0)")), 1), F.lit(0))
    return j.select("tier", "tier_order", acc.alias("accounts"), pct.cast("double").alias("pct")).orderBy("tier_order")


def _fresh(accounts: DataFrame, as_of) -> DataFrame:
    since = ts_lit(as_utc(as_of) - dt.timedelta(minutes=FRESHNESS_WINDOW_MINUTES))
    return accounts.filter(F.col("last_scored_at") > since)


def score_freshness(accounts: DataFrame, as_of) -> DataFrame:
    """How many accounts were scored in the 30 minutes before ``as_of``."""
    return _fresh(accounts, as_of).agg(
        F.count(F.lit(1)).alias("scored"),
        F.min("last_scored_at").alias("earliest_score"),
        F.max("last_scored_at").alias("latest_score"),
    ).withColumn("valid", F.col("scored") > 0)


def run_metrics(accounts: DataFrame, as_of) -> DataFrame:
    """Bounds of fresh scores and a tier-to-count map over the same window."""
    per_tier = _fresh(accounts, as_of).groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("n"), F.min("last_scored_at").alias("lo"), F.max("last_scored_at").alias("hi")
    )
    entries = F.collect_list(F.when(F.col("risk_tier").isNotNull(), F.struct("risk_tier", "n")))
    return per_tier.agg(
        F.min("lo").alias("earliest_score"),
        F.max("hi").alias("latest_score"),
        F.map_from_entries(F.sort_array(entries)).alias("tier_distribution"),
    )


def class_balance(subscribers: DataFrame) -> DataFrame:
    """Churned and retained counts and the positive-class weight."""
    positive = F.col("Churn") == F.lit("Yes")
    counted = subscribers.agg(F.count(F.lit(1)).alias("rows"), F.count_if(positive).alias("positives"))
    return counted.select(
        "rows",
        "positives",
        (F.col("rows") - F.col("positives")).alias("negatives"),
        F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")).alias("positive_share"),
        F.try_divide((F.col("rows") - F.col("positives")).cast("double"), F.col("positives").cast("double")).alias(
            "scale_pos_weight"
        ),
    )


def account_summary(accounts: DataFrame) -> DataFrame:
    """Total, counts by tier and plan, and accounts with a manager.

    One scan with grouping sets: every dimension is a grouping set of the same
    aggregate, so Spark expands each row four ways and combines map-side.
    """
    has = F.col("csm_id").isNotNull().alias("_has")
    sets = [[], ["risk_tier"], ["plan_type"], ["_has"]]
    g = accounts.select("risk_tier", "plan_type", has).groupingSets(sets, "risk_tier", "plan_type", "_has").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("accounts")
    )
    # grouping_id bits, highest first: risk_tier, plan_type, _has (1 = rolled up)
    dimension = (
        F.when(F.col("_gid") == 7, F.lit("total"))
        .when(F.col("_gid") == 3, F.lit("risk_tier"))
        .when(F.col("_gid") == 5, F.lit("plan_type"))
        .otherwise(F.lit("with_csm"))
    )
    value = (
        F.when(F.col("_gid") == 7, F.lit("all"))
        .when(F.col("_gid") == 3, F.col("risk_tier"))
        .when(F.col("_gid") == 5, F.col("plan_type"))
        .otherwise(F.lit("yes"))
    )
    keep = (F.col("_gid") != 6) | F.col("_has")
    out = g.filter(keep).select(dimension.alias("dimension"), value.alias("value"), F.col("accounts").cast("bigint"))
    with_csm = out.filter(F.col("dimension") == "with_csm")
    # with_csm is always reported, 0 when no account has a manager
    zero = accounts.sparkSession.range(1).select(
        F.lit("with_csm").alias("dimension"), F.lit("yes").alias("value"), F.lit(0).cast("bigint").alias("accounts")
    )
    return out.unionByName(zero.join(with_csm.select("dimension"), "dimension", "left_anti"))


def response_time_weekly(interventions: DataFrame, messages: DataFrame) -> DataFrame:
    """Replies and mean hours from sending to reply, per intervention week."""
    answered = messages.filter(
        F.col("intervention_id").isNotNull()
        & F.col("sent_at").isNotNull()
        & F.col("replied_at").isNotNull()
        & (F.col("replied_at") >= F.col("sent_at"))
    )
    per = answered.groupBy("intervention_id").agg(
        F.count(F.lit(1)).alias("_r"),
        F.sum((F.unix_micros("replied_at") - F.unix_micros("sent_at")).cast("decimal(19,0)")).alias("_us"),
    )
    i = interventions.select(F.col("id").alias("intervention_id"), utc_week_start(F.col("started_at")).alias("week_start"))
    weekly = i.join(per, "intervention_id", "left").groupBy("week_start").agg(
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("replies"), F.sum("_us").cast("decimal(34,0)").alias("_us")
    )
    # Half up in whole hundredths of an hour, so that nothing is rounded twice.
    hundredths = F.expr("CASE WHEN replies > 0 THEN (_us + replies * 18000000BD) div (replies * 36000000BD) END")
    return weekly.select("week_start", "replies", (hundredths.cast("decimal(18,0)") / 100).cast("decimal(6,2)").alias("avg_response_time_hours"))


def distinct_scores(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Score history with each id once; repeated deliveries are identical rows.

    Given narrow columns, copies are removed with ``distinct`` over them: the
    copies are whole-row equal, and a grouping on plain columns runs as a
    hash aggregate rather than a sort of the whole history.
    """
    if columns:
        return history.select(*columns).distinct()
    return history.dropDuplicates(["id"])


def run_tier_counts(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Per scoring run: scores by tier, mean probability and time bounds."""
    s = distinct_scores(
        history.filter(F.col("scoring_run_id").isNotNull()),
        ["id", "scoring_run_id", "churn_probability", "risk_tier", "scored_at"],
    )
    per = s.groupBy("scoring_run_id").agg(
        F.count(F.lit(1)).alias("scores"),
        *[F.count_if(F.col("risk_tier") == F.lit(t)).alias(t.lower()) for t in RISK_TIERS],
        mean_half_up(F.col("churn_probability"), 4).cast("decimal(6,4)").alias("avg_churn_probability"),
        F.min("scored_at").alias("earliest_score"),
        F.max("scored_at").alias("latest_score"),
    )
    r = runs.select(F.col("id").alias("scoring_run_id"), "status")
    return per.join(r, "scoring_run_id", "left").select(
        "scoring_run_id", "status", "scores", "low", "medium", "high", "critical",
        "avg_churn_probability", "earliest_score", "latest_score",
    )


def csm_workload(managers: DataFrame, accounts: DataFrame, tasks: DataFrame, cases: DataFrame, as_of) -> DataFrame:
    """Accounts, revenue at risk, open and overdue tasks and open cases of each manager.

    One more row, with a NULL manager, counts what has no manager or an unknown one.
    Each table is counted by manager before the counts are put together.
    """
    at_risk = F.col("risk_tier").isin(*ALERT_TIERS)
    owner = F.col("assigned_to").alias("owner")
    work = accounts.groupBy(F.col("csm_id").alias("owner")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(at_risk).alias("at_risk_accounts"),
        F.sum(F.when(at_risk, F.col("annual_revenue"))).alias("at_risk_revenue"),
    )
    open_tasks = tasks.filter(F.col("status").isin("Open", "InProgress")).groupBy(owner).agg(
        F.count(F.lit(1)).alias("open_tasks"), F.count_if(F.col("due_date") < ts_lit(as_of)).alias("overdue_tasks")
    )
    open_cases = cases.filter(F.col("status").isin("Open", "InProgress", "Escalated")).groupBy(owner).agg(
        F.count(F.lit(1)).alias("open_cases")
    )
    for counted in (open_tasks, open_cases):
        work = work.unionByName(counted, allowMissingColumns=True)
    known = work.join(managers.select(F.col("id").alias("known")), F.col("owner") == F.col("known"), "left")
    counts = ["accounts", "at_risk_accounts", "at_risk_revenue", "open_tasks", "overdue_tasks", "open_cases"]
    totals = known.groupBy("known").agg(*[F.sum(c).alias(c) for c in counts])
    nobody = managers.sparkSession.createDataFrame([(None, None)], "csm_id bigint, name string")
    owners = managers.select(F.col("id").alias("csm_id"), "name").unionByName(nobody)
    joined = owners.join(totals, F.col("csm_id").eqNullSafe(F.col("known")), "left")
    types = {"at_risk_revenue": "decimal(22,2)"}
    return joined.select("csm_id", "name", *[F.coalesce(c, F.lit(0)).cast(types.get(c, "bigint")).alias(c) for c in counts])
