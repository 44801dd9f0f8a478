"""The Monday report: last week's counts, the risk mix, the upsert and the digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.functions import round_half_up, stable_id, ts_lit, utc_week_start
from retainlens.operators import aggregates, messages
from retainlens.operators.history import weekly_risk_mix
from retainlens.plans.clock import report_clock
from retainlens.sources.tables import new_output_dir, read_table, write_snapshot

DIGEST_RECIPIENT = "leadership@example.com"


def weekly_report(interventions, messages_, cases, accounts, as_of) -> DataFrame:
    """Exactly one row: last week's six counts (0 when empty), reply rate and risk mix."""
    spark = accounts.sparkSession
    start, _, _ = aggregates.report_week(as_of)
    week = spark.range(1).select(F.lit(start).alias("week_start"))
    counts = aggregates.last_week_stats(interventions, messages_, cases, as_of)
    j = week.join(counts, "week_start", "left").crossJoin(aggregates.risk_distribution(accounts))
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in aggregates.WEEKLY_COUNTS}
    rate = F.coalesce(
        round_half_up(
            F.try_divide(F.col("messages_replied").cast("decimal(38,6)") * 100, F.col("messages_sent").cast("decimal(38,6)")), 1
        ),
        F.lit(0),
    ).cast("double")
    return j.withColumns(filled).select(
        "week_start",
        F.date_add("week_start", 6).alias("week_end"),
        *aggregates.WEEKLY_COUNTS,
        rate.alias("reply_rate"),
        "critical", "high", "medium", "low", "total", "avg_churn_probability",
    )


def last_week_response_time(interventions: DataFrame, messages_: DataFrame, as_of) -> DataFrame:
    """Mean reply time of last week's interventions, to fill the report's declared column."""
    _, lo, hi = aggregates.report_week(as_of)
    week = interventions.filter((F.col("started_at") >= ts_lit(lo)) & (F.col("started_at") < ts_lit(hi)))
    ids = week.select(F.col("id").alias("intervention_id"))
    return aggregates.response_time_weekly(week, messages_.join(ids, "intervention_id", "left_semi"))


def upsert_weekly_report(existing: DataFrame, report: DataFrame, sent_to: str, as_of) -> DataFrame:
    """weekly_reports upserted on week_start.

    A known week has its six counts, report data and sent time replaced and
    keeps id, week_end and recipient; a new week is inserted.
    """
    now = ts_lit(as_of)
    data = F.struct(
        F.col("avg_churn_probability").cast("double").alias("avg_churn_probability"),
        F.struct(
            F.col("conversations_started").alias("conversations"),
            F.col("csm_escalations").alias("escalations"),
            F.col("accounts_intercepted").alias("intercepted"),
            F.col("churn_prevented").alias("prevented"),
            F.col("messages_replied").alias("replied"),
            F.col("messages_sent").alias("sent"),
        ).alias("kpis"),
        F.struct("critical", "high", "low", "medium", "total").alias("risk_distribution"),
    )
    avg_rt = (
        F.col("avg_response_time_hours") if "avg_response_time_hours" in report.columns else F.lit(None)
    ).cast("decimal(6,2)")
    new = report.select(
        "week_start",
        F.col("week_end").alias("_week_end"),
        avg_rt.alias("_avg_rt"),
        *[F.col(c).cast("int").alias(f"_{c}") for c in aggregates.WEEKLY_COUNTS],
        data.alias("_report_data"),
    )
    j = existing.join(new, "week_start", "full")
    hit = F.col("_week_end").isNotNull()
    known = F.col("id").isNotNull()
    cols = []
    for c in existing.columns:
        if c == "week_start":
            cols.append(F.col(c))
        elif c == "id":
            cols.append(F.when(known, F.col(c)).otherwise(stable_id("weekly_report", F.col("week_start"))).alias(c))
        elif c == "week_end":
            cols.append(F.when(known, F.col(c)).otherwise(F.col("_week_end")).alias(c))
        elif c in aggregates.WEEKLY_COUNTS:
            cols.append(F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "avg_response_time_hours":
            cols.append(F.when(hit, F.col("_avg_rt")).otherwise(F.col(c)).alias(c))
        elif c == "report_data":
            cols.append(F.when(hit, F.col("_report_data").cast(existing.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        elif c == "sent_to":
            cols.append(F.when(known, F.col(c)).otherwise(F.lit(sent_to)).alias(c))
        elif c == "sent_at":
            cols.append(F.when(hit, now).otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            cols.append(F.when(known, F.col(c)).otherwise(now).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def run_weekly_report(spark: SparkSession, tables_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Monday job: the report row; the upserted table and the digest are written."""
    accounts = read_table(spark, tables_dir, "accounts")
    clock = report_clock(accounts, as_of)
    report = weekly_report(
        read_table(spark, tables_dir, "interventions"),
        read_table(spark, tables_dir, "outreach_messages"),
        read_table(spark, tables_dir, "cases"),
        accounts,
        clock,
    )
    out = output_dir or new_output_dir(spark, "weekly-report")
    report = write_snapshot(report, f"{out}/report")
    response = last_week_response_time(
        read_table(spark, tables_dir, "interventions"), read_table(spark, tables_dir, "outreach_messages"), clock
    )
    with_rt = report.join(response.select("week_start", "avg_response_time_hours"), "week_start", "left")
    write_snapshot(
        upsert_weekly_report(read_table(spark, tables_dir, "weekly_reports"), with_rt, DIGEST_RECIPIENT, clock),
        f"{out}/weekly_reports",
    )
    write_snapshot(messages.digest_outbox(report, DIGEST_RECIPIENT), f"{out}/digest_outbox")
    return report


def run_digest_outbox(spark: SparkSession, tables_dir: str, as_of=None, recipient: str = DIGEST_RECIPIENT) -> DataFrame:
    """The weekly digest email."""
    accounts = read_table(spark, tables_dir, "accounts")
    clock = report_clock(accounts, as_of)
    report = weekly_report(
        read_table(spark, tables_dir, "interventions"),
        read_table(spark, tables_dir, "outreach_messages"),
        read_table(spark, tables_dir, "cases"),
        accounts,
        clock,
    )
    return messages.digest_outbox(report, recipient)


def run_upsert_weekly_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The weekly_reports table after the Monday job's upsert."""
    out = new_output_dir(spark, "weekly-upsert")
    run_weekly_report(spark, tables_dir, as_of, output_dir=out)
    return spark.read.parquet(f"{out}/weekly_reports")


def missing_weekly_reports(existing: DataFrame, interventions: DataFrame, messages_: DataFrame, cases: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Reports of the weeks that have none, from the first intervention to the last week that had ended by `as_of`.

    Each week's risk mix is that of the moment when it ended. Only tables with a row for each week are joined.
    """
    monday = F.date_sub(utc_week_start(ts_lit(as_of)), 7)
    first = interventions.agg(utc_week_start(F.min("started_at")).alias("first")).where(F.col("first") <= monday)
    weeks = first.select(F.explode(F.sequence("first", monday, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    missing = weeks.join(existing.select("week_start"), "week_start", "left_anti")
    mix = risk_mix_known_at_end(missing, weekly_risk_mix(history))
    stats = aggregates.weekly_stats(interventions, messages_, cases)
    times = aggregates.response_time_weekly(interventions, messages_).select("week_start", "avg_response_time_hours")
    tiers = ["critical", "high", "medium", "low", "total"]
    mean = F.round(F.try_divide(F.col("probability"), F.col("total").cast("decimal(20,0)")), 4).cast("decimal(6,4)")
    return mix.join(stats, "week_start", "left").join(times, "week_start", "left").select(
        "week_start", F.date_add("week_start", 6).alias("week_end"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in aggregates.WEEKLY_COUNTS],
        "avg_response_time_hours", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in tiers], mean.alias("avg_churn_probability"),
    )


def risk_mix_known_at_end(weeks: DataFrame, mix: DataFrame) -> DataFrame:
    """For each week the mix of the latest week up to it that has one."""
    latest = weeks.join(mix.withColumnRenamed("week_start", "mixed"), F.col("mixed") <= F.col("week_start"), "left")
    return latest.groupBy("week_start").agg(F.max_by(F.struct(*[c for c in mix.columns if c != "week_start"]), "mixed").alias("m")).select("week_start", "m.*")


def run_backfill_weekly_reports(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Reports for the weeks that were never saved; the table with them is written, its saved weeks unchanged."""
    clock = report_clock(read_table(spark, tables_dir, "accounts"), as_of)
    existing, *tables = (read_table(spark, tables_dir, name) for name in ("weekly_reports", "interventions", "outreach_messages", "cases", "score_history"))
    out = new_output_dir(spark, "weekly-backfill")
    reports = write_snapshot(missing_weekly_reports(existing, *tables, clock), f"{out}/missing")
    write_snapshot(upsert_weekly_report(existing, reports, DIGEST_RECIPIENT, clock), f"{out}/weekly_reports")
    return reports


def _weekly_report_sql() -> str:
    from retainlens.plans.alerts import REPORT_CLOCK_SQL
    from retainlens.plans.reports import RISK_DISTRIBUTION_SQL, WEEKLY_STATS_SQL

    counts = ", ".join(f"coalesce(ws.{c}, 0) AS {c}" for c in aggregates.WEEKLY_COUNTS)
    return f"""
WITH clock AS ({REPORT_CLOCK_SQL}),
wk AS (SELECT CAST(date_trunc('week', as_of - INTERVAL 7 DAY) AS DATE) AS week_start FROM clock),
ws AS ({WEEKLY_STATS_SQL}),
rd AS ({RISK_DISTRIBUTION_SQL})
SELECT wk.week_start, CAST(wk.week_start + INTERVAL 6 DAY AS DATE) AS week_end, {counts},
  CASE WHEN coalesce(ws.messages_sent, 0) = 0 THEN 0.0
       ELSE CAST(round(CAST(100.0 * ws.messages_replied AS DECIMAL(38, 12)) / ws.messages_sent, 1) AS DOUBLE)
  END AS reply_rate,
  rd.critical, rd.high, rd.medium, rd.low, rd.total, rd.avg_churn_probability
FROM wk LEFT JOIN ws ON ws.week_start = wk.week_start, rd
"""


WEEKLY_REPORT_SQL = _weekly_report_sql()
