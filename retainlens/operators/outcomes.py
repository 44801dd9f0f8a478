"""What became of interventions: risk before and after them, and how well scores had foreseen it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.functions import utc_date
from retainlens.operators.asof import nearest_rows
from retainlens.operators.evaluation import roc_auc_by_group
from retainlens.sources.tables import new_output_dir, write_snapshot

_SCORE_ORDER = ["scored_at", "id"]


def intervention_impact(interventions: DataFrame, history: DataFrame) -> DataFrame:
    """Each intervention with the account's last score before it started and the first after it was resolved.

    Interventions without such scores stay, with NULLs. Overlapping interventions of an
    account are judged on their own; a repeated row is judged once.
    """
    about = [F.col("id").alias("intervention_id"), "account_id", "strategy", "outcome"]
    moments = interventions.select(*about, F.posexplode(F.array("started_at", "resolved_at")).alias("is_end", "at"))
    near = nearest_rows(moments, history, "account_id", "at", _SCORE_ORDER, ["churn_probability", "risk_tier"])
    scores = near.groupBy("intervention_id", "account_id", "strategy", "outcome").agg(
        F.max(F.when(F.col("is_end") == 0, F.col("last"))).alias("before"), F.max(F.when(F.col("is_end") == 1, F.col("next"))).alias("after")
    )
    return scores.select(
        "intervention_id", "account_id", "strategy", "outcome",
        F.col("before.churn_probability").alias("before_probability"), F.col("before.risk_tier").alias("before_tier"),
        F.col("after.churn_probability").alias("after_probability"), F.col("after.risk_tier").alias("after_tier"),
        (F.col("after.churn_probability") - F.col("before.churn_probability")).cast("decimal(7,4)").alias("change"),
    )


def model_performance(interventions: DataFrame, history: DataFrame) -> DataFrame:
    """How well the last score before each closed intervention foresaw churn, by month of its start.

    Cases are first counted by month and score, and all measures follow from these counts.
    Sums are exact decimals, so the order of rows doesn't matter.
    """
    closed = interventions.where("outcome is not null").select("account_id", "started_at", (F.col("outcome") == "churned").alias("churned"))
    scored = nearest_rows(closed, history, "account_id", "started_at", _SCORE_ORDER, ["churn_probability"]).where("last is not null")
    month = F.trunc(utc_date(F.col("started_at")), "month").alias("month")
    counts = write_snapshot(
        scored.groupBy(month, F.col("last.churn_probability").alias("s")).agg(F.count_if("churned").alias("pos"), F.count_if(~F.col("churned")).alias("neg")),
        new_output_dir(history.sparkSession, "case-scores"),
    )

    def total(value):
        return F.sum(value.cast("decimal(38,8)")).cast("double")

    score, churned, others = F.col("s"), F.col("pos").cast("decimal(20,0)"), F.col("neg").cast("decimal(20,0)")
    missed = F.lit(1) - score
    months = counts.groupBy("month").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("cases"), F.sum("pos").alias("churned"),
        total(score * (churned + others)).alias("scores"), total(missed * missed * churned + score * score * others).alias("squares"),
    )
    return months.join(roc_auc_by_group(counts, ["month"]), "month").select(
        "month", "cases", "churned", (F.col("churned") / F.col("cases")).alias("churn_rate"),
        (F.col("scores") / F.col("cases")).alias("mean_score"), (F.col("squares") / F.col("cases")).alias("brier_score"), F.col("auc").alias("roc_auc"),
    )


def strategy_effectiveness(interventions: DataFrame, messages: DataFrame) -> DataFrame:
    """Replies, prevented churn and kept revenue of each strategy by month of the interventions' start."""
    answered = messages.where("replied_at is not null").select(F.col("intervention_id").alias("id")).distinct().withColumn("answered", F.lit(True))
    kept, lost = F.col("outcome") == "churn_prevented", F.col("outcome") == "churned"

    def revenue(which, name):
        return F.coalesce(F.sum(F.when(which, F.col("trigger_arr"))), F.lit(0)).cast("decimal(22,2)").alias(name)

    return interventions.join(answered, "id", "left").groupBy(F.trunc(utc_date(F.col("started_at")), "month").alias("month"), "strategy").agg(
        F.count("*").alias("interventions"), F.count("answered").alias("replied"), F.count("outcome").alias("closed"),
        F.count_if(kept).alias("prevented"), F.count_if(lost).alias("churned"),
        F.try_divide(F.count_if(kept), F.count("outcome")).alias("prevented_rate"), revenue(kept, "revenue_kept"), revenue(lost, "revenue_lost"),
    )
