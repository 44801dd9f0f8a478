"""Score history: latest score per account, score-to-score moves, tier transitions.

One account can hold a large share of all scores (a test account rescored
constantly). A window partitioned by account alone would send that account's
whole history to one task, so consecutive-score operators split each account's
history into hours: the previous score is found inside the hour, and the first
score of an hour takes the last score of the account's previous scored hour
from a per-(account, hour) summary, which has at most 24 rows per account and
day even for a hot account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlens.functions import hours_between, utc_week_start
from retainlens.operators.aggregates import distinct_scores
from retainlens.operators.asof import nearest_rows
from retainlens.schema import ALERT_TIERS, RISK_TIERS

_ORDER = ["scored_at", "id"]


def previous_in_sequence(
    df: DataFrame, key: str, order: list[str], values: list[str], time_col: str
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: its value on the key's previous row.

    Rows are ordered by ``order`` within ``key``; the first row of a key gets
    NULLs. Work is split by (key, hour of ``time_col``), so no task holds a
    hot key's whole sequence.
    """
    b = df.withColumn("_hour", F.floor(F.unix_micros(F.col(time_col)) / F.lit(3_600_000_000)))
    in_hour = Window.partitionBy(key, "_hour").orderBy(*order)
    lagged = b.select(
        "*",
        F.row_number().over(in_hour).alias("_rn"),
        *[F.lag(v).over(in_hour).alias(f"_lag_{v}") for v in values],
    )
    last_of_hour = b.groupBy(key, "_hour").agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last")
    )
    carry = last_of_hour.select(
        key, "_hour", F.lag("_last").over(Window.partitionBy(key).orderBy("_hour")).alias("_carry")
    )
    joined = lagged.join(carry, [key, "_hour"], "left")
    prev = {
        f"prev_{v}": F.when(F.col("_rn") == 1, F.col("_carry")[v]).otherwise(F.col(f"_lag_{v}"))
        for v in values
    }
    drop = ["_hour", "_rn", "_carry", *[f"_lag_{v}" for v in values]]
    return joined.withColumns(prev).drop(*drop)


def latest_scores(history: DataFrame) -> DataFrame:
    """Each account's last score and the last different tier before it.

    Built only from grouped aggregates, which combine map-side, so a hot
    account never lands on one task: the last score per account, and the
    latest score per (account, tier), which has at most a handful of rows per
    account. The previous tier is the latest of those whose tier differs from
    the last one. Repeated deliveries are identical rows and change no
    maximum; only the score count is taken over distinct ids.
    """
    order = F.struct(*_ORDER)
    last = history.groupBy("account_id").agg(
        F.max_by(F.struct("id", "churn_probability", "risk_tier", "churn_drivers", "scored_at"), order).alias("l"),
    )
    counts = history.select("account_id", "id").distinct().groupBy("account_id").agg(
        F.count(F.lit(1)).alias("scores")
    )
    per_tier = history.groupBy("account_id", "risk_tier").agg(F.max(order).alias("_latest"))
    tiers = last.select("account_id", F.col("l.risk_tier").alias("_last_tier"))
    prev = (
        per_tier.join(tiers, "account_id")
        .filter(~F.col("risk_tier").eqNullSafe(F.col("_last_tier")))
        .groupBy("account_id")
        .agg(F.max_by("risk_tier", "_latest").alias("previous_risk_tier"))
    )
    return last.join(counts, "account_id").join(prev, "account_id", "left").select(
        "account_id",
        F.col("l.id").alias("score_id"),
        F.col("l.churn_probability").alias("churn_probability"),
        F.col("l.risk_tier").alias("risk_tier"),
        F.col("l.churn_drivers").alias("churn_drivers"),
        F.col("l.scored_at").alias("scored_at"),
        "previous_risk_tier",
        "scores",
    )


def score_trend(history: DataFrame) -> DataFrame:
    """Every distinct score with the account's previous probability and tier."""
    s = distinct_scores(history, ["id", "account_id", "scored_at", "churn_probability", "risk_tier"])
    p = previous_in_sequence(s, "account_id", _ORDER, ["churn_probability", "risk_tier"], "scored_at")
    return p.select(
        "id",
        "account_id",
        "scored_at",
        "churn_probability",
        F.col("prev_churn_probability").alias("prev_probability"),
        "prev_risk_tier",
        (F.col("churn_probability") - F.col("prev_churn_probability")).cast("decimal(7,4)").alias("delta"),
        F.when(F.col("prev_risk_tier").isNull(), F.lit(False))
        .otherwise(F.col("risk_tier") != F.col("prev_risk_tier"))
        .alias("tier_changed"),
    )


def tier_transitions(history: DataFrame) -> DataFrame:
    """Moves between tiers per week of the later score, with distinct accounts."""
    s = distinct_scores(history, ["id", "account_id", "scored_at", "risk_tier"])
    p = previous_in_sequence(s, "account_id", _ORDER, ["risk_tier"], "scored_at")
    moves = p.filter(F.col("prev_risk_tier").isNotNull() & (F.col("risk_tier") != F.col("prev_risk_tier")))
    return moves.groupBy(
        utc_week_start(F.col("scored_at")).alias("week_start"),
        F.col("prev_risk_tier").alias("from_tier"),
        F.col("risk_tier").alias("to_tier"),
    ).agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("account_id").alias("accounts"))



def running_total(df: DataFrame, key: str, order: list[str], value: str, time_col: str, name: str) -> DataFrame:
    """Add the sum of a column over a key's rows up to each one, in the given order.

    Split by hours like `previous_in_sequence`: only one total for each hour of a key is carried on.
    """
    hours = df.withColumn("_hour", F.floor(F.unix_micros(F.col(time_col)) / F.lit(3_600_000_000)))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.groupBy(key, "_hour").agg(F.sum(value).alias("_sum")).select(key, "_hour", F.sum("_sum").over(earlier).alias("_carried"))
    in_hour = F.sum(value).over(Window.partitionBy(key, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    joined = hours.withColumn("_in_hour", in_hour).join(carried, [key, "_hour"], "left")
    return joined.withColumn(name, F.col("_in_hour") + F.coalesce("_carried", F.lit(0))).drop("_hour", "_in_hour", "_carried")


def risk_episodes(history: DataFrame, interventions: DataFrame) -> DataFrame:
    """Each unbroken spell of an account at High or Critical risk, with the first intervention that began in it.

    Scores are numbered by the spells that began up to them, and each number is summed up
    on its own: its risky scores make the spell, and the first other one ends it.
    """
    scores = distinct_scores(history, ["id", "account_id", "scored_at", "churn_probability", "risk_tier"])
    risky = scores.withColumn("risky", F.col("risk_tier").isin(*ALERT_TIERS))
    before = previous_in_sequence(risky, "account_id", _ORDER, ["risky"], "scored_at")
    begins = (F.col("risky") & ~F.coalesce("prev_risky", F.lit(False))).cast("int")
    numbered = running_total(before.withColumn("begins", begins), "account_id", _ORDER, "begins", "scored_at", "spell").where("spell > 0")
    spells = numbered.groupBy("account_id", "spell").agg(
        F.min(F.when(F.col("begins") == 1, F.col("id"))).alias("first_score_id"),
        F.min(F.when(F.col("begins") == 1, F.col("scored_at"))).alias("started_at"),
        F.min(F.when(~F.col("risky"), F.col("scored_at"))).alias("ended_at"),
        F.count_if("risky").alias("scores"),
        F.max(F.when(F.col("risky"), F.col("churn_probability"))).alias("peak_probability"),
    )
    just_before = spells.withColumn("_at", F.col("started_at") - F.expr("INTERVAL 0.000001 SECOND"))
    tried = interventions.select("id", "account_id", F.col("started_at").alias("tried_at"))
    near = nearest_rows(just_before, tried, "account_id", "_at", ["tried_at", "id"], ["id", "tried_at"])
    in_time = F.when(F.col("ended_at").isNull() | (F.col("next.tried_at") < F.col("ended_at")), F.col("next"))
    return near.withColumn("first", in_time).select(
        "first_score_id", "account_id", "started_at", "ended_at", "scores", "peak_probability", F.col("first.id").alias("intervention_id"),
        hours_between(F.col("first.tried_at"), F.col("started_at")).alias("hours_to_intervention"),
    )


def weekly_risk_mix(history: DataFrame) -> DataFrame:
    """For each week in which some account's last known score changed: how accounts stood when the week ended.

    Returns `week_start`, the number of accounts by tier and in `total`, and `probability`, the sum
    over all accounts. An account's last score of a week adds to the mix and takes its previous one
    away, so accounts without new scores cost nothing, and only weeks are summed up in order.
    """
    last = history.groupBy("account_id", utc_week_start(F.col("scored_at")).alias("week_start")).agg(
        F.max(F.struct(*_ORDER, "risk_tier", "churn_probability")).alias("now")
    )
    known = last.withColumn("then", F.lag("now").over(Window.partitionBy("account_id").orderBy("week_start")))
    change = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("score")), F.struct(F.lit(-1).alias("sign"), F.col("then").alias("score")))).alias("c")
    changes = known.select("week_start", change).where("c.score is not null")
    counts = {tier.lower(): F.sum(F.when(F.col("c.score.risk_tier") == tier, F.col("c.sign")).otherwise(0)) for tier in RISK_TIERS}
    counts |= {"total": F.sum("c.sign"), "probability": F.sum(F.col("c.sign") * F.col("c.score.churn_probability"))}
    weekly = changes.groupBy("week_start").agg(*[value.alias(name) for name, value in counts.items()])
    so_far = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select("week_start", *[F.sum(name).over(so_far).alias(name) for name in counts])
