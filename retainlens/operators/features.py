"""Model inputs: raw subscriber rows to labelled features, accounts to scoring inputs.

All of it is one projection per frame; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.functions import round_half_up
from retainlens.schema import FEATURES, FLAG_COLUMNS, REQUIRED_SCORING_INPUTS, TREND_VALUES

# Raw subscriber contract text to plan type, and internet service to platform tier.
CONTRACT_TO_PLAN = {"Month-to-month": "Starter", "One year": "Pro", "Two year": "Enterprise"}
SERVICE_TO_TIER = {"DSL": "Basic", "Fiber optic": "Premium", "No": "Free"}
# Payment methods that count as automatic payment.
AUTO_PAYMENTS = ["Bank transfer (automatic)", "Credit card (automatic)"]

# Raw yes/no column feeding each account flag (and the label).
YES_COLUMNS = {
    "has_dedicated_csm": "TechSupport",
    "has_partner": "Partner",
    "has_dependents": "Dependents",
    "paperless_billing": "PaperlessBilling",
    "online_security": "OnlineSecurity",
    "online_backup": "OnlineBackup",
    "streaming_tv": "StreamingTV",
    "churned": "Churn",
}

_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _lookup(mapping: dict[str, str], col: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, col)


def _yes(col: str) -> Column:
    return F.coalesce((F.col(col) == F.lit("Yes")).cast("int"), F.lit(0))


def subscriber_scan(raw: DataFrame) -> DataFrame:
    """The raw file with TotalCharges as a number: trimmed text, else 0.0."""
    text = F.regexp_replace("TotalCharges", r"^\s+|\s+$", "")
    value = F.when(text.rlike(_NUMBER), text.try_cast("double")).otherwise(F.lit(0.0))
    return raw.withColumn("TotalCharges", F.coalesce(value, F.lit(0.0)))


def map_subscribers(raw: DataFrame) -> DataFrame:
    """Raw subscriber rows to account fields and the churn label (exact text matching)."""
    monthly = F.col("MonthlyCharges")
    return raw.select(
        F.col("customerID").alias("customer_id"),
        F.col("tenure").cast("int").alias("tenure_months"),
        round_half_up(monthly, 2).cast("decimal(10,2)").alias("monthly_charges"),
        round_half_up(monthly * F.lit(12), 2).cast("decimal(12,2)").alias("annual_revenue"),
        _lookup(CONTRACT_TO_PLAN, F.col("Contract")).alias("plan_type"),
        _lookup(SERVICE_TO_TIER, F.col("InternetService")).alias("platform_tier"),
        F.coalesce(F.col("PaymentMethod").isin(*AUTO_PAYMENTS).cast("int"), F.lit(0)).alias("payment_auto"),
        F.col("SeniorCitizen").cast("int").alias("senior_citizen"),
        *[_yes(src).alias(dst) for dst, src in YES_COLUMNS.items()],
    ).select(
        "customer_id", "tenure_months", "monthly_charges", "annual_revenue", "plan_type", "platform_tier",
        "payment_auto", "senior_citizen", "has_dedicated_csm", "has_partner", "has_dependents",
        "paperless_billing", "online_security", "online_backup", "streaming_tv", "churned",
    )


def _one_hot(col: str, value: str) -> Column:
    return F.coalesce((F.col(col) == F.lit(value)).cast("double"), F.lit(0.0))


def training_features(mapped: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The 19 doubles in model order plus the label (and any ``extra`` columns).

    The subscriber file has no login, trend or ticket columns, so those inputs
    are 0.0 unless the frame carries them. A NULL number or flag stays NULL
    here, and model fitting counts it as 0, as scoring does; a NULL plan or
    tier sets its indicators to 0.
    """
    def num(c: str) -> Column:
        if c in mapped.columns:
            return F.col(c).cast("double").alias(c)
        return F.lit(0.0).alias(c)

    cols = [num(c) for c in FEATURES[:6]]
    cols += [F.col(c).cast("double").alias(c) for c in FLAG_COLUMNS]
    cols += [
        _one_hot("plan_type", "Pro").alias("plan_Pro"),
        _one_hot("plan_type", "Enterprise").alias("plan_Enterprise"),
        _one_hot("platform_tier", "Premium").alias("tier_Premium"),
        _one_hot("platform_tier", "Free").alias("tier_Free"),
    ]
    return mapped.select("customer_id", *cols, F.col("churned").cast("int").alias("churned"), *(extra or []))


def check_scoring_inputs(df: DataFrame) -> None:
    missing = [c for c in REQUIRED_SCORING_INPUTS if c not in df.columns]
    if missing:
        raise ValueError(f"missing required input columns: {', '.join(missing)}")


def scoring_feature_columns(df: DataFrame) -> list[Column]:
    """The 19 model inputs of an account frame, tolerant of absent optional columns."""
    check_scoring_inputs(df)
    trend = F.create_map(*[x for k, v in TREND_VALUES.items() for x in (F.lit(k), F.lit(float(v)))])

    def number(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    def flag(c: str) -> Column:
        if c not in df.columns:
            return F.lit(0.0)
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    def one_hot(c: str, v: str) -> Column:
        if c not in df.columns:
            return F.lit(0.0)
        return _one_hot(c, v)

    cols = {
        "tenure_months": number("tenure_months"),
        "monthly_charges": number("monthly_charges"),
        "annual_revenue": number("annual_revenue"),
        "days_since_last_login": number("days_since_last_login"),
        "events_per_month_trend": F.coalesce(F.try_element_at(trend, F.col("events_per_month_trend")), F.lit(0.0)),
        "support_ticket_velocity": number("support_ticket_velocity"),
        **{c: flag(c) for c in FLAG_COLUMNS},
        "plan_Pro": one_hot("plan_type", "Pro"),
        "plan_Enterprise": one_hot("plan_type", "Enterprise"),
        "tier_Premium": one_hot("platform_tier", "Premium"),
        "tier_Free": one_hot("platform_tier", "Free"),
    }
    return [cols[c].alias(c) for c in FEATURES]


def scoring_features(accounts: DataFrame) -> DataFrame:
    """id and the 19 model inputs of every account; NULL inputs count as 0."""
    return accounts.select("id", *scoring_feature_columns(accounts))


def feature_stats(features: DataFrame) -> DataFrame:
    """One row per feature: position, name, mean and population deviation (1.0 when 0)."""
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    wide = features.agg(*aggs)
    stack = ", ".join(f"{i + 1}, '{c}', m_{c}, s_{c}" for i, c in enumerate(FEATURES))
    long = wide.selectExpr(f"stack({len(FEATURES)}, {stack}) AS (position, feature, mean, std)")
    return long.select(
        F.col("position").cast("int"),
        "feature",
        F.coalesce(F.col("mean"), F.lit(0.0)).alias("mean"),
        F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std")).alias("std"),
    )


def standardize(features: DataFrame, stats: list[tuple[float, float]], keep: list[str] | None = None) -> DataFrame:
    """z = (x - mean) / deviation for the 19 inputs, given (mean, std) per feature."""
    keep = keep or [c for c in features.columns if c not in FEATURES]
    cols = [((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in zip(FEATURES, stats)]
    return features.select(*keep, *cols)


def standardize_in_place(features: DataFrame) -> DataFrame:
    """z-score the 19 inputs with the frame's own statistics, without a driver round trip.

    The one-row statistics frame is cross-joined (it has exactly one row).
    """
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}")]
    stats = features.agg(*aggs)
    j = features.crossJoin(F.broadcast(stats))
    keep = [c for c in features.columns if c not in FEATURES]
    cols = []
    for c in FEATURES:
        s = F.col(f"_s_{c}")
        cols.append(((F.col(c) - F.col(f"_m_{c}")) / F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)).alias(c))
    return j.select(*keep, *cols)
