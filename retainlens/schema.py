"""Domain constants: enum domains, the model's feature order and shared schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Risk tiers in ascending order of risk; probability bands are [0, .3), [.3, .5),
# [.5, .7) and everything else.
RISK_TIERS = ["Low", "Medium", "High", "Critical"]
TIER_BOUNDS = (0.3, 0.5, 0.7)
ALERT_TIERS = ["High", "Critical"]

# Declared value lists of the account and activity tables, in declared order.
ENUMS = {
    "risk_tier": ["Low", "Medium", "High", "Critical"],
    "plan_type": ["Starter", "Pro", "Enterprise"],
    "platform_tier": ["Free", "Basic", "Premium"],
    "event_trend": ["Declining", "Stable", "Increasing"],
    "intervention_status": ["None", "Pending", "Active", "Completed", "Failed"],
    "outreach_channel": ["Email", "Phone", "Calendar", "InApp"],
    "message_status": ["Queued", "Sent", "Delivered", "Opened", "Replied", "Bounced", "Failed"],
    "task_priority": ["Low", "Medium", "High", "Urgent"],
    "task_status": ["Open", "InProgress", "Completed", "Cancelled"],
    "case_priority": ["Normal", "High", "Critical"],
    "case_status": ["Open", "InProgress", "Escalated", "Resolved", "Closed"],
    "scoring_run_status": ["Running", "Completed", "Failed"],
    "sentiment": ["Positive", "Neutral", "Negative"],
}

# The nine boolean account flags, in model order.
FLAG_COLUMNS = [
    "has_dedicated_csm",
    "payment_auto",
    "senior_citizen",
    "has_partner",
    "has_dependents",
    "paperless_billing",
    "online_security",
    "online_backup",
    "streaming_tv",
]

# The 19 model inputs in their fixed order: 6 numeric, 9 flags, 4 one-hot.
FEATURES = [
    "tenure_months",
    "monthly_charges",
    "annual_revenue",
    "days_since_last_login",
    "events_per_month_trend",
    "support_ticket_velocity",
    *FLAG_COLUMNS,
    "plan_Pro",
    "plan_Enterprise",
    "tier_Premium",
    "tier_Free",
]

# Columns an account frame must have before it can be scored.
REQUIRED_SCORING_INPUTS = [
    "name",
    "tenure_months",
    "monthly_charges",
    "annual_revenue",
    "days_since_last_login",
    "events_per_month_trend",
    "support_ticket_velocity",
    "plan_type",
]

# Event trend text to its numeric model input.
TREND_VALUES = {"Declining": -1, "Stable": 0, "Increasing": 1}

DRIVER = T.StructType(
    [T.StructField("driver", T.StringType()), T.StructField("impact", T.DoubleType())]
)
DRIVERS = T.ArrayType(DRIVER)
DRIVERS_DDL = "array<struct<driver:string,impact:double>>"

# The raw subscriber file as landed.
SUBSCRIBER_SCHEMA = T.StructType(
    [
        T.StructField("customerID", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("SeniorCitizen", T.IntegerType()),
        T.StructField("Partner", T.StringType()),
        T.StructField("Dependents", T.StringType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("PhoneService", T.StringType()),
        T.StructField("InternetService", T.StringType()),
        T.StructField("OnlineSecurity", T.StringType()),
        T.StructField("OnlineBackup", T.StringType()),
        T.StructField("TechSupport", T.StringType()),
        T.StructField("StreamingTV", T.StringType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("PaperlessBilling", T.StringType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("MonthlyCharges", T.DoubleType()),
        T.StructField("TotalCharges", T.StringType()),
        T.StructField("Churn", T.StringType()),
    ]
)

# The raw nightly score file: every column lands as text.
SCORE_FILE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ["account_id", "name", "churn_probability", "risk_tier", "churn_drivers", "last_scored_at"]
    ]
)

# The score history stream.
SCORE_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("scoring_run_id", T.LongType()),
        T.StructField("churn_probability", T.DecimalType(6, 4)),
        T.StructField("risk_tier", T.StringType()),
        T.StructField("churn_drivers", DRIVERS),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
