"""Which accounts need attention, and what to do about each.

These operators read the current account snapshot: they pick accounts newly at
High or Critical risk, route each to a retention strategy, label its top churn
driver, and order the alerts for the daily run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.functions import hours_between, parse_drivers, tier_of, ts_lit
from retainlens.operators.ranking import global_rank
from retainlens.schema import ALERT_TIERS

# Revenue above which a Critical account is escalated to its manager.
ESCALATION_REVENUE = 50000

# Readable labels of driver keys: the model inputs that are not one-hot
# indicators, plus the plan and platform tier columns. The three household flags
# share one label. Wording is configuration; any other key is shown with its
# underscores turned into spaces.
DRIVER_LABELS = {
    "tenure_months": "a short time as a customer",
    "monthly_charges": "the monthly bill",
    "annual_revenue": "the size of the contract",
    "days_since_last_login": "time since the last login",
    "events_per_month_trend": "a change in how many events are created",
    "support_ticket_velocity": "a rising number of support tickets",
    "has_dedicated_csm": "whether a dedicated manager is assigned",
    "payment_auto": "whether payment is automatic",
    "senior_citizen": "the account holder's household profile",
    "has_partner": "the account holder's household profile",
    "has_dependents": "the account holder's household profile",
    "paperless_billing": "whether billing is paperless",
    "online_security": "use of the security add-on",
    "online_backup": "use of the backup add-on",
    "streaming_tv": "use of the streaming add-on",
    "plan_type": "the current plan",
    "platform_tier": "the platform tier",
}

# Driver key that stands in when an account has no usable driver list.
DEFAULT_DRIVER = "days_since_last_login"

# Product tip per top driver; every other driver gets the fallback tip.
TIP_KEYS = {
    "days_since_last_login": "dashboard",
    "events_per_month_trend": "agenda_builder",
    "support_ticket_velocity": "help_centre",
}
FALLBACK_TIP = "live_polling"

ALERT_COLUMNS = [
    "id",
    "name",
    "email",
    "annual_revenue",
    "plan_type",
    "risk_tier",
    "previous_risk_tier",
    "churn_probability",
    "churn_drivers",
    "days_since_last_login",
    "events_per_month_trend",
    "support_ticket_velocity",
    "csm_id",
    "csm_name",
    "csm_email",
    "last_scored_at",
]


def alert_condition(accounts: DataFrame) -> F.Column:
    """High or Critical, not in an intervention, and a tier that changed.

    A NULL previous tier counts as a change (``IS DISTINCT FROM``).
    """
    return (
        F.col("risk_tier").isin(*ALERT_TIERS)
        & (F.col("intervention_status") == F.lit("None"))
        & ~F.col("risk_tier").eqNullSafe(F.col("previous_risk_tier"))
    )


def churn_alerts(accounts: DataFrame, managers: DataFrame) -> DataFrame:
    """Accounts newly at High or Critical risk, with their manager's contact.

    The manager is joined whether active or not; no manager gives NULLs. The
    manager table is small and does not grow with accounts, so Spark broadcasts
    it by its measured size.
    """
    alerts = accounts.filter(alert_condition(accounts))
    m = managers.select(
        F.col("id").alias("_mid"), F.col("name").alias("csm_name"), F.col("email").alias("csm_email")
    )
    joined = alerts.join(m, alerts["csm_id"] == m["_mid"], "left")
    return joined.select(*ALERT_COLUMNS)


def route_columns() -> list[F.Column]:
    """strategy, task_priority and case_needed of an alert row.

    Critical above 50,000.00 of revenue is escalated to its manager with an
    urgent task and a case; other Critical accounts get automatic outreach; the
    rest (High) get a product tip. A missing revenue counts as 0.
    """
    revenue = F.coalesce(F.col("annual_revenue"), F.lit(0))
    critical = F.col("risk_tier") == F.lit("Critical")
    escalate = critical & (revenue > F.lit(ESCALATION_REVENUE))
    return [
        F.when(escalate, "csm_escalation").when(critical, "auto_outreach").otherwise("product_tip").alias("strategy"),
        F.when(escalate, "Urgent").when(critical, "High").otherwise("Medium").alias("task_priority"),
        escalate.alias("case_needed"),
    ]


def route_strategy(alerts: DataFrame) -> DataFrame:
    """Strategy, task priority and case flag per alert."""
    return alerts.select("id", "risk_tier", "annual_revenue", *route_columns())


def top_driver(drivers_text: F.Column) -> F.Column:
    """The driver of the first element of a stored driver list, as stored."""
    first = F.get(parse_drivers(drivers_text), 0)
    return F.coalesce(first["driver"], F.lit(DEFAULT_DRIVER))


def driver_label(driver: F.Column, labels: dict[str, str] | None = None) -> F.Column:
    labels = DRIVER_LABELS if labels is None else labels
    lookup = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, driver), F.replace(driver, F.lit("_"), F.lit(" ")))


def tip_key(driver: F.Column) -> F.Column:
    lookup = F.create_map(*[x for k, v in TIP_KEYS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, driver), F.lit(FALLBACK_TIP))


def driver_labels(accounts: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """First churn driver of each account, its readable label and product tip."""
    d = accounts.select("id", top_driver(F.col("churn_drivers")).alias("top_driver"))
    return d.select(
        "id", "top_driver", driver_label(F.col("top_driver"), labels).alias("driver_label"),
        tip_key(F.col("top_driver")).alias("tip_key"),
    )


def routed_alerts(accounts: DataFrame, managers: DataFrame) -> DataFrame:
    """Alerts with their route, top driver, label and tip in one narrow projection."""
    alerts = churn_alerts(accounts, managers)
    routed = alerts.select("*", *route_columns(), top_driver(F.col("churn_drivers")).alias("top_driver"))
    return routed.withColumns(
        {"driver_label": driver_label(F.col("top_driver")), "tip_key": tip_key(F.col("top_driver"))}
    )


def ranked_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts by probability descending, unscored ones first, then by id."""
    order = [F.col("churn_probability").desc_nulls_first(), F.col("id").asc()]
    ranked = global_rank(alerts.select("id", "churn_probability"), order, "position")
    return ranked.select("id", "churn_probability", F.col("position").cast("int"))


def at_risk_accounts(accounts: DataFrame) -> DataFrame:
    """High or Critical accounts whose intervention status is the text 'None'."""
    return accounts.filter(
        F.col("risk_tier").isin(*ALERT_TIERS) & (F.col("intervention_status") == F.lit("None"))
    ).select(
        "id", "name", "email", "company_name", "risk_tier", "churn_probability", "annual_revenue", "churn_drivers"
    )


def pending_followups(messages: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """First messages sent over 48 hours ago that are still unanswered.

    The 48-hour bound is strict; the hours waited are fractional.
    """
    now = ts_lit(as_of)
    m = messages.filter(
        (F.col("status") == F.lit("Sent"))
        & (F.col("is_followup") == F.lit(False))
        & F.col("replied_at").isNull()
        & (F.col("sent_at") < now - F.expr("INTERVAL 48 HOURS"))
    ).select(
        F.col("id").alias("message_id"), "intervention_id", "account_id", "channel", "sent_at"
    )
    a = accounts.select(
        F.col("id").alias("_aid"),
        F.col("name").alias("account_name"),
        F.col("email").alias("account_email"),
        "risk_tier",
    )
    joined = m.join(a, m["account_id"] == a["_aid"], "inner")
    return joined.select(
        "message_id",
        "intervention_id",
        "account_id",
        "account_name",
        "account_email",
        "risk_tier",
        "channel",
        "sent_at",
        hours_between(now, F.col("sent_at")).alias("hours_since_sent"),
    )


def risk_tiers(accounts: DataFrame) -> DataFrame:
    """Each account's tier recomputed from its stored probability."""
    return accounts.select("id", tier_of(F.col("churn_probability")).alias("tier"))
