"""The declared tables: what each column holds, its default and the rules for its values.

Everything that checks, fills or converts rows of a table reads these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from retainlens.schema import ENUMS

#: Stands for the time at which a row is written.
NOW = object()


@dataclass(frozen=True)
class Column:
    """A column's Spark type and rules.

    `most` is the greatest number of characters, `values` a declared value list, `parent` the
    table whose ids the column holds, and `drivers` marks the JSON text of a driver list.
    """

    type: str
    required: bool = False
    default: object = None
    most: int | None = None
    values: tuple[str, ...] | None = None
    parent: str | None = None
    unique: bool = False
    drivers: bool = False


def text(most: int | None = None, required: bool = False, unique: bool = False) -> Column:
    return Column("string", required, most=most, unique=unique)


def choice(name: str, default: str | None = None, required: bool = True) -> Column:
    return Column("string", required, default, values=tuple(ENUMS[name]))


def number(kind: str = "int", default: int | None = 0, required: bool = True) -> Column:
    return Column(kind, required, default)


def id_of(parent: str, required: bool = False) -> Column:
    return Column("bigint", required, parent=parent)


ID, FLAG, TIME = Column("bigint", required=True, unique=True), Column("boolean", True, False), Column("timestamp")
WRITTEN = Column("timestamp", True, NOW)
STAMPS = {"created_at": WRITTEN, "updated_at": WRITTEN}

TABLES: dict[str, dict[str, Column]] = {
    "csm_managers": {
        "id": ID, "name": text(200, required=True), "email": text(320, required=True, unique=True), "calendar_id": text(500),
        "is_active": Column("boolean", True, True), **STAMPS,
    },
    "accounts": {
        "id": ID, "name": text(300, required=True), "email": text(320, required=True), "company_name": text(300),
        "annual_revenue": number("decimal(12,2)"), "monthly_charges": number("decimal(10,2)"), "plan_type": choice("plan_type", "Starter"),
        "tenure_months": number(), "platform_tier": choice("platform_tier", "Basic"), "payment_auto": FLAG, "paperless_billing": FLAG,
        "has_dedicated_csm": FLAG, "csm_id": id_of("csm_managers"), "days_since_last_login": number(required=False), "last_login_at": TIME,
        "events_created_this_month": number(required=False), "events_per_month_trend": choice("event_trend", "Stable", required=False),
        "support_ticket_velocity": number("decimal(5,2)", required=False), "attendee_engagement_score": number("decimal(5,2)", required=False),
        "senior_citizen": FLAG, "has_partner": FLAG, "has_dependents": FLAG, "online_security": FLAG, "online_backup": FLAG, "streaming_tv": FLAG,
        "churn_probability": number("decimal(6,4)", None, required=False), "risk_tier": choice("risk_tier", "Low", required=False),
        "previous_risk_tier": choice("risk_tier", required=False), "churn_drivers": Column("string", drivers=True), "last_scored_at": TIME,
        "intervention_status": choice("intervention_status", "None"), **STAMPS,
    },
    "scoring_runs": {
        "id": ID, "status": choice("scoring_run_status", "Running"), "started_at": WRITTEN, "completed_at": TIME,
        "accounts_scored": number(required=False), "model_version": text(100), "error_message": text(), "created_at": WRITTEN,
    },
    "score_history": {
        "id": ID, "account_id": id_of("accounts", required=True), "scoring_run_id": id_of("scoring_runs"),
        "churn_probability": number("decimal(6,4)", None), "risk_tier": choice("risk_tier"), "scored_at": WRITTEN,
    },
    "interventions": {
        "id": ID, "account_id": id_of("accounts", required=True), "csm_id": id_of("csm_managers"), "trigger_risk_tier": choice("risk_tier"),
        "trigger_arr": number("decimal(12,2)", None, required=False), "strategy": text(100, required=True),
        "status": choice("intervention_status", "Pending"), "outcome": text(100), "notes": text(), "started_at": WRITTEN, "resolved_at": TIME, **STAMPS,
    },
    "outreach_messages": {
        "id": ID, "intervention_id": id_of("interventions", required=True), "account_id": id_of("accounts", required=True),
        "channel": choice("outreach_channel", "Email"), "subject": text(500), "body_html": text(), "recipient_email": text(320, required=True),
        "status": choice("message_status", "Queued"), "sentiment_detected": choice("sentiment", required=False), "is_followup": FLAG,
        "external_message_id": text(500), "sent_at": TIME, "opened_at": TIME, "replied_at": TIME, **STAMPS,
    },
    "tasks": {
        "id": ID, "intervention_id": id_of("interventions"), "account_id": id_of("accounts", required=True), "assigned_to": id_of("csm_managers"),
        "title": text(500, required=True), "description": text(), "priority": choice("task_priority", "Medium"),
        "status": choice("task_status", "Open"), "due_date": TIME, "completed_at": TIME, **STAMPS,
    },
    "cases": {
        "id": ID, "intervention_id": id_of("interventions"), "account_id": id_of("accounts", required=True), "assigned_to": id_of("csm_managers"),
        "title": text(500, required=True), "description": text(), "priority": choice("case_priority", "High"),
        "status": choice("case_status", "Open"), "resolution": text(), "escalated_at": TIME, "resolved_at": TIME, **STAMPS,
    },
    "weekly_reports": {
        "id": ID, "week_start": Column("date", required=True, unique=True), "week_end": Column("date", required=True),
        "accounts_intercepted": number(), "conversations_started": number(), "churn_prevented": number(), "csm_escalations": number(),
        "messages_sent": number(), "messages_replied": number(), "avg_response_time_hours": number("decimal(6,2)", None, required=False),
        "sent_to": text(320), "sent_at": TIME, "created_at": WRITTEN,
    },
}
