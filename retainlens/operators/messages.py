"""Outbox tables: the emails the retention desk sends, rendered as rows.

Nothing is sent from here; each operator returns (recipient, subject,
body_html, ...) rows for a delivery service to pick up. Every value placed in
an HTML body is escaped. Wording, sender addresses and links are arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.functions import first_name, html_escape, plain_decimal
from retainlens.operators.alerts import ALERT_TIERS, driver_label


@dataclass
class Wording:
    """Sender-side configuration of the outbox emails."""

    team_address: str = "retention-team@example.com"
    booking_link: str = "https://example.com/book-a-call"
    product: str = "our platform"


# Product tip texts keyed by tip key.
TIP_TEXT = {
    "dashboard": "open your dashboard once a week and pick one number to follow up on",
    "agenda_builder": "start the next agenda from a copy of your last one and save an hour",
    "help_centre": "type your question into the help centre first; most answers take a minute",
    "live_polling": "open a session with a two-question poll to hear from quiet guests",
}


def _e(col: Column) -> Column:
    return F.coalesce(html_escape(col), F.lit(""))


def _tip_text(tip_key: Column) -> Column:
    m = F.create_map(*[x for k, v in TIP_TEXT.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, tip_key), F.lit(TIP_TEXT["live_polling"]))


def outreach_outbox(routed: DataFrame, wording: Wording | None = None) -> DataFrame:
    """One outreach email per alert, from its strategy's template.

    Replies go to the account's manager, else to the team address.
    """
    w = wording or Wording()
    fname = first_name(F.col("name"))
    manager = F.coalesce(F.col("csm_name"), F.lit("the retention team"))
    label = driver_label(F.col("top_driver"))
    link = F.lit(w.booking_link)
    greeting = F.concat(F.lit("<p>Hi "), _e(fname), F.lit(",</p>"))
    escalation = F.concat(
        greeting,
        F.lit("<p>I look after your account and noticed a change around "),
        _e(label),
        F.lit(". I would like to make sure everything is working for your team.</p><p>"),
        _e(manager),
        F.lit(' can meet this week: <a href="'),
        _e(link),
        F.lit('">pick a time</a>.</p>'),
    )
    outreach = F.concat(
        greeting,
        F.lit("<p>We want to make sure you get the most out of "),
        _e(F.lit(w.product)),
        F.lit(". We noticed a change around "),
        _e(label),
        F.lit('.</p><p>If it helps, <a href="'),
        _e(link),
        F.lit('">book a short call</a> with '),
        _e(manager),
        F.lit(".</p>"),
    )
    tip = F.concat(
        greeting,
        F.lit("<p>A quick tip: "),
        _e(_tip_text(F.col("tip_key"))),
        F.lit('.</p><p>Questions? <a href="'),
        _e(link),
        F.lit('">Talk to us</a>.</p>'),
    )
    strategy = F.col("strategy")
    body = F.when(strategy == "csm_escalation", escalation).when(strategy == "auto_outreach", outreach).otherwise(tip)
    subject = (
        F.when(strategy == "csm_escalation", F.concat(F.lit("Checking in on your account, "), fname))
        .when(strategy == "auto_outreach", F.concat(F.lit("Getting more from your plan, "), fname))
        .otherwise(F.concat(F.lit("A tip for your next event, "), fname))
    )
    return routed.select(
        F.col("id").alias("account_id"),
        F.col("email").alias("recipient"),
        F.coalesce(F.col("csm_email"), F.lit(w.team_address)).alias("reply_to"),
        strategy.alias("template"),
        fname.alias("first_name"),
        subject.alias("subject"),
        body.alias("body_html"),
    )


def escalation_outbox(routed: DataFrame, wording: Wording | None = None) -> DataFrame:
    """A notice to the manager of every alert that needs a case."""
    w = wording or Wording()
    cases = routed.filter(F.col("case_needed"))
    revenue = plain_decimal(F.col("annual_revenue"), 2)
    prob = plain_decimal(F.col("churn_probability"), 4)
    body = F.concat(
        F.lit("<p>Escalation for <b>"),
        _e(F.col("name")),
        F.lit("</b>.</p><ul><li>Annual revenue: "),
        _e(revenue),
        F.lit("</li><li>Churn probability: "),
        _e(prob),
        F.lit("</li><li>Risk tier: "),
        _e(F.col("risk_tier")),
        F.lit("</li><li>Drivers: "),
        _e(F.col("churn_drivers")),
        F.lit("</li></ul>"),
    )
    return cases.select(
        F.col("id").alias("account_id"),
        F.coalesce(F.col("csm_email"), F.lit(w.team_address)).alias("recipient"),
        F.col("name").alias("account_name"),
        "annual_revenue",
        "churn_probability",
        "risk_tier",
        "churn_drivers",
        F.concat(F.lit("Escalation: "), F.col("name"), F.lit(" ("), F.col("risk_tier"), F.lit(" risk)")).alias("subject"),
        body.alias("body_html"),
    )


def negative_reply_outbox(replies: DataFrame, wording: Wording | None = None) -> DataFrame:
    """A notice to the account's manager, else to the team, for each negative reply."""
    w = wording or Wording()
    name, tier = F.coalesce("account_name", F.lit("an account")), F.coalesce("risk_tier", F.lit("unscored"))
    body = F.concat(
        F.lit("<p>A customer's reply sounds unhappy: <b>"), _e(name), F.lit("</b>, now at risk tier "), _e(tier),
        F.lit(".</p><p>Please read message "), F.col("message_id").cast("string"), F.lit(" and get in touch today.</p>"),
    )
    return replies.select(
        "*",
        F.coalesce("csm_email", F.lit(w.team_address)).alias("recipient"),
        F.concat(F.lit("Unhappy reply from "), name).alias("subject"),
        body.alias("body_html"),
    )


# Company names used when an account has none, per template.
COMPANY_FALLBACK = {"critical": "all of you", "high": "your colleagues"}


def risk_outbox(at_risk: DataFrame) -> DataFrame:
    """The simple daily mail to High and Critical accounts, one template per tier."""
    template = F.when(F.col("risk_tier") == "Critical", F.lit("critical")).otherwise(F.lit("high"))
    known = F.col("company_name").isNotNull() & (F.col("company_name") != "")
    fallback = F.when(template == "critical", F.lit(COMPANY_FALLBACK["critical"])).otherwise(
        F.lit(COMPANY_FALLBACK["high"])
    )
    company = F.when(known, F.col("company_name")).otherwise(fallback)
    fname = first_name(F.col("name"))
    body = F.when(
        template == "critical",
        F.concat(
            F.lit("<p>Hi "), _e(fname), F.lit(",</p><p>We would like to help "), _e(company),
            F.lit(" get back on track. Reply to this email and we will set up a call today.</p>"),
        ),
    ).otherwise(
        F.concat(
            F.lit("<p>Hi "), _e(fname), F.lit(",</p><p>Here are a few ways "), _e(company),
            F.lit(" can get more from every event. Reply if you would like a walkthrough.</p>"),
        )
    )
    subject = F.when(template == "critical", F.lit("Can we help?")).otherwise(F.lit("Ideas for your next event"))
    return at_risk.filter(F.col("risk_tier").isin(*ALERT_TIERS)).select(
        F.col("id").alias("account_id"),
        F.col("email").alias("recipient"),
        template.alias("template"),
        fname.alias("first_name"),
        known.alias("company_known"),
        subject.alias("subject"),
        body.alias("body_html"),
    )


def digest_outbox(report: DataFrame, recipient: str) -> DataFrame:
    """The weekly digest email built from the one-row weekly report."""
    total = F.col("total")

    def pct(c: str) -> Column:
        share = F.coalesce(F.try_divide(F.col(c).cast("decimal(38,6)") * F.lit(100), total.cast("decimal(38,6)")), F.lit(0))
        return plain_decimal(share, 1)

    def row(label: str, value: Column) -> Column:
        return F.concat(F.lit(f"<tr><td>{label}</td><td>"), value, F.lit("</td></tr>"))

    kpis = F.concat(
        F.lit("<h3>Last week</h3><table>"),
        row("Accounts intercepted", F.col("accounts_intercepted").cast("string")),
        row("Conversations started", F.col("conversations_started").cast("string")),
        row("Churn prevented", F.col("churn_prevented").cast("string")),
        row("Escalations", F.col("csm_escalations").cast("string")),
        row("Messages sent", F.col("messages_sent").cast("string")),
        row("Messages replied", F.col("messages_replied").cast("string")),
        row("Reply rate (%)", plain_decimal(F.col("reply_rate"), 1)),
        F.lit("</table>"),
    )
    tiers = F.concat(
        F.lit("<h3>Risk mix</h3><table><tr><th>Tier</th><th>Accounts</th><th>%</th></tr>"),
        *[
            F.concat(F.lit(f"<tr><td>{t.capitalize()}</td><td>"), F.col(t).cast("string"), F.lit("</td><td>"), pct(t), F.lit("</td></tr>"))
            for t in ("critical", "high", "medium", "low")
        ],
        row("Total", total.cast("string")),
        F.lit("</table><p>Mean churn probability: "),
        F.coalesce(plain_decimal(F.col("avg_churn_probability"), 4), F.lit("n/a")),
        F.lit("</p>"),
    )
    return report.select(
        F.lit(recipient).alias("recipient"),
        "week_start",
        F.concat(F.lit("Weekly retention report, week of "), F.col("week_start").cast("string")).alias("subject"),
        F.concat(kpis, tiers).alias("body_html"),
    )


def utc_text(ts: Column, fmt: str, session_tz: str) -> Column:
    """Format an instant as UTC wall time whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, session_tz), fmt)


def failure_outbox(runs: DataFrame, recipient: str) -> DataFrame:
    """A notice to the data team for each failed scoring run."""
    tz = runs.sparkSession.conf.get("spark.sql.session.timeZone")
    failed = runs.filter(F.col("status") == F.lit("Failed"))
    when_ = utc_text(F.col("started_at"), "yyyy-MM-dd HH:mm", tz)
    body = F.concat(
        F.lit("<p>Scoring run "),
        F.col("id").cast("string"),
        F.lit(" started at "),
        when_,
        F.lit(" UTC failed.</p><p>Reason: "),
        F.coalesce(_e(F.col("error_message")), F.lit("not recorded")),
        F.lit("</p>"),
    )
    return failed.select(
        F.col("id").alias("run_id"),
        "started_at",
        F.col("error_message").alias("reason"),
        F.lit(recipient).alias("recipient"),
        F.concat(F.lit("Scoring run "), F.col("id").cast("string"), F.lit(" failed at "), when_, F.lit(" UTC")).alias("subject"),
        body.alias("body_html"),
    )
