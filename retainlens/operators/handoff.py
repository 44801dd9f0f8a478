"""Handing open escalations over to their managers, with the whole conversation so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_STATUSES = ["Open", "InProgress", "Escalated"]
_MESSAGE = ["message_id", "sent_at", "channel", "subject", "body_html", "replied_at", "sentiment_detected"]
_CONVERSATION = (
    "array<struct<message_id:bigint,sent_at:timestamp,channel:string,subject:string,body_html:string,replied_at:timestamp,sentiment_detected:string>>"
)


def case_handoff(cases: DataFrame, accounts: DataFrame, managers: DataFrame, messages: DataFrame) -> DataFrame:
    """Each open case with its account's profile, its manager's email and all sent messages, oldest first.

    Bodies are long and most messages belong to no open case, so messages are reduced to
    those of open cases before any is moved, and each conversation is put together once,
    however many cases share it. A case without messages has an empty conversation.
    """
    open_cases = cases.where(F.col("status").isin(*OPEN_STATUSES)).select(F.col("id").alias("case_id"), "account_id", "priority", "assigned_to", "intervention_id")
    wanted = open_cases.select("intervention_id").where("intervention_id is not null").distinct()
    sent = messages.where("sent_at is not null").withColumnRenamed("id", "message_id").join(wanted, "intervention_id", "left_semi")
    in_order = F.sort_array(F.collect_list(F.struct("sent_at", "message_id", F.struct(*_MESSAGE).alias("message"))))
    conversations = sent.groupBy("intervention_id").agg(in_order["message"].alias("conversation"))
    profiles = accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"), "risk_tier", "churn_drivers")
    emails = managers.select(F.col("id").alias("assigned_to"), F.col("email").alias("csm_email"))
    joined = open_cases.join(profiles, "account_id", "left").join(emails, "assigned_to", "left").join(conversations, "intervention_id", "left")
    return joined.select(
        "case_id", "account_id", "priority", "csm_email", "account_name", "risk_tier", "churn_drivers",
        F.coalesce("conversation", F.array().cast(_CONVERSATION)).alias("conversation"),
    )
