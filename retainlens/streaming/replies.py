"""Alerts for replies with negative sentiment, as they arrive.

Messages are read as a stream and joined with the latest accounts and managers. Each alert
is a row of an outbox table, from which a delivery service takes its mails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.operators.messages import Wording, negative_reply_outbox
from retainlens.streaming.runs import append_arrived

ALERT_COLUMNS = ["message_id", "intervention_id", "account_id", "account_name", "risk_tier", "csm_email", "replied_at"]


def negative_replies(messages: DataFrame, accounts: DataFrame, managers: DataFrame) -> DataFrame:
    """Messages with negative sentiment, each with its account and that account's manager.

    Only these few messages are joined and remembered: one that arrives again is not
    reported again, however late it comes.
    """
    negative = messages.where("sentiment_detected = 'Negative'").select(F.col("id").alias("message_id"), "intervention_id", "account_id", "replied_at")
    owners = accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"), "risk_tier", "csm_id")
    emails = managers.select(F.col("id").alias("csm_id"), F.col("email").alias("csm_email"))
    known = negative.join(owners, "account_id", "left").join(emails, "csm_id", "left")
    return known.select(*ALERT_COLUMNS).dropDuplicates(["message_id"])


def stream_negative_replies(
    source, accounts: DataFrame, managers: DataFrame, outbox: str, checkpoint: str, wording: Wording | None = None, stop_after_batches: int | None = None
) -> None:
    """Write the outbox rows of all replies that have arrived; ``source`` is a (reader, path) pair."""
    reader, path = source
    alerts = negative_replies(reader.parquet(path), accounts, managers)
    append_arrived(negative_reply_outbox(alerts, wording), outbox, checkpoint, stop_after_batches)
