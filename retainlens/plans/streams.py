"""Stream jobs over a folder of tables: each runs to completion and returns its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainlens.plans.clock import report_clock
from retainlens.plans.training import current_bundle
from retainlens.schema import SCORE_HISTORY_SCHEMA
from retainlens.sources.tables import new_output_dir, read_table, stream_reader
from retainlens.streaming import history, replies, scoring, tier_alerts


#: What the alert streams read from their files at a time, about, so that a backlog is worked off bit by bit.
BATCH_BYTES = 8 << 30


def _in_batches(source: tuple) -> tuple:
    reader, path = source
    return reader.option("maxBytesPerTrigger", BATCH_BYTES), path


def run_stream_scoring(spark: SparkSession, tables_dir: str, scored_at=None) -> DataFrame:
    """Score the accounts files as a stream into a checkpointed sink."""
    bundle = current_bundle(spark, tables_dir)
    accounts = read_table(spark, tables_dir, "accounts")
    clock = report_clock(accounts, scored_at)
    out = new_output_dir(spark, "stream-scoring")
    source = stream_reader(spark, tables_dir, "accounts", accounts.schema)
    scoring.stream_scoring(spark, source, bundle, clock, f"{out}/sink", f"{out}/checkpoint")
    return scoring.read_sink(spark, f"{out}/sink")


def run_stream_tier_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier moves into High or Critical from the score stream."""
    out = new_output_dir(spark, "stream-tier-alerts")
    tier_alerts.stream_tier_alerts(
        _in_batches(stream_reader(spark, tables_dir, "score_history", SCORE_HISTORY_SCHEMA)),
        read_table(spark, tables_dir, "accounts"),
        f"{out}/sink",
        f"{out}/checkpoint",
    )
    return spark.read.schema(tier_alerts.MOVE_SCHEMA).parquet(f"{out}/sink")


def run_score_history_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score stream landed once per id, partitioned by score date."""
    out = new_output_dir(spark, "score-history")
    source = stream_reader(spark, tables_dir, "score_history", SCORE_HISTORY_SCHEMA)
    history.score_history_ingest(spark, source, f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table").select(
        "id", "account_id", "scoring_run_id", "churn_probability", "risk_tier", "churn_drivers",
        "scored_at", "landed_at", "score_date",
    )


def run_negative_reply_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert to the account's manager for each reply with negative sentiment."""
    out = new_output_dir(spark, "negative-replies")
    messages = read_table(spark, tables_dir, "outreach_messages")
    accounts, managers = (read_table(spark, tables_dir, name) for name in ("accounts", "csm_managers"))
    source = _in_batches(stream_reader(spark, tables_dir, "outreach_messages", messages.schema))
    replies.stream_negative_replies(source, accounts, managers, f"{out}/outbox", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/outbox").select(*replies.ALERT_COLUMNS)


NEGATIVE_REPLY_ALERTS_SQL = """
SELECT o.id AS message_id, o.intervention_id, o.account_id, a.name AS account_name, a.risk_tier, m.email AS csm_email, o.replied_at
FROM outreach_messages o LEFT JOIN accounts a ON a.id = o.account_id LEFT JOIN csm_managers m ON m.id = a.csm_id
WHERE o.sentiment_detected = 'Negative'
"""
