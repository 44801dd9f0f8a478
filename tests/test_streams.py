"""Alert streams: the same rows however they arrive in batches, and none lost or repeated by a restart."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from retainlens.plans import streams
from retainlens.schema import SCORE_HISTORY_SCHEMA
from retainlens.sources.tables import read_table
from retainlens.streaming import replies, tier_alerts
from sql_comparison import assert_same_rows, duck_for


def files_in_turn(frame, path, files):
    """Land the rows as files, one after the other, and return a source that reads one file a batch."""
    for number in range(files):
        frame.where(f"file = {number}").drop("file").coalesce(1).write.mode("append").parquet(path)
    schema = frame.drop("file").schema
    return lambda: (frame.sparkSession.readStream.schema(schema).option("maxFilesPerTrigger", 1), path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_negative_replies_match_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(streams.run_negative_reply_alerts(spark, path), duck_for(path), streams.NEGATIVE_REPLY_ALERTS_SQL)


@pytest.mark.parametrize("seed", [1, 2])
def test_negative_replies_survive_a_restart_in_any_split(spark, small_dir, tmp_path, seed):
    messages, accounts, managers = (read_table(spark, small_dir, name) for name in ("outreach_messages", "accounts", "csm_managers"))
    split = messages.selectExpr("*", f"pmod(xxhash64(id, {seed}), 4) file")
    split = split.unionByName(split.where("file = 0").selectExpr("* except (file)", "3L file"))
    source = files_in_turn(split, str(tmp_path / "in"), 4)
    outbox, checkpoint = str(tmp_path / "outbox"), str(tmp_path / "checkpoint")
    replies.stream_negative_replies(source(), accounts, managers, outbox, checkpoint, stop_after_batches=2)
    replies.stream_negative_replies(source(), accounts, managers, outbox, checkpoint)
    found = spark.read.parquet(outbox)
    wanted = {row.id for row in messages.where("sentiment_detected = 'Negative'").collect()}
    assert wanted and sorted(row.message_id for row in found.collect()) == sorted(wanted)
    assert found.where("recipient is null or subject is null or body_html is null").count() == 0


def test_tiers_are_tracked_over_batches_with_late_and_repeated_scores(spark, tmp_path):
    draw, start = random.Random(8), dt.datetime(2026, 1, 1)
    rows = []
    for k in range(600):
        landed = start + dt.timedelta(minutes=k // 2)
        scored = landed - dt.timedelta(minutes=draw.choice([0, 0, 0, 5, 90]))
        rows.append((k, draw.choice([1, 1, 2, 3]), None, None, draw.choice(["Low", "High", "Critical"]), None, scored, landed))
    rows += rows[100:130]
    history = spark.createDataFrame(rows, SCORE_HISTORY_SCHEMA)
    source = files_in_turn(history.selectExpr("*", "id div 200 file"), str(tmp_path / "in"), 3)
    accounts = spark.createDataFrame([(1, "None"), (2, "None"), (3, "Active")], "id long, intervention_status string")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    tier_alerts.stream_tier_alerts(source(), accounts, sink, checkpoint, stop_after_batches=1)
    tier_alerts.stream_tier_alerts(source(), accounts, sink, checkpoint)
    state, wanted = {}, []
    for k, account, _, _, tier, _, scored, _ in sorted(rows, key=lambda row: (row[7], row[0])):
        before, last = state.get(account, (None, dt.datetime.min))
        if scored > last:
            state[account] = tier, scored
            if tier != "Low" and tier != before and account != 3:
                wanted.append((k, account, scored, tier, before))
    assert sorted(tuple(row) for row in spark.read.parquet(sink).collect()) == sorted(wanted)
