"""The nightly scoring run and the raw score-file write-back.

Nightly: open a Running run, score every account with the saved bundle, write
the new accounts snapshot with tier tracking, append one history row per
account, check freshness (scores at most 30 minutes old) and close the run
Completed with its metrics, or Failed with a reason and a failure notice.
The scored frame is written once and everything else reads it back, so the
attribution work runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.functions import as_utc, parse_drivers, stable_id, ts_lit
from retainlens.operators import aggregates, messages, model, updates
from retainlens.plans.clock import report_clock
from retainlens.plans.training import current_bundle
from retainlens.schema import DRIVERS
from retainlens.sources.export import EmptyExportError, scoring_export
from retainlens.sources.tables import new_output_dir, read_table, write_snapshot

DATA_TEAM = "data-team@example.com"
# Characters kept of the error that ended a run.
MAX_REASON = 2000

RUN_SCHEMA = (
    "id bigint, status string, started_at timestamp, completed_at timestamp, accounts_scored int, "
    "model_version string, error_message string, "
    "metrics struct<earliest_score:timestamp,latest_score:timestamp,tier_distribution:map<string,bigint>>, "
    "created_at timestamp"
)


def run_id_for(as_of) -> int:
    """A run id derived from the run clock, so a retried run reuses it."""
    return int(as_utc(as_of).timestamp() * 1_000_000)


def _write_scores(accounts: DataFrame, bundle: model.Bundle, now, run_id: int, out: str) -> DataFrame:
    """Score all accounts; write and return their new snapshot, and append their history rows."""
    scores = model.score_accounts(accounts, bundle, now).select(
        F.col("id").alias("account_id"),
        "churn_probability",
        "risk_tier",
        "churn_drivers",
        "last_scored_at",
    )
    new_accounts = write_snapshot(updates.apply_scores(accounts, scores, now), f"{out}/accounts")
    history = new_accounts.filter(F.col("last_scored_at") == ts_lit(now)).select(
        stable_id("score", F.col("id"), F.lit(run_id)).alias("id"),
        F.col("id").alias("account_id"),
        F.lit(run_id).cast("bigint").alias("scoring_run_id"),
        "churn_probability",
        "risk_tier",
        parse_drivers(F.col("churn_drivers")).cast(DRIVERS).alias("churn_drivers"),
        F.col("last_scored_at").alias("scored_at"),
        ts_lit(now).alias("landed_at"),
    )
    write_snapshot(history, f"{out}/score_history")
    return new_accounts


def nightly_scoring(
    spark: SparkSession,
    tables_dir: str,
    bundle: model.Bundle,
    as_of,
    run_id: int | None = None,
    output_dir: str | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Score, write back, validate and record one nightly run.

    An error closes the run as Failed, with a notice, before it is raised. A run id
    that the table already holds is replaced, so a repeated run is stored once.
    """
    out = output_dir or new_output_dir(spark, "nightly")
    run_id = run_id if run_id is not None else run_id_for(as_of)
    now = as_utc(as_of)
    accounts = read_table(spark, tables_dir, "accounts")
    runs = read_table(spark, tables_dir, "scoring_runs")

    def run_row(status, completed=None, scored=None, error=None, metrics=None):
        return spark.createDataFrame(
            [(run_id, status, now, completed, scored, bundle.model_version, error, metrics, now)], RUN_SCHEMA
        )

    def record(row, name="scoring_runs"):
        write_snapshot(runs.filter(F.col("id") != run_id).unionByName(row), f"{out}/{name}")

    def fail(reason):
        failed = run_row("Failed", now, 0, reason)
        write_snapshot(messages.failure_outbox(failed, DATA_TEAM), f"{out}/failure_outbox")
        record(failed)

    record(run_row("Running"), "scoring_runs_started")
    try:
        scoring_export(accounts)
        new_accounts = _write_scores(accounts, bundle, now, run_id, out)
        fresh = aggregates.score_freshness(new_accounts, now).first()
        metrics = aggregates.run_metrics(new_accounts, now).first()
    except EmptyExportError as err:
        fail(str(err))
        return spark.createDataFrame([], _RESULT_SCHEMA), {"scoring_runs": f"{out}/scoring_runs"}
    except Exception as err:
        fail(f"{type(err).__name__}: {err}"[:MAX_REASON])
        raise
    if fresh["valid"]:
        found = (metrics["earliest_score"], metrics["latest_score"], dict(metrics["tier_distribution"] or {}))
        record(run_row("Completed", now, int(fresh["scored"]), None, found))
    else:
        fail("no fresh scores after the run")
    result = updates.score_columns(new_accounts)
    return result, {t: f"{out}/{t}" for t in ("accounts", "score_history", "scoring_runs")}


_RESULT_SCHEMA = (
    "id bigint, churn_probability decimal(6,4), risk_tier string, previous_risk_tier string, "
    f"churn_drivers {DRIVERS.simpleString()}, last_scored_at timestamp, updated_at timestamp"
)


def run_nightly_scoring(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The nightly run over a folder of tables with the bundle trained on them."""
    bundle = current_bundle(spark, tables_dir)
    clock = report_clock(read_table(spark, tables_dir, "accounts"), as_of)
    result, _ = nightly_scoring(spark, tables_dir, bundle, clock)
    return result


def run_normalize_scores(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The raw nightly score file as typed score updates."""
    clock = report_clock(read_table(spark, tables_dir, "accounts"), as_of)
    parsed = updates.normalize_scores(read_table(spark, tables_dir, "score_file"), clock)
    return updates.require_rows(parsed, "score rows")


def apply_score_file(
    spark: SparkSession, tables_dir: str, as_of, output_dir: str | None = None
) -> tuple[DataFrame, str]:
    """Write the score file onto matching accounts; fails before writing when no row is valid."""
    accounts = read_table(spark, tables_dir, "accounts")
    parsed = updates.require_rows(
        updates.normalize_scores(read_table(spark, tables_dir, "score_file"), as_of), "score rows"
    )
    known = parsed.join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")
    out = output_dir or new_output_dir(spark, "score-file")
    snapshot = write_snapshot(updates.apply_scores(accounts, known, as_of), f"{out}/accounts")
    return updates.score_columns(snapshot), f"{out}/accounts"


def run_apply_score_file(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Score-file write-back over a folder of tables."""
    clock = report_clock(read_table(spark, tables_dir, "accounts"), as_of)
    result, _ = apply_score_file(spark, tables_dir, clock)
    return result


def run_failure_outbox(spark: SparkSession, tables_dir: str, recipient: str = DATA_TEAM) -> DataFrame:
    """A notice for each failed scoring run."""
    return messages.failure_outbox(read_table(spark, tables_dir, "scoring_runs"), recipient)



def run_scoring_run_ledger(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The scoring_runs table after one nightly run: the new run closed Completed or Failed."""
    bundle = current_bundle(spark, tables_dir)
    clock = report_clock(read_table(spark, tables_dir, "accounts"), as_of)
    _, paths = nightly_scoring(spark, tables_dir, bundle, clock)
    return spark.read.parquet(paths["scoring_runs"])


NORMALIZE_SCORES_SQL = """
WITH clock AS (SELECT date_trunc('day', max(last_scored_at) AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS as_of FROM accounts),
f AS (SELECT regexp_replace(account_id, '^\\s+|\\s+$', '', 'g') AS aid,
             regexp_replace(churn_probability, '^\\s+|\\s+$', '', 'g') AS p,
             regexp_replace(last_scored_at, '^\\s+|\\s+$', '', 'g') AS t,
             name, risk_tier, churn_drivers FROM score_file)
SELECT CAST(aid AS BIGINT) AS account_id, nullif(name, '') AS name,
  CASE WHEN isfinite(TRY_CAST(p AS DOUBLE)) AND TRY_CAST(p AS DECIMAL(38, 12)) IS NOT NULL
       THEN CAST(round(TRY_CAST(p AS DECIMAL(38, 12)), 4) AS DECIMAL(6, 4))
       ELSE CAST(0 AS DECIMAL(6, 4)) END AS churn_probability,
  CASE WHEN risk_tier IS NULL OR trim(risk_tier) = '' THEN 'Low' ELSE risk_tier END AS risk_tier,
  CASE WHEN json_valid(trim(churn_drivers)) AND json_type(trim(churn_drivers)) = 'ARRAY'
       THEN from_json(trim(churn_drivers), '[{"driver": "VARCHAR", "impact": "DOUBLE"}]') END AS churn_drivers,
  CASE WHEN t IS NULL OR t = '' THEN clock.as_of AT TIME ZONE 'UTC' ELSE TRY_CAST(t AS TIMESTAMPTZ) END
    AS last_scored_at
FROM f, clock
WHERE regexp_full_match(aid, '[0-9]+') AND TRY_CAST(aid AS BIGINT) IS NOT NULL
"""


APPLY_SCORE_FILE_SQL = (
    "WITH n AS ("
    + NORMALIZE_SCORES_SQL
    + """),
clock AS (SELECT date_trunc('day', max(last_scored_at) AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS as_of FROM accounts),
win AS (
  SELECT account_id,
         arg_max({'p': churn_probability, 't': risk_tier, 'd': churn_drivers, 's': last_scored_at},
                 {'s': last_scored_at, 'p': churn_probability}) AS u
  FROM n WHERE account_id IN (SELECT id FROM accounts) GROUP BY account_id)
SELECT a.id,
  CASE WHEN w.account_id IS NOT NULL THEN w.u.p ELSE a.churn_probability END AS churn_probability,
  CASE WHEN w.account_id IS NOT NULL THEN w.u.t ELSE a.risk_tier END AS risk_tier,
  CASE WHEN w.account_id IS NOT NULL AND a.risk_tier IS DISTINCT FROM w.u.t THEN a.risk_tier
       ELSE a.previous_risk_tier END AS previous_risk_tier,
  CASE WHEN w.account_id IS NOT NULL THEN w.u.d
       WHEN json_valid(trim(a.churn_drivers)) AND json_type(trim(a.churn_drivers)) = 'ARRAY'
       THEN from_json(trim(a.churn_drivers), '[{"driver": "VARCHAR", "impact": "DOUBLE"}]') END AS churn_drivers,
  CASE WHEN w.account_id IS NOT NULL THEN w.u.s ELSE a.last_scored_at END AS last_scored_at,
  CASE WHEN w.account_id IS NOT NULL THEN clock.as_of AT TIME ZONE 'UTC' ELSE a.updated_at END AS updated_at
FROM accounts a LEFT JOIN win w ON a.id = w.account_id, clock
"""
)
