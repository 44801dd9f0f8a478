"""Streaming tier alerts: every move of an account into High or Critical.

State per account is its current tier and the time of the latest applied
score. A score is applied only when it is later than that time, so late older
scores and repeated deliveries are ignored without a separate de-duplication
state. Within a micro-batch an account's scores are applied in landing order
(ties by id). Accounts keep their state in groups, on disk and in the checkpoint,
so a restarted stream continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from retainlens.schema import ALERT_TIERS
from retainlens.streaming.runs import append_arrived

MOVE_SCHEMA = "id bigint, account_id bigint, scored_at timestamp, risk_tier string, previous_risk_tier string"
STATE_SCHEMA = "account_ids array<bigint>, tiers array<string>, last_scored_us array<bigint>"
# Groups of accounts that keep their state together. A call for each account would take far longer than its scores.
GROUPS = 1024


class TierTracker(StatefulProcessor):
    """Keeps the tiers of a group of accounts and the times of their latest applied scores."""

    def init(self, handle) -> None:
        self.latest = handle.getValueState("latest", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        """Apply each account's scores in landing order and return the moves into alert tiers.

        The scores come in frames of bounded size, of which only 34 bytes a score are kept
        to put them in order. A score applies when its time exceeds every earlier one of its
        account; the account's state goes first, as its earliest applied score.
        """
        codes = {None: -1}
        columns = [self._numbers(frame, codes) for frame in rows]
        if not columns:
            return
        if self.latest.exists():
            known, tiers, last = self.latest.get()
            first = np.full(len(known), np.iinfo(np.int64).min)
            columns.insert(0, (np.array(known), first, first, np.array(last), self._codes(tiers, codes)))
        new = np.arange(sum(len(part[0]) for part in columns)) >= (len(columns[0][0]) if self.latest.exists() else 0)
        accounts, ids, landed, scored, tiers = map(np.concatenate, zip(*columns, strict=True))
        order = np.lexsort((ids, landed, new, accounts))
        new, accounts, ids, scored, tiers = (values[order] for values in (new, accounts, ids, scored, tiers))
        highest = pd.Series(scored).groupby(accounts).cummax().to_numpy()
        applied = self._starts(accounts) | (scored > np.roll(highest, 1))
        new, accounts, ids, scored, tiers = (values[applied] for values in (new, accounts, ids, scored, tiers))
        starts = self._starts(accounts)
        before = np.where(starts, -1, np.roll(tiers, 1))
        names = np.array([name for name in codes if name is not None] + [None], dtype=object)
        ends = np.roll(starts, -1)
        self.latest.update((accounts[ends].tolist(), names[tiers[ends]].tolist(), scored[ends].tolist()))
        moved = new & np.isin(names[tiers], ALERT_TIERS) & (tiers != before)
        if moved.any():
            yield pd.DataFrame({
                "id": ids[moved], "account_id": accounts[moved], "scored_at": pd.to_datetime(scored[moved], unit="us", utc=True),
                "risk_tier": names[tiers[moved]], "previous_risk_tier": names[before[moved]],
            })

    @staticmethod
    def _starts(accounts: np.ndarray) -> np.ndarray:
        """Where the rows of another account begin."""
        return np.concatenate(([True], accounts[1:] != accounts[:-1]))

    @staticmethod
    def _codes(tiers, codes: dict) -> np.ndarray:
        return np.array([codes.setdefault(tier, len(codes) - 1) for tier in tiers], dtype=np.int16)

    @classmethod
    def _numbers(cls, frame: pd.DataFrame, codes: dict) -> tuple[np.ndarray, ...]:
        """Accounts, ids, landing and score times as numbers, and the tiers as short codes."""
        numbers = (frame[name].to_numpy(dtype=np.int64) for name in ("account_id", "id", "landed_us", "scored_us"))
        return *numbers, cls._codes(frame["risk_tier"], codes)


def tier_moves(scores: DataFrame) -> DataFrame:
    """Moves into alert tiers of a stream of scores."""
    times = F.unix_micros("scored_at").alias("scored_us"), F.unix_micros("landed_at").alias("landed_us")
    group = F.pmod(F.xxhash64("account_id"), F.lit(GROUPS)).alias("account_group")
    known = scores.filter("account_id IS NOT NULL").select(group, "id", "account_id", "risk_tier", *times)
    return known.groupBy("account_group").transformWithStateInPandas(TierTracker(), MOVE_SCHEMA, "append", "none")


def alerts_for_open_accounts(moves: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep moves of accounts that exist and are in no intervention."""
    open_ = accounts.filter(F.col("intervention_status") == F.lit("None")).select(F.col("id").alias("_aid"))
    return moves.join(open_, moves["account_id"] == open_["_aid"], "left_semi")


def stream_tier_alerts(
    source,
    accounts: DataFrame,
    sink: str,
    checkpoint: str,
    stop_after_batches: int | None = None,
) -> None:
    """Run the alert stream over all that has arrived; ``source`` is a (reader, path) pair."""
    reader, path = source
    alerts = alerts_for_open_accounts(tier_moves(reader.parquet(path)), accounts)
    append_arrived(alerts, sink, checkpoint, stop_after_batches)


def tier_alerts_batch(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """The same result computed in one batch, with window functions.

    Scores are ranked per account in landing order; a score applies when its
    time exceeds the running maximum of the earlier ones, and the tier before
    an applied score is that of the previous applied score.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("account_id").orderBy("landed_at", "id")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    s = history.withColumn("_prior_max", F.max("scored_at").over(prior))
    applied = s.filter(F.col("_prior_max").isNull() | (F.col("scored_at") > F.col("_prior_max")))
    prev = applied.withColumn("previous_risk_tier", F.lag("risk_tier").over(w))
    moves = prev.filter(F.col("risk_tier").isin(*ALERT_TIERS) & ~F.col("risk_tier").eqNullSafe(F.col("previous_risk_tier")))
    return alerts_for_open_accounts(
        moves.select("id", "account_id", "scored_at", "risk_tier", "previous_risk_tier"), accounts
    )
