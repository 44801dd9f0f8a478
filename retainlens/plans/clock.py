"""Run clocks derived from the data.

Every job takes an explicit ``as_of``. When a job replays a snapshot without
one, its clock comes from the snapshot itself, so reruns over the same tables
give the same answer:

* the report clock is midnight (UTC) after the latest score in ``accounts``,
  the moment the day's alert and report jobs run;
* the validation clock is the latest score rounded up to the whole minute,
  the moment the nightly run checks that its scores are fresh.

Only one scalar reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _latest_micros(df: DataFrame, column: str) -> int | None:
    row = df.agg(F.max(F.unix_micros(F.col(column))).alias("m")).first()
    return None if row is None else row["m"]


def from_micros(us: int) -> dt.datetime:
    return _EPOCH + dt.timedelta(microseconds=us)


def report_clock(accounts: DataFrame, as_of=None) -> dt.datetime:
    """Midnight UTC after the latest ``last_scored_at`` (or after the latest update)."""
    if as_of is not None:
        from retainlens.functions import as_utc

        return as_utc(as_of)
    us = _latest_micros(accounts, "last_scored_at") or _latest_micros(accounts, "updated_at")
    if us is None:
        return dt.datetime.now(dt.timezone.utc)
    latest = from_micros(us)
    return dt.datetime(latest.year, latest.month, latest.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)


def validation_clock(accounts: DataFrame, as_of=None) -> dt.datetime:
    """The latest ``last_scored_at`` rounded up to the next whole minute."""
    if as_of is not None:
        from retainlens.functions import as_utc

        return as_utc(as_of)
    us = _latest_micros(accounts, "last_scored_at")
    if us is None:
        return dt.datetime.now(dt.timezone.utc)
    minute = 60_000_000
    return from_micros(-(-us // minute) * minute)
