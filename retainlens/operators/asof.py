"""As-of joins: what held just before a moment, and what came next.

Moments and history rows are put in one time line for each key. A key can hold a large
share of all rows, so each time line is cut into spans of an hour. Within a span the nearest
rows come from windows; where a span has none, they are carried over from the other spans of
the key, of which only the outermost row is needed. The history is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlens.sources.tables import new_output_dir, write_snapshot

SPAN_SECONDS = 3600


def nearest_rows(moments: DataFrame, history: DataFrame, key: str, at: str, order: list[str], values: list[str], span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Add `last` and `next` to each moment: structs of `values` from the key's history.

    `order` names the time column of the history and then a tie-breaker. `last` is the last
    row at or before the time `at` (of equal times the one with the higher tie-breaker), `next`
    the first row strictly after it (the lower one). Both are NULL where there is no such row,
    and for moments without a key or time. Copies of a history row change nothing. The
    moments keep their columns and their number.
    """
    time, tie = order
    past = history.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_at"), F.col(tie).alias("_tie"), F.struct(*values).alias("_value")
    )
    asked = moments.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*moments.columns).alias("_row"))
    line = past.unionByName(asked, allowMissingColumns=True).withColumn("_span", F.floor(F.unix_micros("_at") / (span_seconds * 1_000_000)))

    # At equal times history comes first, so that it is before the moment from either side.
    columns = F.col("_at"), F.col("_row").isNotNull(), F.col("_tie")
    upward = Window.partitionBy("_key", "_span").orderBy(*columns)
    downward = Window.partitionBy("_key", "_span").orderBy(*[column.desc() for column in columns])
    placed = line.select(
        "_key", "_span", "_row",
        _latest("_value", upward, 0).alias("last"), _latest("_value", downward, 0).alias("next"),
        (F.row_number().over(upward) == 1).alias("_lowest"), (F.row_number().over(downward) == 1).alias("_highest"),
    )
    kept = write_snapshot(placed.where("_row is not null or _lowest or _highest"), new_output_dir(history.sparkSession, "as-of"))

    spans = Window.partitionBy("_key").orderBy("_span"), Window.partitionBy("_key").orderBy(F.col("_span").desc())
    earlier = kept.where("_highest").select("_key", "_span", _latest("last", spans[0], -1).alias("_earlier"))
    later = kept.where("_lowest").select("_key", "_span", _latest("next", spans[1], -1).alias("_later"))
    found = kept.where("_row is not null").join(earlier, ["_key", "_span"], "left").join(later, ["_key", "_span"], "left")
    return found.select("_row.*", F.coalesce("last", "_earlier").alias("last"), F.coalesce("next", "_later").alias("next"))


def _latest(column: str, window, until: int) -> Column:
    """The last value of a column in a window, up to the current row or the one before it."""
    return F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, until))
