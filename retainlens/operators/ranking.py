"""Ranks and running sums that stay distributed.

A window with no partition key puts the whole table on one task. These helpers
rank in two passes instead: rows are placed in ordered buckets, the buckets are
counted (a table with one row per bucket), and each bucket's offset is added to
a rank taken inside the bucket. Only the per-bucket counts are broadcast, and
their size is bounded by the number of buckets, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlens.sources.tables import new_output_dir, write_snapshot


def _buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based gap-free rank over the whole frame in the given order.

    One distributed sort: the frame is range-partitioned by the order and
    sorted inside each partition, so a row's rank is the number of rows in
    earlier partitions plus its place in its own partition. The place comes
    from ``monotonically_increasing_id`` (partition index in the upper bits,
    row number in the lower), the counts from a table with one row per
    partition. Ties in ``order`` must be broken by a unique column.

    The sorted frame is written once and read for both steps: range bounds come
    from a sample, so partitioning a frame twice can place rows differently.
    """
    part = "_rank_part"
    sorted_df = write_snapshot(
        df.repartitionByRange(_buckets(df), *order)
        .sortWithinPartitions(*order)
        .withColumns({part: F.spark_partition_id(), "_rank_mono": F.monotonically_increasing_id()}),
        new_output_dir(df.sparkSession, "ranked"),
    )
    counts = sorted_df.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        part,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    within = F.col("_rank_mono") - F.shiftleft(F.col(part).cast("long"), 33)
    ranked = sorted_df.join(F.broadcast(offsets), part).withColumn(name, F.col("_off") + within + F.lit(1))
    return ranked.drop(part, "_off", "_rank_mono")


def bucketed_rank(
    df: DataFrame,
    groups: list[str],
    uniform: str,
    tiebreak: list[str],
    name: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add a 1-based rank within each group, ordered by a uniform column in [0, 1).

    Because the order column is uniform, fixed-width buckets of it are equally
    full, so no task receives more than its share even when a group holds most
    rows. The offsets table has one row per (group, bucket); callers use it for
    groups of bounded number, such as class labels.
    """
    nb = buckets or _buckets(df)
    b = df.withColumn("_bucket", F.least(F.floor(F.col(uniform) * nb), F.lit(nb - 1)).cast("int"))
    counts = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*groups, "_bucket").orderBy(F.col(uniform), *[F.col(c) for c in tiebreak])
    ranked = b.join(F.broadcast(offsets), [*groups, "_bucket"]).withColumn(
        name, F.col("_off") + F.row_number().over(inner)
    )
    return ranked.drop("_bucket", "_off")


def running_sums(df: DataFrame, groups: list[str], order: str, values: list[str]) -> DataFrame:
    """Add `<value>_up_to` for each value: its sum over the group's rows up to each one.

    Order values are unique within a group. The frame is range-partitioned and written
    once, so a group of any size spreads over tasks; each takes the sums of the lower
    partitions from a table with a row for each group and partition.
    """
    part = "_sum_part"
    parts = write_snapshot(
        df.repartitionByRange(_buckets(df), *groups, order).withColumn(part, F.spark_partition_id()), new_output_dir(df.sparkSession, "running-sums")
    )
    lower = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy(*groups, part).agg(*[F.sum(value).alias(f"_{value}") for value in values])
    offsets = totals.select(*groups, part, *[F.coalesce(F.sum(f"_{value}").over(lower), F.lit(0)).alias(f"_{value}") for value in values])
    inside = Window.partitionBy(*groups, part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = parts.withColumns({f"{value}_up_to": F.sum(value).over(inside) for value in values}).join(offsets, [*groups, part])
    return summed.withColumns({f"{value}_up_to": F.col(f"{value}_up_to") + F.col(f"_{value}") for value in values}).drop(part, *[f"_{value}" for value in values])
