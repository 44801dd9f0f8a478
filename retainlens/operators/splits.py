"""Exact stratified train/test splits and cross-validation folds.

Rows are ordered inside their class by a keyed uniform number (fixed by the
seed and the row's content, independent of partitioning), ranked with the
bucketed rank of ``ranking``, and chosen against exact per-class quotas.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.functions import keyed_uniform
from retainlens.operators.ranking import bucketed_rank

TEST_SHARE = 0.2
FOLDS = 5


def class_quotas(counts: dict[int, int], test_share: float = TEST_SHARE) -> dict[int, int]:
    """Test rows per class: ceil(share * n) shared out by largest remainder.

    Computed in exact fractions, so 0.2 * 1005 is 201, not 201.00000000000003.
    """
    n = sum(counts.values())
    share = Fraction(str(test_share))
    total = math.ceil(share * n)
    exact = {c: Fraction(total * k, n) for c, k in counts.items()} if n else {}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def _row_key(df: DataFrame, id_col: str) -> F.Column:
    """A hash of the whole row, so repeated ids with different content differ."""
    return F.xxhash64(*[F.col(c) for c in df.columns if not c.startswith("_")]).cast("string")


def stratified_split(df: DataFrame, label: str = "churned", id_col: str = "customer_id", seed_salt: str = "split") -> DataFrame:
    """Add ``is_test``: exactly the per-class quotas of rows go to the test set.

    Only the class counts (one number per class) reach the driver.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    quotas = class_quotas(counts)
    q = F.create_map(*[x for c, v in quotas.items() for x in (F.lit(c), F.lit(v))])
    u = df.withColumn("_u", keyed_uniform(seed_salt, F.col(id_col), _row_key(df, id_col)))
    ranked = bucketed_rank(u, [label], "_u", [id_col], name="_rank")
    return ranked.withColumn("is_test", F.col("_rank") <= F.coalesce(F.element_at(q, F.col(label)), F.lit(0))).drop(
        "_u", "_rank"
    )


def stratified_folds(train: DataFrame, label: str = "churned", id_col: str = "customer_id", folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` in 0..folds-1; within a class fold sizes differ by at most one."""
    u = train.withColumn("_u", keyed_uniform("fold", F.col(id_col), _row_key(train, id_col)))
    ranked = bucketed_rank(u, [label], "_u", [id_col], name="_rank")
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(folds)).cast("int")).drop("_u", "_rank")
