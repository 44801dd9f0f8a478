"""Distributed ranks against plain Python sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retainlens.operators.ranking import bucketed_rank, global_rank


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice([None, round(rng.random(), 2)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, p double").repartition(5)
    order = [F.col("p").desc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.position for r in global_rank(df, order).collect()}
    want_order = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want_order)}


def test_bucketed_rank_is_dense_within_groups(spark):
    rng = random.Random(5)
    rows = [(i, i % 3, rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g int, u double")
    ranked = bucketed_rank(df, ["g"], "u", ["id"]).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r.u, r.id, r.rank))
    for items in by_group.values():
        items.sort()
        assert [x[2] for x in items] == list(range(1, len(items) + 1))
