"""Runs of repeated words equal those that a search over all periods finds."""

import random

import numpy as np
import pytest

from retainlens.llm.periods import collapse_runs, find_runs


def all_runs(words, min_length, min_repeats):
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("limits", [(24, 3), (4, 2), (9, 4)])
def test_runs_equal_a_search_over_all_periods(limits):
    draw = random.Random(2)
    for _ in range(800):
        words = draw.choices(range(draw.randrange(1, 4)), k=draw.randrange(70))
        part = draw.choices(range(3), k=draw.randrange(1, 9))
        words = words[:10] + part * draw.randrange(2, 9) + words[10:20] + part * draw.randrange(5) + words[20:]
        assert find_runs(np.array(words, dtype=np.int64), *limits) == all_runs(words, *limits)


def test_long_repetitive_texts_take_time_in_proportion():
    phrase = [word for k in range(5000) for word in (1000 + k, *range(20))]
    assert find_runs(np.array(phrase), 24, 3) == []
    assert find_runs(np.array([0, 1, 2, 3] * 50_000), 24, 3) == [(0, 200_000, 4)]


def test_texts_keep_the_first_period_of_each_run(spark):
    menu = "Home News  Shop now About "
    texts = {1: "before\n" + menu * 8 + "after", 2: None, 3: " \t", 4: "no run here", 5: "a " * 24, 6: "a " * 23, None: "a " * 24}
    rows = spark.createDataFrame([(k, text, 1) for k, text in texts.items()], "doc_id long, text string, runs int").repartition(2)
    found = {row.doc_id: (row.n_words, [tuple(run) for run in row.runs], row.text) for row in collapse_runs(rows).collect()}
    assert found == {
        1: (34, [(1, 32, 4)], "before Home News Shop now About after"), 2: (0, [], ""), 3: (0, [], ""), 4: (3, [], "no run here"),
        5: (24, [(0, 24, 1)], "a"), 6: (23, [], " ".join("a" * 23)), None: (24, [(0, 24, 1)], "a"),
    }
    assert collapse_runs(rows.where("false")).count() == 0
