"""Finding and collapsing passages that repeat themselves without a pause.

A run is a stretch of words that equals itself when moved by its period, such as a menu
pasted five times over. Two suffixes of a text that start one period apart share all words
up to the end of the run, and what stands before them differs where the run begins. So the
runs are exactly the maximal pairs of close suffixes, which the tree of LCP intervals gives
from the bottom up; nothing has to be extended.

An interval keeps its places in text order, each with the word to its left as its class.
Of a long run's places only the first differs in class from the next one, so looking at the
nearest neighbours alone finds every pair that counts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retainlens.llm.tables import runs, text_rows

#: Places in one block of an interval's list; longer blocks are split.
BLOCK = 1000

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Interval:
    """The places of an LCP interval in ascending order, in blocks that stay short."""

    def __init__(self, place: int):
        self.blocks, self.firsts, self.size = [[place]], [place], 1

    def __iter__(self) -> Iterator[int]:
        return (place for block in self.blocks for place in block)

    def neighbours(self, place: int) -> tuple[int | None, int | None]:
        at = max(0, bisect_right(self.firsts, place) - 1)
        block = self.blocks[at]
        k = bisect_right(block, place)
        after = block[k] if k < len(block) else self.firsts[at + 1] if at + 1 < len(self.firsts) else None
        return block[k - 1] if k else None, after

    def add(self, place: int) -> None:
        at = max(0, bisect_right(self.firsts, place) - 1)
        block = self.blocks[at]
        block.insert(bisect_right(block, place), place)
        self.firsts[at] = block[0]
        self.size += 1
        if len(block) > BLOCK:
            self.blocks[at : at + 1] = block[: BLOCK // 2], block[BLOCK // 2 :]
            self.blocks[at : at + 2] = map(list, self.blocks[at : at + 2])
            self.firsts.insert(at + 1, self.blocks[at + 1][0])


def _sorted_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes that share `least` words with another one, in order, and how many words each shares with the one before it.

    Ranks by the first 1, 2, 4 and so on words sort all suffixes. Read from the longest to
    the shortest, the same ranks tell how far two suffixes agree.
    """
    levels, n = [np.unique(words, return_inverse=True)[1]], len(words)
    while True:
        ranks, width = levels[-1], 1 << (len(levels) - 1)
        if width <= least < 2 * width and not (np.bincount(ranks) > 1).any():
            return np.empty((2, 0), dtype=np.int64)
        if ranks.max() == n - 1:
            break
        following = np.zeros(n, dtype=np.int64)
        following[: max(0, n - width)] = ranks[width:] + 1
        levels.append(np.unique(ranks.astype(np.int64) * (n + 1) + following, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(levels[-1])
    shared = np.zeros(n, dtype=np.int64)
    for level in reversed(range(len(levels))):
        a, b = order[:-1] + shared[1:], order[1:] + shared[1:]
        inside = np.flatnonzero(np.maximum(a, b) < n)
        same = inside[levels[level][a[inside]] == levels[level][b[inside]]]
        shared[1 + same] += 1 << level
    deep = shared >= least
    deep[:-1] |= deep[1:].copy()
    return order[deep], shared[deep]


def find_runs(words: np.ndarray, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run of at least `min_length` words and `min_repeats` periods, in order.

    `words` holds a number for each word, the same for equal words.
    """
    if len(words) < max(min_length, min_repeats):
        return []
    least = max(1, -(-min_length * (min_repeats - 1) // min_repeats))
    order, shared = _sorted_suffixes(words, least)
    left = np.concatenate([[-1], words]).tolist()
    found: dict[tuple[int, int], int] = {}

    def pair(i: int, j: int, depth: int) -> None:
        period = j - i
        if left[i] != left[j] and period * (min_repeats - 1) <= depth and period + depth >= min_length:
            run = i, period + depth
            found[run] = min(period, found.get(run, period))

    def joined(a: Interval, b: Interval, depth: int) -> Interval:
        small, large = (a, b) if a.size < b.size else (b, a)
        for place in small:
            before, after = large.neighbours(place)
            if before is not None:
                pair(before, place, depth)
            if after is not None:
                pair(place, after, depth)
        for place in small:
            large.add(place)
        return large

    waiting: list[tuple[int, Interval]] = []
    for place, depth in zip([*order.tolist(), 0], [*shared.tolist(), 0], strict=True):
        while waiting and waiting[-1][0] > depth:
            above, earlier = waiting.pop()
            interval = joined(earlier, interval, above)
        if depth >= least:
            waiting.append((depth, interval))
        interval = Interval(place)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse_runs(documents: DataFrame, min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """Find the runs of every text and keep the first period of each.

    Words are what stands between the six ASCII white-space characters. Returns for each row
    `doc_id`, `n_words`, `runs` (array of `start`, counted in words from 0, `length` and
    smallest `period`, in this order) and `text`, the words that stay, joined by spaces. A
    word goes if it lies in any run behind that run's first period.

    A null text counts as empty: it has no runs and stays empty. Repeated rows are searched
    again, a null `doc_id` is kept, and other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            counts, found, texts = [], [], []
            for text in batch.column(1).to_pylist():
                words = text.split()
                numbers = {word: k for k, word in enumerate(dict.fromkeys(words))}
                own = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), min_length, min_repeats)
                stays = np.ones(len(words), dtype=bool)
                for start, length, period in own:
                    stays[start + period : start + length] = False
                counts.append(len(words))
                found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in own])
                texts.append(b" ".join(words[k] for k in np.flatnonzero(stays)) if own else b" ".join(words))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(_RUN)), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    return text_rows(documents).mapInArrow(collapse, schema)
