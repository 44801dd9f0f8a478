"""Boosted trees for several training sets at once, with one pass over the rows for each tree level.

A model with its cross-validation folds is as many fits over nearly the same rows.
They grow together here: every row is read once a level, adds to the histograms of
all models that learn from it, and carries its margin under each of them. The trees
are those of MLlib's ``GBTClassifier`` with log loss: regression trees by variance
on the pseudo-residuals of labels -1 and 1, the first with weight 1, later ones with
the step size.

Inputs are cut into bins at thresholds drawn from all rows. Inputs with few bins
share a column of codes, so that one histogram serves several of them.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from retainlens.operators.trees import TreeEnsemble

# Values of one input that a task passes on to find thresholds; more are merged into as many of equal weight.
SUMMARY_VALUES = 4096
# Packed rows in a partition, at least and at most. There is a job for each level, and a task with fewer rows
# spends most of its time on its own start.
LEAST_ROWS, MOST_ROWS = 150_000, 2_000_000
# Rows that are worked on at a time: their arrays stay in the processor's cache and are allocated cheaply.
BLOCK_ROWS = 12_000
# Trees after which margins are saved, so that a lost block is not worked out from the first tree on.
SAVE_EVERY = 20
# Histograms are first added up on the executors when there are more partitions than this.
PARTITIONS_TO_DRIVER = 32
# Nodes whose bits share a word.
WORD = 64


@dataclass
class Columns:
    """How inputs become codes, and the codes that each candidate split sends left.

    The codes of all columns are numbered together; a code's number is its cell in a histogram.
    """

    places: list[tuple[int, int, int, np.ndarray]]  # input, column, stride, thresholds
    sizes: list[int]  # codes of each column
    feature: np.ndarray
    threshold: np.ndarray
    column: np.ndarray
    left: np.ndarray  # candidates x cells; codes of other columns go neither left nor right
    right: np.ndarray

    @classmethod
    def of(cls, thresholds: dict[int, np.ndarray], width: int) -> Columns:
        places, sizes = [], []
        for feature, cuts in sorted(thresholds.items()):
            bins = len(cuts) + 1
            column = next((c for c, size in enumerate(sizes) if size * bins <= width), len(sizes))
            if column == len(sizes):
                sizes.append(1)
            places.append((feature, column, sizes[column], cuts))
            sizes[column] *= bins
        if not places:
            # Without any threshold, the one candidate sends every row left and so never splits.
            return cls([], [1], *map(np.array, ([0], [0.0], [0], [[True]], [[False]])))
        candidates, starts = [], np.cumsum([0, *sizes])
        for feature, column, stride, cuts in places:
            own = np.arange(sizes[column]) // stride % (len(cuts) + 1)
            for k, cut in enumerate(cuts):
                left, right = np.zeros((2, starts[-1]), bool)
                left[starts[column] : starts[column + 1]] = own <= k
                right[starts[column] : starts[column + 1]] = own > k
                candidates.append((feature, cut, column, left, right))
        return cls(places, sizes, *map(np.array, zip(*candidates)))

    def codes(self, x: np.ndarray) -> np.ndarray:
        """The codes of rows by column; a value equal to a threshold is below it."""
        out = np.zeros((len(self.sizes), len(x)), np.min_scalar_type(max(self.sizes) - 1))
        for feature, column, stride, cuts in self.places:
            out[column] += (stride * np.searchsorted(cuts, x[:, feature], side="left")).astype(out.dtype)
        return out


def value_weights(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values with their weights; if there are too many, neighbours are merged."""
    values, place = np.unique(values, return_inverse=True)
    weights = np.bincount(place, weights, len(values))
    if len(values) > SUMMARY_VALUES:
        before = np.cumsum(weights) - weights
        group = np.minimum(before * SUMMARY_VALUES / weights.sum(), SUMMARY_VALUES - 1).astype(int)
        first = np.flatnonzero(np.diff(group, prepend=-1))
        values, weights = values[first], np.add.reduceat(weights, first)
    return values, weights


def cut_points(values: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """Thresholds half-way between neighbouring values: all of them, or those nearest to equal weights."""
    halves = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return halves
    reached, stride = np.cumsum(weights), weights.sum() / bins
    target, chosen = stride, []
    for k in range(1, len(values)):
        if abs(reached[k - 1] - target) < abs(reached[k] - target):
            chosen.append(halves[k - 1])
            target += stride
    return np.array(chosen[: bins - 1])


def find_thresholds(rows: DataFrame, features: list[str], label: str, positive_weight: float, bins: int) -> dict[int, np.ndarray]:
    """Thresholds of every input that is not constant, from all rows."""

    def summarize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = [(np.empty(0), np.empty(0))] * len(features)
        for frame in frames:
            weights = np.where(frame[label] == 1, positive_weight, 1.0)
            for k, name in enumerate(features):
                kept[k] = value_weights(np.append(kept[k][0], frame[name]), np.append(kept[k][1], weights))
        for k, (values, weights) in enumerate(kept):
            yield pd.DataFrame({"feature": k, "value": values, "weight": weights})

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        cuts = cut_points(*value_weights(frame["value"].to_numpy(), frame["weight"].to_numpy()), bins)
        return pd.DataFrame({"feature": frame["feature"].iloc[0], "cut": cuts})

    found = rows.select(label, *features).mapInPandas(summarize, "feature int, value double, weight double")
    cuts = found.groupBy("feature").applyInPandas(choose, "feature int, cut double").toPandas()
    return {int(k): np.sort(group["cut"].to_numpy()) for k, group in cuts.groupby("feature")}


@dataclass
class Growing:
    """One tree of each model, level by level; nodes of a level are numbered from the left.

    Each cell has a bit for every node that rows with its code can reach. A row's node is the one that
    the codes of all its columns can reach.
    """

    first: bool
    sizes: list[int]
    nodes: int
    bits: np.ndarray  # models x words x cells
    used: list[list[int]]  # by model: the columns that tell nodes apart

    @classmethod
    def planted(cls, first: bool, sizes: list[int], models: int) -> Growing:
        return cls(first, sizes, 1, np.ones((models, 1, sum(sizes)), np.uint64), [[] for _ in range(models)])

    def cells(self, codes: np.ndarray) -> np.ndarray:
        """The cells of rows by column."""
        return codes + (np.cumsum(self.sizes) - self.sizes)[:, None]

    def places(self, cells: np.ndarray, model: int) -> np.ndarray:
        """The node that each row has reached."""
        node = np.zeros(cells.shape[1], np.intp)
        for word, bits in enumerate(self.bits[model] if self.used[model] else ()):
            reached = bits[cells[self.used[model][0]]]
            for column in self.used[model][1:]:
                reached &= bits[cells[column]]
            below = np.bitwise_count(reached - np.uint64(1))
            node += below if self.nodes <= WORD else np.where(reached > 0, below.astype(np.intp) + WORD * word, 0)
        return node

    def split(self, columns: Columns, best: np.ndarray, splits: np.ndarray, reached: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """Add a level and return the sums of its children; a node that does not split goes left as a whole."""
        models, before = len(best), self.nodes
        reachable = np.unpackbits(self.bits.transpose(0, 2, 1).copy().view(np.uint8), axis=2, bitorder="little")[..., :before, None]
        goes = np.stack((~(columns.right[best] & splits[..., None]), ~columns.left[best] & splits[..., None]), axis=-1)
        reachable = (reachable & goes.transpose(0, 2, 1, 3)).reshape(models, -1, 2 * before)
        self.nodes = 2 * before
        padded = np.pad(reachable, ((0, 0), (0, 0), (0, -self.nodes % WORD)))
        self.bits = np.packbits(padded, axis=2, bitorder="little").view(np.uint64).transpose(0, 2, 1).copy()
        parts = np.split(reachable, np.cumsum(self.sizes)[:-1], axis=1)
        self.used = [[c for c, part in enumerate(parts) if not part[model].all()] for model in range(models)]
        left, right = np.where(splits[:, None], sides[0], reached), np.where(splits[:, None], sides[1], 0.0)
        return np.stack((left, right), axis=-1).reshape(*reached.shape[:2], -1)


def add_histograms(blocks: Iterator[tuple], trees: Growing, held_out: list[int], positive_weights: list[float]) -> Iterator[np.ndarray]:
    """Weights (real) and weighted residuals (imaginary) by model, node and cell."""
    number = sum(trees.sizes)
    sums, found = np.zeros((len(held_out), trees.nodes * number), complex), False
    for codes, positive, fold, margins in blocks:
        found = True
        cells, values = trees.cells(codes), np.empty(len(fold), complex)
        sign = np.where(positive, 1.0, -1.0)
        for m, (out, weight) in enumerate(zip(held_out, positive_weights)):
            values.real = np.where(positive, weight, 1.0) * (fold != out)
            residual = sign if trees.first else 4.0 * sign / (1.0 + np.exp(2.0 * sign * margins[m]))
            values.imag = values.real * residual
            start = trees.places(cells, m) * number
            for own in cells:
                np.add.at(sums[m], start + own, values)
    if found:
        yield sums.reshape(len(held_out), trees.nodes, number)


def best_splits(sums: np.ndarray, columns: Columns) -> tuple[np.ndarray, ...]:
    """The candidate with the largest gain in each model's nodes, its gain, and the sums on both sides."""
    sums = np.stack((sums.real, sums.imag), axis=1)
    sides = np.empty((2, *sums.shape[:3], len(columns.feature)))
    for c, end in enumerate(np.cumsum(columns.sizes)):
        mine, own = columns.column == c, slice(end - columns.sizes[c], end)
        for side, goes in enumerate((columns.left, columns.right)):
            sides[side][..., mine] = sums[..., own] @ goes[mine, own].T.astype(float)
    weight, residual = sides[:, :, 0], sides[:, :, 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = residual**2 / weight
        gain = parts.sum(axis=0) - residual.sum(axis=0) ** 2 / weight.sum(axis=0)
        gain = np.where((weight > 0).all(axis=0) & (gain > 1e-12 * weight.sum(axis=0)), gain, 0.0)
    best = gain.argmax(axis=2)
    at = np.take_along_axis(sides, best[None, :, None, :, None], axis=4)[..., 0]
    return best, np.take_along_axis(gain, best[..., None], axis=2)[..., 0], at


def packed_blocks(rows: DataFrame, features: list[str], label: str, fold: str, columns: Columns, models: int, partitions: int):
    """The rows as blocks of codes, labels, folds and margins of 0."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BLOCK_ROWS):
                some = frame.iloc[start : start + BLOCK_ROWS]
                parts = columns.codes(some[features].to_numpy(float)), (some[label] == 1).to_numpy(), some[fold].to_numpy(np.int8)
                yield pd.DataFrame([[part.tobytes() for part in parts]], columns=["codes", "positive", "fold"])

    def block(packed: list) -> tuple:
        codes = [np.frombuffer(row.codes, np.min_scalar_type(max(columns.sizes) - 1)).reshape(len(columns.sizes), -1) for row in packed]
        positive, out = (np.frombuffer(b"".join(row[name] for row in packed), kind) for name, kind in (("positive", bool), ("fold", np.int8)))
        return np.hstack(codes), positive, out, np.zeros((models, len(out)))

    def unpack(packed: Iterator) -> Iterator[tuple]:
        waiting, number = [], 0
        for row in packed:
            if waiting and number + len(row.fold) > BLOCK_ROWS:
                yield block(waiting)
                waiting, number = [], 0
            waiting.append(row)
            number += len(row.fold)
        if waiting:
            yield block(waiting)

    packed = rows.select(label, fold, *features).mapInPandas(pack, "codes binary, positive binary, fold binary")
    return packed.repartition(partitions).rdd.mapPartitions(unpack)


def fit(
    rows: DataFrame, features: list[str], label: str, fold: str, held_out: list[int], positive_weights: list[float],
    trees: int, depth: int, step: float, bins: int,
) -> list[tuple[TreeEnsemble, np.ndarray]]:
    """An ensemble in log-odds, with the importances of its inputs, for each held-out fold (-1: none).

    Each learns from the rows outside its fold, positive ones weighted by its entry of `positive_weights`.
    """
    columns = Columns.of(find_thresholds(rows, features, label, positive_weights[0], bins), bins)
    number = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions = max(1, min(number // LEAST_ROWS, cores), number // MOST_ROWS)
    state = packed_blocks(rows, features, label, fold, columns, len(held_out), partitions).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    nodes, importances, former = [[] for _ in held_out], np.zeros((len(held_out), len(features))), None
    for number in range(trees):
        tree, weight = Growing.planted(number == 0, columns.sizes, len(held_out)), step if number else 1.0
        levels = []
        for level in range(depth):
            add = partial(add_histograms, trees=tree, held_out=held_out, positive_weights=positive_weights)
            sums = state.mapPartitions(add).treeReduce(operator.add, depth=1 if partitions <= PARTITIONS_TO_DRIVER else 2)
            if former:
                former = former.unpersist() and None
            if not level:
                whole = sums[:, :, : columns.sizes[0]].sum(axis=-1)
                reached = np.stack((whole.real, whole.imag), axis=1)
            best, gain, sides = best_splits(sums, columns)
            levels.append((reached, best, gain))
            for model, found in enumerate(gain):
                np.add.at(importances[model], columns.feature[best[model]], found)
            reached = tree.split(columns, best, gain > 0, reached, sides)
        levels.append((reached, None, np.zeros(reached[:, 0].shape)))
        for model, own in enumerate(nodes):
            own += node_rows(number, model, levels, columns, 2 * weight)
        former, state = state, state.map(partial(add_margins, tree=tree, values=weight * means(reached))).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if number % SAVE_EVERY == SAVE_EVERY - 1:
            state.checkpoint()
    former.unpersist()
    state.unpersist()
    shares = importances / np.maximum(importances.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    return [(TreeEnsemble.from_rows(own, len(features)), share) for own, share in zip(nodes, shares)]


def means(reached: np.ndarray) -> np.ndarray:
    """Mean residuals by model and node; 0 where no row is."""
    return np.divide(reached[:, 1], reached[:, 0], out=np.zeros(reached[:, 1].shape), where=reached[:, 0] > 0)


def add_margins(block: tuple, tree: Growing, values: np.ndarray) -> tuple:
    """A block with a tree's values added to its margins."""
    codes, positive, fold, margins = block
    cells = tree.cells(codes)
    return codes, positive, fold, margins + np.stack([own[tree.places(cells, model)] for model, own in enumerate(values)])


def node_rows(tree: int, model: int, levels: list[tuple], columns: Columns, scale: float) -> Iterator[tuple]:
    """A finished tree as rows of a node table."""
    waiting = [(0, 0)]
    while waiting:
        level, place = waiting.pop()
        reached, best, gain = levels[level]
        node, (weight, residual) = 2**level - 1 + place, reached[model, :, place]
        if gain[model, place] > 0:
            split = best[model, place]
            yield tree, node, columns.feature[split], columns.threshold[split], 2 * node + 1, 2 * node + 2, 0.0, weight
            waiting += [(level + 1, 2 * place), (level + 1, 2 * place + 1)]
        else:
            yield tree, node, -1, 0.0, -1, -1, scale * residual / weight, weight
