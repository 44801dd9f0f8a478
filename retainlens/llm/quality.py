"""A quality classifier for documents, learned from labelled ones.

Each text is reduced to a few statistics. Random Fourier features of the standardised
statistics approximate a Gaussian kernel. Tasks sum the normal equations of their rows,
separately for each fold, so that one pass gives the ridge weights, the penalty that
predicts left-out folds best and left-out scores, which isotonic regression turns into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.llm.tables import runs, saved, text_rows
from retainlens.llm.words import hashed_words

#: Cosine features of the kernel, its width in standard deviations, and the seed that draws them.
FEATURES, WIDTH, SEED = 192, 4.0, 7
FOLDS = 4
PENALTIES = (1e-3, 1e-2, 1e-1, 1.0, 10.0)
#: Labelled documents used for fitting, about; of more, those with the lowest hashed ids.
FITTED_ROWS = 200_000
#: Scores are calibrated in this many steps between -0.5 and 1.5.
STEPS = 1000
#: Documents with at least this probability of being good are predicted good.
GOOD_FROM = 0.3

STATISTICS = (
    "log_bytes", "log_words", "word_length", "upper", "lower", "digit", "stop", "bar", "bang", "symbol", "wide",
    "distinct_words", "repeated_next", "distinct_lines", "line_words", "log_lines",
)
_KINDS = np.full(256, 7)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"()-?", b"|", b"!", b" \t\n\r\x0b\x0c")):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 8


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """A row of STATISTICS for each text: shares of kinds of characters, and repetition."""
    found = np.zeros((len(texts), len(STATISTICS)), dtype=np.float32)
    for row, text, words in zip(found, texts, hashed_words(texts), strict=True):
        kinds = np.bincount(_KINDS[np.frombuffer(text, dtype=np.uint8)], minlength=9)
        size, n, lines = max(1, len(text) - kinds[6]), max(1, len(words)), text.split(b"\n")
        row[:3] = np.log1p(len(text)), np.log1p(len(words)), size / n
        row[3:9] = kinds[:6] / size
        row[9:11] = kinds[7:] / size
        row[11] = len(np.unique(words)) / n
        row[12] = np.count_nonzero(words[1:] == words[:-1]) / n
        row[13:] = len(set(lines)) / len(lines), np.log1p(n / len(lines)), np.log1p(len(lines))
    return found


def _projection() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(SEED)
    return draw.normal(0, 1 / WIDTH, (len(STATISTICS), FEATURES)), draw.uniform(0, 2 * np.pi, FEATURES)


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, ridge weights and the steps from raw score to probability."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        directions, shifts = _projection()
        waves = np.cos((statistics - self.mean) / self.deviation @ directions + shifts) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(statistics), 1))])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.steps, self.levels).round(9)


def statistics_of(documents: DataFrame) -> DataFrame:
    """`doc_id` and `statistics` of every document, computed once and kept."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            rows = text_statistics(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float32()))], ["doc_id", "statistics"])

    return saved(text_rows(documents).mapInArrow(measure, "doc_id long, statistics array<float>"), "text-statistics")


def fit(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the documents that `labels` (`doc_id`, `quality` 0 or 1) covers.

    Other labels are ignored; a document labelled twice counts twice. Without labels
    every score is 0.5, and with labels of one kind only, that label.
    """
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("y"))
    rows = known.count()
    if rows > FITTED_ROWS:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * FITTED_ROWS / rows) + 1)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold")
    # Written first, so that all tasks read the statistics and only the few labelled rows come together.
    train = saved(statistics.join(known, "doc_id").select("statistics", "y", fold), "quality-rows").coalesce(16)
    each = [F.col("statistics")[k].cast("double") for k in range(len(STATISTICS))]
    moments = np.array(train.select(*map(F.avg, each), *map(F.stddev_pop, each)).first(), dtype=float).reshape(2, -1)
    if np.isnan(moments).any():
        return QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    blank = QualityModel(moments[0], np.where(moments[1] > 1e-6, moments[1], 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOLDS, FEATURES + 2, FEATURES + 2))
        for frame in frames:
            both = np.column_stack([blank.features(np.stack(frame["statistics"])), frame["y"]])
            for k in range(FOLDS):
                own = both[frame["fold"] == k]
                total[k] += own.T @ own
        yield pd.DataFrame({"fold": range(FOLDS), "sums": [x.tobytes() for x in total]})

    folds = np.zeros((FOLDS, FEATURES + 2, FEATURES + 2))
    for row in train.mapInPandas(sums, "fold int, sums binary").toLocalIterator():
        folds[row.fold] += np.frombuffer(row.sums).reshape(folds.shape[1:])
    penalty = min(PENALTIES, key=lambda x: sum(_error(part, _solve(folds.sum(0) - part, x)) for part in folds))
    without = np.stack([_solve(folds.sum(0) - part, penalty) for part in folds])

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            raw = (blank.features(np.stack(frame["statistics"])) * without[frame["fold"]]).sum(1)
            yield pd.DataFrame({"step": _step(raw), "y": frame["y"]})

    steps = train.mapInPandas(counts, "step int, y double").groupBy("step").agg(F.avg("y").alias("level"), F.count("y").alias("n")).orderBy("step").collect()
    levels = _rising([row.level for row in steps], [row.n for row in steps])
    middles = np.array([(row.step + 0.5) * 2 / STEPS - 0.5 for row in steps])
    return QualityModel(blank.mean, blank.deviation, _solve(folds.sum(0), penalty), middles, levels)


def _step(raw: np.ndarray) -> np.ndarray:
    return np.clip((raw + 0.5) / 2 * STEPS, 0, STEPS - 1).astype("int32")


def _solve(sums: np.ndarray, penalty: float) -> np.ndarray:
    ridge = np.diag(np.append(np.full(FEATURES, penalty), 1e-9))
    return np.linalg.lstsq(sums[:-1, :-1] + ridge, sums[:-1, -1], rcond=None)[0]


def _error(sums: np.ndarray, weights: np.ndarray) -> float:
    """Squared error of the weights over the rows behind these sums."""
    with_label = np.append(weights, -1.0)
    return float(with_label @ sums @ with_label)


def _rising(levels: list[float], weights: list[float]) -> np.ndarray:
    """Isotonic regression: neighbours out of order are pooled into their mean."""
    pools: list[list[float]] = []
    for level, weight in zip(levels, weights, strict=True):
        pools.append([level, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            level, weight, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + level * weight) / (last[1] + weight)
            last[1:] = last[1] + weight, last[2] + n
    return np.repeat([pool[0] for pool in pools], [int(pool[2]) for pool in pools])


def score_documents(documents: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """Score every whole text with a model fitted on `labels`.

    Returns `doc_id`, `score` (0 to 1; higher: label 1 likelier) and `predicted` (1 from
    `good_from` on, else 0) for each row of `documents`. Nothing but the text enters a
    score: null and empty texts score alike, as do equal texts. Other columns are ignored.
    """
    statistics = statistics_of(documents)
    model = fit(statistics, labels)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = model.scores(np.stack(frame["statistics"])) if len(frame) else np.zeros(0)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "score": scores})

    scored = statistics.mapInPandas(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))
