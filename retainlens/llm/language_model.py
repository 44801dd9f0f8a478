"""Scoring texts with a smoothed n-gram model read as a backoff automaton.

Every run of up to ORDER - 1 words that training texts hold is a state, with an arc for
each word seen after it. A text is read from left to right: an arc of the current state
gives the word's probability, mixed with that of the shorter states; without an arc,
the failure arc leads to the next shorter state at the price of the state's backoff weight.
The root knows every word. Arcs and backoff weights follow from the counts of word runs.

Documents are first turned into chunks: word numbers of many documents with the chunk's
own lexicon. The runs of each chunk are dealt out by their hashes, summed over the corpus,
and their counts are sent back to the chunks that hold them. From these each chunk builds the
part of the automaton that its texts can reach, so no task ever needs the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.llm.tables import runs, saved, text_rows
from retainlens.llm.words import hashed_words, mix

#: Words in the longest runs that are counted.
ORDER = 3
#: Tokens in a chunk, about; a longer document makes a longer chunk.
CHUNK_TOKENS = 2_000_000
#: Tokens, about, for whose runs of one length a task sums the counts.
SUMMED_TOKENS = 4_000_000
#: Runs of several words are told apart by hashes with so many bits more than are needed to
#: number all tokens, so that about one run in a million shares its hash with another one.
SPARE_BITS = 20
#: The hashes that stand for the end of a text and, as a state only, for its start.
END, START = np.uint64(1), np.uint64(2)
#: Stands for runs that would begin before the start of their text; they don't count.
_NO_RUN = np.uint64(0)

_CHUNK = "chunk long, size long, doc_ids array<long>, lengths binary, trains binary, tokens binary, words binary"
_PIECE = "part int, chunk long, runs binary, counts binary"
_TOTAL = "part int, chunk long, elsewhere binary, kinds array<long>, sums array<long>"


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    held: list[tuple] = []
    size = 0
    for batch in runs(batches):
        for doc_id, words, train in zip(batch.column(0).to_pylist(), hashed_words(batch.column(1).to_pylist()), batch.column(2).to_pylist(), strict=True):
            held.append((doc_id, np.append(words, END), bool(train)))
            size += len(words) + 1
            if size >= CHUNK_TOKENS:
                yield _chunk(number, held)
                number, held, size = number + 1, [], 0
    if held:
        yield _chunk(number, held)


def _chunk(number: int, held: list[tuple]) -> pa.RecordBatch:
    doc_ids, tokens, trains = zip(*held, strict=True)
    lengths = np.array([len(x) for x in tokens])
    words, numbers = np.unique(np.concatenate(tokens), return_inverse=True)
    parts = lengths.astype("<u4"), np.array(trains), numbers.astype("<u4"), np.diff(words, prepend=np.uint64(0))
    columns = [pa.array([number]), pa.array([len(numbers)]), pa.array([doc_ids], pa.list_(pa.int64())), *(pa.array([_packed(x)], pa.binary()) for x in parts)]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _CHUNK.split(", ")])


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed with all their lowest bytes together and so on."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _hashes(steps: bytes) -> np.ndarray:
    """Ascending hashes, which are kept as the steps between them."""
    return np.cumsum(_unpacked(steps, "<u8"), dtype=np.uint64)


def _starts(lengths: np.ndarray) -> np.ndarray:
    """Where each text of a chunk starts."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def _counted_runs(bits: int, lengths: bytes, trains: bytes, tokens: bytes, words: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of 1 to ORDER words: the distinct ones, ascending, their counts in the chunk's training texts, and which of them ends at each token."""
    sizes = _unpacked(lengths, "<u4").astype(np.int64)
    read = _hashes(words)[_unpacked(tokens, "<u4")]
    starts, training = _starts(sizes), np.repeat(_unpacked(trains, "?"), sizes)
    found = read
    for order in range(1, ORDER + 1):
        if order > 1:
            before = np.roll(found, 1)
            before[starts] = START if order == 2 else _NO_RUN
            found = np.where(before == _NO_RUN, _NO_RUN, mix(mix(before) + read))
        distinct, places = np.unique(found if order == 1 else found >> np.uint64(64 - bits), return_inverse=True)
        counts = np.bincount(places[training], minlength=len(distinct))
        counts[distinct == _NO_RUN] = 0
        yield distinct, counts, places


def _dealt(slices: int, bits: int):
    """Deal the runs of each chunk out to `slices` ranges of hashes for each length of run."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, *parts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for order, (distinct, counts, _) in enumerate(_counted_runs(bits, *parts)):
                    leading = distinct >> np.uint64((bits if order else 64) - 32)
                    cuts = np.searchsorted((leading * np.uint64(slices)) >> np.uint64(32), np.arange(slices + 1, dtype=np.uint64))
                    rows = [(order * slices + k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                    columns = [
                        pa.array([part for part, *_ in rows], pa.int32()), pa.array([chunk] * len(rows), pa.int64()),
                        pa.array([_packed(np.diff(distinct[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
                        pa.array([_packed(counts[a:b].astype("<u4")) for _, a, b in rows], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "chunk", "runs", "counts"])

    return deal


def _level(counts: np.ndarray) -> np.ndarray:
    """Levels of counts from 1 up, two for each doubling; 1 and 2 have levels of their own, 0 and 2."""
    return np.floor(2 * np.log2(counts)).astype(np.int64)


def _summed(pieces: pd.DataFrame) -> pd.DataFrame:
    """How often the runs of each chunk occur in the training texts of other chunks.

    The first row also has the number of distinct runs and the sum of their counts by level.
    """
    counts = [_unpacked(x, "<u4").astype(np.int64) for x in pieces["counts"]]
    distinct, places = np.unique(np.concatenate([_hashes(x) for x in pieces["runs"]]), return_inverse=True)
    own = np.concatenate(counts)
    totals = np.bincount(places, own, len(distinct)).astype(np.int64)
    elsewhere = np.split(totals[places] - own, np.cumsum([len(x) for x in counts])[:-1])
    seen = totals[totals > 0]
    by_level = [np.bincount(_level(seen), weights, 128).astype(np.int64).tolist() for weights in (None, seen)]
    return pd.DataFrame({
        "part": pieces["part"], "chunk": pieces["chunk"], "elsewhere": [_packed(x) for x in elsewhere],
        **{name: [x] + [None] * (len(pieces) - 1) for name, x in zip(("kinds", "sums"), by_level, strict=True)},
    })


@dataclass(frozen=True)
class Smoothing:
    """What turns counts into probabilities, from the numbers of runs by length and level of count."""

    tokens: int
    types: int
    discount: float
    weights: list[float]

    @classmethod
    def fitted(cls, kinds: np.ndarray, sums: np.ndarray) -> Smoothing:
        once, twice = kinds[0, 0], kinds[0, 2]
        discount = once / (once + 2 * twice) if once and twice else 0.5
        weights = [_backoff_count(kinds[k - 1], sums[k - 1], kinds[k, 0]) for k in range(1, ORDER)]
        return cls(int(sums[0].sum()), int(kinds[0].sum()), float(discount), weights)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probabilities with half a count added to every word and to the unknown one."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.types + 1)))

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities in the root; what is taken off the known words goes to the unknown one."""
        if not self.tokens:
            return np.ones(len(counts))
        return np.where(counts > 0, counts - self.discount, self.discount * self.types) / self.tokens


class Automaton:
    """The states and arcs that the texts of one chunk can reach, with log10 weights.

    A run of words is an arc, from the run without its last word, if it was seen; it is also
    the state that this arc leads to. `arcs` and `failures` have a row for each run of a
    length: the arc's weight (NaN if there is none) and that of the state's failure arc.
    """

    def __init__(self, model: Smoothing, counts: list[np.ndarray], places: list[np.ndarray], starts: np.ndarray):
        """`counts` are those of the distinct runs of each length, `places` tell which run ends at each token."""
        self.places = places
        self.is_first = np.zeros(len(places[0]), dtype=bool)
        self.is_first[starts] = True
        likely = model.root(counts[0])
        self.arcs, self.failures, self.start = [np.log10(likely)], [], 0.0
        texts = counts[0][places[0][-1]]
        for order, weight in enumerate(model.weights, 1):
            followed = counts[order - 1]
            self.failures.append(np.log10(weight / (followed + weight)))
            # Every run has one state and one shorter run, those of any token where it ends.
            at = np.empty(len(counts[order]), dtype=np.int64)
            at[places[order]] = np.arange(len(places[order]))
            state = followed[places[order - 1][at - 1]]
            state[self.is_first[at]] = texts if order == 1 else 0
            likely = (counts[order] + weight * likely[places[order - 1][at]]) / (state + weight)
            self.arcs.append(np.where(counts[order] > 0, np.log10(likely), np.nan))
            if order == 1:
                self.start = np.log10(weight / (texts + weight))

    def read(self) -> np.ndarray:
        """The weight of reading each token.

        After any token the automaton is in the longest state that ends there, so all
        tokens can be read at once: those without an arc take the failure arc and try again.
        """
        weights, falling = np.zeros(len(self.places[0])), np.arange(len(self.places[0]))
        for order in range(len(self.arcs) - 1, -1, -1):
            arc = self.arcs[order][self.places[order][falling]]
            taken = ~np.isnan(arc)
            weights[falling[taken]] += arc[taken]
            falling = falling[~taken]
            if order:
                price = self.failures[order - 1][self.places[order - 1][falling - 1]]
                price[self.is_first[falling]] = self.start if order == 1 else 0
                weights[falling] += price
        return weights


def _backoff_count(kinds: np.ndarray, sums: np.ndarray, once: int) -> float:
    """The count that shorter states have in a state's mixture.

    With it the failure arcs of all states together get the share of tokens whose run
    occurs once, which is how often a new word is to be expected.
    """
    used = kinds > 0
    sums, means = sums[used], sums[used] / kinds[used]
    low, high = 0.5, 1e9
    for _ in range(60):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if (sums * middle / (means + middle)).sum() < once else (low, middle)
    return low


def _smoothing(totals: DataFrame, slices: int) -> Smoothing:
    by_level = F.posexplode(F.arrays_zip("kinds", "sums")).alias("level", "x")
    levels = totals.where("kinds is not null").select(F.floor(F.col("part") / slices).alias("run"), by_level)
    kinds, sums = np.zeros((2, ORDER, 128), dtype=np.int64)
    for row in levels.groupBy("run", "level").agg(F.sum("x.kinds").alias("kinds"), F.sum("x.sums").alias("sums")).collect():
        kinds[row.run, row.level], sums[row.run, row.level] = row.kinds, row.sums
    return Smoothing.fitted(kinds, sums)


def score_texts(documents: DataFrame, is_training: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of the rows where `is_training` holds.

    Returns for each row `doc_id`, `n_tokens` (words and one end), `n_known` (tokens that
    occur in training texts), `train_tokens` (their number overall), `base_score` (from
    word frequencies with half a count added) and `score` (from the automaton). Unknown
    words count as one word that is the same for all.

    A null or empty text is its end alone. Repeated rows count again; a null `doc_id` is
    kept; other columns don't matter unless `is_training` reads them. Without training
    texts every word is unknown and certain, and scores are 0.
    """
    rows = text_rows(documents.withColumn("__train", F.coalesce(is_training, F.lit(False))).select("doc_id", "text", "__train"), "__train")
    chunks = saved(rows.mapInArrow(_chunk_rows, _CHUNK), "text-chunks")
    tokens = chunks.agg(F.sum("size")).first()[0] or 0
    slices, bits = 1 + tokens // SUMMED_TOKENS, min(64, max(32, tokens.bit_length() + SPARE_BITS))
    parts = "lengths", "trains", "tokens", "words"
    pieces = chunks.select("chunk", *parts).mapInArrow(_dealt(slices, bits), _PIECE)
    totals = saved(pieces.groupBy("part").applyInPandas(_summed, _TOTAL), "run-counts")
    smoothing = _smoothing(totals, slices)

    def score(texts: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        row, totals = texts.iloc[0], totals.sort_values("part")
        elsewhere = np.concatenate([_unpacked(x, "<i8") for x in totals["elsewhere"]])
        counts, places = [], []
        for _, own, where in _counted_runs(bits, *row[list(parts)]):
            counts.append(own + elsewhere[: len(own)])
            places.append(where)
            elsewhere = elsewhere[len(own) :]
        lengths = _unpacked(row["lengths"], "<u4")
        starts, of_words = _starts(lengths), counts[0][places[0]]
        return pd.DataFrame({
            "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row["doc_ids"]], dtype="Int64"),
            "n_tokens": lengths.astype(np.int64),
            "n_known": np.add.reduceat(of_words > 0, starts, dtype=np.int64),
            "train_tokens": smoothing.tokens,
            "base_score": np.add.reduceat(smoothing.base(of_words), starts),
            "score": np.add.reduceat(Automaton(smoothing, counts, places, starts).read(), starts),
        })

    by_chunk = chunks.groupBy("chunk").cogroup(totals.select("part", "chunk", "elsewhere").groupBy("chunk"))
    return by_chunk.applyInPandas(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
