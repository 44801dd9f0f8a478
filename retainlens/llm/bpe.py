"""Byte-level BPE encoding by dynamic programming over byte prefixes.

For every byte prefix of a piece there is exactly one token that can end its
encoding. `PrefixTable` stores that token per prefix, so appending bytes only
adds entries, an edit only recomputes the entries behind it, and the encoding of
any prefix is read back from its last token. A token may follow another one only
if merging their joined bytes would give those two tokens again, which the merge
order alone decides.

A text is first split into pieces by the vocabulary's split pattern; pieces are
encoded on their own.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.llm.memory import Recent

#: How this family of vocabularies splits a text before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Half the encoded words, and half the pieces, that a worker remembers at most, to save time.
REMEMBERED_WORDS = 400_000

_NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Vocabulary:
    """The tokens of a rank file and which of them may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (len(token), rank))
        self.finder.make_automaton()
        self._edges: dict[tuple[bytes, bool], list[tuple[bytes, int, int]]] = {}
        self.fitting: dict[tuple[int, int], bool] = {}

    def _merged(self, data: bytes, below: int) -> list[bytes]:
        """The parts left after every merge ranked under `below`, lowest rank and leftmost first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, right: bool) -> list[tuple[bytes, int, int]]:
        """The parts that stand at one edge of a token while it is merged: bytes, made at, used up at."""
        if (found := self._edges.get((token, right))) is None:
            found, part, used = [], token, _NEVER
            while True:
                made = self.ranks[part] if len(part) > 1 else -1
                found.append((part, made, used))
                if len(part) == 1:
                    break
                halves = self._merged(part, made)
                part, used = halves[-1 if right else 0], made
            self._edges[token, right] = found
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether the joined bytes of two tokens encode as these two tokens.

        They don't if some part at the right edge of the left token would have merged
        with a part at the left edge of the right token before either was used up.
        """
        result = True
        for a, made_a, used_a in self._edge(self.tokens[left], True):
            for b, made_b, used_b in self._edge(self.tokens[right], False):
                if made_b < used_a and made_a < used_b:
                    rank = self.ranks.get(a + b, _NEVER)
                    if rank < used_a and rank <= used_b and rank < _NEVER:
                        result = False
        if len(self.fitting) >= REMEMBERED_WORDS:
            self.fitting.clear()
        self.fitting[left, right] = result
        return result


class PrefixTable:
    """The last token of every byte prefix of one piece."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; entries of earlier prefixes stay as they are."""
        self.data += more
        last, known, fits = self.last, self.vocabulary.fitting.get, self.vocabulary.fits
        done = len(last)
        last += [-1] * len(more)
        text = self.data[max(0, done - self.vocabulary.longest) :].decode("latin-1")
        shift = len(self.data) - len(text) + 1
        for at, (size, token) in self.vocabulary.finder.iter(text):
            end = at + shift
            if end >= done and last[end] < 0:
                before = last[end - size]
                if end == size or before >= 0 and (ok if (ok := known((before, token))) is not None else fits(before, token)):
                    last[end] = token
        if min(last[done:], default=0) < 0:
            raise ValueError("the vocabulary lacks single bytes of this text")

    def replace_from(self, at: int, tail: bytes) -> None:
        """Replace everything from byte `at` on, keeping the entries before it."""
        self.data = self.data[:at]
        del self.last[at + 1 :]
        self.append(tail)

    def ids(self) -> list[int]:
        """The encoding, read back from the last token of the whole piece."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class _Pieces(Recent):
    """Encodings of pieces as 32-bit ids, each worked out once."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(REMEMBERED_WORDS)
        self.vocabulary = vocabulary

    def work_out(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "surrogatepass")
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixTable(self.vocabulary, data).ids()
        return np.array(ids, dtype="<u4").tobytes()


class _Words(Recent):
    """Encodings of space-free parts of a text, put together from their pieces."""

    def __init__(self, pieces: _Pieces, before: str):
        super().__init__(REMEMBERED_WORDS)
        self.pieces, self.before = pieces, before
        self.split = regex.compile(SPLIT_PATTERN).findall

    def work_out(self, word: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(self.before + word)))


class TextEncoder:
    """Encodes whole texts, remembering the encodings of words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        pieces = _Pieces(vocabulary)
        self.memories = pieces, _Words(pieces, ""), _Words(pieces, " ")
        _, self.first, self.later = self.memories
        self.spaces_meet = regex.compile(r"\s\s").search
        self.newline = self.first["\n"]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text.

        Where no two white-space characters meet, every piece ends before the next
        space or line break, so the words between them can be looked up one by one.
        """
        for memory in self.memories:
            memory.forget()
        if self.spaces_meet(text):
            return np.frombuffer(self.first.work_out(text), dtype="<u4")
        found: list[bytes] = []
        for line in text.split("\n"):
            words = line.split(" ")
            if words[0]:
                found.append(self.first[words[0]])
            found += map(self.later.__getitem__, words[1:])
            found.append(self.newline)
        return np.frombuffer(b"".join(found[:-1]), dtype="<u4")

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


@cache
def _encoder(file_name: str) -> TextEncoder:
    """One encoder a worker, from the rank file that Spark has brought to it."""
    return TextEncoder(Vocabulary(read_ranks(SparkFiles.get(file_name))))


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns `doc_id`, `ids` (array of int) and `decoded` (binary) for each row. A
    null text counts as empty and has no ids; repeated rows are encoded again; other
    columns are ignored. `rank_file` is a path on the machine that runs the driver.
    """
    return _encoded(documents, rank_file, "doc_id long, ids array<int>, decoded binary", _texts)


def digest_encodings(documents: DataFrame, rank_file: str) -> DataFrame:
    """As `encode_documents`, with digests in place of the ids and bytes.

    Returns `doc_id`, `n_tokens`, `ids_sha256` (of the decimal ids joined by spaces)
    and `decoded_sha256`, which keeps the result small where only equality matters.
    """
    return _encoded(documents, rank_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def _encoded(documents: DataFrame, rank_file: str, schema: str, columns) -> DataFrame:
    documents.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            yield columns(encoder, batch)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, schema)


def _texts(encoder: TextEncoder, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = [encoder.encode(x.as_py()).tolist() for x in batch.column(1)]
    columns = [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])


def _digests(encoder: TextEncoder, batch: pa.RecordBatch) -> pa.RecordBatch:
    counts, of_ids, of_bytes = [], [], []
    for text in batch.column(1):
        ids = encoder.encode(text.as_py()).tolist()
        counts.append(len(ids))
        of_ids.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        of_bytes.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
    columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
