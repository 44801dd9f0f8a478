"""Packing tokenised documents into fixed-length training sequences.

Each task packs its own documents online with a bounded number of open windows: a
document goes to the open window that it fits best. When it fits none, the fullest
window is topped up with a piece cut from its front and emitted without padding. At
the end of a task the open windows are poured together, which leaves at most one
partly filled window; these leftovers are merged across tasks, group by group, until
one remains, which is cut at powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from os.path import basename

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retainlens.llm.memory import Recent
from retainlens.llm.tables import runs, saved, text_rows

LENGTH = 2048
#: The id that ends every document.
END_ID = 1
#: Windows that a task keeps open at a time.
OPEN_WINDOWS = 16
#: Leftover windows merged by one task; each holds less than LENGTH ids.
MERGED_TOGETHER = 256
#: Half the encoded words that a worker remembers at most, to save time.
REMEMBERED_WORDS = 300_000
#: Words that go through the tokenizer in one call.
ENCODED_TOGETHER = 1000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_OPEN = PIECES + ", ids binary"


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Only the words between ASCII white space, with A-Z lower-cased as the tokenizer
    itself does, go through the tokenizer, each once for as long as it is remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known = Recent(REMEMBERED_WORDS)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        split = [text.lower().split() for text in texts]
        known = self.known
        known.forget()
        new = list(set().union(*split).difference(known, known.older))
        for at in range(0, len(new), ENCODED_TOGETHER):
            words = new[at : at + ENCODED_TOGETHER]
            texts = [word.decode("utf-8", "replace") for word in words]
            found = self.tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
            raw = np.array(found.ids, dtype="<u4").tobytes()
            ends = (4 * np.cumsum(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(words)))).tolist()
            known.update((word, raw[start:end]) for word, start, end in zip(words, [0, *ends], ends, strict=False))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4") for words in split]


@cache
def _tokenizer(file_name: str) -> WordTokenizer:
    return WordTokenizer(SparkFiles.get(file_name))


class Packer:
    """Open windows of one task. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.open: list[list] = []

    def add(self, doc_id: int | None, ids: np.ndarray, start: int = 0, doc_tokens: int | None = None) -> Iterator[list]:
        """Place a document and yield the windows that it fills."""
        total = len(ids) if doc_tokens is None else doc_tokens
        while len(ids):
            room = [self.length - held for held, _ in self.open]
            if len(ids) >= self.length:
                at, taken = self._new(), self.length
            elif fitting := [(free, k) for k, free in enumerate(room) if free >= len(ids)]:
                at, taken = min(fitting)[1], len(ids)
            elif len(self.open) < self.most_open:
                at, taken = self._new(), len(ids)
            else:
                free, at = min((free, k) for k, free in enumerate(room))
                taken = free
            window = self.open[at]
            window[0] += taken
            window[1].append((doc_id, start, ids[:taken], total))
            ids, start = ids[taken:], start + taken
            if window[0] == self.length:
                yield self.open.pop(at)[1]

    def _new(self) -> int:
        self.open.append([0, []])
        return len(self.open) - 1

    def pour(self) -> Iterator[list]:
        """Fill windows from the emptiest ones; at most one stays open."""
        windows = sorted(self.open, key=lambda window: window[0])
        self.open = windows[-1:]
        self.most_open = 1
        for _, pieces in windows[:-1]:
            for doc_id, start, ids, total in pieces:
                yield from self.add(doc_id, ids, start, total)


def _cut(pieces: list, size: int) -> tuple[list, list]:
    """The first `size` ids of a window's pieces, and the rest."""
    first, rest = [], []
    for doc_id, start, ids, total in pieces:
        taken, left = ids[:size], ids[size:]
        size -= len(taken)
        first += [(doc_id, start, taken, total)] * (len(taken) > 0)
        rest += [(doc_id, start + len(taken), left, total)] * (len(left) > 0)
    return first, rest


def _rows(pieces: list, sequence_id: int, keep_ids: bool) -> list[tuple]:
    found, offset = [], 0
    for doc_id, start, ids, total in pieces:
        raw = np.ascontiguousarray(ids, dtype="<u4").tobytes()
        found.append((doc_id, start, len(ids), zlib.crc32(raw), total, sequence_id, offset, raw if keep_ids else None))
        offset += len(ids)
    return found


def _table(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _OPEN.split(", ")]
    types = [pa.int64()] * 7 + [pa.binary()]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = LENGTH, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most `length` ids.

    Returns a row for each piece of a document: `doc_id`, `start` (its document's ids
    before it), `length`, `ids_crc32` (of the ids as little-endian 32-bit numbers),
    `doc_tokens` (with the end id), `sequence_id` and `offset` in that sequence; with
    `keep_ids` also `ids`, the piece's ids as such numbers. Sequences are full, except
    for a few at the very end whose lengths are powers of two.

    A null or empty text is the end id alone. Repeated rows are packed again, a null
    `doc_id` is kept, other columns are ignored, and no documents give no pieces.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    name = basename(tokenizer_file)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(length, OPEN_WINDOWS), TaskContext.get().partitionId() << 36
        end = np.array([END_ID], dtype="<u4")
        for batch in runs(batches):
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), _tokenizer(name).encode(batch.column(1).to_pylist()), strict=True):
                for pieces in packer.add(doc_id, np.concatenate([ids, end])):
                    number += 1
                    rows += _rows(pieces, number, keep_ids)
            yield _table(rows)
        rows = []
        for pieces in packer.pour():
            number += 1
            rows += _rows(pieces, number, keep_ids)
        for _, pieces in packer.open:
            rows += _rows(pieces, -1 - number, True)
        yield _table(rows)

    packed = saved(text_rows(documents).mapInArrow(pack, _OPEN), "packed")
    done, left = [packed.where("sequence_id >= 0")], packed.where("sequence_id < 0")
    groups, level = packed.rdd.getNumPartitions(), 1
    while True:
        groups = -(-groups // MERGED_TOGETHER)
        merged = saved(_merge(left, groups, level, length, keep_ids), "packed-leftovers")
        done.append(merged.where("sequence_id >= 0"))
        left, level = merged.where("sequence_id < 0"), level + 1
        if groups <= 1:
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result if keep_ids else result.drop("ids")


def _merge(left: DataFrame, groups: int, level: int, length: int, keep_ids: bool) -> DataFrame:
    """Pour the leftover windows of each group together; the last group ends with powers of two."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        number = (level << 58) + (int(rows["group"].iloc[0]) << 36)
        packer, found = Packer(length, 1), []
        for row in rows.sort_values(["sequence_id", "offset"]).itertuples():
            doc_id = None if pd.isna(row.doc_id) else int(row.doc_id)
            for pieces in packer.add(doc_id, np.frombuffer(row.ids, dtype="<u4"), row.start, row.doc_tokens):
                number += 1
                found += _rows(pieces, number, keep_ids)
        for held, pieces in packer.open:
            if groups > 1:
                found += _rows(pieces, -1 - number, True)
                continue
            while held:
                size = 1 << (held.bit_length() - 1)
                first, pieces = _cut(pieces, size)
                number, held = number + 1, held - size
                found += _rows(first, number, keep_ids)
        table = pd.DataFrame(found, columns=[field.split()[0] for field in _OPEN.split(", ")])
        return table.astype({"doc_id": "Int64"})

    keyed = left.withColumn("group", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)))
    return keyed.groupBy("group").applyInPandas(merge, _OPEN)
