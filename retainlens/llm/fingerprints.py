"""Document fingerprints that are sums over paragraphs.

Each paragraph (line) is hashed to a wide vector of 64-bit lanes, and a document's
fingerprint is their sum modulo 2^64. The order of paragraphs doesn't matter, and a
paragraph is inserted or deleted by adding or subtracting its vector. The first lanes
tell paragraphs apart; the others count signed runs of bytes, so that the angle between
two fingerprints shows how much text two documents share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.llm.tables import runs, text_rows

#: Lanes that tell paragraphs apart, and lanes that measure likeness (a power of two).
EXACT_LANES, LIKE_LANES = 4, 128
_RUN = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - LIKE_LANES.bit_length())


def fingerprint(text: bytes) -> np.ndarray:
    """The sum of the vectors of the text's lines; fingerprints are added and subtracted as they are."""
    lines = text.split(b"\n")
    digests = b"".join(hashlib.blake2b(line, digest_size=8 * EXACT_LANES).digest() for line in lines)
    exact = np.frombuffer(digests, dtype="<u8").reshape(-1, EXACT_LANES).sum(0, dtype=np.uint64)
    pad = bytes(_RUN - 1)
    data = pad + pad.join(lines) + bytes(2 * _RUN)
    starts = len(data) - 2 * _RUN
    whole = starts // _RUN + 1
    windows = np.concatenate([np.frombuffer(data, dtype="<u8", count=whole, offset=k) for k in range(_RUN)])
    slots = ((windows[windows != 0] * _FACTOR) >> _SHIFT).view(np.int64)
    counts = np.bincount(slots, minlength=2 * LIKE_LANES)
    return np.concatenate([exact, (counts[::2] - counts[1::2]).astype(np.uint64)])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 (nothing in common) to 1 (equal): the cosine of the lanes that measure likeness."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[EXACT_LANES:].view(np.int64).astype(float) for v in (a, b))
    size = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / size))) if size else 0.0


def as_text(vector: np.ndarray) -> str:
    return vector.astype("<u8").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), dtype="<u8").astype(np.uint64)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """`doc_id` and `fingerprint` (hexadecimal) of every row.

    A null text counts as empty, equal texts have equal fingerprints, and other columns
    are ignored.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            found = pa.array([as_text(fingerprint(text)) for text in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])

    return text_rows(documents).mapInArrow(hashed, "doc_id long, fingerprint string")


def with_next(documents: DataFrame) -> DataFrame:
    """Rows of documents dealt to partitions so that each meets the next one there.

    Documents run by descending `doc_id`, and after the last comes the first. They are
    dealt out by ranges of ids; the first document of a range is also sent, marked
    `visits`, to the range before it. Only one id for each range passes the driver.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = text_rows(documents).withColumn("place", F.coalesce("doc_id", F.lit(-(2**63))).cast("double"))
    cuts = rows.approxQuantile("place", [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    bounds = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    placed = Bucketizer(splits=bounds, inputCol="place", outputCol="range").transform(rows)
    firsts = placed.groupBy("range").agg(F.max("place").alias("place")).orderBy(F.desc("range")).collect()
    visits = [(row.place, before.range) for row, before in zip(firsts, firsts[-1:] + firsts[:-1], strict=True)]
    guests = F.broadcast(spark.createDataFrame(visits, "place double, visited double"))
    own, guest = (F.struct(F.col(c).alias("range"), F.lit(v).alias("visits")) for c, v in (("range", False), ("visited", True)))
    dealt = placed.join(guests, "place", "left").withColumn("at", F.explode(F.when(F.col("visited").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    order = [F.desc("range"), F.col("visits"), F.desc_nulls_last("doc_id"), F.col("text")]
    return dealt.select("doc_id", "text", "at.range", "at.visits").repartition(ranges, "range").sortWithinPartitions(*order)


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy and the next document.

    In the copy the last third of the text (rounded down, in code points) is replaced by
    as much of the next document's beginning as there is; its fingerprint is updated from
    the document's by the changed lines alone. Documents are ordered by descending
    `doc_id`, equal ones by text, null last, and the last is followed by the first.

    Returns `doc_id`, `n_chars`, `edited_sha256`, `fingerprint`, `edited_fingerprint`,
    and the likeness of the document to its edited copy and to the next document,
    `near_edited` and `near_next`. A null text counts as empty.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [field.split()[0] for field in schema.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in runs(batches):
            found = []
            for doc_id, raw, place, visits in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text, vector = raw.decode("utf-8"), fingerprint(raw)
                if waiting and waiting[3] == place:
                    found.append(_compared(*waiting[:3], text, vector))
                waiting = None if visits else (doc_id, text, vector, place)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in found], schema=_ARROW)

    return with_next(documents).mapInArrow(compare, schema)


_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def _compared(doc_id: int | None, text: str, vector: np.ndarray, following: str, next_vector: np.ndarray) -> tuple:
    replaced = len(text) // 3
    edited = text[: len(text) - replaced] + following[:replaced]
    changed = text.rfind("\n", 0, len(text) - replaced) + 1
    edited_vector = vector - fingerprint(text[changed:].encode()) + fingerprint(edited[changed:].encode())
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, as_text(vector), as_text(edited_vector), likeness(vector, edited_vector), likeness(vector, next_vector)
