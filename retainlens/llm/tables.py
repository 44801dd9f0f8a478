"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.sources.tables import new_output_dir

#: Texts are handed to Python functions in runs of about this many bytes.
RUN_BYTES = 8 << 20
#: Tasks that share the rows of one key in `joined_evenly`.
SHARES = 16


def text_rows(documents: DataFrame, *others: str) -> DataFrame:
    """`doc_id` (long), `text` (UTF-8 bytes; a null text is empty) and the other columns named."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), *others)


def saved(frame: DataFrame, label: str) -> DataFrame:
    """The frame written to the shared work folder and read back.

    What follows then neither repeats its work nor depends on the executors that did it.
    """
    path = new_output_dir(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def joined_evenly(many: DataFrame, few: DataFrame, key: str, spread_by: str) -> DataFrame:
    """`many` with the columns of `few`, a table with one row for some of the keys, or nulls.

    A key that very many rows have doesn't land in one task: `few` is copied to SHARES of them,
    and the rows of `many` are dealt to these by the column `spread_by`.
    """
    copies = few.withColumn("__share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    share = F.pmod(F.xxhash64(spread_by), F.lit(SHARES)).cast("int")
    return many.withColumn("__share", share).join(copies, [key, "__share"], "left").drop("__share")


def runs(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts take about RUN_BYTES, one row at least."""
    for batch in batches:
        start = size = 0
        for row, value in enumerate(batch.column(column)):
            size += len(value.as_buffer() or b"")
            if size >= RUN_BYTES:
                yield batch.slice(start, row + 1 - start)
                start, size = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def in_fold(doc_id: Column, remainder: int, folds: int = 5) -> Column:
    """Whether the CRC-32 of an id written as text leaves this remainder."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == remainder
