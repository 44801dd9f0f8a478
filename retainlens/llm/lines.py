"""Removal of lines that many documents share, such as menus, notices and boilerplate."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.llm.tables import runs, saved, text_rows

#: A line found in this many documents is dropped from all of them.
COMMON_FROM = 10
#: Tasks that share the documents of a very common line.
SHARES = 16


def _keys(text: bytes) -> list[bytes]:
    """A key for each line; lines equal but for the case of A-Z and outer white space share it."""
    stripped = (line.strip(b" \t\n\x0b\x0c\r") for line in text.split(b"\n"))
    return [xxhash.xxh3_128_digest(line.lower()) if line else b"" for line in stripped]


def _document_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in runs(batches):
        owners, keys = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = set(_keys(text)) - {b""}
            owners += [doc_id] * len(own)
            keys += own
        yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])


def _kept(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keys in zip(texts, dropped, strict=True):
        lines = text.split("\n")
        if keys is None:
            rows.append((text, len(lines), 0))
            continue
        common = set(keys)
        own = _keys(text.encode("utf-8"))
        kept = [line for line, key in zip(lines, own, strict=True) if key not in common]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_common_lines(documents: DataFrame, common_from: int = COMMON_FROM) -> DataFrame:
    """Drop every line whose key occurs in `common_from` documents or more.

    Returns the rows and columns of `documents` with the remaining lines as `text`,
    and `n_lines` (before dropping) and `n_dropped`; columns of these two names are
    replaced. Lines that are empty or white space never count as common.

    A null text is one empty line and becomes an empty text. Each row counts as a
    document, so repeated rows count again; a null `doc_id` is a value like any other.
    """
    keys = saved(text_rows(documents).mapInArrow(_document_keys, "doc_id long, key binary"), "line-keys")
    common = keys.groupBy("key").count().where(F.col("count") >= common_from).select("key", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    spread = keys.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int"))
    dropped = (
        spread.join(common, ["key", "share"]).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
        .select(F.col("doc_id").alias("__owner"), F.col("keys").alias("__dropped"))
    )
    joined = documents.join(dropped, F.col("doc_id").cast("long").eqNullSafe(F.col("__owner")), "left")
    keep = F.pandas_udf(_kept, "text string, n_lines long, n_dropped long")
    kept = joined.withColumn("__kept", keep(F.coalesce("text", F.lit("")), "__dropped"))
    made = {name: F.col(f"__kept.{name}") for name in ("text", "n_lines", "n_dropped")}
    return kept.withColumns(made).drop("__owner", "__dropped", "__kept")
