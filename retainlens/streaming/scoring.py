"""Streaming scoring: account snapshot files scored as they land.

The stream applies the same scoring operator as the batch job to each
micro-batch and writes to a file sink whose checkpoint records which files
were processed, so a stopped and restarted stream neither loses nor repeats a
row. ``availableNow`` processes everything present and stops, which is how a
scheduled nightly run uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainlens.operators import model


def stream_scoring(
    spark: SparkSession,
    source,
    bundle: model.Bundle,
    scored_at,
    sink: str,
    checkpoint: str,
    stop_after_batches: int | None = None,
):
    """Score account files arriving under ``source`` into a Parquet sink.

    ``source`` is a (reader, path) pair from ``sources.tables.stream_reader``.
    ``stop_after_batches`` stops the query early (to exercise a restart).
    Returns the streaming query after it has stopped.
    """
    reader, path = source
    accounts = reader.parquet(path)
    scored = model.score_accounts(accounts, bundle, scored_at)
    query = (
        scored.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    if stop_after_batches:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < stop_after_batches):
            query.awaitTermination(0.2)
        query.stop()
    else:
        query.awaitTermination()
    return query


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of a file sink (only files listed in its log)."""
    return spark.read.parquet(sink)
