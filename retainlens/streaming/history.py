"""Streaming history ingest: land the score stream once per id, by score date.

Repeated deliveries of an id are dropped however late they arrive, so the
de-duplication keeps one key per id in the checkpointed state store (no
watermark, because no row may be dropped for lateness). Rows are written to
a Parquet table partitioned by the UTC date of ``scored_at``; before the write
each micro-batch is regrouped by date and a hash of the id, so that a night whose
scores all have one date is still written by a quarter of the shuffle partitions,
and a batch with many dates doesn't write a file per task and date.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from retainlens.functions import utc_date


def score_history_ingest(
    spark: SparkSession,
    source,
    table: str,
    checkpoint: str,
    stop_after_batches: int | None = None,
    files_per_date: int | None = None,
):
    """Land a score stream; ``source`` is a (reader, path) pair.

    ``files_per_date`` is the most files, and tasks, a batch writes for one date.
    """
    files_per_date = files_per_date or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)
    reader, path = source
    scores = reader.parquet(path)
    landed = scores.dropDuplicates(["id"]).withColumn("score_date", utc_date(F.col("scored_at")))
    landed = landed.repartition("score_date", F.pmod(F.xxhash64("id"), F.lit(files_per_date)))
    query = (
        landed.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy("score_date")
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
