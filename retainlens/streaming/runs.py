"""Running a stream over all that has arrived, with its state kept on disk."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams that run inside keep their state in RocksDB, so that it may outgrow the memory."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before) if before else spark.conf.unset(_PROVIDER)


def append_arrived(rows: DataFrame, sink: str, checkpoint: str, stop_after_batches: int | None = None) -> None:
    """Append a stream's rows to Parquet files until all that has arrived is done.

    The sink's log and the checkpoint make every batch count once, whenever the stream is
    stopped and started again. `stop_after_batches` stops it early.
    """
    with state_on_disk(rows.sparkSession):
        writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        query = writer.outputMode("append").trigger(availableNow=True).start()
        while stop_after_batches and query.isActive:
            if query.lastProgress and query.lastProgress["batchId"] + 1 >= stop_after_batches:
                query.stop()
            query.awaitTermination(0.2)
        query.awaitTermination()
