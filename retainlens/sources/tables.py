"""Reading and writing the churn tables.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``.
Snapshots written by the jobs go to new folders under a shared work folder, never
over the input being read.
"""

from __future__ import annotations

import getpass
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from retainlens.schema import SCORE_FILE_SCHEMA, SUBSCRIBER_SCHEMA

TABLES = [
    "csm_managers",
    "accounts",
    "scoring_runs",
    "score_history",
    "interventions",
    "outreach_messages",
    "tasks",
    "cases",
    "weekly_reports",
]

_DECLARED = {"subscriber_file": SUBSCRIBER_SCHEMA, "score_file": SCORE_FILE_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; raw landed files are read with their declared schema."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write snapshots, bundles and checkpoints to.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one falls back to a fixed folder under the machine's temporary directory
    (so bundles trained by one local session are found by the next); a
    machine-local folder is never used on a cluster.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = os.path.join(tempfile.gettempdir(), f"retainlens-work-{getpass.getuser()}")
    os.makedirs(local, exist_ok=True)
    sc.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work folder for one run's output."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a snapshot as Parquet and return it read back, which also cuts lineage.

    An empty snapshot keeps its columns, also when it is partitioned.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_reader(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None):
    """A file-stream reader for one table and the path to load.

    A table stored as a folder is streamed file by file; a table stored as a
    single file is picked out of its folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader, path
    return reader.option("pathGlobFilter", f"{name}.parquet"), tables_dir.rstrip("/")
