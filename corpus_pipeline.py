"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept and the folder of
tables, and returns a DataFrame. It is written before the next stage reads it, so a lost
executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.llm import lines, packing, quality, similar
from retainlens.llm.queries import tokenizer_file
from retainlens.llm.tables import saved
from retainlens.sources.tables import read_table


#: The column that tells rows apart within a stage.
ROW = "__row"


def _rows(docs: DataFrame) -> DataFrame:
    """The documents with a key of their own for each row, since ids may be null or repeated."""
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Each row is judged by its own text; null and empty texts are judged alike. Labels apply
    to all rows of their `doc_id`.
    """
    rows = _rows(docs)
    labels = read_table(spark, sf_dir, "labels").join(rows.select("doc_id", ROW), "doc_id").select(F.col(ROW).alias("doc_id"), "quality")
    scored = quality.score_documents(_texts(rows), labels)
    rejected = scored.where("predicted = 0").select(F.col("doc_id").alias(ROW))
    return rows.join(rejected, ROW, "left_anti").select(docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share.

    A document left without text stays, empty, as do null texts. Rows with one id, or with a
    null one, lose the common lines that any of them has.
    """
    return lines.drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: the one with the smallest id.

    Rows with a null id come last, and of repeated ids any one row stays. Documents without
    words are in no group and all stay.
    """
    rows = _rows(docs)
    groups = similar.similar_documents(_texts(rows)).select(F.col("doc_id").alias(ROW), "component_id")
    in_order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = rows.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(in_order)[ROW].alias(ROW))
    return rows.join(first.select(ROW), ROW, "left_semi").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences, with the ids of each piece.

    Every row is packed, also repeated ones and those with a null id; a null text is its end alone.
    """
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_common_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
