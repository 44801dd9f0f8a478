"""Jobs that apply the text operators to a folder of tables.

Each takes the session and the folder and returns a DataFrame. `documents` has `doc_id`
and `text`, `labels` has `doc_id` and `quality`, `pages` has `page_id` and `url`, and
`embeddings` has `vec_id` and `embedding`. Tokenizer files are looked up in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.llm import bpe, fingerprints, language_model, lines, packing, periods, pieces, quality, search, similar, turns, urls
from retainlens.llm.tables import in_fold
from retainlens.sources.tables import read_table

#: Hosts and paths that the crawl skips or keeps.
CRAWL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for quality, holding a fifth of the labels back for evaluation."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(in_fold(F.col("doc_id"), 0), F.lit(False))
    scored = quality.score_documents(documents, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents and show how an edit moves the fingerprint."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))


def similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose word 5-grams have a Jaccard similarity of 0.75 or more."""
    return similar.similar_documents(read_table(spark, tables_dir, "documents"))


def encoded_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents with the byte-level vocabulary."""
    return bpe.digest_encodings(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return search.top_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a language model that has not seen a fifth of them."""
    held_out = F.coalesce(in_fold(F.col("doc_id"), 1), F.lit(False))
    scored = language_model.score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def crawl_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the crawl rules."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), CRAWL_RULES)


def line_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share, and give a digest of what stays."""
    kept = lines.drop_common_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def encoded_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents with the sentence-piece vocabulary."""
    return pieces.digest_encodings(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def longest_runs(documents: DataFrame) -> DataFrame:
    """The run that repeats most often in each document, with digests of all runs and of the collapsed text.

    Equal exponents (length by period) are decided by the smaller start, then the smaller
    period; a document without runs has nulls.
    """
    found = periods.collapse_runs(documents)
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = F.aggregate("runs", none, lambda best, run: F.when(run.length * best.period <= best.length * run.period, best).otherwise(run))
    lines_of_runs = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines_of_runs, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def repair_audits(damaged: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, with a digest of the repaired turns."""
    repaired = turns.repair_conversations(damaged, conversations)
    lines_of_turns = F.transform("repaired", lambda turn: F.concat_ws(":", turn.role, turn.text))
    return repaired.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"),
        F.sha2(F.array_join(lines_of_turns, "\n"), 256).alias("repaired_sha256"),
    )
