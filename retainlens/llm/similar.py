"""Documents joined by the Jaccard similarity of their word n-grams.

Texts with equal sets of n-grams are one class from the start. For the others the join is
a sparse matrix product of documents by n-grams, in two steps. The first cuts the matrix
into clusters of rows: each document draws several n-grams at a time, in orders common to
all documents, and those that draw the same ones fall into one cluster. A shared sentence
or phrase is too little for that. The second multiplies the whole rows of each cluster,
block by block, accumulates overlaps and discards the pairs below the bound that their
sizes set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.llm.graph import components
from retainlens.llm.tables import joined_evenly, runs, saved, text_rows
from retainlens.llm.words import hashed_words, mix, shingles

#: Words in an n-gram, and the similarity from which two documents link, in hundredths.
WIDTH, SIMILAR = 5, 75
#: How often each document draws n-grams, and how many at a time. Two documents draw the same
#: ones at a time with a probability of their similarity to the power of DRAWN: with 0.75 or more
#: they never do with a probability below 1e-10, with 0.05 they do in one case of 2500.
DRAWS, DRAWN = 64, 4
#: N-grams in a block; a task multiplies two blocks at most.
BLOCK_GRAMS = 1_000_000


_ORDERS = mix(np.arange(1, DRAWS * DRAWN + 1, dtype=np.uint64)) | np.uint64(1)
#: N-grams put in order together, which bounds the working arrays.
_ORDERED_TOGETHER = 256


def draws(grams: np.ndarray) -> np.ndarray:
    """A key for each draw from a set of n-grams: the first DRAWN of them, each in an order of its own."""
    if not len(grams):
        return grams
    first = np.full(len(_ORDERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(grams), _ORDERED_TOGETHER):
        np.minimum(first, np.multiply.outer(_ORDERS, grams[at : at + _ORDERED_TOGETHER]).min(axis=1), out=first)
    keys = np.arange(DRAWS, dtype=np.uint64)
    for gram in first.reshape(DRAWN, DRAWS):
        keys = mix(keys + gram)
    return keys


def _signatures(exact: bool):
    """Size and key of each document's set of n-grams, and its draws or, if `exact`, the set itself."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            sizes, keys, marks = [], [], []
            for words in hashed_words(batch.column(1).to_pylist()):
                grams = shingles(words, WIDTH)
                sizes.append(len(grams))
                keys.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                marks.append((grams if exact else draws(grams)).view(np.int64))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(marks, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "marks"])

    return sign


def _rarest(classes: DataFrame) -> DataFrame:
    """The rarest `marks` of each class, so many that two similar sets have one of them in common.

    Similar sets share three quarters of the larger one, so as many marks less one may be left out.
    """
    marks = classes.select("node", F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").count().where("count > 1")
    common = marks.join(shared, "mark").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("count", "mark"))).alias("common"))
    least = F.ceil(F.col("n_shingles") * SIMILAR / 100).cast("int")
    kept = F.slice("common", F.lit(1), F.greatest(F.lit(0), F.size("common") - least + 1))
    return classes.join(common, "node").select("node", kept["mark"].alias("marks"))


def _clusters(classes: DataFrame, exact: bool) -> DataFrame:
    """`node` and `component` of classes (`node`, `n_shingles`, `marks`) that may link: they share a mark.

    With `exact`, `marks` holds whole sets.
    """
    marks = (_rarest(classes) if exact else classes).select("node", F.explode("marks").alias("mark"))
    marks = saved(marks, "marks") if exact else marks
    first = marks.groupBy("mark").agg(F.min("node").alias("first"), F.count("node").alias("count")).where("count > 1")
    return components(marks.join(first, "mark").select(F.col("node").alias("a"), F.col("first").alias("b")))


def overlapping(sets: list[np.ndarray], tested: np.ndarray, groups: np.ndarray) -> list[tuple[int, int]]:
    """Links that join up the similar sets among these, as pairs of their positions.

    The rows in `tested` are multiplied with all others; pairs already in one of `groups`,
    or joined through other links, are left out.
    """
    sizes = np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(columns, kind="stable")
    postings, ends, groups = rows[order], np.cumsum(counts), groups.copy()
    of_row = np.split(columns, np.cumsum(sizes)[:-1])
    links = []
    for row in np.flatnonzero(tested):
        own = of_row[row][counts[of_row[row]] > 1]
        if not len(own):
            continue
        lengths = counts[own]
        skipped = np.repeat(ends[own] - np.cumsum(lengths), lengths)
        overlaps = np.bincount(postings[skipped + np.arange(len(skipped))], minlength=len(sets))
        similar = (100 * overlaps >= SIMILAR * (sizes + sizes[row] - overlaps)) & (groups != groups[row])
        for other in np.flatnonzero(similar):
            if groups[other] != groups[row]:
                links.append((int(row), int(other)))
                groups[groups == groups[other]] = groups[row]
    return links


def _multiply(frame: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(x, dtype=np.uint64) for x in frame["grams"]]
    _, groups = np.unique(frame["joined"], return_inverse=True)
    nodes = frame["node"].to_numpy()
    links = overlapping(sets, frame["tested"].to_numpy(), groups)
    return pd.DataFrame([(nodes[a], nodes[b]) for a, b in links], columns=["a", "b"], dtype="int64")


def _links(documents: DataFrame, clusters: DataFrame, sizes: DataFrame, block_grams: int) -> DataFrame:
    """Links `a`, `b` that join up all similar texts in the clusters.

    A cluster larger than a block is first multiplied with its first block only, each block
    also with itself. What that leaves outside the cluster's largest component is then
    multiplied with everything, so a large group of near copies costs a few passes over
    its rows rather than all pairs of blocks.
    """
    total = clusters.join(sizes, "node").groupBy("component").agg(F.sum("n_shingles").alias("grams"))
    blocks = F.ceil(F.col("grams") / block_grams).cast("int")
    placed = clusters.join(total, "component").select("node", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            found = [shingles(words, WIDTH).tobytes() for words in hashed_words(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(found, pa.binary())], ["node", "component", "blocks", "block", "grams"])

    texts = text_rows(documents).join(placed.withColumnRenamed("node", "doc_id"), "doc_id").select("doc_id", "text", "component", "blocks", "block")
    rows = saved(texts.mapInArrow(sets, "node long, component long, blocks int, block int, grams binary"), "gram-sets")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    tasks = F.explode(F.when(F.col("block") == 0, every).otherwise(F.array("block"))).alias("task")
    first = rows.select("node", "component", "grams", F.col("node").alias("joined"), F.lit(True).alias("tested"), tasks)
    links = saved(first.groupBy("component", "task").applyInPandas(_multiply, "a long, b long"), "similar")
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return links
    joined = components(links).select("node", F.col("component").alias("joined"))
    large = large.join(joined, "node", "left").withColumn("joined", F.coalesce("joined", "node"))
    main = large.groupBy("component", "joined").count().groupBy("component").agg(F.max_by("joined", "count").alias("main"))
    large = saved(large.join(main, "component").withColumn("outside", F.col("joined") != F.col("main")), "gram-sets")
    outside = large.where("outside").groupBy("component").agg(F.collect_set("block").alias("rest"))
    given = large.join(outside, "component")
    right = given.select("node", "component", "grams", "joined", F.lit(False).alias("tested"), F.explode("rest").alias("task"), F.col("block").alias("with"))
    left = given.where("outside").select("node", "component", "grams", "joined", F.lit(True).alias("tested"), F.col("block").alias("task"), F.explode(every).alias("with"))
    return links.unionByName(left.unionByName(right).groupBy("component", "task", "with").applyInPandas(_multiply, "a long, b long"))


def similar_documents(documents: DataFrame, block_grams: int = BLOCK_GRAMS, exact: bool = False) -> DataFrame:
    """The size of each document's n-gram set and the group of similar documents it is in.

    Two documents link when their sets of distinct word 5-grams have a Jaccard similarity
    of 0.75 or more. A text of one to four words is one n-gram; a null text, or one
    without words, has none and links with nothing.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest `doc_id` that links
    lead to, the document's own included, for each row. Rows of one `doc_id` count as one
    document where they stand for their texts; a row with a null one links with others only
    where their sets are equal. Other columns are ignored.

    Pairs to compare are found by DRAWS draws of n-grams from each document, which misses a
    link with a probability below 1e-10. With `exact` they are found by all n-grams, which
    misses none, but moves several times as much data and compares all documents that share
    rare phrases.
    """
    sets = saved(text_rows(documents).mapInArrow(_signatures(exact), "doc_id long, n_shingles long, key binary, marks array<long>"), "signatures")
    equal = sets.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("count")).where("count > 1").drop("count")
    named = joined_evenly(sets, saved(equal, "equal-sets"), "key", "doc_id").withColumn("node", F.coalesce("first", "doc_id"))
    classes = named.where("key is not null and doc_id = node").select("node", "n_shingles", "marks").dropDuplicates(["node", "marks"])
    classes = saved(classes, "classes")
    links = _links(documents, _clusters(classes, exact), classes, block_grams)
    whole = joined_evenly(named.select("doc_id", "n_shingles", "node"), components(links), "node", "doc_id")
    return whole.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
