"""Model quality: exact and approximate ROC AUC, binary metrics, per-class report.

Exact AUC is the Mann-Whitney statistic. Rows are first grouped by score (a
combining aggregate), the distinct scores are range-partitioned in score order,
and each partition adds the negatives of all lower partitions, taken from a
table with one row per partition. No step puts the whole table on one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlens.functions import round_double
from retainlens.sources.tables import new_output_dir, work_dir, write_snapshot


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def score_label_counts(df: DataFrame, label: str, score: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Positives and negatives per distinct non-NULL score, within each group if there are any."""
    return (
        df.filter(F.col(score).isNotNull())
        .groupBy(*groups, F.col(score).alias("s"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    )


def _auc_from_ordered(g: DataFrame, order_col: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """AUC from (order value, pos, neg) rows, ties within a row counting half.

    With ``groups`` there is one AUC for each group. The partitioned rows are
    written once and read for both steps, so that the offsets belong to the very
    partitions that they are added to.
    """
    parts = write_snapshot(
        g.repartitionByRange(_partitions(g), *groups, order_col).withColumn("_p", F.spark_partition_id()),
        new_output_dir(g.sparkSession, "auc"),
    )
    per_part = parts.groupBy(*groups, "_p").agg(F.sum("neg").alias("_pn"))
    lower_parts = Window.partitionBy(*groups).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*groups, "_p", F.coalesce(F.sum("_pn").over(lower_parts), F.lit(0)).alias("_off"))
    if not groups:
        offsets = F.broadcast(offsets)
    w = Window.partitionBy(*groups, "_p").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_off") + F.coalesce(F.sum("neg").over(w), F.lit(0))
    twice = F.col("pos").cast("decimal(18,0)") * (below * F.lit(2) + F.col("neg")).cast("decimal(19,0)")
    contrib = parts.join(offsets, [*groups, "_p"]).select(*groups, "pos", "neg", twice.alias("_twice"))
    totals = contrib.groupBy(*groups).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum("_twice").alias("_twice"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_twice").cast("double") / pairs / 2)
    return totals.select(*groups, "positives", "negatives", auc.alias("auc"))


def roc_auc_by_group(counts: DataFrame, groups: list[str], score: str = "s") -> DataFrame:
    """Exact ROC AUC of every group at once, however many scores or groups there are.

    ``counts`` has a row for each group and distinct score with ``pos`` and ``neg``, the
    numbers of positive and negative rows. Groups must not be NULL.
    """
    return _auc_from_ordered(counts, score, tuple(groups))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC: the share of (positive, negative) pairs ordered right, ties half.

    Returns one row: positives, negatives, auc (NULL when a class is empty).
    """
    return _auc_from_ordered(score_label_counts(df, label, score), "s")


def approx_roc_auc(
    df: DataFrame, label: str = "label", score: str = "score", tolerance: float = 0.001, bins: int = 4096
) -> DataFrame:
    """ROC AUC within ``tolerance`` of the exact value, from binned counts.

    Scores are cut at approximate quantiles into about ``bins`` bins; pairs in
    the same bin count as ties. The error is then at most half the share of
    pairs that share a bin with different scores, which is computed exactly
    from the bin counts. When that bound exceeds the tolerance the exact
    method is used instead, so the stated bound always holds.
    """
    scored = df.filter(F.col(score).isNotNull()).select(F.col(score).cast("double").alias("s"), F.col(label).alias("y"))
    cuts = scored.approxQuantile("s", [i / bins for i in range(1, bins)], 1.0 / (4 * bins))
    splits = [float("-inf"), *sorted(set(c for c in cuts if c == c)), float("inf")]
    binned = Bucketizer(splits=splits, inputCol="s", outputCol="b", handleInvalid="keep").transform(scored)
    work_dir(df.sparkSession)
    # At most one row per bin: checkpointed once, then both the bound and the
    # estimate read it without a second pass over the data.
    per_bin = binned.groupBy("b").agg(
        F.count_if(F.col("y") == 1).alias("pos"),
        F.count_if(F.col("y") != 1).alias("neg"),
        F.min("s").alias("lo"),
        F.max("s").alias("hi"),
    ).checkpoint(eager=True)
    check = per_bin.agg(
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
        F.sum(F.when(F.col("lo") < F.col("hi"), F.col("pos").cast("double") * F.col("neg")).otherwise(F.lit(0.0))).alias("mixed"),
    ).first()
    p, n, mixed = (check["p"] or 0), (check["n"] or 0), (check["mixed"] or 0)
    if p > 0 and n > 0 and 0.5 * mixed / (p * n) > tolerance:
        return roc_auc(df, label, score)
    return _auc_from_ordered(per_bin.select("b", "pos", "neg"), "b")


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label) == 1, F.col(prediction) == 1
    return df.agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )


def metrics_from_confusion(c: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 at 4 dp; an undefined ratio is 0."""
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    prec = _ratio(tp, tp + fp)
    rec = _ratio(tp, tp + fn)
    f1 = _ratio(prec * rec * F.lit(2), prec + rec)
    return c.select(
        "tp", "fp", "fn", "tn",
        round_double(_ratio(tp + tn, tp + fp + fn + tn), 4).alias("accuracy"),
        round_double(prec, 4).alias("precision"),
        round_double(rec, 4).alias("recall"),
        round_double(f1, 4).alias("f1"),
    )


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn and the four metrics for the positive class."""
    return metrics_from_confusion(confusion(df, label, prediction))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    c = confusion(df, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def prf(t, f_pos, f_neg):
        p = _ratio(t, t + f_pos)
        r = _ratio(t, t + f_neg)
        return p, r, _ratio(p * r * F.lit(2), p + r)

    p1, r1, f1 = prf(tp, fp, fn)
    p0, r0, f0 = prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def wavg(a, b):
        return _ratio(a * s0 + b * s1, n)

    rows = [
        ("0", p0, r0, f0, s0),
        ("1", p1, r1, f1, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        ("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    ]
    wide = c.select(
        F.array(
            *[
                F.struct(
                    F.lit(lbl).alias("label"),
                    round_double(p, 4).alias("precision"),
                    round_double(r, 4).alias("recall"),
                    round_double(f, 4).alias("f1"),
                    s.cast("bigint").alias("support"),
                )
                for lbl, p, r, f, s in rows
            ]
        ).alias("rows")
    )
    return wide.select(F.inline("rows"))
