"""Training jobs: fit, evaluate, cross-validate and save the churn model.

Training reads the raw subscriber file with its declared schema, maps it to
features, splits it 80/20 with exact per-class quotas, fits the scaler on the
training rows only, weights positives by negatives / positives, fits 200
boosted trees, and measures the model on the held-out rows and by five
stratified folds. The final model and those of the five folds grow together, in
one pass over the rows for each level of their trees.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import statistics
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.operators import boosting, evaluation, features, model, splits
from retainlens.schema import FEATURES
from retainlens.sources.tables import read_table, work_dir

# Labelled rows in a partition, at least and at most. Every pass over them starts Python in each partition.
LEAST_ROWS, MOST_ROWS = 20_000, 500_000


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber rows as the 19 features, the label, the test flag and the fold (NULL for test rows)."""
    raw = features.subscriber_scan(read_table(spark, tables_dir, "subscriber_file"))
    mapped = splits.stratified_split(features.map_subscribers(raw))
    folded = splits.stratified_folds(mapped.filter("NOT is_test"))
    every = folded.unionByName(mapped.filter("is_test"), allowMissingColumns=True)
    return features.training_features(every, extra=["is_test", "fold"]).fillna(0.0, subset=FEATURES)


def partitions_for(spark: SparkSession, number: int) -> int:
    """Partitions for a number of labelled rows: one for each core, unless they would be very small or large."""
    return max(1, min(number // LEAST_ROWS, spark.sparkContext.defaultParallelism), number // MOST_ROWS)


def _probabilities(df: DataFrame, bundle: model.Bundle) -> DataFrame:
    """Probability of every labelled row under a bundle (inputs unscaled)."""
    out = model.model_outputs(df, bundle, attributions=False, keep=["churned"])
    return out.select("churned", "probability")


def fold_aucs(rows: DataFrame, bundles: list[model.Bundle]) -> dict[int, float | None]:
    """AUC of each fold's rows under the bundle that was fitted without them, all folds in one pass."""
    if not bundles:
        return {}
    scored = [_probabilities(rows.filter(F.col("fold") == k), b).withColumn("fold", F.lit(k)) for k, b in enumerate(bundles)]
    counts = evaluation.score_label_counts(reduce(DataFrame.unionByName, scored), "churned", "probability", ("fold",))
    return {r["fold"]: r["auc"] for r in evaluation.roc_auc_by_group(counts, ["fold"]).collect()}


def train(spark: SparkSession, tables_dir: str, settings: dict | None = None, folds: int = 5, trained_at=None):
    """Fit and evaluate; returns (bundle, report dict, importances)."""
    subscribers = read_table(spark, tables_dir, "subscriber_file").count()
    rows = labelled_rows(spark, tables_dir).coalesce(partitions_for(spark, subscribers)).cache()
    train_rows = rows.filter(~F.col("is_test")).drop("is_test").cache()
    test_rows = rows.filter(F.col("is_test")).drop("is_test")
    stats = features.feature_stats(train_rows).orderBy("position").collect()
    means, stds = [r["mean"] for r in stats], [r["std"] for r in stats]
    scaled = features.standardize(train_rows, list(zip(means, stds))).cache()
    counts = {(r["fold"], r["churned"]): r["count"] for r in train_rows.groupBy("fold", "churned").count().collect()}

    def class_rows(outside: int) -> tuple[int, int]:
        """Positive and negative training rows outside a fold."""
        return tuple(sum(n for (fold, churned), n in counts.items() if fold != outside and churned == c) for c in (1, 0))

    held_out = [-1, *range(folds)]
    sizes = [class_rows(k) for k in held_out]
    weights = [neg / pos if pos else 1.0 for pos, neg in sizes]
    options = {**model.GBT_SETTINGS, **(settings or {})}
    if unknown := options.keys() - model.GBT_SETTINGS.keys():
        raise ValueError(f"unknown model settings: {', '.join(sorted(unknown))}")
    (ens, shares), *fold_fits = boosting.fit(
        scaled, FEATURES, "churned", "fold", held_out, weights,
        options["maxIter"], options["maxDepth"], options["stepSize"], options["maxBins"],
    )
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    version = "gbt-" + trained_at.strftime("%Y%m%d%H%M%S")

    fold_bundles = [model.Bundle(list(FEATURES), *model.identity_scaler(), fitted, version, trained_at) for fitted, _ in fold_fits]
    found = fold_aucs(scaled, fold_bundles)
    cv = [(k, sum(sizes[k + 1]), sum(sizes[0]) - sum(sizes[k + 1]), found.get(k)) for k in range(folds)]
    bundle = model.Bundle(list(FEATURES), means, stds, ens, version, trained_at)

    test_p = _probabilities(test_rows, bundle).cache()
    auc = evaluation.roc_auc(test_p, "churned", "probability").first()
    metrics = evaluation.binary_metrics(
        test_p.withColumn("prediction", (F.col("probability") > 0.5).cast("int")), "churned", "prediction"
    ).first()
    aucs = [a for _, _, _, a in cv if a is not None]
    importances = sorted(zip(FEATURES, shares.tolist()), key=lambda kv: -kv[1])
    report = {
        "train_rows": sum(sizes[0]),
        "test_rows": test_p.count(),
        "scale_pos_weight": weights[0],
        "test_auc": auc["auc"],
        "test_accuracy": metrics["accuracy"],
        "test_precision": metrics["precision"],
        "test_recall": metrics["recall"],
        "test_f1": metrics["f1"],
        "cv_auc_mean": statistics.fmean(aucs) if aucs else None,
        "cv_auc_std": statistics.pstdev(aucs) if aucs else None,
        "cv_folds": [{"fold": k, "train_rows": a, "test_rows": b, "auc": c} for k, a, b, c in cv],
        "top_features": [{"feature": f, "importance": round(v, 4)} for f, v in importances[:5]],
        "importances": [{"feature": f, "importance": round(v, 4)} for f, v in importances],
        "tier_bounds": {"low": [0.0, 0.3], "medium": [0.3, 0.5], "high": [0.5, 0.7], "critical": [0.7, 1.0]},
        "model_type": "GBTClassifier",
        "model_version": version,
        "trained_at": trained_at.isoformat(),
        "features": list(FEATURES),
        "settings": {**model.GBT_SETTINGS, **(settings or {})},
    }
    for df in (rows, train_rows, scaled, test_p):
        df.unpersist()
    return bundle, report, cv


def training_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A fingerprint of the training input: row count and a sum of row hashes.

    A bundle is reused only for the same subscriber rows, wherever they live.
    """
    raw = read_table(spark, tables_dir, "subscriber_file")
    row = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.col(c) for c in raw.columns]).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}:{row['h']}"


def bundle_path_for(spark: SparkSession, tables_dir: str, settings: dict | None = None) -> str:
    """The registry folder of the bundle trained on these tables with these settings.

    Each training attempt saves into its own subfolder and marks it complete
    last, so an attempt cut short by a lost executor or driver is never read
    and a retry never writes over it.
    """
    fingerprint = training_fingerprint(spark, tables_dir)
    key = hashlib.sha1(f"{fingerprint}|{sorted((settings or {}).items())}".encode()).hexdigest()[:16]
    base = f"{work_dir(spark)}/bundles/{key}"
    try:
        marks = spark.read.text(f"{base}/*/_complete").select(F.col("_metadata.file_path").alias("p")).collect()
    except Exception:
        marks = []
    done = sorted({r["p"].rsplit("/_complete/", 1)[0] for r in marks})
    return done[0] if done else f"{base}/{uuid.uuid4().hex[:12]}"


def ensure_bundle(spark: SparkSession, tables_dir: str, settings: dict | None = None) -> model.Bundle:
    """The bundle trained on these tables, trained and saved on first use."""
    path = bundle_path_for(spark, tables_dir, settings)
    if not model.bundle_exists(spark, path):
        bundle, report, _ = train(spark, tables_dir, settings)
        model.save_bundle(spark, bundle, path, report)
    return model.load_bundle(spark, path)


def _pointers(spark: SparkSession, tables_dir: str) -> str:
    return f"{work_dir(spark)}/bundles/current/{hashlib.sha1(tables_dir.encode()).hexdigest()[:16]}"


def _make_current(spark: SparkSession, tables_dir: str, bundle: model.Bundle, path: str) -> None:
    """Note a bundle as the newest one for scoring these tables; earlier notes stay."""
    note = spark.createDataFrame([(f"{bundle.trained_at.isoformat()} {path}",)], "value string")
    note.coalesce(1).write.mode("append").text(_pointers(spark, tables_dir))


def current_bundle(spark: SparkSession, tables_dir: str) -> model.Bundle:
    """The bundle last trained for these tables, found without reading the training rows.

    Only when none was trained yet is one trained now. Train again to score with a
    changed subscriber file.
    """
    try:
        newest = spark.read.text(_pointers(spark, tables_dir)).agg(F.max("value")).first()[0]
    except AnalysisException:
        newest = None
    if newest:
        return model.load_bundle(spark, newest.split(" ", 1)[1])
    bundle = ensure_bundle(spark, tables_dir)
    _make_current(spark, tables_dir, bundle, bundle_path_for(spark, tables_dir))
    return bundle


REPORT_COLUMNS = (
    "train_rows bigint, test_rows bigint, scale_pos_weight double, test_auc double, test_accuracy double, "
    "test_precision double, test_recall double, test_f1 double, cv_auc_mean double, cv_auc_std double, "
    "model_version string, trained_at timestamp"
)


def run_train_churn_model(spark: SparkSession, tables_dir: str, settings: dict | None = None) -> DataFrame:
    """Train, evaluate and save a bundle; one row of split sizes and scores."""
    bundle, report, _ = train(spark, tables_dir, settings)
    path = f"{work_dir(spark)}/bundles/{bundle.model_version}-{hashlib.sha1(tables_dir.encode()).hexdigest()[:8]}"
    if not model.bundle_exists(spark, path):
        model.save_bundle(spark, bundle, path, report)
    current = bundle_path_for(spark, tables_dir, settings)
    if not model.bundle_exists(spark, current):
        model.save_bundle(spark, bundle, current, report)
    if not settings:
        _make_current(spark, tables_dir, bundle, path)
    row = (
        report["train_rows"], report["test_rows"], report["scale_pos_weight"], report["test_auc"],
        report["test_accuracy"], report["test_precision"], report["test_recall"], report["test_f1"],
        report["cv_auc_mean"], report["cv_auc_std"], report["model_version"], bundle.trained_at,
    )
    return spark.createDataFrame([row], REPORT_COLUMNS)


def run_cross_validate(spark: SparkSession, tables_dir: str, settings: dict | None = None) -> DataFrame:
    """AUC of each of five stratified folds of the training split.

    The folds are fitted with the bundle of these tables (trained on first
    use) and kept in its report.
    """
    ensure_bundle(spark, tables_dir, settings)
    report = spark.read.text(f"{bundle_path_for(spark, tables_dir, settings)}/report")
    folds = "array<struct<fold: int, train_rows: bigint, test_rows: bigint, auc: double>>"
    parsed = report.select(F.from_json("value", f"struct<cv_folds: {folds}>").alias("r"))
    return parsed.select(F.inline("r.cv_folds")).select("fold", "train_rows", "test_rows", "auc")


def run_model_bundle(spark: SparkSession, tables_dir: str, settings: dict | None = None) -> DataFrame:
    """Save the bundle of these tables to a new folder, reload it, and check it scores alike.

    Every account is scored by the bundle in memory and by the reloaded copy;
    any difference fails the job. Returns the bundle's ordered feature list
    with the scaler's mean and population deviation.
    """
    bundle = ensure_bundle(spark, tables_dir, settings)
    path = f"{work_dir(spark)}/bundles/copy-{uuid.uuid4().hex[:12]}"
    model.save_bundle(spark, bundle, path)
    loaded = model.load_bundle(spark, path)
    accounts = read_table(spark, tables_dir, "accounts")
    a = model.predict(accounts, bundle).select("id", F.col("probability").alias("p1"))
    b = model.predict(accounts, loaded).select("id", F.col("probability").alias("p2"))
    differ = a.join(b, "id", "full").filter(~F.col("p1").eqNullSafe(F.col("p2"))).count()
    if differ:
        raise AssertionError(f"reloaded bundle scores {differ} accounts differently")
    return spark.read.parquet(f"{path}/scaler").select("position", "feature", "mean", "std")


REPORT_SCHEMA = (
    "struct<train_rows: bigint, test_rows: bigint, scale_pos_weight: double, test_auc: double, "
    "test_accuracy: double, test_precision: double, test_recall: double, test_f1: double, "
    "cv_auc_mean: double, cv_auc_std: double, model_type: string, model_version: string, trained_at: string, "
    "features: array<string>, importances: array<struct<feature: string, importance: double>>, "
    "top_features: array<struct<feature: string, importance: double>>>"
)


def read_report(spark: SparkSession, bundle_path: str) -> DataFrame:
    """The training report saved with a bundle, as one typed row."""
    text = spark.read.text(f"{bundle_path}/report")
    return text.select(F.from_json("value", REPORT_SCHEMA).alias("r")).select("r.*")


def run_training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of the bundle trained on these tables."""
    ensure_bundle(spark, tables_dir)
    return read_report(spark, bundle_path_for(spark, tables_dir))


def run_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised split-gain importance of every feature, largest first."""
    ensure_bundle(spark, tables_dir)
    rep = read_report(spark, bundle_path_for(spark, tables_dir))
    return rep.select(F.posexplode("importances").alias("rank0", "i")).select(
        (F.col("rank0") + 1).cast("int").alias("rank"), "i.feature", "i.importance"
    )


def run_train_classifier(spark: SparkSession, tables_dir: str, settings: dict | None = None) -> DataFrame:
    """The classifier of these tables (fitted on first use): split sizes and held-out scores."""
    ensure_bundle(spark, tables_dir, settings)
    rep = read_report(spark, bundle_path_for(spark, tables_dir, settings))
    return rep.select(
        "train_rows", "test_rows", "scale_pos_weight", "test_auc", "test_accuracy", "test_precision",
        "test_recall", "test_f1", "cv_auc_mean", "cv_auc_std", "model_version",
        F.to_timestamp("trained_at").alias("trained_at"),
    )
