"""The churn model: boosted-tree training, the saved bundle, and scoring.

Training jobs grow the trees of MLlib's ``GBTClassifier`` with ``boosting``; an
ensemble fitted by MLlib itself can be used as well. Either becomes a node table in log-odds (MLlib's probability is ``1 / (1 + exp(-2F))`` for
``F = sum(weight_t * tree_t)``, so a leaf's log-odds value is
``2 * weight_t * prediction``). Scoring, prediction and attributions all read
that node table, so a trained model and a hand-written one go through the
same code, and a reloaded bundle scores exactly like the one saved.

A bundle is a folder written with Spark (so it can live on any shared file
system): ``trees`` (node table), ``scaler`` (mean and population deviation
per feature, in order), ``meta`` (version, time, bias) and ``report``.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlens.functions import round_half_up, tier_of
from retainlens.operators.features import scoring_feature_columns
from retainlens.operators.trees import TreeEnsemble
from retainlens.schema import DRIVERS, FEATURES

# Model settings: 200 boosted trees of depth 5, learning rate 0.1, log loss.
GBT_SETTINGS = {"maxIter": 200, "maxDepth": 5, "stepSize": 0.1, "maxBins": 256, "seed": 42, "lossType": "logistic"}

NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, value double, cover double"
)


@dataclass
class Bundle:
    """A scoring model: feature order, scaler and tree ensemble."""

    features: list[str]
    means: list[float]
    stds: list[float]
    ensemble: TreeEnsemble
    model_version: str
    trained_at: dt.datetime

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return (x - np.asarray(self.means)) / np.asarray(self.stds)


def identity_scaler(n: int = len(FEATURES)) -> tuple[list[float], list[float]]:
    return [0.0] * n, [1.0] * n


# ----------------------------------------------------------------- training


def fit_gbt(train: DataFrame, weight_col: str | None, settings: dict | None = None):
    """Fit MLlib's boosted trees on the (already scaled) 19 feature columns."""
    params = {**GBT_SETTINGS, **(settings or {})}
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    gbt = GBTClassifier(featuresCol="features", labelCol="churned", **params)
    if weight_col:
        gbt = gbt.setWeightCol(weight_col)
    return gbt.fit(assembled)


def ensemble_from_mllib(model, spark: SparkSession, scratch: str) -> TreeEnsemble:
    """Read a fitted MLlib ensemble's nodes from its saved form.

    The node data is as large as the model (trees x nodes), never as the data.
    """
    path = f"{scratch}/mllib-{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.try_element_at(F.col("nodeData.impurityStats"), F.lit(1)).alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
    ).collect()
    weights = list(model.treeWeights)
    rows = []
    for r in nodes:
        leaf = r["left"] < 0
        rows.append(
            (
                int(r["treeID"]),
                int(r["id"]),
                -1 if leaf else int(r["feature"]),
                0.0 if leaf else float(r["threshold"]),
                int(r["left"]),
                int(r["right"]),
                2.0 * weights[int(r["treeID"])] * float(r["prediction"]) if leaf else 0.0,
                float(r["cover"]),
            )
        )
    return TreeEnsemble.from_rows(rows, len(FEATURES))


# ------------------------------------------------------------------- bundle


def save_bundle(spark: SparkSession, bundle: Bundle, path: str, report: dict | None = None) -> str:
    """Write model, scaler, feature list and report together under ``path``."""
    spark.createDataFrame(bundle.ensemble.node_rows(), NODE_SCHEMA).coalesce(1).write.parquet(f"{path}/trees")
    scaler = [(i + 1, f, float(m), float(s)) for i, (f, m, s) in enumerate(zip(bundle.features, bundle.means, bundle.stds))]
    spark.createDataFrame(scaler, "position int, feature string, mean double, std double").coalesce(1).write.parquet(
        f"{path}/scaler"
    )
    meta = [(bundle.model_version, bundle.trained_at, float(bundle.ensemble.bias))]
    spark.createDataFrame(meta, "model_version string, trained_at timestamp, bias double").coalesce(1).write.json(
        f"{path}/meta"
    )
    if report is not None:
        spark.createDataFrame([(json.dumps(report, default=str, sort_keys=True),)], "value string").coalesce(
            1
        ).write.text(f"{path}/report")
    spark.createDataFrame([("complete",)], "value string").coalesce(1).write.text(f"{path}/_complete")
    return path


def bundle_exists(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.text(f"{path}/_complete").count() == 1
    except Exception:
        return False


_LOADED: dict[str, Bundle] = {}


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Reload a bundle written by ``save_bundle``.

    A complete bundle never changes, so a loaded one is kept (a few at most)
    with its leaf tables, and later jobs in the same process skip rebuilding them.
    """
    if path in _LOADED:
        return _LOADED[path]
    bundle = _read_bundle(spark, path)
    if len(_LOADED) >= 4:
        _LOADED.pop(next(iter(_LOADED)))
    _LOADED[path] = bundle
    return bundle


def _read_bundle(spark: SparkSession, path: str) -> Bundle:
    nodes = [tuple(r) for r in spark.read.parquet(f"{path}/trees").collect()]
    scaler = sorted(spark.read.parquet(f"{path}/scaler").collect(), key=lambda r: r["position"])
    meta = spark.read.schema("model_version string, trained_at timestamp, bias double").json(f"{path}/meta").first()
    ens = TreeEnsemble.from_rows(nodes, len(scaler), bias=meta["bias"] or 0.0)
    return Bundle(
        [r["feature"] for r in scaler],
        [r["mean"] for r in scaler],
        [r["std"] for r in scaler],
        ens,
        meta["model_version"],
        meta["trained_at"],
    )


# ------------------------------------------------------------------ scoring

_OUTPUT_FIELDS = [
    T.StructField("probability", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("base_value", T.DoubleType()),
    T.StructField("attributions", T.ArrayType(T.DoubleType())),
]


def model_outputs(
    features: DataFrame, bundle: Bundle, attributions: bool = True, keep: list[str] | None = None
) -> DataFrame:
    """Margin, probability and (optionally) attributions per row, via Arrow batches.

    ``features`` holds the ``keep`` columns (default ``id``) and the 19 unscaled
    inputs. The model travels to the executors as a broadcast variable; it is
    bounded by the model's size, not the data's.
    """
    keep = keep or ["id"]
    spark = features.sparkSession
    # Only plain arrays are broadcast, so executors need no project code to read them.
    shipped = spark.sparkContext.broadcast(
        {
            "features": list(bundle.features),
            "means": np.asarray(bundle.means, dtype=np.float64),
            "stds": np.asarray(bundle.stds, dtype=np.float64),
            "trees": bundle.ensemble.to_arrays(),
            "tables": bundle.ensemble.leaf_tables() if attributions else None,
        }
    )
    schema = T.StructType([features.schema[c] for c in keep] + _OUTPUT_FIELDS)
    names = list(bundle.features)

    def run(batches):
        payload = shipped.value
        ens = TreeEnsemble.from_arrays(payload["trees"], payload["tables"])
        means, stds = payload["means"], payload["stds"]
        base = ens.expected_margin()
        for pdf in batches:
            x = (pdf[names].to_numpy(dtype=np.float64) - means) / stds
            margin = ens.margin(x)
            out = pdf[keep].copy()
            out["probability"] = 1.0 / (1.0 + np.exp(-margin))
            out["margin"] = margin
            out["base_value"] = np.full(len(pdf), base)
            out["attributions"] = list(ens.shap_values(x)) if attributions else None
            yield out

    return features.select(*keep, *bundle.features).mapInPandas(run, schema)


def predict(accounts: DataFrame, bundle: Bundle) -> DataFrame:
    """Positive-class probability and the class at 0.5 for every account."""
    feats = accounts.select("id", *scoring_feature_columns(accounts))
    out = model_outputs(feats, bundle, attributions=False)
    return out.select("id", "probability", (F.col("probability") > 0.5).cast("int").alias("predicted"))


def shapley_attributions(accounts: DataFrame, bundle: Bundle) -> DataFrame:
    """Per-feature Shapley values in log-odds, the base value and the margin."""
    feats = accounts.select("id", *scoring_feature_columns(accounts))
    return model_outputs(feats, bundle, attributions=True).select("id", "attributions", "base_value", "margin")


def top_driver_column(attributions: F.Column, features: list[str], top_n: int = 3) -> F.Column:
    """The ``top_n`` largest attributions by absolute value, sign kept, 4 dp.

    On equal absolute values the later feature in the fixed order comes first.
    Pure array functions: no shuffle and no Python.
    """
    names = F.array(*[F.lit(f) for f in features])
    tagged = F.transform(
        attributions, lambda v, i: F.struct(F.get(names, i).alias("driver"), v.alias("impact"), i.alias("pos"))
    )

    def cmp(a, b):
        aa, bb = F.abs(a["impact"]), F.abs(b["impact"])
        return (
            F.when(aa > bb, F.lit(-1))
            .when(aa < bb, F.lit(1))
            .when(a["pos"] > b["pos"], F.lit(-1))
            .when(a["pos"] < b["pos"], F.lit(1))
            .otherwise(F.lit(0))
        )

    ordered = F.slice(F.array_sort(tagged, cmp), 1, top_n)
    return F.transform(
        ordered,
        lambda e: F.struct(e["driver"].alias("driver"), round_half_up(e["impact"], 4).cast("double").alias("impact")),
    ).cast(DRIVERS)


def top_drivers(accounts: DataFrame, bundle: Bundle, top_n: int = 3) -> DataFrame:
    """Each account's top churn drivers from its attributions."""
    att = shapley_attributions(accounts, bundle)
    return att.select("id", top_driver_column(F.col("attributions"), bundle.features, top_n).alias("drivers"))


def score_accounts(accounts: DataFrame, bundle: Bundle, scored_at, compute_drivers: bool = True) -> DataFrame:
    """Probability (4 dp), tier from the unrounded probability, top-3 drivers, time."""
    from retainlens.functions import ts_lit

    feats = accounts.select("id", *scoring_feature_columns(accounts))
    out = model_outputs(feats, bundle, attributions=compute_drivers)
    drivers = (
        top_driver_column(F.col("attributions"), bundle.features, 3)
        if compute_drivers
        else F.lit(None).cast(DRIVERS)
    )
    return out.select(
        "id",
        round_half_up(F.col("probability"), 4).cast("decimal(6,4)").alias("churn_probability"),
        tier_of(F.col("probability")).alias("risk_tier"),
        drivers.alias("churn_drivers"),
        ts_lit(scored_at).alias("last_scored_at"),
    )
