"""Window classifier: training set, scaling, class weights, fit, scoring, metrics.

The classifier is an L2-regularised logistic regression with balanced class
weights on z-scored features (population standard deviation, 1 for constant
features). It minimises ``0.5 |w|^2 + sum_i weight_i * logloss_i``; each step of
the fit is one distributed pass over the rows.

A fitted model is a small table: one row per feature (position, mean, scale,
coefficient) plus the intercept. Scoring turns that table into one column
expression, so it runs inside whole-stage codegen with no Python.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repflow.operators import newton
from repflow.schemas import FEATURE_SUFFIXES

KEY = ["session_id", "segment_id", "window_start_s"]
INTERCEPT = "(intercept)"
MODEL_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("coefficient", T.DoubleType()),
])
SKIP_NOTE = "Skipped (single class in train or test)"


def feature_columns(windows: DataFrame) -> list[str]:
    """Columns named ``*_mean``, ``*_std``, ``*_min``, ``*_max`` or ``*_range``, sorted."""
    return sorted(c for c in windows.columns if c.endswith(FEATURE_SUFFIXES))


def training_set(windows: DataFrame, label_col: str = "label_pushup") -> DataFrame:
    """Complete windows with their features as an array in sorted-name order."""
    if label_col not in windows.columns:
        raise ValueError(f"window table has no {label_col!r} column")
    feats = feature_columns(windows)
    if not feats:
        raise ValueError("window table has no feature columns")
    complete = F.col(label_col).isNotNull()
    for c in feats:
        complete = complete & F.col(c).isNotNull()
    return windows.filter(complete).select(
        *KEY,
        F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
        F.col(label_col).cast("int").alias("label_pushup"),
    ).withMetadata("features", {"names": feats})


def training_feature_names(train: DataFrame) -> list[str]:
    return list(train.schema["features"].metadata.get("names", []))


def scaler_stats(train: DataFrame) -> tuple[list[float], list[float], int]:
    """Per-feature mean and population std over the training rows (std 0 -> 1).

    One vector aggregation (MLlib's ``Summarizer``); its unbiased variance is
    turned into the population variance. The result is the fitted scaler (two
    numbers per feature), which is small by construction.
    """
    summary = train.select(
        Summarizer.metrics("mean", "variance", "count").summary(
            array_to_vector(F.col("features"))).alias("s")
    ).first()
    if summary is None or summary["s"] is None or summary["s"]["count"] == 0:
        raise ValueError("training set is empty")
    n = int(summary["s"]["count"])
    means = [float(v) for v in summary["s"]["mean"].toArray()]
    var = [float(v) * (n - 1) / n for v in summary["s"]["variance"].toArray()]
    scales = [math.sqrt(v) if v > 0 else 1.0 for v in var]
    return means, scales, len(means)


def _zscore(features: Column, means: list[float], scales: list[float]) -> Column:
    m = F.array(*[F.lit(v) for v in means])
    s = F.array(*[F.lit(v) for v in scales])
    return F.transform(features, lambda x, i: (x - F.get(m, i)) / F.get(s, i))


def standardize(train: DataFrame, means: list[float] | None = None,
                scales: list[float] | None = None) -> DataFrame:
    """``z = (x - mean) / sd`` per feature, with statistics from ``train`` unless given."""
    if means is None or scales is None:
        means, scales, _ = scaler_stats(train)
    return train.select(*KEY, _zscore(F.col("features"), means, scales).alias("z"))


def class_counts(train: DataFrame) -> dict[int, int]:
    """Rows per label (at most two rows come back)."""
    return {int(r[0]): int(r[1]) for r in train.groupBy("label_pushup").count().collect()}


def weight_column(counts: dict[int, int]) -> Column:
    n = sum(counts.values())
    expr = None
    for label, n_c in counts.items():
        w = F.lit(n / (2.0 * n_c))
        expr = F.when(F.col("label_pushup") == label, w) if expr is None else expr.when(
            F.col("label_pushup") == label, w)
    return expr


def balance_weights(train: DataFrame) -> DataFrame:
    """``weight = n / (2 * n_class)`` so both classes carry equal total weight."""
    counts = class_counts(train)
    return train.select(*KEY, "label_pushup", weight_column(counts).alias("weight"))


def fit_classifier(train: DataFrame, max_iter: int = 300, tol: float = 1e-8) -> DataFrame:
    """Fit the balanced, L2-regularised logistic regression; returns the model table."""
    spark = train.sparkSession
    counts = class_counts(train)
    if len(counts) < 2:
        raise ValueError("training set holds a single class")
    means, scales, k = scaler_stats(train)
    names = training_feature_names(train) or [f"f{j}" for j in range(k)]
    blocks = newton.pack_rows(train, means, scales, sum(counts.values()))
    theta = newton.fit(blocks, np.array([counts[0], counts[1]], float), k, max_iter, tol)[0].tolist()
    blocks.unpersist()
    rows = [(names[j], j, means[j], scales[j], theta[j + 1]) for j in range(k)]
    rows.append((INTERCEPT, -1, 0.0, 1.0, theta[0]))
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def save_model(model: DataFrame, path: str) -> str:
    model.coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def _model_terms(model: DataFrame) -> tuple[float, list[tuple[str, float, float, float]]]:
    rows = sorted(model.collect(), key=lambda r: r["position"])
    intercept = [r for r in rows if r["term"] == INTERCEPT]
    terms = [(r["term"], r["mean"], r["scale"], r["coefficient"]) for r in rows
             if r["term"] != INTERCEPT]
    return (intercept[0]["coefficient"] if intercept else 0.0), terms


def probability(model: DataFrame) -> tuple[Column, list[str]]:
    """The model as one column expression over the named feature columns."""
    b, terms = _model_terms(model)
    logit = F.lit(b)
    for name, mean, scale, coef in terms:
        logit = logit + F.lit(coef) * (F.col(name) - F.lit(mean)) / F.lit(scale)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit)), [t[0] for t in terms]


def score_windows(windows: DataFrame, model: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``pred_prob`` and ``pred_label = pred_prob >= threshold``.

    Windows with a missing feature get NULL for both. Fails when a feature
    the model was trained on is not a column of ``windows``.
    """
    prob, names = probability(model)
    missing = [c for c in names if c not in windows.columns]
    if missing:
        raise ValueError(f"window table lacks model features {missing}")
    p = F.col("pred_prob")
    return windows.withColumn("pred_prob", prob).withColumn(
        "pred_label", F.when(p >= threshold, 1).when(p < threshold, 0).cast("int")
    )


def binary_metrics(scored: DataFrame, by: str = "session_id", label_col: str = "label_pushup",
                   pred_col: str = "pred_label", total_key: str = "ALL") -> DataFrame:
    """Confusion counts and ratios per ``by`` value plus one overall row.

    One rollup aggregation. Denominators are floored at 1 (1e-9 for F1), so
    an undefined ratio is 0.
    """
    y, p = F.col(label_col), F.col(pred_col)
    rolled = scored.filter(p.isNotNull()).rollup(by).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y != 1)).alias("fp"),
        F.count_if((p != 1) & (y != 1)).alias("tn"),
        F.count_if((p != 1) & (y == 1)).alias("fn"),
        F.grouping(by).alias("_all"),
    )
    return _ratios(rolled.select(
        F.when(F.col("_all") == 1, F.lit(total_key)).otherwise(F.col(by)).alias(by),
        *[F.col(c).cast("bigint").alias(c) for c in ["tp", "fp", "tn", "fn"]],
    ))


def _ratios(counts: DataFrame) -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ["tp", "fp", "tn", "fn"])
    n = tp + fp + tn + fn
    prec = tp / F.greatest(tp + fp, F.lit(1))
    rec = tp / F.greatest(tp + fn, F.lit(1))
    return counts.select(
        "*",
        ((tp + tn) / F.greatest(n, F.lit(1))).alias("accuracy"),
        prec.alias("precision"),
        rec.alias("recall"),
        (F.lit(2.0) * prec * rec / F.greatest(prec + rec, F.lit(1e-9))).alias("f1"),
    )


def leave_one_session_out(train: DataFrame, max_iter: int = 300, parallelism: int | None = None,
                          fold_col: str = "session_id") -> DataFrame:
    """For each fold value (default: each recording), fit on the others and
    report metrics of the held-out rows (label 1 when probability > 0.5).

    A fold whose training or test side holds one class is skipped with NULL
    ratios, zero counts and a note. The input is cached once and the folds share
    the passes over it; the few folds that can't are fitted one by one.
    """
    spark = train.sparkSession
    if parallelism is None:
        parallelism = min(32, max(1, spark.sparkContext.defaultParallelism))
    data = train.withColumn("_fold", F.col(fold_col).cast("string")).cache()
    counts: dict[str, list[int]] = {}
    for r in data.groupBy("_fold", "label_pushup").count().collect():
        counts.setdefault(r["_fold"], [0, 0])[r["label_pushup"]] = r["count"]
    folds = sorted(counts)
    if len(folds) < 2:
        data.unpersist()
        raise ValueError("leave-one-out needs at least two sessions")
    totals = [sum(c[label] for c in counts.values()) for label in (0, 1)]
    fitted = [f for f in folds if all(0 < n < all_n for n, all_n in zip(counts[f], totals))]
    found = {}
    if fitted:
        means, scales, k = scaler_stats(data)
        blocks = newton.pack_rows(data, means, scales, sum(totals), "_fold")
        found = newton.leave_out_each(blocks, counts, fitted, k, max_iter)
        blocks.unpersist()

    def run(fold: str) -> tuple[int, int, int, int]:
        b, terms = _model_terms(fit_classifier(data.filter(F.col("_fold") != fold), max_iter))
        logit = F.lit(b)
        for j, (_, mean, scale, coef) in enumerate(terms):
            logit = logit + F.lit(coef) * (F.col("features")[j] - F.lit(mean)) / F.lit(scale)
        hit, y = logit > 0, F.col("label_pushup") == 1
        return tuple(data.filter(F.col("_fold") == fold).agg(
            *[F.count_if(c) for c in (hit & y, hit & ~y, ~hit & ~y, ~hit & y)]).first())

    alone = [f for f in fitted if f not in found]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        found.update(zip(alone, pool.map(run, alone)))
    data.unpersist()

    def metrics(fold: str) -> tuple:
        if fold not in found:
            return (fold, None, None, None, None, 0, 0, 0, 0, SKIP_NOTE)
        tp, fp, tn, fn = found[fold]
        prec = tp / max(tp + fp, 1)
        rec = tp / max(tp + fn, 1)
        f1 = 2 * prec * rec / max(prec + rec, 1e-9)
        return (fold, (tp + tn) / max(tp + fp + tn + fn, 1), prec, rec, f1, tp, fp, tn, fn, "")

    schema = T.StructType([
        T.StructField("session", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in ["accuracy", "precision", "recall", "f1"]],
        *[T.StructField(c, T.LongType()) for c in ["tp", "fp", "tn", "fn"]],
        T.StructField("note", T.StringType()),
    ])
    return spark.createDataFrame([metrics(f) for f in folds], schema)


def average_metrics(folds: DataFrame) -> DataFrame:
    """Plain mean of the four ratios over folds that were not skipped."""
    ok = F.col("note") == ""
    return folds.agg(
        F.count_if(ok).cast("bigint").alias("n_folds"),
        *[F.avg(F.when(ok, F.col(c))).alias(c) for c in ["accuracy", "precision", "recall", "f1"]],
    )
