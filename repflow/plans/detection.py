"""Repetition detection, classifier training and evaluation jobs.

Each job runs the cleaning and window jobs once (both stored below the
checkpoint folder), then works from those stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.operators import detect as D
from repflow.operators import model as M
from repflow.operators import reports as R
from repflow.plans.sensor import prepare_samples_stored, window_features_stored
from repflow.session import workspace_path
from repflow.sources.stages import write_stage

LABEL = "label_pushup"
PRED = "pred_label"


def _stages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Prepared samples and windows, stored as Parquet for this job's reuse."""
    prepared = prepare_samples_stored(spark, data_dir, csv=False)
    windows = window_features_stored(spark, data_dir, prepared, csv=False)
    return prepared, windows


def _write_and_reload(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = write_stage(df, workspace_path(spark, name) + f"/{name}.parquet", "parquet")
    write_stage(spark.read.parquet(path), path[: -len(".parquet")] + ".csv", "csv")
    return spark.read.parquet(path)


# -- merged runs and the peak detector, with labels standing in for predictions --

def rep_runs_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    _, windows = _stages(spark, data_dir)
    return _write_and_reload(spark, D.merge_runs(windows, label_col=LABEL), "rep_runs")


def mark_active_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, windows = _stages(spark, data_dir)
    base = prepared.select("session_id", "segment_id", "t_s", "tof_mm")
    return D.mark_active(base, windows, LABEL)


def estimate_sample_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, _ = _stages(spark, data_dir)
    return D.estimate_rate(prepared)


def _smoothed(prepared: DataFrame) -> DataFrame:
    base = prepared.select("session_id", "segment_id", "t_s", "tof_mm")
    return D.smooth(base, D.estimate_rate(base))


def smooth_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, _ = _stages(spark, data_dir)
    return _smoothed(prepared).select("session_id", "segment_id", "t_s", "tof_mm", "tof_smooth")


def _candidates(prepared: DataFrame, windows: DataFrame, label_col: str) -> DataFrame:
    base = prepared.select("session_id", "segment_id", "t_s", "tof_mm")
    marked = D.mark_active(base, windows, label_col)
    return D.find_minima(D.smooth(marked, D.estimate_rate(base)))


def find_distance_minima(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, windows = _stages(spark, data_dir)
    return _candidates(prepared, windows, LABEL)


def enforce_min_rep_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, windows = _stages(spark, data_dir)
    return D.enforce_min_interval(_candidates(prepared, windows, LABEL))


def detect_peak_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, windows = _stages(spark, data_dir)
    return _write_and_reload(spark, D.detect_reps(prepared, windows, LABEL), "rep_events")


def rep_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, windows = _stages(spark, data_dir)
    runs = D.merge_runs(windows, label_col=LABEL)
    peaks = D.detect_reps(prepared, windows, LABEL)
    return _write_and_reload(spark, R.rep_counts(windows, runs, peaks), "rep_report")


# -- training and evaluation ------------------------------------------------------

def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    _, windows = _stages(spark, data_dir)
    return M.training_set(windows)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.standardize(training_set(spark, data_dir))


def balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.balance_weights(training_set(spark, data_dir))


def train_and_store(spark: SparkSession, windows: DataFrame, model_dir: str | None = None
                    ) -> tuple[DataFrame, str]:
    """Fit on all windows and store the model table; returns (stored model, path)."""
    model = M.fit_classifier(M.training_set(windows))
    path = M.save_model(model, (model_dir or workspace_path(spark, "model")) + "/model.parquet")
    return M.load_model(spark, path), path


def train_rep_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    _, windows = _stages(spark, data_dir)
    model, _ = train_and_store(spark, windows)
    return model


def _scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepared, windows = _stages(spark, data_dir)
    _, path = train_and_store(spark, windows)
    return prepared, M.score_windows(windows, M.load_model(spark, path))


def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = _scored(spark, data_dir)
    return scored.select("session_id", "segment_id", "window_start_s", LABEL, "pred_prob", PRED)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = _scored(spark, data_dir)
    return M.binary_metrics(scored).select(
        "session_id", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1")


def cross_validate_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.leave_one_session_out(training_set(spark, data_dir))


def average_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.average_metrics(cross_validate_by_session(spark, data_dir))


def rep_runs_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = _scored(spark, data_dir)
    return D.merge_runs(scored, label_col=PRED)


def peak_reps_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, scored = _scored(spark, data_dir)
    return D.detect_reps(prepared, scored.filter(F.col(PRED).isNotNull()), PRED)
