"""Scoring new recordings with a classifier that an earlier run stored.

``train_on_old`` is the occasional run: it fits the classifier and stores it with its feature
order. ``count_reps`` is the daily one: it gets nothing of the training but the model's
folder, fits nothing, and fails if a stored feature isn't a column of the new windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.operators import detect as D
from repflow.operators import model as M
from repflow.operators.reports import rep_counts
from repflow.plans.detection import train_and_store
from repflow.plans.sensor import prepare_samples_stored, window_features_stored
from repflow.session import workspace_path
from repflow.sources.stages import write_stage

NEW_DAYS = 7
KEY = ["session_id", "segment_id"]


def new_recordings(prepared: DataFrame, windows: DataFrame, days: int = NEW_DAYS) -> DataFrame:
    """``session_id`` of the recordings that began less than ``days`` before the latest one.

    Recordings without windows don't count; those without any host time are old.
    """
    starts = prepared.groupBy("session_id").agg(F.min("host_ts").alias("start")).join(
        windows.select("session_id").distinct(), "session_id", "left_semi")
    latest = starts.agg(F.max("start").alias("latest"))  # one row
    return starts.join(F.broadcast(latest), F.col("start") > F.col("latest") - F.expr(
        f"interval {days} days")).select("session_id")


def train_on_old(spark: SparkSession, windows: DataFrame, new: DataFrame, model_dir: str) -> str:
    """Fit on the windows of all but the ``new`` recordings; returns the stored model's path."""
    return train_and_store(spark, windows.join(new, "session_id", "left_anti"), model_dir)[1]


def count_reps(spark: SparkSession, prepared: DataFrame, windows: DataFrame, model_path: str,
               out_dir: str) -> DataFrame:
    """Reps of each segment by both detectors, from the stored model's labels.

    Writes the single reps and the report below ``out_dir``, both as Parquet and CSV.
    """
    features = windows.drop("label_pushup")
    scored = M.score_windows(features, M.load_model(spark, model_path))
    scored = spark.read.parquet(write_stage(scored.select(
        *KEY, "window_start_s", "window_end_s", "depth_mm", "pred_prob", "pred_label"),
        f"{out_dir}/scores.parquet"))
    known = scored.where("pred_label is not null")
    events = spark.read.parquet(write_stage(
        D.detect_reps(prepared, known, "pred_label"), f"{out_dir}/rep_events.parquet"))
    positive = scored.groupBy(*KEY).agg(
        F.count("*").alias("n_windows"), F.count_if(F.col("pred_label") == 1).alias("n_positive"))
    report = positive.join(
        rep_counts(scored, D.merge_runs(scored, label_col="pred_label"), events), KEY)
    report = spark.read.parquet(write_stage(report, f"{out_dir}/rep_report.parquet"))
    write_stage(events, f"{out_dir}/rep_events.csv", "csv")
    write_stage(report, f"{out_dir}/rep_report.csv", "csv")
    return report


def score_new_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count push-ups in the last week's recordings with a classifier fitted on older ones."""
    prepared = prepare_samples_stored(spark, data_dir, csv=False)
    windows = window_features_stored(spark, data_dir, prepared, csv=False)
    new = new_recordings(prepared, windows).checkpoint()
    model_path = train_on_old(spark, windows, new, workspace_path(spark, "model"))
    return count_reps(spark, prepared.join(new, "session_id", "left_semi"),
                      windows.join(new, "session_id", "left_semi"), model_path,
                      workspace_path(spark, "scored"))
