"""Resampled samples, windows and both label-driven detectors against their reference SQL."""

import os

import pytest

from compare import assert_same, data_root
from repflow.plans import detection, sensor, sensor_sql

JOBS = {
    "resample_segments": sensor.resample_segments,
    "add_magnitudes": sensor.add_magnitudes,
    "add_deltas": sensor.add_deltas,
    "prepare_samples": sensor.prepare_samples,
    "resolve_baselines": sensor.resolve_baselines,
    "assign_windows": sensor.assign_windows,
    "window_stats": sensor.window_stats,
    "label_windows": sensor.label_windows,
    "build_window_features": sensor.build_window_features,
    "class_balance": sensor.class_balance,
    "class_balance_by_session": sensor.class_balance_by_session,
    "example_windows": sensor.example_windows,
    "rep_runs_from_labels": detection.rep_runs_from_labels,
    "mark_active_samples": detection.mark_active_samples,
    "estimate_sample_rate": detection.estimate_sample_rate,
    "smooth_distance": detection.smooth_distance,
    "find_distance_minima": detection.find_distance_minima,
    "enforce_min_rep_interval": detection.enforce_min_rep_interval,
    "detect_peak_reps": detection.detect_peak_reps,
    "rep_count_report": detection.rep_count_report,
    "training_set": detection.training_set,
    "standardize_features": detection.standardize_features,
    "balance_weights": detection.balance_weights,
}
ON_ODD = ["prepare_samples", "build_window_features", "rep_runs_from_labels",
          "mark_active_samples", "estimate_sample_rate", "example_windows", "detect_peak_reps",
          "rep_count_report"]


@pytest.mark.parametrize("folder,name", [("sf0.01", n) for n in sorted(JOBS)]
                         + [("odd", n) for n in ON_ODD])
def test_matches_reference_sql(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    sql = getattr(sensor_sql, name.upper())
    assert assert_same(JOBS[name](spark, data_dir), data_dir, sql,
                       ordered=name == "example_windows") > 0
