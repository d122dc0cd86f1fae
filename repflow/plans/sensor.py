"""Capture samples to prepared samples, windows and window reports.

Each function takes the folder of exported tables and returns a DataFrame.
The cleaning job stores its result (Parquet and CSV) below the session's
checkpoint folder and the later jobs read that stored table, so the cleaning
plan runs once per job instead of once per consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.operators import prepare as P
from repflow.operators.detect import merge_runs
from repflow.operators import reports as R
from repflow.operators import windows as W
from repflow.schemas import FEATURE_CHANNELS, PREPARED_COLUMNS
from repflow.session import workspace_path
from repflow.sources.captures import load_device_events, load_samples, read_capture_folder
from repflow.sources.stages import read_stage, write_stage

SAMPLE_HZ = 10.0
MAX_GAP_S = 1.0


# -- single steps ---------------------------------------------------------------

def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_samples(spark, data_dir)


def read_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_device_events(spark, data_dir)


def session_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.session_markers(load_device_events(spark, data_dir))


def coerce_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.coerce_samples(load_samples(spark, data_dir))


def trim_to_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.trim_to_recording(coerce_samples(spark, data_dir), session_markers(spark, data_dir))


def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dedupe_samples(trim_to_recording(spark, data_dir))


def add_time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.add_time_axis(dedupe_samples(spark, data_dir))


def split_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.split_segments(add_time_axis(spark, data_dir), MAX_GAP_S)


def resample_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.resample(split_segments(spark, data_dir), SAMPLE_HZ)


def add_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.add_magnitudes(resample_segments(spark, data_dir))


def add_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.add_deltas(add_magnitudes(spark, data_dir))


# -- whole cleaning job ---------------------------------------------------------

def prepare_plan(samples: DataFrame, events: DataFrame, sample_hz: float = SAMPLE_HZ,
                 max_gap_s: float | None = MAX_GAP_S) -> DataFrame:
    """Raw samples and events (with ``session_id``) to prepared samples, lazily."""
    markers = P.session_markers(events)
    out = (
        P.coerce_samples(samples)
        .transform(lambda d: P.trim_to_recording(d, markers))
        .transform(P.dedupe_samples)
        .transform(P.add_time_axis)
        .transform(lambda d: P.split_segments(d, max_gap_s))
        .transform(lambda d: P.resample(d, sample_hz))
        .transform(P.add_magnitudes)
        .transform(P.add_deltas)
    )
    return out.select(*PREPARED_COLUMNS)


def prepare_samples_stored(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           csv: bool = True) -> DataFrame:
    """Run the cleaning job, store the result as Parquet (and CSV unless ``csv``
    is False), and return the stored table for reuse."""
    return _store_prepared(spark, load_samples(spark, data_dir), load_device_events(spark, data_dir),
                           out_dir, csv)


def _store_prepared(spark: SparkSession, samples: DataFrame, events: DataFrame,
                    out_dir: str | None, csv: bool) -> DataFrame:
    out_dir = out_dir or workspace_path(spark, "prepared_samples")
    parquet_path = write_stage(prepare_plan(samples, events), f"{out_dir}/samples.parquet", "parquet")
    stored = read_stage(spark, parquet_path)
    if csv:
        write_stage(stored, f"{out_dir}/samples.csv", "csv")
    return stored


def prepare_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_samples_stored(spark, data_dir)


def prepare_capture_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job on a folder of capture files, as the logger leaves them.

    Returns the prepared samples, stored as Parquet and CSV.
    """
    return _store_prepared(spark, *read_capture_folder(spark, folder), out_dir, csv=True)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning drops of each recording and what it leaves for windows."""
    prepared = prepare_samples_stored(spark, data_dir, csv=False)
    windows = window_features_stored(spark, data_dir, prepared, csv=False)
    return R.cleaning_losses(load_samples(spark, data_dir), session_markers(spark, data_dir), prepared,
                             windows)


# -- windows --------------------------------------------------------------------

def resolve_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare_samples_stored(spark, data_dir)
    return W.resolve_baselines(prepared, session_markers(spark, data_dir))


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.assign_windows(prepare_samples_stored(spark, data_dir))


def window_features_stored(spark: SparkSession, data_dir: str, prepared: DataFrame | None = None,
                           out_dir: str | None = None, csv: bool = True) -> DataFrame:
    """Build the window feature table from the stored prepared samples and store it."""
    if prepared is None:
        prepared = prepare_samples_stored(spark, data_dir, csv=csv)
    windows = W.build_windows(prepared, session_markers(spark, data_dir))
    out_dir = out_dir or workspace_path(spark, "windows")
    path = write_stage(windows, f"{out_dir}/windows.parquet", "parquet")
    if csv:
        write_stage(spark.read.parquet(path), f"{out_dir}/windows.csv", "csv")
    return spark.read.parquet(path)


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare_samples_stored(spark, data_dir)
    return W.window_stats(W.assign_windows(prepared, keep=_channels(prepared)))


def label_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_window_features(spark, data_dir).select(
        "session_id", "segment_id", "window_start_s", "window_end_s", "baseline_mm",
        "baseline_source", "depth_mm", "label_pushup",
    )


def build_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_features_stored(spark, data_dir)


def _channels(prepared: DataFrame) -> list[str]:
    return [c for c in FEATURE_CHANNELS if c in prepared.columns]


# -- reports --------------------------------------------------------------------

def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.class_balance(build_window_features(spark, data_dir))


def class_balance_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.class_balance_by_session(build_window_features(spark, data_dir))


def example_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.example_windows(build_window_features(spark, data_dir), 3)


def store_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store prepared samples, windows and rep runs as Parquet and CSV, reload
    each from both layouts and report the row counts (they must agree)."""
    base = workspace_path(spark, "stages")
    prepared = prepare_samples_stored(spark, data_dir, f"{base}/prepared")
    windows = window_features_stored(spark, data_dir, prepared, f"{base}/windows")
    runs = merge_runs(windows.withColumn("pred_label", F.col("label_pushup")))
    write_stage(runs, f"{base}/reps/reps.parquet", "parquet")
    write_stage(runs, f"{base}/reps/reps.csv", "csv")
    rows = []
    for stage, folder, need in [("prepared_samples", f"{base}/prepared/samples", ("t_s",)),
                                ("windows", f"{base}/windows/windows", ("window_start_s",)),
                                ("rep_runs", f"{base}/reps/reps", ("start_s",))]:
        pq = read_stage(spark, f"{folder}.parquet", require=need)
        csv = read_stage(spark, f"{folder}.csv", schema=pq.schema, require=need)
        for fmt, df in [("parquet", pq), ("csv", csv)]:
            rows.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(stage).alias("stage"), F.lit(fmt).alias("format"), "rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
