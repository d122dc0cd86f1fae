"""Data-quality reports over the window table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_COLUMNS = ["session_id", "segment_id", "window_start_s", "window_end_s", "baseline_mm",
               "baseline_source", "depth_mm", "label_pushup"]


def class_balance(windows: DataFrame) -> DataFrame:
    """Windows per label value (a missing label is its own value) and its share.

    The per-label counts are at most three rows, so the total is taken over
    that tiny grouped table rather than the windows.
    """
    counts = windows.groupBy("label_pushup").agg(F.count(F.lit(1)).alias("n_windows"))
    total = F.sum("n_windows").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        F.col("label_pushup").cast("int"),
        "n_windows",
        (F.lit(100.0) * F.col("n_windows") / total).alias("percent"),
    ).orderBy(F.col("n_windows").desc(), F.col("label_pushup").asc_nulls_last())


def class_balance_by_session(windows: DataFrame) -> DataFrame:
    """Per recording: windows per label and the share within the recording."""
    counts = (
        windows.filter(F.col("label_pushup").isNotNull())
        .groupBy("session_id", "label_pushup")
        .agg(F.count(F.lit(1)).alias("n_windows"))
    )
    total = F.sum("n_windows").over(Window.partitionBy("session_id"))
    return counts.select(
        "session_id",
        F.col("label_pushup").cast("int"),
        "n_windows",
        (F.lit(100.0) * F.col("n_windows") / total).alias("percent"),
    ).orderBy("session_id", "label_pushup")


def example_windows(windows: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` deepest positive and ``n`` shallowest negative windows.

    Ties (common, since windows overlap) break on session, segment and start.
    Each side is a distributed top-k (``TakeOrderedAndProject``).
    """
    ties = [F.col("session_id").asc(), F.col("segment_id").asc(), F.col("window_start_s").asc()]
    pos = (
        windows.filter(F.col("label_pushup") == 1)
        .orderBy(F.col("depth_mm").desc_nulls_last(), *ties)
        .limit(n)
        .withColumn("example", F.lit("positive"))
    )
    neg = (
        windows.filter(F.col("label_pushup") == 0)
        .orderBy(F.col("depth_mm").asc_nulls_last(), *ties)
        .limit(n)
        .withColumn("example", F.lit("negative"))
    )
    rank_pos = Window.partitionBy("example").orderBy(F.col("depth_mm").desc_nulls_last(), *ties)
    rank_neg = Window.partitionBy("example").orderBy(F.col("depth_mm").asc_nulls_last(), *ties)
    pos = pos.withColumn("position", F.row_number().over(rank_pos))
    neg = neg.withColumn("position", F.row_number().over(rank_neg))
    return pos.unionByName(neg).select(
        "example", F.col("position").cast("int"), *KEY_COLUMNS
    ).orderBy(F.col("example").desc(), "position")


def rep_counts(windows: DataFrame, runs: DataFrame, peaks: DataFrame) -> DataFrame:
    """Reps per segment from both detectors; 0 for segments with windows but no reps."""
    segments = windows.select("session_id", "segment_id").distinct()
    merged = runs.groupBy("session_id", "segment_id").agg(F.count(F.lit(1)).alias("merged_runs"))
    peak = peaks.groupBy("session_id", "segment_id").agg(F.count(F.lit(1)).alias("peak_reps"))
    return (
        segments.join(merged, ["session_id", "segment_id"], "left")
        .join(peak, ["session_id", "segment_id"], "left")
        .select(
            "session_id",
            "segment_id",
            F.coalesce("merged_runs", F.lit(0)).cast("bigint").alias("merged_runs"),
            F.coalesce("peak_reps", F.lit(0)).cast("bigint").alias("peak_reps"),
        )
    )


def cleaning_losses(samples: DataFrame, markers: DataFrame, prepared: DataFrame, windows: DataFrame
                    ) -> DataFrame:
    """Per recording, how many samples each cleaning step drops, and what the later steps make.

    A sample is counted for the first step that drops it, so one pass over the samples
    counts all steps and the counts add up to ``samples_read``. Recordings known from
    their events only have zeros.
    """
    no_time = F.col("device_ts_s").isNull() | F.isnan("device_ts_s")
    early = F.col("recording_start").isNotNull() & ~F.coalesce(
        F.col("host_ts") >= F.col("recording_start"), F.lit(False))
    step = F.when(no_time, "time").when(early, "start").otherwise("kept")
    # Samples of one device time are counted first, in each task, and are one sample later.
    times = samples.join(markers, "session_id", "left").groupBy(
        "session_id", step.alias("step"), F.when(step == "kept", F.col("device_ts_s")).alias("at")).agg(
        F.count("*").alias("n"))

    def total(name: str, value: Column) -> Column:
        return F.sum(F.when(F.col("step") == name, value).otherwise(0))

    lost = times.groupBy("session_id").agg(
        F.sum("n").alias("samples_read"), total("time", F.col("n")).alias("no_device_time"),
        total("start", F.col("n")).alias("before_start"),
        total("kept", F.col("n") - 1).alias("repeated_time"), total("kept", F.lit(1)).alias("samples_kept"))
    made = prepared.groupBy("session_id", "segment_id").agg(F.count("*").alias("n")).groupBy(
        "session_id").agg(F.count("*").alias("n_segments"), F.sum("n").alias("prepared_rows"))
    held = windows.groupBy("session_id").agg(F.count("*").alias("n_windows"))
    # ``markers`` has a row for each recording with events.
    logged = markers.select("session_id", F.lit(True).alias("has_events"),
                            F.col("baseline_locked_mm").isNotNull().alias("baseline_locked"))
    counts = ["samples_read", "no_device_time", "before_start", "repeated_time", "samples_kept",
              "n_segments", "prepared_rows", "n_windows"]
    return (lost.join(logged, "session_id", "full").join(made, "session_id", "left")
            .join(held, "session_id", "left").select(
                "session_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts),
                *(F.coalesce(c, F.lit(False)).alias(c) for c in ("has_events", "baseline_locked"))))
