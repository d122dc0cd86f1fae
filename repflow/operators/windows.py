"""Sliding-window features and labels over prepared samples.

Windows are half-open, ``window_s`` long, ``step_s`` apart and anchored at
each segment's first sample; only windows that end at or before the
segment's last sample exist. Each sample expands to the few windows that
contain it (at most ``ceil(window_s / step_s)``), and one grouped aggregation
computes all features, so the cost is linear in the samples. Grouping keys all
start with ``session_id``, so a table already partitioned by recording is not
shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from repflow.functions.timecols import to_micros
from repflow.schemas import FEATURE_CHANNELS, FEATURE_STATS, feature_names


def _segment() -> WindowSpec:
    return Window.partitionBy("session_id", "segment_id")



def resolve_baselines(samples: DataFrame, markers: DataFrame) -> DataFrame:
    """Reference distance per segment: the session's locked baseline, else the
    segment's exact 90th percentile of ``tof_mm`` (linear interpolation)."""
    p90 = samples.groupBy("session_id", "segment_id").agg(
        F.percentile(F.col("tof_mm"), F.lit(0.9)).alias("_p90")
    )
    locks = markers.select("session_id", "baseline_locked_mm")
    joined = p90.join(locks, "session_id", "left")
    locked = F.col("baseline_locked_mm").isNotNull()
    return joined.select(
        "session_id",
        "segment_id",
        F.when(locked, F.col("baseline_locked_mm")).otherwise(F.col("_p90")).alias("baseline_mm"),
        F.when(locked, F.lit("baseline_locked")).otherwise(F.lit("p90")).alias("baseline_source"),
    )


def assign_windows(samples: DataFrame, window_s: float = 2.0, step_s: float = 0.5,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per (sample, window containing it), with the window's bounds.

    With ``u`` the sample's offset from the segment start, the windows holding
    it are ``max(0, floor((u - W) / S) + 1)`` to ``min(floor(u / S), K)``, where
    ``K`` is the last window that fits in the segment. All in microseconds.
    """
    w_us, s_us = int(round(window_s * 1e6)), int(round(step_s * 1e6))
    keep = keep if keep is not None else []
    t_us = to_micros(F.col("t_s"))
    base = samples.select(
        "session_id", "segment_id", "t_s", *keep,
        t_us.alias("_t_us"),
        F.min(t_us).over(_segment()).alias("_t0_us"),
        F.max(t_us).over(_segment()).alias("_t1_us"),
    )
    u = F.col("_t_us") - F.col("_t0_us")
    span = F.col("_t1_us") - F.col("_t0_us")
    last_k = F.when(span >= w_us, F.floor((span - w_us) / F.lit(s_us)))
    k_lo = F.greatest(F.lit(0).cast("bigint"), F.floor((u - w_us) / F.lit(s_us)) + 1)
    # least() skips NULLs, so a segment too short for any window must stay NULL explicitly.
    k_hi = F.when(last_k.isNotNull(), F.least(F.floor(u / F.lit(s_us)), last_k))
    ranged = base.withColumn("_k_lo", k_lo.cast("bigint")).withColumn("_k_hi", k_hi.cast("bigint"))
    # sequence(a, b) counts down when b < a, so empty ranges are dropped first.
    ranged = ranged.filter(F.col("_k_hi").isNotNull() & (F.col("_k_hi") >= F.col("_k_lo")))
    out = ranged.withColumn("_k", F.explode(F.sequence("_k_lo", "_k_hi")))
    start_us = F.col("_t0_us") + F.col("_k") * F.lit(s_us)
    return out.select(
        "session_id",
        "segment_id",
        (start_us / F.lit(1e6)).alias("window_start_s"),
        ((start_us + F.lit(w_us)) / F.lit(1e6)).alias("window_end_s"),
        "t_s",
        *keep,
    )


def window_stats(assigned: DataFrame, min_samples: int = 10) -> DataFrame:
    """Mean, population std, min, max and range of each feature channel per
    window; missing values are skipped, absent channels left out, and windows
    with fewer than ``min_samples`` rows dropped."""
    present = [c for c in FEATURE_CHANNELS if c in assigned.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in present:
        aggs += [
            F.avg(c).alias(f"{c}_mean"),
            F.stddev_pop(c).alias(f"{c}_std"),
            F.min(c).alias(f"{c}_min"),
            F.max(c).alias(f"{c}_max"),
        ]
    grouped = assigned.groupBy("session_id", "segment_id", "window_start_s", "window_end_s").agg(
        *aggs
    ).filter(F.col("_rows") >= min_samples)
    feats = []
    for c in present:
        for s in FEATURE_STATS:
            if s == "range":
                feats.append((F.col(f"{c}_max") - F.col(f"{c}_min")).alias(f"{c}_range"))
            else:
                feats.append(F.col(f"{c}_{s}"))
    return grouped.select("session_id", "segment_id", "window_start_s", "window_end_s", *feats)


def label_windows(stats: DataFrame, baselines: DataFrame,
                  label_threshold_mm: float = 80.0) -> DataFrame:
    """Depth below the segment baseline and the push-up label (depth >= threshold)."""
    joined = stats.join(baselines, ["session_id", "segment_id"], "inner")
    depth = F.col("baseline_mm") - F.col("tof_mm_min")
    feats = [c for c in feature_names() if c in stats.columns]
    return joined.select(
        "session_id",
        "segment_id",
        "window_start_s",
        "window_end_s",
        "baseline_mm",
        "baseline_source",
        depth.alias("depth_mm"),
        F.when(depth >= F.lit(float(label_threshold_mm)), 1).otherwise(0).cast("int").alias(
            "label_pushup"
        ),
        *feats,
    )


def build_windows(samples: DataFrame, markers: DataFrame, window_s: float = 2.0,
                  step_s: float = 0.5, min_samples: int = 10,
                  label_threshold_mm: float = 80.0) -> DataFrame:
    """The feature table: 8 key and label columns plus 60 features per window."""
    channels = [c for c in FEATURE_CHANNELS if c in samples.columns]
    assigned = assign_windows(samples, window_s, step_s, keep=[c for c in channels if c != "t_s"])
    stats = window_stats(assigned, min_samples)
    baselines = resolve_baselines(samples, markers)
    return label_windows(stats, baselines, label_threshold_mm)
