"""Repetition detection: merged runs of positive windows, and a peak detector.

Both detectors work inside one segment at a time, so every window and group
below is keyed by ``(session_id, segment_id)``; no plan step needs a global
order. Times are compared in whole microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from repflow.functions.timecols import to_micros

SEG_KEY = ["session_id", "segment_id"]

def _segment() -> WindowSpec:
    return Window.partitionBy("session_id", "segment_id")



def _merge_intervals(windows: DataFrame, gap_us: int) -> DataFrame:
    """Gaps and islands: a window joins the current run while its start is at
    most ``gap_us`` after the largest end seen so far in the segment."""
    w = _segment().orderBy("_s_us", "_e_us")
    prev_end = F.max("_e_us").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_end.isNull() | (F.col("_s_us") > prev_end + F.lit(gap_us)), 1).otherwise(0)
    return (
        windows.withColumn("_s_us", to_micros(F.col("window_start_s")))
        .withColumn("_e_us", to_micros(F.col("window_end_s")))
        .withColumn("_open", opens)
        .withColumn("_run", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )


def merge_runs(scored: DataFrame, merge_gap_s: float = 0.6, min_run_s: float = 0.4,
               label_col: str = "pred_label") -> DataFrame:
    """Merge positive windows into runs; keep runs of at least ``min_run_s``,
    then number them from 0 per segment by start."""
    has_depth = "depth_mm" in scored.columns
    positives = scored.filter(F.col(label_col) == 1).select(
        *SEG_KEY, "window_start_s", "window_end_s",
        (F.col("depth_mm") if has_depth else F.lit(None).cast("double")).alias("depth_mm"),
    )
    runs = _merge_intervals(positives, int(round(merge_gap_s * 1e6))).groupBy(
        *SEG_KEY, "_run"
    ).agg(
        F.min("window_start_s").alias("start_s"),
        F.max("window_end_s").alias("end_s"),
        F.min("_s_us").alias("_s_us"),
        F.max("_e_us").alias("_e_us"),
        (F.max("depth_mm") if has_depth else F.lit(0.0)).alias("peak_depth_mm"),
        F.count(F.lit(1)).alias("num_windows"),
    )
    kept = runs.filter(F.col("_e_us") - F.col("_s_us") >= F.lit(int(round(min_run_s * 1e6))))
    index = F.row_number().over(_segment().orderBy("start_s")) - 1
    return kept.select(
        *SEG_KEY,
        index.cast("int").alias("rep_index"),
        "start_s",
        "end_s",
        (F.col("end_s") - F.col("start_s")).alias("duration_s"),
        "peak_depth_mm",
        F.col("num_windows").cast("bigint"),
    )


def active_intervals(scored: DataFrame, label_col: str = "pred_label") -> DataFrame:
    """Disjoint half-open intervals covered by positive windows, per segment."""
    positives = scored.filter(F.col(label_col) == 1).select(*SEG_KEY, "window_start_s",
                                                            "window_end_s")
    return _merge_intervals(positives, 0).groupBy(*SEG_KEY, "_run").agg(
        F.min("_s_us").alias("_start_us"), F.max("_e_us").alias("_end_us")
    ).drop("_run")


def mark_active(samples: DataFrame, scored: DataFrame, label_col: str = "pred_label") -> DataFrame:
    """Flag (never filter) samples inside a positive window of their segment.

    Positive windows are first coalesced into disjoint intervals, so the
    range join matches each sample at most once and stays a per-segment
    equi-join plus a bound check.
    """
    iv = active_intervals(scored, label_col).withColumnRenamed(
        "session_id", "_sid").withColumnRenamed("segment_id", "_seg")
    t_us = to_micros(F.col("t_s"))
    cond = (
        (F.col("session_id") == F.col("_sid")) & (F.col("segment_id") == F.col("_seg"))
        & (F.col("_start_us") <= t_us) & (t_us < F.col("_end_us"))
    )
    joined = samples.join(iv, cond, "left")
    return joined.withColumn("active", F.col("_start_us").isNotNull()).drop(
        "_sid", "_seg", "_start_us", "_end_us"
    )


def estimate_rate(samples: DataFrame, smooth_window_s: float = 0.3) -> DataFrame:
    """Per segment: ``hz = 1 / median positive time step`` (10 Hz when there is
    none) and the odd smoothing width ``max(3, round_half_even(s * hz))``."""
    t_us = to_micros(F.col("t_s"))
    steps = samples.select(
        *SEG_KEY, (t_us - F.lag(t_us).over(_segment().orderBy("t_s"))).alias("_dt_us")
    )
    med = F.percentile(F.when(F.col("_dt_us") > 0, F.col("_dt_us")), F.lit(0.5))
    rates = steps.groupBy(*SEG_KEY).agg(med.alias("_med_us"))
    hz = F.coalesce(F.lit(1e6) / F.col("_med_us"), F.lit(10.0))
    width = F.greatest(F.lit(3), F.bround(F.lit(float(smooth_window_s)) * hz).cast("int"))
    return rates.select(
        *SEG_KEY,
        hz.alias("hz"),
        F.when(width % 2 == 0, width + 1).otherwise(width).cast("int").alias("smooth_rows"),
    )


def smooth(samples: DataFrame, rates: DataFrame, value_col: str = "tof_mm",
           out_col: str = "tof_smooth") -> DataFrame:
    """Centred moving mean over each segment's ``smooth_rows`` rows (fewer at
    the edges); missing values are skipped, all-missing gives NULL.

    Frame bounds must be constants, so one frame per distinct width is
    planned and each row picks its own. The distinct widths are a handful of
    small integers read from the (one row per segment) rate table.
    """
    widths = sorted({int(r[0]) for r in rates.select("smooth_rows").distinct().collect()})
    data = samples.join(rates.select(*SEG_KEY, "smooth_rows"), SEG_KEY, "left")
    order = _segment().orderBy("t_s")
    value = None
    for w in widths:
        h = (w - 1) // 2
        avg = F.avg(value_col).over(order.rowsBetween(-h, h))
        value = F.when(F.col("smooth_rows") == w, avg) if value is None else value.when(
            F.col("smooth_rows") == w, avg)
    if value is None:
        value = F.lit(None).cast("double")
    return data.withColumn(out_col, value).drop("smooth_rows")


def find_minima(marked: DataFrame, min_depth_mm: float = 80.0) -> DataFrame:
    """Active local minima of the smoothed signal at least ``min_depth_mm``
    below the segment's p90 of the raw distance.

    Smoothed values are compared rounded to 9 decimals, so both ends of a
    flat valley qualify; the first and last rows of a segment never do.
    """
    order = _segment().orderBy("t_s")
    r = F.round(F.col("tof_smooth"), 9)
    prev, nxt = F.lag(r).over(order), F.lead(r).over(order)
    base = marked.select(
        *SEG_KEY, "t_s", "tof_smooth", "active",
        r.alias("_r"), prev.alias("_prev"), nxt.alias("_next"),
        F.percentile(F.col("tof_mm"), F.lit(0.9)).over(_segment()).alias("baseline_mm"),
    )
    depth = F.col("baseline_mm") - F.col("tof_smooth")
    is_min = (
        F.col("active") & F.col("_r").isNotNull() & F.col("_prev").isNotNull()
        & F.col("_next").isNotNull() & (F.col("_r") <= F.col("_prev"))
        & (F.col("_r") <= F.col("_next"))
        & ~((F.col("_r") == F.col("_prev")) & (F.col("_r") == F.col("_next")))
        & (depth >= F.lit(float(min_depth_mm)))
    )
    return base.filter(is_min).select(*SEG_KEY, "t_s", "tof_smooth", depth.alias("depth_mm"),
                                      "baseline_mm")


def enforce_min_interval(candidates: DataFrame, min_interval_s: float = 0.6) -> DataFrame:
    """Greedy spacing: keep a candidate when it is at least ``min_interval_s``
    after the last *kept* one in its segment, then number the kept ones.

    The rule looks back at accepted rows, so a ``lag`` filter is wrong; the
    segment's candidates are folded in time order with ``aggregate``.
    Candidates are few per segment (at most one per local minimum).
    """
    gap = int(round(min_interval_s * 1e6))
    item = F.struct(
        to_micros(F.col("t_s")).alias("t_us"), "t_s", "tof_smooth", "depth_mm", "baseline_mm"
    )
    grouped = candidates.groupBy(*SEG_KEY).agg(F.sort_array(F.collect_list(item)).alias("_c"))
    empty = F.filter(F.col("_c"), lambda x: F.lit(False))
    start = F.struct(F.lit(None).cast("bigint").alias("last"), empty.alias("kept"))

    def step(acc, x):
        take = acc["last"].isNull() | (x["t_us"] - acc["last"] >= F.lit(gap))
        return F.when(take, F.struct(x["t_us"].alias("last"),
                                     F.array_append(acc["kept"], x).alias("kept"))).otherwise(acc)

    kept = grouped.select(*SEG_KEY, F.aggregate("_c", start, step)["kept"].alias("_k"))
    return kept.select(*SEG_KEY, F.posexplode("_k").alias("rep_index", "_x")).select(
        *SEG_KEY,
        F.col("rep_index").cast("int"),
        F.col("_x.t_s").alias("t_s"),
        F.col("_x.tof_smooth").alias("tof_smooth"),
        F.col("_x.depth_mm").alias("depth_mm"),
        F.col("_x.baseline_mm").alias("baseline_mm"),
    )


def detect_reps(samples: DataFrame, scored: DataFrame, label_col: str = "pred_label",
                min_depth_mm: float = 80.0, min_interval_s: float = 0.6,
                smooth_window_s: float = 0.3) -> DataFrame:
    """Peak detector: activity flags, smoothing, minima and spacing, one row per rep."""
    base = samples.select(*SEG_KEY, "t_s", "tof_mm")
    marked = mark_active(base, scored, label_col)
    rates = estimate_rate(base, smooth_window_s)
    smoothed = smooth(marked, rates)
    reps = enforce_min_interval(find_minima(smoothed, min_depth_mm), min_interval_s)
    return reps.select(*SEG_KEY, "rep_index", "t_s", F.col("tof_smooth").alias("tof_mm"),
                       "depth_mm", "baseline_mm")
