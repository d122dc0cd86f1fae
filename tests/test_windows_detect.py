"""Window features and repetition detection on hand-built rows."""

import random

import pytest
from pyspark.sql import functions as F

from repflow.operators import detect as D
from repflow.operators import reports as R
from repflow.operators import windows as W


def grid(spark, end_s, session="s", segment=0, tof=None):
    n = int(round(end_s * 10)) + 1
    rows = [(session, segment, round(i / 10, 1), float(tof(i) if tof else 400.0)) for i in range(n)]
    return spark.createDataFrame(rows, "session_id string, segment_id bigint, t_s double, "
                                       "tof_mm double")


def test_window_needs_full_length(spark):
    assert W.assign_windows(grid(spark, 1.9)).count() == 0
    out = W.assign_windows(grid(spark, 2.0)).groupBy("window_start_s").count().collect()
    assert [(r.window_start_s, r["count"]) for r in out] == [(0.0, 20)]


def brute_windows(ts, window_s=2.0, step_s=0.5):
    t0, t1 = min(ts), max(ts)
    out = []
    k = 0
    while round((t0 + k * step_s + window_s) * 1e6) <= round(t1 * 1e6):
        start = t0 + k * step_s
        for t in ts:
            if round(start * 1e6) <= round(t * 1e6) < round((start + window_s) * 1e6):
                out.append((round(start, 6), round(t, 6)))
        k += 1
    return sorted(out)


def test_assign_windows_matches_brute_force(spark):
    rnd = random.Random(7)
    ts = sorted({round(rnd.uniform(0, 9), 1) for _ in range(60)})
    df = spark.createDataFrame([("s", 0, t) for t in ts], "session_id string, segment_id bigint, "
                                                          "t_s double")
    got = sorted((round(r.window_start_s, 6), round(r.t_s, 6))
                 for r in W.assign_windows(df).collect())
    assert got == brute_windows(ts)


def test_stats_are_population_and_skip_missing(spark):
    rows = [("s", 0, i / 10, float(i), None if i == 3 else 1.0) for i in range(21)]
    df = spark.createDataFrame(rows, "session_id string, segment_id bigint, t_s double, "
                                     "tof_mm double, ax double")
    stats = W.window_stats(W.assign_windows(df, keep=["tof_mm", "ax"])).collect()
    assert len(stats) == 1
    s = stats[0]
    vals = list(range(20))
    mean = sum(vals) / 20
    assert s.tof_mm_mean == pytest.approx(mean)
    assert s.tof_mm_std == pytest.approx((sum((v - mean) ** 2 for v in vals) / 20) ** 0.5)
    assert s.tof_mm_range == 19.0 and s.ax_std == 0.0


def test_labels_and_baseline_sources(spark):
    df = grid(spark, 3.0, tof=lambda i: 300.0 if i == 5 else 400.0)
    markers = spark.createDataFrame([("s", 390.0, None)],
                                    "session_id string, baseline_locked_mm double, "
                                    "recording_start timestamp_ntz")
    out = W.build_windows(df, markers).orderBy("window_start_s").collect()
    assert {r.baseline_source for r in out} == {"baseline_locked"}
    assert [r.label_pushup for r in out] == [1, 1, 0]
    assert out[0].depth_mm == pytest.approx(90.0)
    none = spark.createDataFrame([], "session_id string, baseline_locked_mm double, "
                                     "recording_start timestamp_ntz")
    p90 = W.build_windows(df, none).collect()
    assert {r.baseline_source for r in p90} == {"p90"} and p90[0].baseline_mm == 400.0


def windows_df(spark, spans, labels=None, depth=None):
    rows = [("s", 0, float(a), float(b), (labels[i] if labels else 1),
             (depth[i] if depth else 100.0))
            for i, (a, b) in enumerate(spans)]
    return spark.createDataFrame(rows, "session_id string, segment_id bigint, "
                                       "window_start_s double, window_end_s double, "
                                       "pred_label int, depth_mm double")


def test_merge_runs_example(spark):
    runs = D.merge_runs(windows_df(spark, [(0, 2), (2.5, 4.5), (5.5, 7.5)],
                                   depth=[90.0, 120.0, 80.0]))
    got = [(r.rep_index, r.start_s, r.end_s, r.peak_depth_mm, r.num_windows)
           for r in runs.orderBy("rep_index").collect()]
    assert got == [(0, 0.0, 4.5, 120.0, 2), (1, 5.5, 7.5, 80.0, 1)]


def test_merge_runs_drops_short_runs_before_numbering(spark):
    runs = D.merge_runs(windows_df(spark, [(0, 0.3), (5, 7)]), min_run_s=0.4)
    assert [(r.rep_index, r.start_s) for r in runs.collect()] == [(0, 5.0)]


def test_mark_active_flags_half_open(spark):
    samples = grid(spark, 3.0).select("session_id", "segment_id", "t_s", "tof_mm")
    marked = D.mark_active(samples, windows_df(spark, [(0.5, 1.0), (1.0, 1.5)]))
    active = sorted(r.t_s for r in marked.filter("active").collect())
    assert active == [0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3, 1.4]
    assert marked.count() == samples.count()


def test_rate_and_width(spark):
    rates = D.estimate_rate(grid(spark, 2.0)).collect()[0]
    assert rates.hz == pytest.approx(10.0) and rates.smooth_rows == 3
    one = spark.createDataFrame([("s", 0, 0.0, 1.0)], "session_id string, segment_id bigint, "
                                                       "t_s double, tof_mm double")
    r = D.estimate_rate(one).collect()[0]
    assert r.hz == 10.0 and r.smooth_rows == 3


def test_smoothing_matches_rolling_mean(spark):
    rnd = random.Random(3)
    vals = [None if rnd.random() < 0.1 else rnd.uniform(100, 400) for _ in range(30)]
    rows = [("s", 0, i / 10, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "session_id string, segment_id bigint, t_s double, "
                                     "tof_mm double")
    rates = spark.createDataFrame([("s", 0, 10.0, 5)], "session_id string, segment_id bigint, "
                                                       "hz double, smooth_rows int")
    got = [r.tof_smooth for r in D.smooth(df, rates).orderBy("t_s").collect()]
    for i, g in enumerate(got):
        near = [v for v in vals[max(0, i - 2): i + 3] if v is not None]
        assert g == (pytest.approx(sum(near) / len(near)) if near else None)


def test_minima_flat_valley(spark):
    vals = [400, 100, 100, 100, 400]
    rows = [("s", 0, i / 10, float(v), float(v), True) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "session_id string, segment_id bigint, t_s double, "
                                     "tof_mm double, tof_smooth double, active boolean")
    got = sorted(r.t_s for r in D.find_minima(df).collect())
    assert got == [0.1, 0.3]


@pytest.mark.parametrize("times,kept", [([0, 0.4, 0.8, 1.2], [0, 0.8]), ([0, 0.6], [0, 0.6])])
def test_min_interval_is_greedy(spark, times, kept):
    rows = [("s", 0, float(t), 100.0, 150.0, 400.0) for t in times]
    df = spark.createDataFrame(rows, "session_id string, segment_id bigint, t_s double, "
                                     "tof_smooth double, depth_mm double, baseline_mm double")
    got = [(r.rep_index, r.t_s) for r in D.enforce_min_interval(df).orderBy("rep_index").collect()]
    assert got == list(enumerate(kept))


def test_reports(spark):
    rows = [("a", 0, 0.0, 1, 100.0), ("a", 0, 0.5, 1, 120.0), ("a", 0, 1.0, 0, 10.0),
            ("b", 0, 0.0, 0, 5.0), ("b", 0, 0.5, None, None)]
    w = spark.createDataFrame(rows, "session_id string, segment_id bigint, window_start_s double, "
                                    "label_pushup int, depth_mm double")
    for c in ["window_end_s", "baseline_mm"]:
        w = w.withColumn(c, F.lit(1.0))
    w = w.withColumn("baseline_source", F.lit("p90"))
    bal = {r.label_pushup: (r.n_windows, r.percent) for r in R.class_balance(w).collect()}
    assert bal == {1: (2, 40.0), 0: (2, 40.0), None: (1, 20.0)}
    by = {(r.session_id, r.label_pushup): r.percent for r in R.class_balance_by_session(w).collect()}
    assert by == {("a", 1): pytest.approx(200 / 3), ("a", 0): pytest.approx(100 / 3),
                  ("b", 0): 100.0}
    ex = [(r.example, r.position, r.depth_mm) for r in R.example_windows(w, 3).collect()]
    assert ex == [("positive", 1, 120.0), ("positive", 2, 100.0), ("negative", 1, 5.0),
                  ("negative", 2, 10.0)]
