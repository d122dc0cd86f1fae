"""Capture cleaning: hand-built cases, a brute-force resampler and reference SQL."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_same, data_root
from repflow.functions.text import recording_id
from repflow.operators import prepare as P
from repflow.plans import sensor, sensor_sql

SEG_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("segment_id", T.LongType()),
    T.StructField("host_ts", T.TimestampNTZType()), T.StructField("device_ts_s", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in ["tof_mm", "ax", "ay", "az", "gx", "gy", "gz"]],
    T.StructField("t_s", T.DoubleType()), T.StructField("dt_s", T.DoubleType()),
])


def seg_rows(spark, rows):
    """rows: (t_s, tof_mm) pairs of one segment; other channels follow tof."""
    base = dt.datetime(2025, 1, 1, 12, 0, 0)
    out = []
    prev = None
    for t, v in rows:
        out.append(("s1", 0, base + dt.timedelta(seconds=t), 100.0 + t, v, v, v, v, v, v, v,
                    t, None if prev is None else t - prev))
        prev = t
    return spark.createDataFrame(out, SEG_SCHEMA)


def test_recording_id_rules(spark):
    names = ["captures/d1/run_session9_v2.csv", "captures/d1/warmup17.csv",
             "captures/d1/session12.events.csv", "captures/d1/warmup17.events.csv",
             "x/Session4.csv", "session3"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r[0] for r in df.select(recording_id("f")).collect()]
    assert got == ["session9", "warmup17", "session12", "warmup17.events", "Session4", "session3"]


def test_split_segments_gap_rule(spark):
    df = spark.createDataFrame([("s", 0.0), ("s", 1.0), ("s", 2.001)],
                               "session_id string, device_ts_s double")
    out = P.split_segments(P.add_time_axis(df)).orderBy("device_ts_s")
    assert [r.segment_id for r in out.collect()] == [0, 0, 1]


def test_resample_small_case(spark):
    out = P.resample(seg_rows(spark, [(0.0, 0.0), (0.099, 10.0), (0.199, 30.0)]), 10)
    got = [(round(r.t_s, 6), round(r.tof_mm, 9)) for r in out.orderBy("t_s").collect()]
    assert got == [(0.0, 0.0), (0.1, 20.0)]


def test_resample_single_row_passes_through(spark):
    out = P.resample(seg_rows(spark, [(3.25, 7.0)]), 10).collect()
    assert len(out) == 1 and out[0].t_s == 3.25 and out[0].tof_mm == 7.0


def brute_resample(rows, hz=10.0):
    """Direct statement of the rule: merged list of raw and grid times,
    position-based interpolation, grid rows only."""
    t0, t1 = rows[0][0], rows[-1][0]
    raw = {round(t * 1e6): v for t, v in rows}
    grid = []
    k = 0
    while True:
        g = round((t0 + k / hz) * 1e6)
        if g > round(t1 * 1e6):
            break
        grid.append(g)
        k += 1
    merged = sorted(set(raw) | set(grid))
    known = [(i, raw[t]) for i, t in enumerate(merged) if t in raw and raw[t] is not None]
    out = []
    for i, t in enumerate(merged):
        if t not in grid:
            continue
        if t in raw and raw[t] is not None:
            out.append((t / 1e6, raw[t]))
            continue
        before = [kv for kv in known if kv[0] < i]
        after = [kv for kv in known if kv[0] > i]
        if before and after:
            (pa, va), (pb, vb) = before[-1], after[0]
            out.append((t / 1e6, va + (vb - va) * (i - pa) / (pb - pa)))
        else:
            out.append((t / 1e6, (before[-1] if before else after[0])[1]))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_resample_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    t, rows = 0.0, []
    for _ in range(25):
        rows.append((round(t, 3), None if rnd.random() < 0.15 else round(rnd.uniform(100, 400), 2)))
        t += rnd.choice([0.099, 0.1, 0.101, 0.05, 0.23, 0.3])
    if rows[0][1] is None:
        rows[0] = (rows[0][0], 200.0)
    got = [(round(r.t_s, 6), r.tof_mm) for r in
           P.resample(seg_rows(spark, rows), 10).orderBy("t_s").collect()]
    want = brute_resample(rows)
    assert len(got) == len(want)
    for (gt, gv), (wt, wv) in zip(got, want):
        assert gt == pytest.approx(wt, abs=1e-9)
        assert gv == pytest.approx(wv, rel=1e-9)


def test_dedupe_keeps_earliest_host_time(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [("s", base + dt.timedelta(seconds=2), 1.0, 5.0), ("s", base, 1.0, 9.0),
            ("s", None, 1.0, 1.0), ("s", base, 2.0, 3.0), ("s", base, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "session_id string, host_ts timestamp_ntz, "
                                     "device_ts_s double, tof_mm double")
    for c in ["ax", "ay", "az", "gx", "gy", "gz"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    got = sorted((r.device_ts_s, r.tof_mm) for r in P.dedupe_samples(df).collect())
    assert got == [(1.0, 9.0), (2.0, 2.0)]


def test_markers_last_lock_and_first_start(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [("s", base, 10, "BASELINE_LOCKED_MM", 400.0), ("s", base, 20, "BASELINE_LOCKED_MM",
            410.0), ("s", base, 30, "BASELINE_LOCKED_MM", float("nan")),
            ("s", None, 40, "RECORDING_START", None),
            ("s", base + dt.timedelta(seconds=5), 50, "RECORDING_START", None),
            ("s", base + dt.timedelta(seconds=9), 60, "RECORDING_START", None),
            ("t", base, 1, "START_CMD", None)]
    df = spark.createDataFrame(rows, "session_id string, host_ts timestamp_ntz, "
                                     "device_ts_ms bigint, event string, value double")
    got = {r.session_id: (r.baseline_locked_mm, r.recording_start)
           for r in P.session_markers(df).collect()}
    assert got["s"] == (410.0, base + dt.timedelta(seconds=5))
    assert got["t"] == (None, None)


STEP_SQL = {
    "read_samples": sensor_sql.READ_SAMPLES,
    "read_device_events": sensor_sql.READ_DEVICE_EVENTS,
    "session_markers": sensor_sql.SESSION_MARKERS,
    "coerce_samples": sensor_sql.COERCE_SAMPLES,
    "trim_to_recording": sensor_sql.TRIM_TO_RECORDING,
    "dedupe_samples": sensor_sql.DEDUPE_SAMPLES,
    "add_time_axis": sensor_sql.ADD_TIME_AXIS,
    "split_segments": sensor_sql.SPLIT_SEGMENTS,
}


@pytest.mark.parametrize("name", sorted(STEP_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_steps_match_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert assert_same(getattr(sensor, name)(spark, data_dir), data_dir, STEP_SQL[name]) >= 0


def test_prepared_samples_are_on_the_grid(spark, sf001):
    prepared = sensor.prepare_samples(spark, sf001)
    rows = prepared.select("session_id", "segment_id", "t_s").collect()
    assert rows
    firsts = {}
    for r in rows:
        firsts.setdefault((r.session_id, r.segment_id), []).append(r.t_s)
    for ts in firsts.values():
        ts.sort()
        for a, b in zip(ts, ts[1:]):
            assert b - a == pytest.approx(0.1, abs=2e-6)
    assert not any(math.isnan(v) for r in prepared.select("tof_mm").collect()
                   for v in [r.tof_mm] if v is not None)


def test_resampling_finds_neighbours_before_it_adds_grid_points(spark):
    """So that only raw rows are sorted and searched, not the longer merged list."""
    names = ["device_ts_s", "t_s", "dt_s", "tof_mm", "ax", "ay", "az", "gx", "gy", "gz"]
    samples = spark.range(3).selectExpr("'s' as session_id", "0L as segment_id",
                                        "timestamp_ntz'2026-01-01' as host_ts",
                                        *(f"id / 4D as {n}" for n in names))
    out = P.resample(samples, 10.0)
    assert [r["t_s"] for r in out.orderBy("t_s").collect()] == [0.0, 0.1, 0.2, 0.3, 0.4, 0.5]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")
