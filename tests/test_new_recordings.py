"""Stored-model scoring, cleaning from files and the cleaning report."""

import os
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from repflow.operators import model as M
from repflow.plans import scoring, sensor
from repflow.sources.captures import read_capture_folder


@pytest.fixture(scope="module")
def stages(spark, sf001):
    prepared = sensor.prepare_samples_stored(spark, sf001, csv=False)
    return prepared, sensor.window_features_stored(spark, sf001, prepared, csv=False)


def test_new_recordings_are_scored_by_a_stored_model(spark, stages):
    prepared, windows = stages
    new = scoring.new_recordings(prepared, windows)
    names = {r[0] for r in new.collect()}
    starts = {r[0]: r[1] for r in prepared.groupBy("session_id").agg(F.min("host_ts")).collect()}
    with_windows = {r[0] for r in windows.select("session_id").distinct().collect()}
    latest = max(s for n, s in starts.items() if s and n in with_windows)
    assert names == {n for n, s in starts.items()
                     if n in with_windows and s and (latest - s).total_seconds() < 7 * 86400}
    assert 0 < len(names) < len(with_windows)

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = scoring.train_on_old(spark, windows, new, folder)
    of_new = windows.join(new, "session_id", "left_semi")
    got = scoring.count_reps(spark, prepared, of_new, path, f"{folder}/out").collect()
    prob = {r["term"]: r for r in M.load_model(spark, path).collect()}
    want, positive = Counter(), Counter()
    for w in of_new.collect():
        key = w["session_id"], w["segment_id"]
        want[key] += 1
        if all(w[t] is not None for t in prob if t != M.INTERCEPT):
            logit = sum(r["coefficient"] * ((w[t] - r["mean"]) / r["scale"] if t != M.INTERCEPT else 1)
                        for t, r in prob.items())
            positive[key] += logit >= 0
    assert {(r["session_id"], r["segment_id"]): (r["n_windows"], r["n_positive"]) for r in got} == {
        key: (n, positive[key]) for key, n in want.items()}
    flipped = of_new.withColumn("label_pushup", 1 - F.col("label_pushup"))
    again = scoring.count_reps(spark, prepared, flipped, path, f"{folder}/again").collect()
    assert sorted(got) == sorted(again)
    with pytest.raises(ValueError, match="tof_mm_mean"):
        scoring.count_reps(spark, prepared, of_new.drop("tof_mm_mean"), path, f"{folder}/none")


def test_columns_of_capture_files_are_matched_by_name(spark):
    """The files are made up: shuffled columns, broken values, empty and header-only files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "nano 1/session7.csv": "tof_mm,device_ts_s,host_ts,gz,extra\r\n300.5,1.5,2026-01-02T03:04:05.25,nan,9\r\n,x,soon,1e2\n\n",
        "session7.events.csv": "event,state,device_ts_ms\nRECORDING_START,RECORDING,12\n,IDLE,1",
        "a/warm up%20.csv": "device_ts_s\n2", "a/empty.csv": "", "a/head.csv": "device_ts_s,tof_mm\n",
        "a/other.events.csv": "device_ts_ms,state\n5,IDLE\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(text)
    samples, events = (df.collect() for df in read_capture_folder(spark, folder))
    rows = sorted((r["session_id"], str(r["host_ts"]), r["device_ts_s"], r["tof_mm"], str(r["gz"]), r["ax"])
                  for r in samples)
    assert rows == [("session7", "2026-01-02 03:04:05.250000", 1.5, 300.5, "nan", None),
                    ("session7", "None", None, None, "100.0", None),
                    ("warm up%20", "None", 2.0, None, "None", None)]
    assert [tuple(r) for r in events] == [
        ("session7", None, 12, "RECORDING_START", None, "RECORDING")]


def test_lines_of_a_long_capture_do_not_carry_the_whole_file(spark):
    """The capture is made up; with a copy of it for each line, reading it moves over 100 GB."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/session1.csv", "w") as file:
        file.write("device_ts_s,tof_mm,note\n")
        file.writelines(f"{i},{i % 500}.25,{'x' * 60}\n" for i in range(50_000))
    begun = time.monotonic()
    samples, events = read_capture_folder(spark, folder)
    assert samples.agg(F.count("*"), F.sum("device_ts_s"), F.max("tof_mm")).first()[:] == (
        50_000, 50_000 * 49_999 / 2, 499.25)
    assert events.count() == 0
    assert time.monotonic() - begun < 15


def test_cleaning_report_equals_the_steps(spark, sf001, stages):
    def counts(df):
        return Counter({r[0]: r[1] for r in df.groupBy("session_id").count().collect()})
    read, coerced, trimmed, kept = (counts(step(spark, sf001)) for step in (
        sensor.read_samples, sensor.coerce_samples, sensor.trim_to_recording, sensor.dedupe_samples))
    events = sensor.read_device_events(spark, sf001)
    logged = counts(events)
    locked = {r[0] for r in sensor.session_markers(spark, sf001).where(
        "baseline_locked_mm is not null").collect()}
    prepared, windows = map(counts, stages)
    segments = counts(stages[0].select("session_id", "segment_id").distinct())
    want = [(s, read[s], read[s] - coerced[s], coerced[s] - trimmed[s], trimmed[s] - kept[s], kept[s],
             segments[s], prepared[s], windows[s], s in logged, s in locked) for s in {*read, *logged}]
    assert sorted(map(tuple, sensor.cleaning_report(spark, sf001).collect())) == sorted(want)
