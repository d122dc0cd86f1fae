"""Device telemetry and the attempt limiter, against direct statements of the rules."""

import datetime as dt
import random
from collections import deque

import pytest
from pyspark.sql import functions as F
from repflow.operators import limiter as Z
from repflow.schemas import TABLES

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Serial lines as a device prints them, with junk and noise made up for the test.
LINES = [
    "timestamp_ms,tof_mm,ax,ay,az,gx,gy,gz",
    "1000,400.00,0.1,0.2,0.3,1,2,3",
    "EVENT,1100,RECORDING_START,RECORDING",
    "RECORDING\r",
    " 1200,399.5,0.1,0.2,0.3,1,2,3\r",
    "1300,nan,0.1,0.2,0.3,1,2,inf",
    "1400,12,abc,0,0,0,0,0",
    "1500,1,2,3",
    "EVENT,1600,BASELINE_LOCKED_MM,404.98,ARMING",
    "EVENT,x,TOF_ERROR,oops,RECORDING,extra",
    "EVENT,1700,SESSION_STOPPED_CLEAN_SPAN_MM,3.5,END_HOLD",
    "1800,400,0,0,0,0,0,0",
    "STOPPED",
    "EVENT,1900,START_CMD,ARMING",
    "EVENT,2000",
    "garbage line",
    "",
]


def lines_df(spark, lines=LINES, device="d1", repeat=(4,)):
    rows = [(device, T0 + dt.timedelta(seconds=i), 100 + i, text) for i, text in enumerate(lines)]
    rows += [rows[i] for i in repeat]
    return spark.createDataFrame(rows, TABLES["device_lines"])


def readings_df(spark, tofs, device="d1", step_ms=100):
    rows = [(device, T0, 1000 + i, i * step_ms, float(v), None, 0.1, 0.1, 0.1, 0.1, 0.1)
            for i, v in enumerate(tofs)]
    return spark.createDataFrame(rows, TABLES["readings"])


def commands_df(spark, cmds, device="d1"):
    rows = [(device, T0, 5000 + i, ms, c) for i, (ms, c) in enumerate(cmds)]
    return spark.createDataFrame(rows, TABLES["device_commands"])


def attempts_df(spark, rows):
    data = [(i, T0 + dt.timedelta(milliseconds=ms), addr, "POST", path, 0, None, None)
            for i, (ms, addr, path) in enumerate(rows)]
    return spark.createDataFrame(data, TABLES["api_requests"])


def brute_throttle(rows, limit, window_ms):
    allowed = {}
    out = {}
    for i, (ms, key) in sorted(enumerate(rows), key=lambda x: (x[1][0], x[0])):
        q = allowed.setdefault(key, deque())
        while q and q[0] <= ms - window_ms:
            q.popleft()
        out[i] = len(q) < limit
        if out[i]:
            q.append(ms)
    return out


def test_limiter_examples(spark):
    three = attempts_df(spark, [(0, "1.2.3.4:1", "/api/auth/login")] * 3)
    got = [r.allowed for r in Z.throttle(Z.auth_attempts(three), limit=2).orderBy("req_id")
           .collect()]
    assert got == [True, True, False]
    spaced = attempts_df(spark, [(0, "h", "/api/auth/register"), (5, "h", "/api/auth/login"),
                                 (10, "h", "/api/auth/login")])
    got = [r.allowed for r in Z.throttle(Z.auth_attempts(spaced), limit=1, window_s=0.01)
           .orderBy("req_id").collect()]
    assert got == [True, False, True]


def test_address_keys(spark):
    df = spark.createDataFrame([("1.2.3.4:5",), ("[2001:db8::1]:443",), ("2001:db8::1",),
                                ("10.0.0.9",)], "a string")
    got = [r[0] for r in df.select(Z.address_key(F.col("a"))).collect()]
    assert got == ["1.2.3.4", "2001:db8::1", "2001:db8::1", "10.0.0.9"]


def test_limiter_matches_sequential_rule(spark):
    rnd = random.Random(5)
    rows, t = [], 0
    for _ in range(300):
        t += rnd.choice([1, 5, 10, 40, 200, 3000])
        rows.append((t, rnd.choice(["a:1", "b:2", "a:3"])))
    df = attempts_df(spark, [(ms, addr, "/api/auth/login") for ms, addr in rows])
    got = {r.req_id: r.allowed for r in
           Z.throttle(Z.auth_attempts(df), limit=3, window_s=1.0).collect()}
    pieces = {r.req_id: r.allowed for r in Z.throttle(
        Z.auth_attempts(df), limit=3, window_s=1.0, chunk_us=700_000, piece=2).collect()}
    assert pieces == got
    want = brute_throttle([(ms, addr.split(":")[0]) for ms, addr in rows], 3, 1000)
    assert got == want


def checks_in_order(readings):
    """Stillness checks of one device, reading by reading."""
    level = since = low = high = None
    for r in sorted(readings, key=lambda r: (r.device_ts_ms, r.seq)):
        if r.tof_mm == -1.0:
            continue
        level = r.tof_mm if level is None else 0.3 * r.tof_mm + 0.7 * level
        if since is not None:
            low, high = min(low, level), max(high, level)
            if r.device_ts_ms - since < 2000:
                continue
            still = high - low <= 25
            yield r.seq, r.device_ts_ms, high - low, still, level if still else None
        since, low, high = r.device_ts_ms, level, level
