"""Streams equal their batch forms across micro-batch splits and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from repflow.operators import ingest as I
from repflow.operators import limiter as Z
from repflow.sources.tables import load_table
from repflow.streaming import jobs as J
from repflow.streaming.sources import read_table_stream, run_to_end


def split_copy(spark, src_dir, name, pieces, folder, order):
    """Append table ``name`` to ``folder`` in ``pieces`` successive writes, oldest rows
    first, so a stream reading one file per batch sees them in arrival order."""
    df = load_table(spark, src_dir, name)
    target = os.path.join(folder, f"{name}.parquet")
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*order)))
    for i in range(1, pieces + 1):
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode(
            "append").parquet(target)
    return folder


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def split_dir(spark, sf001):
    folder = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    split_copy(spark, sf001, "device_lines", 4, folder, ["seq"])
    split_copy(spark, sf001, "api_requests", 4, folder, ["ts", "req_id"])
    split_copy(spark, sf001, "rep_sessions", 3, folder, ["created_at", "id"])
    readings = load_table(spark, sf001, "readings")
    cuts = readings.approxQuantile("device_ts_ms", [1 / 3, 2 / 3], 0.0)
    for name in ["readings", "device_commands"]:
        df = load_table(spark, sf001, name)
        bounds = [float("-inf"), *cuts, float("inf")]
        for lo, hi in zip(bounds, bounds[1:]):
            df.filter((F.col("device_ts_ms") >= lo) & (F.col("device_ts_ms") < hi)).coalesce(1) \
                .write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def run_in_two_parts(make_query):
    """First run stops after one micro-batch; the restart finishes the rest."""
    first = make_query(1)
    run_to_end(first)
    run_to_end(make_query(None))


@pytest.fixture(scope="module")
def mixed_dir(spark, sf001):
    """Device rows in three files each, dealt by a hash, so most arrive out of order; some
    rows arrive twice."""
    folder = tempfile.mkdtemp(prefix="mixed-", dir="/tmp")
    for name in ["device_lines", "readings", "device_commands"]:
        df = load_table(spark, sf001, name)
        for i in range(3):
            again = (F.xxhash64("seq") % 50 == 0) & (F.lit(i) == 2)
            df.filter((F.pmod(F.xxhash64("seq"), F.lit(3)) == i) | again).coalesce(1).write.mode(
                "append").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_throttle_stream_equals_batch(spark, split_dir, sf001):
    base = tempfile.mkdtemp(prefix="thr-", dir="/tmp")
    run_in_two_parts(lambda n: J.throttle_stream(
        spark, read_table_stream(spark, split_dir, "api_requests", n), f"{base}/out",
        f"{base}/ck"))
    got = J.latest_decisions(spark, f"{base}/out")
    want = Z.throttle(Z.auth_attempts(load_table(spark, sf001, "api_requests")))
    assert rows(got, ["req_id", "addr_key", "allowed"]) == rows(want, ["req_id", "addr_key",
                                                                        "allowed"])


def test_ingest_stream_equals_batch(spark, split_dir, sf001):
    base = tempfile.mkdtemp(prefix="ing-", dir="/tmp")
    tokens = load_table(spark, sf001, "device_tokens")
    run_in_two_parts(lambda n: J.ingest_stream(
        spark, read_table_stream(spark, split_dir, "api_requests", n), tokens, f"{base}/out",
        f"{base}/ck"))
    got = spark.read.parquet(f"{base}/out/outcomes")
    calls = I.calls_to(load_table(spark, sf001, "api_requests"), "POST", "^/api/reps$")
    want = I.ingest_reps(calls, tokens)
    cols = ["req_id", "user_id", "reps", "source", "scope", "outcome"]
    assert rows(got, cols) == rows(want, cols)
