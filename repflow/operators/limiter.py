"""Sliding-window limit on sign-up and login attempts per client address.

An attempt is allowed when fewer than ``limit`` earlier *allowed* attempts of
the same address lie strictly after ``t - window``; denials do not count.
So an attempt after ``limit`` allowed ones has to wait until the oldest of these
has left the window, and the decisions of an address follow from its attempts'
times alone, in leaps from one allowed attempt to the next. The calls themselves
stay spread over many tasks, also those of an address that never pauses.
"""

from __future__ import annotations

import sys
from collections import deque

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repflow.operators.keyed import sorted_scan

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMIT = 10
WINDOW_S = 120
AUTH_ROUTES = ["/api/auth/register", "/api/auth/login"]

PIECE_SCHEMA = "addr_key string, _chunk bigint, _piece bigint, passed array<boolean>"
RESULT_SCHEMA = T.StructType([
    T.StructField("req_id", T.LongType()),
    T.StructField("addr_key", T.StringType()),
    T.StructField("allowed", T.BooleanType()),
])


def address_key(remote_addr: Column) -> Column:
    """The address without its port: ``host:port`` and ``[v6]:port`` lose the
    port; anything else (a bare address) is kept whole."""
    bracketed = F.regexp_extract(remote_addr, r"^\[([^\]]*)\]:[^:]*$", 1)
    plain = F.regexp_extract(remote_addr, r"^([^:\[\]]*):[^:]*$", 1)
    return (
        F.when(remote_addr.rlike(r"^\[[^\]]*\]:[^:]*$"), bracketed)
        .when(remote_addr.rlike(r"^[^:\[\]]*:[^:]*$"), plain)
        .otherwise(remote_addr)
    )


def auth_attempts(api_requests: DataFrame, key: tuple[str, ...] = ("req_id",)) -> DataFrame:
    """Sign-up and login calls, once for each ``key``. A stream with a watermark on ``ts``
    adds ``ts`` to it (re-shipped calls are exact copies), so old ids leave the state."""
    route = F.regexp_extract(F.col("path"), r"^[^?]*", 0)
    calls = api_requests.filter((F.col("method") == "POST") & route.isin(*AUTH_ROUTES))
    return calls.dropDuplicates(list(key)).select(
        "req_id", "ts", address_key(F.col("remote_addr")).alias("addr_key"),
        F.unix_micros("ts").alias("ts_us"))


def throttle(attempts: DataFrame, limit: int = LIMIT, window_s: float = WINDOW_S,
             chunk_us: int = 600_000_000, piece: int = 512) -> DataFrame:
    """``allowed`` per attempt, for a limit of at least 1; ties in time go by ``req_id``.

    Attempts are numbered within time chunks of an address and their times packed into pieces
    of at most ``piece``. One ordered pass over an address's pieces decides; each attempt then
    looks up its place in its piece.
    """
    window_us = int(round(window_s * 1e6))

    def decide(recent: dict, r: dict) -> list[tuple]:
        allowed = recent.setdefault("allowed", deque(maxlen=limit))
        times, at = np.asarray(r["times"]), 0
        passed = np.zeros(len(times), dtype=bool)
        while at < len(times):
            if len(allowed) == limit:
                at = max(at, int(np.searchsorted(times, allowed[0] + window_us)))
                if at == len(times):
                    break
            passed[at] = True
            allowed.append(int(times[at]))
            at += 1
        return [(r["addr_key"], r["_chunk"], r["_piece"], passed)]

    key = ["addr_key", "_chunk", "_piece"]
    chunk = F.floor(F.col("ts_us") / F.lit(chunk_us)).cast("bigint")
    place = F.row_number().over(Window.partitionBy("addr_key", "_chunk").orderBy(
        "ts_us", "req_id")) - 1
    placed = attempts.withColumn("_chunk", chunk).withColumn("_place", place).withColumn(
        "_piece", F.floor(F.col("_place") / F.lit(piece)).cast("bigint"))
    pieces = placed.groupBy(*key).agg(F.array_sort(F.collect_list("ts_us")).alias("times"))
    decided = sorted_scan(pieces, ["addr_key"], ["_chunk", "_piece"], dict, decide,
                          PIECE_SCHEMA).alias("d")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"d.{c}")) for c in key]
    return placed.alias("a").join(decided, same).select(
        "a.req_id", "a.addr_key",
        F.get("d.passed", (F.col("a._place") % piece).cast("int")).alias("allowed"))
