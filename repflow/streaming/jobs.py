"""Structured Streaming forms of the capture logger, device phases, attempt
limiter, rep ingest and live leaderboard.

Every sink is a ``foreachBatch`` that writes into a folder named by the batch
id with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it. What the capture logger and the phase machine know of earlier
batches (markers, device states) lies in such folders too; the limiter's history lives
in the state store behind ``applyInPandasWithState``. Both survive restarts.
"""

from __future__ import annotations

import json
import sys
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from repflow.functions.timecols import window_cutoff
from repflow.operators import ingest as I
from repflow.operators import limiter as Z
from repflow.operators import social as L
from repflow.operators import telemetry as TM
from repflow.operators.keyed import carry_last, sorted_slices
from repflow.operators.phases import PHASE_SCHEMA, PLACE, follow, pack, unpack
from repflow.schemas import CHANNELS
from repflow.session import workspace_path
from repflow.sources.tables import load_table
from repflow.streaming.sources import read_table_stream, run_to_end

cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_STATE = T.StructType([T.StructField("json", T.StringType())])


def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_dir(base, batch_id))


def _read_batches(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """All batch folders below ``base`` with a ``batch_id`` column (empty when none yet)."""
    if _exists(spark, base):
        return spark.read.parquet(base)
    empty = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])
    return spark.createDataFrame([], empty)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _start(df: DataFrame, sink, checkpoint: str, name: str):
    return (df.writeStream.queryName(name).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _run_twice(make_query) -> None:
    """Run to the end, then restart on the same checkpoint (nothing new to do)."""
    for _ in range(2):
        run_to_end(make_query())


# -- capture logger -----------------------------------------------------------------------

SAMPLE_COLUMNS = ["device_id", "ts", "seq", "device_ts_s", *CHANNELS]
EVENT_COLUMNS = ["device_id", "ts", "seq", "device_ts_ms", "event", "value", "state"]
DECISION_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()), T.StructField("device_ts_s", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in CHANNELS],
    T.StructField("recorded", T.BooleanType()),
])


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Per line: recording marker, sample values and event values (NULL when not that kind)."""
    parts = TM._fields()
    name = F.when(TM._is_event(), F.get(parts, 2))
    marker = (
        F.when((name == "RECORDING_START") | (F.col("_s") == "RECORDING"), F.lit(True))
        .when(name.startswith("SESSION_STOPPED") | (F.col("_s") == "STOPPED"), F.lit(False))
    )
    return TM.unique_lines(lines).select(
        "device_id", "ts", "seq", marker.alias("marker"),
        TM._is_sample().alias("is_sample"), TM._is_event().alias("is_event"),
        *TM._sample_values(parts), *TM._event_values(parts),
    )


def capture_stream(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str):
    """Decide for each sample, as lines arrive, whether its device was recording.

    The markers of all batches are kept, so a late sample takes the last marker before
    its own ``seq``. A late marker decides again on the earlier samples that follow it; the
    newest decision on a sample holds (``captured_samples``). The CSV folders get each
    batch's samples and events as they were decided at that time.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        _write_batch(decoded_lines(df), f"{out_dir}/lines", batch_id)
        fresh = session.read.parquet(_batch_dir(f"{out_dir}/lines", batch_id))
        _write_batch(fresh.filter("marker IS NOT NULL").select("device_id", "seq", "marker"),
                     f"{out_dir}/markers", batch_id)
        known = session.read.parquet(f"{out_dir}/markers").filter(F.col("batch_id") <= batch_id)
        samples = fresh.filter("is_sample").select(*SAMPLE_COLUMNS, F.lit(True).alias("fresh"))
        # In an ordered stream no earlier sample lies past a new marker, and the file
        # statistics on ``seq`` spare reading any.
        first = known.filter(F.col("batch_id") == batch_id).agg(F.min("seq")).first()[0]
        if batch_id > 0 and first is not None:
            earlier = session.read.parquet(f"{out_dir}/samples_table").filter(
                (F.col("batch_id") < batch_id) & (F.col("seq") > first))
            samples = samples.unionByName(
                earlier.select(*SAMPLE_COLUMNS, F.lit(False).alias("fresh")))
        markers = known.select("device_id", "seq", F.struct(
            F.col("marker").alias("on"), (F.col("batch_id") == batch_id).alias("new")).alias("_m"))
        decided = carry_last(samples.unionByName(markers, allowMissingColumns=True),
                             "device_id", "seq", "_m", "_last")
        _write_batch(
            decided.filter(F.col("fresh") | (~F.col("fresh") & F.col("_last.new")))
            .select(*SAMPLE_COLUMNS, F.coalesce("_last.on", F.lit(False)).alias("recorded"))
            .dropDuplicates(["device_id", "seq"]), f"{out_dir}/samples_table", batch_id)
        events = fresh.filter("is_event").select(*EVENT_COLUMNS)
        _write_batch(events, f"{out_dir}/events_table", batch_id)
        recorded = session.read.parquet(_batch_dir(f"{out_dir}/samples_table", batch_id)).filter(
            "recorded")
        TM.write_capture(TM.capture_lines(recorded), _batch_dir(f"{out_dir}/samples_csv", batch_id),
                         TM.SAMPLE_HEADER, "overwrite")
        TM.write_capture(TM.event_capture_lines(events),
                         _batch_dir(f"{out_dir}/events_csv", batch_id), TM.EVENT_HEADER, "overwrite")

    return _start(lines, sink, checkpoint, "capture_device_logs")


def captured_samples(spark: SparkSession, out_dir: str) -> DataFrame:
    """Samples that the newest decision on them counts as recorded."""
    decisions = _read_batches(spark, f"{out_dir}/samples_table", DECISION_SCHEMA)
    newest = Window.partitionBy("device_id", "seq").orderBy(F.col("batch_id").desc())
    return decisions.withColumn("_r", F.row_number().over(newest)).filter(
        (F.col("_r") == 1) & F.col("recorded")).select(*SAMPLE_COLUMNS)


def stream_capture_device_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace_path(spark, "streams", "capture")
    _run_twice(lambda: capture_stream(spark, read_table_stream(spark, data_dir, "device_lines"),
                                      f"{base}/out", f"{base}/checkpoint"))
    return captured_samples(spark, f"{base}/out")


# -- device phases --------------------------------------------------------------------------

RESUME_ROWS = 1000  # rows of a device after which its state is stored
PHASE_OUT = T.StructType([*PHASE_SCHEMA.fields, T.StructField("kind", T.IntegerType()),
                          T.StructField("resume", T.StringType())])


def _resumed(state: tuple | None, rows: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
    """Phases from the state in the first row's ``resume``; the last output row carries the
    state after these rows. Rows without output, such as unknown commands, don't change it."""
    state, out = follow(unpack(rows["resume"].iloc[0]) if state is None else state, rows)
    out = out.sort_values(PLACE)
    return state, out.assign(resume=[None] * (len(out) - 1) + [pack(state)] * (len(out) > 0))


def phase_stream(spark: SparkSession, readings: DataFrame, commands: DataFrame, out: str,
                 checkpoint: str):
    """Keep the phases of all devices current, in whatever order their rows arrive.

    Each batch runs a device again from the last stored state before its first new row.
    That replaces what earlier batches said about later rows (``current_phases``).
    """
    place = F.struct(*PLACE)

    def sink(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        _write_batch(df, f"{out}/rows", batch_id)
        rows = session.read.parquet(f"{out}/rows").filter(F.col("batch_id") <= batch_id)
        start = rows.filter(F.col("batch_id") == batch_id).groupBy("device_id").agg(
            F.min(place).alias("first"))
        if batch_id > 0:
            states = _live_phases(session, out, batch_id).filter("resume IS NOT NULL").select(
                "device_id", place.alias("after"), "resume")
            found = states.join(start, "device_id").filter("after < first").groupBy(
                "device_id").agg(F.max(F.struct("after", "resume")).alias("s"))
            start = start.join(found, "device_id", "left").select(
                "device_id", F.col("s.after").alias("after"), F.col("s.resume").alias("resume"))
        else:
            start = start.select("device_id", F.lit(None).cast(
                "struct<device_ts_ms:bigint,kind:int,seq:bigint>").alias("after"),
                F.lit(None).cast("string").alias("resume"))
        _write_batch(start, f"{out}/starts", batch_id)
        start = session.read.parquet(_batch_dir(f"{out}/starts", batch_id))
        again = rows.drop("batch_id").join(start, "device_id").filter(
            F.col("after").isNull() | (place > F.col("after"))).drop("after").dropDuplicates(
            ["device_id", "kind", "seq"])
        _write_batch(sorted_slices(again, "device_id", PLACE, _resumed, PHASE_OUT, RESUME_ROWS),
                     f"{out}/phases", batch_id)

    return _start(TM.device_rows(readings, commands), sink, checkpoint, "session_phases")


def _live_phases(spark: SparkSession, out: str, before_batch: int | None = None) -> DataFrame:
    """Output rows that no later batch (below ``before_batch``) has replaced."""
    phases, starts = spark.read.parquet(f"{out}/phases"), spark.read.parquet(f"{out}/starts")
    if before_batch is not None:
        phases = phases.filter(F.col("batch_id") < before_batch)
        starts = starts.filter(F.col("batch_id") < before_batch)
    # What later batches left standing ends at the earliest place they started after.
    later = Window.partitionBy("device_id").orderBy(F.col("batch_id").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ends = starts.select(
        "device_id", "batch_id", F.count("*").over(later).alias("_later"),
        F.max(F.col("after").isNull()).over(later).alias("_all"),
        F.min("after").over(later).alias("_end"))
    return phases.join(ends, ["device_id", "batch_id"]).filter(
        (F.col("_later") == 0) | (~F.col("_all") & (F.struct(*PLACE) <= F.col("_end")))).drop(
        "_later", "_all", "_end")


def current_phases(spark: SparkSession, out: str) -> DataFrame:
    """Phases and events of all rows that have arrived (none yet: an empty table)."""
    if not _exists(spark, f"{out}/phases"):
        return spark.createDataFrame([], PHASE_SCHEMA)
    return _live_phases(spark, out).select(*PHASE_SCHEMA.names)


def stream_session_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace_path(spark, "streams", "phases")
    _run_twice(lambda: phase_stream(
        spark, read_table_stream(spark, data_dir, "readings"),
        read_table_stream(spark, data_dir, "device_commands"), f"{base}/out",
        f"{base}/checkpoint"))
    return current_phases(spark, f"{base}/out")


# -- attempt limiter -------------------------------------------------------------------------

LATE_S = 600


def _limiter_fn(limit: int, window_s: float, late_s: float):
    w_us, keep_us = int(window_s * 1e6), int((window_s + late_s) * 1e6)

    def fn(key, frames: Iterator[pd.DataFrame], state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        hist = json.loads(state.get[0])["hist"] if state.exists else []
        known = {h[1] for h in hist}
        new = pd.concat(list(frames), ignore_index=True).drop_duplicates("req_id")
        new = [(int(t), int(q)) for t, q in zip(new["ts_us"], new["req_id"]) if int(q) not in known]
        if not new:
            return
        rows = sorted([(h[0], h[1], h[2]) for h in hist] + [(t, q, None) for t, q in new])
        first_new = min(i for i, r in enumerate(rows) if r[2] is None)
        recent = deque(r[0] for r in rows[:first_new] if r[2])
        changed = []
        for i in range(first_new, len(rows)):
            t, q, old = rows[i]
            while recent and recent[0] <= t - w_us:
                recent.popleft()
            ok = len(recent) < limit
            if ok:
                recent.append(t)
            if old is None or old != ok:
                changed.append((q, key[0], ok))
            rows[i] = (t, q, ok)
        newest = rows[-1][0]
        kept = [list(r) for r in rows if r[0] >= newest - keep_us]
        state.update((json.dumps({"hist": kept}),))
        state.setTimeoutTimestamp(newest // 1000 + int((window_s + late_s) * 1000))
        if changed:
            yield pd.DataFrame(changed, columns=["req_id", "addr_key", "allowed"])

    return fn


def throttle_stream(spark: SparkSession, requests: DataFrame, out: str, checkpoint: str,
                    limit: int = Z.LIMIT, window_s: float = Z.WINDOW_S, late_s: float = LATE_S):
    """Decisions are re-issued when a late attempt changes them; the final
    decision of an attempt is the one from its latest batch."""
    attempts = Z.auth_attempts(requests.withWatermark("ts", f"{int(late_s)} seconds"),
                               ("req_id", "ts"))
    keyed = attempts.groupBy("addr_key").applyInPandasWithState(
        _limiter_fn(limit, window_s, late_s), Z.RESULT_SCHEMA, JSON_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)

    def sink(df: DataFrame, batch_id: int) -> None:
        _write_batch(df.withColumn("batch", F.lit(batch_id).cast("bigint")), out, batch_id)

    return _start(keyed, sink, checkpoint, "throttle_auth_attempts")


def latest_decisions(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([*Z.RESULT_SCHEMA.fields, T.StructField("batch", T.LongType())])
    all_rows = _read_batches(spark, out, schema)
    last = Window.partitionBy("req_id").orderBy(F.col("batch").desc())
    return all_rows.withColumn("_r", F.row_number().over(last)).filter("_r = 1").select(
        "req_id", "addr_key", "allowed")


def stream_throttle_auth_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace_path(spark, "streams", "throttle")
    _run_twice(lambda: throttle_stream(spark, read_table_stream(spark, data_dir, "api_requests"),
                                       f"{base}/out", f"{base}/checkpoint"))
    return latest_decisions(spark, f"{base}/out")


# -- rep ingest ---------------------------------------------------------------------------------

INGEST_OUT = T.StructType([
    T.StructField("req_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("reps", T.IntegerType()), T.StructField("source", T.StringType()),
    T.StructField("scope", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])


def ingest_stream(spark: SparkSession, requests: DataFrame, tokens: DataFrame, out: str,
                  checkpoint: str):
    """Per batch: outcomes of calls not seen in earlier batches, and the
    created rows appended to the rep_sessions folder.

    A re-shipped call is an exact copy, so it carries the original's time:
    outcomes are stored by UTC day and a batch is compared only with the
    days it covers (partition pruning), not with the whole history.
    """
    calls = requests.filter((F.col("method") == "POST") & (
        F.regexp_extract(F.col("path"), r"^[^?]*", 0) == "/api/reps"))

    def sink(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        fresh = I.unique_calls(df).withColumn("day", F.to_date("ts")).cache()
        days = [r[0] for r in fresh.select("day").distinct().collect()]
        if batch_id > 0 and days and _exists(session, f"{out}/outcomes"):
            seen = session.read.parquet(f"{out}/outcomes").filter(
                (F.col("batch_id") < batch_id) & F.col("day").isin(days)).select("req_id")
            fresh = fresh.join(seen, "req_id", "left_anti")
        outcomes = I.ingest_reps(fresh, tokens).withColumn("day", F.to_date("ts"))
        outcomes.write.mode("overwrite").partitionBy("day").parquet(
            _batch_dir(f"{out}/outcomes", batch_id))
        stored = session.read.parquet(_batch_dir(f"{out}/outcomes", batch_id))
        created = stored.filter(F.col("outcome") == "created").select(
            F.col("req_id").alias("id"), "user_id", "reps", "scope", "source",
            F.col("ts").alias("created_at"))
        _write_batch(created, f"{out}/rep_sessions", batch_id)
        fresh.unpersist()

    return _start(calls, sink, checkpoint, "ingest_rep_submissions")


def stream_ingest_rep_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace_path(spark, "streams", "ingest")
    tokens = load_table(spark, data_dir, "device_tokens")
    _run_twice(lambda: ingest_stream(spark, read_table_stream(spark, data_dir, "api_requests"),
                                     tokens, f"{base}/out", f"{base}/checkpoint"))
    return _read_batches(spark, f"{base}/out/outcomes", INGEST_OUT).select(
        "req_id", "user_id", "reps", "source", "scope", "outcome")


# -- live leaderboard ------------------------------------------------------------------------------

def leaderboard_stream(spark: SparkSession, reps: DataFrame, users: DataFrame, tokens: DataFrame,
                       out: str, checkpoint: str, window: str = "month"):
    """Store each batch under its id, then recompute and publish the board at
    the newest submission time seen so far.

    Submissions are stored partitioned by UTC day, and each batch also stores
    its distinct (user, day) pairs and its newest time. The board then reads
    only the days the window can reach (partition pruning) for totals and the
    compact day table for streaks, so a batch costs about a month of rows plus
    user-days, not the whole history.
    """
    stored_schema = T.StructType([*reps.schema.fields, T.StructField("day", T.DateType())])

    def sink(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        dated = df.withColumn("day", F.to_date("created_at"))
        dated.write.mode("overwrite").partitionBy("day").parquet(
            _batch_dir(f"{out}/rep_sessions", batch_id))
        _write_batch(dated.select("user_id", F.col("day").alias("activity_day")).distinct(),
                     f"{out}/active_days", batch_id)
        _write_batch(df.agg(F.max("created_at").alias("newest")), f"{out}/newest", batch_id)
        as_of = L.default_as_of(session.read.parquet(f"{out}/newest").withColumnRenamed(
            "newest", "created_at"))
        if as_of is None:
            return
        cutoff = window_cutoff(as_of, window)
        recent = session.read.schema(stored_schema).parquet(f"{out}/rep_sessions").filter(
            F.col("day") >= F.lit(cutoff.date()))
        totals = L.window_totals(users, recent.drop("day"), as_of, window).select(
            "user_id", "total_reps")
        days = session.read.parquet(f"{out}/active_days").select(
            "user_id", "activity_day").distinct()
        streaks = L.streaks_from_days(days.filter(F.col("activity_day") <= F.lit(as_of.date())),
                                      as_of)
        board = L.board_from_parts(users, totals, streaks, L.founders(tokens, as_of), as_of)
        _write_batch(board.select(*L.BOARD_COLUMNS).orderBy(*L.board_order()),
                     f"{out}/boards", batch_id)

    return _start(reps, sink, checkpoint, "live_leaderboard")


def live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace_path(spark, "streams", "leaderboard")
    users = load_table(spark, data_dir, "users")
    tokens = load_table(spark, data_dir, "device_tokens")
    _run_twice(lambda: leaderboard_stream(
        spark, read_table_stream(spark, data_dir, "rep_sessions"), users, tokens,
        f"{base}/out", f"{base}/checkpoint"))
    boards = spark.read.parquet(f"{base}/out/boards")
    newest = boards.agg(F.max("batch_id")).first()[0]
    return boards.filter(F.col("batch_id") == newest).select(*L.BOARD_COLUMNS).orderBy(
        *L.board_order())


# -- newest samples per device ------------------------------------------------------------------

def latest_samples_stream(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                          n: int = 200):
    """Keep each device's ``n`` newest decoded samples current as lines arrive.

    The state is the previous batch's snapshot (at most ``n`` rows per
    device); each batch merges its samples into it and keeps the newest ``n``.
    A replayed batch reads the same previous snapshot and rewrites its own.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        samples = TM.decode_sample_lines(df)
        prev_path = _batch_dir(out, batch_id - 1)
        if batch_id > 0 and _exists(session, prev_path):
            samples = session.read.parquet(prev_path).drop("position").unionByName(samples)
        merged = samples.dropDuplicates(["device_id", "seq"])
        _write_batch(TM.latest_samples(merged, n), out, batch_id)

    return _start(lines, sink, checkpoint, "latest_samples_per_device")


def stream_latest_samples_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace_path(spark, "streams", "latest")
    _run_twice(lambda: latest_samples_stream(
        spark, read_table_stream(spark, data_dir, "device_lines"), f"{base}/out",
        f"{base}/checkpoint"))
    snapshots = spark.read.parquet(f"{base}/out")
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.filter(F.col("batch_id") == newest).drop("batch_id")
