"""Cleaning, segmenting and resampling of capture samples.

Every step works per recording (``session_id``) or per gap-free segment of a
recording, so the whole chain needs a single shuffle by ``session_id``: the
marker join and every window below are clustered by that key, and Spark reuses
the hash partitioning (a partitioning on ``session_id`` satisfies a clustering
on ``session_id, segment_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from repflow.functions.timecols import to_micros
from repflow.schemas import CHANNELS

_DOUBLES = ["device_ts_s", *CHANNELS]

def _session() -> WindowSpec:
    return Window.partitionBy("session_id")


def _segment() -> WindowSpec:
    return Window.partitionBy("session_id", "segment_id")



def session_markers(events: DataFrame) -> DataFrame:
    """Per recording: the last numeric baseline lock and the first recording start.

    "Last" lock means greatest ``device_ts_ms``, then greatest ``host_ts``
    (missing lowest), then greatest value, so repeated rows and file order do
    not matter. One partial aggregation per recording; no sort.
    """
    is_lock = (
        (F.col("event") == "BASELINE_LOCKED_MM") & F.col("value").isNotNull() & ~F.isnan("value")
    )
    lock_order = F.struct(
        F.col("device_ts_ms"),
        F.col("host_ts").isNotNull().alias("has_host"),
        F.col("host_ts"),
        F.col("value"),
    )
    return events.groupBy("session_id").agg(
        F.max(F.when(is_lock, lock_order)).getField("value").alias("baseline_locked_mm"),
        F.min(F.when(F.col("event") == "RECORDING_START", F.col("host_ts"))).alias(
            "recording_start"
        ),
    )


def coerce_samples(samples: DataFrame) -> DataFrame:
    """NaN becomes NULL in every double column; rows without device time go."""
    out = samples.select(
        *[
            F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
            if c in _DOUBLES else F.col(c)
            for c in samples.columns
        ]
    )
    return out.filter(F.col("device_ts_s").isNotNull())


def trim_to_recording(samples: DataFrame, markers: DataFrame) -> DataFrame:
    """Drop rows logged before the recording start of their session.

    Sessions without a start marker keep every row. With a marker, a row
    without host time cannot be placed and is dropped.
    """
    starts = markers.select("session_id", "recording_start")
    joined = samples.join(starts, "session_id", "left")
    keep = F.col("recording_start").isNull() | (F.col("host_ts") >= F.col("recording_start"))
    return joined.filter(keep).select(*samples.columns)


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """One row per (session, device time): earliest host time, then smallest values.

    Ordered per session by device time and the tie-break columns, the kept
    row is the first of each run of equal device times. Ordering the whole
    session (instead of clustering on the pair) keeps the session
    partitioning and sort for the steps that follow.
    """
    order = [F.col("device_ts_s").asc()] + [
        F.col(c).asc_nulls_last() for c in ["host_ts", *CHANNELS]
    ]
    w = _session().orderBy(*order)
    prev = F.lag("device_ts_s").over(w)
    return (
        samples.withColumn("_prev_ts", prev)
        .filter(F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("device_ts_s")))
        .drop("_prev_ts")
    )


def add_time_axis(samples: DataFrame) -> DataFrame:
    """``t_s`` since the session's first sample; ``dt_s`` gap to the previous one."""
    w = _session().orderBy("device_ts_s")
    return samples.withColumn(
        "t_s", F.col("device_ts_s") - F.min("device_ts_s").over(_session())
    ).withColumn("dt_s", F.col("device_ts_s") - F.lag("device_ts_s").over(w))


def split_segments(samples: DataFrame, max_gap_s: float | None = 1.0) -> DataFrame:
    """Number gap-free stretches: a gap above ``max_gap_s`` opens a segment.

    Ids start at 0, a missing gap never opens one, and ``t_s`` keeps running
    across segments. ``max_gap_s=None`` keeps one segment per session.
    """
    if max_gap_s is None:
        seg = F.lit(0).cast("bigint")
    else:
        opens = F.when(F.col("dt_s") > F.lit(float(max_gap_s)), 1).otherwise(0)
        w = _session().orderBy("device_ts_s").rowsBetween(Window.unboundedPreceding, 0)
        seg = F.sum(opens).over(w).cast("bigint")
    cols = [c for c in samples.columns if c != "session_id"]
    return samples.withColumn("segment_id", seg).select("session_id", "segment_id", *cols)


def resample(samples: DataFrame, sample_hz: float = 10.0) -> DataFrame:
    """Put each segment on a uniform grid ``t0 + k / sample_hz`` (whole microseconds).

    The segment's raw times and grid times form one ordered list; numeric
    columns are interpolated linearly by position in that list (not by time)
    between the nearest non-missing neighbours, and take the nearest value at
    the edges. Only grid rows are returned. ``host_ts`` is rebuilt from the
    segment's first host time, ``dt_s`` is kept only where a grid time hits a
    raw time, and one-row segments pass through. ``sample_hz <= 0`` disables it.

    Neighbours and positions are found among the raw rows, each of which then expands to
    the grid points since the one before, so the merged list is never built and the result
    stays in the session partitioning.
    """
    if not sample_hz or sample_hz <= 0:
        return samples
    hz = float(sample_hz)
    order = _segment().orderBy("t_s")
    base = (
        samples.withColumn("_t_us", to_micros(F.col("t_s")))
        .withColumn("_t0", F.min("t_s").over(_segment()))
        .withColumn("_t0_us", F.min("_t_us").over(_segment()))
        .withColumn("_single", F.count(F.lit(1)).over(_segment()) == 1)
        .withColumn("_host0", F.min_by("host_ts", "t_s").over(_segment()))
        .withColumn("_prev_us", F.lag("_t_us").over(order))
    )

    def tick(k):
        return F.round((F.col("_t0") + k / F.lit(hz)) * F.lit(1_000_000.0)).cast("bigint")

    def steps(us: str):
        return (F.col(us) - F.col("_t0_us")) * hz / 1e6

    # The grid indexes strictly between two raw times; ticks are rounded, so those near an
    # end are compared with it.
    low, high = F.floor(steps("_prev_us")), F.ceil(steps("_t_us"))
    first = low + sum((tick(low + i) <= F.col("_prev_us")).cast("bigint") for i in (0, 1))
    last = high + 1 - sum((tick(high + i) >= F.col("_t_us")).cast("bigint") for i in (1, 0, -1))
    ranged = base.withColumn("_first", first).withColumn("_last", last).withColumn(
        "_between", F.coalesce(F.greatest(F.col("_last") - F.col("_first") + 1, F.lit(0)), F.lit(0))
    ).withColumn("_pos", F.sum(F.col("_between") + 1).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))

    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = _segment().orderBy(F.col("t_s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    own = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v")))
           for c in _DOUBLES}
    known = ranged.select(
        "*", *[F.last(v, ignorenulls=True).over(before).alias(f"_{c}_prev") for c, v in own.items()]
    ).select("*", *[F.last(v, ignorenulls=True).over(onwards).alias(f"_{c}_next")
                    for c, v in own.items()])

    # A NULL index stands for the raw row itself, kept where it lies on the grid.
    none = F.array().cast("array<bigint>")
    near = F.round(steps("_t_us")).cast("bigint")
    ks = F.concat(
        F.when(F.col("_between") > 0, F.sequence("_first", "_last")).otherwise(none),
        F.when(F.col("_single") | (tick(near) == F.col("_t_us")),
               F.array(F.lit(None).cast("bigint"))).otherwise(none))
    points = known.withColumn("_k", F.explode(ks)).withColumn("_raw", F.col("_k").isNull()).withColumn(
        "_g_us", F.when(F.col("_raw"), F.col("_t_us")).otherwise(tick(F.col("_k")))
    ).withColumn("_at", F.when(F.col("_raw"), F.col("_pos")).otherwise(
        F.col("_pos") - 1 - (F.col("_last") - F.col("_k"))))

    def value(c: str):
        p, n = F.col(f"_{c}_prev"), F.col(f"_{c}_next")
        frac = (F.col("_at") - p["p"]).cast("double") / (n["p"] - p["p"]).cast("double")
        return (
            F.when(F.col("_raw") & F.col(c).isNotNull(), F.col(c))
            .when(p.isNotNull() & n.isNotNull(), p["v"] + (n["v"] - p["v"]) * frac)
            .when(p.isNotNull(), p["v"])
            .otherwise(n["v"])
        )

    host = F.expr("timestampadd(MICROSECOND, _g_us - _t0_us, _host0)")
    return points.select(
        "session_id",
        "segment_id",
        F.when(F.col("_single"), F.col("host_ts")).otherwise(host).alias("host_ts"),
        *[value(c).alias(c) for c in _DOUBLES],
        F.when(F.col("_single"), F.col("t_s")).otherwise(F.col("_g_us") / F.lit(1_000_000.0)).alias("t_s"),
        F.when(F.col("_raw"), F.col("dt_s")).alias("dt_s"),
    )


def add_magnitudes(samples: DataFrame) -> DataFrame:
    """Euclidean norms of acceleration and rotation; NULL if a part is NULL."""
    a = F.sqrt(F.col("ax") ** 2 + F.col("ay") ** 2 + F.col("az") ** 2)
    g = F.sqrt(F.col("gx") ** 2 + F.col("gy") ** 2 + F.col("gz") ** 2)
    return samples.withColumn("a_mag", a).withColumn("g_mag", g)


def add_deltas(samples: DataFrame) -> DataFrame:
    """First differences within a segment; 0 on the first row or a missing operand."""
    w = _segment().orderBy("t_s")
    out = samples
    for c in ["tof_mm", "a_mag", "g_mag"]:
        out = out.withColumn(f"{c}_diff", F.coalesce(F.col(c) - F.lag(c).over(w), F.lit(0.0)))
    return out
