"""Cutting a device's line log into recordings, each a session of its own.

A recording begins at the line that turns the device's recording flag on and ends at the next
line that turns it off. Since the flag stays on until then, all lines between two
off-markers hold one recording at most. So one look back for the last off-marker places
every line, and what is left has one row for each off-marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repflow.functions.text import parse_number
from repflow.operators import telemetry as T
from repflow.operators.keyed import carry_last
from repflow.schemas import CHANNELS, MOTION

LOG_START = -(1 << 62)
PRINTED_DIGITS = {"device_ts_s": 3, "tof_mm": 2, **dict.fromkeys(MOTION, 4)}


def printed(samples: DataFrame) -> DataFrame:
    """``samples`` with the values that capture files keep of them."""
    return samples.withColumns(
        {name: parse_number(T.fixed_digits(name, digits)) for name, digits in PRINTED_DIGITS.items()})


def cut_recordings(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Recordings of all devices, their samples and their events.

    Returns one row per recording (``device_id``, ``session_id``, ``start_seq``,
    ``started_at``), also if it is still open at the end of the log or has no samples; its
    samples, with the values that capture files keep; and its events, from the end of the
    recording before to its own end, both in the layout of capture tables. Repeated lines
    count once; an empty log gives no recordings.
    """
    marked = T.unique_lines(lines).withColumn("_on", T.recording_marker())
    off = F.when(~F.col("_on"), F.col("seq"))
    placed = carry_last(marked.withColumn("_off", off), "device_id", "seq", "_off", "stretch").drop(
        "_off").withColumn("stretch", F.coalesce("stretch", F.lit(LOG_START))).checkpoint()

    in_order = Window.partitionBy("device_id").orderBy("stretch")
    stretches = placed.groupBy("device_id", "stretch").agg(
        F.min(F.when(F.col("_on"), F.struct("seq", "ts"))).alias("start")).withColumn(
        "end", F.lead("stretch").over(in_order))
    recordings = stretches.where("start is not null").select(
        "device_id", "stretch", F.col("start.seq").alias("start_seq"), F.col("start.ts").alias("started_at"),
        F.concat(F.lit("session"), F.col("start.seq")).alias("session_id"),
        F.lag("end", 1, LOG_START).over(in_order).alias("after")).checkpoint()

    host = F.to_timestamp_ntz(T.host_time_text(F.col("ts")))
    samples = T.sample_rows(placed, "stretch").join(
        recordings.select("device_id", "stretch", "session_id", "start_seq"), ["device_id", "stretch"]
    ).where("seq > start_seq").select("device_id", "session_id", "seq", "ts", host.alias("host_ts"),
                                      "device_ts_s", *CHANNELS)

    # An event belongs to the last recording that follows an end before it; the line that
    # ends a recording is still its own, so ends count half a step later.
    events = T.decode_event_lines(lines)
    step = F.col("seq") * 2
    fields = F.struct("seq", "ts", "device_ts_ms", "event", "value", "state")
    begins = recordings.select("device_id", (F.col("after") * 2 + 1).alias("at"),
                               F.struct("session_id").alias("own"))
    both = events.select("device_id", step.alias("at"), fields.alias("e")).unionByName(
        begins, allowMissingColumns=True)
    owned = carry_last(both, "device_id", "at", "own", "of").where("e is not null and of is not null")
    last = recordings.join(stretches.select("device_id", "stretch", "end"), ["device_id", "stretch"]
                           ).select("session_id", "end")
    owned = owned.select("device_id", "of.session_id", "e.*").join(last, "session_id").where(
        "end is null or seq <= end").drop("end")
    return (recordings.select("device_id", "session_id", "start_seq", "started_at"), printed(samples),
            owned.withColumn("host_ts", host))
