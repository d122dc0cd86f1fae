"""Typed schemas of the stored tables, logs and intermediate stages."""

from __future__ import annotations

from pyspark.sql import types as T

CHANNELS = ["tof_mm", "ax", "ay", "az", "gx", "gy", "gz"]
MOTION = ["ax", "ay", "az", "gx", "gy", "gz"]

# Channels summarised per window, in the order their features are laid out.
FEATURE_CHANNELS = [
    "tof_mm", "ax", "ay", "az", "gx", "gy", "gz",
    "a_mag", "g_mag", "tof_mm_diff", "a_mag_diff", "g_mag_diff",
]
# Statistics per channel, in layout order; a feature is named <channel>_<stat>.
FEATURE_STATS = ["mean", "std", "min", "max", "range"]
FEATURE_SUFFIXES = tuple(f"_{s}" for s in FEATURE_STATS)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()

TABLES: dict[str, T.StructType] = {
    "users": _s(("id", L), ("username", S), ("created_at", TS)),
    "rep_sessions": _s(("id", L), ("user_id", L), ("reps", I), ("scope", S), ("source", S),
                       ("created_at", TS)),
    "device_tokens": _s(("id", L), ("user_id", L), ("token_hash", S), ("created_at", TS)),
    "friendships": _s(("user_id", L), ("friend_user_id", L), ("created_at", TS)),
    "friend_requests": _s(("id", L), ("sender_user_id", L), ("receiver_user_id", L), ("status", S),
                          ("created_at", TS), ("responded_at", TS)),
    "refresh_tokens": _s(("id", L), ("user_id", L), ("token_hash", S), ("expires_at", TS),
                         ("revoked_at", TS), ("created_at", TS), ("device_label", S)),
    "samples": _s(("file_name", S), ("host_ts", NTZ), ("device_ts_s", D),
                  *[(c, D) for c in CHANNELS]),
    "device_events": _s(("file_name", S), ("host_ts", NTZ), ("device_ts_ms", L), ("event", S),
                        ("value", D), ("state", S)),
    "device_lines": _s(("device_id", S), ("ts", TS), ("seq", L), ("line", S)),
    "readings": _s(("device_id", S), ("ts", TS), ("seq", L), ("device_ts_ms", L),
                   *[(c, D) for c in CHANNELS]),
    "device_commands": _s(("device_id", S), ("ts", TS), ("seq", L), ("device_ts_ms", L),
                          ("command", S)),
    "api_requests": _s(("req_id", L), ("ts", TS), ("remote_addr", S), ("method", S), ("path", S),
                       ("user_id", L), ("device_token", S), ("body", S)),
}

SOCIAL_TABLES = ["users", "rep_sessions", "device_tokens", "friendships", "friend_requests",
                 "refresh_tokens"]

# Raw capture sample rows once the recording id is known.
SAMPLE_COLUMNS = ["session_id", "host_ts", "device_ts_s", *CHANNELS]
PREPARED_COLUMNS = ["session_id", "segment_id", "host_ts", "device_ts_s", *CHANNELS, "t_s", "dt_s",
                    "a_mag", "g_mag", "tof_mm_diff", "a_mag_diff", "g_mag_diff"]
DECODED_SAMPLE_COLUMNS = ["device_id", "ts", "seq", "device_ts_s", *CHANNELS]

PREPARED_SCHEMA = _s(("session_id", S), ("segment_id", L), ("host_ts", NTZ), ("device_ts_s", D),
                     *[(c, D) for c in CHANNELS], ("t_s", D), ("dt_s", D), ("a_mag", D),
                     ("g_mag", D), ("tof_mm_diff", D), ("a_mag_diff", D), ("g_mag_diff", D))


def feature_names() -> list[str]:
    """Window feature names in table layout order."""
    return [f"{c}_{s}" for c in FEATURE_CHANNELS for s in FEATURE_STATS]
