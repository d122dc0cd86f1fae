"""Column expressions shared by the jobs."""

from repflow.functions.text import (
    is_decimal_integer,
    is_number,
    parse_number,
    recording_id,
    strip_unicode,
)
from repflow.functions.timecols import from_micros, month_cutoff, to_micros, window_cutoff

__all__ = [
    "from_micros",
    "is_decimal_integer",
    "is_number",
    "month_cutoff",
    "parse_number",
    "recording_id",
    "strip_unicode",
    "to_micros",
    "window_cutoff",
]
