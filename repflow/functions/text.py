"""String rules: Unicode trimming, number literals and recording ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (what Go's TrimSpace and Python's
# str.strip remove); (?U) makes Java's \s follow the Unicode definition.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A decimal literal with optional sign, fraction and exponent, or nan / inf /
# infinity in any case, with white space around it.
NUMBER_PATTERN = (
    r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"
)
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, CR and LF included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_number(col: Column) -> Column:
    return col.rlike(NUMBER_PATTERN)


def is_decimal_integer(col: Column) -> Column:
    return col.rlike(INTEGER_PATTERN)


def parse_number(col: Column) -> Column:
    """The double value of a number literal (see ``is_number``), else NULL.

    The cast knows all literals but a signed ``nan``. Plain digits need no pattern.
    """
    plain = F.translate(col, "0123456789.-", "") == ""
    unsigned_nan = F.regexp_replace(F.lower(F.trim(col)), "^[+-]nan$", "nan")
    return F.when(plain, col.try_cast("double")).when(
        is_number(col), unsigned_nan.try_cast("double"))


def recording_id(file_name: Column | str) -> Column:
    """Recording id of a capture file: the first ``session<digits>`` in the
    file's stem (base name without its last extension), else the whole stem."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.substring_index(c, "/", -1)
    stem = F.regexp_replace(base, r"(.)\.[^.]*$", "$1")
    found = F.regexp_extract(stem, r"session[0-9]+", 0)
    return F.when(found != "", found).otherwise(stem)
