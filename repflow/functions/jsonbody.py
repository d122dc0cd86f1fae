"""Decoding of API request bodies under the server's JSON rules.

A body must start with one JSON object (text after it is ignored); the literal ``null``
counts as an object without keys, except at sign-up. Keys match
field names case-insensitively and the last repeated key wins. An integer
field accepts only an integer literal that fits in 64 bits, a string field
only a string; ``null`` leaves the field at its zero value, unknown keys are
ignored, and anything else (a NULL or empty body, broken JSON, a fraction, a
quoted number, ``NaN``) makes the whole body invalid.

Spark's ``from_json`` cannot tell ``5`` from ``"5"`` or ``5.0`` for an integer
field and has no case-insensitive, last-wins key matching, so this is a
vectorised pandas UDF: Arrow batches in, one struct per body out.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks get this module's code with the UDF, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field name -> "int" or "str", per request kind, as the server declares them.
REP_FIELDS = {"reps": "int", "source": "str", "scope": "str"}
AUTH_FIELDS = {"username": "str", "password": "str"}
TOKEN_FIELDS = {"token": "str"}
FRIEND_FIELDS = {"username": "str"}

BODY_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("reps", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("token", T.StringType()),
])
_INT64 = (-(2 ** 63), 2 ** 63 - 1)
_JSON_SPACE = " \t\r\n"


class _Obj(list):
    """Key/value pairs of one JSON object, in document order."""


class _Fraction(float):
    """A number literal with a fraction or exponent."""


_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _reject(_text):
    raise ValueError("non-standard constant")


def make_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(object_pairs_hook=_Obj, parse_float=_Fraction,
                            parse_constant=_reject)


def decode_one(text: str | None, fields: dict[str, str],
               decoder: json.JSONDecoder | None = None, null_body: bool = True) -> dict:
    """Decode one body for the given field spec; ``ok`` is False when invalid.

    ``null_body`` tells whether a body that is ``null`` is valid, as an object without keys.
    """
    decoder = decoder or make_decoder()
    out = {"ok": False, "reps": None, "source": None, "scope": None, "username": None,
           "token": None}
    if text is None:
        return out
    s = text.lstrip(_JSON_SPACE)
    if not s:
        return out
    try:
        obj, _ = decoder.raw_decode(s)
    except (ValueError, RecursionError):
        return out
    if obj is None and null_body:
        obj = _Obj()
    if not isinstance(obj, _Obj):
        return out
    values = {name: (0 if kind == "int" else "") for name, kind in fields.items()}
    folded = {name.casefold(): name for name in fields}
    for key, value in obj:
        name = folded.get(key.casefold())
        if name is None or value is None:
            continue
        kind = fields[name]
        if kind == "int":
            if isinstance(value, bool) or not isinstance(value, int) or isinstance(value, _Fraction):
                return out
            if not _INT64[0] <= value <= _INT64[1]:
                return out
        elif not isinstance(value, str):
            return out
        else:
            value = _LONE_SURROGATE.sub("\ufffd", value)  # half a character can't be stored
        values[name] = value
    out.update(values)
    out["ok"] = True
    return out


def _decoder_udf(fields: dict[str, str], null_body: bool):
    @F.pandas_udf(BODY_TYPE)
    def decode(bodies: pd.Series) -> pd.DataFrame:
        decoder = make_decoder()
        rows = [decode_one(None if b is None or b is pd.NA else b, fields, decoder,
                           null_body) for b in bodies]
        frame = pd.DataFrame(rows, columns=[f.name for f in BODY_TYPE.fields])
        frame["reps"] = frame["reps"].astype("Int64")
        return frame

    return decode


def decode_body(body: Column, fields: dict[str, str], null_body: bool = True) -> Column:
    """Struct ``(ok, reps, source, scope, username, token)`` for each body."""
    return _decoder_udf(dict(fields), null_body)(body)
