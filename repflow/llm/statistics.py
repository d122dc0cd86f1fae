"""Statistics of one whole text, shared by the quality operators.

A word is a run of characters other than ASCII white space. All counts come
from the UTF-8 bytes: a histogram of bytes gives every ASCII character class
and, without continuation bytes, the number of code points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_distinct_words", "n_upper", "n_lower", "n_digits", "n_stops", "n_exclaims",
          "n_commas", "n_non_ascii"]


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words lying in a ``width``-word window whose words occur twice or more."""
    n = len(words)
    if n <= width:
        return 0
    code = np.fromiter(map(hash, words), np.int64, n)
    window = code[: n - width + 1].copy()
    for k in range(1, width):
        window *= 0x5851F42D4C957F2D  # an odd 64-bit multiplier; products wrap
        window += code[k : n - width + 1 + k]
    order = np.sort(window)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    edge = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(np.isin(window, twice))
    edge[starts] += 1
    edge[starts + width] -= 1
    return int((np.cumsum(edge) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text (NULL counts as empty)."""
    raw = (text or "").encode("utf-8", "replace")
    n = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    continued = int(n[0x80:0xC0].sum())
    return (
        len(words), len(raw) - continued - int(n[list(WHITE_SPACE)].sum()),
        int(n[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated_window_words(words),
        len(lines), len(set(words)), int(n[65:91].sum()), int(n[97:123].sum()),
        int(n[48:58].sum()), int(n[46]), int(n[33]), int(n[44]), int(n[0xC0:].sum()),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` columns of every row's whole ``text``."""

    @F.pandas_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=COUNTS)

    return docs.select("doc_id", measure("text").alias("s")).select("doc_id", "s.*")
