"""Removal of passages that also stand elsewhere, by factoring against reference blocks.

A passage repeats if ``WINDOW`` successive words of it start at another place of the
corpus too. Every text is a reference for every other one:

1. Each window names its anchor, the run of ``ANCHOR`` words in it with the lowest
   hash. Equal windows have equal anchors, so anchors found once in the corpus rule
   out their windows. The anchors that remain are the index of the reference blocks.
2. A text is factored against the index: each stretch of windows with indexed anchors
   is a factor, as long as it can be. Where factors begin and end, words may match no
   single reference, so the windows of the factors are counted exactly. Windows that
   turn out to be alone are cut off the factors again.
3. Every word that a remaining window covers is removed.

Of equal texts only one is factored. Only hashes, positions and, once, the texts are
shuffled; counts are summed before the shuffle, so a passage that stands in a third of
all texts is no heavier than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.llm.corpus import packed, read_table, stored, unpacked
from repflow.llm.words import run_hashes, sliding_min, word_bounds, word_hashes

WINDOW = 35
ANCHOR = 12


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all anchor-sized runs, and the anchor of each window."""
    size = min(ANCHOR, window)
    runs = run_hashes(words, size).view(np.int64)
    return runs, sliding_min(runs, window - size + 1)


def anchors_of(text: str | None, window: int) -> np.ndarray:
    """The anchors of a text, twice if the text itself repeats them."""
    runs, anchors = window_anchors(word_hashes(text), window)
    anchors = np.unique(anchors)
    if not len(anchors):
        return anchors
    runs = np.sort(runs)
    again = np.searchsorted(runs, anchors, "right") - np.searchsorted(runs, anchors) > 1
    return np.concatenate([anchors, anchors[again]])


def covered(starts: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Which words the windows at ``starts`` cover."""
    edge = np.zeros(n_words + 1, np.int64)
    edge[starts] += 1
    edge[starts + window] -= 1
    return edge.cumsum()[:-1] > 0


def repeated_words(text: str, indexed: np.ndarray | None, alone: np.ndarray | None,
                   copied: bool, window: int) -> np.ndarray:
    """Which words of ``text`` are repeated, from what is known of its anchors and windows."""
    words = word_hashes(text)
    if copied:
        return np.full(len(words), len(words) >= window)
    if indexed is None:
        return np.zeros(len(words), bool)
    factor = np.isin(window_anchors(words, window)[1], indexed)
    if alone is not None:
        factor[alone] = False
    return covered(np.flatnonzero(factor), window, len(words))


def with_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to ``docs`` what ``repeated_words`` needs: ``_indexed``, ``_alone``, ``_copied``.

    Rows are told apart by their id and text, so repeated and NULL ids are no special
    case; rows that repeat as a whole are copies of each other. ``text`` comes back as it
    crosses the network, ``packed``.
    """

    @F.pandas_udf("array<bigint>")
    def anchors(texts: pd.Series) -> pd.Series:
        return pd.Series([anchors_of(text, window) for text in texts], dtype=object)

    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = stored(keyed.select("_row", F.xxhash64("text").alias("same"),
                                anchors("text").alias("anchors")), "anchors")
    found = found.where(F.size("anchors") > 0)
    sent = keyed.withColumn("text", packed("text"))
    texts = found.groupBy("same").agg(F.count("*").alias("copies"), F.min("_row").alias("_row"))
    copied = (found.select("_row", "same").join(texts.where("copies > 1").select("same"), "same")
              .select("_row").distinct())
    each = (found.join(texts.select("_row", "copies"), "_row")
            .dropDuplicates(["_row"]).select("_row", "copies", F.explode("anchors").alias("anchor")))
    index = each.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    indexed = stored(each.join(index, "anchor").groupBy("_row").agg(
        F.first("copies").alias("copies"), F.collect_set("anchor").alias("_indexed")), "indexed")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, copies, text, known in zip(batch["_row"], batch["copies"],
                                                unpacked(batch["text"]), batch["_indexed"]):
                words = word_hashes(text)
                start = np.flatnonzero(np.isin(window_anchors(words, window)[1], known))
                yield pd.DataFrame({"hash": run_hashes(words, window).view(np.int64)[start],
                                    "copies": copies, "_row": row, "start": start})

    alone = (
        sent.select("_row", "text").join(indexed, "_row")
        .select("_row", "copies", "text", "_indexed")
        .mapInPandas(windows, "hash bigint, copies bigint, _row bigint, start int")
        .groupBy("hash").agg(F.sum("copies").alias("n"), F.min("_row").alias("_row"),
                             F.min("start").alias("start"))
        .where("n = 1").groupBy("_row").agg(F.collect_list("start").alias("_alone")))
    facts = stored(
        indexed.select("_row", "_indexed").join(alone, "_row", "left")
        .join(copied.withColumn("_copied", F.lit(True)), "_row", "full"), "repeats")
    return sent.join(facts, "_row", "left").withColumn(
        "_copied", F.coalesce("_copied", F.lit(False))).drop("_row")


def measure_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Count and remove the repeated words of every row of ``docs`` (``doc_id``, ``text``).

    A word goes if it lies in ``window`` successive words whose like starts anywhere
    else, also in the same text; every occurrence goes. NULL and empty texts, and texts
    shorter than the window, lose nothing.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of the
    words that stay, joined by one space.
    """

    @F.pandas_udf("n_words bigint, n_removed bigint, kept_sha256 string")
    def measure(texts: pd.Series, indexed: pd.Series, alone: pd.Series,
                copied: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *known in zip(unpacked(texts), indexed, alone, copied):
            gone = repeated_words(text, *known, window)
            words = (text or "").encode("utf-8", "replace").split()
            if gone.any():
                words = [words[i] for i in np.flatnonzero(~gone)]
            rows.append((len(gone), int(gone.sum()), hashlib.sha256(b" ".join(words)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])

    return with_repeats(docs.select("doc_id", "text"), window).select(
        "doc_id", measure("text", "_indexed", "_alone", "_copied").alias("m")).select(
        "doc_id", "m.*")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the repeated words cut out of ``text``, other columns as they are.

    White space before the words that stay is kept; texts without repeats don't change.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, indexed: pd.Series, alone: pd.Series, copied: pd.Series) -> pd.Series:
        out = []
        for text, *known in zip(unpacked(texts), indexed, alone, copied):
            gone = repeated_words(text, *known, window)
            if gone.any():
                raw = text.encode("utf-8", "replace")
                _, end = word_bounds(np.frombuffer(raw, np.uint8))
                begin = np.concatenate([[0], end[:-1]])
                turn = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
                text = b"".join(raw[begin[a] : end[b - 1]]
                                for a, b in zip(turn[::2], turn[1::2])).decode().strip()
            out.append(text)
        return pd.Series(out, dtype=object)

    return with_repeats(docs, window).withColumn(
        "text", cut("text", "_indexed", "_alone", "_copied")).select(docs.columns)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of 35 words in all ``documents``."""
    return measure_repeats(read_table(spark, data_dir, "documents"))
