"""Document quality: histogram gradient-boosted trees over text statistics.

Statistics of every document are computed once on the executors and stored.
The trees are fitted on a bounded sample of the labelled rows, flattened into
arrays, and applied to Arrow batches by walking all rows down all trees at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.llm.corpus import id_remainder, read_table, stored
from repflow.llm.statistics import COUNTS, text_statistics, with_statistics

MAX_TRAINING_ROWS = 50_000
KEEP_SCORE = 0.3
HELD_OUT_DIVISOR = 5


class Forest(NamedTuple):
    """Complete trees of one depth: node ``i`` has children ``2i+1`` and ``2i+2``."""

    prior: float
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray      # go left while value <= cut
    leaf: np.ndarray     # trees x leaves, in log-odds


def features(counts: pd.DataFrame) -> np.ndarray:
    """Sizes on a log scale and shares that don't depend on length."""
    c = {name: counts[name].to_numpy(np.float64) for name in COUNTS}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    letters = np.maximum(c["n_upper"] + c["n_lower"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words,
        c["n_dup_lines"] / np.maximum(c["n_lines"], 1), c["n_repeat_words"] / words,
        c["n_distinct_words"] / words, c["n_upper"] / letters, c["n_digits"] / chars,
        c["n_stops"] / words, c["n_exclaims"] / words, c["n_commas"] / words,
        c["n_non_ascii"] / chars, words / np.maximum(c["n_lines"], 1),
    ])


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
               rate: float = 0.15, l2: float = 1.0) -> Forest:
    """Boosted trees for the logistic loss, split on histograms of ``bins`` quantile bins.

    Without rows, or with labels of one kind only, no split has a gain and every
    score is the smoothed share of label 1.
    """
    prior = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int32)
    cut = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not len(y) or y.min() == y.max():
        return Forest(prior, feature, cut, leaf)
    edges = [np.unique(np.quantile(col, np.linspace(0, 1, bins + 1)[1:-1])) for col in x.T]
    codes = [np.searchsorted(e, col) for e, col in zip(edges, x.T)]
    margin = np.full(len(y), prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, code in enumerate(codes):
                key, size = (node - first) * bins + code, width * bins
                g = np.bincount(key, grad, size).reshape(width, bins)
                h = np.bincount(key, hess, size).reshape(width, bins)
                gl, hl = g.cumsum(1), h.cumsum(1)
                ga, ha = gl[:, -1:], hl[:, -1:]
                gain = gl**2 / (hl + l2) + (ga - gl) ** 2 / (ha - hl + l2) - ga**2 / (ha + l2)
                gain = gain[:, : len(edges[f])]
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                for k in np.flatnonzero(top > best):
                    best[k], feature[t, first + k], cut[t, first + k] = top[k], f, edges[f][at[k]]
            node = _step(x, node, feature[t], cut[t])
        at = node - inner
        g, h = np.bincount(at, grad, inner + 1), np.bincount(at, hess, inner + 1)
        leaf[t] = rate * g / (h + l2)
        margin += leaf[t][at]
    return Forest(prior, feature, cut, leaf)


def _step(x: np.ndarray, node: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    return 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])


def forest_scores(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row."""
    margin = np.full(len(x), forest.prior)
    inner = forest.feature.shape[1]
    for feature, cut, leaf in zip(forest.feature, forest.cut, forest.leaf):
        node = np.zeros(len(x), np.int64)
        while len(node) and node[0] < inner:  # all rows are on the same level
            node = _step(x, node, feature, cut)
        margin += leaf[node - inner]
    return 1 / (1 + np.exp(-margin))


def fit_quality(counts: DataFrame, labels: DataFrame,
                max_training_rows: int = MAX_TRAINING_ROWS) -> Forest:
    """Fit trees on the labelled rows of ``counts`` (``doc_id`` and statistics).

    One in five ids (by CRC-32) is held out. The fit takes at most ``max_training_rows``
    rows, those with the lowest hashed ids. Labels that are NULL or contradict each other
    for one id are left out.
    """
    known = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
             .where("quality = _most").drop("_most"))
    sample = (counts.where(id_remainder("doc_id", HELD_OUT_DIVISOR) != 0).join(known, "doc_id")
              .orderBy(F.xxhash64("doc_id"), *COUNTS).limit(max_training_rows).toPandas())
    return fit_forest(features(sample), sample["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, labels: DataFrame,
                  max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Quality score of every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` gives ``quality`` 0 or 1 for some ids; nothing but the text enters a score.
    Empty and NULL texts are scored like any other, and repeated ids row by row; without
    usable labels every score is 0.5.

    Returns ``doc_id``, ``held_out`` (not used in the fit), ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.3).
    """
    counts = stored(with_statistics(docs), "text-statistics")
    forest = fit_quality(counts, labels, max_training_rows)

    @F.pandas_udf("double")
    def score(columns: pd.DataFrame) -> pd.Series:
        return pd.Series(forest_scores(forest, features(columns)))

    return counts.select(
        "doc_id", (id_remainder("doc_id", HELD_OUT_DIVISOR) == 0).alias("held_out"),
        score(F.struct(*COUNTS)).alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score 0.3 or more, with all their columns."""
    forest = fit_quality(stored(with_statistics(docs), "text-statistics"), labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        counts = pd.DataFrame([text_statistics(t) for t in texts], columns=COUNTS)
        return pd.Series(forest_scores(forest, features(counts)))

    return docs.where(score("text") >= KEEP_SCORE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from ``labels``."""
    return score_quality(read_table(spark, data_dir, "documents"),
                         read_table(spark, data_dir, "labels"))
