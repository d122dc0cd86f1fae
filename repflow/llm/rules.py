"""Quality rules whose false rejections are bounded, stratum by stratum.

Texts are split into strata by length. On one third of the labelled rows, each
rule proposes the cutoff that best parts bad from good documents. The rest of
the labelled rows is a holdout: the proposed set of cutoffs is loosened step by
step until an exact binomial test shows that, in its stratum, it rejects less
than ``MAX_FALSE_REJECTION`` of the good documents. The error level is shared
among the strata (Bonferroni), so all bounds hold together with the stated
confidence. A stratum with too few labels to prove anything gets no rules.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.llm.corpus import id_remainder, read_table, stored
from repflow.llm.statistics import with_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
STRATUM_WORDS = [100, 500]  # texts of up to 99, of 100 to 499, and of 500 words or more
MAX_FALSE_REJECTION = 0.05
ERROR_LEVEL = 0.05
GRID = 100  # cutoffs x / (1 + x) = 0.01, 0.02, ... for a rate x

#: Rates that are high in bad texts.
RULES = {
    "symbols": "n_symbols / n_words",
    "upper_case": "n_upper / (n_lower + 1)",
    "exclaims": "n_exclaims / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}


def binomial_tail(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials of chance ``p``."""
    if n == 0 or k >= n:
        return 1.0
    i = np.arange(k)
    steps = np.log(n - i) - np.log(i + 1) + np.log(p) - np.log1p(-p)
    return float(min(1.0, np.exp(n * np.log1p(-p) + np.concatenate([[0.0], steps.cumsum()])).sum()))


def propose_cutoff(good: np.ndarray, bad: np.ndarray) -> int | None:
    """Grid step from which a rule rejects, given counts per step for both labels.

    A rejected good document weighs as much as ten bad ones. Of equally good
    cutoffs the middle one is taken; None if no cutoff is worth its losses.
    """
    gain = bad[::-1].cumsum()[::-1] / max(bad.sum(), 1) - 10 * good[::-1].cumsum()[::-1] / max(
        good.sum(), 1)
    if gain.max() <= 0.01:
        return None
    best = np.flatnonzero(gain == gain.max())
    return int(best[len(best) // 2])


def proven_slack(excess: dict[int, int], strata: int, max_rate: float = MAX_FALSE_REJECTION,
                 level: float = ERROR_LEVEL) -> int | None:
    """How many grid steps the proposed cutoffs must be loosened.

    ``excess`` counts a stratum's good holdout documents by the steps by which they
    exceed the cutoffs. From the loosest set on, each is tested at ``level / strata``;
    the last one before a failure holds. None if not even rejecting nobody is proven.
    """
    total = sum(excess.values())
    held = None
    for slack in range(GRID, -1, -1):
        lost = sum(n for steps, n in excess.items() if steps >= slack)
        if binomial_tail(lost, total, max_rate) > level / strata:
            break
        held = slack
    return held


def _stratum() -> Column:
    return sum((F.col("n_words") >= n).cast("int") for n in STRATUM_WORDS)


def _excess(cutoffs: dict[tuple[int, str], int]) -> Column:
    """Most steps by which a document exceeds a cutoff of its stratum (-GRID: none)."""
    over = [F.when(F.col("stratum") == s, F.col(rule) - cut) for (s, rule), cut in cutoffs.items()]
    return F.coalesce(F.greatest(*over, F.lit(-GRID), F.lit(-GRID)), F.lit(-GRID))


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``) by its whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 10 words, or over 20 % of them repeated)
    and ``kept``. NULL and empty texts fail the base test. Repeated ids are judged row
    by row; labels that are NULL or contradict each other for one id are left out;
    without labels only the base test rejects.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = stored(with_statistics(docs), "rule-statistics").withColumn("base_failed", failed)
    steps = [F.coalesce(F.floor(GRID * rate / (1 + rate)), F.lit(0)).cast("int").alias(rule)
             for rule, rate in ((r, F.when(F.col("n_words") > 0, F.expr(x))) for r, x in RULES.items())]
    judged = judged.select("*", _stratum().alias("stratum"), *steps)

    known = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
             .where("quality = _most").drop("_most"))
    labelled = stored(
        judged.where(~F.col("base_failed")).join(known, "doc_id").select(
            "stratum", "quality", *RULES, (id_remainder("doc_id", 3) != 0).alias("holdout")),
        "rule-labels")
    # A count for each stratum, label, rule and grid step: its size is fixed.
    counts = (labelled.where("not holdout")
              .select("stratum", "quality", F.explode(F.array(*[
                  F.struct(F.lit(r).alias("rule"), F.col(r).alias("step")) for r in RULES])))
              .groupBy("stratum", "quality", "col.rule", "col.step").count().collect())
    table = {}
    for row in counts:
        table.setdefault((row["stratum"], row["rule"]), np.zeros((2, GRID + 1)))[
            row["quality"], row["step"]] += row["count"]
    cutoffs = {key: cut for key, (bad, good) in sorted(table.items())
               if (cut := propose_cutoff(good, bad)) is not None}

    excess = {}
    for row in (labelled.where("holdout and quality = 1")
                .groupBy("stratum", _excess(cutoffs).alias("steps")).count().collect()):
        excess.setdefault(row["stratum"], {})[row["steps"]] = row["count"]
    slack = {s: proven_slack(counts, len(STRATUM_WORDS) + 1) for s, counts in excess.items()}
    final = {(s, rule): cut + slack[s] for (s, rule), cut in cutoffs.items()
             if slack.get(s) is not None}
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (_excess(final) < 0)).alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all ``documents``, with cutoffs proven on ``labels``."""
    return apply_rules(read_table(spark, data_dir, "documents"),
                       read_table(spark, data_dir, "labels"))
