"""Language-model scores from a hashed maximum-entropy model.

A word's probability is that of its class after the words before it, times that of the
word within its class. Classes come from word endings, which mark language and grammar.
The first factor is a softmax over hashed features: the word before, the classes of the
two words before, and skip features, the classes of words further back. The second needs
only the word's own weight, whose best value is its smoothed share of the class.

Word counts cover all training texts. Texts are dealt out into blocks; each block sends
the counts of its own words, and gets back the totals of those that other blocks have too.
So no table of all words is ever in one place. The softmax is trained by gradient steps on
all partitions at once, whose changes are averaged by Spark after each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.llm.corpus import id_remainder, read_table, stored
from repflow.llm.words import BYTES, mixed, stretch_hashes, word_bounds

HELD_OUT_DIVISOR = 10
SMOOTHING = 0.1
CLASSES = 32  # of words; the last two mark the start and the end of a text
START, END = CLASSES - 2, CLASSES - 1
SKIPS = 8  # words back that skip features reach
WORDS = 4096  # hashed features for the word before
PAIRS = WORDS + CLASSES * CLASSES  # then a feature for each pair of classes
ROWS = PAIRS + CLASSES + 1  # then the skip features and the bias
BLOCK_TEXTS = 2048
STEP = 0.3
STEP_TOKENS = 4096
ROUNDS = 1
_ALNUM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def token_ids(text: str | None) -> np.ndarray:
    """An id for each word, with its class in the lowest bits, and one for the end."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    start, end = word_bounds(raw)
    last = end - 1
    for _ in range(2):  # look past closing punctuation
        last = np.where((last > start) & ~_ALNUM[raw[last]], last - 1, last)
    ending = raw[last].astype(np.uint64) << np.uint64(8) | raw[np.maximum(last - 1, start)]
    ids = mixed(stretch_hashes(BYTES[raw], start, end)) & ~np.uint64(CLASSES - 1)
    ids |= mixed(ending + np.uint64(1)) % np.uint64(START)
    return np.append(ids, np.uint64(END)).view(np.int64)


def context(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token: its class, the rows of its two hashed features, and the counts of
    classes among the words further back."""
    padded = np.concatenate([np.full(SKIPS, START), ids])
    cls = padded & (CLASSES - 1)
    n = len(ids)
    word = ((padded[SKIPS - 1 : -1] >> 6) & (WORDS - 1)).astype(np.int32)
    pair = (WORDS + cls[SKIPS - 1 : -1] * CLASSES + cls[SKIPS - 2 : -2]).astype(np.int32)
    seen = np.zeros((n + SKIPS - 1, CLASSES), np.float32)
    seen[np.arange(1, n + SKIPS - 1), cls[: n + SKIPS - 2]] = 1
    seen = seen.cumsum(0)
    return cls[SKIPS:], word, pair, seen[SKIPS - 2 : SKIPS - 2 + n] - seen[:n]


def class_weights(weights: np.ndarray, word: np.ndarray, pair: np.ndarray,
                  skips: np.ndarray) -> np.ndarray:
    """The unnormalised log of every class's chance for each token, at most 0."""
    x = weights[word]
    x += weights[pair]
    x += skips @ weights[PAIRS:-1]
    x += weights[-1]
    x -= x.max(1, keepdims=True)
    return x


def log_chances(weights: np.ndarray, cls: np.ndarray, *features: np.ndarray) -> np.ndarray:
    """Natural log of the chance of each token's class."""
    x = class_weights(weights, *features)
    own = x[np.arange(len(cls)), cls]
    return own - np.log(np.exp(x, out=x).sum(1))


def _batches(texts, tokens: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Contexts of successive texts, joined to about ``tokens`` at a time."""
    held, size = [], 0
    for text in texts:
        ids = token_ids(text)
        for cut in range(0, len(ids), tokens):
            back = max(cut - SKIPS, 0)  # words before the cut are its context
            held.append(tuple(x[cut - back :] for x in context(ids[back : cut + tokens])))
            size += len(held[-1][0])
            if size >= tokens:
                yield tuple(np.concatenate(x) for x in zip(*held))
                held, size = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def train_on(texts, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient steps (Adagrad) over ``texts``: new weights, and how often each row was used."""
    weights = weights.copy()
    slope = np.full(weights.shape, 1e-2, np.float32)
    used = np.zeros(ROWS, np.float32)

    def step(rows, gradient) -> None:
        slope[rows] += gradient**2
        weights[rows] += STEP * gradient / np.sqrt(slope[rows])

    for cls, word, pair, skips in _batches(texts, STEP_TOKENS):
        error = class_weights(weights, word, pair, skips)
        np.exp(error, out=error)
        error /= -error.sum(1, keepdims=True)
        error[np.arange(len(cls)), cls] += 1
        for feature in (word, pair):
            order = np.argsort(feature, kind="stable")
            rows, first = np.unique(feature[order], return_index=True)
            step(rows, np.add.reduceat(error[order], first, axis=0))
            used[rows] += np.diff(np.append(first, len(order)))
        step(slice(PAIRS, ROWS - 1), skips.T @ error)
        step(ROWS - 1, error.sum(0))
        used[PAIRS:-1] += skips.sum(0)
        used[-1] += len(cls)
    return weights, used


def train(docs: DataFrame, class_counts: np.ndarray) -> np.ndarray:
    """Weights of the class softmax, learnt from every text of ``docs``.

    In each round all partitions start from the same weights. The change of each row of
    weights is averaged over partitions by how often they used it. Only the model, whose
    size is fixed, passes through the driver.
    """
    weights = np.zeros((ROWS, CLASSES), np.float32)
    weights[-1] = np.log(class_counts + 1)
    weights[-1] -= weights[-1].mean()
    for _ in range(ROUNDS):
        sent = docs.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            after, used = train_on((text for b in batches for text in b["text"]), sent.value)
            rows = np.flatnonzero(used)
            change = (after - sent.value)[rows] * used[rows, None]
            if len(rows):
                yield pd.DataFrame({"row": rows, "used": used[rows], "change": list(change)})

        total = (docs.select("text").mapInPandas(learn, "row int, used float, change array<float>")
                 .groupBy("row").agg(F.sum("used").alias("used"), F.array(*[
                     F.sum(F.col("change")[i]) for i in range(CLASSES)]).alias("change")).toPandas())
        if len(total):
            weights = weights.copy()
            weights[total["row"]] += (np.stack(total["change"]) / total["used"].to_numpy()[:, None])
        sent.unpersist()
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every row of ``docs`` (``doc_id``, ``text``).

    The tokens of a text are its words, A-Z in lower case, and one end. One in ten ids (by
    CRC-32) is held out; counts and weights come from the others. ``base_score`` is the
    smoothed unigram score, ``score`` the model's. NULL and empty texts consist of the end;
    repeated rows count and are scored one by one. Without training texts all tokens are
    unknown, and the scores are those of uniform smoothing.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.
    """
    held_out = id_remainder("doc_id", HELD_OUT_DIVISOR) == 0
    blocks = max(docs.count() // BLOCK_TEXTS, 1)
    dealt = docs.select("doc_id", "text", held_out.alias("held_out"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    def vocabulary(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        ids = [token_ids(text) for text in group["text"][~group["held_out"]]]
        return np.unique(np.concatenate(ids), return_counts=True) if ids else (
            np.zeros(0, np.int64), np.zeros(0, np.int64))

    def own_words(group: pd.DataFrame) -> pd.DataFrame:
        ids, n = vocabulary(group)
        held = [np.unique(token_ids(text)) for text in group["text"][group["held_out"]]]
        new = np.setdiff1d(np.concatenate(held), ids) if held else ids[:0]
        return pd.DataFrame({"token": np.concatenate([ids, new]), "block": group["block"].iloc[0],
                             "n": np.concatenate([n, np.zeros(len(new), np.int64)])})

    words = stored(
        dealt.groupBy("block").applyInPandas(own_words, "token bigint, block bigint, n bigint")
        .groupBy("token").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks"))
        .select("token", "n", F.when(F.size("blocks") > 1, F.col("blocks")).alias("blocks")),
        "word-counts")
    sizes = np.zeros((2, CLASSES))  # training tokens and distinct ones, by class
    for row in (words.where("n > 0").groupBy(F.col("token").bitwiseAND(CLASSES - 1).alias("class"))
                .agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()):
        sizes[:, row["class"]] = row["n"], row["distinct"]
    weights = docs.sparkSession.sparkContext.broadcast(train(docs.where(~held_out), sizes[0]))
    train_tokens = int(sizes[0].sum())
    base_room = np.log10(train_tokens + SMOOTHING * (sizes[1].sum() + 1))
    class_room = np.log10(sizes[0] + SMOOTHING * (sizes[1] + 1))
    schema = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
              "train_tokens bigint, base_score double, score double")

    def score(group: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        ids, n = vocabulary(group)  # right for words that no other block has
        order = np.argsort(shared["token"].to_numpy())
        token, total = shared["token"].to_numpy()[order], shared["n"].to_numpy()[order]
        rest = ~np.isin(ids, token)
        token, total = np.concatenate([token, ids[rest]]), np.concatenate([total, n[rest]])
        order = np.argsort(token)
        token, total = np.append(token[order], 0), np.append(total[order], 0)
        rows = []
        for doc, held, text in zip(group["doc_id"].astype(object), group["held_out"], group["text"]):
            ids = token_ids(text)
            at = np.searchsorted(token[:-1], ids)
            count = np.where(token[at] == ids, total[at], 0)
            own = np.log10(count + SMOOTHING)
            chance = 0.0
            for part in _batches([text], STEP_TOKENS):
                chance += float(log_chances(weights.value, *part).sum(dtype=np.float64))
            rows.append((doc, held, len(ids), int((count > 0).sum()), train_tokens,
                         float((own - base_room).sum()),
                         float((own - class_room[ids & (CLASSES - 1)]).sum() + chance / np.log(10))))
        return pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")]).astype(
            {"doc_id": "Int64"})

    shared = words.where("blocks is not null").select("token", "n", F.explode("blocks").alias("block"))
    return dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``."""
    return score_texts(read_table(spark, data_dir, "documents"))
