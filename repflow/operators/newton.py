"""Balanced logistic regression by Newton's method, for one fit and for all folds at once.

Rows are packed into blocks of numbers once; a pass over the blocks adds up what a step
needs, so a fit takes a few passes. Leaving out one fold changes the fit little: all folds
start from the fit on all rows and share each pass, in which every fold's gradient is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 1 << 12    # of one fold; a larger fold has several blocks
TASK_ROWS = 100_000
FOLDS_AT_ONCE = 512     # scored together in a task
MAX_PASSES = 12
LEAST_SPREAD = 1e-8     # of a feature's variance, left when a fold is taken out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def _matrix(block: bytes, width: int) -> np.ndarray:
    return np.frombuffer(block).reshape(-1, width)


def pack_rows(train: DataFrame, means: list[float], scales: list[float], n: int,
              fold_col: str | None = None) -> DataFrame:
    """Blocks of rows: ``x`` (1, then the z-scores, of each row) and ``y`` (the labels).

    With ``fold_col``, a block holds rows of one ``fold`` only. The result is persisted, in
    few partitions for the ``n`` rows, since each pass starts a task on every one.
    """
    mean, scale = np.array(means), np.array(scales)

    def pack(rows: pa.Table) -> dict[str, list[bytes]]:
        x = rows.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        z = (x.reshape(-1, len(mean)) - mean) / scale
        return {"x": [np.hstack([np.ones((len(z), 1)), z]).tobytes()],
                "y": [rows.column("y").to_numpy().astype(float).tobytes()]}

    label = F.col("label_pushup").cast("int").alias("y")
    if fold_col is None:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_pydict(pack(pa.Table.from_batches([batch])))

        blocks = train.select("features", label).mapInArrow(each, "x binary, y binary")
    else:
        def group(key: tuple, rows: pa.Table) -> pa.Table:
            return pa.table({"fold": [key[0].as_py()], **pack(rows)})

        fold = F.col(fold_col).cast("string").alias("fold")
        rows = train.select(fold, "features", label, F.xxhash64("features").alias("hash"))
        parts = rows.groupBy("fold").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
        blocks = rows.join(parts, "fold").select(
            "fold", "features", "y", F.expr("pmod(hash, parts)").alias("part")
        ).groupBy("fold", "part").applyInArrow(group, "fold string, x binary, y binary")
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, n // TASK_ROWS)
    return blocks.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)


def class_sums(blocks: DataFrame, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss, gradient and Hessian at ``theta``, summed over the rows of each label."""
    k = len(theta)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + k + k * k))
        for batch in batches:
            for x, y in zip(batch["x"], batch["y"]):
                x, y = _matrix(x, k), np.frombuffer(y)
                for label in (0, 1):
                    own = x[y == label]
                    logit = own @ theta
                    p = _sigmoid(logit)
                    total[label, 0] += np.logaddexp(0, -logit if label else logit).sum()
                    total[label, 1:k + 1] += (p - label) @ own
                    total[label, k + 1:] += ((own * (p * (1 - p))[:, None]).T @ own).ravel()
        yield pd.DataFrame({"sums": [total.tobytes()]})

    total = np.zeros((2, 1 + k + k * k))
    for row in blocks.select("x", "y").mapInPandas(add, "sums binary").collect():
        total += np.frombuffer(row["sums"]).reshape(total.shape)
    return total[:, 0], total[:, 1:k + 1], total[:, k + 1:].reshape(2, k, k)


def class_weights(counts: np.ndarray) -> np.ndarray:
    """Weights that give both labels the same total, from their ``counts`` (last axis)."""
    return counts.sum(-1, keepdims=True) / (2.0 * counts)


def fit(blocks: DataFrame, counts: np.ndarray, k: int, max_iter: int, tol: float
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intercept and ``k`` coefficients, with each label's gradient and Hessian there.

    Minimises ``0.5 |w|^2`` plus the weighted loss. A step that doesn't lower it is halved.
    """
    weight = class_weights(counts)
    penalty = np.r_[0.0, np.ones(k)]
    theta, step, best = np.zeros(k + 1), np.zeros(k + 1), np.inf
    for _ in range(max_iter):
        loss, gradient, hessian = class_sums(blocks, theta - step)
        value = weight @ loss + 0.5 * penalty @ (theta - step) ** 2
        if value > best + 1e-10 * abs(best):
            step = step / 2
            continue
        theta, best, found = theta - step, value, (gradient, hessian)
        if step.any() and np.abs(step).max() <= tol * max(1.0, np.abs(theta).max()):
            break
        step = np.linalg.solve(np.tensordot(weight, hessian, 1) + np.diag(penalty),
                               weight @ gradient + penalty * theta)
    return theta, *found


def _gradients(blocks: DataFrame, thetas: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted loss's gradient over all rows, at each of ``thetas`` with its weights."""
    k = thetas.shape[1]
    sent = blocks.sparkSession.sparkContext.broadcast((thetas, weights))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        thetas, weights = sent.value
        total = np.zeros(thetas.shape)
        for batch in batches:
            for x, y in zip(batch["x"], batch["y"]):
                x, y = _matrix(x, k), np.frombuffer(y).astype(int)
                for at in range(0, len(thetas), FOLDS_AT_ONCE):
                    part = slice(at, at + FOLDS_AT_ONCE)
                    off = _sigmoid(thetas[part] @ x.T) - y
                    total[part] += (off * weights[part][:, y]) @ x
        for at in range(0, len(thetas), FOLDS_AT_ONCE):
            yield pd.DataFrame({"at": [at], "sums": [total[at:at + FOLDS_AT_ONCE].tobytes()]})

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": [key[0]], "sums": [sum(map(np.frombuffer, parts["sums"])).tobytes()]})

    out = np.zeros(thetas.shape)
    for row in blocks.select("x", "y").mapInPandas(add, "at int, sums binary").groupBy(
            "at").applyInPandas(merge, "at int, sums binary").collect():
        out[row["at"]:row["at"] + FOLDS_AT_ONCE] = _matrix(row["sums"], k)
    sent.unpersist()
    return out


def _reach(blocks: DataFrame, root: np.ndarray) -> float:
    """The greatest length of ``root @ x`` over all rows."""
    def longest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"reach": [max(
            (np.sqrt(((_matrix(x, len(root)) @ root.T) ** 2).sum(1).max())
             for batch in batches for x in batch["x"]), default=0.0)]})

    return blocks.select("x").mapInPandas(longest, "reach double").agg(F.max("reach")).first()[0]


def _distance_left(change: np.ndarray, curve: np.ndarray, root: np.ndarray, reach: float) -> float:
    """How far, at most, the optimum lies from the end of a Newton step, in the norm of ``curve``.

    A logistic curvature changes by a factor of at most ``exp(t)`` where the logit moves by
    ``t``, and no row's logit moves by more than ``reach`` times the step's length in the norm
    that ``root`` inverts. Infinite if the step is too long to tell.
    """
    scaled = root @ curve @ root.T
    moved = reach * np.linalg.norm(np.linalg.solve(root.T, change))
    if not 0 < moved < 1:
        return 0.0 if moved == 0 else np.inf
    reach /= np.sqrt(np.linalg.eigvalsh(scaled)[0])
    slope = (np.expm1(moved) - moved) / moved * np.sqrt(change @ curve @ change)
    part = reach * slope * np.exp(moved)
    return -np.log1p(-part) / reach if part < 1 else np.inf


def leave_out_each(blocks: DataFrame, counts: dict[str, tuple[int, int]], folds: list[str], k: int,
                   max_iter: int, tol: float = 1e-8) -> dict[str, tuple[int, int, int, int]]:
    """Fit without each of ``folds`` and count its own rows: tp, fp, tn and fn.

    ``blocks`` hold z-scores over all rows and ``counts`` the rows of label 0 and 1 of every
    fold. A fold is done when what is left to its optimum can't turn any of its labels; most
    are after one step, which needs no pass of their own over all rows. Folds
    that take several blocks, hold nearly all of a feature's spread or don't settle are
    left out of the result.
    """
    total = np.array(list(counts.values()), float).sum(0)
    start, gradient, hessian = fit(blocks, total, k, max_iter, tol)
    plain = 4 * class_sums(blocks, np.zeros(k + 1))[2].sum(0)  # of all products of two columns
    all_sums, all_squares = plain[0], plain.diagonal()
    root = np.linalg.inv(np.linalg.cholesky(
        np.tensordot(class_weights(total), hessian, 1) + np.diag(np.r_[0.0, np.ones(k)])))
    reach = _reach(blocks, root)
    open_folds = [f for f in folds if sum(counts[f]) <= BLOCK_ROWS]
    thetas = np.tile(start, (len(open_folds), 1))
    weights = class_weights(total - np.array([counts[f] for f in open_folds]).reshape(-1, 2))
    sums, moved = weights @ gradient, np.full(len(open_folds), np.inf)
    done = {}
    for _ in range(MAX_PASSES):
        if not open_folds:
            break
        sent = blocks.sparkSession.sparkContext.broadcast((
            {f: i for i, f in enumerate(open_folds)}, thetas, weights, sums, moved))

        def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index, thetas, weights, sums, moved = sent.value
            for batch in batches:
                out = []
                for fold, x, y in zip(batch["fold"], batch["x"], batch["y"]):
                    if fold not in index:
                        continue
                    i, x, y = index[fold], _matrix(x, k + 1), np.frombuffer(y).astype(int)
                    theta, weight, n = thetas[i], weights[i][y], total.sum() - len(y)
                    spread = (all_squares - (x ** 2).sum(0)) / n - ((all_sums - x.sum(0)) / n) ** 2
                    spread[all_squares < LEAST_SPREAD * n] = 1.0  # constant features
                    spread[0] = 0.0
                    if (spread[1:] < LEAST_SPREAD).any():
                        continue
                    p = _sigmoid(x @ start)
                    curve = np.tensordot(weights[i], hessian, 1) + np.diag(spread) - (
                        x * (weight * p * (1 - p))[:, None]).T @ x
                    change = np.linalg.solve(curve, sums[i] + spread * theta - (
                        weight * (_sigmoid(x @ theta) - y)) @ x)
                    move, logit = np.abs(x @ change), x @ (theta - change)
                    if moved[i] == np.inf:  # the first step, from where the curve is exact
                        left = _distance_left(change, curve, root, reach)
                        length = np.sqrt((x * np.linalg.solve(curve, x.T).T).sum(1))
                        sure = left < np.inf and (np.abs(logit) > left * length + tol).all()
                    else:
                        sure = move.max() <= moved[i] / 2 and (
                            move <= np.maximum(tol, np.abs(logit) / 10)).all()
                    hit = logit > 0
                    out.append((i, (theta - change).tobytes(), float(move.max()), bool(sure),
                                [int(c.sum()) for c in (hit & (y == 1), hit & (y == 0),
                                                        ~hit & (y == 0), ~hit & (y == 1))]))
                yield pd.DataFrame(out, columns=["i", "theta", "moved", "sure", "hits"])

        rows = blocks.mapInPandas(
            step, "i int, theta binary, moved double, sure boolean, hits array<bigint>").collect()
        sent.unpersist()
        done.update({open_folds[r["i"]]: tuple(r["hits"]) for r in rows if r["sure"]})
        rows = [r for r in rows if not r["sure"] and np.isfinite(r["moved"])]
        left = [r["i"] for r in rows]
        open_folds, weights = [open_folds[i] for i in left], weights[left]
        thetas = np.array([np.frombuffer(r["theta"]) for r in rows]).reshape(-1, k + 1)
        moved = np.array([r["moved"] for r in rows])
        if open_folds:
            sums = _gradients(blocks, thetas, weights)
    return done
