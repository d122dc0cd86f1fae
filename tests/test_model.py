"""Classifier: exact Newton solution, scoring round trip, metrics and folds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from repflow.operators import model as M
from repflow.operators import newton as N

FEATS = ["a_mean", "b_std", "c_max"]


def windows(spark, n=120, seed=5, sessions=("s1", "s2", "s3")):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=3)
        y = int(x[0] + 0.5 * x[1] + rng.normal(scale=0.7) > 0)
        rows.append((sessions[i % len(sessions)], 0, float(i), int(y), float(x[0]),
                     float(x[1] * 10), 5.0))
    return spark.createDataFrame(rows, "session_id string, segment_id bigint, window_start_s "
                                       "double, label_pushup int, a_mean double, b_std double, "
                                       "c_max double")


def newton(X, y):
    """The C=1 balanced objective solved to machine precision."""
    mu = X.mean(0)
    sd = X.std(0)
    sd[sd == 0] = 1
    Z = (X - mu) / sd
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    A = np.hstack([np.ones((n, 1)), Z])
    beta = np.zeros(A.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-A @ beta))
        g = A.T @ (w * (p - y))
        g[1:] += beta[1:]
        H = (A * (w * p * (1 - p))[:, None]).T @ A
        H[1:, 1:] += np.eye(A.shape[1] - 1)
        step = np.linalg.solve(H, g)
        beta -= step
        if np.abs(step).max() < 1e-14:
            break
    return beta, mu, sd


def test_training_set_order_and_completeness(spark):
    w = windows(spark).withColumn("b_std", F.when(F.col("window_start_s") == 3.0, None)
                                  .otherwise(F.col("b_std")))
    train = M.training_set(w)
    assert M.training_feature_names(train) == FEATS
    assert train.count() == 119
    with pytest.raises(ValueError):
        M.training_set(w.drop("label_pushup"))


def test_fit_matches_newton(spark):
    w = windows(spark)
    rows = w.orderBy("window_start_s").collect()
    X = np.array([[r[c] for c in FEATS] for r in rows])
    y = np.array([r.label_pushup for r in rows], dtype=float)
    beta, mu, sd = newton(X, y)
    model = {r.term: r for r in M.fit_classifier(M.training_set(w)).collect()}
    assert model[M.INTERCEPT].coefficient == pytest.approx(beta[0], rel=1e-4, abs=1e-4)
    for j, name in enumerate(FEATS):
        assert model[name].coefficient == pytest.approx(beta[j + 1], rel=1e-4, abs=1e-4)
        assert model[name].mean == pytest.approx(mu[j])
        assert model[name].scale == pytest.approx(sd[j])


def test_constant_feature_scales_by_one(spark):
    means, scales, _ = M.scaler_stats(M.training_set(windows(spark)))
    assert scales[2] == 1.0 and means[2] == 5.0


def test_weights_balance_classes(spark):
    train = M.training_set(windows(spark))
    totals = {r.label_pushup: r.w for r in
              M.balance_weights(train).groupBy("label_pushup").agg(F.sum("weight").alias("w"))
              .collect()}
    assert totals[0] == pytest.approx(totals[1])


def test_save_load_scores_identically(spark, tmp_path):
    w = windows(spark)
    model = M.fit_classifier(M.training_set(w))
    path = M.save_model(model, str(tmp_path / "model.parquet"))
    a = M.score_windows(w, model).select("window_start_s", "pred_prob").orderBy("window_start_s")
    b = M.score_windows(w, M.load_model(spark, path)).select("window_start_s", "pred_prob") \
        .orderBy("window_start_s")
    assert a.collect() == b.collect()
    with pytest.raises(ValueError):
        M.score_windows(w.drop("c_max"), model)


def test_metrics_example(spark):
    rows = ([("s1", 1, 1)] * 79 + [("s1", 0, 0)] * 21 + [("s1", 1, 0)] * 13)
    scored = spark.createDataFrame(rows, "session_id string, label_pushup int, pred_label int")
    m = {r.session_id: r for r in M.binary_metrics(scored).collect()}
    assert (m["s1"].tp, m["s1"].fp, m["s1"].tn, m["s1"].fn) == (79, 0, 21, 13)
    assert m["s1"].accuracy == pytest.approx(0.884956, abs=1e-6)
    assert m["s1"].recall == pytest.approx(0.858696, abs=1e-6)
    assert m["s1"].f1 == pytest.approx(0.923977, abs=1e-6)
    assert m["ALL"].tp == 79


def single_fits(w):
    """Hits and misses of each session's rows with a fit on the others of its own."""
    rows = w.orderBy("window_start_s").collect()
    X = np.array([[r[c] for c in FEATS] for r in rows])
    y = np.array([r.label_pushup for r in rows], dtype=float)
    want = {}
    for s in {r.session_id for r in rows}:
        own = np.array([r.session_id == s for r in rows])
        beta, mu, sd = newton(X[~own], y[~own])
        hit, real = beta[0] + (X[own] - mu) / sd @ beta[1:] > 0, y[own] == 1
        want[s] = tuple(int(c.sum()) for c in (hit & real, hit & ~real, ~hit & ~real, ~hit & real))
    return want


def test_folds_share_passes_and_equal_single_fits(spark, monkeypatch):
    w = windows(spark, n=800, sessions=[f"s{i}" for i in range(20)])
    want = single_fits(w)

    def alone(*args):
        raise AssertionError("a fold was fitted by itself")

    monkeypatch.setattr(M, "fit_classifier", alone)
    folds = M.leave_one_session_out(M.training_set(w)).collect()
    assert {r.session: (r.tp, r.fp, r.tn, r.fn) for r in folds} == want


def test_most_folds_are_done_without_gradients_over_all_rows(spark, monkeypatch):
    w = windows(spark, n=4000, sessions=[f"s{i}" for i in range(40)])
    passed, gradients = [], N._gradients

    def counted(blocks, thetas, weights):
        passed.append(len(thetas))
        return gradients(blocks, thetas, weights)

    monkeypatch.setattr(N, "_gradients", counted)
    folds = M.leave_one_session_out(M.training_set(w)).collect()
    assert {r.session: (r.tp, r.fp, r.tn, r.fn) for r in folds} == single_fits(w)
    assert sum(passed) < 20


def test_average_needs_no_single_fits(spark, monkeypatch):
    monkeypatch.setattr(M, "fit_classifier", None)
    folds = M.leave_one_session_out(M.training_set(
        windows(spark, n=600, sessions=[f"s{i}" for i in range(15)])))
    average = M.average_metrics(folds).first()
    assert average.n_folds == 15
    assert average.accuracy == pytest.approx(np.mean([r.accuracy for r in folds.collect()]))


def test_leave_one_out_skips_single_class_folds(spark):
    w = windows(spark, sessions=("s1", "s2", "s3"))
    one_class = spark.createDataFrame(
        [("s4", 0, 1000.0 + i, 1, 0.5, 1.0, 5.0) for i in range(5)], w.schema)
    folds = {r.session: r for r in
             M.leave_one_session_out(M.training_set(w.unionByName(one_class))).collect()}
    assert set(folds) == {"s1", "s2", "s3", "s4"}
    assert folds["s4"].note == M.SKIP_NOTE and folds["s4"].accuracy is None
    assert folds["s4"].tp == 0
    assert folds["s1"].note == "" and folds["s1"].tp + folds["s1"].fn > 0
    avg = M.average_metrics(spark.createDataFrame(list(folds.values()))).collect()[0]
    assert avg.n_folds == 3
