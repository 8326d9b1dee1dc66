"""Factorization-machine scoring and FTRL training against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import fm, ftrl


def _brute_fm(x, w0, w, v):
    """Bias, linear terms and every pair i < j of <v_i, v_j> x_i x_j."""
    out = w0 + float(np.dot(w, x))
    for i in range(len(x)):
        for j in range(i + 1, len(x)):
            out += float(np.dot(v[i], v[j])) * x[i] * x[j]
    return out


@pytest.fixture(scope="module")
def tiny(spark):
    rng = np.random.default_rng(7)
    p, k = 5, 3
    w = rng.normal(size=p)
    v = rng.normal(size=(p, k))
    xs = rng.normal(size=(6, p))
    xs[0] = 0.0  # an all-zero row scores the bias alone
    params = spark.createDataFrame([(i + 1, float(w[i]), [float(q) for q in v[i]]) for i in range(p)],
                                   "index long, w double, v array<double>")
    return p, k, w, v, xs, params


def test_dense_score_matches_pairwise_sum(spark, tiny):
    p, k, w, v, xs, params = tiny
    rows = spark.createDataFrame([(r, [float(q) for q in xs[r]]) for r in range(len(xs))],
                                 "rid int, x array<double>")
    got = {r["rid"]: r["yhat"] for r in fm.score_dense(rows, "x", 0.25, params).collect()}
    for r in range(len(xs)):
        assert got[r] == pytest.approx(_brute_fm(xs[r], 0.25, w, v), rel=1e-9, abs=1e-9)


def test_sparse_score_matches_dense(spark, tiny):
    p, k, w, v, xs, params = tiny
    entries = spark.createDataFrame(
        [(r, i + 1, float(xs[r][i])) for r in range(len(xs)) for i in range(p) if xs[r][i] != 0.0],
        "id int, index long, value double")
    got = {r["id"]: r["yhat"] for r in fm.score_sparse(entries, params, 0.25, k).collect()}
    for r in range(1, len(xs)):
        assert got[r] == pytest.approx(_brute_fm(xs[r], 0.25, w, v), rel=1e-9, abs=1e-9)
    assert 0 not in got


def _log_loss(entries, labels, w0, w, v):
    total = 0.0
    for rid, y in labels.items():
        x = np.zeros(len(w))
        for i, val in entries.get(rid, []):
            x[i] = val
        z = _brute_fm(x, w0, w, v)
        p = 1 / (1 + math.exp(-z))
        total += -(y * math.log(p) + (1 - y) * math.log(1 - p))
    return total


def test_ftrl_gradients_match_finite_differences(spark):
    # Made-up sparse rows: six examples over four one-hot-like indices.
    raw = [(0, 0, 1.0), (0, 2, 1.0), (1, 1, 1.0), (1, 2, 0.5), (2, 0, 1.0), (2, 3, 2.0),
           (3, 1, 1.0), (3, 3, 1.0), (4, 2, 1.0), (5, 0, 1.0), (5, 1, 1.0)]
    ys = {0: 1, 1: 0, 2: 1, 3: 0, 4: 1, 5: 0}
    entries = spark.createDataFrame(raw, "id int, index long, value double")
    labels = spark.createDataFrame(list(ys.items()), "id int, label int")
    p = ftrl.FtrlParams(factors=2, init_std=0.5, seed=3)
    params = ftrl.init_params(entries, p).withColumn("w", F.col("index") * 0.1 - 0.2)
    model = ftrl.FtrlModel(params, 0.1, 2)
    grads, g0, _ = ftrl._gradients(entries, labels, model, "id", 1)
    g = {r["index"]: r for r in grads.collect()}
    pr = {r["index"]: r for r in params.collect()}
    n = 4
    w = np.array([pr[i]["w"] for i in range(n)])
    v = np.array([[pr[i]["v0"], pr[i]["v1"]] for i in range(n)])
    by_id = {}
    for rid, i, val in raw:
        by_id.setdefault(rid, []).append((i, val))
    eps = 1e-6
    def base(w_, v_, b=0.1):
        return _log_loss(by_id, ys, b, w_, v_)
    assert g0 == pytest.approx((base(w, v, 0.1 + eps) - base(w, v, 0.1 - eps)) / (2 * eps), rel=1e-5)
    for i in range(n):
        dw = np.zeros(n)
        dw[i] = eps
        assert g[i]["gw"] == pytest.approx((base(w + dw, v) - base(w - dw, v)) / (2 * eps), rel=1e-5, abs=1e-8)
        for f in range(2):
            dv = np.zeros((n, 2))
            dv[i, f] = eps
            num = (base(w, v + dv) - base(w, v - dv)) / (2 * eps)
            assert g[i][f"gv{f}"] == pytest.approx(num, rel=1e-5, abs=1e-8)


def _planted(spark, n=400):
    """Made-up rows: index 0 or 1 decides the label, indices 2..9 are noise."""
    rng = np.random.default_rng(11)
    raw, ys = [], []
    for rid in range(n):
        y = int(rng.random() < 0.5)
        raw.append((rid, 0 if y else 1, 1.0))
        raw.append((rid, 2 + int(rng.integers(0, 8)), 1.0))
        ys.append((rid, y))
    return (spark.createDataFrame(raw, "id int, index long, value double"),
            spark.createDataFrame(ys, "id int, label int"))


def test_ftrl_learns_planted_signal(spark):
    entries, labels = _planted(spark)
    model = ftrl.fit(entries, labels, ftrl.FtrlParams(factors=2, alpha=0.5, l1=0.0, l2=0.0, steps=8))
    scored = model.score(entries).join(labels, "id")
    acc = scored.agg(F.avg(((F.col("probability") >= 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    assert acc == 1.0
    w = {r["index"]: r["w"] for r in model.params.collect()}
    assert w[0] > 0 > w[1]


def test_ftrl_l1_gives_exact_zeros(spark):
    entries, labels = _planted(spark)
    model = ftrl.fit(entries, labels, ftrl.FtrlParams(factors=2, alpha=0.5, l1=1e6, l2=0.0, steps=3))
    s = ftrl.sparsity(model).first()
    # Linear weights start at zero and an L1 term this large keeps every one at exactly zero.
    assert s["zero_weights"] == s["n_weights"] == 10
    assert s["n_factor_entries"] == 20
