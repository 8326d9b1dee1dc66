"""Two-class factorization machine trained by FTRL-Proximal on sparse rows.

Input rows are long-form sparse vectors ``(id, index, value)`` with labels
``(id, label)`` in {0, 1}.  The model is the second-order FM of
``riskloom.operators.fm`` under logistic (cross-entropy) loss.  Each step:

1. joins the entries to the current parameters and sums per row the linear
   term and the per-factor sums, giving every row's probability ``p``;
2. joins each row's residual ``r = p - y`` back to its entries and sums, per
   feature index, the gradients ``r x_i`` and ``r x_i (s_f - v_if x_i)``;
3. applies the per-coordinate FTRL-Proximal update as column expressions on
   the parameter table: ``n' = n + g^2``,
   ``z' = z + g - (sqrt(n') - sqrt(n)) / alpha * theta`` and
   ``theta' = 0 if |z'| <= l1 else (sign(z') l1 - z') / (sqrt(n') / alpha + 2 l2)``,
   so that L1 drives weights to exact zeros.

The parameter table has one row per feature index and is checkpointed to the
shared checkpoint folder after every step, so lineage stays one step long and
a lost executor recomputes at most one step.  Popular indices (a hot item) are
spread by partial aggregation before the shuffle and by adaptive skew-join
splitting; nothing is collected but the scalar bias gradient.

Factor accumulators start at ``init_accumulator`` and factor ``z`` at the value
that reproduces the seeded random start, so the first step does not collapse
the factors to zero, where their gradient would vanish.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators import fm
from riskloom.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class FtrlParams:
    factors: int = 4
    alpha: float = 0.1
    l1: float = 0.001
    l2: float = 0.001
    init_accumulator: float = 0.1
    init_std: float = 0.01
    steps: int = 10
    seed: int = 2018
    mean_gradient: bool = False


@dataclass
class FtrlModel:
    params: DataFrame
    bias: float
    factors: int

    def vectors(self) -> DataFrame:
        """Parameters as ``(index, w, v array<double>)`` for scoring."""
        return self.params.select("index", "w", F.array(*[F.col(f"v{f}") for f in range(self.factors)]).alias("v"))

    def score(self, entries: DataFrame, key: str = "id") -> DataFrame:
        """``(key, yhat, probability)`` for every key that has at least one known index."""
        s = fm.score_sparse(entries, self.vectors(), self.bias, self.factors, key)
        return s.select(key, "yhat", "probability")


def _uniform(seed: int, index: Column, f: int) -> Column:
    """Deterministic uniform in [0, 1) from a 64-bit hash of (seed, index, factor)."""
    h = F.xxhash64(F.lit(seed), index, F.lit(f))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def _theta(z: Column, n: Column, p: FtrlParams) -> Column:
    q = F.sqrt(n) / p.alpha + 2 * p.l2
    return F.when(F.abs(z) <= p.l1, F.lit(0.0)).otherwise((F.signum(z) * p.l1 - z) / q)


def _z_for(theta: Column, p: FtrlParams) -> Column:
    """The ``z`` whose proximal solution is ``theta`` at the initial accumulator."""
    q = math.sqrt(p.init_accumulator) / p.alpha + 2 * p.l2
    return -theta * q - F.signum(theta) * p.l1


def init_params(indices: DataFrame, p: FtrlParams) -> DataFrame:
    """Zero linear weights and small seeded factors for every ``index``."""
    scale = p.init_std * math.sqrt(3.0)
    cols = {"w": F.lit(0.0), "zw": F.lit(0.0), "nw": F.lit(float(p.init_accumulator))}
    for f in range(p.factors):
        v = scale * (2 * _uniform(p.seed, F.col("index"), f) - 1)
        cols[f"v{f}"] = v
        cols[f"zv{f}"] = _z_for(v, p)
        cols[f"nv{f}"] = F.lit(float(p.init_accumulator))
    return indices.select("index").distinct().withColumns(cols)


def _update(state: DataFrame, grads: DataFrame, p: FtrlParams) -> DataFrame:
    j = state.join(grads, "index", "left")
    out = [F.col("index")]

    def step(theta: str, z: str, n: str, g: str):
        gc = F.coalesce(F.col(g), F.lit(0.0))
        n_new = F.col(n) + gc * gc
        z_new = F.col(z) + gc - (F.sqrt(n_new) - F.sqrt(F.col(n))) / p.alpha * F.col(theta)
        return [_theta(z_new, n_new, p).alias(theta), z_new.alias(z), n_new.alias(n)]

    out += step("w", "zw", "nw", "gw")
    for f in range(p.factors):
        out += step(f"v{f}", f"zv{f}", f"nv{f}", f"gv{f}")
    return j.select(*out)


def _gradients(entries: DataFrame, labels: DataFrame, model: FtrlModel, key: str, n_rows: int):
    """Per-index gradients and the bias gradient of one full pass, divided by ``n_rows``."""
    k = model.factors
    scored = fm.score_sparse(entries, model.vectors(), model.bias, k, key)
    resid = scored.join(labels, key).select(
        key, (F.col("probability") - F.col("label")).alias("r"), "factor_sums")
    resid = resid.cache()
    g0 = resid.agg(F.sum("r")).first()[0] or 0.0
    joined = entries.join(resid, key).join(model.params.select("index", *[f"v{f}" for f in range(k)]), "index")
    rx = F.col("r") * F.col("value")
    aggs = [(F.sum(rx) / n_rows).alias("gw")]
    for f in range(k):
        s_f = F.element_at("factor_sums", f + 1)
        aggs.append((F.sum(rx * (s_f - F.col(f"v{f}") * F.col("value"))) / n_rows).alias(f"gv{f}"))
    grads = joined.groupBy("index").agg(*aggs)
    return grads, g0 / n_rows, resid


def fit(entries: DataFrame, labels: DataFrame, p: FtrlParams = FtrlParams(), key: str = "id") -> FtrlModel:
    """Train on all rows for ``p.steps`` full-batch FTRL steps.

    A step's gradient is the sum of the per-row gradients, as the online
    algorithm would accumulate them over one pass, or their mean with
    ``p.mean_gradient``; the per-coordinate step sizes adapt to either scale.

    ``entries`` and ``labels`` should be persisted by the caller when they are
    expensive to recompute; every step reads them twice.
    """
    spark = entries.sparkSession
    ensure_checkpoint_dir(spark)
    n_rows = labels.count() if p.mean_gradient else 1
    params = init_params(entries, p).checkpoint()
    model = FtrlModel(params, 0.0, p.factors)
    bias_z, bias_n = 0.0, p.init_accumulator
    for _ in range(p.steps):
        grads, g0, resid = _gradients(entries, labels, model, key, n_rows)
        new_params = _update(model.params, grads, p).checkpoint()
        resid.unpersist()
        # The bias is one coordinate updated on the driver without the L1 term.
        n_new = bias_n + g0 * g0
        bias_z = bias_z + g0 - (math.sqrt(n_new) - math.sqrt(bias_n)) / p.alpha * model.bias
        bias_n = n_new
        bias = -bias_z / (math.sqrt(bias_n) / p.alpha + 2 * p.l2)
        model = FtrlModel(new_params, bias, p.factors)
    return model


def sparsity(model: FtrlModel) -> DataFrame:
    """Counts of linear weights and factor entries, and how many are exactly zero."""
    k = model.factors
    zero_v = sum((F.when(F.col(f"v{f}") == 0.0, 1).otherwise(0) for f in range(k)), F.lit(0))
    return model.params.agg(
        F.count(F.lit(1)).alias("n_weights"),
        F.count(F.when(F.col("w") == 0.0, 1)).alias("zero_weights"),
        (F.count(F.lit(1)) * k).alias("n_factor_entries"),
        F.sum(zero_v).alias("zero_factor_entries"))
