"""Second-order factorization machines: scoring, losses, and MLlib training.

The model is ``yhat = w0 + sum_i w_i x_i + 1/2 sum_f [(sum_i v_if x_i)^2 -
sum_i v_if^2 x_i^2]``, which equals the bias, linear terms and the sum over
pairs i < j of <v_i, v_j> x_i x_j in O(k p).  Parameters are a table
``(index, w, v array<double>)`` with 1-based indices for dense inputs.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import FMRegressionModel, FMRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _packed(params: DataFrame) -> DataFrame:
    """One row holding weights and factors as arrays ordered by index."""
    ordered = F.array_sort(F.collect_list(F.struct("index", "w", "v")))
    return params.agg(ordered.alias("_p")).select(
        F.transform("_p", lambda e: e["w"]).alias("_w"),
        F.transform("_p", lambda e: e["v"]).alias("_v"))


def fm_output(x: Column, w: Column, v: Column, bias: Column) -> Column:
    """FM output for a dense row ``x`` with weights ``w`` and per-feature factors ``v``."""
    lin = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t)
    k = F.size(F.element_at(v, 1))
    zero = F.array_repeat(F.lit(0.0), k)
    scaled = F.zip_with(x, v, lambda xi, vi: F.transform(vi, lambda q: q * xi))
    s1 = F.aggregate(scaled, zero, lambda acc, a: F.zip_with(acc, a, lambda p, q: p + q))
    s2 = F.aggregate(scaled, zero, lambda acc, a: F.zip_with(acc, a, lambda p, q: p + q * q))
    inter = F.aggregate(F.zip_with(s1, s2, lambda a, b: a * a - b), F.lit(0.0), lambda acc, t: acc + t)
    return bias + lin + 0.5 * inter


def score_dense(df: DataFrame, x: str, bias: float, params: DataFrame) -> DataFrame:
    """Add ``yhat`` and ``probability`` = sigmoid(yhat) for dense ``array<double>`` rows.

    The parameter table is packed into one broadcast row (its size is the model's).
    """
    joined = df.crossJoin(F.broadcast(_packed(params)))
    yhat = fm_output(F.col(x), F.col("_w"), F.col("_v"), F.lit(float(bias)))
    return joined.withColumn("yhat", yhat).withColumn(
        "probability", 1 / (1 + F.exp(-F.col("yhat")))).drop("_w", "_v")


def score_sparse(entries: DataFrame, params: DataFrame, bias: float, k: int, key: str = "id") -> DataFrame:
    """FM outputs for long-form sparse rows ``(key, index, value)``: one row per key.

    Entries join the parameter table on ``index`` (broadcast when small, else a
    shuffle join split by adaptive skew handling); per-factor sums aggregate by key.
    """
    j = entries.join(params, "index")
    x = F.col("value")
    aggs = [F.sum(F.col("w") * x).alias("_lin")]
    for f in range(k):
        vf = F.element_at("v", f + 1)
        aggs += [F.sum(vf * x).alias(f"_s1_{f}"), F.sum(vf * vf * x * x).alias(f"_s2_{f}")]
    s = j.groupBy(key).agg(*aggs)
    inter = sum((F.col(f"_s1_{f}") ** 2 - F.col(f"_s2_{f}") for f in range(k)), F.lit(0.0))
    yhat = F.lit(float(bias)) + F.col("_lin") + 0.5 * inter
    return s.select(key, yhat.alias("yhat"), (1 / (1 + F.exp(-yhat))).alias("probability"),
                    F.array(*[F.col(f"_s1_{f}") for f in range(k)]).alias("factor_sums"))


def regularized_loss(scored: DataFrame, params: DataFrame, label: str = "label", yhat: str = "yhat",
                     reg_w: float = 0.01, reg_v: float = 0.001) -> DataFrame:
    """Mean squared error plus ``reg_w * sum w^2 + reg_v * sum v^2``; the bias is not penalised."""
    mse = scored.agg(F.avg(F.pow(F.col(label) - F.col(yhat), 2)).alias("mse"))
    sq_v = F.aggregate("v", F.lit(0.0), lambda acc, q: acc + q * q)
    pen = params.agg((reg_w * F.sum(F.col("w") ** 2) + reg_v * F.sum(sq_v)).alias("penalty"))
    return mse.crossJoin(pen).select("mse", "penalty", (F.col("mse") + F.col("penalty")).alias("loss"))


def fit_fm_classifier(train: DataFrame, features: str = "features", label: str = "label",
                      factor_size: int = 20, max_iter: int = 100, step_size: float = 0.05,
                      reg: float = 0.0, seed: int = 2018) -> FMClassificationModel:
    """Logistic-loss FM with MLlib (labels 0/1), deterministic for a seed."""
    est = FMClassifier(featuresCol=features, labelCol=label, factorSize=factor_size, maxIter=max_iter,
                       stepSize=step_size, regParam=reg, solver="adamW", seed=seed, initStd=0.01)
    return est.fit(train)


def fit_fm_regressor(train: DataFrame, features: str = "features", label: str = "label",
                     factor_size: int = 10, max_iter: int = 100, step_size: float = 0.05,
                     reg: float = 0.001, seed: int = 2018) -> FMRegressionModel:
    """Squared-error FM with L2 penalty ``reg`` on all parameters, trained by MLlib."""
    est = FMRegressor(featuresCol=features, labelCol=label, factorSize=factor_size, maxIter=max_iter,
                      stepSize=step_size, regParam=reg, solver="adamW", seed=seed, initStd=0.01)
    return est.fit(train)


def positive_probability(scored: DataFrame, name: str = "probability") -> DataFrame:
    """Replace MLlib's probability vector by P(label = 1) as a double."""
    return scored.withColumn(name, vector_to_array("probability")[1])
