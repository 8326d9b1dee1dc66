"""Evaluation metrics over scored rows, computed in parallel.

Order-based metrics (ROC points, TPR at low FPR, exact AUC) use the
range-partitioned running totals of ``riskloom.operators.ordered``; no metric
sorts all rows in one task or collects scores to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import running_totals

# FPR targets of the risk metric and their weights.
TPR_TARGETS = (0.001, 0.005, 0.01)
TPR_WEIGHTS = (0.4, 0.3, 0.3)


def roc_points(df: DataFrame, score: str = "score", label: str = "label", key: str = "uid") -> DataFrame:
    """Per row in falling score order (ties by key): cumulative positives, negatives, TPR, FPR."""
    y = F.col(label).cast("long")
    run = running_totals(df, {"cum_pos": y, "cum_neg": 1 - y},
                         [F.col(score).desc(), F.col(key).asc()], with_totals=True)
    pos, neg = F.col("cum_pos_total"), F.col("cum_neg_total")
    return run.select(
        *df.columns, "cum_pos", "cum_neg",
        F.when(pos > 0, F.col("cum_pos") / pos).alias("tpr"),
        F.when(neg > 0, F.col("cum_neg") / neg).alias("fpr"))


def tpr_at_fpr(points: DataFrame, targets: Sequence[float] = TPR_TARGETS) -> DataFrame:
    """TPR of the first row (in score order) whose FPR is nearest each target; no interpolation."""
    position = F.col("cum_pos") + F.col("cum_neg")
    picks = points.agg(
        *[F.min_by("tpr", F.struct(F.abs(F.col("fpr") - F.lit(t)), position)).alias(f"t{i}")
          for i, t in enumerate(targets)],
        F.count(F.when(F.col("tpr").isNull() | F.col("fpr").isNull(), 1)).alias("_missing"))
    entries = F.array(*[F.struct(F.lit(float(t)).alias("target"),
                                 F.when(F.col("_missing") == 0, F.col(f"t{i}")).alias("tpr"))
                        for i, t in enumerate(targets)])
    return picks.select(F.inline(entries))


def weighted_tpr(points: DataFrame, targets: Sequence[float] = TPR_TARGETS,
                 weights: Sequence[float] = TPR_WEIGHTS) -> DataFrame:
    """The risk metric: weighted sum of TPR at the FPR targets; NULL when a class is missing."""
    at = tpr_at_fpr(points, targets)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.array_position(F.array(*[F.lit(float(t)) for t in targets]), F.col("target"))
                          .cast("int"))
    return at.agg(F.when(F.count("tpr") == len(targets), F.sum(weight * F.col("tpr")))
                  .alias("weighted_tpr"))


def roc_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ranked correctly, ties counting one half.

    Rows are first reduced to one row per distinct score, then negatives below
    each score come from distributed running totals in ascending score order.
    """
    y = F.col(label).cast("long")
    per_score = df.groupBy(score).agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"))
    run = running_totals(per_score, {"cn": F.col("neg")}, [F.col(score).asc()], with_totals=True)
    pairs = F.sum(F.col("pos") * (F.col("cn") - F.col("neg") + 0.5 * F.col("neg")))
    p, n = F.sum("pos"), F.max("cn_total")
    return run.agg(F.when((p > 0) & (n > 0), pairs / (p * n)).alias("auc"))


def group_auc(df: DataFrame, group: str, score: str = "score", label: str = "label") -> dict:
    """Exact AUC of every group, by group; None where a class is missing.  For few groups, such as folds."""
    y = F.col(label).cast("long")
    per = df.groupBy(group, score).agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"))
    run = running_totals(per, {"cn": F.col("neg")}, [F.col(score).asc()], [group], with_totals=True)
    pairs = F.sum(F.col("pos") * (F.col("cn") - 0.5 * F.col("neg")))
    found = run.groupBy(group).agg(F.try_divide(pairs, F.sum("pos") * F.max("cn_total")).alias("auc"))
    return {r[group]: r["auc"] for r in found.collect()}


def auc_value(df: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """``roc_auc`` as a number on the driver (one row)."""
    return roc_auc(df, score, label).first()["auc"]


def threshold_accuracy(df: DataFrame, score: str = "score", label: str = "label",
                       cut: float = 0.5) -> DataFrame:
    """Accuracy and error when ``score >= cut`` predicts 1, and the number of rows."""
    hit = ((F.col(score) >= cut).cast("int") == F.col(label)).cast("double")
    return df.agg(F.avg(hit).alias("accuracy"), (1 - F.avg(hit)).alias("error"),
                  F.count(F.lit(1)).alias("n"))


def sign_accuracy(df: DataFrame, score: str = "score", label: str = "y") -> DataFrame:
    """(n + sum sign(score * y)) / 2n for labels in {-1, +1}; a zero score earns half credit."""
    s = F.signum(F.col(score) * F.col(label))
    return df.agg(((F.count(F.lit(1)) + F.sum(s)) / (2 * F.count(F.lit(1)))).alias("sign_accuracy"),
                  F.count(F.lit(1)).alias("n"))


def argmax_class(logits: Column) -> Column:
    """0-based index of the largest logit, the first on ties."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def argmax_accuracy(df: DataFrame, logits: str = "logits", label: str = "label") -> DataFrame:
    """Share of rows whose largest logit sits at the label's index."""
    hit = (argmax_class(F.col(logits)) == F.col(label)).cast("double")
    return df.agg(F.avg(hit).alias("argmax_accuracy"), F.count(F.lit(1)).alias("n"))


def binary_log_loss_term(p: Column, y: Column) -> Column:
    """-(y ln p + (1-y) ln(1-p)) where a term with a zero factor counts 0."""
    return F.when(y == 1, -F.ln(p)).otherwise(-F.ln(1 - p))


def softmax_log_loss_term(logits: Column, label: Column) -> Column:
    """ln sum exp(z) - z[label], with the maximum logit shifted out for stability."""
    m = F.array_max(logits)
    lse = m + F.ln(F.aggregate(logits, F.lit(0.0), lambda acc, z: acc + F.exp(z - m)))
    return lse - F.element_at(logits, (label + 1).cast("int"))


def rmse(df: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """Mean squared error, its root, and the number of rows."""
    se = F.pow(F.col(label) - F.col(prediction), 2)
    return df.agg(F.avg(se).alias("mse"), F.sqrt(F.avg(se)).alias("rmse"), F.count(F.lit(1)).alias("n"))


def evaluation_report(df: DataFrame, score: str = "score", label: str = "label", key: str = "uid") -> DataFrame:
    """One row: rows, positives, exact AUC, weighted TPR, binary log loss and accuracy."""
    base = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("positives"),
                  F.avg(binary_log_loss_term(F.col(score), F.col(label))).alias("binary_log_loss"),
                  F.avg(((F.col(score) >= 0.5).cast("int") == F.col(label)).cast("double")).alias("accuracy"))
    auc = roc_auc(df, score, label)
    wtpr = weighted_tpr(roc_points(df, score, label, key))
    return (base.crossJoin(auc).crossJoin(wtpr)
            .select("n", "positives", "auc", "weighted_tpr", "binary_log_loss", "accuracy"))
