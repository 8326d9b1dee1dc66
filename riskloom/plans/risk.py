"""Per-account feature matrices and risk scoring jobs.

Three feature recipes mirror three scoring jobs:

* auto -- type-chosen aggregates per split, -1 filled after joining the spines;
* null-aware -- splits stacked, row-null statistics, sparse columns dropped and
  -1 filled before aggregation;
* composite -- splits stacked, composite device/network/account keys and eleven
  statistics of the amounts, no filling.

Every feature table has one row per spine account: ``uid``, ``spine``
('tags' for labelled accounts, 'template' for accounts to score), ``tag`` and
the features.  Scoring grows boosted trees with seeded folds or a seeded holdout, reports the risk metric, and writes the template's scores.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import nan_to_null
from riskloom.operators import aggregates as agg
from riskloom.operators import boosting, clean, metrics, profile, splits, temporal
from riskloom.plans import inputs, logs
from riskloom.plans.behaviour import temporal_features
from riskloom.session import fresh_dir, written
from riskloom.sources import sinks
from riskloom.sources.ingest import log_derived

log = logging.getLogger(__name__)

SEED = 2018
KEY_COLUMNS = ("uid", "spine", "tag")


def _spines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    tags = inputs.tags(spark, base_dir).select("uid", F.lit("tags").alias("spine"), "tag")
    template = inputs.score_template(spark, base_dir).select(
        "uid", F.lit("template").alias("spine"), F.lit(None).cast("int").alias("tag"))
    return tags, template


def feature_names(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in KEY_COLUMNS]


def _transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = inputs.transactions(spark, base_dir)
    return t.withColumns({"trans_amt": nan_to_null("trans_amt"), "bal": nan_to_null("bal")})


def risk_feature_table_auto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and distinct counts of every log column plus amount statistics, per split; -1 for missing."""
    ops = inputs.operations(spark, base_dir)
    trans = _transactions(spark, base_dir)
    tags, template = _spines(spark, base_dir)
    parts = []
    for spine, split in ((tags, "train"), (template, "score")):
        o = agg.auto_features(ops.where(F.col("split") == split), "uid", "op_", numeric_stats=False)
        t = agg.auto_features(trans.where(F.col("split") == split), "uid", "trans_", numeric_stats=True)
        parts.append(spine.join(o, "uid", "left").join(t, "uid", "left"))
    table = parts[0].unionByName(parts[1])
    return table.fillna(-1, subset=feature_names(table))


def _stacked_null_aware(df: DataFrame, table_name: str, prefix: str) -> DataFrame:
    """Month and epoch added, row-null statistics, sparse columns dropped, then -1 fill."""
    derived = log_derived()
    month = derived["month"]
    stamp = F.when(F.col("day").between(1, 31) & F.col("time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
                   & (F.length("time") == 8), derived["time_stamp"])
    with_time = df.withColumns({"month": month, "time_stamp": stamp})
    with_nulls = clean.row_null_stats(with_time, prefix, df.columns)
    decisions = profile.sparse_columns(with_time, table_name)
    kept = profile.drop_marked_columns(with_nulls, decisions)
    return clean.fill_missing(kept)


NULL_AWARE_EXCLUDED = ("uid", "day", "time", "month", "time_stamp", "success", "trans_amt", "bal", "split")


def risk_feature_table_null_aware(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-null statistics, sparse drops and -1 filling before counts, distinct counts and amount stats."""
    ops = _stacked_null_aware(inputs.operations(spark, base_dir), "operations", "op_")
    trans = _stacked_null_aware(inputs.transactions(spark, base_dir), "transactions", "trans_")
    feats = []
    for df, prefix in ((ops, "op_"), (trans, "trans_")):
        nulls = [f"{prefix}row_null", f"{prefix}lv_row_null"]
        cats = [c for c in df.columns if c not in NULL_AWARE_EXCLUDED and c not in nulls]
        nums = [c for c in ("trans_amt", "bal") if c in df.columns] + nulls
        aggs = [F.count(F.lit(1)).alias(f"{prefix}uid_count")]
        order = [f"{prefix}uid_count"] + [f"{prefix}{c}_{s}" for c in cats for s in ("count", "nun")]
        for c in nums:
            aggs += [F.max(c).alias(f"{prefix}{c}_max"), F.min(c).alias(f"{prefix}{c}_min"),
                     F.sum(c).alias(f"{prefix}{c}_sum"), F.avg(c).alias(f"{prefix}{c}_mean"),
                     F.stddev_samp(c).alias(f"{prefix}{c}_std")]
            order += [f"{prefix}{c}_{s}" for s in ("max", "min", "sum", "mean", "std")]
        counts = agg.cardinality_features(df, "uid", cats, prefix)
        feats.append(df.groupBy("uid").agg(*aggs).join(counts, "uid").select("uid", *order))
    tags, template = _spines(spark, base_dir)
    spine = tags.unionByName(template)
    return spine.join(feats[0], "uid", "left").join(feats[1], "uid", "left")


def _composite_features(spark: SparkSession, base_dir: str) -> DataFrame:
    ops = clean.with_composite_keys(inputs.operations(spark, base_dir), clean.OPERATION_KEYS)
    trans = clean.with_composite_keys(clean.with_amount_columns(inputs.transactions(spark, base_dir)),
                                      clean.TRANSACTION_KEYS)
    skip = ("uid", "time", "split")
    o = agg.cardinality_features(ops, "uid", [c for c in ops.columns if c not in skip], "op_")
    amount_cols = ["trans_amt", "bal", "total_amt"]
    t_counts = agg.cardinality_features(
        trans, "uid", [c for c in trans.columns if c not in skip and c not in amount_cols], "trans_")
    t_amounts = agg.amount_statistics(trans, "uid", amount_cols, "trans_")
    return o.join(t_counts, "uid", "full").join(t_amounts, "uid", "full")


def risk_feature_table_composite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and distinct counts of all columns and composite keys, eleven statistics of three amounts."""
    tags, template = _spines(spark, base_dir)
    return tags.unionByName(template).join(_composite_features(spark, base_dir), "uid", "left")


def _temporal_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temporal features of both logs side by side, per (split, uid), prefixed by log."""
    t = temporal_features(spark, base_dir)
    aggs = [F.max(F.when(F.col("log") == lg, F.col(c))).alias(f"{lg}_{c}")
            for lg in ("op", "trans") for c in temporal.TEMPORAL_FEATURES]
    return t.groupBy("split", "uid").agg(*aggs)


def risk_feature_table_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite features plus both logs' temporal features of the account's own split."""
    tags, template = _spines(spark, base_dir)
    spine = tags.withColumn("split", F.lit("train")).unionByName(template.withColumn("split", F.lit("score")))
    wide = spine.join(_composite_features(spark, base_dir), "uid", "left")
    return wide.join(_temporal_wide(spark, base_dir), ["split", "uid"], "left").drop("split")


# ---------------------------------------------------------------------------------------------
# Scoring


@dataclass
class Prepared:
    """A feature table as written for fitting and scoring, with folds and a holdout for its labelled rows."""

    labelled: DataFrame
    template: DataFrame
    features: list[str]


def prepare(table: DataFrame) -> Prepared:
    """Write the table with -1 for missing values; labelled rows get ``fold`` (0 to 4) and ``held`` (1: holdout)."""
    features = feature_names(table)
    rows = written(table.fillna(-1, subset=features), "risk-features")
    tags = rows.where("spine = 'tags'")
    folds = splits.stratified_folds(tags.select("uid", "tag"), "uid", "tag", 5, SEED).select("uid", "fold")
    holdout = splits.holdout_split(tags.select("uid"), "uid", 0.1, SEED).select("uid", F.col("is_holdout").cast("int").alias("held"))
    return Prepared(tags.join(folds, "uid").join(holdout, "uid"), rows.where("spine = 'template'"), features)


def _params(**settings) -> boosting.TreeParams:
    return boosting.TreeParams(**{"step_size": 0.3, "patience": 30, "seed": SEED, **settings})


#: Slow growth with much patience, as a job needs that scores accounts in earnest.
THOROUGH = dict(step_size=0.05, patience=100, subsample=0.8, feature_share=0.7, chunk=50)


def report_table(name: str, table: DataFrame, folder: str) -> None:
    """Write a table that a job reports besides its result; the log says where."""
    table.write.parquet(f"{folder}/{name}")
    log.warning("%s written to %s/%s", name, folder, name)


def score_file(spark: SparkSession, scores: DataFrame, base_dir: str, metric: float | None, name: str, folder: str) -> DataFrame:
    """The template with its scores (uid, tag), written as CSV to a folder named with the metric."""
    filled = sinks.fill_template(inputs.score_template(spark, base_dir), scores)
    path = sinks.write_scores(filled, folder, metric if metric is not None else float("nan"), name)
    log.warning("scores written to %s", path)
    return spark.read.option("header", True).schema("uid long, tag double").csv(path)


def _fold_models(p: Prepared, tree: boosting.TreeParams) -> boosting.Boosted:
    return boosting.fit_early_stopped(p.labelled, p.features, "tag", "uid", "fold", range(5), tree)


def _out_of_fold(p: Prepared, fitted: boosting.Boosted) -> DataFrame:
    scored = fitted.score(p.labelled, "uid", "fold", "tag")
    return scored.select("uid", "fold", boosting.own_fold_score(F.col("fold")).alias("probability"), "tag")


def _fits(spark: SparkSession, fitted: boosting.Boosted) -> DataFrame:
    """Per model: the fold held out, trees used, and the metric on that fold."""
    return spark.createDataFrame([(m.held, m.best, m.best_value) for m in fitted.models], "fold int, trees int, value double")


def score_quality(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Weighted TPR and AUC of the scores in ``probability``."""
    points = metrics.roc_points(scored, "probability", "tag")
    return spark.createDataFrame([(metrics.weighted_tpr(points).first()["weighted_tpr"], metrics.auc_value(scored, "probability", "tag"))],
                                 "weighted_tpr double, auc double")


def _score_by_folds(spark: SparkSession, base_dir: str, table: DataFrame, name: str, tree: boosting.TreeParams,
                    folder: str | None) -> DataFrame:
    """Template scores averaged over five fold models.

    Below ``folder`` (default: a new one, named in the log) go the score file
    and four reports: out_of_fold (every labelled account's fold, probability
    and tag), quality (weighted TPR and AUC of these), fits (trees and log loss
    of each fold) and importance.
    """
    folder = folder or fresh_dir(spark, name)
    p = prepare(table)
    fitted = _fold_models(p, tree)
    oof = written(_out_of_fold(p, fitted), "out-of-fold")
    quality = score_quality(spark, oof)
    for report, rows in {"out_of_fold": oof, "quality": quality, "fits": _fits(spark, fitted),
                         "importance": fitted.importance(spark)}.items():
        report_table(report, rows, folder)
    scores = fitted.score(p.template, "uid").select("uid", boosting.mean_score().alias("tag"))
    return score_file(spark, scores, base_dir, quality.first()["weighted_tpr"], name, folder)


def risk_scores_auto(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Template scores from five-fold boosted trees on the auto features."""
    return _score_by_folds(spark, base_dir, risk_feature_table_auto(spark, base_dir), "risk_auto", _params(), folder)


def risk_scores_composite(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Template scores from five-fold boosted trees on composite-key features."""
    return _score_by_folds(spark, base_dir, risk_feature_table_composite(spark, base_dir), "risk_composite",
                           _params(**THOROUGH), folder)


def risk_scores_full(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Template scores from five-fold boosted trees on composite-key and temporal features."""
    return _score_by_folds(spark, base_dir, risk_feature_table_full(spark, base_dir), "risk_full",
                           _params(**THOROUGH), folder)


def _holdout_fit(p: Prepared) -> tuple[boosting.Boosted, boosting.Boosted]:
    """A model that grows until 50 more trees bring no higher AUC on the holdout, and one as large fitted on all rows."""
    tree = _params(patience=50)
    found = boosting.fit_early_stopped(p.labelled, p.features, "tag", "uid", "held", [1], tree, "auc")
    return found, boosting.fit_trees(p.labelled, p.features, "tag", "uid", found.models[0].best, tree)


def risk_scores_null_aware(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Template scores of a model on all labelled accounts, as large as the holdout's AUC suggests.

    Below ``folder`` (default: a new one, named in the log) go the score file
    and the reports quality (weighted TPR and AUC on the holdout), fits,
    importance and null_shares.
    """
    folder = folder or fresh_dir(spark, "risk_null_aware")
    p = prepare(risk_feature_table_null_aware(spark, base_dir))
    found, refit = _holdout_fit(p)
    held = found.score(p.labelled.where("held = 1"), "uid", "tag").withColumn("probability", boosting.mean_score())
    quality = score_quality(spark, held)
    for report, rows in {"quality": quality, "fits": _fits(spark, found), "importance": refit.importance(spark),
                         "null_shares": logs.column_null_profile(spark, base_dir)}.items():
        report_table(report, rows, folder)
    scores = refit.score(p.template, "uid").select("uid", boosting.mean_score().alias("tag"))
    return score_file(spark, scores, base_dir, quality.first()["weighted_tpr"], "risk_null_aware", folder)


# ---------------------------------------------------------------------------------------------
# Boosted-tree building blocks on the auto features


def gbt_fit_predict(spark: SparkSession, base_dir: str, n_trees: int = 60, folder: str | None = None) -> DataFrame:
    """Holdout accounts' probabilities from ``n_trees`` trees fit on the other labelled accounts.

    The model's nodes are written as ``model`` below ``folder`` (default: a new one, named in the log).
    """
    p = prepare(risk_feature_table_auto(spark, base_dir))
    fitted = boosting.fit_trees(p.labelled, p.features, "tag", "uid", n_trees, _params(), "held", [1])
    report_table("model", fitted.table(spark), folder or fresh_dir(spark, "gbt-fit"))
    return fitted.score(p.labelled.where("held = 1"), "uid").select("uid", boosting.mean_score().alias("probability"))


def gbt_early_stop_refit(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Tree count chosen by holdout AUC with patience 50, and that AUC.

    The model refitted on all labelled accounts scores the template; the scores
    go to ``template_scores`` below ``folder`` (default: a new one, named in the log).
    """
    p = prepare(risk_feature_table_auto(spark, base_dir))
    found, refit = _holdout_fit(p)
    scores = refit.score(p.template, "uid").select("uid", boosting.mean_score().alias("probability"))
    report_table("template_scores", scores, folder or fresh_dir(spark, "gbt-refit"))
    return _fits(spark, found).select(F.col("trees").alias("best_iteration"), F.col("value").alias("holdout_auc"))


def cv_oof_predict(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Out-of-fold probability and fold of every labelled account.

    Each fold's trees and log loss go to ``fits`` below ``folder`` (default: a new one, named in the log).
    """
    p = prepare(risk_feature_table_auto(spark, base_dir))
    fitted = _fold_models(p, _params())
    report_table("fits", _fits(spark, fitted), folder or fresh_dir(spark, "cv-oof"))
    return _out_of_fold(p, fitted).drop("tag")


def fold_average_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean probability of the five fold models for every template account."""
    p = prepare(risk_feature_table_auto(spark, base_dir))
    return _fold_models(p, _params()).score(p.template, "uid").select("uid", boosting.mean_score().alias("probability"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split count and gain per feature averaged over the five fold models."""
    p = prepare(risk_feature_table_auto(spark, base_dir))
    return _fold_models(p, _params()).importance(spark)


def tree_size_grid_search(spark: SparkSession, base_dir: str, depths=(4, 5, 6), n_trees: int = 40) -> DataFrame:
    """Mean five-fold AUC per tree depth; the best depth (smallest on ties) is chosen."""
    p = prepare(risk_feature_table_auto(spark, base_dir))
    fitted = boosting.fit_trees(p.labelled, p.features, "tag", "uid", n_trees, _params(), "fold", range(5), depths)
    scored = written(fitted.score(p.labelled, "uid", "fold", "tag"), "grid-scores")
    results = []
    for i, depth in enumerate(depths):
        own = scored.withColumn("probability", boosting.own_fold_score(F.col("fold") + 5 * i))
        aucs = metrics.group_auc(own, "fold", "probability", "tag")
        aucs = [a for a in aucs.values() if a is not None]  # a fold without both classes has none
        results.append((depth, sum(aucs) / len(aucs) if aucs else None))
    best = max(results, key=lambda r: (r[1] or 0.0, -r[0]))[0]
    return spark.createDataFrame([(d, a, d == best) for d, a in results], "depth int, mean_auc double, chosen boolean")
