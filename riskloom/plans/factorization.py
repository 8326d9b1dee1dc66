"""Factorization-machine jobs on the numeric records and on the ratings.

Encoders are fitted on the training split only and written to shared storage
before scoring; models train on the cluster.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.scalars import binarize_label
from riskloom.operators import encode, fm, ftrl, metrics, recommend
from riskloom.plans import inputs
from riskloom.session import fresh_dir, written
from riskloom.sources.schemas import HEALTH_FEATURES

SEED = 2018
RATING_FIELDS = ["user_id", "item_id"]


def stored_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit min-max bounds on the train records, write them, and read them back."""
    recs = inputs.health_records(spark, base_dir)
    path = fresh_dir(spark, "minmax-bounds")
    encode.fit_minmax(recs.where("split = 'train'"), HEALTH_FEATURES).write.parquet(path)
    return spark.read.parquet(path)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records scaled with bounds learned on the train split."""
    recs = inputs.health_records(spark, base_dir)
    return encode.apply_minmax(recs, stored_bounds(spark, base_dir), HEALTH_FEATURES).select(
        "record_id", "split", *HEALTH_FEATURES, "label")


MINMAX_SCALE_SQL = "WITH b AS (SELECT " + ", ".join(
    f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in HEALTH_FEATURES
) + " FROM health_records WHERE split = 'train') SELECT record_id, split, " + ", ".join(
    f"CASE WHEN {c}_hi = {c}_lo THEN 0.5 ELSE ({c} - {c}_lo) / ({c}_hi - {c}_lo) END AS {c}"
    for c in HEALTH_FEATURES
) + ", label FROM health_records, b"


def scaled_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled records with an assembled ``features`` vector and +1/-1 ``y``."""
    scaled = minmax_scale(spark, base_dir)
    asm = VectorAssembler(inputCols=HEALTH_FEATURES, outputCol="features")
    return asm.transform(scaled).withColumn("y", binarize_label("label"))


def _fit_classifier(data: DataFrame):
    return fm.fit_fm_classifier(data.where("split = 'train'"), "features", "label",
                                factor_size=20, max_iter=200, step_size=0.05, seed=SEED)


def fm_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-record probabilities of a logistic FM (20 factors) fit on scaled train records."""
    data = scaled_vectors(spark, base_dir).cache()
    model = _fit_classifier(data)
    scored = fm.positive_probability(model.transform(data.where("split = 'test'")))
    return scored.select("record_id", "probability")


def fm_tabular_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test accuracy of the logistic FM at cut 0.5, with split sizes."""
    data = scaled_vectors(spark, base_dir).cache()
    model = _fit_classifier(data)
    scored = fm.positive_probability(model.transform(data))
    hit = ((F.col("probability") >= 0.5).cast("int") == F.col("label")).cast("double")
    return scored.agg(
        F.avg(F.when(F.col("split") == "train", hit)).alias("train_accuracy"),
        F.avg(F.when(F.col("split") == "test", hit)).alias("test_accuracy"),
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))


def fm_model_save_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save, load back, and score the test records with both models."""
    data = scaled_vectors(spark, base_dir).cache()
    model = _fit_classifier(data)
    path = fresh_dir(spark, "fm-classifier")
    model.write().save(path)
    loaded = FMClassificationModel.load(path)
    test = data.where("split = 'test'")
    saved = fm.positive_probability(model.transform(test)).select("record_id", F.col("probability").alias("score_saved"))
    back = fm.positive_probability(loaded.transform(test)).select("record_id", F.col("probability").alias("score_loaded"))
    return saved.join(back, "record_id")


def fm_sign_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """FM (4 factors) fit to +1/-1 labels under squared loss with L2; test records classified by sign."""
    data = scaled_vectors(spark, base_dir).cache()
    model = fm.fit_fm_regressor(data.where("split = 'train'"), "features", "y", factor_size=4,
                                max_iter=200, step_size=0.05, reg=0.001, seed=SEED)
    scored = model.transform(data.where("split = 'test'"))
    return scored.select("record_id", F.col("prediction").alias("yhat"),
                         F.signum("prediction").cast("int").alias("predicted"))


def stored_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the rater/item vocabulary on base ratings, write it, and read it back."""
    base = inputs.user_ratings(spark, base_dir).where("split = 'base'")
    path = fresh_dir(spark, "ratings-vocabulary")
    encode.fit_vocabulary(base, RATING_FIELDS).write.parquet(path)
    return spark.read.parquet(path)


def one_hot_encode_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating row with its rater and item index in the shared space, and its width."""
    r = inputs.user_ratings(spark, base_dir)
    enc = encode.encode_with_vocabulary(r, stored_vocabulary(spark, base_dir), RATING_FIELDS)
    return enc.select("user_id", "item_id", "split", "user_id_index", "item_id_index", "width").withColumnsRenamed(
        {"user_id_index": "user_index", "item_id_index": "item_index"})


ONE_HOT_ENCODE_RATINGS_SQL = """
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS ui FROM
             (SELECT DISTINCT user_id FROM user_ratings WHERE split = 'base')),
i AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 + (SELECT count(*) FROM u) AS ii FROM
        (SELECT DISTINCT item_id FROM user_ratings WHERE split = 'base'))
SELECT r.user_id, r.item_id, r.split, u.ui AS user_index, i.ii AS item_index,
  (SELECT count(*) FROM u) + (SELECT count(*) FROM i) AS width
FROM user_ratings r LEFT JOIN u USING (user_id) LEFT JOIN i USING (item_id)
"""


def rebase_rating_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings shifted so that the smallest base rating becomes 0, on both splits."""
    r = inputs.user_ratings(spark, base_dir)
    m = r.where("split = 'base'").agg(F.min("rating").alias("_m"))
    return r.crossJoin(F.broadcast(m)).select(
        "user_id", "item_id", "split", "ts", (F.col("rating") - F.col("_m")).cast("int").alias("label"))


REBASE_RATING_LABELS_SQL = """
SELECT user_id, item_id, split, ts, CAST(rating - (SELECT min(rating) FROM user_ratings WHERE split = 'base')
  AS INTEGER) AS label FROM user_ratings
"""


def _rating_model(spark: SparkSession, base_dir: str) -> tuple[DataFrame, recommend.RatingModel]:
    """All ratings with the one-hot indexes ``user`` and ``item``, and an FM of 10 factors fit to the base rows."""
    coded = encode.encode_with_vocabulary(inputs.user_ratings(spark, base_dir), stored_vocabulary(spark, base_dir), RATING_FIELDS)
    coded = written(coded.withColumnsRenamed({"user_id_index": "user", "item_id_index": "item"}), "coded-ratings")
    return coded, recommend.fit_ratings(coded.where("split = 'base'"), seed=SEED)


def fm_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted rating of every test row from an FM (10 factors) fit on one-hot base rows."""
    coded, model = _rating_model(spark, base_dir)
    return model.predict(coded.where("split = 'test'")).select("user_id", "item_id", "ts", "prediction")


def fm_ratings_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of the rating FM and the number of test rows."""
    coded, model = _rating_model(spark, base_dir)
    found = metrics.rmse(model.predict(coded.where("split = 'test'")), "rating", "prediction")
    return found.select(F.col("rmse").alias("test_rmse"), F.col("n").alias("n_test"))


def _recommended(coded: DataFrame, model: recommend.RatingModel) -> DataFrame:
    base = coded.where("split = 'base'")
    ids = [base.select(side, F.col(f"{side}_id").cast("long")).distinct() for side in ("user", "item")]
    # Indexes follow the order of ids, so ties go to the smaller item_id.
    best = recommend.top_items(model.user, model.item, base.select("user", "item"))
    return best.join(ids[0], "user").join(ids[1], "item").select(
        "user_id", "rank", "item_id", (F.col("score") + model.mean).alias("prediction"))


def top_item_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten items not yet rated that the rating FM predicts highest, for every rater."""
    return _recommended(*_rating_model(spark, base_dir))


def recommendation_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many liked test items the model's ten find, and how many the ten most rated items do."""
    coded, model = _rating_model(spark, base_dir)
    pairs = coded.select(F.col("user_id").alias("user"), F.col("item_id").alias("item"), "split", "rating")
    base = pairs.where("split = 'base'").select("user", "item").distinct()
    users = base.select("user").distinct()
    liked = pairs.where("split = 'test' and rating >= 4").select("user", "item").distinct().join(users, "user", "left_semi")
    nothing = F.array(F.lit(0.0))
    popular = recommend.top_items(users.select("user", F.lit(0.0).alias("w"), nothing.alias("v")),
                                  base.groupBy("item").agg(F.count("*").cast("double").alias("w")).withColumn("v", nothing), base)
    chosen = _recommended(coded, model).withColumnsRenamed({"user_id": "user", "item_id": "item"})
    rows = [recommend.ranking_quality(lists, liked).select(F.lit(name).alias("recommender"), "*")
            for name, lists in (("model", chosen), ("popular", popular))]
    return rows[0].union(rows[1])


def rating_examples(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Like/dislike examples of the ratings as long-form one-hot entries and labels.

    Every row is an example, repeats included; its label is 1 for a rating of 4 or 5.  Entries put the
    rater and the item in the shared one-hot space fitted on base ratings;
    ids unseen there contribute no entry.  Returns ``(entries, labels)`` with
    ``id`` a struct key, ``labels`` carrying the split.
    """
    row = ["user_id", "item_id", "ts", "rating", "split"]
    r = inputs.user_ratings(spark, base_dir).withColumn(
        "repeat", F.row_number().over(Window.partitionBy(*row).orderBy("ts")))
    enc = encode.encode_with_vocabulary(r, stored_vocabulary(spark, base_dir), RATING_FIELDS)
    keyed = enc.withColumn("id", F.struct(*row, "repeat"))
    labels = keyed.select("id", "split", (F.col("rating") >= 4).cast("int").alias("label"))
    entries = keyed.select("id", "split", F.explode(F.array("user_id_index", "item_id_index")).alias("index")).where(
        F.col("index").isNotNull()).select("id", "split", "index", F.lit(1.0).alias("value"))
    return entries, labels


def fm_ftrl_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Like/dislike FM on one-hot raters and items trained by FTRL with L1/L2; quality and sparsity.

    One row: train and test log loss, test accuracy and AUC, and how many
    linear weights and factor entries the L1 term set to exactly zero.
    Test examples whose rater and item are both unseen get the bias alone.
    """
    entries, labels = rating_examples(spark, base_dir)
    entries, labels = entries.cache(), labels.cache()
    train_e = entries.where("split = 'base'").select("id", "index", "value")
    train_l = labels.where("split = 'base'").select("id", "label")
    model = ftrl.fit(train_e, train_l, ftrl.FtrlParams(factors=4, alpha=0.1, l1=1.0, l2=1.0, steps=10,
                                                        seed=SEED))
    scores = model.score(entries.select("id", "index", "value"))
    bias_p = 1 / (1 + F.exp(-F.lit(model.bias)))
    scored = labels.join(scores, "id", "left").withColumn(
        "probability", F.coalesce(F.col("probability"), bias_p))
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = metrics.binary_log_loss_term(p, F.col("label"))
    hit = ((F.col("probability") >= 0.5).cast("int") == F.col("label")).cast("double")
    quality = scored.agg(
        F.avg(F.when(F.col("split") == "base", loss)).alias("train_log_loss"),
        F.avg(F.when(F.col("split") == "test", loss)).alias("test_log_loss"),
        F.avg(F.when(F.col("split") == "test", hit)).alias("test_accuracy"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
    auc = metrics.roc_auc(scored.where("split = 'test'"), "probability", "label").select(
        F.col("auc").alias("test_auc"))
    return quality.crossJoin(auc).crossJoin(ftrl.sparsity(model))
