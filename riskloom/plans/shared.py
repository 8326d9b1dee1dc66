"""Risk from what accounts have in common: values of the logs, and networks of devices and addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.operators.splits import stratified_folds
from riskloom.plans import inputs
from riskloom.plans.evaluation import SEED, STRATIFIED_FOLDS_SQL
from riskloom.plans.risk import report_table, score_file, score_quality
from riskloom.session import fresh_dir, written
from riskloom.sources.schemas import OPERATIONS, TRANSACTIONS

FOLDS = 5
NETWORK_CODES = ["device_code1", "mac1", "ip1"]
_TEXT = {table: [f.name for f in schema.fields if isinstance(f.dataType, StringType) and f.name not in ("time", "split")]
         for table, schema in (("operations", OPERATIONS), ("transactions", TRANSACTIONS))}


def _folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return stratified_folds(inputs.tags(spark, base_dir), "uid", "tag", FOLDS, SEED)


def shared_value_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and text column of a log, how risky the labelled accounts with the same values are.

    A labelled account is judged by those of the other folds, so its own label
    is never part of its features.  Each value is summed up once, in total and
    per fold; what a fold must not see is then taken off the total.
    """
    logs = {"operations": inputs.operations(spark, base_dir), "transactions": inputs.transactions(spark, base_dir)}
    values = [log.unpivot(["uid"], _TEXT[name], "column_name", "value").withColumn("table_name", F.lit(name))
              for name, log in logs.items()]
    column, value = ["table_name", "column_name"], ["table_name", "column_name", "value"]
    accounts = inputs.spine_keys(spark, base_dir).join(_folds(spark, base_dir), "uid", "left")
    uses = written(values[0].unionByName(values[1]).where("value is not null").distinct().join(accounts, "uid"), "shared-values")

    def per_fold(condition: Column) -> Column:
        return F.array(*[F.count_if(condition & (F.col("fold") == f)) for f in range(FOLDS)])

    risky = F.col("tag") == 1
    known = uses.where("tag is not null").groupBy(*value).agg(
        F.count("*").alias("n"), F.count_if(risky).alias("n_risky"),
        per_fold(F.lit(True)).alias("fold_n"), per_fold(risky).alias("fold_risky"))

    def visible(total: str, folds: str) -> Column:
        return F.col(total) - F.coalesce(F.get(folds, F.col("fold")), F.lit(0))

    risk = F.try_divide(visible("n_risky", "fold_risky"), visible("n", "fold_n"))
    return (uses.join(known, value, "left").groupBy("uid", *column)
            .agg(F.avg(risk).alias("mean_risk"), F.max(risk).alias("max_risk")))


def _values_sql(table: str) -> str:
    columns = ", ".join(_TEXT[table])
    return (f"SELECT DISTINCT uid, '{table}' AS table_name, column_name, value FROM "
            f"(UNPIVOT (SELECT uid, {columns} FROM {table}) ON {columns} INTO NAME column_name VALUE value)")


SHARED_VALUE_RISK_SQL = f"""
WITH f AS ({STRATIFIED_FOLDS_SQL}),
u AS ({_values_sql("operations")} UNION ALL {_values_sql("transactions")}),
a AS (SELECT u.*, f.fold FROM u JOIN (SELECT uid FROM tags UNION SELECT uid FROM score_template) USING (uid)
      LEFT JOIN f USING (uid)),
k AS (SELECT u.*, f.fold, f.tag FROM u JOIN f USING (uid)),
r AS (SELECT a.uid, a.table_name, a.column_name, a.value, avg(k.tag) AS risk FROM a LEFT JOIN k
        ON k.table_name = a.table_name AND k.column_name = a.column_name AND k.value = a.value
        AND (a.fold IS NULL OR k.fold <> a.fold) GROUP BY ALL)
SELECT uid, table_name, column_name, avg(risk) AS mean_risk, max(risk) AS max_risk FROM r GROUP BY ALL
"""


def spread_risk(accounts: DataFrame, uses: DataFrame, scores: list[str], precision: float = 1e-5,
                most_turns: int = 200) -> DataFrame:
    """Scores of ``accounts`` once each is the mean of its own score and that of its codes.

    ``accounts`` has a uid and its own ``scores``; ``uses`` has one row per uid
    and code.  A code's score is the mean over all its accounts.  Each turn at
    least halves the distance to the one solution; turns end when no score
    moves by more than ``precision`` of itself.  Scores that are null stay so.
    """
    current = accounts
    own = accounts.select("uid", *[F.col(s).alias(f"own_{s}") for s in scores])
    for _ in range(most_turns):
        codes = uses.join(current, "uid").groupBy("code").agg(*[F.avg(s).alias(f"code_{s}") for s in scores])
        around = uses.join(codes, "code").groupBy("uid").agg(*[F.avg(f"code_{s}").alias(f"code_{s}") for s in scores])
        moved = F.greatest(*[F.abs(F.col(f"new_{s}") - F.col(s)) - precision * F.col(f"new_{s}") for s in scores], F.lit(-1.0))
        new = [((F.col(f"own_{s}") + F.coalesce(f"code_{s}", f"own_{s}")) / 2).alias(f"new_{s}") for s in scores]
        step = written(own.join(around, "uid", "left").join(current, "uid").select("uid", *scores, *new)
                       .withColumn("moved", moved), "spread-risk")
        current = step.select("uid", *[F.col(f"new_{s}").alias(s) for s in scores])
        if not step.where("moved > 0").head(1):
            return current
    raise RuntimeError(f"scores still move after {most_turns} turns")


def network_risk_scores(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Template scores from the labelled accounts that share devices and addresses, directly or through others.

    An account without a label starts from the share of risky labels.  Five
    more scores, each without the labels of one fold, spread along; they tell
    how well labelled accounts are found.  Below ``folder`` (default: a new one,
    named in the log) go the score file and the table quality.
    """
    folder = folder or fresh_dir(spark, "risk_network")
    logs = [t.select("uid", *NETWORK_CODES) for t in (inputs.operations(spark, base_dir), inputs.transactions(spark, base_dir))]
    seen = logs[0].unionByName(logs[1])
    code = F.struct("kind", "value").alias("code")
    uses = written(seen.unpivot(["uid"], NETWORK_CODES, "kind", "value").where(F.trim("value") != "")
                   .select("uid", code).distinct(), "network")
    folds = written(_folds(spark, base_dir), "folds")
    hidden = [f"without_{f}" for f in range(FOLDS)]
    shares = folds.agg(F.avg("tag").alias("share"), *[F.avg(F.when(F.col("fold") != f, F.col("tag"))).alias(f"share_{f}")
                                                      for f in range(FOLDS)])
    uids = seen.select("uid").unionByName(inputs.spine_keys(spark, base_dir)).distinct()
    own = [F.coalesce("tag", "share").alias("score"), *[
        F.coalesce(F.when(F.col("fold") != f, F.col("tag")), f"share_{f}").alias(name) for f, name in enumerate(hidden)]]
    accounts = written(uids.join(folds, "uid", "left").crossJoin(F.broadcast(shares)).select("uid", *own), "own-risk")
    scores = spread_risk(accounts, uses, ["score", *hidden])

    value = None
    labelled = folds.join(scores, "uid").select("uid", "tag", F.get(F.array(*hidden), F.col("fold")).alias("probability"))
    if labelled.where("probability is not null").head(1):
        quality = score_quality(spark, labelled)
        report_table("quality", quality, folder)
        value = quality.first()["weighted_tpr"]
    return score_file(spark, scores.select("uid", F.col("score").alias("tag")), base_dir, value, "risk_network", folder)
