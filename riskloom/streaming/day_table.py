"""Day summaries of the logs, stored so that temporal features follow from them alone.

Below one root folder lies ``split=<s>/day=<d>`` per day of the logs, with one
row per log and account.  Storing a day replaces its folder, so a day that
failed half-way or was delivered again is stored again without counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.temporal import day_summaries, temporal_features

GROUP = ["log", "split", "uid"]
SCHEMA = ("log string, uid long, n long, n_events long, first_event long, last_event long, gap_min long, "
          "gap_max long, gap_squares long, split string, day int")


def store_days(rows: DataFrame, root: str) -> None:
    """Sum up ``rows`` (log, split, uid, day, time_stamp), which must hold whole days, and store those days."""
    days = day_summaries(rows, GROUP)
    (days.repartition("split", "day", F.pmod(F.hash("uid"), F.lit(16)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("split", "day").parquet(root))


def current_features(spark: SparkSession, root: str) -> DataFrame:
    """Forty-one features per log, split and account over all days stored so far."""
    return temporal_features(spark.read.schema(SCHEMA).parquet(root), GROUP)
