"""Ingestion: check the schema, validate rows, quarantine bad ones, write clean tables.

Each ingest splits its input into a clean table and a quarantine table holding
the rejected rows unchanged plus a ``reason``.  Together they are exactly the
input row multiset: a row goes to one side only, repeats stay repeated.  Both
are written with overwrite semantics from deterministic expressions, so a
re-run over the same input leaves both tables as they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import event_epoch, is_clock_time, nan_to_null, split_month
from riskloom.sources.schemas import HEALTH_FEATURES, SCHEMAS
from riskloom.sources.tables import BROKEN_LINE, read_csv_table, read_table


@dataclass
class Ingested:
    clean: DataFrame
    quarantine: DataFrame


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """First failing check's label, or NULL when the row passes all of them."""
    out = None
    for ok, label in checks:
        bad = F.coalesce(~ok, F.lit(True))
        out = F.when(bad, F.lit(label)) if out is None else out.when(bad, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def split_valid(df: DataFrame, checks: list[tuple[Column, str]], derived: dict[str, Column]) -> Ingested:
    """Tag each row with its first failed check; valid rows get ``derived`` columns."""
    tagged = df.withColumn("reason", _reason(checks))
    clean = tagged.where(F.col("reason").isNull()).drop("reason").withColumns(derived)
    quarantine = tagged.where(F.col("reason").isNotNull())
    return Ingested(clean, quarantine)


def log_checks(splits: tuple[str, ...] = ("train", "score")) -> list[tuple[Column, str]]:
    return [
        (F.col("day").between(1, 31), "day_out_of_range"),
        (F.col("split").isin(list(splits)), "unknown_split"),
        (is_clock_time("time"), "bad_time"),
    ]


def log_derived(year: int = 2018, tz: str = "UTC") -> dict[str, Column]:
    """``month`` from the split and ``time_stamp``, epoch seconds of the row's instant."""
    month = split_month("split")
    return {"month": month, "time_stamp": event_epoch("day", "time", month, year, tz)}


def valid_time_stamp() -> Column:
    """``time_stamp`` of a log row that passes the checks, null for any other."""
    return F.when(_reason(log_checks()).isNull(), log_derived()["time_stamp"])


def validate_operations(df: DataFrame, year: int = 2018, tz: str = "UTC") -> Ingested:
    """Valid operation rows (day 1-31, known split, exact HH:MM:SS) with month and epoch."""
    return split_valid(df, log_checks(), log_derived(year, tz))


def validate_transactions(df: DataFrame, year: int = 2018, tz: str = "UTC") -> Ingested:
    """As ``validate_operations``; NaN amounts and balances become NULL in clean rows."""
    derived = {"trans_amt": nan_to_null("trans_amt"), "bal": nan_to_null("bal"), **log_derived(year, tz)}
    return split_valid(df, log_checks(), derived)


def validate_ratings(df: DataFrame) -> Ingested:
    """Valid ratings: no null field, integer rating 1-5, split base or test."""
    checks = [(F.col(c).isNotNull(), f"null_{c}") for c in ("user_id", "item_id", "rating", "ts", "split")]
    checks += [(F.col("rating").between(1, 5), "rating_out_of_range"),
               (F.col("split").isin("base", "test"), "unknown_split")]
    return split_valid(df, checks, {})


def validate_labeled(df: DataFrame, features=tuple(HEALTH_FEATURES), label: str = "label",
                     key: str = "record_id") -> Ingested:
    """Shape records into ``(key, split, features array<double>, label)``; reject null features."""
    checks = [(F.col(c).isNotNull() & ~F.isnan(c), f"missing_{c}") for c in features]
    checks.append((F.col(label).isin(0, 1), "bad_label"))
    tagged = df.withColumn("reason", _reason(checks))
    clean = tagged.where(F.col("reason").isNull()).select(
        key, "split", F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("int").alias(label))
    return Ingested(clean, tagged.where(F.col("reason").isNotNull()))


def write_ingested(result: Ingested, clean_path: str, quarantine_path: str) -> Ingested:
    """Write both tables with overwrite semantics and return them read back."""
    result.clean.write.mode("overwrite").parquet(clean_path)
    result.quarantine.write.mode("overwrite").parquet(quarantine_path)
    spark = result.clean.sparkSession
    return Ingested(spark.read.parquet(clean_path), spark.read.parquet(quarantine_path))


VALIDATORS = {
    "operations": validate_operations,
    "transactions": validate_transactions,
    "user_ratings": validate_ratings,
    "health_records": validate_labeled,
}


def ingest_table(spark: SparkSession, base_dir: str, name: str, out_dir: str) -> Ingested:
    """Read a table with its declared schema, validate it, write clean and quarantine tables."""
    raw = read_table(spark, base_dir, name)
    result = VALIDATORS[name](raw)
    return write_ingested(result, f"{out_dir}/{name}_clean", f"{out_dir}/{name}_quarantine")


def ingest_csv(spark: SparkSession, path: str, name: str, out_dir: str, header: bool = True, sep: str = ",") -> Ingested:
    """Read delimited text as the table ``name``, validate it, write clean and quarantine tables.

    A line that does not parse goes to the quarantine with its text in
    ``broken_line`` and the reason ``unparsable_line``; other rejected rows have
    no text there.  Every line but headers and empty ones is in one table.
    """
    lines = read_csv_table(spark, path, SCHEMAS[name], header, sep, broken_lines=True)
    parsed = VALIDATORS[name](lines.where(F.col(BROKEN_LINE).isNull()))
    broken = lines.where(F.col(BROKEN_LINE).isNotNull()).withColumn("reason", F.lit("unparsable_line"))
    clean = parsed.clean.drop(BROKEN_LINE)
    return write_ingested(Ingested(clean, parsed.quarantine.unionByName(broken)),
                          f"{out_dir}/{name}_clean", f"{out_dir}/{name}_quarantine")
