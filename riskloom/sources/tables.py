"""Checked readers for Parquet tables and delimited text.

``read_table`` reads a table, verifies it against its declared schema and
projects the declared columns in declared order, so that downstream column
pruning reaches the scan and a drifted producer fails loudly at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from riskloom.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table does not carry the columns and types its schema declares."""


def check_schema(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Return ``df`` projected to ``schema`` or raise ``SchemaMismatch``."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` and check it against its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    return check_schema(df, SCHEMAS[name], name)


BROKEN_LINE = "broken_line"


def read_csv_table(spark: SparkSession, path: str, schema: StructType, header: bool = True,
                   sep: str = ",", broken_lines: bool = False) -> DataFrame:
    """Read delimited text with a declared schema; empty fields are missing values.

    Covers headered CSV logs and headerless tab-separated files alike.  Rows that
    do not parse under the schema become nulls rather than failing the job, and
    the schema is never inferred, so a scan touches the data only once.  With
    ``broken_lines`` a column of that kind holds the whole text of a line that
    has too few or too many fields, or one of the wrong type, and null otherwise.
    Spark parses only the columns that a job uses, so write all columns before
    relying on it, as ``ingest_csv`` does.
    """
    reader = spark.read
    if broken_lines:
        schema = StructType([*schema.fields, StructField(BROKEN_LINE, StringType())])
        reader = reader.option("columnNameOfCorruptRecord", BROKEN_LINE)
    return (
        reader.option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
        .option("emptyValue", None).option("nullValue", "")
        .schema(schema).csv(path)
    )


def read_labeled_csv(spark: SparkSession, path: str, n_features: int, sep: str = ",") -> DataFrame:
    """Read a headerless numeric file whose last column is the label.

    Every line is data; none is taken as a header.  Returns
    ``(features array<double>, label int)``.
    """
    fields = [StructField(f"c{i}", DoubleType(), True) for i in range(n_features + 1)]
    raw = read_csv_table(spark, path, StructType(fields), header=False, sep=sep)
    cols = [F.col(f"c{i}") for i in range(n_features)]
    return raw.select(F.array(*cols).alias("features"),
                      F.col(f"c{n_features}").cast("int").alias("label"))
