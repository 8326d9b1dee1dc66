"""Fitted encoders: min-max bounds and a shared one-hot vocabulary, stored as tables.

Fitting produces a small table (one row of bounds; one row per vocabulary
entry) that is written to shared storage, so later jobs score new rows with
exactly the fitted state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import ranked


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``<c>_lo`` and ``<c>_hi`` for each column."""
    return df.agg(*[a for c in columns for a in (F.min(c).alias(f"{c}_lo"), F.max(c).alias(f"{c}_hi"))])


def apply_minmax(df: DataFrame, bounds: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each column by fitted bounds: (x - lo) / (hi - lo), or 0.5 when hi = lo.

    Values outside the fitted range fall outside [0, 1]; the one-row bounds
    table is broadcast.
    """
    joined = df.crossJoin(F.broadcast(bounds))
    scaled = {
        c: F.when(F.col(f"{c}_hi") == F.col(f"{c}_lo"), F.lit(0.5))
        .otherwise((F.col(c) - F.col(f"{c}_lo")) / (F.col(f"{c}_hi") - F.col(f"{c}_lo")))
        for c in columns
    }
    return joined.withColumns(scaled).select(*df.columns)


def fit_vocabulary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Shared index space: each field's distinct values in ascending order, fields in turn.

    Returns ``(field, value, index)``; indices of the first field are 0..U-1,
    the next field continues at U, and so on.  Ranks are distributed.
    """
    parts = []
    for f in fields:
        vals = df.where(F.col(f).isNotNull()).select(F.lit(f).alias("field"), F.col(f).alias("value")).distinct()
        parts.append(vals)
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    order = F.array_position(F.array(*[F.lit(f) for f in fields]), F.col("field"))
    keyed = allv.withColumn("_fi", order)
    out = ranked(keyed, [F.col("_fi").asc(), F.col("value").asc()], name="_r")
    return out.select("field", "value", (F.col("_r") - 1).alias("index"))


def encode_with_vocabulary(df: DataFrame, vocabulary: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``<field>_index`` (NULL for unseen values) and the common ``width``."""
    width = vocabulary.agg(F.count(F.lit(1)).alias("width"))
    out = df
    for f in fields:
        v = vocabulary.where(F.col("field") == f).select(F.col("value").alias(f), F.col("index").alias(f"{f}_index"))
        out = out.join(v, f, "left")
    return out.crossJoin(F.broadcast(width))


def one_hot_vectors(df: DataFrame, vocabulary: DataFrame, fields: Sequence[str],
                    output: str = "features") -> DataFrame:
    """Sparse one-hot vectors in the vocabulary's shared space; unseen values give zeros.

    Each field's local index is one-hot encoded with one extra, dropped category
    for unseen values, then the per-field vectors are concatenated, so field
    ``k`` occupies the same column range as in ``fit_vocabulary``.
    """
    sizes = {r["field"]: (r["lo"], r["n"]) for r in
             vocabulary.groupBy("field").agg(F.min("index").alias("lo"), F.count(F.lit(1)).alias("n")).collect()}
    enc = encode_with_vocabulary(df, vocabulary, fields)
    local = {}
    for f in fields:
        lo, n = sizes[f]
        meta = {"ml_attr": {"type": "nominal", "num_vals": int(n) + 1, "name": f"{f}_local"}}
        local[f"{f}_local"] = F.coalesce(F.col(f"{f}_index") - lo, F.lit(n)).cast("double").alias(
            f"{f}_local", metadata=meta)
    enc = enc.withColumns(local)
    ohe = OneHotEncoder(inputCols=list(local), outputCols=[f"{c}_vec" for c in local], dropLast=True)
    vec = ohe.fit(enc).transform(enc)
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in local], outputCol=output)
    return asm.transform(vec).drop(*local, *[f"{c}_vec" for c in local])
