"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, and its result is written to the
shared folder, so a run that loses executors goes on from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontaminate, minhash, packing, quality, toxicity
from riskloom.llm.tables import read_columns, without, written
from riskloom.llm.token_ids import read_definition


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are toxic at a probability of 0.7 or more."""
    model = toxicity.fit_toxicity(docs, read_columns(spark, base_dir, "labels", "doc_id", "toxic"))
    return without(docs, lambda rows: toxicity.score_toxicity(rows, model).where("score >= 0.7"))


def drop_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose text is more likely poor than good."""
    return without(docs, lambda rows: quality.score_quality(rows, quality.fit_quality(rows)).where("score < 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").head(1):  # rows that repeat an id with its text
        docs = named.dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))
    return without(docs, lambda rows: minhash.near_duplicates(rows, shingle_words=5, similarity=0.8).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages cover 5% or more."""
    benchmark = read_columns(spark, base_dir, "benchmark", "item_id", "text")
    return without(docs, lambda rows: decontaminate.benchmark_hits(rows, benchmark).where(
        decontaminate.is_contaminated(0.05)))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the tokens of all documents into pieces and pack these into sequences of 4096 tokens."""
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack_documents(docs, definition, end_id=1, capacity=4096, keep_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` below ``base_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
