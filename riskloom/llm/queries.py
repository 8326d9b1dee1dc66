"""Jobs over whole tables: each reads its tables below a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    decontaminate, embeddings, licenses, line_labels, minhash, packing, phrases, quality, token_counts, token_files,
    toxicity, url_rules,
)
from riskloom.llm.tables import read_columns
from riskloom.llm.token_ids import read_definition
from riskloom.llm.url_rules import Rule

#: Which sites may be used.
SITE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _tokenizer(name: str) -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word pairs."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    return minhash.near_duplicates(docs, shingle_words=2, similarity=0.8)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labelled ones."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, base_dir, "labels", "doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of all documents by greedy longest match."""
    vocabulary = token_counts.vocabulary_bytes(_tokenizer("byte_bpe_50k.json"))
    return token_counts.count_tokens(read_columns(spark, base_dir, "documents", "doc_id", "text"), vocabulary)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all documents, learned from them without labels."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    return quality.score_quality(docs, quality.fit_quality(docs)).withColumn("good", F.col("score") >= 0.5)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document's text is benchmark text, and of which items."""
    found = decontaminate.benchmark_hits(read_columns(spark, base_dir, "documents", "doc_id", "text"),
                                         read_columns(spark, base_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (20 * F.col("n_hit") >= F.greatest(F.col("n_words"), F.lit(1))).alias("contaminated"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all vectors at a cosine of 0.9 or more."""
    return embeddings.near_embeddings(read_columns(spark, base_dir, "embeddings", "vec_id", "embedding"), 0.9)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), 1, 4096, keep_ids=False)


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents as binary record files and summarise them as read back."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    manifest = token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), 0)
    return token_files.read_token_files(spark, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its url and those of its aliases."""
    return url_rules.judge_pages(read_columns(spark, base_dir, "pages", "page_id", "url", "html"), SITE_RULES)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.summarised(licenses.license_notices(read_columns(spark, base_dir, "documents", "doc_id", "text")))


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep documents of 50 words or more that rarely repeat themselves and are mostly content."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    model = line_labels.fit_lines(docs, read_columns(spark, base_dir, "labels", "doc_id", "quality"))
    judged = line_labels.judge_lines(docs, model)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(*judged.columns[:-1], failed.alias("base_failed"),
                         (~failed & (F.col("content") >= 0.5)).alias("kept"), "content")


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return phrases.top_phrases(read_columns(spark, base_dir, "documents", "lang", "text"))
