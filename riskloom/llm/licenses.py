"""Licence notices in texts, by a positional index of rare words.

Each notice has a key phrase that must stand in the text word for word, and a
usual wording around it.  The rarest word of a phrase over the whole corpus is
looked up first; its place fixes where the other words have to be, and only
there are they compared.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import written


class Notice(NamedTuple):
    """``wording`` holds ``phrase``; an underscore stands for any word."""

    label: str
    phrase: str
    wording: str


#: Phrases that name a licence.
NAMED = (
    Notice("gpl", "gnu general public license", "licensed under _ gnu general public license version"),
    Notice("apache", "apache license", "licensed under _ apache license version"),
    Notice("cc-by", "cc by", "licensed under cc by"),
    Notice("mit", "mit license", "released under _ mit license"),
)
#: Phrases that are part of a licence's text or name other licences.
FURTHER = (
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge _ any person"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with _ without modification"),
    Notice("bsd", "bsd license", "released under _ bsd license"),
    Notice("mpl", "mozilla public license", "subject _ _ terms _ _ mozilla public license"),
    Notice("lgpl", "gnu lesser general public license", "licensed under _ gnu lesser general public license version"),
    Notice("agpl", "gnu affero general public license", "licensed under _ gnu affero general public license version"),
    Notice("cc-by", "creative commons attribution", "licensed under _ creative commons attribution"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)


def normal_words(text: Column) -> Column:
    """The words of a text in lower case with one space between them: runs of digits, letters and non-ASCII."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _postings(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """One row per word of every notice: its place relative to the key phrase, and whether it belongs to it."""
    rows = []
    for number, notice in enumerate(notices):
        wording, phrase = notice.wording.split(), notice.phrase.split()
        start = next(i for i in range(len(wording)) if wording[i:i + len(phrase)] == phrase)
        rows += [F.struct(F.lit(number).alias("notice"), F.lit(notice.label).alias("label"), F.lit(i - start).alias("place"),
                          F.lit(word).alias("word"), F.lit(start <= i < start + len(phrase)).alias("required"),
                          F.lit(len(phrase)).alias("phrase_words"),
                          F.lit(sum(w != "_" for w in wording)).alias("all_words"))
                 for i, word in enumerate(wording) if word != "_"]
    return spark.range(1).select(F.inline(F.array(*rows)))


def license_notices(docs: DataFrame, named: tuple[Notice, ...] = NAMED,
                    further: tuple[Notice, ...] = FURTHER) -> DataFrame:
    """Licence notices of every text of ``docs`` (doc_id, text, besides any other columns).

    Returns doc_id, n_words and notices: an array of (start, label, named,
    share), where ``start`` is the first word of the key phrase, ``named`` says
    that the phrase is one of ``named``, and ``share`` is how much of the usual
    wording stands around it.  Null and empty texts have no words; rows that
    repeat a doc_id are searched as one text each and share their notices.
    """
    spark = docs.sparkSession
    notices = (*named, *further)
    postings = _postings(spark, notices)
    vocabulary = sorted({w for n in notices for w in n.wording.split()} - {"_"})

    texts = docs.select(F.col("doc_id").cast("long"), normal_words(F.col("text")).alias("words"))
    n_words = F.when(F.col("words") == "", 0).otherwise(
        F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1).cast("long")
    words = written(texts.select("doc_id", F.posexplode(F.split("words", " ")).alias("at", "word"))
                    .where(F.col("word").isin(vocabulary)).distinct(), "licence-words")

    seen = words.groupBy("word").agg(F.count("*").alias("n"))  # at most one row per word of the notices
    rank = F.struct(F.coalesce("n", F.lit(0)), "place", "word")
    rarest = (postings.where("required").join(F.broadcast(seen), "word", "left").groupBy("notice")
              .agg(F.min(rank).alias("r")).select("notice", F.col("r.place").alias("place"), F.col("r.word").alias("word")))
    places = words.join(F.broadcast(rarest), "word").select("doc_id", (F.col("at") - F.col("place")).alias("start"), "notice")
    expected = (places.join(F.broadcast(postings), "notice")
                .select("doc_id", (F.col("start") + F.col("place")).alias("at"), "word", "start", "notice", "label",
                        "required", "phrase_words", "all_words"))
    found = (expected.join(words, ["doc_id", "at", "word"])
             .groupBy("doc_id", "notice", "start", "label", "phrase_words", "all_words")
             .agg(F.count_if("required").alias("in_phrase"), F.count("*").alias("in_all"))
             .where("in_phrase = phrase_words"))
    notice = F.struct(F.col("start").cast("long").alias("start"), "label", (F.col("notice") < len(named)).alias("named"),
                      (F.col("in_all") / F.col("all_words")).alias("share"))
    per_doc = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    return (texts.select("doc_id", n_words.alias("n_words")).join(per_doc, "doc_id", "left")
            .withColumn("notices", F.coalesce("notices", F.array().cast(per_doc.schema["notices"].dataType))))


def summarised(found: DataFrame) -> DataFrame:
    """One row per document: how often and where a licence is named, the labels, and the best share as a score."""
    named = F.filter("notices", lambda n: n["named"])
    labels = lambda some: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(some, lambda n: n["label"]))))
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda n: n["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda n: n["start"])).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"))
