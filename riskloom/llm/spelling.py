"""Spelling variants: words one letter apart, and the frequent form that a rare one stands for.

A forward trie has a node for every beginning of a word, a reversed trie one
for every end.  Two nodes leave out one letter of a word, or none.  Words that
leave out different letters between the same two nodes differ by one replaced
letter; a word that leaves out one letter where another leaves out none has one
letter more.  So near words meet in a dictionary keyed by pairs of node numbers.

A node's number is a 64-bit hash of the path to it, so tasks number alike
without sharing a table.  As the letters are few, so are the words of a pair,
and they are compared exactly there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import written
from riskloom.llm.url_rules import lower_ascii

LETTERS = r"[A-Za-zÀ-ÿ]"
#: How a word stands between two nodes: whole, without one letter, or without the first of equal letters in a row.
WHOLE, LACKS_ONE, LACKS_FIRST = 0, 1, 2


def word_counts(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times or more in ``docs`` (text): word, n."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    spelled = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return spelled.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _node_pairs(word: Column) -> Column:
    """(prefix, suffix, lacks) for every pair of nodes that leaves out one letter of a word, or none."""
    def pair(end: Column, start: Column, lacks: Column) -> Column:
        return F.struct(F.xxhash64(word.substr(F.lit(1), end)).alias("prefix"),
                        F.xxhash64(word.substr(start, F.length(word))).alias("suffix"), lacks.alias("lacks"))

    letter = lambda at: word.substr(at, F.lit(1))
    whole = F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: pair(i, i + 1, F.lit(WHOLE)))
    lacking = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: pair(
        i - 1, i + 1, F.when((i > 1) & (letter(i) == letter(F.greatest(i - 1, F.lit(1)))), LACKS_ONE).otherwise(LACKS_FIRST)))
    return F.concat(whole, lacking)


def near_words(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n; distinct) with near ones: word, n_near, and its ``nearest``.

    ``nearest`` is the most frequent of the near words, the first in code-point
    order of equally frequent ones, as (less, word), where ``less`` is -n.
    """
    member = F.struct((-F.col("n")).alias("less"), "word", F.col("pair.lacks").alias("lacks"))
    groups = (words.select("word", "n", F.explode(_node_pairs(F.col("word"))).alias("pair"))
              .groupBy("pair.prefix", "pair.suffix").agg(F.collect_list(member).alias("members"))
              .where("size(members) > 1"))

    def near(one: Column, other: Column) -> Column:
        replaced = (one["lacks"] != WHOLE) & (other["lacks"] != WHOLE)
        longer = one["lacks"] + other["lacks"] == WHOLE + LACKS_FIRST  # a letter is left out in one way only
        return ((replaced & (F.length(one["word"]) == F.length(other["word"]))) | (longer & ~replaced)) & (
            F.levenshtein(one["word"], other["word"]) == 1)

    others = F.transform("members", lambda one: F.struct(
        one["word"].alias("word"), F.filter("members", lambda other: near(one, other)).alias("near")))
    found = groups.select(F.inline(others)).where("size(near) > 0")
    found = found.select("word", F.size("near").cast("long").alias("n_near"), F.array_min("near").alias("best"))
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct("best.less", "best.word")).alias("nearest"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word of ``forms`` (word, form) leads to: word, root.

    Every turn doubles the steps taken.  Each step leads to a more frequent word, so there is no loop.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(roots.join(further, "root", "left"), "spelling-roots")
        if not joined.where("next is not null").head(1):
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, dominance: int = 10) -> DataFrame:
    """Group the words of ``docs`` (text, besides any other columns) by spelling.

    Words are runs of Latin letters with A-Z in lower case, of at least
    ``shortest`` letters and ``least`` occurrences.  Two are near if they differ
    by one letter inserted, deleted or replaced.  A word's form is its most
    frequent near word, if that is ``dominance`` times as frequent as the word.

    Returns word, form (or null), root (the last form that forms lead to; the
    word itself without one), n, n_near and form_n.  Null and empty texts have
    no words; repeated rows count each time; an empty table gives no rows.
    """
    words = written(word_counts(docs, shortest, least), "spelling-words")
    near = written(near_words(words), "spelling-near")
    ruled = F.when(-F.col("nearest.less") >= dominance * F.col("n"), F.col("nearest"))
    judged = written(words.join(near, "word", "left").withColumn("ruled", ruled), "spelling-forms")
    roots = _roots(judged.where("ruled is not null").select("word", F.col("ruled.word").alias("form")))
    return judged.join(roots, "word", "left").select(
        "word", F.col("ruled.word").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("ruled.less")).alias("form_n"))
