"""Phrases whose words belong together, by best-first growth from shorter ones.

A phrase can be no more frequent than its parts, so the counts of word pairs
bound the score of every longer phrase that starts or ends with them.  Pairs
form a frontier in the order of these bounds.  Only phrases over its best part
are counted, and it is widened until no phrase outside can reach a language's
last place.

Every word gets a 64-bit number by a hash of itself and its language, so the
numbers of a phrase also tell its language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import written
from riskloom.llm.words import WordHasher, byte_chunks, mix

_BREAK = np.array([chr(b) in ".,;:!?" or 0x0A <= b <= 0x0D for b in range(256)])
_WORD = np.array([b not in (0x20, 0x09) for b in range(256)]) & ~_BREAK
#: Bytes of text whose phrases a task counts before it hands them on.
_COUNTED_BYTES = 1 << 20
#: The frontier reaches tasks as one bitmap of this many bits for each role, however large it is.
FRONTIER_BITS = 26
ROLES = ("begins", "ends", "ranked")
#: How much deeper the frontier reaches at each turn, in ranks of word pairs.
WIDER = 8


class NumberedWords:
    """The words of some texts in a row, their numbers, and whether each follows the one before in its piece."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: np.ndarray, hasher: WordHasher):
        self.starts = hasher.starts(data, bounds)
        first = np.searchsorted(self.starts, bounds)
        self.text = np.repeat(np.arange(len(languages)), np.diff(first))
        self.number = mix(hasher.hash_runs(data, self.starts) + languages[self.text]).view(np.int64)
        breaks = np.cumsum(_BREAK[data], dtype=np.int32)[self.starts]
        self.follows = (breaks[1:] == breaks[:-1]) & (self.text[1:] == self.text[:-1])


def _language_seed(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


def _in_parts(docs: DataFrame, schema: str, count: Callable) -> DataFrame:
    """Rows that ``count(words, names, data)`` yields as column lists for every part of ``docs`` (lang, text)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, names = WordHasher(_WORD), [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            languages, done = batch.column(0).to_pylist(), 0
            seeds = {name: _language_seed(name) for name in set(languages)}
            for data, bounds in byte_chunks(batch.column(1), _COUNTED_BYTES):
                some = languages[done:done + len(bounds) - 1]
                done += len(some)
                words = NumberedWords(data, bounds, np.array([seeds[n] for n in some], np.uint64), hasher)
                if len(words.number):
                    for columns in count(words, np.array(some, object), data):
                        yield pa.record_batch(columns, names=names)

    return docs.mapInArrow(work, schema)


def _counted(*numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of ``numbers`` occurs first, and how often it occurs."""
    key = numbers[0].view(np.uint64)
    for more in numbers[1:]:
        key = mix(key) + more.view(np.uint64)
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    return at, n


def _words_and_pairs(words: NumberedWords, languages: np.ndarray, data: np.ndarray) -> Iterator[list[pa.Array]]:
    """Rows that count all words of a text (without x), one word (without y), or a pair of words."""
    n = np.bincount(words.text, minlength=len(languages))
    yield [pa.array(languages, pa.string()), *[pa.nulls(len(n), t) for t in (pa.int64(), pa.int64(), pa.string())], pa.array(n)]
    at, n = _counted(words.number)
    blank = np.append(~_WORD[data], True)
    begin = words.starts[at]
    breaks = np.flatnonzero(blank)
    end = np.minimum(breaks[np.searchsorted(breaks, begin)], np.append(words.starts, len(data))[at + 1])
    raw = data.tobytes()
    spelled = pa.array([raw[a:b].lower() for a, b in zip(begin.tolist(), end.tolist())], pa.binary()).cast(pa.string())
    yield [pa.array(languages[words.text[at]], pa.string()), pa.array(words.number[at]), pa.nulls(len(at), pa.int64()),
           spelled, pa.array(n)]
    pairs = np.flatnonzero(words.follows)
    at, n = _counted(words.number[pairs], words.number[pairs + 1])
    at = pairs[at]
    yield [pa.array(languages[words.text[at]], pa.string()), pa.array(words.number[at]), pa.array(words.number[at + 1]),
           pa.nulls(len(at), pa.string()), pa.array(n)]


def _bit(x, y):
    """The bit of a word pair; works on columns and arrays alike."""
    mask = (1 << FRONTIER_BITS) - 1
    if isinstance(x, Column):
        return F.shiftright(x, 5).bitwiseXOR(y).bitwiseAND(F.lit(mask))
    return ((x >> 5) ^ y) & mask


def _frontier_bitmaps(frontier: DataFrame) -> dict[str, np.ndarray]:
    """One bit for each pair of ``frontier`` (x, y and a flag for every role), as bytes by role.

    Two pairs may share a bit.  Then a few phrases too many are counted, none too few.
    """
    place = _bit(F.col("x"), F.col("y")) + 1  # Spark numbers bits from 1 and parts of 4096 bytes from 1
    role = F.explode(F.array_compact(F.array(*[F.when(F.col(r), r) for r in ROLES])))
    parts = frontier.select(role.alias("role"), place.alias("place")).groupBy(
        "role", F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    maps = {r: np.zeros((1 << FRONTIER_BITS) // 8, np.uint8) for r in ROLES}
    for row in parts.collect():  # at most 2 ** FRONTIER_BITS bits for each role
        maps[row.role][4096 * (row.part - 1):4096 * row.part] = np.frombuffer(row.bits, np.uint8)
    return maps


def _has(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def _count_triples(docs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Exact counts of phrases of three words over the frontier; all occurrences of a phrase pass, or none."""
    shared = docs.sparkSession.sparkContext.broadcast(_frontier_bitmaps(frontier))

    def count(words: NumberedWords, languages: np.ndarray, data: np.ndarray) -> Iterator[list[pa.Array]]:
        number, known = words.number, shared.value
        at = np.flatnonzero(words.follows[1:] & words.follows[:-1])
        head, tail = _bit(number[at], number[at + 1]), _bit(number[at + 1], number[at + 2])
        at = at[(_has(known["begins"], head) & _has(known["ends"], tail))
                | _has(known["ranked"], head) | _has(known["ranked"], tail)]
        where, n = _counted(number[at], number[at + 1], number[at + 2])
        at = at[where]
        yield [pa.array(languages[words.text[at]], pa.string()), *[pa.array(number[at + k]) for k in range(3)], pa.array(n)]

    counted = _in_parts(docs, "lang string, x long, y long, z long, n long", count)
    return counted.groupBy("lang", "x", "y", "z").agg(F.sum("n").alias("a"))


def cut_score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a² / (left right)), exact up to counts of 10^15."""
    whole = [f"cast({c} as decimal(19, 0))" for c in (a, a, left, right)]
    return F.expr("cast(1000000 as decimal(7, 0)) * ({} * {}) div ({} * {})".format(*whole))


def _at_least(score: Column, count: Column) -> Column:
    """Whether (score, count) comes no later than a language's threshold."""
    return (score > F.col("least_score")) | ((score == F.col("least_score")) & (count >= F.col("least_count")))


def _threshold(pairs: DataFrame, rank: int) -> DataFrame:
    """Per language, score and count of the pair at ``rank``; zero where there are no more pairs."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    best = pairs.select("lang", "score", "a", place.alias("place")).where(F.col("place") <= rank)
    last = F.max("place") == rank
    return best.groupBy("lang").agg(
        F.when(last, F.min("score")).otherwise(0).alias("least_score"),
        F.when(last, F.min(F.struct("score", "a"))["a"]).otherwise(0).alias("least_count"))


def _settled_phrases(docs: DataFrame, pairs: DataFrame, threshold: DataFrame, least: int) -> DataFrame:
    """All surviving phrases that come no later than the threshold: lang, x, y, z (null for pairs), a, l, r, score."""
    reach = pairs.join(F.broadcast(threshold), "lang")
    share = lambda of: F.floor(F.lit(1_000_000.0) * F.col("a") / F.col(of) * (1 + 1e-12))
    frontier = reach.select("x", "y", _at_least(share("l"), F.col("a")).alias("begins"),
                            _at_least(share("r"), F.col("a")).alias("ends"),
                            _at_least(F.col("score"), F.col("a")).alias("ranked"))
    triples = written(_count_triples(docs, frontier).where(F.col("a") >= least), "phrase-triples")

    inside = (triples.select("x", "y", "a").union(triples.select("y", "z", "a"))
              .groupBy("x", "y").agg(F.max("a").alias("longer")))
    short = (reach.where(_at_least(F.col("score"), F.col("a"))).join(inside, ["x", "y"], "left")
             .where("longer is null or 100 * longer < 50 * a")
             .select("lang", "x", "y", F.lit(None).cast("long").alias("z"), "a", "l", "r", "score"))

    head = pairs.select("x", "y", F.col("a").alias("head"), F.col("l").alias("first"))
    tail = pairs.select(F.col("x").alias("y"), F.col("y").alias("z"), F.col("a").alias("tail"), F.col("r").alias("last"))
    both = triples.join(head, ["x", "y"]).join(tail, ["y", "z"])
    both = both.withColumns({"one": cut_score("a", "first", "tail"), "two": cut_score("a", "head", "last")})
    early = F.col("one") <= F.col("two")
    long = both.select("lang", "x", "y", "z", "a", F.when(early, F.col("first")).otherwise(F.col("head")).alias("l"),
                       F.when(early, F.col("tail")).otherwise(F.col("last")).alias("r"), F.least("one", "two").alias("score"))
    long = long.join(F.broadcast(threshold), "lang").where(_at_least(F.col("score"), F.col("a")))
    return short.unionByName(long.select(*short.columns))


def top_phrases(docs: DataFrame, top: int = 2000, least: int = 10) -> DataFrame:
    """The ``top`` phrases of two or three words of every language of ``docs`` (lang, text).

    Texts are cut at ``. , ; : ! ?`` and line ends, then at spaces and tabs; A-Z
    are lower-cased.  A phrase occurs ``a`` times, at least ``least``.  Cut into
    two parts that occur ``l`` and ``r`` times, it scores a² / (l r) in
    millionths, rounded down; its weakest cut counts, the earliest of equal
    ones.  A pair of words drops out if half of its occurrences or more lie in
    one longer phrase.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score; ties go to the more frequent phrase, then to the first in byte order.
    A null language is ``und``, a null text empty, and repeated rows count each
    time.  Languages without such phrases have no rows.
    """
    docs = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text").where("text is not null")
    schema = "lang string, x long, y long, word string, n long"
    grams = _in_parts(docs, schema, _words_and_pairs).groupBy("lang", "x", "y", "word").agg(F.sum("n").alias("a"))
    grams = written(grams.where((F.col("a") >= least) | F.col("x").isNull()), "phrase-grams")
    totals = grams.where("x is null").select("lang", F.col("a").alias("n"))
    words = grams.where("word is not null").select("x", "word", "a")

    l, r = (words.select(F.col("x").alias(key), F.col("a").alias(name)) for key, name in (("x", "l"), ("y", "r")))
    pairs = grams.where("y is not null").drop("word").join(l, "x").join(r, "y")
    pairs = written(pairs.withColumn("score", cut_score("a", "l", "r")), "phrase-pairs")

    rank, found = 2 * top, None
    open_ = threshold = written(_threshold(pairs, rank), "phrase-thresholds")
    while open_.head(1):
        some = written(_settled_phrases(docs.join(F.broadcast(open_), "lang", "left_semi"), pairs, threshold, least), "phrases")
        reached = some.groupBy("lang").agg(F.count("*").alias("reached"))
        state = written(threshold.join(reached, "lang", "left").withColumn(
            "settled", (F.coalesce("reached", F.lit(0)) >= top) | (F.col("least_count") == 0)), "phrase-thresholds")
        done = some.join(F.broadcast(state.where("settled")), "lang", "left_semi")
        found = done if found is None else found.unionByName(done)
        open_ = state.where("not settled").select("lang")
        rank *= WIDER
        threshold = written(_threshold(pairs.join(F.broadcast(open_), "lang", "left_semi"), rank), "phrase-thresholds")
    if found is None:
        found = pairs.withColumn("z", F.lit(None).cast("long"))

    named = found
    for key in ("x", "y", "z"):
        named = named.join(words.select(F.col("x").alias(key), F.col("word").alias(f"word_{key}")), key, "left")
    phrase = F.concat_ws(" ", "word_x", "word_y", "word_z")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return (named.withColumn("phrase", phrase).withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
