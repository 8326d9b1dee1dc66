"""Text quality without labels: overlapping heuristics, weighed by expectation-maximisation.

Each heuristic calls a text poor or good or abstains.  How often which
combination of votes occurs, over the whole corpus, is enough to estimate the
accuracy of every heuristic and the share of poor texts.  The posteriors that
follow label a bounded sample, on which a linear scorer over hashed character
patterns is fitted; it scores every text, also where the heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import written
from riskloom.llm.words import BLANK_SEPARATED, WordHasher, byte_chunks, mix

GOOD, ABSTAIN, POOR = 0, 1, 2


class Heuristic(NamedTuple):
    """Calls texts of at least ``least`` words poor from ``poor`` on; up to ``plain`` a text is unremarkable."""

    name: str
    plain: float
    poor: float
    least: int
    of_words: bool = False


HEURISTICS = (
    Heuristic("symbols per character", 0.01, 0.04, 1),
    Heuristic("exclamation marks per word", 0.05, 0.3, 1),
    Heuristic("capitals among A-Z and a-z", 0.15, 0.5, 3),
    Heuristic("words without letters or digits", 0.05, 0.2, 10),
    Heuristic("marks per word", 0.4, 0.9, 5),
    Heuristic("words equal to the word before", 0.05, 0.3, 20, True),
    Heuristic("repeats of words over words", 0.75, 0.9, 100, True),
)
#: Two more heuristics only ever call a text good: all its character measures, or all its word measures, are plain.
VOTES = len(HEURISTICS) + 2
_CAPITAL = np.array([0x41 <= b <= 0x5A for b in range(256)])
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_MARK = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])
_SYMBOL = np.array([b in b"#$%&*+<=>@\\^_`{|}~" for b in range(256)])
_CONTENT = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

#: Character classes of the patterns: small letters, capitals and digits are one class each.
_CLASS = np.array([97 if chr(b).islower() and b < 0x80 or b >= 0x80 else 65 if 0x41 <= b <= 0x5A
                   else 48 if 0x30 <= b <= 0x39 else b for b in range(256)], np.uint64)
PATTERN_BITS, PATTERN_BYTES = 12, 4
#: Bytes of unknown text that every text counts as having besides its own, so that short ones get no extreme score.
PADDING = 200


def measures(data: np.ndarray, ends: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """The values of all heuristics, in their order, for every text (a row each), and the texts' words."""
    words, bounds = hasher.chunk(data, ends)
    starts = hasher.starts(data, ends)
    per_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[ends])
    n_bytes, n_words = np.diff(ends), np.diff(bounds)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[bounds[:-1][n_words > 0]] = False
    content = np.concatenate([[0], np.cumsum(_CONTENT[data])])
    stops = np.append(starts[1:], len(data))
    bare = content[stops] == content[starts]
    per_words = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])
    different = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
    w, c = np.maximum(n_words, 1), np.maximum(n_bytes, 1)
    return np.column_stack([
        per_text(_SYMBOL[data]) / c, per_text(data == 0x21) / w,
        per_text(_CAPITAL[data]) / np.maximum(per_text(_ASCII_LETTER[data]), 1), per_words(bare) / w,
        per_text(_MARK[data]) / w, per_words(same) / w, 1 - different / w]), n_words


def votes_of(values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """One number per text that holds the votes of all heuristics, in base 3."""
    poor, plain = (np.array([getattr(h, f) for h in HEURISTICS]) for f in ("poor", "plain"))
    enough = n_words[:, None] >= np.array([h.least for h in HEURISTICS])
    of_words = np.array([h.of_words for h in HEURISTICS])
    votes = [np.where(enough & (values >= poor), POOR, ABSTAIN)]
    for some in (~of_words, of_words):
        good = (values <= plain)[:, some].all(axis=1) & (n_words > 0)
        votes.append(np.where(good, GOOD, ABSTAIN)[:, None])
    return np.concatenate(votes, axis=1) @ 3 ** np.arange(VOTES - 1, -1, -1)


def heuristic_votes(docs: DataFrame) -> DataFrame:
    """doc_id and votes for every text of ``docs`` (doc_id, text); null and blank texts only abstain."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BLANK_SEPARATED)
        for batch in batches:
            found = [votes_of(*measures(data, ends, hasher)) for data, ends in byte_chunks(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(found or [[]]), pa.int64())],
                                  names=["doc_id", "votes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(vote, "doc_id long, votes long")


def posteriors(patterns: np.ndarray, counts: np.ndarray, turns: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """P(poor) of each combination of votes, and P(vote | class) of each heuristic, by expectation-maximisation.

    ``counts[i]`` texts have the votes ``patterns[i]``.  An abstention tells
    nothing about a text.  It starts from whether any heuristic objects, so
    that "poor" keeps its meaning.
    """
    votes = patterns[:, None] // 3 ** np.arange(VOTES - 1, -1, -1) % 3
    poor = np.where((votes == POOR).any(axis=1), 0.9, 0.1)
    for _ in range(turns):
        tables, log = [], []
        for weight in (counts * (1 - poor), counts * poor):
            table = np.array([[weight[votes[:, h] == v].sum() + 1 for v in (GOOD, ABSTAIN, POOR)]
                              for h in range(VOTES)])
            table /= table.sum(axis=1, keepdims=True)
            tables.append(table)
            said = np.where(votes == ABSTAIN, 0, np.log(table[np.arange(VOTES), votes]))
            log.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + said.sum(axis=1))
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        done = np.abs(new - poor).max(initial=0) < 1e-6
        poor = new
        if done:
            break
    return poor, np.stack(tables)


def pattern_codes(data: np.ndarray, hasher: WordHasher, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed patterns of every text: one per byte for the character classes from there on, one per word for
    whether it repeats one of the two words before; and each text's first code."""
    classes = _CLASS[np.append(data, np.zeros(PATTERN_BYTES, np.uint8))]
    code = np.zeros(len(data), np.uint64)
    for k in range(PATTERN_BYTES):
        code = code << np.uint64(8) | classes[k:k + len(data)]
    words, _ = hasher.chunk(data, ends)
    repeats = np.zeros(len(words), np.uint64)
    repeats[1:] = words[1:] == words[:-1]
    repeats[2:] += 2 * (words[2:] == words[:-2]).astype(np.uint64)
    code[hasher.starts(data, ends)] = repeats + np.uint64(1 << 40)
    return (mix(code) & np.uint64((1 << PATTERN_BITS) - 1)).astype(np.int64), ends


def _pattern_shares(docs: DataFrame) -> DataFrame:
    """Shares of all patterns in every text of a bounded sample (votes, text)."""
    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BLANK_SEPARATED)
        for batch in batches:
            found = []
            for data, ends in byte_chunks(batch.column(1)):
                codes, first = pattern_codes(data, hasher, ends)
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    share = np.bincount(codes[a:b], minlength=1 << PATTERN_BITS) / (b - a + PADDING)
                    found.append(share.astype(np.float32).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["votes", "shares"])

    return docs.mapInArrow(shares, "votes long, shares binary")


class QualityModel(NamedTuple):
    weights: np.ndarray    # per pattern
    intercept: float


def fit_quality(docs: DataFrame, most_sampled: int = 6_000) -> QualityModel:
    """Learn what good texts look like from ``docs`` (doc_id, text) alone.

    Votes are counted over all documents.  The scorer is fitted on at most
    ``most_sampled`` documents, chosen by a hash of doc_id.
    """
    votes = written(heuristic_votes(docs), "quality-votes")
    table = votes.groupBy("votes").count().toPandas()  # at most 3 ** VOTES rows
    patterns, counts = table["votes"].to_numpy(np.int64), table["count"].to_numpy(float)
    if not len(patterns):
        return QualityModel(np.zeros(1 << PATTERN_BITS), 0.0)
    poor, _ = posteriors(patterns, counts)
    chosen = votes.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(most_sampled)
    sample = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    rows = _pattern_shares(sample.select("votes", "text")).toArrow()
    good = 1 - dict_lookup(patterns, poor, rows["votes"].to_numpy())
    shares = np.empty((len(rows), 1 << PATTERN_BITS), np.float32)
    for i, share in enumerate(rows["shares"]):
        shares[i] = np.frombuffer(share.as_buffer(), np.float32)
    del rows
    return QualityModel(*_linear_fit(shares, good))


def dict_lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    return values[order][np.searchsorted(keys[order], wanted)]


def _linear_fit(x: np.ndarray, y: np.ndarray, turns: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights for soft labels, by gradient steps with momentum on columns of ``x``, which it scales."""
    centre = x.mean(axis=0)
    x -= centre
    scale = (1 / (np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)) + 1e-3)).astype(np.float32)
    x *= scale
    weight, speed, intercept = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 0.0
    rate = np.float32(1 / (0.25 * np.einsum("ij,ij->", x, x) / len(x) + 1))
    for _ in range(turns):
        error = (1 / (1 + np.exp(-np.clip(x @ weight + intercept, -30, 30))) - y).astype(np.float32)
        speed = np.float32(0.9) * speed - rate * (x.T @ error / np.float32(len(x)) + np.float32(1e-4) * weight)
        weight += speed
        intercept -= float(error.mean())
    weight = (weight * scale).astype(float)
    return weight, intercept - float(centre @ weight)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every text of ``docs`` (doc_id, text).

    Null and empty texts have no patterns and get the same score, that of a text about which nothing is known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(BLANK_SEPARATED), shared.value
        for batch in batches:
            found = []
            for data, ends in byte_chunks(batch.column(1)):
                codes, first = pattern_codes(data, hasher, ends)
                total = np.concatenate([[0.0], np.cumsum(known.weights[codes])])[first]
                value = np.diff(total) / (np.diff(first) + PADDING) + known.intercept
                found.append(1 / (1 + np.exp(-np.clip(value, -30, 30))))
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(found or [[]]), pa.float64())],
                                  names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
