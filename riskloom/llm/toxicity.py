"""Toxic passages as maximum-scoring segments of token log-odds.

Every word scores its log-odds between toxic and other labelled texts.
Dirichlet priors keep rare words near what is known of them: the prior of a
word is the odds of its stem (its first letters, so that unseen inflections
count), and the prior of a stem is its share of the whole corpus.  A linear
scan finds all maximal segments of a text.  Extreme-value statistics of
non-toxic texts tell which of them are longer or stronger than chance would
give a text of that length, and their joint excess is calibrated to a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import written
from riskloom.llm.words import ALPHANUMERIC, WordHasher, byte_chunks, mix

WORD_BITS, STEM_BITS, STEM_BYTES = 20, 16, 4
#: Tokens of prior evidence per class for a stem and for a word.
STEM_PRIOR, WORD_PRIOR = 10_000.0, 20.0
#: Taken from every token's log-odds, so that ordinary text loses score.
DRIFT = 1.0
#: Segments expected at most this often in a non-toxic text of the same length are significant.
SIGNIFICANT = 0.05
_CALIBRATION_SHARE = 5


class ToxicityModel(NamedTuple):
    word_toxic: np.ndarray    # tokens per hashed word in toxic texts, as a share
    word_other: np.ndarray
    stem_odds: np.ndarray     # toxic share over other share of each hashed stem
    word_prior: float         # weight of the stem's odds, as a share of tokens
    decay: float = 1.0        # extreme-value parameters of non-toxic texts
    scale: float = 1.0
    slope: float = 1.0        # calibration of the excess to a probability
    intercept: float = 0.0


def token_buckets(data: np.ndarray, bounds: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, ...]:
    """Hashed word and hashed stem of every token, and each text's first token."""
    starts = hasher.starts(data, bounds)
    words = hasher.hash_runs(data, starts)
    inside = np.append(ALPHANUMERIC[data], np.zeros(STEM_BYTES, bool))
    lower = np.append(data | np.where((data >= 0x41) & (data <= 0x5A), 32, 0).astype(np.uint8),
                      np.zeros(STEM_BYTES, np.uint8))
    nexts = np.append(starts[1:], len(data))
    stems, within = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(STEM_BYTES):
        within &= inside[starts + k] & (starts + k < nexts)
        stems = stems << np.uint64(8) | np.where(within, lower[starts + k], 0).astype(np.uint64)
    return (words & np.uint64((1 << WORD_BITS) - 1), mix(stems) & np.uint64((1 << STEM_BITS) - 1),
            np.searchsorted(starts, bounds))


def token_scores(words: np.ndarray, stems: np.ndarray, model: ToxicityModel) -> np.ndarray:
    odds = model.stem_odds[stems]
    toxic = model.word_toxic[words] + model.word_prior * odds / (1 + odds)
    other = model.word_other[words] + model.word_prior / (1 + odds)
    return np.log(toxic / other) - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), in linear time.

    No segment can gain by growing or shrinking, and none overlap.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple] = []  # start, end, total before, total after, nearest earlier segment that begins lower
    for i in np.flatnonzero(scores > 0).tolist():
        start, before, after = i, float(total[i]), float(total[i + 1])
        near = len(found) - 1
        while True:
            while near >= 0 and found[near][2] >= before:
                near = found[near][4]
            if near < 0 or found[near][3] >= after:
                break
            start, _, before, _, lower = found[near]
            del found[near:]
            near = lower
        found.append((start, i + 1, before, after, near))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _counts(docs: DataFrame, labelled: bool) -> DataFrame:
    """Tokens per bucket: (bucket, toxic, n); stems follow the words.  Without labels only stems are counted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        total = np.zeros((2, (1 << WORD_BITS) * labelled + (1 << STEM_BITS)), np.int64)
        for batch in batches:
            toxic, row = batch.column(1).to_numpy(zero_copy_only=False), 0
            for data, ends in byte_chunks(batch.column(0)):
                words, stems, bounds = token_buckets(data, ends, hasher)
                if labelled:
                    of = np.repeat(toxic[row:row + len(ends) - 1], np.diff(bounds))
                    for c in (0, 1):
                        total[c] += np.bincount(np.concatenate([words[of == c], stems[of == c] + np.uint64(1 << WORD_BITS)])
                                                .astype(np.int64), minlength=total.shape[1])
                else:
                    total[0] += np.bincount(stems.astype(np.int64), minlength=total.shape[1])
                row += len(ends) - 1
        label, bucket = np.nonzero(total)
        for i in range(0, len(bucket), 100_000):
            part = slice(i, i + 100_000)
            yield pa.record_batch([pa.array(bucket[part]), pa.array(label[part]),
                                   pa.array(total[label[part], bucket[part]])], names=["bucket", "toxic", "n"])

    rows = docs.select("text", "toxic" if labelled else F.lit(0).alias("toxic"))
    return (rows.mapInArrow(count, "bucket long, toxic long, n long")
            .groupBy("bucket", "toxic").agg(F.sum("n").alias("n")))


def _array(counts: DataFrame, width: int) -> np.ndarray:
    """Collect counts of a fixed number of buckets."""
    rows, out = counts.toArrow(), np.zeros((2, width))
    out[rows["toxic"].to_numpy(), rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 50_000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs`` (doc_id, text).

    At most ``most_labelled`` labelled documents are used, chosen by a hash of
    doc_id; four fifths give token counts and the others the calibration.  Stem
    shares come from all of ``docs``.  Null labels and texts are left out.
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("long")).where("toxic in (0, 1)")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(most_labelled))
    sample = (docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
              .join(F.broadcast(chosen), "doc_id"))
    held = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(_CALIBRATION_SHARE)) == 0
    corpus = _array(_counts(docs, False), 1 << STEM_BITS)[0]
    other, toxic = _array(_counts(sample.where(~held), True), (1 << WORD_BITS) + (1 << STEM_BITS))
    words, stems = slice(0, 1 << WORD_BITS), slice(1 << WORD_BITS, None)
    n_toxic, n_other = max(toxic[words].sum(), 1), max(other[words].sum(), 1)
    prior = STEM_PRIOR * (corpus + 1) / (corpus + 1).sum()
    odds = ((toxic[stems] + prior) / (n_toxic + STEM_PRIOR)) / ((other[stems] + prior) / (n_other + STEM_PRIOR))
    model = ToxicityModel((toxic[words] / n_toxic).astype(np.float32), (other[words] / n_other).astype(np.float32),
                          odds.astype(np.float32), WORD_PRIOR / n_toxic)
    return _calibrate(sample.where(held), model)


def _calibrate(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the extreme-value law on non-toxic texts and the probability on both kinds."""
    rows = written(_scan(sample, model, "toxic").select("toxic", "n_tokens", "strengths", "scores"), "segments")
    histogram = np.zeros(_BINS)
    for row in (rows.where("toxic = 0").select(F.posexplode("scores").alias("bin", "n")).groupBy("bin")
                .agg(F.sum("n").alias("n")).collect()):
        histogram[row["bin"]] = row["n"]
    rows = rows.select("toxic", "n_tokens", "strengths").toArrow().to_pandas()
    clean = rows[rows["toxic"] == 0]
    if not len(clean) or len(clean) == len(rows):
        return model._replace(slope=0.0, intercept=-20.0 if len(clean) else 0.0)  # one kind of label tells nothing
    share, value = histogram / histogram.sum(), (np.arange(_BINS) - _ZERO) / _PER_UNIT
    low, high = 1e-3, 20.0
    for _ in range(60):  # the positive root of E[exp(decay * score)] = 1
        decay = (low + high) / 2
        low, high = (decay, high) if (share * np.exp(decay * value)).sum() < 1 else (low, decay)
    best = clean["strengths"].map(lambda s: max(s, default=0.0)).to_numpy(float)
    model = model._replace(decay=low, scale=1 / max(float(np.mean(clean["n_tokens"] * np.exp(-low * best))), 1e-9))
    x = np.array([excess(np.array(s), n, model) for s, n in zip(rows["strengths"], rows["n_tokens"])])
    slope, intercept = _logistic(x, rows["toxic"].to_numpy(float))
    return model._replace(slope=slope, intercept=intercept)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic fit."""
    design, weight = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        gradient = design.T @ (p - y) + 0.01 * weight
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
        weight -= np.clip(step, -2, 2)
    return float(weight[0]), float(weight[1])


def excess(strengths: np.ndarray, n_tokens: int, model: ToxicityModel) -> float:
    """How far the significant segments of a text go beyond chance together, on a logarithmic scale."""
    if not len(strengths):
        return 0.0
    expected = np.log(max(model.scale * n_tokens, 1e-9)) - model.decay * strengths
    return float(np.log1p(np.maximum(np.log(SIGNIFICANT) - expected, 0).sum()))


_PER_UNIT, _ZERO, _BINS = 10, 150, 301


def _scan(docs: DataFrame, model: ToxicityModel, label: str | None = None) -> DataFrame:
    """Segments of every text (doc_id, text): n_tokens, starts, ends, strengths; with a label also a score histogram."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(ALPHANUMERIC), shared.value
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for data, ends in byte_chunks(batch.column(1)):
                words, stems, bounds = token_buckets(data, ends, hasher)
                scores = token_scores(words, stems, known)
                any_positive = np.concatenate([[0], np.cumsum(scores > 0)])[bounds]
                for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    found = maximal_segments(scores[a:b]) if any_positive[k + 1] > any_positive[k] else ()
                    out[0].append(b - a)
                    for column, values in zip(out[1:4], zip(*found) if found else ((), (), ())):
                        column.append(values)
                    out[4].append(np.bincount(np.clip(np.rint(scores[a:b] * _PER_UNIT) + _ZERO, 0, _BINS - 1)
                                              .astype(np.int64), minlength=_BINS) if label else None)
            types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), batch.column(2), *map(pa.array, out, types)],
                                  names=["doc_id", "toxic", "n_tokens", "starts", "ends", "strengths", "scores"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.col(label) if label else F.lit(None).cast("long")).mapInArrow(
        scan, "doc_id long, toxic long, n_tokens long, starts array<long>, ends array<long>, "
              "strengths array<double>, scores array<long>")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that a text is toxic, and its toxic passages.

    ``docs`` has doc_id and text, besides any other columns.  Returns doc_id,
    score (0 to 1) and passages: token ranges [start, end) with their strength,
    in order, significant ones only.  Null and empty texts have no passages and
    get the score of a text without evidence.
    """
    at = F.log(F.greatest(F.lit(model.scale) * F.col("n_tokens"), F.lit(1e-9)))
    beyond = lambda strength: F.lit(float(np.log(SIGNIFICANT))) + F.lit(model.decay) * strength - at
    total = F.aggregate("strengths", F.lit(0.0), lambda sum_, s: sum_ + F.greatest(beyond(s), F.lit(0.0)))
    passages = F.filter(F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"),
                                     F.col("strengths").alias("strength")), lambda p: beyond(p["strength"]) > 0)
    return _scan(docs, model).select("doc_id", _probability(F.log1p(total), model).alias("score"),
                                     passages.alias("passages"))


def _probability(x: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + F.exp(-(F.lit(model.slope) * x + F.lit(model.intercept))))
