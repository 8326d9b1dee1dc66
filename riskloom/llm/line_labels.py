"""Content or boilerplate, line by line, with a linear-chain conditional random field.

What a line looks like speaks for content or against it, and neighbouring
lines tend to be of one kind.  The field weighs both; Viterbi decoding finds
the likeliest labels of all lines of a text together.  It is fitted on texts of
known quality, whose lines all count as content or all as boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import BLANK_SEPARATED, RunHasher, WordHasher, byte_chunks, mix

_SYMBOL = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
_CAPITAL = np.array([0x41 <= b <= 0x5A for b in range(256)])
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_DIGIT = np.array([0x30 <= b <= 0x39 for b in range(256)])
_MARK = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])
_NEWLINE = np.array([b == 0x0A for b in range(256)])
#: Upper bounds of the steps in which each measure of a line is told apart.
STEPS = {
    "words": (1, 3, 7, 15, 31, 63),
    "bytes per word": (2.5, 4, 5.5, 7, 9, 14),
    "symbols per word": (0, 0.05, 0.2, 0.6),
    "marks per word": (0, 0.05, 0.15, 0.3, 0.6, 1),
    "capitals per letter": (0, 0.05, 0.15, 0.4, 0.8),
    "digits per byte": (0, 0.05, 0.2, 0.5),
    "repeated words per word": (0, 0.1, 0.3, 0.6),
    "repeats an earlier line": (0,),
    "ends with a mark": (0,),
}
WIDTH = 1 + max(map(len, STEPS.values()))
#: Lines of one chain in fitting; longer texts count as several.
_CHAIN = 100


class Lines(NamedTuple):
    """All lines with a word in some texts, and the counts of the texts."""

    text: np.ndarray       # of each line
    words: np.ndarray      # of each line
    looks: np.ndarray      # step of every measure, a row for each line
    counts: np.ndarray     # n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words: a row for each text


class LineReader:
    """Measures the lines of texts, a part of a column at a time."""

    def __init__(self):
        self._words = WordHasher(BLANK_SEPARATED)
        self._hash_word = RunHasher(False, BLANK_SEPARATED).hash
        self._hash_line = RunHasher(False, ~_NEWLINE).hash

    def read(self, data: np.ndarray, bounds: np.ndarray) -> Lines:
        texts = len(bounds) - 1
        starts = self._words.starts(data, bounds)
        if not len(starts):
            return Lines(*np.zeros((2, 0), int), np.zeros((0, len(STEPS)), int), np.zeros((texts, 5), int))
        first = np.searchsorted(starts, bounds)
        text_of_word = np.repeat(np.arange(texts), np.diff(first))
        repeated = self._repeated(self._hash_word(data, starts), text_of_word)

        heads = np.union1d(bounds[:-1][bounds[:-1] < bounds[1:]], np.flatnonzero(data == 0x0A) + 1)
        heads = heads[heads < len(data)]
        n_words = np.diff(np.searchsorted(starts, np.append(heads, len(data))))
        full = n_words > 0
        text = np.searchsorted(bounds, heads, side="right") - 1
        key = mix(self._hash_line(data, heads)[full] + text[full].astype(np.uint64))
        earlier = np.ones(len(key), bool)
        earlier[np.unique(key, return_index=True)[1]] = False

        def per_line(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask.astype(np.int64), heads)[full]

        inside = BLANK_SEPARATED[data]
        last = np.maximum.reduceat(np.where(inside, np.arange(len(data)), 0), heads)[full]
        words, letters, size = n_words[full], per_line(_LETTER[data]), per_line(inside)
        repeats = np.zeros(len(data), bool)
        repeats[starts[repeated]] = True
        values = (words, size / words, per_line(_SYMBOL[data]) / words, per_line(_MARK[data]) / words,
                  per_line(_CAPITAL[data]) / np.maximum(letters, 1), per_line(_DIGIT[data]) / size,
                  per_line(repeats) / words, earlier, _MARK[data[last]])
        looks = np.column_stack([np.searchsorted(steps, value) for steps, value in zip(STEPS.values(), values)])

        def per_text(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])

        whole_characters = inside & ((data & 0xC0) != 0x80)
        counts = np.column_stack([
            np.diff(first), per_text(whole_characters), per_text(_SYMBOL[data]),
            np.bincount(text[full], earlier, texts).astype(int), np.bincount(text_of_word, repeated, texts).astype(int)])
        return Lines(text[full], words, looks, counts)

    @staticmethod
    def _repeated(words: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Whether each word lies in a run of three words that its text holds more than once."""
        out = np.zeros(len(words), bool)
        at = np.flatnonzero(text[2:] == text[:-2])
        key = mix(mix(mix(words[at]) + words[at + 1]) + words[at + 2]) + text[at].astype(np.uint64)
        _, which, n = np.unique(mix(key), return_inverse=True, return_counts=True)
        at = at[n[which] > 1]
        for k in range(3):
            out[at + k] = True
        return out


class LineModel(NamedTuple):
    """Weights for content against boilerplate."""

    looks: np.ndarray      # per measure and step
    moves: np.ndarray      # from label to label; 0 is boilerplate, 1 content


def _marginals(score: np.ndarray, length: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(content) of every line, and expected moves, by the forward-backward algorithm.

    ``score`` has a row for each chain, in falling order of ``length``.
    """
    chains, longest = score.shape
    alive = [int(np.searchsorted(-length, -t, side="left")) for t in range(longest + 1)]  # chains longer than t
    local = np.stack([np.zeros_like(score), score], axis=2)
    ahead, back = local.copy(), np.zeros_like(local)
    for t in range(1, longest):
        k = alive[t]
        ahead[:k, t] += np.logaddexp.reduce(ahead[:k, t - 1, :, None] + moves, axis=1)
    for t in range(longest - 2, -1, -1):
        k = alive[t + 1]
        back[:k, t] = np.logaddexp.reduce(moves + (local[:k, t + 1] + back[:k, t + 1])[:, None, :], axis=2)
    total = np.logaddexp.reduce(ahead[:, 0] + back[:, 0], axis=1)
    content = np.exp(ahead[..., 1] + back[..., 1] - total[:, None])
    expected = np.zeros((2, 2))
    for t in range(1, longest):
        k = alive[t]
        both = ahead[:k, t - 1, :, None] + moves + (local[:k, t] + back[:k, t])[:, None, :] - total[:k, None, None]
        expected += np.exp(both).sum(axis=0)
    return content, expected


def fit_chains(looks: np.ndarray, length: np.ndarray, label: np.ndarray, turns: int = 150) -> LineModel:
    """The likeliest weights, with a light pull to zero.

    ``looks`` holds the lines of all chains in a row, ``length`` their numbers
    of lines, and ``label`` whether the lines of each chain are content.
    """
    order = np.argsort(-length, kind="stable")
    at = np.repeat(np.cumsum(length) - length, length)
    chain = np.empty(len(length), int)
    chain[order] = np.arange(len(length))
    row, column = np.repeat(chain, length), np.arange(len(looks)) - at
    length, label = length[order], label[order].astype(float)
    cell = looks + WIDTH * np.arange(looks.shape[1])
    # Both kinds of texts weigh the same, however many there are of each.
    weight = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1)) * len(label)
    moved = np.zeros((2, 2))
    for kind in (0, 1):
        moved[kind, kind] = (length - 1)[label == kind].sum()
    weights, moves = np.zeros(WIDTH * looks.shape[1]), np.zeros((2, 2))
    speed, speed_moves = np.zeros_like(weights), np.zeros_like(moves)
    rate = 2.0 / (len(looks) * looks.shape[1])
    for _ in range(turns):
        score = np.zeros((len(length), length[0]))
        score[row, column] = weights[cell].sum(axis=1)
        content, expected = _marginals(score, length, moves)
        error = (label[row] - content[row, column]) * weight[row]
        step = np.bincount(cell.ravel(), np.repeat(error, looks.shape[1]), len(weights)) - 1e-3 * len(looks) * weights
        speed = 0.9 * speed + rate * step
        speed_moves = 0.9 * speed_moves + rate * (moved - expected - 1e-2 * len(looks) * moves)
        weights, moves = weights + speed, moves + speed_moves
    return LineModel(weights.reshape(-1, WIDTH), moves)


def fit_lines(docs: DataFrame, labels: DataFrame, most_fitted: int = 4_000) -> LineModel:
    """Learn from the lines of ``docs`` (doc_id, text) whose quality ``labels`` (doc_id, quality: 0 or 1) tell.

    At most ``most_fitted`` texts of each quality are taken, chosen by a hash of
    doc_id.  Without labels every line counts as content.
    """
    labels = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), "quality").dropDuplicates(["doc_id"])
    chosen = [labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(most_fitted) for q in (0, 1)]
    known = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LineReader()
        for batch in batches:
            quality, done = batch.column(0).to_numpy(), 0
            for data, bounds in byte_chunks(batch.column(1)):
                lines = reader.read(data, bounds)
                some = quality[done:done + len(bounds) - 1]
                done += len(some)
                first = np.searchsorted(lines.text, np.arange(len(bounds)))
                kept = np.flatnonzero(np.diff(first))
                yield pa.record_batch([pa.array(some[kept].astype(np.int32)), pa.array(
                    [lines.looks[a:b].astype(np.uint8).tobytes() for a, b in zip(first[kept], first[kept + 1])], pa.binary())],
                    names=["quality", "looks"])

    rows = known.select("quality", "text").mapInArrow(measure, "quality int, looks binary").orderBy("quality", "looks").toArrow()
    texts = [np.frombuffer(b.as_buffer(), np.uint8).reshape(-1, len(STEPS)) for b in rows["looks"]]
    chains = [(text[i:i + _CHAIN], q) for text, q in zip(texts, rows["quality"].to_pylist()) for i in range(0, len(text), _CHAIN)]
    if not chains:
        return LineModel(np.zeros((len(STEPS), WIDTH)), np.zeros((2, 2)))
    return fit_chains(np.concatenate([c for c, _ in chains]).astype(int), np.array([len(c) for c, _ in chains]),
                      np.array([q for _, q in chains]))


def decode(score: list[float], moves: list[list[float]]) -> list[bool]:
    """Whether each line of one text is content, in the likeliest labelling of all (Viterbi); ties go to content."""
    (stay_out, enter), (leave, stay_in) = moves
    out, into, origins = 0.0, score[0], []
    for s in score[1:]:
        origins.append((leave + into >= stay_out + out, stay_in + into >= enter + out))
        out, into = max(leave + into, stay_out + out), max(stay_in + into, enter + out) + s
    label = into >= out
    labels = [label]
    for origin in reversed(origins):
        label = origin[label]
        labels.append(label)
    return labels[::-1]


def judge_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """Counts and the share of content of every text of ``docs`` (doc_id, text, besides any other columns).

    Returns doc_id and, per text: n_words (between white space), word_chars
    (characters in words), n_symbols (``#*$%&|<>``), n_dup_lines (lines with a
    word that equal an earlier one), n_repeat_words (words in runs of three
    that occur more than once) and content (share of the words that stand in
    content lines; 0 without words).  Null and empty texts have no words;
    repeated rows are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, known = LineReader(), shared.value
        moves, place = known.moves.tolist(), np.arange(len(STEPS))
        for batch in batches:
            found, shares = [np.zeros((0, len(counts)), int)], [np.zeros(0)]
            for data, bounds in byte_chunks(batch.column(1)):
                lines = reader.read(data, bounds)
                score = known.looks[place, lines.looks].sum(axis=1).tolist()
                first = np.searchsorted(lines.text, np.arange(len(bounds))).tolist()
                content = [label for a, b in zip(first, first[1:]) if a < b for label in decode(score[a:b], moves)]
                inside = np.bincount(lines.text, lines.words * np.array(content, float), len(bounds) - 1)
                found.append(lines.counts)
                shares.append(inside / np.maximum(lines.counts[:, 0], 1))
            yield pa.record_batch([batch.column(0), *[pa.array(c.astype(np.int64)) for c in np.concatenate(found).T],
                                   pa.array(np.concatenate(shares))], names=["doc_id", *counts, "content"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", content double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)
