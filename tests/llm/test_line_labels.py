"""Line labelling: counts and decoding against plain versions, and quality on texts that it has not seen."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np

from riskloom.llm.line_labels import _marginals, decode, fit_lines, judge_lines

SCHEMA = "doc_id long, text string, content string, quality int"  # the last two clash with columns of the operator
ODD = [None, "", " \n\t", "a", "a b a b a b", "é — #1 <x>\n\n é — #1 <x>\né — #1 <x>\r\nend", "same\nsame\nsame", "x" * 5000,
       "a b c\na b c", "word " * 3000]


def counted(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}))


def made_up(seed: int, good: bool) -> str:
    draw = np.random.default_rng(seed)
    words = [f"word{i}" for i in draw.integers(0, 500, 60)]
    return "\n".join(" ".join(words[i:i + 12]) + "." if good else " | ".join(words[i:i + 4]).upper() for i in range(0, 60, 12))


def test_counts_equal_plain_ones(spark):
    texts = ODD + [made_up(s, s % 2 == 0) for s in range(6)]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = judge_lines(table, fit_lines(table, labels)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: counted(t) for i, t in enumerate(texts)}
    assert all(r.content == (1.0 if r.n_words else 0.0) for r in found)  # without labels every line is content


def test_unseen_texts_get_their_quality(spark):
    rows = [(i, made_up(i, i % 3 > 0), "x", 1) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 120, 2)] * 2 + [(None, 1), (1, None)],
                                   "doc_id long, quality int")
    table = spark.createDataFrame(rows, SCHEMA)
    model = fit_lines(table, labels)
    found = judge_lines(table, model).where("doc_id % 2 = 1").collect()
    assert all((r.content >= 0.5) == (r.doc_id % 3 > 0) for r in found)
    mixed = made_up(900, True) + "\n" + "\n".join([made_up(901, False)] * 3)
    [one] = judge_lines(spark.createDataFrame([(1, mixed, "x", 1)], SCHEMA), model).collect()
    assert 0 < one.content < 0.6


def test_no_rows_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = fit_lines(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert judge_lines(none, model).count() == 0
    assert judge_lines(spark.createDataFrame([(1, "a b", "x", 1)] * 3, SCHEMA), model).count() == 3


def total(score, moves, labels):
    return sum(s for s, y in zip(score, labels) if y) + sum(moves[a][b] for a, b in zip(labels, labels[1:]))


def test_decoding_and_marginals_equal_all_labellings():
    draw = np.random.default_rng(3)
    for n in (1, 2, 6):
        score, moves = draw.normal(size=n), draw.normal(size=(2, 2))
        options = list(product((0, 1), repeat=n))
        assert tuple(decode(score.tolist(), moves.tolist())) == max(options, key=lambda y: total(score, moves, y))
        weight = np.exp([total(score, moves, y) for y in options])
        padded = np.zeros((2, 6))
        padded[0], padded[1, :n] = draw.normal(size=6), score
        content, _ = _marginals(padded, np.array([6, n]), moves)
        assert np.allclose(content[1, :n], weight @ np.array(options) / weight.sum())
