"""Phrase mining against plain counting of all phrases, on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm.phrases import top_phrases

SCHEMA = "text string, lang string, n long, word string"  # the last two clash with columns of the operator


def plainly(rows, top, least):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(len(p) == 3 and b >= least and phrase in (p[:2], p[1:]) and 2 * b >= a for p, b in f.items()):
                continue
            cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def texts(seed: int, n: int) -> list[str]:
    """Frequent words in random order, with fixed phrases among them."""
    draw = np.random.default_rng(seed)
    words = [f"w{int(i)}" for i in draw.zipf(1.4, 40 * n) % 60]
    fixed = ["Alpha beta gamma", "beta gamma", "é ß ü", "one one one one", "red fox, red fox"]
    return [" ".join(words[40 * i:40 * i + 40]) + " " + fixed[int(draw.integers(5))] + "." for i in range(n)]


@pytest.mark.parametrize("top", [3, 25, 2000])
def test_phrases_equal_plain_counting(spark, top):
    rows = [(t, lang) for seed, lang in enumerate(["en", "de", None]) for t in texts(seed, 60)]
    rows += [("A lone\ttext; of its own", "fr"), (None, "en"), ("", None), (" \n.", "xx"), ("same same " * 30, "aa")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, top_phrases(table, top, 4).collect())) == plainly(rows, top, 4)


def test_repeated_rows_count_each_time_and_no_rows_give_none(spark):
    rows = [("a b c d", "en")] * 10
    found = top_phrases(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()
    assert [(r.phrase, r.a, r.n) for r in found] == [("a b c", 10, 40), ("b c d", 10, 40)]
    assert top_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
