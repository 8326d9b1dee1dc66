"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np

from riskloom.llm.spelling import spelling_variants

SCHEMA = "text string, word string, n long"  # the last two clash with columns of the operator


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plainly(texts, shortest=7, least=2, dominance=10):
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    n = {w: c for w, c in n.items() if len(w) >= shortest and c >= least}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if one_letter_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-n[w], w), default=None)
        if best and n[best] >= dominance * n[word]:
            form[word] = best
    out = set()
    for word in n:
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, n[word], len(near[word]), n.get(form.get(word))))
    return out


def variants(word: str, draw) -> str:
    at = int(draw.integers(len(word)))
    letter = "abcé"[int(draw.integers(4))]
    return [word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]][int(draw.integers(3))]


def test_variants_equal_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(5)
    texts = ["Aabbccdd aabbccdd, " * 200, None, "", "short words only", "ÀÉÎõüÿß àéîõüÿß " * 3]
    words = ["aabbccdd", "aaaaaaaa", "spelling", "élèvesàç"]
    for _ in range(4):  # variants of variants, so that forms lead on
        words += [variants(w, draw) for w in words]
    texts += [" ".join([w] * int(draw.choice([1, 2, 3, 25, 300]))) for w in words]
    table = spark.createDataFrame([(t, "x", 1) for t in texts], SCHEMA).repartition(3)
    assert set(map(tuple, spelling_variants(table).collect())) == plainly(texts)


def test_forms_lead_on_to_the_root(spark):
    texts = ["abcdefg " * 2, "abcdefgh " * 20, "abcdefghi " * 200, "abcdefghij " * 2000]
    found = {r.word: r.root for r in spelling_variants(spark.createDataFrame([(t, "", 0) for t in texts], SCHEMA)).collect()}
    assert len(found) == 4 and set(found.values()) == {"abcdefghij"}


def test_no_texts_give_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
