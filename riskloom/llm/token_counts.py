"""Token counts of texts by greedy longest match, without building the tokens.

The vocabulary is a trie.  Where a match cannot go on, a failure link leads to
the state for the rest of the text, and a number beside the link says how many
tokens were finished on the way.  So each byte is read once, and the words of a
text advance through the trie side by side.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.token_ids import cuts
from riskloom.llm.words import HashIndex, RunHasher, byte_chunks, mix


def vocabulary_bytes(definition: str) -> list[bytes]:
    """The entries of a byte-level tokenizer file as bytes.

    Printable bytes stand for themselves there, the others for the characters
    from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return [bytes(of[c] for c in piece) for piece in json.loads(definition)["model"]["vocab"]]


class LongestMatch:
    """Counts tokens of byte runs; bytes that start no vocabulary entry count as one token each."""

    def __init__(self, vocabulary: list[bytes]):
        entries = {v for v in vocabulary if v} | {bytes([b]) for b in range(256)}
        child: list[dict[int, int]] = [{}]
        final = [False]
        for entry in entries:
            node = 0
            for b in entry:
                if b not in child[node]:
                    child[node][b] = len(child)
                    child.append({})
                    final.append(False)
                node = child[node][b]
            final[node] = True
        fail, popped = [0] * len(child), [0] * len(child)
        level = [(0, b, n) for b, n in child[0].items()]
        while level:
            below = []
            for parent, b, node in level:
                if final[node]:
                    popped[node] = 1
                else:
                    state, done = fail[parent], popped[parent]
                    while b not in child[state]:
                        done += popped[state]
                        state = fail[state]
                    fail[node], popped[node] = child[state][b], done
                below += [(node, c, n) for c, n in child[node].items()]
            level = below
        ends = [0] * len(child)
        for node in range(1, len(child)):
            state = node
            while state:
                ends[node] += popped[state]
                state = fail[state]
        steps = np.array([(node << 8 | b, n) for node, of in enumerate(child) for b, n in of.items()], np.int64)
        self._steps = HashIndex()
        self._steps.add(mix(steps[:, 0].astype(np.uint64)))
        self._target = np.append(steps[:, 1], -1)
        self._fail, self._popped, self._ends = map(np.array, (fail, popped, ends))

    def counts(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of every run."""
        state, out = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        order = np.argsort(-lengths, kind="stable")
        longer = len(order) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        for k, many in enumerate(longer.tolist()):
            open_ = order[:many]
            while len(open_):
                byte = data[starts[open_] + k].astype(np.int64)
                target = self._target[self._steps.find(mix((state[open_] << 8 | byte).astype(np.uint64)))]
                stuck = target < 0
                state[open_[~stuck]] = target[~stuck]
                open_ = open_[stuck]
                out[open_] += self._popped[state[open_]]
                state[open_] = self._fail[state[open_]]
        return out + self._ends[state]


def count_tokens(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, n_runs and n_tokens of every text of ``docs`` (doc_id, text).

    Texts are first cut into words, each with the white space before it, and
    punctuation; a token never spans two such runs.  Null and empty texts have
    no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, automaton = RunHasher(False), shared.value
        for batch in batches:
            runs, tokens = [], []
            for data, ends in byte_chunks(batch.column(1)):
                starts = cuts(data, ends) if len(data) else np.empty(0, np.int64)
                lengths = np.diff(np.append(starts, len(data)))
                _, first, which = np.unique(hasher.hash(data, starts), return_index=True, return_inverse=True)
                n = automaton.counts(data, starts[first], lengths[first])[which]
                bounds = np.searchsorted(starts, ends)
                runs.append(np.diff(bounds))
                tokens.append(np.diff(np.concatenate([[0], np.cumsum(n)])[bounds]))
            yield pa.record_batch([batch.column(0), *(pa.array(np.concatenate(x or [[]]), pa.int64())
                                                      for x in (runs, tokens))], names=["doc_id", "n_runs", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_runs long, n_tokens long")
