"""Token ids of whole texts with a tokenizer file, encoding every distinct word only once.

A text is cut where words and punctuation marks start.  Neither byte-level nor
word-level BPE merges across such a place, so the ids of a text are the ids of
its cuts in a row.  Text repeats its words, and a task keeps the ids of those it has seen.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from riskloom.llm.words import HashIndex, RunHasher, byte_chunks, distinct

SEPARATOR = "<|endoftext|>"
MAX_KEPT = 400_000
_ROW = 64
_BLANK = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])
_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_MARK = np.array([0x20 < b < 0x7F and not chr(b).isalnum() and b != 0x27 for b in range(256)])


def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions where texts may be cut without changing their ids.

    Texts are cut before white space and between a letter and a punctuation
    mark.  Apostrophes stay with their letters, as contractions are one piece.
    After a character that could be non-ASCII white space or a control
    character there is no cut; a longer run is always right.
    """
    blank, mark, letter = _BLANK[data], _MARK[data], _LETTER[data]
    latin = (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7) & (data[:-1] == 0xC3)
    ends_letter = letter.copy()
    ends_letter[1:] |= latin
    at = np.flatnonzero((blank[1:] & ~blank[:-1]) | (mark[1:] & ends_letter[:-1]) | (letter[1:] & mark[:-1])) + 1
    last, second, third = data[at - 1], data[at - 2], data[at - 3]
    doubtful = (last >= 0x80) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    at = at[~(doubtful | (last < 0x20) | (last == 0x7F))]
    return distinct(np.concatenate([at, bounds[:-1][bounds[:-1] < bounds[1:]]]))


class TextEncoder:
    """Encodes string columns with one tokenizer.

    A special token's string in a text becomes that token, as the tokenizer
    does by default.  With ``specials_as_text`` it is ordinary text, so that no
    document can hold a token that marks its end.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        from tokenizers import Tokenizer

        # Spark already runs a task on every core; more threads here would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._definition = definition
        specials = [t["content"].encode() for t in json.loads(definition)["added_tokens"]]
        self._specials = re.compile(b"|".join(map(re.escape, specials))) if specials and not specials_as_text else None
        self._separator = self._tokenizer.token_to_id(SEPARATOR)
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._bytes = np.zeros(self.largest_id + 1, np.int64)
        for piece, number in vocabulary.items():
            self._bytes[number] = len(piece.removesuffix("</w>"))
        self._drops_blanks = not self._tokenizer.encode(" ", add_special_tokens=False).ids
        self._hasher = RunHasher(False)
        self._reset()

    @cached_property
    def _alone(self):
        """For the rare runs that could hold a special token's string."""
        if self._specials:
            return self._tokenizer
        from tokenizers import Tokenizer

        literal = Tokenizer.from_str(self._definition)
        literal.encode_special_tokens = True
        return literal

    def _reset(self) -> None:
        self._index = HashIndex(16)
        self._starts, self._ids, self._used = np.zeros(1 << 16, np.int64), np.empty(1 << 18, np.int32), 0

    def _keep(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append the ids of new runs; run ``k`` has ``_ids[_starts[k]:_starts[k + 1]]``."""
        known = len(self._index)
        while len(self._ids) < self._used + len(ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        while len(self._starts) < known + len(lengths) + 1:
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
        self._ids[self._used:self._used + len(ids)] = ids
        self._starts[known + 1:known + 1 + len(lengths)] = self._used + np.cumsum(lengths)
        self._used += len(ids)

    def _spaced_bytes(self, run: bytes, text: str) -> int:
        """Bytes that the pieces of a run cover if it can stand in a row of runs, else 0."""
        word = run.strip(b" \t\n\v\f\r")
        if not word or run[0] > 0x20 or len(run.split()) != 1 or "<|" in text:
            return 0
        if not self._drops_blanks:
            return len(run)
        same = text.isascii() or (is_normalized("NFC", text) and len(text.lower().encode()) == len(run))
        return len(word) if same else 0

    def _encode_spaced(self, texts: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs that start with white space are encoded in rows; the bytes of the pieces tell them apart."""
        rows = ["".join(texts[i:i + _ROW]) for i in range(0, len(texts), _ROW)]
        ids = np.concatenate([np.array(e.ids, np.int64) for e in
                              self._tokenizer.encode_batch_fast(rows, add_special_tokens=False)])
        covered = np.concatenate([[0], np.cumsum(self._bytes[ids])])
        at = np.concatenate([[0], np.cumsum(sizes)])
        first = np.searchsorted(covered, at)
        if covered[-1] != at[-1] or not np.array_equal(covered[first], at):
            return self._encode_separated(texts)
        return ids, np.diff(first)

    def _encode_separated(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Any runs, with a special token between them; runs that could hold one are encoded alone."""
        parts: list[np.ndarray] = []
        for i in range(0, len(texts), _ROW):
            row = texts[i:i + _ROW]
            if any("<|" in t for t in row):
                parts += [np.array(self._alone.encode(t, add_special_tokens=False).ids, np.int64) for t in row]
                continue
            ids = np.array(self._tokenizer.encode(SEPARATOR.join(row), add_special_tokens=False).ids, np.int64)
            parts += [p[p != self._separator] for p in np.split(ids, np.flatnonzero(ids == self._separator))]
        return np.concatenate(parts), np.array([len(p) for p in parts])

    def _encode(self, hashes: np.ndarray, runs: list[bytes]) -> None:
        """Learn the ids of new runs."""
        texts = [r.decode("utf-8", "replace") for r in runs]
        sizes = np.array([self._spaced_bytes(r, t) for r, t in zip(runs, texts)])
        for some, encode in ((np.flatnonzero(sizes), lambda t, n: self._encode_spaced(t, n)),
                             (np.flatnonzero(sizes == 0), lambda t, n: self._encode_separated(t))):
            if len(some):
                self._keep(*encode([texts[k] for k in some], sizes[some]))
                self._index.add(hashes[some])

    def chunk(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``data`` in a row, and the position where each text starts, and the end."""
        if len(data) == 0:
            return np.empty(0, np.int32), np.zeros(len(bounds), np.int64)
        if len(self._index) > MAX_KEPT:
            self._reset()
        starts = cuts(data, bounds)
        if self._specials:
            for special in self._specials.finditer(data):  # stays whole, unless it spans two texts
                inside = (starts > special.start()) & (starts < special.end()) & ~np.isin(starts, bounds)
                starts = starts[~inside]
        hashes = self._hasher.hash(data, starts)
        found = self._index.find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            at = missing[first]
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            self._encode(new, [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            found[missing] = self._index.find(hashes[missing])
        begin = self._starts[found]
        sizes = self._starts[found + 1] - begin
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(begin - (ends - sizes), sizes) + np.arange(ends[-1])]
        per_text = np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]
        return ids, per_text

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text in order; null and empty texts have none."""
        for data, bounds in byte_chunks(column):
            ids, first = self.chunk(data, bounds)
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                yield ids[a:b]


def read_definition(path: str) -> str:
    """Read a tokenizer file on the driver; tasks get its content, not the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()
