"""Word and shingle hashes of whole texts, computed a small part of a batch at a time with numpy.

Texts are handled as UTF-8 bytes.  ASCII letters are lower-cased by the lookup
table, and a word character is decided per byte: every byte of a non-ASCII
character counts as a word byte, which equals the character-level rule because
both alphabets below contain all non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Anything but a space, tab, newline, vertical tab, form feed or carriage return.
BLANK_SEPARATED = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: Digits, letters and all non-ASCII characters.
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80
                         for b in range(256)])

#: Bytes that are worked on at a time, unless a single text is longer.
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C13 | 1
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RunHasher:
    """64-bit hashes of byte runs; equal runs have equal hashes in every task."""

    def __init__(self, fold_case: bool, alphabet: np.ndarray | None = None):
        code = np.arange(256, dtype=np.uint64)
        if fold_case:
            code[0x41:0x5B] += np.uint64(32)
        value = mix((code + np.uint64(1)) * np.uint64(_BASE))
        self._value = value if alphabet is None else np.where(alphabet, value, np.uint64(0))
        self._up = self._down = _powers(1, 1)

    def hash(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One hash per run; each run ends where the next starts."""
        if len(starts) == 0:
            return np.empty(0, np.uint64)
        n = len(data)
        if len(self._up) < n:
            self._up = _powers(_BASE, n)
            self._down = _powers(pow(_BASE, -1, 1 << 64), n)
        weighted = self._value[data]
        weighted *= self._up[:n]
        return mix(np.add.reduceat(weighted, starts) * self._down[starts])


class WordHasher:
    """Hashes of the words of texts, ignoring the case of A-Z."""

    def __init__(self, alphabet: np.ndarray):
        self._is_word = alphabet
        self.hash_runs = RunHasher(True, alphabet).hash

    def starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Byte positions where words start; no word spans two texts."""
        inside = self._is_word[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < len(data)]
        first[heads] = inside[heads]
        return np.flatnonzero(first)

    def chunk(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in ``data`` and, per text, the index of its first word.

        ``bounds`` holds the byte position where each text starts, and the end.
        """
        starts = self.starts(data, bounds)
        return self.hash_runs(data, starts), np.searchsorted(starts, bounds)

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The word hashes of every text in order; a null text has no words."""
        for data, bounds in byte_chunks(column):
            hashes, first = self.chunk(data, bounds)
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                yield hashes[a:b]


def byte_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts of about ``chunk_bytes``; a longer text is its own run."""
    if isinstance(column, pa.ChunkedArray):
        for part in column.chunks:
            yield from byte_chunks(part, chunk_bytes)
        return
    column = column.cast(pa.large_binary())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if column.null_count and at[-1] - at[0] != (pc.sum(pc.binary_length(column)).as_py() or 0):
        # Bytes hide behind nulls; only then is a copy of the column needed.
        yield from byte_chunks(pa.array(column.to_pylist(), pa.large_binary()), chunk_bytes)
        return
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + chunk_bytes, side="right")) - 1)
        yield raw[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def word_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one run, no words give none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    runs = words[:len(words) - size + 1]
    for k in range(1, size):
        runs = mix(runs + np.uint64(k)) + words[k:len(words) - size + 1 + k]
    return distinct(mix(runs))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


class HashIndex:
    """Numbers 64-bit keys 0, 1, 2, ... in the order of adding; whole arrays are looked up at once."""

    def __init__(self, bits: int = 12):
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self._mask = np.uint64((1 << bits) - 1)
        self._slots = np.full(1 << bits, -1, np.int32)
        self._keys = np.zeros(1 << bits, np.uint64)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key, or -1."""
        at = keys & self._mask
        out = self._slots[at]
        open_ = np.flatnonzero((out >= 0) & (self._keys[at] != keys))
        while len(open_):
            at[open_] = (at[open_] + np.uint64(1)) & self._mask
            here = at[open_]
            out[open_] = self._slots[here]
            open_ = open_[(out[open_] >= 0) & (self._keys[here] != keys[open_])]
        return out

    def add(self, keys: np.ndarray) -> None:
        """Number new keys; they must be distinct and not yet present."""
        if 2 * (self._size + len(keys)) > len(self._slots):
            used = self._slots >= 0
            old = self._keys[used][np.argsort(self._slots[used])]
            self._clear((2 * (len(old) + len(keys))).bit_length())
            keys = np.concatenate([old, keys])
        number = np.arange(self._size, self._size + len(keys), dtype=np.int32)
        self._size += len(keys)
        at = keys & self._mask
        left = np.arange(len(keys))
        while len(left):
            free = left[self._slots[at[left]] < 0]
            self._slots[at[free]] = number[free]
            self._keys[at[free]] = keys[free]
            left = left[self._slots[at[left]] != number[left]]
            # A slot that two new keys claimed keeps the last one written, key and number alike.
            at[left] = (at[left] + np.uint64(1)) & self._mask
