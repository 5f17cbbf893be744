"""Words of whole texts, found in Arrow batches with array operations.

A text column of one batch is one run of UTF-8 bytes.  Words are runs of bytes
that are not separators, so one pass over the bytes finds the words of every
text at once.  Nothing here looks at a Python string per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in slices of about this many bytes, so a task's memory does
# not depend on how many rows or how long texts an Arrow batch holds.
SLICE_BYTES = 3 << 20


def _table(separators) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(separators)] = True
    return out


# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = _table([0x20, *range(0x09, 0x0E)])
# Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = _table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
_FIRST_BYTES = np.array([2**(8 * n) - 1 for n in range(9)], np.uint64)


@dataclass
class Words:
    """The words of a batch of texts.

    ``data`` holds the bytes of all texts, ``bounds`` where each text begins
    (and the last ends), ``start`` and ``end`` the byte range of each word, and
    ``first`` the number of words before each text.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def values(self) -> pa.Array:
        """The words one after the other, as bytes."""
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, _packed(self.data, self.start, self.end))])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's spelling, mixed in eight bytes at a time."""
        data = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.lib.stride_tricks.as_strided(data, (len(self.data) + 1, 8), (1, 1))
        left = self.end - self.start
        out = (left.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        word, place = np.arange(len(self)), self.start
        while len(word):
            part = np.ascontiguousarray(eight[place]).view(np.uint64).ravel() & _FIRST_BYTES[np.minimum(left, 8)]
            mixed = (out[word] ^ part) * np.uint64(0x9FB21C651E98DF25)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            out[word] = mixed ^ (mixed >> np.uint64(32))
            more = left > 8
            word, place, left = word[more], place[more] + 8, left[more] - 8
        return out


def _packed(data, start, end) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of the ranges, one after the other."""
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(end - start, out=offsets[1:])
    inside = np.zeros(len(data) + 1, np.int8)
    # A range may begin where the one before it ends, in the next text.
    inside[start] += 1
    inside[end] -= 1
    return offsets, data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]


def split(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False,
          kinds: np.ndarray | None = None) -> Words:
    """Split texts into words; a null text has none.

    ``kinds`` gives each byte a kind: words are also cut between bytes of different
    kinds, where neither is 0.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if lower:
        data = LOWER[data]
    word = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=word[1:-1])
    begins, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    if kinds is not None:
        kind = kinds[data]
        cut = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1
        begins[cut], ends[cut - 1] = word[1:-1][cut], word[1:-1][cut - 1]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = word[1:-1][inner]          # a text's first byte begins a word,
    ends[inner - 1] = word[1:-1][inner - 1]    # its last one ends it
    start = np.flatnonzero(begins)
    return Words(data, bounds, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def spaced(words: Words, keep: np.ndarray | None = None) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The kept words, each followed by one space: the bytes and each word's range."""
    start, end = (words.start, words.end) if keep is None else (words.start[keep], words.end[keep])
    offsets, data = _packed(words.data, start, end)
    at = offsets[:-1] + np.arange(len(start))
    out = np.full(len(data) + len(start), 0x20, np.uint8)
    place = np.ones(len(out), bool)
    place[offsets[1:] + np.arange(len(start))] = False
    out[place] = data
    return out.tobytes(), at, at + (end - start)


def joined(words: Words, keep: np.ndarray) -> list[str]:
    """Each text's kept words, joined by one space."""
    data, start, end = spaced(words, keep)
    last = np.concatenate([[0], np.cumsum(keep)])[words.first]
    return [data[start[a]:end[b - 1]].decode() if b > a else ""
            for a, b in zip(last[:-1].tolist(), last[1:].tolist())]


def run_hash(values: np.ndarray, n: int, base: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` values, by joining runs of half the length.

    Runs that would pass the end are left out.  ``base`` is odd.
    """
    done, length, out = None, 0, values
    size, power = 1, base
    while n:
        if n & 1:
            if done is None:
                done, length = out, size
            else:
                end = min(len(done), len(out) - length) if len(out) > length else 0
                done = done[:end] * np.uint64(power) + out[length:length + end]
                length += size
        n >>= 1
        if n:
            end = max(0, len(out) - size)
            out = out[:end] * np.uint64(power) + out[size:size + end]
            size, power = 2 * size, power * power % 2**64
    return done


def run_starts(words: Words, n: int) -> np.ndarray:
    """Indexes of words at which a run of ``n`` words of one text begins."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words))
    return np.flatnonzero(left >= n)


def slices(batches, column: str, size: int = SLICE_BYTES):
    """Cut record batches into parts with about ``size`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(length, dtype=np.int64) - length) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()  # workers outlive their tasks


def ragged(first: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The indexes first[i], first[i] + 1, ... of ``number[i]`` entries for each i, in one array."""
    before = np.cumsum(number) - number
    return np.arange(number.sum()) + np.repeat(first - before, number)


def runs(good: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values; no run crosses an index in ``first``."""
    padded = np.concatenate([[False], good, [False]])
    begins, ends = good & ~padded[:-2], good & ~padded[2:]
    inner = first[(first > 0) & (first < len(good))]
    begins[inner] = good[inner]
    ends[inner - 1] = good[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def whole_groups(batches, key: str):
    """Re-cut batches sorted by ``key`` so that no group of equal keys is divided."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if parts and parts[-1].column(key)[0].as_py() != keys[0]:
            yield pa.concat_batches(parts)
            parts = []
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.concat_batches([*parts, batch.slice(0, cut)])
            parts = []
        parts.append(batch.slice(cut))
    if parts:
        yield pa.concat_batches(parts)
