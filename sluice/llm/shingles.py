"""Hashed words and word shingles of text batches, computed with numpy over the UTF-8 bytes.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased. A word's hash is a polynomial of its bytes modulo 2**64, taken as
the difference of two prefix sums, and then mixed; so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once, so that the work arrays stay in the processor's cache.
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _byte_values() -> np.ndarray:
    """A value for each byte, the same for a letter of A-Z and its lower case."""
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A") : ord("Z") + 1] += 32
    return mix(folded + np.uint64(1))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_VALUES = _byte_values()
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (null counts as empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def _chunks(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``CHUNK_BYTES`` together; a longer text is one range."""
    first = 0
    while first < len(starts) - 1:
        last = int(np.searchsorted(starts, starts[first] + CHUNK_BYTES, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each range of texts: its first text, the hashes of all its words in order, and for
    each text where its words begin among them (one more entry than texts)."""
    data, starts = text_bytes(texts)
    inverse = pow(_BASE, -1, 1 << 64)
    size = max((int(starts[b] - starts[a]) for a, b in _chunks(starts)), default=0)
    forward, back = _powers(_BASE, size + 1), _powers(inverse, size + 1)
    for a, b in _chunks(starts):
        part, at = data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]
        # A text's first byte begins a word even when the text before ends in the middle of one.
        word = ~_SPACE[part]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        cuts = at[:-1][np.diff(at) > 0]
        begins[cuts] = word[cuts]
        first = np.flatnonzero(begins)
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        ends[cuts[1:] - 1] = word[cuts[1:] - 1]
        last = np.flatnonzero(ends) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * forward[: len(part)], out=sums[1:])
        yield a, mix((sums[last] - sums[first]) * back[first]), np.searchsorted(first, at)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, by its first word's place."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + count]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, ascending. A text of fewer than ``width`` words has its
    whole sequence of words as the only shingle; a text without words has none."""
    for _, words, at in word_hashes(texts):
        shingles = shingle_hashes(words, width)
        for s, e in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if e - s >= width:
                own = np.sort(shingles[s : e - width + 1])
                keep = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            elif e > s:
                # The count keeps a short text apart from any full shingle.
                yield mix(shingle_hashes(words[s:e], e - s) + np.uint64(e - s))
            else:
                yield np.zeros(0, np.uint64)
