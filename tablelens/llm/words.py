"""Words of whole texts as 64-bit hashes, computed for an Arrow batch at once.

A word is a maximal run of bytes other than the ASCII space and the control
characters tab to carriage return.  Word and n-gram hashes are the same in
every process, so they can be grouped and joined across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = " \t\n\x0b\x0c\r"
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[ord(c) for c in SPACES]] = False
_IS_LETTER = np.ones(256, bool)
_IS_LETTER[:128] = [chr(b).isalnum() for b in range(128)]
_VALUES = np.random.Generator(np.random.PCG64(2024)).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of ``values``, equal for equal content wherever it lies."""
    n = len(values)
    up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BASE, n), _powers(_INVERSE, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's start (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(texts: pa.Array, size: int = _BLOCK // 2) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each, so that arrays stay small."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, upto
        at = upto


def word_hashes(texts: pa.Array, fold_case: bool = False, letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word.

    ``fold_case`` treats A-Z as a-z; ``letters`` lets ASCII punctuation part
    words too, so that it never counts.  Works through the bytes in blocks cut
    between words, so memory follows the number of words.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = (_IS_LETTER if letters else _IS_WORD)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    last = inside
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    values, hashes = _FOLDED if fold_case else _VALUES, np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        block = values[data[base:ends[upto - 1]]]
        hashes[done:upto] = span_hashes(block, starts[done:upto] - base, ends[done:upto] - base)
        done = upto
    return mix(hashes), np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; windows may span texts."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total, length, power, size = None, 0, words, 1
    factor = lambda k: np.uint64(pow(0xD6E8FEB86659FD93, k, 1 << 64))
    while size <= n:
        if n & size:
            total = power if total is None else total[:len(total) - size] + factor(length) * power[length:length + len(total) - size]
            length += size
        if size * 2 <= n:
            power = power[:len(power) - size] + factor(size) * power[size:]
        size *= 2
    return mix(total[:len(words) - n + 1])


def ngrams_by_text(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that lie within one text, and where each starts in ``words``."""
    grams = ngram_hashes(words, n)
    ends = np.repeat(first[1:], np.diff(first))[:len(grams)]
    at = np.flatnonzero(np.arange(n, len(grams) + n) <= ends)
    return grams[at], at
