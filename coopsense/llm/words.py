"""Word and shingle hashes of whole Arrow batches, without a Python step per word.

A word is a maximal run of anything but ASCII white space (tab to carriage
return, and the space). Each word's hash is a polynomial over its bytes, read
off one running sum over the whole batch, so the cost is a few array passes
whatever the number of texts. Batches are cut into chunks of about a megabyte,
which bounds what a worker holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_RNG = np.random.default_rng(20260202)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BYTE_LOOSE = _BYTE_LOWER.copy()
_BYTE_LOOSE[48:58] = _BYTE[48]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_STEP = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array, and each text's offsets into them (a null text is empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = texts.cast(pa.large_string())
    _, at, data = wide.buffers()
    offsets = np.frombuffer(at, np.int64)[wide.offset:wide.offset + len(wide) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of about ``most_bytes``, one text at least."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base and of its inverse; kept for the next chunk."""
    if len(powers.held[0]) < n:
        n = max(n, 5 << 18)
        powers.held = tuple(
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, b)])) for b in (_BASE, _BASE_INVERSE))
    return powers.held


powers.held = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def word_hashes(raw: np.ndarray, offsets: np.ndarray, lower: bool = False, loose: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in order, and the number of words of each text.

    ``lower`` treats A-Z like a-z; ``loose`` also takes every digit for the same
    and ASCII punctuation for white space. ``offsets`` may cut the bytes
    anywhere: no word crosses a cut.
    """
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    word = ~(SPACE | PUNCTUATION if loose else SPACE)[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(word & (cut[:-1] | np.concatenate([[True], ~word[:-1]])))
    ends = np.flatnonzero(word & (cut[1:] | np.concatenate([~word[1:], [True]]))) + 1
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_BYTE_LOOSE if loose else _BYTE_LOWER if lower else _BYTE)[raw] * up[:len(raw)], out=sums[1:])
    found = mixed((sums[ends] - sums[starts]) * down[starts])
    return found, np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width``-word shingle, and how many each text has.

    A text with fewer words has its whole word sequence as its one shingle;
    one without words has none.
    """
    ends = np.cumsum(counts)
    begins = ends - counts
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    length = np.repeat(np.minimum(counts, width), sizes)
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        part = padded[at + j] * _STEP[j]
        total += part if not (counts < width).any() else np.where(j < length, part, np.uint64(0))
    return mixed(total + length.astype(np.uint64)), sizes
