"""Sets of word shingles as sorted 64-bit hashes, computed for whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U64 = np.uint64
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
#: A random number for each byte, the same for both cases of A to Z.
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=_U64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
#: Words that are hashed at a time, which bounds the memory that very long texts need.
_AT_ONCE = 100_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, dtype=_U64)
    powers[0] = 1
    return np.cumprod(powers, dtype=_U64)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word data[start:end], from differences of running polynomial sums."""
    out = np.empty(len(starts), dtype=_U64)
    for a in range(0, len(starts), _AT_ONCE):
        first, last = starts[a : a + _AT_ONCE], ends[a : a + _AT_ONCE]
        part = _BYTE[data[first[0] : last[-1]]]
        sums = np.zeros(len(part) + 1, dtype=_U64)
        np.cumsum(part * _powers(_BASE, len(part))[:-1], out=sums[1:])
        first, last = first - first[0], last - first[0]
        out[a : a + _AT_ONCE] = (sums[last] - sums[first]) * _powers(_BASE_INVERSE, first[-1])[first]
    return _mixed(out)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``words`` words as sorted hashes.

    ``texts`` is a binary array of UTF-8 texts. Letters A to Z count as lower
    case, and words end at ASCII white space. A text of fewer words is one
    shingle as a whole. Null, empty and blank texts have none.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or bounds[-1] == bounds[0]:
        yield from (np.empty(0, dtype=_U64) for _ in range(len(texts)))
        return
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_SPACES[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # words also end with their text
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = _word_hashes(data, starts, ends) if len(starts) else np.empty(0, dtype=_U64)
    first_word = np.searchsorted(starts, bounds)
    factors = _powers(0xD6E8FEB86659FD93, words)[1:]
    for a, b in zip(first_word[:-1], first_word[1:]):
        own = hashes[a:b]
        if 0 < len(own) < words:
            yield _mixed((own * factors[: len(own)]).sum(keepdims=True) + _U64(len(own)))
            continue
        n = max(0, len(own) - words + 1)
        total = np.zeros(n, dtype=_U64)
        for k in range(words if n else 0):
            total += own[k : k + n] * factors[k]
        yield np.unique(_mixed(total))


def set_hash(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    total = _mixed(shingles ^ _U64(0x5851F42D4C957F2D)).sum(keepdims=True, dtype=_U64)
    return int(_mixed(total + _U64(len(shingles))).view(np.int64)[0])


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut record batches, to bound the memory that work on whole batches of texts takes."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
