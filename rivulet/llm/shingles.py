"""Word shingles of texts as 64-bit hashes, computed on Arrow's text buffers.

Texts are lower-cased in A-Z and split at ASCII white space. A text's set holds its distinct runs of
``width`` words, or, with fewer words, the whole sequence; without words it is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LETTER = np.arange(1, 257, dtype=np.uint64)
_LETTER[65:91] += 32
_ODD = np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64) * 2 + 1


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> 27)) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> 31)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the texts ``data[offsets[i]:offsets[i + 1]]``, and each text's first
    word as an index into them."""
    space = _SPACE[data]
    start = ~space
    start[1:] &= space[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[edges] = ~space[edges]
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    at = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data))) if starts[0] == 0 else None
    if at is None:
        at = np.arange(len(data))
        at[starts[0] :] -= np.repeat(starts, np.diff(starts, append=len(data)))
    power = np.cumprod(np.full(int(at.max()) + 1, _ODD[0]))
    value = _LETTER[data] * power[at]
    value[space] = 0
    return mixed(np.add.reduceat(value, starts)), np.searchsorted(starts, offsets)


def _chunk_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    words, first = _word_hashes(data, offsets)
    runs = sum((words[i : len(words) - width + 1 + i] * _ODD[1 + i] for i in range(width)), np.zeros(max(0, len(words) - width + 1), np.uint64))
    runs = mixed(runs)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mixed((words[a:b] * _ODD[1 : 1 + b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield from _chunk_sets(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], width)
        at = to
