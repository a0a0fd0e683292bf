"""Hashed word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Bytes of text hashed together; bounds the memory of the intermediate arrays.
CHUNK_BYTES = 1 << 20
_random = np.random.default_rng(20240607)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[np.arange(65, 91)] = _BYTE[np.arange(97, 123)]
_PLACE = _random.integers(1, 2**63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_BYTE[_IS_SPACE] = 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a fixed one-to-one scramble)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between white space, A-Z lower-cased, and each text's first word.

    ``data`` holds the UTF-8 bytes of the texts one after another, text ``i`` from
    ``offsets[i]`` to ``offsets[i + 1]``.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _IS_SPACE[data]
    begins = np.empty(len(data), bool)
    begins[0] = True
    begins[1:] = space[:-1]
    begins[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(begins & ~space)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    at = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data) + starts[0])))[: len(data)] if starts[0] == 0 else None
    if at is None:
        at = np.zeros(len(data), np.int64)
        at[starts[0] :] = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    # The multiplier of a place changes with every further stretch of places, so long words differ too.
    place = _PLACE[at & (len(_PLACE) - 1)] + (at >> 12).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C16)
    return mix(np.add.reduceat(_BYTE[data] * place, starts)), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``size`` words.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        begin = offsets[first]
        words, heads = word_hashes(data[begin : offsets[last]], offsets[first : last + 1] - begin)
        full = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i, factor in enumerate(factors):
            full += words[i : i + len(full)] * factor
        full = mix(full)
        for a, b in zip(heads[:-1], heads[1:]):
            if b - a >= size:
                yield np.unique(full[a : b - size + 1])
            elif b > a:
                yield mix(np.atleast_1d((words[a:b] * factors[: b - a]).sum() + np.uint64(b - a)))
            else:
                yield np.zeros(0, np.uint64)
        first = last
