"""Vectorised hashing of the words and word n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed together; one longer text is hashed on its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(texts: list[str | None], size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8 with A-Z in lower case, in lists of about ``size`` bytes. Null is empty."""
    part, held = [], 0
    for text in texts:
        data = (text or "").encode().lower()
        if part and held + len(data) > size:
            yield part
            part, held = [], 0
        part.append(data)
        held += len(data) + 1
    if part:
        yield part


def word_hashes(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (a run of bytes other than ASCII white space), and the position in ``part`` of its text."""
    data = np.frombuffer(b"\n".join(part) + b"\n", dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    inverse = pow(_BASE, -1, 1 << 64)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(len(data), _BASE), dtype=np.uint64, out=total[1:])
    hashed = mix((total[ends] - total[starts]) * _powers(len(data), inverse)[starts])
    firsts = np.cumsum([0] + [len(d) + 1 for d in part[:-1]])
    return hashed, np.searchsorted(firsts, starts, side="right") - 1


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words; the caller drops runs that span two texts."""
    count = max(0, len(words) - n + 1)
    out = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k : k + count]
    return mix(out)


def shingle_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``n``-word shingles of each text, hashed. A text of fewer words has one shingle, without words none."""
    for part in slices(texts):
        words, owner = word_hashes(part)
        grams = gram_hashes(words, n)
        bounds = np.searchsorted(owner, np.arange(len(part) + 1))
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= n:
                yield np.unique(grams[first : last - n + 1])
            elif last > first:
                yield gram_hashes(words[first:last], last - first)
            else:
                yield grams[:0]
