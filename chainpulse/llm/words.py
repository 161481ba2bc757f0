"""Hashes of words and word runs, for many texts at once.

Texts are laid end to end in one byte array. A running sum of byte values times
powers of an odd number makes every word's hash a difference of two sums, so
the work is a few array operations however many words there are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

ODD = 0x9E3779B97F4A7C15
# Blanks and control spaces part words.
IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64."""
    out = first_powers(base)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:n]


@lru_cache(maxsize=4)
def first_powers(base: int) -> np.ndarray:
    """Enough powers for most texts, kept from one text to the next."""
    out = np.ones(1, np.uint64)
    while len(out) < 1 << 15:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


# A value for each byte; A to Z share those of a to z.
VALUES = mixed(np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(ODD))


def shingle_hashes(texts: list[str | None], width: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has one hash, of all its words; one without words none.
    """
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
    inside = IN_WORD[data]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[data] * powers(ODD, len(data)), dtype=np.uint64)])
    back = powers(pow(ODD, -1, 1 << 64), len(data))
    words = mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(r) + 1 for r in raw)]))
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        runs = mixed(runs * np.uint64(3) + words[k:k + len(runs)])
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = mixed(whole * np.uint64(3) + words[k:k + 1])
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
    return out
