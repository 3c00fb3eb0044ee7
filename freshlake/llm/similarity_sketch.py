"""Sketches of sets whose agreement estimates how similar the sets are.

Sets are arrays of different 64-bit hashes. A sketch has a fixed number of places. In each round every
element is thrown into one place, chosen by hash, with a value that grows from round to round, and each
place keeps its least value. Rounds end once no place is empty; from round ``size`` on, each fills one
given place, so ``2 * size`` rounds always do. Large sets need one round, small ones several. Two
sets agree in a place with a probability equal to their similarity (shared elements divided by all), and
the number of places that agree is concentrated as closely as for independent hashes.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from freshlake.llm.text import lowered_words

_STEP = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio
_FACTORS = np.arange(1, 65, dtype=np.uint64) * _STEP | np.uint64(1)  # for hashes of several numbers in order
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_EMPTY = np.uint64(2**64 - 1)

#: Hashes worked out at once.
_AT_ONCE = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(raw: bytes | None, width: int) -> np.ndarray:
    """Hashes of the different runs of ``width`` words of a UTF-8 text, ascending. A text with fewer words is
    one run; one without words gives none."""
    found = lowered_words(raw)
    if not found:
        return np.zeros(0, np.uint64)
    width = min(width, len(found))
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    runs = len(found) - width + 1
    out = np.full(runs, width, np.uint64)
    for k in range(width):
        out += hashes[k : k + runs] * _FACTORS[k]
    out = np.sort(mix(out))
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` values of the sketch of a set with at least one element."""
    places = np.full(size, _EMPTY)
    rounds = max(1, _AT_ONCE // len(elements))
    for start in range(0, 2 * size, rounds):
        i = np.arange(start, min(start + rounds, 2 * size), dtype=np.uint64)[:, None]
        hashes = mix(elements + (i + np.uint64(1)) * _STEP)
        thrown = np.where(i < size, ((hashes >> _HALF) * np.uint64(size)) >> _HALF, i - np.uint64(size))
        np.minimum.at(places, thrown.ravel().astype(np.int64), (i << _HALF | hashes & _LOW).ravel())
        if places.max() != _EMPTY:
            break
    return places


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One key for each of ``bands`` equal parts of every sketch (one a row), as signed numbers."""
    parts = mix(sketches).reshape(len(sketches), bands, -1)
    return mix((parts * _FACTORS[: parts.shape[2]]).sum(axis=2, dtype=np.uint64)).view(np.int64)
