"""Many Hamming distances at once, over codes stored as bit planes.

64 codes share one machine word per bit position ("plane"). Comparing a code with such a block is
one XOR per plane, and the distances of all 64 are counted together: each bit of the counters is a
word of its own, updated by carry-save addition. A block is abandoned as soon as all its codes are
beyond the radius.
"""

from __future__ import annotations

import numpy as np

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_ONE = np.uint64(1)

#: (code, block) comparisons handled together; bounds the memory of one step.
_BATCH = 1 << 16


def bit_planes(codes: np.ndarray) -> np.ndarray:
    """Array (64, blocks): bit i of word w in plane b is bit b of code 64 * w + i."""
    bits = np.zeros((-(-len(codes) // 64) * 64, 64), np.uint8)
    bits[: len(codes)] = np.unpackbits(codes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8").astype(np.uint64)


def _ones_below(n: np.ndarray) -> np.ndarray:
    """Words whose lowest n bits are set, n from 0 to 64."""
    return np.where(n >= 64, _ALL, (_ONE << np.minimum(n, 63).astype(np.uint64)) - _ONE)


def _near(codes, planes, row, block, beyond, radius):
    """Which of the blocks' codes lie within the radius: rows, blocks and a word of flags for each."""
    counters = [np.full(len(row), _ALL if (2 ** radius.bit_length() - 1 - radius) >> k & 1 else 0, np.uint64) for k in range(radius.bit_length())]
    for b in range(64):
        bit = codes[row] >> np.uint64(b) & _ONE
        carry = planes[b][block] ^ (np.uint64(0) - bit)
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        beyond |= carry  # the counters start so that they overflow at radius + 1
        if b % 8 == 7:
            alive = np.flatnonzero(beyond != _ALL)
            if len(alive) < 0.8 * len(row):
                row, block, beyond, counters = row[alive], block[alive], beyond[alive], [c[alive] for c in counters]
    return row, block, ~beyond


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after linking each a with its b; a root is the smallest row of its set."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up


def linked_sets(codes: np.ndarray, group_end: np.ndarray, radius: int) -> np.ndarray:
    """For each code the first row of its set: codes of one group are linked at ``radius`` or fewer
    differing bits, and sets are what links connect.

    Groups are runs of rows; ``group_end`` holds for each row where its run ends.
    """
    planes, root = bit_planes(codes), np.arange(len(codes))
    first, last = (root + 1) // 64, (group_end - 1) // 64
    blocks = np.where(group_end > root + 1, last - first + 1, 0)
    ends = np.cumsum(blocks)
    for start in range(0, int(ends[-1]) if len(ends) else 0, _BATCH):
        nth = np.arange(start, min(start + _BATCH, int(ends[-1])))
        row = np.searchsorted(ends, nth, side="right")
        block = first[row] + nth - (ends[row] - blocks[row])
        after = np.clip(row + 1 - 64 * block, 0, 64)
        inside = _ones_below(np.clip(group_end[row] - 64 * block, 0, 64)) & ~_ones_below(after)
        row, block, near = _near(codes, planes, row, block, ~inside, radius)
        hit = np.flatnonzero(near)
        for part in np.array_split(hit, -(-len(hit) // 8192) or 1):
            flags = np.unpackbits(near[part].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            which, lane = np.nonzero(flags)
            root = _join(root, row[part][which], 64 * block[part][which] + lane)
    return root
