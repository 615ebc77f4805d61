"""Bags of word shingles and their BagMinHash signatures (Ertl, KDD 2018).

A shingle that occurs ``w`` times covers weight levels 0 to ``w - 1``. Each level is a Poisson
process of rate 1, seeded by the shingle, whose points are assigned to random signature components.
Each component keeps its minimum point. The probability that two bags match in a component then
equals their weighted Jaccard similarity.

Levels are not simulated individually. A range of levels is treated as one higher-rate process,
which is split in half only while its next point could still lower the signature.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import (
    combine,
    concat_ranges,
    run_offsets,
    run_starts,
    splitmix64,
)
from riskloom.llm.batches import Texts
from riskloom.llm.text import Characters, RollingHash, Words

_MAX_BURST_SIZE = 64


class ShingleBags:
    """Distinct shingles per text, with their text indices (``owners``) and counts (``weights``).

    A text shorter than the shingle size yields one shingle of all its words. A text with no words
    yields none.
    """

    def __init__(self, texts: Texts, shingle_size: int):
        words = Words.as_written(Characters(texts))
        widths = np.clip(words.counts, 1, shingle_size)
        self.sizes = words.counts - widths + 1
        text_ids = np.repeat(np.arange(len(texts)), self.sizes)
        keys = RollingHash(words.hashes).of(
            concat_ranges(words.offsets[:-1], self.sizes), widths[text_ids]
        )
        id_bits = len(texts).bit_length()
        order = np.argsort(
            text_ids.astype(np.uint64) << (64 - id_bits) | keys >> id_bits
        )
        group_starts = run_starts(text_ids, keys[order])
        self.owners = text_ids[group_starts]
        self.shingles = keys[order[group_starts]]
        self.weights = np.diff(group_starts, append=len(keys))

    def elements(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bag offsets and a hash of each (shingle, occurrence number) pair.

        This converts the bags to sets while preserving their intersection sizes.
        """
        hashes = combine(
            np.repeat(self.shingles, self.weights), concat_ranges(0, self.weights)
        )
        return run_offsets(self.sizes), hashes


class _Processes(NamedTuple):
    """Poisson processes, each covering the weight levels ``[low, high)`` of a ``shingle``."""

    shingle: np.ndarray
    low: np.ndarray
    high: np.ndarray
    state: np.ndarray
    next_point: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field.take(indices) for field in self))

    def halves(self) -> list["_Processes"]:
        """Split each range in two. A random half keeps the next point; the other draws a later one."""
        middle = (self.low + self.high) // 2
        point_side = self.state & 1
        halves = []
        for side, (low, high) in enumerate([(self.low, middle), (middle, self.high)]):
            state = combine(self.state, side)
            wait_time = np.where(
                point_side == side, 0.0, _to_exponential(state) / (high - low)
            )
            halves.append(
                _Processes(self.shingle, low, high, state, self.next_point + wait_time)
            )
        return halves

    def emit(self, count: int) -> tuple[np.ndarray, np.ndarray, "_Processes"]:
        """Advance single-level processes by ``count`` points.

        Returns the points, a random 24-bit value for each, and the advanced processes.
        """
        draws = splitmix64(self.state + np.arange(count, dtype=np.uint64)[:, None])
        points = np.cumsum(np.vstack([self.next_point, _to_exponential(draws)]), axis=0)
        advanced = self._replace(state=self.state + count, next_point=points[-1])
        return points[:-1], draws & 0xFFFFFF, advanced


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> 24) + 0.5) / 2.0**40)


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Compute BagMinHash signatures, with one row of ``size`` components per bag."""
    # The initial level ranges are [0, 1), [1, 2), [2, 4), [4, 8) and so on.
    range_counts = np.frexp(bags.weights - 1)[1] + 1
    shingle_idx = np.repeat(np.arange(len(bags.shingles)), range_counts)
    high = 1 << concat_ranges(0, range_counts)
    low = high // 2
    state = combine(bags.shingles[shingle_idx], high)
    active = _Processes(
        shingle_idx, low, high, state, _to_exponential(state) / (high - low)
    )

    signatures = np.full((len(bags.sizes), size), np.inf)
    burst_size = 1
    while len(active.shingle):
        is_leaf = active.high - active.low == 1
        points, draws, advanced = active.where(is_leaf).emit(burst_size)
        components = bags.owners[advanced.shingle] * size + (draws * size >> 24).astype(
            np.int64
        )
        np.minimum.at(signatures.reshape(-1), components.ravel(), points.ravel())

        active = _Processes(
            *map(np.concatenate, zip(advanced, *active.where(~is_leaf).halves()))
        )
        can_update = (
            active.next_point < signatures.max(axis=1)[bags.owners[active.shingle]]
        )
        active = active.where(can_update & (active.low < bags.weights[active.shingle]))
        burst_size = min(2 * burst_size, _MAX_BURST_SIZE)
    # Round to float32 to mask last-bit differences in log() results across CPUs.
    return signatures.astype(np.float32).view(np.uint32)
