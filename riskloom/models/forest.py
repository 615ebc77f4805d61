"""Evaluate boosted trees on a batch of rows inside a Spark task.

Uses the QuickScorer algorithm (Lucchese et al., SIGIR 2015). A tree's 32 leaves are encoded as a
bitmask. Each node that sends a row right clears the bits of its left subtree, and the lowest bit
still set identifies the exit leaf. A feature's masks across all trees depend only on where its
value falls among that feature's split thresholds, so scoring a row takes 30 table lookups instead
of a traversal of every tree.
"""

from collections.abc import Iterator

import numpy as np

DEPTH = 5
LEAVES = 2**DEPTH
INNER_NODES = LEAVES - 1

_ALL_LEAVES_MASK = 2**LEAVES - 1
# Lookup table size is quadratic in the number of trees per block.
_TREES_PER_BLOCK = 256


def _right_branch_leaf_mask(node: int) -> int:
    level = (node + 1).bit_length() - 1
    num_leaves = LEAVES >> level
    first_leaf = (node + 1 - 2**level) * num_leaves
    return _ALL_LEAVES_MASK ^ ((2 ** (num_leaves // 2) - 1) << first_leaf)


class _TreeBlock:
    """Precomputed leaf bitmask lookup tables for a block of trees."""

    def __init__(
        self, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
    ):
        node_masks = np.array(list(map(_right_branch_leaf_mask, range(INNER_NODES))))
        self.tree_count = len(leaves)
        self.leaves = leaves.ravel()
        self.before_first_leaf = np.arange(self.tree_count) * LEAVES - 1
        self.tables = {}
        for feature in np.unique(features):
            tree, node = np.nonzero(features == feature)
            order = np.argsort(thresholds[tree, node])
            tree, node = tree[order], node[order]
            masks = np.full(
                (len(tree) + 1, self.tree_count), _ALL_LEAVES_MASK, np.uint32
            )
            masks[np.arange(1, len(masks)), tree] = node_masks[node]
            self.tables[feature] = thresholds[tree, node], np.bitwise_and.accumulate(
                masks
            )

    def open_leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the reachable-leaf bitmasks for each split feature, indexed by row and tree."""
        for feature, (thresholds, masks) in self.tables.items():
            yield masks.take(
                thresholds.searchsorted(rows[:, feature], side="right"), axis=0
            )

    def all_open(self, rows: np.ndarray) -> np.ndarray:
        return np.full((len(rows), self.tree_count), _ALL_LEAVES_MASK, np.uint32)

    def leaf_sum(self, reachable: np.ndarray) -> np.ndarray:
        one_based_leaf_index = np.bitwise_count(reachable ^ (reachable - 1))
        return self.leaves[self.before_first_leaf + one_based_leaf_index].sum(axis=1)


class Forest:
    """An ensemble of complete binary trees of depth 5, built from arrays with one row per tree."""

    def __init__(
        self, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
    ):
        starts = range(0, len(leaves), _TREES_PER_BLOCK)
        slices = [slice(start, start + _TREES_PER_BLOCK) for start in starts]
        self.blocks = [
            _TreeBlock(features[s], thresholds[s], leaves[s]) for s in slices
        ]

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the margin (sum of exit leaf values) for each row of scaled features."""
        margins = np.zeros(len(rows))
        for block in self.blocks:
            reachable = block.all_open(rows)
            for mask in block.open_leaves(rows):
                reachable &= mask
            margins += block.leaf_sum(reachable)
        return margins

    def margins_with_each_replaced(
        self, rows: np.ndarray, replacements: np.ndarray
    ) -> np.ndarray:
        """Compute margins with one feature replaced at a time.

        Column ``f`` holds the margins when only feature ``f`` is taken from ``replacements``. An
        extra final column holds the baseline margins of the unmodified rows.
        """
        margins = np.zeros((len(rows), rows.shape[1] + 1))
        for block in self.blocks:
            reachable = block.all_open(rows)
            masked_at_most_once = block.all_open(rows)
            for mask in block.open_leaves(rows):
                masked_at_most_once &= mask | reachable
                reachable &= mask
            sums = np.repeat(
                block.leaf_sum(reachable)[:, None], margins.shape[1], axis=1
            )
            masks = zip(
                block.tables, block.open_leaves(rows), block.open_leaves(replacements)
            )
            for feature, original_mask, replacement_mask in masks:
                reachable_without_feature = reachable | (
                    masked_at_most_once & ~original_mask
                )
                sums[:, feature] = block.leaf_sum(
                    reachable_without_feature & replacement_mask
                )
            margins += sums
        return margins
