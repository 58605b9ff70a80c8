"""Exact Shapley values for symmetric tree ensembles, using a full table as the background dataset.

The value of a feature coalition is the mean score of the background rows after substituting the
explained row's values for those features. Shapley values are additive across trees, and a tree's
output depends only on the row's leaf. The background therefore reduces to row counts per leaf, and
a row's contributions take one table lookup per tree and split feature.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import combinations

import numpy as np

from tallyvane.operators.trees import SymmetricTree

# Leaf indices of several trees are packed into one index below this limit to share a single lookup.
MAX_TABLE_SIZE = 2**8


def compute_leaf_contributions(
    tree: SymmetricTree, leaf_fractions: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the per-leaf Shapley values of each feature that the tree splits on.

    ``leaf_fractions`` is the fraction of background rows in each leaf. A feature contributes
    exactly 0 if its conditions have the same outcomes for the row and the entire background.
    """
    feature_masks = dict.fromkeys((feature for feature, _ in tree.conditions), 0)
    for level, (feature, _) in enumerate(tree.conditions):
        feature_masks[feature] |= 1 << level
    leaf_values = np.array(tree.leaves)
    leaf_indices = np.arange(len(tree.leaves))

    def score_coalition(mask: int) -> np.ndarray:
        """Score each (row leaf, background leaf) pair, taking the bits in ``mask`` from the row."""
        return leaf_values[leaf_indices[:, None] & mask | leaf_indices & ~mask]

    contributions = {}
    for feature, feature_mask in feature_masks.items():
        other_masks = [mask for name, mask in feature_masks.items() if name != feature]
        contributions[feature] = sum(
            (
                score_coalition(sum(coalition) | feature_mask)
                - score_coalition(sum(coalition))
            )
            @ leaf_fractions
            / (len(feature_masks) * math.comb(len(other_masks), size))
            for size in range(len(feature_masks))
            for coalition in combinations(other_masks, size)
        )
    return contributions


def merged_tables(
    tables: Mapping[int, np.ndarray],
) -> list[tuple[list[tuple], np.ndarray]]:
    """Merge per-leaf lookup tables, keyed by tree index, into tables covering several trees.

    Each table is returned with its (tree index, stride) pairs. The lookup index is the sum of each
    tree's leaf index times its stride.
    """
    merged = []
    for tree, table in tables.items():
        if merged and len(merged[-1][1]) * len(table) <= MAX_TABLE_SIZE:
            trees, previous = merged.pop()
            merged.append(
                ([*trees, (tree, len(previous))], np.add.outer(table, previous).ravel())
            )
        else:
            merged.append(([(tree, 1)], table))
    return merged


class ShapleyExplainer:
    """Decompose a model's scores into its ``base_score`` and per-feature contributions."""

    def __init__(self, trees: Sequence[SymmetricTree], leaf_counts: np.ndarray):
        leaf_fractions = leaf_counts / np.maximum(
            leaf_counts.sum(axis=1, keepdims=True), 1
        )
        self.values = np.array([tree.leaves for tree in trees])
        self.tables = [
            compute_leaf_contributions(*pair) for pair in zip(trees, leaf_fractions)
        ]
        self.features = sorted({feature for table in self.tables for feature in table})
        self.base_score = float((self.values * leaf_fractions).sum())

    def explain(self, leaf_indices: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return scores and per-feature contributions for a (trees x rows) leaf index matrix."""
        sums = np.zeros((len(self.lookups), leaf_indices.shape[1]))
        for total, lookups in zip(sums, self.lookups):
            for trees, table in lookups:
                total += table.take(
                    sum(
                        leaf_indices[tree] * np.uint16(stride) for tree, stride in trees
                    )
                )
        return sums[0], list(sums[1:])

    @cached_property
    def lookups(self) -> list[list[tuple]]:
        """The merged lookup tables for the score, followed by those for each feature."""
        by_feature = {feature: {} for feature in self.features}
        for tree, table in enumerate(self.tables):
            for feature, contributions in table.items():
                by_feature[feature][tree] = contributions
        return list(
            map(merged_tables, [dict(enumerate(self.values)), *by_feature.values()])
        )
