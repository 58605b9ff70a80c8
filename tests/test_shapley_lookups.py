"""The Shapley explainer merges tables so that one lookup per row covers several trees."""

import numpy as np

from tallyvane.operators.shapley import ShapleyExplainer
from tallyvane.operators.trees import Condition, SymmetricTree


def test_merged_lookups_match_per_tree_lookups():
    rng = np.random.default_rng(0)
    trees = [
        SymmetricTree(
            [Condition("a", n), Condition("bc"[n % 2], n)], rng.normal(size=4).tolist()
        )
        for n in range(9)
    ]
    explainer = ShapleyExplainer(trees, rng.integers(1, 9, (9, 4)))
    leaves = rng.integers(4, size=(9, 100), dtype=np.uint8)
    scores, contributions = explainer.explain(leaves)
    assert list(map(len, explainer.lookups)) == [3, 3, 2, 1]
    assert np.allclose(scores, explainer.base_score + sum(contributions))
    for feature, actual in zip(explainer.features, contributions, strict=True):
        per_tree = [
            t[feature][leaf]
            for t, leaf in zip(explainer.tables, leaves)
            if feature in t
        ]
        assert np.allclose(actual, sum(per_tree))
