from fractions import Fraction

import numpy as np
import pytest
from tallyvane.plans import like_models
from tallyvane.sources.storage import WorkTables
from tests.support import TINY_DIR, roc_auc

EXAMPLE_SCHEMA = "vector array<double>, label int"


def reference_tree(
    rows: list[tuple], min_leaf: int, path: str = ""
) -> dict[str, tuple]:
    """Build a reference decision tree by exhaustive split search, using exact arithmetic."""

    def impurity(subset):
        positives = sum(label for _, label in subset)
        return Fraction(positives * (len(subset) - positives), len(subset))

    min_impurity = impurity(rows)
    split = (None, None)
    subsets = []
    for feature in range(len(rows[0][0])):
        for threshold in sorted({vector[feature] for vector, _ in rows}):
            sides = [
                [r for r in rows if (r[0][feature] > threshold) == side]
                for side in (0, 1)
            ]
            if (
                min(map(len, sides)) >= min_leaf
                and sum(map(impurity, sides)) < min_impurity
            ):
                min_impurity = sum(map(impurity, sides))
                split = (feature, threshold)
                subsets = sides
    nodes = {path: (*split, len(rows), sum(label for _, label in rows))}
    for side, subset in enumerate(subsets):
        nodes |= reference_tree(subset, min_leaf, f"{path}{side}")
    return nodes


def reference_rate(
    nodes: dict[str, tuple], vector: list[float], path: str = ""
) -> float:
    feature, threshold, example_count, positive_count = nodes[path]
    if feature is None:
        return positive_count / example_count
    return reference_rate(nodes, vector, f"{path}{int(vector[feature] > threshold)}")


def test_unlimited_depth_tree_fits_training_data_closely(spark, tmp_path):
    scored = like_models.deep_decision_tree(spark, TINY_DIR, str(tmp_path)).toPandas()
    train = scored[scored.split == "train"]
    rates = train.groupby("like_probability").target.mean()
    assert np.allclose(rates, rates.index) and scored.like_probability.notna().all()
    assert roc_auc(train.target, train.like_probability) > 0.98
    nodes = spark.read.parquet(f"{tmp_path}/decision_tree_nodes").toPandas()
    assert nodes.path.str.len().max() > 10 and set(nodes.feature.dropna()) > {
        "topic",
        "hour",
    }
