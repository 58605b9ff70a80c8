"""Factorise tree ensembles that predict likes into an inner product of viewer and post vectors.

A tree ensemble is a sum of rules, each of which adds its weight when its boolean predicate matches.
Every condition tests either the viewer (profile and time) or the post, so a rule is the product of
a viewer predicate and a post predicate. With one dimension per distinct post predicate,

    margin = viewer-only rules + post-only rules + viewer weights . post predicate indicators

which is the inner product of one short vector per viewer and one per post. Conditions are thus
evaluated once per post rather than once per pair, and the top posts can be found by vector search.
Rules are stored as a list, so memory use is proportional to the number of distinct rules.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    rint,
    when,
)

from tallyvane.functions.matrices import to_list_array, to_matrix

PROFILE_FEATURES = ["gender", "age", "country", "city", "exp_group", "os", "source"]
TIME_FEATURES = ["hour", "month"]
VIEWER_FEATURES = [*PROFILE_FEATURES, *TIME_FEATURES]
CATEGORY_FEATURES = ["topic", *(name for name in VIEWER_FEATURES if name != "age")]

# Leaf values are rounded to multiples of this step so that their sums are exact in any order. This
# keeps scores, and ties between posts, deterministic across tasks and runs.
LEAF_QUANTISATION_STEP = 2.0**-36

# Rules are evaluated in chunks of rows, sized to keep rules x rows below this limit.
CELLS_PER_CHUNK = 2**20

# The model is serialised with each task, so reject tables with more distinct trees than this.
MAX_TREES = 1_000_000


class Condition(NamedTuple):
    """A comparison of a feature with a category (string) or a threshold (number)."""

    feature: str
    value: str | float


class Split(NamedTuple):
    """An internal tree node. Each branch is another node or a leaf value."""

    condition: Condition
    if_false: "Split | float"
    if_true: "Split | float"


class SymmetricTree(NamedTuple):
    """A tree with one condition per level. Bit i of a leaf index is the outcome of condition i."""

    conditions: list[Condition]
    leaves: list[float]


# The (condition, outcome) pairs that must all match for a rule to apply.
RulePredicate = frozenset[tuple[Condition, bool]]


def build_symmetric_tree(
    first: Condition, second: Condition, leaves: Sequence[float]
) -> Split:
    """Build a depth-2 tree. ``leaves`` is ordered: neither holds, first only, second only, both."""
    neither, only_first, only_second, both = leaves
    return Split(
        first, Split(second, neither, only_second), Split(second, only_first, both)
    )


def read_symmetric_trees(ranker_trees: DataFrame, arm: str) -> list[SymmetricTree]:
    """Load an experiment arm's trees from the ``ranker_trees`` table.

    Trees with the same pair of conditions are first merged in Spark by summing their leaf values.
    """
    if arm not in ("control", "test"):
        raise ValueError(f"Unknown arm {arm!r}")
    split_cols = [
        f"{field}_{n}" for n in (1, 2) for field in ("feature", "category", "threshold")
    ]
    leaf_sums = [
        F.sum(rint(col("leaves")[leaf] / LEAF_QUANTISATION_STEP))
        * LEAF_QUANTISATION_STEP
        for leaf in range(4)
    ]
    rows = (
        ranker_trees.filter(col("arm") == arm)
        .groupBy(*split_cols)
        .agg(*leaf_sums)
        .take(MAX_TREES + 1)
    )
    if len(rows) > MAX_TREES:
        raise ValueError(f"The {arm} model has more than {MAX_TREES} distinct trees")

    def parse_condition(feature: str, category: str, threshold: float) -> Condition:
        return Condition(
            feature, category if feature in CATEGORY_FEATURES else threshold
        )

    return [
        SymmetricTree(
            [parse_condition(*row[:3]), parse_condition(*row[3:6])], list(row[6:])
        )
        for row in sorted(rows)
    ]


def _extract_rules(tree: Split | float) -> Counter[RulePredicate]:
    """Convert a tree to weighted rules, keyed by predicate.

    A rule shared by both branches becomes the false branch's weight, plus the difference between
    the branches when the condition holds. Any other rule is conditioned on its own branch.
    """
    if not isinstance(tree, Split):
        return Counter(
            {frozenset(): round(tree / LEAF_QUANTISATION_STEP) * LEAF_QUANTISATION_STEP}
        )
    if_false = _extract_rules(tree.if_false)
    if_true = _extract_rules(tree.if_true)
    rules = Counter()
    for predicate, weight in if_false.items():
        rules[
            predicate if predicate in if_true else predicate | {(tree.condition, False)}
        ] += weight
    for predicate, weight in if_true.items():
        rules[predicate | {(tree.condition, True)}] += weight - if_false[predicate]
    return rules


def _build_condition_columns(conditions: Sequence[Condition]) -> list[Column]:
    feature_cols = {
        feature: col(feature) for feature in {feature for feature, _ in conditions}
    }
    string_cols = {
        feature: coalesce(feature_cols[feature].cast("string"), lit("nan"))
        for feature in {
            feature for feature, value in conditions if isinstance(value, str)
        }
    }
    return [
        (
            string_cols[feature] == value
            if isinstance(value, str)
            else feature_cols[feature] > value
        )
        for feature, value in conditions
    ]


def evaluate_conditions(conditions: Sequence[Condition]) -> Column:
    """Return a boolean array column: a constant true followed by the outcome of each condition.

    Categories are compared as strings, with missing values as 'nan'. A threshold must be
    strictly exceeded; a missing value gives null, which is treated as false.
    """
    return array(lit(True), *_build_condition_columns(conditions))


def compute_symmetric_margin(trees: Sequence[SymmetricTree]) -> Column:
    """Sum the scores of symmetric trees of any depth in the JVM. Requires all their features."""

    def score_tree(tree: SymmetricTree) -> Column:
        outcomes = enumerate(_build_condition_columns(tree.conditions))
        leaf_index = sum(
            when(outcome, 2**level).otherwise(0) for level, outcome in outcomes
        )
        return lit(tree.leaves)[leaf_index]

    return aggregate(array(*map(score_tree, trees)), lit(0.0), lambda acc, x: acc + x)


def _make_rule_scorer(
    conditions: Sequence[Condition], rule_sets: Sequence[Mapping[RulePredicate, float]]
) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps ``evaluate_conditions`` arrays to a score matrix.

    The matrix has one column per rule set, holding the total weight of its matching rules.
    """
    slots = {(condition, True): slot for slot, condition in enumerate(conditions, 1)}
    slots |= {(condition, False): -slot for slot, condition in enumerate(conditions, 1)}
    rule_sets = [rules or {frozenset(): 0.0} for rules in rule_sets]
    predicates = [predicate for rules in rule_sets for predicate in rules]
    weights = np.array(
        [weight for rules in rule_sets for weight in rules.values()], float
    )
    starts = np.cumsum([0, *map(len, rule_sets[:-1])])
    rule_slots = np.zeros((len(predicates), max(1, *map(len, predicates))), np.intp)
    for rule_index, predicate in enumerate(predicates):
        rule_slots[rule_index, : len(predicate)] = [
            slots[outcome] for outcome in predicate
        ]

    def score_rules(outcomes: pa.Array) -> np.ndarray:
        is_true = to_matrix(outcomes) > 0
        # Append the negated columns in reverse order, so column -i is the negation of column i.
        truth_table = np.hstack([is_true, ~is_true[:, :0:-1]])
        chunks = np.array_split(
            truth_table, len(truth_table) * len(predicates) // CELLS_PER_CHUNK + 1
        )
        matches = (
            np.logical_and.reduce([rows[:, slot] for slot in rule_slots.T])
            for rows in chunks
        )
        return np.vstack(
            [np.add.reduceat(rows * weights, starts, axis=1) for rows in matches]
        )

    return score_rules


class TreeEnsemble:
    """An additive ensemble of trees of any depth. Like probability is the sigmoid of its margin."""

    def __init__(
        self, trees: Iterable[Split | float], viewer_features: Collection[str]
    ):
        self.rules, importance = Counter(), Counter()
        for tree in trees:
            self.rules.update(_extract_rules(tree))
        for predicate, weight in self.rules.items():
            for condition, _ in predicate:
                importance[condition] += abs(weight)

        # Put the most important conditions first so sorting posts by outcomes groups similar scores.
        conditions = sorted(
            importance, key=lambda c: (-importance[c], c.feature, str(c.value))
        )
        self.viewer_conditions = [c for c in conditions if c.feature in viewer_features]
        self.post_conditions = [
            c for c in conditions if c.feature not in viewer_features
        ]

    @classmethod
    def deployed(cls, ranker_trees: DataFrame, arm: str) -> "TreeEnsemble":
        """Load an experiment arm's model from the ``ranker_trees`` table."""
        trees = read_symmetric_trees(ranker_trees, arm)
        return cls(
            (build_symmetric_tree(*conditions, leaves) for conditions, leaves in trees),
            VIEWER_FEATURES,
        )

    def check_features(self, available: Collection[str]) -> None:
        """Raise a ``ValueError`` listing any required features missing from ``available``."""
        required = {
            feature for feature, _ in self.viewer_conditions + self.post_conditions
        }
        if missing := sorted(required.difference(available)):
            raise ValueError(f"The model needs missing features: {', '.join(missing)}")

    def _divided_rules(
        self, conditions: Iterable[Condition]
    ) -> Iterator[tuple[RulePredicate, RulePredicate, float]]:
        """Yield each rule as (predicate on ``conditions``, residual predicate, weight)."""
        conditions = set(conditions)
        for predicate, weight in self.rules.items():
            side_predicate = frozenset(
                outcome for outcome in predicate if outcome[0] in conditions
            )
            yield side_predicate, predicate - side_predicate, weight

    def vectors(self) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
        """Return UDFs that build viewer and post vectors from ``evaluate_conditions`` arrays."""
        viewer_rules = {frozenset(): {}}
        post_only_rules = {}
        for post_predicate, viewer_predicate, weight in self._divided_rules(
            self.post_conditions
        ):
            if post_predicate and not viewer_predicate:
                post_only_rules[post_predicate] = weight
            else:
                viewer_rules.setdefault(post_predicate, {})[viewer_predicate] = weight
        viewer_scorer = _make_rule_scorer(
            self.viewer_conditions, [*viewer_rules.values(), {frozenset(): 1}]
        )
        post_scorer = _make_rule_scorer(
            self.post_conditions,
            [*({predicate: 1} for predicate in viewer_rules), post_only_rules],
        )

        @arrow_udf("array<double>")
        def build_viewer_vector(outcomes: pa.Array) -> pa.Array:
            return to_list_array(viewer_scorer(outcomes))

        @arrow_udf("array<double>")
        def build_post_vector(outcomes: pa.Array) -> pa.Array:
            return to_list_array(post_scorer(outcomes))

        return build_viewer_vector, build_post_vector

    def effects(
        self, conditions: Sequence[Condition], other_conditions: Sequence[Condition]
    ) -> tuple[Column, list[float]]:
        """Return an array column of one side's margin contributions for depth-2 symmetric trees.

        The first element is the main effect: the sum of the rules that use only ``conditions``. The
        rest are interaction effects, each added if the corresponding entry of ``other_conditions``
        holds. Also returns the default array for a row whose features are missing.
        """
        residuals = [
            frozenset(),
            *(frozenset({(condition, True)}) for condition in other_conditions),
        ]
        rule_sets = {residual: {} for residual in residuals}
        for side_predicate, residual, weight in self._divided_rules(conditions):
            if side_predicate and residual in rule_sets:
                rule_sets[residual][side_predicate] = weight
        scorer = _make_rule_scorer(conditions, list(rule_sets.values()))

        @arrow_udf("array<double>")
        def compute_effects(outcomes: pa.Array) -> pa.Array:
            return to_list_array(scorer(outcomes))

        default_outcomes = pa.array(
            [[True, *(value == "nan" for _, value in conditions)]]
        )
        return (
            compute_effects(evaluate_conditions(conditions)),
            scorer(default_outcomes)[0].tolist(),
        )
