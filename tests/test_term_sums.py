"""Summing term vectors shuffles only occurrences of terms too infrequent to be broadcast."""

import pytest

from tallyvane.plans import tfidf
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    ("broadcast_terms", "shuffled_joins"), [(3, 0), (2, 1), (1, 1)]
)
def test_sums_include_all_terms_regardless_of_broadcast_limit(
    spark, like_a_cluster, monkeypatch, broadcast_terms, shuffled_joins
):
    monkeypatch.setattr(tfidf, "MAX_BROADCAST_TERMS", broadcast_terms)
    vectors = spark.createDataFrame(
        [("a", 5, [1.0] * 64), ("b", 5, [10.0] * 64), ("c", 1, [100.0] * 64)],
        "term string, term_count long, vector array<double>",
    )
    occurrences = spark.createDataFrame(
        [(1, "a", 1), (1, "a", 2), (1, "c", 1), (2, "b", 3)],
        "post_id long, used string, weight int",
    )
    sums = tfidf.sum_term_vectors(occurrences, "post_id", vectors)
    assert get_executed_plan(sums).count("SortMergeJoin") == shuffled_joins
    assert sorted(sums.collect()) == [(1, [103.0] * 64, 3), (2, [30.0] * 64, 1)]
