"""TF-IDF weighting avoids shuffling by term unless the vocabulary is too large to broadcast."""

from tallyvane.operators import lookups
from tallyvane.plans.tfidf import compute_tfidf_weights
from tests.support import get_executed_plan


def test_terms_are_shuffled_only_for_large_vocabulary(
    spark, like_a_cluster, monkeypatch
):
    rows = [(1, "aa", 3), (1, "bb", 2), (1, "cc", 7)]
    counts = spark.createDataFrame(rows, "post_id long, term string, term_count long")
    vocabulary = spark.createDataFrame(
        [("aa", 1.0), ("bb", 2.0)], "term string, idf double"
    )
    for limit, is_shuffled in ((lookups.MAX_LOOKUP_BYTES, False), (0, True)):
        monkeypatch.setattr(lookups, "MAX_LOOKUP_BYTES", limit)
        weights = compute_tfidf_weights(counts, vocabulary)
        assert (
            "Exchange hashpartitioning(term" in get_executed_plan(weights)
        ) == is_shuffled
        assert weights.collect() == [(1, 7, ["aa", "bb"], [3, 2], [0.6, 0.8])]
