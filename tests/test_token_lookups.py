"""Token ID lookup avoids shuffling by token unless the vocabulary is too large to broadcast."""

from tallyvane.operators import lookups
from tallyvane.plans.embeddings import build_token_sequences
from tests.support import get_executed_plan


def test_tokens_are_shuffled_only_for_large_vocabulary(
    spark, like_a_cluster, monkeypatch
):
    posts = spark.createDataFrame(
        [(1, "b a c"), (2, None)], "post_id long, text string"
    )
    tokens = list(enumerate(["[UNK]", "[CLS]", "[SEP]", "a", "b"]))
    vocabulary = spark.createDataFrame(tokens, "token_id int, token string")
    for limit, is_shuffled in ((lookups.MAX_LOOKUP_BYTES, False), (0, True)):
        monkeypatch.setattr(lookups, "MAX_LOOKUP_BYTES", limit)
        sequences = build_token_sequences(posts, vocabulary)
        assert (
            "Exchange hashpartitioning(token" in get_executed_plan(sequences)
        ) == is_shuffled
        assert dict(sequences.collect()) == {1: [1, 4, 3, 0, 2], 2: [1, 2]}


def test_broadcast_size_estimate_includes_string_and_array_lengths(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_LOOKUP_BYTES", 500)
    for row, is_small in (
        ((None, None), True),
        (("a" * 500, []), False),
        (("", [0.0] * 60), False),
    ):
        df = spark.createDataFrame([row], "text string, values array<double>")
        assert (lookups.broadcast_if_small(df) is not df) == is_small
