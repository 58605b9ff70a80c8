from collections import Counter
from itertools import pairwise

import pandas as pd
import pytest
import regex

from tallyvane.plans import lexicon, subwords, tfidf
from tallyvane.plans import recommender_sql as sql
from tests.support import SMALL_DIR, TINY_DIR, assert_matches_sql, write_tables


def test_extended_lexicon_matches_sql(spark, input_dir):
    extended = lexicon.extend_lemma_lexicon(spark, input_dir)
    assert_matches_sql(extended, sql.EXTENDED_LEXICON, input_dir)


def test_unknown_plurals_are_lemmatized_and_lexicon_entries_take_precedence(
    spark, tmp_path
):
    known_lemmas = [
        ("cats", "cat"),
        ("dogs", "dog"),
        ("flies", "fly"),
        ("cities", "city"),
    ]
    known_lemmas += [("news", "news"), ("axes", "axis"), ("mice", "mouse")]
    text = "Éclairs éclair, ponies pony ponie; new news axe axes lice louse buses s ies r2s r2"
    data_dir = write_tables(tmp_path, word_lemmas=known_lemmas, posts=[(1, text, None)])
    extended = lexicon.extend_lemma_lexicon(
        spark, data_dir, str(tmp_path), min_examples=2
    ).collect()
    derived_lemmas = {row.form: row.lemma for row in extended if row.origin == "rule"}
    assert derived_lemmas == {"éclairs": "éclair", "ponies": "pony"}

    (post,) = tfidf.lemmatize_posts(
        spark, data_dir, f"{tmp_path}/extended_lexicon"
    ).collect()
    assert post.lemma_text.startswith(
        "éclair éclair  pony pony ponie  new news axe axis lice"
    )


def split_words(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{N}]+|[!-/:-@\[-`{-~]", text if isinstance(text, str) else ""
    )


def split_by_longest_match(word: str, in_vocabulary) -> list[str]:
    """Split a space-prefixed word into subwords using greedy longest-match-first search."""
    pieces = []
    while word:
        min_size = 1 + word.startswith(" ")
        sizes = range(min(len(word), 40), min_size, -1)
        size = next((size for size in sizes if in_vocabulary(word[:size])), min_size)
        pieces, word = [*pieces, word[:size]], word[size:]
    return pieces


def piece_to_token(piece: str) -> str:
    return piece[1:] if piece.startswith(" ") else f"##{piece}"


def assert_encoded_by_longest_match(result: pd.DataFrame, input_dir: str) -> float:
    """Check the encoding against a reference implementation and return the mean pieces per word."""
    vocabulary, encoded = (
        result[result.kind == kind].set_index("item") for kind in ("token", "post")
    )
    ids = vocabulary.token_ids.map(lambda token_ids: token_ids[0]).to_dict()
    assert len(ids) == len(vocabulary) and sorted(ids.values()) == [*range(len(ids))]

    posts = pd.read_parquet(f"{input_dir}/posts.parquet")
    token_counts = Counter()
    n_words = 0
    assert len(encoded) == len(posts)
    for post in posts.itertuples():
        words = [f" {word}" for word in split_words(post.text)]
        segmentations = (
            split_by_longest_match(word, lambda piece: piece_to_token(piece) in ids)
            for word in words
        )
        tokens = [
            piece_to_token(piece)
            for segmentation in segmentations
            for piece in segmentation
        ]
        actual = encoded.loc[str(post.post_id)]
        assert list(actual.token_ids) == [
            ids[t] for t in ("[CLS]", *tokens[:510], "[SEP]")
        ]
        assert actual.piece_count == len(tokens)
        assert all(
            word[1] in ids and all(f"##{c}" in ids for c in word[2:]) for word in words
        )
        token_counts.update(tokens)
        n_words += len(words)
    assert vocabulary.piece_count.to_dict() == {
        token: token_counts[token] for token in ids
    }
    return token_counts.total() / max(n_words, 1)


def test_posts_are_encoded_by_longest_match_with_few_pieces_per_word(spark):
    result = subwords.learn_post_subwords(spark, SMALL_DIR).toPandas()
    assert (result.kind == "token").sum() <= 4_000
    assert assert_encoded_by_longest_match(result, SMALL_DIR) <= 1.65


@pytest.mark.parametrize(
    ("tables", "size"), [("odd_dir", 90), ("odd_dir", 5), ("empty_dir", 90)]
)
def test_subword_learning_handles_edge_case_posts_and_undersized_vocabulary(
    spark, tables, size, request
):
    input_dir = request.getfixturevalue(tables)
    result = subwords.learn_post_subwords(
        spark, input_dir, None, size, rounds=4
    ).toPandas()
    assert_encoded_by_longest_match(result, input_dir)
    tokens = result.item[result.kind == "token"]
    n_multichar = (tokens.str.removeprefix("##").str.len() > 1).sum() - len(
        subwords.SPECIAL_TOKENS
    )
    assert n_multichar == 0 or len(tokens) <= size


def test_subword_learning_matches_reference_implementation(spark, like_a_cluster):
    texts = pd.read_parquet(f"{TINY_DIR}/posts.parquet").text
    word_counts = Counter(f" {word}" for text in texts for word in split_words(text))
    word_counts[" " + "a" * 99] = 50
    max_pieces, rounds, pieces = 120, 6, set()
    for round_index in range(rounds):
        piece_counts, pair_counts = Counter(), Counter()
        for word, count in word_counts.items():
            segmentation = split_by_longest_match(word, pieces.__contains__)
            piece_counts.update(
                [piece for piece in segmentation if piece in pieces] * count
            )
            pair_counts.update(
                [a + b for a, b in pairwise(segmentation) if len(a + b) <= 32] * count
            )
        n_candidates = (
            len(pieces)
            - len(piece_counts)
            + max_pieces * (rounds - round_index) // (2 * rounds)
            + 1
        )
        piece_counts.update(
            dict(
                sorted(pair_counts.items(), key=lambda pair: (-pair[1], pair[0]))[
                    :n_candidates
                ]
            )
        )
        pieces = set(
            sorted(piece_counts, key=lambda piece: (-piece_counts[piece], piece))[
                :max_pieces
            ]
        )

    words = spark.createDataFrame(word_counts.items(), "word string, count long")
    assert subwords.learn_multichar_pieces(words, max_pieces, rounds) == sorted(pieces)


def test_new_posts_are_encoded_with_saved_vocabulary(spark, odd_dir, tmp_path):
    subwords.learn_post_subwords(spark, odd_dir, str(tmp_path), 90, rounds=4)
    vocabulary = spark.read.parquet(f"{tmp_path}/subwords/version=0/vocabulary")
    id_to_token = {row.token_id: row.token for row in vocabulary.collect()}
    new_posts = spark.createDataFrame([(1, "geeseΩ")], "post_id long, text string")
    (encoded,) = subwords.encode_with_subwords(new_posts, vocabulary).collect()
    assert [id_to_token[i] for i in encoded.token_ids] == [
        "[CLS]",
        "geese",
        "[UNK]",
        "[SEP]",
    ]
