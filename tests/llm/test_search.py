import numpy as np
import pyarrow as pa
import pytest

from tallyvane.llm import search
from tests.llm.support import with_clashing_columns
from tests.support import TINY_DIR, assert_matches_sql, write_tables

EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def test_job_matches_sql(spark):
    actual = search.nearest_quantised_embeddings(spark, TINY_DIR)
    assert_matches_sql(actual, search.NEAREST_QUANTISED_EMBEDDINGS, TINY_DIR)


@pytest.mark.parametrize("row_count", [0, 1, 3, 12])
def test_job_handles_edge_case_vectors_and_small_or_empty_input(
    spark, tmp_path, row_count
):
    vectors_by_id = {
        0: [0.5, -0.001],
        50: [0.0, 0.0],
        -50: [3e6, -7e6],
        100: None,
        150: [1.0, None],
        1: [float("nan"), 1.0],
        2: [float("-inf"), 1.0],
        3: [],
        4: [0.5, -0.001],
        5: [0.5],
        6: [1000001.0, 3000001.0, 9.0],
        None: [9.0, 9.0],
    }
    table = pa.table(
        [list(vectors_by_id), list(vectors_by_id.values())], schema=EMBEDDINGS
    )[:row_count]
    input_dir = write_tables(tmp_path, embeddings=table)
    actual = search.nearest_quantised_embeddings(spark, input_dir)
    assert_matches_sql(actual, search.NEAREST_QUANTISED_EMBEDDINGS, input_dir)


@pytest.mark.parametrize("number", ["long", "double"])
def test_search_across_bands_and_blocks_matches_brute_force(
    spark, number, like_a_cluster
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, size=(900, 6)) * rng.choice(
        [0, 1, 1, 2, 9], size=(900, 1)
    )
    vectors[::3] = vectors[1]
    vectors = vectors if number == "long" else vectors / 8
    df = spark.createDataFrame(enumerate(vectors.tolist()), ["vec_id", "embedding"])
    df = with_clashing_columns(df)

    expected = []
    for query_id in range(0, 900, 7):
        ranking = sorted(
            (-score, vec_id) for vec_id, score in enumerate(vectors @ vectors[query_id])
        )
        top_k = [
            (vec_id, -neg_score) for neg_score, vec_id in ranking if vec_id != query_id
        ][:4]
        expected += [(query_id, rank, *match) for rank, match in enumerate(top_k, 1)]
    queries = df.filter(df.vec_id % 7 == 0)
    actual = search.top_inner_products(
        queries, df, 4, lead_rows=20, band_rows=150, block_rows=50
    )
    assert sorted(actual.collect()) == expected


def test_duplicates_are_preserved_and_scores_saturate_on_overflow(spark):
    rows = [(1, [2**40]), (1, [2**40]), (2, [3]), (2, [3]), (3, [2**40])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    actual = search.top_inner_products(df.filter(df.vec_id == 1), df, 5).collect()
    expected_per_query = [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, 3 * 2**40),
        (1, 3, 2, 3 * 2**40),
    ]
    assert sorted(actual) == sorted(expected_per_query * 2)


def test_scores_long_vectors_without_truncation_or_padding(spark):
    """Padding every vector to the maximum length would require 16 GB."""
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 10, size=(5_000, 8)).tolist()
    tail = rng.integers(-1, 2, size=400_000)
    for i, values in enumerate([tail, -tail, tail[:300_000]]):
        vectors[i] += values.tolist()
    df = spark.createDataFrame(enumerate(vectors), "vec_id long, embedding array<long>")

    expected = []
    for query_id in range(4):
        neg_scores = (
            -sum(x * y for x, y in zip(vectors[query_id], vector)) for vector in vectors
        )
        ranking = sorted(
            (neg_score, vec_id)
            for vec_id, neg_score in enumerate(neg_scores)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank + 1, ranking[rank][1], -ranking[rank][0])
            for rank in range(3)
        ]
    actual = search.top_inner_products(df.filter(df.vec_id < 4), df, 3)
    assert sorted(actual.collect()) == expected


def test_bounds_prune_most_candidates_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(5_000, 16)) * np.geomspace(4, 0.1, 16)
    norms = np.linalg.norm(vectors, axis=1)
    ids = np.arange(5_000)
    table = pa.table({"id": ids, "vector": vectors.tolist(), "length": norms})
    queries = table[:50].append_column("floor", pa.array([-np.inf] * 50))
    original_exact_scores = search._exact_scores
    pair_counts = []

    def exact_scores_spy(left, right, may_overflow):
        pair_counts.append(len(left))
        return original_exact_scores(left, right, may_overflow)

    monkeypatch.setattr(search, "_exact_scores", exact_scores_spy)
    basis = np.linalg.svd(vectors, full_matrices=False).Vh[:6]
    matches, _ = search.scan_by_norm(queries, table, basis, 3)
    scores = np.where(ids[:50, None] == ids, -np.inf, vectors[:50] @ vectors.T)
    assert matches["id"].to_pylist() == np.argsort(-scores)[:, :3].ravel().tolist()
    assert sum(pair_counts) < 0.05 * scores.size
