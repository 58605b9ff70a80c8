import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyvane.llm import near_duplicates as jobs
from tests.llm.support import (
    generate_text,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import TINY_DIR, run_sql

TEXT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate random fingerprints, many within a small Hamming distance of another."""
    rng = np.random.default_rng(0)
    values = [0, 2**64 - 1, 2**63, 1]
    while len(values) < count:
        value = values[rng.integers(len(values))]
        for bit in rng.integers(64, size=rng.choice([1, 2, 2, 3, 40])).tolist():
            value ^= 1 << bit
        values.append(value)
    return np.unique(np.array(values, np.uint64)).view(np.int64)


def find_pairs_within_hamming_distance(
    values: np.ndarray, distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(values.tolist()), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


def test_connected_components_on_chain_and_star_graphs(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(jobs, "EDGES_PER_CONTRACTION", 20)
    chain = np.random.default_rng(0).permutation(300).tolist()
    pairs = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(400, 700))]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], ["node", "parent"]
    )
    nodes = spark.createDataFrame(
        [(node, node + 7) for node in range(1_000)], ["node", "first"]
    )

    result = jobs.with_connected_components(nodes, edges).collect()
    expected = reference_connected_components(range(1_000), pairs)
    assert {row.node: row.component_first - 7 for row in result} == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_trie_join_finds_each_pair_within_distance_once(distance, monkeypatch):
    monkeypatch.setattr(jobs, "NODE_PAIRS_PER_STEP", 500)
    values = make_clustered_fingerprints(600)
    non_negative = values[values >= 0]
    negative = values[values < 0]
    expected = find_pairs_within_hamming_distance(values, distance)

    self_join_pairs = jobs.join_tries(values, values, distance)
    assert sorted(map(tuple, np.sort(self_join_pairs.T).tolist())) == expected
    cross_pairs = jobs.join_tries(negative, non_negative, distance)
    assert sorted(map(tuple, cross_pairs.T.tolist())) == [
        (a, b) for a, b in expected if a < 0 <= b
    ]


def test_partitioning_trie_into_subtrees_preserves_components(spark, like_a_cluster):
    values = make_clustered_fingerprints(600)
    fingerprints = spark.createDataFrame(
        [(value,) for value in values.tolist()], "node long"
    )
    edges = jobs.link_fingerprints(fingerprints, 2, subtree_size=60).collect()
    expected = reference_connected_components(
        values.tolist(), find_pairs_within_hamming_distance(values, 2)
    )
    assert reference_connected_components(values.tolist(), edges) == expected


def test_simhash_job_matches_brute_force(spark):
    documents = run_sql("SELECT doc_id, text FROM documents", TINY_DIR).to_pylist()
    hashes = {row["doc_id"]: reference_simhash(row["text"]) for row in documents}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    components = reference_connected_components(hashes, edges)

    expected = [
        (i, f"{hashes[i]:016x}", components[i], components[i] == i)
        for i in sorted(hashes)
    ]
    assert (
        edges
        and sorted(jobs.simhash_near_duplicates(spark, TINY_DIR).collect()) == expected
    )


def test_simhash_matches_reference_on_edge_case_texts():
    long_text = "a b c " * 20_000 + "d e f g"
    for text in ("", " \t\n", "One", "ONE two", "É é\u00a0x\x0bY\x1cz w", long_text):
        assert jobs.simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("broadcast_keys", [0, jobs.MAX_BROADCAST_KEYS])
def test_deduplication_keeps_one_row_per_group(spark, broadcast_keys, monkeypatch):
    monkeypatch.setattr(jobs, "MAX_BROADCAST_KEYS", broadcast_keys)
    long_text = generate_text("north", 3_000, 1)
    other_text = generate_text("south", 50, 2)
    rows = [
        (5, long_text),
        (5, long_text),
        (9, long_text.upper() + " postscript"),
        (None, long_text),
        (5, other_text),
        (None, "a text whose id is missing"),
        (3, " \n"),
        (2, None),
        (4, ""),
    ]
    documents = with_clashing_columns(spark.createDataFrame(rows, TEXT_SCHEMA))
    deduplicated = jobs.drop_similar_texts(documents)
    assert deduplicated.columns == documents.columns
    actual = [(row.doc_id, row.text) for row in deduplicated.collect()]
    assert len(actual) == 4 and set(actual) == {rows[0], rows[4], rows[5], rows[7]}


def test_empty_input_returns_no_groups(spark):
    assert jobs.group_similar_texts(spark.createDataFrame([], TEXT_SCHEMA)).isEmpty()
    assert jobs.group_similar_vectors(
        spark.createDataFrame([], VECTOR_SCHEMA)
    ).isEmpty()


def test_multi_index_visits_cells_within_margin_in_distance_order():
    rng = np.random.default_rng(0)
    codebook_a = rng.normal(size=(7, 3))
    codebook_b = rng.normal(size=(5, 2))
    vectors = rng.normal(size=(50, 5))
    index = jobs.MultiIndex((codebook_a, codebook_b), np.empty((0, 5)), margin=3.0)
    centroids = np.array([np.append(a, b) for a in codebook_a for b in codebook_b])
    for vector, cells in zip(vectors, index.visited_cells(vectors).to_pylist()):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert (
            cells
            == distances.argsort()[: (distances <= distances.min() + 3).sum()].tolist()
        )


def test_vector_groups_approximate_brute_force(spark, like_a_cluster):
    """Cover pairs on both sides of the threshold, exact duplicates and one very large cluster."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(600, 32))
    large_cluster = base[0] + rng.normal(size=(450, 32)) * rng.uniform(
        0.02, 0.2, size=(450, 1)
    )
    perturbed = (base + rng.normal(size=base.shape) * 0.19) * rng.uniform(
        0.1, 9, size=(600, 1)
    )
    vectors = np.vstack([base, perturbed, base[:100], large_cluster]).astype(np.float32)
    labels = np.arange(len(vectors)) % 2
    normalised = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalised @ normalised.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalised), dtype=bool)
    )
    components = reference_connected_components(
        range(len(normalised)), np.argwhere(adjacency).tolist()
    )

    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result = jobs.group_similar_vectors(df, sample_rows=800, cell_rows=16, tile_rows=60)
    actual = result.toPandas().sort_values("vec_id")

    degrees = adjacency.sum(axis=1)
    pair_slice = slice(1, 600)
    assert (
        actual.n_links <= degrees
    ).all() and actual.n_links.sum() >= 0.99 * degrees.sum()
    assert (
        actual.n_links.values[pair_slice].sum()
        >= 0.98 * degrees[pair_slice].sum()
        > 300
    )
    assert all(
        components[row.component_id] == components[row.vec_id]
        for row in actual.itertuples()
    )
    assert (actual.component_id == list(components.values())).mean() >= 0.99
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_links_are_independent_of_block_and_tile_size(spark, like_a_cluster):
    """Compare the default sizes against blocks small enough that most cells are tiled."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 8))
    vectors = centroids[rng.integers(40, size=900)] + rng.normal(size=(900, 8)) * 0.12
    vectors[::3] = centroids[0] + rng.normal(size=(300, 8)) * 0.07
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    df = spark.createDataFrame(rows + rows[:50], VECTOR_SCHEMA)

    baseline, tiled = (
        sorted(jobs.group_similar_vectors(df, cell_rows=8, **sizes).collect())
        for sizes in ({}, {"tile_rows": 40, "block_values": 8 * 50})
    )
    assert baseline == tiled and sum(row.n_links for row in baseline) > 50_000


def test_long_vectors_are_compared_in_full_without_padding_others(spark):
    """Padding every vector to the maximum length would take 16 GB."""
    rng = np.random.default_rng(0)
    short_rows = [
        (10 + i, v, 0) for i, v in enumerate(rng.normal(size=(5_000, 32)).tolist())
    ]
    head = short_rows[0][1]
    tail = rng.normal(size=400_000)
    tails = [tail, tail * 1.001, -tail, tail * 1e-6]
    long_rows = [(i, head + values.tolist(), 0) for i, values in enumerate(tails)]
    result = jobs.group_similar_vectors(
        spark.createDataFrame(long_rows + short_rows, VECTOR_SCHEMA)
    )
    expected = [(0, 1, 0, True), (1, 1, 0, False), (3, 1, 3, True), (10, 1, 3, False)]
    assert sorted(result.where("n_links > 0").collect()) == expected


def test_grouping_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 2.0, 0.0], 0),
        (1, [1.0, 2.0, 0.0], 0),
        (2, [1e38, 2e38], 0),
        (None, [1e-40, 2e-40, -0.0], 0),
        (3, [1.0, 2.0, 0.0], 1),
        (4, [-1.0, -2.0, 0.0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows += [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 2.0, 0.0], None), (31, [1.0, 2.0, 0.0], None)]
    df = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))

    actual = sorted(
        jobs.group_similar_vectors(df).collect(), key=lambda row: row.vec_id or 0
    )
    assert actual[:4] == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
    ]
    assert actual[4:] == [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows[4:]]
