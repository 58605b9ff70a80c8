import sys
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, col, lit
from tokenizers import Tokenizer, models, pre_tokenizers
from tallyvane.plans import embeddings, tfidf
from tallyvane.plans import recommender_sql as sql
from tallyvane.sources.storage import list_committed_versions
from tests.odd_tables import POSTS
from tests.support import SMALL_DIR, TINY_DIR, assert_matches_sql, run_sql, write_tables

EXPECTED = {
    tfidf.lemmatize_posts: sql.LEMMA_TEXTS,
    tfidf.tfidf_vocabulary: sql.VOCABULARY,
    tfidf.tfidf_weights: sql.TFIDF_WEIGHTS,
    tfidf.tfidf_summary: sql.TFIDF_SUMMARY,
    tfidf.merge_new_post_features: sql.TFIDF_SUMMARY_WITH_FROZEN_VOCABULARY,
    embeddings.encode_post_sequences: sql.PADDED_SEQUENCES,
    embeddings.embed_posts: sql.POST_EMBEDDINGS,
    embeddings.user_embeddings: sql.USER_EMBEDDINGS,
    embeddings.center_vectors: sql.CENTRED_VECTORS,
    embeddings.centroid_distances: sql.DISTANCES_TO_CENTROIDS,
}


def column_to_matrix(table: pa.Table, column: str) -> np.ndarray:
    """Convert an array column to a matrix, with rows sorted by the table's first column."""
    return np.array(table.sort_by(table.column_names[0])[column].to_pylist())


def dense_tfidf(input_dir: str) -> np.ndarray:
    weights = run_sql(sql.TFIDF_WEIGHTS, input_dir).to_pandas()
    post_ids = run_sql("SELECT post_id FROM posts ORDER BY 1", input_dir)[0].to_numpy()
    matrix = weights.pivot(index="post_id", columns="term", values="weight")
    return matrix.reindex(post_ids).fillna(0).to_numpy()


def reference_pca_scores(matrix: np.ndarray, n_components: int) -> np.ndarray:
    centred = matrix - matrix.mean(axis=0)
    components = np.linalg.svd(centred, full_matrices=False).Vh[:n_components]
    signs = [np.sign(component[np.abs(component).argmax()]) for component in components]
    return centred @ components.T * signs


def best_kmeans_cost(points: np.ndarray) -> float:
    """Return the lowest cost across ten converged k-means++ runs with 15 clusters."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < 15:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(60):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_sql(spark, job, input_dir):
    assert_matches_sql(job(spark, input_dir), EXPECTED[job], input_dir)


def test_lemmas_match_known_values(spark, odd_dir):
    texts = dict(tfidf.lemmatize_posts(spark, odd_dir).collect())
    assert texts[1] == "cat and dogs   cat run\\fast\tmice "
    assert texts[7] == "g be the cats " * 200 + "lastword"
    assert (texts[4], texts[5], texts[6]) == (None, "", "    ")


def test_tfidf_matches_known_values(spark, tmp_path):
    posts = [(i, text, None) for i, text in enumerate(["aa bb bb", "aa cc", "aa", ""])]
    data_dir = write_tables(tmp_path, posts=posts, word_lemmas=[], stop_words=[])
    summary = tfidf.tfidf_summary(spark, data_dir).orderBy("post_id").toPandas()
    assert summary.total_tfidf.tolist() == pytest.approx(
        [1.256696, 1.380955, 1, 0], abs=1e-6
    )
    assert summary.mean_tfidf.tolist() == pytest.approx(
        [0.418899, 0.460318, 1 / 3, 0], abs=1e-6
    )


def test_new_posts_are_merged_without_changing_existing_rows(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    initial = set(tfidf.merge_new_post_features(spark, odd_dir, output_dir).collect())
    data_dir = write_tables(
        tmp_path, like=odd_dir, posts=[*POSTS, (8, "dogs novel novel", None)]
    )
    for _ in range(2):
        merged = tfidf.merge_new_post_features(spark, data_dir, output_dir).collect()
        (added,) = [row for row in merged if row not in initial]
        assert added[:5] == (8, True, 2, 1.0, 1.0) and len(merged) == len(initial) + 1
    assert list_committed_versions(spark, f"{output_dir}/tfidf_features") == [0, 1, 2]


def test_merge_reruns_in_session_without_checkpoint_dir(spark, odd_dir, tmp_path):
    initial = tfidf.merge_new_post_features(spark, odd_dir, str(tmp_path)).collect()
    spark.sparkContext.setCheckpointDir(None)
    assert set(
        tfidf.merge_new_post_features(spark, odd_dir, str(tmp_path)).collect()
    ) == set(initial)


@pytest.fixture(scope="module")
def zipf_corpus(tmp_path_factory):
    """Return a Zipf corpus directory and the exact variance of its top 20 principal components.

    The posts have no topic structure, so the spectrum is flat, which is the hard case for PCA.
    """
    frequencies = 1 / np.arange(1, 100_001)
    words = np.random.default_rng(0).choice(
        100_000, (3_000, 70), p=frequencies / frequencies.sum()
    )
    posts = [
        (i, " ".join(f"w{word}" for word in row), None) for i, row in enumerate(words)
    ]
    tables = {"posts": posts, "word_lemmas": [], "stop_words": []}
    data_dir = write_tables(tmp_path_factory.mktemp("zipf"), **tables)

    weights = run_sql(sql.TFIDF_WEIGHTS, data_dir).to_pandas()
    gram = np.zeros((3_000, 3_000))
    post_ids = weights.post_id.to_numpy()
    values = weights.weight.to_numpy()
    for rows in weights.groupby("term").indices.values():
        gram[np.ix_(post_ids[rows], post_ids[rows])] += np.outer(
            values[rows], values[rows]
        )
    centred = gram - gram.mean(axis=0) - gram.mean(axis=1)[:, None] + gram.mean()
    return data_dir, np.linalg.eigvalsh(centred)[-20:].sum() / 3_000


def test_sparse_components_are_orthonormal_and_capture_variance(spark):
    matrix = dense_tfidf(SMALL_DIR)
    scores = column_to_matrix(tfidf.tfidf_pca(spark, SMALL_DIR).toArrow(), "scores")

    assert np.allclose(scores.mean(axis=0), 0)
    assert (np.diff(scores.var(axis=0)) <= 0).all()
    assert (
        0.98
        <= scores.var(axis=0).sum() / reference_pca_scores(matrix, 20).var(axis=0).sum()
        <= 1
    )
    centred = matrix - matrix.mean(axis=0)
    components = np.linalg.lstsq(centred, scores, rcond=1e-10)[0]
    assert np.allclose(centred @ components, scores)
    assert np.allclose(components.T @ components, np.eye(20))


def test_sparse_components_are_exact_and_zero_padded_for_small_corpus(
    spark, odd_dir, like_a_cluster
):
    scores = column_to_matrix(tfidf.tfidf_pca(spark, odd_dir).toArrow(), "scores")
    assert np.allclose(
        np.abs(scores[:, :4]), np.abs(reference_pca_scores(dense_tfidf(odd_dir), 4))
    )
    assert not scores[:, 4:].any()
    assert (scores[0] == scores[1]).all()


def test_identical_texts_have_zero_pca_scores(spark, odd_dir, tmp_path):
    data_dir = write_tables(
        tmp_path, like=odd_dir, posts=[(i, "aa bb cc", None) for i in range(7)]
    )
    assert not column_to_matrix(
        tfidf.tfidf_pca(spark, data_dir).toArrow(), "scores"
    ).any()


def test_dense_components_match_svd(spark, odd_dir):
    for data_dir, rank in ((TINY_DIR, 50), (odd_dir, 3)):
        vectors = column_to_matrix(run_sql(sql.USABLE_VECTORS, data_dir), "embedding")
        scores = column_to_matrix(
            embeddings.vector_pca(spark, data_dir).toArrow(), "scores"
        )
        assert scores.shape == (len(vectors), 50) and not scores[:, rank:].any()
        assert np.allclose(scores[:, :rank], reference_pca_scores(vectors, rank))


def test_kmeans_converges_near_best_of_ten_runs(spark):
    vectors = column_to_matrix(run_sql(sql.USABLE_VECTORS, SMALL_DIR), "embedding")
    result = embeddings.vector_kmeans(spark, SMALL_DIR).orderBy("vec_id").toPandas()
    cost = (result.distance**2).sum()
    members = [vectors[result.cluster == cluster] for cluster in range(15)]
    assert cost == pytest.approx(
        sum(len(m) * m.var(axis=0).sum() for m in members), rel=0.01
    )
    assert cost <= 1.03 * best_kmeans_cost(vectors)


def test_embeddings_are_independent_of_batch_size(spark):
    unbatched, batched = (
        embeddings.embed_posts(spark, TINY_DIR, batch_size=size) for size in (1, 50)
    )
    assert dict(unbatched.collect()) == dict(batched.collect())


def test_embed_posts_accepts_custom_tokenizer_and_model(spark, odd_dir):
    def tokenize(posts):
        ids = array_repeat(lit(2), (col("post_id") % 5 + 1).cast("int"))
        return posts.select("post_id", ids.alias("token_ids"))

    def model(input_ids, attention_mask):
        assert len(input_ids) <= 3 and (input_ids[attention_mask == 0] == 9).all()
        return (input_ids * attention_mask).sum(axis=1, keepdims=True)

    encoder = embeddings.TextEncoder(tokenize, lambda: model, pad_id=9)
    result = dict(
        embeddings.embed_posts(spark, odd_dir, encoder, batch_size=3).collect()
    )
    assert result == {post_id: [2.0 * (post_id % 5 + 1)] for post_id, _, _ in POSTS}


def test_unknown_encoder_is_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="Unknown encoder 'elmo'"):
        embeddings.build_embedding_post_features(spark, odd_dir, encoder_name="elmo")


@pytest.mark.parametrize(
    ("limit", "job"),
    [
        ("MAX_CENTRES", embeddings.centroid_distances),
        ("MAX_MODEL_BYTES", embeddings.embed_posts),
    ],
)
def test_job_matches_sql_when_size_limit_is_exceeded(
    spark, odd_dir, monkeypatch, limit, job
):
    monkeypatch.setattr(embeddings, limit, 1)
    assert_matches_sql(job(spark, odd_dir), EXPECTED[job], odd_dir)


def write_model_folder(model_dir, max_length: int | None = None) -> str:
    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 0, "word": 1}, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    if max_length:
        tokenizer.enable_truncation(max_length)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(b"made-up weights")
    return str(model_dir)


@pytest.mark.parametrize(
    ("declared", "default", "length"),
    [(128, 512, 128), (2_048, 512, 2_048), (None, 512, 512), (None, None, 3_000)],
)
def test_pretrained_tokenizer_max_length_overrides_default(
    spark, tmp_path, declared, default, length
):
    model_dir = write_model_folder(tmp_path, declared)
    encoder = embeddings.load_pretrained_encoder(
        spark, model_dir, default_max_length=default
    )
    posts = spark.createDataFrame(
        [(1, "word " * 3_000), (2, None)], "post_id long, text string"
    )
    assert dict(encoder.tokenize(posts).collect()) == {1: [1] * length, 2: []}


@pytest.mark.parametrize("max_bytes", [embeddings.MAX_MODEL_BYTES, 1])
def test_pretrained_model_is_loaded_on_requested_device(
    spark, tmp_path, monkeypatch, max_bytes
):
    runtime = MagicMock()
    model_dir = write_model_folder(tmp_path)
    runtime.get_available_providers.return_value = ["CUDAExecutionProvider"]
    runtime.InferenceSession.return_value.run.return_value = [
        np.arange(6).reshape(1, 2, 3)
    ]
    monkeypatch.setitem(sys.modules, "onnxruntime", runtime)
    monkeypatch.setattr(embeddings, "MAX_MODEL_BYTES", max_bytes)

    model = embeddings.load_pretrained_encoder(
        spark, model_dir, device="cuda"
    ).load_model()
    model_bytes, _, providers = runtime.InferenceSession.call_args.args
    assert (model_bytes, providers) == (b"made-up weights", ["CUDAExecutionProvider"])
    assert model(np.ones((1, 2)), np.ones((1, 2))).tolist() == [[0, 1, 2]]
    with pytest.raises(ValueError, match="cannot use the device 'abacus'"):
        embeddings.load_pretrained_encoder(
            spark, model_dir, device="abacus"
        ).load_model()


def test_word_vector_nearest_neighbours_share_topic(spark):
    topic_terms = run_sql(
        f"""SELECT term AS item, arg_max(topic, uses) AS topic
            FROM (SELECT term, topic, sum(term_count) AS uses
                  FROM ({sql.TFIDF_WEIGHTS}) JOIN posts USING (post_id) GROUP BY ALL)
            GROUP BY term HAVING sum(uses) >= 20 AND max(uses) > 0.8 * sum(uses)""",
        SMALL_DIR,
    ).to_pandas()
    trained_vectors = tfidf.train_word_vectors(spark, SMALL_DIR).toPandas()
    terms = topic_terms.merge(trained_vectors[trained_vectors.kind == "term"])
    vectors = np.stack(terms.vector)
    nearest = (vectors @ vectors.T - 2 * np.eye(len(terms))).argmax(axis=1)
    assert (
        len(terms) == len(topic_terms)
        and (terms.topic.values[nearest] == terms.topic).mean() >= 0.9
    )


def test_post_vectors_equal_mean_of_term_vectors(spark, odd_dir, empty_dir, tmp_path):
    data_dir = write_tables(tmp_path, like=odd_dir, posts=[*POSTS, (8, "alone", None)])
    rows = tfidf.train_word_vectors(spark, data_dir).collect()
    terms = {row.item: row for row in rows if row.kind == "term"}
    counts = run_sql(sql.TFIDF_WEIGHTS, data_dir).to_pandas()
    totals = counts.groupby("term").term_count.sum().to_dict()
    assert {term: row.term_count for term, row in terms.items()} == totals
    assert np.allclose([np.linalg.norm(row.vector) for row in terms.values()], 1)

    assert len(rows) == len(terms) + len(POSTS) + 1
    for post in (row for row in rows if row.kind == "post"):
        post_terms = counts[counts.post_id == int(post.item)]
        term_vectors = [
            terms[term].vector for term in post_terms.term.repeat(post_terms.term_count)
        ]
        assert post.term_count == len(term_vectors)
        assert np.allclose(post.vector, np.mean(term_vectors or [np.zeros(64)], axis=0))
    assert tfidf.train_word_vectors(spark, empty_dir).isEmpty()
