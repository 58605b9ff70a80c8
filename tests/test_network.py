"""Tests for block-wise neural network training on large inputs and its MLlib compatibility."""

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler
from pyspark.sql.functions import coalesce, col, get, lit

from tallyvane.operators import network
from tallyvane.plans import like_models
from tallyvane.plans.training_data import get_labelled_views
from tests.support import SMALL_DIR, roc_auc


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = [4, 3, 2, 2]
    columns = [(rng.normal(size=5), rng.integers(5, size=50)) for _ in range(2)]
    matrix_indices = rng.integers(7, size=50)
    matrix = rng.normal(size=(2, 7))
    block = rng.integers(2, size=50), columns, matrix_indices, matrix

    def evaluate(weights):
        layers = network._unpack_layers(weights, layer_sizes)
        return network._compute_loss_and_gradient(
            block, ([0, 3], [1, 2]), layers, layer_sizes
        )

    weights = rng.normal(size=29)
    numerical_grad = [
        (evaluate(weights + d) - evaluate(weights - d))[0] / 2e-6
        for d in np.eye(29) * 1e-6
    ]
    assert evaluate(weights)[1:] == pytest.approx(numerical_grad, abs=1e-6)


def test_block_training_skips_vector_assembly_and_matches_saved_model(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(like_models, "MAX_VECTOR_VIEWS", 0)
    monkeypatch.setattr(network, "ROWS_PER_BLOCK", 2_000)
    monkeypatch.setattr(
        like_models, "training_rows", lambda _: pytest.fail("Fitted on vectors")
    )
    scored = like_models.train_neural_like_model(
        spark, SMALL_DIR, str(tmp_path)
    ).toPandas()

    model = like_models.LikeModel.load(spark, f"{tmp_path}/models", "neural")
    posts = spark.read.parquet(f"{model.loaded_from}/neural_post_features")
    examples = (
        get_labelled_views(spark.read.parquet(f"{SMALL_DIR}/feed_events.parquet"))
        .join(
            spark.read.parquet(f"{SMALL_DIR}/user_profiles.parquet"), "user_id", "left"
        )
        .join(posts, "post_id", "left")
        .withColumns(
            {f"emb_{i}": coalesce(get("embedding", i), lit(0.0)) for i in range(64)}
        )
    )
    keys = ["ts", "user_id", "post_id", "target"]
    views = (
        model.score(examples)
        .select(*keys, "split", "topic", "like_probability")
        .toPandas()
    )
    actual, expected = (
        rows.sort_values(keys).like_probability.values for rows in (scored, views)
    )
    assert np.allclose(actual, expected, rtol=0, atol=1e-9)

    vectors = model.inputs.assemble(examples.where(col("split") == "train"))
    scaler = StandardScaler(inputCol="features").fit(vectors)
    saved = model.classifier.stages[0]
    assert np.allclose(saved.mean, scaler.mean) and np.allclose(saved.std, scaler.std)

    train = views[views.split == "train"]
    test = views[views.split == "test"]
    topic_baseline = test.topic.map(train.groupby("topic").target.mean()).fillna(
        train.target.mean()
    )
    assert (
        roc_auc(test.target, test.like_probability)
        >= roc_auc(test.target, topic_baseline) + 0.04
    )
    assert train.like_probability.mean() == pytest.approx(train.target.mean(), abs=0.02)
