"""Training, tuning, saving and serving models of the probability that a view leads to a like.

The control model uses TF-IDF post features and the test model uses embedding features. Both are
gradient-boosted trees over post, user profile and time features. A third model type is a neural
network over the full embedding.

A model is saved to ``<models_dir>/<name>/version=<n>`` with its classifier, encodings and manifest.
The manifest is written last as a commit marker, and a directory without one is never loaded.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, get, lit, size
from pyspark.sql.types import IntegralType, NumericType, StringType

from tallyvane.functions.columns import DEFAULT_SALT, assign_experiment_arm
from tallyvane.operators.deep_tree import fit_deep_tree, predict_with_deep_tree
from tallyvane.operators.gradient_trees import MAX_DEPTH, BinnedExamples, VectorPart
from tallyvane.operators.network import NetworkInputs, fit_network, score_with_network
from tallyvane.operators.spread import in_bounded_tasks
from tallyvane.operators.trees import (
    CATEGORY_FEATURES,
    PROFILE_FEATURES,
    TIME_FEATURES,
    VIEWER_FEATURES,
    Condition,
    Split,
    TreeEnsemble,
)
from tallyvane.operators.vectors import DISTANCE_COLUMNS
from tallyvane.plans.embeddings import (
    build_embedding_post_features,
    embed_posts,
    get_encoder,
)
from tallyvane.plans.evaluation import compute_exact_roc_auc
from tallyvane.plans.feed import TEST_PERIOD_START
from tallyvane.plans.serving import Ranker, nest_responses, with_viewer_features
from tallyvane.plans.tfidf import TFIDF_STATISTICS, build_tfidf_post_features
from tallyvane.plans.training_data import (
    VIEW_COLUMNS,
    CategoryEncoder,
    count_categories,
    get_labelled_views,
)
from tallyvane.sources.schemas import validate_input_schemas
from tallyvane.sources.storage import (
    WorkTables,
    list_committed_dirs,
    get_latest_version_dir,
    new_work_dir,
    get_next_version_dir,
)

logger = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = [*CATEGORY_FEATURES, "text_cluster"]
CONTROL_FEATURES = [
    "topic",
    *TFIDF_STATISTICS,
    "text_cluster",
    *DISTANCE_COLUMNS,
    *VIEWER_FEATURES,
]
TEST_FEATURES = [
    "hour",
    "month",
    *PROFILE_FEATURES,
    "topic",
    "text_cluster",
    *DISTANCE_COLUMNS,
]

CONTROL_SEED, TEST_SEED = 0, 12345612

VALIDATION_START = "2021-12-01"
DEPTHS_AND_RATES = ((2, 0.3), (2, 1.0), (4, 0.3), (4, 1.0))
TUNING_ROUNDS = 30

# Valid feature values are never negative, so a single split isolates the missing values.
MISSING_VALUE_SENTINEL = -1.0

# Row limit for fitting a network with MLlib, which caches a vector of about 700 bytes per view.
MAX_VECTOR_VIEWS = 1_000_000


# Model definition


class BoostingParams(NamedTuple):
    """Gradient boosting hyperparameters. ``rounds`` is the number of trees."""

    depth: int
    learning_rate: float
    rounds: int


def check_features(examples: DataFrame, features: Sequence[str]) -> None:
    """Raise a ValueError listing the features that are missing or have an unsupported type."""
    if missing := [name for name in features if name not in examples.columns]:
        raise ValueError(f"The model needs missing features: {', '.join(missing)}")
    mistyped = [
        name
        for name in features
        if not isinstance(
            examples.schema[name].dataType,
            (StringType, IntegralType) if name in CATEGORICAL_COLUMNS else NumericType,
        )
    ]
    if mistyped:
        raise ValueError(f"Features have the wrong type: {', '.join(mistyped)}")


@dataclass(frozen=True)
class ModelInputs:
    """A model's ordered feature names and the encoder used to assemble its feature vector."""

    features: list[str]
    encoder: CategoryEncoder

    @classmethod
    def fit(
        cls,
        views: DataFrame,
        users: DataFrame,
        posts: DataFrame,
        features: Sequence[str],
    ) -> "ModelInputs":
        """Fit the categorical feature encodings on training views."""
        categorical_cols = [name for name in features if name in CATEGORICAL_COLUMNS]
        counts = count_categories(views, users, posts, categorical_cols)
        return cls(list(features), CategoryEncoder.fit(counts, categorical_cols))

    def slots(self) -> list[tuple[str, Column]]:
        """Return each vector slot's feature name and its expression over an encoded DataFrame."""
        slots = []
        for name in self.features:
            if name in self.encoder.levels:
                values = [
                    F.col(f"{name}_hot")[i]
                    for i in range(len(self.encoder.levels[name]))
                ]
            else:
                values = [
                    F.col(f"{name}_encoded" if name in CATEGORICAL_COLUMNS else name)
                ]
            slots.extend(
                (name, coalesce(value, lit(MISSING_VALUE_SENTINEL))) for value in values
            )
        return slots

    def assemble(self, examples: DataFrame) -> DataFrame:
        """Add the vector column ``features``."""
        check_features(examples, self.features)
        vector = array_to_vector(array(*[value for _, value in self.slots()]))
        return self.encoder.transform(examples).select(
            *examples.columns, vector.alias("features")
        )


def training_rows(assembled: DataFrame) -> DataFrame:
    """Select ``label`` and ``features`` from assembled views. Raise a ValueError if empty."""
    if assembled.isEmpty():
        raise ValueError("There are no labelled views to learn from")
    return assembled.select(F.col("target").alias("label"), "features")


@dataclass(frozen=True)
class LikeModel:
    """A boosted-tree or neural classifier with its hyperparameters and feature preprocessing."""

    inputs: ModelInputs
    classifier: GBTClassificationModel | PipelineModel
    setting: Mapping
    loaded_from: str | None = None

    def score(self, examples: DataFrame, name: str = "like_probability") -> DataFrame:
        """Add the like probability to rows that have the model's features."""
        predictions = self.classifier.transform(self.inputs.assemble(examples))
        return predictions.select(
            *examples.columns, vector_to_array("probability")[1].alias(name)
        )

    def save(self, version_dir: str) -> None:
        """Write the classifier, the like rates and, last, the manifest with the feature order."""
        encoder = self.inputs.encoder
        kind = "network" if isinstance(self.classifier, PipelineModel) else "trees"
        self.classifier.write().overwrite().save(f"{version_dir}/{kind}")
        encoder.rates.write.mode("overwrite").parquet(f"{version_dir}/like_rates")
        manifest = {
            "kind": kind,
            "setting": self.setting,
            "features": self.inputs.features,
            "levels": encoder.levels,
            "rate_bytes": encoder.rate_bytes,
            "prior": encoder.prior,
        }
        single_row_df = encoder.rates.sparkSession.range(1, numPartitions=1)
        single_row_df.select(lit(json.dumps(manifest))).write.mode("overwrite").text(
            f"{version_dir}/manifest"
        )

    @classmethod
    def load(cls, spark: SparkSession, models_dir: str, name: str) -> "LikeModel":
        """Load the latest committed version of the model saved under ``name``."""
        version_dir = get_latest_version_dir(spark, f"{models_dir}/{name}", "manifest")
        if version_dir is None:
            raise ValueError(f"Unknown model version {name!r} in {models_dir}")
        manifest = json.loads(spark.read.text(f"{version_dir}/manifest").first().value)
        kind = manifest.pop("kind", "trees")
        params = manifest.pop("setting", {})
        features = manifest.pop("features")
        encoder = CategoryEncoder(
            rates=spark.read.parquet(f"{version_dir}/like_rates"), **manifest
        )
        model_class = PipelineModel if kind == "network" else GBTClassificationModel
        classifier = model_class.load(f"{version_dir}/{kind}")
        return cls(
            ModelInputs(features, encoder), classifier, params, loaded_from=version_dir
        )


def read_trees(spark: SparkSession, model: LikeModel) -> list[Split | float]:
    """Convert a loaded model's trees to ``Split`` nodes on ``slot_<i>`` columns for ranking.

    MLlib's margin is twice the weighted sum of the leaf predictions.
    """
    rows = spark.read.parquet(f"{model.loaded_from}/trees/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in rows}
    weights = model.classifier.treeWeights

    def build_subtree(tree_id: int, node_id: int) -> Split | float:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return 2 * weights[tree_id] * node.prediction
        slot = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        children = build_subtree(tree_id, node.leftChild), build_subtree(
            tree_id, node.rightChild
        )
        return Split(Condition(f"slot_{slot}", threshold), *children)

    return [build_subtree(tree_id, 0) for tree_id in range(len(weights))]


# Training


def repartition_labelled_views(
    events: DataFrame, cutoff: str = TEST_PERIOD_START
) -> DataFrame:
    """Return labelled views with at least one partition per core, as fitting makes many passes."""
    views = get_labelled_views(events, cutoff)
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    return (
        views
        if views.rdd.getNumPartitions() >= parallelism
        else views.repartition(parallelism)
    )


@contextmanager
def boosting_on(
    views: DataFrame,
    users: DataFrame,
    posts: DataFrame,
    inputs: ModelInputs,
    depth: int,
    seed: int,
) -> Iterator[Callable[[GBTClassifier], GBTClassificationModel]]:
    """Prepare labelled views and yield a function that fits trees up to ``depth`` on all of them.

    Each distinct time, user and post is encoded once, without assembling a vector per view. Trees
    too deep for ``BinnedExamples`` fall back to MLlib, which requires those vectors.
    """
    examples = views.join(users, "user_id", "left").join(posts, "post_id", "left")
    check_features(examples, inputs.features)
    if views.isEmpty():
        raise ValueError("There are no labelled views to learn from")
    if depth > MAX_DEPTH:
        examples = in_bounded_tasks(examples, views.count(), *VIEW_COLUMNS)
        rows = training_rows(
            inputs.assemble(examples).select("target", "features").checkpoint()
        )
        yield lambda estimator: estimator.fit(rows)
        return

    parts = []
    for keys, dimension in (
        (TIME_FEATURES, None),
        (["user_id"], users),
        (["post_id"], posts),
    ):
        entities = views.select(*keys).distinct()
        entities = (
            entities if dimension is None else entities.join(dimension, keys, "left")
        )
        slots = {
            i: col
            for i, (name, col) in enumerate(inputs.slots())
            if name in entities.columns
        }
        names = {i: f"slot_{i}" for i in slots}
        cols = [col.cast("double").alias(names[i]) for i, col in slots.items()]
        if cols:
            parts.append(
                VectorPart(
                    keys, inputs.encoder.transform(entities).select(*keys, *cols), names
                )
            )
    with BinnedExamples(views, parts, "target", seed) as binned:
        yield binned.fit


def train_tfidf_like_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    cutoff: str = TEST_PERIOD_START,
    depth: int = 2,
    learning_rate: float = 1.0,
    rounds: int = 100,
) -> DataFrame:
    """Train the control model on the training split, save it and score both splits.

    The model, its feature table, the scored views and their ROC-AUC are written to a new version
    under ``models/control``. ``resume`` reuses a feature table committed by an interrupted run.
    """
    output_dir = output_dir or new_work_dir(spark)
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    validate_input_schemas(feed_events=events, user_profiles=users)

    version_dir = get_next_version_dir(
        spark, f"{output_dir}/models/control", "manifest"
    )
    if not (
        resume and list_committed_dirs(spark, f"{version_dir}/control_post_features")
    ):
        build_tfidf_post_features(spark, input_dir, version_dir)
    posts = spark.read.parquet(f"{version_dir}/control_post_features")

    views = get_labelled_views(events, cutoff)
    examples = views.join(users, "user_id", "left").join(posts, "post_id", "left")
    train_views = views.filter(F.col("split") == "train")
    inputs = ModelInputs.fit(train_views, users, posts, CONTROL_FEATURES)
    estimator = GBTClassifier(maxDepth=depth, stepSize=learning_rate, maxIter=rounds)
    with boosting_on(train_views, users, posts, inputs, depth, CONTROL_SEED) as fit:
        gbt_model = fit(estimator.setSeed(CONTROL_SEED))
    model = LikeModel(
        inputs, gbt_model, BoostingParams(depth, learning_rate, rounds)._asdict()
    )

    scored = model.score(examples).select(*VIEW_COLUMNS, "split", "like_probability")
    scored.write.mode("overwrite").parquet(f"{version_dir}/scored_views")
    scored = spark.read.parquet(f"{version_dir}/scored_views")
    compute_exact_roc_auc(scored, ["split"]).write.mode("overwrite").json(
        f"{version_dir}/metrics"
    )
    for (metrics,) in spark.read.text(f"{version_dir}/metrics").collect():
        logger.info("Control model: %s", metrics)

    model.save(version_dir)
    return scored


def train_embedding_like_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    encoder_name: str = "vocabulary",
    encoders_dir: str | None = None,
    device: str = "cpu",
    depth: int = 2,
    learning_rate: float = 1.0,
    rounds: int = 200,
) -> DataFrame:
    """Train the test model on all labelled views of known users, save it and score those views.

    The model, its feature table, the scored views and their ROC-AUC are written to a new version
    under ``models/test``. There is no holdout set, so the ROC-AUC only measures in-sample fit.
    ``resume`` reuses a feature table committed by an interrupted run.
    """
    output_dir = output_dir or new_work_dir(spark)
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    validate_input_schemas(feed_events=events, user_profiles=users)

    version_dir = get_next_version_dir(spark, f"{output_dir}/models/test", "manifest")
    if not (resume and list_committed_dirs(spark, f"{version_dir}/test_post_features")):
        build_embedding_post_features(
            spark, input_dir, version_dir, encoder_name, encoders_dir, device
        )
    posts = spark.read.parquet(f"{version_dir}/test_post_features")

    views = get_labelled_views(events)
    examples = views.join(users, "user_id").join(posts, "post_id", "left")
    check_features(examples, TEST_FEATURES)
    known_user_views = views.join(users, "user_id", "left_semi")
    inputs = ModelInputs.fit(known_user_views, users, posts, TEST_FEATURES)
    estimator = GBTClassifier(maxDepth=depth, stepSize=learning_rate, maxIter=rounds)
    with boosting_on(known_user_views, users, posts, inputs, depth, TEST_SEED) as fit:
        gbt_model = fit(estimator.setSeed(TEST_SEED))
    model = LikeModel(
        inputs, gbt_model, BoostingParams(depth, learning_rate, rounds)._asdict()
    )

    scored = model.score(examples).select(*VIEW_COLUMNS, "like_probability")
    scored.write.mode("overwrite").parquet(f"{version_dir}/scored_views")
    scored = spark.read.parquet(f"{version_dir}/scored_views")
    compute_exact_roc_auc(scored, []).write.mode("overwrite").json(
        f"{version_dir}/metrics"
    )
    logger.info(
        "Test model: %s", spark.read.text(f"{version_dir}/metrics").first().value
    )

    model.save(version_dir)
    return scored


def fit_and_score_network(
    pipeline: Pipeline,
    views: DataFrame,
    users: DataFrame,
    posts: DataFrame,
    values: Mapping[str, Column],
    inputs: ModelInputs,
) -> tuple[PipelineModel, DataFrame]:
    """Fit a network on the training views and score all views, with each post encoded only once.

    ``values`` maps feature names to expressions over post columns, which are null for unknown posts.
    """
    work_tables = WorkTables(views.sparkSession)
    slots = inputs.slots()

    def encode(
        df: DataFrame, keys: list[str], features: Sequence[str]
    ) -> tuple[DataFrame, dict]:
        names = {
            i: f"slot_{i}" for i, (name, _) in enumerate(slots) if name in features
        }
        cols = [slots[i][1].cast("double").alias(name) for i, name in names.items()]
        return (
            work_tables.store(
                inputs.encoder.transform(df).select(*keys, *cols), keys[0]
            ),
            names,
        )

    viewed_posts = (
        views.select("post_id")
        .distinct()
        .join(posts, "post_id", "left")
        .withColumns(values)
    )
    viewers = views.select("user_id").distinct().join(users, "user_id", "left")
    check_features(
        views.join(viewers, "user_id").join(viewed_posts, "post_id"), inputs.features
    )
    viewed_posts, post_slots = encode(viewed_posts, ["post_id"], ["topic", *values])
    viewers, profile_slots = encode(viewers, ["user_id"], PROFILE_FEATURES)
    times, time_slots = encode(
        views.select(*TIME_FEATURES).distinct(), TIME_FEATURES, TIME_FEATURES
    )

    examples = views.join(viewers, "user_id").join(broadcast(times), TIME_FEATURES)
    parts = NetworkInputs(
        profile_slots | time_slots, "post_id", viewed_posts, post_slots
    )
    network = fit_network(
        pipeline, examples.filter(F.col("split") == "train"), parts, "target"
    )
    return network, score_with_network(network, examples, parts, "like_probability")


def train_neural_like_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    encoder_name: str = "vocabulary",
    encoders_dir: str | None = None,
    device: str = "cpu",
    hidden_layers: Sequence[int] = (8,),
    iterations: int = 25,
    cutoff: str = TEST_PERIOD_START,
) -> DataFrame:
    """Train a neural network on post topic, full embedding, user profile and time features.

    The encoder, scaler and weights are fitted on the training split only, and both splits are
    scored. Unknown posts get a zero embedding. The model, its feature table, the scored views and
    their ROC-AUC are written to a new version under ``models/neural``.
    """
    output_dir = output_dir or new_work_dir(spark)
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    validate_input_schemas(feed_events=events, user_profiles=users, posts=posts)

    version_dir = get_next_version_dir(spark, f"{output_dir}/models/neural", "manifest")
    encoder = get_encoder(spark, encoder_name, input_dir, encoders_dir, device)
    embedded_posts = embed_posts(spark, input_dir, encoder).join(
        posts.drop("text"), "post_id"
    )
    embedded_posts.write.mode("overwrite").parquet(
        f"{version_dir}/neural_post_features"
    )
    posts = spark.read.parquet(f"{version_dir}/neural_post_features")
    emb_dim = posts.agg(F.max(size("embedding"))).first()[0] or 0
    values = {
        f"emb_{i}": coalesce(get("embedding", i), lit(0.0)) for i in range(emb_dim)
    }

    views = get_labelled_views(events, cutoff)
    is_train = F.col("split") == "train"
    features = ["topic", *values, *VIEWER_FEATURES]
    inputs = ModelInputs.fit(views.filter(is_train), users, posts, features)
    layers = [len(inputs.slots()), *hidden_layers, 2]
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled")
    perceptron = MultilayerPerceptronClassifier(
        featuresCol="scaled", layers=layers, maxIter=iterations, seed=0
    )
    pipeline = Pipeline(stages=[scaler, perceptron])
    if views.count() > MAX_VECTOR_VIEWS and not views.filter(is_train).isEmpty():
        network, scored = fit_and_score_network(
            pipeline, views, users, posts, values, inputs
        )
    else:
        views = repartition_labelled_views(events, cutoff)
        examples = views.join(users, "user_id", "left").join(posts, "post_id", "left")
        assembled = (
            inputs.assemble(examples.withColumns(values))
            .select(*VIEW_COLUMNS, "split", "features")
            .checkpoint()
        )
        network = pipeline.fit(training_rows(assembled.filter(is_train)))
        probability = vector_to_array("probability")[1]
        scored = network.transform(assembled).withColumn(
            "like_probability", probability
        )

    scored = scored.select(*VIEW_COLUMNS, "split", "like_probability")
    scored.write.mode("overwrite").parquet(f"{version_dir}/scored_views")
    scored = spark.read.parquet(f"{version_dir}/scored_views")
    compute_exact_roc_auc(scored, ["split"]).write.mode("overwrite").json(
        f"{version_dir}/metrics"
    )
    for (metrics,) in spark.read.text(f"{version_dir}/metrics").collect():
        logger.info("Neural model: %s", metrics)

    params = {"encoder": encoder_name, "layers": layers, "iterations": iterations}
    LikeModel(inputs, network, params).save(version_dir)
    return scored


# Serving trained models


def rank_with_saved_model(
    model: LikeModel, posts: DataFrame, viewers: DataFrame, likes: DataFrame
) -> DataFrame:
    """Rank posts with a loaded tree model of any depth, encoding posts and viewers separately."""
    viewer_slots, post_slots = {}, {}
    for index, (feature, value) in enumerate(model.inputs.slots()):
        slot_group = viewer_slots if feature in VIEWER_FEATURES else post_slots
        slot_group[f"slot_{index}"] = value
    posts = model.inputs.encoder.transform(posts).withColumns(post_slots)
    viewers = model.inputs.encoder.transform(viewers).withColumns(viewer_slots)

    ensemble = TreeEnsemble(read_trees(posts.sparkSession, model), viewer_slots)
    return Ranker(ensemble, posts, viewers.columns).rank(viewers, likes)


def recommend_with_saved_models(
    spark: SparkSession, input_dir: str, output_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Serve each request with its arm's latest model in ``output_dir`` and write ``answers``.

    Each model ranks the posts in the feature table that it was trained on.
    """
    requests = spark.read.parquet(f"{input_dir}/feed_requests.parquet")
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    validate_input_schemas(
        feed_requests=requests, user_profiles=users, feed_events=events
    )
    viewers = with_viewer_features(requests, users)
    likes = events.filter(F.col("action") == "like")

    def recommend_for_arm(arm: str) -> DataFrame:
        model = LikeModel.load(spark, f"{output_dir}/models", arm)
        posts = spark.read.parquet(f"{model.loaded_from}/{arm}_post_features")
        arm_viewers = viewers.filter(
            assign_experiment_arm(F.col("user_id"), salt) == arm
        )
        return rank_with_saved_model(model, posts, arm_viewers, likes).withColumn(
            "arm", lit(arm)
        )

    recommendations = (
        recommend_for_arm("control")
        .unionByName(recommend_for_arm("test"))
        .select(
            "request_id", "position", "user_id", "arm", "post_id", "like_probability"
        )
    )
    recommendations.write.mode("overwrite").parquet(f"{output_dir}/answers")
    return spark.read.parquet(f"{output_dir}/answers")


def respond_with_saved_models(
    spark: SparkSession, input_dir: str, output_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Write ``responses`` as JSON using each arm's latest model in ``output_dir``.

    Each distinct request gets its arm, that model's hyperparameters, and its posts in rank order
    with text, topic and like probability. The test arm's feature table has no text column.
    """
    requests = spark.read.parquet(f"{input_dir}/feed_requests.parquet")
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    validate_input_schemas(
        feed_requests=requests, user_profiles=users, feed_events=events
    )
    assigned_requests = requests.withColumn(
        "arm", assign_experiment_arm(F.col("user_id"), salt)
    )
    likes = events.filter(F.col("action") == "like")

    def build_arm_responses(arm: str) -> DataFrame:
        model = LikeModel.load(spark, f"{output_dir}/models", arm)
        posts = spark.read.parquet(f"{model.loaded_from}/{arm}_post_features")
        text = F.col("text") if "text" in posts.columns else lit("").alias("text")
        arm_requests = assigned_requests.filter(F.col("arm") == arm)
        ranked = rank_with_saved_model(
            model, posts, with_viewer_features(arm_requests, users), likes
        )
        enriched = ranked.join(posts.select("post_id", text, "topic"), "post_id")
        return nest_responses(
            arm_requests, enriched, ["text", "topic", "like_probability"]
        ).select(
            "request_id",
            "user_id",
            "arm",
            lit(model.classifier.getMaxDepth()).alias("depth"),
            lit(model.classifier.getStepSize()).alias("learning_rate"),
            lit(model.classifier.getNumTrees).alias("rounds"),
            "recommendations",
        )

    responses = build_arm_responses("control").unionByName(build_arm_responses("test"))
    responses.write.mode("overwrite").json(f"{output_dir}/responses")
    return spark.read.schema(responses.schema).json(f"{output_dir}/responses")


# End-to-end pipelines


def check_recommender_inputs(spark: SparkSession, tables_dir: str) -> None:
    """Validate all input schemas up front to fail fast rather than after hours of training."""
    validate_input_schemas(
        feed_requests=spark.read.parquet(f"{tables_dir}/feed_requests.parquet"),
        feed_events=spark.read.parquet(f"{tables_dir}/feed_events.parquet"),
        user_profiles=spark.read.parquet(f"{tables_dir}/user_profiles.parquet"),
        posts=spark.read.parquet(f"{tables_dir}/posts.parquet"),
        word_lemmas=spark.read.parquet(f"{tables_dir}/word_lemmas.parquet"),
        stop_words=spark.read.parquet(f"{tables_dir}/stop_words.parquet"),
        encoder_vocab=spark.read.parquet(f"{tables_dir}/encoder_vocab.parquet"),
    )


def train_missing_arms(
    spark: SparkSession, trainers: Mapping[str, Callable], input_dir: str, run_dir: str
) -> None:
    """Run the trainer of every arm that has no committed model in ``run_dir`` yet.

    Boosting runs many short sequential jobs, so arms train concurrently to keep the cluster busy.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(train), spark, input_dir, run_dir
            )
            for arm, train in trainers.items()
            if get_latest_version_dir(spark, f"{run_dir}/models/{arm}", "manifest")
            is None
        ]
    for future in futures:
        future.result()


def retrain_and_recommend_ab(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    salt: str = DEFAULT_SALT,
    cutoff: str = TEST_PERIOD_START,
) -> DataFrame:
    """Build features from raw tables, train both models, and generate recommendations per arm.

    Each run has its own version under ``retrained``, committed once its ``answers`` are written.
    An interrupted run is resumed, reusing its committed feature tables and models.
    """
    run_dir = get_next_version_dir(
        spark, f"{output_dir or new_work_dir(spark)}/retrained", "answers"
    )
    check_recommender_inputs(spark, input_dir)
    trainers = {
        "control": partial(train_tfidf_like_model, resume=True, cutoff=cutoff),
        "test": partial(train_embedding_like_model, resume=True),
    }
    train_missing_arms(spark, trainers, input_dir, run_dir)
    return recommend_with_saved_models(spark, input_dir, run_dir, salt)


def release_tuned_recommender(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Sequence[tuple[int, float]] = DEPTHS_AND_RATES,
    rounds: int = TUNING_ROUNDS,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Tune the control model, train it with the best hyperparameters, and serve both arms.

    Each run has its own version under ``released``, with the ``tuning`` results, both models and
    their feature tables, and is committed once its ``responses`` are written. An interrupted run
    is resumed without repeating completed steps.
    """
    run_dir = get_next_version_dir(
        spark, f"{output_dir or new_work_dir(spark)}/released", "responses"
    )
    check_recommender_inputs(spark, input_dir)

    def tune_and_train(spark: SparkSession, input_dir: str, run_dir: str) -> None:
        version_dir = get_next_version_dir(
            spark, f"{run_dir}/models/control", "manifest"
        )
        if not list_committed_dirs(spark, f"{version_dir}/control_post_features"):
            build_tfidf_post_features(spark, input_dir, version_dir)
        if not list_committed_dirs(spark, f"{run_dir}/tuning"):
            posts = spark.read.parquet(f"{version_dir}/control_post_features")
            results = tune_boosting(spark, input_dir, posts, settings, rounds)
            results.write.mode("overwrite").parquet(f"{run_dir}/tuning")
        best_result = spark.read.parquet(f"{run_dir}/tuning").filter(F.col("is_best"))
        best_params = best_result.select(*BoostingParams._fields).first().asDict()
        train_tfidf_like_model(spark, input_dir, run_dir, resume=True, **best_params)

    trainers = {
        "control": tune_and_train,
        "test": partial(train_embedding_like_model, resume=True),
    }
    train_missing_arms(spark, trainers, input_dir, run_dir)
    return respond_with_saved_models(spark, input_dir, run_dir, salt)


# Control model analysis. These jobs build the post features unless ``posts`` provides the table
# written by ``build_tfidf_post_features``.


def decision_tree_baseline(
    spark: SparkSession,
    input_dir: str,
    posts: DataFrame | None = None,
    max_depth: int = 10,
    cutoff: str = TEST_PERIOD_START,
) -> DataFrame:
    """Fit one decision tree on the ten categorical features, score both splits and log ROC-AUC.

    On a 0/1 label a regression tree splits like a Gini tree, and its leaves hold the like rate.
    MLlib's classifier would merge leaves that predict the same class, which is nearly all of them.
    """
    views = repartition_labelled_views(
        spark.read.parquet(f"{input_dir}/feed_events.parquet"), cutoff
    )
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    if posts is None:
        posts = build_tfidf_post_features(spark, input_dir)

    examples = views.join(posts, "post_id", "left").join(users, "user_id", "left")
    is_train = F.col("split") == "train"
    inputs = ModelInputs.fit(views.filter(is_train), users, posts, CATEGORICAL_COLUMNS)
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth, predictionCol="like_probability", seed=0
    )
    check_features(examples, CATEGORICAL_COLUMNS)
    examples = examples.select(*VIEW_COLUMNS, "split", *CATEGORICAL_COLUMNS)
    examples = in_bounded_tasks(examples, views.count(), *VIEW_COLUMNS)
    assembled = (
        inputs.assemble(examples)
        .select(*VIEW_COLUMNS, "split", "features")
        .checkpoint()
    )
    tree = estimator.fit(training_rows(assembled.filter(is_train)))

    scored = tree.transform(assembled).select(
        *VIEW_COLUMNS, "split", "like_probability"
    )
    for metrics in compute_exact_roc_auc(scored, ["split"]).collect():
        logger.info("Decision tree: %s", metrics.asDict())
    return scored


def deep_decision_tree(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    posts: DataFrame | None = None,
    min_leaf: int = 1,
    cutoff: str = TEST_PERIOD_START,
) -> DataFrame:
    """Fit the baseline tree without a depth limit, write its nodes and score both splits.

    Uses the same features as ``decision_tree_baseline``. With a minimum leaf size of one the tree
    overfits the training split, so the gap between the logged train and test ROC-AUC indicates the
    amount of label noise. ``decision_tree_nodes`` holds each node's feature name and ``slot``.
    """
    nodes_dir = f"{output_dir or new_work_dir(spark)}/decision_tree_nodes"
    views = get_labelled_views(
        spark.read.parquet(f"{input_dir}/feed_events.parquet"), cutoff
    )
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    if posts is None:
        posts = build_tfidf_post_features(spark, input_dir)

    examples = views.join(posts, "post_id", "left").join(users, "user_id", "left")
    check_features(examples, CATEGORICAL_COLUMNS)
    is_train = F.col("split") == "train"
    inputs = ModelInputs.fit(views.filter(is_train), users, posts, CATEGORICAL_COLUMNS)
    features, values = zip(*inputs.slots())
    # Slots have low cardinality, so as separate columns they take only 1-2 bytes per value on disk.
    work_tables = WorkTables(spark)
    slots = {f"slot_{i}": value for i, value in enumerate(values)}
    encoded = inputs.encoder.transform(examples).withColumns(slots)
    encoded = work_tables.store(
        encoded.select(*VIEW_COLUMNS, "split", *slots), "encoded"
    )
    encoded = encoded.select(*VIEW_COLUMNS, "split", array(*slots).alias("vector"))
    tree = fit_deep_tree(encoded.filter(is_train), "vector", "target", min_leaf)
    nodes = tree.nodes.withColumnRenamed("feature", "slot").drop("subtree")
    nodes = nodes.withColumn("feature", get(lit(list(features)), "slot"))
    nodes.write.mode("overwrite").parquet(nodes_dir)

    scored = predict_with_deep_tree(encoded, tree, "vector", "like_probability").drop(
        "vector"
    )
    scored = work_tables.store(scored, "scored")
    for metrics in compute_exact_roc_auc(scored, ["split"]).collect():
        logger.info("Deep decision tree: %s", metrics.asDict())
    return scored


def feature_importance(
    spark: SparkSession,
    input_dir: str,
    posts: DataFrame | None = None,
    cutoff: str = TEST_PERIOD_START,
    depth: int = 2,
    learning_rate: float = 1.0,
    rounds: int = 100,
) -> DataFrame:
    """Fit the control model and rank its features by their share of the total split gain."""
    views = get_labelled_views(
        spark.read.parquet(f"{input_dir}/feed_events.parquet"), cutoff
    )
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    if posts is None:
        posts = build_tfidf_post_features(spark, input_dir)

    train_views = views.filter(F.col("split") == "train")
    inputs = ModelInputs.fit(train_views, users, posts, CONTROL_FEATURES)
    estimator = GBTClassifier(maxDepth=depth, stepSize=learning_rate, maxIter=rounds)
    with boosting_on(train_views, users, posts, inputs, depth, CONTROL_SEED) as fit:
        gbt_model = fit(estimator.setSeed(CONTROL_SEED))

    importance = Counter()
    for (feature, _), share in zip(
        inputs.slots(), gbt_model.featureImportances.toArray(), strict=True
    ):
        importance[feature] += float(share)
    ranking = sorted(importance, key=lambda feature: (-importance[feature], feature))
    return spark.createDataFrame(
        [
            (feature, importance[feature], position)
            for position, feature in enumerate(ranking, 1)
        ],
        "feature string, importance double, position int",
    )


def tune_boosting(
    spark: SparkSession,
    input_dir: str,
    posts: DataFrame | None = None,
    settings: Sequence[tuple[int, float]] = DEPTHS_AND_RATES,
    rounds: int = TUNING_ROUNDS,
    validation_start: str = VALIDATION_START,
    cutoff: str = TEST_PERIOD_START,
) -> DataFrame:
    """Grid search the control model's (depth, learning rate) pairs by validation ROC-AUC.

    Models are fitted on the views before ``validation_start`` and validated on the rest of the
    training split, since random folds would leak future data. The test split is not used.
    """
    views = get_labelled_views(
        spark.read.parquet(f"{input_dir}/feed_events.parquet"), cutoff
    )
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    if posts is None:
        posts = build_tfidf_post_features(spark, input_dir)

    train_views = views.filter(F.col("split") == "train")
    is_fit = F.col("ts") < lit(validation_start).cast("timestamp_ntz")
    fit_views = train_views.filter(is_fit)
    validation_views = train_views.filter(~is_fit)
    inputs = ModelInputs.fit(fit_views, users, posts, CONTROL_FEATURES)
    examples = train_views.join(users, "user_id", "left").join(posts, "post_id", "left")
    validation = validation_views.join(users, "user_id", "left").join(
        posts, "post_id", "left"
    )
    row_counts = examples.filter(is_fit).count(), validation.count()

    def compute_validation_auc(depth: int, rate: float) -> float | None:
        estimator = GBTClassifier(
            maxDepth=depth, stepSize=rate, maxIter=rounds, seed=CONTROL_SEED
        )
        model = LikeModel(
            inputs, fit(estimator), BoostingParams(depth, rate, rounds)._asdict()
        )
        return compute_exact_roc_auc(model.score(validation), []).first().roc_auc

    settings = sorted({(depth, float(rate)) for depth, rate in settings})
    max_depth = max(depth for depth, _ in settings)
    with (
        boosting_on(fit_views, users, posts, inputs, max_depth, CONTROL_SEED) as fit,
        ThreadPoolExecutor(max_workers=4) as pool,
    ):
        futures = {
            params: pool.submit(
                inheritable_thread_target(spark)(compute_validation_auc), *params
            )
            for params in settings
        }
    aucs = {params: future.result() for params, future in futures.items()}
    best = max(settings, key=lambda params: aucs[params] or 0.0)
    return spark.createDataFrame(
        [
            (*params, rounds, *row_counts, aucs[params], params == best)
            for params in settings
        ],
        "depth int, learning_rate double, rounds int, fit_rows long, validation_rows long, "
        "validation_auc double, is_best boolean",
    )


def model_roundtrip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    version_name: str = "profile_and_topic",
    rounds: int = 20,
    cutoff: str = TEST_PERIOD_START,
) -> DataFrame:
    """Fit, save and reload a model, then score the test split with the fitted and loaded copies."""
    models_dir = f"{output_dir or new_work_dir(spark)}/models"
    views = get_labelled_views(
        spark.read.parquet(f"{input_dir}/feed_events.parquet"), cutoff
    )
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    features = ["topic", *VIEWER_FEATURES]

    examples = views.join(posts, "post_id", "left").join(users, "user_id", "left")
    check_features(examples, features)
    is_train = F.col("split") == "train"
    inputs = ModelInputs.fit(views.filter(is_train), users, posts, features)
    estimator = GBTClassifier(
        maxDepth=2, stepSize=1.0, maxIter=rounds, seed=CONTROL_SEED
    )
    with boosting_on(
        views.filter(is_train), users, posts, inputs, 2, CONTROL_SEED
    ) as fit:
        gbt_model = fit(estimator)
    fitted_model = LikeModel(
        inputs, gbt_model, BoostingParams(2, 1.0, rounds)._asdict()
    )

    fitted_model.save(
        get_next_version_dir(spark, f"{models_dir}/{version_name}", "manifest")
    )
    loaded_model = LikeModel.load(spark, models_dir, version_name)
    return (
        examples.filter(~is_train)
        .transform(fitted_model.score, "fitted_probability")
        .transform(loaded_model.score, "loaded_probability")
        .select(*VIEW_COLUMNS, "fitted_probability", "loaded_probability")
    )
