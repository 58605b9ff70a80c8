"""Offline evaluation metrics for the deployed like models, ranked lists and feed reach.

``cutoff`` is the timestamp at which the training period ends and the test period begins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    desc_nulls_last,
    exp,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    hour,
    inline,
    lit,
    log,
    month,
    rint,
    row_number,
    sequence,
    size,
    struct,
    to_date,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tallyvane.operators.running import with_running_sum
from tallyvane.operators.trees import (
    TIME_FEATURES,
    Condition,
    TreeEnsemble,
    evaluate_conditions,
)
from tallyvane.plans.embeddings import posts_with_embeddings
from tallyvane.plans.feed import TEST_PERIOD_START
from tallyvane.plans.serving import Ranker
from tallyvane.plans.tfidf import posts_with_tfidf
from tallyvane.plans.training_data import VIEW_COLUMNS
from tallyvane.sources.schemas import validate_input_schemas
from tallyvane.sources.storage import WorkTables, ensure_checkpoint_dir

ARMS = ["control", "test"]
THRESHOLDS = (0.1, 0.2, 0.3, 0.5)
TOP_K = 5

# The hit rate at 5 that the control model must exceed and that the test model must reach.
CONTROL_HIT_RATE = 0.52
TEST_HIT_RATE = 0.57

# The daily ROC-AUC treats scores in the same log-odds bin as ties.
LOG_ODDS_BIN_WIDTH = 1 / 1024

# Broadcast the user scoring table if its estimated hash table size is within this limit.
MAX_BROADCAST_USER_BYTES = 128 * 2**20
USER_ROW_BYTES, PLACE_BYTES = 112, 4


# Scoring logged views


def posts_with_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every post with the TF-IDF and embedding features used by the deployed models."""
    return posts_with_tfidf(spark, input_dir).join(
        posts_with_embeddings(spark, input_dir).drop("topic"), "post_id"
    )


def score_views(
    spark: SparkSession, input_dir: str, trees_path: str | None = None
) -> DataFrame:
    """Score every view with both deployed models, or with those saved at ``trees_path``."""
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    trees = spark.read.parquet(trees_path or f"{input_dir}/ranker_trees.parquet")
    validate_input_schemas(feed_events=events, ranker_trees=trees)
    return score_with_trees(events, users, posts_with_features(spark, input_dir), trees)


def score_with_trees(
    events: DataFrame, users: DataFrame, posts: DataFrame, trees: DataFrame
) -> DataFrame:
    """Predict each view's like probability per arm. Unknown users and posts have missing features.

    Each model rule depends on at most two of the time, user and post dimensions. Matched
    conditions and interaction effects are precomputed once per dimension, in separate tables, so
    scoring a view takes only a few lookups and additions inside the JVM. Effect arrays are joined
    after the last shuffle, so they are never shuffled with the views.
    """
    spark = events.sparkSession
    models = {arm: TreeEnsemble.deployed(trees, arm) for arm in ARMS}
    for model in models.values():
        model.check_features([*posts.columns, *users.columns, "hour", "month"])

    def get_matched_indices(conditions: list[Condition], offset: int) -> Column:
        """Return the effect array indices of the conditions that are true."""
        indices = transform(
            evaluate_conditions(conditions), lambda is_met, i: when(is_met, offset + i)
        )
        return F.filter(indices, lambda index: index > offset)

    def sum_effects(effects: Column, indices: Column) -> Column:
        return aggregate(indices, effects[0], lambda acc, index: acc + effects[index])

    time_columns = []
    user_columns = []
    post_columns = []
    probabilities = []
    for arm, model in models.items():
        time_conditions = [
            c for c in model.viewer_conditions if c.feature in TIME_FEATURES
        ]
        user_conditions = [
            c for c in model.viewer_conditions if c.feature not in TIME_FEATURES
        ]
        time_effects, _ = model.effects(time_conditions, user_conditions)
        user_effects, default_user_effects = model.effects(user_conditions, [])
        post_effects, default_post_effects = model.effects(
            model.post_conditions, user_conditions + time_conditions
        )
        time_columns += [
            time_effects.alias(f"{arm}_time"),
            get_matched_indices(time_conditions, len(user_conditions)).alias(
                f"{arm}_when"
            ),
        ]
        user_columns += [
            user_effects[0].alias(f"{arm}_user"),
            get_matched_indices(user_conditions, 0).alias(f"{arm}_who"),
        ]
        post_columns.append(post_effects.alias(f"{arm}_post"))

        default_user_indices = [
            i for i, c in enumerate(user_conditions, 1) if c.value == "nan"
        ]
        user_indices = coalesce(
            f"{arm}_who", lit(default_user_indices).cast("array<int>")
        )
        margin = (
            coalesce(f"{arm}_user", lit(default_user_effects[0]))
            + float(model.rules[frozenset()])
            + sum_effects(col(f"{arm}_time"), user_indices)
            + sum_effects(
                coalesce(f"{arm}_post", lit(default_post_effects)),
                concat(user_indices, f"{arm}_when"),
            )
        )
        probabilities.append((1 / (1 + exp(-margin))).alias(f"{arm}_probability"))

    # Materialize users and posts for size statistics. If they are small, the feed is not shuffled.
    work_tables = WorkTables(spark)
    users = work_tables.store(users.select("user_id", *user_columns), "users")
    posts = work_tables.store(posts.select("post_id", *post_columns), "posts")
    time_lookup = (
        spark.range(24, numPartitions=1)
        .select(col("id").cast("int").alias("hour"))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .select(*TIME_FEATURES, *time_columns)
        .checkpoint()
    )
    views = events.filter(col("action") == "view").select(*VIEW_COLUMNS)
    row_bytes = USER_ROW_BYTES + PLACE_BYTES * sum(size(f"{arm}_who") for arm in ARMS)
    if users.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_USER_BYTES:
        views = views.join(posts, "post_id", "left").join(
            broadcast(users), "user_id", "left"
        )
    else:
        views = views.join(users, "user_id", "left").join(posts, "post_id", "left")
    return (
        views.withColumns({"hour": hour("ts"), "month": month("ts")})
        .join(broadcast(time_lookup), TIME_FEATURES)
        .select(*VIEW_COLUMNS, *probabilities)
    )


def unpivot_scores_by_arm(
    scored_views: DataFrame, cutoff: str = TEST_PERIOD_START
) -> DataFrame:
    """Return one row per labelled view and ``arm``, with its ``split`` and ``like_probability``."""
    is_train = col("ts") < lit(cutoff).cast("timestamp_ntz")
    return (
        scored_views.filter(col("target").isin(0, 1))
        .withColumn("split", when(is_train, "train").otherwise("test"))
        .withColumnsRenamed({f"{arm}_probability": arm for arm in ARMS})
        .unpivot([*VIEW_COLUMNS, "split"], ARMS, "arm", "like_probability")
    )


# ROC-AUC


def compute_auc_from_counts(levels: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ROC-AUC from each score's ``positives``, ``negatives`` and ``negatives_so_far``.

    A positive-negative pair counts as 1 if the positive scores higher and as 0.5 on a tie.
    """
    concordant_pairs = col("positives") * (
        col("negatives_so_far") - col("negatives") / 2
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return levels.groupBy(*group_by).agg(
        F.sum("positives").alias("positive_count"),
        F.sum("negatives").alias("negative_count"),
        try_divide(F.sum(concordant_pairs), total_pairs).alias("roc_auc"),
    )


def compute_exact_roc_auc(scores: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute exact ROC-AUC of ``like_probability`` vs. a 0/1 ``target``; null if single-class."""
    score_counts = scores.groupBy(*group_by, "like_probability").agg(
        count_if(col("target") == 1).alias("positives"),
        count_if(col("target") == 0).alias("negatives"),
    )
    cumulative_counts = with_running_sum(
        score_counts,
        "negatives_so_far",
        col("negatives"),
        ["like_probability"],
        group_by,
    )
    return compute_auc_from_counts(cumulative_counts, group_by)


def roc_auc_by_split(
    spark: SparkSession, input_dir: str, cutoff: str = TEST_PERIOD_START
) -> DataFrame:
    """Compute the exact ROC-AUC of both deployed models on the train and test splits."""
    scores = unpivot_scores_by_arm(score_views(spark, input_dir), cutoff)
    return compute_exact_roc_auc(scores, ["arm", "split"])


def approx_daily_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate both models' ROC-AUC for each day from a histogram of their scores.

    Bins have equal width in log-odds, which preserves resolution where small probabilities cluster.
    The number of bins per day is bounded regardless of view count, and only the bins are sorted.
    """
    probability = col("like_probability")
    epsilon = 1e-300
    log_odds = log(probability + epsilon) - log(1 - probability + epsilon)
    cumulative_window = Window.partitionBy("arm", "day").orderBy("bin")
    histogram = (
        unpivot_scores_by_arm(score_views(spark, input_dir))
        .groupBy(
            "arm",
            to_date("ts").alias("day"),
            rint(log_odds / LOG_ODDS_BIN_WIDTH).alias("bin"),
        )
        .agg(
            count_if(col("target") == 1).alias("positives"),
            count_if(col("target") == 0).alias("negatives"),
        )
        .withColumn("negatives_so_far", F.sum("negatives").over(cumulative_window))
    )
    return compute_auc_from_counts(histogram, ["arm", "day"]).withColumnRenamed(
        "roc_auc", "auc_estimate"
    )


def classification_report(
    spark: SparkSession,
    input_dir: str,
    thresholds: Sequence[float] = THRESHOLDS,
    cutoff: str = TEST_PERIOD_START,
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for both models on the test period."""
    exploded_thresholds = explode(lit(list(thresholds)))
    predicted = col("like_probability") >= col("threshold")
    actual = col("target") == 1
    counts = (
        unpivot_scores_by_arm(score_views(spark, input_dir))
        .filter(col("ts") >= lit(cutoff).cast("timestamp_ntz"))
        .withColumn("threshold", exploded_thresholds)
        .groupBy("arm", "threshold")
        .agg(
            count_if(predicted & actual).alias("tp"),
            count_if(predicted & ~actual).alias("fp"),
            count_if(~predicted & actual).alias("fn"),
            count_if(~predicted & ~actual).alias("tn"),
        )
    )
    arm_threshold_grid = (
        spark.range(1)
        .select(explode(lit(ARMS)).alias("arm"))
        .withColumn("threshold", exploded_thresholds)
    )
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return (
        arm_threshold_grid.join(counts, ["arm", "threshold"], "left")
        .fillna(0)
        .withColumns(
            {
                "precision": try_divide(tp, tp + fp),
                "recall": try_divide(tp, tp + fn),
                "f1": try_divide(2 * tp, 2 * tp + fp + fn),
            }
        )
    )


# Hit rates


def recommend_popular_posts(
    posts: DataFrame, train_likes: DataFrame, users: DataFrame, length: int
) -> DataFrame:
    """Return, for each user, the most liked posts that they have not already liked.

    Recommendations are the first gaps in a user's liked popularity ranks. A gap starts at rank 1
    or just after a liked rank, so only ``length`` ranks from each start are candidates. The cost
    scales with the number of likes and avoids a cross join of users and posts.
    """
    post_like_counts = posts.select("post_id").join(
        train_likes.groupBy("post_id").count(), "post_id", "left"
    )
    popularity = (
        with_running_sum(
            post_like_counts, "rank", lit(1), [desc_nulls_last("count"), "post_id"]
        )
        .select("post_id", "rank")
        .checkpoint()
    )
    # The list of a user with n likes ends by rank n + length, so likes beyond it can be pruned.
    # The checkpoints keep downstream steps from inheriting the partitioning by user.
    user_like_counts = users.join(
        train_likes.groupBy("user_id").count(), "user_id"
    ).checkpoint()
    liked_ranks = (
        train_likes.join(popularity, "post_id")
        .join(user_like_counts, "user_id")
        .filter(col("rank") <= col("count") + length)
        .select("user_id", "rank")
        .checkpoint()
    )
    position = row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    return (
        liked_ranks.unionByName(users.select("user_id", lit(0).alias("rank")))
        .withColumn("step", explode(sequence(lit(0), lit(length))))
        .groupBy("user_id", (col("rank") + col("step")).alias("rank"))
        .agg(F.min("step").alias("step"))
        .filter(col("step") > 0)
        .withColumn("position", position)
        .filter(col("position") <= length)
        .join(popularity, "rank")
        .select("user_id", "position", "post_id")
    )


def hit_rate_at_k(
    spark: SparkSession,
    input_dir: str,
    ranked_lists: DataFrame | None = None,
    max_k: int = TOP_K,
    cutoff: str = TEST_PERIOD_START,
) -> DataFrame:
    """Among users with a test-period like, compute the share who liked one of their top k posts.

    ``ranked_lists`` is any table of ``user_id``, ``position`` and ``post_id``. It defaults to the
    baseline that models must beat: the posts liked by the most users in the training period.
    """
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    ensure_checkpoint_dir(spark)
    is_train = col("ts") < lit(cutoff).cast("timestamp_ntz")
    likes = events.filter(col("action") == "like")
    test_likes = likes.filter(~is_train).select("user_id", "post_id").distinct()

    if ranked_lists is None:
        posts = spark.read.parquet(f"{input_dir}/posts.parquet")
        train_likes = likes.filter(is_train).select("user_id", "post_id").distinct()
        users = test_likes.select("user_id").distinct()
        ranked_lists = recommend_popular_posts(posts, train_likes, users, max_k)

    first_hits = (
        test_likes.join(ranked_lists, ["user_id", "post_id"], "left")
        .groupBy("user_id")
        .agg(F.min("position").alias("first_hit"))
    )
    counts_at_k = [
        struct(
            lit(k).alias("k"),
            count("*").alias("user_count"),
            count_if(col("first_hit") <= k).alias("hit_count"),
        )
        for k in range(1, max_k + 1)
    ]
    return (
        first_hits.agg(array(*counts_at_k).alias("lines"))
        .select(inline("lines"))
        .withColumn("hit_rate", try_divide("hit_count", "user_count"))
    )


def deployed_hit_rate_at_k(
    spark: SparkSession,
    input_dir: str,
    max_k: int = TOP_K,
    cutoff: str = TEST_PERIOD_START,
) -> DataFrame:
    """Compute both deployed models' hit rates over the full catalogue, comparable to the baseline.

    Each user with a like in the test period gets one request, at ``cutoff``. Only earlier likes are
    excluded from the lists; excluding all, as live serving does, would make every hit impossible.
    """
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    trees = spark.read.parquet(f"{input_dir}/ranker_trees.parquet")
    validate_input_schemas(feed_events=events, ranker_trees=trees)
    ensure_checkpoint_dir(spark)

    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    train_likes = events.filter((col("action") == "like") & (col("ts") < cutoff_ts))
    test_likes = events.filter((col("action") == "like") & (col("ts") >= cutoff_ts))
    eval_users = users.join(
        test_likes.select("user_id").distinct(), "user_id"
    ).checkpoint()
    requests = eval_users.withColumns(
        {
            "request_id": col("user_id"),
            "hour": hour(cutoff_ts),
            "month": month(cutoff_ts),
            "k": lit(max_k),
        }
    )

    def compute_hit_rates(arm: str, posts: DataFrame) -> DataFrame:
        ranker = Ranker(TreeEnsemble.deployed(trees, arm), posts, users.columns)
        ranked_lists = ranker.rank(requests, train_likes)
        rates = hit_rate_at_k(spark, input_dir, ranked_lists, max_k, cutoff)
        return rates.select(lit(arm).alias("arm"), "*")

    control_rates = compute_hit_rates("control", posts_with_tfidf(spark, input_dir))
    return control_rates.unionByName(
        compute_hit_rates("test", posts_with_embeddings(spark, input_dir))
    )


def model_acceptance_gate(
    spark: SparkSession, input_dir: str, cutoff: str = TEST_PERIOD_START
) -> DataFrame:
    """Check each model's hit rate at 5, among the posts that users viewed in the test period.

    A model that misses its threshold is reported in ``passed`` and does not fail the job.
    """
    ensure_checkpoint_dir(spark)
    viewed_posts = (
        unpivot_scores_by_arm(score_views(spark, input_dir))
        .filter(col("ts") >= lit(cutoff).cast("timestamp_ntz"))
        .groupBy("arm", "user_id", "post_id")
        .agg(
            F.max("like_probability").alias("like_probability"),
            F.max("target").alias("target"),
        )
        .checkpoint()
    )
    # Spark applies the per-user top-5 limit within each task before shuffling for this window.
    position = row_number().over(
        Window.partitionBy("arm", "user_id").orderBy(
            desc("like_probability"), "post_id"
        )
    )
    top_k_posts = viewed_posts.withColumn("position", position).filter(
        col("position") <= TOP_K
    )
    user_counts, hit_counts = (
        df.filter(col("target") == 1)
        .groupBy("arm")
        .agg(count_distinct("user_id").alias(name))
        for df, name in ((viewed_posts, "user_count"), (top_k_posts, "hit_count"))
    )

    hit_rate = try_divide("hit_count", "user_count")
    passed = when(col("arm") == "control", hit_rate > CONTROL_HIT_RATE).otherwise(
        hit_rate >= TEST_HIT_RATE
    )
    return (
        spark.range(1)
        .select(explode(lit(ARMS)).alias("arm"))
        .join(user_counts, "arm", "left")
        .join(hit_counts, "arm", "left")
        .fillna(0)
        .withColumns({"hit_rate": hit_rate, "passed": coalesce(passed, lit(False))})
    )


# Reach


def approx_topic_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many distinct users viewed each topic per day, per month and overall.

    The feed is read once into a HyperLogLog sketch per topic and day, with a standard error under
    1%. Monthly and overall estimates come from unions of the daily sketches.
    """
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    periods = array(
        col("day").cast("string"), date_format("day", "yyyy-MM"), lit("all")
    )
    # A self-union makes the sketch independent of insertion order, so estimates are deterministic.
    viewer_sketch = hll_union(hll_union_agg("viewers"), hll_union_agg("viewers"))
    return (
        events.filter(col("action") == "view")
        .join(posts, "post_id", "left")
        .groupBy("topic", to_date("ts").alias("day"))
        .agg(count("*").alias("views"), hll_sketch_agg("user_id", 14).alias("viewers"))
        .withColumn("period", explode(periods))
        .groupBy("topic", "period")
        .agg(
            F.sum("views").alias("view_count"),
            hll_sketch_estimate(viewer_sketch).alias("viewer_estimate"),
        )
    )
