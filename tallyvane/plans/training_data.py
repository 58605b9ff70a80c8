"""Training data and categorical feature encoding for the like models.

A labelled view is an event with action 'view' and target 0 or 1. Views before ``cutoff`` form the
training split and the rest the test split; a random split would leak future data. Views of unknown
users or posts are kept with null features. Encoders are fitted on the training split only.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    hour,
    lit,
    monotonically_increasing_id,
    month,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyvane.functions.columns import to_epoch_hours, to_epoch_microseconds
from tallyvane.operators.running import with_running_sum
from tallyvane.operators.spread import task_count
from tallyvane.operators.trees import (
    CATEGORY_FEATURES,
    PROFILE_FEATURES,
    VIEWER_FEATURES,
)
from tallyvane.plans.feed import TEST_PERIOD_START
from tallyvane.plans.tfidf import TFIDF_STATISTICS, posts_with_tfidf
from tallyvane.sources.schemas import validate_input_schemas
from tallyvane.sources.storage import WorkTables, ensure_checkpoint_dir, new_work_dir

logger = logging.getLogger(__name__)

# Column roles in the training set.
ID_COLUMNS = ["ts", "user_id", "post_id"]
LABEL_COLUMN = "target"
FEATURE_COLUMNS = ["topic", *TFIDF_STATISTICS, *VIEWER_FEATURES]
VIEW_COLUMNS = [*ID_COLUMNS, LABEL_COLUMN]

# Features with fewer distinct values than this are one-hot encoded; the rest are target encoded.
ONE_HOT_CARDINALITY_THRESHOLD = 5
# Up to this many levels are inlined in the query plan. Beyond that, they are looked up by a join.
MAX_ONE_HOT_LEVELS = 1_000

# Sigmoid smoothing for target encoding: the view count at which a category's like rate and the
# prior get equal weight, and the approximate width of the transition, in views.
SMOOTHING_MIDPOINT_VIEWS = 20
SMOOTHING_VIEWS = 10

# A feature's like rates are broadcast up to this size; larger tables use a shuffle join.
MAX_BROADCAST_BYTES = 16 * 2**20
# Approximate size of one rate row in a join hash table, excluding its string value.
RATE_ROW_BYTES = 64

# A history, or one hour of it, with more events than this is split into shorter periods.
EVENTS_PER_PERIOD = 1_000_000
MICROSECONDS_PER_HOUR = 3_600_000_000

TRAINING_VIEW_CAP = 9_000_000
SAMPLING_BUCKETS = 2**16


def get_labelled_views(events: DataFrame, cutoff: str = TEST_PERIOD_START) -> DataFrame:
    """Return the views with a valid label, adding ``split``, ``hour`` and ``month``."""
    is_train = col("ts") < lit(cutoff).cast("timestamp_ntz")
    return events.filter((col("action") == "view") & col("target").isin(0, 1)).select(
        *VIEW_COLUMNS,
        when(is_train, "train").otherwise("test").alias("split"),
        hour("ts").alias("hour"),
        month("ts").alias("month"),
    )


# Categorical encoding


def count_categories(
    views: DataFrame, users: DataFrame, posts: DataFrame | None, features: Sequence[str]
) -> DataFrame:
    """Count views and positives per ``split``, ``feature`` and ``value`` (a nullable string).

    Views are pre-aggregated by user, post or hour, so the raw feed is never joined and a hot user
    or post cannot skew the join to its dimension table.
    """
    counts = []
    for keys, dim_df in (
        (["user_id"], users),
        (["post_id"], posts),
        (["hour", "month"], None),
    ):
        totals = views.groupBy("split", *keys).agg(
            count("*").alias("views"), F.sum("target").alias("positives")
        )
        if dim_df is not None:
            totals = totals.join(dim_df, keys, "left")
        feature_cols = [
            col(name).cast("string") for name in features if name in totals.columns
        ]
        if feature_cols:
            wide_df = totals.select("split", "views", "positives", *feature_cols)
            counts.append(
                wide_df.unpivot(
                    ["split", "views", "positives"], None, "feature", "value"
                )
            )
    return (
        reduce(DataFrame.unionByName, counts)
        .groupBy("split", "feature", "value")
        .agg(
            F.sum("views").alias("view_count"),
            F.sum("positives").alias("positive_count"),
        )
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Encodes categories as one-hot arrays (``<feature>_hot``) or like rates (``<feature>_encoded``).

    Like rates are kept in a DataFrame because features such as city have unbounded cardinality.
    """

    levels: dict[str, list[str]]
    rates: DataFrame
    rate_bytes: dict[str, int]
    prior: float | None

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        features: Sequence[str],
        one_hot_below: int = ONE_HOT_CARDINALITY_THRESHOLD,
    ) -> "CategoryEncoder":
        """Fit the encoder on the ``count_categories`` output for the training views.

        Use one-hot encoding below ``one_hot_below`` distinct values, and target encoding otherwise.
        """
        ensure_checkpoint_dir(counts.sparkSession)
        counts = (
            counts.groupBy("feature", "value")
            .agg(
                F.sum("view_count").alias("views"),
                F.sum("positive_count").alias("positives"),
            )
            .checkpoint()
        )
        feature_stats = counts.groupBy("feature").agg(
            count("value").alias("values"),
            F.sum(zeroifnull(octet_length("value")) + RATE_ROW_BYTES).alias("bytes"),
            (F.sum("positives") / F.sum("views")).alias("prior"),
        )
        cardinality = dict.fromkeys(features, 0)
        sizes = dict.fromkeys(features, 0)
        prior = None
        for row in feature_stats.collect():
            cardinality[row.feature], sizes[row.feature], prior = (
                row.values,
                row.bytes,
                row.prior,
            )

        one_hot = [name for name in features if cardinality[name] < one_hot_below]
        is_one_hot = col("feature").isin(*one_hot)
        level_rows = counts.filter(is_one_hot).fillna({"value": "nan"}).collect()
        levels = {
            name: sorted({row.value for row in level_rows if row.feature == name})
            for name in one_hot
        }

        weight = 1 / (
            1 + exp(-(col("views") - SMOOTHING_MIDPOINT_VIEWS) / SMOOTHING_VIEWS)
        )
        rate = weight * (col("positives") / col("views")) + (1 - weight) * lit(prior)
        rates = counts.filter(~is_one_hot).select(
            "feature", "value", rate.alias("rate")
        )
        rate_bytes = {name: sizes[name] for name in features if name not in one_hot}
        return cls(levels, rates, rate_bytes, prior)

    @classmethod
    def from_rates(
        cls, rates: DataFrame, features: Sequence[str], prior: float
    ) -> "CategoryEncoder":
        """Build a target encoder from a ``rate`` per ``feature`` and ``value``, and a ``prior``."""
        size_bytes = F.sum(zeroifnull(octet_length("value")) + RATE_ROW_BYTES)
        sizes = dict(rates.groupBy("feature").agg(size_bytes).collect())
        return cls({}, rates, {name: sizes.get(name, 0) for name in features}, prior)

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode the features present in ``df``.

        Values unseen in training get an all-zero one-hot array or the prior (overall like rate).
        """
        input_cols = set(df.columns)
        for name, levels in self.levels.items():
            if name in input_cols:
                category = coalesce(col(name).cast("string"), lit("nan"))
                indicators = array(*[category == level for level in levels]).cast(
                    "array<int>"
                )
                df = df.withColumn(f"{name}_hot", indicators)

        for name, size_bytes in self.rate_bytes.items():
            if name in input_cols:
                rates = self.rates.filter(col("feature") == name).select(
                    col("value").alias("_value"), col("rate").alias("_rate")
                )
                if size_bytes <= MAX_BROADCAST_BYTES:
                    rates = broadcast(rates)
                join_condition = col(name).cast("string").eqNullSafe(col("_value"))
                encoded = coalesce("_rate", lit(self.prior)).alias(f"{name}_encoded")
                df = df.join(rates, join_condition, "left").select(*df.columns, encoded)
        return df


# Jobs


def training_set(
    spark: SparkSession, input_dir: str, cutoff: str = TEST_PERIOD_START
) -> DataFrame:
    """Return the labelled views with their post, user and time features. Nulls are not imputed.

    ``ID_COLUMNS``, ``LABEL_COLUMN`` and ``FEATURE_COLUMNS`` define the column roles. The row
    count and time range of each split are logged.
    """
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    validate_input_schemas(feed_events=events, user_profiles=users)

    views = get_labelled_views(events, cutoff)
    for stats in (
        views.groupBy("split").agg(count("*"), F.min("ts"), F.max("ts")).collect()
    ):
        logger.info("The %s split has %d views from %s to %s", *stats)

    # Materialise the features so Spark knows their size and, if they are small, broadcasts them
    # instead of shuffling the feed.
    features_dir = f"{new_work_dir(spark)}/post_features"
    posts_with_tfidf(spark, input_dir).drop("text").write.parquet(features_dir)
    return (
        views.join(spark.read.parquet(features_dir), "post_id", "left")
        .join(users, "user_id", "left")
        .select(*ID_COLUMNS, LABEL_COLUMN, "split", *FEATURE_COLUMNS)
    )


def with_periods(events: DataFrame) -> DataFrame:
    """Add event time (``microsecond``) and time bucket start (``period``) in epoch microseconds.

    A period is a clock hour, or an equal slice of a high-volume hour. The number of hours is
    bounded by the date range, so the per-hour lookup is safe to broadcast.
    """
    periods_per_hour = ceil(count("*") / EVENTS_PER_PERIOD)
    period_lengths = events.groupBy(to_epoch_hours("ts").alias("hour")).agg(
        ceil(MICROSECONDS_PER_HOUR / periods_per_hour).alias("length")
    )
    period_offset = pmod("microsecond", lit(MICROSECONDS_PER_HOUR)) % col("length")
    return (
        events.withColumns(
            {"hour": to_epoch_hours("ts"), "microsecond": to_epoch_microseconds("ts")}
        )
        .join(broadcast(period_lengths), "hour")
        .withColumn("period", col("microsecond") - period_offset)
        .drop("hour", "length")
    )


# A history's partition keys and its aggregate expressions, keyed by output column name.
History = tuple[list[str], Mapping[str, Column]]


def _compute_skewed_histories(
    events: DataFrame, histories: Sequence[History]
) -> DataFrame:
    """Compute point-in-time aggregates for skewed keys without a window over their full history.

    Each period from ``with_periods`` is aggregated separately, and only the period totals are
    carried forward.
    """
    totals = [F.sum("views").alias("views"), F.sum("likes").alias("likes")]
    totals.append(F.max("seen_ts").alias("seen_ts"))
    event_totals = with_periods(
        events.groupBy(*ID_COLUMNS, "topic").agg(*totals).checkpoint()
    )
    features, feature_names = event_totals, []
    for keys, aggs in histories:
        frame_bounds = Window.unboundedPreceding, -1
        prior_periods = (
            Window.partitionBy(*keys).orderBy("period").rowsBetween(*frame_bounds)
        )
        ordered_window = Window.partitionBy(*keys, "period").orderBy("microsecond")
        period_window = ordered_window.rangeBetween(*frame_bounds)
        prior_totals = (
            event_totals.groupBy(*keys, "period")
            .agg(*totals)
            .select(
                *keys,
                "period",
                *[agg.over(prior_periods).alias(n) for n, agg in aggs.items()],
            )
        )
        cumulative_cols = {
            name: (
                greatest(name, agg.over(period_window))
                if name == "last_seen_ts"
                else zeroifnull(name) + coalesce(agg.over(period_window), lit(0))
            )
            for name, agg in aggs.items()
        }
        features = features.join(prior_totals, [*keys, "period"]).withColumns(
            cumulative_cols
        )
        feature_names += cumulative_cols
    return features.select(*ID_COLUMNS, *feature_names).checkpoint()


def _with_histories(
    events: DataFrame,
    partition_key: str,
    counts: DataFrame,
    histories: Sequence[History],
    prepare: Callable[[DataFrame], DataFrame] = lambda events: events,
) -> DataFrame:
    """Apply ``prepare`` and add the aggregates of histories whose keys include ``partition_key``.

    ``counts`` holds the event count per key. All histories of non-skewed keys share one shuffle.
    The few skewed keys, those with more than ``EVENTS_PER_PERIOD`` events, are split by time.
    """
    counts = WorkTables(events.sparkSession).store(counts, "counts")
    n_events, max_count = counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    skewed_keys = broadcast(counts.filter(col("count") > EVENTS_PER_PERIOD))

    non_skewed = events.join(skewed_keys, partition_key, "left_anti").repartition(
        task_count(events, n_events), partition_key
    )
    non_skewed = prepare(non_skewed).withColumn(
        "microsecond", to_epoch_microseconds("ts")
    )
    for keys, aggs in histories:
        ordered_window = Window.partitionBy(*keys).orderBy("microsecond")
        history_window = ordered_window.rangeBetween(Window.unboundedPreceding, -1)
        non_skewed = non_skewed.withColumns(
            {
                name: (
                    agg.over(history_window)
                    if name == "last_seen_ts"
                    else coalesce(agg.over(history_window), lit(0))
                )
                for name, agg in aggs.items()
            }
        )
    non_skewed = non_skewed.drop("microsecond")
    if max_count <= EVENTS_PER_PERIOD:
        return non_skewed
    skewed = prepare(events.join(skewed_keys, partition_key, "left_semi"))
    return non_skewed.unionByName(
        skewed.join(_compute_skewed_histories(skewed, histories), ID_COLUMNS)
    )


def build_view_history_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``view_history_features``: point-in-time history features for each labelled view.

    The features count strictly earlier views and likes per user, per post, and per user and
    topic, and include the time the user last viewed the post. Unknown posts and posts without a
    topic are grouped as one topic. Events at or after a view's timestamp never affect its features.

    The feed is shuffled once by post and once by user. A single user or post may account for much
    of it, so no window spans the full history of a skewed key.
    """
    table_dir = f"{output_dir or new_work_dir(spark)}/view_history_features"
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    validate_input_schemas(feed_events=events, posts=posts)
    ensure_checkpoint_dir(spark)

    is_view = col("action") == "view"
    is_like = col("action") == "like"
    events = events.filter(is_view | is_like).select(
        *VIEW_COLUMNS, is_view.alias("is_view")
    )

    def with_counts(df: DataFrame) -> DataFrame:
        view_flag = col("is_view")
        counts = {"views": view_flag.cast("int"), "likes": (~view_flag).cast("int")}
        return df.withColumns(counts | {"seen_ts": when(view_flag, col("ts"))})

    def with_topic(df: DataFrame) -> DataFrame:
        # Wrap the topic in a struct to make joins on it null-safe.
        df = df.join(posts.select("post_id", "topic"), "post_id", "left")
        return with_counts(df.withColumn("topic", struct("topic")))

    views, likes = F.sum("views"), F.sum("likes")
    user_spec = (["user_id"], {"user_views": views, "user_likes": likes})
    post_spec = (["post_id"], {"post_views": views, "post_likes": likes})
    topic_spec = (["user_id", "topic"], {"topic_views": views, "topic_likes": likes})
    user_post_spec = (["user_id", "post_id"], {"last_seen_ts": F.max("seen_ts")})
    post_counts, user_counts = (
        events.groupBy(key).count() for key in ("post_id", "user_id")
    )
    df = _with_histories(events, "post_id", post_counts, [post_spec], with_topic)
    df = df.drop("views", "likes", "seen_ts")
    df = _with_histories(
        df, "user_id", user_counts, [user_spec, topic_spec, user_post_spec], with_counts
    )

    feature_names = [
        name
        for _, aggs in (user_spec, post_spec, topic_spec, user_post_spec)
        for name in aggs
    ]
    features = df.filter(col("is_view") & col("target").isin(0, 1)).select(
        *VIEW_COLUMNS, *feature_names
    )
    features.write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def capped_training_views(
    spark: SparkSession, input_dir: str, cap: int = TRAINING_VIEW_CAP
) -> DataFrame:
    """Return a deterministic sample of exactly ``cap`` views, or all views if there are fewer.

    Views are hashed into buckets. Whole buckets are selected with a simple filter while they fit
    within the cap; only the boundary bucket is sorted and truncated.
    """
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    views = events.filter(col("action") == "view").select(*VIEW_COLUMNS)
    if views.count() <= cap:
        return views

    bucket = pmod(xxhash64(*VIEW_COLUMNS), SAMPLING_BUCKETS)
    remaining = cap
    for boundary_bucket, bucket_size in sorted(views.groupBy(bucket).count().collect()):
        if bucket_size > remaining:
            break
        remaining -= bucket_size

    # Duplicate views are interchangeable, so the tie-break order does not affect the result.
    boundary_views = views.filter(bucket == boundary_bucket).withColumn(
        "copy", monotonically_increasing_id()
    )
    ranked = with_running_sum(boundary_views, "number", lit(1), [*VIEW_COLUMNS, "copy"])
    boundary_sample = ranked.filter(col("number") <= remaining).select(*VIEW_COLUMNS)
    return views.filter(bucket < boundary_bucket).unionByName(boundary_sample)


def impute_user_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute null ages with the lower median and cast categories to strings, with 'nan' for null."""
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")

    ages = users.filter(col("age").isNotNull())
    ranked = with_running_sum(
        ages.groupBy("age").count(), "rank", col("count"), ["age"]
    )
    median_age = (
        ranked.filter(col("rank") * 2 >= ages.count()).agg(F.min("age")).first()[0]
    )

    categorical_cols = [name for name in PROFILE_FEATURES if name != "age"]
    return users.select(
        "user_id",
        coalesce("age", lit(median_age)).alias("age"),
        *[
            coalesce(col(name).cast("string"), lit("nan")).alias(name)
            for name in categorical_cols
        ],
        sum(col(name).isNull().cast("int") for name in PROFILE_FEATURES).alias(
            "missing_count"
        ),
    )


def like_rate_by_feature(
    spark: SparkSession, input_dir: str, cutoff: str = TEST_PERIOD_START
) -> DataFrame:
    """Return the like rate per split, categorical feature and value."""
    views = get_labelled_views(
        spark.read.parquet(f"{input_dir}/feed_events.parquet"), cutoff
    )
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    return (
        count_categories(views, users, posts, CATEGORY_FEATURES)
        .fillna({"value": "nan"})
        .groupBy("split", "feature", "value")
        .agg(
            F.sum("view_count").alias("view_count"),
            F.sum("positive_count").alias("positive_count"),
        )
        .withColumn("like_rate", col("positive_count") / col("view_count"))
    )


def encoder_routing(
    spark: SparkSession, input_dir: str, cutoff: str = TEST_PERIOD_START
) -> DataFrame:
    """Choose each categorical feature's encoding from its cardinality in the training split."""
    views = get_labelled_views(
        spark.read.parquet(f"{input_dir}/feed_events.parquet"), cutoff
    )
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")

    train_views = views.filter(col("split") == "train")
    distinct_counts = (
        count_categories(train_views, users, posts, CATEGORY_FEATURES)
        .groupBy("feature")
        .agg(count("value").alias("distinct_count"))
    )
    all_features = spark.range(1).select(
        explode(lit(CATEGORY_FEATURES)).alias("feature")
    )
    encoding = when(
        col("distinct_count") < ONE_HOT_CARDINALITY_THRESHOLD, "one_hot"
    ).otherwise("target")
    return (
        all_features.join(distinct_counts, "feature", "left")
        .fillna({"distinct_count": 0})
        .withColumn("encoding", encoding)
    )


def one_hot_encode(
    spark: SparkSession, input_dir: str, cutoff: str = TEST_PERIOD_START
) -> DataFrame:
    """One-hot encode the gender, OS, source and month of every labelled view."""
    views = get_labelled_views(
        spark.read.parquet(f"{input_dir}/feed_events.parquet"), cutoff
    )
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    features = ["gender", "os", "source", "month"]

    counts = count_categories(
        views.filter(col("split") == "train"), users, None, features
    )
    encoder = CategoryEncoder.fit(
        counts, features, one_hot_below=MAX_ONE_HOT_LEVELS + 1
    )
    encoded = replace(encoder, rate_bytes={}).transform(
        views.join(users, "user_id", "left")
    )

    zero = lit(0)
    for name in encoder.rate_bytes:
        values = encoder.rates.filter(col("feature") == name).fillna({"value": "nan"})
        levels = with_running_sum(
            values.select("value").distinct(), "place", lit(1), ["value"]
        )
        levels = levels.withColumn("place", col("place").cast("int")).checkpoint()
        level_count = levels.count()
        level_index = col("place")
        indicators = when(
            level_index.isNull(), array_repeat(zero, level_count)
        ).otherwise(array_insert(array_repeat(zero, level_count - 1), level_index, 1))
        encoded = (
            encoded.withColumn("value", coalesce(col(name).cast("string"), lit("nan")))
            .join(levels, "value", "left")
            .withColumn(f"{name}_hot", indicators)
            .drop("value", "place")
        )
    return encoded.select(*VIEW_COLUMNS, "split", *[f"{name}_hot" for name in features])


def target_encode(
    spark: SparkSession, input_dir: str, cutoff: str = TEST_PERIOD_START
) -> DataFrame:
    """Target encode the topic, country, city, experiment group and hour of every labelled view.

    Like rates of rare categories are smoothed towards the prior. Null is a separate category.
    """
    views = get_labelled_views(
        spark.read.parquet(f"{input_dir}/feed_events.parquet"), cutoff
    )
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    features = ["topic", "country", "city", "exp_group", "hour"]

    counts = count_categories(
        views.filter(col("split") == "train"), users, posts, features
    )
    encoder = CategoryEncoder.fit(counts, features, one_hot_below=0)
    examples = views.join(posts, "post_id", "left").join(users, "user_id", "left")
    return encoder.transform(examples).select(
        *VIEW_COLUMNS, "split", *[f"{name}_encoded" for name in features]
    )
