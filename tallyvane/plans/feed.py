"""Profiling, validation and per-user aggregates for the feed of views and likes.

A view or a like is an event whose action is exactly 'view' or 'like'. ``target`` is the training
label of a view. The feed may contain duplicate rows and ids missing from the user and post tables.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    trim,
    try_divide,
    when,
)

from tallyvane.operators.spread import count_copies
from tallyvane.sources.schemas import SCHEMAS, validate_input_schemas
from tallyvane.sources.storage import ensure_checkpoint_dir, new_work_dir

EVENT_COLUMNS = SCHEMAS["feed_events"].fieldNames()

# Default train/test ``cutoff``: models are trained on the events before this timestamp.
TEST_PERIOD_START = "2021-12-15"

PROFILED_TABLES = (
    "property_sales",
    "case_reports",
    "vaccination_reports",
    "user_profiles",
    "posts",
    "feed_events",
)

# The duplicates of an event are written out in batches of at most this many rows.
COPIES_PER_RUN = 1_000


def missing_value_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows, nulls, blanks and exact distinct values in every column of the source tables."""
    profiles = []
    for table_name in PROFILED_TABLES:
        table = spark.read.parquet(f"{input_dir}/{table_name}.parquet")
        column_stats = [
            struct(
                lit(table_name).alias("table_name"),
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(col(name).isNull()).alias("null_count"),
                count_if(
                    trim(name) == "" if data_type == "string" else lit(False)
                ).alias("blank_count"),
                count_distinct(name).alias("distinct_count"),
            )
            for name, data_type in table.dtypes
        ]
        profiles.append(
            table.agg(array(*column_stats).alias("columns")).select(inline("columns"))
        )
    return reduce(DataFrame.unionByName, profiles)


def feed_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute event, user and post counts and the time range for each action and label."""
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    is_view = col("action").eqNullSafe("view")
    return events.groupBy("action", "target", is_view.alias("is_view")).agg(
        count("*").alias("event_count"),
        count_distinct("user_id").alias("user_count"),
        count_distinct("post_id").alias("post_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def liked_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct liked (user, post) pairs, which serving must never recommend again."""
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    return (
        events.filter(col("action") == "like").select("user_id", "post_id").distinct()
    )


def validate_feed_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into ``valid_events`` and ``quarantined_events``, and count them per day.

    A quarantined row gets the first status that applies: repeat, bad_action, bad_target,
    unknown_user or unknown_post. Every input row is written to exactly one of the two tables.
    """
    output_dir = output_dir or new_work_dir(spark)
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    validate_input_schemas(feed_events=events, user_profiles=users, posts=posts)
    ensure_checkpoint_dir(spark)

    action, target = col("action"), col("target")
    status = (
        when(action.isNull() | ~action.isin("view", "like"), "bad_action")
        .when(target.isNull() | ~target.isin(0, 1), "bad_target")
        .when(col("user_known").isNull(), "unknown_user")
        .when(col("post_known").isNull(), "unknown_post")
        .otherwise("ok")
    )
    distinct_events = (
        count_copies(events.select(*EVENT_COLUMNS), events.count())
        .withColumn("repeats", col("count") - 1)
        .join(users.select("user_id", lit(True).alias("user_known")), "user_id", "left")
        .join(posts.select("post_id", lit(True).alias("post_known")), "post_id", "left")
        .select(*EVENT_COLUMNS, status.alias("status"), "repeats")
        .checkpoint()
    )

    # Duplicates were aggregated to counts. Explode them back into rows, in batches across tasks.
    batch_starts = sequence(lit(0), col("repeats") - 1, lit(COPIES_PER_RUN))
    batch_size = least(col("repeats") - col("run_start"), lit(COPIES_PER_RUN)).cast(
        "int"
    )
    duplicates = (
        distinct_events.filter(col("repeats") > 0)
        .withColumn("run_start", explode(batch_starts))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        .withColumn("status", explode(array_repeat(lit("repeat"), batch_size)))
        .drop("run_start")
    )
    events_with_status = distinct_events.unionByName(duplicates).select(
        *EVENT_COLUMNS, "status"
    )

    valid_events = distinct_events.filter(col("status") == "ok").select(*EVENT_COLUMNS)
    valid_events.write.mode("overwrite").parquet(f"{output_dir}/valid_events")
    quarantined_events = events_with_status.filter(col("status") != "ok")
    quarantined_events.write.mode("overwrite").parquet(
        f"{output_dir}/quarantined_events"
    )
    return events_with_status.groupBy(to_date("ts").alias("day"), "status").agg(
        count("*").alias("event_count")
    )


def like_label_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each like to the latest view of that post by that user, at or before the like.

    This as-of lookup uses one timeline per user and post, avoiding a join of views to likes.
    The timeline is partitioned by day, so the window over a whole pair has only one row per day.
    """
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    ensure_checkpoint_dir(spark)
    pair_key = ["user_id", "post_id"]
    is_view = col("action") == "view"
    is_like = col("action") == "like"

    # Most views are of posts that the user never liked; they are dropped before the windows.
    liked_keys = events.filter(is_like).select(*pair_key).distinct().checkpoint()
    view = struct("ts", F.max(when(is_view, col("target"))).alias("target"))
    timeline = (
        events.filter(is_view | is_like)
        .groupBy(*pair_key, "ts")
        .agg(
            bool_or(is_like).alias("liked"), when(bool_or(is_view), view).alias("view")
        )
        .join(liked_keys, pair_key, "left_semi")
        .withColumn("day", to_date("ts"))
        .checkpoint()
    )

    prior_days_window = (
        Window.partitionBy(*pair_key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_prior_views = (
        timeline.groupBy(*pair_key, "day")
        .agg(F.max("view").alias("view"))
        .select(
            *pair_key,
            "day",
            F.max("view").over(prior_days_window).alias("view_before_today"),
        )
    )
    intraday_window = Window.partitionBy(*pair_key, "day").orderBy("ts")
    last_view = coalesce("view_today", "view_before_today")
    return (
        timeline.withColumn("view_today", F.max("view").over(intraday_window))
        .filter(col("liked"))
        .join(latest_prior_views, [*pair_key, "day"])
        .select(
            *pair_key,
            col("ts").alias("like_ts"),
            last_view["ts"].alias("view_ts"),
            last_view["target"].alias("view_target"),
            (col("ts") - last_view["ts"]).cast("long").alias("delay_seconds"),
        )
    )


def user_interaction_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``user_interaction_features``: each user's activity and favourite topic.

    The favourite is the topic with the most distinct liked posts, with ties broken alphabetically.
    """
    table_dir = f"{output_dir or new_work_dir(spark)}/user_interaction_features"
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    validate_input_schemas(feed_events=events, user_profiles=users, posts=posts)
    is_view = col("action") == "view"
    is_like = col("action") == "like"

    viewed_post_counts = (
        count_copies(
            events.filter(is_view).select("user_id", "post_id"), events.count()
        )
        .groupBy("user_id")
        .agg(count("post_id").alias("viewed_posts"))
    )
    activity = (
        events.filter(is_view | is_like)
        .groupBy("user_id")
        .agg(
            count_if(is_view).alias("view_count"),
            count_if(is_like).alias("like_count"),
            count_distinct(to_date("ts")).alias("active_days"),
            try_divide(count_if(is_like), count_if(is_view)).alias("like_rate"),
            F.max("ts").alias("last_ts"),
        )
    )
    favourite_topics = (
        events.filter(is_like)
        .select("user_id", "post_id")
        .distinct()
        .join(posts.filter(col("topic").isNotNull()), "post_id")
        .groupBy("user_id", "topic")
        .count()
        .groupBy("user_id")
        .agg(min_by("topic", struct(-col("count"), "topic")).alias("favourite_topic"))
    )
    count_columns = ["view_count", "like_count", "viewed_posts", "active_days"]
    features = (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .join(viewed_post_counts, "user_id", "left")
        .join(favourite_topics, "user_id", "left")
        .select("user_id", *count_columns, "like_rate", "last_ts", "favourite_topic")
        .fillna(0, count_columns)
    )
    features.write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)
