"""A/B experiment arm assignment and analysis of logged experiments.

A response is a distinct user, time and arm in ``served_posts``. One of its posts is a hit if the
user likes it within the following hour, bounds inclusive. Responses for the same user are
correlated, so every comparison of the arms uses the user as the unit of analysis.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    make_dt_interval,
    percentile,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from tallyvane.functions.columns import (
    DEFAULT_SALT,
    to_epoch_hours,
    assign_experiment_arm,
    assign_experiment_bucket,
)
from tallyvane.functions.matrices import to_list_array
from tallyvane.sources.schemas import validate_input_schemas

RESPONSE_KEY = ["user_id", "served_ts", "arm"]
SEGMENTS = ["gender", "country", "exp_group", "os", "source"]
BOOTSTRAP_REPLICATES = 5_000

# The complementary error function to within 1.5e-7 (Abramowitz and Stegun, formula 7.1.26).
ERFC_SCALE = 0.3275911
ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


# Assignment


def assign_arms(
    spark: SparkSession, input_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Assign each user a bucket from 0 to 99 and an arm, based only on the user id and salt."""
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    return users.select(
        "user_id",
        assign_experiment_bucket(col("user_id"), salt).alias("bucket"),
        assign_experiment_arm(col("user_id"), salt).alias("arm"),
    )


def arm_balance(
    spark: SparkSession, input_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Count users per arm, overall and by segment. ``z`` is the z-score against an even split."""
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    control_users = col("control_users")
    test_users = col("test_users")
    return (
        users.select(
            assign_experiment_arm(col("user_id"), salt).alias("arm"),
            lit("all").alias("all"),
            *[col(name).cast("string") for name in SEGMENTS],
        )
        .fillna("nan")
        .unpivot("arm", ["all", *SEGMENTS], "feature", "value")
        .groupBy("feature", "value")
        .agg(
            count_if(col("arm") == "control").alias("control_users"),
            count_if(col("arm") == "test").alias("test_users"),
        )
        .withColumn(
            "z", (test_users - control_users) / sqrt(test_users + control_users)
        )
    )


# Outcomes


def attribute_likes_to_responses(
    served_posts: DataFrame, likes: DataFrame
) -> DataFrame:
    """Count the shown posts and hits in each response, and find its first hit slot.

    The one-hour attribution window spans two hourly buckets. It contains a like if and only if
    the last like in the first bucket is at or after the window start, or the first like in the
    next bucket is at or before the window end. Each served row therefore joins to at most one
    pre-aggregated row, however often the same post was served to and liked by the same user.
    """
    is_next_hour = col("hours_back") == 1
    hourly_like_bounds = (
        likes.withColumn("hours_back", explode(lit([0, 1])))
        .groupBy(
            "user_id",
            "post_id",
            (to_epoch_hours("ts") - col("hours_back")).alias("hour"),
        )
        .agg(
            F.max(when(~is_next_hour, col("ts"))).alias("last_this_hour"),
            F.min(when(is_next_hour, col("ts"))).alias("first_next_hour"),
        )
    )
    window_end = col("served_ts") + make_dt_interval(hours=lit(1))
    is_hit = (col("last_this_hour") >= col("served_ts")) | (
        col("first_next_hour") <= window_end
    )
    return (
        served_posts.groupBy(*RESPONSE_KEY, "post_id")
        .agg(F.min("slot").alias("slot"))
        .withColumn("hour", to_epoch_hours("served_ts"))
        .join(hourly_like_bounds, ["user_id", "post_id", "hour"], "left")
        .groupBy(*RESPONSE_KEY)
        .agg(
            count("*").alias("shown_posts"),
            count_if(is_hit).alias("hit_posts"),
            F.min(when(is_hit, col("slot"))).alias("first_hit_slot"),
        )
    )


def served_response_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match every logged response to the likes in its attribution window."""
    served_posts = spark.read.parquet(f"{input_dir}/served_posts.parquet")
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    validate_input_schemas(served_posts=served_posts, feed_events=events)
    return attribute_likes_to_responses(
        served_posts, events.filter(col("action") == "like")
    )


def aggregate_user_outcomes(responses: DataFrame) -> DataFrame:
    """Return each user's ``arm``, ``responses`` and ``hits``, excluding users in both arms."""
    is_test = col("arm") == "test"
    return (
        responses.filter(col("arm").isin("control", "test"))
        .groupBy("user_id")
        .agg(
            when(bool_and(is_test), "test")
            .when(~bool_or(is_test), "control")
            .alias("arm"),
            count("*").alias("responses"),
            count_if(col("hit_posts") > 0).alias("hits"),
        )
        .filter(col("arm").isNotNull())
    )


def ab_significance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the arms' proportions of users with a hit using a pooled two-proportion z-test."""
    is_control = col("arm") == "control"
    is_test = col("arm") == "test"
    counts = aggregate_user_outcomes(served_response_hits(spark, input_dir)).agg(
        count_if(is_control).alias("control_users"),
        count_if(is_control & (col("hits") > 0)).alias("control_hits"),
        count_if(is_test).alias("test_users"),
        count_if(is_test & (col("hits") > 0)).alias("test_hits"),
    )

    pooled_rate = try_divide(
        col("control_hits") + col("test_hits"), col("control_users") + col("test_users")
    )
    pooled_variance = pooled_rate * (1 - pooled_rate)
    diff_variance = try_divide(pooled_variance, "control_users") + try_divide(
        pooled_variance, "test_users"
    )

    # Spark has no error function. The two-sided normal tail of z is erfc(|z| / sqrt(2)).
    x = F.abs("z") / math.sqrt(2)
    t = 1 / (1 + ERFC_SCALE * x)
    polynomial = sum(coef * t**power for power, coef in enumerate(ERFC_COEFFICIENTS, 1))
    return (
        counts.withColumn("control_rate", try_divide("control_hits", "control_users"))
        .withColumn("test_rate", try_divide("test_hits", "test_users"))
        .withColumn("difference", col("test_rate") - col("control_rate"))
        .withColumn("z", try_divide("difference", sqrt(diff_variance)))
        .withColumn("p_value", polynomial * exp(-x * x))
    )


def ab_bootstrap_interval(
    spark: SparkSession, input_dir: str, replicates: int = BOOTSTRAP_REPLICATES
) -> DataFrame:
    """Compute a 95% confidence interval for the difference in the arms' response hit rates.

    Uses a user-level Poisson bootstrap: each user gets a Poisson(1) weight in each replicate.
    The weights of n users with the same outcome sum to Poisson(n), so one draw per outcome is
    enough and resampling cost does not grow with the user count. Seeds are derived from the
    outcomes, so results are reproducible.
    """

    @arrow_udf("array<long>")
    def resample_user_counts(outcomes: pa.Array) -> pa.Array:
        draws = [
            np.random.default_rng(outcome).poisson(outcome[-1], replicates)
            for outcome in outcomes.to_pylist()
        ]
        return to_list_array(np.array(draws))

    is_test = col("arm") == "test"
    outcome = array(is_test.cast("long"), "responses", "hits", "count")
    # Replicate 0 holds the observed counts.
    replicate_counts = array_prepend(resample_user_counts(outcome), col("count"))
    control_rate, test_rate = (
        try_divide(
            F.sum(when(in_arm, col("users") * col("hits"))),
            F.sum(when(in_arm, col("users") * col("responses"))),
        )
        for in_arm in (~is_test, is_test)
    )
    rates = (
        aggregate_user_outcomes(served_response_hits(spark, input_dir))
        .groupBy("arm", "responses", "hits")
        .count()
        .repartition(spark.sparkContext.defaultParallelism)
        .select(
            "arm",
            "responses",
            "hits",
            posexplode(replicate_counts).alias("replicate", "users"),
        )
        .groupBy("replicate")
        .agg(control_rate.alias("control_rate"), test_rate.alias("test_rate"))
        .withColumn("difference", col("test_rate") - col("control_rate"))
    )

    is_observed = col("replicate") == 0
    resampled_difference = when(~is_observed, col("difference"))
    return rates.agg(
        *[
            F.max(when(is_observed, col(name))).alias(name)
            for name in ("control_rate", "test_rate", "difference")
        ],
        percentile(resampled_difference, 0.025).alias("ci_low"),
        percentile(resampled_difference, 0.975).alias("ci_high"),
    )
