"""Streaming jobs for feed events, requests and served posts.

Each streaming source is a directory of Parquet files, under ``incoming_dir`` if it is separate from
the static tables. Each job processes all new files in micro-batches and then returns its output
table. Rerun it with the same output location to process files that arrive later.

Each batch writes its changed rows to ``version=<batch id>`` of that table for ``read_upserted`` to
read, and versions are compacted periodically. A batch replayed after a failure overwrites its own
directory, so no rows are lost or double-counted. Rows can arrive arbitrarily late, so there are no
watermarks: on a cluster, use Spark's RocksDB state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    make_dt_interval,
    sequence,
    struct,
    to_date,
    try_divide,
)
from pyspark.sql.types import StructType

from tallyvane.functions.columns import DEFAULT_SALT, to_epoch_hours
from tallyvane.plans.experiments import attribute_likes_to_responses
from tallyvane.plans.serving import ExperimentRanker, Snapshot, serving_snapshot
from tallyvane.sources.schemas import SCHEMAS, validate_input_schemas
from tallyvane.sources.storage import (
    WorkTables,
    commit_version,
    new_work_dir,
    read_upserted,
)

FILES_PER_BATCH = 1_000
# Maximum number of affected user-hours to broadcast, which avoids shuffling the log.
MAX_BROADCAST_HOURS = 1_000_000
HOURS_PER_WEEK = 7 * 24

RESPONSE_SCHEMA = """
    request_id bigint, user_id bigint, arm string,
    recommendations array<struct<id: bigint, text: string, topic: string>>
"""
ENGAGEMENT_SCHEMA = """
    hour_start timestamp_ntz, topic string, view_count bigint, like_count bigint, like_rate double
"""
HIT_RATE_SCHEMA = (
    "day date, arm string, response_count bigint, hit_count bigint, hit_rate double"
)


def stream_liked_pairs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``liked_pairs``: the earliest like timestamp per user and post."""
    table_dir = f"{output_dir}/liked_pairs"
    events = (
        spark.readStream.schema(SCHEMAS["feed_events"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{incoming_dir or input_dir}/feed_events.parquet")
    )
    liked_pairs = (
        events.filter(col("action") == "like")
        .groupBy("user_id", "post_id")
        .agg(F.min("ts").alias("first_liked_ts"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_version(batch_df, table_dir, ["user_id", "post_id"], batch_id)

    (
        liked_pairs.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{table_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_upserted(spark, table_dir, ["user_id", "post_id"], liked_pairs.schema)


def stream_hourly_engagement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``hourly_engagement``: views, likes and like rate per hour and topic.

    Each batch is pre-aggregated by hour and post before the topic lookup, so a pinned post cannot
    skew the join. The batch counts are then added to the existing counts.
    """
    table_dir = f"{output_dir}/hourly_engagement"
    key = ["hour_start", "topic"]
    schema = StructType.fromDDL(ENGAGEMENT_SCHEMA)
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    validate_input_schemas(posts=posts)
    work_tables = WorkTables(spark)
    events = (
        spark.readStream.schema(SCHEMAS["feed_events"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{incoming_dir or input_dir}/feed_events.parquet")
    )

    # Avoid date_trunc, which converts through the session time zone and breaks at DST transitions.
    hour_start = to_date("ts").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour("ts")
    )
    is_view = col("action") == "view"
    is_like = col("action") == "like"

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = work_tables.store(
            batch_df.groupBy(hour_start.alias("hour_start"), "post_id")
            .agg(count_if(is_view).alias("views"), count_if(is_like).alias("likes"))
            .join(posts.select("post_id", "topic"), "post_id", "left")
            .groupBy(*key)
            .agg(
                F.sum("views").alias("view_count"), F.sum("likes").alias("like_count")
            ),
            "new",
        )
        existing_counts = read_upserted(spark, table_dir, key, schema, before=batch_id)
        updated_counts = (
            existing_counts.drop("like_rate")
            .join(batch_counts, "hour_start", "left_semi")
            .unionByName(batch_counts)
            .groupBy(*key)
            .agg(
                F.sum("view_count").alias("view_count"),
                F.sum("like_count").alias("like_count"),
            )
            .withColumn("like_rate", try_divide("like_count", "view_count"))
        )
        commit_version(updated_counts, table_dir, key, batch_id)

    (
        events.filter(is_view | is_like)
        .writeStream.foreachBatch(upsert_counts)
        .option("checkpointLocation", f"{table_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_upserted(spark, table_dir, key, schema)


def stream_recommend_ab(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    salt: str = DEFAULT_SALT,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Serve each incoming request with its arm's model and append the result to ``response_log``.

    Models, features and liked pairs are prepared once per run, or loaded from the output of an
    earlier ``serving_snapshot``. The stream deduplicates on request ID, so a retried request is
    served only once, even across restarts.
    """
    log_dir = f"{output_dir}/response_log"
    trees = spark.read.parquet(f"{input_dir}/ranker_trees.parquet")
    validate_input_schemas(ranker_trees=trees)
    if snapshot_dir is None:
        snapshot_dir = new_work_dir(spark)
        serving_snapshot(spark, input_dir, snapshot_dir)
    ranker = ExperimentRanker(Snapshot.load(spark, snapshot_dir), trees, salt)

    requests = (
        spark.readStream.schema(SCHEMAS["feed_requests"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{incoming_dir or input_dir}/feed_requests.parquet")
    )

    def serve_requests(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams run without adaptive query execution (AQE). Reading the batch back in
        # the job's own session restores AQE, including skew handling for hot users and posts.
        batch_dir = f"{output_dir}/request_log/version={batch_id}"
        batch_df.write.mode("overwrite").parquet(batch_dir)
        responses = ranker.respond(
            spark.read.schema(batch_df.schema).parquet(batch_dir)
        )
        commit_version(responses, log_dir, [], batch_id)

    (
        requests.dropDuplicates(["request_id"])
        .writeStream.foreachBatch(serve_requests)
        .option("checkpointLocation", f"{log_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_upserted(spark, log_dir, [], StructType.fromDDL(RESPONSE_SCHEMA))


def stream_ab_hit_rate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``daily_hit_rates``: each arm's share of responses followed by a like.

    A like can arrive at any time before or after its response, so a stream-stream join would need
    unbounded state. Instead, both streams are logged to Parquet, partitioned by week. Each batch
    reads only the affected users and hours from the log, runs attribution with and without the new
    rows, and adds the delta to the table.
    """
    log_dir = f"{output_dir}/served_and_liked"
    table_dir = f"{output_dir}/daily_hit_rates"
    key = ["day", "arm"]
    schema = StructType.fromDDL(HIT_RATE_SCHEMA)
    work_tables = WorkTables(spark)
    served_posts = (
        spark.readStream.schema(SCHEMAS["served_posts"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{incoming_dir or input_dir}/served_posts.parquet")
        .withColumnRenamed("served_ts", "ts")
        .withColumn("is_like", lit(False))
    )
    likes = (
        spark.readStream.schema(SCHEMAS["feed_events"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{incoming_dir or input_dir}/feed_events.parquet")
        .filter(col("action") == "like")
        .select("user_id", "post_id", "ts", lit(True).alias("is_like"))
    )
    events = served_posts.unionByName(likes, allowMissingColumns=True).withColumns(
        {
            "hour": to_epoch_hours("ts"),
            "week": floor(to_epoch_hours("ts") / HOURS_PER_WEEK),
        }
    )
    is_like, hour = col("is_like"), col("hour")

    def count_hits(df: DataFrame, sign: int) -> DataFrame:
        impressions = df.filter(~is_like).withColumnRenamed("ts", "served_ts")
        return (
            attribute_likes_to_responses(impressions, df.filter(is_like))
            .groupBy(to_date("served_ts").alias("day"), "arm")
            .agg(
                (sign * count("*")).alias("response_count"),
                (sign * count_if(col("hit_posts") > 0)).alias("hit_count"),
            )
        )

    def upsert_hit_rates(batch_df: DataFrame, batch_id: int) -> None:
        commit_version(batch_df, log_dir, [], batch_id, partition_by=["week"])
        new_events = read_upserted(spark, log_dir, [], batch_df.schema, since=batch_id)

        # A like can be attributed to a response from the previous clock hour. Recomputing hits for
        # an hour's responses requires the likes from that hour and the next.
        key_structs = array(
            struct(lit(False).alias("is_like"), hour),
            struct(lit(True).alias("is_like"), hour),
            struct(lit(True).alias("is_like"), (hour + 1).alias("hour")),
        )
        lookup_keys = work_tables.store(
            new_events.withColumn(
                "hour", explode(sequence(hour - is_like.cast("int"), hour))
            )
            .select("user_id", inline(key_structs))
            .distinct(),
            "wanted",
        )
        key_counts_by_week = dict(
            lookup_keys.groupBy(floor(hour / HOURS_PER_WEEK)).count().collect()
        )
        if sum(key_counts_by_week.values()) <= MAX_BROADCAST_HOURS:
            lookup_keys = broadcast(lookup_keys)
        week_filter = col("week").isin(*key_counts_by_week)
        log = read_upserted(
            spark, log_dir, [], batch_df.schema, before=batch_id, where=week_filter
        )
        prior_events = log.join(
            lookup_keys, ["user_id", "is_like", "hour"], "left_semi"
        )
        prior_events = work_tables.store(prior_events, "earlier")

        hit_rates = (
            read_upserted(spark, table_dir, key, schema, before=batch_id)
            .drop("hit_rate")
            .unionByName(count_hits(prior_events.unionByName(new_events), +1))
            .unionByName(count_hits(prior_events, -1))
            .groupBy(*key)
            .agg(*[F.sum(name).alias(name) for name in ("response_count", "hit_count")])
            .withColumn("hit_rate", col("hit_count") / col("response_count"))
        )
        commit_version(hit_rates, table_dir, key, batch_id)

    (
        events.writeStream.foreachBatch(upsert_hit_rates)
        .option("checkpointLocation", f"{table_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_upserted(spark, table_dir, key, schema)
