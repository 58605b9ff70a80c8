"""Colocated feed and user profile tables that can be joined without a shuffle.

Both are catalog tables bucketed and sorted by ``user_id``, with the same bucket count. The feed is
shuffled once on write, and later joins and aggregations by user need no further shuffle.

Spark cannot split a bucket, so a user with more than a bucket's share of events would cause a
straggler task in every such job. These few skewed users go to separate ``busy_`` tables: their
events are spread over many files, and their profile table is small enough to broadcast.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tallyvane.operators.trees import VIEWER_FEATURES
from tallyvane.plans.feed import TEST_PERIOD_START
from tallyvane.plans.training_data import VIEW_COLUMNS, get_labelled_views
from tallyvane.sources.schemas import validate_input_schemas
from tallyvane.sources.storage import new_work_dir, get_next_version_dir

EVENTS_PER_BUCKET = 20_000_000
# Spark's bucket limit. It also bounds the number of skewed users, as each exceeds a bucket's share.
MAX_BUCKETS = 100_000


def write_colocated_tables(
    events: DataFrame,
    users: DataFrame,
    namespace: str,
    tables_dir: str,
    n_buckets: int | None,
) -> None:
    """Create ``feed_events``, ``user_profiles`` and their ``busy_`` skew tables in a namespace.

    By default, ``n_buckets`` is derived from ``EVENTS_PER_BUCKET``, with at least one per core.
    """
    spark = events.sparkSession
    if not all(part.isidentifier() for part in namespace.split(".")):
        raise ValueError(f"Not the name of a namespace: {namespace!r}")
    n_events = events.count()
    if n_buckets is None:
        cores = spark.sparkContext.defaultParallelism
        n_buckets = min(
            max(math.ceil(n_events / EVENTS_PER_BUCKET), cores), MAX_BUCKETS
        )

    hot_keys = (
        events.groupBy("user_id").count().filter(col("count") > n_events / n_buckets)
    )
    hot_keys.select("user_id").write.mode("overwrite").parquet(
        f"{tables_dir}/busy_users"
    )
    hot_keys = broadcast(spark.read.parquet(f"{tables_dir}/busy_users"))

    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name, df in (("feed_events", events), ("user_profiles", users)):
        # Repartition to match the bucketing so that each task writes exactly one file.
        bucketed = df.join(hot_keys, "user_id", "left_anti").repartition(
            n_buckets, "user_id"
        )
        writers = {
            name: bucketed.write.bucketBy(n_buckets, "user_id").sortBy("user_id"),
            f"busy_{name}": df.join(hot_keys, "user_id", "left_semi")
            .hint("rebalance")
            .write,
        }
        for table, writer in writers.items():
            writer = writer.mode("overwrite").option("path", f"{tables_dir}/{table}")
            writer.saveAsTable(f"{namespace}.{table}")


def join_colocated(
    spark: SparkSession,
    namespace: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda events: events,
) -> DataFrame:
    """Left-join the stored events to the user profiles without shuffling either side.

    ``prepare`` runs on the events before the join. It may filter them, add columns, or aggregate
    by keys that include ``user_id``.
    """
    events, users, skewed_events, skewed_users = (
        spark.table(f"{namespace}.{prefix}{name}")
        for prefix in ("", "busy_")
        for name in ("feed_events", "user_profiles")
    )
    joined = prepare(events).join(users, "user_id", "left")
    return joined.unionByName(
        prepare(skewed_events).join(broadcast(skewed_users), "user_id", "left")
    )


def publish_colocated_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str = "colocated",
    n_buckets: int | None = None,
    cutoff: str = TEST_PERIOD_START,
) -> DataFrame:
    """Write the colocated feed and profile tables, and return the labelled views read from them.

    Each view includes the viewer's features, which are null for unknown users. Every run writes a
    new version under ``colocated_feed`` and points the catalog tables at it. The four tables are
    not updated atomically, so rerun an interrupted job before anyone reads them.
    """
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    users = spark.read.parquet(f"{input_dir}/user_profiles.parquet")
    validate_input_schemas(feed_events=events, user_profiles=users)
    tables_dir = f"{output_dir or new_work_dir(spark)}/colocated_feed"
    version_dir = get_next_version_dir(spark, tables_dir, "busy_user_profiles")

    write_colocated_tables(events, users, namespace, version_dir, n_buckets)
    views = join_colocated(spark, namespace, lambda df: get_labelled_views(df, cutoff))
    return views.select(*VIEW_COLUMNS, "split", *VIEWER_FEATURES)
