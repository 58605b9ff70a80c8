"""Storage for intermediate data, and the commit protocol for versioned tables.

Plain Parquet has no transactions, so a table that must survive a job failure is written as numbered
directories, ``<table>/version=<n>``, each of which is committed only once Spark has written its
``_SUCCESS`` marker. A version is either a full snapshot (see ``get_latest_version_dir``) or the
rows changed by one batch (see ``commit_version``). This module never deletes committed versions:
expiring old ones is left to the storage retention policy.
"""

import math
import re
import uuid
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

# Number of consecutive versions, or compacted runs of equal length, that are merged into a single
# run by each compaction.
RUNS_PER_COMPACTION = 8


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Enable checkpointing in the shared ``spark.checkpoint.dir`` directory and return its path.

    If unset, it defaults to a directory in the session's warehouse. On a cluster, this fallback
    raises ``ValueError`` if the warehouse is on local disk, which executors do not share.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        if checkpoint_dir.startswith("file:") and not re.fullmatch(
            r"local(\[.*\])?", sc.master
        ):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique directory path on shared storage, for a run with no output location."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tallyvane-{uuid.uuid4().hex}"


class WorkTables:
    """Intermediate tables for one run of an iterative job, in a dedicated work directory.

    Materializing a step truncates its lineage and, unlike a checkpoint, gives accurate size
    statistics for join planning. Only the latest table per name is kept, which bounds disk usage.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_work_dir(spark)
        self.steps = Counter()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back. This invalidates the previous table with this name."""
        step = self.steps[name]
        df.write.parquet(f"{self.folder}/{name}/{step}")
        self.steps[name] += 1
        if step:
            fs, previous_path = _hadoop_path(
                self.spark, f"{self.folder}/{name}/{step - 1}"
            )
            fs.delete(previous_path, True)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}/{step}")


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List directories matching a glob that have a ``_SUCCESS`` file, on any Hadoop file system."""
    fs, marker_glob = _hadoop_path(spark, f"{pattern}/_SUCCESS")
    statuses = fs.globStatus(marker_glob) or []
    return [status.getPath().getParent().toString() for status in statuses]


def list_committed_versions(
    spark: SparkSession, table_dir: str, last_part: str | None = None
) -> list[int]:
    """Return a table's committed version numbers in ascending order.

    A version with several datasets counts once the last one written, ``last_part``, is committed.
    """
    pattern = (
        f"{table_dir}/version=*/{last_part}" if last_part else f"{table_dir}/version=*"
    )
    committed_dirs = list_committed_dirs(spark, pattern)
    return sorted(
        int(re.findall(r"/version=(\d+)", path)[-1]) for path in committed_dirs
    )


def get_latest_version_dir(
    spark: SparkSession, table_dir: str, last_part: str | None = None
) -> str | None:
    """Return the directory of the latest committed version, or ``None`` if there is none."""
    versions = list_committed_versions(spark, table_dir, last_part)
    return f"{table_dir}/version={versions[-1]}" if versions else None


def get_next_version_dir(
    spark: SparkSession, table_dir: str, last_part: str | None = None
) -> str:
    """Return the next version's directory. After a failure, this reuses the uncommitted one."""
    versions = list_committed_versions(spark, table_dir, last_part)
    return f"{table_dir}/version={max(versions, default=-1) + 1}"


def read_upserted(
    spark: SparkSession,
    table_dir: str,
    key: Sequence[str],
    schema: StructType,
    before: int | None = None,
    since: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Read the current state of a merge-on-read table whose versions hold only changed keys.

    Each key's rows come from the latest version containing that key, using null-safe equality.
    With an empty ``key``, the table is an append-only log and all rows are returned. ``before``
    excludes that version and later ones, so a replayed batch sees the same state as its first
    attempt. ``since`` is the first version to include. ``where`` is pushed down to each version for
    partition pruning, so it must depend only on the key.
    """
    runs = {
        n: (n, f"{table_dir}/version={n}")
        for n in list_committed_versions(spark, table_dir)
    }
    for run_dir in list_committed_dirs(spark, f"{table_dir}/compacted/*"):
        first, last = map(int, run_dir.rpartition("/")[2].split("-"))
        if first >= since:
            runs[last] = min(runs.get(last, (first, run_dir)), (first, run_dir))

    run_dfs = []
    upper_bound = math.inf if before is None else before
    for last, (first, run_dir) in sorted(runs.items(), reverse=True):
        if since <= last < upper_bound:
            run_df = spark.read.schema(schema).parquet(run_dir)
            run_df = run_df if where is None else run_df.filter(where)
            run_dfs.append(
                run_df.select(*schema.fieldNames(), lit(last).alias("version"))
            )
            upper_bound = first
    if not run_dfs:
        return spark.createDataFrame([], schema)
    rows = reduce(DataFrame.unionByName, run_dfs).alias("rows")
    if not key or len(run_dfs) == 1:
        return rows.drop("version")

    # Aggregate only the deltas. As long as they are small, the oldest run is not shuffled.
    deltas = reduce(DataFrame.unionByName, run_dfs[:-1])
    latest_versions = (
        deltas.groupBy(*key).agg(F.max("version").alias("version")).alias("newest")
    )
    is_superseded = [
        col(f"rows.{name}").eqNullSafe(col(f"newest.{name}")) for name in key
    ]
    is_superseded.append(col("rows.version") < col("newest.version"))
    return rows.join(latest_versions, is_superseded, "left_anti").drop("version")


def commit_version(
    updates: DataFrame,
    table_dir: str,
    key: Sequence[str],
    version: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Commit a batch's changed rows as a version, by default the next one, and compact if due.

    Every 8th version compacts the last 8 into ``compacted/<first>-<last>``, every 64th the last 64,
    and so on. The number of directories that ``read_upserted`` opens and the write amplification
    both grow logarithmically with the number of batches. A replay writes to the same directories.
    """
    spark = updates.sparkSession
    if version is None:
        version = max(list_committed_versions(spark, table_dir), default=-1) + 1

    def write_parquet(df: DataFrame, subdir: str) -> None:
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(
            f"{table_dir}/{subdir}"
        )

    write_parquet(updates, f"version={version}")
    span = 1
    while (version + 1) % (span * RUNS_PER_COMPACTION) == 0:
        span *= RUNS_PER_COMPACTION
    first = version + 1 - span
    if span > 1 and not list_committed_dirs(
        spark, f"{table_dir}/compacted/{first}-{version}"
    ):
        compacted = read_upserted(
            spark, table_dir, key, updates.schema, version + 1, since=first
        )
        write_parquet(compacted, f"compacted/{first}-{version}")
