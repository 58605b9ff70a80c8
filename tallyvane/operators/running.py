"""Running sums over groups too large for one task, also usable for ranks and row numbers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyvane.sources.storage import ensure_checkpoint_dir


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the sum of the non-null ``value`` up to and including each row.

    Equivalent to ``sum(value).over(Window.partitionBy(...).orderBy(...))``, but that window
    processes each group (or the whole table, without ``partition_by``) in a single task. This
    function instead range-partitions the rows evenly, sums within each partition, and offsets
    each group by its total from the preceding partitions.

    Rows that tie in ``order_by`` share a partition and a total, so aggregate them first.
    """
    return with_running_sums(df, {output_col: value}, order_by, partition_by)


def with_running_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_running_sum``, but add several columns without extra shuffles."""
    ensure_checkpoint_dir(df.sparkSession)
    # Range bounds are sampled, so checkpoint to give both downstream branches the same partitions.
    partitioned_df = (
        df.repartitionByRange(*partition_by, *order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn("_group", struct(*partition_by) if partition_by else lit(0))
        .checkpoint()
    )

    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only one group can span each partition boundary, so there are fewer offsets than partitions.
    offset_cols = {name: f"_offset_{name}" for name in values}
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*[F.sum(value).alias(offset_cols[name]) for name, value in values.items()])
        .withColumns(
            {name: F.sum(name).over(offset_window) for name in offset_cols.values()}
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )

    local_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    totals = [
        (col(name) + zeroifnull(offset_cols[name])).alias(name) for name in values
    ]
    return (
        partitioned_df.repartitionById(
            max(1, partitioned_df.rdd.getNumPartitions()), "_range"
        )
        .withColumns(
            {name: F.sum(value).over(local_window) for name, value in values.items()}
        )
        .join(broadcast(offsets_df), ["_group", "_range"], "left")
        .select(*df.columns, *totals)
    )
