"""Sum fixed-shape NumPy arrays, such as Gram matrices or histograms, over a DataFrame."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Limits on the number and total size of partial sums sent to a single task or the driver.
MAX_FAN_IN = 64
MAX_FAN_IN_BYTES = 128 * 2**20


def sum_arrays(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the sum of ``batch_fn(batch)`` over all batches of ``df``, or zeros if it is empty.

    Each task computes a partial sum of its batches. These are merged by tree aggregation, so the
    load on the driver does not grow with the cluster.
    """

    def accumulate(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for array in arrays:
            total += array
        yield pa.record_batch({"total": [total.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = (total.as_buffer() for batch in batches for total in batch["total"])
        return accumulate(np.frombuffer(total).reshape(shape) for total in totals)

    partials_df = df.mapInArrow(
        lambda batches: accumulate(map(batch_fn, batches)), "total binary"
    )
    n_partitions = df.rdd.getNumPartitions()
    fan_in = min(MAX_FAN_IN, max(2, MAX_FAN_IN_BYTES // (8 * math.prod(shape) + 1)))
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials_df = partials_df.repartition(n_partitions).mapInArrow(
            merge, "total binary"
        )
    arrays = (np.frombuffer(total).reshape(shape) for (total,) in partials_df.collect())
    return sum(arrays, np.zeros(shape))
