"""Broadcast small lookup tables to avoid shuffling the large side of a join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, StringType

# Broadcast threshold, compared with the estimated size of the join's hash table.
MAX_LOOKUP_BYTES = 128 * 2**20
ROW_BYTES, VALUE_BYTES = 64, 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in ``MAX_LOOKUP_BYTES``; otherwise return it unchanged.

    Spark's auto-broadcast threshold considers only the lookup table's size, not the cost of
    shuffling the much larger side. Estimating the size takes an extra scan, so ``df`` should be
    materialised. Supports numeric, string, binary and numeric array columns.
    """
    row_bytes = lit(ROW_BYTES + VALUE_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += VALUE_BYTES * zeroifnull(array_size(field.name))
    table_bytes = df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return broadcast(df) if table_bytes <= MAX_LOOKUP_BYTES else df
