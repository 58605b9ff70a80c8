"""Read multiline CSV files in parallel, with multiple tasks per file.

Spark treats these files as non-splittable, because a reader that starts mid-file cannot tell whether
it is inside quotes. There are only two possible start states, so each byte range is scanned under
both, counting the lines that transition into or out of quotes. A prefix scan over the ranges then
resolves the actual start states, and only multiline records are shuffled.
"""

import csv
import logging
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    from_csv,
    last,
    lit,
    monotonically_increasing_id,
    rtrim,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyvane.sources.storage import ensure_checkpoint_dir

logger = logging.getLogger(__name__)

# Column holding the raw text of records with too many or too few fields.
CORRUPT_RECORD_COLUMN = "_broken_record"

# Maximum number of byte ranges (six numbers each) to broadcast when joining them to lines.
MAX_BROADCAST_RANGES = 2_000_000

# Match a line that ends inside quotes: complete fields followed by an unclosed quoted field. A
# quote opens a value only at the start of a field, so the one in 12" pipe is a literal character.
OPEN_QUOTED_VALUE_PATTERN = r'"(?:[^"]++|"")*+'
ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{OPEN_QUOTED_VALUE_PATTERN}"|(?!"))[^,]*+,)*+{OPEN_QUOTED_VALUE_PATTERN}\z'


def count_quote_transitions(
    opens: np.ndarray, stays: np.ndarray, in_quotes: bool
) -> np.ndarray:
    """Return the cumulative count of quote state transitions before each line and after the last.

    ``opens`` and ``stays`` flag the lines that end inside quotes when starting outside and inside,
    respectively. A line resets the state if its flags are equal, and otherwise keeps or toggles it.
    """
    toggles = np.append(0, (opens & ~stays).cumsum())
    last_reset = np.maximum.accumulate(
        np.append(0, (opens == stays) * np.arange(1, len(opens) + 1))
    )
    states = (
        np.append(in_quotes, opens)[last_reset] + toggles - toggles[last_reset]
    ) % 2
    return np.append(0, (np.diff(states) != 0).cumsum())


def _changes_quote_state(in_quotes: Column) -> Column:
    return when(in_quotes, ~col("stays")).otherwise(col("opens"))


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Checkpoint each line with its ``file``, byte range ``start`` and position (``place``).

    ``before`` counts the transitions on preceding lines of the range, for both start states. The
    checkpoint pins the range boundaries, which Spark would otherwise recompute for each query
    based on the cores available at the time.
    """

    @arrow_udf("from_outside long, from_inside long")
    def count_prior_transitions(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        current_range, totals = None, [0, 0]
        for batch in batches:
            files, starts, opens, stays = map(np.asarray, batch)
            boundaries = (
                np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
            )
            prior_counts = np.zeros((2, len(files)), np.int64)
            for lo, hi in pairwise([0, *boundaries, len(files)]):
                if current_range != (files[lo], starts[lo]):
                    current_range = (files[lo], starts[lo])
                    totals = [0, 0]
                for start_state, total in enumerate(totals):
                    in_quotes = (start_state + total) % 2 == 1
                    counts = total + count_quote_transitions(
                        opens[lo:hi], stays[lo:hi], in_quotes
                    )
                    prior_counts[start_state, lo:hi], totals[start_state] = (
                        counts[:-1],
                        counts[-1],
                    )
            yield pa.StructArray.from_arrays(
                list(prior_counts), ["from_outside", "from_inside"]
            )

    ensure_checkpoint_dir(spark)
    line = col("value")
    has_quote = line.contains('"')
    return (
        spark.read.text(path, lineSep="\n")
        .select(
            xxhash64("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("place"),
            line,
            (has_quote & line.rlike(ENDS_IN_QUOTES_PATTERN)).alias("opens"),
            (~has_quote | concat(lit('"'), line).rlike(ENDS_IN_QUOTES_PATTERN)).alias(
                "stays"
            ),
        )
        .withColumn(
            "before",
            count_prior_transitions.asNondeterministic()(
                "file", "start", "opens", "stays"
            ),
        )
        .checkpoint()
    )


def _compute_range_quote_states(lines: DataFrame) -> DataFrame:
    """Compute each byte range's ``begins_inside`` flag and the transitions before it in its file.

    Like a single line, a range either resets, keeps or toggles the quote state.
    """

    def count_transitions(field_name: str, start_state: int) -> Column:
        in_quotes = (col(f"before.{field_name}") + start_state) % 2 == 1
        return count_if(_changes_quote_state(in_quotes)).alias(field_name)

    counts = count_transitions("from_outside", 0), count_transitions("from_inside", 1)
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opens = col("from_outside") % 2
    stays = 1 - col("from_inside") % 2
    last_reset = last(
        when(opens == stays, opens + col("flips")), ignorenulls=True
    ).over(preceding_window)
    transitions = when(col("begins_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )
    return (
        lines.groupBy("file", "start")
        .agg(*counts, F.min("place").alias("first"))
        .withColumn("flips", count_if(opens > stays).over(preceding_window))
        .withColumn("begins_inside", (zeroifnull(last_reset) + col("flips")) % 2 == 1)
        .select(
            "file",
            "start",
            "first",
            "begins_inside",
            zeroifnull(F.sum(transitions).over(preceding_window)).alias("shift"),
            (F.sum(transitions).over(file_window) % 2 == 1).alias("ends_open"),
        )
    )


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that have a header and escape quotes in quoted values by doubling them.

    All columns are strings. An empty field is null if unquoted and an empty string if quoted.
    Records end with LF or CRLF, and blank lines between them are skipped. The raw text of a record
    with the wrong number of fields is kept in an extra column, ``CORRUPT_RECORD_COLUMN``.

    Quotes within unquoted values are literal. If a file ends inside quotes, this falls back to
    Spark's built-in reader, with one task per file. Mismatched headers raise ``ValueError``.
    """
    lines = _scan_lines(spark, path)
    ranges = _compute_range_quote_states(lines).checkpoint()
    if ranges.count() <= MAX_BROADCAST_RANGES:
        ranges = broadcast(ranges)
    before = col("before")
    prior_count = when(col("begins_inside"), before.from_inside).otherwise(
        before.from_outside
    )
    lines = lines.join(ranges, ["file", "start"]).withColumn(
        "crossings", col("shift") + prior_count
    )
    is_header = (col("start") == 0) & (col("place") == col("first"))

    header = when(is_header, rtrim("value", lit("\r")))
    min_header, max_header, ends_in_quotes = lines.agg(
        F.min(header), F.max(header), F.max("ends_open")
    ).first()
    if min_header != max_header:
        raise ValueError(
            f"The files in {path} have different headers: {min_header!r}, {max_header!r}"
        )
    columns = [*next(csv.reader([min_header or ""]), []), CORRUPT_RECORD_COLUMN]
    fields = [f"field_{index}" for index in range(len(columns))]
    schema = StructType([StructField(field, StringType()) for field in fields])
    # Spark reads any string equal to nullValue as null, and the default is the empty string.
    options = {"escape": '"', "nullValue": uuid.uuid4().hex}
    options["columnNameOfCorruptRecord"] = fields[-1]
    if ends_in_quotes:
        logger.warning(
            "%s ends inside quotes, so each of its files is read by one task", path
        )
        return spark.read.csv(
            path, schema, header=True, multiLine=True, **options
        ).toDF(*columns)

    # The n-th multiline record in a file spans transitions 2n to 2n + 1.
    is_single_line = (col("crossings") % 2 == 0) & ~col("opens")
    sorted_lines = sort_array(collect_list(struct("start", "place", "value")))["value"]
    multiline_records = (
        lines.filter(~is_single_line)
        .groupBy("file", shiftright("crossings", 1))
        .agg(array_join(sorted_lines, "\n").alias("value"))
    )
    return (
        lines.filter(is_single_line & ~is_header)
        .select("value")
        .union(multiline_records.select("value"))
        .select(rtrim("value", lit("\r")).alias("value"))
        .filter(col("value") != "")
        .select(from_csv("value", lit(schema.toDDL()), options).alias("record"))
        .select("record.*")
        .toDF(*columns)
    )
