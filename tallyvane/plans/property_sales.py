"""Cleaning, table maintenance and reporting jobs for property sales.

Cleaning truncates sale timestamps to dates, fills missing addresses from other sales of the same
parcel, recodes the vacancy flag, assigns row numbers to duplicates, and splits both addresses into
fields. Strings are compared exactly and never trimmed. Sale dates may be timestamps or strings
matching ``DATE_PATTERNS`` or ``ISO_DATE_PATTERNS``. Any other string is rejected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    min_by,
    nullif,
    percentile_approx,
    pmod,
    regexp_extract,
    row_number,
    sequence,
    size,
    split,
    struct,
    to_date,
    trim,
    trunc,
    try_element_at,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from tallyvane.operators.running import with_running_sum
from tallyvane.sources.history import Delete, TableHistory, Update
from tallyvane.sources.quoted_text import CORRUPT_RECORD_COLUMN, read_quoted_csv
from tallyvane.sources.schemas import SCHEMAS, validate_input_schemas
from tallyvane.sources.storage import (
    commit_version,
    ensure_checkpoint_dir,
    get_latest_version_dir,
    new_work_dir,
    get_next_version_dir,
    read_upserted,
)

SALE_COLUMNS = SCHEMAS["property_sales"].fieldNames()
ADDRESS_FIELDS = [
    "property_street",
    "property_city",
    "owner_street",
    "owner_city",
    "owner_state",
]
CLEANED_COLUMNS = [*SALE_COLUMNS, *ADDRESS_FIELDS, "row_num"]

# Rows that match on these columns after standardization are duplicates.
DUPLICATE_KEY = [
    "parcel_id",
    "property_address",
    "sale_price",
    "sale_date",
    "legal_reference",
]

# A duplicate group is numbered across multiple tasks if it exceeds SKEWED_GROUP_ROWS and is among
# the MAX_SKEWED_GROUPS largest. Any other group is small or holds under 1/10,000 of the table.
SKEWED_GROUP_ROWS = 10_000
MAX_SKEWED_GROUPS = 10_000

# Approximate rows per block on each side of the self-join in the address preview.
SIBLING_BLOCK_ROWS = 500

PRICE_PERCENTILES = (10, 25, 50, 75, 90, 99)

# Regexes for the export's date formats, mapped to their (year, month, day) capture group indices.
DATE_PATTERNS = {
    r"(\d{4})-(\d\d)-(\d\d) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d": (1, 2, 3),
    r"([A-Z][a-z]+) (\d\d?), (\d{4})": (3, 1, 2),
    r"(\d\d?)/(\d\d?)/(\d{4})": (3, 1, 2),
    r"(\d{4})(\d\d)(\d\d)": (1, 2, 3),
}
# Tables may also contain ISO dates, optionally with a time of any precision but no time zone.
ISO_DATE_PATTERNS = {
    r"(\d{4})-(\d\d)-(\d\d)(?:[ T](?:[01]\d|2[0-3])(?::[0-5]\d){1,2}(?:\.\d+)?)?": (
        1,
        2,
        3,
    ),
}
MONTH_NAMES = """
    January February March April May June July August September October November December
""".split()


# Cleaning steps


def parse_sale_date(
    text: Column, patterns: Mapping[str, tuple] = DATE_PATTERNS
) -> Column:
    """Parse a date string using ``patterns``, returning null for unmatched or invalid dates.

    Spark's datetime patterns are avoided because they raise errors on some near matches.
    """
    candidates = []
    for pattern, groups in patterns.items():
        anchored = rf"\A{pattern}\z"
        year, month, day = (regexp_extract(text, anchored, group) for group in groups)
        month = coalesce(month.try_cast("int"), array_position(lit(MONTH_NAMES), month))
        candidates.append(when(text.rlike(anchored), concat_ws("-", year, month, day)))
    return coalesce(*candidates).try_cast("date")


def validate_sales(sales: DataFrame) -> DataFrame:
    """Parse any string sale dates, then validate the raw sales against their declared schema.

    Unparseable dates raise an error, since nulling them could make distinct sales look identical.
    """
    if (
        "sale_date" in sales.columns
        and sales.schema["sale_date"].dataType == StringType()
    ):
        text = col("sale_date")
        parsed = parse_sale_date(text, DATE_PATTERNS | ISO_DATE_PATTERNS)
        if (
            invalid_rows := sales.filter(text.isNotNull() & parsed.isNull())
            .select(text)
            .take(3)
        ):
            examples = ", ".join(repr(row.sale_date) for row in invalid_rows)
            raise ValueError(
                f"property_sales.sale_date holds text that names no day: {examples}"
            )
        sales = sales.withColumn("sale_date", parsed)
    validate_input_schemas(property_sales=sales)
    return sales


def recode_vacant_flag(flag: Column) -> Column:
    """Map 'Y' and 'N' (case-insensitive) to 'Yes' and 'No', leaving other values unchanged."""
    return (
        when(flag.isin("Y", "y"), "Yes").when(flag.isin("N", "n"), "No").otherwise(flag)
    )


def recode_vacant_flags(sales: DataFrame) -> DataFrame:
    """Apply ``recode_vacant_flag`` to every sale."""
    return sales.withColumn("sold_as_vacant", recode_vacant_flag(col("sold_as_vacant")))


def drop_time_of_day(sales: DataFrame) -> DataFrame:
    """Truncate ``sale_date`` to a date."""
    return sales.withColumn("sale_date", to_date("sale_date"))


def fill_missing_addresses(sales: DataFrame) -> DataFrame:
    """Return the sales with a null property address, filled with the parcel's minimum, if any.

    Aggregating avoids a pairwise self-join, and only the sales missing an address are joined.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    address = col("property_address")
    # Checkpoint the lookup first: AQE cannot split a skewed partition in a join that reads
    # directly from an aggregation on the same key.
    address_lookup = (
        sales.filter(col("parcel_id").isNotNull())
        .groupBy("parcel_id")
        .agg(
            F.min(address).alias("property_address"),
            bool_or(address.isNull()).alias("has_gap"),
        )
        .filter(col("has_gap"))
        .drop("has_gap")
        .checkpoint()
    )
    return (
        sales.filter(address.isNull())
        .drop("property_address")
        .join(address_lookup, "parcel_id", "left")
    )


def standardize_sales(sales: DataFrame) -> DataFrame:
    """Drop the time of day, recode the vacancy flag and fill missing property addresses."""
    return (
        sales.filter(col("property_address").isNotNull())
        .unionByName(fill_missing_addresses(sales))
        .transform(drop_time_of_day)
        .transform(recode_vacant_flags)
    )


def number_duplicates(
    sales: DataFrame, large_group_rows: int = SKEWED_GROUP_ROWS
) -> DataFrame:
    """Add a 1-based ``row_num`` within each duplicate group, ordered by ``unique_id``.

    Nearly all groups have one or two rows and use a regular window. The few skewed groups are
    detected by counting rows per 8-byte key hash and are numbered using range partitioning.
    """
    key_hash = xxhash64(*DUPLICATE_KEY)
    skewed_groups = (
        sales.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(col("count") > large_group_rows)
        .orderBy(desc("count"))
        .take(MAX_SKEWED_GROUPS)
    )
    is_skewed = key_hash.isin([group.key_hash for group in skewed_groups])

    window = Window.partitionBy(*DUPLICATE_KEY).orderBy("unique_id")
    numbered = sales.filter(~is_skewed).withColumn(
        "row_num", row_number().over(window).cast("long")
    )
    if not skewed_groups:
        return numbered
    numbered_by_range = with_running_sum(
        sales.filter(is_skewed), "row_num", lit(1), ["unique_id"], DUPLICATE_KEY
    )
    return numbered.unionByName(numbered_by_range)


def split_addresses(sales: DataFrame) -> DataFrame:
    """Split the property and owner addresses into the five ``ADDRESS_FIELDS``.

    The property address is split on its first comma. The owner address is split on every comma and
    period and parsed from the right; if it has more than four parts, all owner fields are null.
    """
    property_parts = split("property_address", ",", 2)
    raw_owner_parts = split("owner_address", "[,.]")
    owner_parts = when(size(raw_owner_parts) <= 4, raw_owner_parts)
    return sales.withColumns(
        {
            "property_street": get(property_parts, 0),
            "property_city": get(property_parts, 1),
            "owner_street": nullif(try_element_at(owner_parts, lit(-3)), lit("")),
            "owner_city": nullif(try_element_at(owner_parts, lit(-2)), lit("")),
            "owner_state": nullif(try_element_at(owner_parts, lit(-1)), lit("")),
        }
    )


def clean_and_deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Clean and deduplicate raw sales, keeping the lowest ``unique_id`` and a ``copies`` count.

    Aggregating avoids row numbering and reduces large groups before the shuffle.
    """
    return (
        standardize_sales(sales)
        .groupBy(*DUPLICATE_KEY)
        .agg(
            F.min("unique_id").alias("unique_id"),
            min_by("sold_as_vacant", "unique_id").alias("sold_as_vacant"),
            min_by("owner_address", "unique_id").alias("owner_address"),
            count("*").alias("copies"),
        )
        .transform(split_addresses)
        .select(*SALE_COLUMNS, *ADDRESS_FIELDS, "copies")
    )


# CSV ingestion


def import_sales_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``property_sales.csv`` and return every sale with its parsed date and ``date_status``.

    ``read_quoted_csv`` reads even a single file in parallel. A record is written to
    ``quarantined_sales``, with its raw text and ``problem``, if its date is 'malformed', its ID or
    price cannot be parsed, or it has the wrong number of fields. Valid records are written to
    ``property_sales.parquet``, so the output directory can serve as input to the other jobs.
    Both outputs are overwritten, making reruns idempotent.
    """
    output_dir = output_dir or new_work_dir(spark)
    export = read_quoted_csv(spark, f"{input_dir}/property_sales.csv")
    csv_columns = [name.replace("sale_date", "sale_date_text") for name in SALE_COLUMNS]
    if missing := [name for name in csv_columns if name not in export.columns]:
        raise ValueError(f"The sales export is missing columns: {', '.join(missing)}")

    date_status = (
        when(col("sale_date_text").isNull(), "missing")
        .when(col("sale_date").isNull(), "malformed")
        .otherwise("ok")
    )
    quarantine_reason = (
        when(col("record_text").isNotNull(), "record")
        .when(col("unique_id").isNull(), "unique_id")
        .when(col("date_status") == "malformed", "sale_date")
        .when(
            col("sale_price").isNull() & col("sale_price_text").isNotNull(),
            "sale_price",
        )
    )
    sales = (
        export.select(*csv_columns, col(CORRUPT_RECORD_COLUMN).alias("record_text"))
        .withColumnsRenamed(
            {name: f"{name}_text" for name in ("unique_id", "sale_price")}
        )
        .withColumns(
            {
                "unique_id": col("unique_id_text").try_cast("long"),
                "sale_date": parse_sale_date(col("sale_date_text")),
                "sale_price": col("sale_price_text").try_cast("double"),
            }
        )
        .withColumn("date_status", date_status)
        .withColumn("problem", quarantine_reason)
        .checkpoint()
    )
    raw_columns = ["unique_id_text", "sale_price_text", "record_text"]
    quarantined = sales.filter(col("problem").isNotNull()).select(
        *csv_columns, *raw_columns, "problem"
    )
    quarantined.write.mode("overwrite").parquet(f"{output_dir}/quarantined_sales")
    valid_sales = (
        sales.filter(col("problem").isNull())
        .withColumn("sale_date", col("sale_date").cast("timestamp_ntz"))
        .select(*SALE_COLUMNS)
    )
    valid_sales.write.mode("overwrite").parquet(f"{output_dir}/property_sales.parquet")
    insert_at = csv_columns.index("sale_date_text") + 1
    return sales.select(
        *csv_columns[:insert_at], "sale_date", "date_status", *csv_columns[insert_at:]
    )


# Batch cleaning jobs


def clean_property_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all sales and write the ``cleaned_sales`` table. No rows are dropped."""
    output_dir = output_dir or new_work_dir(spark)
    sales = validate_sales(spark.read.parquet(f"{input_dir}/property_sales.parquet"))

    # Checkpoint the standardized sales because row numbering reads them twice. Split addresses
    # last to keep five string columns out of the shuffle.
    cleaned = (
        sales.select(*SALE_COLUMNS)
        .transform(standardize_sales)
        .checkpoint()
        .transform(number_duplicates)
        .transform(split_addresses)
        .select(*CLEANED_COLUMNS)
    )
    cleaned.write.mode("overwrite").parquet(f"{output_dir}/cleaned_sales")
    return spark.read.parquet(f"{output_dir}/cleaned_sales")


def dedupe_property_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``deduplicated_sales``: the first record and row count of each duplicate group."""
    output_dir = output_dir or new_work_dir(spark)
    sales = validate_sales(spark.read.parquet(f"{input_dir}/property_sales.parquet"))

    clean_and_deduplicate_sales(sales).write.mode("overwrite").parquet(
        f"{output_dir}/deduplicated_sales"
    )
    return spark.read.parquet(f"{output_dir}/deduplicated_sales")


# Incremental upserts into the cleaned table

# The merged table retains each sale's source address, because a later batch may replace a filled
# address but not an original one.
MERGED_SALES_SCHEMA = """
    unique_id bigint, parcel_id string, property_address string, sale_date date,
    sale_price double, legal_reference string, sold_as_vacant string, owner_address string,
    property_street string, property_city string, owner_street string, owner_city string,
    owner_state string, row_num bigint, delivered_address string
"""


def merge_sales_delivery(batch: DataFrame, table_dir: str) -> None:
    """Upsert raw sales into a cleaned table by ``unique_id`` and recompute the affected rows.

    Address fills and duplicate row numbers are scoped to a parcel, so only parcels affected by the
    batch are reprocessed. Only changed rows are written, and they are committed atomically as one
    new version. The merge is idempotent: a batch that is already in the table writes nothing, so
    an interrupted run can be recovered by replaying all batches.
    """
    spark = batch.sparkSession
    batch = validate_sales(batch)
    ensure_checkpoint_dir(spark)
    schema = StructType.fromDDL(MERGED_SALES_SCHEMA)

    target = (
        read_upserted(spark, table_dir, ["unique_id"], schema)
        .withColumn("stored_result", struct("property_address", "row_num"))
        .withColumn("property_address", col("delivered_address"))
        .select(*SALE_COLUMNS, "stored_result")
    )
    stored_sales = target.select(
        "unique_id", struct(*SALE_COLUMNS).alias("stored_sale")
    )
    upserts = (
        batch.select(*SALE_COLUMNS)
        .transform(drop_time_of_day)
        .transform(recode_vacant_flags)
        .join(stored_sales, "unique_id", "left")
        .filter(~struct(*SALE_COLUMNS).eqNullSafe(col("stored_sale")))
        .checkpoint()
    )
    if upserts.isEmpty():
        return

    # An update may change a sale's parcel_id, which also affects its previous parcel.
    old_parcels = upserts.filter(col("stored_sale").isNotNull()).select(
        "stored_sale.parcel_id"
    )
    affected_parcels = (
        upserts.select("parcel_id")
        .union(old_parcels)
        .distinct()
        .toDF("touched")
        .checkpoint()
    )
    affected_sales = (
        target.join(
            affected_parcels, col("parcel_id").eqNullSafe(col("touched")), "left_semi"
        )
        .join(upserts, "unique_id", "left_anti")
        .unionByName(upserts.drop("stored_sale"), allowMissingColumns=True)
        .withColumn("delivered_address", col("property_address"))
        .checkpoint()
    )
    changed_sales = (
        affected_sales.transform(standardize_sales)
        .transform(number_duplicates)
        .filter(~struct("property_address", "row_num").eqNullSafe(col("stored_result")))
        .transform(split_addresses)
        .select(*schema.fieldNames())
    )
    commit_version(changed_sales, table_dir, ["unique_id"])


def merge_new_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge sales into the ``merged_sales`` table in yearly batches, with null dates last.

    The result matches running ``clean_property_sales`` on the full input.
    """
    table_dir = f"{output_dir or new_work_dir(spark)}/merged_sales"
    sales = validate_sales(spark.read.parquet(f"{input_dir}/property_sales.parquet"))

    years = sales.select(F.year("sale_date").alias("year")).distinct()
    for (year,) in years.orderBy(asc_nulls_last("year")).collect():
        merge_sales_delivery(
            sales.filter(F.year("sale_date").eqNullSafe(year)), table_dir
        )

    merged = read_upserted(
        spark, table_dir, ["unique_id"], StructType.fromDDL(MERGED_SALES_SCHEMA)
    )
    return merged.select(*CLEANED_COLUMNS)


# Schema migrations


@dataclass(frozen=True)
class AddColumn:
    """Add a null-filled column if it does not already exist."""

    name: str
    data_type: str


@dataclass(frozen=True, eq=False)
class UpdateColumn:
    """Update a column in rows matching ``condition`` (all by default), preserving its type."""

    name: str
    value: Column
    condition: Column | None = None


@dataclass(frozen=True)
class DropColumn:
    """Drop a column if it exists."""

    name: str


def migrate_sales_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    changes: Sequence[AddColumn | UpdateColumn | DropColumn] | None = None,
) -> DataFrame:
    """Apply ``changes`` in order to the ``migrated_sales`` table.

    The first migration reads the raw sales; later ones read the latest table version. All changes
    run in a single pass that writes a new version, so readers see the old version until the new
    one is complete. The default changes add columns for the converted sale date and property city.
    """
    table_dir = f"{output_dir or new_work_dir(spark)}/migrated_sales"
    if changes is None:
        address = col("property_address")
        changes = [
            UpdateColumn("sale_date", to_date("sale_date")),
            AddColumn("sale_date_converted", "date"),
            AddColumn("sale_date2", "date"),
            AddColumn("property_city", "string"),
            DropColumn("sale_date2"),
            DropColumn("sale_date_converted1"),
            UpdateColumn("sale_date_converted", to_date("sale_date")),
            UpdateColumn(
                "property_city", split(address, ",", 2)[1], address.contains(",")
            ),
        ]

    table = spark.read.parquet(
        get_latest_version_dir(spark, table_dir)
        or f"{input_dir}/property_sales.parquet"
    )
    # Match Spark's column name resolution, which is case-insensitive by default.
    normalize = (
        str
        if spark.conf.get("spark.sql.caseSensitive").lower() == "true"
        else str.lower
    )
    for change in changes:
        existing_columns = {normalize(name): name for name in table.columns}
        match change:
            case AddColumn(name, data_type):
                if normalize(name) not in existing_columns:
                    table = table.withColumn(name, lit(None).cast(data_type))
            case UpdateColumn(name, value, condition):
                if normalize(name) not in existing_columns:
                    raise ValueError(f"Cannot update the missing column {name}")
                name = existing_columns[normalize(name)]
                value = value.cast(table.schema[name].dataType)
                if condition is not None:
                    value = when(condition, value).otherwise(col(name))
                table = table.withColumn(name, value)
            case DropColumn(name):
                table = table.drop(name)
            case _:
                raise TypeError(f"Not a table change: {change!r}")

    version_dir = get_next_version_dir(spark, table_dir)
    table.write.mode("overwrite").parquet(version_dir)
    return spark.read.parquet(version_dir)


# Versioned cleaning with a change log


def repeated_entries(sales: DataFrame) -> DataFrame:
    """Return the sales that duplicate one with a lower ``unique_id``, ignoring time of day."""
    key = [to_date(name) if name == "sale_date" else name for name in DUPLICATE_KEY]
    first_ids = sales.groupBy(*key).agg(F.min("unique_id").alias("unique_id"))
    return sales.join(first_ids.select("unique_id"), "unique_id", "left_anti")


CLEANING_MIGRATIONS = (
    Update("drop_times_of_day", drop_time_of_day),
    Update("fill_addresses", fill_missing_addresses),
    Update("recode_vacant_flags", recode_vacant_flags),
    Delete("delete_repeated_entries", repeated_entries),
)


def update_sales_with_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    changes: Sequence[Update | Delete] = CLEANING_MIGRATIONS,
    rows_per_file: int = 250_000,
) -> DataFrame:
    """Apply each change as a new version of ``sales_history`` and return the change log.

    The first run writes the raw sales as version 0. A change rewrites only the files containing
    updated or deleted rows. Use ``TableHistory.read`` to read any version by number.

    ``changes`` must list the table's full history. Changes already applied are matched by name
    and skipped, so an interrupted run can be retried and new changes can be appended later.
    """
    table = TableHistory(
        spark, f"{output_dir or new_work_dir(spark)}/sales_history", "unique_id"
    )
    if not table.versions():
        sales = validate_sales(
            spark.read.parquet(f"{input_dir}/property_sales.parquet")
        )
        table.create(sales.select(*SALE_COLUMNS), rows_per_file)

    committed_versions = table.versions()
    for version, change in enumerate(changes, 1):
        if version not in committed_versions:
            table.apply(change)
        elif (applied := table.manifest(version).change) != change.name:
            raise ValueError(
                f"Version {version} was made by {applied!r}, not by {change.name!r}"
            )
    return table.change_log().select(
        "version", "unique_id", "change", *SALE_COLUMNS[1:]
    )


# Data quality reports


def missing_address_siblings(
    spark: SparkSession, input_dir: str, block_rows: int = SIBLING_BLOCK_ROWS
) -> DataFrame:
    """Preview address fills by pairing each sale missing an address with its parcel's other sales.

    Each parcel inherently produces (sales without an address) x (sales) pairs, so large parcels
    are salted into a grid of blocks, each small enough for one task. Cleaning itself never builds
    these pairs. See ``parcel_address_conflicts`` for a summary with one row per parcel.
    """
    sales = spark.read.parquet(f"{input_dir}/property_sales.parquet")
    ensure_checkpoint_dir(spark)
    is_missing = col("property_address").isNull()

    grid_sizes = (
        sales.filter(col("parcel_id").isNotNull())
        .groupBy("parcel_id")
        .agg(
            ceil(count_if(is_missing) / block_rows).alias("grid_rows"),
            ceil(count("*") / block_rows).alias("grid_columns"),
        )
        .filter(col("grid_rows") > 0)
        .checkpoint()
    )
    sales_with_grid = sales.join(grid_sizes, "parcel_id")
    missing = sales_with_grid.filter(is_missing).select(
        "parcel_id",
        pmod(xxhash64("unique_id"), "grid_rows").alias("grid_row"),
        explode(sequence(lit(0), col("grid_columns") - 1)).alias("grid_column"),
        "unique_id",
    )
    siblings = sales_with_grid.select(
        "parcel_id",
        explode(sequence(lit(0), col("grid_rows") - 1)).alias("grid_row"),
        pmod(xxhash64("unique_id"), "grid_columns").alias("grid_column"),
        col("unique_id").alias("sibling_id"),
        col("property_address").alias("proposed_address"),
    )

    # An explicit partition count stops AQE from coalescing small partitions with large join output.
    join_keys = ["parcel_id", "grid_row", "grid_column"]
    return (
        siblings.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *join_keys
        )
        .join(missing, join_keys)
        .filter(col("unique_id") != col("sibling_id"))
        .select("unique_id", "sibling_id", "parcel_id", "proposed_address")
    )


def parcel_address_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return parcels with missing addresses and either zero or multiple distinct fill values."""
    sales = spark.read.parquet(f"{input_dir}/property_sales.parquet")
    address = col("property_address")
    conflict_type = when(col("address_count") == 0, "no_donor").otherwise("ambiguous")
    return (
        sales.filter(col("parcel_id").isNotNull())
        .groupBy("parcel_id", "property_address")
        .count()
        .groupBy("parcel_id")
        .agg(
            F.sum("count").alias("sale_count"),
            F.sum(when(address.isNull(), col("count"))).alias("missing_count"),
            count(address).alias("address_count"),
            F.min(address).alias("chosen_address"),
        )
        .filter((col("missing_count") > 0) & (col("address_count") != 1))
        .select(
            "parcel_id",
            "sale_count",
            "missing_count",
            "address_count",
            conflict_type.alias("problem"),
            "chosen_address",
        )
    )


def vacant_flag_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each vacancy flag before and after recoding, and rank by ascending frequency.

    Only non-null values are counted, so the null flag appears with a count of 0.
    """
    sales = spark.read.parquet(f"{input_dir}/property_sales.parquet")
    ensure_checkpoint_dir(spark)
    flag = col("sold_as_vacant")

    counts = (
        sales.groupBy(flag.alias("raw"))
        .agg(count(flag).alias("raw_count"))
        .withColumn("recoded", recode_vacant_flag(col("raw")))
        .unpivot("raw_count", ["raw", "recoded"], "stage", "sold_as_vacant")
        .groupBy("stage", "sold_as_vacant")
        .agg(F.sum("raw_count").alias("value_count"))
        .checkpoint()
    )
    # Counts summing to n have at most about sqrt(2n) distinct values, which bounds the window size.
    running_count = F.sum("count").over(
        Window.partitionBy("stage").orderBy("value_count")
    )
    ranks = (
        counts.groupBy("stage", "value_count")
        .count()
        .withColumn("position", running_count - col("count") + 1)
    )
    return counts.join(ranks, ["stage", "value_count"]).select(
        "stage", "sold_as_vacant", "value_count", "position"
    )


def cleaning_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows that each cleaning step changes or cannot fix, by sale year.

    Audit flags are added before cleaning, which avoids a join back to the raw data.
    """
    sales = validate_sales(spark.read.parquet(f"{input_dir}/property_sales.parquet"))
    address = col("property_address")
    flag = col("sold_as_vacant")

    cleaned = (
        sales.withColumns(
            {
                "had_time": col("sale_date")
                != to_date("sale_date").cast("timestamp_ntz"),
                "had_no_address": address.isNull(),
                "had_short_flag": flag != recode_vacant_flag(flag),
            }
        )
        .transform(standardize_sales)
        .transform(split_addresses)
    )
    has_null_owner_field = (
        col("owner_street").isNull()
        | col("owner_city").isNull()
        | col("owner_state").isNull()
    )
    audit_checks = {
        "times_dropped": col("had_time"),
        "addresses_filled": col("had_no_address") & address.isNotNull(),
        "addresses_still_missing": address.isNull(),
        "cities_missing": address.isNotNull() & col("property_city").isNull(),
        "owners_incomplete": col("owner_address").isNotNull() & has_null_owner_field,
        "flags_recoded": col("had_short_flag"),
    }
    counts_per_sale = cleaned.groupBy(*DUPLICATE_KEY).agg(
        count("*").alias("entries"),
        *[count_if(condition).alias(name) for name, condition in audit_checks.items()],
    )
    return counts_per_sale.groupBy(F.year("sale_date").alias("sale_year")).agg(
        F.sum("entries").alias("sale_count"),
        *[F.sum(name).alias(name) for name in audit_checks],
        F.sum(col("entries") - 1).alias("duplicates"),
    )


# Reports on the deduplicated sales


def city_monthly_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the sale count, total price and exact median price per city and month.

    Spark's ``median`` buffers all of a group's prices in one task's memory. Instead, this ranks
    the distinct prices across tasks and averages the prices at the two middle ranks.
    """
    sales = validate_sales(spark.read.parquet(f"{input_dir}/property_sales.parquet"))
    ensure_checkpoint_dir(spark)

    # Wrapping city and month in a struct makes the join below null-safe.
    market_key = struct(
        nullif(upper(trim("property_city")), lit("")).alias("city"),
        trunc("sale_date", "month").alias("sale_month"),
    )
    price_counts = (
        clean_and_deduplicate_sales(sales)
        .groupBy(market_key.alias("market"), "sale_price")
        .agg(
            count("*").alias("sales"),
            count("sale_price").alias("priced"),
            count_if(col("sold_as_vacant") == "Yes").alias("vacant"),
        )
        .checkpoint()
    )
    market_sizes = (
        price_counts.groupBy("market").agg(F.sum("priced").alias("size")).checkpoint()
    )
    ranked = with_running_sum(
        price_counts, "last_rank", col("priced"), ["sale_price"], ["market"]
    )

    price = col("sale_price")
    midpoint = col("size") / 2
    lower_median = F.min(when(col("last_rank") >= midpoint, price))
    upper_median = F.min(when(col("last_rank") > midpoint, price))
    return (
        ranked.join(market_sizes, "market")
        .groupBy("market.city", "market.sale_month")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum("vacant").alias("vacant_count"),
            F.sum(price * col("priced")).alias("total_price"),
            (lower_median / 2 + upper_median / 2).alias("median_price"),
        )
    )


def approx_sale_price_quantiles(
    spark: SparkSession, input_dir: str, percentiles: Sequence[int] = PRICE_PERCENTILES
) -> DataFrame:
    """Estimate yearly price percentiles as observed prices with at most 0.01% rank error."""
    sales = validate_sales(spark.read.parquet(f"{input_dir}/property_sales.parquet"))
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        clean_and_deduplicate_sales(sales)
        .dropna(subset=["sale_date", "sale_price"])
        .groupBy(F.year("sale_date").alias("sale_year"))
        .agg(
            count("*").alias("sale_count"),
            percentile_approx("sale_price", probabilities, accuracy=10_000).alias(
                "price"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select("sale_year", "sale_count", inline(arrays_zip("percentile", "price")))
        .select("sale_year", "percentile", "sale_count", "price")
    )
