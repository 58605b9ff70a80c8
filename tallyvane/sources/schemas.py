"""Declared schemas of the input tables, and the schema validation that jobs run at startup."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

SCHEMAS = {
    "property_sales": (
        StructType()
        .add("unique_id", LongType())
        .add("parcel_id", StringType())
        .add("property_address", StringType())
        .add("sale_date", TimestampNTZType())
        .add("sale_price", DoubleType())
        .add("legal_reference", StringType())
        .add("sold_as_vacant", StringType())
        .add("owner_address", StringType())
    ),
    "case_reports": (
        StructType()
        .add("location", StringType())
        .add("date", TimestampNTZType())
        .add("continent", StringType())
        .add("population", DoubleType())
        .add("total_cases", DoubleType())
        .add("new_cases", DoubleType())
        .add("total_deaths", StringType())
        .add("new_deaths", StringType())
    ),
    "vaccination_reports": (
        StructType()
        .add("location", StringType())
        .add("date", TimestampNTZType())
        .add("new_vaccinations", StringType())
    ),
    "user_profiles": (
        StructType()
        .add("user_id", LongType())
        .add("gender", IntegerType())
        .add("age", IntegerType())
        .add("country", StringType())
        .add("city", StringType())
        .add("exp_group", IntegerType())
        .add("os", StringType())
        .add("source", StringType())
    ),
    "posts": (
        StructType()
        .add("post_id", LongType())
        .add("text", StringType())
        .add("topic", StringType())
    ),
    "feed_events": (
        StructType()
        .add("ts", TimestampNTZType())
        .add("user_id", LongType())
        .add("post_id", LongType())
        .add("action", StringType())
        .add("target", IntegerType())
    ),
    "feed_requests": (
        StructType()
        .add("request_id", LongType())
        .add("user_id", LongType())
        .add("request_ts", TimestampNTZType())
        .add("max_posts", IntegerType())
    ),
    "served_posts": (
        StructType()
        .add("user_id", LongType())
        .add("served_ts", TimestampNTZType())
        .add("arm", StringType())
        .add("slot", IntegerType())
        .add("post_id", LongType())
    ),
    "word_lemmas": StructType().add("form", StringType()).add("lemma", StringType()),
    "stop_words": StructType().add("word", StringType()),
    "encoder_vocab": (
        StructType()
        .add("token_id", LongType())
        .add("token", StringType())
        .add("vector", ArrayType(FloatType()))
    ),
    "ranker_trees": (
        StructType()
        .add("tree_id", LongType())
        .add("arm", StringType())
        .add("feature_1", StringType())
        .add("category_1", StringType())
        .add("threshold_1", DoubleType())
        .add("feature_2", StringType())
        .add("category_2", StringType())
        .add("threshold_2", DoubleType())
        .add("leaves", ArrayType(DoubleType()))
    ),
}

# A date is equivalent to a midnight timestamp. Accepting it lets jobs reprocess cleaned tables.
COMPATIBLE_TYPES = {"timestamp_ntz": "date"}


def validate_input_schemas(**tables: DataFrame) -> None:
    """Validate DataFrames, passed by table name, against their declared schemas.

    Raises a single ``ValueError`` listing every missing column and type mismatch in all tables, so
    that they can be fixed together. Extra columns are allowed. No data is read.
    """
    errors = []
    for table_name, df in tables.items():
        actual = dict(df.dtypes)
        declared = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[table_name]
        }
        missing_columns = [column for column in declared if column not in actual]
        if missing_columns:
            errors.append(
                f"{table_name} is missing columns: {', '.join(missing_columns)}"
            )
        errors.extend(
            f"{table_name}.{column} is {actual[column]}, expected {expected}"
            for column, expected in declared.items()
            if column in actual
            and actual[column] not in (expected, COMPATIBLE_TYPES.get(expected))
        )
    if errors:
        raise ValueError("; ".join(errors))
