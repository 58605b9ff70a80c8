"""Column expressions for logic that must be consistent across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    date_part,
    hour,
    lit,
    md5,
    minute,
    substring,
    to_date,
    trim,
    unix_date,
    when,
)

DEFAULT_SALT = "my_salt"
NUM_BUCKETS = 100
NUM_CONTROL_BUCKETS = 50


def parse_count(text: Column | str) -> Column:
    """Parse a count from a string column.

    Leading and trailing spaces are ignored. A blank becomes 0, 1 to 18 digits with an optional sign
    become a long, and anything else ('12.0', '1,204', 'n/a') becomes null. A plain cast is not
    equivalent: it rejects blanks, and accepts tabs and line breaks around the digits.
    """
    trimmed = trim(text)
    is_integer = trimmed.rlike(r"\A[+-]?[0-9]{1,18}\z")
    return when(is_integer, trimmed.try_cast("long")).when(trimmed == "", 0)


def to_epoch_hours(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to whole epoch hours, independent of the session time zone."""
    return unix_date(to_date(timestamp)) * 24 + hour(timestamp)


def to_epoch_microseconds(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, independent of the session time zone."""
    minutes = to_epoch_hours(timestamp).cast("long") * 60 + minute(timestamp)
    return minutes * 60_000_000 + (
        date_part(lit("second"), timestamp) * 1_000_000
    ).cast("long")


def assign_experiment_bucket(user_id: Column, salt: str) -> Column:
    """Return the user's bucket: ``md5(concat(user_id, salt))`` as a 128-bit integer, modulo 100.

    Spark has no 128-bit integer type, so the remainder is computed incrementally over 32-bit
    chunks of the digest. Any service can reproduce the bucket from the id and the salt alone.
    """
    digest = md5(concat(user_id.cast("string"), lit(salt)))
    remainder = lit(0)
    for start in range(1, 33, 8):
        chunk = conv(substring(digest, start, 8), 16, 10).cast("long")
        remainder = (remainder * 2**32 + chunk) % NUM_BUCKETS
    return remainder.cast("int")


def assign_experiment_arm(user_id: Column, salt: str) -> Column:
    """Return 'control' for users in the lower half of the buckets and 'test' otherwise."""
    return when(
        assign_experiment_bucket(user_id, salt) < NUM_CONTROL_BUCKETS, "control"
    ).otherwise("test")
