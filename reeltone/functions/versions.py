"""Date conversion and version ordering for messages and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def message_version(*payload_cols: str) -> Column:
    """Build a struct whose maximum is the latest message, ordered by `written_at` (nulls first), then id."""
    return F.struct("written_at", "message_id", *payload_cols)


def label_version() -> Column:
    """Build a struct whose maximum is the latest label, ordered by `labelled_at`, then id."""
    return F.struct("labelled_at", "label_id", "sentiment")
