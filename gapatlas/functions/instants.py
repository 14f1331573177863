"""UTC date and timestamp expressions, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """Return a datetime as a UTC timestamp literal."""
    return lit(in_utc(moment))


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp expression."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"
    )


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp expression to the hour in UTC."""
    return expr(f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)")
