"""Column expressions for dates, ages, lap times and audit timestamps."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats or invalid dates."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def age_in_years(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Compute age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = _month_and_day(as_of_date) < _month_and_day(birth_date)
    return F.year(as_of_date) - F.year(birth_date) - before_birthday.cast("int")


def parse_lap_time(text: Column) -> Column:
    """Parse an m:ss.fff or mm:ss.fff lap time to milliseconds, returning null for other formats."""
    minutes = F.substring_index(text, ":", 1).try_cast("bigint")
    milliseconds = F.translate(F.substring_index(text, ":", -1), ".", "").try_cast(
        "bigint"
    )
    return F.when(
        text.rlike(r"\A\d\d?:[0-5]\d\.\d{3}\z"), minutes * 60_000 + milliseconds
    )


def audit_timestamp(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a UTC literal. Naive datetimes are treated as UTC.

    Using a literal gives all tables in a load the same timestamp.
    """
    timestamp = timestamp or datetime.now(timezone.utc)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _month_and_day(date: Column | str) -> Column:
    return F.month(date) * 100 + F.day(date)
