"""Date and wall-clock timestamp helpers.

Every timestamp in the library is a ``timestamp_ntz``. ``date_trunc``, ``unix_timestamp`` and Python
``datetime`` literals apply a time zone conversion and would shift a timestamp that falls in a
daylight-saving gap, so these helpers use only timezone-independent arithmetic.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, lit, timestamp_add, trunc


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, converting a timezone-aware ``dt`` to UTC first."""
    dt = dt.astimezone(UTC) if dt.tzinfo else dt
    return lit(dt.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def truncate_to_date(time_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return col(time_col).cast("date")


def start_of_day(time_col: str) -> Column:
    """Truncate a date or timestamp to midnight."""
    return truncate_to_date(time_col).cast("timestamp_ntz")


def start_of_month(time_col: str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(truncate_to_date(time_col), "month")


def start_of_hour(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(time_col), start_of_day(time_col))


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional wall-clock hours from ``start_col`` to ``end_col``."""
    seconds = (col(end_col) - col(start_col)).cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the last day {end_date} lies before the first day {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def is_on_dates(time_col: str, days: Iterable[date | None]) -> Column:
    """Build a predicate matching timestamps on any of ``days``; ``None`` matches null timestamps.

    Consecutive days are merged into one range predicate on the raw column, which Parquet can use
    to skip row groups; a predicate such as ``date IN (...)`` would scan them all.
    """
    unique_days = set(days)
    predicates = [f"`{time_col}` IS NULL"] if None in unique_days else []
    indexed_days = enumerate(sorted(unique_days - {None}))
    for _, group in groupby(
        indexed_days, key=lambda item: item[1].toordinal() - item[0]
    ):
        consecutive_days = [day for _, day in group]
        predicates.append(
            f"`{time_col}` >= TIMESTAMP_NTZ '{consecutive_days[0]} 00:00:00'"
            f" AND `{time_col}` <= TIMESTAMP_NTZ '{consecutive_days[-1]} 23:59:59.999999'"
        )
    return expr(" OR ".join(predicates) or "false")
