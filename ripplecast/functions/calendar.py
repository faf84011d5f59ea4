"""Date and time parts of wall-clock timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, to_date, trunc

TimestampLike = str | date | datetime


def timestamp_ntz_literal(timestamp: TimestampLike) -> Column:
    """Convert an ISO string, date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(datetime.fromisoformat(str(timestamp)).isoformat()).cast("timestamp_ntz")


def calendar_parts(time_col: str = "post_time") -> dict[str, Column]:
    """Return date, hour, day, month, weekday (Monday is 0) and weekend flag columns by name."""
    return {
        "post_date": to_date(time_col),
        "hour": expr(f"tinyint(hour({time_col}))"),
        "day": expr(f"tinyint(dayofmonth({time_col}))"),
        "month": expr(f"tinyint(month({time_col}))"),
        "dayofweek": expr(f"tinyint(weekday({time_col}))"),
        "is_weekend": expr(f"tinyint(weekday({time_col}) >= 5)"),
    }


def month_start(time_col: str = "post_time") -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(time_col), "month")
