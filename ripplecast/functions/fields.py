"""Parse string fields from input files into typed values. Invalid fields become null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_csv,
    regexp_replace,
    struct,
    to_csv,
    when,
)

# Null markers exported by spreadsheets and DataFrame libraries, matched against the entire field.
MISSING_MARKERS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|\d{8})\z"
_COMPACT_DATE_PATTERN = r"\A(\d{4})(\d\d)(\d\d)\z"


def parse_text(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~field.isin(MISSING_MARKERS), field)


def parse_count(field: Column) -> Column:
    """Parse an int from ASCII digits only, with no sign, space, separator or fraction."""
    return when(field.rlike(r"\A\d+\z"), field.try_cast("int"))


def parse_time(field: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp, trying ``formats`` in order, then ``yyyy-MM-dd HH:mm:ss`` or ``yyyyMMdd``.

    Formats are Spark datetime patterns. Date-only values are parsed as midnight.
    """
    normalized = regexp_replace(field, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    default_parsed = when(
        field.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz")
    )
    custom_parsed = (
        from_csv(field, "time timestamp_ntz", _time_options(fmt)) for fmt in formats
    )
    return coalesce(*(parsed["time"] for parsed in custom_parsed), default_parsed)


def format_time(time_col: Column | str, time_format: str) -> Column:
    """Format a wall-clock timestamp so :func:`parse_time` can read it with the same format."""
    return to_csv(struct(time_col), _time_options(time_format))


def _time_options(time_format: str) -> dict[str, str]:
    # Spark's non-CSV datetime pattern functions use the session time zone, which can have DST gaps.
    return {"timestampNTZFormat": time_format, "sep": "\t", "quote": ""}
