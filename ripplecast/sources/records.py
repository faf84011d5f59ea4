"""Parse tab-separated text into typed posts, tagging each rejected record with a ``reason``.

Fields are split with string functions because the CSV reader does not track line numbers,
accepts counts such as ``+1`` and cannot report why a record is malformed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode_outer,
    expr,
    get,
    isnull,
    lit,
    size,
    split,
    transform,
    when,
)

from ripplecast.functions.fields import parse_count, parse_text, parse_time
from ripplecast.functions.quoting import has_unclosed_quote, split_fields, unquote
from ripplecast.functions.text import text_or_empty
from ripplecast.schema import COUNTS, LABELED_COLUMNS
from ripplecast.sources.lines import WHOLE_FILE, mark_chosen_files
from ripplecast.sources.positions import FILE_COLUMNS

# In order of precedence: a record gets the first reason that applies.
REJECTION_REASONS = ["empty", "unclosed_quote", "long", "bad_count", "bad_time"]

_FIELD_PARSERS = {
    "uid": parse_text,
    "mid": parse_text,
    **dict.fromkeys(COUNTS, parse_count),
    "content": lambda field: text_or_empty(parse_text(field)),
}


def parse_lines(
    lines: DataFrame,
    columns: Sequence[str],
    quoted: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse each line, adding the typed ``columns`` and a rejection ``reason`` (null if valid).

    Quotes are treated as literal characters unless ``quoted`` is set.
    """
    if not quoted:
        fields = split("line_text", "\t", len(columns) + 1)
        return _parse_and_validate_fields(
            _with_fields(lines, fields), columns, lit(False), time_formats
        )
    unquoted = _with_fields(lines, split_fields("line_text")).withColumns(
        {
            "unclosed": has_unclosed_quote(element_at("fields", -1)),
            "fields": transform("fields", unquote),
        }
    )
    return _parse_and_validate_fields(
        unquoted, columns, col("unclosed"), time_formats
    ).drop("unclosed")


def select_valid_posts(records: DataFrame) -> DataFrame:
    """Return the parsed posts that passed validation, keeping their position columns."""
    return records.filter("reason IS NULL").drop("reason", "line_text")


def audit_files(lines: DataFrame, whole_file: str = WHOLE_FILE) -> DataFrame:
    """Return validation metrics for each labeled file, and whether it would be loaded."""
    valid_time = expr("if(reason IS NULL, post_time, NULL)")
    rejection_counts = [
        expr(f"count_if(reason = '{reason}') AS {reason}_lines")
        for reason in REJECTION_REASONS
        if reason != "unclosed_quote"
    ]
    file_stats = (
        parse_lines(lines, LABELED_COLUMNS)
        .groupBy(*FILE_COLUMNS)
        .agg(
            F.count("*").alias("total_lines"),
            *rejection_counts,
            expr("count_if(reason IS NULL) AS good_lines"),
            F.min(valid_time).alias("first_time"),
            F.max(valid_time).alias("last_time"),
        )
    )
    metric_columns = file_stats.drop(*FILE_COLUMNS).columns
    return mark_chosen_files(file_stats, whole_file).select(
        *FILE_COLUMNS, "is_chosen", *metric_columns
    )


def _with_fields(records: DataFrame, fields: Column) -> DataFrame:
    # Use a generator so the array is computed once. With a plain column, predicate pushdown would
    # make a later filter split the record again for every field it references.
    return records.withColumn("fields", explode_outer(array(fields)))


def _parse_and_validate_fields(
    records: DataFrame,
    columns: Sequence[str],
    is_unclosed: Column,
    time_formats: Sequence[str],
) -> DataFrame:
    parsers = {
        **_FIELD_PARSERS,
        "post_time": lambda field: parse_time(field, time_formats),
    }
    typed_columns = {
        name: parsers[name](get("fields", i)) for i, name in enumerate(columns)
    }
    null_count_checks = [f"{count} IS NULL" for count in COUNTS if count in columns]
    rejection_rules = {
        "empty": col("line_text") == "",
        "unclosed_quote": is_unclosed,
        "long": size("fields") > len(columns),
        "bad_count": expr(" OR ".join(null_count_checks) or "false"),
        "bad_time": isnull("post_time"),
    }
    reason = coalesce(
        *[when(rejection_rules[reason], reason) for reason in REJECTION_REASONS]
    )
    return (
        records.withColumns(typed_columns).withColumn("reason", reason).drop("fields")
    )
