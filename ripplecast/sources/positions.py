"""Row limits in file order, defined by each row's ``folder``, ``file_name`` and ``line_no``.

Both the global and per-group limits avoid a full sort: rows are counted per page of consecutive
lines, and only individual pages are sorted.
"""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from ripplecast.skew import LookupTable

FILE_COLUMNS = ["folder", "file_name"]
POSITION_COLUMNS = [*FILE_COLUMNS, "line_no"]
LINES_PER_PAGE = 50_000


class Head(NamedTuple):
    """A position predicate that selects the first rows, and the number of rows it matches."""

    within: Column
    size: int


def position_columns(df: DataFrame) -> list[str]:
    """Return the file-order columns in ``df``, or an empty list if it was not read from files."""
    return [name for name in POSITION_COLUMNS if name in df.columns]


def find_head(df: DataFrame, limit: int) -> Head:
    """Find the first ``limit`` rows in file order, or all rows if there are fewer.

    The predicate compares positions with literals, so a Parquet scan can skip later rows.
    """
    *file_columns, _ = _file_order_columns(df, limit)
    if limit == 0:
        return Head(lit(False), 0)
    # Every page has at least one row, so the cutoff falls within the first ``limit`` pages.
    pages = (
        _count_rows_per_page(df, file_columns)
        .orderBy(*file_columns, "page")
        .limit(limit)
    )
    head_pages = _with_page_offsets(pages, (), file_columns).filter(
        col("earlier") < limit
    )
    last_page = head_pages.orderBy(desc("earlier")).first()
    row_count = last_page.earlier + last_page.size if last_page else 0
    if row_count < limit:
        return Head(lit(True), row_count)

    position = {name: last_page[name] for name in file_columns}
    first_line = last_page.page * LINES_PER_PAGE
    page_rows = df.filter(
        col("line_no").between(first_line, first_line + LINES_PER_PAGE - 1)
    )
    for name, value in position.items():
        page_rows = page_rows.filter(col(name) == value)
    cutoff = (
        page_rows.select("line_no")
        .orderBy("line_no")
        .offset(limit - last_page.earlier - 1)
        .first()
    )
    return Head(_is_at_or_before({**position, **cutoff.asDict()}), limit)


def limit_per_group(df: DataFrame, limit: int, group_keys: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows per group in file order, with a 1-based ``post_no``."""
    *file_columns, line_column = (
        name for name in _file_order_columns(df, limit) if name not in group_keys
    )
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark applies the group limit on the map side.
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*file_columns, line_column)
        )
        return df.withColumn("post_no", row_number).filter(col("post_no") <= limit)

    page_keys = [*group_keys, *file_columns, "page"]
    pages = _with_page_offsets(
        _count_rows_per_page(df, [*group_keys, *file_columns]), group_keys, file_columns
    )
    row_number = col("earlier") + F.row_number().over(
        Window.partitionBy(*page_keys).orderBy(line_column)
    )
    return (
        LookupTable(pages.filter(col("earlier") < limit), page_keys)
        .attach(_with_page(df), "inner")
        .select(*df.columns, row_number.cast("int").alias("post_no"))
        .filter(col("post_no") <= limit)
    )


def _file_order_columns(df: DataFrame, limit: int) -> list[str]:
    if "line_no" not in df.columns:
        raise ValueError(
            "File order needs rows with a line_no, as the loaders give them"
        )
    if limit < 0:
        raise ValueError(f"A limit cannot be negative: {limit}")
    return position_columns(df)


def _with_page(df: DataFrame) -> DataFrame:
    return df.withColumn("page", expr(f"line_no DIV {LINES_PER_PAGE}"))


def _count_rows_per_page(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _with_page(df).groupBy(*keys, "page").agg(count("*").alias("size"))


def _with_page_offsets(
    pages: DataFrame, group_keys: Sequence[str], file_columns: Sequence[str]
) -> DataFrame:
    running_total = F.sum("size").over(
        Window.partitionBy(*group_keys).orderBy(*file_columns, "page")
    )
    return pages.withColumn("earlier", running_total - col("size"))


def _is_at_or_before(position: Mapping[str, Any]) -> Column:
    predicate = lit(True)
    for name, value in reversed(position.items()):
        predicate = (col(name) < value) | ((col(name) == value) & predicate)
    return predicate
