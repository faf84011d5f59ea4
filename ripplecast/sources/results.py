"""Read and write results as headerless UTF-8 lines: ``uid<TAB>mid<TAB>forwards,comments,likes``."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr, lit, zeroifnull

from ripplecast.functions.counts import MAX_INT
from ripplecast.schema import POST_KEY, PREDICTIONS
from ripplecast.sources.lines import read_lines
from ripplecast.sources.outputs import replace_outputs
from ripplecast.sources.positions import position_columns
from ripplecast.storage import observe, stage

RESULT_FOLDER = "result"

_RESULT_LINE_PATTERN = r"\A[^\t]++\t[^\t]++\t\d{1,9},\d{1,9},\d{1,9}\z"


def format_result_line() -> Column:
    """Format a row as a result line. Null IDs become empty fields, and no field is quoted."""
    ids = [coalesce(name, lit("")) for name in POST_KEY]
    return concat_ws("\t", *ids, concat_ws(",", *PREDICTIONS))


class WriteStats(NamedTuple):
    """Counts of ``lines`` written and of predicted values ``capped`` at ``MAX_INT``."""

    lines: int
    capped: int


def write_results(
    predictions: DataFrame,
    path: str,
    sort_keys: Sequence[str] = (),
    single_file: bool = False,
) -> WriteStats:
    """Write one line per row to a new folder.

    With ``sort_keys``, the output is globally sorted when part files are read in name order.
    ``single_file`` writes all lines from one task, so use it only for small results.
    """
    capped_count = sum((col(name) == MAX_INT).cast("int") for name in PREDICTIONS)
    lines = predictions.select(
        *sort_keys,
        format_result_line().alias("line_text"),
        capped_count.alias("capped"),
    )
    if single_file:
        lines = lines.repartition(1)
    if sort_keys:
        # A global sort reads its input twice (first to sample range boundaries), so stage it.
        lines = (
            lines.sortWithinPartitions(*sort_keys)
            if single_file
            else stage(lines).orderBy(*sort_keys)
        )
    observed, metrics = observe(
        lines, lines=count("*"), capped=zeroifnull(F.sum("capped"))
    )
    observed.select("line_text").write.text(path)
    return WriteStats(**metrics.get)


def publish_results(
    predictions: DataFrame, output_dir: str, single_file: bool = False
) -> str:
    """Replace the ``result`` folder under ``output_dir`` and return its path."""
    with replace_outputs(
        predictions.sparkSession, output_dir, [RESULT_FOLDER]
    ) as staging_dir:
        sort_keys = position_columns(predictions)
        write_results(
            predictions, f"{staging_dir}/{RESULT_FOLDER}", sort_keys, single_file
        )
    return f"{output_dir}/{RESULT_FOLDER}"


def read_submissions(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union the result lines of multiple runs, with the run name in a ``submission`` column."""
    submissions = [
        read_lines(spark, path)
        .drop("folder")
        .select(lit(name).alias("submission"), "*")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, submissions)


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_well_formed`` and the parsed IDs and predictions, which are null if malformed."""
    uid, mid, counts = _split_three_fields_sql("line_text", "\\t")
    fields = zip(
        [*POST_KEY, *PREDICTIONS],
        [uid, mid, *map(_try_cast_int_sql, _split_three_fields_sql(counts, ","))],
    )
    return lines.withColumn(
        "is_well_formed", col("line_text").rlike(_RESULT_LINE_PATTERN)
    ).withColumns(
        {name: expr(f"if(is_well_formed, {field}, NULL)") for name, field in fields}
    )


def _split_three_fields_sql(text: str, separator: str) -> list[str]:
    # Several times faster than split_part, which compiles a pattern for every row.
    first, first_two, last = (
        f"substring_index({text}, '{separator}', {n})" for n in (1, 2, -1)
    )
    return [first, f"substring_index({first_two}, '{separator}', -1)", last]


def _try_cast_int_sql(text: str) -> str:
    return f"try_cast({text} AS int)"
