"""Streaming jobs for the count report feed, where reports may be duplicated, late or unordered."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ripplecast.operators.alignment import filter_non_null_keys
from ripplecast.operators.history import REPORT_ORDER, latest_report_agg
from ripplecast.schema import COUNTS, POST_KEY, TARGETS
from ripplecast.streaming.runner import UpsertJob, deduplicate_stream

_FIELDS = ["post_time", *COUNTS]
# Encodes a report as a numeric array that preserves its order: sort key, has-day flag, day, counts.
_REPORT_EXPR = f"""array(
    timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', counted_at), feed_id,
    int(post_time IS NOT NULL), nvl(unix_date(to_date(post_time)), 0), {", ".join(COUNTS)})"""
_HAS_DAY, _DAY, _FIRST_COUNT = 2, 3, 4


class LatestCounts(UpsertJob):
    """Maintains each post's latest report and its number of distinct ``reports``."""

    keys = POST_KEY

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(filter_non_null_keys(feed).drop("content"), ["feed_id"])
            .groupBy(*POST_KEY)
            .agg(latest_report_agg(_FIELDS), count("*").alias("reports"))
            .select(*POST_KEY, "report.*", "reports")
            .select(*POST_KEY, "feed_id", "counted_at", *_FIELDS, "reports")
        )


class DailyEngagement(UpsertJob):
    """Aggregates post counts and engagement totals by post date, using each post's latest report.

    Per-post state holds the latest report. A newer report emits a retraction of the old counts and
    an addition of the new ones, so each micro-batch processes only the posts it contains.
    """

    keys = ["post_date"]

    def transform(self, feed: DataFrame) -> DataFrame:
        reports = filter_non_null_keys(feed).select(
            *POST_KEY, *REPORT_ORDER, F.expr(_REPORT_EXPR).alias("report")
        )
        preaggregated = reports.mapInArrow(
            _get_latest_reports_per_batch, reports.schema
        ).drop(*REPORT_ORDER)
        return preaggregated.groupBy(*POST_KEY).applyInPandasWithState(
            _update_report_state,
            "sign int, report array<bigint>",
            "report array<bigint>",
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = {
            f"{name}s": f"report[{i}]" for i, name in enumerate(TARGETS, _FIRST_COUNT)
        }
        post_exprs = {
            "posts": "1L",
            "zero_posts": f"bigint({' + '.join(count_exprs.values())} = 0)",
        }
        deltas = batch_df.where(f"report[{_HAS_DAY}] = 1").selectExpr(
            f"date_from_unix_date(int(report[{_DAY}])) AS post_date",
            *(
                f"sign * {expr} AS {name}"
                for name, expr in (post_exprs | count_exprs).items()
            ),
        )
        self.table.replace(
            self.added_to_table(deltas).where("posts > 0"), batch_id=batch_id
        )


def _get_latest_reports_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each post's latest report per Arrow batch, reducing hot-key skew before the shuffle."""
    for batch in batches:
        sorted_batch = batch.sort_by([(name, "ascending") for name in REPORT_ORDER])
        indexed = pa.table(sorted_batch).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        latest_indices = indexed.group_by(POST_KEY, use_threads=False).aggregate(
            [("row", "max")]
        )
        yield sorted_batch.take(latest_indices["row_max"].to_numpy())


def _update_report_state(
    _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest = max(report.tolist() for pdf in pdf_iter for report in pdf["report"].array)
    previous = list(state.getOption or ())
    if [latest] > previous:
        state.update((latest,))
        yield pd.DataFrame(
            {"sign": [1, -1][: 1 + len(previous)], "report": [latest, *previous]}
        )
