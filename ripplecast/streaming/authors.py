"""Streaming jobs that incrementally update per-author tables from labeled posts."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    median,
    struct,
    to_date,
)

from ripplecast.operators import histograms as H
from ripplecast.operators.folds import is_recent, union_posts
from ripplecast.operators.predictors import DEFAULT_RULE, QuantileRule, scale_quantiles
from ripplecast.operators.profiles import (
    MEASURES,
    filter_posts_with_author,
    count_quantiles,
)
from ripplecast.schema import COUNTS, PREDICTIONS, TARGETS
from ripplecast.skew import LookupTable
from ripplecast.storage import escape_glob, stage
from ripplecast.streaming.runner import UpsertJob

# Window end for an empty log. Timestamps are stored as ISO strings, which sort chronologically.
_MIN_TIMESTAMP = "0001-01-01 00:00:00"


class AuthorProfiles(UpsertJob):
    """Maintains thirteen statistics per author, including exact medians.

    Per-author state holds a few sums and a value-frequency map for each median, not the posts
    themselves. Partial aggregation before the shuffle limits skew from hot authors.
    """

    keys = ["uid"]

    def transform(self, posts: DataFrame) -> DataFrame:
        agg_exprs = [
            count("*").alias("uid_post_count"),
            *[
                avg(column).alias(f"uid_{name}_mean")
                for name, column in MEASURES.items()
            ],
            *[
                median(column).alias(f"uid_{name}_median")
                for name, column in MEASURES.items()
            ],
            *[F.max(MEASURES[name]).alias(f"uid_{name}_max") for name in TARGETS],
            expr("count_if(total > 0) / count(*) AS uid_nonzero_rate"),
        ]
        return filter_posts_with_author(posts).groupBy("uid").agg(*agg_exprs)


class RecentQuantiles(UpsertJob):
    """Maintains per-author quantile predictions over a window ending at the latest post overall.

    The window also slides for inactive authors, which keyed state would miss. The table therefore
    stores each author's histogram for the window, and posts go to a log partitioned by day. Each
    micro-batch adds new posts and reads only the log partitions that the window start has reached.
    Only authors with added or expired posts are recomputed; those with no posts left are deleted.
    """

    keys = ["uid"]
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, root: str, rule: QuantileRule = DEFAULT_RULE
    ):
        super().__init__(spark, root)
        self._rule = rule

    def transform(self, posts: DataFrame) -> DataFrame:
        return posts.filter("post_time IS NOT NULL").select("uid", "post_time", *COUNTS)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self.table.folder.latest()
        window_days = self._rule.recent_days
        log, prev_end = (
            (previous.notes["log"], previous.notes["end"])
            if previous
            else ({}, _MIN_TIMESTAMP)
        )
        end = max(
            prev_end,
            batch_df.agg(F.max("post_time").cast("string")).first()[0] or prev_end,
        )
        start_day = date.fromisoformat(end[:10]).toordinal() - window_days
        days_before_start = {
            day: start_day - date.fromisoformat(day).toordinal() for day in log
        }

        new_posts = batch_df.filter(isnotnull("uid") & is_recent(window_days, end))
        deltas = new_posts.withColumn("sign", lit(1))
        expiring_paths = [
            f"{self.root}/{path}"
            for day in log
            if days_before_start[day] >= 0
            for path in log[day]
        ]
        if expiring_paths and end > prev_end:
            logged_posts = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
                *expiring_paths
            )
            expired_posts = logged_posts.filter(
                is_recent(window_days, prev_end) & ~is_recent(window_days, end)
            )
            deltas = deltas.unionByName(expired_posts.withColumn("sign", lit(-1)))

        # Log partitions become visible only once a table commit references them.
        log = {day: paths for day, paths in log.items() if days_before_start[day] <= 0}
        for day, path in self._write_by_day(new_posts).items():
            log.setdefault(day, []).append(path)
        updates = self._recompute(stage(H.histogram(deltas, ["uid"], COUNTS, "sign")))
        self.table.upsert(
            updates, isnull("recent_posts"), batch_id=batch_id, log=log, end=end
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("histogram")

    def _write_by_day(self, posts: DataFrame) -> dict[str, str]:
        log_dir = f"log/{uuid.uuid4().hex}"
        posts_with_day = posts.withColumn("day", to_date("post_time").cast("string"))
        posts_with_day.write.partitionBy("day").parquet(f"{self.root}/{log_dir}")
        partition_paths = self.table.folder.storage.glob(
            f"{escape_glob(self.root)}/{log_dir}/day=*"
        )
        return {
            day: f"{log_dir}/day={day}"
            for day in (path.rpartition("=")[2] for path in partition_paths)
        }

    def _recompute(self, changes: DataFrame) -> DataFrame:
        """Apply histogram deltas and return each affected author's row, null if no posts remain."""
        authors = LookupTable(changes.select("uid").distinct())
        if self.table.exists():
            existing = authors.attach(
                self.table.read().select("uid", "histogram"), "left_semi"
            )
            combined = union_posts(changes, existing.select("uid", inline("histogram")))
            frequencies = combined.groupBy("uid", "measure", "value").sum("frequency")
            changes = frequencies.toDF(*changes.columns).filter("frequency > 0")
        histogram_agg = collect_list(struct("measure", "value", "frequency")).alias(
            "histogram"
        )
        quantiles = count_quantiles(changes, ["uid"], self._rule.level, histogram_agg)
        updates = authors.table.join(
            scale_quantiles(quantiles, self._rule), "uid", "left"
        )
        return updates.select("uid", "recent_posts", *PREDICTIONS, "histogram")
