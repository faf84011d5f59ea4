"""Incremental updates to the stored post history and its derived author profiles from a feed.

Each report in a feed is a full snapshot of a post's counts. Reports may be duplicated or arrive out
of order. The latest report is determined by ``counted_at``, then by the highest ``feed_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from ripplecast.operators.alignment import filter_non_null_keys
from ripplecast.operators.profiles import author_profiles
from ripplecast.schema import COUNTS, LABELED_COLUMNS, POST_KEY
from ripplecast.skew import LookupTable
from ripplecast.sources.keyed_table import KeyedTable
from ripplecast.sources.rewritten_table import CopyOnWriteTable
from ripplecast.sources.versions import VersionedFolder
from ripplecast.storage import stage

REPORT_ORDER = ["counted_at", "feed_id"]
_POST_FIELDS = ["post_time", *COUNTS, "content"]


def latest_report_agg(fields: Sequence[str]) -> Column:
    """Return an aggregate for the latest ``report``, a struct of its sort keys and ``fields``."""
    return F.max(struct(*REPORT_ORDER, *fields)).alias("report")


def get_latest_reports(
    feed: DataFrame, fields: Sequence[str] = _POST_FIELDS
) -> DataFrame:
    """Deduplicate the feed to one row per post, with ``fields`` from its latest report."""
    reports = (
        filter_non_null_keys(feed).groupBy(*POST_KEY).agg(latest_report_agg(fields))
    )
    return reports.select(*POST_KEY, "report.*")


def recounted(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return post keys and counts after applying a feed to a history that is not a stored table."""
    reports = LookupTable(
        get_latest_reports(feed, COUNTS).select(*POST_KEY, *COUNTS), POST_KEY
    )
    unchanged_posts = reports.attach(history.select(*POST_KEY, *COUNTS), "left_anti")
    return unchanged_posts.unionByName(reports.table)


def get_affected_author_posts(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return post keys and counts for the authors in the feed, staged for downstream steps."""
    affected_authors = LookupTable(filter_non_null_keys(feed).select("uid").distinct())
    return stage(
        affected_authors.attach(history.select(*POST_KEY, *COUNTS), "left_semi")
    )


class PostHistory:
    """Persistent table of labeled posts. Each row records its source report, if any."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = CopyOnWriteTable(spark, f"{root}/posts", POST_KEY)
        self.quarantine = VersionedFolder(spark, f"{root}/quarantine")

    def create(self, posts: DataFrame) -> None:
        """Initialize the history from loaded posts, keeping duplicates and null keys."""
        self.table.replace(_with_default_report_columns(posts))

    def append(self, posts: DataFrame) -> None:
        """Append incoming posts without deduplicating against the history."""
        self.table.append(_with_default_report_columns(posts))

    def merge(self, feed: DataFrame) -> None:
        """Upsert posts that are new or whose latest report is newer than the stored one.

        Only files containing an updated post are rewritten. Replaying a feed, or merging an older
        one, changes no posts. Reports with null keys are written to a new quarantine version.
        """
        with self.quarantine.publish() as version:
            feed.filter("uid IS NULL OR mid IS NULL").write.parquet(version.path)
        reports = LookupTable(get_latest_reports(feed), POST_KEY)
        existing_reports = (
            reports.attach(self.read().select(*POST_KEY, *REPORT_ORDER), "left_semi")
            .groupBy(*POST_KEY)
            .agg(latest_report_agg([]))
        )
        is_new = isnull("report")
        changes = (
            reports.table.join(existing_reports, POST_KEY, "left")
            .filter(is_new | (struct(*REPORT_ORDER) > col("report")))
            .withColumn("outcome", when(is_new, "inserted").otherwise("updated"))
            .drop("report")
        )
        self.table.upsert(stage(changes))

    def read(self) -> DataFrame:
        """Return the current rows. ``outcome`` records the last merge action on each row."""
        return self.table.read()


class ProfileStore:
    """Persistent author profiles, updated incrementally as the post history changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, ["uid"])

    def rebuild(self, history: DataFrame) -> None:
        """Recompute and overwrite all author profiles."""
        self.table.replace(
            author_profiles(history).withColumn("is_refreshed", lit(False))
        )

    def refresh(self, history: DataFrame, feed: DataFrame) -> None:
        """Recompute profiles of the authors in ``feed``. ``history`` must already include the feed.

        Updated counts can lower a maximum or shift a median, so affected profiles are recomputed
        from all of the author's posts. Other profiles are not aggregated or rewritten.
        """
        self._recompute(get_affected_author_posts(history, feed))

    def apply_feed(self, history: DataFrame, feed: DataFrame) -> None:
        """Like :meth:`refresh`, but for a ``history`` that does not yet include the feed."""
        self._recompute(recounted(get_affected_author_posts(history, feed), feed))

    def read(self) -> DataFrame:
        """Return current profiles. ``is_refreshed`` flags those updated since the last rebuild."""
        return self.table.read()

    def _recompute(self, posts: DataFrame) -> None:
        self.table.upsert(author_profiles(posts).withColumn("is_refreshed", lit(True)))


def _with_default_report_columns(posts: DataFrame) -> DataFrame:
    null_report_cols = [
        "CAST(NULL AS timestamp_ntz) AS counted_at",
        "CAST(NULL AS bigint) AS feed_id",
    ]
    return posts.selectExpr(*LABELED_COLUMNS, *null_report_cols, "'kept' AS outcome")
