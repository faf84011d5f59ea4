"""Base classes for streaming jobs that commit each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripplecast.skew import combine_duplicates_map_side, task_count
from ripplecast.sources.keyed_table import KeyedTable
from ripplecast.sources.outputs import AppendedOutputs
from ripplecast.sources.versions import VersionedFolder

# Late rows are never dropped, so state is unbounded. RocksDB keeps it on disk instead of the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under one root directory.

    On restart, Spark replays the last unfinished micro-batch. Each commit records its ``batch_id``,
    so replays are idempotent and skip batches that were already written.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*sources)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._commit_once)
            .trigger(**trigger)
        )
        partition_conf = {"spark.sql.shuffle.partitions": str(task_count(self.spark))}
        with _apply_default_conf(self.spark, _STATE_DEFAULTS | partition_conf):
            return writer.start()

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all available data and return the result of :meth:`read`."""
        self.start(*sources).awaitTermination()
        return self.read()

    @property
    @abstractmethod
    def output(self) -> VersionedFolder | AppendedOutputs:
        """The sink that micro-batches are committed to."""

    @abstractmethod
    def transform(self, *sources: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from its sources."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output to the sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.output.holds_batch(batch_id):
            # Stateful operators commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.commit(batch_df, batch_id)


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into a keyed table."""

    output_mode = "update"
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = KeyedTable(spark, f"{root}/table", self.keys)

    @property
    def output(self) -> VersionedFolder:
        return self.table.folder

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def added_to_table(self, deltas: DataFrame) -> DataFrame:
        """Return the stored totals plus ``deltas``, by key. Intended for small aggregate tables."""
        combined = (
            deltas.unionByName(self.table.read()) if self.table.exists() else deltas
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in deltas.columns if name not in self.keys
        ]
        return combined.groupBy(*self.keys).agg(*sum_exprs)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row for each key.

    Duplicates are combined map-side first, since Spark would shuffle every copy to the same task.
    """
    return combine_duplicates_map_side(stream).drop("copies").dropDuplicates(list(keys))


@contextmanager
def _apply_default_conf(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config on start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
