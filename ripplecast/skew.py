"""Skew-resistant joins and repartitioning for data where one key can have a third of the rows."""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from ripplecast.storage import (
    Storage,
    checkpoint_with_metrics,
    is_local,
    create_local_df,
)

ROWS_PER_SALT = 50_000
MAX_SALTS = 100_000
# Any key outside the top MAX_HOT_KEYS has under 0.01% of the rows and needs no salting.
MAX_HOT_KEYS = 10_000

# Broadcast thresholds for estimated and runtime (AQE) sizes. The latter defaults to the former.
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
# Rows sampled per salt to detect hot keys. Sampling error affects partitioning, not join results.
_SAMPLES_PER_SALT = 100
_MIN_TASK_BYTES = 128 * 1024
_BATCHES_PER_MERGE = 64


class LookupTable:
    """A table with one row per key, materialized once and reused across joins.

    Its size is measured during checkpointing. It is broadcast only if it fits within the
    session's broadcast threshold; otherwise a shuffle join is used, with hot keys salted.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str] = ("uid",)):
        self.keys = list(keys)
        self.table, metrics = checkpoint_with_metrics(
            df, rows=count("*"), bytes=F.sum(_row_bytes(df.schema))
        )
        self.row_count = metrics["rows"]
        spark = df.sparkSession
        threshold_key = (
            _AQE_BROADCAST_THRESHOLD_KEY
            if spark.conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None)
            else _BROADCAST_THRESHOLD_KEY
        )
        self.fits_broadcast = (metrics["bytes"] or 0) <= _get_conf_bytes(
            spark, threshold_key
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is left, inner, left_semi or left_anti."""
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        return salted_join(df, self.table.hint("merge"), self.keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Shuffle-join with salting to split each hot key of ``left``, including null, across tasks.

    Only rows of ``right`` with a hot key are replicated, once per salt. Hot key detection runs
    eagerly and scans the join key columns of ``left`` once.
    """
    hot_keys = _find_hot_keys(left, keys, rows_per_salt)
    if hot_keys is None:
        return left.join(right, list(keys), how)
    # Equal keys only produce the same hash if their data types match.
    right_cast = right.withColumns(
        {key: col(key).cast(left.schema[key].dataType) for key in keys}
    )
    replicated = (
        _with_salt_count(right_cast, hot_keys, keys)
        .withColumn("_salt", expr("explode(sequence(0L, _salts - 1))"))
        .drop("_salts")
    )
    return (
        _with_salt(left, hot_keys, keys)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def repartition_deterministically(
    df: DataFrame,
    keys_df: DataFrame,
    num_partitions: int,
    max_copies: int = ROWS_PER_SALT,
) -> DataFrame:
    """Repartition ``df`` evenly, with placement and order determined only by row values.

    ``keys_df`` is a cheap, narrow projection of the same rows. For keys with more than
    ``max_copies`` rows, duplicates are collapsed to counts and re-expanded across partitions,
    since hash partitioning cannot separate identical rows.
    """
    key_hash = xxhash64(*keys_df.columns)
    columns = df.columns
    counts = (
        keys_df.groupBy(key_hash.alias("_key"))
        .count()
        .filter(col("count") > max_copies)
    )
    hot_keys = [
        row[0] for row in counts.orderBy(desc("count"), "_key").take(MAX_HOT_KEYS)
    ]
    collapsed = df.filter(~key_hash.isin(hot_keys)).selectExpr(
        "*", "0L AS _turn", "1L AS _copies"
    )
    if hot_keys:
        hot_counts = (
            df.filter(key_hash.isin(hot_keys))
            .groupBy(*columns)
            .agg(count("*").alias("_all"))
        )
        salted = hot_counts.selectExpr(
            "*", f"explode(sequence(0L, least(_all, {num_partitions}) - 1)) _turn"
        )
        copies_expr = (
            f"(_all - _turn + {num_partitions - 1}) DIV {num_partitions} AS _copies"
        )
        collapsed = collapsed.unionByName(
            salted.selectExpr(*columns, "_turn", copies_expr)
        )
    partition_id = (pmod(xxhash64(*columns), lit(num_partitions)) + col("_turn")).cast(
        "int"
    )
    return (
        collapsed.repartitionById(num_partitions, partition_id)
        .withColumn("_copy", expr("explode(sequence(1L, _copies))"))
        .sortWithinPartitions(xxhash64(*columns, "_turn", "_copy"))
        .select(*columns)
    )


def combine_duplicates_map_side(df: DataFrame) -> DataFrame:
    """Combine duplicate rows within each task, recording their count in ``copies``.

    This is only a map-side partial aggregation. It needs no shuffle or state, so a streaming
    query can apply it before a join.
    """
    columns = df.columns

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            groups = pa.Table.from_batches(chunk).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns([*columns, "copies"]).to_batches()

    return df.mapInArrow(
        aggregate_batches, StructType(list(df.schema)).add("copies", "long")
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small source with fewer splits than cores before expensive per-row work.

    Large sources are returned unchanged, so no shuffle is added at scale.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Use the JVM array to count a large table's files without transferring their names to Python.
    files = df._jdf.inputFiles()
    if len(files) >= cores:
        return df
    total_bytes = sum(Storage(spark, path).size(path) for path in map(unquote, files))
    if total_bytes > cores * _get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    ):
        return df
    num_partitions = min(cores, math.ceil(total_bytes / _MIN_TASK_BYTES))
    return df.repartition(num_partitions) if num_partitions > len(files) else df


def task_count(spark: SparkSession) -> int:
    """Return the partition count for stages Spark must not size by bytes or cannot resize later."""
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(conf_key, None) is None:
        return cores
    return max(cores, int(spark.conf.get(conf_key)))


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Parse a size setting such as ``64m`` or ``-1`` into bytes."""
    value = spark.conf.get(conf_key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _row_bytes(schema: StructType) -> Column:
    """Estimate the size of a row of scalars, strings and numeric arrays in Spark's row format."""
    size_exprs = [f"{16 + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`) + 8L, 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(array_size(`{field.name}`) * 8L + 16, 0)")
    return expr(" + ".join(size_exprs))


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    """Return the hash and salt count of up to ``MAX_HOT_KEYS`` hot keys, or None if none exist."""
    fraction = min(_SAMPLES_PER_SALT / rows_per_salt, 1.0)
    salt_count = least(ceil(count("*") / (fraction * rows_per_salt)), lit(MAX_SALTS))
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("_key"))
        .agg(salt_count.alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key")
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    return broadcast(
        create_local_df(df.sparkSession, hot_keys, "_key bigint, _salts bigint")
    )


def _with_salt_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    hashed = df.withColumn("_key", xxhash64(*keys))
    return hashed.join(hot_keys, "_key", "left").drop("_key").fillna(1, ["_salts"])


def _with_salt(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Adding the input partition ID spreads even identical rows across salts. Unlike a random
    # number, it is stable across task retries.
    hash_columns = ["mid"] if "mid" in df.columns else df.columns
    raw_salt = xxhash64(*hash_columns) % MAX_SALTS + spark_partition_id()
    with_counts = _with_salt_count(df, hot_keys, keys)
    return with_counts.withColumn("_salt", pmod(raw_salt, "_salts")).drop("_salts")
