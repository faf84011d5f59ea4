"""Export labeled posts as text shards that stay under a file size limit."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, year

from ripplecast.functions.fields import format_time
from ripplecast.functions.quoting import quote
from ripplecast.schema import COUNTS, POST_KEY
from ripplecast.skew import ensure_min_parallelism
from ripplecast.sources.outputs import replace_outputs
from ripplecast.storage import Storage, escape_glob

SHARD_FOLDER = "shards"
QUARANTINE_FOLDER = "quarantine"


def export_shards(
    posts: DataFrame,
    output_dir: str,
    file_name: str = "history.txt",
    time_format: str = "yyyy-MM-dd HH:mm:ss",
    max_bytes: int = 100_000_000,
) -> str:
    """Overwrite ``shards/<file_name>.part*`` with the posts, unordered, in the quoted dialect.

    Records never span shards, and only a single-record shard can exceed ``max_bytes``. Posts whose
    timestamp is null or outside the years 1 to 9999 go to ``quarantine/``. Each task shards its own
    partition to avoid a shuffle. Returns the path to use when loading the shards.
    """
    spark = posts.sparkSession
    has_valid_time = year("post_time").between(1, 9999).eqNullSafe(True)
    formatted_time = format_time("post_time", time_format)
    record = concat_ws(
        "\t", *map(quote, POST_KEY), formatted_time, *COUNTS, quote("content")
    )

    def assign_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id, shard_bytes = 0, 0
        for batch in batches:
            offsets = np.append(
                0, pc.binary_length(batch["record"]).to_numpy() + 1
            ).cumsum()
            start = 0
            while start < len(batch):
                stop = (
                    offsets.searchsorted(
                        offsets[start] + max_bytes - shard_bytes, "right"
                    )
                    - 1
                )
                if stop <= start and shard_bytes:
                    shard_id, shard_bytes = shard_id + 1, 0
                    continue
                stop = max(stop, start + 1)
                yield batch[start:stop].append_column(
                    "shard", pa.repeat(shard_id, stop - start)
                )
                start, shard_bytes = stop, shard_bytes + offsets[stop] - offsets[start]

    records = (
        ensure_min_parallelism(posts)
        .filter(has_valid_time)
        .select(record.alias("record"))
    )
    sharded = records.mapInArrow(assign_shard_ids, "record string, shard bigint")
    with replace_outputs(
        spark, output_dir, [QUARANTINE_FOLDER, SHARD_FOLDER]
    ) as staging_dir:
        posts.filter(~has_valid_time).write.parquet(
            f"{staging_dir}/{QUARANTINE_FOLDER}"
        )
        sharded.write.partitionBy("shard").text(f"{staging_dir}/written")
        storage = Storage(spark, staging_dir)
        prefix = f"{staging_dir}/{SHARD_FOLDER}/{file_name}.part"
        for index, file in enumerate(
            storage.glob(f"{escape_glob(staging_dir)}/written/*/part-*")
        ):
            storage.rename(file, f"{prefix}{index:08d}")
        if not storage.exists(f"{staging_dir}/{SHARD_FOLDER}"):
            storage.write_text(f"{prefix}{0:08d}", "")
    return f"{output_dir}/{SHARD_FOLDER}/{file_name}"
