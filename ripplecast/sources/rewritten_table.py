"""Copy-on-write upserts for plain Parquet. Changes are merged on write, so reads are just scans."""

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index
from pyspark.sql.types import StructType

from ripplecast.skew import LookupTable
from ripplecast.sources.versions import VersionedFolder

# Maps each version with data to its size (``bytes``) and its superseded files (``retired``).
Parts = dict[str, dict[str, Any]]


class CopyOnWriteTable:
    """A Parquet table in which an upserted row replaces all existing rows with the same key.

    An upsert scans the key columns to find the files containing updated keys, and rewrites only
    those. New keys need no rewrite. Beyond ``max_parts`` versions, the smaller half are compacted.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], max_parts: int = 32
    ):
        self.folder = VersionedFolder(spark, root)
        self._spark = spark
        self._keys = list(keys)
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        metadata = self.folder.current().notes
        return self._scan(metadata["schema"], metadata["parts"])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Duplicate and null keys are allowed."""
        self._add_part(df, df.schema.jsonValue(), {})

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for existing keys."""
        metadata = self.folder.current().notes
        self._add_part(df, metadata["schema"], metadata["parts"])

    def upsert(self, updates: DataFrame) -> None:
        """Upsert ``updates``, which must have unique, non-null keys and is evaluated twice."""
        metadata = self.folder.current().notes
        schema = metadata["schema"]
        parts = metadata["parts"]
        existing = self._scan(schema, parts)
        update_keys = LookupTable(updates.select(self._keys), self._keys)
        key_index = existing.select(
            *self._keys, substring_index("_metadata.file_path", "/", -2)
        )
        matches = update_keys.attach(
            key_index.toDF(*self._keys, "file"), "left_semi"
        ).select("file")
        touched_files = [row.file.split("/") for row in matches.distinct().collect()]
        for part, name in touched_files:
            parts[part]["retired"].append(name)
        rows_to_rewrite = existing.filter(
            _is_in_files([name for _, name in touched_files])
        )
        self._add_part(
            updates.unionByName(update_keys.attach(rows_to_rewrite, "left_anti")),
            schema,
            parts,
        )

    def superseded(self) -> list[str]:
        """List the obsolete folders and files that a retention job can delete."""
        parts = self.folder.current().notes["parts"]
        retired_files = [
            f"{part}/{name}"
            for part, metadata in parts.items()
            for name in metadata["retired"]
        ]
        return [
            *self.folder.superseded(parts),
            *(f"{self.folder.root}/{file}" for file in retired_files),
        ]

    def _scan(self, schema: dict, parts: Parts) -> DataFrame:
        folders = [f"{self.folder.root}/{part}" for part in parts]
        df = self._spark.read.schema(StructType.fromJson(schema)).parquet(*folders)
        retired_files = [name for part in parts.values() for name in part["retired"]]
        return df.filter(~_is_in_files(retired_files))

    def _add_part(self, df: DataFrame, schema: dict, parts: Parts) -> None:
        if len(parts) >= self._max_parts:
            by_size = sorted(parts, key=lambda part: parts[part]["bytes"])
            to_compact = {
                part: parts.pop(part) for part in by_size[: (len(by_size) + 1) // 2]
            }
            df = df.unionByName(self._scan(schema, to_compact))
        with self.folder.publish(schema=schema, parts=parts) as version:
            df.write.parquet(version.path)
            parts[version.name] = {
                "bytes": self.folder.storage.size(version.path),
                "retired": [],
            }


def _is_in_files(file_names: Collection[str]) -> Column:
    """Build a file-pruning predicate. Relies on Spark giving part files unique names."""
    return expr(f"""_metadata.file_name IN ('{"', '".join(file_names)}')""")
