"""DataFrame helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from ripplecast.skew import LookupTable
from ripplecast.sources.tables import table_path
from ripplecast.storage import releasing_shuffles, stage

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard corpus table from Parquet with its predefined schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Test whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    extended = df.withColumn(temp_col, struct)
    fields = extended.schema[temp_col].dataType.names
    return extended.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup`` on ``join_key``, adding its ``value`` (or null) as ``output_col``.

    ``lookup`` must have one row per ``key``. It is broadcast if its measured size allows; otherwise
    the join shuffles, with hot keys salted. The columns of ``df`` may have any names.
    """
    packed = df.select(join_key.alias("key"), F.struct("*").alias("row"))
    joined = LookupTable(lookup.select("key", "value"), ["key"]).attach(packed)
    return joined.select("row.*", col("value").alias(output_col))


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark release its upstream shuffle files.

    Later steps can then recover from executor loss without recomputing this one, and a multi-step
    job needs only as much shuffle space as its largest step.
    """
    with releasing_shuffles(df.sparkSession):
        return stage(df)
