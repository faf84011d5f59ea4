"""Read delivered text files into line tables: ``folder, file_name, line_no, line_text``.

Every reader accepts either text files or a Parquet line table previously built from them.
With ``quoted``, a "line" is a full record in the quoted dialect and may contain line breaks.
When read from a text file, its ``line_no`` is the physical line on which the record starts.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from ripplecast.functions.quoting import ends_inside_quotes, split_records
from ripplecast.skew import LookupTable
from ripplecast.sources.positions import FILE_COLUMNS, POSITION_COLUMNS
from ripplecast.sources.tables import TABLE_SCHEMAS, is_table
from ripplecast.storage import Storage, escape_glob, stage

WHOLE_FILE = "labeled.txt"


def read_lines(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """Read lines from a text file, folder or glob pattern, or from a single-folder line table."""
    if is_table(path):
        return spark.read.schema(TABLE_SCHEMAS["unlabeled_lines"]).parquet(path)
    return _read_text(spark, [path], quoted)


def read_deliveries(
    spark: SparkSession, path: str, whole_file: str = WHOLE_FILE, quoted: bool = False
) -> DataFrame:
    """Read the files from :func:`list_delivery_files`, or the selected files of a line table."""
    if not is_table(path):
        return read_files(spark, list_delivery_files(spark, path, whole_file), quoted)
    lines = spark.read.schema(TABLE_SCHEMAS["labeled_lines"]).parquet(path)
    files = select_input_files(lines, whole_file)
    if not files.row_count:
        raise FileNotFoundError(f"Neither {whole_file} nor its shards are in {path}")
    return files.attach(lines, "left_semi")


def list_delivery_files(
    spark: SparkSession, path: str, whole_file: str = WHOLE_FILE
) -> list[str]:
    """List the input files for a path or glob pattern in file order, raising if there are none.

    For a folder, use its ``whole_file`` and fall back to that file's shards. Any other path is
    treated as the path of the unsharded file. Leftover and backup files are not opened.
    """
    storage, (folder, _, name) = Storage(spark, path), path.rstrip("/").rpartition("/")
    files = _select_input_paths(storage, path, escape_glob(whole_file))
    files = files or _select_input_paths(storage, folder or ".", name)
    if not files:
        raise FileNotFoundError(
            f"{path} is no file, has no shards, and holds no {whole_file}"
        )
    return _sort_file_paths(files)


def list_input_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that :func:`read_lines` would read, in file order."""
    return _sort_file_paths(
        [unquote(uri) for uri in spark.read.text(path).inputFiles()]
    )


def read_files(
    spark: SparkSession, files: Sequence[str], quoted: bool = False
) -> DataFrame:
    """Read lines from the given text files, without glob expansion."""
    return _read_text(spark, [escape_glob(file) for file in files], quoted)


def select_input_files(lines: DataFrame, whole_file: str = WHOLE_FILE) -> LookupTable:
    """Return a lookup table of the files to load from a line table."""
    files = mark_chosen_files(lines.select(*FILE_COLUMNS).distinct(), whole_file)
    return LookupTable(files.filter("is_chosen").select(*FILE_COLUMNS), FILE_COLUMNS)


def mark_chosen_files(files: DataFrame, whole_file: str = WHOLE_FILE) -> DataFrame:
    """Add an ``is_chosen`` flag marking the files to load. Expects one row per file."""
    file_name = col("file_name")
    priority = when(file_name == whole_file, 0)
    for rank, prefix in enumerate(_shard_prefixes(whole_file), start=1):
        priority = priority.when(file_name.startswith(prefix), rank)
    top_priority = F.min(priority).over(Window.partitionBy("folder"))
    return files.withColumn("is_chosen", coalesce(priority == top_priority, lit(False)))


def split_quoted_records(files: DataFrame) -> DataFrame:
    """Split the ``body`` of each quoted-dialect file into numbered records."""
    other_columns = files.drop("body").columns
    records = files.select(*other_columns, posexplode(split_records("body")))
    return records.selectExpr(*other_columns, "pos + 1L AS line_no", "col AS line_text")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file URI and split offset to each row of a batch or streaming text scan."""
    return text_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Build a line table from :func:`with_file_metadata` rows, numbered from 1 without sorting.

    Each task numbers its own lines, and a running sum over a file's splits gives each split its
    offset. The lines are staged once so that both steps see the same splits.
    """
    staged = stage(lines.withColumn("counter", monotonically_increasing_id()))
    split_keys = ["uri", "split_start"]
    running_total = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("split_start")
    )
    split_offsets = (
        staged.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("counter").alias("last"))
        .select(
            *split_keys, *_file_columns(), (running_total - col("last")).alias("shift")
        )
    )
    with_offsets = LookupTable(split_offsets, split_keys).attach(staged, "inner")
    return with_offsets.selectExpr(
        *FILE_COLUMNS, "counter + shift AS line_no", "line_text"
    )


def _select_input_paths(
    storage: Storage, folder_pattern: str, whole_file: str
) -> list[str]:
    selected: list[str] = []
    for pattern in [
        whole_file,
        *(f"{prefix}*" for prefix in _shard_prefixes(whole_file)),
    ]:
        matched_folders = {file.rpartition("/")[0] for file in selected}
        files = storage.glob(f"{folder_pattern}/{pattern}", files_only=True)
        selected += [
            file for file in files if file.rpartition("/")[0] not in matched_folders
        ]
    return selected


def _sort_file_paths(files: list[str]) -> list[str]:
    return sorted(files, key=lambda file: file.rpartition("/"))


def _read_text(spark: SparkSession, patterns: list[str], quoted: bool) -> DataFrame:
    """Read text into a line table. Large files are split across tasks in both dialects."""
    if not quoted:
        return number_lines(with_file_metadata(spark.read.text(patterns)))
    # Preserve line endings, since they are part of the value inside a quoted field.
    split_sql = (
        r"regexp_extract_all(concat(line_text, '\n'), r'[^\r\n]*+(?:\r\n?|\n)', 0)"
    )
    lines = with_file_metadata(spark.read.text(patterns, lineSep="\n"))
    return _merge_multiline_records(
        number_lines(lines.withColumn("line_text", expr(f"explode({split_sql})")))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record. Single-line records skip the aggregation."""
    multiline_lookup = LookupTable(
        _find_multiline_record_lines(lines), POSITION_COLUMNS
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged = (
        multiline_lookup.attach(lines, "inner")
        .groupBy(*FILE_COLUMNS, col("first").alias("line_no"))
        .agg(array_join(sorted_lines, "").alias("line_text"))
    )
    records = multiline_lookup.attach(lines, "left_anti").unionByName(merged)
    trimmed_text = expr(r"trim(TRAILING '\r\n' FROM line_text)")
    return records.withColumn("line_text", trimmed_text).filter("line_text != ''")


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return the position of each line in a multiline record, with the record's ``first`` line.

    Each line is evaluated for both starting states: inside and outside quotes. If both end in the
    same state, the line resets the quote state; if it inverts both, it toggles the state. Only two
    flags per line containing quotes therefore need to be sorted, rather than the text.
    """
    text = col("line_text")
    file_window = Window.partitionBy(*FILE_COLUMNS).orderBy("line_no")
    quote_flags = lines.filter(text.contains('"')).select(
        *POSITION_COLUMNS,
        ends_inside_quotes(text, starts_inside=False).alias("opens"),
        ends_inside_quotes(text, starts_inside=True).alias("stays"),
    )
    eof_sentinels = lines.groupBy(*FILE_COLUMNS).agg(
        F.max("line_no") + 1, lit(False).alias("opens"), lit(False).alias("stays")
    )
    last_reset = last(
        expr("if(opens = stays, int(opens) - flips, NULL)"), ignorenulls=True
    )
    return (
        quote_flags.union(eof_sentinels)
        .withColumn("flips", count_if(expr("opens AND NOT stays")).over(file_window))
        .withColumn(
            "is_open",
            (zeroifnull(last_reset.over(file_window)) + col("flips")) % 2 == 1,
        )
        .withColumn("was_open", lag("is_open", default=False).over(file_window))
        .filter("is_open != was_open")
        .withColumn("last", lead("line_no").over(file_window))
        .filter("is_open")
        .selectExpr(
            *FILE_COLUMNS,
            "line_no AS first",
            "explode(sequence(line_no, last)) line_no",
        )
    )


def _file_columns() -> list[Column]:
    path = expr("url_decode(replace(uri, '+', '%2B'))")
    return [
        regexp_extract(path, "(.*)/", 1).alias("folder"),
        substring_index(path, "/", -1).alias("file_name"),
    ]


def _shard_prefixes(whole_file: str) -> list[str]:
    """Return shard name prefixes in priority order: with the file extension, then without."""
    return [f"{whole_file}.part", f"{whole_file.rsplit('.', 1)[0]}.part"]
