"""Helpers for measuring the disk usage of shuffle files in a local Spark session."""

import os
from contextlib import suppress


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file currently on disk, keyed by file name."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for dirpath, _, filenames in os.walk(local_dir):
            for name in (name for name in filenames if name.startswith("shuffle_")):
                # Spark deletes shuffle files from earlier jobs in the background.
                with suppress(FileNotFoundError):
                    sizes[name] = os.path.getsize(f"{dirpath}/{name}")
    return sizes


def shuffle_bytes_since(spark, baseline):
    """Return the total size in bytes of shuffle files not in the ``baseline`` snapshot."""
    return sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in baseline
    )
