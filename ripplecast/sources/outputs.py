"""Publish outputs at fixed paths that any tool can read without knowing the commit protocol.

Outputs are written to a hidden staging folder and renamed into place, so a failed job exposes no
partial writes. This requires a file system with atomic renames and a single writer at a time.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ripplecast.storage import Storage

DRAFTS, REPLACED = "_drafts", "_replaced"


@contextmanager
def replace_outputs(
    spark: SparkSession, root: str, names: Sequence[str]
) -> Iterator[str]:
    """Yield a staging folder for ``names``, then move them to ``root`` unless the block raises.

    Previous outputs are archived under ``_replaced``. Old and new outputs are never visible
    together, and the last entry in ``names`` exists only when all the others do.
    """
    storage = Storage(spark, root)
    run_id = uuid.uuid4().hex
    staging_dir = f"{root}/{DRAFTS}/{run_id}"
    yield staging_dir
    for name in reversed(names):
        if storage.exists(f"{root}/{name}"):
            storage.rename(f"{root}/{name}", f"{root}/{REPLACED}/{run_id}/{name}")
    for name in names:
        storage.rename(f"{staging_dir}/{name}", f"{root}/{name}")


class AppendedOutputs:
    """Append-only outputs with one ``batch=<id>`` partition per micro-batch, written exactly once.

    ``folders`` maps each output's name in the staging folder to its target folder under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, folders: Mapping[str, str]):
        self._root, self._folders = root, folders
        self._storage = Storage(spark, root)

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether every output folder has a partition for the micro-batch."""
        return not self._missing(batch_id)

    @contextmanager
    def append(self, batch_id: int) -> Iterator[str]:
        """Yield a staging folder, then publish the partitions no earlier attempt has published."""
        staging_dir = f"{self._root}/{DRAFTS}/{uuid.uuid4().hex}"
        yield staging_dir
        for name, target in self._missing(batch_id).items():
            self._storage.make_folder(f"{staging_dir}/{name}")
            self._storage.rename(f"{staging_dir}/{name}", target)

    def _missing(self, batch_id: int) -> dict[str, str]:
        targets = {
            name: f"{self._root}/{folder}/batch={batch_id}"
            for name, folder in self._folders.items()
        }
        return {
            name: path
            for name, path in targets.items()
            if not self._storage.exists(path)
        }
