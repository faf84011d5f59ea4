"""Versioned outputs with atomic commits.

A job writes to a new numbered subfolder and commits it with a small marker file. Readers use the
latest commit, so a rerun replaces all of a job's outputs at once, and a job that fails midway
leaves the previous version current. Each folder supports only one writer at a time.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from ripplecast.storage import Storage, escape_glob

COMMIT_FILE = "_COMMIT.json"
_VERSION_DIGITS = 8


@dataclass(frozen=True)
class Version:
    """A version's subfolder and its commit metadata (``notes``)."""

    path: str
    notes: dict[str, Any]

    @property
    def name(self) -> str:
        """The subfolder's name, such as ``v00000001``."""
        return self.path.rpartition("/")[2]


class VersionedFolder:
    """A folder of versions ``v00000001``, ``v00000002`` and so on."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.storage = Storage(spark, root)
        self._last_seen = 0

    def names(self) -> Iterator[str]:
        """Return all version names, including uncommitted ones, newest first."""
        pattern = f"{escape_glob(self.root)}/v{'[0-9]' * _VERSION_DIGITS}"
        return (path.rpartition("/")[2] for path in self.storage.glob(pattern))

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if nothing has been committed."""
        for path in map(self._path, range(self._last_number(), 0, -1)):
            if self.storage.is_file(f"{path}/{COMMIT_FILE}"):
                return Version(
                    path, json.loads(self.storage.read_text(f"{path}/{COMMIT_FILE}"))
                )
        return None

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is committed. Requires ``batch_id`` in commit metadata."""
        version = self.latest()
        return version is not None and version.notes["batch_id"] >= batch_id

    def superseded(self, retained: Collection[str]) -> list[str]:
        """List the older version folders not in ``retained``, for a retention job to delete."""
        current = self.current().name
        stale = (
            name for name in self.names() if name < current and name not in retained
        )
        return [f"{self.root}/{name}" for name in stale]

    def current(self) -> Version:
        """Return the latest committed version, raising if nothing has been committed."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.root}")
        return version

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it unless the block raises."""
        version = Version(self._path(self._last_number() + 1), metadata)
        yield version
        self.storage.write_text(
            f"{version.path}/{COMMIT_FILE}", json.dumps(version.notes)
        )

    def _last_number(self) -> int:
        """Return the highest version number.

        Lists the folder once, then probes only for newer versions, so a long-running stream does
        not slow down as versions accumulate.
        """
        if not self.storage.exists(self._path(self._last_seen)):
            self._last_seen = int(next(self.names(), "v0")[1:])
        while self.storage.exists(self._path(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _path(self, version_number: int) -> str:
        return f"{self.root}/v{version_number:0{_VERSION_DIGITS}d}"
