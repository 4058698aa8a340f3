"""Versioned outputs with atomic commits on a plain file system.

Nothing is overwritten or deleted. Each write goes to a new numbered folder and is committed by
creating a marker file. A job that fails at any point leaves either the old or the new version
readable and can be restarted without cleanup. Each output supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import SparkSession

from casetide.sources.folders import SharedPath

COMMIT_MARKER = "_COMMITTED"
FULL, DELTA, MERGED = "full", "delta", "merged"


class Version(NamedTuple):
    """A labeled write: a full snapshot, a delta on top of one, or a compaction of its deltas."""

    number: int
    kind: str
    label: str
    path: str


class VersionedFolder:
    """A folder of versions named ``<number>.<kind>.<label>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self, before: str | None = None) -> list[Version]:
        """List committed versions, oldest first, stopping before the first labeled ``before``."""
        return list(
            takewhile(
                lambda version: version.label != before, self._find(f"/{COMMIT_MARKER}")
            )
        )

    def current(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        versions = self.versions()
        return versions[-1].path if versions else None

    def folders(self) -> list[str]:
        """List the paths of all versions, including uncommitted ones."""
        return [version.path for version in self._find("")]

    def holds(self, label: str) -> bool:
        """Return whether a committed version has this label, so callers can skip a repeat write."""
        return any(version.label == label for version in self.versions())

    @contextmanager
    def new_version(self, label: str = "", kind: str = FULL) -> Iterator[str]:
        """Yield the path of the next version and commit it if the block exits without error."""
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-', unlike {label!r}"
            )
        number = 1 + max((version.number for version in self._find("")), default=0)
        path = f"{self.path}/{number:08d}.{kind}.{label}".rstrip(".")
        yield path
        SharedPath(self.spark, f"{path}/{COMMIT_MARKER}").touch()

    def _find(self, suffix: str) -> list[Version]:
        versions = []
        pattern = f"{self.path}/[0-9]*.{{{FULL},{DELTA},{MERGED}}}*{suffix}"
        for match in SharedPath(self.spark, pattern).matches():
            path = match.removesuffix(suffix)
            number, kind, *label = path.rpartition("/")[2].split(".")
            versions.append(Version(int(number), kind, "".join(label), path))
        return sorted(versions)


def resolve_source_path(spark: SparkSession, source: str) -> str:
    """Return the latest committed version's path, or ``source`` itself if it has none."""
    return VersionedFolder(spark, source).current() or source
