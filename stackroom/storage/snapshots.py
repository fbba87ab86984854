"""Atomic replacement of a directory's contents.

Plain files have no transactions, so nothing is modified in place. A writer writes a new directory under
`data/` and then publishes a small commit file under `commits/` that lists the active directories.
Readers use the latest commit and never see in-progress or aborted writes.
"""

from __future__ import annotations

import json
from bisect import bisect
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from stackroom.storage.files import Folder

DEFAULT_PARTITION = "all"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed; reopen the table and retry."""


@dataclass(frozen=True)
class Snapshot:
    """A committed table state: the data directories of each partition, plus commit metadata.

    `sequence` is the ID of the last applied load or micro-batch. It is stored in the commit, so a
    restarted job knows exactly what has been applied. `attached` lists directories of auxiliary records
    about the rows, which are committed atomically with the data.
    """

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    sequence: int | None = None
    buckets: int | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    attached: dict[str, list[str]] = field(default_factory=dict)

    @property
    def names(self) -> set[str]:
        return {
            name
            for names in (*self.folders.values(), *self.attached.values())
            for name in names
        }


class VersionedFolder:
    """A directory handle pinned to the snapshot it was opened at. Only its own commits advance it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.snapshot = self.snapshot_at(self._newest_version())

    @property
    def is_written(self) -> bool:
        return self.snapshot.version > 0

    @property
    def partitions(self) -> list[str]:
        return sorted(self.snapshot.folders)

    def snapshot_at(self, version: int) -> Snapshot:
        """Load the snapshot for `version`. Version 0 is the empty state before the first commit."""
        return (
            Snapshot(**json.loads(self.root.read_line(_commit_file(version))))
            if version
            else Snapshot()
        )

    def has_applied(self, sequence: int | None) -> bool:
        """Return whether the load or micro-batch with this sequence number is already committed."""
        return (
            None not in (sequence, self.snapshot.sequence)
            and sequence <= self.snapshot.sequence
        )

    def paths(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the active data directories for the given partitions (all by default)."""
        selected = self.partitions if partitions is None else partitions
        return [
            self.root.child(name)
            for partition in selected
            for name in self.snapshot.folders.get(partition, [])
        ]

    def new_folder(self) -> str:
        """Return an unused directory name for the next write."""
        return self.root.new_child(f"data/{self.snapshot.version + 1}")

    def commit(self, snapshot: Snapshot) -> None:
        try:
            self.root.publish_line(
                _commit_file(snapshot.version), json.dumps(asdict(snapshot))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root.path} already has a version {snapshot.version}"
            ) from error
        self.snapshot = snapshot

    @contextmanager
    def refilling(self) -> Iterator[str]:
        """Yield the path of an empty staging directory that replaces all contents if the block succeeds."""
        folder = self.new_folder()
        Folder(self.spark, self.root.child(folder)).create()
        yield self.root.child(folder)
        self.commit(Snapshot(self.snapshot.version + 1, {DEFAULT_PARTITION: [folder]}))

    def stored_paths(self) -> list[str]:
        """Return the directories of all writes still in storage, whether active or not."""
        return [self.root.child(f"data/{name}") for name in self.root.names("data")]

    def retired_paths(self, keep_versions: int = 2) -> list[str]:
        """Return stored directories used only by expired versions or orphaned by writes that can no longer commit."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        referenced = [
            self.snapshot_at(version).names
            for version in range(1, self.snapshot.version + 1)
        ]
        expired = (
            set()
            .union(*referenced[:-keep_versions])
            .difference(*referenced[-keep_versions:])
        )
        uncommitted = set(self.root.names("data")) - {
            name.split("/")[1] for names in referenced for name in names
        }
        orphaned = {
            f"data/{name}"
            for name in uncommitted
            if int(name.partition("-")[0]) <= self.snapshot.version
        }
        return [
            self.root.child(name)
            for name in sorted(expired | orphaned)
            if self.root.exists(name)
        ]

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids listing a long commit log."""

        def is_missing(version: int) -> bool:
            return not self.root.exists(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect(range(upper_bound), False, lo=upper_bound // 2 + 1, key=is_missing)
            - 1
        )


def _commit_file(version: int) -> str:
    return f"commits/{version:012d}.json"
