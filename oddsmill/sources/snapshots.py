"""Table versions in a data directory, and the snapshots that track which versions are current.

::

    _versions/STAMP/NAME.parquet/      data files that one commit added to a table; never modified or moved
    _versions/STAMP/NAME.files.json    listing of those files
    _versions/STAMP/NAME.json          version metadata: which files from which commits make up the table
    _snapshots/N/snapshot.json         maps each table and progress key to the STAMP that last changed it

The highest-numbered snapshot is the current one and is published with a single atomic rename. This gives readers
snapshot isolation: they see all tables either before or after a commit, and can keep reading during concurrent
commits. All paths are relative, so the directory can be moved or copied.

``NAME.parquet`` at the root of the data directory is the *plain table*. It is the source of truth until a job first
modifies the table, and again whenever an external writer has overwritten or appended to it.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from oddsmill.sources.files import FileEntry, Storage, list_data_files, literal_path

# Stamp suffix for the version imported from a plain table when a job first modifies it.
LOAD_SUFFIX = "-load"
MAX_CACHED_LISTINGS = 100_000

# File listings are immutable, so a streaming job only needs to read each one once.
_listing_cache: dict[str, list] = {}


class ConflictError(RuntimeError):
    """A commit was rejected because another writer changed the same table or progress key after the job started."""


class Snapshot(NamedTuple):
    number: int
    stamp: str
    pointers: dict[str, str]


class TableVersion(NamedTuple):
    """Table version metadata. ``parts`` maps each commit stamp to its active files, or None for its whole directory."""

    table: str
    stamp: str
    version_no: int
    operation: str
    parts: dict[str, list[str] | None]
    previous: str | None
    has_plain_table: bool
    pointers: dict[str, str]


def get_table_paths(
    spark: SparkSession, data_dir: str, table: str, required: bool = True
) -> list[str]:
    """Return the paths of a table's current version. For a missing table, raise if ``required``, else return []."""
    paths = SnapshotStore(spark, data_dir).paths(table)
    if required and not paths:
        raise FileNotFoundError(f"no table '{table}' at {data_dir}/{table}.parquet")
    return paths


def to_plain_table_path(rel_path: str) -> str:
    """Map a version's file to its plain table path. A single-file table becomes a directory containing that file."""
    return rel_path if "/" in rel_path else f"{rel_path}/{rel_path}"


class SnapshotStore:
    """Reads and writes the snapshots and table versions of one data directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.storage = spark, Storage(spark)
        self.folder = self.storage.qualified(folder)
        self._latest = Snapshot(0, "", {})

    def latest(self) -> Snapshot:
        snapshot_no = self._latest.number or self._first_guess()
        while self.storage.exists(
            f"{self.folder}/_snapshots/{snapshot_no + 1}/snapshot.json"
        ):
            snapshot_no += 1
        if snapshot_no > self._latest.number:
            self._latest = self._snapshot(snapshot_no)
        return self._latest

    def record(self, stamp: str, name: str) -> Any:
        return json.loads(
            self.storage.read(f"{self.folder}/_versions/{stamp}/{name}.json")
        )

    def write_record(self, stamp: str, name: str, value: Any) -> None:
        self.storage.write(
            f"{self.folder}/_versions/{stamp}/{name}.json", json.dumps(value).encode()
        )

    def publish(
        self, base_snapshot_no: int, stamp: str, record_names: Iterable[str]
    ) -> None:
        """Publish a commit's records as a new snapshot, unless any of them has changed since ``base_snapshot_no``.

        Uses optimistic concurrency control: when writers race for a snapshot number, one rename succeeds and the
        other writers retry with the next number. Publishing is idempotent.
        """
        updates, snapshot = dict.fromkeys(record_names, stamp), self._snapshot(
            base_snapshot_no
        )
        while updates:
            target_dir = f"{self.folder}/_snapshots/{snapshot.number + 1}"
            if not self.storage.exists(f"{target_dir}/snapshot.json"):
                payload = [stamp, snapshot.pointers | updates]
                tmp_dir = f"{self.folder}/_snapshots/_{uuid.uuid4().hex}"
                self.storage.write(
                    f"{tmp_dir}/snapshot.json", json.dumps(payload).encode()
                )
                try:
                    self.storage.move(tmp_dir, target_dir)
                except (OSError, Py4JJavaError):
                    if not self.storage.exists(target_dir):
                        raise
                    self.storage.remove_own(tmp_dir, recursive=True)
            snapshot = self._snapshot(snapshot.number + 1)
            if snapshot.stamp == stamp:
                with suppress(OSError, Py4JJavaError):
                    self.storage.write(
                        f"{self.folder}/_snapshots/_hint", str(snapshot.number).encode()
                    )
                return
            if conflicts := sorted(
                name
                for name in updates
                if snapshot.pointers.get(name) == snapshot.stamp
            ):
                raise ConflictError(
                    f"another job has changed {', '.join(conflicts)} since this one began; run it again"
                )

    def versions(
        self, table: str, snapshot: Snapshot | None = None
    ) -> Iterator[TableVersion]:
        """Yield a table's versions, newest first."""
        stamp = (snapshot or self.latest()).pointers.get(table)
        while stamp:
            version = TableVersion(**self.record(stamp, table))
            yield version
            stamp = version.previous

    def current(self, table: str) -> TableVersion | None:
        """Return the version visible to readers, or None if the plain table is the source of truth."""
        while True:
            snapshot = self.latest()
            version = next(self.versions(table, snapshot), None)
            # The plain table is only synced after publishing, so it can be stale while a commit is in progress.
            if version is None or self.storage.glob(
                f"{literal_path(self.folder)}/_committing/{version.stamp}~*"
            ):
                return version
            members = self.members(version) if version.has_plain_table else []
            expected = {
                (f"{self.folder}/{to_plain_table_path(rel_path)}", file.size)
                for _, rel_path, file in members
            }
            try:
                if {
                    (file.path, file.size) for file in self.plain_files(table)
                } == expected:
                    return version
            except Py4JJavaError:
                # A concurrent commit may have moved the directory while it was being listed.
                if self.latest().number == snapshot.number:
                    raise
            if self.latest().number == snapshot.number:
                return None

    def paths(self, table: str) -> list[str]:
        """Return a table's current paths for a Spark reader, or an empty list if the table does not exist."""
        if version := self.current(table):
            return self.paths_of(version)
        plain_path = f"{self.folder}/{table}.parquet"
        if self.storage.exists(plain_path):
            return [literal_path(plain_path)]
        # Check again in case the table's first commit started in the meantime.
        return self.paths_of(version) if (version := self.current(table)) else []

    def files(self, table: str) -> list[FileEntry]:
        version = self.current(table)
        return (
            [file for _, _, file in self.members(version)]
            if version
            else self.plain_files(table)
        )

    def plain_files(self, table: str) -> list[FileEntry]:
        return list_data_files(
            self.spark, [literal_path(f"{self.folder}/{table}.parquet")]
        )

    def paths_of(self, version: TableVersion) -> list[str]:
        return [
            literal_path(f"{version_dir}/{rel_path}")
            for stamp, active_files in version.parts.items()
            for version_dir in [self._home(stamp, version.table)]
            for rel_path in active_files or [f"{version.table}.parquet"]
        ]

    def members(self, version: TableVersion) -> Iterator[tuple[str, str, FileEntry]]:
        """Yield ``(commit stamp, relative path, file entry)`` for each data file in a version."""
        for stamp, active_files in version.parts.items():
            version_dir = self._home(stamp, version.table)
            cache_key = f"{self.folder}/{stamp}/{version.table}"
            if (listing := _listing_cache.get(cache_key)) is None:
                if len(_listing_cache) >= MAX_CACHED_LISTINGS:
                    _listing_cache.clear()
                listing = _listing_cache[cache_key] = self.record(
                    stamp, f"{version.table}.files"
                )
            active_file_set = set(active_files or ())
            for rel_path, size, modified in listing:
                if active_files is None or rel_path in active_file_set:
                    yield stamp, rel_path, FileEntry(
                        f"{version_dir}/{rel_path}", size, modified
                    )

    def _home(self, stamp: str, table: str) -> str:
        """Resolve a version's directory. Without hard links, a plain table is only moved there after publishing."""
        version_dir = f"{self.folder}/_versions/{stamp}"
        is_move_pending = (
            stamp.endswith(LOAD_SUFFIX)
            and self.storage.glob(
                f"{literal_path(self.folder)}/_committing/{stamp.removesuffix(LOAD_SUFFIX)}~*"
            )
            and not self.storage.exists(f"{version_dir}/{table}.parquet")
        )
        return self.folder if is_move_pending else version_dir

    def _first_guess(self) -> int:
        """Return a recent snapshot number. The hint file avoids a directory listing but may be partially written."""
        if not self.storage.exists(f"{self.folder}/_snapshots"):
            return 0
        try:
            return int(self.storage.read(f"{self.folder}/_snapshots/_hint"))
        except (OSError, Py4JJavaError, ValueError):
            return max(
                map(int, self.storage.names(f"{self.folder}/_snapshots")), default=0
            )

    def _snapshot(self, number: int) -> Snapshot:
        if not number:
            return Snapshot(0, "", {})
        return Snapshot(
            number,
            *json.loads(
                self.storage.read(f"{self.folder}/_snapshots/{number}/snapshot.json")
            ),
        )
