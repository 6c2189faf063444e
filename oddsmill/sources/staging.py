"""Table path resolution, staged writes and atomic commits for jobs.

Spark's overwrite mode deletes a table before writing its replacement, and commits one table at a time. Jobs therefore
write to a staging directory, and ``StagedRun.commit`` publishes all output as a single snapshot (see ``snapshots``).
It then syncs the plain tables for external readers, using hard links to the same files. On file systems without hard
links, such as HDFS, a table that a job has modified is only available through its versions.
"""

import json
import re
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from functools import cached_property
from threading import Event, Thread
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_extract

from oddsmill.sources.files import (
    FileEntry,
    Storage,
    list_data_files,
    literal_path,
    to_local_path,
)
from oddsmill.sources.snapshots import (
    LOAD_SUFFIX,
    ConflictError,
    SnapshotStore,
    TableVersion,
    to_plain_table_path,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PLAIN_TABLES_SETTING = "spark.oddsmill.plainTables"

# These tables are unversioned because external writers land files in them, and session files are looked up by name.
UNVERSIONED_TABLE_PATTERN = re.compile(
    r"(raw_logs|market_feed)(\.added)?|\w+_(session|refetched)_.*"
)

# A job sends heartbeats at this interval for the duration of its commit. Another job takes over the commit only after
# polling for a full lease period without seeing a heartbeat.
HEARTBEAT_SECONDS = 5
LEASE_SECONDS = 60

# Renames are I/O-bound, so they run in parallel.
RENAME_THREADS = 16


def prepare_checkpoint_dir(spark: SparkSession) -> str:
    """Configure and return the ``DataFrame.checkpoint`` directory shared by all executors.

    Only local mode falls back to a temporary directory; on a cluster, a shared directory must be configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="oddsmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{prepare_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"


def extract_file_tag(name: str) -> Column:
    """Extract the tag value that ``StagedRun.tag_files`` added to a row's source file name, or null if absent."""
    return nullif(regexp_extract("_metadata.file_name", rf"\b{name}=(\w+)", 1), lit(""))


class StagedRun:
    """A transactional job run that reads tables from ``data_dir`` and writes to ``out_dir``.

    The job writes ``NAME.parquet`` under ``replacements`` or ``additions``, and CSV under ``previews``. None of it is
    visible until ``commit``. Tables and progress are committed atomically, and the next run completes any interrupted
    commit, so a stopped job can simply be rerun.

    The two directories are usually the same. If they differ, ``data_dir`` is read-only: overwritten tables are then
    read from ``out_dir``, and appends to other tables go to ``NAME.added.parquet`` there. Omitting ``out_dir`` gives
    a dry run in a new scratch directory. ``versioned`` can be disabled for a directory with no other readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        versioned: bool = True,
    ):
        self.spark = spark
        self._storage = Storage(spark)
        self._versioned = versioned
        self.snapshots = SnapshotStore(spark, out_dir or scratch_folder(spark))
        self._inputs = SnapshotStore(spark, data_dir)
        self.data_dir, self.out_dir = self._inputs.folder, self.snapshots.folder
        # Unique run ID, used as the file name prefix for every file this run appends to a table.
        self.stamp = f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"
        self._staging = f"{self.out_dir}/_staging/{self.stamp}"
        self._moves: dict[str, str] = {}
        self._deposits: dict[str, str] = {}
        self._progress: dict[str, Any] = {}
        self._restored: dict[str, TableVersion] = {}
        self._plain_as_read: dict[str, list[FileEntry]] = {}
        self._finish_interrupted_commits()
        self._base = self.snapshots.latest()

    @property
    def replacements(self) -> str:
        return f"{self._staging}/replace"

    @property
    def additions(self) -> str:
        return f"{self._staging}/append"

    @property
    def previews(self) -> str:
        return f"{self._staging}/previews-{self.stamp}"

    def paths(self, table: str, required: bool = True) -> list[str]:
        """Return a table's current paths. For a missing table, raise if ``required``, else return []."""
        self._note_reading(table)
        table_paths = self.snapshots.paths(table)
        if not table_paths and self.data_dir != self.out_dir:
            table_paths = self._inputs.paths(table) + self.snapshots.paths(
                f"{table}.added"
            )
        if required and not table_paths:
            raise FileNotFoundError(
                f"no table '{table}' at {self.data_dir}/{table}.parquet"
            )
        return table_paths

    def files(self, table: str, required: bool = False) -> list[FileEntry]:
        """List the data files under a table's ``paths``. For a version, the listing comes from its metadata."""
        self._note_reading(table)
        if required:
            self.paths(table)
        if self.is_own(table):
            return self.snapshots.files(table)
        return self._inputs.files(table) + self.snapshots.files(f"{table}.added")

    def is_own(self, table: str) -> bool:
        """Return whether a table has no data outside ``out_dir``, so individual files can be removed from it."""
        return (
            self.data_dir == self.out_dir
            or bool(self.snapshots.paths(table))
            or not self._inputs.paths(table)
        )

    def saved(self, key: str, default: Any = None) -> Any:
        """Return the latest progress value saved under ``key``, or ``default`` if it is missing or None."""
        value = (
            self._progress[key] if key in self._progress else self._stored_progress(key)
        )
        return default if value is None else value

    def save(self, key: str, value: Any) -> None:
        """Stage a JSON-serializable progress value to be saved on commit."""
        self._progress[key] = value

    def set_aside(self, path: str, subdir: str = "_archive") -> str:
        """Stage a move into a subdirectory of ``out_dir`` and return the final path. Outside paths are not moved.

        Moving a data file removes it from its table. Earlier versions retain it.
        """
        if path.startswith(f"{self.out_dir}/"):
            self._moves[path] = (
                f"{self.out_dir}/{subdir}/{self.stamp}{path.removeprefix(self.out_dir)}"
            )
        return self._moves.get(path, path)

    def back_up(self, table: str) -> None:
        """On commit, move the overwritten plain table to ``backups`` instead of the archive."""
        if self._storage.exists(plain_path := f"{self.out_dir}/{table}.parquet"):
            self.set_aside(plain_path, "backups")

    def move_with_commit(self, source: str, target: str) -> None:
        """On commit, move ``source`` from any directory to ``target``, which must not already exist."""
        self._moves[source] = target

    def restore(self, version: TableVersion, progress_keys: Sequence[str] = ()) -> None:
        """On commit, roll back a table and the given ``progress_keys`` to ``version``. No data is copied."""
        self._note_reading(version.table)
        self._restored[version.table] = version
        for key in progress_keys:
            stamp = version.pointers.get(f"progress/{key}")
            self.save(
                key, self.snapshots.record(stamp, f"progress/{key}") if stamp else None
            )

    def resume(self, name: str) -> None:
        """Use a fixed staging directory, reusing any output left by an interrupted run with the same name."""
        self._staging = f"{self.out_dir}/_staging/{name}"

    def tag_files(self, table_dir: str) -> None:
        """Flatten a staged table's ``NAME=VALUE`` partition directories into file name prefixes.

        This tracks which merge or run wrote a row without adding a column that the table's other files lack.
        """
        file_paths = [
            entry.path for entry in self._storage.glob(f"{literal_path(table_dir)}/*/*")
        ]
        self._move_all({path: "-".join(path.rsplit("/", 1)) for path in file_paths})
        for partition_dir in {path.rpartition("/")[0] for path in file_paths}:
            self._storage.remove_own(partition_dir)

    def commit(self, tag: str = "", operation: str | None = None) -> None:
        """Atomically publish all staged changes. The first rename is the commit point; later steps are idempotent.

        A ``tag`` of the form ``NAME=VALUE`` is added to the names of all appended files, and ``operation`` labels the
        new versions. Raises ``ConflictError`` and applies no changes if another writer has modified any of the same
        tables or progress keys since the run started.
        """
        prefix = f"{self.stamp}-{tag}-" if tag else f"{self.stamp}-"
        record_names = self._record_versions(prefix, operation)
        for key, value in self._progress.items():
            self.snapshots.write_record(self.stamp, f"progress/{key}", value)
            record_names.append(f"progress/{key}")
        moves = [
            [path.replace(f"{self.out_dir}/", "./", 1) for path in move]
            for move in self._moves.items()
        ]
        manifest = [self._base.number, record_names, self._deposits, moves, prefix]
        self._storage.write(
            f"{self._staging}/manifest.json", json.dumps(manifest).encode()
        )
        with self._heartbeat():
            self._move(
                self._staging, f"{self.out_dir}/_committing/{self.stamp}~{self.stamp}"
            )
            is_finished = self._finish(
                self.stamp, made_all=self._staging.endswith(self.stamp)
            )
        if not is_finished:
            self._finish_interrupted_commits()
        # Raises ConflictError if the commit was rejected, regardless of which job processed it.
        self.snapshots.publish(self._base.number, self.stamp, record_names)

    def _stored_progress(self, key: str) -> Any:
        for store in (
            [self.snapshots]
            if self.data_dir == self.out_dir
            else [self.snapshots, self._inputs]
        ):
            if stamp := store.latest().pointers.get(f"progress/{key}"):
                return store.record(stamp, f"progress/{key}")
            # Fall back to the legacy location for directories that predate snapshots.
            if self._storage.exists(f"{store.folder}/_progress/{key}.json"):
                return json.loads(
                    self._storage.read(f"{store.folder}/_progress/{key}.json")
                )
        return None

    # Prepare phase: write the new versions, which are not yet visible to readers

    def _has_versions(self, table: str) -> bool:
        return self._versioned and not UNVERSIONED_TABLE_PATTERN.fullmatch(table)

    def _note_reading(self, table: str) -> None:
        """Record a plain table's files for conflict detection, since external writers do not create snapshots."""
        if table not in self._plain_as_read and self._has_versions(table):
            self._plain_as_read[table] = self.snapshots.plain_files(table)

    def _record_versions(self, prefix: str, operation: str | None) -> list[str]:
        """Write a new version of each versioned table this run modifies, and return the table names."""

        def list_tables(folder: str) -> list[str]:
            return [
                name.removesuffix(".parquet")
                for name in self._storage.names(folder)
                if name.endswith(".parquet")
            ]

        for table in (
            list_tables(self.additions) if self.data_dir != self.out_dir else ()
        ):
            if not self.is_own(table):
                self._storage.move(
                    f"{self.additions}/{table}.parquet",
                    f"{self.additions}/{table}.added.parquet",
                )
        stage_dirs = {
            table: folder
            for folder in (self.additions, self.replacements)
            for table in list_tables(folder)
        }
        stage_dirs |= dict.fromkeys(self._restored, self.replacements)
        for path in self._moves:
            if table_match := re.match(
                rf"{re.escape(self.out_dir)}/_versions/[^/]+/([^/]+)\.parquet", path
            ):
                stage_dirs.setdefault(table_match[1], self.additions)

        tables = list(filter(self._has_versions, stage_dirs))
        for table in tables:
            self._record_version(table, stage_dirs[table], prefix, operation)
        return tables

    def _record_version(
        self, table: str, stage_dir: str, prefix: str, operation: str | None
    ) -> None:
        dir_name = f"{table}.parquet"
        is_overwrite = stage_dir == self.replacements
        plain_path = f"{self.out_dir}/{dir_name}"
        plain_files = self.snapshots.plain_files(table)
        if self._plain_as_read.get(table, plain_files) != plain_files:
            raise ConflictError(
                f"another writer has changed {table} since this job read it; run it again"
            )
        previous = next(self.snapshots.versions(table), None)
        current = self.snapshots.current(table)
        has_plain_table = self._can_link and (
            is_overwrite or not current or current.has_plain_table
        )

        if not current and plain_files:
            previous = current = self._load(
                table, plain_files, previous, has_plain_table
            )
        elif not has_plain_table and plain_path not in self._moves:
            self.set_aside(plain_path)
        parts = self._remaining_parts(current, has_plain_table) if current else {}
        operation = operation or ("replace" if is_overwrite else "update")

        if restored := self._restored.get(table):
            parts = restored.parts
            if has_plain_table:
                self._storage.make_folder(f"{stage_dir}/{dir_name}")
                for _, rel_path, file in self.snapshots.members(restored):
                    _link(file.path, f"{stage_dir}/{to_plain_table_path(rel_path)}")
        else:
            parts = {} if is_overwrite else parts
            staged_files = list_data_files(
                self.spark, [literal_path(f"{stage_dir}/{dir_name}")]
            )
            if staged_files or not parts:
                rel_paths = [
                    f"{dir_name}/{'' if is_overwrite else prefix}{file.name}"
                    for file in staged_files
                ]
                self._write_listing(self.stamp, table, rel_paths, staged_files)
                self._storage.make_folder(
                    f"{self.out_dir}/_versions/{self.stamp}/{dir_name}"
                )
                for rel_path, file in zip(rel_paths, staged_files):
                    if has_plain_table:
                        _link(
                            file.path,
                            f"{self.out_dir}/_versions/{self.stamp}/{rel_path}",
                        )
                    else:
                        self._deposits[file.path.removeprefix(f"{self._staging}/")] = (
                            f"{self.stamp}/{rel_path}"
                        )
                parts[self.stamp] = None

        pointers = self._base.pointers | {
            f"progress/{key}": self.stamp for key in self._progress
        }
        version_no, prev_stamp = (
            (previous.version_no + 1, previous.stamp) if previous else (0, None)
        )
        version = TableVersion(
            table,
            self.stamp,
            version_no,
            operation,
            parts,
            prev_stamp,
            has_plain_table,
            pointers,
        )
        self.snapshots.write_record(self.stamp, table, version._asdict())

    def _load(
        self,
        table: str,
        files: list[FileEntry],
        previous: TableVersion | None,
        has_plain_table: bool,
    ) -> TableVersion:
        """Import a plain table as a version so it can still be read and restored after this commit."""
        stamp = f"{self.stamp}{LOAD_SUFFIX}"
        dir_name = f"{table}.parquet"
        version_dir = f"{self.out_dir}/_versions/{stamp}"
        rel_paths = [file.path.removeprefix(f"{self.out_dir}/") for file in files]
        self._write_listing(stamp, table, rel_paths, files)
        for rel_path, file in zip(rel_paths, files):
            if file.path in self._moves:
                self._moves[f"{version_dir}/{rel_path}"] = self._moves[file.path]
            if has_plain_table:
                _link(file.path, f"{version_dir}/{rel_path}")
            else:
                self._moves.pop(file.path, None)
        if not has_plain_table:
            self._moves[f"{self.out_dir}/{dir_name}"] = f"{version_dir}/{dir_name}"

        # Spark can't read a partitioned directory together with other directories, so list its files explicitly.
        parts = {
            stamp: (
                rel_paths
                if any(rel_path.count("/") > 1 for rel_path in rel_paths)
                else None
            )
        }
        version_no, prev_stamp = (
            (previous.version_no + 1, previous.stamp) if previous else (0, None)
        )
        version = TableVersion(
            table,
            stamp,
            version_no,
            "load",
            parts,
            prev_stamp,
            True,
            self._base.pointers,
        )
        self.snapshots.write_record(stamp, table, version._asdict())
        return version

    def _remaining_parts(
        self, version: TableVersion, has_plain_table: bool
    ) -> dict[str, list[str] | None]:
        """Return a version's parts minus the files staged for removal. Only their plain table hard links are moved."""
        parts = dict(version.parts)
        retained = {stamp: [] for stamp in version.parts}
        pruned_stamps = set()
        for stamp, rel_path, file in self.snapshots.members(version):
            if (target := self._moves.pop(file.path, None)) is None:
                retained[stamp].append(rel_path)
            else:
                pruned_stamps.add(stamp)
                if has_plain_table and f"{self.out_dir}/{rel_path}" not in self._moves:
                    self._moves[f"{self.out_dir}/{to_plain_table_path(rel_path)}"] = (
                        target
                    )
        return {
            stamp: retained[stamp] if stamp in pruned_stamps else parts[stamp]
            for stamp in parts
            if retained[stamp]
        }

    def _write_listing(
        self, stamp: str, table: str, rel_paths: list[str], files: list[FileEntry]
    ) -> None:
        listing = [
            (rel_path, file.size, file.modified)
            for rel_path, file in zip(rel_paths, files)
        ]
        self.snapshots.write_record(stamp, f"{table}.files", listing)

    @cached_property
    def _can_link(self) -> bool:
        if (
            not to_local_path(self.out_dir)
            or self.spark.conf.get(PLAIN_TABLES_SETTING, "true") == "false"
        ):
            return False
        probe_path = f"{self._staging}/_probe-{self.stamp}"
        self._storage.write(probe_path, b"")
        try:
            _link(probe_path, f"{probe_path}-link")
        except OSError:
            return False
        return True

    # Commit phase and recovery: another job completes the commit if this one crashes

    @contextmanager
    def _heartbeat(self) -> Iterator[None]:
        """Signal liveness to other jobs by periodically rewriting a heartbeat file until the context exits."""
        path = f"{self.out_dir}/_committing/.{self.stamp}"
        stop_event = Event()

        def send_heartbeats() -> None:
            while not stop_event.wait(HEARTBEAT_SECONDS):
                with suppress(OSError, Py4JJavaError):
                    self._storage.write(path, uuid.uuid4().bytes)

        thread = Thread(target=send_heartbeats, daemon=True)
        thread.start()
        try:
            yield
        finally:
            stop_event.set()
            thread.join()
            self._storage.remove_own(path)

    def _finish_interrupted_commits(self) -> None:
        """Wait for other jobs' in-progress commits, and recover any whose lease has expired.

        Commit directories are named ``STAMP~OWNER``, so claiming one is an atomic rename that only one job can win.
        """
        commits_dir = f"{self.out_dir}/_committing"
        heartbeats = {}
        storage = self._storage
        while pending := storage.names(commits_dir):
            stamp, _, owner = pending[0].partition("~")
            token, last_seen = heartbeats.setdefault(
                pending[0], (None, time.monotonic())
            )
            with suppress(OSError, Py4JJavaError):
                if (
                    storage.exists(f"{commits_dir}/.{owner}")
                    and (latest := storage.read(f"{commits_dir}/.{owner}")) != token
                ):
                    token, last_seen = heartbeats[pending[0]] = latest, time.monotonic()
            if time.monotonic() - last_seen < LEASE_SECONDS:
                time.sleep(0.1)
                continue
            with self._heartbeat():
                try:
                    self._move(
                        f"{commits_dir}/{pending[0]}",
                        f"{commits_dir}/{stamp}~{self.stamp}",
                    )
                except (OSError, Py4JJavaError):
                    if storage.exists(f"{commits_dir}/{pending[0]}"):
                        raise
                else:
                    self._finish(stamp, made_all=False)

    def _finish(self, stamp: str, made_all: bool) -> bool:
        """Complete or abort a commit owned by this run. Return False if another job has since claimed it."""
        commit_dir = f"{self.out_dir}/_committing/{stamp}~{self.stamp}"
        try:
            if self._storage.exists(f"{commit_dir}/manifest.json"):
                base_no, names, new_files, moves, prefix = json.loads(
                    self._storage.read(f"{commit_dir}/manifest.json")
                )
                targets = {
                    f"{commit_dir}/{src}": f"{self.out_dir}/_versions/{dst}"
                    for src, dst in new_files.items()
                }
                self._move_all(
                    {
                        src: dst
                        for src, dst in targets.items()
                        if not self._storage.exists(dst)
                    }
                )
                with suppress(ConflictError):
                    self.snapshots.publish(base_no, stamp, names)
                    self._put_in_place(stamp, commit_dir, names, moves, prefix)
            # Delete leftover files only if this run created all of them; otherwise archive them.
            if made_all:
                return self._storage.remove_own(commit_dir, recursive=True)
            self._move(
                commit_dir, f"{self.out_dir}/_archive/{stamp}/_staged-{self.stamp}"
            )
            return True
        except (OSError, Py4JJavaError):
            if self._storage.exists(f"{commit_dir}/manifest.json"):
                raise
            return False

    def _put_in_place(
        self,
        stamp: str,
        commit_dir: str,
        versioned: list[str],
        moves: list[list[str]],
        prefix: str,
    ) -> None:
        """Apply a commit's moves. Each has a source in ``commit_dir`` or a unique target, fencing out former owners."""
        storage = self._storage

        def iter_plain_tables(folder: str) -> Iterator[str]:
            for name in storage.names(folder):
                table = name.removesuffix(".parquet")
                if (
                    table not in versioned
                    or self.snapshots.record(stamp, table)["has_plain_table"]
                ):
                    yield name

        for move in moves:
            source, target = (
                f"{self.out_dir}{path[1:]}" if path.startswith("./") else path
                for path in move
            )
            if storage.exists(source) and not storage.exists(target):
                self._move(source, target)

        for name in iter_plain_tables(f"{commit_dir}/replace"):
            if storage.exists(f"{self.out_dir}/{name}") and storage.exists(
                f"{commit_dir}/replace/{name}"
            ):
                self._move(
                    f"{self.out_dir}/{name}", f"{self.out_dir}/_archive/{stamp}/{name}"
                )
            self._move(f"{commit_dir}/replace/{name}", f"{self.out_dir}/{name}")

        for name in iter_plain_tables(f"{commit_dir}/append"):
            table_path, tmp_path = (
                f"{self.out_dir}/{name}",
                f"{self.out_dir}/_{stamp}-{name}",
            )
            # Convert a table downloaded as a single file into a directory containing that file.
            if storage.is_file(table_path):
                self._move(table_path, tmp_path)
            if storage.exists(tmp_path):
                self._move(
                    tmp_path,
                    f"{table_path}/{name}" if storage.is_file(tmp_path) else table_path,
                )
            files = storage.names(f"{commit_dir}/append/{name}")
            self._move_all(
                {
                    f"{commit_dir}/append/{name}/{file}": f"{table_path}/{prefix}{file}"
                    for file in files
                }
            )

        for file in storage.glob(f"{literal_path(commit_dir)}/previews-{stamp}/*/*"):
            storage.copy(
                file.path, f"{self.out_dir}/previews/{file.path.split('/')[-2]}.csv"
            )

    def _move(self, source: str, target: str) -> None:
        self._storage.move(source, target)

    def _move_all(self, moves: dict[str, str]) -> None:
        with ThreadPoolExecutor(
            min(RENAME_THREADS, 1 + len(moves) // RENAME_THREADS)
        ) as pool:
            list(pool.map(self._move, moves, moves.values()))


def _link(source: str, target: str) -> None:
    """Create a hard link to ``source`` at ``target``."""
    to_local_path(target).parent.mkdir(parents=True, exist_ok=True)
    to_local_path(target).hardlink_to(to_local_path(source))
