"""Utilities for listing and moving files and reading Parquet footers on any file system that Spark supports.

Listing takes a fixed number of JVM calls per directory level, and footers are read on the executors.
"""

import hashlib
import re
import shutil
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaClass, JavaObject, JVMView
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, replace, url_decode
from pyspark.sql.types import AtomicType

FOOTER_SCHEMA = "path string, n_rows bigint, layout string, tail_digest string"
FILES_PER_TASK = 32
# The tail of a Parquet file holds the sizes and min/max statistics of all its row groups.
TAIL_BYTES = 1 << 16
# Error messages that Parquet readers raise for truncated or non-Parquet files.
CORRUPT_FILE_MESSAGES = (
    "is not a Parquet file",
    "corrupted file",
    "can not read class",
    "deserialize thrift",
)


def literal_path(path: str) -> str:
    """Escape glob characters so that a Spark reader treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def decode_uri_path(uri: Column | str) -> Column:
    """Decode a URI-encoded ``_metadata`` path or name to match file listings, preserving any literal '+'."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


class FileEntry(NamedTuple):
    """A file or directory, with its size in bytes and modification time."""

    path: str
    size: int
    modified: int
    is_folder: bool = False

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def literal_path(self) -> str:
        return literal_path(self.path)

    @property
    def spark_id(self) -> str | None:
        match = re.search(r"part-\d+-([0-9a-f-]{36})", self.name)
        return match and match[1]

    @property
    def write_id(self) -> str:
        """An ID shared by all files of one Spark write. For a non-Spark file, it changes on every rewrite."""
        return self.spark_id or f"{self.name} {self.size} {self.modified}"


def to_local_path(path: str) -> Path | None:
    """Convert a qualified path to an OS path, or return None if it is not on a local or mounted file system."""
    return Path(path.removeprefix("file:")) if path.startswith("file:") else None


@cache
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)


@cache
def _get_file_status_getter(jvm: JVMView, name: str) -> JavaObject:
    """Wrap a Hadoop ``FileStatus`` getter as a function that the JVM can apply to a whole listing."""
    method = _get_java_class(
        jvm, "org.apache.hadoop.fs.FileStatus"
    )._java_lang_class.getMethod(name, None)
    handle = (
        _get_java_class(jvm, "java.lang.invoke.MethodHandles")
        .publicLookup()
        .unreflect(method)
    )
    interface = _get_java_class(
        jvm, "org.apache.commons.collections4.Transformer"
    )._java_lang_class
    return _get_java_class(
        jvm, "java.lang.invoke.MethodHandleProxies"
    ).asInterfaceInstance(interface, handle)


class Storage:
    """Basic file system operations backed by the session's Hadoop clients.

    Local and mounted files are read and written directly, since Hadoop spawns a process for each one it creates.
    """

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def glob(self, pattern: str) -> list[FileEntry]:
        """List matching entries sorted by path, excluding marker and checksum files. Directories have size 0."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path)
        if not statuses:
            return []
        iter_utils = self._class("org.apache.commons.collections4.IteratorUtils")

        def collect_field(getter: str) -> list[str]:
            """Collect one field from all entries, iterating inside the JVM."""
            values = iter_utils.transformedIterator(
                iter_utils.getIterator(statuses),
                _get_file_status_getter(self._jvm, getter),
            )
            return (
                self._class("org.apache.commons.lang3.StringUtils")
                .join(values, "\0\0")
                .split("\0\0")
            )

        entries = (
            FileEntry(
                path,
                0 if is_folder == "true" else int(size),
                int(modified),
                is_folder == "true",
            )
            for path, size, modified, is_folder in zip(
                *map(
                    collect_field,
                    ("getPath", "getLen", "getModificationTime", "isDirectory"),
                )
            )
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def names(self, folder: str) -> list[str]:
        return [entry.name for entry in self.glob(f"{literal_path(folder)}/*")]

    def read(self, path: str, offset: int = 0) -> bytes:
        if local_path := to_local_path(path):
            with local_path.open("rb") as file:
                file.seek(offset)
                return file.read()
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            if offset:
                stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        if local_path := to_local_path(path):
            local_path.parent.mkdir(parents=True, exist_ok=True)
            local_path.write_bytes(content)
            return
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        if local_path := to_local_path(path):
            local_path.mkdir(parents=True, exist_ok=True)
            return
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(target)
        self.make_folder(target.rpartition("/")[0])
        # If the target is an existing directory, Hadoop would move the source inside it.
        if fs.exists(hadoop_path) or not fs.rename(
            self._class("org.apache.hadoop.fs.Path")(source), hadoop_path
        ):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file or directory through the driver."""
        copy_args = [*self._locate(source), *self._locate(target)]
        self._class("org.apache.hadoop.fs.FileUtil").copy(
            *copy_args, False, self._configuration
        )

    def remove_own(self, path: str, recursive: bool = False) -> bool:
        """Delete a path that the caller itself created during this run."""
        fs, hadoop_path = self._locate(path)
        return fs.delete(hadoop_path, recursive)

    def footer(self, file: FileEntry) -> tuple[str, int | None, str | None, str]:
        """Read a file's Parquet footer as a row matching ``FOOTER_SCHEMA``."""
        reader_cls = self._class("org.apache.parquet.hadoop.ParquetFileReader")
        input_file_cls = self._class("org.apache.parquet.hadoop.util.HadoopInputFile")
        try:
            reader = reader_cls.open(
                input_file_cls.fromPath(self._locate(file.path)[1], self._configuration)
            )
        except Py4JJavaError as error:
            if not any(
                message in str(error.java_exception)
                for message in CORRUPT_FILE_MESSAGES
            ):
                raise
            return file.path, None, None, self.tail_digest(file)
        try:
            schema = reader.getFileMetaData().getSchema().toString()
            return file.path, reader.getRecordCount(), schema, self.tail_digest(file)
        finally:
            reader.close()

    def tail_digest(self, file: FileEntry) -> str:
        return hashlib.sha256(
            self.read(file.path, max(0, file.size - TAIL_BYTES))
        ).hexdigest()

    def _class(self, name: str) -> JavaClass:
        return _get_java_class(self._jvm, name)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._class("org.apache.hadoop.fs.Path")(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


def arrow_client(path: str) -> tuple[FileSystem, str] | None:
    """Return the PyArrow file system for a qualified path and the prefix to strip from it, or None if unsupported."""
    if path.startswith("file:"):
        return LocalFileSystem(), "file:"
    scheme, authority = re.match(r"([^:]+):(?://([^/]*))?", path).groups("")
    try:
        fs, root = FileSystem.from_uri(
            f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
        )
    except (OSError, pa.ArrowException):
        return None
    if root.strip("/") not in ("", authority):
        return None
    return fs, f"{scheme}://" if root.strip("/") else f"{scheme}://{authority}"


def list_inputs(spark: SparkSession, pattern: str) -> dict[FileEntry, list[FileEntry]]:
    """Map each glob match, in path order, to its data files: the file itself, or all files under the directory."""
    storage = Storage(spark)
    matches = storage.glob(pattern)
    by_root = {entry: [] for entry in matches}
    roots = dict(zip(matches, matches))
    while roots:
        folder_roots = {
            entry.path: root for entry, root in roots.items() if entry.is_folder
        }
        for entry, root in roots.items():
            if not entry.is_folder:
                by_root[root].append(entry)
        pattern += "/*"
        parents = (
            {entry: entry.path.rpartition("/")[0] for entry in storage.glob(pattern)}
            if folder_roots
            else {}
        )
        roots = {
            entry: folder_roots[parent]
            for entry, parent in parents.items()
            if parent in folder_roots
        }
    return {
        entry._replace(size=sum(file.size for file in files)): sorted(files)
        for entry, files in by_root.items()
    }


def list_glob_matches(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the entries that match a glob pattern, sorted by path."""
    return list(list_inputs(spark, pattern))


def list_data_files(spark: SparkSession, paths: Iterable[str]) -> list[FileEntry]:
    """List a table's data files. Each path may be a directory or a single file."""
    return [
        file
        for path in paths
        for files in list_inputs(spark, path).values()
        for file in files
    ]


def compute_write_digests(files: Iterable[FileEntry]) -> dict[str, str]:
    """Compute a short digest per ``write_id`` that changes when any of its files is added or removed."""
    by_write = defaultdict(list)
    for file in files:
        # Ignore the stamp that a commit prepends to Spark's file name.
        by_write[file.write_id].append((file.name.rpartition("part-")[2], file.size))
    return {
        key: hashlib.sha256(repr(sorted(parts)).encode()).hexdigest()[:16]
        for key, parts in by_write.items()
    }


def read_footers(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Return each file's ``path``, ``n_rows``, ``layout`` (Parquet schema) and ``tail_digest`` without scanning rows.

    Invalid Parquet files get a null ``n_rows`` and ``layout``. Any other failure, such as a timeout, raises an error.
    Footers are read on the driver only if PyArrow does not support the file system.
    """
    roots = {file: re.match("[^:]+:(//[^/]*)?", file.path)[0] for file in files}
    clients = {root: arrow_client(root) for root in set(roots.values())}
    if not all(clients.values()):
        with ThreadPoolExecutor() as pool:
            return spark.createDataFrame(
                list(pool.map(Storage(spark).footer, files)), FOOTER_SCHEMA
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_counts, schemas, digests = [], [], []
            for root, path in zip(batch["root"].to_pylist(), batch["path"].to_pylist()):
                fs, prefix = clients[root]
                with fs.open_input_file(path.removeprefix(prefix)) as file:
                    digests.append(
                        hashlib.sha256(
                            file.read_at(TAIL_BYTES, max(0, file.size() - TAIL_BYTES))
                        )
                    )
                    try:
                        footer = pq.read_metadata(file)
                    except (pa.ArrowInvalid, OSError) as error:
                        if isinstance(error, OSError) and not any(
                            msg in str(error) for msg in CORRUPT_FILE_MESSAGES
                        ):
                            raise
                        footer = None
                row_counts.append(footer and footer.num_rows)
                # Drop the first line, which is the Python object's repr.
                schemas.append(footer and str(footer.schema).partition("\n")[2])
            columns = [pa.array(row_counts, pa.int64()), pa.array(schemas, pa.string())]
            tail_digests = pa.array(
                [digest.hexdigest() for digest in digests], pa.string()
            )
            yield pa.record_batch(
                [batch["path"], *columns, tail_digests],
                ["path", "n_rows", "layout", "tail_digest"],
            )

    columns = {
        "root": [roots[file] for file in files],
        "path": [file.path for file in files],
    }
    files_df = spark.createDataFrame(
        pa.table({name: pa.array(data, pa.string()) for name, data in columns.items()})
    )
    n_tasks = min(
        1 + len(files) // FILES_PER_TASK, 4 * spark.sparkContext.defaultParallelism
    )
    return files_df.repartition(n_tasks, "path").mapInArrow(
        read_partition, FOOTER_SCHEMA
    )


def compute_content_ids(
    spark: SparkSession, files: Sequence[FileEntry]
) -> dict[FileEntry, str]:
    """Compute a per-file ID like ``write_id`` that ignores modification time, so it is stable across copies."""
    non_spark_files = [file for file in files if not file.spark_id]
    if len(non_spark_files) > FILES_PER_TASK:
        digests = dict(
            read_footers(spark, non_spark_files).select("path", "tail_digest").collect()
        )
    else:
        digests = {
            file.path: Storage(spark).tail_digest(file) for file in non_spark_files
        }
    return {
        file: file.spark_id or f"{file.name} {file.size} {digests[file.path][:16]}"
        for file in files
    }


def copy_folder(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Copy a data directory, with all versions and checkpoints, to a new path. No job may be writing to it.

    Files are copied on the executors, unless PyArrow does not support one of the two file systems.
    """
    storage = Storage(spark)
    source, target = storage.qualified(data_dir), storage.qualified(output_path)
    if storage.exists(target):
        raise ValueError(f"{target} exists already")
    clients = [arrow_client(source), arrow_client(target)]
    if not all(clients):
        storage.copy(source, target)
        return
    (source_fs, source_prefix), (target_fs, target_prefix) = clients
    source, target = source.removeprefix(source_prefix), target.removeprefix(
        target_prefix
    )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, is_file in zip(
                batch["name"].to_pylist(), batch["is_file"].to_pylist()
            ):
                target_fs.create_dir(
                    target + name.rpartition("/")[0] if is_file else target + name
                )
                if is_file:
                    with (
                        source_fs.open_input_stream(
                            source + name, compression=None
                        ) as input_stream,
                        target_fs.open_output_stream(
                            target + name, compression=None
                        ) as output_stream,
                    ):
                        shutil.copyfileobj(input_stream, output_stream, 1 << 22)
            yield batch

    file_infos = source_fs.get_file_info(FileSelector(source, recursive=True))
    listing = {"name": ["", *(info.path.removeprefix(source) for info in file_infos)]}
    listing["is_file"] = [False, *(info.is_file for info in file_infos)]
    n_tasks = min(
        1 + len(file_infos) // FILES_PER_TASK, 4 * spark.sparkContext.defaultParallelism
    )
    entries_df = spark.createDataFrame(pa.table(listing)).repartition(n_tasks, "name")
    entries_df.mapInArrow(copy_partition, entries_df.schema).write.format("noop").mode(
        "append"
    ).save()


def read_max_from_footers(
    spark: SparkSession, paths: Sequence[str], column: str
) -> DataFrame:
    """Compute the maximum of a bigint column with aggregate pushdown, using footer statistics instead of a scan.

    Only the DataSource V2 Parquet reader supports this, so it is enabled in a separate session to leave other queries
    unaffected. It resolves columns by position rather than by name, so files are grouped by schema and read separately.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("fs."):
            session.conf.set(name, value)
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")

    files = list_data_files(spark, paths)
    paths_by_schema = defaultdict(list)
    samples = {file.spark_id or file: file for file in files}
    if len(samples) > 1:
        schema_hashes = dict(
            read_footers(spark, list(samples.values()))
            .select("path", md5("layout"))
            .collect()
        )
        for file in files:
            paths_by_schema[schema_hashes[samples[file.spark_id or file].path]].append(
                file.literal_path
            )
    max_dfs = []
    for group in paths_by_schema.values() if len(paths_by_schema) > 1 else [paths]:
        df = session.read.parquet(*group, recursiveFileLookup=True)
        is_flat = all(isinstance(field.dataType, AtomicType) for field in df.schema)
        # Spark does not push down an aggregate over an expression, such as a cast that changes the type.
        value_col = (
            col(column).cast("bigint") if is_flat else col(column).cast("bigint") + 0
        )
        max_dfs.append(df.agg(F.max(value_col).alias(column)))
    return reduce(DataFrame.union, max_dfs).agg(F.max(column))


def get_max_block(spark: SparkSession, paths: Sequence[str]) -> int:
    """Return a table's highest ``block_number``, or 0. The column is scanned only if a file has no statistics."""
    if not paths:
        return 0
    try:
        return read_max_from_footers(spark, paths, "block_number").first()[0] or 0
    except (Py4JJavaError, PySparkException):
        return (
            spark.read.schema("block_number bigint")
            .parquet(*paths)
            .agg(F.max("block_number"))
            .first()[0]
            or 0
        )
