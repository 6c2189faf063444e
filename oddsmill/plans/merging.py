"""Merge Parquet files with schema drift, optionally deduplicating their rows.

Individual runs write *session files* alongside a main table, named like ``orderfilled_session_TIME.parquet`` or
``trades_refetched_TIME.parquet``. Fill session files may also be packed into a single table, ``fill_sessions``.
A main table is updated only once its merged rows are fully written, and the inputs are archived in the same commit.
A failed merge leaves both unchanged.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    isnull,
    lit,
    md5,
    regexp_extract,
    shiftleft,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, StructType

from oddsmill.functions.columns import little_endian_to_decimal, utc_text
from oddsmill.operators.addresses import (
    ROW_ADDRESS_COLUMNS,
    RowSet,
    get_row_address_columns,
    with_row_address,
)
from oddsmill.operators.key_index import filter_unindexed_keys
from oddsmill.operators.skew import (
    CountedLookup,
    Running,
    counted_lookup_join,
    first_per_key,
    lookup_join,
    materialize_lookup,
    with_running_aggregates,
)
from oddsmill.schemas import (
    AMOUNT_COLUMNS,
    CHAIN_TABLES,
    FILL_KEY,
    FILL_SESSIONS,
    FILL_SNAPSHOT,
    FILLS,
    TRADE_TABLES,
)
from oddsmill.settings import FILL_EVENT
from oddsmill.sources.files import (
    FileEntry,
    compute_content_ids,
    list_data_files,
    list_inputs,
    literal_path,
    read_footers,
    decode_uri_path,
)
from oddsmill.sources.snapshots import get_table_paths
from oddsmill.sources.staging import StagedRun, extract_file_tag, scratch_folder

log = logging.getLogger(__name__)

# Row precedence in a merge: the rank of its pattern or file kind, its source file, and its position in that file.
PRECEDENCE_COLUMNS = ["_input_rank", "_source_file", "_row_no"]

# The session file kinds that each merge reads, in order of precedence.
CONSOLIDATED_KINDS = ["session", "refetched", "append"]
DEDUPLICATED_KINDS = ["session", "pending", "refetched"]

# Approximate output file size for compaction. Only files under a quarter of this size are compacted.
TARGET_FILE_BYTES = 256 << 20


# Input resolution and schema alignment


class InputFile(NamedTuple):
    """A Parquet file or directory, with the rank of its matching pattern, its data files, and its schema once inferred."""

    rank: int
    entry: FileEntry
    files: list[FileEntry]
    schema: StructType | None = None


def expand_input_patterns(
    spark: SparkSession, patterns: Sequence[str]
) -> list[InputFile]:
    """Expand paths and glob patterns into distinct inputs, ordered by pattern and then by name."""
    inputs = {}
    for rank, pattern in enumerate(patterns, start=1):
        matches = list_inputs(spark, pattern)
        if not matches:
            log.warning("skipping %s: absent", pattern)
        for entry, files in matches.items():
            inputs.setdefault(entry, InputFile(rank, entry, files))
    return list(inputs.values())


def resolve_inputs(
    spark: SparkSession, patterns: Sequence[str], skip_damaged: bool = False
) -> list[InputFile]:
    """Return the inputs matching ``patterns``, with their schemas."""
    return infer_input_schemas(
        spark, expand_input_patterns(spark, patterns), skip_damaged
    )


def infer_input_schemas(
    spark: SparkSession, inputs: Sequence[InputFile], skip_damaged: bool = False
) -> list[InputFile]:
    """Read one footer per input on the executors, and infer each distinct schema once.

    An input that isn't valid Parquet raises an error, or is logged and skipped with ``skip_damaged``. Any other
    failure, such as a timeout, always raises, since the merge would otherwise succeed without that input's rows.
    """
    layout_hashes = {}
    if sample_files := [file.files[0] for file in inputs if file.files]:
        layout_hashes = dict(
            read_footers(spark, sample_files).select("path", md5("layout")).collect()
        )
    readable_inputs, schemas = [], {}
    for file in inputs:
        if layout_hash := file.files and layout_hashes[file.files[0].path]:
            if layout_hash not in schemas:
                schemas[layout_hash] = spark.read.parquet(
                    file.entry.literal_path
                ).schema
            readable_inputs.append(file._replace(schema=schemas[layout_hash]))
        elif skip_damaged:
            log.warning("skipping %s: unreadable", file.entry.path)
        else:
            raise ValueError(
                f"{file.entry.path} is unreadable; move it away to merge the other inputs"
            )
    return readable_inputs


def align_columns(source: StructType, target: StructType) -> list[Column]:
    """Return the column expressions that convert the ``source`` schema to the ``target`` schema.

    Missing columns default to '' for strings, 0 for integers, and null otherwise. Values that fail a cast to
    an integer type become 0; strings such as '12.0' are parsed as integers.
    """
    source_types = {field.name: field.dataType for field in source}
    columns = []
    for field in target:
        column = col(f"`{field.name}`")
        dtype = field.dataType
        is_integer = isinstance(dtype, IntegralType)
        if field.name not in source_types:
            column = lit(
                "" if dtype == StringType() else 0 if is_integer else None
            ).cast(dtype)
        elif source_types[field.name] != dtype and is_integer:
            if source_types[field.name] == StringType():
                column = regexp_extract(column, r"^([0-9]{1,18})(\.0)?\z", 1)
            column = coalesce(column.try_cast(dtype), lit(0).cast(dtype))
        elif source_types[field.name] != dtype:
            column = column.try_cast(dtype)
        columns.append(column.alias(field.name))
    return columns


def read_inputs(
    spark: SparkSession, inputs: Sequence[InputFile], target: StructType
) -> DataFrame:
    """Read all inputs, aligned to ``target``, with ``PRECEDENCE_COLUMNS`` and ``ROW_ADDRESS_COLUMNS`` appended.

    Inputs with the same pattern and schema share a scan, so the plan stays small with thousands of files.
    """
    scan_groups = defaultdict(list)
    for file in inputs:
        scan_groups[file.rank, file.entry.path.count("/"), file.schema].append(
            file.entry.literal_path
        )
    if not scan_groups:
        scan_groups[1, 0, target] = []

    part_no = coalesce(
        regexp_extract("_metadata.file_name", r"part-(\d{1,6})", 1).try_cast("bigint"),
        lit(0),
    )
    scans = []
    for (rank, depth, schema), paths in scan_groups.items():
        scan = spark.read.schema(schema).parquet(*paths)
        precedence = [
            lit(rank).alias("_input_rank"),
            substring_index(
                decode_uri_path("_metadata.file_path"), "/", depth + 1
            ).alias("_source_file"),
            (shiftleft(part_no, 40) + col("_metadata.row_index")).alias("_row_no"),
        ]
        scans.append(
            scan.select(
                *align_columns(schema, target),
                *precedence,
                *get_row_address_columns(scan),
            )
        )
    return reduce(DataFrame.union, scans)


def get_dedup_key(rows: DataFrame) -> list[str]:
    """Return the deduplication key. Old files lack key columns, and ``role`` separates the two parties in ``users``."""
    key = [name for name in FILL_KEY if name in rows.columns]
    return [*key, "role"] if key and "role" in rows.columns else key


def find_duplicate_hashes(
    rows: DataFrame, read_metrics: Observation | None = None
) -> CountedLookup:
    """Find each possibly duplicated ``_key_hash``, shuffling only hashes. ``read_metrics`` records the input row count."""
    counts = rows.groupBy(xxhash64(*get_dedup_key(rows)).alias("_key_hash")).count()
    if read_metrics is not None:
        counts = counts.observe(
            read_metrics, coalesce(F.sum("count"), lit(0)).alias("rows")
        )
    duplicate_metrics = Observation()
    counts = counts.filter(col("count") > 1).observe(
        duplicate_metrics, F.max("count").alias("copies")
    )
    lookup = materialize_lookup(counts.select("_key_hash"))
    return CountedLookup(
        lookup.rows, lookup.n_rows, lookup.n_bytes, duplicate_metrics.get["copies"] or 1
    )


def deduplicate_fills(
    rows: DataFrame, order: Sequence[str] = (), repeated: CountedLookup | None = None
) -> DataFrame:
    """Keep the entire first row of each fill, ordered by ``order`` and then by the other columns, nulls first.

    Deduplication is global. The key consists of the key columns present in ``rows``; if there are none, all rows are
    kept. Most fills are unique and are never shuffled: they are split off with a broadcast join if the ``repeated``
    hashes are small enough, and otherwise with a deletion vector of the candidate duplicates.
    """
    key = get_dedup_key(rows)
    if not key:
        return rows
    repeated = repeated or find_duplicate_hashes(rows)
    key_hash = xxhash64(*key).alias("_key_hash")
    if repeated.fits_broadcast:
        hashed = rows.select("*", key_hash)
        unique = hashed.join(broadcast(repeated.rows), "_key_hash", "left_anti").drop(
            "_key_hash"
        )
        duplicates = hashed.join(
            broadcast(repeated.rows), "_key_hash", "left_semi"
        ).drop("_key_hash")
    else:
        addressed = with_row_address(rows)
        temp_cols = [name for name in ROW_ADDRESS_COLUMNS if name not in rows.columns]
        candidates = RowSet(
            counted_lookup_join(
                addressed.select(key_hash, *ROW_ADDRESS_COLUMNS),
                repeated,
                ["_key_hash"],
                "left_semi",
            )
        )
        unique = candidates.drop_from(addressed).drop(*temp_cols)
        duplicates = candidates.pick_from(addressed).drop(*temp_cols)
    return unique.union(first_per_key(duplicates, key, order))


def find_files_with_duplicates(
    spark: SparkSession,
    schema: StructType,
    files: list[FileEntry],
    repeated: CountedLookup,
) -> list[FileEntry]:
    """Return the files containing a row whose key hash is in ``repeated``. Deduplication affects no other files."""
    if not files or not repeated.n_rows:
        return []
    rows = spark.read.schema(schema).parquet(*(file.literal_path for file in files))
    hashes = rows.select(
        xxhash64(*get_dedup_key(rows)).alias("_key_hash"),
        "_metadata.file_path",
        "_metadata.row_index",
    )
    matched_files = (
        counted_lookup_join(hashes, repeated, ["_key_hash"], "left_semi")
        .select("file_path")
        .distinct()
    )
    paths = {unquote(row.file_path) for row in matched_files.collect()}
    if unlisted_paths := paths - {file.path for file in files}:
        raise RuntimeError(
            f"Spark has read {min(unlisted_paths)}, which is listed under another name"
        )
    return [file for file in files if file.path in paths]


def stage_file_rewrite(
    run: StagedRun, table: str, schema: StructType, affected_rows: DataFrame
) -> tuple[DataFrame, str]:
    """Stage the removal of the table files listed in the ``file_path`` column of ``affected_rows``.

    Returns all rows of those files and the staging path for their replacements. The table's other files are left
    unchanged. The whole table is rewritten only if it is still stored outside the output directory.
    """
    reader = affected_rows.sparkSession.read.schema(schema)
    paths = run.paths(table, required=False)
    if not all(path.startswith(f"{run.out_dir}/") for path in paths):
        return reader.parquet(*paths), f"{run.replacements}/{table}.parquet"
    uris = affected_rows.select("file_path").distinct().collect() if paths else []
    files = [unquote(row.file_path) for row in uris]
    for file in files:
        if run.set_aside(file) == file:
            raise ValueError(
                f"{file} can't be taken out of '{table}', as it lies outside {run.out_dir}"
            )
    return reader.parquet(*map(literal_path, files)), f"{run.additions}/{table}.parquet"


# Merging explicit paths into a new directory


def inventory(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """List the inputs in merge order with their row counts and sizes on disk, as a dry run. Only footers are read."""
    inputs = expand_input_patterns(spark, patterns)
    columns = {
        "path": pa.string(),
        "source_file": pa.string(),
        "file_rank": pa.int32(),
        "size": pa.int64(),
    }
    listing = [
        dict(zip(columns, (part.path, file.entry.name, rank, part.size)))
        for rank, file in enumerate(inputs, start=1)
        for part in file.files or [file.entry]
    ]
    footers = read_footers(
        spark, sorted({part for file in inputs for part in file.files})
    )
    unreadable = Observation()
    file_stats = materialize_lookup(
        spark.createDataFrame(pa.Table.from_pylist(listing, pa.schema(columns)))
        .join(footers, "path", "left")
        .observe(unreadable, F.min(when(isnull("n_rows"), col("path"))).alias("path"))
        .groupBy("source_file", "file_rank")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("size").alias("size_bytes"))
    )
    if inputs and unreadable.get["path"]:
        raise ValueError(
            f"{unreadable.get['path']} is unreadable; move it away to merge the other inputs"
        )
    totals = with_running_aggregates(
        file_stats.rows, [], ["file_rank"], running_rows=Running(F.sum, "n_rows")
    )
    return totals.select(
        "source_file", "file_rank", "n_rows", "running_rows", "size_bytes"
    ).orderBy("file_rank")


def merge_files(
    spark: SparkSession, patterns: Sequence[str], output_path: str, dedup: bool = False
) -> DataFrame:
    """Merge Parquet inputs into a new table with the first input's schema, deduplicating if ``dedup`` is set."""
    inputs = resolve_inputs(spark, patterns)
    if not inputs:
        raise FileNotFoundError(
            f"no readable Parquet input among {', '.join(patterns)}"
        )
    rows = read_inputs(spark, inputs, inputs[0].schema)

    merged = deduplicate_fills(rows, PRECEDENCE_COLUMNS) if dedup else rows
    merged.drop(*PRECEDENCE_COLUMNS, *ROW_ADDRESS_COLUMNS).write.parquet(output_path)

    result = spark.read.schema(inputs[0].schema).parquet(output_path)
    n_read, n_written = rows.count(), result.count()
    log.info(
        "read %d rows, wrote %d and removed %d copies",
        n_read,
        n_written,
        n_read - n_written,
    )
    return result


def merge_aligned(
    spark: SparkSession, drifted_path: str, main_path: str | list[str], output_path: str
) -> DataFrame:
    """Merge two inputs using the main input's schema. ``origin`` labels each row as 'aligned' or 'main'."""
    drifted = spark.read.parquet(drifted_path)
    main = spark.read.load(main_path, "parquet").drop("origin")

    aligned = drifted.select(
        *align_columns(drifted.schema, main.schema), lit("aligned").alias("origin")
    )
    merged = aligned.union(main.withColumn("origin", lit("main")))
    write_metrics = Observation()
    merged.observe(write_metrics, count("*").alias("rows")).write.parquet(output_path)

    log.info("wrote %d merged rows", write_metrics.get["rows"])
    return spark.read.schema(merged.schema).parquet(output_path)


def merge_drifted_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the main fill table and all of ``fill_sessions``, aligned to the main schema."""
    drifted_path = f"{data_dir}/fill_sessions.parquet"
    main_paths = get_table_paths(spark, data_dir, "order_fills")
    return merge_aligned(spark, drifted_path, main_paths, scratch_folder(spark))


def snapshot_fills(snapshot: DataFrame) -> DataFrame:
    """Convert a published snapshot to the fill table's schema, decoding its raw 32-byte amounts."""
    amounts = {name: little_endian_to_decimal(col(name)) for name in AMOUNT_COLUMNS}
    derived = {"datetime": utc_text(col("ts")), "event_name": lit(FILL_EVENT)}
    return snapshot.withColumns(amounts | derived).select(*FILLS.names)


def merge_snapshot_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shards: Sequence[str] = (),
    dry_run: bool = False,
) -> DataFrame:
    """Merge the shards of a published snapshot into one fill table, ``snapshot_fills``, with their amounts decoded.

    ``shards`` are paths or glob patterns, defaulting to ``fill_snapshot``. A dry run logs row counts without writing.
    """
    run = StagedRun(spark, data_dir, out_dir)
    inputs = resolve_inputs(
        spark, shards or run.paths("fill_snapshot"), skip_damaged=True
    )
    if not inputs:
        raise FileNotFoundError("none of the shards is readable")
    snapshot = read_inputs(spark, inputs, FILL_SNAPSHOT)
    for path, shard, n_rows in sorted(
        snapshot.groupBy("_source_file", "shard").count().collect()
    ):
        log.info("shard %s in %s has %d rows", shard, path, n_rows)
    if dry_run:
        return snapshot_fills(snapshot)

    write_metrics = Observation()
    fills = snapshot_fills(snapshot).observe(write_metrics, count("*").alias("rows"))
    fills.write.parquet(f"{run.replacements}/snapshot_fills.parquet")
    run.commit()

    log.info("wrote %d merged rows", write_metrics.get["rows"])
    return spark.read.schema(FILLS).parquet(*run.paths("snapshot_fills"))


def snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fills each snapshot shard would add to the fill table, to show whether it is worth merging.

    Each distinct fill in a shard is classified as already stored, present in an earlier shard, or new, in that order.
    """
    snapshot = spark.read.schema(FILL_SNAPSHOT).parquet(
        *get_table_paths(spark, data_dir, "fill_snapshot")
    )
    existing = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )

    # After the first aggregation, a fill has one row per shard that contains it, plus one if it is already stored.
    fill_window = Window.partitionBy(*FILL_KEY)
    is_stored = col("is_stored")
    is_first_shard = col("shard") == col("first_shard")
    return (
        snapshot.select(*FILL_KEY, "shard")
        .unionByName(existing.select(*FILL_KEY), allowMissingColumns=True)
        .groupBy(*FILL_KEY, "shard")
        .count()
        .withColumn("is_stored", bool_or(isnull("shard")).over(fill_window))
        .withColumn("first_shard", F.min("shard").over(fill_window))
        .filter(col("shard").isNotNull())
        .groupBy("shard")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_fills"),
            count_if(is_stored).alias("n_stored"),
            count_if(~is_stored & ~is_first_shard).alias("n_in_earlier_shard"),
            count_if(~is_stored & is_first_shard).alias("n_new"),
        )
    )


# Session files


def list_unmerged_files(
    spark: SparkSession, run: StagedRun, table: str, kinds: Sequence[str]
) -> list[InputFile]:
    """List a table's unmerged session files, each with the rank of its kind."""
    base_name = "orderfilled" if table == "order_fills" else table
    retired_ids = set(run.saved("retired_files", []))
    unmerged = []
    for directory in sorted({run.data_dir, run.out_dir}):
        for entry, files in list_inputs(
            spark, f"{literal_path(directory)}/{base_name}_*.parquet"
        ).items():
            for rank, kind in enumerate(kinds, start=1):
                prefix = (
                    f"{base_name}_append.parquet"
                    if kind == "append"
                    else f"{base_name}_{kind}_"
                )
                if entry.name.startswith(prefix) and entry.write_id not in retired_ids:
                    unmerged.append(InputFile(rank, entry, files))
    return unmerged


def archive_merged_files(run: StagedRun, files: Iterable[FileEntry]) -> None:
    """Mark merged files for archiving on commit. Files that can't be moved are recorded so later merges skip them."""
    unmoved_ids = [
        file.write_id for file in files if run.set_aside(file.path) == file.path
    ]
    if unmoved_ids:
        run.save("retired_files", run.saved("retired_files", []) + unmoved_ids)


def archive_derived_files(spark: SparkSession, run: StagedRun) -> None:
    """Archive the trades, quant and users files written alongside the input fills of a deduplicating merge.

    They would otherwise duplicate the rows that processing derives from the merged fills.
    """
    run_suffixes = {
        file.entry.name.partition("_")[2]
        for file in list_unmerged_files(spark, run, "order_fills", DEDUPLICATED_KINDS)
    }
    for table in TRADE_TABLES if run_suffixes else ():
        derived_files = (
            file.entry
            for file in list_unmerged_files(spark, run, table, DEDUPLICATED_KINDS)
        )
        archive_merged_files(
            run,
            (
                entry
                for entry in derived_files
                if entry.name.partition("_")[2] in run_suffixes
            ),
        )


def read_session_files(
    spark: SparkSession,
    run: StagedRun,
    table: str,
    kinds: Sequence[str],
    retire: bool = True,
) -> DataFrame:
    """Read and align a table's unmerged session files, with ``PRECEDENCE_COLUMNS`` ranking by kind, then file name."""
    inputs = infer_input_schemas(spark, list_unmerged_files(spark, run, table, kinds))
    rows = read_inputs(spark, inputs, CHAIN_TABLES[table])
    rows = rows.withColumn("_source_file", substring_index("_source_file", "/", -1))
    if retire:
        archive_merged_files(run, (file.entry for file in inputs))
    if table != "order_fills":
        return rows

    # Files can't be removed from ``fill_sessions``, so track which kinds have been merged from each of its writes.
    merged_kinds = run.saved("merged_session_kinds", {})
    files_by_kinds = defaultdict(list)
    content_ids = compute_content_ids(spark, run.files("fill_sessions"))
    already_merged = {
        file: merged_kinds.get(content_ids[file]) or merged_kinds.get(file.write_id, [])
        for file in content_ids
    }
    for file in content_ids:
        files_by_kinds[
            tuple(kind for kind in kinds if kind not in already_merged[file])
        ].append(file)
    files_by_kinds.pop((), None)
    for unmerged_kinds, files in files_by_kinds.items():
        ranks = []
        for kind in unmerged_kinds:
            stem = "append" if kind == "append" else f"{kind}_.*"
            is_kind = col("source_file").rlike(rf"(?s)^orderfilled_{stem}\.parquet\z")
            ranks.append(when(is_kind, kinds.index(kind) + 1))
        scan = spark.read.schema(FILL_SESSIONS).parquet(
            *(file.literal_path for file in files)
        )
        packed_rows = (
            scan.select(
                "*",
                coalesce(*ranks).alias("_input_rank"),
                *get_row_address_columns(scan),
            )
            .filter(col("_input_rank").isNotNull())
            .select(
                *align_columns(FILL_SESSIONS, FILLS),
                "_input_rank",
                "source_file",
                "row_no",
                *ROW_ADDRESS_COLUMNS,
            )
        )
        rows = rows.union(packed_rows)
        if retire:
            updated_kinds = {
                content_ids[file]: [*already_merged[file], *unmerged_kinds]
                for file in files
            }
            run.save(
                "merged_session_kinds",
                run.saved("merged_session_kinds", {}) | updated_kinds,
            )
    return rows


def merge_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append unmerged session, refetched and append files to fills, trades, quant and users, keeping duplicates.

    Existing rows in the main tables are not rewritten. Returns the fill table with the ``file_rank`` of each
    row's source file, or 0 if it has none.
    """
    run = StagedRun(spark, data_dir, out_dir)
    row_counts = {}
    for table in CHAIN_TABLES:
        if table != "order_fills" and not list_unmerged_files(
            spark, run, table, CONSOLIDATED_KINDS
        ):
            continue
        rows = read_session_files(spark, run, table, CONSOLIDATED_KINDS)
        file_key = ["_input_rank", "_source_file"]
        listing = rows.select(*file_key).distinct()
        file_ranks = materialize_lookup(
            with_running_aggregates(
                listing, [], file_key, file_rank=Running(F.sum, lit(1))
            )
        )
        if file_ranks.n_rows:
            write_metrics = Observation()
            staging_path = f"{run.additions}/{table}.parquet"
            ranked = lookup_join(rows, file_ranks, file_key, "inner").drop(
                *PRECEDENCE_COLUMNS, *ROW_ADDRESS_COLUMNS
            )
            ranked.observe(write_metrics, count("*").alias("rows")).write.parquet(
                staging_path, partitionBy="file_rank"
            )
            run.tag_files(staging_path)
            row_counts[table] = write_metrics.get["rows"]
    run.commit()

    log.info("rows appended from session files: %s", row_counts)
    fills = spark.read.schema(FILLS).parquet(*run.paths("order_fills", required=False))
    return fills.withColumn(
        "file_rank", coalesce(extract_file_tag("file_rank").cast("int"), lit(0))
    )


# Deduplicating merges into the main fill table


def stage_deduplicated_fills(
    spark: SparkSession, run: StagedRun, arrivals: DataFrame
) -> None:
    """Stage the deduplicated union of the existing fills and ``arrivals``, with existing rows taking precedence.

    ``arrivals`` must include ``PRECEDENCE_COLUMNS``, ``ROW_ADDRESS_COLUMNS`` and ``origin``. Files deduplicated by
    earlier merges are not rewritten, and are read only where the key index matches an incoming row. The first merge
    rewrites only the files that contain duplicated fills.
    """

    def union_with_arrivals(existing_files: list[FileEntry]) -> DataFrame:
        scan = spark.read.schema(FILLS).parquet(
            *(file.literal_path for file in existing_files)
        )
        main = scan.select(
            "*",
            lit("main").alias("origin"),
            lit(0).alias("_input_rank"),
            *get_row_address_columns(scan),
        )
        return main.unionByName(arrivals, allowMissingColumns=True)

    # Files outside the output directory can't be removed from the table individually.
    files = run.files("order_fills")
    owns_table = run.is_own("order_fills")
    deduped_write_ids = (
        set(run.saved("settled_order_fills", [])) if owns_table else set()
    )
    deduped_files = [file for file in files if file.write_id in deduped_write_ids]
    files_to_rewrite = [
        file for file in files if file.write_id not in deduped_write_ids
    ]

    read_metrics, unchanged_files = Observation(), []
    duplicate_hashes = find_duplicate_hashes(
        union_with_arrivals(files_to_rewrite), read_metrics
    )
    if owns_table and not deduped_files:
        files_to_rewrite = find_files_with_duplicates(
            spark, FILLS, files, duplicate_hashes
        )
        unchanged_files = sorted(set(files) - set(files_to_rewrite))
    merged = deduplicate_fills(
        union_with_arrivals(files_to_rewrite), PRECEDENCE_COLUMNS, duplicate_hashes
    ).drop(*PRECEDENCE_COLUMNS, *ROW_ADDRESS_COLUMNS)
    merged = filter_unindexed_keys(run, "order_fills", merged, deduped_files)

    staging_path = f"{run.additions if deduped_files or unchanged_files else run.replacements}/order_fills.parquet"
    for file in files_to_rewrite if deduped_files or unchanged_files else ():
        run.set_aside(file.path)
    # Sorting each file by block improves compression and lets readers skip row groups.
    write_metrics = Observation()
    merged = merged.observe(write_metrics, count("*").alias("rows"))
    merged.sortWithinPartitions("origin", "block_number", "log_index").write.parquet(
        staging_path, partitionBy="origin"
    )
    run.tag_files(staging_path)
    run.save(
        "settled_order_fills",
        sorted(
            {
                file.write_id
                for file in deduped_files
                + unchanged_files
                + list_data_files(spark, [staging_path])
            }
        ),
    )

    n_unchanged = (
        spark.read.schema(FILLS)
        .parquet(*(file.literal_path for file in unchanged_files))
        .count()
        if unchanged_files
        else 0
    )
    n_read = read_metrics.get["rows"]
    n_written = write_metrics.get["rows"]
    log.info(
        "read %d rows, wrote %d and removed %d copies",
        n_read,
        n_written,
        n_read - n_unchanged - n_written,
    )
    log.info("left %d files as they were", len(deduped_files) + len(unchanged_files))


def merge_fills_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    patterns: Sequence[str] = (),
    retire: bool = True,
) -> DataFrame:
    """Merge files into the main fill table, keeping the first occurrence of each fill.

    ``patterns`` lists the inputs in order of precedence, defaulting to unmerged session, pending and refetched files.
    Returns the fill table with each row's ``origin``.
    """
    run = StagedRun(spark, data_dir, out_dir)
    if patterns:
        incoming = read_inputs(
            spark, resolve_inputs(spark, patterns), FILLS
        ).withColumn("origin", lit("file"))
    else:
        if retire:
            archive_derived_files(spark, run)
        sessions = read_session_files(
            spark, run, "order_fills", DEDUPLICATED_KINDS, retire
        )
        incoming = sessions.withColumn(
            "origin", element_at(lit(DEDUPLICATED_KINDS), col("_input_rank"))
        )
    stage_deduplicated_fills(spark, run, incoming)
    run.commit(operation="merge")
    fills = spark.read.schema(FILLS).parquet(*run.paths("order_fills"))
    return fills.withColumn("origin", coalesce(extract_file_tag("origin"), lit("main")))


def merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows ``merge_fills_dedup`` would read, keep and remove as duplicates for each input."""
    run = StagedRun(spark, data_dir)
    existing = spark.read.schema(FILLS).parquet(
        *run.paths("order_fills", required=False)
    )
    sessions = read_session_files(
        spark, run, "order_fills", DEDUPLICATED_KINDS, retire=False
    )

    all_keys = sessions.select(
        *FILL_KEY, "_input_rank", col("_source_file").alias("source_file")
    ).union(existing.select(*FILL_KEY, lit(0), lit("main")))
    retained_counts = (
        all_keys.groupBy(*FILL_KEY)
        .agg(
            F.min(struct("_input_rank", "source_file"))["source_file"].alias(
                "source_file"
            )
        )
        .groupBy("source_file")
        .agg(count("*").alias("rows_kept"))
    )
    return (
        all_keys.groupBy("source_file")
        .agg(count("*").alias("rows_in"))
        .join(retained_counts, "source_file", "left")
        .fillna(0, ["rows_kept"])
        .withColumn("rows_removed", col("rows_in") - col("rows_kept"))
    )


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a one-row diff of two fill tables: row counts, keys added, and rows changed under existing keys.

    Rows with the same key are compared by a 64-bit hash, so only keys and hashes are shuffled.
    """
    # xxhash64 ignores nulls, so include a null flag for each column.
    row_hash = xxhash64(*FILLS.names, *(isnull(name) for name in FILLS.names)).alias(
        "content"
    )
    n_before = col("n_before")
    n_after = col("n_after")
    zero = lit(0)
    return (
        before.select(*FILL_KEY, row_hash, lit(True).alias("is_old"))
        .union(after.select(*FILL_KEY, row_hash, lit(False)))
        .groupBy(*FILL_KEY, "content")
        .agg(
            count_if("is_old").alias("n_before"),
            count_if(~col("is_old")).alias("n_after"),
        )
        .groupBy(*FILL_KEY)
        .agg(
            F.sum(n_before).alias("n_before"),
            F.sum(n_after).alias("n_after"),
            F.sum(when(n_before == 0, n_after)).alias("n_unlike"),
        )
        .agg(
            coalesce(F.sum(n_before), zero).alias("rows_before"),
            coalesce(F.sum(n_after), zero).alias("rows_after"),
            count_if(n_before == 0).alias("keys_added"),
            coalesce(F.sum(when(n_before > 0, col("n_unlike"))), zero).alias(
                "rows_changed"
            ),
        )
    )


def merge_idempotency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the same files twice and report how each run changes the fill table. The second run must be a no-op.

    Both merges write to a scratch directory, and the second starts from the output of the first.
    """
    out_dir = scratch_folder(spark)
    before = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )
    diffs = []
    for run_no in (1, 2):
        after = merge_fills_dedup(spark, data_dir, out_dir, retire=False)
        diffs.append(
            compare_versions(before, after).select(lit(run_no).alias("run_no"), "*")
        )
        before = after
    return reduce(DataFrame.union, diffs)


def remove_copies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "trades",
) -> DataFrame:
    """Deduplicate fills, trades, quant or users to one row per fill (for users, one per party to the fill).

    Only files that contain duplicated rows are rewritten.
    """
    run = StagedRun(spark, data_dir, out_dir)
    reader = spark.read.schema(CHAIN_TABLES[table])
    files_to_rewrite = files = run.files(table, required=True)
    duplicate_hashes = find_duplicate_hashes(reader.parquet(*run.paths(table)))
    if run.is_own(table):
        files_to_rewrite = find_files_with_duplicates(
            spark, CHAIN_TABLES[table], files, duplicate_hashes
        )
    unchanged_files = set(files) - set(files_to_rewrite)
    for file in files_to_rewrite if unchanged_files else ():
        run.set_aside(file.path)

    write_metrics = Observation()
    staging_path = (
        f"{run.additions if unchanged_files else run.replacements}/{table}.parquet"
    )
    rows = reader.parquet(*(file.literal_path for file in files_to_rewrite))
    deduped = deduplicate_fills(rows, repeated=duplicate_hashes).sortWithinPartitions(
        "block_number", "log_index"
    )
    deduped.observe(write_metrics, count("*").alias("rows")).write.parquet(staging_path)
    run.save(
        f"settled_{table}",
        sorted(
            {
                file.write_id
                for file in [*unchanged_files, *list_data_files(spark, [staging_path])]
            }
        ),
    )
    run.commit(operation="dedup")

    log.info(
        "%s: rewrote %d of %d files, with %d rows",
        table,
        len(files_to_rewrite),
        len(files),
        write_metrics.get["rows"],
    )
    return reader.parquet(*run.paths(table))


def compact_table(spark: SparkSession, data_dir: str, out_dir: str, table: str) -> None:
    """Compact the small files that streams and daily appends write to fills, trades, quant or users.

    Large files are not rewritten. A stream reading from this table would treat the compacted files as new data.
    Compacted rows lose their lineage to the merge or run that added them.
    """
    run = StagedRun(spark, data_dir, out_dir)
    owned_files = [
        file
        for file in run.files(table, required=True)
        if file.path.startswith(f"{run.out_dir}/")
    ]
    small_files = [file for file in owned_files if file.size < TARGET_FILE_BYTES / 4]
    if len(small_files) < 2:
        log.info("%s has no small files to merge", table)
        return

    rows = spark.read.parquet(
        *(file.literal_path for file in small_files), mergeSchema=True
    )
    n_files = 1 + sum(file.size for file in small_files) // TARGET_FILE_BYTES
    staging_path = f"{run.additions}/{table}.parquet"
    sort_cols = (
        ["block_number", "log_index"] if "block_number" in rows.columns else FILL_KEY
    )
    rows.coalesce(n_files).sortWithinPartitions(*sort_cols).write.parquet(staging_path)
    for file in small_files:
        run.set_aside(file.path)

    deduped_write_ids = set(run.saved(f"settled_{table}", []))
    if {file.write_id for file in small_files} <= deduped_write_ids:
        deduped_write_ids |= {
            file.write_id for file in list_data_files(spark, [staging_path])
        }
        run.save(f"settled_{table}", sorted(deduped_write_ids))
    run.commit(operation="compact")
    log.info("merged %d small files of %s", len(small_files), table)
