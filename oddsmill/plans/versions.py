"""List, compare, restore and export retained table versions, and find unused data files."""

import logging
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from oddsmill.plans.markets import filter_updown_fills
from oddsmill.plans.merging import merge_fills_dedup
from oddsmill.schemas import FILL_KEY, FILLS, SYNCED_BLOCKS
from oddsmill.sources.files import Storage, list_data_files, literal_path
from oddsmill.sources.snapshots import SnapshotStore, TableVersion, get_table_paths
from oddsmill.sources.staging import StagedRun

log = logging.getLogger(__name__)

# Progress keys that describe a table's contents and must be restored along with it.
PROGRESS_KEYS_BY_TABLE = {
    "order_fills": [
        "last_block",
        "last_rebuilt_block",
        "settled_order_fills",
        "merged_session_kinds",
    ],
    "trades": ["processed", "settled_trades"],
    "markets": ["last_feed_id", "last_refresh"],
}


def get_retained_version(
    snapshots: SnapshotStore, table: str, version_no: int
) -> TableVersion:
    """Return the requested table version, raising if it does not exist or any of its files are missing."""
    version = next(
        (
            version
            for version in snapshots.versions(table)
            if version.version_no == version_no
        ),
        None,
    )
    if version is None:
        raise ValueError(f"'{table}' has no version {version_no}")
    existing_paths = {
        file.path
        for file in list_data_files(snapshots.spark, snapshots.paths_of(version))
    }
    if missing_paths := [
        file.path
        for _, _, file in snapshots.members(version)
        if file.path not in existing_paths
    ]:
        raise FileNotFoundError(
            f"version {version_no} of '{table}' has lost {len(missing_paths)} files, such as {missing_paths[0]}"
        )
    return version


def adopt_table(spark: SparkSession, data_dir: str, table: str) -> None:
    """Create the initial version of an externally written table without changing its rows.

    The table's first commit also does this, but disrupts any queries reading the unversioned files at that time.
    """
    run = StagedRun(spark, data_dir, data_dir)
    if run.paths(table) and not run.snapshots.current(table):
        Storage(spark).make_folder(f"{run.additions}/{table}.parquet")
        run.commit(operation="adopt")


def table_history(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Return a table's version history with the operation, job start time, file count and size in bytes."""
    snapshots = SnapshotStore(spark, data_dir)
    rows = []
    for version in snapshots.versions(table):
        sizes = [file.size for _, _, file in snapshots.members(version)]
        rows.append(
            (
                version.version_no,
                version.operation,
                version.stamp,
                len(sizes),
                sum(sizes),
            )
        )
    return spark.createDataFrame(
        rows[::-1],
        "version_no int, operation string, stamp string, n_files long, size long",
    )


def restore_table(
    spark: SparkSession, data_dir: str, table: str, version_no: int
) -> None:
    """Restore a table to a retained version by committing a new version that references the same files.

    No data is merged or copied and earlier versions are unchanged, so a restore can itself be undone. The progress
    saved with the version is also restored, so the next sync re-ingests the blocks that were rolled back.
    """
    run = StagedRun(spark, data_dir, data_dir)
    version = get_retained_version(run.snapshots, table, version_no)
    reverted_operations = [
        v.operation for v in run.snapshots.versions(table) if v.version_no > version_no
    ]
    run.restore(version, PROGRESS_KEYS_BY_TABLE.get(table, ()))
    if table == "order_fills" and run.paths("synced_blocks", required=False):
        spark.read.schema(SYNCED_BLOCKS).parquet().write.parquet(
            f"{run.replacements}/synced_blocks.parquet"
        )
    run.commit(operation="restore")
    log.info(
        "restored version %d of %s, which undoes: %s",
        version_no,
        table,
        ", ".join(reverted_operations) or "nothing",
    )


def export_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_path: str,
    version_no: int | None = None,
) -> None:
    """Export the current or a retained version of a table to a new directory as plain Parquet."""
    if version_no is None:
        paths = get_table_paths(spark, data_dir, table)
    else:
        snapshots = SnapshotStore(spark, data_dir)
        paths = snapshots.paths_of(get_retained_version(snapshots, table, version_no))
    spark.read.parquet(*paths).write.parquet(output_path)


def unused_files(spark: SparkSession, data_dir: str, keep: int) -> DataFrame:
    """List files referenced only by versions older than each table's latest ``keep`` versions. Nothing is deleted."""
    if keep < 1:
        raise ValueError("at least the current version has to be kept")
    snapshots, unused_paths = SnapshotStore(spark, data_dir), set()
    snapshot = snapshots.latest()
    for table in (name for name in snapshot.pointers if "/" not in name):
        retained_paths, candidate_paths = set(), set()
        for age, version in enumerate(snapshots.versions(table, snapshot)):
            (retained_paths if age < keep else candidate_paths).update(
                file.path for _, _, file in snapshots.members(version)
            )
        unused_paths |= candidate_paths - retained_paths
    stored_files = list_data_files(
        spark, [f"{literal_path(snapshots.folder)}/_versions/*/*.parquet"]
    )
    rows = [
        {"path": file.path, "size": file.size}
        for file in stored_files
        if file.path in unused_paths
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema({"path": pa.string(), "size": pa.int64()}))
    )


def compute_version_stats(versions: list[DataFrame]) -> DataFrame:
    """Count the rows, distinct fills, added rows and removed rows of each fill table version, indexed by ``place``.

    Successive versions are compared on full rows, including duplicates. A single aggregation counts each distinct row
    in every version, using its SHA-256 hash instead of the wide columns. A restored version shares its files with an
    earlier version, so those files are scanned only once.
    """
    version_indices = range(len(versions))
    source_indices = [
        next(i for i in version_indices if versions[i].sameSemantics(fills))
        for fills in versions
    ]
    indices_to_scan = sorted(set(source_indices))
    row_hash = unhex(sha2(to_json(struct(*FILLS.names)), 256)).alias("content")
    hashed_rows = reduce(
        DataFrame.union,
        (
            versions[i].select(*FILL_KEY, row_hash, lit(i).alias("place"))
            for i in indices_to_scan
        ),
    )
    count_columns = [lit(0), *(col(f"copies_{i}") for i in source_indices)]
    changes_by_fill = (
        hashed_rows.groupBy(*FILL_KEY, "content")
        .agg(
            *(count_if(col("place") == i).alias(f"copies_{i}") for i in indices_to_scan)
        )
        .groupBy(*FILL_KEY)
        .agg(
            array(
                *(
                    struct(
                        F.sum(current).alias("n_rows"),
                        F.sum(greatest(current - previous, lit(0))).alias("rows_added"),
                        F.sum(greatest(previous - current, lit(0))).alias(
                            "rows_removed"
                        ),
                    )
                    for previous, current in zip(count_columns, count_columns[1:])
                )
            ).alias("changes")
        )
    )
    totals = [
        struct(
            lit(i).alias("place"),
            coalesce(F.sum(change["n_rows"]), lit(0)).alias("n_rows"),
            count_if(change["n_rows"] > 0).alias("n_fills"),
            *(
                coalesce(F.sum(change[name]), lit(0)).alias(name)
                for name in ("rows_added", "rows_removed")
            ),
        )
        for i in version_indices
        for change in [col("changes")[i]]
    ]
    return changes_by_fill.agg(array(*totals).alias("totals")).select(inline("totals"))


def restore_fill_table(
    spark: SparkSession, data_dir: str, version_no: int = 1
) -> DataFrame:
    """Simulate a rollback in a scratch directory: load, merge and filter the fills, then restore a retained version.

    Returns row counts and change statistics for each of the four resulting versions.
    """
    run = StagedRun(spark, data_dir)
    spark.read.schema(FILLS).parquet(*run.paths("order_fills")).write.parquet(
        f"{run.replacements}/order_fills.parquet"
    )
    run.commit(operation="load")
    merge_fills_dedup(spark, data_dir, run.out_dir)
    filter_updown_fills(spark, data_dir, run.out_dir)
    restore_table(spark, run.out_dir, "order_fills", version_no)

    versions = list(run.snapshots.versions("order_fills"))[::-1]
    tables = [
        spark.read.schema(FILLS).parquet(*run.snapshots.paths_of(version))
        for version in versions
    ]
    operation = lit([version.operation for version in versions])[col("place")]
    version_stats = compute_version_stats(tables).withColumns(
        {"version_no": col("place"), "operation": operation}
    )
    return version_stats.select(
        "version_no", "operation", "n_rows", "n_fills", "rows_added", "rows_removed"
    )
