"""A persistent index from fill or trade keys to data files, for deduplicating new rows without a full table scan.

A duplicate fill can arrive weeks late with a different block number, so files can't be pruned by block range. The
index stores a 64-bit hash and a file number per key, about a sixth of the size of the key itself. Incoming rows are
looked up in the index, and only the matching files are read to compare the actual keys.

The index consists of segments sorted by hash, so Parquet can serve point lookups without a full scan. Each update
adds a segment and compacts it with preceding ones up to twice its size, which keeps the segment count logarithmic.
"""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, count, crc32, xxhash64

from oddsmill.operators.skew import (
    Lookup,
    lookup_join,
    materialize_lookup,
    anti_join_history,
)
from oddsmill.schemas import FILL_KEY, KEY_INDEX, STORED_FILL_KEYS
from oddsmill.sources.files import (
    FileEntry,
    list_data_files,
    compute_write_digests,
    literal_path,
    decode_uri_path,
)
from oddsmill.sources.staging import StagedRun

# Up to this many keys are pushed down to Parquet as point lookups. Larger sets are joined to the index on key hash.
MAX_POINT_LOOKUPS = 500
ROWS_PER_PAGE = 4096


def filter_unindexed_keys(
    run: StagedRun,
    table: str,
    incoming_df: DataFrame,
    files: list[FileEntry] | None = None,
) -> DataFrame:
    """Return the incoming rows whose key is not in the table, or not in ``files`` if given.

    ``incoming_df`` must have unique keys. Unindexed files are indexed first, as part of the run's commit.
    """
    files = run.files(table) if files is None else files
    if not files:
        return incoming_df
    incoming_lookup = materialize_lookup(incoming_df, FILL_KEY)
    candidate_files = (
        find_files_with_keys(run, table, files, incoming_lookup)
        if incoming_lookup.n_rows
        else []
    )
    if not candidate_files:
        return incoming_lookup.rows
    history_df = incoming_df.sparkSession.read.schema(STORED_FILL_KEYS).parquet(
        *(file.literal_path for file in candidate_files)
    )
    return anti_join_history(incoming_lookup, history_df, FILL_KEY)


def find_files_with_keys(
    run: StagedRun, table: str, files: list[FileEntry], keys: Lookup
) -> list[FileEntry]:
    """Return the ``files`` that contain any of the keys. Hash collisions can cause rare false positives."""
    index_df = _refresh_index(run, table, files)
    hashes_df = keys.rows.select(xxhash64(*FILL_KEY).alias("key_hash"))
    if keys.n_rows <= MAX_POINT_LOOKUPS:
        # Parquet skips pages for each equality predicate, but uses only the min and max of a long IN list.
        matches_df = index_df.filter(
            " OR ".join(f"key_hash = {row.key_hash}L" for row in hashes_df.collect())
        )
    else:
        matches_df = index_df.join(
            broadcast(hashes_df) if keys.fits_broadcast else hashes_df,
            "key_hash",
            "left_semi",
        )
    file_numbers = {
        row.file_no for row in matches_df.select("file_no").distinct().collect()
    }
    return [file for file in files if _hash_file_name(file) in file_numbers]


def _hash_file_name(file: FileEntry) -> int:
    """Return the CRC32 of the file name. A collision only causes both files to be read."""
    return zlib.crc32(file.name.encode())


def _refresh_index(run: StagedRun, table: str, files: list[FileEntry]) -> DataFrame:
    """Update the index to cover at least ``files`` and return it.

    Files are identified by name, so the index stays valid when the directory is moved or copied.
    """
    index_name = f"{table}_key_index"
    reader = run.spark.read.schema(KEY_INDEX)
    index_files, state = run.files(index_name), run.saved(index_name) or {
        "covered": {},
        "segments": {},
        "sizes": [],
    }
    write_digests = compute_write_digests(files)
    # Rebuild the index if any of its files is missing or the table has been rewritten.
    is_valid = compute_write_digests(index_files) == state["segments"] and bool(
        write_digests.items() & state["covered"].items()
    )
    index_files, indexed_digests, segment_sizes = (
        (index_files, state["covered"], state["sizes"]) if is_valid else ([], {}, [])
    )

    new_paths = [
        file.literal_path
        for file in files
        if indexed_digests.get(file.write_id) != write_digests[file.write_id]
    ]
    if not new_paths:
        return reader.parquet(*(file.literal_path for file in index_files))
    keys = run.spark.read.schema(STORED_FILL_KEYS).parquet(*new_paths)
    entries_df = keys.select(
        xxhash64(*FILL_KEY), crc32(decode_uri_path("_metadata.file_name"))
    ).toDF(*KEY_INDEX.names)

    n_rows = keys.count() if segment_sizes else 0
    compacted_ids = set()
    while (
        segment_sizes and segment_sizes[-1][1] <= 2 * n_rows and run.is_own(index_name)
    ):
        segment, size = segment_sizes.pop()
        compacted_ids.add(segment)
        n_rows += size
    obsolete_files = [file for file in index_files if file.write_id in compacted_ids]
    for file in obsolete_files:
        run.set_aside(file.path)
    if obsolete_files:
        active_files_df = run.spark.createDataFrame(
            pa.table({"file_no": list(map(_hash_file_name, files))})
        )
        old_entries_df = reader.parquet(*(file.literal_path for file in obsolete_files))
        entries_df = entries_df.unionByName(
            lookup_join(
                old_entries_df,
                materialize_lookup(active_files_df),
                ["file_no"],
                "left_semi",
            )
        )

    observation = Observation()
    staging_path = (
        f"{run.additions if is_valid else run.replacements}/{index_name}.parquet"
    )
    (
        entries_df.distinct()
        .orderBy("key_hash")
        .observe(observation, count("*").alias("rows"))
        .write.options(
            **{
                "parquet.page.row.count.limit": ROWS_PER_PAGE,
                "parquet.enable.dictionary#key_hash": False,
            }
        )
        .parquet(staging_path)
    )
    segment = list_data_files(run.spark, [literal_path(staging_path)])
    current_files = [
        file for file in index_files if file.write_id not in compacted_ids
    ] + segment
    segment_sizes.append([segment[0].write_id, observation.get["rows"]])
    run.save(
        index_name,
        {
            "covered": write_digests,
            "segments": compute_write_digests(current_files),
            "sizes": segment_sizes,
        },
    )
    return reader.parquet(*(file.literal_path for file in current_files))
