"""Logs from a blockchain node, partitioned by block so that jobs read only the blocks they need.

Block numbers land as strings, which prevents Parquet data skipping. Each new landed file is ingested once into:

* ``log_store/filing=STAMP/block_bucket=N/``: its logs, sorted by numeric block number;
* ``log_files``: the manifest, with each landed file's path within ``raw_logs`` and its ingestion batch (``filing``);
* ``log_index``: the blocks, requests and reported timestamps in each file.

None of these refers to a path outside the data directory, so it can be moved or copied. Ingested files may expire.
"""

import hashlib
import logging
from dataclasses import astuple
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    every,
    get,
    isnull,
    lit,
    lower,
    nullif,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from oddsmill.functions.columns import node_number
from oddsmill.operators.skew import lookup_join, materialize_lookup
from oddsmill.schemas import (
    BLOCK_KEY,
    LANDED_FILES,
    LOG_FILES,
    LOG_INDEX,
    RAW_LOGS,
    STORED_LOGS,
)
from oddsmill.settings import (
    CTF_EXCHANGE,
    FILL_EVENT,
    NEG_RISK_EXCHANGE,
    UNKNOWN,
    Exchange,
)
from oddsmill.sources.files import (
    FileEntry,
    Storage,
    list_data_files,
    literal_path,
    decode_uri_path,
)
from oddsmill.sources.staging import StagedRun

log = logging.getLogger(__name__)

# About two days of blocks.
BLOCKS_PER_BUCKET = 100_000
NULL_BLOCK_BUCKET = -1


def normalize_hex(hex_col: Column) -> Column:
    """Lowercase a hex string and strip its ``0x`` prefix. Nodes return either case, with or without the prefix."""
    lowered = lower(hex_col)
    return substr(lowered, when(lowered.startswith("0x"), 3).otherwise(1))


def label_logs(logs_df: DataFrame) -> DataFrame:
    """Add ``contract``, ``signature`` and ``event_name``, labeling unrecognized contracts and events 'Unknown'.

    Also normalizes ``transaction_hash`` to ``0x``-prefixed lowercase hex.
    """
    exchange = Exchange.of(logs_df.sparkSession)
    address = normalize_hex(col("address"))
    signature = coalesce(normalize_hex(get("topics", 0)), lit(""))
    contract = (
        when(address == exchange.ctf_address, CTF_EXCHANGE)
        .when(address == exchange.neg_risk_address, NEG_RISK_EXCHANGE)
        .otherwise(UNKNOWN)
    )
    return logs_df.withColumns(
        {
            "transaction_hash": concat(
                lit("0x"), normalize_hex(col("transaction_hash"))
            ),
            "contract": contract,
            "signature": signature,
            "event_name": when(
                signature == exchange.fill_signature, FILL_EVENT
            ).otherwise(UNKNOWN),
        }
    )


def is_fill_log() -> Column:
    """Return a predicate on ``label_logs`` output that matches fill events from the exchange's contracts."""
    return (col("contract") != UNKNOWN) & (col("event_name") == FILL_EVENT)


def block_bucket() -> Column:
    return coalesce(
        call_function("div", col("block_number"), lit(BLOCKS_PER_BUCKET)),
        lit(NULL_BLOCK_BUCKET),
    )


def index_logs(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Ingest new landed files into the log store and return the log index, excluding superseded files.

    A file is new if it is not in the manifest or its content has changed. Content is compared only if the size matches
    but the modification time differs, as in a copied directory. Missing files are reported, and their logs stay valid.
    A file is superseded if it was rewritten, or if it was replaced by new files that contain all of its blocks.
    """
    run = StagedRun(spark, data_dir, out_dir)
    landed = _list_landed_files(run)
    listing = [(name, file.size, file.modified) for name, (_, file) in landed.items()]
    state = (
        run.saved("filed_logs", {}) if run.paths("log_files", required=False) else {}
    )
    listing_digest = hashlib.sha256(repr(listing).encode()).hexdigest()
    exchange = list(astuple(Exchange.of(spark)))
    is_indexed = state.get("exchange") == exchange and bool(
        run.paths("log_index", required=False)
    )

    if state.get("listing") != listing_digest or not is_indexed:
        rows = [dict(zip(LANDED_FILES.names, row)) for row in listing]
        listing_df = spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(LANDED_FILES))
        )
        manifest_df = spark.read.schema(LOG_FILES).parquet(
            *(run.paths("log_files") if state else [])
        )
        staged_index_path = (
            f"{run.additions if is_indexed else run.replacements}/log_index.parquet"
        )
        index_paths = run.paths("log_index") if is_indexed else []
        if state and not is_indexed:
            # Rebuild the index, since the exchange settings determine which logs are fills.
            batch_ids = [
                row.filing for row in manifest_df.select("filing").distinct().collect()
            ]
            _build_log_index(_read_store_batches(run, batch_ids)).write.parquet(
                staged_index_path
            )
            index_paths = [staged_index_path]
        index_df = spark.read.schema(LOG_INDEX).parquet(*index_paths)

        new_files = (
            {
                name: landed[name]
                for name in _find_new_file_names(
                    landed, listing_df, manifest_df, index_df
                )
            }
            if state
            else landed
        )
        if new_files:
            logs_df = _read_landed_logs(
                spark, new_files, is_all=len(new_files) == len(landed)
            ).withColumns(
                {"file_id": _file_id(lit(run.stamp)), "block_bucket": block_bucket()}
            )
            sorted_df = logs_df.drop("landed_file").sortWithinPartitions(
                "block_bucket", "block_number"
            )
            sorted_df.write.parquet(
                f"{run.out_dir}/log_store/filing={run.stamp}",
                partitionBy="block_bucket",
            )
        batch_df = _read_store_batches(run, [run.stamp] if new_files else [])
        _build_log_index(batch_df).write.parquet(staged_index_path, mode="append")

        counts = _stage_manifest(
            run,
            manifest_df if state else None,
            listing_df,
            set(new_files),
            index_df,
            batch_df,
        )
        run.save(
            "filed_logs", {"listing": listing_digest, "exchange": exchange, **counts}
        )
        run.commit()
        log.info("filed %d of %d landed files", len(new_files), len(landed))

    if n_expired := run.saved("filed_logs")["expired"]:
        log.warning(
            "%d landed files are gone; their logs are read from the store", n_expired
        )
    return _drop_superseded_rows(
        run, spark.read.schema(LOG_INDEX).parquet(*run.paths("log_index"))
    )


def read_stored_logs(run: StagedRun, index_df: DataFrame) -> DataFrame:
    """Read the log store partitions that ``index_df`` refers to. Raises ``FileNotFoundError`` if any is missing."""
    batches = (
        index_df.groupBy("filing")
        .agg(collect_set(block_bucket()).alias("buckets"))
        .collect()
    )
    storage = Storage(run.spark)
    missing = {
        f"filing={batch_id}/block_bucket={n}" for batch_id, ns in batches for n in ns
    }
    batch_ids = [batch.filing for batch in batches]
    for store_path in _get_store_paths(run) if batches else ():
        partitions = storage.glob(
            f"{literal_path(store_path)}/filing={{{','.join(batch_ids)}}}/*"
        )
        missing -= {entry.path.removeprefix(f"{store_path}/") for entry in partitions}
    if missing:
        raise FileNotFoundError(
            f"{len(missing)} partitions of the log store are gone, such as log_store/{min(missing)}"
        )
    buckets = sorted({bucket for batch in batches for bucket in batch.buckets})
    return _drop_superseded_rows(
        run,
        _read_store_batches(run, batch_ids).where(col("block_bucket").isin(buckets)),
    )


def _get_store_paths(run: StagedRun) -> list[str]:
    return [f"{folder}/log_store" for folder in sorted({run.data_dir, run.out_dir})]


def _list_landed_files(run: StagedRun) -> dict[str, tuple[str, FileEntry]]:
    """Map each landed file's relative path to its root and entry. A single-file table is keyed by its file name."""
    landed = {}
    for root in (
        entry.path
        for path in run.paths("raw_logs")
        for entry in Storage(run.spark).glob(path)
    ):
        for file in list_data_files(run.spark, [literal_path(root)]):
            landed[file.path[len(root) + 1 :] or file.name] = root, file
    return landed


def _read_landed_logs(
    spark: SparkSession, files: dict[str, tuple[str, FileEntry]], is_all: bool = False
) -> DataFrame:
    """Read the given landed files, parsing ``block_number`` and adding ``landed_file`` and a per-row ``digest``."""
    dfs = []
    for root in sorted({root for root, _ in files.values()}):
        paths = (
            [literal_path(root)]
            if is_all
            else [file.literal_path for base, file in files.values() if base == root]
        )
        rel_path = nullif(
            substr(decode_uri_path("_metadata.file_path"), lit(len(root) + 2)), lit("")
        )
        df = spark.read.schema(RAW_LOGS).parquet(*paths, recursiveFileLookup=True)
        dfs.append(
            df.withColumn(
                "landed_file", coalesce(rel_path, lit(root.rpartition("/")[2]))
            )
        )
    logs_df = reduce(DataFrame.union, dfs).withColumn(
        "digest", xxhash64(*RAW_LOGS.names)
    )
    return logs_df.withColumn("block_number", node_number(col("block_number")))


def _read_store_batches(run: StagedRun, batch_ids: list[str]) -> DataFrame:
    dfs = [run.spark.read.schema(STORED_LOGS).parquet()]
    for store_path in _get_store_paths(run) if batch_ids else ():
        if batch_dirs := Storage(run.spark).glob(
            f"{literal_path(store_path)}/filing={{{','.join(batch_ids)}}}"
        ):
            reader = run.spark.read.schema(STORED_LOGS).option("basePath", store_path)
            dfs.append(reader.parquet(*(entry.literal_path for entry in batch_dirs)))
    return reduce(DataFrame.unionByName, dfs[1:] or dfs)


def _file_id(batch_id: Column) -> Column:
    return xxhash64("landed_file", batch_id)


def _checksum(digest_col: str) -> Column:
    return F.sum(col(digest_col).cast("decimal(38, 0)"))


def _build_log_index(logs_df: DataFrame) -> DataFrame:
    return (
        label_logs(logs_df)
        .groupBy("filing", "file_id", *BLOCK_KEY, "block_timestamp")
        .agg(
            count_if(is_fill_log()).alias("n_fill_logs"),
            _checksum("digest").alias("checksum"),
        )
        .sortWithinPartitions("block_number")
    )


def _find_new_file_names(
    landed: dict, listing_df: DataFrame, manifest_df: DataFrame, index_df: DataFrame
) -> set[str]:
    """Return the names of landed files that have not been ingested or whose content has since changed."""
    active_df = manifest_df.where(col("status") != "superseded")
    changed_df = listing_df.join(active_df, LANDED_FILES.names, "left_anti").join(
        active_df, ["landed_file", "size"], "left"
    )
    known_by_name = dict(
        changed_df.select("landed_file", col("filing").isNotNull()).collect()
    )
    new_names = {name for name, is_known in known_by_name.items() if not is_known}
    if touched_files := {
        name: landed[name] for name, is_known in known_by_name.items() if is_known
    }:
        logs_df = _read_landed_logs(
            listing_df.sparkSession,
            touched_files,
            is_all=len(touched_files) == len(landed),
        )
        rewritten_df = (
            changed_df.withColumn("file_id", _file_id(col("filing")))
            .join(
                index_df.groupBy("file_id").agg(_checksum("checksum").alias("filed")),
                "file_id",
                "left",
            )
            .join(
                logs_df.groupBy("landed_file").agg(_checksum("digest").alias("now")),
                "landed_file",
                "left",
            )
            .where(~col("filed").eqNullSafe(col("now")))
        )
        new_names |= {
            row.landed_file for row in rewritten_df.select("landed_file").collect()
        }
    return new_names


def _stage_manifest(
    run: StagedRun,
    manifest_df: DataFrame | None,
    listing_df: DataFrame,
    new_names: set[str],
    index_df: DataFrame,
    batch_df: DataFrame,
) -> dict[str, int]:
    """Stage the manifest with new files added and ``status`` updated. Returns the expired and superseded counts."""
    status = col("status")
    updated_df = listing_df.withColumns(
        {"filing": lit(run.stamp), "status": lit("landed")}
    )
    if manifest_df is not None:
        names_df = run.spark.createDataFrame(
            pa.table({"landed_file": pa.array(sorted(new_names), pa.string())})
        )
        known_df = (
            manifest_df.withColumn("file_id", _file_id(col("filing")))
            .join(
                listing_df.select("landed_file", col("modified").alias("now")),
                "landed_file",
                "left",
            )
            .join(names_df.withColumn("is_rewritten", lit(True)), "landed_file", "left")
        )
        # Detect renamed or compacted files: the original is missing, but all of its blocks are in the new batch.
        reingested_df = (
            index_df.join(
                known_df.where(col("now").isNull() & (status == "landed")),
                "file_id",
                "left_semi",
            )
            .join(
                batch_df.select(*BLOCK_KEY, lit(True).alias("has_arrived")).distinct(),
                BLOCK_KEY,
                "left",
            )
            .where(col("block_number").isNotNull())
            .groupBy("file_id")
            .agg(every(col("has_arrived").isNotNull()).alias("is_relanded"))
        )
        is_superseded = (
            (status == "superseded") | col("is_rewritten") | col("is_relanded")
        )
        existing_df = known_df.join(reingested_df, "file_id", "left").withColumns(
            {
                "modified": coalesce("now", "modified"),
                "status": when(is_superseded, "superseded")
                .when(isnull("now"), "expired")
                .otherwise("landed"),
            }
        )
        updated_df = updated_df.join(names_df, "landed_file", "left_semi").unionByName(
            existing_df.select(*LOG_FILES.names)
        )

    counts = Observation()
    observed_df = updated_df.observe(
        counts,
        *(count_if(status == name).alias(name) for name in ("expired", "superseded")),
    )
    observed_df.coalesce(1 + len(new_names) // 1_000_000).write.parquet(
        f"{run.replacements}/log_files.parquet"
    )
    return counts.get


def _drop_superseded_rows(run: StagedRun, df: DataFrame) -> DataFrame:
    if not run.saved("filed_logs")["superseded"]:
        return df
    manifest_df = run.spark.read.schema(LOG_FILES).parquet(*run.paths("log_files"))
    superseded_df = manifest_df.where(col("status") == "superseded").select(
        _file_id(col("filing")).alias("file_id")
    )
    return lookup_join(df, materialize_lookup(superseded_df), ["file_id"], "left_anti")
