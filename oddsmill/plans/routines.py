"""Pipelines that keep a data directory up to date: failed-range retries, daily sync, update and rebuild.

Each stage commits independently and is idempotent, so an interrupted pipeline can simply be rerun.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    format_string,
    greatest,
    lag,
    length,
    lit,
    regexp_extract,
    sequence,
    stack,
    when,
)

from oddsmill.operators.addresses import (
    ROW_ADDRESS_COLUMNS,
    materialize_with_row_address,
)
from oddsmill.operators.key_index import filter_unindexed_keys
from oddsmill.operators.skew import (
    Running,
    lookup_join,
    materialize_lookup,
    with_running_aggregates,
)
from oddsmill.plans.auditing import (
    block_gaps,
    rebuild_checks,
    get_pending_retries,
    find_coverage_gaps,
)
from oddsmill.plans.cleaning import clean_quant, clean_users, read_preview
from oddsmill.plans.ingestion import (
    decode_logs,
    ingest_onchain_continue,
    read_pending_block_logs,
    rebuild_updown_fills,
)
from oddsmill.plans.markets import (
    build_updown_filter,
    ingest_new_markets,
    refresh_open_markets,
)
from oddsmill.plans.merging import (
    DEDUPLICATED_KINDS,
    deduplicate_fills,
    read_session_files,
    archive_derived_files,
    stage_deduplicated_fills,
)
from oddsmill.plans.processing import (
    build_token_map,
    derive_trade_tables,
    extract_trades,
    process_new_fills,
    process_with_recovery,
)
from oddsmill.schemas import (
    BLOCK_HEADERS,
    BLOCK_KEY,
    CHAIN_TABLES,
    FAILED_RANGES,
    FETCH_ATTEMPTS,
    FILL_KEY,
    FILLS,
    RANGE_KEY,
    RAW_LOGS,
    STORED_MARKETS,
    SYNCED_BLOCKS,
    USERS,
)
from oddsmill.sources.files import copy_folder, get_max_block, list_glob_matches
from oddsmill.sources.logs import index_logs
from oddsmill.sources.snapshots import get_table_paths
from oddsmill.sources.staging import StagedRun, extract_file_tag, scratch_folder

log = logging.getLogger(__name__)

# Matches one line of a failed-range file: '<start_block>-<end_block>'.
RANGE_LINE_PATTERN = r"^\s*([0-9]{1,18})\s*-\s*([0-9]{1,18})\s*\z"


def find_blocks_in_ranges(index: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the distinct blocks in the log index that fall within at least one range.

    Uses a sweep line over blocks and range starts: a block is covered if it does not exceed the running max end block.
    """
    points = (
        index.select("block_number", lit(True).alias("is_logged"))
        .unionByName(
            ranges.select(col("start_block").alias("block_number"), "end_block"),
            allowMissingColumns=True,
        )
        .groupBy("block_number")
        .agg(F.max("is_logged").alias("is_logged"), F.max("end_block").alias("reach"))
    )
    return (
        with_running_aggregates(
            points, [], ["block_number"], covered_to=Running(F.max, "reach")
        )
        .filter(col("is_logged") & (col("block_number") <= col("covered_to")))
        .select("block_number")
    )


def count_fills_per_range(ranges: DataFrame, fills: DataFrame) -> DataFrame:
    """Count the distinct fills in each block range as ``n_fills``. The input ranges must be distinct.

    Subtracts the cumulative fill count just before a range's start from the cumulative count at its end,
    which avoids a range join between fills and ranges.
    """
    start = col("start_block")
    end = col("end_block")
    block = col("block_number")
    fill_blocks = fills.select(*FILL_KEY, "block_number").distinct()
    boundaries = stack(lit(2), start - 1, lit(-1), end, lit(1)).alias(
        "block_number", "sign"
    )
    points = (
        fill_blocks.groupBy("block_number")
        .agg(count("*").alias("n_in_block"))
        .unionByName(ranges.select(*RANGE_KEY, boundaries), allowMissingColumns=True)
    )
    counts = (
        with_running_aggregates(
            points,
            [],
            ["block_number", *RANGE_KEY],
            n_so_far=Running(F.sum, "n_in_block"),
        )
        .filter(col("sign").isNotNull())
        .select(*RANGE_KEY, (col("sign") * coalesce("n_so_far", lit(0))).alias("n"))
    )

    # After a chain reorg a fill can appear in two blocks, so a range containing both double-counts it.
    # Bucket each range into at most two cells of a power-of-two grid sized to its width, which turns
    # the containment check into an equi-join.
    reorg_counts = (
        fill_blocks.withColumn(
            "earlier_block",
            lag(block).over(Window.partitionBy(*FILL_KEY).orderBy(block)),
        )
        .filter(col("earlier_block").isNotNull())
        .groupBy("earlier_block", "block_number")
        .count()
        .withColumn("grid", explode(sequence(lit(1), lit(63))))
        .withColumn("cell", call_function("shiftright", block, "grid"))
    )
    first_cell, last_cell = (
        call_function("shiftright", bound, "grid") for bound in (start, end)
    )
    corrections = (
        ranges.select(*RANGE_KEY, length(F.bin(end - start)).alias("grid"))
        .withColumn("cell", explode(sequence(first_cell, last_cell)))
        .join(reorg_counts, ["grid", "cell"])
        .filter((start <= col("earlier_block")) & (block <= end))
        .select(*RANGE_KEY, -col("count"))
    )
    return (
        counts.union(corrections).groupBy(*RANGE_KEY).agg(F.sum("n").alias("n_fills"))
    )


def refetch_failed_ranges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    range_files: Sequence[str] = (),
) -> DataFrame:
    """Load fills from failed ranges that have since succeeded into 'refetched' session files.

    If ``range_files`` is empty, reads ``failed_blocks_*.txt`` in the data directory and the ``failed_ranges`` table.
    Ranges that still fail are written to ``still_failing.txt`` for the next retry. ``refetched_keys`` tracks loaded
    fills so that later runs do not write duplicates, even from a different range. Returns each range with its
    recovery status and fill count.
    """
    run = StagedRun(spark, data_dir, out_dir)
    if range_files:
        lines = spark.read.text(list(range_files))
    else:
        text_paths = [
            file.literal_path
            for file in list_glob_matches(spark, f"{run.data_dir}/failed_blocks_*.txt")
        ]
        stored_lines = spark.read.schema(FAILED_RANGES).parquet(
            *run.paths("failed_ranges", required=not text_paths)
        )
        lines = spark.read.text(text_paths).union(stored_lines.select("line_text"))
    attempts = spark.read.schema(FETCH_ATTEMPTS).parquet(*run.paths("fetch_attempts"))
    index = index_logs(spark, data_dir, run.out_dir)

    # Skip comments, blank lines and incomplete or reversed ranges.
    failed_ranges = (
        lines.select(
            regexp_extract("value", RANGE_LINE_PATTERN, 1)
            .try_cast("bigint")
            .alias("start_block"),
            regexp_extract("value", RANGE_LINE_PATTERN, 2)
            .try_cast("bigint")
            .alias("end_block"),
        )
        .filter(col("start_block") <= col("end_block"))
        .distinct()
    )

    # A range is recovered if it does not overlap any gap in the coverage of successful fetches.
    successes = attempts.filter(col("ok")).select(*RANGE_KEY, "ok")
    gaps = find_coverage_gaps(
        successes.union(failed_ranges.withColumn("ok", lit(False)))
    ).toDF("block_number", "gap_end")
    points = gaps.unionByName(
        failed_ranges.withColumn("block_number", col("end_block")),
        allowMissingColumns=True,
    )
    recovery_metrics = Observation()
    ranges = (
        with_running_aggregates(
            points,
            [],
            ["block_number", "start_block"],
            uncovered_to=Running(F.max, "gap_end"),
        )
        .filter(col("start_block").isNotNull())
        .select(
            *RANGE_KEY,
            coalesce(col("uncovered_to") < col("start_block"), lit(True)).alias(
                "recovered"
            ),
        )
        .observe(
            recovery_metrics,
            count_if("recovered").alias("recovered"),
            count_if(~col("recovered")).alias("failing"),
        )
        .checkpoint()
    )
    recovered = ranges.filter(col("recovered"))
    still_failing = ranges.filter(~col("recovered"))

    blocks = materialize_lookup(find_blocks_in_ranges(index, recovered))
    logs = read_pending_block_logs(
        run, index, index.join(blocks.rows, "block_number")
    ).filter(col("ts").isNotNull())
    refetched = materialize_with_row_address(
        decode_logs(lookup_join(logs, blocks, ["block_number"], "left_semi")).select(
            *FILLS.names
        )
    )

    suffix = f"_refetched_{run.stamp}"
    staging_path = f"{run.replacements}/orderfilled{suffix}.parquet"
    new_fills = filter_unindexed_keys(
        run, "refetched_keys", deduplicate_fills(refetched).drop(*ROW_ADDRESS_COLUMNS)
    )
    new_fills.sortWithinPartitions("block_number", "log_index").write.parquet(
        staging_path
    )
    new_fills = spark.read.schema(FILLS).parquet(staging_path)
    new_fills.select(*FILL_KEY).write.parquet(f"{run.additions}/refetched_keys.parquet")
    trades = extract_trades(new_fills, build_token_map(spark, run))
    row_counts = derive_trade_tables(trades, run.replacements, suffix)
    failing_lines = still_failing.orderBy(*RANGE_KEY).select(
        format_string("%d-%d", *RANGE_KEY)
    )
    failing_lines.write.text(f"{run.replacements}/still_failing.txt")
    run.commit()

    log.info(
        "%(recovered)d ranges have succeeded and %(failing)d still fail",
        recovery_metrics.get,
    )
    log.info("rows written: %s", row_counts)
    recovered_counts = count_fills_per_range(recovered, refetched).withColumn(
        "recovered", lit(True)
    )
    return still_failing.withColumn("n_fills", lit(0)).unionByName(recovered_counts)


def sync_fills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and merge pending session files, retried blocks and new blocks into the fill table.

    ``synced_blocks`` tracks which landed logs have been merged, so they aren't reprocessed. Also writes
    ``pending_ranges``, the ranges that still need a retry. Returns the fill table with each row's ``origin``.
    """
    run = StagedRun(spark, data_dir, out_dir)
    index = index_logs(spark, data_dir, run.out_dir)
    attempts = spark.read.schema(FETCH_ATTEMPTS).parquet(
        *run.paths("fetch_attempts", required=False)
    )
    high_watermark = run.saved("last_block")
    if high_watermark is None:
        high_watermark = get_max_block(spark, run.paths("order_fills", required=False))

    # synced_blocks is only valid if the fill table is still the one that earlier syncs merged into.
    stored_write_ids = {file.write_id for file in run.files("order_fills")}
    can_resume = not stored_write_ids.isdisjoint(run.saved("settled_order_fills", []))
    synced_paths = run.paths("synced_blocks", required=False) if can_resume else []
    unsynced_entries = index.join(
        spark.read.schema(SYNCED_BLOCKS).parquet(*synced_paths),
        SYNCED_BLOCKS.names,
        "left_anti",
    )

    # Select logs from new blocks and from older blocks that had a failed fetch attempt.
    retried_blocks = find_blocks_in_ranges(
        unsynced_entries, attempts.filter(~col("ok"))
    ).withColumn("is_retry", lit(True))
    entries_to_sync = (
        unsynced_entries.join(retried_blocks, "block_number", "left")
        .withColumn(
            "origin",
            when(col("block_number") > high_watermark, "new").when(
                col("is_retry"), "retry"
            ),
        )
        .filter(col("origin").isNotNull())
        .checkpoint()
    )
    logs = read_pending_block_logs(run, index, entries_to_sync).filter(
        col("ts").isNotNull()
    )
    watermark_metrics = Observation()
    fetched_fills = materialize_with_row_address(
        decode_logs(
            lookup_join(
                logs,
                materialize_lookup(
                    entries_to_sync.select(*BLOCK_KEY, "origin").distinct()
                ),
                BLOCK_KEY,
                "inner",
            )
        )
        .select(
            *FILLS.names,
            "block_range",
            "origin",
            lit(len(DEDUPLICATED_KINDS) + 1).alias("_input_rank"),
        )
        .observe(
            watermark_metrics,
            greatest(F.max("block_number"), lit(high_watermark)).alias("block"),
        )
    )
    synced_entries = entries_to_sync.join(
        fetched_fills.select(*BLOCK_KEY).distinct(), BLOCK_KEY
    ).select(*SYNCED_BLOCKS.names)
    synced_entries.write.parquet(
        f"{run.additions if can_resume else run.replacements}/synced_blocks.parquet"
    )

    archive_derived_files(spark, run)
    session_fills = read_session_files(spark, run, "order_fills", DEDUPLICATED_KINDS)
    session_fills = session_fills.withColumn(
        "origin", element_at(lit(DEDUPLICATED_KINDS), col("_input_rank"))
    )
    stage_deduplicated_fills(
        spark,
        run,
        session_fills.unionByName(
            fetched_fills.drop("block_range"), allowMissingColumns=True
        ),
    )

    pending_metrics = Observation()
    pending_ranges = get_pending_retries(attempts).observe(
        pending_metrics, count("*").alias("all"), count_if("chronic").alias("chronic")
    )
    pending_ranges.write.parquet(f"{run.replacements}/pending_ranges.parquet")
    run.save("last_block", watermark_metrics.get["block"])
    run.commit(operation="sync")

    log.info("synced up to block %d", watermark_metrics.get["block"])
    log.info(
        "%(all)d ranges are still pending, %(chronic)d of them chronic",
        pending_metrics.get,
    )
    fills = spark.read.schema(FILLS).parquet(*run.paths("order_fills"))
    return fills.withColumn("origin", coalesce(extract_file_tag("origin"), lit("main")))


def sync_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, process: bool = True
) -> DataFrame:
    """Update the markets and up/down filter, sync fills, and incrementally update trades, quant, users and previews.

    Markets are updated first so that fills for a new market pass the filter in the same run. Returns the
    newly added trades, or the fill table if ``process`` is False.
    """
    out_dir = out_dir or scratch_folder(spark)
    ingest_new_markets(spark, data_dir, out_dir, preview=False)
    refresh_open_markets(spark, data_dir, out_dir)
    build_updown_filter(spark, data_dir, out_dir)
    fills = sync_fills(spark, data_dir, out_dir)
    return (
        process_new_fills(spark, data_dir, out_dir, use_filter=True)
        if process
        else fills
    )


def sync_previews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the daily sync and return the main columns of its four previews, with row numbers matching the files."""
    run = StagedRun(spark, data_dir, out_dir)
    sync_all(spark, data_dir, run.out_dir)

    previews = [
        read_preview(spark, run.out_dir, table).withColumn(
            "table_name", lit(table.removeprefix("order_"))
        )
        for table in CHAIN_TABLES
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), previews
    ).select(
        "table_name",
        "row_no",
        *FILL_KEY,
        "block_number",
        "ts",
        "market_id",
        "role",
        "price",
        "token_amount",
    )


def update_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recover: bool = True,
    clean: bool = True,
) -> DataFrame:
    """Update the markets, append new blocks and rebuild all trades. If ``clean`` is True, also rebuild users and quant.

    Returns the quant table, or the trades if ``clean`` is False.
    """
    out_dir = out_dir or scratch_folder(spark)
    ingest_new_markets(spark, data_dir, out_dir, preview=False)
    refresh_open_markets(spark, data_dir, out_dir)
    ingest_onchain_continue(spark, data_dir, out_dir, derive=not clean)
    trades = process_with_recovery(spark, data_dir, out_dir, recover)
    if not clean:
        return trades
    clean_users(spark, data_dir, out_dir)
    return clean_quant(spark, data_dir, out_dir)


def rebuild_data_set(
    spark: SparkSession, data_dir: str, new_dir: str, last_block: int | None = None
) -> DataFrame:
    """Build or resume a self-contained dataset in ``new_dir``, limited to coin up/down markets.

    Missing logs, headers and markets are first copied from ``data_dir``, which isn't needed afterwards. The filter is
    written before any fills. Each run resumes from the saved block, up to ``last_block`` if given, and appends to
    fills, trades, quant and users. Returns the acceptance check results. A failed check does not remove any rows.
    """
    run = StagedRun(spark, new_dir, new_dir)
    if not run.paths("markets", required=False):
        for table, schema in {
            "raw_logs": RAW_LOGS,
            "block_headers": BLOCK_HEADERS,
            "markets": STORED_MARKETS,
        }.items():
            if not run.paths(table, required=False):
                paths = get_table_paths(
                    spark, data_dir, table, required=table != "block_headers"
                )
                spark.read.schema(schema).parquet(*paths).write.parquet(
                    f"{run.replacements}/{table}.parquet"
                )
        run.commit(operation="load")
    build_updown_filter(spark, new_dir, new_dir)
    rebuild_updown_fills(spark, new_dir, new_dir, last_block=last_block)
    process_new_fills(spark, new_dir, new_dir, use_filter=True)

    tables = (
        spark.read.schema(schema)
        .parquet(*run.paths(table))
        .select(lit(table).alias("table"))
        for table, schema in CHAIN_TABLES.items()
    )
    row_counts = dict.fromkeys(CHAIN_TABLES, 0) | dict(
        reduce(DataFrame.union, tables).groupBy("table").count().collect()
    )
    log.info("rows stored: %s", row_counts)
    gaps = block_gaps(spark, new_dir).agg(count("*").alias("n_bad"))
    gap_check = gaps.select(
        lit("block_gaps"), lit(row_counts["order_fills"]), "n_bad", col("n_bad") == 0
    )
    checks = rebuild_checks(spark, new_dir).union(gap_check).toArrow()
    for check in checks.to_pylist():
        level, outcome = (
            (logging.INFO, "passed") if check["passed"] else (logging.WARNING, "failed")
        )
        log.log(
            level,
            "check %s %s: %d bad of %d",
            check["check_name"],
            outcome,
            check["n_bad"],
            check["n_rows"],
        )
    return spark.createDataFrame(checks)


def rebuild_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a clean rebuild that is relocated midway, and return the users table with each row's ``run_no``.

    The first run builds a new dataset up to the existing fill table's last block. The second completes it in a copy.
    """
    first_dir = scratch_folder(spark)
    copy_dir = scratch_folder(spark)
    high_watermark = get_max_block(
        spark, get_table_paths(spark, data_dir, "order_fills", required=False)
    )
    rebuild_data_set(spark, data_dir, first_dir, last_block=high_watermark)
    copy_folder(spark, first_dir, copy_dir)
    rebuild_data_set(spark, copy_dir, copy_dir)
    users = spark.read.schema(USERS).parquet(*get_table_paths(spark, copy_dir, "users"))
    return users.withColumn("run_no", extract_file_tag("run_no").cast("int"))
