"""Structured Streaming jobs that incrementally update tables from a landing directory.

Each ``follow_*`` function starts one stream. Each ``stream_*`` function builds that stream's tables by replaying stored
history, which also exercises recovery: the data arrives out of order, and the stream restarts between replay batches.

No stream uses a watermark, because retried block ranges arrive days late and their rows must not be dropped. None uses
Spark's state store either, since that state could never expire. Deduplication uses the tables' key indexes, and bars
and positions are stored as mergeable partial aggregates. A checkpoint therefore holds only the list of source files.

Spark replays a batch if it was stopped between the write and its own commit. Streams that append or aggregate
therefore save the batch ID in the same commit as the data; the other streams are already idempotent.
"""

import logging
import re
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import reduce
from threading import Event

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    trim,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from oddsmill.analytics.prices import (
    BAR_INPUT_COLUMNS,
    finalize_bars,
    merge_bars,
    build_partial_bars,
)
from oddsmill.analytics.wallets import (
    POSITION_INPUT_COLUMNS,
    merge_positions,
    position_changes,
)
from oddsmill.functions.columns import HOUR, MINUTE, node_number, utc_text
from oddsmill.operators.key_index import filter_unindexed_keys
from oddsmill.operators.skew import (
    Lookup,
    first_per_key,
    lookup_join,
    materialize_lookup,
)
from oddsmill.operators.trades import get_valid_trades
from oddsmill.plans.auditing import get_pending_retries
from oddsmill.plans.cleaning import export_previews
from oddsmill.plans.ingestion import resolve_block_timestamps, decode_logs
from oddsmill.plans.markets import FEED_ORDER, flatten_feed
from oddsmill.plans.merging import compact_table, stage_file_rewrite
from oddsmill.plans.processing import (
    build_token_map,
    derive_trade_tables,
    extract_trades,
)
from oddsmill.schemas import (
    BLOCK_HEADERS,
    BLOCK_KEY,
    CHAIN_TABLES,
    FETCH_ATTEMPTS,
    FILL_KEY,
    FILLS,
    MARKET_BARS,
    MARKET_FEED,
    MARKETS,
    MERGEABLE_BARS,
    MERGEABLE_POSITIONS,
    PENDING_RANGES,
    RANGE_KEY,
    RAW_LOGS,
    STORED_MARKETS,
    TICKER,
    TRADE_ORDER,
    TRADES,
    WALLET_POSITIONS,
)
from oddsmill.sources.files import Storage, literal_path, decode_uri_path
from oddsmill.sources.snapshots import get_table_paths
from oddsmill.sources.staging import StagedRun, scratch_folder

log = logging.getLogger(__name__)

# Process all available input, then stop.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
FILES_PER_BATCH = 1000
# By default Spark ignores files a week older than the newest it has seen, which could skip a copied backfill.
UNLIMITED_FILE_AGE = "36500d"

NUM_REPLAY_BATCHES = 3
BLOCKS_PER_WINDOW = 100
POLL_SECONDS = 5
# Updating a row rewrites its whole file, so keep the files of upserted tables small.
ROWS_PER_FILE = 100_000
# Every batch adds a small file to the table of processed trade keys.
BATCHES_PER_COMPACTION = 100

# Each table is sorted by its key. Updates mostly affect recent bars, so bars are clustered by time.
BAR_KEY = ["bar_start", "market_id"]
POSITION_KEY = ["market_id", "wallet"]

# Subdirectories of a request landing directory, for completion markers and consumed input.
MARKER_DIR = "_complete"
CONSUMED_DIR = "_consumed"
REQUEST_NAME_PATTERN = re.compile(r"[^_./][^/\n]*")
# Without markers, the files of one request are assumed to land within this many seconds of each other.
LANDING_TIME_TOLERANCE = HOUR


# Shared helpers


def register_batch_if_new(run: StagedRun, stream_name: str, batch_id: int) -> bool:
    """Return whether a batch is new. Its ID is saved with the run's commit so that replays can be detected."""
    last_batch_id = run.saved(f"{stream_name}_batch", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{stream_name} had reached batch {last_batch_id}, but its checkpoint starts over at {batch_id}"
        )
    run.save(f"{stream_name}_batch", batch_id)
    return batch_id > last_batch_id


def get_affected_keys(rows: DataFrame, key: list[str]) -> tuple[Lookup, Column]:
    """Return a batch's distinct keys and a range filter on the first key column for Parquet predicate pushdown."""
    bounds = Observation()
    distinct_keys = rows.select(*key).distinct()
    keys = materialize_lookup(
        distinct_keys.observe(
            bounds, F.min(key[0]).alias("low"), F.max(key[0]).alias("high")
        )
    )
    return keys, (
        col(key[0]).between(bounds.get["low"], bounds.get["high"])
        if keys.n_rows
        else lit(False)
    )


def stage_upsert(
    run: StagedRun,
    table: str,
    schema: StructType,
    affected_keys: tuple[Lookup, Column],
    update_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Stage an upsert that replaces the rows for ``affected_keys`` with the result of applying ``update_fn`` to them.

    The table keeps one row per key. Only files that contain an affected key are rewritten.
    """
    keys, range_filter = affected_keys
    key = keys.rows.columns
    existing = keys.rows.sparkSession.read.schema(schema).parquet(
        *run.paths(table, required=False)
    )
    matched = lookup_join(
        existing.filter(range_filter).select(*key, "_metadata.file_path"),
        keys,
        key,
        "left_semi",
    )
    rows, staging_path = stage_file_rewrite(run, table, schema, matched)

    upserts = update_fn(lookup_join(rows, keys, key, "left_semi"))
    updated = (
        lookup_join(rows, keys, key, "left_anti")
        .unionByName(upserts)
        .select(*schema.names)
    )
    n_files = max(1, (rows.count() + keys.n_rows) // ROWS_PER_FILE)
    sorted_rows = updated.repartitionByRange(n_files, *key).sortWithinPartitions(*key)
    sorted_rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(staging_path)


def merge_new_trades(
    batch: DataFrame,
    batch_id: int,
    run: StagedRun,
    table: str,
    schema: StructType,
    key: list[str],
    figures_of: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge partial aggregates of a batch's trades into a table, skipping trades that were already processed.

    Processed trade keys are tracked in ``<table>_trades``, which is updated in the same commit as the aggregates.
    """
    if not register_batch_if_new(run, table, batch_id):
        return
    processed_table = f"{table}_trades"
    new_trades = materialize_lookup(
        filter_unindexed_keys(run, processed_table, batch.dropDuplicates(FILL_KEY))
    )
    if new_trades.n_rows:
        new_trades.rows.select(*FILL_KEY).write.parquet(
            f"{run.additions}/{processed_table}.parquet"
        )
        partials = figures_of(new_trades.rows)
        affected_keys = get_affected_keys(partials, key)
        stage_upsert(
            run,
            table,
            schema,
            affected_keys,
            lambda old: merge(old.unionByName(partials, allowMissingColumns=True)),
        )
    run.commit()
    if new_trades.n_rows and (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        compact_table(run.spark, run.out_dir, run.out_dir, processed_table)


def monitor_query(query: StreamingQuery, stop_event: Event | None = None) -> None:
    """Log batch progress until the query ends or ``stop_event`` is set. Spark retains only recent progress updates."""
    last_logged_id, terminated = -1, False
    try:
        while not (terminated or (stop_event and stop_event.is_set())):
            terminated = query.awaitTermination(POLL_SECONDS)
            for progress in query.recentProgress:
                if progress.batchId > last_logged_id and progress.numInputRows:
                    last_logged_id = progress.batchId
                    log.info(
                        "batch %d took %d ms", last_logged_id, progress.batchDuration
                    )
        # Let the current batch finish. Stopping mid-batch is safe, but wastes its work.
        while not terminated and query.status["isTriggerActive"]:
            if query.lastProgress and query.lastProgress.batchId > last_logged_id:
                break
            terminated = query.awaitTermination(1)
    finally:
        query.stop()


def split_into_replay_batches(history: DataFrame, together: Sequence[str] = ()) -> str:
    """Hash-partition a table into ``arrival=N`` partitions of a new landing directory and return its path.

    Rows with the same values in the ``together`` columns go to the same partition.
    """
    landing = scratch_folder(history.sparkSession)
    bucketed = history.withColumn(
        "arrival", pmod(xxhash64(*(together or history.columns)), NUM_REPLAY_BATCHES)
    )
    bucketed.write.parquet(landing, partitionBy="arrival")
    return landing


def get_replay_paths(history: DataFrame) -> list[str]:
    """Split a table into replay batches and return one glob per stream run, each matching one more batch."""
    landing = split_into_replay_batches(history)
    cumulative_ids = (
        ",".join(map(str, range(count))) for count in range(1, NUM_REPLAY_BATCHES + 1)
    )
    return [f"{landing}/arrival={{{ids}}}" for ids in cumulative_ids]


# Logs to fills, trades, quant and users


def mark_complete(spark: SparkSession, landing: str, request: str) -> None:
    """Signal to ``follow_chain`` that a file or directory in ``landing`` holds all logs of one or more requests.

    The marker is a file in ``landing/_complete`` whose content is that name. Any client can publish one with a rename.
    Marking a request twice is treated as two deliveries.
    """
    if not REQUEST_NAME_PATTERN.fullmatch(request):
        raise ValueError(
            f"{request!r} is not the name of something directly in the landing folder"
        )
    storage = Storage(spark)
    marker_name = uuid.uuid4().hex
    storage.write(f"{landing}/{MARKER_DIR}/_{marker_name}", request.encode())
    storage.move(
        f"{landing}/{MARKER_DIR}/_{marker_name}",
        f"{landing}/{MARKER_DIR}/{marker_name}",
    )


def _read_marked_requests(
    markers: DataFrame, run: StagedRun, landing: str, archive: bool
) -> DataFrame:
    """Read the logs for a batch of markers. On commit, archive the markers and, if ``archive`` is set, the requests."""
    marker_rows = markers.filter(col("request") != "").collect()
    archive_dir = f"{landing}/{CONSUMED_DIR}/{run.stamp}"
    requests = sorted({row.request for row in marker_rows})
    if invalid_names := [
        request for request in requests if not REQUEST_NAME_PATTERN.fullmatch(request)
    ]:
        raise ValueError(
            f"a marker names {invalid_names[0]!r}, which is not directly in {landing}"
        )
    for row in marker_rows:
        run.move_with_commit(
            f"{landing}/{MARKER_DIR}/{row.marker}",
            f"{archive_dir}/{MARKER_DIR}/{row.marker}",
        )
    for request in requests if archive else ():
        run.move_with_commit(f"{landing}/{request}", f"{archive_dir}/{request}")
    paths = [literal_path(f"{landing}/{request}") for request in requests]
    return run.spark.read.schema(RAW_LOGS).parquet(*paths, recursiveFileLookup=True)


def _read_full_requests(batch: DataFrame, landing: str) -> DataFrame:
    """Read all logs for a batch's requests, scanning only files that landed around the same time as the batch."""
    bounds = Observation()
    observed_batch = batch.observe(
        bounds, F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
    )
    ranges, range_filter = get_affected_keys(observed_batch, ["block_range"])
    if not ranges.n_rows:
        return batch
    after, before = (
        f"{datetime.fromtimestamp(seconds, UTC):%Y-%m-%dT%H:%M:%S}"
        for seconds in (
            bounds.get["first"] - LANDING_TIME_TOLERANCE,
            bounds.get["last"] + LANDING_TIME_TOLERANCE,
        )
    )
    reader = batch.sparkSession.read.options(
        modifiedAfter=after, modifiedBefore=before, timeZone="UTC"
    )
    return lookup_join(
        reader.schema(RAW_LOGS).parquet(landing).filter(range_filter),
        ranges,
        ["block_range"],
        "left_semi",
    )


def follow_chain(
    spark: SparkSession,
    landing: str,
    data_dir: str,
    out_dir: str,
    max_files: int = FILES_PER_BATCH,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
    first_block: int = 0,
    markers: bool = False,
    archive: bool = False,
) -> StreamingQuery:
    """Decode incoming logs and append them to fills, trades, quant and users, refreshing a preview of each.

    Block timestamps are estimated per request, so a batch needs complete requests. With ``markers``, the stream source
    is the markers written by ``mark_complete``, and each batch lists and reads only its own requests. Its markers move
    to ``_consumed`` in the same commit as its rows, as do its requests if ``archive`` is set. Without markers, the
    files of a request must land together, and every batch lists the whole directory.

    Logs before ``first_block`` are skipped, for tables that batch jobs have backfilled up to that block. The token map
    is rebuilt only after another job has changed the markets. Headers and markets are read from ``data_dir``; the four
    output tables use only ``out_dir``.
    """
    if archive and not markers:
        raise ValueError(
            "only marked requests can be archived, since others may still be needed for their times"
        )
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=UNLIMITED_FILE_AGE
    )
    if markers:
        landing = Storage(spark).qualified(landing)
        Storage(spark).make_folder(f"{landing}/{MARKER_DIR}")
        input_stream = reader.text(literal_path(f"{landing}/{MARKER_DIR}")).select(
            trim("value").alias("request"),
            decode_uri_path("_metadata.file_name").alias("marker"),
        )
    else:
        landed_at = unix_seconds("_metadata.file_modification_time")
        input_stream = (
            reader.schema(RAW_LOGS).parquet(landing).withColumn("landed_at", landed_at)
        )
    token_map, cached_market_files, previews = None, None, {}

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal token_map, cached_market_files, previews
        inputs, run = StagedRun(spark, data_dir, out_dir), StagedRun(
            spark, out_dir, out_dir
        )
        if not register_batch_if_new(run, "follow_chain", batch_id):
            return
        headers = spark.read.schema(BLOCK_HEADERS).parquet(
            *inputs.paths("block_headers", required=False)
        )
        market_files = [inputs.files(table) for table in ("markets", "missing_markets")]
        if market_files != cached_market_files:
            token_map, cached_market_files = (
                build_token_map(spark, inputs),
                market_files,
            )

        if markers:
            batch = _read_marked_requests(batch, run, landing, archive)
        bounds, block_number = Observation(), node_number(col("block_number"))
        requests = (
            (batch if markers else _read_full_requests(batch, landing))
            .select("block_range", "block_number", "block_timestamp")
            .distinct()
            .observe(
                bounds,
                F.min(block_number).alias("low"),
                F.max(block_number).alias("high"),
            )
            .checkpoint()
        )
        headers = headers.filter(
            col("block_number").between(bounds.get["low"], bounds.get["high"])
        )
        block_times = resolve_block_timestamps(requests, headers).filter(
            col("ts").isNotNull() & (col("block_number") >= first_block)
        )
        block_times = materialize_lookup(
            block_times.select(*BLOCK_KEY, "ts", utc_text(col("ts")).alias("datetime"))
        )

        output_metrics = Observation()
        decoded = (
            decode_logs(
                lookup_join(
                    batch.withColumn("block_number", block_number),
                    block_times,
                    BLOCK_KEY,
                    "inner",
                )
            )
            .select(*FILLS.names)
            .observe(
                output_metrics,
                F.count("*").alias("rows"),
                F.max("block_number").alias("last_block"),
            )
        )
        decoded.write.parquet(f"{run.additions}/order_fills.parquet")
        fills = spark.read.schema(FILLS).parquet(f"{run.additions}/order_fills.parquet")
        row_counts = Counter(run.saved("follow_chain_rows", {}))
        row_counts.update(order_fills=output_metrics.get["rows"])
        row_counts.update(
            derive_trade_tables(extract_trades(fills, token_map), run.additions)
        )

        # Read each stored table for its preview only once. Later batches reuse the previous preview instead.
        for table, schema in CHAIN_TABLES.items():
            if table not in previews:
                previews[table] = spark.read.schema(schema).parquet(
                    *run.paths(table, required=False)
                )
            previews[table] = (
                spark.read.schema(schema)
                .parquet(f"{run.additions}/{table}.parquet")
                .union(previews[table])
            )
        previews = export_previews(spark, previews, run.previews)

        # Advance the high-water mark for batch ingestion only if doing so skips no blocks.
        saved_block = run.saved("last_block")
        if saved_block is not None and first_block <= saved_block + 1:
            run.save(
                "last_block", max(saved_block, output_metrics.get["last_block"] or 0)
            )
        run.save("follow_chain_rows", row_counts)
        run.commit()
        log.info("rows after batch %d: %s", batch_id, dict(row_counts))

    return (
        input_stream.writeStream.foreachBatch(append_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{out_dir}/_streams/follow_chain")
    )


def stream_tail_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw logs through ``follow_chain`` and summarize the four output tables per 100-block window."""
    out_dir = scratch_folder(spark)
    history = spark.read.schema(RAW_LOGS).parquet(
        *get_table_paths(spark, data_dir, "raw_logs")
    )
    landing = split_into_replay_batches(history, together=["block_range"])
    for partition_name in Storage(spark).names(landing):
        mark_complete(spark, landing, partition_name)
        monitor_query(
            follow_chain(spark, landing, data_dir, out_dir, markers=True, archive=True)
        )

    run = StagedRun(spark, out_dir, out_dir)
    tables = [
        spark.read.schema(schema)
        .parquet(*run.paths(table, required=False))
        .select(
            lit(table.removeprefix("order_")).alias("table_name"),
            "block_number",
            "transaction_hash",
            "ts",
        )
        for table, schema in CHAIN_TABLES.items()
    ]
    return (
        reduce(DataFrame.union, tables)
        .groupBy(
            "table_name",
            (col("block_number") - pmod("block_number", BLOCKS_PER_WINDOW)).alias(
                "first_block"
            ),
        )
        .agg(
            F.count("*").alias("n_rows"),
            count_distinct("transaction_hash").alias("n_transactions"),
            F.max("ts").alias("last_ts"),
        )
    )


# Fills


def follow_fills(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    max_files: int = FILES_PER_BATCH,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append the first occurrence of each fill to ``streamed_fills``, dropping duplicates however late they arrive."""
    fills = (
        spark.readStream.schema(FILLS)
        .options(maxFilesPerTrigger=max_files, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(landing)
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        run = StagedRun(spark, out_dir, out_dir)
        if not register_batch_if_new(run, "follow_fills", batch_id):
            return
        input_metrics = Observation()
        output_metrics = Observation()
        n_rows = F.count("*").alias("rows")
        new_fills = filter_unindexed_keys(
            run,
            "streamed_fills",
            first_per_key(batch.observe(input_metrics, n_rows), FILL_KEY),
        )
        new_fills.observe(output_metrics, n_rows).write.parquet(
            f"{run.additions}/streamed_fills.parquet"
        )
        run.commit()
        log.info(
            "removed %d copies from %d rows",
            input_metrics.get["rows"] - output_metrics.get["rows"],
            input_metrics.get["rows"],
        )

    return (
        fills.writeStream.foreachBatch(append_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{out_dir}/_streams/follow_fills")
    )


def stream_deduplicated_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored fills and return them deduplicated."""
    out_dir = scratch_folder(spark)
    history = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )
    for landing in get_replay_paths(history):
        monitor_query(follow_fills(spark, landing, out_dir))
    return spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, out_dir, "streamed_fills", required=False)
    )


def follow_trades(
    spark: SparkSession,
    landing: str,
    data_dir: str,
    out_dir: str,
    max_files: int = FILES_PER_BATCH,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Extract trades from incoming fills and append them to ``streamed_trades``. The token map is loaded only once."""
    fills = (
        spark.readStream.schema(FILLS)
        .options(maxFilesPerTrigger=max_files, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(landing)
    )
    token_map = build_token_map(spark, StagedRun(spark, data_dir, out_dir))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        run = StagedRun(spark, out_dir, out_dir)
        if register_batch_if_new(run, "follow_trades", batch_id):
            extract_trades(batch, token_map).write.parquet(
                f"{run.additions}/streamed_trades.parquet"
            )
            run.commit()

    return (
        fills.writeStream.foreachBatch(append_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{out_dir}/_streams/follow_trades")
    )


def stream_trade_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored fills and return trades enriched with market data."""
    run = StagedRun(spark, data_dir)
    history = spark.read.schema(FILLS).parquet(*run.paths("order_fills"))
    for landing in get_replay_paths(history):
        monitor_query(follow_trades(spark, landing, data_dir, run.out_dir))
    return spark.read.schema(TRADES).parquet(
        *run.paths("streamed_trades", required=False)
    )


# Trades


def follow_bars(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    max_files: int = FILES_PER_BATCH,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Aggregate incoming trades into five-minute ``market_bars``. Late trades update the bars they belong to."""
    trades = (
        spark.readStream.schema(TRADES)
        .options(maxFilesPerTrigger=max_files, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(landing)
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        merge_new_trades(
            batch,
            batch_id,
            StagedRun(spark, out_dir, out_dir),
            "market_bars",
            MERGEABLE_BARS,
            BAR_KEY,
            figures_of=lambda new_trades: build_partial_bars(new_trades, 5 * MINUTE),
            merge=lambda partial_bars: finalize_bars(merge_bars(partial_bars, BAR_KEY)),
        )

    return (
        get_valid_trades(trades)
        .select(*BAR_INPUT_COLUMNS)
        .writeStream.foreachBatch(upsert_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{out_dir}/_streams/follow_bars")
    )


def stream_market_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored trades and return five-minute bars."""
    run = StagedRun(spark, data_dir)
    history = spark.read.schema(TRADES).parquet(*run.paths("trades"))
    for landing in get_replay_paths(history):
        monitor_query(follow_bars(spark, landing, run.out_dir))
    return spark.read.schema(MARKET_BARS).parquet(
        *run.paths("market_bars", required=False)
    )


def follow_positions(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    max_files: int = FILES_PER_BATCH,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally update ``wallet_positions`` from incoming trades."""
    trades = (
        spark.readStream.schema(TRADES)
        .options(maxFilesPerTrigger=max_files, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(landing)
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        merge_new_trades(
            batch,
            batch_id,
            StagedRun(spark, out_dir, out_dir),
            "wallet_positions",
            MERGEABLE_POSITIONS,
            POSITION_KEY,
            figures_of=position_changes,
            merge=merge_positions,
        )

    return (
        get_valid_trades(trades)
        .select(*POSITION_INPUT_COLUMNS)
        .writeStream.foreachBatch(upsert_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{out_dir}/_streams/follow_positions")
    )


def stream_wallet_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored trades and return each wallet's positions and cash."""
    run = StagedRun(spark, data_dir)
    history = spark.read.schema(TRADES).parquet(*run.paths("trades"))
    for landing in get_replay_paths(history):
        monitor_query(follow_positions(spark, landing, run.out_dir))
    return spark.read.schema(WALLET_POSITIONS).parquet(
        *run.paths("wallet_positions", required=False)
    )


def follow_ticker(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    max_files: int = FILES_PER_BATCH,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the two most recent trades for each market in ``ticker``.

    Each update depends only on the batch and the two stored trades, so deduplication needs no extra state.
    """
    trades = (
        spark.readStream.schema(TRADES)
        .options(maxFilesPerTrigger=max_files, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(landing)
    )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        def get_latest_two_trades(existing: DataFrame) -> DataFrame:
            rank = col("place")
            return (
                existing.select(
                    "market_id",
                    explode(array_compact(array("latest", "previous"))).alias("trade"),
                )
                .union(batch)
                .distinct()
                .withColumn(
                    "place",
                    row_number().over(
                        Window.partitionBy("market_id").orderBy(desc("trade"))
                    ),
                )
                .filter(rank <= 2)
                .groupBy("market_id")
                .agg(
                    F.max("trade").alias("latest"),
                    F.max(when(rank == 2, col("trade"))).alias("previous"),
                )
            )

        run = StagedRun(spark, out_dir, out_dir)
        stage_upsert(
            run,
            "ticker",
            TICKER,
            get_affected_keys(batch, ["market_id"]),
            get_latest_two_trades,
        )
        run.commit()

    return (
        get_valid_trades(trades)
        .select("market_id", struct(*TRADE_ORDER, "yes_price").alias("trade"))
        .writeStream.foreachBatch(upsert_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{out_dir}/_streams/follow_ticker")
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored trades and return each market's latest and previous YES prices."""
    run = StagedRun(spark, data_dir)
    history = spark.read.schema(TRADES).parquet(*run.paths("trades"))
    for landing in get_replay_paths(history):
        monitor_query(follow_ticker(spark, landing, run.out_dir))
    ticker = spark.read.schema(TICKER).parquet(*run.paths("ticker", required=False))
    return ticker.select(
        "market_id",
        "latest.ts",
        "latest.transaction_hash",
        "latest.log_index",
        "latest.yes_price",
        col("previous.yes_price").alias("previous_price"),
    )


# Fetch attempts and market responses


def follow_ledger(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    max_files: int = FILES_PER_BATCH,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``pending_ranges`` from incoming fetch attempts by inserting, updating and deleting ranges.

    A late-arriving success clears only earlier failures, so counters alone are not enough. All attempts are stored,
    and the ledger rows are recomputed for the ranges in each batch.
    """
    reader = spark.readStream.schema(FETCH_ATTEMPTS).options(
        maxFilesPerTrigger=max_files, maxFileAge=UNLIMITED_FILE_AGE
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        run = StagedRun(spark, out_dir, out_dir)
        if not register_batch_if_new(run, "follow_ledger", batch_id):
            return
        prior_attempts = spark.read.schema(FETCH_ATTEMPTS).parquet(
            *run.paths("streamed_attempts", required=False)
        )

        ranges, range_filter = get_affected_keys(batch, RANGE_KEY)
        pending = get_pending_retries(
            lookup_join(
                prior_attempts.filter(range_filter), ranges, RANGE_KEY, "left_semi"
            ).unionByName(batch)
        )
        stage_upsert(
            run,
            "pending_ranges",
            PENDING_RANGES,
            (ranges, range_filter),
            lambda _existing: pending,
        )
        batch.sortWithinPartitions(*RANGE_KEY).write.parquet(
            f"{run.additions}/streamed_attempts.parquet"
        )
        run.commit()

    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(upsert_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{out_dir}/_streams/follow_ledger")
    )


def stream_pending_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored fetch attempts and return the retry ledger."""
    run = StagedRun(spark, data_dir)
    history = spark.read.schema(FETCH_ATTEMPTS).parquet(*run.paths("fetch_attempts"))
    for landing in get_replay_paths(history):
        monitor_query(follow_ledger(spark, landing, run.out_dir))
    return spark.read.schema(PENDING_RANGES).parquet(
        *run.paths("pending_ranges", required=False)
    )


def follow_markets(
    spark: SparkSession,
    landing: str,
    data_dir: str,
    out_dir: str,
    max_files: int = FILES_PER_BATCH,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert each market's latest response into ``markets``. Markets closed in the original table are never updated."""
    reader = spark.readStream.schema(MARKET_FEED).options(
        maxFilesPerTrigger=max_files, maxFileAge=UNLIMITED_FILE_AGE
    )
    columns = STORED_MARKETS.names

    def upsert_batch(responses: DataFrame, _batch_id: int) -> None:
        def get_latest_markets(existing: DataFrame) -> DataFrame:
            is_final = col("closed").eqNullSafe(True) & col("feed_id").isNull()
            return (
                existing.unionByName(responses)
                .groupBy("id")
                .agg(
                    max_by(struct(*columns), struct(is_final, *FEED_ORDER)).alias(
                        "market"
                    )
                )
                .select("market.*")
            )

        run = StagedRun(spark, data_dir, out_dir)
        files = run.files("markets")
        affected_ids = responses.select("id")
        if files and "feed_id" not in spark.read.parquet(files[0].literal_path).columns:
            # Fully rewrite a downloaded table once so that all its files share the same schema.
            affected_ids = affected_ids.union(
                spark.read.schema(MARKETS).parquet(*run.paths("markets")).select("id")
            )
        stage_upsert(
            run,
            "markets",
            STORED_MARKETS,
            get_affected_keys(affected_ids, ["id"]),
            get_latest_markets,
        )
        run.commit()

    return (
        flatten_feed(reader.parquet(landing))
        .filter(col("id") != "")
        .withColumn("updated_at", col("fetched_at"))
        .select(*columns)
        .writeStream.foreachBatch(upsert_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{out_dir}/_streams/follow_markets")
    )


def stream_market_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored responses and return the upserted markets, with each row's source ``feed_id``."""
    run = StagedRun(spark, data_dir)
    history = spark.read.schema(MARKET_FEED).parquet(*run.paths("market_feed"))
    for landing in get_replay_paths(history):
        monitor_query(follow_markets(spark, landing, data_dir, run.out_dir))
    return (
        spark.read.schema(STORED_MARKETS)
        .parquet(*run.paths("markets"))
        .select(*MARKETS.names, "feed_id")
    )
