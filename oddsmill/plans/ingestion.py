"""Decode raw blockchain node logs into fills, and derive the trades, quant and users tables from them."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    right,
    rpad,
    struct,
    substr,
    substring,
    when,
)

from oddsmill.functions.columns import WORD_BYTES, hex_to_decimal, node_number, utc_text
from oddsmill.operators.key_index import filter_unindexed_keys
from oddsmill.operators.skew import first_per_key, lookup_join, materialize_lookup
from oddsmill.plans.cleaning import export_previews
from oddsmill.plans.markets import flag_listed_fills, build_token_lookup, updown_markets
from oddsmill.plans.processing import (
    build_token_map,
    derive_trade_tables,
    append_trade_tables,
    extract_trades,
)
from oddsmill.schemas import (
    AMOUNT_COLUMNS,
    BLOCK_HEADERS,
    BLOCK_KEY,
    FILL_KEY,
    FILLS,
    MARKETS,
    RAW_LOGS,
    TRADE_TABLES,
    TRADES,
)
from oddsmill.sources.files import get_max_block
from oddsmill.sources.logs import (
    normalize_hex,
    index_logs,
    is_fill_log,
    label_logs,
    read_stored_logs,
)
from oddsmill.sources.snapshots import get_table_paths
from oddsmill.sources.staging import StagedRun

log = logging.getLogger(__name__)

# The 256-bit words of a fill event's data, in order.
LOG_DATA_FIELDS = ["maker_asset_id", "taker_asset_id", *AMOUNT_COLUMNS]
WORD_HEX_DIGITS = 2 * WORD_BYTES
ADDRESS_HEX_DIGITS = 40

# If more than this many blocks in a request lack a timestamp, only the first one's header is looked up.
MAX_HEADER_LOOKUPS = 3
SECONDS_PER_BLOCK = 2

# No up/down market was traded before this block.
FIRST_UPDOWN_BLOCK = 69_000_000


# Decoding


def decode_logs(logs: DataFrame) -> DataFrame:
    """Filter to the exchange's fill logs and decode their topics and data words into columns.

    A missing topic decodes to ''. Short data is right-padded with zeros. Non-hex data decodes to seven zeros with
    ``decode_ok`` set to false, so malformed logs are flagged rather than dropped.
    """
    order_hash, maker, taker = (
        normalize_hex(get("topics", index)) for index in (1, 2, 3)
    )
    topics = {"order_hash": order_hash}
    for name, topic in (("maker", maker), ("taker", taker)):
        topics[name] = right(
            concat(lit("0" * ADDRESS_HEX_DIGITS), topic), lit(ADDRESS_HEX_DIGITS)
        )

    # Pad and slice as binary, which allows direct offset access; a string is scanned from the start on every call.
    data = coalesce("data_hex", lit(""))
    start_pos = when(data.startswith("0x") | data.startswith("0X"), 3).otherwise(1)
    digits = rpad(
        substr(data.cast("binary"), start_pos),
        WORD_HEX_DIGITS * len(LOG_DATA_FIELDS),
        lit(b"0"),
    )
    words = {
        name: hex_to_decimal(
            substring("digits", index * WORD_HEX_DIGITS + 1, WORD_HEX_DIGITS).cast(
                "string"
            )
        )
        for index, name in enumerate(LOG_DATA_FIELDS)
    }
    return (
        label_logs(logs)
        .filter(is_fill_log())
        .withColumns(
            {
                name: coalesce(concat(lit("0x"), topic), lit(""))
                for name, topic in topics.items()
            }
        )
        .withColumn("digits", digits)
        .withColumn("decode_ok", col("digits").cast("string").rlike(r"^\p{XDigit}*\z"))
        .withColumn("digits", when(col("decode_ok"), col("digits")).otherwise(lit(b"")))
        .withColumns(words)
    )


def classify_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw logs and transactions by contract and signature, to show what ingestion keeps and ignores."""
    logs = spark.read.schema(RAW_LOGS).parquet(
        *get_table_paths(spark, data_dir, "raw_logs")
    )
    return (
        label_logs(logs)
        .groupBy("contract", "signature", "event_name")
        .agg(
            count("*").alias("n_logs"),
            count_distinct("transaction_hash").alias("n_transactions"),
        )
    )


def decode_fill_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topics and 256-bit words of every raw fill log without loss of precision."""
    logs = spark.read.schema(RAW_LOGS).parquet(
        *get_table_paths(spark, data_dir, "raw_logs")
    )
    return decode_logs(logs).select(
        *FILL_KEY,
        "contract",
        "order_hash",
        "maker",
        "taker",
        *LOG_DATA_FIELDS,
        "decode_ok",
    )


# Block timestamps


def resolve_block_timestamps(logs: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per request and block, with its resolved ``ts`` and ``ts_source``.

    Nodes often omit log timestamps, and header lookups are limited. A timestamp in any of the block's logs takes
    precedence ('log'). If at most ``MAX_HEADER_LOOKUPS`` blocks in a request lack one, each uses its own header
    ('header'); otherwise they are extrapolated from the first such block's header ('estimate'). If the required
    header is missing, ``ts`` is null ('none').
    """
    block = col("block_number")
    logged_ts = col("logged_ts")
    blocks = (
        logs.withColumns(
            {
                "block_number": node_number(block),
                "logged_ts": node_number(col("block_timestamp")),
            }
        )
        .filter(block.isNotNull())
        .groupBy(*BLOCK_KEY)
        .agg(
            F.max(logged_ts).alias("logged_ts"),
            F.min(coalesce(logged_ts, lit(-1))).alias("lowest_logged_ts"),
            count("*").alias("n_logs"),
        )
    )
    header_timestamps = headers.groupBy("block_number").agg(
        F.max("ts").alias("header_ts")
    )

    # With one row per block, window partition size is bounded by the request's block range, regardless of log count.
    request_window = Window.partitionBy("block_range")
    n_missing_ts = count_if(logged_ts.isNull()).over(request_window)
    anchor_block = F.min(
        when(logged_ts.isNull(), struct("block_number", "header_ts"))
    ).over(request_window)
    estimated_ts = col("anchor.header_ts") + SECONDS_PER_BLOCK * (
        block - col("anchor.block_number")
    )
    is_estimated = col("n_untimed") > MAX_HEADER_LOOKUPS
    return (
        blocks.join(header_timestamps, "block_number", "left")
        .withColumns({"n_untimed": n_missing_ts, "anchor": anchor_block})
        .withColumn(
            "ts",
            coalesce(
                logged_ts, when(is_estimated, estimated_ts).otherwise(col("header_ts"))
            ),
        )
        .withColumn(
            "ts_source",
            when(col("ts").isNull(), "none")
            .when(logged_ts.isNotNull(), "log")
            .when(is_estimated, "estimate")
            .otherwise("header"),
        )
    )


def resolve_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, its source (log, header or estimate) and the log count for each block in the raw logs."""
    logs = spark.read.schema(RAW_LOGS).parquet(
        *get_table_paths(spark, data_dir, "raw_logs")
    )
    header_paths = get_table_paths(spark, data_dir, "block_headers", required=False)
    headers = spark.read.schema(BLOCK_HEADERS).parquet(*header_paths)
    return resolve_block_timestamps(logs, headers).select(
        *BLOCK_KEY, "ts", "ts_source", "n_logs"
    )


def read_pending_block_logs(
    run: StagedRun, index: DataFrame, pending_blocks: DataFrame
) -> DataFrame:
    """Read the log partitions that contain fills for ``pending_blocks``, a subset of the rows in ``index``.

    ``block_number`` is numeric, and logs in pending blocks get ``ts`` and ``datetime`` (null if unknown). Other logs
    in the same partitions are also returned, and the caller must filter them out.
    """
    spark = index.sparkSession
    headers = spark.read.schema(BLOCK_HEADERS).parquet(
        *run.paths("block_headers", required=False)
    )
    pending_blocks = pending_blocks.filter(col("n_fill_logs") > 0)

    # Estimates depend on a request's other blocks, which may be in other files. Join only the blocks that have a log
    # with a missing or incorrect timestamp; this lookup is usually small enough to broadcast.
    request_blocks = index.join(
        pending_blocks.select("block_range").distinct(), "block_range", "left_semi"
    )
    corrections = materialize_lookup(
        resolve_block_timestamps(
            request_blocks.withColumn(
                "block_number", col("block_number").cast("string")
            ),
            headers,
        )
        .filter((col("lowest_logged_ts") < 0) | (col("lowest_logged_ts") < col("ts")))
        .select(*BLOCK_KEY, col("ts").alias("corrected_ts"))
    )

    logs = read_stored_logs(run, pending_blocks).select(*RAW_LOGS.names)
    return (
        lookup_join(logs, corrections, BLOCK_KEY, "left")
        .withColumn("ts", coalesce("corrected_ts", node_number(col("block_timestamp"))))
        .withColumn("datetime", utc_text(col("ts")))
    )


# Jobs


def ingest_onchain_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    block_range: tuple[int, int] | None = None,
    last_blocks: int | None = None,
    merge: bool = False,
    use_filter: bool = False,
) -> DataFrame:
    """Write a block range's fills and derived trades, quant and users rows as session files, and return the fills.

    ``block_range`` is inclusive, and ``last_blocks`` instead selects the last N blocks up to the highest in the raw
    logs. With neither, the range is unbounded. The main tables are unchanged until a later merge, unless ``merge``
    is set to append to them immediately.
    """
    if block_range is not None and not 1 <= block_range[0] <= block_range[1]:
        raise ValueError(
            f"the range {block_range[0]}-{block_range[1]} starts below 1 or ends before its start"
        )
    if last_blocks is not None and last_blocks < 1:
        raise ValueError(f"a range of the last {last_blocks} blocks is empty")
    run = StagedRun(spark, data_dir, out_dir)
    index = index_logs(spark, data_dir, run.out_dir)
    tokens = build_token_map(spark, run, use_filter)

    block = col("block_number")
    if last_blocks is not None:
        max_block = index.agg(F.max(block)).first()[0] or 1
        block_range = max(1, max_block - last_blocks + 1), max_block
    in_range = block.between(*block_range) if block_range else block.isNotNull()
    logs = read_pending_block_logs(run, index, index.filter(in_range)).filter(in_range)

    staging_dir, suffix = (
        (run.additions, "") if merge else (run.replacements, f"_session_{run.stamp}")
    )
    fill_table = "order_fills" if merge else f"orderfilled{suffix}"
    metrics = Observation()
    decoded = (
        decode_logs(logs.filter(col("ts").isNotNull()))
        .select(*FILLS.names)
        .observe(metrics, count("*").alias("rows"), F.max(block).alias("last_block"))
    )
    decoded.write.parquet(f"{staging_dir}/{fill_table}.parquet")
    fills = spark.read.schema(FILLS).parquet(f"{staging_dir}/{fill_table}.parquet")
    n_rows = {"order_fills": metrics.get["rows"]} | derive_trade_tables(
        extract_trades(fills, tokens), staging_dir, suffix
    )

    tables = {"order_fills": fills}
    for table, schema in TRADE_TABLES.items():
        tables[table] = spark.read.schema(schema).parquet(
            f"{staging_dir}/{table}{suffix}.parquet"
        )
    export_previews(spark, tables, run.previews)

    # Advance the checkpoint only if no blocks would be skipped.
    checkpoint_block = run.saved("last_block")
    if checkpoint_block is not None and (
        not block_range or block_range[0] <= checkpoint_block + 1
    ):
        run.save("last_block", max(checkpoint_block, metrics.get["last_block"] or 0))
    run.commit()

    n_missing_block = (
        index.filter(block.isNull()).agg(F.sum("n_fill_logs")).first()[0] or 0
    )
    n_missing_ts = label_logs(logs).filter(is_fill_log() & col("ts").isNull()).count()
    log.info("rows written: %s", n_rows)
    log.info(
        "dropped %d logs without a block and %d without a time",
        n_missing_block,
        n_missing_ts,
    )
    stored = spark.read.schema(FILLS).parquet(*run.paths(fill_table))
    return (
        stored.filter(col("_metadata.file_name").startswith(run.stamp))
        if merge
        else stored
    )


def ingest_onchain_continue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    derive: bool = True,
    use_filter: bool = False,
) -> DataFrame:
    """Append fills above the block watermark and their trades, quant and users rows, and return the new trades.

    The watermark is the checkpointed block, falling back to the highest stored block. All four tables are appended
    in the same commit as the new checkpoint. Disable ``derive`` if the three derived tables are about to be rebuilt.
    """
    run = StagedRun(spark, data_dir, out_dir)
    index = index_logs(spark, data_dir, run.out_dir)
    watermark = run.saved("last_block")
    if watermark is None:
        watermark = get_max_block(spark, run.paths("order_fills", required=False))

    is_new = col("block_number") > watermark
    logs = read_pending_block_logs(run, index, index.filter(is_new)).filter(is_new)
    metrics = Observation()
    decoded = (
        decode_logs(logs.filter(col("ts").isNotNull()))
        .select(*FILLS.names)
        .observe(
            metrics, count("*").alias("rows"), F.max("block_number").alias("last_block")
        )
    )
    decoded.write.parquet(f"{run.additions}/order_fills.parquet")
    n_rows = {"order_fills": metrics.get["rows"]}
    if derive:
        fills = spark.read.schema(FILLS).parquet(f"{run.additions}/order_fills.parquet")
        n_rows |= append_trade_tables(
            run, extract_trades(fills, build_token_map(spark, run, use_filter))
        )
    run.save("last_block", metrics.get["last_block"] or watermark)
    run.commit()

    log.info("rows added after block %d: %s", watermark, n_rows)
    trades = spark.read.schema(TRADES).parquet(*run.paths("trades", required=False))
    return trades.filter(col("_metadata.file_name").startswith(run.stamp))


def rebuild_updown_fills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_block: int = FIRST_UPDOWN_BLOCK,
    last_block: int | None = None,
    restart: bool = False,
) -> DataFrame:
    """Rebuild the fill table from the logs, keeping only deduplicated fills for crypto up/down markets.

    The first run overwrites the table and moves the old one to ``backups``. Later runs resume from the checkpoint,
    so a long history can be backfilled in batches using ``last_block``. If there are no up/down markets, the market
    filter is skipped.
    """
    run = StagedRun(spark, data_dir, out_dir)
    index = index_logs(spark, data_dir, run.out_dir)
    tokens = build_token_lookup(
        updown_markets(spark.read.schema(MARKETS).parquet(*run.paths("markets")))
    )

    checkpoint_block = None if restart else run.saved("last_rebuilt_block")
    watermark = max(first_block - 1, checkpoint_block or 0)
    in_range = col("block_number") > watermark
    if last_block is not None:
        in_range &= col("block_number") <= last_block
    logs = read_pending_block_logs(run, index, index.filter(in_range)).filter(in_range)
    fills = decode_logs(logs.filter(col("ts").isNotNull())).select(*FILLS.names)
    if tokens.n_rows:
        fills = (
            flag_listed_fills(fills, tokens).filter(col("is_listed")).drop("is_listed")
        )
    fills = first_per_key(fills, FILL_KEY)

    if checkpoint_block is None:
        staging_path = f"{run.replacements}/order_fills.parquet"
        run.back_up("order_fills")
    else:
        staging_path = f"{run.additions}/order_fills.parquet"
        fills = filter_unindexed_keys(run, "order_fills", fills)
    metrics = Observation()
    fills = fills.sortWithinPartitions("block_number", "log_index")
    fills.observe(
        metrics, count("*").alias("rows"), F.max("block_number").alias("last_block")
    ).write.parquet(staging_path)

    asset_pairs = (
        spark.read.schema(FILLS)
        .parquet(staging_path)
        .select("maker_asset_id", "taker_asset_id")
    )
    if (
        tokens.n_rows
        and flag_listed_fills(asset_pairs, tokens).filter(~col("is_listed")).count()
    ):
        raise RuntimeError(
            f"{staging_path} holds fills of other markets, so the fill table was left as it is"
        )
    new_watermark = metrics.get["last_block"] or watermark
    run.save("last_rebuilt_block", new_watermark)
    run.save("last_block", new_watermark)
    run.commit(operation="rebuild")

    log.info(
        "stored %d fills of %d tokens, up to block %d",
        metrics.get["rows"],
        tokens.n_rows,
        new_watermark,
    )
    return spark.read.schema(FILLS).parquet(*run.paths("order_fills"))
