"""Audits of block coverage, pending retries and the quality of stored data.

Block ranges are inclusive. They are never exploded into blocks or compared pairwise: their endpoints are swept in
block order with a running maximum, so the cost doesn't depend on their width or nesting. Failed checks are reported
as result rows and never raise exceptions.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    length,
    lit,
    lower,
    pmod,
    struct,
    when,
)

from oddsmill.functions.columns import BIGINT_PATTERN, DIGITS_PATTERN, MAX_EPOCH_SECONDS
from oddsmill.operators.skew import (
    Frame,
    Running,
    lookup_join,
    materialize_lookup,
    with_running_aggregates,
)
from oddsmill.plans.ingestion import decode_logs
from oddsmill.plans.markets import flag_listed_fills, build_token_lookup, updown_markets
from oddsmill.plans.merging import deduplicate_fills
from oddsmill.schemas import (
    FEE_COLUMNS,
    FETCH_ATTEMPTS,
    FILL_KEY,
    FILLS,
    MARKETS,
    RANGE_KEY,
    RAW_LOGS,
    TRADES,
)
from oddsmill.settings import CASH_ASSET_ID, Exchange, is_exchange_fill
from oddsmill.sources.files import get_max_block
from oddsmill.sources.snapshots import get_table_paths
from oddsmill.sources.staging import StagedRun

log = logging.getLogger(__name__)

# A gap larger than this (about a day) between consecutive stored blocks suggests data loss.
MAX_BLOCK_GAP = 50_000
# Expected row count of a complete up/down fill table.
EXPECTED_ROW_COUNT_RANGE = (50_000_000, 500_000_000)
# More than MIN_VALID_PERCENT of all prices should fall within VALID_PRICE_RANGE.
VALID_PRICE_RANGE = (0.001, 0.999)
MIN_VALID_PERCENT = 99
# Maximum precision of a SQL decimal.
MAX_AMOUNT_DIGITS = 38


# Block coverage


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the last fetched, stored and processed blocks, the resume block and the fill backlog size.

    Each table's maximum block comes from its Parquet footers. Only row groups that extend past the last processed
    block are scanned to count the backlog.
    """
    run = StagedRun(spark, data_dir)
    attempts_df = spark.read.schema(FETCH_ATTEMPTS).parquet(
        *run.paths("fetch_attempts", required=False)
    )
    fill_paths = run.paths("order_fills", required=False)
    stored_block = get_max_block(spark, fill_paths)
    processed_block = get_max_block(spark, run.paths("trades", required=False))

    backlog_df = (
        spark.read.schema(FILLS)
        .parquet(*fill_paths)
        .filter(col("block_number") > processed_block)
    )
    saved_block = col("saved_block")
    return (
        attempts_df.filter(col("ok"))
        .agg(coalesce(F.max("end_block"), lit(0)).alias("saved_block"))
        .select(
            saved_block,
            lit(stored_block).cast("bigint").alias("stored_block"),
            lit(processed_block).cast("bigint").alias("processed_block"),
            (when(saved_block > 0, saved_block).otherwise(stored_block) + 1).alias(
                "resume_block"
            ),
            backlog_df.agg(count("*")).scalar().alias("backlog_rows"),
        )
    )


def get_pending_retries(attempts_df: DataFrame) -> DataFrame:
    """Return the ranges with failures since their last success, if any. A success only clears the exact same range."""
    attempt_order = struct("tried_at", "attempt_id")
    last_successes_df = (
        attempts_df.filter(col("ok"))
        .groupBy(*RANGE_KEY)
        .agg(F.max(attempt_order).alias("last"))
        .select(
            *RANGE_KEY,
            col("last.tried_at").alias("cleared_at"),
            col("last.attempt_id").alias("cleared_by"),
        )
    )
    return (
        lookup_join(
            attempts_df.filter(~col("ok")),
            materialize_lookup(last_successes_df),
            RANGE_KEY,
            "left",
        )
        .filter(
            col("cleared_by").isNull()
            | (attempt_order > struct("cleared_at", "cleared_by"))
        )
        .groupBy(*RANGE_KEY)
        .agg(
            count("*").alias("attempts"),
            F.min("tried_at").alias("first_failed"),
            F.max("tried_at").alias("last_tried"),
        )
        .withColumn("chronic", col("attempts") > 1)
    )


def pending_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block ranges that still need a retry, flagging those with multiple failures as ``chronic``."""
    return get_pending_retries(
        spark.read.schema(FETCH_ATTEMPTS).parquet(
            *get_table_paths(spark, data_dir, "fetch_attempts")
        )
    )


def request_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request success rates by range width, rounded down to a power of two, for tuning the request size."""
    attempts_df = spark.read.schema(FETCH_ATTEMPTS).parquet(
        *get_table_paths(spark, data_dir, "fetch_attempts")
    )
    width = col("end_block") - col("start_block") + 1
    return (
        attempts_df.filter(col("start_block") <= col("end_block"))
        .groupBy(F.pow(2, length(F.bin(width)) - 1).cast("bigint").alias("min_width"))
        .agg(
            count("*").alias("n_attempts"),
            avg(col("ok").cast("int")).alias("success_rate"),
            avg(when(col("ok"), width).otherwise(0)).alias("blocks_per_attempt"),
        )
    )


def find_coverage_gaps(attempts_df: DataFrame) -> DataFrame:
    """Return the maximal ranges between the first and last requested blocks that no successful request covers."""
    valid_df = attempts_df.filter(col("start_block") <= col("end_block"))
    # Add a sentinel block just outside each end of the span, so leading and trailing gaps need no special handling.
    sentinels_df = (
        valid_df.agg(
            array(F.min("start_block") - 1, F.max("end_block") + 1).alias("blocks")
        )
        .select(explode("blocks").alias("block"))
        .select("block", "block")
    )
    covered_df = (
        valid_df.filter(col("ok"))
        .select(*RANGE_KEY)
        .union(sentinels_df)
        .groupBy(col("start_block").alias("next_start"))
        .agg(F.max("end_block").alias("reach"))
    )
    return (
        with_running_aggregates(
            covered_df,
            [],
            ["next_start"],
            covered_to=Running(F.max, "reach", Frame.BEFORE),
        )
        .select(
            (col("covered_to") + 1).alias("start_block"),
            (col("next_start") - 1).alias("end_block"),
        )
        .filter(col("start_block") <= col("end_block"))
    )


def uncovered_ranges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the block ranges that no successful request covers, and write them as text for the log client."""
    run = StagedRun(spark, data_dir, out_dir)
    attempts_df = spark.read.schema(FETCH_ATTEMPTS).parquet(
        *run.paths("fetch_attempts")
    )

    gaps_df = find_coverage_gaps(attempts_df)
    lines_df = gaps_df.orderBy(*RANGE_KEY).select(format_string("%d-%d", *RANGE_KEY))
    lines_df.write.text(f"{run.replacements}/uncovered_ranges.txt")
    run.commit()

    log.info("the uncovered ranges are listed in %s/uncovered_ranges.txt", run.out_dir)
    return gaps_df.withColumn("n_blocks", col("end_block") - col("start_block") + 1)


def block_gaps(
    spark: SparkSession, data_dir: str, max_gap: int = MAX_BLOCK_GAP
) -> DataFrame:
    """Find gaps in the fill history where consecutive stored blocks are more than ``max_gap`` apart.

    No such gap fits inside a bucket of that width, so only each bucket's first and last block matter.
    """
    fills_df = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )
    block = col("block_number")
    buckets_df = fills_df.groupBy((block - pmod(block, max_gap)).alias("bucket")).agg(
        F.min(block).alias("block_after"), F.max(block).alias("last_block")
    )
    return (
        with_running_aggregates(
            buckets_df,
            [],
            ["bucket"],
            block_before=Running(F.max, "last_block", Frame.BEFORE),
        )
        .select(
            "block_before",
            "block_after",
            (col("block_after") - col("block_before")).alias("gap"),
        )
        .filter(col("gap") > max_gap)
    )


# Data quality of stored fills


def rebuild_checks(
    spark: SparkSession,
    data_dir: str,
    expected_rows: tuple[int, int] = EXPECTED_ROW_COUNT_RANGE,
) -> DataFrame:
    """Run the acceptance checks for an up/down-only dataset.

    'purity': every fill has a token of an up/down market. 'volume': the number of fills is within the expected
    bounds. 'price_sanity': nearly all trades have a price within ``VALID_PRICE_RANGE``, a plausible probability.
    """
    fills_df = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )
    trades_df = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    markets_df = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )
    n_rows, n_bad = col("n_rows"), col("n_bad")

    asset_pairs_df = fills_df.groupBy("maker_asset_id", "taker_asset_id").count()
    purity_check_df = (
        flag_listed_fills(
            asset_pairs_df, build_token_lookup(updown_markets(markets_df))
        )
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(~col("is_listed"), col("count"))).alias("n_bad"),
        )
        .fillna(0)
        .select(
            lit("purity").alias("check_name"),
            n_rows,
            n_bad,
            (n_bad == 0).alias("passed"),
        )
    )
    volume_check_df = fills_df.agg(count("*").alias("n_rows")).select(
        lit("volume"), n_rows, lit(0), n_rows.between(*expected_rows)
    )
    is_valid_price = col("price").between(*VALID_PRICE_RANGE)
    price_check_df = trades_df.agg(
        count("*").alias("n_rows"), count_if(is_valid_price).alias("n_sane")
    ).select(
        lit("price_sanity"),
        n_rows,
        n_rows - col("n_sane"),
        100 * col("n_sane") > MIN_VALID_PERCENT * n_rows,
    )
    return purity_check_df.union(volume_check_df).union(price_check_df)


def quarantine_bad_fills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid fills to ``sound_fills``, and those that yield no trade or an invalid one to ``quarantined_fills``.

    Return the quarantined fills, each with the first reason that applies.
    """
    run = StagedRun(spark, data_dir, out_dir)
    fills_df = spark.read.schema(FILLS).parquet(*run.paths("order_fills"))

    maker_asset = col("maker_asset_id")
    taker_asset = col("taker_asset_id")
    maker_amount = col("maker_amount_filled")
    taker_amount = col("taker_amount_filled")
    checked_df = fills_df.withColumn(
        "reason",
        when(~is_exchange_fill(), "not_a_fill")
        .when(
            ((maker_asset == CASH_ASSET_ID) & (taker_asset == CASH_ASSET_ID))
            | (maker_asset == "")
            | (taker_asset == ""),
            "no_token",
        )
        .when(maker_amount.isNull() | taker_amount.isNull(), "null_amount")
        .when(
            ~maker_amount.rlike(DIGITS_PATTERN) | ~taker_amount.rlike(DIGITS_PATTERN),
            "bad_amount",
        )
        .when(
            greatest(length(maker_amount), length(taker_amount)) > MAX_AMOUNT_DIGITS,
            "oversized_amount",
        )
        .when(
            (coalesce("maker", lit("")) == "") | (coalesce("taker", lit("")) == ""),
            "no_party",
        )
        .when((col("ts") <= 0) | (col("ts") >= MAX_EPOCH_SECONDS), "bad_time"),
    )
    checked_df.filter(col("reason").isNotNull()).write.parquet(
        f"{run.replacements}/quarantined_fills.parquet"
    )
    checked_df.filter(col("reason").isNull()).drop("reason").write.parquet(
        f"{run.replacements}/sound_fills.parquet"
    )
    run.commit()

    quarantined_df = spark.read.schema(checked_df.schema).parquet(
        *run.paths("quarantined_fills")
    )
    log.info("quarantined %d of %d fills", quarantined_df.count(), fills_df.count())
    return quarantined_df.select(*FILL_KEY, "block_number", "reason")


def chain_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fill in the raw logs with the stored table and label it 'equal', 'differs' or 'absent'.

    Both sides are counted by key and content, which avoids a many-to-many join when both contain duplicates.
    """
    logs_df = spark.read.schema(RAW_LOGS).parquet(
        *get_table_paths(spark, data_dir, "raw_logs")
    )
    fills_df = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )

    decoded_df = decode_logs(logs_df).filter(col("decode_ok"))
    decoded_keys = materialize_lookup(decoded_df.select(*FILL_KEY).distinct())
    if decoded_keys.fits_broadcast:
        fills_df = fills_df.join(broadcast(decoded_keys.rows), FILL_KEY, "left_semi")

    value_columns = [
        "maker",
        "taker",
        "maker_asset_id",
        "taker_asset_id",
        "maker_amount_filled",
        "taker_amount_filled",
    ]
    stored_df = fills_df.withColumns({"maker": lower("maker"), "taker": lower("taker")})
    n_logs = col("n_logs")
    n_stored = col("n_stored")
    return (
        decoded_df.select(*FILL_KEY, *value_columns, lit(True).alias("is_log"))
        .union(stored_df.select(*FILL_KEY, *value_columns, lit(False)))
        .groupBy(*FILL_KEY, *value_columns)
        .agg(
            count_if("is_log").alias("n_logs"),
            count_if(~col("is_log")).alias("n_stored"),
        )
        .groupBy(*FILL_KEY)
        .agg(
            F.sum(n_logs).alias("n_logs"),
            F.sum(n_stored).alias("n_stored"),
            bool_or((n_logs > 0) & (n_stored > 0)).alias("agrees"),
        )
        .filter(n_logs > 0)
        .withColumn(
            "status",
            when(n_stored == 0, "absent")
            .when(col("agrees"), "equal")
            .otherwise("differs"),
        )
        .drop("agrees")
    )


def reconcile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the token amount of each transaction's summary fill equals the total of its other fills (legs).

    An 'unbalanced' transaction has missing or corrupt rows.
    """
    fills_df = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )

    maker_sells = col("maker_asset_id") != CASH_ASSET_ID
    is_summary = col("is_summary")
    raw_amount = when(maker_sells, col("maker_amount_filled")).otherwise(
        col("taker_amount_filled")
    )
    token_amount = (
        when(raw_amount.rlike(BIGINT_PATTERN), raw_amount)
        .otherwise("0")
        .cast("decimal(38, 0)")
    )
    status = (
        when(col("n_summaries") == 0, "no_summary")
        .when(col("leg_tokens") == col("summary_tokens"), "balanced")
        .otherwise("unbalanced")
    )
    return (
        deduplicate_fills(fills_df.drop(*FEE_COLUMNS))
        .withColumns(
            {"is_summary": Exchange.of(spark).is_taker(), "tokens": token_amount}
        )
        .groupBy("transaction_hash")
        .agg(
            count_if(~is_summary).alias("n_legs"),
            count_if(is_summary).alias("n_summaries"),
            F.sum(when(is_summary, 0).otherwise(col("tokens"))).alias("leg_tokens"),
            F.sum(when(is_summary, col("tokens")).otherwise(0)).alias("summary_tokens"),
        )
        .withColumn("status", status)
    )


def block_time_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored blocks with invalid timestamps, a side effect of timestamp estimation.

    A block is 'implausible' if a fill has a placeholder timestamp, 'inconsistent' if its fills have different
    timestamps, and 'backwards' if it is earlier than the nearest preceding block with a plausible timestamp.
    These blocks are the candidates for a header lookup.
    """
    fills_df = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )

    blocks_df = fills_df.groupBy("block_number").agg(
        count("*").alias("n_fills"),
        F.min("ts").alias("earliest_ts"),
        F.max("ts").alias("latest_ts"),
    )
    earliest_ts = col("earliest_ts")
    latest_ts = col("latest_ts")
    is_plausible = (earliest_ts > 0) & (latest_ts < MAX_EPOCH_SECONDS)
    previous_block = Running(
        F.max, when(is_plausible, struct("block_number", "earliest_ts")), Frame.BEFORE
    )
    conflict_type = (
        when(~is_plausible, "implausible")
        .when(earliest_ts < latest_ts, "inconsistent")
        .when(earliest_ts < col("previous.earliest_ts"), "backwards")
    )
    return (
        with_running_aggregates(
            blocks_df, [], ["block_number"], previous=previous_block
        )
        .select(
            "block_number",
            "n_fills",
            "earliest_ts",
            "latest_ts",
            conflict_type.alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )
