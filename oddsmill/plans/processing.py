"""Transform order fills (the assets each party exchanged) into trades with a market, direction and price."""

import hashlib
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    floor,
    greatest,
    left,
    length,
    lit,
    lpad,
    ltrim,
    max_by,
    md5,
    octet_length,
    pmod,
    regexp_extract_all,
    reverse,
    struct,
    substring,
    to_json,
    try_divide,
    unhex,
    when,
    zip_with,
)

from oddsmill.functions.columns import DAY, DIGITS_PATTERN, fast_round
from oddsmill.operators.addresses import ROW_ADDRESS_COLUMNS, with_row_address
from oddsmill.operators.key_index import filter_unindexed_keys
from oddsmill.operators.skew import Lookup, lookup_join, materialize_lookup
from oddsmill.plans.cleaning import (
    export_previews,
    stage_preview_updates,
    sort_for_storage,
    quant_view,
    users_view,
)
from oddsmill.plans.markets import (
    TOKEN_PRIORITY_ORDER,
    build_updown_filter,
    flag_listed_fills,
    recover_missing_markets,
    explode_market_tokens,
)
from oddsmill.plans.merging import (
    deduplicate_fills,
    merge_fills_dedup,
    remove_copies,
    snapshot_fills,
    stage_file_rewrite,
)
from oddsmill.schemas import (
    FILL_KEY,
    FILL_SNAPSHOT,
    FILLS,
    MARKETS,
    TRADE_TABLES,
    TRADES,
    UPDOWN_MARKETS,
)
from oddsmill.settings import CASH_ASSET_ID, is_exchange_fill
from oddsmill.sources.snapshots import get_table_paths
from oddsmill.sources.staging import StagedRun, extract_file_tag, scratch_folder

log = logging.getLogger(__name__)

# Market attributes denormalized onto each trade. Question and event title repeat on every row, so they are truncated.
MARKET_COLUMNS = [
    "market_id",
    "side",
    "condition_id",
    "question",
    "event_id",
    "event_slug",
    "event_title",
]
MAX_LABEL_LENGTH = 100

# Approximate bytes of fills processed between checkpoints in a full rebuild.
CHUNK_BYTES = 1 << 40

# Digits per limb in arbitrary-precision arithmetic, used for numbers that overflow the decimal type.
LIMB_DIGITS = 18
# Leading digits of the divisor used to estimate a quotient, giving an accuracy of 1e-9.
ESTIMATE_DIGITS = 21
# At or above this price, adjacent doubles are more than 1e-6 apart.
COARSE_PRICE_THRESHOLD = 2**53 / 1e6


# Token map


class TokenMap(NamedTuple):
    """Lookup from ``asset_id`` to market. If the map is filtered, trades for unmapped tokens are dropped."""

    lookup: Lookup
    is_filtered: bool = False


def resolve_token_owners(markets: DataFrame, recovered: DataFrame) -> DataFrame:
    """Return one row per token with its market's columns. Recovered markets take precedence over stored ones."""
    return (
        explode_market_tokens(markets, recovered)
        .withColumns(
            {
                name: substring(name, 1, MAX_LABEL_LENGTH)
                for name in ("question", "event_title")
            }
        )
        .groupBy("token")
        .agg(
            max_by(struct(*MARKET_COLUMNS), struct(*TOKEN_PRIORITY_ORDER)).alias(
                "owner"
            )
        )
        .select("token", "owner.*")
        .fillna("", MARKET_COLUMNS)
    )


def token_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each outcome token to a single market and side."""
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )
    recovered = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "missing_markets", required=False)
    )
    return resolve_token_owners(markets, recovered)


def build_token_map(
    spark: SparkSession, run: StagedRun, use_filter: bool = False
) -> TokenMap:
    """Materialize the token map for a run. ``use_filter`` applies the stored up/down filter if it is non-empty."""
    markets = spark.read.schema(MARKETS).parquet(*run.paths("markets"))
    recovered = spark.read.schema(MARKETS).parquet(
        *run.paths("missing_markets", required=False)
    )
    filter_paths = run.paths("updown_markets", required=False) if use_filter else []
    is_filtered = False
    if filter_paths:
        allowlist = spark.read.schema(UPDOWN_MARKETS).parquet(*filter_paths)
        is_filtered = not allowlist.isEmpty()
        if is_filtered:
            markets = markets.join(allowlist, "id", "left_semi")
            recovered = recovered.join(allowlist, "id", "left_semi")
    token_markets = resolve_token_owners(markets, recovered).withColumnRenamed(
        "token", "asset_id"
    )
    return TokenMap(materialize_lookup(token_markets), is_filtered)


# Pricing fills


def from_millionths(digits: Column) -> Column:
    """Convert a numeric string from millionths to units, rounded half up to 2 decimal places.

    Rounding uses integer or decimal arithmetic. Only values that overflow both are cast directly to double,
    which has no fractional precision at that magnitude.
    """
    cents = call_function("div", digits.cast("bigint") + 5000, lit(10_000))
    units = concat(digits, lit("e-6"))
    large_amount = coalesce(
        units.try_cast("decimal(38, 2)").cast("double"), units.cast("double")
    )
    return when(octet_length(digits) <= 18, cents / 100).otherwise(large_amount)


def compute_unit_price(cash: Column, tokens: Column) -> Column:
    """Compute cash per token from numeric strings, rounded half up to 6 decimal places, or 0 if ``tokens`` is 0.

    Typical amounts use 64-bit integers and larger ones use decimals. Above 38 digits, the quotient is estimated from
    the leading digits and rounded with exact arithmetic, provided a double can represent the price to 1e-6.
    """
    fits_bigint = (octet_length(cash) <= 12) & (octet_length(tokens) <= 18)
    divisor = tokens.cast("bigint")
    micros = call_function(
        "div", cash.cast("bigint") * 2_000_000 + divisor, 2 * divisor
    )
    decimal_price = try_divide(
        cash.try_cast("decimal(38, 0)"), tokens.try_cast("decimal(38, 0)")
    )
    double_price = cash.cast("double") / tokens.cast("double")
    return (
        when(fits_bigint, when(divisor == 0, 0).otherwise(micros) / 1e6)
        .when(tokens.cast("double") == 0, 0.0)
        .when(decimal_price.isNotNull(), F.round(decimal_price, 6).cast("double"))
        .when(
            double_price < COARSE_PRICE_THRESHOLD,
            _compute_large_amount_price(cash, tokens),
        )
        .otherwise(F.round(double_price, 6))
    )


def _compute_large_amount_price(cash: Column, tokens: Column) -> Column:
    """Compute the unit price for amounts that overflow the decimal type.

    Estimates the price in whole millionths (``micros``) and rounds up if
    ``2_000_000 * cash >= (2 * micros + 1) * tokens``.
    """
    dividend, tokens, base = (
        concat(cash, lit("000000")),
        ltrim(tokens, lit("0")),
        10**LIMB_DIGITS,
    )
    width = greatest(length(dividend), length(tokens))
    n_dropped_digits = greatest(length(tokens) - ESTIMATE_DIGITS, lit(0))
    numerator, denominator = (
        concat(lit("0"), left(number, length(number) - n_dropped_digits)).try_cast(
            "decimal(38, 0)"
        )
        for number in (dividend, tokens)
    )
    micros = call_function("div", numerator, denominator)

    def to_limbs(number: Column) -> Column:
        padded = lpad(
            number, (ceil(width / LIMB_DIGITS) * LIMB_DIGITS).cast("int"), "0"
        )
        return reverse(regexp_extract_all(padded, lit("." * LIMB_DIGITS), 0)).cast(
            "array<decimal(18, 0)>"
        )

    def propagate_carry(carry: Column, limb: Column) -> Column:
        return call_function("div", limb + carry - pmod(limb + carry, base), lit(base))

    limb_diffs = zip_with(
        to_limbs(dividend), to_limbs(tokens), lambda x, y: 2 * x - (2 * micros + 1) * y
    )
    return (
        micros
        + (aggregate(limb_diffs, lit(0).cast("bigint"), propagate_carry) >= 0).cast(
            "int"
        )
    ) / 1e6


def join_markets(priced_fills: DataFrame, tokens: TokenMap) -> DataFrame:
    """Join ``MARKET_COLUMNS`` on ``asset_id``, broadcasting where possible to avoid shuffling the fills.

    A token map that is too large to broadcast is pruned to the tokens in ``priced_fills``. If it is still too large,
    it is normalized into two broadcast tables: one keyed by token hash, and one with the distinct market attributes.
    """
    how = "inner" if tokens.is_filtered else "left"
    lookup = tokens.lookup
    if not lookup.fits_broadcast:
        lookup = materialize_lookup(
            lookup.rows.join(priced_fills.select("asset_id").distinct(), "asset_id")
        )
    if not lookup.fits_broadcast:
        label_cols = [name for name in MARKET_COLUMNS if name != "side"]
        token_key = unhex(md5("asset_id")).alias("token_key")
        market_key = unhex(md5(to_json(struct(*label_cols)))).alias("market_key")
        sides = materialize_lookup(lookup.rows.select(token_key, "side", market_key))
        labels = (
            materialize_lookup(lookup.rows.select(market_key, *label_cols).distinct())
            if sides.fits_broadcast
            else sides
        )
        if labels.fits_broadcast:
            with_side = priced_fills.select("*", token_key).join(
                broadcast(sides.rows), "token_key", how
            )
            return with_side.join(broadcast(labels.rows), "market_key", "left")
    return lookup_join(priced_fills, lookup, ["asset_id"], how)


def extract_trades(fills: DataFrame, tokens: TokenMap) -> DataFrame:
    """Return one trade per exchange fill that transfers a token. Unmatched tokens get '' in the market columns.

    The maker is the seller whenever its asset is a token, including in token-for-token swaps. If either amount is
    null, the price and amounts are null. Otherwise, if either is non-numeric, both are treated as 0.
    """
    maker_amount = col("maker_amount_filled")
    taker_amount = col("taker_amount_filled")
    maker_sells = col("maker_sells")
    is_numeric = col("is_readable")
    fallback_amount = when(maker_amount.isNotNull() & taker_amount.isNotNull(), "0")
    raw_token_amount = when(maker_sells, maker_amount).otherwise(taker_amount)
    raw_cash_amount = when(maker_sells, taker_amount).otherwise(maker_amount)
    priced_fills = (
        fills.filter(
            is_exchange_fill()
            & (
                (col("maker_asset_id") != CASH_ASSET_ID)
                | (col("taker_asset_id") != CASH_ASSET_ID)
            )
        )
        .withColumns(
            {
                "maker_sells": col("maker_asset_id") != CASH_ASSET_ID,
                "is_readable": maker_amount.rlike(DIGITS_PATTERN)
                & taker_amount.rlike(DIGITS_PATTERN),
            }
        )
        .withColumns(
            {
                "asset_id": when(maker_sells, col("maker_asset_id")).otherwise(
                    col("taker_asset_id")
                ),
                "tokens": when(is_numeric, raw_token_amount).otherwise(fallback_amount),
                "cash": when(is_numeric, raw_cash_amount).otherwise(fallback_amount),
            }
        )
        .withColumns(
            {
                "price": compute_unit_price(col("cash"), col("tokens")),
                "usd_amount": from_millionths(col("cash")),
                "token_amount": from_millionths(col("tokens")),
            }
        )
    )
    token_label = coalesce("side", lit("token"))
    return (
        join_markets(priced_fills, tokens)
        .withColumns(
            {
                "maker_asset": when(maker_sells, token_label).otherwise("USDC"),
                "taker_asset": when(maker_sells, "USDC").otherwise(token_label),
                "maker_direction": when(maker_sells, "SELL").otherwise("BUY"),
                "taker_direction": when(maker_sells, "BUY").otherwise("SELL"),
            }
        )
        .fillna("", MARKET_COLUMNS)
        .withColumnRenamed("side", "nonusdc_side")
        .select(*TRADES.names)
    )


def derive_trade_tables(
    trades: DataFrame, out_dir: str, suffix: str = ""
) -> dict[str, int]:
    """Write trades to ``out_dir``, then derive quant and users from those files so the market join runs only once.

    ``suffix`` is appended to each table name, e.g. for session files. Returns the row count per table.
    """
    spark = trades.sparkSession
    observations = {table: Observation() for table in TRADE_TABLES}
    n_rows = count("*").alias("rows")
    trades.observe(observations["trades"], n_rows).write.parquet(
        f"{out_dir}/trades{suffix}.parquet"
    )

    stored_trades = spark.read.schema(TRADES).parquet(
        f"{out_dir}/trades{suffix}.parquet"
    )
    quant = quant_view(stored_trades).observe(observations["quant"], n_rows)
    users = users_view(stored_trades).observe(observations["users"], n_rows)
    # Write both tables concurrently so that straggler tasks don't leave the cluster idle.
    with ThreadPoolExecutor() as pool:
        write_quant = inheritable_thread_target(spark)(quant.write.parquet)
        quant_future = pool.submit(write_quant, f"{out_dir}/quant{suffix}.parquet")
        users.write.parquet(f"{out_dir}/users{suffix}.parquet")
        quant_future.result()
    return {
        table: observation.get["rows"] for table, observation in observations.items()
    }


def append_trade_tables(run: StagedRun, new_trades: DataFrame) -> dict[str, int]:
    """Stage new trades, their quant and users rows, and updated previews for all four tables.

    Downloaded trades don't include quant and users, so a missing table is backfilled from the stored trades.
    Returns the number of rows the new trades add to each table.
    """
    spark = new_trades.sparkSession
    row_counts = derive_trade_tables(new_trades, run.additions)
    for table, view in (("quant", quant_view), ("users", users_view)):
        if run.paths("trades", required=False) and not run.paths(table, required=False):
            stored_trades = spark.read.schema(TRADES).parquet(*run.paths("trades"))
            view(stored_trades).write.parquet(
                f"{run.additions}/{table}.parquet", mode="append"
            )
    stage_preview_updates(run)
    return row_counts


# Jobs


def process_historical_full(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    use_filter: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    max_chunks: int | None = None,
) -> DataFrame:
    """Rebuild trades, quant and users from the full fill history. Returns the trades table.

    Fill files are processed in chunks into staging tables, which replace the live tables at the end. If a run is
    interrupted or reaches ``max_chunks``, the next run resumes from its checkpoint unless the fills or markets have
    changed. The stored up/down filter is applied only if ``use_filter`` is set.
    """
    run = StagedRun(spark, data_dir, out_dir)
    fill_files = run.files("order_fills", required=True)
    tokens = build_token_map(spark, run, use_filter)

    chunks, remaining_bytes = [[]], chunk_bytes
    for file in fill_files:
        if remaining_bytes <= 0:
            chunks.append([])
            remaining_bytes = chunk_bytes
        chunks[-1].append(file.literal_path)
        remaining_bytes -= file.size

    inputs = [
        (file.name, file.write_id)
        for file in fill_files + run.files("markets") + run.files("missing_markets")
    ]
    fingerprint = repr(
        (
            inputs,
            chunk_bytes,
            tokens.is_filtered,
            tokens.lookup.n_rows,
            tokens.lookup.n_bytes,
        )
    )
    run.resume(f"rebuild-{hashlib.sha256(fingerprint.encode()).hexdigest()}")

    open_staging = partial(
        StagedRun, spark, run.replacements, run.replacements, versioned=False
    )
    staging = open_staging()
    chunks_done = staging.saved("chunks_done", 0)
    n_trades = staging.saved("trades", 0)
    for paths in chunks[chunks_done:][:max_chunks]:
        staging = open_staging()
        observation = Observation()
        trades = extract_trades(spark.read.schema(FILLS).parquet(*paths), tokens)
        trades.observe(observation, count("*").alias("rows")).write.parquet(
            f"{staging.additions}/trades.parquet"
        )
        chunks_done = chunks_done + 1
        n_trades = n_trades + observation.get["rows"]
        staging.save("chunks_done", chunks_done)
        staging.save("trades", n_trades)
        staging.commit()
    log.info(
        "%d of %d chunks are done, with %d trades", chunks_done, len(chunks), n_trades
    )

    if chunks_done == len(chunks):
        # The users table is globally sorted across chunks, so the cleaned tables are written last.
        staging = open_staging()
        observation = Observation()
        trades = spark.read.schema(TRADES).parquet(*staging.paths("trades"))
        tables = {
            "trades": trades,
            "quant": quant_view(trades),
            "users": users_view(trades),
        }
        cleaned_tables = {
            "quant": tables["quant"].observe(observation, count("*").alias("rows")),
            "users": sort_for_storage(tables["users"], "users"),
        }
        with ThreadPoolExecutor() as pool:
            futures = []
            for table, df in cleaned_tables.items():
                write_table = inheritable_thread_target(spark)(df.write.parquet)
                futures.append(
                    pool.submit(write_table, f"{staging.replacements}/{table}.parquet")
                )
            export_previews(spark, tables, run.previews)
            for future in futures:
                future.result()
        staging.commit()
        n_quant = observation.get["rows"]
        log.info(
            "rebuilt %d trades, %d rows of quant and %d of users",
            n_trades,
            n_quant,
            2 * n_quant,
        )
        _mark_processed(run, tokens, [file.write_id for file in fill_files], run_no=0)
        run.commit(operation="rebuild")
    return spark.read.schema(TRADES).parquet(*run.paths("trades", required=False))


def process_updown_trades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    build_filter: bool = True,
) -> DataFrame:
    """Rebuild trades, quant and users for crypto up/down markets only. Returns the trades table.

    Applies the stored up/down filter, building it first if ``build_filter`` is set. If there is no filter, all
    markets are included.
    """
    out_dir = out_dir or scratch_folder(spark)
    if build_filter:
        build_updown_filter(spark, data_dir, out_dir)
    return process_historical_full(spark, data_dir, out_dir, use_filter=True)


def process_new_fills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    use_filter: bool = False,
) -> DataFrame:
    """Append trades, quant and users rows for unprocessed fills. Returns the new trades.

    Progress is tracked by file rather than by block number, so late-arriving fills for old blocks are picked up.
    Fills that already have a trade are skipped, so rewriting the fill table doesn't create duplicates. A run without
    ``use_filter`` also backfills the fills that the stored up/down filter excluded from earlier runs.
    """
    run = StagedRun(spark, data_dir, out_dir)
    files = run.files("order_fills", required=True)
    tokens = build_token_map(spark, run, use_filter)

    last_run = run.saved("processed") or {
        "fill_writes": [],
        "is_filtered": False,
        "run_no": 0,
    }
    is_filter_removed = last_run["is_filtered"] and not tokens.is_filtered
    processed_write_ids = set() if is_filter_removed else set(last_run["fill_writes"])
    old_paths = [
        file.literal_path for file in files if file.write_id in processed_write_ids
    ]
    new_paths = [
        file.literal_path for file in files if file.write_id not in processed_write_ids
    ]
    fills = with_row_address(spark.read.schema(FILLS).parquet(*new_paths))

    # Rescan processed files only for tokens added to the filtered map since the last run.
    if old_paths and tokens.is_filtered and last_run["is_filtered"]:
        old_tokens = spark.read.schema("asset_id string").parquet(
            *run.paths("processed_tokens", required=False)
        )
        new_tokens = materialize_lookup(
            tokens.lookup.rows.select("asset_id").subtract(old_tokens).toDF("token")
        )
        if new_tokens.n_rows:
            old_fills = flag_listed_fills(
                with_row_address(spark.read.schema(FILLS).parquet(*old_paths)),
                new_tokens,
            )
            fills = fills.union(old_fills.filter(col("is_listed")).drop("is_listed"))
    if not {file.write_id for file in files} <= set(
        run.saved("settled_order_fills", [])
    ):
        fills = deduplicate_fills(fills)

    run_no = last_run["run_no"] + 1
    row_counts = append_trade_tables(
        run,
        filter_unindexed_keys(
            run, "trades", extract_trades(fills.drop(*ROW_ADDRESS_COLUMNS), tokens)
        ),
    )
    _mark_processed(run, tokens, [file.write_id for file in files], run_no)
    run.commit(f"run_no={run_no}")

    log.info("incremental run %d added these rows: %s", run_no, row_counts)
    trades = spark.read.schema(TRADES).parquet(*run.paths("trades"))
    return trades.filter(col("_metadata.file_name").startswith(run.stamp))


def process_historical_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update downloaded trades in two incremental runs: first from the main fills, then from the session files.

    The first call deduplicates both downloaded tables; later calls rewrite neither. Returns the trades table
    with the ``run_no`` that added each row, or 0 for pre-existing rows.
    """
    run = StagedRun(spark, data_dir, out_dir)
    for table in ("trades", "order_fills"):
        if not {file.write_id for file in run.files(table, required=True)} & set(
            run.saved(f"settled_{table}", [])
        ):
            remove_copies(spark, data_dir, run.out_dir, table)
    process_new_fills(spark, data_dir, run.out_dir)
    merge_fills_dedup(spark, data_dir, run.out_dir)
    process_new_fills(spark, data_dir, run.out_dir)
    trades = spark.read.schema(TRADES).parquet(*run.paths("trades"))
    return trades.withColumn(
        "run_no", coalesce(extract_file_tag("run_no").cast("int"), lit(0))
    )


def process_with_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recover: bool = True,
    use_filter: bool = False,
) -> DataFrame:
    """Overwrite the trades table, optionally first recovering markets for unknown tokens from landed lookup results."""
    run = StagedRun(spark, data_dir, out_dir)
    fills = spark.read.schema(FILLS).parquet(*run.paths("order_fills"))
    if recover:
        recover_missing_markets(spark, data_dir, run.out_dir)
    tokens = build_token_map(spark, run, use_filter)

    observation = Observation()
    staging_path = f"{run.replacements}/trades.parquet"
    extract_trades(fills, tokens).observe(
        observation,
        count("*").alias("rows"),
        count_if(col("market_id") != "").alias("matched"),
    ).write.parquet(staging_path)
    export_previews(
        spark, {"trades": spark.read.schema(TRADES).parquet(staging_path)}, run.previews
    )
    run.save("processed", None)
    run.commit()

    n_rows = observation.get["rows"]
    n_matched = observation.get["matched"]
    log.info(
        "%d of %d trades have a market (%.1f%%)",
        n_matched,
        n_rows,
        100 * n_matched / max(n_rows, 1),
    )
    return spark.read.schema(TRADES).parquet(*run.paths("trades"))


def process_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shards: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the trades table from a published snapshot, reading ``shards`` if given or else ``fill_snapshot``."""
    run = StagedRun(spark, data_dir, out_dir)
    snapshot = spark.read.schema(FILL_SNAPSHOT).parquet(
        *(shards or run.paths("fill_snapshot"))
    )

    observation = Observation()
    trades = extract_trades(snapshot_fills(snapshot), build_token_map(spark, run))
    trades.observe(observation, count("*").alias("rows")).write.parquet(
        f"{run.replacements}/trades.parquet"
    )
    run.save("processed", None)
    run.commit()

    log.info("wrote %d trades", observation.get["rows"])
    return spark.read.schema(TRADES).parquet(*run.paths("trades"))


def backfill_trade_markets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing market columns in trades, quant and users from the current token map.

    Downloaded trades don't include their source fills, so they can't be rebuilt after a market is recovered. The
    same applies to ``stale_trades``, which were written with an outdated token map. Rows that already have a market
    are unchanged, and only files with rows to update are rewritten. Returns the union of ``trades`` and
    ``stale_trades``.
    """
    run = StagedRun(spark, data_dir, out_dir)
    tokens = build_token_map(spark, run).lookup
    token_markets = replace(
        tokens,
        rows=tokens.rows.select("asset_id", struct(*MARKET_COLUMNS).alias("owner")),
    )
    has_market = col("market_id") != ""
    unmatched_trades = (
        spark.read.schema(TRADES).parquet(*run.paths("trades")).filter(~has_market)
    )

    market_updates = {
        name: coalesce(f"owner.{name}", name)
        for name in MARKET_COLUMNS
        if name != "side"
    }
    for asset_col in ("maker_asset", "taker_asset"):
        market_updates[asset_col] = coalesce(
            when(col(asset_col) == "token", col("owner.side")), asset_col
        )
    side_update = {"nonusdc_side": coalesce("owner.side", "nonusdc_side")}
    price = col("price")
    yes_price_update = {
        "price": when(
            col("owner.side") == "token2", fast_round(1 - price, 6)
        ).otherwise(price)
    }

    for table, schema in (TRADE_TABLES | {"stale_trades": TRADES}).items():
        if not run.paths(table, required=False):
            continue
        lookup, join_key = token_markets, ["asset_id"]
        if table == "users":
            # The users table has no asset_id, so look up its markets through trades by fill key.
            by_fill = lookup_join(
                unmatched_trades, token_markets, join_key, "inner"
            ).select(*FILL_KEY, "owner.*")
            by_fill = materialize_lookup(by_fill.dropDuplicates(FILL_KEY))
            lookup = replace(
                by_fill,
                rows=by_fill.rows.select(
                    *FILL_KEY, struct(*MARKET_COLUMNS).alias("owner")
                ),
            )
            join_key = FILL_KEY
        stored_df = spark.read.schema(schema).parquet(*run.paths(table))
        unmatched_df = stored_df.filter(~has_market).select(
            *join_key, "_metadata.file_path"
        )
        df, staging_path = stage_file_rewrite(
            run, table, schema, lookup_join(unmatched_df, lookup, join_key, "left_semi")
        )

        updates = market_updates | (
            yes_price_update if table in ("quant", "users") else side_update
        )
        updated_df = lookup_join(
            df.filter(~has_market), lookup, join_key, "left"
        ).withColumns(
            {name: column for name, column in updates.items() if name in schema.names}
        )
        observation = Observation()
        backfilled_df = (
            df.filter(has_market)
            .unionByName(updated_df, allowMissingColumns=True)
            .observe(
                observation,
                count("owner").alias("found"),
                count_if(~has_market).alias("unknown"),
            )
        )
        backfilled_df.drop("owner").write.parquet(staging_path)
        log.info(
            "found the market of %d %s; %d still have none in the rewritten files",
            observation.get["found"],
            table,
            observation.get["unknown"],
        )
    run.commit()
    return spark.read.schema(TRADES).parquet(
        *run.paths("trades"), *run.paths("stale_trades", required=False)
    )


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade-to-market match rate and distinct unknown token count, per UTC day and overall ('all')."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    is_matched = col("market_id") != ""
    unknown_token = when(
        ~is_matched & ~col("asset_id").isin("", CASH_ASSET_ID), col("asset_id")
    )
    day = date_from_unix_date(floor(col("ts") / DAY))
    counts = trades.groupBy(day.alias("day"), unknown_token.alias("token")).agg(
        count("*").alias("n_trades"), count_if(is_matched).alias("n_matched")
    )
    metrics = [
        coalesce(F.sum("n_trades"), lit(0)).alias("n_trades"),
        coalesce(F.sum("n_matched"), lit(0)).alias("n_matched"),
        (100 * F.sum("n_matched") / F.sum("n_trades")).alias("matched_pct"),
        count_distinct("token").alias("n_unknown_tokens"),
    ]
    daily = counts.groupBy(col("day").cast("string").alias("period")).agg(*metrics)
    return daily.unionByName(counts.agg(*metrics).withColumn("period", lit("all")))


def _mark_processed(
    run: StagedRun, tokens: TokenMap, fill_writes: Sequence[str], run_no: int
) -> None:
    """Stage a checkpoint with the write IDs of the processed fills and, if the token map is filtered, its tokens."""
    checkpoint = {
        "fill_writes": sorted(set(fill_writes)),
        "is_filtered": tokens.is_filtered,
        "run_no": run_no,
    }
    if tokens.is_filtered:
        # Append because a resumed rebuild may have already staged these tokens.
        tokens.lookup.rows.select("asset_id").write.parquet(
            f"{run.replacements}/processed_tokens.parquet", "append"
        )
    run.save("processed", checkpoint)
