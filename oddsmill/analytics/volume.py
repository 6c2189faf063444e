"""Trading volume by direction, market, event, market type, maker and order, plus fee totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    lower,
    nullif,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
)

from oddsmill.functions.columns import BIGINT_PATTERN, DAY, MINUTE
from oddsmill.operators.skew import Frame, Running, with_running_aggregates
from oddsmill.operators.trades import explode_trade_legs, get_valid_trades
from oddsmill.plans.markets import updown_markets, with_settlement
from oddsmill.plans.merging import deduplicate_fills
from oddsmill.schemas import FEE_COLUMNS, FILL_KEY, FILLS, MARKETS, TRADES
from oddsmill.settings import Exchange, is_exchange_fill
from oddsmill.sources.snapshots import get_table_paths

# 2^14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
DAYS_PER_WEEK = 7


def order_flow_imbalance(
    spark: SparkSession, data_dir: str, bar_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Return taker token volume for and against YES per market and bar (default five minutes), with the running net.

    Buying YES and selling NO both count as YES flow. The running sum is over a market's bars, not its trades.
    """
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    tokens = col("token_cents")
    is_against = col("is_against")
    yes_cents = col("yes_cents")
    no_cents = col("no_cents")
    window = Window.partitionBy("market_id").orderBy("bar_start")
    return (
        get_valid_trades(trades)
        .select(
            *FILL_KEY,
            "market_id",
            "ts",
            tokens,
            (col("taker_sells") != col("is_no")).alias("is_against"),
        )
        .distinct()
        .groupBy("market_id", (col("ts") - pmod("ts", bar_seconds)).alias("bar_start"))
        .agg(
            F.sum(when(is_against, 0.0).otherwise(tokens)).alias("yes_cents"),
            F.sum(when(is_against, tokens).otherwise(0.0)).alias("no_cents"),
        )
        .select(
            "market_id",
            "bar_start",
            (yes_cents / 100).alias("yes_tokens"),
            (no_cents / 100).alias("no_tokens"),
            (yes_cents / (yes_cents + no_cents)).alias("yes_share"),
            F.round(F.sum(yes_cents - no_cents).over(window) / 100, 2).alias(
                "running_net"
            ),
        )
    )


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trade count, USD volume and exact distinct wallet count at the 'market', 'event' and 'all' grains."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    rollup_key = ["event_id", "market_id"]
    distinct_trades = (
        get_valid_trades(trades)
        .select(*FILL_KEY, *rollup_key, "ts", "usd_cents", "maker", "taker")
        .distinct()
    )
    # Count trade metrics on the maker leg only, so one aggregation covers trades and wallets without double counting.
    is_maker = col("role") == "maker"
    grain = (
        when(grouping_id() == 0, "market")
        .when(grouping_id() == 1, "event")
        .otherwise("all")
    )
    return (
        explode_trade_legs(distinct_trades, keep_anonymous=True)
        .groupBy(*rollup_key, "wallet")
        .agg(
            count_if(is_maker).alias("n_trades"),
            F.sum(when(is_maker, col("usd_cents"))).alias("usd_cents"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .rollup(*rollup_key)
        .agg(
            grain.alias("grain"),
            F.sum("n_trades").alias("n_trades"),
            (F.sum("usd_cents") / 100).alias("usd_volume"),
            count_distinct("wallet").alias("n_wallets"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .fillna("", rollup_key)
        .select(
            "grain",
            *rollup_key,
            "n_trades",
            "usd_volume",
            "n_wallets",
            "first_ts",
            "last_ts",
        )
    )


def updown_round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading volume and number of 'up' outcomes of up/down markets, per coin and period."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )

    market_totals = (
        get_valid_trades(trades)
        .select(*FILL_KEY, "market_id", "usd_cents")
        .distinct()
        .groupBy(col("market_id").alias("id"))
        .agg(count("*").alias("n_trades"), F.sum("usd_cents").alias("usd_cents"))
    )
    return (
        with_settlement(updown_markets(markets))
        .join(market_totals, "id", "left")
        .groupBy("asset", "period")
        .agg(
            count("*").alias("n_markets"),
            count("winner").alias("n_settled"),
            count_if(col("winner") == "token1").alias("n_up"),
            count("n_trades").alias("n_traded"),
            F.sum("n_trades").alias("n_trades"),
            (F.sum("usd_cents") / 100).alias("usd_volume"),
        )
        .fillna(0, ["n_trades", "usd_volume"])
    )


def mint_merge_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's daily token volume by match type: transfer, mint, merge or unknown.

    The taker's actual order comes from the next summary fill in the trade's transaction. Two buyers of a market's
    opposite tokens mint a YES/NO pair, and two sellers merge a pair back into cash.
    """
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    order_details = struct("log_index", "market_id", "asset_id", "maker_direction")
    summary_fills = trades.filter(Exchange.of(spark).is_taker()).select(
        *FILL_KEY, order_details.alias("summary")
    )
    all_fills = (
        get_valid_trades(trades)
        .select(
            *FILL_KEY, "ts", "market_id", "asset_id", "maker_direction", "token_cents"
        )
        .unionByName(summary_fills, allowMissingColumns=True)
        .distinct()
    )
    maker_direction = col("maker_direction")
    taker_direction = col("taker_order.maker_direction")
    is_same_token = col("asset_id") == col("taker_order.asset_id")
    is_complementary = (
        (col("market_id") == col("taker_order.market_id"))
        & ~is_same_token
        & (maker_direction == taker_direction)
    )
    match_type = (
        when(is_same_token & (maker_direction != taker_direction), "transfer")
        .when(is_complementary & (maker_direction == "BUY"), "mint")
        .when(is_complementary & (maker_direction == "SELL"), "merge")
        .otherwise("unknown")
    )
    return (
        with_running_aggregates(
            all_fills,
            ["transaction_hash"],
            ["log_index"],
            taker_order=Running(F.min, "summary", Frame.AFTER),
        )
        .filter(col("summary").isNull())
        .groupBy(
            "market_id",
            date_from_unix_date(floor(col("ts") / DAY)).alias("trade_date"),
            match_type.alias("kind"),
        )
        .agg(
            count("*").alias("n_trades"),
            (F.sum("token_cents") / 100).alias("token_volume"),
        )
    )


def order_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate partial fills by order: fill, transaction and taker counts, block range and exact totals in micros."""
    fills = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )

    distinct_fills = (
        deduplicate_fills(fills.drop(*FEE_COLUMNS))
        .filter(col("order_hash") != "")
        .withColumns(
            {
                name: when(col(name).rlike(BIGINT_PATTERN), col(name))
                .otherwise("0")
                .cast("decimal(38, 0)")
                for name in ("maker_amount_filled", "taker_amount_filled")
            }
        )
    )
    # Explode each fill into a row keyed by transaction, which carries the metrics, and a row keyed by taker. This
    # gives both distinct counts with two rows per fill, where Spark's multi-distinct Expand would produce three.
    by_taker = col("by_taker")
    distinct_key = when(by_taker, nullif(lower("taker"), lit(""))).otherwise(
        col("transaction_hash")
    )
    return (
        distinct_fills.withColumn("by_taker", explode(lit([False, True])))
        .groupBy("order_hash", "by_taker", distinct_key.alias("listed_under"))
        .agg(
            count_if(~by_taker).alias("n_fills"),
            F.sum(when(~by_taker, col("maker_amount_filled"))).alias("maker_total"),
            F.sum(when(~by_taker, col("taker_amount_filled"))).alias("taker_total"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        .groupBy("order_hash")
        .agg(
            F.sum("n_fills").alias("n_fills"),
            count_if(~by_taker).alias("n_transactions"),
            count_if(by_taker & col("listed_under").isNotNull()).alias("n_takers"),
            F.sum("maker_total").alias("maker_total"),
            F.sum("taker_total").alias("taker_total"),
            F.min("first_block").alias("first_block"),
            F.max("last_block").alias("last_block"),
        )
    )


def daily_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact fee totals in micros per contract and UTC day, and the number of fills with an unparseable fee."""
    fills = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )
    parsed_fees = {
        fee: when(col(fee).rlike(BIGINT_PATTERN), col(fee)).cast("bigint")
        for fee in FEE_COLUMNS
    }
    return (
        deduplicate_fills(fills)
        .filter(is_exchange_fill())
        .withColumns(parsed_fees)
        .groupBy(
            date_from_unix_date(floor(col("ts") / DAY)).alias("fill_date"), "contract"
        )
        .agg(
            count("*").alias("n_fills"),
            *(
                F.sum(coalesce(fee, lit(0)).cast("decimal(38, 0)")).alias(f"{fee}s")
                for fee in FEE_COLUMNS
            ),
            count_if(
                isnull("maker_fee") | isnull("taker_fee") | isnull("protocol_fee")
            ).alias("n_unreadable"),
        )
    )


def approx_heavy_makers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the makers that account for at least ``min_share`` (default 0.5%) of all fills that have a maker.

    Counts are partially aggregated before the shuffle, so they are exact and cost one scan. A frequent-items
    sketch would need a second scan to produce counts.
    """
    fills = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )
    fill_counts = (
        fills.filter(col("maker") != "")
        .groupBy(lower("maker").alias("wallet"))
        .agg(count("*").alias("n_fills"))
    )
    total_fills = fill_counts.agg(F.sum("n_fills")).scalar()
    return fill_counts.withColumn("total_fills", total_fills).filter(
        col("n_fills") >= min_share * col("total_fills")
    )


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's trade count and approximate distinct wallet counts for that day and the trailing week.

    The weekly count comes from the union of the daily HyperLogLog sketches, so trades are scanned only once.
    """
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    distinct_trades = (
        get_valid_trades(trades).select(*FILL_KEY, "ts", "maker", "taker").distinct()
    )
    is_same_day = col("age") == 0
    return (
        explode_trade_legs(distinct_trades, keep_anonymous=True)
        .groupBy(date_from_unix_date(floor(col("ts") / DAY)).alias("day"))
        .agg(
            count_if(col("role") == "maker").alias("n_trades"),
            hll_sketch_agg("wallet", HLL_PRECISION).alias("sketch"),
        )
        .withColumn("age", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1))))
        .groupBy(date_add("day", "age").alias("trade_date"))
        .agg(
            F.max(when(is_same_day, col("n_trades"))).alias("n_trades"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "day_wallets"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_wallets"),
        )
        .filter(col("n_trades").isNotNull())
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's approximate p50, p90 and p99 trade size in USD, and the exact maximum."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    quantiles = percentile_approx("usd_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        get_valid_trades(trades)
        .select(*FILL_KEY, "market_id", "usd_amount")
        .distinct()
        .groupBy("market_id")
        .agg(
            count("*").alias("n_trades"),
            quantiles[0].alias("p50_usd"),
            quantiles[1].alias("p90_usd"),
            quantiles[2].alias("p99_usd"),
            F.max("usd_amount").alias("max_usd"),
        )
    )
