"""Price time series and price quality metrics for the YES side of each market.

Trades are first aggregated to bars or seconds. The size of a window over those rows is bounded by the time
range it covers, even when trading is heavily skewed towards one market.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    log10,
    map_from_entries,
    max_by,
    min_by,
    pmod,
    sequence,
    sqrt,
    stack,
    struct,
    try_divide,
    try_element_at,
    when,
)

from oddsmill.functions.columns import DAY, HOUR, MINUTE, to_minor_units, iso_seconds
from oddsmill.operators.skew import (
    Frame,
    Running,
    lookup_join,
    materialize_lookup,
    salted_join,
    with_running_aggregates,
)
from oddsmill.operators.trades import get_valid_trades
from oddsmill.plans.markets import updown_markets, with_settlement
from oddsmill.schemas import FILL_KEY, MARKETS, TRADE_ORDER, TRADES
from oddsmill.sources.snapshots import get_table_paths

# Input columns (from ``get_valid_trades``) and output columns of a price bar.
BAR_INPUT_COLUMNS = [
    "market_id",
    *TRADE_ORDER,
    "yes_price",
    "yes_micros",
    "token_cents",
    "usd_cents",
]
OHLC_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
BAR_METRIC_COLUMNS = [*OHLC_COLUMNS, "vwap", "token_volume", "usd_volume", "n_trades"]

# Prices are summed in magnitude tiers of this many digits, since corrupt amounts give prices that overflow any decimal.
TIER_DIGITS = 12
# Gaps are filled in chunks of this length, so that no single row holds an array of every hour in a long gap.
GRID_CHUNK_SECONDS = 1000 * HOUR


def build_partial_bars(distinct_trades: DataFrame, length: int) -> DataFrame:
    """Aggregate trades into per-market partial bars of ``length`` seconds, which ``merge_bars`` can combine."""
    sort_key = struct(*TRADE_ORDER)
    return distinct_trades.groupBy(
        "market_id", (col("ts") - pmod("ts", length)).alias("bar_start")
    ).agg(
        min_by("yes_price", sort_key).alias("open_price"),
        F.max("yes_price").alias("high_price"),
        F.min("yes_price").alias("low_price"),
        max_by("yes_price", sort_key).alias("close_price"),
        F.min(sort_key).alias("first_trade"),
        F.max(sort_key).alias("last_trade"),
        F.sum(col("yes_micros") * col("token_cents")).alias("turnover"),
        F.sum("token_cents").alias("token_cents"),
        F.sum("usd_cents").alias("usd_cents"),
        count("*").alias("n_trades"),
    )


def merge_bars(partial_bars: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge partial bars by ``key``, regardless of the order in which their trades arrived."""
    return partial_bars.groupBy(*key).agg(
        min_by("open_price", "first_trade").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "last_trade").alias("close_price"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        *(
            F.sum(name).alias(name)
            for name in ("turnover", "token_cents", "usd_cents", "n_trades")
        ),
    )


def finalize_bars(partial_bars: DataFrame) -> DataFrame:
    """Derive the remaining ``BAR_METRIC_COLUMNS`` (VWAP and volumes) from the partial aggregates."""
    return partial_bars.withColumns(
        {
            "vwap": col("turnover") / col("token_cents") / 1e6,
            "token_volume": col("token_cents") / 100,
            "usd_volume": col("usd_cents") / 100,
        }
    )


def build_price_bars(distinct_trades: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Build per-market bars of the given lengths in seconds from deduplicated trades.

    Longer bars are rolled up from the shortest, so their lengths must be multiples of its length.
    """
    base_length, *longer_lengths = sorted(lengths)
    if any(length % base_length for length in longer_lengths):
        raise ValueError(
            f"bar lengths {longer_lengths} are not all multiples of {base_length}"
        )
    # Base bars don't overlap, so bar_start sorts them the same way as the trade sort key and is cheaper to shuffle.
    bar_start = col("bar_start")
    bars = build_partial_bars(distinct_trades, base_length).withColumns(
        {
            "bar_seconds": lit(base_length),
            "first_trade": bar_start,
            "last_trade": bar_start,
        }
    )
    if longer_lengths:
        partial_bars = bars.withColumn("bar_seconds", explode(lit(longer_lengths)))
        partial_bars = partial_bars.withColumn(
            "bar_start", bar_start - pmod(bar_start, "bar_seconds")
        )
        bars = bars.unionByName(
            merge_bars(partial_bars, ["market_id", "bar_seconds", "bar_start"])
        )
    return finalize_bars(bars).select(
        "market_id", "bar_seconds", "bar_start", *BAR_METRIC_COLUMNS
    )


def market_bars(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Return OHLCV bars for each market's YES side, by minute, hour and day by default."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    return build_price_bars(
        get_valid_trades(trades).select(*BAR_INPUT_COLUMNS).distinct(), lengths
    )


def market_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hour from each market's first trade to its last, forward-filling the close price."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    traded_hour = col("traded_hour")
    hour_start = col("hour_start")
    next_traded_hour = lead(traded_hour).over(
        Window.partitionBy("market_id").orderBy(traded_hour)
    )
    return (
        get_valid_trades(trades)
        .select("market_id", *TRADE_ORDER, "yes_price")
        .distinct()
        .groupBy("market_id", (col("ts") - pmod("ts", HOUR)).alias("traded_hour"))
        .agg(
            max_by("yes_price", struct(*TRADE_ORDER)).alias("close_price"),
            count("*").alias("n_trades"),
        )
        .withColumn("last_hour", coalesce(next_traded_hour - HOUR, traded_hour))
        .withColumn(
            "piece_start",
            explode(sequence(traded_hour, "last_hour", lit(GRID_CHUNK_SECONDS))),
        )
        .withColumn(
            "piece_end",
            least("last_hour", col("piece_start") + (GRID_CHUNK_SECONDS - HOUR)),
        )
        .withColumn(
            "hour_start", explode(sequence("piece_start", "piece_end", lit(HOUR)))
        )
        .select(
            "market_id",
            "hour_start",
            "close_price",
            when(hour_start == traded_hour, col("n_trades"))
            .otherwise(0)
            .alias("n_trades"),
            ((hour_start - traded_hour) / HOUR).cast("bigint").alias("idle_hours"),
        )
    )


def rolling_vwap(
    spark: SparkSession, data_dir: str, window_seconds: int = HOUR
) -> DataFrame:
    """Return each trade with its market's trade count, volume and YES VWAP over a trailing window that includes it.

    Time is split into buckets of ``window_seconds``, so each second's window is a prefix of its own bucket plus
    a suffix of the previous one. Both are running sums, so the cost is linear and no subtraction is needed.
    """
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    trade_columns = [*FILL_KEY, "market_id", "ts", "yes_price"]
    distinct_trades = (
        get_valid_trades(trades)
        .select(*trade_columns, "yes_micros", "token_cents")
        .distinct()
    )
    is_own_bucket = col("is_own")
    bucket_start = col("ts") - col("offset")
    both_buckets = stack(
        lit(2), bucket_start, lit(True), bucket_start + window_seconds, lit(False)
    )
    per_second_totals = (
        distinct_trades.groupBy("market_id", "ts")
        .agg(
            count("*").alias("n_trades"),
            F.sum("token_cents").alias("token_cents"),
            F.sum(col("yes_micros") * col("token_cents")).alias("turnover"),
        )
        .withColumn("offset", pmod("ts", window_seconds))
        .select("*", both_buckets.alias("bucket", "is_own"))
    )

    bucket_window = Window.partitionBy("market_id", "bucket")
    prefix_window = bucket_window.orderBy("offset")
    suffix_window = bucket_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    rolling_sums = {
        name: F.sum(when(is_own_bucket, col(name))).over(prefix_window)
        + coalesce(F.sum(when(~is_own_bucket, col(name))).over(suffix_window), lit(0))
        for name in ("n_trades", "token_cents", "turnover")
    }
    rolling_metrics = (
        per_second_totals.withColumns(rolling_sums)
        .filter(is_own_bucket)
        .select(
            "market_id",
            "ts",
            "n_trades",
            (col("token_cents") / 100).alias("token_volume"),
            (col("turnover") / col("token_cents") / 1e6).alias("vwap"),
        )
    )
    joined = salted_join(
        distinct_trades.select(*trade_columns),
        rolling_metrics,
        ["market_id", "ts"],
        "left",
    )
    return joined.select(*trade_columns, "n_trades", "token_volume", "vwap")


def market_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realised volatility, largest trade-to-trade price jump and maximum drawdown per market and UTC day."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    distinct_trades = (
        get_valid_trades(trades)
        .select("market_id", *TRADE_ORDER, "yes_price")
        .distinct()
    )
    windowed_trades = with_running_aggregates(
        distinct_trades.withColumn(
            "trade_date", date_from_unix_date(floor(col("ts") / DAY))
        ),
        ["market_id", "trade_date"],
        TRADE_ORDER,
        previous=Running(F.max, struct(*TRADE_ORDER, "yes_price"), Frame.BEFORE),
        peak=Running(F.max, "yes_price"),
    )
    price_change = coalesce(col("yes_price") - col("previous.yes_price"), lit(0.0))
    return windowed_trades.groupBy("market_id", "trade_date").agg(
        count("*").alias("n_trades"),
        sqrt(F.sum(price_change * price_change)).alias("volatility"),
        F.round(F.max(F.abs(price_change)), 6).alias("max_jump"),
        F.round(F.max(col("peak") - col("yes_price")), 6).alias("max_drawdown"),
    )


def taker_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taker slippage per market, relative to each order's best fill price, as a measure of low liquidity.

    A taker order is one taker's trades for one token and direction in one transaction. A sweep fills at several prices.
    """
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    order_key = ["transaction_hash", "market_id", "asset_id", "taker", "taker_sells"]
    price = col("price")
    signed_price = col("paid")
    token_cents = col("token_cents")
    return (
        get_valid_trades(trades)
        .select(*order_key, "log_index", "price", "token_cents")
        .distinct()
        .withColumn(
            "paid", to_minor_units(when(col("taker_sells"), -price).otherwise(price), 6)
        )
        .groupBy(*order_key)
        .agg(
            F.sum(token_cents).alias("order_cents"),
            (F.min(signed_price) < F.max(signed_price)).alias("sweeps"),
            (
                F.sum(signed_price * token_cents)
                - F.min(signed_price) * F.sum(token_cents)
            ).alias("excess"),
        )
        .groupBy("market_id")
        .agg(
            count("*").alias("n_orders"),
            count_if("sweeps").alias("n_sweeps"),
            (F.sum("order_cents") / 100).alias("token_volume"),
            (F.sum("excess") / 1e8).alias("slippage_usd"),
            (F.sum("excess") / F.sum("order_cents") / 1e6).alias("slippage_per_token"),
        )
    )


def price_calibration(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Return the YES win rate and Brier score per 0.1-wide price band, at each horizon before the market's end."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )

    outcomes = (
        with_settlement(markets)
        .select(
            col("id").alias("market_id"),
            (col("winner") == "token1").cast("double").alias("outcome"),
            iso_seconds(col("end_date")).alias("end_ts"),
        )
        .dropna()
    )
    price_point = struct(*TRADE_ORDER, "yes_price")
    last_prices = [
        struct(
            lit(horizon).alias("horizon_seconds"),
            F.max(when(col("ts") <= col("end_ts") - horizon, price_point))[
                "yes_price"
            ].alias("last_price"),
        )
        for horizon in horizons
    ]
    prices = get_valid_trades(trades).select("market_id", *TRADE_ORDER, "yes_price")
    forecast = col("forecast")
    return (
        lookup_join(prices, materialize_lookup(outcomes), ["market_id"], "inner")
        .groupBy("market_id", "outcome")
        .agg(array(*last_prices).alias("last_prices"))
        .select("outcome", inline("last_prices"))
        .filter(col("last_price").isNotNull())
        .withColumn("forecast", least(greatest("last_price", lit(0.0)), lit(1.0)))
        .groupBy(
            "horizon_seconds",
            least(floor(10 * forecast), lit(9)).cast("int").alias("price_band"),
        )
        .agg(
            count("*").alias("n_markets"),
            avg(forecast).alias("mean_price"),
            avg("outcome").alias("win_rate"),
            avg((forecast - col("outcome")) ** 2).alias("brier"),
        )
    )


def event_price_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly sum of YES prices over each event's mutually exclusive markets; far from 1 means mispriced.

    This is a running sum of each market's price deltas, which avoids building a market-by-hour grid. Deltas are
    decimals, summed separately per magnitude tier, so retracting an old price leaves no rounding error.
    """
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )

    neg_risk_markets = markets.filter(col("neg_risk") & (col("event_id") != ""))
    close_price = col("close_price")
    tier = floor(log10(greatest(F.abs(close_price), lit(1.0))) / TIER_DIGITS)
    scaled_price = (close_price / F.pow(10, TIER_DIGITS * tier)).cast("decimal(38, 16)")
    # A market's first price yields a retraction with null units; counting those gives the number of priced markets.
    retraction = struct(
        coalesce("previous.tier", "price.tier").alias("tier"),
        (-col("previous.units")).alias("units"),
    )
    price_deltas = (
        get_valid_trades(trades)
        .groupBy(
            col("market_id").alias("id"),
            (col("ts") - pmod("ts", HOUR)).alias("hour_start"),
        )
        .agg(max_by("yes_price", struct(*TRADE_ORDER)).alias("close_price"))
        .join(neg_risk_markets.select("id", "event_id"), "id")
        .withColumn("price", struct(tier.alias("tier"), scaled_price.alias("units")))
        .withColumn(
            "previous",
            lag("price").over(Window.partitionBy("id").orderBy("hour_start")),
        )
        .select("event_id", "hour_start", inline(array("price", retraction)))
        .groupBy("event_id", "hour_start", "tier")
        .agg(
            struct(
                F.sum("units").alias("units"),
                count_if(isnull("units")).alias("n_first"),
            ).alias("change")
        )
    )

    # Expand each hour to one row per tier in its event. Nearly all events have a single tier.
    window = Window.partitionBy("event_id", "tier").orderBy("hour_start")
    return (
        price_deltas.withColumn(
            "tiers", collect_set("tier").over(Window.partitionBy("event_id"))
        )
        .groupBy("event_id", "hour_start")
        .agg(
            map_from_entries(collect_list(struct("tier", "change"))).alias("changes"),
            first("tiers").alias("tiers"),
        )
        .withColumn("tier", explode("tiers"))
        .withColumn("change", try_element_at("changes", col("tier")))
        .withColumns(
            {
                "units": F.sum("change.units").over(window),
                "n_first": F.sum("change.n_first").over(window),
            }
        )
        .groupBy("event_id", "hour_start")
        .agg(
            F.sum("n_first").alias("n_priced"),
            F.round(
                F.sum(col("units") * F.pow(10, TIER_DIGITS * col("tier"))), 6
            ).alias("price_sum"),
        )
        .join(
            neg_risk_markets.groupBy("event_id").agg(count("*").alias("n_markets")),
            "event_id",
        )
        .select("event_id", "hour_start", "n_markets", "n_priced", "price_sum")
    )


def updown_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome agreement and price move correlation per coin pair, over up/down markets for the same interval.

    A move is the change in a market's close from one traded minute to the next. To avoid a market-level self-join,
    each coin's markets are pre-aggregated per interval and minute, and the sums of the two coins are multiplied.
    """
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )

    coin_markets = with_settlement(updown_markets(markets)).filter(
        (col("asset") != "OTHER") & (col("period") != "other") & (col("end_date") != "")
    )
    pair_key = [
        "period",
        col("a.asset").alias("asset_a"),
        col("b.asset").alias("asset_b"),
    ]

    def build_coin_pairs(coin_stats: DataFrame, *key: str) -> DataFrame:
        """Pair the rows sharing a key as structs ``a`` and ``b``. Groups are small, with one row per coin."""
        return (
            coin_stats.groupBy(*key)
            .agg(collect_list(struct(*coin_stats.drop(*key).columns)).alias("coins"))
            .withColumn("a", explode("coins"))
            .withColumn("b", explode("coins"))
            .filter(col("a.asset") < col("b.asset"))
        )

    def sum_product(field_a: str, field_b: str) -> Column:
        return F.sum(col(f"a.{field_a}") * col(f"b.{field_b}"))

    outcome_counts = coin_markets.groupBy("period", "end_date", "asset").agg(
        count("*").alias("n"),
        count("winner").alias("settled"),
        count_if(col("winner") == "token1").alias("up"),
        count_if(col("winner") == "token2").alias("down"),
    )
    pair_outcomes = (
        build_coin_pairs(outcome_counts, "period", "end_date")
        .groupBy(*pair_key)
        .agg(
            sum_product("n", "n").alias("n_pairs"),
            sum_product("settled", "settled").alias("n_settled"),
            (sum_product("up", "up") + sum_product("down", "down")).alias("n_alike"),
        )
    )

    close_price = col("close_price")
    move = col("move")
    price_change = F.round(
        close_price
        - lag(close_price).over(Window.partitionBy("id").orderBy("bar_start")),
        6,
    )
    move_stats = (
        get_valid_trades(trades)
        .groupBy(
            col("market_id").alias("id"),
            (col("ts") - pmod("ts", MINUTE)).alias("bar_start"),
        )
        .agg(max_by("yes_price", struct(*TRADE_ORDER)).alias("close_price"))
        .join(coin_markets.select("id", "period", "end_date", "asset"), "id")
        .withColumn("move", to_minor_units(price_change, 6))
        .filter(move.isNotNull())
        .groupBy("period", "end_date", "bar_start", "asset")
        .agg(
            count("*").alias("n"),
            F.sum(move).alias("total"),
            F.sum(move * move).alias("squares"),
            F.min(move).alias("low"),
            F.max(move).alias("high"),
        )
    )
    n = sum_product("n", "n")
    sum_a = sum_product("total", "n")
    sum_b = sum_product("n", "total")
    denom = sqrt(n * sum_product("squares", "n") - sum_a**2) * sqrt(
        n * sum_product("n", "squares") - sum_b**2
    )
    both_have_variance = (F.min("a.low") < F.max("a.high")) & (
        F.min("b.low") < F.max("b.high")
    )
    pearson = try_divide(n * sum_product("total", "total") - sum_a * sum_b, denom)
    correlations = (
        build_coin_pairs(move_stats, "period", "end_date", "bar_start")
        .groupBy(*pair_key)
        .agg(
            n.alias("n_moves"),
            when(both_have_variance, F.round(pearson, 6)).alias("correlation"),
        )
    )
    return pair_outcomes.join(
        correlations, ["period", "asset_a", "asset_b"], "left"
    ).fillna(0, ["n_moves"])
