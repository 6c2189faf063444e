"""Wallet analytics: positions, PnL and trading behaviour. All metrics exclude fees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from oddsmill.functions.columns import (
    DAY,
    HOUR,
    MINUTE,
    fast_round,
    to_minor_units,
    iso_seconds,
)
from oddsmill.operators.skew import (
    Frame,
    Running,
    lookup_join,
    materialize_lookup,
    salted_join,
    with_running_aggregates,
)
from oddsmill.operators.trades import explode_trade_legs, get_valid_trades
from oddsmill.plans.markets import with_settlement
from oddsmill.schemas import FILL_KEY, MARKETS, TRADE_ORDER, TRADES
from oddsmill.sources.snapshots import get_table_paths

# Columns from ``get_valid_trades`` that identify the buyer and seller, and those needed to compute positions.
PARTY_COLUMNS = ["maker", "taker", "maker_sells", "taker_sells"]
POSITION_INPUT_COLUMNS = [
    *FILL_KEY,
    *PARTY_COLUMNS,
    "market_id",
    "is_no",
    "token_cents",
    "usd_cents",
]
POSITION_CENTS_COLUMNS = ["yes_cents", "no_cents", "cash_cents"]

# A gap longer than this between consecutive legs starts a new trading session.
SESSION_GAP_SECONDS = 30 * MINUTE


# Positions and PnL


def position_changes(distinct_trades: DataFrame) -> DataFrame:
    """Return the unrounded token and cash deltas of each trade leg."""
    sign = when(col("sells"), -1).otherwise(1)
    token_delta = sign * col("token_cents")
    return explode_trade_legs(distinct_trades).withColumns(
        {
            "n_legs": lit(1),
            "yes_cents": when(col("is_no"), 0.0).otherwise(token_delta),
            "no_cents": when(col("is_no"), token_delta).otherwise(0.0),
            "cash_cents": -sign * col("usd_cents"),
        }
    )


def merge_positions(parts: DataFrame) -> DataFrame:
    """Sum position deltas or previously merged positions by wallet and market, rounding only the totals."""
    yes_cents = col("yes_cents")
    no_cents = col("no_cents")
    return (
        parts.groupBy("wallet", "market_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_legs", *POSITION_CENTS_COLUMNS)))
        .withColumns(
            {
                "net_token1": fast_round(yes_cents) / 100,
                "net_token2": fast_round(no_cents) / 100,
                "yes_exposure": fast_round(yes_cents - no_cents) / 100,
                "cash": fast_round(col("cash_cents")) / 100,
            }
        )
    )


def compute_net_positions(distinct_trades: DataFrame) -> DataFrame:
    """Compute net tokens and cash per wallet and market from deduplicated trades."""
    return merge_positions(position_changes(distinct_trades)).drop(
        *POSITION_CENTS_COLUMNS
    )


def wallet_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net YES and NO tokens, YES exposure and cash flow per wallet and market."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    return compute_net_positions(
        get_valid_trades(trades).select(*POSITION_INPUT_COLUMNS).distinct()
    )


def wallet_running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with the running exposure and cash of its wallet and market, ordering maker before taker."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    distinct_trades = (
        get_valid_trades(trades)
        .select(*POSITION_INPUT_COLUMNS, "ts", "block_number")
        .distinct()
    )
    tokens = col("token_cents")
    usd = col("usd_cents")
    changes = explode_trade_legs(distinct_trades).select(
        "wallet",
        "market_id",
        *TRADE_ORDER,
        "role",
        when(col("sells") == col("is_no"), tokens)
        .otherwise(-tokens)
        .alias("yes_cents"),
        when(col("sells"), usd).otherwise(-usd).alias("cash_cents"),
    )
    return with_running_aggregates(
        changes,
        ["wallet", "market_id"],
        [*TRADE_ORDER, "role"],
        yes_so_far=Running(F.sum, "yes_cents"),
        cash_so_far=Running(F.sum, "cash_cents"),
    ).select(
        *FILL_KEY,
        "role",
        "wallet",
        "market_id",
        "ts",
        (col("yes_cents") / 100).alias("yes_change"),
        (fast_round(col("yes_so_far")) / 100).alias("yes_exposure"),
        (fast_round(col("cash_so_far")) / 100).alias("cash"),
    )


def wallet_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PnL per position, marked to the market's outcome if settled and to its last price otherwise."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )

    valid_trades = get_valid_trades(trades)
    marks = (
        valid_trades.groupBy("market_id")
        .agg(max_by("yes_price", struct(*TRADE_ORDER)).alias("last_price"))
        .join(
            with_settlement(markets).select(col("id").alias("market_id"), "winner"),
            "market_id",
            "left",
        )
        .select(
            "market_id",
            col("winner").isNotNull().alias("settled"),
            coalesce((col("winner") == "token1").cast("double"), "last_price").alias(
                "mark"
            ),
        )
    )
    positions = compute_net_positions(
        valid_trades.select(*POSITION_INPUT_COLUMNS).distinct()
    )
    value = (
        col("cash")
        + col("net_token1") * col("mark")
        + col("net_token2") * (1 - col("mark"))
    )
    return (
        lookup_join(positions, materialize_lookup(marks), ["market_id"], "inner")
        .withColumn("pnl", fast_round(value, 8))
        .select(
            "wallet",
            "market_id",
            "net_token1",
            "net_token2",
            "cash",
            "settled",
            "mark",
            "pnl",
        )
    )


def wallet_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's total PnL and drawdown for every trading day since its first trade.

    Positions are marked to the latest daily close, or to the outcome once the market has ended. A position's value
    changes only on days when its market trades or ends, so it is computed only for those days. Most markets soon become
    inactive; one running sum per wallet carries their final values forward, avoiding a row per position and day.
    """
    valid_trades = get_valid_trades(
        spark.read.schema(TRADES).parquet(*get_table_paths(spark, data_dir, "trades"))
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )
    day = floor(col("ts") / DAY).alias("day")
    day_no = col("day_no")
    valid_until = col("until")

    closes = valid_trades.groupBy("market_id", day).agg(
        max_by("yes_micros", struct(*TRADE_ORDER)).alias("close")
    )
    outcomes = with_settlement(markets).select(
        col("id").alias("market_id"),
        floor(iso_seconds(col("end_date")) / DAY).alias("day"),
        (1e6 * (col("winner") == "token1").cast("int")).alias("outcome"),
    )
    events = materialize_lookup(
        closes.unionByName(outcomes.dropna(), allowMissingColumns=True)
    ).rows

    # Index trading days from 0. A non-trading day gets the index of the next trading day.
    days = events.groupBy("day").agg(
        F.max(col("close").isNotNull().cast("int")).alias("is_traded")
    )
    indexed_days = with_running_aggregates(
        days, [], ["day"], day_no=Running(F.sum, "is_traded", Frame.BEFORE)
    )
    calendar = materialize_lookup(indexed_days.fillna(0))
    trading_days = materialize_lookup(
        calendar.rows.filter(col("is_traded") == 1).select("day_no", "day")
    )

    # These windows run at daily granularity, so their partitions stay small.
    market_window = Window.partitionBy("market_id").orderBy("day_no")
    marks = (
        lookup_join(events, calendar, ["day"], "inner")
        .filter(day_no < trading_days.n_rows)
        .groupBy("market_id", "day_no")
        .agg(F.max("close").alias("close"), F.max("outcome").alias("outcome"))
        .withColumn("mark", coalesce(F.max("outcome").over(market_window), "close"))
        .select(
            "market_id",
            "day_no",
            "mark",
            lead("day_no").over(market_window).alias("until"),
        )
    )
    changes = (
        lookup_join(
            position_changes(
                valid_trades.select(*POSITION_INPUT_COLUMNS, day).distinct()
            ),
            calendar,
            ["day"],
            "inner",
        )
        .groupBy("wallet", "market_id", "day_no")
        .agg(*(F.sum(name).alias(name) for name in POSITION_CENTS_COLUMNS))
        .checkpoint()
    )
    position_starts = changes.groupBy("wallet", "market_id").agg(
        F.min("day_no").alias("first_day_no")
    )
    position_window = Window.partitionBy("wallet", "market_id").orderBy("day_no")
    yes_cents, no_cents, cash_cents = (
        fast_round(F.sum(name).over(position_window)) for name in POSITION_CENTS_COLUMNS
    )
    value_intervals = (
        lookup_join(position_starts, materialize_lookup(marks), ["market_id"], "inner")
        .filter(day_no >= col("first_day_no"))
        .unionByName(changes, allowMissingColumns=True)
        .withColumn(
            "value",
            cash_cents * 1e6 + yes_cents * col("mark") + no_cents * (1e6 - col("mark")),
        )
        .filter(col("mark").isNotNull())
        .select("wallet", "day_no", "until", "value")
    )

    # Values are never subtracted from the running sum, so a corrupt price can't cause precision loss on later days.
    wallet_intervals = position_starts.groupBy("wallet").agg(
        F.min("first_day_no"), lit(trading_days.n_rows), lit(0.0)
    )
    wallet_window = Window.partitionBy("wallet").orderBy("day_no")
    profit = col("profit")
    curves = (
        value_intervals.union(wallet_intervals)
        .groupBy("wallet", "day_no", "until")
        .agg(F.sum("value").alias("value"))
        .withColumn(
            "day_no", explode(sequence(day_no, coalesce(valid_until - 1, day_no)))
        )
        .groupBy("wallet", "day_no")
        .agg(
            F.sum(when(valid_until.isNull(), col("value")).otherwise(0.0)).alias(
                "lasting"
            ),
            F.sum(when(valid_until.isNotNull(), col("value"))).alias("passing"),
        )
        .withColumn(
            "profit", fast_round(F.sum("lasting").over(wallet_window) + col("passing"))
        )
        .withColumn(
            "fall", greatest(F.max(profit).over(wallet_window), lit(0.0)) - profit
        )
    )
    return lookup_join(curves, trading_days, ["day_no"], "inner").select(
        "wallet",
        date_from_unix_date(col("day").try_cast("int")).alias("value_date"),
        (profit / 1e8).alias("pnl"),
        (col("fall") / 1e8).alias("drawdown"),
    )


def pnl_leaderboard(
    spark: SparkSession, data_dir: str, n_places: int = 100
) -> DataFrame:
    """Return the top ``n_places`` wallets by PnL in settled markets, breaking ties by ascending address."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )

    settled_markets = (
        with_settlement(markets).select(col("id").alias("market_id"), "winner").dropna()
    )
    positions = compute_net_positions(
        get_valid_trades(trades).select(*POSITION_INPUT_COLUMNS).distinct()
    )
    payout = when(col("winner") == "token1", col("net_token1")).otherwise(
        col("net_token2")
    )
    sort_order = [desc("total_pnl"), "wallet"]
    return (
        lookup_join(
            positions, materialize_lookup(settled_markets), ["market_id"], "inner"
        )
        .withColumn("pnl", fast_round(col("cash") + payout, 8))
        .groupBy("wallet")
        .agg(
            F.round(F.sum("pnl"), 2).alias("total_pnl"),
            count("*").alias("n_markets"),
            count_if(col("pnl") > 0).alias("n_won"),
            min_by("market_id", struct(-col("pnl"), "market_id")).alias(
                "best_market_id"
            ),
        )
        .orderBy(*sort_order)
        .limit(n_places)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


def wallet_fifo_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realised PnL and the open position per wallet and asset, using FIFO lot matching.

    FIFO matches the first N tokens bought with the first N sold, where N is the smaller of the two totals.
    A running sum gives the quantity of each leg that falls within those first N, so no queue is needed.
    """
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    distinct_trades = (
        get_valid_trades(trades)
        .select(*TRADE_ORDER, *PARTY_COLUMNS, "asset_id", "price", "token_cents")
        .distinct()
    )
    lots = explode_trade_legs(distinct_trades).select(
        "wallet",
        "asset_id",
        *TRADE_ORDER,
        "sells",
        "token_cents",
        to_minor_units(col("price"), 6).alias("micros"),
    )
    is_sell = col("sells")
    tokens = col("token_cents")
    matched = col("matched")
    price_micros = col("micros")
    buy_qty = when(is_sell, 0.0).otherwise(tokens)
    sell_qty = when(is_sell, tokens).otherwise(0.0)
    lots_with_totals = with_running_aggregates(
        lots,
        ["wallet", "asset_id"],
        TRADE_ORDER,
        bought_before=Running(F.sum, buy_qty, Frame.BEFORE),
        sold_before=Running(F.sum, sell_qty, Frame.BEFORE),
        all_bought=Running(F.sum, buy_qty, Frame.WHOLE),
        all_sold=Running(F.sum, sell_qty, Frame.WHOLE),
    )

    total_matched = least("all_bought", "all_sold")
    prior_qty = coalesce(
        when(is_sell, col("sold_before")).otherwise(col("bought_before")), lit(0.0)
    )
    return (
        lots_with_totals.withColumn(
            "matched", least(tokens, greatest(total_matched - prior_qty, lit(0.0)))
        )
        .groupBy("wallet", "asset_id")
        .agg(
            F.max(total_matched).alias("matched_cents"),
            F.sum(when(is_sell, matched).otherwise(-matched) * price_micros).alias(
                "gain"
            ),
            F.max(col("all_bought") - col("all_sold")).alias("open_cents"),
            F.sum((tokens - matched) * price_micros).alias("open_worth"),
        )
        .select(
            "wallet",
            "asset_id",
            (fast_round(col("matched_cents")) / 100).alias("matched_tokens"),
            (fast_round(col("gain")) / 1e8).alias("realized_pnl"),
            (fast_round(col("open_cents")) / 100).alias("open_tokens"),
            (fast_round(col("open_worth")) / 1e8).alias("open_value"),
        )
    )


def top_holders(spark: SparkSession, data_dir: str, n_places: int = 10) -> DataFrame:
    """Return the top ``n_places`` holders of each token and their share of its total positive balances."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    tokens = col("token_cents")
    balance = col("cents")
    holders = (
        explode_trade_legs(
            get_valid_trades(trades)
            .select(*FILL_KEY, *PARTY_COLUMNS, "asset_id", "token_cents")
            .distinct()
        )
        .groupBy("asset_id", "wallet")
        .agg(
            fast_round(F.sum(when(col("sells"), -tokens).otherwise(tokens))).alias(
                "cents"
            )
        )
        .filter(balance > 0)
    )
    totals = holders.groupBy("asset_id").agg(
        F.sum(balance).alias("all_cents"), count("*").alias("n_holders")
    )
    # Spark also applies the row_number limit before the shuffle, so a popular token doesn't skew the window.
    return (
        holders.withColumn(
            "place",
            row_number().over(
                Window.partitionBy("asset_id").orderBy(balance.desc(), "wallet")
            ),
        )
        .filter(col("place") <= n_places)
        .join(totals, "asset_id")
        .withColumns(
            {"holding": balance / 100, "holding_share": balance / col("all_cents")}
        )
        .select("asset_id", "place", "wallet", "holding", "holding_share", "n_holders")
    )


def open_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and count of positive end-of-day balances for each token and day it traded.

    Both metrics are running sums of per-wallet deltas, so an unchanged balance needs no row for that day.
    """
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    tokens = col("token_cents")
    closing_balance = col("held")
    zero = lit(0.0)
    opening_balance = closing_balance - col("change")
    position_window = Window.partitionBy("wallet", "asset_id").orderBy("trade_date")
    asset_window = Window.partitionBy("asset_id").orderBy("trade_date")
    return (
        explode_trade_legs(
            get_valid_trades(trades)
            .select(*FILL_KEY, *PARTY_COLUMNS, "asset_id", "ts", "token_cents")
            .distinct()
        )
        .groupBy(
            "asset_id",
            "wallet",
            date_from_unix_date(floor(col("ts") / DAY)).alias("trade_date"),
        )
        .agg(F.sum(when(col("sells"), -tokens).otherwise(tokens)).alias("change"))
        .withColumn("held", F.sum("change").over(position_window))
        .groupBy("asset_id", "trade_date")
        .agg(
            F.sum(
                greatest(closing_balance, zero) - greatest(opening_balance, zero)
            ).alias("cents_added"),
            (count_if(closing_balance > 0) - count_if(opening_balance > 0)).alias(
                "holders_added"
            ),
        )
        .select(
            "asset_id",
            "trade_date",
            F.round(F.sum("cents_added").over(asset_window) / 100, 2).alias(
                "open_tokens"
            ),
            F.sum("holders_added").over(asset_window).alias("n_holders"),
        )
    )


# Trading behaviour


def wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's volume, market count, maker and buy shares, activity and exact median trade in USD."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    distinct_trades = (
        get_valid_trades(trades)
        .select(*FILL_KEY, *PARTY_COLUMNS, "market_id", "ts", "usd_cents")
        .distinct()
    )
    # The hash only breaks ties on size, so a wallet that always trades the same amount still splits across partitions.
    tiebreaker = F.hash(*FILL_KEY).alias("tie")
    ranked_legs = with_running_aggregates(
        explode_trade_legs(distinct_trades).select(
            "wallet", "market_id", "ts", "usd_cents", "sells", "role", tiebreaker
        ),
        ["wallet"],
        ["usd_cents", "tie"],
        place=Running(F.sum, lit(1)),
        n_all=Running(F.sum, lit(1), Frame.WHOLE),
    )
    is_median_row = (2 * col("place")).between(col("n_all"), col("n_all") + 2)
    trade_stats = ranked_legs.groupBy("wallet").agg(
        count("*").alias("n_legs"),
        count_distinct("market_id").alias("n_markets"),
        (F.sum("usd_cents") / 100).alias("usd_volume"),
        (avg(when(is_median_row, col("usd_cents"))) / 100).alias("median_usd"),
        (count_if(col("role") == "maker") / count("*")).alias("maker_share"),
        (count_if(~col("sells")) / count("*")).alias("buy_share"),
    )

    # A session break can't fit inside a SESSION_GAP_SECONDS bucket, so only each bucket's first and last leg matter.
    first_ts = col("first_ts")
    previous_ts = col("previous_ts")
    activity_stats = (
        ranked_legs.groupBy(
            "wallet", (col("ts") - pmod("ts", SESSION_GAP_SECONDS)).alias("slot")
        )
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn(
            "previous_ts",
            lag("last_ts").over(Window.partitionBy("wallet").orderBy("slot")),
        )
        .groupBy("wallet")
        .agg(
            (1 + count_if(floor(first_ts / DAY) > floor(previous_ts / DAY))).alias(
                "n_days"
            ),
            (1 + count_if(first_ts - previous_ts > SESSION_GAP_SECONDS)).alias(
                "n_sessions"
            ),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    return trade_stats.join(activity_stats, "wallet").select(
        "wallet",
        "n_legs",
        "n_markets",
        "n_days",
        "usd_volume",
        "median_usd",
        "maker_share",
        "buy_share",
        "first_ts",
        "last_ts",
        "n_sessions",
    )


def wallet_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention, grouping wallets by the week of their first trade."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    return (
        explode_trade_legs(get_valid_trades(trades))
        .select(
            "wallet",
            trunc(date_from_unix_date(floor(col("ts") / DAY)), "week").alias("week"),
        )
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("wallet")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("n_wallets"))
        .withColumn(
            "cohort_size", F.max("n_wallets").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("n_wallets") / col("cohort_size"))
    )


def maker_markouts(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (MINUTE, HOUR)
) -> DataFrame:
    """Return each maker's markout (PnL from price moves after its fills) at each horizon, given in seconds."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    tokens = col("token_cents")
    exposure = (
        when(col("maker_sells") == col("is_no"), tokens)
        .otherwise(-tokens)
        .alias("exposure")
    )
    distinct_trades = (
        get_valid_trades(trades)
        .select("market_id", *TRADE_ORDER, "maker", "yes_micros", exposure)
        .distinct()
    )

    # For each market and second with trades, find the last price as of each horizon. Windows are partitioned by
    # time bucket. Rows at the start of a bucket are replicated into the previous one to cover its lookahead.
    max_horizon = max(horizons)
    bucket_size = max(DAY, max_horizon)
    offset = pmod("ts", bucket_size)
    bucket_start = col("own_start")
    buckets = when(
        offset < max_horizon, array(bucket_start, bucket_start - bucket_size)
    ).otherwise(array(bucket_start))
    bucket_window = Window.partitionBy("market_id", "stretch_start").orderBy("ts")
    horizon_prices = {
        f"after_{horizon}": last("close_micros").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, horizon)
        )
        for horizon in horizons
    }
    prices_by_second = (
        distinct_trades.groupBy("market_id", "ts")
        .agg(max_by("yes_micros", struct(*TRADE_ORDER)).alias("close_micros"))
        .withColumn("own_start", col("ts") - offset)
        .withColumn("stretch_start", explode(buckets))
        .withColumns(horizon_prices)
        .filter(col("stretch_start") == bucket_start)
        .select("market_id", "ts", *horizon_prices)
    )

    markouts = [
        struct(
            lit(horizon).alias("horizon_seconds"),
            F.sum(
                col("exposure") * (col(f"after_{horizon}") - col("yes_micros"))
            ).alias("gain"),
        )
        for horizon in horizons
    ]
    return (
        salted_join(
            distinct_trades.drop("block_number"),
            prices_by_second,
            ["market_id", "ts"],
            "left",
        )
        .groupBy(col("maker").alias("wallet"))
        .agg(
            count("maker").alias("n_trades"),
            (F.sum(F.abs("exposure")) / 100).alias("token_volume"),
            array(*markouts).alias("gains"),
        )
        .filter(col("n_trades") > 0)
        .select("*", inline("gains"))
        .withColumn("markout_usd", F.round(col("gain") / 1e8, 8))
        .select("wallet", "horizon_seconds", "n_trades", "token_volume", "markout_usd")
    )


def round_trip_trades(
    spark: SparkSession, data_dir: str, within_seconds: int = HOUR
) -> DataFrame:
    """Find potential wash trades: those the same two wallets reverse for the same amount within the time limit.

    Trades are partitioned by wallet pair, asset and amount, ordered by time, and matched to the next trade in the
    opposite direction. This takes one pass and avoids a quadratic self-join for wallet pairs that trade heavily.
    """
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )

    lower_wallet = col("lower_wallet")
    higher_wallet = col("higher_wallet")
    lower_buys = col("lower_buys")
    pair_trades = (
        get_valid_trades(trades)
        .filter(col("maker") != col("taker"))
        .select(
            *TRADE_ORDER,
            "market_id",
            "asset_id",
            "token_amount",
            least("maker", "taker").alias("lower_wallet"),
            greatest("maker", "taker").alias("higher_wallet"),
            (col("maker_sells") == (col("taker") < col("maker"))).alias("lower_buys"),
        )
        .distinct()
    )
    trades_with_next = with_running_aggregates(
        pair_trades,
        ["lower_wallet", "higher_wallet", "asset_id", "token_amount"],
        TRADE_ORDER,
        next_purchase=Running(
            F.min, when(lower_buys, struct(*TRADE_ORDER)), Frame.AFTER
        ),
        next_sale=Running(F.min, when(~lower_buys, struct(*TRADE_ORDER)), Frame.AFTER),
    )
    return (
        trades_with_next.withColumn(
            "reversal",
            when(lower_buys, col("next_sale")).otherwise(col("next_purchase")),
        )
        .select(
            *FILL_KEY,
            "market_id",
            when(lower_buys, lower_wallet).otherwise(higher_wallet).alias("buyer"),
            when(lower_buys, higher_wallet).otherwise(lower_wallet).alias("seller"),
            "token_amount",
            col("reversal.transaction_hash").alias("reversal_hash"),
            col("reversal.log_index").alias("reversal_log_index"),
            (col("reversal.ts") - col("ts")).alias("seconds_apart"),
        )
        .filter(col("seconds_apart") <= within_seconds)
    )
