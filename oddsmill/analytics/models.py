"""Market and trader models: outcome prediction, hourly forecasting, wallet segmentation and anomaly scoring.

A market's price is already a good forecast, so the two predictors only learn a correction to a baseline.
Both are evaluated on the most recent data, which is held out from training. Corrupt trades have prices far outside
[0, 1] that would dominate a least-squares fit, so features use prices clipped to that range.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    count_if,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    log1p,
    max_by,
    pmod,
    row_number,
    signum,
    sin,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from oddsmill.analytics.prices import BAR_INPUT_COLUMNS, build_price_bars
from oddsmill.analytics.wallets import POSITION_INPUT_COLUMNS, round_trip_trades
from oddsmill.functions.columns import DAY, HOUR, iso_seconds
from oddsmill.operators.skew import (
    Running,
    lookup_join,
    materialize_lookup,
    with_running_aggregates,
)
from oddsmill.operators.trades import explode_trade_legs, get_valid_trades
from oddsmill.plans.markets import with_settlement
from oddsmill.schemas import FILL_KEY, MARKETS, TRADE_ORDER, TRADES
from oddsmill.sources.snapshots import get_table_paths
from oddsmill.sources.staging import prepare_checkpoint_dir

log = logging.getLogger(__name__)

# The ridge penalty is this value divided by the number of examples, so small training sets stay near the baseline.
PENALTY_EXAMPLES = 100

# Additive smoothing: ratios assume this many extra normal legs per wallet, so low-activity wallets can't rank highest.
TYPICAL_LEG_COUNT = 5
# Z-score range over which the foresight signal rises from 0 (consistent with chance) to 1 (not explained by chance).
FORESIGHT_SIGNAL_RANGE = (2.0, 5.0)


def fit_ridge(
    train_df: DataFrame, n_examples: int, features: Sequence[str], target: Column
) -> Column:
    """Fit a ridge regression in one distributed pass, and return its prediction as a column expression."""
    if not n_examples:
        log.warning("there is nothing to train on, so the forecast is the baseline")
        return lit(0.0)
    vectors = train_df.select(
        array_to_vector(array(*features)).alias("features"), target.alias("label")
    )
    model = LinearRegression(
        solver="normal", regParam=PENALTY_EXAMPLES / n_examples
    ).fit(vectors)
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def predict_market_outcome(
    spark: SparkSession, data_dir: str, test_one_in: int = 5
) -> DataFrame:
    """Predict the probability that YES wins from the first half of each market's lifetime.

    Returns predictions for the test set, which consists of the settled markets with the latest end dates.
    """
    trades = get_valid_trades(
        spark.read.schema(TRADES).parquet(*get_table_paths(spark, data_dir, "trades"))
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )
    ts = col("ts")
    first_ts = col("first_ts")
    end_ts = col("end_ts")
    tokens = col("token_cents")
    zero, one = lit(0.0), lit(1.0)

    outcomes = with_settlement(markets).select(
        col("id").alias("market_id"),
        (col("winner") == "token1").alias("yes_won"),
        iso_seconds(col("end_date")).alias("end_ts"),
    )
    market_lifetimes = (
        trades.groupBy("market_id")
        .agg(F.min(ts).alias("first_ts"))
        .join(outcomes.dropna(), "market_id")
        .filter(end_ts > first_ts)
    )

    # Build one example per market, using trades up to the midpoint between its first trade and its end time.
    flow = (
        when(col("taker_sells") == col("is_no"), tokens)
        .otherwise(-tokens)
        .alias("flow")
    )
    deduped_trades = trades.select(
        "market_id", *TRADE_ORDER, "yes_price", "yes_micros", tokens, flow
    ).distinct()
    clipped_price = least(greatest("yes_price", zero), one)
    recency_weight = ((ts - first_ts + 1) / (end_ts - first_ts)) ** 4
    baseline = least(greatest("base_price", zero), one)
    examples = (
        lookup_join(
            deduped_trades, materialize_lookup(market_lifetimes), ["market_id"], "inner"
        )
        .filter(2 * ts <= first_ts + end_ts)
        .groupBy("market_id", "yes_won", "end_ts")
        .agg(
            (F.sum(col("yes_micros") * tokens) / F.sum(tokens) / 1e6).alias(
                "base_price"
            ),
            max_by(clipped_price, struct(*TRADE_ORDER)).alias("last_price"),
            (F.sum(clipped_price * recency_weight) / F.sum(recency_weight)).alias(
                "recent_price"
            ),
            (F.sum("flow") / F.sum(tokens)).alias("flow"),
        )
        .withColumns(
            {
                "last_move": col("last_price") - baseline,
                "recent_move": col("recent_price") - baseline,
                "lean": baseline - 0.5,
            }
        )
    )

    ranked = with_running_aggregates(
        examples, [], ["end_ts", "market_id"], place=Running(F.sum, lit(1))
    )
    n_train = ranked.count() * (test_one_in - 1) // test_one_in
    train_df = ranked.filter(col("place") <= n_train)
    test_df = ranked.filter(col("place") > n_train)
    outcome = col("yes_won").cast("double")
    correction = fit_ridge(
        train_df,
        n_train,
        ["last_move", "recent_move", "lean", "flow"],
        outcome - baseline,
    )

    error_metrics = Observation()
    predictions = (
        test_df.withColumn(
            "probability", least(greatest(baseline + correction, zero), one)
        )
        .select("market_id", "yes_won", "base_price", "probability")
        .observe(
            error_metrics,
            avg((col("probability") - outcome) ** 2).alias("model"),
            avg((col("base_price") - outcome) ** 2).alias("base_price"),
        )
        .checkpoint()
    )
    log.info(
        "mean squared test error: %(model)s for the model, %(base_price)s for the base price",
        error_metrics.get,
    )
    return predictions


def forecast_hourly_bars(
    spark: SparkSession, data_dir: str, test_seconds: int = 7 * DAY
) -> DataFrame:
    """Forecast the close and log volume of each hourly bar in the test window from its market's earlier bars."""
    trades = get_valid_trades(
        spark.read.schema(TRADES).parquet(*get_table_paths(spark, data_dir, "trades"))
    )
    prepare_checkpoint_dir(spark)

    # Features use only a bar's start time and the preceding bars of the same market.
    window = Window.partitionBy("market_id").orderBy("bar_start")
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = window.rowsBetween(-4, -1)
    clipped_close, vwap = (
        least(greatest(name, lit(0.0)), lit(1.0)) for name in ("close_price", "vwap")
    )
    last_clipped_close = lag(clipped_close).over(window)
    time_of_day = 2 * math.pi * pmod("bar_start", DAY) / DAY
    close_features = {
        "vwap_gap": lag(vwap - clipped_close).over(window),
        "recent_gap": avg(clipped_close).over(recent_window) - last_clipped_close,
        "lean": last_clipped_close - 0.5,
    }
    volume_features = {
        "last_volume": lag("log_volume").over(window),
        "usual_volume": avg("log_volume").over(history_window),
        "recent_volume": avg("log_volume").over(recent_window),
        "usual_count": avg(F.log("n_trades")).over(history_window),
        "age": F.log(row_number().over(window)),
        "pause": F.log((col("bar_start") - lag("bar_start").over(window)) / HOUR),
        "day_sin": sin(time_of_day),
        "day_cos": cos(time_of_day),
    }
    bar_columns = ["market_id", "bar_start", "close_price", "log_volume"]
    bar_stats = Observation()
    examples = (
        build_price_bars(trades.select(*BAR_INPUT_COLUMNS).distinct(), [HOUR])
        .withColumn("log_volume", log1p("token_volume"))
        .withColumns(
            {
                "last_close": lag("close_price").over(window),
                "move": clipped_close - last_clipped_close,
            }
        )
        .withColumns(close_features | volume_features)
        .select(*bar_columns, "last_close", "move", *close_features, *volume_features)
        .observe(bar_stats, F.max("bar_start").alias("latest"))
        .checkpoint()
        .filter(col("last_close").isNotNull())
    )

    is_test = col("bar_start") > (bar_stats.get["latest"] or 0) - test_seconds
    train_df = examples.filter(~is_test)
    n_train = train_df.count()
    close, volume, last_close, last_volume = map(
        col, ("close_price", "log_volume", "last_close", "last_volume")
    )
    close_change = fit_ridge(train_df, n_train, list(close_features), col("move"))
    volume_change = fit_ridge(
        train_df, n_train, list(volume_features), volume - last_volume
    )

    rmse = Observation()
    predictions = (
        examples.filter(is_test)
        .withColumn("predicted_close", last_close + close_change)
        .withColumn("predicted_log_volume", last_volume + volume_change)
        .observe(
            rmse,
            sqrt(avg((col("predicted_close") - close) ** 2)).alias("close"),
            sqrt(avg((last_close - close) ** 2)).alias("naive_close"),
            sqrt(avg((col("predicted_log_volume") - volume) ** 2)).alias("volume"),
            sqrt(avg((last_volume - volume) ** 2)).alias("naive_volume"),
        )
        .checkpoint()
    )
    log.info(
        "test RMSE: close %(close)s, naive %(naive_close)s; volume %(volume)s, naive %(naive_volume)s",
        rmse.get,
    )
    return predictions.select(*bar_columns, "predicted_close", "predicted_log_volume")


def wallet_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster wallets with k-means on trade count, trade size and maker share. Segment IDs increase with activity."""
    trades = get_valid_trades(
        spark.read.schema(TRADES).parquet(*get_table_paths(spark, data_dir, "trades"))
    )
    prepare_checkpoint_dir(spark)

    features = ["log_legs", "log_size", "maker_share"]
    stddevs = Observation()
    wallets = (
        explode_trade_legs(
            trades.select(*FILL_KEY, "maker", "taker", "token_cents").distinct()
        )
        .groupBy("wallet")
        .agg(
            F.log(count("*")).alias("log_legs"),
            log1p(avg("token_cents") / 100).alias("log_size"),
            (count_if(col("role") == "maker") / count("*")).alias("maker_share"),
        )
        .observe(
            stddevs,
            *(
                when(F.min(name) < F.max(name), stddev_pop(name)).alias(name)
                for name in features
            )
        )
        .checkpoint()
    )

    scaled_features = [
        col(name) / stddevs.get[name] for name in features if stddevs.get[name]
    ]
    if scaled_features:
        vectors = wallets.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01).fit(vectors)
        centroids = [tuple(centroid) for centroid in model.clusterCenters()]
        segment = get(
            lit([sorted(centroids).index(centroid) for centroid in centroids]),
            "prediction",
        )
        segmented = model.transform(vectors).select(
            "wallet", *features, segment.alias("segment")
        )
    else:
        segmented = wallets.withColumn("segment", lit(0))

    summary = segmented.groupBy("segment").agg(
        count("*").alias("wallets"), *(avg(name) for name in features)
    )
    for row in sorted(summary.collect()):
        log.info("%s", row.asDict())
    return segmented


def score_suspicious_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every wallet for anomalous trading to prioritise manual review. A high score is not proof of misconduct.

    The score combines three signals in [0, 1], any of which can raise it. ``main_signal`` names the strongest:

    * ``wash_trading``: the share of the wallet's legs that are self-trades or reversed by the same pair within an hour.
    * ``closed_circle``: how concentrated the wallet's trading is among a few counterparties.
    * ``foresight``: how far its bets on settled markets outperform their entry prices (``foresight_z``).
    """
    trades = get_valid_trades(
        spark.read.schema(TRADES).parquet(*get_table_paths(spark, data_dir, "trades"))
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )
    all_legs = explode_trade_legs(
        trades.select(*POSITION_INPUT_COLUMNS, "yes_price").distinct()
    )

    counterparty = when(col("role") == "maker", col("taker")).otherwise(col("maker"))
    leg_count = col("n")
    is_other_wallet = col("counterparty") != col("wallet")
    wallet_stats = (
        all_legs.groupBy("wallet", counterparty.alias("counterparty"))
        .agg(count("*").alias("n"), F.sum("usd_cents").alias("usd_cents"))
        .groupBy("wallet")
        .agg(
            F.sum(leg_count).alias("n_legs"),
            (F.sum("usd_cents") / 100).alias("usd_volume"),
            count_if(is_other_wallet).alias("n_counterparties"),
            F.sum(when(~is_other_wallet, leg_count)).alias("n_self_legs"),
            F.sum(when(is_other_wallet, leg_count * (leg_count - 1.0))).alias(
                "same_party_pairs"
            ),
        )
    )
    round_trip_counts = (
        round_trip_trades(spark, data_dir)
        .select(explode(array("buyer", "seller")).alias("wallet"))
        .groupBy("wallet")
        .agg(count("*").alias("n_reversed"))
    )

    # Count one bet per wallet and market, on the side of its net exposure, because repeated trades on one outcome are
    # not independent evidence. Wins in excess of those implied by the entry prices are expressed as a z-score.
    tokens = col("token_cents")
    implied_prob = col("implied")
    mean_price = F.sum(col("yes_price") * tokens) / F.sum(tokens)
    bets = (
        all_legs.groupBy("wallet", "market_id")
        .agg(
            signum(
                F.sum(when(col("sells") == col("is_no"), tokens).otherwise(-tokens))
            ).alias("side"),
            least(greatest(mean_price, lit(0.05)), lit(0.95)).alias("implied"),
        )
        .filter(col("side") != 0)
    )
    outcomes = (
        with_settlement(markets).select(col("id").alias("market_id"), "winner").dropna()
    )
    excess_wins = F.sum(
        col("side") * ((col("winner") == "token1").cast("double") - implied_prob)
    )
    foresight_stats = (
        lookup_join(bets, materialize_lookup(outcomes), ["market_id"], "inner")
        .groupBy("wallet")
        .agg(
            count("*").alias("n_settled_bets"),
            (excess_wins / sqrt(F.sum(implied_prob * (1 - implied_prob)))).alias(
                "foresight_z"
            ),
        )
    )

    min_z, max_z = FORESIGHT_SIGNAL_RANGE
    scaled_z = (col("foresight_z") - min_z) / (max_z - min_z)
    smoothed_legs = col("n_legs") + TYPICAL_LEG_COUNT
    wash = col("wash_trading")
    concentration = col("closed_circle")
    foresight = col("foresight")
    max_signal = greatest(wash, concentration, foresight)
    return (
        wallet_stats.join(round_trip_counts, "wallet", "left")
        .join(foresight_stats, "wallet", "left")
        .fillna(0)
        .withColumns(
            {
                "wash_trading": least(
                    "n_legs", col("n_self_legs") + 2 * col("n_reversed")
                )
                / smoothed_legs,
                "closed_circle": col("same_party_pairs") / smoothed_legs**2,
                "foresight": least(greatest(scaled_z, lit(0.0)), lit(1.0)),
            }
        )
        .drop("same_party_pairs")
        .withColumn("score", 1 - (1 - wash) * (1 - concentration) * (1 - foresight))
        .withColumn(
            "main_signal",
            when(max_signal == 0, "none")
            .when(max_signal == wash, "wash_trading")
            .when(max_signal == concentration, "closed_circle")
            .otherwise("foresight"),
        )
    )
