"""Compare sketch estimates with exact results, and models with their baselines on held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from oddsmill.analytics import models, volume
from oddsmill.analytics.prices_sql import OUTCOMES_WITH_END_TS, HOURLY_BARS
from oddsmill.plans.shared_sql import TRADE_LEGS, VALID_TRADES, UTC_DATE_EXPR
from tests.comparing import assert_matches_sql, run_sql
from tests.tables import market, trade, values, write_tables

FIRST_HALF_TRADES = f"""
SELECT *, (min(ts) OVER (PARTITION BY market_id) + end_ts) / 2 AS cutoff
FROM ({VALID_TRADES}) JOIN ({OUTCOMES_WITH_END_TS}) USING (market_id) QUALIFY ts <= cutoff AND cutoff < end_ts
"""
TEST_MARKETS = f"""
SELECT market_id, yes_won, sum(yes_price * token_amount) / sum(token_amount) AS base_price
FROM ({FIRST_HALF_TRADES}) GROUP BY market_id, yes_won, end_ts
QUALIFY row_number() OVER (ORDER BY end_ts DESC, market_id DESC) <= ceil(count(*) OVER () / 5)
"""
TEST_BARS = f"""
SELECT market_id, bar_start, close_price, ln(1 + token_volume) AS log_volume FROM ({HOURLY_BARS})
QUALIFY max(bar_start) OVER () - bar_start < 604800 AND bar_start > min(bar_start) OVER (PARTITION BY market_id)
"""
PREVIOUS_BARS = f"""
SELECT market_id, bar_start, lag(close_price) OVER w AS last_close, ln(1 + lag(token_volume) OVER w) AS last_volume
FROM ({HOURLY_BARS}) WINDOW w AS (PARTITION BY market_id ORDER BY bar_start)
"""
WALLET_FEATURES = f"""
SELECT wallet, ln(count(*)) AS log_legs, ln(1 + avg(token_amount)) AS log_size,
       avg((role = 'maker')::INTEGER) AS maker_share
FROM ({TRADE_LEGS}) GROUP BY 1
"""


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request, samples):
    return (
        samples / "sf0.1"
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_approx_active_wallets_are_within_five_percent(spark, data_dir):
    daily_counts = run_sql(
        f"SELECT {UTC_DATE_EXPR} AS day, count(*) AS n FROM ({VALID_TRADES}) GROUP BY 1",
        data_dir,
    ).to_pylist()
    daily_wallets = run_sql(
        f"SELECT DISTINCT {UTC_DATE_EXPR} AS day, wallet FROM ({TRADE_LEGS})", data_dir
    ).to_pylist()
    rows = volume.approx_active_wallets(spark, str(data_dir)).collect()
    assert {row.trade_date: row.n_trades for row in rows} == {
        day["day"]: day["n"] for day in daily_counts
    }
    for row in rows:
        for estimate, n_days in ((row.day_wallets, 1), (row.week_wallets, 7)):
            exact = len(
                {
                    leg["wallet"]
                    for leg in daily_wallets
                    if 0 <= (row.trade_date - leg["day"]).days < n_days
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    exact = run_sql(
        f"SELECT market_id, list(usd_amount) AS sizes FROM ({VALID_TRADES}) GROUP BY 1",
        data_dir,
    )
    estimates = {
        row.market_id: row
        for row in volume.approx_trade_size_quantiles(spark, str(data_dir)).collect()
    }
    assert len(estimates) == exact.num_rows
    for entry in exact.to_pylist():
        sizes, row = np.array(entry["sizes"]), estimates[entry["market_id"]]
        assert (row.n_trades, row.max_usd) == (len(sizes), sizes.max())
        for quantile, estimate in (
            (0.5, row.p50_usd),
            (0.9, row.p90_usd),
            (0.99, row.p99_usd),
        ):
            assert estimate in sizes
            assert (
                (sizes < estimate).mean() - 0.005
                <= quantile
                <= (sizes <= estimate).mean() + 0.005
            )


def test_approx_heavy_makers_match_exact_counts(spark, data_dir):
    expected_sql = """
    SELECT lower(maker) AS wallet, count(*) AS n_fills, (sum(count(*)) OVER ())::BIGINT AS total_fills
    FROM order_fills WHERE maker <> '' GROUP BY 1 QUALIFY 200 * n_fills >= total_fills
    """
    assert_matches_sql(
        volume.approx_heavy_makers(spark, str(data_dir)), expected_sql, data_dir
    )


def test_outcome_brier_score_is_no_worse_than_price_baseline(spark, data_dir):
    predictions_df = models.predict_market_outcome(spark, str(data_dir))
    n_rows = assert_matches_sql(
        predictions_df.drop("probability"), TEST_MARKETS, data_dir
    )
    pdf = predictions_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    if n_rows >= 100:
        assert ((pdf.probability - pdf.yes_won) ** 2).mean() <= (
            (pdf.base_price - pdf.yes_won) ** 2
        ).mean() + 0.01


def test_outcome_predictions_have_no_leakage_from_test_labels_or_post_cutoff_trades(
    spark, samples, tmp_path
):
    sample_dir = str(samples / "sf0.1")
    trades_df = spark.read.parquet(f"{sample_dir}/trades.parquet")
    markets_df = spark.read.parquet(f"{sample_dir}/markets.parquet")
    expected = dict(
        values(
            models.predict_market_outcome(spark, sample_dir), "market_id", "probability"
        )
    )
    cutoffs = run_sql(
        f"SELECT DISTINCT market_id, cutoff FROM ({FIRST_HALF_TRADES})",
        samples / "sf0.1",
    )
    trades_df = trades_df.join(spark.createDataFrame(cutoffs), "market_id", "left")
    price = when(col("ts") > col("cutoff"), 0.5).otherwise(col("price"))
    trades_df.withColumn("price", price).write.parquet(f"{tmp_path}/trades.parquet")
    outcome = when(col("id").isin(list(expected)), "['1', '0']").otherwise(
        col("outcome_prices")
    )
    markets_df.withColumn("outcome_prices", outcome).write.parquet(
        f"{tmp_path}/markets.parquet"
    )
    actual_df = models.predict_market_outcome(spark, str(tmp_path))
    assert dict(values(actual_df, "market_id", "probability")) == pytest.approx(
        expected
    )


def test_bar_forecasts_meet_error_bounds_relative_to_naive_baseline(spark, data_dir):
    forecasts_df = models.forecast_hourly_bars(spark, str(data_dir))
    n_rows = assert_matches_sql(
        forecasts_df.drop("predicted_close", "predicted_log_volume"),
        TEST_BARS,
        data_dir,
    )
    pdf = forecasts_df.toPandas()
    assert all(map(math.isfinite, pdf.predicted_close + pdf.predicted_log_volume))
    if n_rows >= 500:
        pdf = pdf.merge(run_sql(PREVIOUS_BARS, data_dir).to_pandas())
        l2_norm = np.linalg.norm
        assert l2_norm(pdf.predicted_log_volume - pdf.log_volume) <= 0.95 * l2_norm(
            pdf.last_volume - pdf.log_volume
        )
        assert l2_norm(pdf.predicted_close - pdf.close_price) <= 1.05 * l2_norm(
            pdf.last_close - pdf.close_price
        )


def test_wallet_segments_are_compact_and_non_empty(spark, data_dir):
    segments_df = models.wallet_segments(spark, str(data_dir))
    if assert_matches_sql(segments_df.drop("segment"), WALLET_FEATURES, data_dir):
        pdf = segments_df.toPandas()
        points, segments = (
            pdf[["log_legs", "log_size", "maker_share"]].to_numpy(),
            pdf.segment.to_numpy(),
        )
        points = points / points.std(axis=0)
        assert set(segments) == set(range(5))
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


def test_wallets_with_identical_features_form_one_segment(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, trades=[trade(1), trade(2, maker="b", taker="a")]
    )
    assert values(models.wallet_segments(spark, input_dir), "segment") == [0, 0]


def test_injected_anomalies_have_highest_suspicion_scores(spark, tmp_path):
    # All wallets and their trading activity are synthetic.
    rng = random.Random(5)
    markets = [
        market(n, closed=True, outcome_prices=str(["1", "0"] if n % 2 else ["0", "1"]))
        for n in range(30)
    ]
    normal_wallets = [f"w{n}" for n in range(60)]
    trade_specs = [
        dict(
            zip(("maker", "taker"), rng.sample(normal_wallets, 2)),
            market_id=str(rng.randrange(30)),
            token_amount=1.0 + n,
        )
        for n in range(1500)
    ]
    trade_specs += [{"maker": "mirror", "taker": "MIRROR"}] * 20
    trade_specs += [
        {"maker": "left", "taker": "right", "token_amount": 1.0 + n} for n in range(40)
    ]
    trade_specs += [
        {
            "maker": "seer",
            "taker": normal_wallets[n],
            "market_id": str(n),
            "maker_direction": "BUY" if n % 2 else "SELL",
        }
        for n in range(30)
    ]
    trade_specs += [
        {"maker": "newcomer", "taker": None},
        {"maker": "unpriced", "taker": "", "price": math.nan},
    ]
    trades = [trade(n, **{"price": 0.5} | spec) for n, spec in enumerate(trade_specs)]
    input_dir = write_tables(tmp_path, trades=trades, markets=markets)
    ranked = (
        models.score_suspicious_wallets(spark, input_dir)
        .orderBy(desc("score"))
        .collect()
    )
    assert {row.wallet: row.main_signal for row in ranked[:4]} == {
        "mirror": "wash_trading",
        "left": "closed_circle",
        "right": "closed_circle",
        "seer": "foresight",
    }
    assert len(ranked) == 65
    assert ranked[3].score > 0.7 and 0 <= ranked[-1].score <= ranked[4].score < 0.5
