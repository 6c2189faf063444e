"""DuckDB SQL equivalents of the queries in ``analytics.prices``."""

from oddsmill.plans.markets_sql import END_TS, SETTLEMENTS, UPDOWN_MARKETS
from oddsmill.plans.shared_sql import VALID_TRADES, TRADE_ORDER, UTC_DATE_EXPR, floor_to


def build_bars_sql(lengths: list[int]) -> str:
    return f"""
    SELECT market_id, bar_seconds, {floor_to("ts", "bar_seconds")} AS bar_start,
           first(yes_price ORDER BY {TRADE_ORDER}) AS open_price, max(yes_price) AS high_price,
           min(yes_price) AS low_price, last(yes_price ORDER BY {TRADE_ORDER}) AS close_price,
           sum(yes_price * token_amount) / sum(token_amount) AS vwap, sum(token_amount) AS token_volume,
           sum(usd_amount) AS usd_volume, count(*) AS n_trades
    FROM (SELECT *, unnest({lengths}) AS bar_seconds FROM ({VALID_TRADES})) GROUP BY 1, 2, 3
    """


BARS = build_bars_sql([60, 3600, 86400])
HOURLY_BARS = build_bars_sql([3600])

HOURLY_GRID = f"""
WITH bars AS ({HOURLY_BARS}),
hours AS (
    SELECT market_id, unnest(generate_series(min(bar_start), max(bar_start), 3600)) AS hour_start FROM bars GROUP BY 1
)
SELECT hours.market_id, hour_start, close_price, IF(bar_start = hour_start, n_trades, 0) AS n_trades,
       (hour_start - bar_start) // 3600 AS idle_hours
FROM hours ASOF JOIN bars ON hours.market_id = bars.market_id AND hour_start >= bar_start
"""

TRAILING_VWAP = f"""
SELECT transaction_hash, log_index, market_id, ts, yes_price, count(*) OVER past AS n_trades,
       sum(token_amount) OVER past AS token_volume, sum(yes_price * token_amount) OVER past / token_volume AS vwap
FROM ({VALID_TRADES}) WINDOW past AS (PARTITION BY market_id ORDER BY ts RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW)
"""

DAILY_VOLATILITY = f"""
SELECT market_id, trade_date, count(*) AS n_trades, sqrt(coalesce(sum(change * change), 0)) AS volatility,
       round(coalesce(max(abs(change)), 0), 6) AS max_jump, round(max(fall), 6) AS max_drawdown
FROM (
    SELECT market_id, {UTC_DATE_EXPR} AS trade_date, yes_price - lag(yes_price) OVER today AS change,
           max(yes_price) OVER today - yes_price AS fall
    FROM ({VALID_TRADES}) WINDOW today AS (PARTITION BY market_id, {UTC_DATE_EXPR} ORDER BY {TRADE_ORDER})
) GROUP BY 1, 2
"""

SLIPPAGE = f"""
WITH orders AS (
    SELECT *, taker_direction = 'SELL' AS sells,
           dense_rank() OVER (ORDER BY transaction_hash, market_id, asset_id, concat(lower(taker)), sells) AS order_no
    FROM ({VALID_TRADES})
), compared AS (
    SELECT *, abs(price - IF(sells, max(price) OVER same_order, min(price) OVER same_order)) AS excess
    FROM orders WINDOW same_order AS (PARTITION BY order_no)
)
SELECT market_id, count(DISTINCT order_no) AS n_orders, count(DISTINCT order_no) FILTER (excess > 0) AS n_sweeps,
       sum(token_amount) AS token_volume, sum(excess * token_amount) AS slippage_usd,
       slippage_usd / token_volume AS slippage_per_token
FROM compared GROUP BY 1
"""

OUTCOMES_WITH_END_TS = f"""
SELECT id AS market_id, winner = 'token1' AS yes_won, {END_TS} AS end_ts
FROM ({SETTLEMENTS}) JOIN markets USING (id) WHERE status = 'settled' AND end_ts IS NOT NULL
"""

CALIBRATION = f"""
SELECT horizon_seconds, least(floor(10 * forecast), 9)::INTEGER AS price_band, count(*) AS n_markets,
       avg(forecast) AS mean_price, avg(outcome) AS win_rate, avg((forecast - outcome) ** 2) AS brier
FROM (
    SELECT market_id, horizon_seconds, yes_won::INTEGER AS outcome,
           greatest(0, least(1, last(yes_price ORDER BY {TRADE_ORDER}))) AS forecast
    FROM ({VALID_TRADES})
    JOIN (SELECT *, unnest([60, 3600, 86400]) AS horizon_seconds FROM ({OUTCOMES_WITH_END_TS})) USING (market_id)
    WHERE ts <= end_ts - horizon_seconds GROUP BY 1, 2, 3
) GROUP BY 1, 2
"""

EVENT_PRICE_SUMS = f"""
WITH rivals AS (
    SELECT id AS market_id, event_id, count(*) OVER (PARTITION BY event_id) AS n_markets
    FROM markets WHERE neg_risk AND event_id <> ''
), bars AS (
    FROM ({HOURLY_BARS}) JOIN rivals USING (market_id)
), prices AS (
    SELECT event_id, hour_start, n_markets, market_id, arg_max(close_price, bar_start) AS price
    FROM (SELECT DISTINCT event_id, bar_start AS hour_start FROM bars) JOIN bars USING (event_id)
    WHERE bar_start <= hour_start GROUP BY 1, 2, 3, 4
)
SELECT event_id, hour_start, n_markets, count(*) AS n_priced, round(sum(price), 6) AS price_sum
FROM prices GROUP BY 1, 2, 3
"""

COIN_COMOVEMENT = f"""
WITH coin_markets AS (
    SELECT id, asset, period, end_date, winner FROM ({UPDOWN_MARKETS}) JOIN ({SETTLEMENTS}) USING (id)
    WHERE asset <> 'OTHER' AND period <> 'other' AND end_date <> ''
), pairs AS (
    SELECT period, a.asset AS asset_a, b.asset AS asset_b, a.id AS id_a, b.id AS id_b, a.winner = b.winner AS alike
    FROM coin_markets a JOIN coin_markets b USING (period, end_date) WHERE a.asset < b.asset
), moves AS (
    SELECT market_id, bar_start,
           round(close_price - lag(close_price) OVER (PARTITION BY market_id ORDER BY bar_start), 6) AS step
    FROM ({build_bars_sql([60])}) QUALIFY step IS NOT NULL
), observed AS (
    SELECT period, asset_a, asset_b, count(*) AS n,
           IF(min(a.step) < max(a.step) AND min(b.step) < max(b.step), round(corr(a.step, b.step), 6), NULL) AS r
    FROM pairs JOIN moves a ON a.market_id = id_a JOIN moves b ON b.market_id = id_b AND a.bar_start = b.bar_start
    GROUP BY 1, 2, 3
)
SELECT period, asset_a, asset_b, count(*) AS n_pairs, count(alike) AS n_settled, count(*) FILTER (alike) AS n_alike,
       coalesce(max(n), 0) AS n_moves, max(r) AS correlation
FROM pairs LEFT JOIN observed USING (period, asset_a, asset_b) GROUP BY 1, 2, 3
"""
