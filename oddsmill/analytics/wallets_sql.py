"""DuckDB SQL equivalents of the queries in ``analytics.wallets``."""

from oddsmill.plans.markets_sql import END_TS, SETTLEMENTS
from oddsmill.plans.shared_sql import (
    TRADE_LEGS,
    VALID_TRADES,
    TRADE_ORDER,
    UTC_DATE_EXPR,
)

_SIGNED_LEGS = f"""
SELECT *, IF(sells, -token_amount, token_amount) AS tokens, IF(nonusdc_side = 'token2', -tokens, tokens) AS yes_change,
       IF(sells, usd_amount, -usd_amount) AS dollars
FROM ({TRADE_LEGS})
"""

POSITIONS = f"""
SELECT wallet, market_id, count(*) AS n_legs,
       round(coalesce(sum(tokens) FILTER (nonusdc_side <> 'token2'), 0), 2) AS net_token1,
       round(coalesce(sum(tokens) FILTER (nonusdc_side = 'token2'), 0), 2) AS net_token2,
       round(sum(yes_change), 2) AS yes_exposure, round(sum(dollars), 2) AS cash
FROM ({_SIGNED_LEGS}) GROUP BY 1, 2
"""

RUNNING_POSITIONS = f"""
SELECT transaction_hash, log_index, role, wallet, market_id, ts, yes_change,
       round(sum(yes_change) OVER so_far, 2) AS yes_exposure, round(sum(dollars) OVER so_far, 2) AS cash
FROM ({_SIGNED_LEGS}) WINDOW so_far AS (PARTITION BY wallet, market_id ORDER BY {TRADE_ORDER}, role)
"""

MARKED_POSITIONS = f"""
SELECT wallet, market_id, net_token1, net_token2, cash, winner IS NOT NULL AS settled,
       CASE winner WHEN 'token1' THEN 1 WHEN 'token2' THEN 0 ELSE last_price END AS mark,
       round(cash + net_token1 * mark + net_token2 * (1 - mark), 8) AS pnl
FROM ({POSITIONS})
JOIN (SELECT market_id, last(yes_price ORDER BY {TRADE_ORDER}) AS last_price FROM ({VALID_TRADES}) GROUP BY 1)
    USING (market_id)
LEFT JOIN ({SETTLEMENTS}) ON id = market_id
"""

EQUITY_CURVES = f"""
WITH closes AS (
    SELECT market_id, {UTC_DATE_EXPR} AS bar_date, last(yes_price ORDER BY {TRADE_ORDER}) AS close_price
    FROM ({VALID_TRADES}) GROUP BY 1, 2
), outcomes AS (
    SELECT id AS market_id, {UTC_DATE_EXPR} AS last_date, (winner = 'token1')::INTEGER AS outcome
    FROM (SELECT id, {END_TS} AS ts FROM markets) JOIN ({SETTLEMENTS}) USING (id) WHERE winner IS NOT NULL
), positions AS (
    SELECT wallet, market_id, value_date, round(sum(dollars), 2) AS cash,
           round(coalesce(sum(tokens) FILTER (nonusdc_side <> 'token2'), 0), 2) AS net_token1,
           round(coalesce(sum(tokens) FILTER (nonusdc_side = 'token2'), 0), 2) AS net_token2
    FROM ({_SIGNED_LEGS}) JOIN (SELECT DISTINCT bar_date AS value_date FROM closes) ON {UTC_DATE_EXPR} <= value_date
    GROUP BY 1, 2, 3
), marked AS (
    SELECT positions.*, IF(last_date <= value_date, outcome, close_price) AS mark
    FROM positions ASOF JOIN closes ON closes.market_id = positions.market_id AND value_date >= bar_date
    LEFT JOIN outcomes ON outcomes.market_id = positions.market_id
), curves AS (
    SELECT wallet, value_date, round(sum(cash + net_token1 * mark + net_token2 * (1 - mark)), 8) AS pnl
    FROM marked GROUP BY 1, 2
)
SELECT *, round(greatest(0, max(pnl) OVER (PARTITION BY wallet ORDER BY value_date)) - pnl, 8) AS drawdown FROM curves
"""

TOP_EARNERS = f"""
SELECT (row_number() OVER (ORDER BY total_pnl DESC, wallet))::INTEGER AS place, *
FROM (
    SELECT wallet, round(sum(pnl), 2) AS total_pnl, count(*) AS n_markets, count(*) FILTER (pnl > 0) AS n_won,
           first(market_id ORDER BY pnl DESC, market_id) AS best_market_id
    FROM ({MARKED_POSITIONS}) WHERE settled GROUP BY 1
) QUALIFY place <= 100
"""

FIFO_PROFITS = f"""
WITH lots AS (
    SELECT wallet, asset_id, sells, price, token_amount,
           sum(token_amount) OVER (PARTITION BY wallet, asset_id, sells ORDER BY {TRADE_ORDER}, role) AS line_end,
           sum(IF(sells, 0, token_amount)) OVER (PARTITION BY wallet, asset_id) AS bought,
           sum(IF(sells, token_amount, 0)) OVER (PARTITION BY wallet, asset_id) AS sold
    FROM ({TRADE_LEGS})
), split AS (
    SELECT *, least(token_amount, greatest(0, line_end - least(bought, sold))) AS unmatched FROM lots
)
SELECT wallet, asset_id, round(min(least(bought, sold)), 2) AS matched_tokens,
       round(sum(IF(sells, price, -price) * (token_amount - unmatched)), 8) AS realized_pnl,
       round(min(bought - sold), 2) AS open_tokens, round(sum(price * unmatched), 8) AS open_value
FROM split GROUP BY 1, 2
"""

LARGEST_HOLDERS = f"""
SELECT asset_id, (row_number() OVER (PARTITION BY asset_id ORDER BY holding DESC, wallet))::INTEGER AS place,
       wallet, holding, holding / sum(holding) OVER (PARTITION BY asset_id) AS holding_share,
       count(*) OVER (PARTITION BY asset_id) AS n_holders
FROM (SELECT asset_id, wallet, round(sum(tokens), 2) AS holding FROM ({_SIGNED_LEGS}) GROUP BY 1, 2 HAVING holding > 0)
QUALIFY place <= 10
"""

PROFILES = f"""
SELECT wallet, count(*) AS n_legs, count(DISTINCT market_id) AS n_markets, count(DISTINCT {UTC_DATE_EXPR}) AS n_days,
       sum(usd_amount) AS usd_volume, median(usd_amount) AS median_usd, avg((role = 'maker')::INTEGER) AS maker_share,
       avg((NOT sells)::INTEGER) AS buy_share, min(ts) AS first_ts, max(ts) AS last_ts,
       1 + count(*) FILTER (pause > 1800) AS n_sessions
FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY wallet ORDER BY ts) AS pause FROM ({TRADE_LEGS})) GROUP BY 1
"""

RETENTION = f"""
WITH weeks AS (SELECT DISTINCT wallet, date_trunc('week', {UTC_DATE_EXPR})::DATE AS monday FROM ({TRADE_LEGS})),
cohorts AS (
    SELECT wallet, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weeks GROUP BY 1
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS n_wallets, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (wallet) GROUP BY cohort_week, weeks_since, cohort_size
"""

MARKOUTS = f"""
WITH fills AS (SELECT *, unnest([60, 3600]) AS horizon_seconds FROM ({_SIGNED_LEGS}) WHERE role = 'maker'),
closes AS (SELECT market_id, ts, last(yes_price ORDER BY {TRADE_ORDER}) AS later FROM ({VALID_TRADES}) GROUP BY 1, 2)
SELECT wallet, horizon_seconds, count(*) AS n_trades, sum(token_amount) AS token_volume,
       round(sum(yes_change * (later - yes_price)), 8) AS markout_usd
FROM fills ASOF JOIN closes ON fills.market_id = closes.market_id AND fills.ts + horizon_seconds >= closes.ts
GROUP BY 1, 2
"""

REVERSED_TRADES = f"""
WITH deals AS (
    SELECT *, lower(IF(maker_direction = 'SELL', taker, maker)) AS buyer,
           lower(IF(maker_direction = 'SELL', maker, taker)) AS seller,
           row_number() OVER (ORDER BY {TRADE_ORDER}) AS place
    FROM ({VALID_TRADES}) WHERE buyer <> '' AND seller <> '' AND buyer <> seller
)
SELECT a.transaction_hash, a.log_index, a.market_id, a.buyer, a.seller, a.token_amount,
       b.transaction_hash AS reversal_hash, b.log_index AS reversal_log_index, b.ts - a.ts AS seconds_apart
FROM deals AS a JOIN deals AS b
  ON a.asset_id = b.asset_id AND a.token_amount = b.token_amount AND a.buyer = b.seller AND a.seller = b.buyer
 AND b.place > a.place AND b.ts <= a.ts + 3600
QUALIFY row_number() OVER (PARTITION BY a.place ORDER BY b.place) = 1
"""

OPEN_INTEREST = f"""
WITH dated AS (SELECT asset_id, wallet, tokens, {UTC_DATE_EXPR} AS leg_date FROM ({_SIGNED_LEGS})),
holdings AS (
    SELECT asset_id, trade_date, wallet, round(sum(tokens), 2) AS holding
    FROM (SELECT DISTINCT asset_id, leg_date AS trade_date FROM dated) JOIN dated USING (asset_id)
    WHERE leg_date <= trade_date GROUP BY 1, 2, 3
)
SELECT asset_id, trade_date, round(sum(greatest(holding, 0)), 2) AS open_tokens,
       count(*) FILTER (holding > 0) AS n_holders
FROM holdings GROUP BY 1, 2
"""
