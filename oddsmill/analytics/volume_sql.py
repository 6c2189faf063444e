"""DuckDB SQL equivalents of the queries in ``analytics.volume``."""

from oddsmill.plans.markets_sql import SETTLEMENTS, UPDOWN_MARKETS
from oddsmill.plans.shared_sql import (
    DISTINCT_FILLS,
    IS_EXCHANGE_FILL,
    IS_SUMMARY,
    VALID_TRADES,
    UTC_DATE_EXPR,
    amount_or_zero,
    floor_to,
)

TAKER_FLOW = f"""
SELECT *, yes_tokens / (yes_tokens + no_tokens) AS yes_share,
       round(sum(yes_tokens - no_tokens) OVER (PARTITION BY market_id ORDER BY bar_start), 2) AS running_net
FROM (
    SELECT market_id, {floor_to("ts", 300)} AS bar_start,
           coalesce(sum(token_amount) FILTER (NOT is_against), 0) AS yes_tokens,
           coalesce(sum(token_amount) FILTER (is_against), 0) AS no_tokens
    FROM (SELECT *, (taker_direction = 'SELL') <> (nonusdc_side = 'token2') AS is_against FROM ({VALID_TRADES}))
    GROUP BY 1, 2
)
"""

VOLUME_BY_GRAIN = f"""
SELECT CASE WHEN event_id IS NULL THEN 'all' WHEN market_id IS NULL THEN 'event' ELSE 'market' END AS grain,
       concat(event_id) AS event_id, concat(market_id) AS market_id, count(*) AS n_trades,
       sum(usd_amount) AS usd_volume,
       len(list_distinct([lower(party) FOR party IN list(maker) || list(taker) IF party <> ''])) AS n_wallets,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({VALID_TRADES}) GROUP BY ROLLUP (event_id, market_id) HAVING count(*) > 0
"""

UPDOWN_ACTIVITY = f"""
SELECT asset, period, count(DISTINCT id) AS n_markets, count(DISTINCT id) FILTER (status = 'settled') AS n_settled,
       count(DISTINCT id) FILTER (winner = 'token1') AS n_up, count(DISTINCT market_id) AS n_traded,
       count(market_id) AS n_trades, coalesce(sum(usd_amount), 0) AS usd_volume
FROM ({UPDOWN_MARKETS}) JOIN ({SETTLEMENTS}) USING (id) LEFT JOIN ({VALID_TRADES}) ON market_id = id
GROUP BY 1, 2
"""

VOLUME_BY_MATCH_TYPE = f"""
SELECT leg.market_id, {UTC_DATE_EXPR} AS trade_date, CASE
    WHEN leg.asset_id = summary.asset_id THEN IF(leg.maker_direction <> summary.maker_direction, 'transfer', 'unknown')
    WHEN leg.market_id = summary.market_id AND leg.maker_direction = summary.maker_direction
        THEN CASE leg.maker_direction WHEN 'BUY' THEN 'mint' WHEN 'SELL' THEN 'merge' ELSE 'unknown' END
    ELSE 'unknown' END AS kind, count(*) AS n_trades, sum(leg.token_amount) AS token_volume
FROM ({VALID_TRADES}) AS leg ASOF LEFT JOIN (SELECT * EXCLUDE (ts) FROM trades WHERE {IS_SUMMARY}) AS summary
    ON leg.transaction_hash = summary.transaction_hash AND leg.log_index < summary.log_index
GROUP BY 1, 2, 3
"""

ORDER_TOTALS = f"""
SELECT order_hash, count(*) AS n_fills, count(DISTINCT transaction_hash) AS n_transactions,
       count(DISTINCT lower(taker)) FILTER (taker <> '') AS n_takers,
       sum({amount_or_zero("maker_amount_filled")}) AS maker_total,
       sum({amount_or_zero("taker_amount_filled")}) AS taker_total,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM ({DISTINCT_FILLS}) WHERE order_hash <> '' GROUP BY 1
"""

FEE_TOTALS = f"""
SELECT {UTC_DATE_EXPR} AS fill_date, contract, count(*) AS n_fills, sum({amount_or_zero("maker_fee")}) AS maker_fees,
       sum({amount_or_zero("taker_fee")}) AS taker_fees, sum({amount_or_zero("protocol_fee")}) AS protocol_fees,
       count(*) FILTER (
           NOT regexp_full_match(concat(maker_fee, ' ', taker_fee, ' ', protocol_fee, ' '), '([0-9]{{1,18}} ){{3}}')
       ) AS n_unreadable
FROM ({DISTINCT_FILLS}) WHERE {IS_EXCHANGE_FILL} GROUP BY 1, 2
"""
