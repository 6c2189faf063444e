"""DuckDB SQL equivalents of the transformations in ``plans.processing``."""

from oddsmill.plans.markets_sql import (
    RECOVERED_MARKETS,
    token_owners_sql,
    updown_markets_sql,
)
from oddsmill.plans.merging_sql import DEDUPLICATED_FILLS, SNAPSHOT_FILLS
from oddsmill.plans.shared_sql import IS_EXCHANGE_FILL, UTC_DATE_EXPR


def token_map_sql(
    markets: str = "FROM markets", recovered: str = "FROM missing_markets"
) -> str:
    return f"""
    SELECT token, id AS market_id, side, concat(condition_id) AS condition_id, concat(question)[:100] AS question,
           concat(event_id) AS event_id, concat(event_slug) AS event_slug, concat(event_title)[:100] AS event_title
    FROM ({token_owners_sql(markets, recovered)})
    """


def _rounded_quotient(numerator: str, denominator: str, scale: int) -> str:
    exact_expr = f"((2 * {scale} * {numerator}::HUGEINT + {denominator}::HUGEINT) // (2 * {denominator}::HUGEINT))::DOUBLE"
    return f"coalesce(try({exact_expr}), round({scale} * {numerator}::DOUBLE / {denominator}::DOUBLE)) / {scale}"


def trades_sql(fills: str, tokens: str, keep_unmatched: str = "true") -> str:
    return f"""
    WITH sided AS (
        SELECT *, maker_asset_id <> '0' AS maker_sells, IF(maker_sells, maker_asset_id, taker_asset_id) AS asset_id,
               CASE WHEN maker_amount_filled IS NULL OR taker_amount_filled IS NULL THEN NULL
                    WHEN NOT regexp_full_match(maker_amount_filled || ' ' || taker_amount_filled, '[0-9]+ [0-9]+')
                        THEN ['0', '0']
                    WHEN maker_sells THEN [maker_amount_filled, taker_amount_filled]
                    ELSE [taker_amount_filled, maker_amount_filled] END AS amounts,
               amounts[1] AS tokens, amounts[2] AS cash
        FROM ({fills}) WHERE {IS_EXCHANGE_FILL} AND NOT (maker_asset_id = '0' AND taker_asset_id = '0')
    )
    SELECT transaction_hash, log_index, block_number, ts, datetime, contract, concat(event_id) AS event_id,
           concat(event_slug) AS event_slug, concat(event_title) AS event_title, concat(market_id) AS market_id,
           concat(condition_id) AS condition_id, concat(question) AS question, concat(side) AS nonusdc_side,
           maker, taker,
           IF(maker_sells, coalesce(side, 'token'), 'USDC') AS maker_asset,
           IF(maker_sells, 'USDC', coalesce(side, 'token')) AS taker_asset,
           IF(maker_sells, 'SELL', 'BUY') AS maker_direction, IF(maker_sells, 'BUY', 'SELL') AS taker_direction,
           IF(tokens::DOUBLE = 0, 0, {_rounded_quotient("cash", "tokens", 1000000)}) AS price,
           {_rounded_quotient("cash", "1000000", 100)} AS usd_amount,
           {_rounded_quotient("tokens", "1000000", 100)} AS token_amount, asset_id, order_hash
    FROM sided LEFT JOIN ({tokens}) ON token = asset_id
    WHERE token IS NOT NULL OR {keep_unmatched}
    """


def updown_trades_sql(fills: str, markets: str) -> str:
    is_filter_empty = f"NOT EXISTS ({updown_markets_sql(markets)})"
    where_clause = f"WHERE id IN (SELECT id FROM ({updown_markets_sql(markets)})) OR {is_filter_empty}"
    return trades_sql(
        fills,
        token_map_sql(
            f"FROM ({markets}) {where_clause}", f"FROM missing_markets {where_clause}"
        ),
        is_filter_empty,
    )


TOKEN_MAP = token_map_sql()
ALL_TRADES = trades_sql("FROM order_fills", TOKEN_MAP)
UPDOWN_TRADES = updown_trades_sql("FROM order_fills", "FROM markets")
TRADES_AFTER_RECOVERY = trades_sql(
    "FROM order_fills", token_map_sql(recovered=RECOVERED_MARKETS)
)
SNAPSHOT_TRADES = trades_sql(SNAPSHOT_FILLS, TOKEN_MAP)

TRADES_AFTER_TWO_RUNS = f"""
SELECT DISTINCT *, 0 AS run_no FROM trades
UNION ALL
SELECT * FROM (
    SELECT *, 1 FROM ({trades_sql(f"FROM ({DEDUPLICATED_FILLS}) WHERE origin = 'main'", TOKEN_MAP)})
    UNION ALL
    SELECT *, 2 FROM ({trades_sql(f"FROM ({DEDUPLICATED_FILLS}) WHERE origin <> 'main'", TOKEN_MAP)})
) ANTI JOIN trades USING (transaction_hash, log_index)
"""

MATCH_RATES = f"""
SELECT coalesce(trade_date::VARCHAR, 'all') AS period, count(*) AS n_trades,
       count(*) FILTER (market_id <> '') AS n_matched, 100 * n_matched / nullif(n_trades, 0) AS matched_pct,
       count(DISTINCT asset_id) FILTER (market_id = '' AND asset_id NOT IN ('', '0')) AS n_unknown_tokens
FROM (SELECT *, {UTC_DATE_EXPR} AS trade_date FROM trades) GROUP BY ROLLUP (trade_date)
"""

BACKFILLED_TRADES = f"""
SELECT trades.* REPLACE (
    coalesce(owner.event_id, trades.event_id) AS event_id,
    coalesce(owner.event_slug, trades.event_slug) AS event_slug,
    coalesce(owner.event_title, trades.event_title) AS event_title,
    coalesce(owner.market_id, trades.market_id) AS market_id,
    coalesce(owner.condition_id, trades.condition_id) AS condition_id,
    coalesce(owner.question, trades.question) AS question,
    coalesce(side, nonusdc_side) AS nonusdc_side,
    IF(maker_asset = 'token' AND side IS NOT NULL, side, maker_asset) AS maker_asset,
    IF(taker_asset = 'token' AND side IS NOT NULL, side, taker_asset) AS taker_asset
)
FROM (FROM trades UNION ALL FROM stale_trades) AS trades
LEFT JOIN ({TOKEN_MAP}) AS owner ON token = IF(trades.market_id = '', asset_id, NULL)
"""
