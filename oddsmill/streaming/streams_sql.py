"""DuckDB reference queries for the final output of streams that have no batch equivalent."""

from oddsmill.plans.cleaning_sql import build_quant_sql
from oddsmill.plans.ingestion_sql import LANDED_FILLS
from oddsmill.plans.markets_sql import PARSED_RESPONSES
from oddsmill.analytics.prices_sql import build_bars_sql
from oddsmill.plans.processing_sql import TOKEN_MAP, trades_sql
from oddsmill.plans.shared_sql import MARKET_COLUMNS, VALID_TRADES, TRADE_ORDER

ROWS_PER_BLOCK_WINDOW = f"""
WITH fills AS MATERIALIZED ({LANDED_FILLS}),
     priced AS MATERIALIZED ({trades_sql("FROM fills", TOKEN_MAP)}),
     stored AS (
         SELECT 'fills' AS table_name, block_number, transaction_hash, ts FROM fills
         UNION ALL SELECT 'trades', block_number, transaction_hash, ts FROM priced
         UNION ALL SELECT unnest(['quant', 'users', 'users']), block_number, transaction_hash, ts
                   FROM ({build_quant_sql("FROM priced")})
     )
SELECT table_name, block_number // 100 * 100 AS first_block, count(*) AS n_rows,
       count(DISTINCT transaction_hash) AS n_transactions, max(ts) AS last_ts
FROM stored GROUP BY 1, 2
"""

FIVE_MINUTE_BARS = f"SELECT * EXCLUDE (bar_seconds) FROM ({build_bars_sql([300])})"

LATEST_PRICES = f"""
SELECT market_id, ts, transaction_hash, log_index, yes_price, lag(yes_price) OVER in_order AS previous_price
FROM ({VALID_TRADES}) WINDOW in_order AS (PARTITION BY market_id ORDER BY {TRADE_ORDER})
QUALIFY lead(ts) OVER in_order IS NULL
"""

UPSERTED_MARKETS = f"""
WITH latest AS (
    SELECT {MARKET_COLUMNS}, feed_id FROM ({PARSED_RESPONSES})
    WHERE id <> '' AND id NOT IN (SELECT id FROM markets WHERE closed)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, feed_id DESC) = 1
)
SELECT * FROM latest UNION ALL SELECT *, NULL FROM markets WHERE id NOT IN (SELECT id FROM latest)
"""
