"""DuckDB SQL reference queries for ``plans.routines``."""

from oddsmill.plans.cleaning_sql import build_quant_sql, build_users_sql
from oddsmill.plans.ingestion_sql import (
    IS_FIRST_OCCURRENCE,
    IS_NEW_BLOCK,
    LANDED_FILLS,
    NEW_FILLS,
    REBUILT_UPDOWN_FILLS,
)
from oddsmill.plans.markets_sql import UPDATED_MARKETS, recovered_markets_sql
from oddsmill.plans.merging_sql import DEDUPLICATED_FILLS
from oddsmill.plans.processing_sql import token_map_sql, trades_sql, updown_trades_sql

# A range is covered if successful fetches cover its first block and every block in it that directly follows one.
REFETCHED_RANGES = rf"""
WITH ranges AS (
    SELECT DISTINCT ends[1]::BIGINT AS start_block, ends[2]::BIGINT AS end_block
    FROM (
        SELECT regexp_extract_all(line_text, '[0-9]+') AS ends FROM failed_ranges
        WHERE regexp_full_match(line_text, '[\s\v]*[0-9]{{1,18}}[\s\v]*-[\s\v]*[0-9]{{1,18}}[\s\v]*')
    ) WHERE start_block <= end_block
), successes AS (
    SELECT start_block AS low, end_block AS high FROM fetch_attempts WHERE ok
), critical AS (
    SELECT *, start_block AS block FROM ranges
    UNION ALL
    SELECT ranges.*, high + 1 FROM ranges JOIN successes ON high + 1 BETWEEN start_block AND end_block
), checked AS (
    SELECT start_block, end_block, bool_and(EXISTS (FROM successes WHERE block BETWEEN low AND high)) AS recovered
    FROM critical GROUP BY 1, 2
)
SELECT start_block, end_block, recovered, count(DISTINCT transaction_hash || ' ' || log_index) AS n_fills
FROM checked LEFT JOIN ({LANDED_FILLS}) ON recovered AND block_number BETWEEN start_block AND end_block
GROUP BY 1, 2, 3
"""

SYNCED_FILLS = f"""
WITH merged AS ({DEDUPLICATED_FILLS})
SELECT * FROM merged
UNION ALL
SELECT *, IF({IS_NEW_BLOCK}, 'new', 'retry')
FROM ({LANDED_FILLS}) ANTI JOIN merged USING (transaction_hash, log_index)
WHERE {IS_NEW_BLOCK} OR EXISTS (FROM fetch_attempts WHERE NOT ok AND block_number BETWEEN start_block AND end_block)
QUALIFY {IS_FIRST_OCCURRENCE}
"""

TRADES_ADDED_BY_SYNC = f"""
WITH updated AS MATERIALIZED ({UPDATED_MARKETS})
SELECT * FROM ({updown_trades_sql(SYNCED_FILLS, "FROM updated")}) ANTI JOIN trades USING (transaction_hash, log_index)
"""

PREVIEWS_AFTER_SYNC = f"""
WITH extended AS MATERIALIZED (FROM trades UNION ALL FROM ({TRADES_ADDED_BY_SYNC})),
quant AS ({build_quant_sql("FROM extended")}),
stored AS (
    SELECT 'fills' AS table_name, * FROM ({SYNCED_FILLS})
    UNION ALL BY NAME SELECT 'trades' AS table_name, * FROM extended
    UNION ALL BY NAME SELECT 'quant' AS table_name, * FROM quant
    UNION ALL BY NAME
    SELECT 'users' AS table_name, * REPLACE (
        IF(IF(role = 'maker', maker_direction, taker_direction) = 'SELL', -1, 1) * token_amount AS token_amount)
    FROM (SELECT *, unnest(['maker', 'taker']) AS role FROM quant)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY block_number, log_index, transaction_hash, role)
              - greatest(0, count(*) OVER (PARTITION BY table_name) - 1000) AS row_no
    FROM stored
)
SELECT table_name, row_no, transaction_hash, log_index, block_number, ts, market_id, role, price, token_amount
FROM numbered WHERE row_no > 0
"""

QUANT_AFTER_UPDATE = f"""
WITH updated AS MATERIALIZED ({UPDATED_MARKETS}),
     fills AS MATERIALIZED (FROM order_fills UNION ALL {NEW_FILLS})
{build_quant_sql(trades_sql("FROM fills", token_map_sql("FROM updated", recovered_markets_sql("FROM fills", "FROM updated"))))}
"""

USERS_AFTER_CLEAN_REBUILD = f"""
WITH missing_markets AS (FROM markets LIMIT 0),
     rebuilt AS MATERIALIZED ({updown_trades_sql(REBUILT_UPDOWN_FILLS, "FROM markets")})
SELECT *, IF({IS_NEW_BLOCK}, 2, 1) AS run_no FROM ({build_users_sql("FROM rebuilt")})
"""
