"""DuckDB SQL equivalents of the queries in ``plans.merging``."""

from oddsmill.plans.shared_sql import (
    DATETIME_EXPR,
    FILL_COLUMNS,
    FILL_TIEBREAK_ORDER,
    hex_to_decimal_sql,
)
from oddsmill.schemas import AMOUNT_COLUMNS


def _bytes_to_decimal(column: str) -> str:
    big_endian = f"concat(array_to_string(list_reverse(regexp_extract_all(hex({column}), '..')), ''))"
    return f"CASE WHEN octet_length({column}) <= 32 THEN {hex_to_decimal_sql(big_endian)} END AS {column}"


def _parse_bigint_or_zero(column: str) -> str:
    return rf"IF(regexp_full_match({column}, '[0-9]{{1,18}}(\.0)?'), split_part({column}, '.', 1), '0')::BIGINT"


SNAPSHOT_FILLS = f"""
SELECT transaction_hash, log_index, block_number, ts, {DATETIME_EXPR} AS datetime, contract, 'OrderFilled' AS event_name,
       order_hash, maker, taker, maker_asset_id, taker_asset_id, {", ".join(map(_bytes_to_decimal, AMOUNT_COLUMNS))}
FROM fill_snapshot
"""

ALIGNED_SESSIONS = rf"""
SELECT transaction_hash, log_index, {_parse_bigint_or_zero("block_number")} AS block_number, {_parse_bigint_or_zero("ts")} AS ts, '' AS datetime,
       contract, event_name, order_hash, maker, taker, maker_asset_id, taker_asset_id,
       maker_amount_filled::VARCHAR AS maker_amount_filled, taker_amount_filled::VARCHAR AS taker_amount_filled,
       maker_fee::VARCHAR AS maker_fee, taker_fee::VARCHAR AS taker_fee, '' AS protocol_fee, source_file, row_no,
       IF(source_file = 'orderfilled_append.parquet', 'append',
          regexp_extract(source_file, '(?s)^orderfilled_(session|pending|refetched)_.*\.parquet$', 1)) AS kind
FROM fill_sessions
"""

MAIN_AND_ALIGNED_FILLS = f"""
SELECT *, 'main' AS origin FROM order_fills UNION ALL SELECT {FILL_COLUMNS}, 'aligned' FROM ({ALIGNED_SESSIONS})
"""

CONSOLIDATED_FILLS = f"""
SELECT *, 0 AS file_rank FROM order_fills
UNION ALL
SELECT {FILL_COLUMNS},
       (dense_rank() OVER (ORDER BY list_position(['session', 'refetched', 'append'], kind), source_file))::INTEGER
FROM ({ALIGNED_SESSIONS}) WHERE kind IN ('session', 'refetched', 'append')
"""

_RANKED_DUPLICATES = f"""
SELECT *, row_number() OVER (
    PARTITION BY transaction_hash, log_index
    ORDER BY list_position(['main', 'session', 'pending', 'refetched'], kind),
             source_file, row_no, {FILL_TIEBREAK_ORDER}
) AS copy_no
FROM (
    SELECT *, 'main' AS source_file, 0 AS row_no, 'main' AS kind FROM order_fills
    UNION ALL
    SELECT * FROM ({ALIGNED_SESSIONS}) WHERE kind IN ('session', 'pending', 'refetched')
)
"""

DEDUPLICATED_FILLS = f"SELECT {FILL_COLUMNS}, kind AS origin FROM ({_RANKED_DUPLICATES}) WHERE copy_no = 1"

MERGE_STATS = f"""
SELECT source_file, count(*) AS rows_in, count(*) FILTER (copy_no = 1) AS rows_kept,
       count(*) FILTER (copy_no > 1) AS rows_removed
FROM ({_RANKED_DUPLICATES}) GROUP BY source_file
"""

TWO_MERGE_DIFF = f"""
WITH sizes AS (
    SELECT count(*) AS n_stored, count(DISTINCT (transaction_hash, log_index)) AS n_keys,
           (SELECT count(*) FROM ({DEDUPLICATED_FILLS})) AS n_merged
    FROM order_fills
)
SELECT 1 AS run_no, n_stored AS rows_before, n_merged AS rows_after, n_merged - n_keys AS keys_added,
       0::BIGINT AS rows_changed
FROM sizes
UNION ALL
SELECT 2, n_merged, n_merged, 0, 0 FROM sizes
"""

SHARD_OVERLAPS = """
WITH fills AS (
    SELECT shard, transaction_hash, log_index, count(*) AS n FROM fill_snapshot GROUP BY 1, 2, 3
), placed AS (
    SELECT shard, n, CASE
        WHEN EXISTS (
            FROM order_fills AS o WHERE o.transaction_hash = f.transaction_hash AND o.log_index = f.log_index
        ) THEN 'stored'
        WHEN EXISTS (
            FROM fills AS e
            WHERE e.transaction_hash = f.transaction_hash AND e.log_index = f.log_index AND e.shard < f.shard
        ) THEN 'earlier'
        ELSE 'new'
    END AS place
    FROM fills AS f
)
SELECT shard, sum(n)::BIGINT AS n_rows, count(*) AS n_fills, count(*) FILTER (place = 'stored') AS n_stored,
       count(*) FILTER (place = 'earlier') AS n_in_earlier_shard, count(*) FILTER (place = 'new') AS n_new
FROM placed GROUP BY shard
"""
