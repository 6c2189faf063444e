"""DuckDB SQL equivalents of the queries in ``plans.auditing``."""

from oddsmill.plans.ingestion_sql import DECODED_LOGS
from oddsmill.plans.markets_sql import UPDOWN_FILLS
from oddsmill.plans.shared_sql import (
    DISTINCT_FILLS,
    IS_EXCHANGE_FILL,
    IS_SUMMARY,
    amount_or_zero,
)

CHECKPOINT_STATUS = """
SELECT *, IF(saved_block > 0, saved_block, stored_block) + 1 AS resume_block,
       (SELECT count(*) FROM order_fills WHERE block_number > processed_block) AS backlog_rows
FROM (
    SELECT (SELECT coalesce(max(end_block), 0) FROM fetch_attempts WHERE ok) AS saved_block,
           (SELECT coalesce(max(block_number), 0) FROM order_fills) AS stored_block,
           (SELECT coalesce(max(block_number), 0) FROM trades) AS processed_block
)
"""

PENDING_RANGES = """
SELECT start_block, end_block, count(*) AS attempts, min(tried_at) AS first_failed, max(tried_at) AS last_tried,
       count(*) > 1 AS chronic
FROM (
    SELECT * FROM fetch_attempts
    QUALIFY NOT bool_or(ok) OVER (PARTITION BY start_block, end_block ORDER BY tried_at DESC, attempt_id DESC)
) GROUP BY 1, 2
"""

UNCOVERED_RANGES = """
WITH valid AS (FROM fetch_attempts WHERE start_block <= end_block),
openings AS (
    SELECT block FROM (SELECT min(start_block) AS block FROM valid UNION SELECT end_block + 1 FROM valid WHERE ok)
    WHERE block <= (SELECT max(end_block) FROM valid)
      AND NOT EXISTS (FROM valid WHERE ok AND block BETWEEN start_block AND end_block)
), stretches AS (
    SELECT block, coalesce((SELECT min(start_block) - 1 FROM valid WHERE ok AND start_block > block),
                           (SELECT max(end_block) FROM valid)) AS last_block
    FROM openings
)
SELECT block AS start_block, last_block AS end_block, last_block - block + 1 AS n_blocks FROM stretches
"""

BLOCK_GAPS = """
SELECT lag(block_number) OVER (ORDER BY block_number) AS block_before, block_number AS block_after,
       block_after - block_before AS gap
FROM (SELECT DISTINCT block_number FROM order_fills)
QUALIFY gap > 50000
"""

ACCEPTANCE_CHECKS = f"""
SELECT *, n_bad = 0 AS passed
FROM (
    SELECT 'purity' AS check_name, count(*) AS n_rows, count(*) - (SELECT count(*) FROM ({UPDOWN_FILLS})) AS n_bad
    FROM order_fills
)
UNION ALL
SELECT 'volume', count(*), 0, count(*) BETWEEN 50000000 AND 500000000 FROM order_fills
UNION ALL
SELECT 'price_sanity', count(*) AS n_rows,
       count(*) FILTER (price IS NULL OR isnan(price) OR price < 0.001 OR price > 0.999) AS n_bad,
       n_rows - n_bad > 0.99 * n_rows
FROM trades
"""

INVALID_FILLS = f"""
SELECT transaction_hash, log_index, block_number,
       CASE WHEN NOT {IS_EXCHANGE_FILL} THEN 'not_a_fill'
            WHEN (maker_asset_id, taker_asset_id) = ('0', '0') OR '' IN (maker_asset_id, taker_asset_id) THEN 'no_token'
            WHEN maker_amount_filled || taker_amount_filled IS NULL THEN 'null_amount'
            WHEN NOT regexp_full_match(maker_amount_filled || ' ' || taker_amount_filled, '[0-9]+ [0-9]+')
                THEN 'bad_amount'
            WHEN len(maker_amount_filled) > 38 OR len(taker_amount_filled) > 38 THEN 'oversized_amount'
            WHEN '' IN (concat(maker), concat(taker)) THEN 'no_party'
            WHEN ts <= 0 OR ts >= 4102444800 THEN 'bad_time' END AS reason
FROM order_fills WHERE reason IS NOT NULL
"""

CHAIN_RECONCILIATION = f"""
WITH logs AS (SELECT *, row_number() OVER () AS log_no FROM ({DECODED_LOGS}) WHERE decode_ok),
     stored AS (SELECT *, row_number() OVER () AS stored_no FROM order_fills)
SELECT transaction_hash, log_index, count(DISTINCT log_no) AS n_logs, count(DISTINCT stored_no) AS n_stored,
       CASE WHEN n_stored = 0 THEN 'absent'
            WHEN bool_or(lower(logs.maker) = lower(stored.maker) AND lower(logs.taker) = lower(stored.taker)
                         AND logs.maker_asset_id = stored.maker_asset_id AND logs.taker_asset_id = stored.taker_asset_id
                         AND logs.maker_amount_filled = stored.maker_amount_filled
                         AND logs.taker_amount_filled = stored.taker_amount_filled) THEN 'equal'
            ELSE 'differs' END AS status
FROM logs LEFT JOIN stored USING (transaction_hash, log_index) GROUP BY 1, 2
"""

TRANSACTION_BALANCES = f"""
SELECT transaction_hash, count(*) FILTER (NOT is_summary) AS n_legs, count(*) FILTER (is_summary) AS n_summaries,
       coalesce(sum(tokens) FILTER (NOT is_summary), 0) AS leg_tokens,
       coalesce(sum(tokens) FILTER (is_summary), 0) AS summary_tokens,
       CASE WHEN n_summaries = 0 THEN 'no_summary' WHEN leg_tokens = summary_tokens THEN 'balanced'
            ELSE 'unbalanced' END AS status
FROM (
    SELECT transaction_hash, {IS_SUMMARY} AS is_summary,
           {amount_or_zero("IF(maker_asset_id <> '0', maker_amount_filled, taker_amount_filled)")} AS tokens
    FROM ({DISTINCT_FILLS})
) GROUP BY 1
"""

SUSPECT_BLOCK_TIMES = """
WITH blocks AS (
    SELECT block_number, count(*) AS n_fills, min(ts) AS earliest_ts, max(ts) AS latest_ts,
           CASE WHEN earliest_ts > 0 AND latest_ts < 4102444800 THEN earliest_ts END AS plausible_ts
    FROM order_fills GROUP BY 1
)
SELECT * EXCLUDE (plausible_ts),
       CASE WHEN plausible_ts IS NULL THEN 'implausible' WHEN earliest_ts <> latest_ts THEN 'inconsistent'
            WHEN earliest_ts < lag(plausible_ts IGNORE NULLS) OVER (ORDER BY block_number) THEN 'backwards'
       END AS problem
FROM blocks QUALIFY problem IS NOT NULL
"""

SUCCESS_BY_RANGE_WIDTH = """
SELECT (2 ** floor(log2(end_block - start_block + 1)))::BIGINT AS min_width, count(*) AS n_attempts,
       count(*) FILTER (ok) / count(*) AS success_rate,
       coalesce(sum(end_block - start_block + 1) FILTER (ok), 0) / count(*) AS blocks_per_attempt
FROM fetch_attempts WHERE start_block <= end_block GROUP BY 1
"""
