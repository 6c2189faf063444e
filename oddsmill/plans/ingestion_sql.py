"""DuckDB SQL equivalents of the queries in ``plans.ingestion``."""

from oddsmill.plans.ingestion import LOG_DATA_FIELDS
from oddsmill.plans.markets_sql import IS_UPDOWN_FILL, UPDOWN_TOKENS
from oddsmill.plans.processing_sql import TOKEN_MAP, trades_sql
from oddsmill.plans.shared_sql import (
    DATETIME_EXPR,
    FILL_COLUMNS,
    FILL_TIEBREAK_ORDER,
    hex_to_decimal_sql,
)
from oddsmill.settings import Exchange


def _normalize_hex(expr: str) -> str:
    return f"regexp_replace(lower({expr}), '^0x', '')"


def _parse_bigint(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}|0x[0-9a-fA-F]{{1,15}}') THEN {expr}::BIGINT END"


def _topic_to_address(topic: str) -> str:
    return (
        f"coalesce('0x' || right(repeat('0', 40) || {_normalize_hex(topic)}, 40), '')"
    )


def _decode_data_word(index: int) -> str:
    return f"IF(decode_ok, {hex_to_decimal_sql(f'substr(digits, {64 * index + 1}, 64)')}, '0') AS {LOG_DATA_FIELDS[index]}"


_LABELLED_LOGS = f"""
SELECT *,
       CASE {_normalize_hex("address")} WHEN '{Exchange.ctf_address}' THEN 'CTF_EXCHANGE'
            WHEN '{Exchange.neg_risk_address}' THEN 'NEGRISK_CTF_EXCHANGE' ELSE 'Unknown' END AS contract,
       coalesce({_normalize_hex("topics[1]")}, '') AS signature,
       IF(signature = '{Exchange.fill_signature}', 'OrderFilled', 'Unknown') AS event_name
FROM raw_logs
"""

LOG_COUNTS_BY_EVENT = f"""
SELECT contract, signature, event_name, count(*) AS n_logs,
       count(DISTINCT {_normalize_hex("transaction_hash")}) AS n_transactions
FROM ({_LABELLED_LOGS}) GROUP BY ALL
"""

_DECODED_LOGS = f"""
SELECT block_range, {_parse_bigint("block_number")} AS block_number, event_name,
       '0x' || {_normalize_hex("transaction_hash")} AS transaction_hash, log_index, contract,
       coalesce('0x' || {_normalize_hex("topics[2]")}, '') AS order_hash,
       {_topic_to_address("topics[3]")} AS maker, {_topic_to_address("topics[4]")} AS taker,
       {", ".join(map(_decode_data_word, range(len(LOG_DATA_FIELDS))))}, decode_ok
FROM (
    SELECT *, left(concat({_normalize_hex("data_hex")}, repeat('0', 448)), 448) AS digits,
           regexp_full_match(digits, '[0-9a-f]*') AS decode_ok
    FROM ({_LABELLED_LOGS}) WHERE 'Unknown' NOT IN (contract, event_name)
)
"""

DECODED_LOGS = (
    f"SELECT * EXCLUDE (block_range, block_number, event_name) FROM ({_DECODED_LOGS})"
)

BLOCK_TIMESTAMPS = f"""
WITH blocks AS (
    SELECT block_range, {_parse_bigint("block_number")} AS block, max({_parse_bigint("block_timestamp")}) AS logged,
           count(*) AS n_logs
    FROM raw_logs WHERE block IS NOT NULL GROUP BY 1, 2
), untimed AS (
    SELECT block_range, count(*) AS n_untimed, min(block) AS lowest FROM blocks WHERE logged IS NULL GROUP BY 1
), timed AS (
    SELECT *, coalesce(logged, header.ts + 2 * (block - header.block_number)) AS resolved
    FROM blocks LEFT JOIN untimed USING (block_range)
    LEFT JOIN (SELECT DISTINCT * FROM block_headers) AS header ON header.block_number = IF(n_untimed > 3, lowest, block)
)
SELECT block_range, block AS block_number, resolved AS ts,
       CASE WHEN logged IS NOT NULL THEN 'log' WHEN resolved IS NULL THEN 'none'
            WHEN n_untimed > 3 THEN 'estimate' ELSE 'header' END AS ts_source,
       n_logs
FROM timed
"""

LANDED_FILLS = f"""
SELECT {FILL_COLUMNS}
FROM ({_DECODED_LOGS}) JOIN (SELECT *, {DATETIME_EXPR} AS datetime FROM ({BLOCK_TIMESTAMPS})) USING (block_range, block_number)
WHERE ts IS NOT NULL
"""

IS_NEW_BLOCK = "block_number > (SELECT coalesce(max(block_number), 0) FROM order_fills)"
NEW_FILLS = f"FROM ({LANDED_FILLS}) WHERE {IS_NEW_BLOCK}"
IS_FIRST_OCCURRENCE = f"row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY {FILL_TIEBREAK_ORDER}) = 1"

NEW_BLOCK_TRADES = trades_sql(NEW_FILLS, TOKEN_MAP)

REBUILT_UPDOWN_FILLS = f"""
SELECT * FROM ({LANDED_FILLS})
WHERE block_number >= 69000000 AND ({IS_UPDOWN_FILL} OR NOT EXISTS ({UPDOWN_TOKENS}))
QUALIFY {IS_FIRST_OCCURRENCE}
"""
