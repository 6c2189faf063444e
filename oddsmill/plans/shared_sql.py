"""Shared DuckDB SQL fragments for the reference queries, assuming the default exchange settings.

The SQL in this package defines expected results as directly as possible and is not optimized for scale.
"""

from oddsmill.schemas import FILLS, MARKETS
from oddsmill.settings import Exchange

FILL_COLUMNS = ", ".join(FILLS.names)
MARKET_COLUMNS = ", ".join(MARKETS.names)

FILL_TIEBREAK_ORDER = ", ".join(f"{name} NULLS FIRST" for name in FILLS.names)
TRADE_ORDER = "ts, block_number, log_index, transaction_hash"

IS_SUMMARY = f"coalesce(lower(taker), '') IN ('0x{Exchange.ctf_address}', '0x{Exchange.neg_risk_address}')"
IS_EXCHANGE_FILL = """
    (contract IN ('CTF_EXCHANGE', 'NEGRISK_CTF_EXCHANGE') AND coalesce(event_name, 'OrderFilled') = 'OrderFilled')"""
DATETIME_EXPR = "CASE WHEN ts > 0 AND ts < 4102444800 THEN strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:%M:%S') END"
UTC_DATE_EXPR = "(DATE '1970-01-01' + floor(ts / 86400)::INTEGER)"

DISTINCT_FILLS = f"""
SELECT * FROM order_fills
QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY {FILL_TIEBREAK_ORDER}) = 1
"""

VALID_TRADES = f"""
SELECT DISTINCT *, round(IF(nonusdc_side = 'token2', 1 - price, price), 6) AS yes_price
FROM trades
WHERE market_id <> '' AND isfinite(price) AND isfinite(usd_amount) AND isfinite(token_amount)
  AND token_amount > 0 AND NOT {IS_SUMMARY}
"""

TRADE_LEGS = f"""
SELECT * FROM (
    SELECT *, 'maker' AS role, lower(maker) AS wallet, maker_direction = 'SELL' AS sells FROM ({VALID_TRADES})
    UNION ALL
    SELECT *, 'taker', lower(taker), taker_direction = 'SELL' FROM ({VALID_TRADES})
) WHERE wallet <> ''
"""


def floor_to(column: str, step: object) -> str:
    return f"(floor({column} / {step}) * {step})::BIGINT"


def amount_or_zero(column: str) -> str:
    return f"IF(regexp_full_match({column}, '[0-9]{{1,18}}'), {column}, '0')::DECIMAL(38, 0)"


def hex_to_decimal_sql(hex_expr: str) -> str:
    """Build SQL to convert hex to decimal by Horner's rule, using addition as BIGNUM multiplication is inexact."""
    digit_values = f"[('0x' || digit)::INTEGER::BIGNUM FOR digit IN string_split('0' || {hex_expr}, '')]"
    return f"list_reduce({digit_values}, lambda total, digit: {' + '.join(['total'] * 16)} + digit)::VARCHAR"
