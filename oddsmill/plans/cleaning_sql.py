"""DuckDB SQL equivalents of the queries in ``plans.cleaning``."""

from oddsmill.plans.shared_sql import IS_SUMMARY, TRADE_ORDER, amount_or_zero


def build_quant_sql(trades_query: str) -> str:
    return f"""
    SELECT * REPLACE (IF(nonusdc_side = 'token2', round(1 - price, 6), price) AS price, 'token1' AS nonusdc_side)
    FROM ({trades_query}) WHERE NOT isnan(price) AND NOT {IS_SUMMARY}
    """


def _build_party_sql(role: str, quant_query: str) -> str:
    return f"""
    SELECT ts, datetime, block_number, transaction_hash, log_index, event_id, market_id, condition_id,
           {role} AS wallet, '{role}' AS role, price,
           IF({role}_direction = 'SELL', -token_amount, token_amount) AS token_amount, usd_amount
    FROM ({quant_query})
    """


def build_users_sql(trades_query: str) -> str:
    return " UNION ALL ".join(
        _build_party_sql(role, build_quant_sql(trades_query))
        for role in ("maker", "taker")
    )


def _build_latest_trades_sql(n_rows: int, trades_query: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY block_number, log_index, transaction_hash) AS row_no, *
    FROM ({trades_query} ORDER BY block_number DESC, log_index DESC, transaction_hash DESC LIMIT {n_rows})
    """


QUANT = build_quant_sql("FROM trades")
USERS = build_users_sql("FROM trades")

SORTED_USERS = f"SELECT row_number() OVER (ORDER BY wallet NULLS LAST, {TRADE_ORDER}, role) AS row_no, * FROM ({USERS})"

SORTED_QUANT = f"""
SELECT row_number() OVER (ORDER BY {amount_or_zero("event_id")}, {amount_or_zero("market_id")}, {TRADE_ORDER})
           AS row_no, *
FROM ({QUANT})
"""

LATEST_TRADES = _build_latest_trades_sql(1000, "FROM trades")

LATEST_BTC_TRADES = f"""
SELECT row_no, transaction_hash, log_index, datetime, price, usd_amount, question
FROM ({_build_latest_trades_sql(10, "FROM trades WHERE contains(question, 'BTC')")})
"""

SLIM_QUANT = f"""
SELECT ts, block_number, transaction_hash, log_index, market_id, condition_id, event_id, price, usd_amount,
       token_amount, nonusdc_side AS side, maker, taker
FROM ({QUANT})
"""
