"""Test data helpers: row factories with sensible defaults, and writers for small Parquet tables."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmill import schemas
from oddsmill.settings import CTF_EXCHANGE, Exchange

INPUT_TABLES = {
    "raw_logs": schemas.RAW_LOGS,
    "block_headers": schemas.BLOCK_HEADERS,
    "order_fills": schemas.FILLS,
    "fill_sessions": schemas.FILL_SESSIONS,
    "fill_snapshot": schemas.FILL_SNAPSHOT,
    "trades": schemas.TRADES,
    "stale_trades": schemas.TRADES,
    "markets": schemas.MARKETS,
    "missing_markets": schemas.MARKETS,
    "market_feed": schemas.MARKET_FEED,
    "fetch_attempts": schemas.FETCH_ATTEMPTS,
    "failed_ranges": schemas.FAILED_RANGES,
}

EXCHANGE_ADDRESS = f"0x{Exchange.ctf_address}"
NOON_TS = 1_750_075_200

# Disable broadcast joins and partition coalescing so small tables use the same query plans as large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def write_rows(path: Path, schema: StructType, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir: Path | str, **rows_by_table: Iterable[Mapping]) -> str:
    for name, rows in rows_by_table.items():
        write_rows(Path(data_dir, f"{name}.parquet"), INPUT_TABLES[name], rows)
    return str(data_dir)


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: Column | str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_nulls_first_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def minutes_after_noon(minutes: int) -> datetime:
    return datetime.fromtimestamp(NOON_TS, UTC) + timedelta(minutes=minutes)


def fill(number: int, **changes) -> dict:
    """Build a fill in its own transaction and block. By default, the maker sells 10 units of token '11' for $4."""
    return {
        "transaction_hash": f"0x{number:04x}",
        "log_index": 0,
        "block_number": number,
        "ts": NOON_TS + 2 * number,
        "datetime": "",
        "contract": CTF_EXCHANGE,
        "event_name": "OrderFilled",
        "order_hash": "0x0d",
        "maker": "0x" + "a" * 40,
        "taker": "0x" + "b" * 40,
        "maker_asset_id": "11",
        "taker_asset_id": "0",
        "maker_amount_filled": "10000000",
        "taker_amount_filled": "4000000",
        "maker_fee": "0",
        "taker_fee": "0",
        "protocol_fee": "0",
    } | changes


def log_of(decoded: Mapping, **changes) -> dict:
    """Build the raw log that decodes to the given fill."""
    data_fields = ("maker_asset_id", "taker_asset_id", *schemas.AMOUNT_COLUMNS)
    return {
        "transaction_hash": decoded["transaction_hash"],
        "log_index": decoded["log_index"],
        "block_number": hex(decoded["block_number"]),
        "block_timestamp": hex(decoded["ts"]),
        "block_range": f"{decoded['block_number'] // 10 * 10}-{decoded['block_number'] // 10 * 10 + 9}",
        "address": EXCHANGE_ADDRESS,
        "topics": [
            f"0x{Exchange.fill_signature}",
            decoded["order_hash"],
            decoded["maker"],
            decoded["taker"],
        ],
        "data_hex": "0x"
        + "".join(f"{int(decoded[name]):064x}" for name in data_fields),
    } | changes


def trade(number: int, **changes) -> dict:
    """Build a trade. By default, maker 'a' sells 10 YES tokens of market '1' to taker 'b' at 0.40."""
    row = {
        "transaction_hash": f"0x{number:04x}",
        "log_index": 0,
        "block_number": number,
        "ts": NOON_TS + 2 * number,
        "datetime": "",
        "contract": CTF_EXCHANGE,
        "event_id": "7",
        "event_slug": "",
        "event_title": "",
        "market_id": "1",
        "condition_id": "",
        "question": "",
        "nonusdc_side": "token1",
        "maker": "a",
        "taker": "b",
        "maker_asset": "token1",
        "taker_asset": "USDC",
        "maker_direction": "SELL",
        "price": 0.4,
        "usd_amount": 4.0,
        "token_amount": 10.0,
        "asset_id": "11",
        "order_hash": "0x0d",
    } | changes
    return {
        "taker_direction": "BUY" if row["maker_direction"] == "SELL" else "SELL"
    } | row


def market(number: int, **changes) -> dict:
    """Build an open market whose token IDs are ``number`` suffixed with 1 and 2."""
    empty_row = {
        field.name: "" if field.dataType.typeName() == "string" else False
        for field in schemas.MARKETS
    }
    defaults = {
        "id": str(number),
        "token1": f"{number}1",
        "token2": f"{number}2",
        "answer1": "Yes",
        "answer2": "No",
    }
    return empty_row | defaults | changes


def response(
    feed_id: int, number: int, asked_token: str | None = None, **fields
) -> dict:
    """Build a market API response fetched ``feed_id`` minutes after noon."""
    payload = {
        "id": str(number),
        "clobTokenIds": json.dumps([f"{number}1", f"{number}2"]),
    } | fields
    return {
        "feed_id": feed_id,
        "fetched_at": minutes_after_noon(feed_id),
        "asked_token": asked_token,
        "payload": json.dumps(payload),
    }


def attempt(attempt_id: int, start_block: int, end_block: int, ok: bool) -> dict:
    block_range = {"start_block": start_block, "end_block": end_block}
    return {
        "attempt_id": attempt_id,
        **block_range,
        "ok": ok,
        "tried_at": minutes_after_noon(attempt_id),
    }
