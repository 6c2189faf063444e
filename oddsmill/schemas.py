"""Explicit schemas for all tables. Reads always apply these instead of using schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A fill and its derived trade are keyed by the source event log.
FILL_KEY = ["transaction_hash", "log_index"]
RANGE_KEY = ["start_block", "end_block"]
BLOCK_KEY = ["block_range", "block_number"]
CHAIN_ORDER = ["block_number", "log_index", "transaction_hash"]
TRADE_ORDER = ["ts", *CHAIN_ORDER]
FEE_COLUMNS = ["maker_fee", "taker_fee", "protocol_fee"]
AMOUNT_COLUMNS = ["maker_amount_filled", "taker_amount_filled", *FEE_COLUMNS]

# Landing tables written by the chain node and market service clients.

RAW_LOGS = StructType(
    [
        StructField("transaction_hash", StringType()),
        StructField("log_index", LongType()),
        StructField("block_number", StringType()),
        StructField("block_timestamp", StringType()),
        StructField("block_range", StringType()),
        StructField("address", StringType()),
        StructField("topics", ArrayType(StringType())),
        StructField("data_hex", StringType()),
    ]
)

BLOCK_HEADERS = StructType(
    [StructField("block_number", LongType()), StructField("ts", LongType())]
)

MARKET_FEED = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("asked_token", StringType()),
        StructField("payload", StringType()),
    ]
)

FETCH_ATTEMPTS = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("start_block", LongType()),
        StructField("end_block", LongType()),
        StructField("ok", BooleanType()),
        StructField("tried_at", TimestampType()),
    ]
)

FAILED_RANGES = StructType(
    [StructField("source_file", StringType()), StructField("line_text", StringType())]
)

FILL_SNAPSHOT = StructType(
    [
        StructField("transaction_hash", StringType()),
        StructField("log_index", LongType()),
        StructField("block_number", LongType()),
        StructField("ts", LongType()),
        StructField("contract", StringType()),
        StructField("order_hash", StringType()),
        StructField("maker", StringType()),
        StructField("taker", StringType()),
        StructField("maker_asset_id", StringType()),
        StructField("taker_asset_id", StringType()),
        StructField("maker_amount_filled", BinaryType()),
        StructField("taker_amount_filled", BinaryType()),
        StructField("maker_fee", BinaryType()),
        StructField("taker_fee", BinaryType()),
        StructField("protocol_fee", BinaryType()),
        StructField("shard", IntegerType()),
    ]
)

FILL_SESSIONS = StructType(
    [
        StructField("source_file", StringType()),
        StructField("row_no", LongType()),
        StructField("ts", StringType()),
        StructField("block_number", StringType()),
        StructField("transaction_hash", StringType()),
        StructField("log_index", LongType()),
        StructField("contract", StringType()),
        StructField("event_name", StringType()),
        StructField("order_hash", StringType()),
        StructField("maker", StringType()),
        StructField("taker", StringType()),
        StructField("maker_asset_id", StringType()),
        StructField("taker_asset_id", StringType()),
        StructField("maker_amount_filled", LongType()),
        StructField("taker_amount_filled", LongType()),
        StructField("maker_fee", LongType()),
        StructField("taker_fee", LongType()),
        StructField("block_range", StringType()),
    ]
)

# Tables maintained by the batch jobs.

FILLS = StructType(
    [
        StructField("transaction_hash", StringType()),
        StructField("log_index", LongType()),
        StructField("block_number", LongType()),
        StructField("ts", LongType()),
        StructField("datetime", StringType()),
        StructField("contract", StringType()),
        StructField("event_name", StringType()),
        StructField("order_hash", StringType()),
        StructField("maker", StringType()),
        StructField("taker", StringType()),
        StructField("maker_asset_id", StringType()),
        StructField("taker_asset_id", StringType()),
        StructField("maker_amount_filled", StringType()),
        StructField("taker_amount_filled", StringType()),
        StructField("maker_fee", StringType()),
        StructField("taker_fee", StringType()),
        StructField("protocol_fee", StringType()),
    ]
)

TRADES = StructType(
    [
        StructField("transaction_hash", StringType()),
        StructField("log_index", LongType()),
        StructField("block_number", LongType()),
        StructField("ts", LongType()),
        StructField("datetime", StringType()),
        StructField("contract", StringType()),
        StructField("event_id", StringType()),
        StructField("event_slug", StringType()),
        StructField("event_title", StringType()),
        StructField("market_id", StringType()),
        StructField("condition_id", StringType()),
        StructField("question", StringType()),
        StructField("nonusdc_side", StringType()),
        StructField("maker", StringType()),
        StructField("taker", StringType()),
        StructField("maker_asset", StringType()),
        StructField("taker_asset", StringType()),
        StructField("maker_direction", StringType()),
        StructField("taker_direction", StringType()),
        StructField("price", DoubleType()),
        StructField("usd_amount", DoubleType()),
        StructField("token_amount", DoubleType()),
        StructField("asset_id", StringType()),
        StructField("order_hash", StringType()),
    ]
)

QUANT = TRADES

USERS = StructType(
    [
        StructField("ts", LongType()),
        StructField("datetime", StringType()),
        StructField("block_number", LongType()),
        StructField("transaction_hash", StringType()),
        StructField("log_index", LongType()),
        StructField("event_id", StringType()),
        StructField("market_id", StringType()),
        StructField("condition_id", StringType()),
        StructField("wallet", StringType()),
        StructField("role", StringType()),
        StructField("price", DoubleType()),
        StructField("token_amount", DoubleType()),
        StructField("usd_amount", DoubleType()),
    ]
)

# Shared by the markets table and ``missing_markets``, which holds markets recovered by token lookup.
MARKETS = StructType(
    [
        StructField("id", StringType()),
        StructField("question", StringType()),
        StructField("answer1", StringType()),
        StructField("answer2", StringType()),
        StructField("token1", StringType()),
        StructField("token2", StringType()),
        StructField("condition_id", StringType()),
        StructField("neg_risk", BooleanType()),
        StructField("slug", StringType()),
        StructField("volume", StringType()),
        StructField("created_at", StringType()),
        StructField("closed", BooleanType()),
        StructField("active", BooleanType()),
        StructField("archived", BooleanType()),
        StructField("end_date", StringType()),
        StructField("outcome_prices", StringType()),
        StructField("event_id", StringType()),
        StructField("event_slug", StringType()),
        StructField("event_title", StringType()),
    ]
)

# The markets table as written by the jobs. Adds the update timestamp from a published table and source response
# metadata, used to distinguish late-arriving responses from newer ones. Each added column is null when unknown.
STORED_MARKETS = StructType(
    [
        *MARKETS,
        StructField("updated_at", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField("feed_id", LongType()),
    ]
)

UPDOWN_MARKETS = StructType(
    [
        StructField("id", StringType()),
        StructField("event_slug", StringType()),
        StructField("event_title", StringType()),
        StructField("token1", StringType()),
        StructField("token2", StringType()),
        StructField("end_date", StringType()),
        StructField("created_at", StringType()),
        StructField("asset", StringType()),
        StructField("period", StringType()),
    ]
)

PENDING_RANGES = StructType(
    [
        StructField("start_block", LongType()),
        StructField("end_block", LongType()),
        StructField("attempts", LongType()),
        StructField("first_failed", TimestampType()),
        StructField("last_tried", TimestampType()),
        StructField("chronic", BooleanType()),
    ]
)

# Logs in the log store, organized by block. The last two columns are partition columns.
STORED_LOGS = StructType(
    [
        *(
            (
                StructField(field.name, LongType())
                if field.name == "block_number"
                else field
            )
            for field in RAW_LOGS
        ),
        StructField("digest", LongType()),
        StructField("file_id", LongType()),
        StructField("filing", StringType()),
        StructField("block_bucket", LongType()),
    ]
)

LANDED_FILES = StructType(
    [
        StructField("landed_file", StringType()),
        StructField("size", LongType()),
        StructField("modified", LongType()),
    ]
)

# The manifest of the log store. A file's status is 'landed', 'expired' or 'superseded'.
LOG_FILES = StructType(
    [
        *LANDED_FILES,
        StructField("filing", StringType()),
        StructField("status", StringType()),
    ]
)

# Maps each landed file to the request ranges and blocks it has logs for, with each reported block timestamp.
LOG_INDEX = StructType(
    [
        StructField("file_id", LongType()),
        StructField("block_range", StringType()),
        StructField("block_number", LongType()),
        StructField("block_timestamp", StringType()),
        StructField("filing", StringType()),
        StructField("n_fill_logs", LongType()),
        StructField("checksum", DecimalType(38, 0)),
    ]
)

# Log index entries already merged by the daily sync.
SYNCED_BLOCKS = StructType(LOG_INDEX.fields[:3])

STORED_FILL_KEYS = StructType([FILLS[name] for name in FILL_KEY])
KEY_INDEX = StructType(
    [StructField("key_hash", LongType()), StructField("file_no", LongType())]
)

TRADE_TABLES = {"trades": TRADES, "quant": QUANT, "users": USERS}
CHAIN_TABLES = {"order_fills": FILLS, **TRADE_TABLES}

# Tables maintained by the streaming jobs.

MARKET_BARS = StructType(
    [
        StructField("market_id", StringType()),
        StructField("bar_start", LongType()),
        StructField("open_price", DoubleType()),
        StructField("high_price", DoubleType()),
        StructField("low_price", DoubleType()),
        StructField("close_price", DoubleType()),
        StructField("vwap", DoubleType()),
        StructField("token_volume", DoubleType()),
        StructField("usd_volume", DoubleType()),
        StructField("n_trades", LongType()),
    ]
)

WALLET_POSITIONS = StructType(
    [
        StructField("wallet", StringType()),
        StructField("market_id", StringType()),
        StructField("n_legs", LongType()),
        StructField("net_token1", DoubleType()),
        StructField("net_token2", DoubleType()),
        StructField("yes_exposure", DoubleType()),
        StructField("cash", DoubleType()),
    ]
)

PRICED_TRADE = StructType(
    [
        StructField("ts", LongType()),
        StructField("block_number", LongType()),
        StructField("log_index", LongType()),
        StructField("transaction_hash", StringType()),
        StructField("yes_price", DoubleType()),
    ]
)

TICKER = StructType(
    [
        StructField("market_id", StringType()),
        StructField("latest", PRICED_TRADE),
        StructField("previous", PRICED_TRADE),
    ]
)

# Streaming tables also store partial aggregates so that later trades can be merged incrementally.
TRADE_SORT_KEY = StructType(PRICED_TRADE.fields[:4])
MERGEABLE_BARS = StructType(
    [
        *MARKET_BARS,
        StructField("first_trade", TRADE_SORT_KEY),
        StructField("last_trade", TRADE_SORT_KEY),
        *(
            StructField(name, DoubleType())
            for name in ("turnover", "token_cents", "usd_cents")
        ),
    ]
)
MERGEABLE_POSITIONS = StructType(
    [
        *WALLET_POSITIONS,
        *(
            StructField(name, DoubleType())
            for name in ("yes_cents", "no_cents", "cash_cents")
        ),
    ]
)
