"""Filter and normalize the trades used by all analyses, and explode them into one leg per party."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, nullif, stack, when

from oddsmill.functions.columns import fast_round, to_minor_units
from oddsmill.schemas import TRADE_ORDER
from oddsmill.settings import Exchange


def get_valid_trades(trades_df: DataFrame) -> DataFrame:
    """Return non-summary trades with a known market and valid numeric values, normalized for analysis.

    ``maker`` and ``taker`` are lower-cased, or null if empty. These columns are added:

    * ``is_no``, ``maker_sells``, ``taker_sells``: which token was traded, and in which direction;
    * ``yes_price``: the price from the YES side;
    * ``token_cents``, ``usd_cents``, ``yes_micros``: the amounts in integer hundredths and the price in millionths.

    Duplicates are not removed. They are exact copies, so an analysis that needs to deduplicate selects the trade
    key and the few columns it uses, and shuffles only those for ``distinct``.
    """
    price = col("price")
    token_amount = col("token_amount")
    usd_amount = col("usd_amount")
    # Spark orders NaN above infinity, so this excludes both.
    is_finite = (
        (F.abs(price) < math.inf)
        & (F.abs(token_amount) < math.inf)
        & (F.abs(usd_amount) < math.inf)
    )
    is_no = col("nonusdc_side") == "token2"
    return (
        trades_df.filter(
            (col("market_id") != "")
            & col("ts").isNotNull()
            & (token_amount > 0)
            & is_finite
        )
        .filter(~Exchange.of(trades_df.sparkSession).is_taker())
        .select(
            *TRADE_ORDER,
            "event_id",
            "market_id",
            "asset_id",
            "maker_direction",
            "price",
            "token_amount",
            "usd_amount",
            nullif(lower("maker"), lit("")).alias("maker"),
            nullif(lower("taker"), lit("")).alias("taker"),
            is_no.alias("is_no"),
            (col("maker_direction") == "SELL").alias("maker_sells"),
            (col("taker_direction") == "SELL").alias("taker_sells"),
            fast_round(when(is_no, 1 - price).otherwise(price), 6).alias("yes_price"),
            to_minor_units(token_amount, 2).alias("token_cents"),
            to_minor_units(usd_amount, 2).alias("usd_cents"),
        )
        .withColumn("yes_micros", to_minor_units(col("yes_price"), 6))
    )


def explode_trade_legs(
    valid_trades_df: DataFrame, keep_anonymous: bool = False
) -> DataFrame:
    """Explode each trade into one row per party, with that party's ``role`` and ``wallet``.

    Legs without a wallet are dropped unless ``keep_anonymous`` is set. If the input has both direction columns,
    ``sells`` indicates whether that party is selling.
    """
    parties = stack(lit(2), lit("maker"), "maker", lit("taker"), "taker")
    legs_df = valid_trades_df.select("*", parties.alias("role", "wallet"))
    if "taker_sells" in valid_trades_df.columns:
        is_seller = when(col("role") == "maker", col("maker_sells")).otherwise(
            col("taker_sells")
        )
        legs_df = legs_df.withColumn("sells", is_seller)
    return legs_df if keep_anonymous else legs_df.filter(col("wallet").isNotNull())
