"""Exchange contract addresses and fill event signature, read from the Spark session configuration."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower

CTF_EXCHANGE = "CTF_EXCHANGE"
NEG_RISK_EXCHANGE = "NEGRISK_CTF_EXCHANGE"
FILL_EVENT = "OrderFilled"
UNKNOWN = "Unknown"

# The asset id of cash; every other id is an outcome token.
CASH_ASSET_ID = "0"

CTF_ADDRESS_SETTING = "spark.oddsmill.ctfAddress"
NEG_RISK_ADDRESS_SETTING = "spark.oddsmill.negRiskAddress"
FILL_SIGNATURE_SETTING = "spark.oddsmill.fillSignature"


@dataclass(frozen=True)
class Exchange:
    """The two contract addresses and the fill event signature, as lowercase hex without the ``0x`` prefix.

    The defaults are placeholders. Override them per deployment with ``spark-submit --conf``.
    """

    ctf_address: str = "e1" * 20
    neg_risk_address: str = "e2" * 20
    fill_signature: str = "f1" * 32

    @classmethod
    def of(cls, spark: SparkSession) -> Exchange:
        """Load the exchange settings from the Spark session configuration."""
        return cls(
            _get_hex_setting(spark, CTF_ADDRESS_SETTING, cls.ctf_address),
            _get_hex_setting(spark, NEG_RISK_ADDRESS_SETTING, cls.neg_risk_address),
            _get_hex_setting(spark, FILL_SIGNATURE_SETTING, cls.fill_signature),
        )

    def is_taker(self) -> Column:
        """Match summary fills, where the exchange is the taker and repeats the transaction total. Never null."""
        return coalesce(
            lower("taker").isin(f"0x{self.ctf_address}", f"0x{self.neg_risk_address}"),
            lit(False),
        )


def is_exchange_fill() -> Column:
    """Match fill events from either exchange contract, including legacy rows with a null event name."""
    event = col("event_name")
    return col("contract").isin(CTF_EXCHANGE, NEG_RISK_EXCHANGE) & (
        event.isNull() | (event == FILL_EVENT)
    )


def _get_hex_setting(spark: SparkSession, name: str, default: str) -> str:
    digits = spark.conf.get(name, default).lower().removeprefix("0x")
    if not re.fullmatch(f"[0-9a-f]{{{len(default)}}}", digits):
        raise ValueError(f"{name} must be {len(default)} hex digits, not {digits!r}")
    return digits
