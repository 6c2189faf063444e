"""Check row-level logic against pure Python, whose JSON parsing, regexes and big integers are independent of SQL's."""

import json
import re
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from oddsmill.plans.ingestion import LOG_DATA_FIELDS, decode_fill_logs
from oddsmill.plans.markets import build_updown_filter, flatten_market_feed
from oddsmill.plans.processing import process_snapshot
from oddsmill.settings import CTF_EXCHANGE, NEG_RISK_EXCHANGE, Exchange
from tests.tables import values


@pytest.fixture
def data(samples) -> str:
    return str(samples / "sf0.1")


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_as(value: object, expected_type: type) -> object:
    try:
        value = json.loads(value) if isinstance(value, str) else value
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def test_flattened_market_feed_matches_python_json(spark, data):
    expected = []
    for row in read_rows(data, "market_feed"):
        market = parse_as(row["payload"], dict)
        if market is not None:
            array_fields = ("outcomes", "clobTokenIds", "outcomePrices")
            answers, tokens, prices = (
                parse_as(market.get(name), list) or [] for name in array_fields
            )
            question = market.get("question") or market.get("title") or ""
            title = (market.get("events") or [{}])[0].get("title") or ""
            expected.append(
                (
                    row["feed_id"],
                    question,
                    [*answers, ""][0],
                    [*tokens, "", ""][1],
                    str(prices),
                    title,
                )
            )
    flattened_df = flatten_market_feed(spark, data)
    assert values(
        flattened_df,
        "feed_id",
        "question",
        "answer1",
        "token2",
        "outcome_prices",
        "event_title",
    ) == sorted(expected)


def test_updown_filter_matches_python_regex(spark, data):
    patterns = (
        r"\bup.or.down\b",
        r"\b(bitcoin|btc|ethereum|eth|solana|sol|xrp|ripple|bnb|doge|dogecoin)\b",
    )
    expected = [
        row["id"]
        for row in read_rows(data, "markets")
        if all(
            re.search(
                pattern, f"{row['event_slug']}\n{row['event_title']}", re.IGNORECASE
            )
            for pattern in patterns
        )
    ]
    assert values(build_updown_filter(spark, data, preview=True), "id") == sorted(
        expected
    )


def test_decoded_log_data_matches_python_integers(spark, data):
    expected = Counter()
    for row in read_rows(data, "raw_logs"):
        hex_strings = (row["address"], [*row["topics"], ""][0], row["data_hex"])
        address, signature, data_hex = (
            (value or "").lower().removeprefix("0x") for value in hex_strings
        )
        if (
            address in (Exchange.ctf_address, Exchange.neg_risk_address)
            and signature == Exchange.fill_signature
        ):
            data_hex = data_hex.ljust(448, "0")[:448]
            words = (
                re.findall(".{64}", data_hex)
                if re.fullmatch("[0-9a-f]+", data_hex)
                else ["0"] * 7
            )
            expected[tuple(str(int(word, 16)) for word in words)] += 1
    assert Counter(values(decode_fill_logs(spark, data), *LOG_DATA_FIELDS)) == expected


def test_snapshot_prices_match_exact_fractions(spark, data):
    expected = []
    for row in read_rows(data, "fill_snapshot"):
        assets = row["maker_asset_id"], row["taker_asset_id"]
        amounts = [row["maker_amount_filled"], row["taker_amount_filled"]]
        has_valid_amounts = all(
            amount is not None and len(amount) <= 32 for amount in amounts
        )
        if (
            row["contract"] in (CTF_EXCHANGE, NEG_RISK_EXCHANGE)
            and assets != ("0", "0")
            and has_valid_amounts
        ):
            usdc_amount, token_amount = (
                int.from_bytes(amount, "little")
                for amount in amounts[:: 1 if assets[0] == "0" else -1]
            )
            expected.append(
                int(Fraction(usdc_amount * 10**6, token_amount) + Fraction(1, 2))
                / 10**6
                if token_amount
                else 0
            )
    prices = values(process_snapshot(spark, data).dropna(subset="price"), "price")
    assert prices == pytest.approx(sorted(expected), rel=1e-15)
