"""Unit tests for transformations, using handwritten input rows and explicit expected values."""

import math

import pytest
from pyspark.sql.functions import coalesce, col, length

from oddsmill.analytics import prices, wallets
from oddsmill.plans.auditing import find_coverage_gaps
from oddsmill.plans.cleaning import sort_for_storage, quant_view, users_view
from oddsmill.plans.ingestion import resolve_block_timestamps, decode_logs
from oddsmill.plans.markets import market_settlement, updown_markets
from oddsmill.plans.merging import compare_versions
from oddsmill.plans.processing import (
    process_historical_full,
    process_updown_trades,
    resolve_token_owners,
)
from oddsmill.plans.routines import count_fills_per_range
from oddsmill.schemas import (
    BLOCK_HEADERS,
    FETCH_ATTEMPTS,
    FILLS,
    MARKETS,
    RAW_LOGS,
    TRADES,
)
from tests.tables import (
    EXCHANGE_ADDRESS,
    NOON_TS,
    attempt,
    fill,
    make_df,
    log_of,
    market,
    trade,
    values,
    write_tables,
)


def collect_in_order(df, *columns):
    """Collect the given columns ordered by transaction hash, which encodes each test row's sequence number."""
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in values(df, "transaction_hash", *columns)
    ]


def test_decode_pads_short_data_and_zeroes_and_flags_malformed_data(spark):
    # Synthetic payloads, intentionally malformed.
    payloads = [
        None,
        "0x1",
        "0X" + "0" * 63 + "A",
        "0" * 447 + "g",
        "0" * 63 + "7" + "0" * 384 + "beyond the words",
    ]
    logs_df = make_df(
        spark,
        RAW_LOGS,
        [log_of(fill(n), data_hex=payload) for n, payload in enumerate(payloads)],
    )
    decoded = collect_in_order(decode_logs(logs_df), "maker_asset_id", "decode_ok")
    assert decoded == [
        ("0", True),
        (str(16**63), True),
        ("10", True),
        ("0", False),
        ("7", True),
    ]


def test_decode_defaults_missing_topics_to_empty_and_pads_short_topics(spark):
    signature = log_of(fill(0))["topics"][0]
    topic_lists = [[signature], [signature.upper(), "0XAB", None, "0xC"], []]
    logs_df = make_df(
        spark,
        RAW_LOGS,
        [log_of(fill(n), topics=topics) for n, topics in enumerate(topic_lists)],
    )
    assert collect_in_order(decode_logs(logs_df), "order_hash", "maker", "taker") == [
        ("", "", ""),
        ("0xab", "", f"0x{12:040x}"),
    ]


@pytest.mark.parametrize(
    ("blocks", "expected"),
    [
        ((11, 12, 15), [(100, "header"), (105, "header"), (None, "none")]),
        (
            (11, 12, 15, 16),
            [
                (100, "estimate"),
                (102, "estimate"),
                (108, "estimate"),
                (110, "estimate"),
            ],
        ),
        ((10, 11, 12, 15), [(None, "none")] * 4),
    ],
)
def test_missing_timestamps_use_headers_for_three_blocks_and_estimates_for_four(
    spark, blocks, expected
):
    logs_df = make_df(
        spark, RAW_LOGS, [log_of(fill(block), block_timestamp=None) for block in blocks]
    )
    headers_df = make_df(
        spark,
        BLOCK_HEADERS,
        [{"block_number": 11, "ts": 100}, {"block_number": 12, "ts": 105}] * 2,
    )
    assert [
        row[1:]
        for row in values(
            resolve_block_timestamps(logs_df, headers_df),
            "block_number",
            "ts",
            "ts_source",
        )
    ] == expected


def test_converts_fills_to_trades(spark, tmp_path):
    fills = [
        fill(0),
        fill(1, maker_asset_id="0", taker_asset_id="12", maker_amount_filled="1000000"),
        fill(2, maker_asset_id="99", taker_asset_id="11"),
        fill(3, maker_amount_filled="abc"),
        fill(4, maker_amount_filled="abc", taker_amount_filled=None),
        fill(5, maker_amount_filled="0", event_name=None),
        *(
            fill(6, maker_asset_id="0"),
            fill(7, contract="Unknown"),
            fill(8, event_name="OrdersMatched"),
        ),
    ]
    trades_df = process_historical_full(
        spark, write_tables(tmp_path, order_fills=fills, markets=[market(1)])
    )
    assert collect_in_order(
        trades_df,
        "market_id",
        "maker_asset",
        "taker_asset",
        "maker_direction",
        "price",
        "usd_amount",
    ) == [
        ("1", "token1", "USDC", "SELL", 0.4, 4),
        ("1", "USDC", "token2", "BUY", 0.25, 1),
        ("", "token", "USDC", "SELL", 0.4, 4),
        ("1", "token1", "USDC", "SELL", 0, 0),
        ("1", "token1", "USDC", "SELL", None, None),
        ("1", "token1", "USDC", "SELL", 0, 4),
    ]


@pytest.mark.parametrize(
    ("title", "n_trades"), [("BTC up or down", 1), ("Who wins?", 2)]
)
def test_empty_filter_retains_all_trades(spark, tmp_path, title, n_trades):
    fills = [fill(1), fill(2, maker_asset_id="9")]
    markets = [market(1, event_title=title)]
    assert (
        process_updown_trades(
            spark, write_tables(tmp_path, order_fills=fills, markets=markets)
        ).count()
        == n_trades
    )


def test_token_resolution_prefers_recovered_then_latest_market(spark):
    stored = [
        market(9, token1="a", token2="b", created_at=None),
        market(10, token1="b", token2=None, created_at=""),
    ]
    recovered = [market(1, token1="", token2="a", question="🎏" * 101)]
    tokens_df = resolve_token_owners(
        make_df(spark, MARKETS, stored), make_df(spark, MARKETS, recovered)
    )
    assert values(tokens_df, "token", "market_id", "side", length("question")) == [
        ("a", "1", "token2", 100),
        ("b", "10", "token1", 0),
    ]


def test_cleaning_complements_token2_price_and_preserves_direction(spark):
    rows = [
        trade(0, nonusdc_side="token2", price=0.3),
        trade(1, nonusdc_side="", price=0.3, taker=None, maker=EXCHANGE_ADDRESS),
        *(trade(2, taker=EXCHANGE_ADDRESS.upper()), trade(3, price=math.nan)),
    ]
    trades_df = make_df(spark, TRADES, rows)
    assert collect_in_order(quant_view(trades_df), "nonusdc_side", "price") == [
        ("token1", 0.7),
        ("token1", 0.3),
    ]
    first_trade_df = users_view(trades_df).filter(col("block_number") == 0)
    assert values(first_trade_df, "role", "token_amount", "price") == [
        ("maker", -10, 0.7),
        ("taker", 10, 0.7),
    ]


def test_ids_sort_numerically_with_non_numeric_ids_as_zero(spark):
    trades_df = make_df(
        spark,
        TRADES,
        [trade(n, event_id=event) for n, event in enumerate(["10", "12x", "7", ""])],
    )
    assert [row.event_id for row in sort_for_storage(trades_df, "quant").collect()] == [
        "12x",
        "",
        "7",
        "10",
    ]


@pytest.mark.parametrize(
    ("title", "slug", "labels"),
    [
        ("XRP Up or Down - July 5, 11:55PM-12:00AM ET", "", [("XRP", "5min")]),
        ("Bitcoin up-or-down 12:45PM-1:00PM", None, [("BTC", "15min")]),
        ("Ethereum Up or Down - July 5, 3AM ET", "", [("ETH", "hourly")]),
        ("Solana Up or Down on July 5", "", [("SOL", "daily")]),
        ("Netherlands up or down - bnb", "", [("ETH", "other")]),
        (None, "doge-up-or-down", [("OTHER", "other")]),
        ("Solvent up or down", "", []),
        ("btc éup or down", "", []),
    ],
)
def test_updown_markets_are_classified_by_title(spark, title, slug, labels):
    markets_df = make_df(
        spark, MARKETS, [market(1, event_title=title, event_slug=slug)]
    )
    assert values(updown_markets(markets_df), "asset", "period") == labels


def test_settlement_requires_closed_market_with_single_winner(spark, tmp_path):
    cases = [(True, "['0', '1']"), (True, '["0.99","0.01"]'), (True, "['1', '1']")]
    cases += [(True, "[1, 0]"), (None, "['1', '0']")]
    markets = [
        market(n, closed=closed, outcome_prices=final_prices)
        for n, (closed, final_prices) in enumerate(cases)
    ]
    settlements_df = market_settlement(spark, write_tables(tmp_path, markets=markets))
    outcomes = values(settlements_df, "id", coalesce("winning_answer", "status"))
    assert [outcome for _, outcome in outcomes] == [
        "No",
        "Yes",
        "unclear",
        "unclear",
        "open",
    ]


def test_adjacent_and_nested_successful_ranges_leave_no_gap(spark):
    ranges = [
        (1, 40, False),
        (5, 20, True),
        (6, 7, True),
        (21, 22, True),
        (24, 30, True),
        (99, 50, True),
    ]
    attempts_df = make_df(
        spark, FETCH_ATTEMPTS, [attempt(n, *args) for n, args in enumerate(ranges)]
    )
    assert values(find_coverage_gaps(attempts_df), "start_block", "end_block") == [
        (1, 4),
        (23, 23),
        (31, 40),
    ]


def test_fill_duplicated_across_blocks_counts_once_per_range(spark):
    duplicates = [fill(1, block_number=block) for block in (10, 10, 17, 40)]
    fills_df = make_df(spark, FILLS, [*duplicates, fill(2, block_number=17)])
    block_ranges = [(0, 9), (10, 10), (10, 17), (11, 40), (0, 10**18)]
    ranges_df = make_df(
        spark,
        FETCH_ATTEMPTS,
        [attempt(0, *block_range, True) for block_range in block_ranges],
    )
    fill_counts = values(
        count_fills_per_range(ranges_df, fills_df),
        "start_block",
        "end_block",
        "n_fills",
    )
    assert fill_counts == [
        (0, 9, 0),
        (0, 10**18, 2),
        (10, 10, 1),
        (10, 17, 2),
        (11, 40, 2),
    ]


def test_compare_versions_detects_changed_row(spark):
    before_df = make_df(spark, FILLS, [fill(1, maker=None), fill(2), fill(2)])
    after_df = make_df(
        spark, FILLS, [fill(1, maker=None), fill(2, ts=0), fill(3), fill(4)]
    )
    assert tuple(compare_versions(before_df, after_df).first()) == (3, 4, 2, 1)


def test_fifo_splits_lots_and_allows_sell_before_buy(spark, tmp_path):
    lots = [
        ("SELL", 4.0, 0.9),
        ("BUY", 3.0, 0.1),
        ("BUY", 5.0, 0.2),
        ("SELL", 1.0, 0.5),
    ]
    rows = [
        trade(n, maker_direction=side, token_amount=qty, price=price)
        for n, (side, qty, price) in enumerate(lots)
    ]
    pnl_df = wallets.wallet_fifo_pnl(spark, write_tables(tmp_path, trades=rows)).filter(
        col("wallet") == "a"
    )
    assert values(
        pnl_df, "matched_tokens", "realized_pnl", "open_tokens", "open_value"
    ) == [(5, 3.4, 3, 0.6)]


def test_one_hour_boundary_is_exclusive_for_vwap_and_inclusive_for_round_trips(
    spark, tmp_path
):
    rows = [
        trade(0, ts=NOON_TS),
        trade(1, ts=NOON_TS + 3599),
        trade(2, ts=NOON_TS + 3600, maker_direction="BUY"),
    ]
    data_dir = write_tables(tmp_path, trades=rows)
    assert collect_in_order(prices.rolling_vwap(spark, data_dir), "n_trades") == [
        1,
        2,
        2,
    ]
    assert collect_in_order(
        wallets.round_trip_trades(spark, data_dir), "seconds_apart"
    ) == [3600, 1]


def test_weeks_start_on_monday_in_utc(spark, tmp_path):
    rows = [
        trade(n, ts=ts, maker=f"w{n}", taker=None)
        for n, ts in enumerate([1750031999, 1750032000, -1])
    ]
    cohorts_df = wallets.wallet_retention(spark, write_tables(tmp_path, trades=rows))
    assert values(cohorts_df, col("cohort_week").cast("string")) == [
        "1969-12-29",
        "2025-06-09",
        "2025-06-16",
    ]


def test_extreme_outlier_does_not_corrupt_later_aggregates(spark, tmp_path):
    rows = [
        *(
            trade(0, ts=NOON_TS, market_id="2", price=0.25),
            trade(1, ts=NOON_TS + 3600, price=1e70, token_amount=1e70),
        ),
        trade(2, ts=NOON_TS + 7200),
    ]
    data_dir = write_tables(
        tmp_path,
        trades=rows,
        markets=[market(n, neg_risk=True, event_id="7") for n in (1, 2)],
    )
    assert collect_in_order(
        prices.rolling_vwap(spark, data_dir), "token_volume", "vwap"
    )[-1] == (10, 0.4)
    price_sums = values(
        prices.event_price_sums(spark, data_dir), "hour_start", "price_sum"
    )
    assert [total for _, total in price_sums] == [0.25, 1e70, 0.65]
