"""Queries on a handful of rows, against results that were worked out by hand."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from oddsmill.analytics import models, prices, volume, wallets
from oddsmill.plans import auditing, cleaning, ingestion, markets, merging, processing
from tests.tables import (
    EXCHANGE_ADDRESS,
    INPUT_TABLES,
    NOON_TS,
    attempt,
    fill,
    log_of,
    market,
    response,
    trade,
    values,
    write_tables,
)

TODAY = date(2025, 6, 16)
NO_TOKEN = {"nonusdc_side": "token2", "asset_id": "12"}
MARKET_2 = {"market_id": "2", "asset_id": "21"}
BITCOIN = "Bitcoin Up or Down on June 16"
ETHER = "Ethereum Up or Down on June 16"
YES_WON = {"closed": True, "outcome_prices": "['1', '0']"}

# Market 1 trades at YES prices of 0.4, 0.7 and 0.5, and YES wins. Market 2 trades once and is still open.
SMALL_EXCHANGE = {
    "trades": [
        *[trade(1, ts=NOON_TS)] * 2,
        trade(
            2,
            ts=NOON_TS + 60,
            maker="A",
            maker_direction="BUY",
            price=0.3,
            usd_amount=6,
            token_amount=20,
            **NO_TOKEN,
        ),
        trade(
            3,
            ts=NOON_TS + 7260,
            maker="b",
            taker=None,
            maker_direction="BUY",
            price=0.5,
            usd_amount=2,
            token_amount=4,
        ),
        trade(
            4,
            ts=NOON_TS + 1860,
            maker="c",
            taker="a",
            price=0.2,
            usd_amount=1,
            token_amount=5,
            **MARKET_2,
        ),
        trade(5, taker=EXCHANGE_ADDRESS.upper()),
        trade(6, price=math.nan),
        trade(7, token_amount=0),
        trade(8, market_id=""),
    ],
    "markets": [
        market(1, event_title=BITCOIN, end_date="2025-06-16T13:01:00Z", **YES_WON),
        market(2, event_title=BITCOIN, token2=""),
        market(3),
        market(4),
    ],
}


def make_transaction_row(transaction: int, log_index: int, row=fill, **changes) -> dict:
    return row(transaction, log_index=log_index, **changes)


def session_row(kind: str, row_no: int, number: int) -> dict:
    return {
        "source_file": f"orderfilled_{kind}.parquet",
        "row_no": row_no,
        "log_index": 0,
    } | {"transaction_hash": fill(number)["transaction_hash"]}


def make_shard_row(shard: int, number: int) -> dict:
    return {
        "shard": shard,
        "transaction_hash": fill(number)["transaction_hash"],
        "log_index": 0,
    }


def make_price_series(market_id: int, step: int, *yes_prices: float) -> list[dict]:
    return [
        trade(
            100 * market_id + place,
            market_id=str(market_id),
            ts=NOON_TS + step * place,
            price=price,
        )
        for place, price in enumerate(yes_prices)
    ]


# Each query's tables, the columns to look at, and their rows in ascending order.
EXAMPLES = {
    ingestion.classify_logs: (
        {
            "raw_logs": [
                log_of(fill(10)),
                log_of(
                    fill(10),
                    transaction_hash="000A",
                    address=EXCHANGE_ADDRESS[2:].upper(),
                ),
                log_of(fill(2), topics=[]),
                log_of(fill(3), address="0x1"),
            ]
        },
        "contract event_name n_logs n_transactions",
        [
            ("CTF_EXCHANGE", "OrderFilled", 2, 1),
            ("CTF_EXCHANGE", "Unknown", 1, 1),
            ("Unknown", "OrderFilled", 1, 1),
        ],
    ),
    processing.match_rate: (
        {
            "trades": [
                trade(1),
                trade(1),
                trade(2, market_id=""),
                trade(3, market_id="", asset_id="0", ts=-1),
            ]
        },
        "period n_trades matched_pct n_unknown_tokens",
        [("1969-12-31", 1, 0, 0), ("2025-06-16", 3, 200 / 3, 1), ("all", 4, 50, 1)],
    ),
    markets.updown_preview: (
        SMALL_EXCHANGE,
        "asset period n_markets n_tokens share_pct",
        [("BTC", "daily", 2, 3, 50)],
    ),
    markets.token_answer_lookup: (
        {
            "market_feed": [
                response(1, 1, "11"),
                response(2, 1, "12"),
                response(3, 1, "99"),
                response(4, 1, ""),
            ],
            "markets": [
                market(1, created_at="2025"),
                market(9, token1="12", created_at=None),
            ],
            "missing_markets": [market(2, token2="11", answer2=None)],
        },
        "token market_id answer n_markets",
        [("11", "2", "", 2), ("12", "1", "No", 2), ("99", None, None, 0)],
    ),
    markets.market_history: (
        {
            "market_feed": [
                response(feed_id, 1, question=question)
                for feed_id, question in enumerate("aAAa")
            ]
        },
        "version_no question n_responses",
        [(1, "a", 1), (2, "A", 2), (3, "a", 1)],
    ),
    markets.overdue_markets: (
        {
            "market_feed": [response(1, 1, "11"), response(2, 1, "11")],
            "markets": [
                market(1, end_date="2025-06-16T12:00:00Z", closed=None),
                market(2, end_date="2025-06-16T12:02:00Z"),
                market(3, end_date="2025-06-16T12:00:00Z", closed=True),
                market(4, end_date="2025-06-16T12:01:59Z"),
            ],
        },
        "id overdue_seconds n_lookups",
        [("1", 120, 2), ("4", 1, 0)],
    ),
    markets.token_conflicts: (
        {
            "markets": [market(1), market(2, token2="11"), market(3, token2="31")],
            "order_fills": [fill(1), fill(2)],
        },
        "token market_id side n_markets sides_differ n_fills",
        [("11", "2", "token2", 2, True, 2), ("31", "3", "token2", 1, True, 0)],
    ),
    cleaning.published_quant: (
        {
            "trades": [
                trade(1, price=0.3, **NO_TOKEN),
                trade(2, taker=EXCHANGE_ADDRESS),
                trade(3, price=None),
                trade(4, taker=None),
            ]
        },
        "block_number price side",
        [(1, 0.7, "token1"), (4, 0.4, "token1")],
    ),
    cleaning.keyword_spot_check: (
        {
            "trades": [
                *(trade(min(n, 10), question="wBTC?") for n in range(12)),
                trade(20, question="btc"),
            ]
        },
        "row_no transaction_hash",
        [(row_no, f"0x{min(row_no + 1, 10):04x}") for row_no in range(1, 11)],
    ),
    merging.snapshot_overlap: (
        {
            "fill_snapshot": [
                make_shard_row(1, 1),
                make_shard_row(1, 2),
                make_shard_row(1, 2),
                make_shard_row(2, 1),
                make_shard_row(2, 2),
            ],
            "order_fills": [fill(1)],
        },
        "shard n_rows n_fills n_stored n_in_earlier_shard n_new",
        [(1, 3, 2, 1, 0, 1), (2, 2, 2, 1, 1, 0)],
    ),
    merging.merge_report: (
        {
            "order_fills": [fill(1), fill(1)],
            "fill_sessions": [
                session_row("pending_1", 1, 2),
                session_row("session_9", 1, 2),
                session_row("session_9", 2, 1),
                session_row("append", 1, 3),
            ],
        },
        "source_file rows_in rows_kept rows_removed",
        [
            ("main", 2, 1, 1),
            ("orderfilled_pending_1.parquet", 1, 0, 1),
            ("orderfilled_session_9.parquet", 2, 1, 1),
        ],
    ),
    auditing.high_water_mark: (
        {
            "fetch_attempts": [attempt(1, 1, 99, False)],
            "order_fills": [fill(5), fill(7), fill(7)],
            "trades": [trade(5)],
        },
        "saved_block stored_block processed_block resume_block backlog_rows",
        [(0, 7, 5, 8, 2)],
    ),
    auditing.block_gaps: (
        {"order_fills": [fill(100_002), fill(1), fill(50_001), fill(100_002)]},
        "block_before block_after gap",
        [(50_001, 100_002, 50_001)],
    ),
    auditing.rebuild_checks: (
        {
            "markets": SMALL_EXCHANGE["markets"],
            "order_fills": [
                fill(1),
                fill(2, maker_asset_id="0", taker_asset_id="21"),
                fill(3, maker_asset_id=""),
            ],
            "trades": [
                *[trade(1, price=0.001)] * 98,
                trade(2, price=0.999),
                trade(3, price=math.nan),
            ],
        },
        "check_name n_rows n_bad passed",
        [
            ("price_sanity", 100, 1, False),
            ("purity", 3, 1, False),
            ("volume", 3, 0, False),
        ],
    ),
    auditing.chain_cross_check: (
        {
            "raw_logs": [
                *(log_of(fill(number)) for number in (1, 1, 2, 3)),
                log_of(fill(4), data_hex="xyz"),
            ],
            "order_fills": [
                fill(1, maker="0x" + "A" * 40),
                fill(1, maker=""),
                fill(2, taker=None),
                fill(9),
            ],
        },
        "transaction_hash n_logs n_stored status",
        [
            ("0x0001", 2, 2, "equal"),
            ("0x0002", 1, 1, "differs"),
            ("0x0003", 1, 0, "absent"),
        ],
    ),
    auditing.reconcile_transactions: (
        {
            "order_fills": [
                *[make_transaction_row(1, 0, maker_amount_filled="7")] * 2,
                make_transaction_row(
                    1,
                    1,
                    taker=EXCHANGE_ADDRESS,
                    maker_asset_id="0",
                    taker_amount_filled="7",
                ),
                make_transaction_row(2, 0, taker=None, maker_amount_filled="n/a"),
                make_transaction_row(
                    2, 1, taker=EXCHANGE_ADDRESS, maker_amount_filled="1"
                ),
                make_transaction_row(3, 0, maker_amount_filled="5"),
            ]
        },
        "transaction_hash n_legs n_summaries leg_tokens summary_tokens status",
        [
            ("0x0001", 1, 1, 7, 7, "balanced"),
            ("0x0002", 1, 1, 0, 1, "unbalanced"),
            ("0x0003", 1, 0, 5, 0, "no_summary"),
        ],
    ),
    auditing.block_time_conflicts: (
        {
            "order_fills": [
                fill(1, ts=100),
                fill(2, ts=0),
                fill(3, ts=99),
                fill(4, ts=104),
                fill(4, ts=105),
                fill(5),
            ]
        },
        "block_number problem",
        [(2, "implausible"), (3, "backwards"), (4, "inconsistent")],
    ),
    auditing.request_reliability: (
        {
            "fetch_attempts": [
                attempt(1, 1, 4, True),
                attempt(2, 1, 7, False),
                attempt(3, 1, 8, True),
                attempt(4, 2, 1, True),
            ]
        },
        "min_width n_attempts success_rate blocks_per_attempt",
        [(4, 2, 0.5, 2), (8, 1, 1, 8)],
    ),
    prices.market_price_grid: (
        {"trades": [*make_price_series(1, 1500 * 3600, 0.4, 0.6), trade(1, price=0.5)]},
        "hour_start close_price n_trades idle_hours",
        [(NOON_TS + 3600 * idle, 0.5, 0 if idle else 2, idle) for idle in range(1500)]
        + [(NOON_TS + 5_400_000, 0.6, 1, 0)],
    ),
    prices.market_volatility: (
        SMALL_EXCHANGE,
        "market_id trade_date n_trades volatility max_jump max_drawdown",
        [("1", TODAY, 3, math.sqrt(0.13), 0.3, 0.2), ("2", TODAY, 1, 0, 0, 0)],
    ),
    prices.taker_slippage: (
        {
            "trades": [
                *(
                    make_transaction_row(1, at, trade, price=price)
                    for at, price in [(0, 0.4), (1, 0.5), (1, 0.5)]
                ),
                *(
                    make_transaction_row(
                        2, at, trade, price=price, maker_direction="BUY"
                    )
                    for at, price in [(0, 0.4), (1, 0.1)]
                ),
                trade(3),
            ]
        },
        "n_orders n_sweeps token_volume slippage_usd slippage_per_token",
        [(3, 2, 50, 4, 0.08)],
    ),
    prices.price_calibration: (
        SMALL_EXCHANGE,
        "horizon_seconds price_band n_markets mean_price win_rate brier",
        [(60, 7, 1, 0.7, 1, 0.09), (3600, 7, 1, 0.7, 1, 0.09)],
    ),
    prices.event_price_sums: (
        {
            "trades": [
                *make_price_series(1, 3600, 5e6),
                *make_price_series(2, 3600, 0.1, 1e70, 0.4),
            ],
            "markets": [
                market(number, neg_risk=True, event_id="7") for number in (1, 2, 3)
            ],
        },
        "hour_start n_markets n_priced price_sum",
        [
            (NOON_TS, 3, 2, 5_000_000.1),
            (NOON_TS + 3600, 3, 2, 1e70),
            (NOON_TS + 7200, 3, 2, 5_000_000.4),
        ],
    ),
    # Market 1 moves by 1, 2 and -3 tenths. Each of the two markets of the other coin moves by 1, -1 and 0.
    prices.updown_comovement: (
        {
            "trades": [
                *make_price_series(1, 60, 0.4, 0.5, 0.7, 0.4),
                *make_price_series(2, 60, 0.1, 0.2, 0.1, 0.1),
                *make_price_series(3, 60, 0.1, 0.2, 0.1, 0.1),
            ],
            "markets": [
                market(1, event_title=BITCOIN, end_date="noon", **YES_WON),
                market(2, event_title=ETHER, end_date="noon", **YES_WON),
                market(3, event_title=ETHER, end_date="noon"),
                market(4, event_title=ETHER, end_date="night"),
            ],
        },
        "asset_a asset_b n_pairs n_settled n_alike n_moves correlation",
        [("BTC", "ETH", 2, 1, 1, 6, round(-1 / math.sqrt(28), 6))],
    ),
    volume.order_flow_imbalance: (
        SMALL_EXCHANGE,
        "bar_start yes_tokens no_tokens yes_share running_net",
        [
            (NOON_TS, 30, 0, 1, 30),
            (NOON_TS + 1800, 5, 0, 1, 5),
            (NOON_TS + 7200, 0, 4, 0, 26),
        ],
    ),
    volume.volume_rollup: (
        SMALL_EXCHANGE,
        "grain market_id n_trades usd_volume n_wallets",
        [
            ("all", "", 4, 13, 3),
            ("event", "", 4, 13, 3),
            ("market", "1", 3, 12, 2),
            ("market", "2", 1, 1, 2),
        ],
    ),
    volume.updown_round_stats: (
        SMALL_EXCHANGE,
        "n_markets n_settled n_up n_traded n_trades usd_volume",
        [(2, 1, 1, 2, 4, 13)],
    ),
    volume.mint_merge_volume: (
        {
            "trades": [
                *[make_transaction_row(1, 0, trade, token_amount=1)] * 2,
                make_transaction_row(
                    1, 1, trade, token_amount=2, maker_direction="BUY", **NO_TOKEN
                ),
                make_transaction_row(
                    1,
                    2,
                    trade,
                    taker=EXCHANGE_ADDRESS,
                    maker_direction="BUY",
                    price=None,
                ),
                make_transaction_row(1, 3, trade, token_amount=4, **NO_TOKEN),
                make_transaction_row(1, 4, trade, token_amount=8),
                make_transaction_row(1, 5, trade, taker=EXCHANGE_ADDRESS),
                make_transaction_row(1, 6, trade, token_amount=16, taker=None),
            ]
        },
        "kind n_trades token_volume",
        [("merge", 1, 4), ("mint", 1, 2), ("transfer", 1, 1), ("unknown", 2, 24)],
    ),
    volume.order_fill_summary: (
        {
            "order_fills": [
                *[make_transaction_row(1, 0, taker="x")] * 2,
                make_transaction_row(1, 1, taker="X", maker_amount_filled="1" * 19),
                make_transaction_row(9, 0, taker="", taker_amount_filled=None),
                make_transaction_row(10, 0, order_hash=""),
            ]
        },
        "n_fills n_transactions n_takers maker_total taker_total first_block last_block",
        [(3, 2, 1, 20_000_000, 8_000_000, 1, 9)],
    ),
    volume.daily_fees: (
        {
            "order_fills": [
                fill(1, maker_fee="5"),
                fill(1, maker_fee="6"),
                fill(
                    2, event_name=None, maker_fee="-1", taker_fee="2", protocol_fee=None
                ),
                fill(3, contract="Other", maker_fee="9"),
            ]
        },
        "fill_date n_fills maker_fees taker_fees protocol_fees n_unreadable",
        [(TODAY, 2, 5, 2, 0, 1)],
    ),
    wallets.wallet_running_positions: (
        SMALL_EXCHANGE,
        "wallet transaction_hash yes_change yes_exposure cash",
        [
            *(
                ("a", "0x0001", -10, -10, 4),
                ("a", "0x0002", -20, -30, -2),
                ("a", "0x0004", 5, 5, -1),
            ),
            *(
                ("b", "0x0001", 10, 10, -4),
                ("b", "0x0002", 20, 30, 2),
                ("b", "0x0003", 4, 34, 0),
            ),
            ("c", "0x0004", -5, -5, 1),
        ],
    ),
    wallets.wallet_pnl: (
        SMALL_EXCHANGE,
        "wallet market_id settled mark pnl",
        [
            ("a", "1", True, 1, -12),
            ("a", "2", False, 0.2, 0),
            ("b", "1", True, 1, 14),
            ("c", "2", False, 0.2, 0),
        ],
    ),
    wallets.pnl_leaderboard: (
        SMALL_EXCHANGE,
        "place wallet total_pnl n_markets n_won best_market_id",
        [(1, "b", 14, 1, 1, "1"), (2, "a", -12, 1, 0, "1")],
    ),
    wallets.top_holders: (
        {
            "trades": [
                *(trade(n, taker=f"w{n:02d}") for n in range(11)),
                trade(20, taker="w10", token_amount=90),
            ]
        },
        "place wallet holding holding_share n_holders",
        [
            (1, "w10", 100, 0.5, 11),
            *((n + 2, f"w{n:02d}", 10, 0.05, 11) for n in range(9)),
        ],
    ),
    wallets.open_interest: (
        {
            "trades": [
                trade(1),
                trade(1),
                trade(2, taker="c"),
                trade(3, maker="b", taker="a", ts=NOON_TS + 86400),
            ]
        },
        "trade_date open_tokens n_holders",
        [(TODAY, 20, 2), (date(2025, 6, 17), 10, 1)],
    ),
    wallets.wallet_profiles: (
        SMALL_EXCHANGE,
        "wallet n_legs n_markets n_days usd_volume median_usd maker_share buy_share n_sessions",
        [
            ("a", 3, 2, 1, 11, 4, 2 / 3, 2 / 3, 1),
            ("b", 3, 1, 1, 12, 4, 1 / 3, 2 / 3, 2),
            ("c", 1, 1, 1, 1, 1, 1, 0, 1),
        ],
    ),
    wallets.maker_markouts: (
        SMALL_EXCHANGE,
        "wallet horizon_seconds n_trades token_volume markout_usd",
        [
            (wallet, horizon, *figures)
            for wallet, *figures in [("a", 2, 30, -3), ("b", 1, 4, 0), ("c", 1, 5, 0)]
            for horizon in (60, 3600)
        ],
    ),
    # All four training markets stood at 0.4 and were won by YES, so the fifth is expected to be as well.
    models.predict_market_outcome: (
        {
            "trades": [trade(number, market_id=str(number)) for number in range(5)],
            "markets": [
                market(number, end_date=f"2025-07-1{number}T00:00:00Z", **YES_WON)
                for number in range(5)
            ],
        },
        "market_id base_price probability",
        [("4", 0.4, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Start the selected examples, several at a time, since a small query leaves most cores idle."""

    def run(query, folder) -> list:
        tables, columns, _ = EXAMPLES[query]
        return values(
            query(
                spark, write_tables(folder, **dict.fromkeys(INPUT_TABLES, []) | tables)
            ),
            *columns.split(),
        )

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(run, query, tmp_path_factory.mktemp("example"))
        for query in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_worked_example(results, query):
    def to_nine_decimals(rows: list[tuple]) -> list[list]:
        return [
            [round(value, 9) if isinstance(value, float) else value for value in row]
            for row in rows
        ]

    assert to_nine_decimals(results[query].result()) == to_nine_decimals(
        EXAMPLES[query][2]
    )
