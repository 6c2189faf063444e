"""Check each query with an exact result against its reference SQL on sample, adversarial and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from oddsmill.analytics import (
    network,
    network_sql,
    prices,
    prices_sql,
    volume,
    volume_sql,
    wallets,
    wallets_sql,
)
from oddsmill.plans import (
    auditing,
    auditing_sql,
    cleaning,
    cleaning_sql,
    ingestion,
    ingestion_sql,
    markets,
    markets_sql,
    merging,
    merging_sql,
    processing,
    processing_sql,
    routines,
    routines_sql,
    versions,
    versions_sql,
)
from oddsmill.streaming import streams, streams_sql
from tests.comparing import assert_matches_sql
from tests.tables import LARGE_TABLE_SETTINGS

SQL_BY_QUERY = {
    ingestion.classify_logs: ingestion_sql.LOG_COUNTS_BY_EVENT,
    ingestion.decode_fill_logs: ingestion_sql.DECODED_LOGS,
    ingestion.resolve_block_times: ingestion_sql.BLOCK_TIMESTAMPS,
    ingestion.ingest_onchain_range: ingestion_sql.LANDED_FILLS,
    ingestion.ingest_onchain_continue: ingestion_sql.NEW_BLOCK_TRADES,
    routines.refetch_failed_ranges: routines_sql.REFETCHED_RANGES,
    ingestion.rebuild_updown_fills: ingestion_sql.REBUILT_UPDOWN_FILLS,
    routines.sync_fills: routines_sql.SYNCED_FILLS,
    routines.sync_all: routines_sql.TRADES_ADDED_BY_SYNC,
    routines.sync_previews: routines_sql.PREVIEWS_AFTER_SYNC,
    routines.update_all: routines_sql.QUANT_AFTER_UPDATE,
    routines.rebuild_all: routines_sql.USERS_AFTER_CLEAN_REBUILD,
    versions.restore_fill_table: versions_sql.FILL_TABLE_VERSIONS,
    processing.token_map: processing_sql.TOKEN_MAP,
    markets.missing_tokens: markets_sql.UNKNOWN_TOKENS,
    processing.match_rate: processing_sql.MATCH_RATES,
    processing.process_historical_full: processing_sql.ALL_TRADES,
    processing.process_historical_incremental: processing_sql.TRADES_AFTER_TWO_RUNS,
    processing.process_updown_trades: processing_sql.UPDOWN_TRADES,
    processing.process_with_recovery: processing_sql.TRADES_AFTER_RECOVERY,
    processing.process_snapshot: processing_sql.SNAPSHOT_TRADES,
    processing.backfill_trade_markets: processing_sql.BACKFILLED_TRADES,
    markets.flatten_market_feed: markets_sql.FLATTENED_FEED,
    markets.ingest_new_markets: markets_sql.EXTENDED_MARKETS,
    markets.refresh_open_markets: markets_sql.REFRESHED_MARKETS,
    markets.recover_missing_markets: markets_sql.RECOVERED_MARKETS,
    markets.build_updown_filter: markets_sql.UPDOWN_MARKETS,
    markets.updown_preview: markets_sql.UPDOWN_SHARES,
    markets.filter_updown_fills: markets_sql.UPDOWN_FILLS,
    markets.token_answer_lookup: markets_sql.TOKEN_ANSWERS,
    markets.market_history: markets_sql.MARKET_VERSIONS,
    markets.market_settlement: markets_sql.SETTLEMENTS,
    markets.overdue_markets: markets_sql.OVERDUE_MARKETS,
    markets.token_conflicts: markets_sql.CONFLICTING_TOKENS,
    cleaning.clean_quant: cleaning_sql.QUANT,
    cleaning.clean_users: cleaning_sql.USERS,
    cleaning.published_quant: cleaning_sql.SLIM_QUANT,
    cleaning.sort_users: cleaning_sql.SORTED_USERS,
    cleaning.sort_quant: cleaning_sql.SORTED_QUANT,
    cleaning.latest_trades_preview: cleaning_sql.LATEST_TRADES,
    cleaning.keyword_spot_check: cleaning_sql.LATEST_BTC_TRADES,
    merging.merge_snapshot_shards: merging_sql.SNAPSHOT_FILLS,
    merging.snapshot_overlap: merging_sql.SHARD_OVERLAPS,
    merging.merge_drifted_fills: merging_sql.MAIN_AND_ALIGNED_FILLS,
    merging.merge_sessions: merging_sql.CONSOLIDATED_FILLS,
    merging.merge_fills_dedup: merging_sql.DEDUPLICATED_FILLS,
    merging.merge_report: merging_sql.MERGE_STATS,
    merging.merge_idempotency: merging_sql.TWO_MERGE_DIFF,
    auditing.high_water_mark: auditing_sql.CHECKPOINT_STATUS,
    auditing.pending_ranges: auditing_sql.PENDING_RANGES,
    auditing.uncovered_ranges: auditing_sql.UNCOVERED_RANGES,
    auditing.block_gaps: auditing_sql.BLOCK_GAPS,
    auditing.rebuild_checks: auditing_sql.ACCEPTANCE_CHECKS,
    auditing.quarantine_bad_fills: auditing_sql.INVALID_FILLS,
    auditing.chain_cross_check: auditing_sql.CHAIN_RECONCILIATION,
    auditing.reconcile_transactions: auditing_sql.TRANSACTION_BALANCES,
    auditing.block_time_conflicts: auditing_sql.SUSPECT_BLOCK_TIMES,
    auditing.request_reliability: auditing_sql.SUCCESS_BY_RANGE_WIDTH,
    prices.market_bars: prices_sql.BARS,
    prices.market_price_grid: prices_sql.HOURLY_GRID,
    prices.rolling_vwap: prices_sql.TRAILING_VWAP,
    prices.market_volatility: prices_sql.DAILY_VOLATILITY,
    prices.taker_slippage: prices_sql.SLIPPAGE,
    prices.price_calibration: prices_sql.CALIBRATION,
    prices.event_price_sums: prices_sql.EVENT_PRICE_SUMS,
    prices.updown_comovement: prices_sql.COIN_COMOVEMENT,
    volume.mint_merge_volume: volume_sql.VOLUME_BY_MATCH_TYPE,
    volume.order_flow_imbalance: volume_sql.TAKER_FLOW,
    volume.volume_rollup: volume_sql.VOLUME_BY_GRAIN,
    volume.updown_round_stats: volume_sql.UPDOWN_ACTIVITY,
    volume.order_fill_summary: volume_sql.ORDER_TOTALS,
    volume.daily_fees: volume_sql.FEE_TOTALS,
    network.similar_markets: network_sql.MARKET_OVERLAPS,
    wallets.wallet_positions: wallets_sql.POSITIONS,
    wallets.wallet_running_positions: wallets_sql.RUNNING_POSITIONS,
    wallets.wallet_pnl: wallets_sql.MARKED_POSITIONS,
    wallets.wallet_equity_curve: wallets_sql.EQUITY_CURVES,
    wallets.pnl_leaderboard: wallets_sql.TOP_EARNERS,
    wallets.wallet_fifo_pnl: wallets_sql.FIFO_PROFITS,
    wallets.top_holders: wallets_sql.LARGEST_HOLDERS,
    wallets.open_interest: wallets_sql.OPEN_INTEREST,
    wallets.wallet_profiles: wallets_sql.PROFILES,
    wallets.wallet_retention: wallets_sql.RETENTION,
    wallets.maker_markouts: wallets_sql.MARKOUTS,
    wallets.round_trip_trades: wallets_sql.REVERSED_TRADES,
    streams.stream_tail_fanout: streams_sql.ROWS_PER_BLOCK_WINDOW,
    streams.stream_trade_enrichment: processing_sql.ALL_TRADES,
    streams.stream_market_bars: streams_sql.FIVE_MINUTE_BARS,
    streams.stream_wallet_positions: wallets_sql.POSITIONS,
    streams.stream_latest_prices: streams_sql.LATEST_PRICES,
    streams.stream_pending_ledger: auditing_sql.PENDING_RANGES,
    streams.stream_market_upsert: streams_sql.UPSERTED_MARKETS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, hostile, empty):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    large_table_session = spark.newSession()
    for name, value in LARGE_TABLE_SETTINGS.items():
        large_table_session.conf.set(name, value)
    setups = {
        "sample": (spark, samples / "sf0.01"),
        "hostile": (large_table_session, hostile),
        "empty": (spark, empty),
    }

    def compare(tables: str, query) -> int:
        session, data_dir = setups[tables]
        return assert_matches_sql(
            query(session, str(data_dir)), SQL_BY_QUERY[query], data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["query"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "hostile", "empty"])
def test_query_matches_reference_sql(comparisons, tables, query):
    n_rows = comparisons[tables, query].result()
    assert n_rows > 0 or tables == "empty"
