"""Tests for streaming queries: interruptions, batch replay, late-arriving data and duplicates."""

import csv
import os
from functools import partial
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from oddsmill.plans.ingestion import ingest_onchain_continue
from oddsmill.plans.markets import refresh_open_markets
from oddsmill.schemas import (
    FETCH_ATTEMPTS,
    FILL_KEY,
    FILLS,
    MARKET_FEED,
    RAW_LOGS,
    TRADES,
)
from oddsmill.sources.staging import StagedRun
from oddsmill.streaming import streams
from tests.tables import (
    attempt,
    fill,
    log_of,
    market,
    response,
    trade,
    values,
    write_rows,
    write_tables,
)


@pytest.fixture
def data(settings, tmp_path) -> str:
    settings("spark.sql.shuffle.partitions", 2)
    return write_tables(
        tmp_path / "the data", markets=[market(1), market(2, closed=True)]
    )


@pytest.fixture
def landing(data) -> Path:
    return Path(data, "raw_logs.parquet")


@pytest.fixture
def land(landing):
    return lambda schema, *rows: write_rows(
        landing / f"{len(list(landing.glob('*.parquet')))}.parquet", schema, rows
    )


@pytest.fixture
def catch_up(spark, landing, data):
    """Return a function that runs a stream until it has processed all available input in the landing directory."""

    def run_stream(follow, **options) -> None:
        if follow in (
            streams.follow_chain,
            streams.follow_trades,
            streams.follow_markets,
        ):
            options["data_dir"] = data
        streams.monitor_query(follow(spark, str(landing), out_dir=data, **options))

    return run_stream


@pytest.fixture
def table(spark, data):
    return lambda name: spark.read.parquet(f"{data}/{name}.parquet")


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the commit", "after the commit"]
)
def test_interrupted_batch_updates_state_exactly_once(
    land, catch_up, table, stop_at, after
):
    land(TRADES, trade(1))
    catch_up(streams.follow_positions)
    land(TRADES, trade(1), trade(2))
    assert stop_at(partial(catch_up, streams.follow_positions), after=after)
    land(TRADES, trade(2), trade(3))
    catch_up(streams.follow_positions)
    assert values(table("wallet_positions"), "wallet", "n_legs", "cash") == [
        ("a", 3, 12),
        ("b", 3, -12),
    ]


def test_chain_stream_handles_batch_replay_and_maintains_previews(
    land, catch_up, table, data, stop_at, caplog
):
    land(RAW_LOGS, log_of(fill(30)), log_of(fill(30)))
    assert stop_at(partial(catch_up, streams.follow_chain), after=True)
    for number in (40, 10):
        land(RAW_LOGS, log_of(fill(number)))
    catch_up(streams.follow_chain, max_files=1)
    assert (
        "after batch 2: {'order_fills': 4, 'trades': 4, 'quant': 4, 'users': 8}"
        in caplog.text
    )
    assert table("users").count() == 8
    with Path(data, "previews", "trades.csv").open(newline="") as file:
        assert [row["block_number"] for row in csv.DictReader(file)] == [
            "10",
            "30",
            "30",
            "40",
        ]


def test_streaming_and_batch_ingestion_resume_from_each_other(
    spark, land, catch_up, table, data
):
    land(RAW_LOGS, log_of(fill(10)))
    ingest_onchain_continue(spark, data, data)
    land(RAW_LOGS, log_of(fill(20)))
    catch_up(streams.follow_chain, first_block=11)
    land(RAW_LOGS, log_of(fill(30)))
    ingest_onchain_continue(spark, data, data)
    assert values(table("trades"), "block_number") == [10, 20, 30]


def test_dedup_keeps_first_arriving_fill_regardless_of_event_time(
    land, catch_up, table, caplog
):
    land(
        FILLS,
        fill(1, maker="first"),
        fill(2, ts=4_000_000_000),
        fill(2, ts=4_000_000_000),
    )
    catch_up(streams.follow_fills)
    land(FILLS, fill(1, maker="second", ts=0), fill(3, ts=0))
    catch_up(streams.follow_fills)
    assert (
        "removed 1 copies from 3 rows" in caplog.text
        and "removed 1 copies from 2 rows" in caplog.text
    )
    actual = values(table("streamed_fills"), "block_number", col("maker") == "first")
    assert actual == [(1, True), (2, False), (3, False)]


def test_replayed_fills_are_deduplicated_without_altering_rows(spark, hostile):
    fills_df = spark.read.parquet(f"{hostile}/order_fills.parquet")
    deduplicated_df = streams.stream_deduplicated_fills(spark, hostile)
    assert values(deduplicated_df, *FILL_KEY) == values(
        fills_df.select(*FILL_KEY).distinct(), *FILL_KEY
    )
    assert deduplicated_df.exceptAll(fills_df).isEmpty()


def test_empty_fill_stream_produces_empty_table(spark, empty):
    assert streams.stream_deduplicated_fills(spark, empty).isEmpty()


def test_multi_file_table_is_streamed_across_restarts(spark, data, monkeypatch):
    calls, follow_trades = [], streams.follow_trades
    monkeypatch.setattr(
        streams,
        "follow_trades",
        lambda *args: calls.append(args) or follow_trades(*args),
    )
    for number in range(7):
        write_rows(
            Path(data, "order_fills.parquet", f"{number}.parquet"),
            FILLS,
            [fill(number)],
        )
    assert values(streams.stream_trade_enrichment(spark, data), "block_number") == list(
        range(7)
    )
    assert len(calls) == 3


def test_multi_file_request_gets_consistent_timestamps_in_single_file_batches(
    land, catch_up, table, data
):
    write_tables(data, block_headers=[{"block_number": 10, "ts": 100}])
    for blocks in ((13, 12), (10, 11)):
        land(RAW_LOGS, *(log_of(fill(block), block_timestamp=None) for block in blocks))
    catch_up(streams.follow_chain, max_files=1)
    assert values(table("order_fills"), "block_number", "ts") == [
        (10, 100),
        (11, 102),
        (12, 104),
        (13, 106),
    ]


def test_stream_reads_all_partition_directories(spark, data):
    for number in range(4):
        write_rows(
            Path(data, "order_fills.parquet", f"day={number}", "0.parquet"),
            FILLS,
            [fill(number)],
        )
    assert values(streams.stream_trade_enrichment(spark, data), "block_number") == list(
        range(4)
    )


def test_reset_checkpoint_is_rejected(spark, land, catch_up, data):
    previous_run = StagedRun(spark, data, data)
    previous_run.save("follow_trades_batch", 5)
    previous_run.commit()
    land(FILLS, fill(1))
    with pytest.raises(StreamingQueryException, match="starts over"):
        catch_up(streams.follow_trades)


def test_late_trade_updates_existing_bar(land, catch_up, table):
    for row in (
        trade(5, price=0.5),
        trade(900_000),
        trade(1, price=0.1),
        trade(5, price=0.5),
    ):
        land(TRADES, row)
    catch_up(streams.follow_bars, max_files=1)
    assert values(table("market_bars"), "open_price", "close_price", "n_trades") == [
        (0.1, 0.5, 2),
        (0.4, 0.4, 1),
    ]


@pytest.mark.parametrize(
    ("follow", "name", "schema", "row_of"),
    [
        (
            streams.follow_bars,
            "market_bars",
            TRADES,
            lambda number, key: trade(number, market_id=str(key), ts=0),
        ),
        (
            streams.follow_ticker,
            "ticker",
            TRADES,
            lambda number, key: trade(number, market_id=str(key)),
        ),
        (
            streams.follow_ledger,
            "pending_ranges",
            FETCH_ATTEMPTS,
            lambda number, key: attempt(number, key, key, False),
        ),
        (streams.follow_markets, "markets", MARKET_FEED, response),
    ],
    ids=["bars", "ticker", "ledger", "markets"],
)
def test_upsert_rewrites_only_file_with_matching_key(
    land, catch_up, table, data, monkeypatch, follow, name, schema, row_of
):
    monkeypatch.setattr(streams, "ROWS_PER_FILE", 10)
    land(schema, *(row_of(number, number) for number in range(100)))
    catch_up(follow)
    files_before = set(Path(data).glob(f"{name}.parquet/*.parquet"))
    land(schema, row_of(500, 55))
    catch_up(follow)
    files_after = set(Path(data).glob(f"{name}.parquet/*.parquet"))
    assert (
        len(files_before - files_after),
        len(files_after - files_before),
        len(files_after),
        table(name).count(),
    ) == (1, 1, 10, 100)


def test_market_refresh_preserves_streamed_versions(spark, land, catch_up, table, data):
    land(MARKET_FEED, response(5, 1, question="newest"))
    catch_up(streams.follow_markets)
    write_tables(data, market_feed=[response(3, 1, "11", question="older lookup")])
    refresh_open_markets(spark, data, data)
    land(MARKET_FEED, response(4, 1, question="late"))
    catch_up(streams.follow_markets)
    assert values(table("markets"), "id", "question") == [("1", "newest"), ("2", "")]


def test_ticker_ignores_duplicates_and_older_trades(land, catch_up, table):
    for row in (
        trade(9, price=0.9),
        trade(9, price=0.9),
        trade(5, price=0.5),
        trade(1, price=0.1),
    ):
        land(TRADES, row)
    catch_up(streams.follow_ticker, max_files=1)
    assert values(table("ticker"), "latest.yes_price", "previous.yes_price") == [
        (0.9, 0.5)
    ]


def test_ledger_inserts_updates_and_deletes_pending_ranges(land, catch_up, table):
    def ingest_and_get_attempt_counts(*rows):
        land(FETCH_ATTEMPTS, *rows)
        catch_up(streams.follow_ledger)
        return values(table("pending_ranges"), "attempts")

    assert ingest_and_get_attempt_counts(
        attempt(1, 5, 9, False), attempt(3, 5, 9, False)
    ) == [2]
    assert ingest_and_get_attempt_counts(
        attempt(2, 5, 9, True), attempt(4, 1, 99, True)
    ) == [1]
    assert ingest_and_get_attempt_counts(attempt(5, 5, 9, True)) == []


def test_late_response_does_not_overwrite_newer_version_or_closed_market(
    land, catch_up, table
):
    land(MARKET_FEED, response(5, 1, closed=True), response(6, 2))
    land(MARKET_FEED, response(1, 1), response(2, 3))
    catch_up(streams.follow_markets, max_files=1)
    assert values(table("markets"), "id", "feed_id") == [
        ("1", 5),
        ("2", None),
        ("3", 2),
    ]


def test_running_stream_picks_up_new_files_and_markets_until_stopped(
    spark, land, landing, table, data
):
    land(RAW_LOGS, log_of(fill(1, maker_asset_id="31")))
    query = streams.follow_chain(
        spark, str(landing), data, data, trigger={"processingTime": "1 second"}
    )
    try:
        query.processAllAvailable()
        write_tables(data, missing_markets=[market(3)])
        land(RAW_LOGS, log_of(fill(2, maker_asset_id="31")))
        query.processAllAvailable()
    finally:
        stop_event = Event()
        stop_event.set()
        streams.monitor_query(query, stop_event)
    assert not query.isActive
    assert values(table("trades"), "block_number", "market_id") == [(1, ""), (2, "3")]


def test_stream_leaves_session_config_unchanged(spark, land, catch_up):
    conf_before = spark.conf.getAll
    land(FILLS, fill(1))
    catch_up(streams.follow_fills)
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    ("follow", "schema", "row_of"),
    [
        (streams.follow_fills, FILLS, fill),
        (streams.follow_bars, TRADES, trade),
        (streams.follow_positions, TRADES, trade),
    ],
    ids=["fills", "bars", "positions"],
)
def test_stream_does_not_use_state_store(
    spark, land, landing, data, follow, schema, row_of
):
    land(schema, *map(row_of, range(500)))
    query = follow(spark, str(landing), data)
    streams.monitor_query(query)
    assert query.lastProgress.stateOperators == [] and not list(
        Path(data).glob("_streams/*/state")
    )


def test_late_duplicate_is_dropped_without_reading_unrelated_batches(
    land, catch_up, table, data, caplog
):
    for start in (0, 100):
        land(FILLS, *map(fill, range(start, start + 100)))
    catch_up(streams.follow_fills, max_files=1)
    oldest_file = min(Path(data).glob("streamed_fills.parquet/*.parquet"))
    original_bytes = oldest_file.read_bytes()
    # Overwrite the file with zeros so that any attempt to read it fails.
    oldest_file.write_bytes(bytes(len(original_bytes)))
    land(FILLS, fill(150, block_number=2_000_000, ts=4_000_000_000), fill(200))
    catch_up(streams.follow_fills)
    oldest_file.write_bytes(original_bytes)
    assert "removed 1 copies from 2 rows" in caplog.text
    assert values(table("streamed_fills"), "block_number") == list(range(201))


def test_trades_are_counted_once_after_dedup_table_compaction(
    land, catch_up, table, data, monkeypatch
):
    monkeypatch.setattr(streams, "BATCHES_PER_COMPACTION", 2)
    for numbers in ([1], [2], [1, 2]):
        land(TRADES, *map(trade, numbers))
    catch_up(streams.follow_bars, max_files=1)
    assert values(table("market_bars"), "n_trades") == [2]
    assert len(list(Path(data).glob("market_bars_trades.parquet/*.parquet"))) == 1


def test_fractional_cents_are_rounded_only_after_summing_across_batches(
    land, catch_up, table
):
    for number in range(2):
        land(TRADES, trade(number, usd_amount=0.004))
    catch_up(streams.follow_positions, max_files=1)
    assert values(table("wallet_positions"), "cash") == [-0.01, 0.01]


@pytest.mark.parametrize("archive", [False, True])
def test_batch_processes_only_requests_marked_complete(
    spark, landing, catch_up, table, data, stop_at, archive
):
    write_tables(data, block_headers=[{"block_number": 10, "ts": 100}])
    run_stream = partial(
        catch_up, streams.follow_chain, markers=True, archive=archive, max_files=1
    )
    for blocks in ((13, 12), (10, 11)):
        logs = [log_of(fill(block), block_timestamp=None) for block in blocks]
        write_rows(landing / "10-19" / f"{blocks[0]}.parquet", RAW_LOGS, logs)
    streams.mark_complete(spark, str(landing), "10-19")
    # Write invalid Parquet to simulate a request that is still being written.
    (landing / "20-29.parquet").write_text("PAR1 and more to come")
    assert stop_at(run_stream, after=True)

    write_rows(landing / "20-29.parquet", RAW_LOGS, [log_of(fill(20, ts=7))])
    streams.mark_complete(spark, str(landing), "20-29.parquet")
    run_stream()
    assert values(table("order_fills"), "block_number", "ts") == [
        (10, 100),
        (11, 102),
        (12, 104),
        (13, 106),
        (20, 7),
    ]
    assert not list(landing.glob("_complete/[!.]*"))
    assert len(list(landing.glob("_consumed/*/[12]0-*" if archive else "[12]0-*"))) == 2


def test_marker_pointing_outside_landing_dir_is_rejected(landing, catch_up):
    (landing / "_complete").mkdir(parents=True)
    (landing / "_complete" / "stray").write_text("../markets.parquet")
    with pytest.raises(StreamingQueryException, match="not directly in"):
        catch_up(streams.follow_chain, markers=True, archive=True)


def test_batch_without_markers_skips_files_older_than_landing_tolerance(
    land, catch_up, table
):
    old_file = Path(land(RAW_LOGS, log_of(fill(10))))
    catch_up(streams.follow_chain)
    # Overwrite the file with zeros so that any attempt to read it fails.
    old_file.write_bytes(bytes(old_file.stat().st_size))
    os.utime(
        old_file, (0, old_file.stat().st_mtime - 2 * streams.LANDING_TIME_TOLERANCE)
    )
    land(RAW_LOGS, log_of(fill(11)))
    catch_up(streams.follow_chain)
    assert values(table("order_fills"), "block_number") == [10, 11]
