"""Tests for batch job side effects: output locations, logging, and recovery after interruption."""

import csv
import math
import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, substring
from pyspark.sql.streaming import StreamingQuery

from oddsmill.plans import (
    auditing,
    cleaning,
    ingestion,
    markets,
    merging,
    processing,
    routines,
)
from oddsmill.schemas import CHAIN_TABLES, FILLS, RAW_LOGS, TRADES
from oddsmill.sources.staging import StagedRun
from oddsmill.streaming import streams
from tests.tables import (
    EXCHANGE_ADDRESS,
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

UPDOWN_TITLE = "Bitcoin Up or Down on July 5"


def write_exchange_tables(folder: Path) -> str:
    """Write test tables where blocks 10 and 12 are stored, 11 was retried, and blocks 13-15 and market 2 are new."""
    fills = [
        fill(10),
        fill(11),
        fill(12, maker_asset_id="21"),
        fill(13),
        fill(14, maker_asset_id="31"),
        fill(15),
    ]
    return write_tables(
        folder,
        order_fills=[fills[0], fills[2]],
        raw_logs=[
            *map(log_of, fills[1:]),
            log_of(fill(16), block_number="pending"),
            log_of(fill(17), block_timestamp=None),
        ],
        markets=[market(1, event_title=UPDOWN_TITLE)],
        market_feed=[
            response(1, 2, events=[{"title": UPDOWN_TITLE}]),
            response(2, 3, asked_token="31"),
        ],
        fetch_attempts=[
            attempt(1, 11, 11, False),
            attempt(2, 11, 13, True),
            attempt(3, 90, 99, False),
        ],
    )


@pytest.fixture
def folder(tmp_path) -> Path:
    """Return the data directory that jobs update in place. Its name contains URI special characters."""
    return tmp_path / "the data+1"


@pytest.fixture
def exchange(folder):
    write_exchange_tables(folder)


@pytest.fixture
def run(spark, folder):
    return lambda job, **options: job(spark, str(folder), str(folder), **options)


@pytest.fixture
def blocks(spark, folder):
    """Return a function that reads block numbers from the tables matching a glob pattern."""

    def read_block_numbers(pattern: str) -> list[int]:
        return values(
            spark.read.schema(FILLS).parquet(
                *map(str, folder.glob(f"{pattern}.parquet"))
            ),
            "block_number",
        )

    return read_block_numbers


def previews(folder: Path) -> list[str]:
    return sorted(path.stem for path in folder.glob("previews/*.csv"))


def read_output_lines(folder: Path) -> list[str]:
    return [
        line
        for path in sorted(folder.glob("part-*"))
        for line in path.read_text().splitlines()
    ]


def test_range_ingestion_writes_session_files_that_merge_once(
    exchange, run, blocks, folder, caplog
):
    assert values(
        run(ingestion.ingest_onchain_range, block_range=(14, 17)), "block_number"
    ) == [14, 15]
    assert "{'order_fills': 2, 'trades': 2, 'quant': 2, 'users': 4}" in caplog.text
    assert "dropped 1 logs without a block and 1 without a time" in caplog.text
    assert previews(folder) == ["order_fills", "quant", "trades", "users"]
    assert (blocks("order_fills"), blocks("trades"), blocks("quant_session_*")) == (
        [10, 12],
        [],
        [14, 15],
    )
    for _ in range(2):
        run(merging.merge_sessions)
        assert (blocks("order_fills"), blocks("users")) == (
            [10, 12, 14, 15],
            [14, 14, 15, 15],
        )
        assert blocks("*_session_*") == []


def test_last_blocks_counts_back_from_max_landed_block_and_merges_directly(
    exchange, run, blocks
):
    assert values(
        run(ingestion.ingest_onchain_range, last_blocks=3, merge=True), "block_number"
    ) == [15]
    assert (blocks("order_fills"), blocks("quant")) == ([10, 12, 15], [15])


@pytest.mark.parametrize(
    "options", [{"block_range": (0, 5)}, {"block_range": (6, 5)}, {"last_blocks": -1}]
)
def test_rejects_invalid_block_ranges(run, options):
    with pytest.raises(ValueError, match="range"):
        run(ingestion.ingest_onchain_range, **options)


def test_interrupted_ingestion_resumes_without_loss_or_duplicates(
    exchange, run, blocks, folder, stop_at
):
    for n_commits in (1, 2):
        assert stop_at(partial(run, ingestion.ingest_onchain_continue), n_commits)
        assert (blocks("order_fills"), run(StagedRun).saved("last_block")) == (
            [10, 12],
            None,
        )
    assert [run(ingestion.ingest_onchain_continue).count() for _ in range(2)] == [3, 0]
    assert (blocks("order_fills"), blocks("quant")) == (
        [10, 12, 13, 14, 15],
        [13, 14, 15],
    )


def test_log_read_prunes_files_but_resolves_timestamps_from_full_requests(
    run, folder, monkeypatch
):
    monkeypatch.setattr("oddsmill.sources.logs.BLOCKS_PER_BUCKET", 1)
    write_tables(folder, block_headers=[{"block_number": 10, "ts": 100}])
    for block in range(10, 15):
        log_without_ts = log_of(fill(block), block_timestamp=None)
        write_rows(
            folder / "raw_logs.parquet" / f"{block}.parquet", RAW_LOGS, [log_without_ts]
        )
    index_df = run(ingestion.index_logs)
    logs_df = ingestion.read_pending_block_logs(
        run(StagedRun), index_df, index_df.filter(col("block_number") > 12)
    )
    pruned_files = list(folder.glob("log_store/*/block_bucket=1[012]/*.parquet"))
    for file in pruned_files:
        # Overwrite the file with zeros so that any attempt to read it fails.
        file.write_bytes(bytes(file.stat().st_size))
    assert (values(logs_df, "ts"), len(pruned_files)) == ([106, 108], 3)


def test_range_adjacent_to_checkpoint_advances_it(exchange, run, blocks):
    previous_run = run(StagedRun)
    previous_run.save("last_block", 12)
    previous_run.commit()
    run(ingestion.ingest_onchain_range, block_range=(13, 14), merge=True)
    run(ingestion.ingest_onchain_continue)
    assert blocks("order_fills") == [10, 12, 13, 14, 15]


def test_refetch_reads_text_files_and_reports_remaining_failures(
    exchange, run, blocks, folder, caplog
):
    (folder / "failed_blocks_1.txt").write_text(
        "11-12\n# stopped\n 12 - 13 \r\n90-99\n13-14\n9-5\n"
    )
    run(routines.refetch_failed_ranges)
    assert "2 ranges have succeeded and 2 still fail" in caplog.text
    assert read_output_lines(folder / "still_failing.txt") == ["13-14", "90-99"]
    assert (blocks("order_fills"), blocks("orderfilled_refetched_*")) == (
        [10, 12],
        [11, 12, 13],
    )
    assert blocks("quant_refetched_*") == [11, 12, 13]


def test_rebuild_resumes_from_checkpoint(exchange, run, blocks):
    run(ingestion.rebuild_updown_fills, first_block=1, last_block=13)
    assert blocks("order_fills") == [11, 13]
    for _ in range(2):
        run(ingestion.rebuild_updown_fills, first_block=1)
        assert (blocks("order_fills"), blocks("backups/*/order_fills")) == (
            [11, 13, 15],
            [10, 12],
        )


@pytest.mark.parametrize("routine", [routines.sync_all, routines.update_all])
def test_routine_interrupted_at_every_stage_matches_uninterrupted_run(
    spark, tmp_path, stop_at, routine
):
    def collect_tables(data_dir: str) -> dict[str, list[str]]:
        tables = {
            path.stem: spark.read.parquet(str(path))
            for path in Path(data_dir).glob("*.parquet")
        }
        # Exclude index metadata: file names and landing times differ between directories.
        return {
            name: sorted(map(str, df.drop("file_id", "filing", "modified").collect()))
            for name, df in tables.items()
            if not name.endswith("_key_index")
        }

    baseline_dir = write_exchange_tables(tmp_path / "calm")
    resumed_dir = write_exchange_tables(tmp_path / "disturbed")
    routine(spark, baseline_dir, baseline_dir)
    expected = collect_tables(baseline_dir)
    assert set(CHAIN_TABLES) <= set(expected)
    n_interruptions = 0
    while stop_at(
        partial(routine, spark, resumed_dir, resumed_dir), n_interruptions + 1
    ):
        n_interruptions += 1
    assert n_interruptions >= 4
    assert collect_tables(resumed_dir) == expected
    routine(spark, resumed_dir, resumed_dir)
    assert collect_tables(resumed_dir) == expected


def test_sync_ingests_retries_and_new_markets_and_can_skip_processing(
    spark, exchange, run, blocks, folder
):
    fills_df = run(routines.sync_all, process=False)
    assert values(fills_df, "block_number", "origin")[:2] == [
        (10, "main"),
        (11, "retry"),
    ]
    assert values(
        spark.read.parquet(f"{folder}/pending_ranges.parquet"), "start_block"
    ) == [11, 90]
    assert blocks("trades") == []
    run(routines.sync_all)
    assert blocks("trades") == [10, 11, 12, 13, 15]


def test_incremental_sync_appends_and_backfills_newly_included_market(
    exchange, run, folder
):
    run(routines.sync_all)
    existing_files = set(folder.glob("order_fills.parquet/*.parquet"))
    new_market_response = response(3, 3, events=[{"title": UPDOWN_TITLE}])
    write_tables(
        folder,
        raw_logs=[log_of(fill(15)), log_of(fill(18))],
        market_feed=[new_market_response],
    )
    assert values(run(routines.sync_all), "block_number") == [14, 18]
    assert existing_files < set(folder.glob("order_fills.parquet/*.parquet"))


def test_session_merge_after_sync_adds_no_duplicates(exchange, run, blocks):
    run(ingestion.ingest_onchain_range, block_range=(13, 13))
    run(routines.sync_all)
    run(merging.merge_sessions)
    assert blocks("trades").count(13) == blocks("order_fills").count(13) == 1


def test_session_merge_after_deduplication_adds_no_duplicates(
    exchange, run, blocks, folder
):
    run(ingestion.ingest_onchain_range, block_range=(13, 13))
    run(merging.merge_fills_dedup)
    run(processing.process_new_fills)
    write_rows(folder / "orderfilled_append.parquet", FILLS, [fill(20)])
    run(merging.merge_sessions)
    assert (blocks("order_fills"), blocks("trades")) == ([10, 12, 13, 20], [10, 12, 13])
    for table, schema in CHAIN_TABLES.items():
        assert all(
            pq.read_schema(file).names == schema.names
            for file in folder.glob(f"{table}.parquet/*.parquet")
        )


def test_incremental_sync_skips_old_files_ingests_late_logs_and_maintains_previews(
    exchange, run, blocks, folder
):
    logs_path = folder / "raw_logs.parquet"
    logs_path.unlink()
    old_file = Path(
        write_rows(
            logs_path / "old.parquet", RAW_LOGS, [log_of(fill(11)), log_of(fill(15))]
        )
    )
    write_rows(logs_path / "unwanted so far.parquet", RAW_LOGS, [log_of(fill(5))])
    write_tables(folder, trades=[trade(1)])
    run(routines.sync_all)

    # Overwrite the file with zeros, preserving its size and mtime, so that any attempt to read it fails.
    original_stat = old_file.stat()
    old_file.write_bytes(bytes(original_stat.st_size))
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    late_fill = fill(30, block_number=11)
    duplicate_in_new_block = fill(10, block_number=19)
    write_rows(
        logs_path / "new.parquet",
        RAW_LOGS,
        map(log_of, (late_fill, duplicate_in_new_block, fill(18))),
    )
    write_tables(
        folder, fetch_attempts=[attempt(1, 11, 11, False), attempt(4, 5, 5, False)]
    )
    assert values(run(routines.sync_all), "block_number") == [5, 11, 18]
    assert blocks("quant") == [1, 5, 10, 11, 11, 12, 15, 18]
    for table in CHAIN_TABLES:
        with (folder / "previews" / f"{table}.csv").open(newline="") as file:
            assert [int(row["block_number"]) for row in csv.DictReader(file)] == blocks(
                table
            )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingestion.ingest_onchain_range, "trades_session_*"),
        (ingestion.ingest_onchain_continue, "trades"),
        (routines.refetch_failed_ranges, "trades_refetched_*"),
        (routines.update_all, "trades"),
        (
            lambda spark, *folders: streams.follow_chain(
                spark, f"{folders[0]}/raw_logs*", *folders
            ),
            "trades",
        ),
        (
            lambda spark, *folders: streams.follow_trades(
                spark, f"{folders[0]}/landed*", *folders
            ),
            "streamed_trades",
        ),
    ],
    ids=["range", "continue", "refetch", "update", "chain", "trades"],
)
def test_stored_filter_is_not_applied_by_default(
    exchange, run, blocks, folder, job, table
):
    write_tables(
        folder,
        failed_ranges=[{"line_text": "14-14"}],
        fetch_attempts=[attempt(1, 14, 14, True)],
    )
    write_rows(folder / "landed.parquet", FILLS, [fill(14, maker_asset_id="31")])
    run(markets.build_updown_filter)
    if isinstance(result := run(job), StreamingQuery):
        streams.monitor_query(result)
    assert 14 in blocks(table)


def test_repeated_refetch_writes_no_duplicate_fills(exchange, run, blocks, folder):
    for line, n_fills in (("11-11", 1), ("11-13", 3)):
        (folder / "failed_blocks_1.txt").write_text(line)
        assert values(run(routines.refetch_failed_ranges), "n_fills") == [n_fills]
    assert (
        blocks("orderfilled_refetched_*")
        == blocks("trades_refetched_*")
        == [11, 12, 13]
    )


def test_incremental_rerun_preserves_files_and_run_numbers(exchange, run, folder):
    write_tables(folder, trades=[trade(1), trade(1)])
    write_rows(folder / "orderfilled_session_1.parquet", FILLS, [fill(3), fill(10)])
    files_per_run = []
    for _ in range(2):
        trades_df = run(processing.process_historical_incremental)
        assert values(trades_df, "block_number", "run_no") == [
            (1, 0),
            (3, 2),
            (10, 1),
            (12, 1),
        ]
        files_per_run.append(set(folder.glob("*.parquet/*.parquet")))
    assert files_per_run[0] <= files_per_run[1]


def test_backfill_updates_all_three_tables_and_preserves_unaffected_files(
    spark, run, folder
):
    no_market = {
        "market_id": "",
        "event_id": "",
        "nonusdc_side": "",
        "maker_asset": "token",
    }
    write_tables(folder, markets=[market(3, event_id="9")])
    unaffected_file = folder / "trades.parquet" / "a.parquet"
    write_rows(unaffected_file, TRADES, [trade(1), trade(2, asset_id="9", **no_market)])
    write_rows(
        folder / "trades.parquet" / "b.parquet",
        TRADES,
        [trade(3), trade(4, asset_id="32", **no_market)],
    )

    def collect_cleaned_tables() -> list:
        return [
            sorted(spark.read.parquet(f"{folder}/{table}.parquet").collect())
            for table in ("quant", "users")
        ]

    run(cleaning.clean_all)
    assert values(run(processing.backfill_trade_markets), "market_id") == [
        "",
        "1",
        "1",
        "3",
    ]
    backfilled_tables = collect_cleaned_tables()
    run(cleaning.clean_all)
    assert (
        backfilled_tables == collect_cleaned_tables()
        and backfilled_tables[1][-1].price == 0.6
    )
    assert unaffected_file.exists()


def test_full_rebuild_resumes_at_next_chunk_and_publishes_only_on_completion(
    run, blocks, folder, stop_at
):
    write_tables(folder, markets=[market(1)], trades=[trade(99)])
    for block in range(3):
        write_rows(
            folder / "order_fills.parquet" / f"{block}.parquet", FILLS, [fill(block)]
        )
    rebuild = partial(run, processing.process_historical_full, chunk_bytes=1)
    rebuild(max_chunks=2)
    assert stop_at(partial(rebuild, max_chunks=1), 2)
    assert blocks("trades") == [99]
    rebuild(max_chunks=0)
    assert (blocks("trades"), blocks("users")) == ([0, 1, 2], [0, 0, 1, 1, 2, 2])
    assert previews(folder) == ["quant", "trades", "users"]
    assert pq.read_table(folder / "users.parquet")["block_number"].to_pylist() == [
        0,
        1,
        2,
        0,
        1,
        2,
    ]


def test_missing_filter_retains_all_trades(exchange, run):
    assert values(
        run(processing.process_updown_trades, build_filter=False), "block_number"
    ) == [10, 12]
    assert values(run(processing.process_updown_trades), "block_number") == [10]
    run(markets.lift_updown_filter)
    assert values(
        run(processing.process_updown_trades, build_filter=False), "block_number"
    ) == [10, 12]


def test_incremental_runs_process_late_fills_exactly_once(
    exchange, run, blocks, folder, stop_at
):
    run(processing.process_historical_full)
    write_rows(
        folder / "orderfilled_session_1.parquet", FILLS, [fill(3), fill(3), fill(10)]
    )
    run(merging.merge_sessions)
    assert stop_at(partial(run, processing.process_new_fills))
    assert [run(processing.process_new_fills).count() for _ in range(2)] == [1, 0]
    assert (blocks("quant"), blocks("users")) == ([3, 10, 12], [3, 3, 10, 10, 12, 12])


def test_recovery_can_be_skipped(spark, exchange, run, folder, caplog):
    write_tables(folder, order_fills=[fill(1), fill(2, maker_asset_id="31")])
    assert values(
        run(processing.process_with_recovery, recover=False), "market_id"
    ) == ["", "1"]
    assert "1 of 2 trades have a market (50.0%)" in caplog.text
    assert values(run(processing.process_with_recovery), "market_id") == ["1", "3"]
    assert values(spark.read.parquet(f"{folder}/missing_markets.parquet"), "id") == [
        "3"
    ]


def test_backfill_matches_rebuild_with_recovered_market(exchange, run, folder, caplog):
    buy_fill = fill(3, maker_asset_id="0", taker_asset_id="32")
    write_tables(
        folder,
        order_fills=[
            fill(1),
            fill(2, maker_asset_id="31"),
            buy_fill,
            fill(4, maker_asset_id="99"),
        ],
    )
    run(processing.process_with_recovery, recover=False)
    run(markets.recover_missing_markets)
    backfilled_rows = sorted(run(processing.backfill_trade_markets).collect())
    assert "found the market of 2 trades; 1 still have none" in caplog.text
    assert backfilled_rows == sorted(run(processing.process_with_recovery).collect())


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (processing.process_historical_full, "order_fills"),
        (cleaning.clean_all, "trades"),
        (markets.refresh_open_markets, "markets"),
        (partial(markets.filter_updown_fills, build_filter=False), "updown_markets"),
    ],
)
def test_missing_input_error_includes_table_name(run, job, table):
    with pytest.raises(FileNotFoundError, match=f"'{table}'"):
        run(job)


def test_market_ingestion_is_idempotent(exchange, run, folder, caplog):
    assert values(run(markets.ingest_new_markets), "id", "is_new") == [
        ("1", False),
        ("2", True),
    ]
    assert "2 markets in all, 1 of them new" in caplog.text
    for from_start in (False, True):
        assert values(
            run(markets.ingest_new_markets, from_start=from_start), "is_new"
        ) == [False, False]
    assert (run(StagedRun).saved("last_feed_id"), previews(folder)) == (2, ["markets"])


def test_market_refresh_is_idempotent_when_token_changes(run, folder, caplog):
    feed = [
        response(1, 1, "11", clobTokenIds=["12", "11"]),
        response(2, 1, "12", closed=True),
    ]
    write_tables(
        folder, markets=[market(1), market(2), market(3, closed=True)], market_feed=feed
    )
    for _ in range(2):
        refreshed_rows = values(run(markets.refresh_open_markets), "token1", "status")
        assert refreshed_rows == [("12", "updated"), ("21", "kept"), ("31", "kept")]
    assert "of 2 open markets, 1 were updated and 0 have closed" in caplog.text


def test_filtering_fills_creates_backup_and_dry_runs_write_nothing(
    exchange, run, blocks, folder, caplog
):
    files_before = set(folder.rglob("*"))
    assert values(
        run(markets.build_updown_filter, preview=True), "asset", "period"
    ) == [("BTC", "daily")]
    assert "BTC daily: 1 markets" in caplog.text
    run(markets.filter_updown_fills, dry_run=True)
    assert "kept 1 of 2 fills (50.0%)" in caplog.text
    assert set(folder.rglob("*")) == files_before
    run(markets.filter_updown_fills)
    assert (blocks("order_fills"), blocks("backups/*/order_fills")) == ([10], [10, 12])
    run(markets.filter_updown_fills, build_filter=False)
    assert (blocks("order_fills"), blocks("backups/*/order_fills")) == (
        [10],
        [10, 10, 12],
    )


def test_skipped_fills_are_processed_after_filter_is_removed(exchange, run):
    run(markets.build_updown_filter)
    run(processing.process_new_fills, use_filter=True)
    run(markets.lift_updown_filter)
    assert values(
        run(processing.process_new_fills, use_filter=True), "block_number"
    ) == [12]


@pytest.mark.parametrize("out", ["the data+1", "elsewhere"])
def test_failed_merge_preserves_inputs_and_rewritten_file_is_merged_again(
    spark, folder, stop_at, out
):
    merge = partial(
        merging.merge_sessions,
        spark,
        write_exchange_tables(folder),
        str(folder.with_name(out)),
    )
    write_rows(folder / "orderfilled_append.parquet", FILLS, [fill(20)])
    # Simulate a truncated Parquet file left by an interrupted run.
    (folder / "orderfilled_session_cut.parquet").write_text("PAR1 and then nothing")
    with pytest.raises(
        ValueError, match="orderfilled_session_cut.parquet is unreadable"
    ):
        merge()
    write_rows(folder / "orderfilled_session_cut.parquet", FILLS, [])
    assert stop_at(merge)
    for _ in range(2):
        assert values(merge(), "block_number") == [10, 12, 20]
    write_rows(folder / "orderfilled_append.parquet", FILLS, [fill(21), fill(22)])
    assert values(merge(), "block_number") == [10, 12, 20, 21, 22]


def test_packed_sessions_merge_once_and_pending_files_require_dedup_merge(
    exchange, run, blocks, folder
):
    common = {"contract": "", "order_hash": "", "log_index": 0, "row_no": 1}
    session_rows = [
        common
        | {
            "source_file": f"orderfilled_{kind}_1.parquet",
            "transaction_hash": kind,
            "block_number": block,
        }
        for kind, block in (("session", "20.0"), ("pending", "21"))
    ]
    write_tables(folder, fill_sessions=session_rows)
    for _ in range(2):
        run(merging.merge_sessions)
        assert blocks("order_fills") == [10, 12, 20]
    run(merging.merge_fills_dedup)
    assert blocks("order_fills") == [10, 12, 20, 21]


def test_merge_rewrites_only_files_added_since_previous_merge(
    exchange, run, blocks, folder, caplog
):
    run(merging.merge_fills_dedup)
    existing_files = set(folder.glob("order_fills.parquet/*.parquet"))
    write_rows(
        folder / "orderfilled_append.parquet",
        FILLS,
        [fill(10, maker=""), fill(20), fill(20)],
    )
    run(merging.merge_sessions)
    run(merging.merge_fills_dedup)
    assert "read 3 rows, wrote 1 and removed 2 copies" in caplog.text
    assert blocks("order_fills") == [10, 12, 20]
    assert existing_files < set(folder.glob("order_fills.parquet/*.parquet"))


def test_compaction_preserves_rows_without_downstream_duplicates(
    exchange, run, blocks, folder
):
    run(routines.sync_all)
    write_rows(folder / "orderfilled_session_1.parquet", FILLS, [fill(20)])
    run(merging.merge_fills_dedup)
    blocks_before = blocks("order_fills")
    run(merging.compact_table, table="order_fills")
    (compacted_file,) = folder.glob("order_fills.parquet/*.parquet")
    assert blocks("order_fills") == blocks_before
    assert values(run(routines.sync_all), "block_number") == [20]
    assert compacted_file.exists()


def test_pattern_order_determines_deduplication_precedence(
    exchange, run, tmp_path, caplog
):
    write_rows(
        tmp_path / "a[1].parquet", FILLS, [fill(10, maker="a"), fill(20, maker="a")]
    )
    write_rows(
        tmp_path / "b.parquet", FILLS, [fill(20, maker="z"), fill(20, maker="b")]
    )
    merged_df = run(
        merging.merge_fills_dedup,
        patterns=[f"{tmp_path}/b.parquet", f"{tmp_path}/*.parquet"],
    )
    assert "read 6 rows, wrote 3 and removed 3 copies" in caplog.text
    assert values(merged_df, "block_number", substring("maker", 1, 2)) == [
        (10, "0x"),
        (12, "0x"),
        (20, "z"),
    ]


def test_cleaning_row_counts_reconcile_and_trial_run_preserves_tables(
    spark, run, blocks, folder
):
    excluded = [
        trade(4, price=math.nan),
        trade(5, price=None, taker=EXCHANGE_ADDRESS),
        trade(6, taker=EXCHANGE_ADDRESS.upper()),
    ]
    write_tables(folder, trades=[trade(3, taker=None), trade(1), trade(1), *excluded])
    metrics = values(
        run(cleaning.clean_all),
        "table_name",
        "output_rows",
        "ratio",
        "no_price_rows",
        "exchange_rows",
    )
    assert metrics == [("quant", 3, 0.5, 2, 1), ("users", 6, 1.0, 2, 1)]
    run(cleaning.clean_all, trial_rows=2)
    assert blocks("quant_trial") == [1, 1]
    users_df = spark.read.parquet(f"{folder}/users.parquet")
    assert [row.wallet for row in users_df.collect()] == ["a", "a", "a", "b", "b", None]
    assert values(run(merging.remove_copies, table="users"), "block_number") == [
        1,
        1,
        3,
        3,
    ]


def test_quarantined_and_valid_fills_reconcile_with_input(spark, run, folder):
    fills = [
        fill(1),
        fill(1),
        fill(2, ts=0),
        fill(3, maker=None, maker_amount_filled="x"),
    ]
    write_tables(folder, order_fills=fills)
    assert values(run(auditing.quarantine_bad_fills), "reason") == [
        "bad_amount",
        "bad_time",
    ]
    union_df = spark.read.schema(FILLS).parquet(
        f"{folder}/quarantined_fills.parquet", f"{folder}/sound_fills.parquet"
    )
    assert [row.asDict() for row in sorted(union_df.collect())] == fills


def test_uncovered_ranges_are_written_as_text(exchange, run, folder):
    run(auditing.uncovered_ranges)
    assert read_output_lines(folder / "uncovered_ranges.txt") == ["14-99"]
