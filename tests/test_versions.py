"""Tests for table snapshots: read isolation, commit conflict detection, and version restore."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest

from oddsmill.analytics import wallets
from oddsmill.plans import markets, merging, processing, routines, versions
from oddsmill.schemas import CHAIN_TABLES, FILLS, TRADES
from oddsmill.sources.snapshots import ConflictError, get_table_paths
from oddsmill.sources.staging import PLAIN_TABLES_SETTING, StagedRun
from tests.tables import fill, market, trade, values, write_rows, write_tables
from tests.test_jobs import UPDOWN_TITLE, write_exchange_tables
from tests.test_staging import stage_blocks


@pytest.fixture(params=["true", "false"], ids=["with plain tables", "versions only"])
def any_storage(request, settings) -> None:
    """Simulate file systems with and without hard link support."""
    settings(PLAIN_TABLES_SETTING, request.param)


def read_block_numbers(paths: list[str]) -> list[int]:
    tables = (pq.read_table(path.removeprefix("file:")) for path in paths)
    return sorted(row["block_number"] for table in tables for row in table.to_pylist())


def commit(
    spark, data_dir: str, stage_name: str, *blocks: int, table: str = "order_fills"
) -> None:
    run = StagedRun(spark, data_dir, data_dir)
    stage_blocks(getattr(run, stage_name), table, *blocks)
    run.commit()


@pytest.mark.parametrize("is_first_commit", [True, False])
def test_multi_table_commit_is_atomic_when_interrupted_at_any_step(
    spark, any_storage, tmp_path, stop_at, is_first_commit
):
    old, new, observed = ([1], [7]), ([2], [7, 8]), []
    for n_moves in count(1):
        data_dir = write_tables(
            tmp_path / str(n_moves), order_fills=[fill(1)], trades=[fill(7)]
        )
        if not is_first_commit:
            commit(spark, data_dir, "replacements", 1)
            commit(spark, data_dir, "replacements", 7, table="trades")
        run = StagedRun(spark, data_dir, data_dir)
        stage_blocks(run.replacements, "order_fills", 2)
        stage_blocks(run.additions, "trades", 8)
        was_interrupted = stop_at(run.commit, n_moves, step="_move")
        observed.append(
            tuple(
                read_block_numbers(get_table_paths(spark, data_dir, table))
                for table in ("order_fills", "trades")
            )
        )
        if not was_interrupted:
            break
    assert observed == [old] * observed.count(old) + [new] * observed.count(new) and (
        observed[0],
        observed[-1],
    ) == (old, new)


def test_snapshot_read_is_isolated_from_later_commits(spark, any_storage, tmp_path):
    data_dir = str(tmp_path)
    commit(spark, data_dir, "additions", 1)
    snapshot_df = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )
    commit(spark, data_dir, "additions", 2)
    commit(spark, data_dir, "replacements", 3)
    assert values(snapshot_df, "block_number") == [1]
    assert read_block_numbers(get_table_paths(spark, data_dir, "order_fills")) == [3]


def test_concurrent_reader_never_sees_partial_writes(spark, any_storage, tmp_path):
    data_dir = write_tables(tmp_path, order_fills=[fill(0), fill(0)])
    versions.adopt_table(spark, data_dir, "order_fills")
    with ThreadPoolExecutor() as pool:
        write_future = pool.submit(
            lambda: [
                commit(spark, data_dir, "replacements", n, n) for n in range(1, 15)
            ]
        )
        observed = []
        while not write_future.done():
            observed.append(
                read_block_numbers(get_table_paths(spark, data_dir, "order_fills"))
            )
        write_future.result()
    assert (
        observed == sorted(observed)
        and all(first == second for first, second in observed)
        and observed[0] != observed[-1]
    )


@pytest.mark.parametrize("stage_name", ["replacements", "additions"])
def test_conflicting_commit_is_rejected_atomically(
    spark, any_storage, tmp_path, stage_name
):
    data_dir = write_tables(tmp_path, order_fills=[fill(1)])
    stage_blocks(data_dir, "orderfilled_session_1", 5)
    stale_run = StagedRun(spark, data_dir, data_dir)
    stage_blocks(getattr(stale_run, stage_name), "order_fills", 5)
    stage_blocks(stale_run.additions, "trades", 5)
    stale_run.set_aside(*stale_run.paths("orderfilled_session_1"))
    stale_run.save("last_block", 5)
    commit(spark, data_dir, "replacements", 2)
    with pytest.raises(ConflictError, match="order_fills"):
        stale_run.commit()

    next_run = StagedRun(spark, data_dir, data_dir)
    table_blocks = [
        read_block_numbers(next_run.paths(table, False))
        for table in ("order_fills", "trades", "orderfilled_session_1")
    ]
    assert (table_blocks, next_run.saved("last_block")) == ([[2], [], [5]], None)


def test_commit_is_rejected_if_input_was_rewritten_externally(spark, tmp_path):
    data_dir = write_tables(tmp_path, order_fills=[fill(1)])
    run = StagedRun(spark, data_dir, data_dir)
    run.paths("order_fills")
    stage_blocks(run.replacements, "order_fills", 5)
    write_tables(data_dir, order_fills=[fill(1), fill(2)])
    with pytest.raises(ConflictError):
        run.commit()


def test_exactly_one_concurrent_writer_commits_per_table(spark, any_storage, tmp_path):
    data_dir, barrier = str(tmp_path), Barrier(6)

    def try_commit(writer_id: int) -> bool:
        run = StagedRun(spark, data_dir, data_dir)
        stage_blocks(run.replacements, f"table_{writer_id % 2}", writer_id)
        barrier.wait()
        try:
            run.commit()
        except ConflictError:
            return False
        return True

    with ThreadPoolExecutor(6) as pool:
        committed_ids = [
            writer_id
            for writer_id, committed in enumerate(pool.map(try_commit, range(6)))
            if committed
        ]
    assert (
        read_block_numbers(
            get_table_paths(spark, data_dir, "table_0")
            + get_table_paths(spark, data_dir, "table_1")
        )
        == committed_ids
    )
    assert len(committed_ids) == 2


def test_external_append_to_plain_table_is_visible_and_versioned(spark, tmp_path):
    data_dir = str(tmp_path)
    commit(spark, data_dir, "replacements", 1)
    write_rows(tmp_path / "order_fills.parquet" / "by hand.parquet", FILLS, [fill(2)])
    assert read_block_numbers(get_table_paths(spark, data_dir, "order_fills")) == [1, 2]
    commit(spark, data_dir, "replacements", 3)
    history = values(
        versions.table_history(spark, data_dir, "order_fills"),
        "version_no",
        "operation",
        "n_files",
    )
    assert history == [(0, "replace", 1), (1, "load", 2), (2, "replace", 1)]


def test_restore_copies_no_files_and_next_sync_backfills_missing_blocks(
    spark, any_storage, tmp_path
):
    original_dir = write_exchange_tables(tmp_path / "first")
    routines.sync_fills(spark, original_dir, original_dir)
    markets.filter_updown_fills(spark, original_dir, original_dir)
    data_dir = str(shutil.move(original_dir, tmp_path / "moved"))
    stored_files = set(Path(data_dir).glob("_versions/*/order_fills.parquet/*.parquet"))

    for version_no, expected_blocks in (
        (1, [10, 11, 12, 13, 14, 15]),
        (2, [10, 11, 13, 15]),
        (0, [10, 12]),
    ):
        versions.restore_table(spark, data_dir, "order_fills", version_no)
        assert (
            read_block_numbers(get_table_paths(spark, data_dir, "order_fills"))
            == expected_blocks
        )
    assert (
        set(Path(data_dir).glob("_versions/*/order_fills.parquet/*.parquet"))
        == stored_files
    )
    history = versions.table_history(spark, data_dir, "order_fills").collect()
    assert [row.operation for row in history] == [
        "load",
        "sync",
        "filter",
        "restore",
        "restore",
        "restore",
    ]
    assert values(routines.sync_fills(spark, data_dir, data_dir), "block_number") == [
        10,
        11,
        12,
        13,
        14,
        15,
    ]


def test_jobs_run_on_hadoop_file_system_without_hard_links(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./data",
        f"file://{write_exchange_tables(tmp_path)}",
    )
    data_dir = "viewfs://remote/data"
    write_rows(
        tmp_path / "trades.parquet" / "day=1" / "copies.parquet",
        TRADES,
        [trade(1), trade(1)],
    )
    write_rows(
        tmp_path / "trades.parquet" / "day=2" / "sound.parquet", TRADES, [trade(2)]
    )
    assert values(merging.remove_copies(spark, data_dir, data_dir), "block_number") == [
        1,
        2,
    ]
    assert values(
        processing.process_historical_full(spark, data_dir, data_dir), "block_number"
    ) == [10, 12]
    assert values(routines.sync_all(spark, data_dir, data_dir), "block_number") == [
        11,
        13,
        15,
    ]
    assert values(wallets.wallet_positions(spark, data_dir), "n_legs") == [4, 4]
    assert not any((tmp_path / f"{table}.parquet").exists() for table in CHAIN_TABLES)
    versions.restore_table(spark, data_dir, "trades", 0)
    assert values(
        spark.read.parquet(*get_table_paths(spark, data_dir, "trades")), "block_number"
    ) == [1, 1, 2]


def test_deleting_unused_files_preserves_current_version_and_invalidates_expired_versions(
    spark, any_storage, tmp_path
):
    data_dir = str(tmp_path / "data")
    for block in (1, 2):
        commit(spark, data_dir, "additions", block)
    merging.compact_table(spark, data_dir, data_dir, "order_fills")
    commit(spark, data_dir, "additions", 3)
    assert versions.unused_files(spark, data_dir, keep=3).isEmpty()
    unused_paths = values(versions.unused_files(spark, data_dir, keep=2), "path")
    assert read_block_numbers(unused_paths) == [1, 2]

    for path in unused_paths:
        Path(path.removeprefix("file:")).unlink()
    versions.export_table(spark, data_dir, "order_fills", f"{tmp_path}/export")
    assert read_block_numbers([f"{tmp_path}/export"]) == [1, 2, 3]
    with pytest.raises(FileNotFoundError, match="has lost 2 files"):
        versions.restore_table(spark, data_dir, "order_fills", 1)
    with pytest.raises(ValueError, match="no version 9"):
        versions.restore_table(spark, data_dir, "order_fills", 9)


@pytest.mark.parametrize(
    ("version_no", "restored"),
    [(0, (5, 3, 3, 0)), (1, (3, 3, 1, 0)), (2, (2, 2, 0, 0))],
)
def test_restored_version_stats_need_no_extra_scan(
    spark, tmp_path, version_no, restored
):
    fills = [
        fill(1),
        fill(1),
        fill(1, maker=None),
        fill(2, transaction_hash=None),
        fill(3, maker_asset_id=None),
    ]
    data_dir = write_tables(
        tmp_path, order_fills=fills, markets=[market(1, event_title=UPDOWN_TITLE)]
    )
    stats_df = versions.restore_fill_table(spark, data_dir, version_no)
    assert (
        stats_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 3
    )
    assert values(stats_df, *stats_df.columns) == [
        (0, "load", 5, 3, 5, 0),
        (1, "merge", 3, 3, 0, 2),
        (2, "filter", 2, 2, 0, 1),
        (3, "restore", *restored),
    ]


@pytest.mark.parametrize(
    ("tokens", "title", "n_kept"),
    [
        (["11", "11", "21", None], UPDOWN_TITLE, 2),
        (["11"], "", 0),
        ([], UPDOWN_TITLE, 0),
    ],
)
def test_filter_logs_row_counts_without_rescanning_new_version(
    spark, as_if_large, tmp_path, monkeypatch, caplog, tokens, title, n_kept
):
    fills = [fill(1, maker_asset_id=token) for token in tokens]
    data_dir = write_tables(
        tmp_path, order_fills=fills, markets=[market(1, event_title=title)]
    )
    dataframe_class = type(spark.range(0))
    count_calls = []
    original_count = dataframe_class.count
    monkeypatch.setattr(
        dataframe_class,
        "count",
        lambda df: count_calls.append(df) or original_count(df),
    )
    assert (
        len(markets.filter_updown_fills(spark, data_dir, data_dir).collect()) == n_kept
    )
    assert f"kept {n_kept} of {len(fills)} fills" in caplog.text
    assert len(count_calls) == 1
