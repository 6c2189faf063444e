"""Tests for staged runs: commit visibility, recovery from interrupted commits and preservation of existing data."""

import csv
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest

from oddsmill.plans.cleaning import latest_trades_preview
from oddsmill.schemas import FILLS, TRADES
from oddsmill.sources import staging
from oddsmill.sources.staging import StagedRun, prepare_checkpoint_dir, scratch_folder
from tests.tables import fill, trade, write_rows, write_tables


def stage_blocks(directory: str, table: str, *blocks: int) -> None:
    write_rows(
        Path(directory.removeprefix("file:"), f"{table}.parquet", "part-0.parquet"),
        FILLS,
        map(fill, blocks),
    )


def read_stored_blocks(run: StagedRun, table: str) -> list[int]:
    arrow_tables = (
        pq.read_table(path.removeprefix("file:"))
        for path in run.paths(table, required=False)
    )
    return sorted(
        block
        for arrow_table in arrow_tables
        for block in arrow_table["block_number"].to_pylist()
    )


def test_commit_publishes_rows_and_progress_together(spark, tmp_path):
    data_dir = write_tables(tmp_path, order_fills=[fill(1)])
    run = StagedRun(spark, data_dir, data_dir)
    stage_blocks(run.additions, "order_fills", 2, 3)
    run.save("block", 3)
    other_run = StagedRun(spark, data_dir, data_dir)
    assert (read_stored_blocks(other_run, "order_fills"), other_run.saved("block")) == (
        [1],
        None,
    )
    run.commit()
    assert (read_stored_blocks(other_run, "order_fills"), other_run.saved("block")) == (
        [1, 2, 3],
        3,
    )
    assert spark.read.parquet(f"{data_dir}/order_fills.parquet").count() == 3


def test_commit_is_atomic_when_interrupted_at_any_move(spark, tmp_path, stop_at):
    for n_moves in count(1):
        data_dir = write_tables(
            tmp_path / str(n_moves), order_fills=[fill(1)], trades=[trade(7)]
        )
        stage_blocks(data_dir, "session", 2)
        run = StagedRun(spark, data_dir, data_dir)
        stage_blocks(run.additions, "order_fills", 2)
        stage_blocks(run.replacements, "trades", 8)
        run.set_aside(*run.paths("session"))
        run.save("block", 2)
        was_interrupted = stop_at(run.commit, n_moves, step="_move")

        rerun = StagedRun(spark, data_dir, data_dir)
        actual = [
            read_stored_blocks(rerun, table)
            for table in ("order_fills", "trades", "session")
        ], rerun.saved("block")
        assert actual == (
            ([[1], [7], [2]], None) if n_moves == 1 else ([[1, 2], [8], []], 2)
        )
        if not was_interrupted:
            break
    assert n_moves > 6


def test_slow_commit_is_not_taken_over_while_lease_is_active(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "HEARTBEAT_SECONDS", 0.05)
    monkeypatch.setattr(staging, "LEASE_SECONDS", 1.5)
    data_dir = write_tables(tmp_path, trades=[trade(7)])
    run = StagedRun(spark, data_dir, data_dir)
    commit_started = Event()
    move_targets = []
    stage_blocks(run.replacements, "trades", 8)

    def move_with_delay(source: str, target: str) -> None:
        StagedRun._move(run, source, target)
        move_targets.append(target)
        commit_started.set()
        time.sleep(1)

    monkeypatch.setattr(run, "_move", move_with_delay)
    with ThreadPoolExecutor() as pool:
        commit_future = pool.submit(run.commit)
        commit_started.wait()
        assert read_stored_blocks(StagedRun(spark, data_dir, data_dir), "trades") == [8]
        commit_future.result()
    assert move_targets[-1].endswith(f"{data_dir}/trades.parquet")


def test_writer_resuming_after_lease_takeover_does_not_corrupt_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "LEASE_SECONDS", 0)
    for n_moves in range(1, 9):
        data_dir = write_tables(
            tmp_path / str(n_moves), order_fills=[fill(1)], trades=[trade(7)]
        )
        stage_blocks(data_dir, "session", 2)
        run, move_counter = StagedRun(spark, data_dir, data_dir), count()
        stage_blocks(run.additions, "order_fills", 2)
        stage_blocks(run.replacements, "trades", 8)
        stage_blocks(run.replacements, "users", 9)
        run.set_aside(*run.paths("session"))

        def move_with_takeover(source: str, target: str) -> None:
            if next(move_counter) == n_moves:
                StagedRun(spark, data_dir, data_dir)
            StagedRun._move(run, source, target)

        monkeypatch.setattr(run, "_move", move_with_takeover)
        run.commit()
        assert next(move_counter) > n_moves or n_moves == 8
        actual = [
            read_stored_blocks(run, table)
            for table in ("order_fills", "trades", "users", "session")
        ]
        assert actual == [[1, 2], [8], [9], []]


def test_commit_succeeds_when_file_to_archive_is_missing(spark, tmp_path):
    run = StagedRun(spark, str(tmp_path), str(tmp_path))
    stage_blocks(run.additions, "order_fills", 2)
    run.set_aside(f"{run.out_dir}/taken_by_someone_else.parquet")
    run.commit()
    assert read_stored_blocks(run, "order_fills") == [2]


def test_replaced_table_is_archived(spark, tmp_path):
    data_dir = write_tables(tmp_path, order_fills=[fill(1)])
    run = StagedRun(spark, data_dir, data_dir)
    stage_blocks(run.replacements, "order_fills", 2)
    run.commit()
    (archived_path,) = tmp_path.glob("_archive/*/order_fills.parquet")
    assert pq.read_table(archived_path).to_pylist() == [fill(1)]


def test_separate_output_dir_leaves_data_dir_unchanged(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", order_fills=[fill(1)], trades=[trade(7)])
    files_before = {path: path.read_bytes() for path in Path(data_dir).rglob("*")}
    run = StagedRun(spark, data_dir, str(tmp_path / "out"))
    stage_blocks(run.additions, "order_fills", 2)
    stage_blocks(run.replacements, "trades", 8)
    run.set_aside(*run.paths("trades"))
    run.commit()
    assert (
        read_stored_blocks(run, "order_fills"),
        read_stored_blocks(run, "trades"),
    ) == ([1, 2], [8])
    assert {
        path: path.read_bytes() for path in Path(data_dir).rglob("*")
    } == files_before


def test_missing_table_error_includes_table_name(spark, tmp_path):
    run = StagedRun(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="order_fills"):
        run.paths("order_fills")
    assert run.paths("order_fills", required=False) == []


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert prepare_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_preview_writes_latest_rows_to_single_csv_and_preserves_text(spark, tmp_path):
    question = ' "Quoted", with\na break, a back\\slash and 🎏 '
    data_dir = write_tables(
        tmp_path,
        trades=[trade(number, question=question) for number in reversed(range(1200))],
    )
    for _ in range(2):
        latest_trades_preview(spark, data_dir, data_dir)
    with (tmp_path / "previews" / "trades.csv").open(
        newline="", encoding="utf-8"
    ) as file:
        rows = list(csv.DictReader(file))
    assert list(rows[0]) == TRADES.names
    assert [int(row["block_number"]) for row in rows] == list(range(200, 1200))
    assert {row["question"] for row in rows} == {question}
    assert [entry.name for entry in tmp_path.glob("previews/[!.]*")] == ["trades.csv"]
