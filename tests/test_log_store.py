"""Tests for the log store: partition pruning and handling of copied, rewritten or deleted files."""

import os
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from oddsmill.plans import ingestion, merging, routines
from oddsmill.schemas import CHAIN_TABLES, RAW_LOGS
from oddsmill.settings import FILL_SIGNATURE_SETTING
from oddsmill.sources import logs
from oddsmill.sources.snapshots import get_table_paths
from oddsmill.sources.staging import StagedRun
from tests.tables import fill, log_of, market, values, write_rows, write_tables
from tests.test_jobs import UPDOWN_TITLE, write_exchange_tables


@pytest.fixture
def land(tmp_path):
    def write_log_file(name: str, *blocks: int) -> Path:
        return Path(
            write_rows(
                tmp_path / "raw_logs.parquet" / name,
                RAW_LOGS,
                [log_of(fill(n)) for n in blocks],
            )
        )

    return write_log_file


@pytest.fixture
def read(spark, tmp_path):
    def index_and_read_logs(predicate=None):
        index_df = logs.index_logs(spark, str(tmp_path), str(tmp_path))
        pending_df = index_df if predicate is None else index_df.filter(predicate)
        return ingestion.read_pending_block_logs(
            StagedRun(spark, str(tmp_path), str(tmp_path)), index_df, pending_df
        )

    return index_and_read_logs


@pytest.fixture(scope="module")
def relocated(spark, tmp_path_factory) -> str:
    """Index a directory's logs, copy it with fresh mtimes, move the original, and return the copy's path."""
    base_dir = tmp_path_factory.mktemp("relocated")
    original_dir = write_exchange_tables(base_dir / "original")
    write_tables(original_dir, failed_ranges=[{"line_text": "11-13"}])
    logs.index_logs(spark, original_dir, original_dir)
    shutil.copytree(original_dir, base_dir / "a copy", copy_function=shutil.copyfile)
    shutil.move(original_dir, base_dir / "moved")
    return str(base_dir / "a copy")


@pytest.mark.parametrize(
    ("job", "options", "column", "expected"),
    [
        (ingestion.ingest_onchain_range, {}, "block_number", [11, 12, 13, 14, 15]),
        (ingestion.ingest_onchain_continue, {}, "block_number", [13, 14, 15]),
        (
            ingestion.rebuild_updown_fills,
            {"first_block": 1},
            "block_number",
            [11, 13, 15],
        ),
        (routines.refetch_failed_ranges, {}, "n_fills", [3]),
        (routines.sync_all, {}, "block_number", [10, 11, 12, 13, 15]),
        (routines.update_all, {}, "block_number", [10, 12, 13, 14, 15]),
    ],
    ids=["range", "continue", "rebuild", "refetch", "sync", "update"],
)
def test_copied_directory_returns_same_rows(
    spark, relocated, caplog, job, options, column, expected
):
    assert values(job(spark, relocated, **options), column) == expected
    assert "filed 0 of 1 landed files" in caplog.text


def test_moved_directory_returns_same_rows_without_rescanning_landed_files(
    spark, relocated, caplog
):
    moved_dir = str(Path(relocated).with_name("moved"))
    assert values(
        ingestion.ingest_onchain_continue(spark, moved_dir, moved_dir), "block_number"
    ) == [13, 14, 15]
    assert "landed files" not in caplog.text


def test_packed_sessions_are_not_merged_again_in_copied_directory(spark, tmp_path):
    session = {
        "source_file": "orderfilled_append.parquet",
        "row_no": 1,
        "transaction_hash": "x",
        "block_number": "20",
    }
    original_dir = write_tables(
        tmp_path / "first", order_fills=[fill(1)], fill_sessions=[session]
    )
    merging.merge_sessions(spark, original_dir, original_dir)
    copied_dir = str(
        shutil.copytree(original_dir, tmp_path / "copy", copy_function=shutil.copyfile)
    )
    assert values(
        merging.merge_sessions(spark, copied_dir, copied_dir), "block_number"
    ) == [1, 20]


def test_block_range_is_pushed_down_as_partition_filter(land, read, settings, capsys):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    land("all.parquet", 5, 100_005, 100_006, 200_005)
    logs_df = read(col("block_number").between(100_006, 200_000))
    assert values(logs_df, "block_number") == [100_005, 100_006]
    logs_df.explain()
    assert re.search(
        r"PartitionFilters: \[[^]]*block_bucket#\d+L = 1\b", capsys.readouterr().out
    )


def test_rewritten_renamed_and_expired_files_cause_no_loss_or_duplicates(
    land, read, caplog
):
    rewritten = land("a.parquet", 1)
    renamed = land("day=1/b.parquet", 2)
    expired = land("c.parquet", 3)
    assert values(read(), "block_number") == [1, 2, 3]
    original_size = rewritten.stat().st_size
    os.utime(land("a.parquet", 4), (0, 1))
    assert rewritten.stat().st_size == original_size
    renamed.rename(renamed.with_name("b 2.parquet"))
    expired.unlink()
    assert values(read(), "block_number") == [2, 3, 4]
    assert "1 landed files are gone" in caplog.text


def test_part_files_from_same_write_can_land_and_expire_independently(land, read):
    write_id = "0f8fad5b-d9cb-469f-a165-70867728950e"
    first_part = land(f"part-00000-{write_id}.parquet", 1)
    read()
    first_part.unlink()
    land(f"part-00001-{write_id}.parquet", 2)
    assert values(read(), "block_number") == [1, 2]


def test_reading_missing_partition_raises(land, read, tmp_path):
    land("a.parquet", 1, 100_001)
    read()
    (partition_dir,) = tmp_path.glob("log_store/*/block_bucket=1")
    partition_dir.rename(tmp_path / "elsewhere")
    assert values(read(col("block_number") < 10), "block_number") == [1]
    with pytest.raises(FileNotFoundError, match="block_bucket=1"):
        read()


def test_logs_indexed_with_wrong_signature_are_found_after_config_fix(
    land, read, settings
):
    land("a.parquet", 1)
    settings(FILL_SIGNATURE_SETTING, "ab" * 32)
    assert read().isEmpty()
    settings(FILL_SIGNATURE_SETTING, "f1" * 32)
    assert values(read(), "block_number") == [1]


def test_dataset_rebuild_resumes_in_moved_directory_and_reports_checks(
    spark, tmp_path, caplog
):
    start = ingestion.FIRST_UPDOWN_BLOCK
    fills = [
        fill(start),
        fill(start),
        fill(start + 1, maker_asset_id="21"),
        fill(start + 60_000),
    ]
    markets = [market(1, event_title=UPDOWN_TITLE), market(2)]
    source_dir = write_tables(
        tmp_path / "old", raw_logs=map(log_of, fills), markets=markets
    )
    routines.rebuild_data_set(
        spark, source_dir, f"{tmp_path}/new", last_block=start + 10
    )
    moved_dir = str(shutil.move(tmp_path / "new", tmp_path / "moved"))
    for _ in range(2):
        checks_df = routines.rebuild_data_set(spark, f"{tmp_path}/nowhere", moved_dir)
        assert [
            spark.read.parquet(*get_table_paths(spark, moved_dir, name)).count()
            for name in CHAIN_TABLES
        ] == [2, 2, 2, 4]
    assert values(checks_df.filter(~checks_df.passed), "check_name") == [
        "block_gaps",
        "volume",
    ]
    assert "check purity passed" in caplog.text and "'users': 4" in caplog.text
