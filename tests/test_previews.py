"""Tests for previews written by incremental runs: their contents and the number of table scans they require."""

import csv

import pyarrow.parquet as pq
import pytest

from oddsmill.plans import cleaning, processing
from oddsmill.schemas import CHAIN_TABLES, FILLS
from tests.tables import fill, market, trade, write_rows, write_tables


@pytest.fixture
def process(spark, tmp_path, monkeypatch):
    """Return a function that processes fills, verifies each preview, and counts tables scanned for a lower bound."""
    data_dir = write_tables(tmp_path, markets=[market(1)])
    bounds = []
    original_newest_rows = cleaning.newest_rows

    def spy_newest_rows(df, bound=None):
        bounds.append(bound)
        return (
            original_newest_rows(df)
            if bound is None
            else original_newest_rows(df, bound=bound)
        )

    def process_batch(batch_name: str, fills) -> int:
        bounds.clear()
        write_rows(
            tmp_path / "order_fills.parquet" / f"{batch_name}.parquet", FILLS, fills
        )
        processing.process_new_fills(spark, data_dir, data_dir)
        for table in CHAIN_TABLES:
            blocks = pq.read_table(
                tmp_path / f"{table}.parquet", columns=["block_number"]
            )["block_number"].to_pylist()
            with (tmp_path / "previews" / f"{table}.csv").open(newline="") as file:
                preview_blocks = [
                    int(row["block_number"] or -1) for row in csv.DictReader(file)
                ]
            assert (
                preview_blocks
                == sorted(block or -1 for block in blocks)[-cleaning.PREVIEW_ROWS :]
            )
        return bounds.count(None)

    monkeypatch.setattr(cleaning, "newest_rows", spy_newest_rows)
    return process_batch


def test_full_previews_update_without_scanning_each_table(process):
    assert process("first", map(fill, range(5000, 6200))) == 0
    assert process("late", map(fill, range(1, 1200))) == 0
    assert process("few", [fill(7000), fill(7000), fill(7001, block_number=None)]) == 0


def test_table_lagging_behind_quant_retains_full_preview(process, tmp_path):
    write_tables(tmp_path, trades=[trade(5000), *map(trade, range(5000, 6200))])
    assert process("none", []) == 1
    null_block_fills = [fill(n, block_number=None) for n in range(10, 1200)]
    assert process("old", [fill(1), fill(2), *null_block_fills]) == 1


def test_null_block_rows_do_not_displace_rows_below_lower_bound(process, tmp_path):
    write_tables(tmp_path, trades=map(trade, range(5000, 6200)))
    assert (
        process(
            "old", [fill(1), *(fill(n, block_number=None) for n in range(10, 1200))]
        )
        == 1
    )
