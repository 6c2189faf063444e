"""Tests for deletion vectors, row annotations and the key index: correctness, shuffle avoidance and file pruning."""

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import array, col, explode, expr, lit

from oddsmill.operators import addresses, key_index, skew
from oddsmill.operators.addresses import (
    ColumnTransform,
    RowSet,
    wrap_with_row_address,
    with_annotations,
)
from oddsmill.operators.skew import materialize_lookup
from oddsmill.plans import merging, processing
from oddsmill.schemas import FILL_KEY, FILLS
from oddsmill.sources.staging import StagedRun
from tests.tables import fill, make_df, market, values, write_rows, write_tables


@pytest.mark.parametrize("way", ["broadcast", "shards", "shuffle"])
def test_deletes_selects_and_annotates_rows_by_address(
    spark, settings, monkeypatch, tmp_path, shuffled_columns, way
):
    if way != "broadcast":
        settings("spark.sql.autoBroadcastJoinThreshold", -1)
    if way == "shuffle":
        monkeypatch.setattr(addresses, "arrow_client", lambda _path: None)
    monkeypatch.setattr(addresses, "SHARD_BYTES", 2000)
    monkeypatch.setattr(addresses, "SLOTS_PER_STRETCH", 8)
    writer = (
        spark.range(6000, numPartitions=3).withColumn("_file_id", lit("clashes")).write
    )
    writer.option("parquet.block.row.count.limit", 200).parquet(f"{tmp_path}/rows")
    selected_ids = {0, 63, 64, 5999, *random.Random(1).sample(range(2000), 300)}
    df = wrap_with_row_address(spark.read.parquet(f"{tmp_path}/rows"))
    selected_df = df.filter(expr(f"row.id IN {tuple(selected_ids)}"))
    row_set = RowSet(selected_df)

    # Read the rows using different input splits from those that produced their addresses.
    settings("spark.sql.files.maxPartitionBytes", 3000)
    annotated_df = with_annotations(
        df, selected_df.withColumn("note", array("row.id", lit(7))), "note"
    )
    assert values(row_set.pick_from(df), "row.id") == sorted(selected_ids)
    assert values(row_set.drop_from(df), "row.id") == sorted(
        set(range(6000)) - selected_ids
    )
    assert values(annotated_df, "row.id", "note") == [
        (n, [n, 7] if n in selected_ids else None) for n in range(6000)
    ]
    assert bool(shuffled_columns(row_set.drop_from(annotated_df))) == (way == "shuffle")

    def add(ids: pa.Array, annotations: pa.Array) -> pa.Array:
        return pc.add(ids, annotations)

    transformed_df = with_annotations(
        df,
        selected_df.withColumn("note", lit(1)),
        "note",
        ColumnTransform(add, col("row.id"), "bigint"),
    )
    assert values(transformed_df.dropna(), "note") == [
        n + 1 for n in sorted(selected_ids)
    ]
    assert (
        transformed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_rows_derived_from_same_source_row_get_unique_addresses(spark, tmp_path):
    path = write_rows(tmp_path / "one.parquet", FILLS, [fill(1)])
    exploded_df = spark.read.parquet(path).withColumn("n", explode(lit([1, 2])))
    for df in (exploded_df, spark.read.parquet(path, path)):
        assert (
            wrap_with_row_address(df)
            .select(*addresses.ROW_ADDRESS_COLUMNS)
            .distinct()
            .count()
            == df.count()
        )


def test_dedup_without_broadcast_shuffles_only_keys_and_duplicate_fills(
    spark, as_if_large, tmp_path, monkeypatch
):
    fills = [*map(fill, range(300)), fill(7, maker=""), fill(7), fill(250, ts=0)]
    df = spark.read.parquet(write_rows(tmp_path / "fills.parquet", FILLS, fills))
    shuffled_dfs = []
    first_per_key = merging.first_per_key
    monkeypatch.setattr(
        merging,
        "first_per_key",
        lambda *args: shuffled_dfs.append(args[0]) or first_per_key(*args),
    )
    deduplicated_df = merging.deduplicate_fills(df)

    expected = {n: fill(n) for n in range(300)} | {
        7: fill(7, maker=""),
        250: fill(250, ts=0),
    }
    assert [row.asDict() for row in sorted(deduplicated_df.collect())] == list(
        expected.values()
    )
    assert values(*shuffled_dfs, "block_number") == [7, 7, 7, 250, 250]
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
        .toString()
        .count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "n_copies", [2, skew.ROWS_PER_SALT + 1], ids=["few copies", "a hot fill"]
)
def test_dedup_recounts_keys_only_when_salting_is_needed(
    spark, as_if_large, tmp_path, monkeypatch, n_copies
):
    null_key_fills = [fill(number, transaction_hash=None) for number in (2, 3)] + [
        fill(4, log_index=None)
    ]
    df = spark.read.parquet(
        write_rows(
            tmp_path / "fills.parquet", FILLS, [fill(1)] * n_copies + null_key_fills
        )
    )
    duplicate_dfs = []
    monkeypatch.setattr(
        merging,
        "RowSet",
        lambda input_df: duplicate_dfs.append(input_df) or RowSet(input_df),
    )
    assert values(merging.deduplicate_fills(df), "block_number") == [1, 2, 4]

    plan = duplicate_dfs[0]._jdf.queryExecution().executedPlan().toString()
    is_hot = n_copies > skew.ROWS_PER_SALT
    assert (plan.count("FileScan") > 1, "partial_count" in plan, "_salt" in plan) == (
        is_hot,
        is_hot,
        is_hot,
    )


@pytest.mark.parametrize("blocks", [[], [1, 2]], ids=["empty", "distinct"])
def test_dedup_preserves_table_without_duplicates(spark, as_if_large, tmp_path, blocks):
    df = spark.read.parquet(
        write_rows(tmp_path / "fills.parquet", FILLS, map(fill, blocks))
    )
    assert values(merging.deduplicate_fills(df), "block_number") == blocks


def test_initial_merge_rewrites_only_files_with_duplicates(
    spark, as_if_large, tmp_path
):
    table_dir = tmp_path / "order_fills.parquet"
    for name, blocks in {
        "clean": (1, 2),
        "repeats": (3, 3),
        "contested": (4, 5),
    }.items():
        write_rows(table_dir / f"{name}.parquet", FILLS, map(fill, blocks))
    write_rows(
        tmp_path / "orderfilled_session_1.parquet", FILLS, [fill(5, maker=""), fill(6)]
    )
    merged_df = merging.merge_fills_dedup(spark, str(tmp_path), str(tmp_path))
    assert values(merged_df, "block_number", "origin") == [
        *((n, "main") for n in range(1, 6)),
        (6, "session"),
    ]
    assert [path.name for path in table_dir.glob("[a-z]*.parquet")] == ["clean.parquet"]


@pytest.mark.parametrize("max_point_lookups", [0, 500], ids=["joined", "one by one"])
def test_key_index_prunes_to_same_files_as_history_grows(
    spark, tmp_path, monkeypatch, max_point_lookups
):
    monkeypatch.setattr(key_index, "MAX_POINT_LOOKUPS", max_point_lookups)
    keys = materialize_lookup(
        make_df(spark, FILLS, [fill(60, block_number=9), fill(10**6)]), FILL_KEY
    )
    data_dir = tmp_path / "data"
    for start, stop in ((0, 3), (3, 30), (30, 31)):
        for day in range(start, stop):
            write_rows(
                data_dir / "order_fills.parquet" / f"day {day}",
                FILLS,
                map(fill, range(50 * day, 50 * day + 50)),
            )
        run = StagedRun(spark, str(data_dir), str(data_dir))
        matching_files = key_index.find_files_with_keys(
            run, "order_fills", run.files("order_fills"), keys
        )
        assert [file.name for file in matching_files] == ["day 1"]
        run.commit()
        data_dir = Path(shutil.move(data_dir, tmp_path / f"after {stop} days"))
    sizes = StagedRun(spark, str(data_dir)).saved("order_fills_key_index")["sizes"]
    assert [n_keys for _, n_keys in sizes] == [1500, 50]


def test_key_index_is_rebuilt_when_index_file_is_missing(spark, tmp_path):
    data_dir = write_tables(tmp_path, order_fills=[fill(1)])
    for _ in range(2):
        run = StagedRun(spark, data_dir, data_dir)
        new_fills_df = key_index.filter_unindexed_keys(
            run, "order_fills", make_df(spark, FILLS, [fill(1), fill(2)])
        )
        assert values(new_fills_df, "block_number") == [2]
        run.commit()
        for file in tmp_path.glob("order_fills_key_index.parquet/*.parquet"):
            file.unlink()


def test_daily_runs_skip_old_files_without_matching_keys(spark, tmp_path):
    data_dir = write_tables(tmp_path, markets=[market(1)])

    def run_daily_batch(*fills: dict) -> list[int]:
        write_rows(tmp_path / "orderfilled_session_1.parquet", FILLS, fills)
        merging.merge_fills_dedup(spark, data_dir, data_dir)
        return values(
            processing.process_new_fills(spark, data_dir, data_dir), "block_number"
        )

    run_daily_batch(*map(fill, range(10)))
    oldest_files = list(tmp_path.glob("order_fills.parquet/*.parquet")) + list(
        tmp_path.glob("trades.parquet/*.parquet")
    )
    run_daily_batch(*map(fill, range(100, 1100)))
    for file in oldest_files:
        # Overwrite the file with zeros so that any attempt to read it fails.
        file.write_bytes(bytes(file.stat().st_size))
    assert run_daily_batch(fill(500, block_number=3), fill(2000)) == [2000]
