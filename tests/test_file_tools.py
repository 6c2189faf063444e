"""Tests for merging, sorting and importing on-disk files with external schemas and schema drift."""

import json
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import isnull

from oddsmill.plans import cleaning, ingestion, markets, merging
from oddsmill.schemas import AMOUNT_COLUMNS, FILL_SNAPSHOT, FILLS, TRADES
from oddsmill.sources import files, imports
from tests.tables import (
    fill,
    make_df,
    log_of,
    market,
    trade,
    values,
    write_rows,
    write_tables,
)


def write(path, **columns) -> str:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


@pytest.mark.parametrize(
    ("key", "kept"),
    [
        ({"transaction_hash": ["x", "x", "y"], "log_index": [1, 2, 1]}, [3, 4, 5]),
        ({"transaction_hash": ["x", "x", "y"]}, [3, 5]),
        ({"log_index": [1, 2, 1]}, [4, 5]),
        ({}, [0, 1, 2, 3, 4, 5]),
    ],
)
def test_merge_deduplicates_on_available_key_columns_keeping_first(
    spark, tmp_path, caplog, key, kept
):
    write(tmp_path / "in" / "1.parquet", n=[5, 4, 3], **key)
    write(tmp_path / "in" / "2.parquet", n=["2", "1.0", "x"], extra=[0, 0, 0], **key)
    merging.merge_files(spark, [f"{tmp_path}/in/*"], f"{tmp_path}/out", dedup=True)
    assert values(spark.read.parquet(f"{tmp_path}/out"), "n") == kept
    assert f"removed {6 - len(kept)} copies" in caplog.text


def test_dry_run_lists_inputs_in_order_without_writing(spark, tmp_path):
    write(tmp_path / "b" / "part-1.parquet", n=[1, 2])
    write(tmp_path / "b" / "part-2.parquet", n=[3])
    write(tmp_path / "a", n=pa.array([], pa.int64()))
    inventory_df = merging.inventory(spark, [f"{tmp_path}/b", f"{tmp_path}/*"])
    assert values(
        inventory_df, "file_rank", "source_file", "n_rows", "running_rows"
    ) == [(1, "b", 3, 3), (2, "a", 0, 3)]
    assert values(inventory_df, "source_file", "size_bytes")[0] == (
        "a",
        (tmp_path / "a").stat().st_size,
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b"]


def test_merge_does_not_overwrite_existing_output(spark, tmp_path):
    path = write(tmp_path / "a.parquet", n=[1])
    with pytest.raises(AnalysisException, match="already exists"):
        merging.merge_files(spark, [path], path)
    assert pq.read_table(path).num_rows == 1


def test_missing_and_unreadable_shards_are_logged_and_skipped(spark, tmp_path, caplog):
    amounts = dict.fromkeys(AMOUNT_COLUMNS, (10**20).to_bytes(32, "little"))
    write_rows(
        tmp_path / "shard1.parquet", FILL_SNAPSHOT, [fill(1, shard=1, **amounts)] * 2
    )
    # Write invalid Parquet to simulate a failed download.
    (tmp_path / "shard2.parquet").write_text("<html>busy</html>")
    args = (
        spark,
        str(tmp_path),
        f"{tmp_path}/out",
        [f"{tmp_path}/shard*", f"{tmp_path}/gone"],
    )
    merging.merge_snapshot_shards(*args, dry_run=True)
    assert not (tmp_path / "out").exists()
    merging.merge_snapshot_shards(*args)
    for message in (
        "gone: absent",
        "shard2.parquet: unreadable",
        "shard1.parquet has 2 rows",
        "wrote 2 merged rows",
    ):
        assert message in caplog.text
    assert (
        values(
            spark.read.parquet(f"{tmp_path}/out/snapshot_fills.parquet"), "maker_fee"
        )
        == [str(10**20)] * 2
    )


def test_missing_columns_are_filled_with_type_defaults(spark, tmp_path):
    drifted_path = write(tmp_path / "drifted", gone=[1], k=[7.0])
    main_path = write(tmp_path / "main", k=[1], text=["t"], count=[2], ratio=[0.5])
    merging.merge_aligned(spark, drifted_path, main_path, f"{tmp_path}/out")
    merged_rows = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect()))
    assert merged_rows == [(1, "t", 2, 0.5, "main"), (7, "", 0, None, "aligned")]


def test_sort_output_is_zstd_compressed_and_globally_ordered(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(cleaning, "SORTED_ROW_GROUP_ROWS", 10)
    trades_df = make_df(
        spark, TRADES, [trade(n * 37 % 101, taker=f"w{n % 7}") for n in range(101)]
    )
    cleaning.users_view(trades_df).write.parquet(f"{tmp_path}/users")
    assert (
        cleaning.sort_file(
            spark, "users", f"{tmp_path}/users", f"{tmp_path}/sorted"
        ).count()
        == 202
    )
    part_files = [
        pq.ParquetFile(path) for path in sorted((tmp_path / "sorted").glob("part-*"))
    ]
    sort_keys = [
        (row["wallet"], row["ts"])
        for part in part_files
        for row in part.read().to_pylist()
    ]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)
    assert {
        part.metadata.row_group(0).column(0).compression for part in part_files
    } == {"ZSTD"}
    assert max(part.metadata.row_group(0).num_rows for part in part_files) == 10


def test_imports_published_fills_with_unsigned_and_binary_columns(spark, tmp_path):
    path = write(
        tmp_path / "published.parquet",
        timestamp=pa.array([1], pa.uint64()),
        block_number=pa.array([7], pa.uint64()),
        transaction_hash=["0x1"],
        log_index=pa.array([3], pa.uint32()),
        maker_fee=pa.array([(2**200).to_bytes(32, "little")], pa.binary(32)),
    )
    data_dir = f"{tmp_path}/data"
    imports.import_table(spark, data_dir, data_dir, "order_fills", [path])
    fills_df = spark.read.parquet(f"{data_dir}/order_fills.parquet")
    rows = values(
        fills_df,
        "ts",
        "datetime",
        "block_number",
        "log_index",
        "event_name",
        "maker_fee",
    )
    assert rows == [(1, "1970-01-01 00:00:01", 7, 3, "OrderFilled", str(2**200))]
    with pytest.raises(ValueError, match="log_index"):
        imports.import_table(
            spark,
            data_dir,
            data_dir,
            "trades",
            [write(tmp_path / "keyless", transaction_hash=["0x1"])],
        )


def test_imports_published_markets_with_flags_and_timestamps(spark, tmp_path):
    end_date = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    closed_flag = pa.array([1], pa.uint8())
    path = write(
        tmp_path / "published.parquet",
        id=["1"],
        closed=closed_flag,
        end_date=[end_date],
        volume=[2.5],
    )
    data_dir = f"{tmp_path}/data"
    imports.import_table(spark, data_dir, data_dir, "markets", [path])
    markets_df = spark.read.parquet(f"{data_dir}/markets.parquet")
    assert values(markets_df, "closed", "end_date", "volume") == [
        (True, "2025-03-09T02:30:00Z", "2.5")
    ]


def test_json_rpc_logs_decode_to_original_fills(spark, tmp_path):
    fills = [fill(n, maker_asset_id=str(2**255 + n), log_index=26) for n in (10, 11)]
    field_mapping = {
        "data": "data_hex",
        "blockNumber": "block_number",
        "blockTimestamp": "block_timestamp",
    }
    rpc_logs = [
        log
        | {rpc_field: log[column] for rpc_field, column in field_mapping.items()}
        | {"transactionHash": log["transaction_hash"], "logIndex": "0x1a"}
        for log in map(log_of, fills)
    ]
    (tmp_path / "logs_10-19.json").write_text(json.dumps(rpc_logs))
    data_dir = write_tables(tmp_path / "data", markets=[market(1)])
    imports.import_logs(spark, data_dir, data_dir, [f"{tmp_path}/logs_*.json"])
    assert (
        values(spark.read.parquet(f"{data_dir}/raw_logs.parquet"), "block_range")
        == ["10-19"] * 2
    )
    decoded_df = ingestion.ingest_onchain_range(spark, data_dir)
    assert [
        row.asDict() | {"datetime": ""} for row in sorted(decoded_df.collect())
    ] == fills


def test_imports_json_pages_and_token_lookups_with_sequential_feed_ids(
    spark, tmp_path, caplog
):
    (tmp_path / "page.json").write_text(
        json.dumps([{"id": "1"}, {"id": "2", "outcomes": '["Up"]'}], indent=1)
    )
    (tmp_path / "token_31.json").write_text(json.dumps({"id": "3"}))
    (tmp_path / "token_41.json").write_text("[]")
    data_dir = f"{tmp_path}/data"
    imports.import_responses(spark, data_dir, data_dir, [f"{tmp_path}/page.json"])
    imports.import_responses(spark, data_dir, data_dir, [f"{tmp_path}/token_*.json"])
    feed = values(
        spark.read.parquet(f"{data_dir}/market_feed.parquet"),
        "feed_id",
        "asked_token",
        isnull("payload"),
    )
    assert feed == [
        (1, None, False),
        (2, None, False),
        (3, "31", False),
        (4, "41", True),
    ]
    markets.flatten_market_feed(spark, data_dir)
    assert "flattened 3 responses and skipped 1" in caplog.text
    assert values(markets.ingest_new_markets(spark, data_dir), "id", "answer1") == [
        ("1", ""),
        ("2", "Up"),
    ]


def test_imports_full_published_dataset(spark, samples, tmp_path):
    imported_rows = (
        imports.import_published_tables(spark, f"{samples}/sf0.01", str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    for source_name, table in imports.DOWNLOAD_TABLES.items():
        source_rows = pq.read_table(
            samples / "sf0.01" / f"download_{source_name}.parquet"
        ).to_pylist()
        assert (
            pq.read_table(tmp_path / f"{table}.parquet").column_names
            == imports.PUBLISHED_TABLES[table].names
        )
        assert sum(row["table_name"] == source_name for row in imported_rows) == len(
            source_rows
        )

    def format_iso(timestamp, timespec):
        return (
            timestamp
            and timestamp.replace(tzinfo=None).isoformat(timespec=timespec) + "Z"
        )

    imported_by_id = {row["id"]: row for row in imported_rows}
    for source_market in source_rows:
        row = imported_by_id[source_market["id"]]
        assert row["created_at"] == format_iso(
            source_market["created_at"], "milliseconds"
        )
        assert row["end_date"] == format_iso(source_market["end_date"], "seconds")
        assert format_iso(row["updated_at"], "auto") == format_iso(
            source_market["updated_at"], "auto"
        )
        assert (row["volume"], row["closed"]) == (
            source_market["volume"],
            source_market["closed"],
        )


def test_import_writes_plain_decimal_volumes_preserves_nulls_and_drops_overflow_rows(
    spark, tmp_path, caplog
):
    volumes = {
        1.5e21: "1500000000000000000000",
        12345678.25: "12345678.25",
        -1e-7: "-0.0000001",
        float("inf"): None,
    }
    pq.write_table(
        pa.table({"id": list("abcd"), "volume": list(volumes)}),
        tmp_path / "download_markets.parquet",
    )
    uint_columns = {
        "log_index": pa.array([0, 1], pa.uint32()),
        "timestamp": pa.array([2**63, None], pa.uint64()),
    }
    pq.write_table(
        pa.table({"transaction_hash": ["0x1", "0x2"], **uint_columns}),
        tmp_path / "download_quant.parquet",
    )

    imported_df = imports.import_published_tables(
        spark, str(tmp_path), str(tmp_path), ["quant", "markets"]
    )
    assert values(
        imported_df.filter(imported_df.table_name == "quant"),
        "log_index",
        "ts",
        "question",
    ) == [(1, None, "")]
    assert "quant: read 2 rows, wrote 1 and left out 1" in caplog.text
    assert pq.read_table(tmp_path / "markets.parquet")["volume"].to_pylist() == list(
        volumes.values()
    )


def test_inventory_job_count_is_independent_of_file_count(spark, tmp_path):
    job_counts = []
    for n_files in (40, 200):
        for n in range(n_files):
            write_rows(tmp_path / str(n_files) / f"{n}.parquet", FILLS, [fill(n)])
        spark.sparkContext.setJobGroup(f"inventory of {n_files}", "")
        assert (
            len(merging.inventory(spark, [f"{tmp_path}/{n_files}/*"]).collect())
            == n_files
        )
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"inventory of {n_files}"
                )
            )
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[0] == job_counts[1]


def test_inventory_avoids_py4j_calls_per_file_or_directory(
    spark, tmp_path, monkeypatch
):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    call_counts = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda cmd, **kwargs: calls.append(cmd) or original_send(cmd, **kwargs),
    )
    for n_inputs in (3, 300):
        for n in range(n_inputs):
            write_rows(
                tmp_path / str(n_inputs) / str(n) / "part.parquet", FILLS, [fill(n)] * 2
            )
        calls.clear()
        assert (
            merging.inventory(spark, [f"{tmp_path}/{n_inputs}/*"])
            .collect()[-1]
            .running_rows
            == 2 * n_inputs
        )
        call_counts.append(sum(cmd.startswith("c") for cmd in calls))
    assert call_counts[1] < call_counts[0] + 30


def test_executors_and_driver_read_identical_footer_metadata(
    spark, tmp_path, monkeypatch
):
    write(tmp_path / "a.parquet", n=[1, 2])
    write(tmp_path / "b.parquet", n=[3])
    write(tmp_path / "c.parquet", n=["3"])
    # Write invalid Parquet to simulate a failed download.
    (tmp_path / "d.parquet").write_text("<html>busy</html>")
    data_files = files.list_data_files(spark, [str(tmp_path)])
    results = [sorted(files.read_footers(spark, data_files).collect())]
    monkeypatch.setattr(files, "arrow_client", lambda _path: None)
    results.append(sorted(files.read_footers(spark, data_files).collect()))

    for a, b, c, d in results:
        assert [row.n_rows for row in (a, b, c, d)] == [2, 1, 1, None]
        assert a.layout == b.layout != c.layout and d.layout is None
    assert [row.tail_digest for row in results[0]] == [
        row.tail_digest for row in results[1]
    ]
    with pytest.raises(ValueError, match="d.parquet is unreadable"):
        merging.inventory(spark, [f"{tmp_path}/*"])


def test_get_max_block_handles_empty_files_mixed_schemas_and_missing_statistics(
    spark, tmp_path
):
    write_rows(tmp_path / "empty.parquet", FILLS, [])
    assert files.get_max_block(spark, [str(tmp_path)]) == 0
    write_rows(tmp_path / "with.parquet", FILLS, [fill(5), fill(7)])
    assert files.get_max_block(spark, [str(tmp_path)]) == 7
    write(tmp_path / "other order.parquet", block_number=[8], log_index=[0], ts=[1000])
    assert (
        files.read_max_from_footers(
            spark, [f"{tmp_path}/[ow]*"], "block_number"
        ).first()[0]
        == 8
    )
    pq.write_table(
        pa.table({"block_number": [9, 2]}),
        tmp_path / "without.parquet",
        write_statistics=False,
    )
    assert files.get_max_block(spark, [str(tmp_path)]) == 9
