"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from oddsmill.analytics import prices, wallets
from oddsmill.plans import ingestion, markets, merging, processing
from oddsmill.sources import files
from oddsmill.sources.staging import StagedRun


@pytest.fixture
def data(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture
def final_plan(capsys):
    def capture_final_plan(df) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_final_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_decoding_uses_no_python_udfs_or_shuffles(spark, data, final_plan):
    plan = final_plan(ingestion.decode_fill_logs(spark, data))
    assert count_shuffles(plan) == 0 and not re.search("Python|Arrow|Pandas", plan)


def test_fills_are_not_shuffled_when_token_map_is_below_broadcast_threshold(
    spark, data, final_plan
):
    fills_df = spark.read.parquet(f"{data}/order_fills.parquet")
    trades_df = processing.extract_trades(
        fills_df, processing.build_token_map(spark, StagedRun(spark, data))
    )
    flagged_df = markets.flag_listed_fills(
        fills_df,
        markets.build_token_lookup(spark.read.parquet(f"{data}/markets.parquet")),
    )
    for plan in map(final_plan, (trades_df, flagged_df)):
        assert count_shuffles(plan) == 0 and "NestedLoop" not in plan


@pytest.mark.parametrize("n_fills", [20, 10**6], ids=["a batch", "all fills"])
def test_fills_are_not_shuffled_when_token_map_exceeds_broadcast_threshold(
    spark, data, settings, final_plan, n_fills
):
    fills_df = spark.createDataFrame(
        spark.read.parquet(f"{data}/order_fills.parquet").limit(n_fills).toArrow()
    )
    token_map = processing.build_token_map(spark, StagedRun(spark, data))
    expected = processing.extract_trades(fills_df, token_map).collect()
    settings(
        "spark.sql.autoBroadcastJoinThreshold",
        token_map.lookup.n_bytes // (10 if n_fills == 20 else 2),
    )
    trades_df = processing.extract_trades(fills_df, token_map)
    assert count_shuffles(final_plan(trades_df)) == 0
    assert trades_df.collect() == expected


def test_deduplication_shuffles_only_duplicate_fills(spark, data, final_plan):
    plan = final_plan(
        merging.deduplicate_fills(spark.read.parquet(f"{data}/order_fills.parquet"))
    )
    assert count_shuffles(plan) == 1
    assert plan.index("LeftAnti") < plan.index("- Exchange ") < plan.index("LeftSemi")


def test_fills_are_aggregated_before_join_with_known_tokens(spark, data, final_plan):
    plan = final_plan(markets.missing_tokens(spark, data))
    assert plan.index("Join") < plan.index("partial_count")


@pytest.mark.parametrize(
    "analysis", [prices.market_bars, prices.rolling_vwap, wallets.top_holders]
)
def test_trades_are_scanned_once_with_column_pruning_and_filter_pushdown(
    spark, data, settings, final_plan, analysis
):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    (scan,) = re.findall("FileScan .*", final_plan(analysis(spark, data)))
    assert "question" not in scan and "GreaterThan(token_amount,0.0)" in scan


def test_top_holders_applies_window_group_limit_before_shuffle(spark, data, final_plan):
    assert re.search(
        "WindowGroupLimit .* Partial", final_plan(wallets.top_holders(spark, data))
    )


def test_max_block_uses_aggregate_pushdown(spark, data, final_plan):
    plan = final_plan(
        files.read_max_from_footers(
            spark, [f"{data}/order_fills.parquet"], "block_number"
        )
    )
    assert "PushedAggregation: [MAX(block_number)]" in plan
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")
