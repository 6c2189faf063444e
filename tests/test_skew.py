"""Check that the skew-handling operators match their standard Spark equivalents and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, nullif

from oddsmill.operators.skew import (
    Frame,
    Running,
    first_per_key,
    materialize_lookup,
    salted_join,
    anti_join_history,
    with_running_aggregates,
)
from oddsmill.plans.cleaning import sort_for_storage, newest_rows
from oddsmill.schemas import TRADE_ORDER
from tests.tables import values


def largest_partition_share(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 60,000 rows, half of which are exact duplicates with key 0."""
    n = col("id") % 2 * col("id")
    return spark.range(0, 60_000, numPartitions=30).select(
        (n % 501).alias("key"), n.alias("n")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, lopsided, how):
    dimension_df = spark.range(400).toDF("key").withColumn("label", col("key") * 7)
    salted_df = salted_join(lopsided, dimension_df, ["key"], how)
    expected_df = lopsided.join(dimension_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert sorted(salted_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_salted_join_spreads_hot_key_duplicates_across_partitions(
    spark, as_if_large, settings, lopsided
):
    settings("spark.sql.shuffle.partitions", 32)
    dimension_df = spark.range(501).toDF("key")
    assert largest_partition_share(lopsided.join(dimension_df, "key")) > 0.5
    assert (
        largest_partition_share(salted_join(lopsided, dimension_df, ["key"], "inner"))
        < 0.15
    )


def test_sort_for_storage_spreads_duplicates_across_partitions(
    as_if_large, settings, lopsided
):
    settings("spark.sql.shuffle.partitions", 16)
    users_df = lopsided.select(
        col("key").alias("wallet"),
        *(col("n").alias(name) for name in (*TRADE_ORDER, "role")),
    )
    assert largest_partition_share(sort_for_storage(users_df, "users")) < 0.15


def test_lookup_is_broadcast_only_within_threshold(spark, settings):
    lookup = materialize_lookup(spark.range(100).withColumn("text", lit("x" * 1000)))
    assert (lookup.n_rows, lookup.n_bytes) == (100, 102_400)
    for threshold, should_broadcast in (
        ("100k", True),
        ("102399b", False),
        ("1MB", True),
        ("-1", False),
    ):
        settings("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert lookup.fits_broadcast is should_broadcast
    assert not materialize_lookup(spark.range(0)).fits_broadcast


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_anti_join_history_keeps_only_new_keys(spark, settings, threshold):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    incoming_df = spark.range(5).select((-col("id")).alias("n"), col("id").alias("key"))
    history_df = spark.range(30).select((col("id") % 3).alias("key"))
    assert sorted(anti_join_history(incoming_df, history_df, ["key"]).collect()) == [
        (-4, 4),
        (-3, 3),
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(spark, as_if_large, settings, keys):
    settings("spark.sql.shuffle.partitions", 9)
    rng = random.Random(2)
    key_values = [
        rng.choice(["hot", "hot", None, str(rng.randrange(40))]) for _ in range(900)
    ]
    records = [
        (key, t, rng.choice([None, t % 17 - 8])) for t, key in enumerate(key_values)
    ]
    df = spark.createDataFrame(records, "key string, t int, v int")
    bounds = {
        Frame.SO_FAR: (Window.unboundedPreceding, 0),
        Frame.BEFORE: (Window.unboundedPreceding, -1),
        Frame.AFTER: (1, Window.unboundedFollowing),
        Frame.WHOLE: (Window.unboundedPreceding, Window.unboundedFollowing),
    }
    aggregates = {
        f"{f.__name__}_{frame.name}": Running(f, "v", frame)
        for f in (F.sum, F.min, F.max)
        for frame in Frame
    }
    window = Window.partitionBy(*keys).orderBy("t")
    expected_cols = [
        agg_fn(column).over(window.rowsBetween(*bounds[frame]))
        for agg_fn, column, frame in aggregates.values()
    ]
    result_df = with_running_aggregates(df, keys, ["t"], **aggregates)
    assert values(result_df, "t", *aggregates) == values(df, "t", *expected_cols)
    assert largest_partition_share(result_df) < 0.2


def test_first_per_key_returns_entire_row_and_sorts_nulls_first(spark):
    df = spark.createDataFrame(
        [("x", 1, None), (None, 1, 9), ("x", 1, 2)], "a string, k int, b int"
    )
    assert values(first_per_key(df, ["k"]), "a", "b") == [(None, 9)]
    assert values(first_per_key(df, ["k"], ["b"]), "a", "b") == [("x", None)]


@pytest.mark.parametrize("n_rows", [7, 95])
def test_prefilter_on_leading_sort_column_preserves_newest_rows(spark, n_rows):
    df = spark.range(100).select(
        nullif(floor(col("id") / 10), lit(0)).alias("block"), "id"
    )
    assert newest_rows(df, ["block", "id"], n_rows).collect() == df.collect()[-n_rows:]
