"""Graph analytics on the wallet trading network, and market similarity based on shared traders.

Market makers skew the graph: one wallet may have a third of all edges and trade in nearly every market. Each
iteration is written to shared storage, so losing an executor recomputes one iteration rather than the whole run.
"""

import math
from collections import defaultdict
from dataclasses import replace

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from oddsmill.operators.skew import Lookup, lookup_join, materialize_lookup, salted_join
from oddsmill.operators.trades import explode_trade_legs, get_valid_trades
from oddsmill.schemas import FILL_KEY, TRADES
from oddsmill.sources.snapshots import get_table_paths
from oddsmill.sources.staging import prepare_checkpoint_dir, scratch_folder

# A high-degree wallet's edges are split into shards of roughly this size to spread them across tasks.
EDGES_PER_SHARD = 2000
MIN_EDGES_PER_TASK = 20_000
PASSES_PER_HASH = 5

# The fringe is the set of wallets with degree <= FRINGE_DEGREE_FACTOR * min_links. It is pruned locally within tasks
# of about FRINGE_WALLETS_PER_TASK wallets each.
FRINGE_DEGREE_FACTOR = 3
FRINGE_WALLETS_PER_TASK = 100_000

# Fewer hashes per band would produce candidate pairs for the many markets that share only their market makers.
HASHES_PER_BAND = 4
# A market's MinHash signature is computed in partitions of roughly this many wallets.
WALLETS_PER_PARTITION = 10_000


def wallet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each wallet to its connected component. A small component is a ring of wallets with no outside trades.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    lowest hash. Each new hash shrinks any graph by a constant factor, even a long chain. Reusing a hash for several
    iterations lets low-hash clusters keep absorbing their neighbours, which contracts hubs much faster.
    """
    trades = get_valid_trades(
        spark.read.schema(TRADES).parquet(*get_table_paths(spark, data_dir, "trades"))
    )
    scratch_dir = scratch_folder(spark)

    labels = (
        explode_trade_legs(trades)
        .select("wallet")
        .distinct()
        .withColumn("label", col("wallet"))
    )
    edges = trades.select(col("maker").alias("node"), col("taker").alias("other"))
    iteration = 0
    while True:
        # Write to Parquet to get accurate size statistics. A checkpoint would inherit the planner's size estimate,
        # which every join in this loop multiplies until planning stalls.
        edge_stats = Observation()
        (
            edges.where(col("node") != col("other"))
            .select(
                least("node", "other").alias("node"),
                greatest("node", "other").alias("other"),
            )
            .distinct()
            .observe(edge_stats, count("*").alias("links"))
            .write.parquet(f"{scratch_dir}/links-{iteration}")
        )
        if not edge_stats.get["links"]:
            break
        edges = spark.read.schema("node string, other string").parquet(
            f"{scratch_dir}/links-{iteration}"
        )

        # Each endpoint of an edge is a candidate leader for both endpoints.
        candidate_hash = xxhash64(lit(iteration // PASSES_PER_HASH), "candidate")
        leaders = materialize_lookup(
            edges.select(array("node", "other").alias("ends"))
            .withColumn("member", explode("ends"))
            .withColumn("candidate", explode("ends"))
            .groupBy("member")
            .agg(
                F.min(struct(candidate_hash, "candidate"))["candidate"].alias("leader")
            )
        )
        for key in ("node", "other"):
            edges = lookup_join(
                edges,
                replace(leaders, rows=leaders.rows.toDF(key, "leader")),
                [key],
                "inner",
            )
            edges = edges.withColumn(key, col("leader")).drop("leader")
        labels = lookup_join(
            labels,
            replace(leaders, rows=leaders.rows.toDF("label", "leader")),
            ["label"],
            "left",
        )
        labels = labels.select("wallet", coalesce("leader", "label").alias("label"))
        if not leaders.fits_broadcast:
            # A salted join scans its input twice. Truncate the lineage so this doesn't compound across iterations.
            labels = labels.checkpoint()
        iteration += 1

    labels = labels.checkpoint()
    groups = labels.groupBy("label").agg(
        F.min("wallet").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(labels, materialize_lookup(groups), ["label"], "left").select(
        "wallet", "group_id", "group_size"
    )


def shard_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shard and cache directed edges (wallet, other, weight) so iterative joins shuffle only the per-wallet values.

    Returns the edges, each with its ``shard`` and its ``share`` of the source wallet's total weight, and the wallets
    with their ``degree`` and ``n_shards``. The caller must unpersist the edges. Cached partitions lost with an
    executor are recomputed from a checkpoint.
    """
    spark = edges.sparkSession
    edge_stats = Observation()
    prepare_checkpoint_dir(spark)
    edges = edges.observe(edge_stats, count("*").alias("edges")).checkpoint()
    wallets = materialize_lookup(
        edges.groupBy("wallet")
        .agg(count("*").alias("degree"), F.sum("weight").alias("all_weight"))
        .withColumn("n_shards", ceil(col("degree") / EDGES_PER_SHARD))
    )
    # Spark does not treat a single partition as hash-partitioned and would reshuffle it for every join.
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        2, min(max_partitions, edge_stats.get["edges"] // MIN_EDGES_PER_TASK)
    )
    sharded_edges = (
        lookup_join(edges, wallets, ["wallet"], "inner")
        .select(
            "wallet",
            pmod(xxhash64("other"), "n_shards").alias("shard"),
            "other",
            (col("weight") / col("all_weight")).alias("share"),
        )
        .repartition(n_partitions, "wallet", "shard")
        .persist()
    )
    return sharded_edges, wallets.rows.select("wallet", "degree", "n_shards")


def wallet_number(column: str, seed: int) -> Column:
    """Hash a 42-byte wallet address to an 8-byte surrogate key."""
    return xxhash64(lit(seed), column)


def find_collision_free_seed(wallets: DataFrame) -> int:
    """Return the first seed for which ``wallet_number`` has no collisions. ``wallets`` must be deduplicated."""
    seed = 0
    while (
        not wallets.groupBy(wallet_number("wallet", seed))
        .count()
        .where(col("count") > 1)
        .isEmpty()
    ):
        seed += 1
    return seed


def prune_low_degree_wallets(
    edges: DataFrame, fringe: Lookup, min_links: int
) -> DataFrame:
    """Return the wallets in ``fringe`` (wallet, edges) with degree below ``min_links``, including cascading removals.

    The fringe is hash-partitioned, and each task propagates removals within its own partition. Wallets outside the
    partition are assumed to be in the core, which can only delay a removal. The ``edges`` DataFrame must contain each
    undirected edge once, as (low, high).
    """

    def prune_partition(
        wallets_pdf: pd.DataFrame, edges_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        degrees = dict(zip(wallets_pdf["wallet"], wallets_pdf["edges"]))
        neighbours = defaultdict(list)
        for low, high in zip(edges_pdf["low"], edges_pdf["high"]):
            neighbours[low].append(high)
            neighbours[high].append(low)
        pruned = [wallet for wallet, degree in degrees.items() if degree < min_links]
        for wallet in pruned:
            for neighbour in neighbours[wallet]:
                degrees[neighbour] -= 1
                if degrees[neighbour] == min_links - 1:
                    pruned.append(neighbour)
        return pd.DataFrame({"wallet": pruned}, dtype="int64")

    def partition_key(column: str) -> Column:
        return pmod(column, math.ceil(fringe.n_rows / FRINGE_WALLETS_PER_TASK))

    subgraph = edges.where(partition_key("low") == partition_key("high"))
    for key in ("low", "high"):
        subgraph = lookup_join(
            subgraph,
            replace(fringe, rows=fringe.rows.select("wallet").toDF(key)),
            [key],
            "left_semi",
        )
    cogrouped = fringe.rows.groupBy(partition_key("wallet")).cogroup(
        subgraph.groupBy(partition_key("low"))
    )
    return cogrouped.applyInPandas(prune_partition, "wallet bigint")


def wallet_trading_core(
    spark: SparkSession, data_dir: str, min_links: int = 5
) -> DataFrame:
    """Compute the k-core: the largest set of wallets that each traded with at least ``min_links`` others in the set.

    Wallets below the degree threshold are pruned until none remain. Larger graphs need more iterations, so the edges
    are written once, and each iteration only appends the pruned wallets and their neighbours' degree changes to a log.

    The first iteration prunes across the whole fringe (the low-degree wallets), as does any iteration in which the
    fringe may fit in a single task. Other iterations only check the wallets that have just lost an edge.
    """
    trades = get_valid_trades(
        spark.read.schema(TRADES).parquet(*get_table_paths(spark, data_dir, "trades"))
    )
    scratch_dir, log_paths = scratch_folder(spark), []

    trades = trades.where(col("maker") != col("taker"))
    wallets = explode_trade_legs(trades).select("wallet").distinct().checkpoint()
    seed = find_collision_free_seed(wallets)
    ids = wallet_number("maker", seed), wallet_number("taker", seed)
    # Write to Parquet to get accurate size statistics. A checkpoint would inherit the planner's size estimate.
    trades.select(least(*ids), greatest(*ids)).toDF(
        "low", "high"
    ).distinct().write.parquet(f"{scratch_dir}/links")
    edges = spark.read.schema("low bigint, high bigint").parquet(f"{scratch_dir}/links")
    directed_edges = edges.select(
        stack(lit(2), "low", "high", "high", "low").alias("wallet", "other")
    )
    degree_aggs = F.sum("edges").alias("edges"), F.max("has_fallen").alias("has_fallen")

    def read_log(paths: list[str]) -> DataFrame:
        return spark.read.schema(
            "wallet bigint, edges bigint, has_fallen boolean"
        ).parquet(*paths)

    def get_active(deltas: DataFrame, *extra_aggs: Column) -> DataFrame:
        return (
            deltas.groupBy("wallet")
            .agg(*degree_aggs, *extra_aggs)
            .where(~col("has_fallen"))
            .drop("has_fallen")
        )

    deltas = directed_edges.select("wallet").withColumns(
        {"edges": lit(1), "has_fallen": lit(False)}
    )
    # Lower bound on the fringe size, since wallets only leave the fringe by being pruned.
    min_fringe_size = 0
    while True:
        log_paths.append(f"{scratch_dir}/edges-{len(log_paths)}")
        deltas.groupBy("wallet").agg(*degree_aggs).write.parquet(log_paths[-1])

        if min_fringe_size <= FRINGE_WALLETS_PER_TASK:
            fringe = materialize_lookup(
                get_active(read_log(log_paths)).where(
                    col("edges") <= FRINGE_DEGREE_FACTOR * min_links
                )
            )
            if fringe.rows.where(col("edges") < min_links).isEmpty():
                break
            pruned = materialize_lookup(
                prune_low_degree_wallets(edges, fringe, min_links)
            )
            min_fringe_size = fringe.n_rows
        else:
            degree_log = read_log(log_paths)
            updated = materialize_lookup(read_log(log_paths[-1:]).select("wallet"))
            # Filter only by broadcast join: a shuffle join would move more data than aggregating the whole log.
            if updated.fits_broadcast:
                degree_log = lookup_join(degree_log, updated, ["wallet"], "left_semi")
            pruned = materialize_lookup(
                get_active(degree_log).where(col("edges") < min_links).select("wallet")
            )
            if not pruned.n_rows:
                break
        min_fringe_size -= pruned.n_rows

        decrements = lookup_join(
            directed_edges, pruned, ["wallet"], "left_semi"
        ).select("other", lit(-1), lit(False))
        deltas = pruned.rows.withColumns(
            {"edges": lit(0), "has_fallen": lit(True)}
        ).union(decrements)

    # Only a wallet's first log entry is positive, so the maximum is its original degree.
    core = materialize_lookup(
        get_active(read_log(log_paths), F.max("edges")).toDF(
            "number", "core_links", "all_links"
        )
    )
    keyed_wallets = wallets.withColumn("number", wallet_number("wallet", seed))
    return lookup_join(keyed_wallets, core, ["number"], "inner").select(
        "wallet", "core_links", "all_links"
    )


def wallet_flow_rank(
    spark: SparkSession, data_dir: str, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each wallet's PageRank on the buyer-to-seller payment graph, weighted by USD. Scores sum to 1.

    Dangling nodes (wallets with no outgoing payments) distribute their score evenly across all wallets. Their total
    mass is a scalar, collected as an observed metric while the scores are checkpointed.
    """
    trades = get_valid_trades(
        spark.read.schema(TRADES).parquet(*get_table_paths(spark, data_dir, "trades"))
    )

    maker = col("maker")
    taker = col("taker")
    maker_sells = col("maker_sells")
    buyer = when(maker_sells, taker).otherwise(maker)
    seller = when(maker_sells, maker).otherwise(taker)
    payments, payers = shard_edges(
        trades.where((maker != taker) & (col("usd_amount") > 0))
        .select(*FILL_KEY, buyer.alias("wallet"), seller.alias("other"), "usd_cents")
        .distinct()
        .groupBy("wallet", "other")
        .agg(F.sum("usd_cents").alias("weight"))
    )
    shard_ids = explode(sequence(lit(0), col("n_shards") - 1)).alias("shard")
    contribution = (col("score") * col("share")).alias("received")
    dangling_mass = F.sum(
        when(col("n_shards").isNull(), col("score")).otherwise(0.0)
    ).alias("idle_score")

    # Scores have a mean of 1 while iterating and are normalised by the wallet count at the end.
    metrics = Observation()
    scores = (
        explode_trade_legs(trades)
        .select("wallet")
        .distinct()
        .join(payers, "wallet", "left")
        .select("wallet", "n_shards", lit(1.0).alias("score"))
        .observe(metrics, dangling_mass, count("*").alias("wallets"))
        .checkpoint()
    )
    n_wallets = metrics.get["wallets"]
    for _ in range(n_iterations if n_wallets else 0):
        base_score = 1 - damping + damping * metrics.get["idle_score"] / n_wallets
        shard_scores = scores.select("wallet", shard_ids, "score").hint("shuffle_hash")
        inbound = payments.join(shard_scores, ["wallet", "shard"]).select(
            col("other").alias("wallet"), contribution
        )
        metrics = Observation()
        scores = (
            scores.select("wallet", "n_shards", lit(0.0).alias("received"))
            .unionByName(inbound, allowMissingColumns=True)
            .groupBy("wallet")
            .agg(
                F.max("n_shards").alias("n_shards"),
                (base_score + damping * F.sum("received")).alias("score"),
            )
            .observe(metrics, dangling_mass)
            .checkpoint()
        )
    payments.unpersist()
    return scores.select("wallet", (col("score") / max(n_wallets, 1)).alias("score"))


def similar_markets(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: float = 0.4,
    min_wallets: int = 10,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Find pairs of markets traded by largely the same wallets, and compute their exact Jaccard similarity.

    A self-join on wallet would produce every pair of markets, so candidates come from MinHash LSH: two markets must
    match in at least one band. The number of bands is chosen so that the false negative rate is ``miss_rate`` at
    exactly ``min_jaccard``, and far lower for more similar pairs. No cap is applied to wallets or candidates.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    trades = get_valid_trades(
        spark.read.schema(TRADES).parquet(*get_table_paths(spark, data_dir, "trades"))
    )
    prepare_checkpoint_dir(spark)

    traders = (
        explode_trade_legs(trades).select("market_id", "wallet").distinct().checkpoint()
    )
    wallet_counts = materialize_lookup(
        traders.groupBy("market_id").count().where(col("count") >= min_wallets)
    )
    n_bands = math.ceil(
        math.log(miss_rate)
        / math.log1p(-min(min_jaccard**HASHES_PER_BAND, 1 - miss_rate))
    )
    min_hashes = [
        F.min(xxhash64("wallet_hash", "band", lit(i))) for i in range(HASHES_PER_BAND)
    ]
    buckets = (
        lookup_join(traders, wallet_counts, ["market_id"], "inner")
        .select("market_id", "count", xxhash64("wallet").alias("wallet_hash"))
        # Co-locate each market's wallets so that partial aggregation leaves only one row per band to shuffle.
        .repartition(
            "market_id", pmod("wallet_hash", ceil(col("count") / WALLETS_PER_PARTITION))
        )
        .withColumn("band", explode(sequence(lit(1), lit(n_bands))))
        .groupBy("market_id", "count", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
        .checkpoint()
    )

    n_smaller = col("n_smaller")
    n_larger = col("n_larger")
    size_sum = col("n_both")
    smaller_df = buckets.toDF("smaller", "n_smaller", "bucket")
    larger_df = buckets.toDF("larger", "n_larger", "bucket")
    candidates = (
        salted_join(larger_df, smaller_df, ["bucket"], "inner")
        .where(
            (n_smaller < n_larger)
            | ((n_smaller == n_larger) & (col("smaller") < col("larger")))
        )
        .where(n_smaller / n_larger >= min_jaccard)
        .select("smaller", "larger", (n_smaller + n_larger).alias("n_both"))
        .distinct()
    )

    return (
        salted_join(
            traders.select(col("market_id").alias("smaller"), "wallet"),
            candidates,
            ["smaller"],
            "inner",
        )
        .join(
            traders.select(col("market_id").alias("larger"), "wallet"),
            ["larger", "wallet"],
            "left_semi",
        )
        .groupBy("smaller", "larger", "n_both")
        .agg(count("*").alias("n_shared"))
        .select(
            least("smaller", "larger").alias("market_a"),
            greatest("smaller", "larger").alias("market_b"),
            "n_shared",
            (col("n_shared") / (size_sum - col("n_shared"))).alias("jaccard"),
        )
        .where(col("jaccard") >= min_jaccard)
    )
