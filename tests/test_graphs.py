"""Compare wallet graph algorithms with brute-force results on graphs with hubs, chains, cycles and isolated nodes."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from oddsmill.analytics import network
from oddsmill.analytics.network import (
    similar_markets,
    wallet_components,
    wallet_flow_rank,
    wallet_trading_core,
)
from tests.tables import EXCHANGE_ADDRESS, trade, values, write_tables

rng = random.Random(3)
TRADE_PAIRS = [
    *(("hub", f"leaf{n}") for n in range(2500)),
    *((f"leaf{rng.randrange(60)}", f"LEAF{rng.randrange(60)}") for _ in range(170)),
    *pairwise(f"chain{n:03d}" for n in range(40)),
    *combinations([f"ring{n}" for n in range(6)], 2),
    *(
        ("loner", "LONER"),
        ("orphan", None),
        ("", "waif"),
        (None, None),
        ("summed", EXCHANGE_ADDRESS),
    ),
]
TRADE_ROWS = [
    trade(
        n,
        maker=maker,
        taker=taker,
        maker_direction="BUY" if n % 11 else "SELL",
        usd_amount=float(n % 13),
    )
    for n, (maker, taker) in enumerate(TRADE_PAIRS)
]
VALID_ROWS = [row for row in TRADE_ROWS if row["taker"] != EXCHANGE_ADDRESS]
WALLETS = {
    row[role].lower() for row in VALID_ROWS for role in ("maker", "taker") if row[role]
}
EDGE_ROWS = [
    row
    for row in VALID_ROWS
    if row["maker"] and row["taker"] and row["maker"].lower() != row["taker"].lower()
]

NEIGHBOURS = defaultdict(set)
for linked in EDGE_ROWS:
    NEIGHBOURS[linked["maker"].lower()].add(linked["taker"].lower())
    NEIGHBOURS[linked["taker"].lower()].add(linked["maker"].lower())


@pytest.fixture(params=["broadcast", "shuffled"])
def data(request, tmp_path):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")
    return write_tables(tmp_path, trades=TRADE_ROWS + TRADE_ROWS[::9])


def test_connected_components_match_bfs(spark, data):
    expected, unvisited = [], set(WALLETS)
    while unvisited:
        component, frontier = set(), {min(unvisited)}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for wallet in frontier for neighbour in NEIGHBOURS[wallet]
            } - component
        unvisited -= component
        component_id = min(component)
        expected += [(wallet, component_id, len(component)) for wallet in component]
    assert values(
        wallet_components(spark, data), "wallet", "group_id", "group_size"
    ) == sorted(expected)


def test_k_core_matches_iterative_peeling(spark, data):
    core = set(WALLETS)
    while low_degree_wallets := {
        wallet for wallet in core if len(NEIGHBOURS[wallet] & core) < 5
    }:
        core -= low_degree_wallets
    expected = sorted(
        (wallet, len(NEIGHBOURS[wallet] & core), len(NEIGHBOURS[wallet]))
        for wallet in core
    )
    assert {"hub", "ring0"} <= core
    assert (
        values(wallet_trading_core(spark, data), "wallet", "core_links", "all_links")
        == expected
    )


def test_k_core_peels_long_chain_in_one_pass(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(network, "scratch_folder", lambda _: f"{tmp_path}/passes")
    edges = [*pairwise(map(str, range(3000))), ("0", "x"), ("x", "y"), ("y", "0")]
    data_dir = write_tables(
        tmp_path,
        trades=[
            trade(n, maker=maker, taker=taker) for n, (maker, taker) in enumerate(edges)
        ],
    )
    assert values(wallet_trading_core(spark, data_dir, 2), "wallet", "all_links") == [
        ("0", 3),
        ("x", 2),
        ("y", 2),
    ]
    assert len(list(tmp_path.glob("passes/edges-*"))) == 2


@pytest.mark.parametrize("is_large", [False, True])
def test_k_core_writes_full_edge_list_only_once_across_passes(
    spark, tmp_path, monkeypatch, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(network, "scratch_folder", lambda _: f"{tmp_path}/passes")
    monkeypatch.setattr(network, "FRINGE_WALLETS_PER_TASK", 20)
    # Only the ring is in the k-core. Peeling removes the leaves, then the hub, then each step node in turn.
    ring_edges = [
        (f"ring{n}", f"ring{(n + offset) % 300}")
        for n in range(300)
        for offset in (1, 2, 3)
    ]
    edges = [
        *ring_edges,
        *(("hub", f"leaf{n}") for n in range(30)),
        *pairwise(["hub", "step0", "step1", "step2", "ring9"]),
        *((f"step{n // 3}", f"ring{n}") for n in range(9)),
    ]
    data_dir = write_tables(
        tmp_path,
        trades=[
            trade(n, maker=maker, taker=taker) for n, (maker, taker) in enumerate(edges)
        ],
    )
    expected = sorted((f"ring{n}", 6, 7 if n < 10 else 6) for n in range(300))
    assert (
        values(
            wallet_trading_core(spark, data_dir), "wallet", "core_links", "all_links"
        )
        == expected
    )
    assert len(list(tmp_path.glob("passes/edges-*"))) > 3
    assert sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("passes/*/*.parquet")
    ) < 2 * len(edges)


def test_k_core_handles_wallet_hash_collisions(spark, tmp_path, monkeypatch):
    original_hash = network.wallet_number

    def colliding_hash(column, seed):
        return original_hash(column, seed) if seed else length(column).cast("bigint")

    monkeypatch.setattr(network, "wallet_number", colliding_hash)
    edges = [*combinations("abc", 2), ("c", "d")]
    data_dir = write_tables(
        tmp_path,
        trades=[
            trade(n, maker=maker, taker=taker) for n, (maker, taker) in enumerate(edges)
        ],
    )
    core_df = wallet_trading_core(spark, data_dir, 2)
    assert values(core_df, "wallet", "core_links", "all_links") == [
        ("a", 2, 2),
        ("b", 2, 2),
        ("c", 2, 3),
    ]


def test_pagerank_matches_power_iteration(spark, data):
    payments_by_buyer = defaultdict(Counter)
    for row in EDGE_ROWS:
        buyer, seller = (
            ("maker", "taker")
            if row["maker_direction"] == "BUY"
            else ("taker", "maker")
        )
        if row["usd_amount"] > 0:
            payments_by_buyer[row[buyer].lower()][row[seller].lower()] += row[
                "usd_amount"
            ]
    scores = dict.fromkeys(WALLETS, 1 / len(WALLETS))
    for _ in range(20):
        contributions = dict.fromkeys(
            WALLETS,
            sum(scores[wallet] for wallet in WALLETS - set(payments_by_buyer))
            / len(WALLETS),
        )
        for buyer, payments in payments_by_buyer.items():
            total = payments.total()
            for seller, usd in payments.items():
                contributions[seller] += scores[buyer] * usd / total
        scores = {
            wallet: 0.15 / len(WALLETS) + 0.85 * contributions[wallet]
            for wallet in WALLETS
        }
    assert dict(wallet_flow_rank(spark, data).collect()) == pytest.approx(
        scores, rel=1e-9
    )


@pytest.mark.parametrize(
    "analysis", [wallet_components, wallet_trading_core, wallet_flow_rank]
)
def test_empty_input_returns_no_wallets(spark, empty, analysis):
    assert analysis(spark, empty).count() == 0


@pytest.mark.parametrize(
    ("min_jaccard", "min_wallets"), [(0.4, 10), (0.25, 1), (1.0, 2)]
)
def test_similar_markets_match_all_pairs_jaccard(
    spark, tmp_path, min_jaccard, min_wallets
):
    local_rng = random.Random(4)
    market_wallets = {
        str(n): {
            "everywhere",
            *map(str, local_rng.sample(range(24), local_rng.randrange(20))),
        }
        for n in range(70)
    }
    memberships = [
        (market, wallet)
        for market, wallets in market_wallets.items()
        for wallet in wallets
    ]
    rows = [
        trade(n, market_id=market, maker=wallet, taker=None)
        for n, (market, wallet) in enumerate(memberships)
    ]
    expected = [
        (a, b, len(market_wallets[a] & market_wallets[b]), jaccard)
        for a, b in combinations(
            sorted(
                market
                for market in market_wallets
                if len(market_wallets[market]) >= min_wallets
            ),
            2,
        )
        if (
            jaccard := len(market_wallets[a] & market_wallets[b])
            / len(market_wallets[a] | market_wallets[b])
        )
        >= min_jaccard
    ]
    data_dir = write_tables(tmp_path, trades=rows)
    actual_df = similar_markets(
        spark, data_dir, min_jaccard, min_wallets, miss_rate=1e-7
    )
    assert values(actual_df, "market_a", "market_b", "n_shared", "jaccard") == expected
    if min_wallets == 10:
        default_pairs = set(
            values(
                similar_markets(spark, data_dir),
                "market_a",
                "market_b",
                "n_shared",
                "jaccard",
            )
        )
        assert default_pairs <= set(expected) and len(default_pairs) >= 0.98 * len(
            expected
        )
