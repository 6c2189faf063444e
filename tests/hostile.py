"""Synthetic dataset that is far dirtier and more skewed than real data but still satisfies the tables' key constraints.

One market, one maker and one timestamp each account for a third of the trades. One fill and one trade
have over a thousand duplicates. Every known edge case for each column occurs frequently.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

from oddsmill.schemas import AMOUNT_COLUMNS
from oddsmill.settings import Exchange
from tests.tables import (
    EXCHANGE_ADDRESS,
    NOON_TS,
    minutes_after_noon,
    attempt,
    fill,
    log_of,
    market,
    trade,
    write_tables,
)

FIRST_BLOCK = 68_999_900
N_MARKETS = 40

WALLETS = [f"0x{number:040x}" for number in range(0xA0, 0xD0)]
EDGE_CASE_WALLETS = [
    None,
    "",
    EXCHANGE_ADDRESS,
    f"0x{Exchange.neg_risk_address.upper()}",
    WALLETS[1].upper().replace("X", "x"),
]
LARGE_AMOUNTS = [
    0,
    1,
    4999,
    5000,
    2_675_000,
    10**12,
    10**18 - 1,
    10**18,
    2**63,
    10**20 + 5000,
    2**128,
    2**256 - 1,
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "n/a",
    "0x1f4",
    "-5",
    "1.5",
    " 7",
    "7\n",
    "٣",
    "000012",
    *map(str, LARGE_AMOUNTS),
]
EDGE_CASE_TIMESTAMPS = [0, -1, -90_000, 4102444799, 4102444800]
TITLES = [
    *(
        "Bitcoin Up or Down - July 5, 3:15AM-3:30AM ET",
        "xrp up-or-down 11:55pm-12:00am",
        "SOL UP/OR/DOWN 3AM ET",
    ),
    *(
        "Ethereum up or down on März 5",
        "Netherlands up or down - bnb",
        "doge up\nor\ndown",
        "éth up or down",
    ),
    *(
        "btc setup or download",
        "Ripple up or down 12:45PM-1:00PM",
        "up or down 99999999999999999999:5AM-1:00PM btc",
    ),
    *(
        "btc_x up or down",
        "Dogecoin up🎏or🎏down",
        "Who wins?",
        '"Long", with\nbreaks 🎏' * 9,
        "",
        None,
    ),
]
FINAL_PRICES = [
    *(
        "['1', '0']",
        '["0", "1"]',
        "['0.99','0.01']",
        "[ '0.005' , \"0.995\" ]",
        "['1', '0']",
        "['0', '1']",
    ),
    *(
        "['0.5', '0.5']",
        "['1', '1']",
        "['0', '0', '1']",
        "[1, 0]",
        "['1\", '0']",
        "['1', '0']\n",
        "['1', ",
        "",
        None,
    ),
]
END_DATES = [
    *(
        "2025-06-01T00:00:00Z",
        "2025-06-16T12:00:00Z",
        "2025-06-17T09:00:00Z",
        "2025-06-19T00:00:00Z",
    ),
    *("2025-06-30T00:00:00Z", "2025-02-30T00:00:00Z", "", None),
]
SAME_DAY_MARKET_OVERRIDES = {
    number: {"event_title": f"{coin} up or down on June 17", "end_date": END_DATES[2]}
    for number, coin in ((30, "Bitcoin"), (31, "Solana"), (32, "Solana"))
}


def write_adversarial_tables(output_dir: Path, seed: int = 0) -> str:
    generator = _RandomDataGenerator(seed)
    return write_tables(
        output_dir,
        markets=[
            generator.market(number) | SAME_DAY_MARKET_OVERRIDES.get(number, {})
            for number in range(1, N_MARKETS - 5)
        ],
        missing_markets=[
            generator.market(number) for number in (2, 9, 10, N_MARKETS - 5)
        ],
        market_feed=[generator.response(feed_id) for feed_id in range(500)],
        order_fills=[
            generator.dirty_fill(generator.randrange(900)) for _ in range(2200)
        ]
        + [generator.fill(5)] * 1100,
        fill_sessions=[generator.session_row(row_no) for row_no in range(900)],
        fill_snapshot=[generator.snapshot_row() for _ in range(200)],
        raw_logs=[generator.log(generator.randrange(700, 1400)) for _ in range(900)]
        + [log_of(generator.fill(1000))] * 1100,
        block_headers=[
            {"block_number": _block_for_fill(n), "ts": NOON_TS + n}
            for n in generator.choices(range(700, 1400, 3), k=300)
        ],
        trades=generator.trades(),
        fetch_attempts=[generator.attempt(attempt_id) for attempt_id in range(120)],
        failed_ranges=[
            {"source_file": "failed.txt", "line_text": generator.range_line()}
            for _ in range(150)
        ],
        stale_trades=[
            row | {"market_id": generator.choice(["", row["market_id"]])}
            for row in generator.trades()[:300]
        ],
    )


def _block_for_fill(number: int) -> int:
    """Return a fill's block number: three fills per block, with early gaps of exactly and just over 50,000 blocks."""
    gap_offset = 49_999 * (number >= 90) + 50_000 * (number >= 180)
    return FIRST_BLOCK - 100_200 + number // 3 + gap_offset


class _RandomDataGenerator(random.Random):
    def sometimes(self, default, alternatives: list, probability: float = 0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def market_number(self) -> int:
        return self.sometimes(self.randint(1, N_MARKETS + 2), [1], 0.34)

    def token(self) -> str:
        return f"{self.market_number()}{self.randint(1, 2)}"

    def market(self, number: int) -> dict:
        return market(
            number,
            question=self.choice(TITLES),
            answer2=self.sometimes("No", [None, ""]),
            token1=self.sometimes(f"{number}1", [None, "", "31", f"{number}2"]),
            token2=self.sometimes(f"{number}2", [None, "", "31", "41"]),
            condition_id=self.sometimes("0xc0", [None]),
            neg_risk=self.sometimes(True, [False, None], 0.3),
            created_at=self.choice(
                [None, "", "2025-06-01T00:00:00.000Z", "2025-06-02T00:00:00.000Z"]
            ),
            closed=self.sometimes(True, [False, None], 0.35),
            end_date=self.choice(END_DATES),
            outcome_prices=self.choice(FINAL_PRICES),
            event_id=self.sometimes(str(number % 4), [None, ""]),
            event_slug=self.sometimes("an-event", [None, "btc-up-or-down", "sol"], 0.3),
            event_title=self.choice(TITLES),
        )

    def response(self, feed_id: int) -> dict:
        number = self.market_number()

        def generate_list_field(items: list) -> object:
            return self.sometimes(
                self.choice([items, json.dumps(items)]),
                [None, "", "tbd", '["1", ', '["1"] x', []],
            )

        fields = {
            "id": self.sometimes(str(number), [None, "", "3"]),
            "question": self.sometimes("Will it?", [None, "", *TITLES], 0.2),
            "title": self.choice([None, "A title"]),
            "closed": self.sometimes(False, [None, True], 0.3),
            "active": self.choice([None, True, False]),
            "negRiskAugmented": self.choice([None, True, False]),
            "createdAt": self.choice([None, "2025-06-03T00:00:00.000Z"]),
            "outcomes": generate_list_field(
                ["Up", 'Dö"wn', "Flat"][: self.randint(1, 3)]
            ),
            "outcomePrices": generate_list_field(["0.4", "0.6"]),
            "clobTokenIds": generate_list_field(
                self.sometimes(
                    [f"{number}1", f"{number}2"], [[f"{number}2", f"{number}1"]]
                )
            ),
            "events": self.sometimes(
                [{"id": "5", "title": self.choice(TITLES)}, {"id": "6"}], [None, []]
            ),
        }
        payload = json.dumps(
            {
                name: value
                for name, value in fields.items()
                if value is not None or self.random() < 0.5
            }
        )
        edge_case_payloads = [
            None,
            "",
            "null",
            "{}",
            payload[:-1],
            f"[{payload}]",
            f"{payload} x",
            f" {payload}\n",
        ]
        return {
            "feed_id": feed_id,
            "fetched_at": minutes_after_noon(self.randrange(40)),
            "asked_token": self.sometimes(
                f"{number}{self.randint(1, 2)}", [None, None, None, ""], 0.4
            ),
            "payload": self.sometimes(payload, edge_case_payloads),
        }

    def fill(self, number: int) -> dict:
        assets = self.sample([self.token(), self.sometimes("0", [self.token()])], 2)
        amounts = {
            name: str(self.sometimes(self.randrange(10**8), LARGE_AMOUNTS))
            for name in AMOUNT_COLUMNS
        }
        overrides = amounts | {
            "maker_asset_id": assets[0],
            "taker_asset_id": assets[1],
            "maker": self.choice(WALLETS),
        }
        return fill(
            number // 3,
            log_index=number % 3,
            block_number=_block_for_fill(
                self.sometimes(number, [number + 3, number + 30], 0.05)
            ),
            ts=NOON_TS + 300 * number + self.sometimes(0, [1, -1]),
            order_hash=f"0x{self.sometimes(number // 7, [0], 0.34):02x}",
            taker=EXCHANGE_ADDRESS if number % 3 == 2 else WALLETS[number % 5],
            **(overrides if self.random() < 0.7 else {}),
        )

    def dirty_fill(self, number: int) -> dict:
        row = self.fill(number)
        edge_cases = dict.fromkeys(AMOUNT_COLUMNS, EDGE_CASE_AMOUNTS) | {
            "ts": EDGE_CASE_TIMESTAMPS,
            "datetime": [None],
            "contract": ["NEGRISK_CTF_EXCHANGE", "Unknown", "ctf_exchange"],
            "event_name": [None, "", "OrdersMatched"],
            "order_hash": [""],
            "maker": EDGE_CASE_WALLETS,
            "taker": EDGE_CASE_WALLETS,
            "maker_asset_id": ["", "0"],
            "taker_asset_id": ["", "0", "00"],
        }
        return row | {
            name: self.sometimes(row[name], values, 0.06)
            for name, values in edge_cases.items()
        }

    def session_row(self, row_no: int) -> dict:
        row = self.dirty_fill(self.randrange(600, 1200))
        files = [
            *(
                f"orderfilled_{kind}_{run}.parquet"
                for kind in ("session", "pending", "refetched")
                for run in (9, 10)
            ),
            *(
                "orderfilled_session_.parquet",
                "orderfilled_session_a/b,🎏*.parquet",
                "orderfilled_session_～.parquet",
            ),
            *(
                "orderfilled_append.parquet",
                "Orderfilled_session_1.parquet",
                "orderfilled_session_1.parquet.tmp",
                "",
            ),
        ]
        numeric_strings = {
            name: self.sometimes(
                str(row[name]),
                [None, "", "x", f"{row[name]}.0", "1.5", "-3", "1" * 19],
                0.2,
            )
            for name in ("ts", "block_number")
        }
        amounts = {
            name: self.sometimes(self.randrange(10**8), [None, 0, -1])
            for name in AMOUNT_COLUMNS
        }
        source_metadata = {
            "source_file": self.sometimes(self.choice(files), files[:1], 0.3),
            "row_no": row_no,
        }
        return row | numeric_strings | amounts | source_metadata

    def snapshot_row(self) -> dict:
        row = self.fill(self.randrange(100))
        amounts = {
            name: self.sometimes(
                int(row[name]).to_bytes(32, "little"),
                [None, b"", b"\x00\x80", b"\x01" * 33],
            )
            for name in AMOUNT_COLUMNS
        }
        return (
            row
            | amounts
            | {
                "ts": self.sometimes(row["ts"], EDGE_CASE_TIMESTAMPS),
                "shard": self.randint(1, 4),
            }
        )

    def log(self, number: int) -> dict:
        row = log_of(self.fill(number))
        data = row["data_hex"]
        topics = row["topics"]
        omit_timestamp = number // 3 % 7 == 0 or number // 30 % 3 == 0
        edge_cases = {
            "transaction_hash": [
                row["transaction_hash"].upper(),
                row["transaction_hash"][2:],
            ],
            "block_number": [
                None,
                "pending",
                "0x",
                "0X1F",
                "1" * 19,
                str(int(row["block_number"], 16)),
            ],
            "block_timestamp": [None, "", "0", "soon", "4102444800"],
            "block_range": ["1-99999999"],
            "address": [
                EXCHANGE_ADDRESS.upper(),
                Exchange.neg_risk_address,
                WALLETS[0],
                "",
            ],
            "topics": [
                [],
                [None],
                topics[:1],
                topics[:3],
                [topics[0].upper(), "", None, "0x1"],
                ["0xab", *topics[1:]],
            ],
            "data_hex": [
                *(None, "", "0x", data.upper(), data[2:]),
                *(data[:-70], data + "zz", data[:99] + "g", data[:9] + "٣"),
            ],
        }
        row |= {
            name: self.sometimes(row[name], values)
            for name, values in edge_cases.items()
        }
        return row | ({"block_timestamp": None} if omit_timestamp else {})

    def trades(self) -> list[dict]:
        rows = []
        for number in range(5000):
            market_number = self.market_number()
            side = self.randint(1, 2)
            market_wallets = WALLETS[market_number % 3 * 14 :][: 14 + market_number % 7]
            price = round(self.random(), self.choice([1, 6]))
            token_amount = self.choice([5.0, self.randrange(10**5) / 100])
            row = trade(
                number // 2,
                log_index=number % 2,
                block_number=self.randrange(5),
                ts=NOON_TS
                + self.sometimes(
                    self.choice([1, 60, 1800, 3600]) * self.randrange(400), [3600], 0.34
                ),
                event_id=self.sometimes(str(market_number % 12), ["", "12x", "1" * 19]),
                market_id=self.sometimes(str(market_number), ["", "x"], 0.03),
                question=self.choice(["BTC?", "wBTCs", "btc", 'a,"b"\n']),
                nonusdc_side=self.sometimes(f"token{side}", [""], 0.03),
                maker=self.sometimes(
                    self.sometimes(self.choice(market_wallets), WALLETS[:1], 0.34),
                    EDGE_CASE_WALLETS,
                ),
                taker=self.sometimes(self.choice(market_wallets), EDGE_CASE_WALLETS),
                maker_direction=self.choice(["BUY", "SELL"]),
                price=self.sometimes(
                    price, [None, math.nan, math.inf, 0.0, 1.25], 0.04
                ),
                usd_amount=self.sometimes(
                    round(price * token_amount, 2), [None, math.nan, 0.0, -1.0], 0.03
                ),
                token_amount=self.sometimes(
                    token_amount, [None, math.nan, 0.0, -math.inf], 0.03
                ),
                asset_id=self.sometimes(f"{market_number}{side}", ["", "0"], 0.02),
            )
            rows.append(
                row
                | {
                    "taker_direction": self.sometimes(
                        row["taker_direction"], ["BUY", "SELL", ""], 0.02
                    )
                }
            )
        return rows + self.sample(rows, 200) + [trade(9999)] * 1100

    def block_range(self) -> tuple[int, int]:
        start = _block_for_fill(700) + 5 * self.randrange(50)
        return start, start + self.sometimes(self.choice([0, 4, 4, 9, 30]), [-3], 0.05)

    def attempt(self, attempt_id: int) -> dict:
        blocks = self.sometimes(
            self.block_range(), [(_block_for_fill(800), _block_for_fill(830))], 0.34
        )
        return attempt(attempt_id, *blocks, ok=self.random() < 0.5) | {
            "tried_at": minutes_after_noon(self.randrange(9))
        }

    def range_line(self) -> str:
        start, end = self.block_range()
        edge_cases = [
            "",
            "# stopped",
            f"{start}-",
            f"\t{start} -\v{end}\r",
            f"-{start}-{end}",
        ]
        edge_cases += [f"0-{10**18 - 1}", f"1-{10**18}"]
        return self.sometimes(f"{start}-{end}", edge_cases, 0.3)
