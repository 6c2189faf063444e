"""Tests for column expressions, using Python's exact arithmetic as the reference."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, flatten
from pyspark.sql.types import ArrayType, StringType, StructType

from oddsmill.functions.columns import (
    fast_round,
    hex_to_decimal,
    to_minor_units,
    iso_seconds,
    parse_json_strict,
    little_endian_to_decimal,
    node_number,
    utc_text,
)
from oddsmill.plans.processing import from_millionths, compute_unit_price
from tests.tables import make_df

rng = random.Random(1)
NUMBERS = [
    0,
    1,
    0x80,
    2**63,
    2**64,
    10**20,
    2**128,
    2**256 - 1,
    *(rng.getrandbits(bits) for bits in range(1, 257)),
]


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column_fn, inputs, data_type="string"):
        df = make_df(
            spark,
            StructType.fromDDL(f"x {data_type}"),
            [{"x": value} for value in inputs],
        )
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return evaluate_column


def round_half_up(value: Fraction, decimals: int) -> float:
    return int(value * 10**decimals + Fraction(1, 2)) / 10**decimals


def price_of_pair(pair):
    return compute_unit_price(pair[0], pair[1])


def test_256_bit_hex_decodes_exactly(evaluate):
    assert evaluate(hex_to_decimal, [f"{n:064X}" for n in NUMBERS]) == list(
        map(str, NUMBERS)
    )


def test_little_endian_bytes_decode_exactly(evaluate):
    encoded = [n.to_bytes(32, "little") for n in NUMBERS] + [
        b"",
        b"\x00\x01",
        b"\x01" * 33,
        None,
    ]
    assert evaluate(little_endian_to_decimal, encoded, "binary") == [
        *map(str, NUMBERS),
        "0",
        "256",
        None,
        None,
    ]


def test_node_number_parses_decimal_and_hex(evaluate):
    inputs = [
        "26",
        "0x1a",
        "0x1A",
        "0",
        "pending",
        "",
        "0x",
        "-1",
        "26\n",
        "1" * 19,
        "0x" + "f" * 16,
        None,
    ]
    assert evaluate(node_number, inputs) == [26, 26, 26, 0] + [None] * 8


def test_amounts_round_half_up(evaluate):
    amounts = [4999, 5000, 125_000, 2_675_000, 1_005_000, *NUMBERS]
    assert evaluate(from_millionths, map(str, amounts)) == [
        round_half_up(Fraction(n, 10**6), 2) for n in amounts
    ]


def test_unit_price_rounds_half_up_across_magnitudes(evaluate):
    pairs = [
        (1, 2_000_000),
        (1, 2_000_001),
        (3 * 10**30, 2 * 10**36),
        (3 * 10**30 - 1, 2 * 10**36),
    ]
    pairs += [(10**12 - 1, 10**9)]
    pairs += [
        (rng.getrandbits(bits), rng.getrandbits(bits) + 1) for bits in range(1, 120)
    ]
    prices = evaluate(
        price_of_pair, [list(map(str, pair)) for pair in pairs], "array<string>"
    )
    assert prices == [round_half_up(Fraction(*pair), 6) for pair in pairs]


def test_unit_price_handles_zero_large_and_null_amounts(evaluate):
    pairs = [
        ["5", "0"],
        [str(2**200), "0"],
        [str(2**255), str(2**254)],
        [str(2**255), "2"],
        [None, None],
    ]
    assert evaluate(price_of_pair, pairs, "array<string>") == [
        0,
        0,
        2,
        float(2**254),
        None,
    ]


def test_fast_round_matches_spark_round(evaluate):
    numbers = [
        2.675,
        0.125,
        -0.125,
        1.005,
        -0.001,
        1e300,
        *(rng.uniform(-1e4, 1e4) for _ in range(500)),
    ]
    assert all(evaluate(lambda x: fast_round(x, 2) == F.round(x, 2), numbers, "double"))


def test_to_minor_units_removes_float_error_and_preserves_fractional_units(evaluate):
    cents = evaluate(lambda x: to_minor_units(x, 2), [0.07, 1.1, 0.125, 1e70], "double")
    assert cents == [7, 110, 12.5, pytest.approx(1e72)]


def test_utc_text_formats_only_in_range_timestamps(evaluate):
    formatted = evaluate(
        utc_text, [1, 1741487400, 4102444799, 0, -5, 4102444800, 10**18], "bigint"
    )
    assert formatted == [
        "1970-01-01 00:00:01",
        "2025-03-09 02:30:00",
        "2099-12-31 23:59:59",
        None,
        None,
        None,
        None,
    ]


def test_iso_seconds_parses_only_valid_timestamps(evaluate):
    inputs = [
        "2025-06-16T00:00:00Z",
        "2025-02-30T00:00:00Z",
        "2025-06-16",
        "2025-06-16T24:00:00Z",
        "",
    ]
    assert evaluate(iso_seconds, inputs) == [1750032000, None, None, None, None]


def test_invalid_json_arrays_parse_as_empty(evaluate):
    # Synthetic inputs, including deliberately malformed JSON.
    inputs = [
        '["a", "b"]',
        "[]",
        '["a", ',
        '["a"] x',
        '["a"],["b"]',
        "['a']",
        '{"a": 1}',
        "null",
        "",
        None,
    ]
    parsed = evaluate(
        lambda x: flatten(parse_json_strict(x, ArrayType(StringType()))), inputs
    )
    assert parsed == [["a", "b"]] + [[]] * 9


def test_unit_price_rounds_half_up_for_amounts_over_38_digits(evaluate):
    local_rng = random.Random(2)
    pairs = [(3 * 10**36, 2 * 10**42)]
    for _ in range(300):
        factor, micros = local_rng.getrandbits(
            local_rng.randint(130, 300)
        ), local_rng.randrange(10 ** local_rng.randint(1, 14))
        pairs += [
            ((2 * micros + 1) * factor + delta, 2_000_000 * factor)
            for delta in (-1, 0, 1)
        ]
    prices = evaluate(
        price_of_pair, [list(map(str, pair)) for pair in pairs], "array<string>"
    )
    assert prices == [round_half_up(Fraction(*pair), 6) for pair in pairs]


def test_unit_price_of_large_amounts_rounds_half_up_near_double_precision_limit(
    evaluate,
):
    local_rng, pairs = random.Random(3), []
    for _ in range(300):
        factor, micros = local_rng.getrandbits(
            local_rng.randint(80, 200)
        ) + 10**24, local_rng.randrange(10**15, 9 * 10**15)
        pairs += [
            ((2 * micros + 1) * factor + delta, 2_000_000 * factor)
            for delta in (-1, 0, 1, -factor, -factor - 1)
        ]
    prices = evaluate(
        price_of_pair,
        [[str(cash), f"000{tokens}"] for cash, tokens in pairs],
        "array<string>",
    )
    assert prices == [round_half_up(Fraction(*pair), 6) for pair in pairs]
