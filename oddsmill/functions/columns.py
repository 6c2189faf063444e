"""Column expressions for the exchange's number, time and JSON formats.

All expressions tolerate malformed input and are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    conv,
    from_json,
    get,
    java_method,
    length,
    lit,
    octet_length,
    regexp_replace,
    reverse,
    rint,
    size,
    substring,
    timestamp_add,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType, DataType

MINUTE = 60
HOUR = 3600
DAY = 86400

# 2100-01-01. A block timestamp that is not between zero and this value is a placeholder or corrupt.
MAX_EPOCH_SECONDS = 4102444800

WORD_BYTES = 32

# Digit-only strings: a cast would also accept signs, spaces and fractions. BIGINT_PATTERN matches always fit a bigint.
DIGITS_PATTERN = r"^[0-9]+\z"
BIGINT_PATTERN = r"^[0-9]{1,18}\z"


def node_number(text: Column) -> Column:
    """Parse a chain node's decimal or ``0x`` hex string as a bigint; return null for anything else, e.g. 'pending'."""
    return (
        when(
            text.rlike(r"^0x[0-9a-fA-F]{1,15}\z"), conv(substring(text, 3, 15), 16, 10)
        )
        .when(text.rlike(BIGINT_PATTERN), text)
        .cast("bigint")
    )


def hex_to_decimal(digits: Column) -> Column:
    """Convert a valid, non-null hex string of any length to an exact decimal string.

    Token ids are 256 bits wide, which overflows both ``conv`` and ``DECIMAL``. Using the JVM's BigInteger through
    a class bundled with Spark avoids a Python UDF. Catalyst cannot push filters below that call, so callers
    should filter before decoding. Amounts and fees nearly always fit in 64 bits and take the ``conv`` fast path.
    """
    as_big_integer = java_method(
        lit("org.apache.commons.lang3.math.NumberUtils"),
        lit("createBigInteger"),
        concat(lit("0x0"), digits),
    )
    n_digits = octet_length(digits)
    is_small_word = (n_digits == 2 * WORD_BYTES) & digits.startswith(
        "0" * (2 * WORD_BYTES - 15)
    )
    return (
        when(n_digits.between(1, 15), conv(digits, 16, 10))
        .when(is_small_word, conv(substring(digits, -15, 15), 16, 10))
        .when(n_digits == 0, "0")
        .otherwise(as_big_integer)
    )


def little_endian_to_decimal(raw: Column) -> Column:
    """Convert an unsigned little-endian integer to a decimal string; return null if it is null or over 32 bytes."""
    # Reversing binary directly would corrupt bytes above 0x7f, so reverse the hex string instead. A single
    # regex then strips the leading zero bytes and restores the digit order within each remaining byte.
    big_endian = regexp_replace(reverse(F.hex(raw)), "^(?:00)+|(.)(.)", "$2$1")
    return when(length(raw) <= WORD_BYTES, hex_to_decimal(big_endian))


def to_minor_units(amount: Column, decimals: int) -> Column:
    """Scale a double by ``10 ** decimals``, giving a whole number if it has at most that many decimal places.

    Integer-valued doubles sum exactly, so totals don't depend on how rows were partitioned or batched.
    Unlike a cast to ``DECIMAL``, this neither overflows on large amounts nor rounds away extra precision.
    """
    scale = 10.0**decimals
    scaled = amount * scale
    rounded = rint(scaled)
    return when(rounded / scale == amount, rounded).otherwise(scaled)


def fast_round(value: Column, decimals: int = 0) -> Column:
    """Round a double with the same result as ``F.round``, but several times faster.

    Spark rounds a double via its decimal string representation, which only affects the result near a tie.
    """
    scale = 10.0**decimals
    scaled = value * scale
    rounded = rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.49) & (F.abs(scaled) < 1e13)
    # Adding zero normalizes -0.0 to 0.0.
    return when(use_fast_path, (rounded + 0.0) / scale).otherwise(
        F.round(value, decimals)
    )


def utc_text(seconds: Column) -> Column:
    """Format Unix seconds as 'yyyy-MM-dd HH:mm:ss' in UTC; return null for placeholder or corrupt timestamps."""
    timestamp = timestamp_add(
        "SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    return when((seconds > 0) & (seconds < MAX_EPOCH_SECONDS), timestamp.cast("string"))


def iso_seconds(text: Column) -> Column:
    """Parse a timestamp like 2025-06-02T19:00:00Z to Unix seconds; return null for other formats or invalid times."""
    return when(
        text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"),
        unix_seconds(text.try_cast("timestamp")),
    )


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse one JSON value of ``data_type`` into a single-element array, or an empty one if truncated or malformed.

    ``from_json`` ignores trailing content after a complete value. Parsing the input as the first element
    of an array that must have exactly two elements rejects any such content.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(
        concat(lit("["), text, lit(",null]")), ArrayType(data_type), strict_options
    )
    valid = F.filter(
        array(parsed), lambda items: (size(items) == 2) & get(items, 0).isNotNull()
    )
    return transform(valid, lambda items: items[0])
