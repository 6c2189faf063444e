"""Skew-resistant joins, deduplication and running aggregates, for data where one key can hold a third of all rows."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from oddsmill.sources.staging import prepare_checkpoint_dir

MAX_BROADCAST_BYTES = 512 << 20
BROADCAST_HEAP_FRACTION = 1 / 32
BYTES_PER_FIELD = 8

# Only the most frequent keys are salted, so any other key has less than 1/4096 of the rows.
MAX_SALTED_KEYS = 4096
# Replicating a dimension row once per this many fact rows keeps the replicas below 0.1% of the fact row count.
ROWS_PER_SALT = 1000
# Salts are hashed to partitions, so each partition needs several to balance the load.
SALTS_PER_PARTITION = 4


def get_broadcast_limit(spark: SparkSession) -> float:
    """Return the maximum measured size, in bytes, of a table that may be broadcast.

    Spark's default threshold is low to allow for inaccurate estimates. Unless the user has set a threshold,
    a table of measured size may use a small fraction of the smallest JVM heap.
    """

    def parse_bytes(size: str, default_unit: str) -> int:
        number, unit = re.fullmatch(
            r"(-?\d+)([bkmgtp]?)b?", size.strip().lower()
        ).groups()
        return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if threshold is not None:
        return parse_bytes(threshold, "b")
    heap_sizes = [spark.conf.get("spark.driver.memory", "1g")]
    if spark.sparkContext.master.partition("[")[0] != "local":
        heap_sizes.append(spark.conf.get("spark.executor.memory", "1g"))
    return min(
        MAX_BROADCAST_BYTES,
        BROADCAST_HEAP_FRACTION * min(parse_bytes(size, "m") for size in heap_sizes),
    )


@dataclass(frozen=True)
class Lookup:
    """A checkpointed table of known size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_broadcast_limit(self.rows.sparkSession)


def materialize_lookup(rows: DataFrame, columns: Sequence[str] | None = None) -> Lookup:
    """Checkpoint a flat DataFrame to shared storage and measure the size of ``columns`` (all by default)."""
    prepare_checkpoint_dir(rows.sparkSession)
    measured_fields = [
        (name, dtype)
        for name, dtype in rows.dtypes
        if columns is None or name in columns
    ]
    row_bytes = lit(BYTES_PER_FIELD * (len(measured_fields) + 1)).cast("bigint")
    for name, dtype in measured_fields:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array"):
            row_bytes += BYTES_PER_FIELD * coalesce(array_size(name) + 2, lit(0))
    observation = Observation()
    checkpointed_df = rows.observe(
        observation, count("*").alias("n_rows"), F.sum(row_bytes).alias("n_bytes")
    ).checkpoint()
    metrics = observation.get
    return Lookup(checkpointed_df, metrics["n_rows"], metrics["n_bytes"] or 0)


def lookup_join(
    fact_df: DataFrame, lookup: Lookup, keys: list[str], how: str
) -> DataFrame:
    """Join a fact table to a lookup using the cheapest strategy for the lookup's measured size.

    Prefer a broadcast join, then a salted shuffle hash join if each lookup partition fits in memory, and otherwise
    use a salted sort-merge join.
    """
    spark = fact_df.sparkSession
    limit = get_broadcast_limit(spark)
    if lookup.n_bytes <= limit:
        return fact_df.join(broadcast(lookup.rows), keys, how)
    bytes_per_partition = lookup.n_bytes / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return salted_join(
        fact_df,
        lookup.rows.hint("shuffle_hash" if bytes_per_partition <= limit else "merge"),
        keys,
        how,
    )


@dataclass(frozen=True)
class CountedLookup(Lookup):
    """A lookup built by counting fact rows per key. No key has more than ``most_facts`` fact rows."""

    most_facts: int


def counted_lookup_join(
    fact_df: DataFrame, lookup: CountedLookup, keys: list[str], how: str
) -> DataFrame:
    """Join like ``lookup_join``, but skip hot key detection when the key counts already rule out skew."""
    if lookup.fits_broadcast or lookup.most_facts > ROWS_PER_SALT:
        return lookup_join(fact_df, lookup, keys, how)
    spark = fact_df.sparkSession
    partition_fits = lookup.n_bytes / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ) <= get_broadcast_limit(spark)
    return fact_df.join(
        lookup.rows.hint("shuffle_hash" if partition_fits else "merge"), keys, how
    )


def salted_join(
    fact_df: DataFrame, dimension_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``fact_df`` to distribute them across tasks.

    Hot keys are detected in a pre-aggregated pass over the key columns. A row's salt depends on its values and
    partition ID, never on randomness or row order, so it is stable across task retries while identical rows
    are still distributed. ``how`` must be inner, left, left_semi or left_anti.
    """
    key_hash = xxhash64(*keys)
    max_salts = SALTS_PER_PARTITION * int(
        fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys_df = (
        fact_df.groupBy(key_hash.alias("_key_hash"))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
        .select(
            "_key_hash",
            least(lit(max_salts), ceil(col("count") / ROWS_PER_SALT)).alias("_n_salts"),
        )
    )
    n_salts = coalesce("_n_salts", lit(1))

    # Prefer integer columns: they are cheap to hash and still allow wide columns to be pruned.
    non_key_fields = [
        (name, dtype) for name, dtype in fact_df.dtypes if name not in keys
    ]
    salt_columns = (
        [name for name, dtype in non_key_fields if dtype == "bigint"]
        or [name for name, _ in non_key_fields]
        or keys
    )
    salt_hash = F.hash(*salt_columns).cast("bigint") + spark_partition_id()
    salted_df = (
        fact_df.withColumn("_key_hash", key_hash)
        .join(broadcast(hot_keys_df), "_key_hash", "left")
        .select(*fact_df.columns, pmod(salt_hash, n_salts).alias("_salt"))
    )
    replicated_df = (
        dimension_df.withColumn("_key_hash", key_hash)
        .join(broadcast(hot_keys_df), "_key_hash", "left")
        .select(
            *dimension_df.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
        )
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, ascending by ``order`` and then the other columns in schema order, nulls first.

    This uses an aggregation instead of a window, so duplicates are combined map-side before the shuffle.
    """
    columns = rows.columns
    sort_columns = [*order, *(name for name in columns if name not in (*keys, *order))]
    if not sort_columns:
        return rows.distinct()
    # This is a sort-based aggregation. A leading hash resolves nearly every comparison without reading the keys.
    return (
        rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(F.min(struct(*sort_columns)).alias("_first"))
        .select(*(name if name in keys else f"_first.{name}" for name in columns))
    )


def anti_join_history(
    incoming: DataFrame | Lookup, history_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in ``history_df``. Incoming keys must be unique.

    A daily batch is small relative to the history. As long as its keys can be broadcast, the history's key
    columns are only scanned and never shuffled.
    """
    incoming_lookup = (
        incoming if isinstance(incoming, Lookup) else materialize_lookup(incoming, keys)
    )
    if incoming_lookup.fits_broadcast:
        matches_df = history_df.join(
            broadcast(incoming_lookup.rows.select(*keys)), keys, "left_semi"
        )
        existing_keys_df = broadcast(matches_df.select(*keys).distinct())
    else:
        existing_keys_df = history_df.select(*keys).distinct()
    return incoming_lookup.rows.join(existing_keys_df, keys, "left_anti").select(
        *incoming_lookup.rows.columns
    )


class Frame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    SO_FAR = auto()
    BEFORE = auto()
    AFTER = auto()
    WHOLE = auto()


class Running(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame, or null if the frame is empty.

    The min or max of a struct that starts with the order columns gives the next or the previous row.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    frame: Frame = Frame.SO_FAR


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Running
) -> DataFrame:
    """Add window aggregates grouped by ``keys`` (one global group if empty), ascending by ``order``.

    A window partitioned by wallet sends all rows of the busiest wallet to one task, and time buckets don't help if
    they fall into one bucket. Instead, rows are range-partitioned into slices of similar size, so a large group spans
    many. Windows run within each slice, and the few groups that cross a boundary merge in their other slices' totals.
    """
    prepare_checkpoint_dir(rows.sparkSession)
    group_key = struct(*keys) if keys else lit(True)

    # Order groups by hash, which is cheaper to compare than addresses and token IDs. Range bounds
    # are resampled on every execution, so checkpoint to keep the slices stable.
    observation = Observation()
    sliced_df = (
        rows.withColumn("_hash", xxhash64(group_key))
        .repartitionByRange("_hash", *order)
        .withColumn("_slice", spark_partition_id())
        .observe(observation, F.max("_slice").alias("last_slice"))
        .checkpoint()
    )
    # Assign one slice per task. The windows' default hash partitioning would give some tasks several.
    n_slices = (observation.get["last_slice"] or 0) + 1
    windowed_df = sliced_df.repartitionById(n_slices, "_slice").withColumns(
        {
            name: agg_fn(value).over(
                _build_window_spec(["_hash", "_slice", *keys], order, frame)
            )
            for name, (agg_fn, value, frame) in aggregates.items()
        }
    )
    if n_slices == 1:
        return windowed_df.drop("_hash", "_slice")

    # A group that spans slices comes first in at least one, so both broadcasts hold only a row or two per slice.
    boundary_groups_df = sliced_df
    if keys:
        first_hashes_df = (
            sliced_df.groupBy("_slice")
            .agg(F.min("_hash").alias("_hash"))
            .select("_hash")
        )
        boundary_groups_df = sliced_df.join(
            broadcast(first_hashes_df), "_hash", "left_semi"
        )
    slice_totals_df = boundary_groups_df.groupBy(
        "_slice", group_key.alias("_group")
    ).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value, _) in aggregates.items())
    )
    carry_columns, merged_columns = [], []
    for name, (agg_fn, _, frame) in aggregates.items():
        cross_slice_window = _build_window_spec(
            ["_group"], ["_slice"], Frame.BEFORE if frame is Frame.SO_FAR else frame
        )
        carry_columns.append(
            agg_fn(name).over(cross_slice_window).alias(f"_carried_{name}")
        )
        local_value = col(name)
        carry_value = col(f"_carried_{name}")
        if frame is Frame.WHOLE:
            merged_columns.append(coalesce(carry_value, local_value).alias(name))
        elif agg_fn is F.sum:
            merged_columns.append(
                coalesce(local_value + carry_value, local_value, carry_value).alias(
                    name
                )
            )
        else:
            merged_columns.append(
                {F.min: least, F.max: greatest}[agg_fn](local_value, carry_value).alias(
                    name
                )
            )
    return (
        windowed_df.withColumn("_group", group_key)
        .join(
            broadcast(slice_totals_df.select("_slice", "_group", *carry_columns)),
            ["_slice", "_group"],
            "left",
        )
        .select(*rows.columns, *merged_columns)
    )


def _build_window_spec(
    partition_columns: Sequence[str], order: Sequence[str], frame: Frame
) -> WindowSpec:
    window = Window.partitionBy(*partition_columns)
    if frame is Frame.WHOLE:
        return window
    # An unbounded following frame is recomputed for every row; reversing the sort order keeps the cost linear.
    ordering = [desc(name) if frame is Frame.AFTER else asc(name) for name in order]
    return window.orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, 0 if frame is Frame.SO_FAR else -1
    )
