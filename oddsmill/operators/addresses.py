"""Delete, select and annotate stored rows by file and row index, without shuffling the rows themselves.

Jobs use narrow key columns to decide which rows to delete or update. Joining that result back would shuffle every
wide row once it is too large to broadcast. Instead, it is sharded by file in shared storage, and each scan task reads
the shards for its own rows. Row addresses don't depend on file splits, so they are stable across task retries.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from oddsmill.operators.skew import Lookup, materialize_lookup
from oddsmill.sources.files import Storage, arrow_client, literal_path
from oddsmill.sources.staging import scratch_folder

log = logging.getLogger(__name__)

ROW_ADDRESS_COLUMNS = ["_file_id", "_row_index"]

# Each range of this many consecutive slots in a file maps to one shard, so a very large file spans many shards.
SLOTS_PER_STRETCH = 1 << 14
SHARD_BYTES = 4 << 20
ROWS_PER_WORD = 64


def get_row_address_columns(scan_df: DataFrame) -> list[Column]:
    """Return the ``ROW_ADDRESS_COLUMNS`` expressions for a direct Parquet scan."""
    metadata = scan_df.metadataColumn("_metadata")
    return [
        xxhash64(metadata["file_path"]).alias("_file_id"),
        metadata["row_index"].alias("_row_index"),
    ]


def wrap_with_row_address(rows: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid column name collisions, and add ``ROW_ADDRESS_COLUMNS``."""
    if _is_parquet_scan(rows):
        return rows.select(struct("*").alias("row"), *get_row_address_columns(rows))
    return materialize_with_row_address(rows.select(struct("*").alias("row")))


def with_row_address(rows: DataFrame) -> DataFrame:
    """Add ``ROW_ADDRESS_COLUMNS`` unless they are already present."""
    if set(ROW_ADDRESS_COLUMNS) <= set(rows.columns):
        return rows
    return (
        rows.select("*", *get_row_address_columns(rows))
        if _is_parquet_scan(rows)
        else materialize_with_row_address(rows)
    )


def materialize_with_row_address(rows: DataFrame) -> DataFrame:
    """Write rows to shared storage and read them back with row addresses. Like a checkpoint, this truncates lineage."""
    scratch_dir = scratch_folder(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        literal_path(scratch_dir)
    )
    return materialized_df.select("*", *get_row_address_columns(materialized_df))


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether each row maps to a distinct Parquet row. After a join or explode, rows can share a source row."""
    plan = rows._jdf.queryExecution().analyzed()
    is_deterministic = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return (
        is_deterministic
        and plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
        and len(plan.relation().inputFiles()) == len(rows._jdf.inputFiles())
    )


class RowSet:
    """A set of row addresses stored as deletion vectors: one sparse bitmap per file, with only its nonzero words."""

    def __init__(self, addresses_df: DataFrame):
        bit_mask = call_function("shiftleft", lit(1).cast("bigint"), self._bit_no())
        bitmap_df = addresses_df.groupBy(
            "_file_id", self._word_no().alias("_slot")
        ).agg(bit_or(bit_mask).alias("_value"))
        self._words = _SideTable(materialize_lookup(bitmap_df))

    @property
    def is_empty(self) -> bool:
        return not self._words.entries.n_rows

    def drop_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose address is not in the set."""
        return rows if self.is_empty else self._with_bit(rows, 0)

    def pick_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose address is in the set."""
        return rows.limit(0) if self.is_empty else self._with_bit(rows, 1)

    def _with_bit(self, rows: DataFrame, expected_bit: int) -> DataFrame:
        bit = getbit(coalesce("_word", lit(0)), self._bit_no())
        return (
            self._words.attach(rows, self._word_no(), "_word")
            .where(bit == expected_bit)
            .drop("_word")
        )

    @staticmethod
    def _word_no() -> Column:
        return call_function("div", col("_row_index"), lit(ROWS_PER_WORD))

    @staticmethod
    def _bit_no() -> Column:
        return (col("_row_index") % ROWS_PER_WORD).cast("int")


class ColumnTransform(NamedTuple):
    """A function of two Arrow arrays (the ``column`` values and their row annotations), with its return type."""

    function: Callable[[pa.Array, pa.Array], pa.Array]
    column: Column
    result_type: str


def with_annotations(
    rows: DataFrame,
    annotations_df: DataFrame,
    name: str,
    transform: ColumnTransform | None = None,
) -> DataFrame:
    """Add column ``name`` from ``annotations_df``, matched by row address. Unmatched rows get null.

    Each address must have at most one annotation, which is a scalar or a flat list.

    With a ``transform``, the column holds its result instead, and its input may be null for unannotated rows. It runs
    in the Python worker that reads the annotations, as a separate UDF would need a second worker per task.
    """
    entries_df = annotations_df.select(
        "_file_id", col("_row_index").alias("_slot"), col(name).alias("_value")
    )
    return _SideTable(materialize_lookup(entries_df)).attach(
        rows, col("_row_index"), name, transform
    )


class _SideTable:
    """A sparse mapping from ``(_file_id, _slot)`` to ``_value`` that a scan can look up without a shuffle.

    Small tables are broadcast, and larger ones are read by the tasks from shared storage. If PyArrow has no client
    for that file system, this falls back to a shuffle join, in which only rows of the same slot share a join key.
    """

    def __init__(self, entries: Lookup):
        self.entries = entries
        self._is_small = entries.fits_broadcast or not entries.n_rows
        self._look_up = None if self._is_small else _write_side_table(entries)

    def attach(
        self,
        rows: DataFrame,
        slot: Column,
        name: str,
        transform: ColumnTransform | None = None,
    ) -> DataFrame:
        if self._look_up:
            return rows.withColumn(name, self._look_up(slot, transform))
        entries_df = self.entries.rows
        value = col("_value")
        joined_df = rows.withColumn("_slot", slot).join(
            broadcast(entries_df) if self._is_small else entries_df,
            ["_file_id", "_slot"],
            "left",
        )
        if transform:
            value = arrow_udf(transform.function, transform.result_type)(
                when(value.isNotNull(), transform.column), value
            )
        return joined_df.select(
            *(f"`{column.replace('`', '``')}`" for column in rows.columns),
            value.alias(name),
        )


def _write_side_table(
    entries: Lookup,
) -> Callable[[Column, ColumnTransform | None], Column] | None:
    """Write the entries in small shards and return a function that builds the lookup expression for a slot.

    Return None if PyArrow can't open the scratch directory.
    """
    spark = entries.rows.sparkSession
    scratch_dir = Storage(spark).qualified(scratch_folder(spark))
    if not (client := arrow_client(scratch_dir)):
        log.warning("rows will be shuffled, because PyArrow can't open %s", scratch_dir)
        return None
    filesystem = client[0]
    root = scratch_dir.removeprefix(client[1])
    arrow_schema = to_arrow_schema(entries.rows.schema.toNullable())

    def get_shard_id(slot: Column) -> Column:
        slot_bucket = call_function("div", slot, lit(SLOTS_PER_STRETCH))
        return pmod(
            xxhash64("_file_id", slot_bucket),
            lit(math.ceil(entries.n_bytes / SHARD_BYTES)),
        )

    sharded_df = entries.rows.withColumn(
        "shard", get_shard_id(col("_slot"))
    ).repartition("shard")
    sharded_df.sortWithinPartitions("shard", "_file_id", "_slot").write.parquet(
        scratch_dir, partitionBy="shard"
    )

    def read_entries(shard_id: int, file_id: int) -> pa.Table:
        if filesystem.get_file_info(root).type == FileType.NotFound:
            raise FileNotFoundError(
                f"this executor can't see {scratch_dir}, which has to be shared"
            )
        parts = [arrow_schema.empty_table()]
        for file in filesystem.get_file_info(
            FileSelector(f"{root}/shard={shard_id}", allow_not_found=True)
        ):
            if file.base_name.startswith("part-"):
                part = (
                    pq.ParquetFile(file.path, filesystem=filesystem)
                    .read(use_threads=False)
                    .cast(arrow_schema)
                )
                parts.append(part.filter(pc.equal(part["_file_id"], file_id)))
        return pa.concat_tables(parts).combine_chunks()

    def build_lookup_expr(slot: Column, transform: ColumnTransform | None) -> Column:
        transform_fn = transform and transform.function

        @arrow_udf(
            transform.result_type
            if transform
            else entries.rows.schema.toNullable()["_value"].dataType
        )
        def read_values(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            read_entries_cached = lru_cache(maxsize=1)(read_entries)
            for shard_ids, file_ids, slots, *transform_inputs in batches:
                shard_file_pairs = np.column_stack(
                    [shard_ids.to_numpy(), file_ids.to_numpy()]
                )
                boundaries = [
                    0,
                    *(
                        np.flatnonzero(
                            (shard_file_pairs[1:] != shard_file_pairs[:-1]).any(axis=1)
                        )
                        + 1
                    ),
                    len(shard_file_pairs),
                ]
                chunks = []
                for start, stop in zip(boundaries, boundaries[1:]):
                    file_entries = read_entries_cached(
                        *shard_file_pairs[start].tolist()
                    )
                    chunks += (
                        file_entries["_value"]
                        .take(pc.index_in(slots[start:stop], file_entries["_slot"]))
                        .chunks
                    )
                yield (
                    transform_fn(*transform_inputs, pa.concat_arrays(chunks))
                    if transform_fn
                    else pa.concat_arrays(chunks)
                )

        return read_values(
            get_shard_id(slot),
            col("_file_id"),
            slot,
            *([transform.column] if transform else []),
        )

    return build_lookup_expr
