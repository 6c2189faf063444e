"""Exact text deduplication with a cuckoo filter index (Fan et al., 2014) that supports inserts and deletes.

The index is a directory of three tables. ``content`` stores each inserted document and its digest, sorted by bucket
within each file. ``removals`` stores tombstones for deleted ids. ``filters`` stores one small cuckoo filter per shard
of live digests. The filters have no false negatives, so only the texts of filter hits are shuffled and compared.
"""

import logging
import math
from collections.abc import Callable
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from oddsmill.operators.addresses import (
    ROW_ADDRESS_COLUMNS,
    RowSet,
    get_row_address_columns,
    wrap_with_row_address,
)
from oddsmill.operators.skew import lookup_join, materialize_lookup
from oddsmill.sources.staging import StagedRun, prepare_checkpoint_dir, scratch_folder

log = logging.getLogger(__name__)

ORIGIN_TYPE = "struct<_file_id: bigint, _row_index: bigint>"
CONTENT_SCHEMA = f"bucket int, key bigint, digest string, doc_id bigint, text string, origin {ORIGIN_TYPE}, generation bigint"
REMOVALS_SCHEMA = "doc_id bigint, generation bigint"
FILTERS_SCHEMA = "shard bigint, slots binary"

# Each digest hashes to a 64-bit key. From low to high, its bits select the filter bucket, fingerprint and shard.
FINGERPRINT_SHIFT = 24
SHARD_SHIFT = 40
CONTENT_BUCKETS = 1024

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
# Maximum load factor of a newly built filter, leaving headroom for later inserts before it overflows.
INITIAL_LOAD_FACTOR = 0.5
KEYS_PER_BATCH = 1024

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def dedup_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained for its exact-duplicate group and the SHA-256 of its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    report = DigestIndex(spark, scratch_folder(spark)).insert(docs)
    return report.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping all columns of the rows selected by ``DigestIndex.insert``."""
    rows = wrap_with_row_address(docs)
    index = DigestIndex(docs.sparkSession, scratch_folder(docs.sparkSession))
    report = index.insert(
        rows.select("row.doc_id", "row.text", *ROW_ADDRESS_COLUMNS),
        origin=struct(*ROW_ADDRESS_COLUMNS),
    )
    return (
        RowSet(report.filter(~col("kept")).select("origin.*"))
        .drop_from(rows)
        .select("row.*")
    )


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class DigestIndex:
    """Index of a corpus's live documents, stored in a folder that need not exist yet. Each change is one commit.

    ``digest`` hashes a text to a string and must be the same each time the index is opened. Hash collisions do not
    affect results. Each shard holds at most roughly ``keys_per_shard`` digests, which bounds memory per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys_per_shard: int = 1 << 18,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.folder = folder
        self.keys_per_shard = keys_per_shard
        self.digest = digest
        prepare_checkpoint_dir(spark)

    def insert(self, docs: DataFrame, origin: Column | None = None) -> DataFrame:
        """Insert documents and return their ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``origin``.

        Live documents with the same text form a group, including those inserted earlier, and the largest id is kept.
        Null text is treated as empty and null ids sort lowest. Identical rows all count towards the group size, and
        exactly one is kept. Texts are compared in full regardless of length. Other columns are ignored, and empty
        input produces empty output.
        """
        run = StagedRun(self.spark, self.folder, self.folder)
        generation = run.saved("generation", 0) + 1
        staged_path = f"{run.additions}/content.parquet"
        input_metrics = Observation()
        text = coalesce("text", lit(""))
        (
            docs.select(
                col("doc_id").cast("bigint"),
                text.alias("text"),
                self.digest(text).alias("digest"),
                (lit(None) if origin is None else origin)
                .cast(ORIGIN_TYPE)
                .alias("origin"),
            )
            .withColumns(
                {
                    "key": xxhash64("digest"),
                    "generation": lit(generation).cast("bigint"),
                }
            )
            .withColumn("bucket", pmod("key", CONTENT_BUCKETS).cast("int"))
            .observe(input_metrics, count("*").alias("rows"))
            .sortWithinPartitions("bucket")
            .write.parquet(staged_path)
        )
        content = self._content(run, staged_path)
        live = self._live_entries(run, content)
        is_new = col("generation") == generation
        filters, n_shards = self._filters_for(
            run, live.filter(~is_new), input_metrics.get["rows"]
        )

        # Pre-aggregate keys per file to avoid shard skew, even if one text makes up a third of the corpus.
        key_counts = live.filter(is_new).groupBy("_file_id", "key").count()
        hits = materialize_lookup(
            _apply_per_shard(
                key_counts, filters, n_shards, _find_candidate_keys, "key bigint"
            )
        )
        candidates = lookup_join(live, hits, ["key"], "left_semi").checkpoint()
        misses = lookup_join(live.filter(is_new), hits, ["key"], "left_anti")

        singletons = misses.withColumns(
            {"keeper": _dedup_priority(), "group_size": lit(1).cast("bigint")}
        )
        report = (
            singletons.unionByName(
                _verify_candidates(candidates, content).filter(is_new)
            )
            .withColumns(
                {
                    "keep_id": col("keeper.doc_id"),
                    "kept": col("keeper") == _dedup_priority(),
                }
            )
            .select("doc_id", "keep_id", "group_size", "kept", "digest", "origin")
            .checkpoint()
        )
        first_seen_hits = (
            candidates.groupBy("key")
            .agg(F.min("generation").alias("generation"))
            .filter(is_new)
        )
        new_keys = misses.select("key").union(first_seen_hits.select("key"))
        self._commit(
            run,
            filters,
            n_shards,
            new_keys.withColumn("is_live", lit(True)),
            live,
            input_metrics.get["rows"],
        )
        return report

    def delete(self, doc_ids: DataFrame) -> None:
        """Delete all documents matching ``doc_id``, removing a digest from its filter once no live document has it.

        Null, unknown and duplicate ids are ignored. A deleted id can be reinserted later.
        """
        run = StagedRun(self.spark, self.folder, self.folder)
        ids = materialize_lookup(
            doc_ids.select(col("doc_id").cast("bigint")).dropna().distinct()
        )
        generation = lit(run.saved("generation", 0) + 1).cast("bigint")
        ids.rows.withColumn("generation", generation).write.parquet(
            f"{run.additions}/removals.parquet"
        )

        live = self._live_entries(run, self._content(run))
        deleted = lookup_join(live, ids, ["doc_id"], "left_semi").checkpoint()
        remaining = lookup_join(live, ids, ["doc_id"], "left_anti")
        affected_keys = materialize_lookup(deleted.select("key").distinct())
        referenced_keys = (
            lookup_join(remaining, affected_keys, ["key"], "left_semi")
            .select("key")
            .distinct()
        )
        orphaned_keys = affected_keys.rows.join(
            referenced_keys, "key", "left_anti"
        ).withColumn("is_live", lit(False))
        self._commit(
            run,
            *self._filters_for(run, live, 0),
            orphaned_keys,
            remaining,
            -deleted.count(),
        )

    def may_contain(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``is_hit`` from the filters alone, with no false negatives and few false positives."""
        run = StagedRun(self.spark, self.folder, self.folder)
        filters = self.spark.read.schema(FILTERS_SCHEMA).parquet(
            *run.paths("filters", required=False)
        )
        keys = docs.select(
            "doc_id", xxhash64(self.digest(coalesce("text", lit("")))).alias("key")
        )
        hits = _apply_per_shard(
            keys.select("key").distinct(),
            filters,
            run.saved("n_shards", 1),
            _probe_filter,
            "key bigint",
        )
        flagged = lookup_join(
            keys,
            materialize_lookup(hits.withColumn("is_hit", lit(True))),
            ["key"],
            "left",
        )
        return flagged.select("doc_id", col("is_hit").isNotNull().alias("is_hit"))

    def _content(self, run: StagedRun, *staged_paths: str) -> DataFrame:
        content = self.spark.read.schema(CONTENT_SCHEMA).parquet(
            *run.paths("content", required=False), *staged_paths
        )
        return content.select("*", *get_row_address_columns(content))

    def _live_entries(self, run: StagedRun, content: DataFrame) -> DataFrame:
        """Return the ``content`` rows that have not been deleted since insertion, without the text column."""
        entries = content.drop("text")
        if not run.paths("removals", required=False):
            return entries
        removals = self.spark.read.schema(REMOVALS_SCHEMA).parquet(
            *run.paths("removals")
        )
        latest_removals = materialize_lookup(
            removals.groupBy("doc_id").agg(F.max("generation").alias("removed_in"))
        )
        is_live = col("generation") > coalesce("removed_in", lit(0))
        return (
            lookup_join(entries, latest_removals, ["doc_id"], "left")
            .filter(is_live)
            .drop("removed_in")
        )

    def _filters_for(
        self, run: StagedRun, live: DataFrame, n_new_docs: int
    ) -> tuple[DataFrame, int]:
        """Return the filters and shard count, resharding with spare capacity if the shards would grow too large."""
        n_shards = run.saved("n_shards", 1)
        required_shards = math.ceil(
            (run.saved("n_documents", 0) + n_new_docs) / self.keys_per_shard
        )
        if required_shards <= n_shards:
            return (
                self.spark.read.schema(FILTERS_SCHEMA).parquet(
                    *run.paths("filters", required=False)
                ),
                n_shards,
            )
        return (
            _build_filters(live, 2 * required_shards).checkpoint(),
            2 * required_shards,
        )

    def _commit(
        self,
        run: StagedRun,
        filters: DataFrame,
        n_shards: int,
        changes: DataFrame,
        live: DataFrame,
        count_delta: int,
    ) -> None:
        """Apply key inserts and deletes, rebuild overflowed filters at a larger size from ``live``, and commit."""
        overflow_metrics = Observation()
        has_overflowed = col("slots").isNull()
        filters = (
            _apply_per_shard(changes, filters, n_shards, _update_filter, FILTERS_SCHEMA)
            .observe(overflow_metrics, count_if(has_overflowed).alias("shards"))
            .checkpoint()
        )
        if overflow_metrics.get["shards"]:
            log.info(
                "resizing %d of %d filters", overflow_metrics.get["shards"], n_shards
            )
            full_shards = materialize_lookup(
                filters.filter(has_overflowed).select("shard")
            )
            keys = lookup_join(
                live.select("key", "_row_index", _shard_id(n_shards)),
                full_shards,
                ["shard"],
                "left_semi",
            )
            filters = filters.filter(~has_overflowed).union(
                _build_filters(keys, n_shards)
            )
        filters.write.parquet(f"{run.replacements}/filters.parquet")
        run.save("generation", run.saved("generation", 0) + 1)
        run.save("n_documents", run.saved("n_documents", 0) + count_delta)
        run.save("n_shards", n_shards)
        run.commit()


def _dedup_priority() -> Column:
    """Return the ranking key for deduplication. The row with the highest value in each group is kept."""
    return struct("doc_id", (-col("generation")).alias("age"), *ROW_ADDRESS_COLUMNS)


def _verify_candidates(candidates: DataFrame, content: DataFrame) -> DataFrame:
    """Read candidate texts from their buckets and add the ``keeper`` and ``group_size`` for each distinct text."""
    buckets = [row.bucket for row in candidates.select("bucket").distinct().collect()]
    texts = RowSet(candidates).pick_from(content.filter(col("bucket").isin(buckets)))
    by_text = texts.groupBy("digest", "text").agg(
        F.max(_dedup_priority()).alias("keeper"), count("*").alias("group_size")
    )
    groups = materialize_lookup(by_text.drop("text"))

    # A digest verified to have one distinct text is a sufficient join key. Only collisions also need to join on text.
    collisions = materialize_lookup(
        groups.rows.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    if not collisions.n_rows:
        return lookup_join(candidates, groups, ["digest"], "inner")
    non_colliding = lookup_join(
        lookup_join(candidates, collisions, ["digest"], "left_anti"),
        groups,
        ["digest"],
        "inner",
    )
    colliding_groups = materialize_lookup(
        lookup_join(by_text, collisions, ["digest"], "left_semi")
    )
    return non_colliding.unionByName(
        lookup_join(texts, colliding_groups, ["digest", "text"], "inner").drop("text")
    )


def _shard_id(n_shards: int) -> Column:
    return (shiftrightunsigned("key", SHARD_SHIFT) % n_shards).alias("shard")


def _apply_per_shard(
    keys: DataFrame, filters: DataFrame, n_shards: int, func: Callable, schema: str
) -> DataFrame:
    """Cogroup ``keys`` and ``filters`` by shard and apply ``func`` to each group."""
    by_shard = keys.select("*", _shard_id(n_shards)).groupBy("shard")
    return by_shard.cogroup(filters.groupBy("shard")).applyInArrow(func, schema)


def _build_filters(entries: DataFrame, n_shards: int) -> DataFrame:
    def build_shard_filter(shard: tuple, keys: pa.Table) -> pa.Table:
        return _serialize_filter(shard, CuckooFilter.of(keys["key"].to_numpy()))

    keys = entries.select("key").distinct()
    return (
        keys.select("key", _shard_id(n_shards))
        .groupBy("shard")
        .applyInArrow(build_shard_filter, FILTERS_SCHEMA)
    )


def _probe_filter(asked: pa.Table, stored: pa.Table) -> pa.Table:
    keys = asked["key"].to_numpy()
    return pa.table({"key": keys[_deserialize_filter(stored, 0).contains(keys)]})


def _find_candidate_keys(sightings: pa.Table, stored: pa.Table) -> pa.Table:
    """Return possible duplicate keys, checking the stored filter and a temporary filter of this batch's misses."""
    keys = sightings["key"].to_numpy()
    is_hit = _deserialize_filter(stored, 0).contains(keys)
    seen_filter = CuckooFilter.for_keys(len(keys))
    for start in range(0, len(keys), KEYS_PER_BATCH):
        chunk = slice(start, start + KEYS_PER_BATCH)
        is_hit[chunk] |= seen_filter.contains(keys[chunk]) | seen_filter.repeats(
            keys[chunk]
        )
        if not seen_filter.insert(keys[chunk][~is_hit[chunk]]):
            seen_filter = CuckooFilter.of(
                np.unique(keys[: chunk.stop]), room=2 * len(keys)
            )
    return pa.table(
        {"key": np.unique(keys[is_hit | (sightings["count"].to_numpy() > 1)])}
    )


def _update_filter(shard: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply ``changes`` to a shard's filter and return it serialized, with null ``slots`` on overflow."""
    keys = changes["key"].to_numpy()
    is_live = changes["is_live"].to_numpy().astype(bool)
    cuckoo = _deserialize_filter(stored, len(keys))
    cuckoo.delete(keys[~is_live])
    return _serialize_filter(
        shard, cuckoo if cuckoo.insert(np.sort(keys[is_live])) else None
    )


def _deserialize_filter(stored: pa.Table, room: int) -> "CuckooFilter":
    if not len(stored):
        return CuckooFilter.for_keys(room)
    return CuckooFilter(
        np.frombuffer(stored["slots"][0].as_py(), "<u2")
        .reshape(-1, SLOTS_PER_BUCKET)
        .copy()
    )


def _serialize_filter(shard: tuple, cuckoo: "CuckooFilter | None") -> pa.Table:
    return pa.table(
        {
            "shard": [shard[0].as_py()],
            "slots": pa.array([cuckoo and cuckoo.slots.tobytes()], pa.binary()),
        }
    )


class CuckooFilter:
    """Stores each 16-bit fingerprint in one of two buckets. The bucket count is a power of two; 0 marks a free slot."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def for_keys(cls, n_keys: int) -> Self:
        n_buckets = (
            1 << int(n_keys / INITIAL_LOAD_FACTOR / SLOTS_PER_BUCKET).bit_length()
        )
        return cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2"))

    @classmethod
    def of(cls, keys: np.ndarray, room: int = 0) -> Self:
        """Build a filter from distinct keys, doubling its capacity until they all fit."""
        room = max(room, len(keys))
        while not (cuckoo := cls.for_keys(room)).insert(np.sort(keys)):
            room *= 2
        return cuckoo

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._locate(keys)
        candidate_slots = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def repeats(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that share a fingerprint and bucket pair with an earlier key in the array."""
        buckets, fingerprints = self._locate(keys)
        is_repeat = np.ones(len(keys), bool)
        is_repeat[
            _first_occurrence_indices(
                np.minimum(buckets, self._other(buckets, fingerprints)) << 16
                | fingerprints
            )
        ] = False
        return is_repeat

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys, returning False on overflow. An overflow loses a fingerprint, so the filter must be rebuilt."""
        buckets, fingerprints = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(buckets):
                break
            # Insert one fingerprint per bucket per round. A full bucket evicts an entry to its alternate bucket.
            batch = _first_occurrence_indices(buckets)
            is_free = self.slots[buckets[batch]] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.choice(SLOTS_PER_BUCKET, len(batch)),
            )
            self.slots[buckets[batch], slot], fingerprints[batch] = (
                fingerprints[batch],
                self.slots[buckets[batch], slot],
            )
            buckets[batch] = self._other(buckets[batch], fingerprints[batch])
            buckets = buckets[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(buckets)

    def delete(self, keys: np.ndarray) -> None:
        """Remove one fingerprint per key. Every key must have been inserted previously."""
        buckets, fingerprints = self._locate(keys)
        while len(buckets):
            batch = _first_occurrence_indices(
                np.minimum(buckets, self._other(buckets, fingerprints)) << 16
                | fingerprints
            )
            bucket_pairs = np.column_stack(
                [buckets[batch], self._other(buckets[batch], fingerprints[batch])]
            )
            offsets = (
                self.slots[bucket_pairs].reshape(len(batch), -1)
                == fingerprints[batch, None]
            ).argmax(axis=1)
            self.slots[
                bucket_pairs[np.arange(len(batch)), offsets // SLOTS_PER_BUCKET],
                offsets % SLOTS_PER_BUCKET,
            ] = 0
            buckets = np.delete(buckets, batch)
            fingerprints = np.delete(fingerprints, batch)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys & (len(self.slots) - 1), np.maximum(
            keys >> FINGERPRINT_SHIFT & 0xFFFF, 1
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ fingerprints * 0x5BD1E995 >> 8) & (len(self.slots) - 1)


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct value."""
    return np.unique(values, return_index=True)[1]
