"""Test exact deduplication and its cuckoo filter index against a dictionary-based reference."""

import hashlib
import random
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import create_map, length, lit

from oddsmill.llm import exact_copies
from oddsmill.llm.exact_copies import CuckooFilter, DigestIndex
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def reference_duplicate_groups(new_rows, indexed_rows):
    """Return a Counter of (doc_id, keep_id, group_size) for new rows, where keep_id is the largest ID with the same text."""
    ids_by_text = {}
    for doc_id, text in indexed_rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    keep_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }
    return Counter(
        (doc_id, keep_ids[text or ""], len(ids_by_text[text or ""]))
        for doc_id, text in new_rows
    )


def collect_duplicate_groups(report_df):
    return Counter(
        map(tuple, report_df.select("doc_id", "keep_id", "group_size").collect())
    )


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 40_000)
    # These differ from the first 100 keys only in their shard bits, so they have the same buckets and fingerprints.
    colliding_keys = keys[:100] ^ 1 << 50
    cuckoo = CuckooFilter(np.zeros((4096, 4), "<u2"))
    assert cuckoo.insert(keys[:14_000]) and cuckoo.insert(colliding_keys)
    assert (
        cuckoo.contains(keys[:14_000]).all()
        and cuckoo.contains(keys[14_000:]).mean() < 0.001
    )

    cuckoo.delete(keys[:7000])
    assert (
        cuckoo.contains(keys[7000:14_000]).all()
        and cuckoo.contains(colliding_keys).all()
    )
    assert (
        cuckoo.contains(keys[100:7000]).mean() < 0.001
        and np.count_nonzero(cuckoo.slots) == 7100
    )
    assert not cuckoo.insert(keys[14_000:])


@pytest.mark.parametrize("is_large", [False, True])
def test_duplicate_groups_match_brute_force_on_edge_cases(
    spark, request, tmp_path, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    long_text = generate_text(rng, 200_000)
    rows = [
        (doc_id, "hot" if doc_id % 3 else generate_text(rng, 1, 900))
        for doc_id in range(1000, 4000)
    ]
    rows += [
        (1, long_text),
        (2, long_text + " "),
        (3, long_text),
        (4, "HOT"),
        *EDGE_CASE_ROWS,
    ]
    report_df = DigestIndex(spark, str(tmp_path), keys_per_shard=1000).insert(
        make_documents_df(spark, rows)
    )

    assert collect_duplicate_groups(report_df) == reference_duplicate_groups(rows, rows)
    retained_rows = report_df.filter("kept").collect()
    digests = {hashlib.sha256((text or "").encode()).hexdigest() for _, text in rows}
    assert sorted(row.digest for row in retained_rows) == sorted(digests)
    assert all(row.doc_id == row.keep_id for row in retained_rows)


def test_resolves_hash_collisions_by_comparing_text(spark, tmp_path):
    index = DigestIndex(
        spark, str(tmp_path), digest=lambda text: length(text).cast("string")
    )
    first_batch = [(1, "ab"), (2, "cd"), (3, "ab"), (4, "xyz")]
    second_batch = [(0, "cd"), (5, "ef"), (6, "xyz")]
    assert collect_duplicate_groups(
        index.insert(make_documents_df(spark, first_batch))
    ) == reference_duplicate_groups(first_batch, first_batch)
    assert collect_duplicate_groups(
        index.insert(make_documents_df(spark, second_batch))
    ) == reference_duplicate_groups(second_batch, first_batch + second_batch)


def test_index_supports_resizing_deletion_and_relocation(spark, tmp_path, caplog):
    index, indexed_rows = (
        DigestIndex(spark, f"{tmp_path}/index", keys_per_shard=400),
        [],
    )
    for start, stop in ((0, 10), (10, 300)):
        new_rows = [(doc_id, f"text {doc_id % 250}") for doc_id in range(start, stop)]
        indexed_rows += new_rows
        assert collect_duplicate_groups(
            index.insert(make_documents_df(spark, new_rows))
        ) == reference_duplicate_groups(new_rows, indexed_rows)
    assert "resizing 1 of 1 filters" in caplog.text

    def probe_index() -> set[int]:
        probe_df = make_documents_df(
            spark, [(doc_id, f"text {doc_id}") for doc_id in range(700)]
        )
        return {
            row.doc_id for row in index.may_contain(probe_df).filter("is_hit").collect()
        }

    index.delete(
        make_documents_df(
            spark, [(doc_id, None) for doc_id in (*range(100), 5, 9999, None)]
        )
    )
    assert probe_index() == {*range(50), *range(100, 250)}

    index = DigestIndex(
        spark, shutil.move(f"{tmp_path}/index", f"{tmp_path}/moved"), keys_per_shard=400
    )
    new_rows = [
        (-number if number != 60 else 60, f"text {number}") for number in range(40, 600)
    ]
    assert collect_duplicate_groups(
        index.insert(make_documents_df(spark, new_rows))
    ) == reference_duplicate_groups(new_rows, indexed_rows[100:] + new_rows)
    assert probe_index() == set(range(600))


def test_exact_dedup_keeps_one_complete_row_per_text(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "tags", create_map(lit("origin"), lit("crawl"))
    )
    deduplicated_df = exact_copies.drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = set(EDGE_CASE_ROWS) - {(901, None), (None, None)}
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_exact_dedup_handles_empty_input(spark):
    assert (
        exact_copies.drop_exact_duplicates(make_documents_df(spark, [])).collect() == []
    )


def test_exact_dedup_matches_sql_on_sample_data(spark, samples):
    report_df = exact_copies.dedup_exactly(spark, str(samples / "sf0.1"))
    assert_matches_sql(report_df, exact_copies.EXACT_DUPLICATES_SQL, samples / "sf0.1")
