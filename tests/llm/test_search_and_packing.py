"""Test vector search against brute force, sequence packing round trips, and the end-to-end pipeline on synthetic documents."""

import json
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

import corpus_pipeline
from oddsmill.llm import packing, search
from oddsmill.llm.__main__ import main
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def test_top_k_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    clustered = (
        rng.normal(size=(6, 4))[rng.integers(6, size=300)]
        + rng.normal(size=(300, 4)) / 10
    )
    valid_rows = [
        *enumerate(clustered.tolist()),
        *((vec_id, [0.5, 0.5, -0.5, 0.5]) for vec_id in range(300, 450)),
    ]
    valid_rows += [
        (450, [0.0] * 4),
        (455, []),
        (460, [1.0, -2.0]),
        (465, [3e6 + 1 / 64] * 4),
        (470, [3e6 + 3 / 64] * 4),
    ]
    invalid_rows = [
        (500, None),
        (505, [1.0, None]),
        (510, [math.nan]),
        (515, [-math.inf]),
        (None, [9.0]),
    ]
    embeddings = spark.createDataFrame(
        [*valid_rows, *invalid_rows, valid_rows[0]], EMBEDDING_SCHEMA
    ).withColumn("vector", lit("extra"))
    vectors = search.quantise(embeddings)
    queries = vectors.filter(col("vec_id") % 5 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )

    quantised = {
        vec_id: [math.floor(64 * x) for x in embedding]
        for vec_id, embedding in valid_rows
    }
    expected = []
    for query_id in (vec_id for vec_id in quantised if vec_id % 5 == 0):
        ranked = sorted(
            (-sum(a * b for a, b in zip(quantised[query_id], x)), i)
            for i, x in quantised.items()
            if i != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:7], 1)
        ]
    assert (
        sorted(
            map(
                tuple,
                search.find_top_k_matches(
                    vectors, queries, k=7, segment_size=32
                ).collect(),
            )
        )
        == expected
    )


def test_large_magnitude_vectors_rank_correctly_or_raise_on_overflow(spark):
    rows = [(vec_id, [1 / 64, vec_id / 64, *[0.0] * 62]) for vec_id in range(1, 9)]
    rows += [(9, [1e15, 1 / 64]), (10, [-1e30]), (11, [1.0, 0.0, 1e30])]
    vectors = search.quantise(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    queries = vectors.filter(col("vec_id") == 1).withColumnRenamed("vec_id", "query_id")
    actual = sorted(
        search.find_top_k_matches(vectors, queries, k=3, segment_size=4).collect()
    )
    assert actual == [(1, 1, 9, 64 * 10**15 + 1), (1, 2, 11, 64), (1, 3, 8, 9)]
    with pytest.raises(SparkRuntimeException, match="doesn't fit 64 bits"):
        search.find_top_k_matches(vectors, queries, k=10).collect()


def test_distance_bounds_prune_distant_cluster():
    lower_bounds, upper_bounds = search._compute_distance_bounds(
        np.array([[10.0, 0.0]]),
        np.array([95]),
        np.array([[10.0, 0.0], [-10.0, 0.0]]),
        10.0,
    )
    assert lower_bounds[0, 0] <= 0 < upper_bounds[0, 0] < 4
    assert lower_bounds[0, 1] > 16


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(0, [1.0]), (1, [-0.5])], [(0, 1, 1, -2048)])]
)
def test_nearest_neighbours_with_fewer_than_k_vectors(spark, tmp_path, rows, expected):
    spark.createDataFrame(rows, EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert (
        list(map(tuple, search.nearest_neighbours(spark, str(tmp_path)).collect()))
        == expected
    )


def test_nearest_neighbours_match_reference_sql(spark, samples):
    actual = search.nearest_neighbours(spark, str(samples / "sf0.1"))
    assert_matches_sql(actual, search.NEAREST_NEIGHBOURS_SQL, samples / "sf0.1")


def test_packing_round_trip_preserves_all_documents(spark):
    rng = random.Random(2)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        " ",
        " ",
        "\x85",
        "it's",
        "'",
        "s",
        "é",
        "語",
        "😀",
        "12",
        ".",
        "<|endoftext|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 40))))
        for doc_id in range(400)
    ]
    rows += [
        (400, generate_text(rng, 5000)),
        (401, " a" * 63),
        (402, " a" * 64),
        (403, " a" * 127),
        *EDGE_CASE_ROWS,
    ]
    pieces = packing.tokenize_and_split(
        make_documents_df(spark, rows), TOKENIZER_PATH, capacity=64
    )
    packed_df = packing.pack_pieces(
        pieces.withColumn("item", lit("extra")), capacity=64, group_size=128, fan_in=3
    )

    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = sorted({0, *range(len(token_ids) - 64, 0, -64)})
        for piece, (start, stop) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)])
        ):
            expected[doc_id, piece, start, tuple(token_ids[start:stop])] += 1

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    ]
    assert Counter(actual) == expected
    sizes = sorted(map(len, sequences.values()))
    assert sizes[1] > 32 and sizes[-1] == 64
    assert (
        sum(sizes) == sum(len(piece[-1]) for piece in actual) > 0.97 * 64 * len(sizes)
    )


@pytest.mark.parametrize("merges_across_words", [False, True])
def test_per_word_tokenization_matches_full_text_tokenization(
    spark, tmp_path, merges_across_words
):
    tokenizer_config = json.loads(Tokenizer.from_file(TOKENIZER_PATH).to_str())
    if merges_across_words:
        model = tokenizer_config["model"]
        model["vocab"]["sĠ"] = model["vocab"].pop("".join(model["merges"].pop()))
        model["merges"].insert(0, ["s", "Ġ"])
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))

    rng = random.Random(5)
    words = [
        " cats",
        "The",
        " voilà",
        " Straße",
        " слово",
        "×",
        "÷",
        "ɏ",
        "'",
        "ll",
        "s",
        "7",
        "語",
        "<|endoftext|>",
    ]
    parts = [*words, *"   \n\n\r\t\xa0\xad\0.,;:!?[`"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    pieces = sorted(
        packing.tokenize_and_split(
            make_documents_df(spark, list(enumerate(texts))), str(path)
        ).collect()
    )
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces] == [
        [*encoding.ids, 0] for encoding in expected
    ]


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def test_sample_document_packing_matches_reference_best_fit(spark, samples):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = []
    for doc in spark.read.parquet(f"{samples}/sf0.01/documents.parquet").collect():
        token_ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        starts = sorted({0, *range(len(token_ids) - 2048, 0, -2048)})
        for piece, (start, stop) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)])
        ):
            expected.append(
                (
                    doc.doc_id,
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(token_ids[start:stop]),
                )
            )
    packed_rows = packing.pack_documents(spark, f"{samples}/sf0.01").collect()
    sequence_lengths = Counter()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths.values()) == reference_best_fit(
        [row.length for row in packed_rows], 2048
    )


@pytest.mark.parametrize(
    "lengths", [[51] * 150 + [40] * 3, [34] * 150 + [30]], ids=["large", "paired"]
)
def test_packing_leaves_no_mergeable_sequences_when_many_are_underfilled(
    spark, lengths
):
    pieces = spark.createDataFrame(
        [(length,) for length in lengths], "length long"
    ).coalesce(1)
    packed_df = packing.pack_pieces(pieces, capacity=100, group_size=4, fan_in=4)
    sizes = sorted(
        row[1] for row in packed_df.groupBy("sequence_id").sum("length").collect()
    )
    assert sum(sizes) == sum(lengths) and sizes[-1] <= 100 < sizes[0] + sizes[1]


def test_invalid_utf8_byte_is_tokenized_as_replacement_character(spark):
    # Synthetic text with an intentionally invalid UTF-8 byte.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a \xff b").cast("string").alias("text")
    )
    (piece,) = packing.tokenize_and_split(docs).collect()
    expected = Tokenizer.from_file(TOKENIZER_PATH).encode("a \ufffd b").ids
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 0]


def test_pipeline_removes_only_low_quality_duplicate_and_contaminated_text(
    spark, tmp_path
):
    rng = random.Random(3)
    benchmark_text = generate_text(rng, 30)
    boilerplate = generate_text(rng, 20)
    clean = {
        doc_id: generate_text(rng, rng.randint(2, 300)) for doc_id in range(60)
    } | {60: generate_text(rng, 3000)}
    low_quality = {
        doc_id: generate_text(rng, rng.randint(2, 300)).upper().replace(" ", "!! ")
        + "!!"
        for doc_id in range(100, 130)
    }
    injected = {
        200: f"{generate_text(rng, 50)}\n{boilerplate}",
        201: f"{generate_text(rng, 50)}\n{boilerplate}",
        202: clean[60] + " more",
        203: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    rows = [*(clean | low_quality | injected).items(), *EDGE_CASE_ROWS]
    docs = make_documents_df(spark, rows).withColumn("lang", lit(None).cast("string"))
    docs = docs.withColumns(
        {"n_chars": F.length("text").cast("long"), "meta.source": lit("crawl")}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    quality = (col("doc_id") < 100).cast("int").alias("quality")
    labels = docs.filter(col("doc_id").between(0, 199)).select("doc_id", quality)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    make_documents_df(spark, [(1, benchmark_text)], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    pieces = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()
    tables = [
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == docs.dtypes for table in tables)
    rows_by_stage = [table.collect() for table in tables]
    ids_by_stage = [
        {row.doc_id for row in stage_rows} & {*clean, *low_quality, *injected}
        for stage_rows in rows_by_stage
    ]
    assert ids_by_stage == [
        {*clean, *injected},
        {*clean, *injected},
        {*clean, 200, 201, 203},
        {*clean, 200, 201},
    ]

    final_docs = {row.doc_id: row for row in rows_by_stage[-1]}
    assert all(
        final_docs[doc_id].text == text
        for doc_id, text in [*clean.items(), (200, injected[200])]
    )
    assert (final_docs[201].text, final_docs[201].n_chars) == (
        injected[201].split("\n")[0],
        injected[201].index("\n"),
    )
    assert sum(row.doc_id == 906 for row in rows_by_stage[-1]) == 1
    assert {piece.doc_id for piece in pieces} == set(final_docs)
    expected_token_ids = np.array(
        [*Tokenizer.from_file(TOKENIZER_PATH).encode(final_docs[201].text).ids, 0],
        "<u4",
    )
    assert [piece.ids_crc32 for piece in pieces if piece.doc_id == 201] == [
        zlib.crc32(expected_token_ids)
    ]


def test_all_stages_handle_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_documents_df(spark, []).withColumn("quality", lit(1)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_documents_df(spark, [(1, "an item")], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


def test_cli_writes_job_output(spark, tmp_path):
    make_documents_df(spark, [(1, " a" * 2000), (2, " a" * 40)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "training-sequences",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/sequences",
        ]
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert (sequence.length, sequence.doc_ids, sequence.offsets) == (
        2042,
        [1, 2],
        [0, 2001],
    )
