"""Small synthetic corpora with edge-case rows that every job must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the jobs also use internally.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "doc",
    "score",
    "count",
    "length",
    "words",
    "spans",
    "result",
    "statistics",
    "offset",
]

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n "),
    (904, "One"),
    (905, "ÉCOLE école 😀 Straße x\x0bTAB\x0cend\r\n"),
    (906, "a row that comes twice"),
    (906, "a row that comes twice"),
    (907, "one id"),
    (907, "with two texts"),
    (None, "a row without an id"),
    (None, None),
    (-5, "a negative id"),
]


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a space-separated string of random synthetic words."""
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(
        str(word_id).translate(str.maketrans("0123456789", "aeioulmnrs"))
        for word_id in word_ids
    )


def make_documents_df(
    spark: SparkSession,
    rows: list[tuple[int | None, str | None]],
    id_col: str = "doc_id",
) -> DataFrame:
    """Build a DataFrame of (id, text) rows in up to three partitions, with extra columns to test name collisions."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    table = pa.table({id_col: ids, "text": texts})
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )
