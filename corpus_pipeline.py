"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Stage outputs are written to Parquet and read back, so losing an
executor recomputes at most part of one stage. No stage shuffles the document text.

Every stage accepts full texts of any length and returns an empty result for empty input. All stages except the last
pass additional columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from oddsmill.llm.decontamination import drop_contaminated
from oddsmill.llm.near_duplicates import drop_near_duplicates
from oddsmill.llm.packing import plan_sequences
from oddsmill.llm.repeats import remove_repeated_runs
from oddsmill.llm.screening import fit_quality_rules, score_quality
from oddsmill.sources.staging import scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules. Null text is treated as empty.

    The rules are fitted on the labelled documents in ``sf_dir``, excluding a 20% holdout. If there are no labels, all
    documents are kept. Rows are scored independently, so duplicate rows are either all kept or all dropped.
    """
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        crc32(col("doc_id").cast("string")) % 5 != 0
    )
    scored = score_quality(
        docs.select("text", struct("*").alias("document")),
        fit_quality_rules(labelled, labels),
    )
    return scored.filter(col("predicted") == 1).select("document.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    No rows are dropped, null text is left unchanged, and duplicate rows get the same edits. Documents that lose all
    their lines form a single duplicate group in the next stage.
    """
    nested_docs = docs.select("doc_id", "text", struct("*").alias("document"))
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length("text").cast("bigint"))
    return (
        remove_repeated_runs(nested_docs)
        .select(document.alias("document"))
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates. Repeated rows are a group, as are all blank texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Rows with null text are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicate rows, into 2048-token sequences.

    Null text yields one chunk containing only the end token, and long text is split into multiple chunks. Additional
    columns are ignored.
    """
    return plan_sequences(docs, capacity=2048)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing to ``out_dir`` or a new shared scratch directory."""
    out_dir = out_dir or scratch_folder(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}.parquet")
        docs = spark.read.parquet(f"{out_dir}/{name}.parquet")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "-o", "--output", required=True, help="a new folder for the table of each stage"
    )
    options = parser.parse_args()
    session = (
        SparkSession.builder.appName("oddsmill corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run_pipeline(session, options.data, options.output)
