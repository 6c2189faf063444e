"""Run a training-data job on the tables in a directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from oddsmill.llm import (
    collocations,
    decontamination,
    exact_copies,
    hard_negatives,
    language_model,
    near_duplicates,
    packing,
    repeats,
    screening,
    search,
    web_pages,
)

JOBS = [
    web_pages.extract_pages,
    screening.classify_quality,
    screening.redact_documents,
    screening.report_personal_data,
    language_model.score_documents,
    collocations.top_collocations,
    exact_copies.dedup_exactly,
    repeats.dedup_substrings,
    repeats.dedup_lines,
    near_duplicates.group_near_duplicates,
    decontamination.report_contamination,
    search.nearest_neighbours,
    hard_negatives.hard_negative_triples,
    packing.pack_documents,
    packing.training_sequences,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m oddsmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--data", required=True, help="the folder of the tables")
        subparser.add_argument(
            "-o", "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"oddsmill {args.job.__name__}").config(
        "spark.ui.enabled", "false"
    )
    args.job(builder.getOrCreate(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
