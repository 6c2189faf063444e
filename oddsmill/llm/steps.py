"""Helpers for multi-step jobs that keep intermediate results on disk only while a later step needs them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from oddsmill.sources.files import Storage, literal_path
from oddsmill.sources.staging import scratch_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep row groups small: a row can be megabytes in size, and readers load a whole row group into memory.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

Materializer = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Truncate lineage by writing ``df`` to a new path (in the shared scratch folder by default) and reading it back."""
    path = path or scratch_folder(df.sparkSession)
    df.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a dedicated temporary folder, which is deleted on exit.

    Inside the block, Spark deletes shuffle files as each query finishes instead of waiting for garbage collection.
    Any result needed after the block must be written with ``materialize`` inside it.
    """
    temp_dir = scratch_folder(spark)
    step_counter = count()
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda df: materialize(df, f"{temp_dir}/step-{next(step_counter)}")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
        Storage(spark).remove_own(temp_dir, recursive=True)
