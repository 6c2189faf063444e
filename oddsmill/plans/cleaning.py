"""Build the two cleaned trade tables, their sorted copies, and previews of the latest rows.

``quant`` is for price research and ``users`` for wallet research. Both normalize prices to the YES side.
Directions and token amounts still refer to the token actually traded; see ``wallet_positions`` for
side-aware exposure.
"""

import logging
import time
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    count,
    count_if,
    desc,
    inline,
    isnan,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    spark_partition_id,
    stack,
    struct,
    try_divide,
    when,
)

from oddsmill.functions.columns import BIGINT_PATTERN, fast_round
from oddsmill.operators.skew import lookup_join, materialize_lookup
from oddsmill.schemas import (
    CHAIN_ORDER,
    CHAIN_TABLES,
    FILL_KEY,
    QUANT,
    TRADE_ORDER,
    TRADE_TABLES,
    TRADES,
    USERS,
)
from oddsmill.settings import Exchange
from oddsmill.sources.files import (
    FileEntry,
    list_data_files,
    compute_write_digests,
    literal_path,
    decode_uri_path,
)
from oddsmill.sources.snapshots import get_table_paths
from oddsmill.sources.staging import StagedRun, scratch_folder

log = logging.getLogger(__name__)

PREVIEW_ROWS = 1000
# Small row groups let queries filtering on one wallet or market skip most of a sorted table.
SORTED_ROW_GROUP_ROWS = 100_000

# Use RFC 4180 quoting and disable trimming to preserve commas, quotes, line breaks and spaces.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def quant_view(trades: DataFrame) -> DataFrame:
    """Normalize prices to the YES side, dropping unpriced trades and summary fills (which double-count volume)."""
    price = F.col("price")
    yes_price = when(
        F.col("nonusdc_side") == "token2", fast_round(1 - price, 6)
    ).otherwise(price)
    valid_trades = trades.filter(
        price.isNotNull() & ~isnan(price) & ~Exchange.of(trades.sparkSession).is_taker()
    )
    return valid_trades.withColumns({"price": yes_price, "nonusdc_side": lit("token1")})


def users_view(trades: DataFrame) -> DataFrame:
    """Unpivot each quant row into a maker row and a taker row, negating the token amount for sells."""
    parties = stack(
        lit(2),
        lit("maker"),
        "maker",
        "maker_direction",
        lit("taker"),
        "taker",
        "taker_direction",
    )
    tokens = F.col("token_amount")
    return (
        quant_view(trades)
        .select("*", parties.alias("role", "wallet", "direction"))
        .withColumn(
            "token_amount",
            when(F.col("direction") == "SELL", -tokens).otherwise(tokens),
        )
        .select(*USERS.names)
    )


def sort_for_storage(rows: DataFrame, table: str) -> DataFrame:
    """Sort ``users`` by wallet (nulls last) and time, or ``quant`` by event, market and time.

    IDs are compared numerically, with non-numeric IDs treated as 0.
    """
    if table == "users":
        order = [asc_nulls_last("wallet"), *TRADE_ORDER, "role"]
    else:
        ids = [F.col("event_id"), F.col("market_id")]
        order = [
            when(col.rlike(BIGINT_PATTERN), col).otherwise("0").cast("bigint")
            for col in ids
        ] + TRADE_ORDER
    # Break ties by input partition ID so that heavily duplicated rows are spread across tasks, avoiding skew.
    return (
        rows.withColumn("tie", spark_partition_id()).orderBy(*order, "tie").drop("tie")
    )


def clean_quant(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trial_rows: int | None = None,
) -> DataFrame:
    """Overwrite the quant table with trades priced from the YES side, excluding summary fills.

    A trial run uses only the first ``trial_rows`` trades in block order and writes ``quant_trial`` instead.
    """
    run = StagedRun(spark, data_dir, out_dir)
    trades = spark.read.schema(TRADES).parquet(*run.paths("trades"))
    table = "quant"
    if trial_rows is not None:
        trades = trades.orderBy(*CHAIN_ORDER).limit(trial_rows)
        table = "quant_trial"

    read_metrics = Observation()
    write_metrics = Observation()
    n_rows = count("*").alias("rows")
    quant = quant_view(trades.observe(read_metrics, n_rows)).observe(
        write_metrics, n_rows
    )
    quant.write.parquet(f"{run.replacements}/{table}.parquet")
    run.commit()

    n_read = read_metrics.get["rows"]
    n_written = write_metrics.get["rows"]
    log.info(
        "%s: read %d trades, wrote %d rows, ratio %.4f",
        table,
        n_read,
        n_written,
        n_written / max(n_read, 1),
    )
    return spark.read.schema(QUANT).parquet(*run.paths(table))


def clean_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trial_rows: int | None = None,
) -> DataFrame:
    """Overwrite the users table with signed maker and taker rows for each trade, sorted by wallet and time.

    A trial run uses only the first ``trial_rows`` trades in block order and writes ``users_trial`` instead.
    """
    run = StagedRun(spark, data_dir, out_dir)
    trades = spark.read.schema(TRADES).parquet(*run.paths("trades"))
    table = "users"
    if trial_rows is not None:
        trades = trades.orderBy(*CHAIN_ORDER).limit(trial_rows)
        table = "users_trial"

    write_metrics = Observation()
    users = sort_for_storage(users_view(trades), "users").observe(
        write_metrics, count("*").alias("rows")
    )
    users.write.parquet(f"{run.replacements}/{table}.parquet")
    run.commit()

    n_read = trades.count()
    n_written = write_metrics.get["rows"]
    log.info(
        "%s: read %d trades, wrote %d rows, ratio %.4f",
        table,
        n_read,
        n_written,
        n_written / max(n_read, 1),
    )
    return spark.read.schema(USERS).parquet(*run.paths(table))


def clean_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trial_rows: int | None = None,
) -> DataFrame:
    """Rebuild users and quant, and return the input, dropped and output row counts for each."""
    run = StagedRun(spark, data_dir, out_dir)
    trades = spark.read.schema(TRADES).parquet(*run.paths("trades"))
    if trial_rows is not None:
        trades = trades.orderBy(*CHAIN_ORDER).limit(trial_rows)

    output_stats = []
    for table, job in (("users", clean_users), ("quant", clean_quant)):
        start_time = time.monotonic()
        n_rows = job(spark, data_dir, run.out_dir, trial_rows).count()
        output_stats.append(
            struct(
                lit(table).alias("table_name"),
                lit(n_rows).cast("bigint").alias("output_rows"),
                lit(time.monotonic() - start_time).alias("elapsed_seconds"),
            )
        )

    has_price = F.col("price").isNotNull() & ~isnan("price")
    input_stats = trades.agg(
        count("*").alias("input_rows"),
        count_if(~has_price).alias("no_price_rows"),
        count_if(has_price & Exchange.of(spark).is_taker()).alias("exchange_rows"),
    )
    return input_stats.select("*", inline(array(*output_stats))).select(
        "table_name",
        "input_rows",
        "output_rows",
        coalesce(try_divide("output_rows", "input_rows"), lit(0.0)).alias("ratio"),
        "no_price_rows",
        "exchange_rows",
        "elapsed_seconds",
    )


def published_quant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published projection of quant: IDs and numeric columns, without descriptive text or directions."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    return quant_view(trades).select(
        "ts",
        "block_number",
        *FILL_KEY,
        "market_id",
        "condition_id",
        "event_id",
        "price",
        "usd_amount",
        "token_amount",
        F.col("nonusdc_side").alias("side"),
        "maker",
        "taker",
    )


def write_sorted(rows: DataFrame, table: str, output_path: str) -> DataFrame:
    """Write users or quant rows in global sort order and validate the output row count.

    Returns the stored rows with a 1-based ``row_no``. It is computed from the row count of all preceding files
    and the row's index within its file, which avoids a second sort.
    """
    writer = sort_for_storage(rows, table).write.option(
        "parquet.block.row.count.limit", SORTED_ROW_GROUP_ROWS
    )
    writer.parquet(output_path, compression="zstd")
    stored = rows.sparkSession.read.schema(TRADE_TABLES[table]).parquet(output_path)

    # Spark's task and file counters can exceed their zero-padded width, so compare them numerically.
    counters = [
        regexp_extract("file_name", r"^part-(\d+)-.*[-.]c(\d+)\.", group).cast("int")
        for group in (1, 2)
    ]
    preceding_files = Window.orderBy(*counters).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_metadata = stored.select("*", "_metadata.file_name", "_metadata.row_index")
    output_metrics = Observation()
    file_offsets = materialize_lookup(
        with_metadata.groupBy("file_name")
        .count()
        .withColumn(
            "rows_before", coalesce(F.sum("count").over(preceding_files), lit(0))
        )
        .observe(output_metrics, F.sum("count").alias("rows"))
    )
    n_read = rows.count()
    n_stored = output_metrics.get["rows"] or 0
    if n_stored != n_read:
        raise RuntimeError(
            f"{output_path} has {n_stored} rows, but {n_read} were sorted"
        )
    log.info("sorted %d rows of %s into %s", n_stored, table, output_path)

    with_offsets = lookup_join(with_metadata, file_offsets, ["file_name"], "inner")
    return with_offsets.select(
        (F.col("rows_before") + F.col("row_index") + 1).alias("row_no"), *stored.columns
    )


def sort_users(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the users view sorted by wallet and time, so that each wallet's history is contiguous."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    return write_sorted(
        users_view(trades), "users", output_path or scratch_folder(spark)
    )


def sort_quant(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the quant view sorted by event, market and time, so that each market's history is contiguous."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    return write_sorted(
        quant_view(trades), "quant", output_path or scratch_folder(spark)
    )


def sort_file(
    spark: SparkSession,
    table: str,
    input_path: str,
    output_path: str,
    trial_rows: int | None = None,
) -> DataFrame:
    """Write a sorted copy of a users or quant table; a trial run uses only the first ``trial_rows`` in block order."""
    rows = spark.read.schema(TRADE_TABLES[table]).parquet(input_path)
    if trial_rows is not None:
        rows = rows.orderBy(*CHAIN_ORDER, *rows.columns).limit(trial_rows)
    return write_sorted(rows, table, output_path)


def newest_rows(
    rows: DataFrame,
    order: Sequence[str] = (),
    n_rows: int = PREVIEW_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Return the last ``n_rows`` by ``order`` (chain order by default), sorted ascending in a single partition.

    A scan of the leading sort column finds a lower bound, which lets Parquet predicate pushdown skip most of a
    large table. Passing ``bound`` avoids that scan and excludes the rows below it.
    """
    order = order or [name for name in (*CHAIN_ORDER, "role") if name in rows.columns]
    leading_col = F.col(order[0])
    if bound is None:
        latest_values = (
            rows.select(leading_col)
            .dropna()
            .distinct()
            .orderBy(leading_col.desc())
            .take(n_rows)
        )
        bound = latest_values[-1][0] if latest_values else None
    return (
        rows.filter((leading_col >= bound) | leading_col.isNull())
        .orderBy(*(desc(name) for name in order))
        .limit(n_rows)
        .coalesce(1)
        .sortWithinPartitions(*order)
    )


def export_previews(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Export the latest 1000 rows of each table to a single CSV file and return them with their lineage truncated.

    Each preview runs a series of small jobs that underutilize the cluster, so tables are exported concurrently.
    """

    def export_preview(table: str) -> DataFrame:
        preview = spark.createDataFrame(newest_rows(tables[table]).toArrow()).coalesce(
            1
        )
        preview.write.csv(f"{folder}/{table}", **CSV_OPTIONS)
        return preview

    with ThreadPoolExecutor() as pool:
        futures = {
            table: pool.submit(inheritable_thread_target(spark)(export_preview), table)
            for table in tables
        }
        return {table: future.result() for table, future in futures.items()}


def stage_preview_updates(run: StagedRun) -> None:
    """Stage incremental updates to the fills, trades, quant and users previews, including the run's pending appends.

    Each preview's state records its first block and the files already processed. As long as those files all still
    exist, only the ones that contributed preview rows are read again. Each quant row has a fill, a trade and two
    users rows in its block, so one scan of the new quant blocks gives a lower bound for all four previews. A table
    is scanned for its own bound only if it has too few rows within the shared one.
    """

    def read_files(table: str, files: list[FileEntry]) -> DataFrame:
        return run.spark.read.schema(CHAIN_TABLES[table]).parquet(
            *(file.literal_path for file in files)
        )

    candidates = {}
    digests = {}
    prev_state = {}
    empty_state = {"writes": {}, "shown": []}
    for table in CHAIN_TABLES:
        files = run.files(table) + list_data_files(
            run.spark, [literal_path(f"{run.additions}/{table}.parquet")]
        )
        digests[table] = compute_write_digests(files)
        saved_state = run.saved(f"previewed_{table}", empty_state)
        prev_state[table] = (
            saved_state
            if saved_state["writes"].items() <= digests[table].items()
            else empty_state
        )
        skipped_writes = set(prev_state[table]["writes"]) - set(
            prev_state[table]["shown"]
        )
        candidates[table] = [
            file for file in files if file.write_id not in skipped_writes
        ]

    new_quant = read_files(
        "quant",
        [
            f
            for f in candidates["quant"]
            if f.write_id not in prev_state["quant"]["writes"]
        ],
    )
    new_blocks = (
        new_quant.select("block_number")
        .orderBy(desc("block_number"))
        .limit(PREVIEW_ROWS)
    )
    shared_bound = _get_preview_start_block(new_blocks.toArrow())

    def export(table: str) -> dict:
        files = candidates[table]
        rows = read_files(table, files).withColumn(
            "_file_name", decode_uri_path("_metadata.file_name")
        )
        bound = max(
            {shared_bound, prev_state[table].get("first_block")} - {None}, default=None
        )
        latest_rows = newest_rows(rows, bound=bound).toArrow()
        if bound is not None and _get_preview_start_block(latest_rows) is None:
            latest_rows = newest_rows(rows).toArrow()
        preview = run.spark.createDataFrame(
            latest_rows.drop_columns("_file_name")
        ).coalesce(1)
        preview.write.csv(f"{run.previews}/{table}", **CSV_OPTIONS)
        file_names = set(latest_rows["_file_name"].to_pylist())
        preview_writes = sorted(
            {file.write_id for file in files if file.name in file_names}
        )
        return {
            "writes": digests[table],
            "shown": preview_writes,
            "first_block": _get_preview_start_block(latest_rows),
        }

    with ThreadPoolExecutor() as pool:
        futures = {
            table: pool.submit(inheritable_thread_target(run.spark)(export), table)
            for table in CHAIN_TABLES
        }
    for table, future in futures.items():
        run.save(f"previewed_{table}", future.result())


def _get_preview_start_block(latest_rows: pa.Table) -> int | None:
    """Return the minimum block number, or None unless exactly ``PREVIEW_ROWS`` rows have a non-null block."""
    blocks = latest_rows["block_number"].drop_null().to_pylist()
    return min(blocks) if len(blocks) == PREVIEW_ROWS else None


def read_preview(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table's exported preview, adding each row's 1-based position in the file as ``row_no``."""
    # Only unquoted empty fields are read as null.
    reader = spark.read.schema(CHAIN_TABLES[table]).options(
        **CSV_OPTIONS, multiLine=True, nullValue="\0", lineSep="\n"
    )
    rows = reader.csv(literal_path(f"{folder}/previews/{table}.csv"), mode="FAILFAST")
    return rows.withColumn("row_no", monotonically_increasing_id() + 1)


def latest_trades_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the latest 1000 trades to ``previews/trades.csv`` and return them numbered in file order."""
    run = StagedRun(spark, data_dir, out_dir)
    trades = spark.read.schema(TRADES).parquet(*run.paths("trades"))
    preview = export_previews(spark, {"trades": trades}, run.previews)["trades"]
    run.commit()
    return preview.select(
        row_number().over(Window.orderBy(*CHAIN_ORDER)).cast("bigint").alias("row_no"),
        "*",
    )


def keyword_spot_check(
    spark: SparkSession, data_dir: str, keyword: str = "BTC", n_rows: int = 10
) -> DataFrame:
    """Return the latest ``n_rows`` trades whose question contains ``keyword``, to spot-check a known market."""
    trades = spark.read.schema(TRADES).parquet(
        *get_table_paths(spark, data_dir, "trades")
    )
    return (
        trades.filter(F.col("question").contains(keyword))
        .orderBy(*(desc(name) for name in CHAIN_ORDER))
        .limit(n_rows)
        .withColumn(
            "row_no", row_number().over(Window.orderBy(*CHAIN_ORDER)).cast("bigint")
        )
        .select("row_no", *FILL_KEY, "datetime", "price", "usd_amount", "question")
    )
