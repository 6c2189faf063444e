"""Jobs that ingest external data: published Parquet files, JSON logs from a node and JSON market API responses."""

import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    nullif,
    posexplode_outer,
    raise_error,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    rpad,
    substr,
    timestamp_add,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StringType

from oddsmill.functions.columns import (
    parse_json_strict,
    little_endian_to_decimal,
    node_number,
    utc_text,
)
from oddsmill.operators.skew import Running, with_running_aggregates
from oddsmill.plans.merging import align_columns
from oddsmill.schemas import (
    AMOUNT_COLUMNS,
    CHAIN_TABLES,
    FILL_KEY,
    MARKET_FEED,
    MARKETS,
    STORED_MARKETS,
)
from oddsmill.settings import FILL_EVENT
from oddsmill.sources.staging import StagedRun

log = logging.getLogger(__name__)

PUBLISHED_TABLES = {
    **CHAIN_TABLES,
    "markets": STORED_MARKETS,
    "missing_markets": MARKETS,
}

# Maps each part of the published dataset (``download_NAME.parquet``) to its target table.
DOWNLOAD_TABLES = {
    "fills": "order_fills",
    "trades": "trades",
    "quant": "quant",
    "markets": "markets",
}

# The markets table stores ``created_at`` with millisecond precision and ``end_date`` with second precision.
TIMESTAMP_STRING_LENGTHS = {
    "created_at": len("2025-06-02T00:19:23.388"),
    "end_date": len("2025-06-02T19:00:00"),
}

# Maps column names in the published files to their internal names.
PUBLISHED_COLUMN_RENAMES = {
    "timestamp": "ts",
    "user": "wallet",
    "side": "nonusdc_side",
    "resolved": "closed",
}

# Schema of a log in a node's eth_getLogs response.
NODE_LOG_SCHEMA = """address string, topics array<string>, data string, blockNumber string, blockTimestamp string,
    transactionHash string, logIndex string"""


def stage_import(run: StagedRun, source_df: DataFrame, table: str) -> None:
    """Conform published data to a table's schema and stage it to overwrite the table on commit.

    Renames columns, decodes binary amounts, formats timestamps as ISO strings, and casts unsigned integers and 0/1
    flags. Derives ``datetime`` and ``event_name`` if absent, and preserves nulls. Drops rows with an integer that
    overflows bigint. Raises ``ValueError`` if a key column is missing, since rows could not be uniquely identified.
    """
    schema = PUBLISHED_TABLES[table]
    renames = {
        old: new
        for old, new in PUBLISHED_COLUMN_RENAMES.items()
        if new in schema.names and new not in source_df.columns
    }
    df = source_df.withColumnsRenamed(renames)
    dtypes = dict(df.dtypes)
    missing_keys = [
        name
        for name in (*FILL_KEY, "id")
        if name in schema.names and name not in dtypes
    ]
    if missing_keys:
        raise ValueError(
            f"the files have no {' or '.join(missing_keys)}, which '{table}' needs"
        )

    for name in (field.name for field in schema if field.dataType == LongType()):
        if dtypes.get(name, "string") != "string":
            bigint_col = col(name).try_cast("bigint")
            df = df.filter(col(name).isNull() | bigint_col.isNotNull()).withColumn(
                name, bigint_col
            )

    derived = {
        name: little_endian_to_decimal(col(name))
        for name in AMOUNT_COLUMNS
        if dtypes.get(name) == "binary"
    }
    for name, n_chars in TIMESTAMP_STRING_LENGTHS.items():
        ts_col = col(name)
        if dtypes.get(name) == "timestamp":
            ts_col = timestamp_add(
                "MICROSECOND",
                unix_micros(name),
                lit("1970-01-01").cast("timestamp_ntz"),
            )
        if dtypes.get(name) in ("timestamp", "timestamp_ntz"):
            # Only a cast formats independently of the session time zone. It drops trailing zeros, so pad them back.
            ts_string = rpad(
                regexp_replace(ts_col.cast("string"), r"(:\d\d)$", "$1."), n_chars, "0"
            )
            derived[name] = concat(translate(ts_string, " ", "T"), lit("Z"))
    if dtypes.get("volume") in ("double", "float"):
        derived["volume"] = _to_decimal_string(col("volume").cast("double"))
    if "ts" in dtypes and dtypes.get("datetime") != "string":
        derived["datetime"] = utc_text(col("ts").try_cast("bigint"))
    if "event_name" not in dtypes:
        derived["event_name"] = lit(FILL_EVENT)
    df = df.withColumns(derived)

    observation = Observation()
    conformed_df = df.select(*align_columns(df.schema, schema))
    conformed_df.observe(observation, count("*").alias("rows")).write.parquet(
        f"{run.replacements}/{table}.parquet"
    )
    # Reset the checkpoint, which only applies to the table being replaced.
    checkpoint_keys = {
        "order_fills": "last_block",
        "trades": "processed",
        "markets": "last_feed_id",
    }
    if table in checkpoint_keys:
        run.save(checkpoint_keys[table], None)
    n_read = source_df.count()
    n_written = observation.get["rows"]
    log.info(
        "%s: read %d rows, wrote %d and left out %d",
        table,
        n_read,
        n_written,
        n_read - n_written,
    )


def _to_decimal_string(number: Column) -> Column:
    """Format a double as a round-trippable decimal string without an exponent. Non-finite values become null."""
    pattern = r"^(-?)(\d)\.(\d*?)0*E(-?\d+)$"
    text = when(F.abs(number) < math.inf, number).cast("string")
    sign, first_digit, rest, exponent = (
        regexp_extract(text, pattern, group) for group in (1, 2, 3, 4)
    )
    shift = exponent.try_cast("int")
    fraction = nullif(substr(rest, shift + 1), lit(""))
    return (
        when(
            shift < 0,
            concat(sign, lit("0."), repeat(lit("0"), -shift - 1), first_digit, rest),
        )
        .when(
            shift > 0,
            concat_ws(".", concat(sign, first_digit, rpad(rest, shift, "0")), fraction),
        )
        .otherwise(text)
    )


def import_table(
    spark: SparkSession, data_dir: str, out_dir: str, table: str, paths: Sequence[str]
) -> None:
    """Overwrite a table with published Parquet files, conforming their column names and types to its schema."""
    run = StagedRun(spark, data_dir, out_dir)
    stage_import(run, spark.read.parquet(*paths), table)
    run.commit()


def import_published_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parts: Sequence[str] = tuple(DOWNLOAD_TABLES),
) -> DataFrame:
    """Overwrite fills, trades, quant and markets, or a subset, with the downloaded dataset in a single commit.

    Returns the union of the imported tables as stored, projected to the columns that an import converts.
    """
    run = StagedRun(spark, data_dir, out_dir)
    for part in parts:
        stage_import(
            run,
            spark.read.parquet(*run.paths(f"download_{part}")),
            DOWNLOAD_TABLES[part],
        )
    run.commit()

    table_dfs = [
        spark.read.schema(PUBLISHED_TABLES[table])
        .parquet(*(run.paths(table) if part in parts else []))
        .withColumn("table_name", lit(part))
        for part, table in DOWNLOAD_TABLES.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
    ).select(
        "table_name",
        *FILL_KEY,
        *(
            "block_number",
            "ts",
            "datetime",
            "contract",
            "event_name",
            "maker",
            "taker",
            *AMOUNT_COLUMNS,
        ),
        *(
            "market_id",
            "question",
            "nonusdc_side",
            "price",
            "usd_amount",
            "token_amount",
        ),
        *("id", "neg_risk", "closed", "active", "archived"),
        col("volume").try_cast("double").alias("volume"),
        *("created_at", "end_date", "updated_at"),
    )


def import_logs(
    spark: SparkSession, data_dir: str, out_dir: str, paths: Sequence[str]
) -> None:
    """Append to ``raw_logs`` from JSON files that each hold one response, with a log or an array of logs per line.

    The request's block range is parsed from 'first-last' in the file name, falling back to the full name. A line
    that is not a valid log fails the job, since skipping it would leave an untracked gap in the data.
    """
    run = StagedRun(spark, data_dir, out_dir)
    responses_df = spark.read.schema(NODE_LOG_SCHEMA).json(list(paths), mode="FAILFAST")

    file_name = col("_metadata.file_name")
    invalid_log_error = raise_error(
        concat(lit("not a log in "), col("_metadata.file_path"))
    )
    logs_df = responses_df.select(
        coalesce("transactionHash", invalid_log_error).alias("transaction_hash"),
        node_number(col("logIndex")).alias("log_index"),
        col("blockNumber").alias("block_number"),
        col("blockTimestamp").alias("block_timestamp"),
        coalesce(regexp_substr(file_name, lit("[0-9]+-[0-9]+")), file_name).alias(
            "block_range"
        ),
        "address",
        "topics",
        col("data").alias("data_hex"),
    )
    observation = Observation()
    logs_df.observe(observation, count("*").alias("rows")).write.parquet(
        f"{run.additions}/raw_logs.parquet"
    )
    run.commit()
    log.info("imported %d logs", observation.get["rows"])


def import_responses(
    spark: SparkSession, data_dir: str, out_dir: str, paths: Sequence[str]
) -> None:
    """Append to ``market_feed`` from JSON files that each hold one response: a single market or a page of markets.

    A file named ``token_<id>...`` is the response to a lookup of that token. A file's modification time is used as
    its fetch time, and ``feed_id`` values are assigned in that order, continuing from the current maximum.
    """
    run = StagedRun(spark, data_dir, out_dir)
    feed_df = spark.read.schema(MARKET_FEED).parquet(
        *run.paths("market_feed", required=False)
    )
    last_feed_id = feed_df.agg(F.max("feed_id")).first()[0] or 0

    parsed_markets = get(parse_json_strict(col("value"), ArrayType(StringType())), 0)
    pages_df = spark.read.text(list(paths), wholetext=True).select(
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("_metadata.file_path").alias("path"),
        nullif(
            regexp_extract("_metadata.file_name", "^token_([0-9]+)", 1), lit("")
        ).alias("asked_token"),
        coalesce(parsed_markets, array("value")).alias("markets"),
    )
    payloads_df = pages_df.select(
        "fetched_at",
        "path",
        "asked_token",
        posexplode_outer("markets").alias("pos", "payload"),
    )
    numbered_df = (
        with_running_aggregates(
            payloads_df,
            [],
            ["fetched_at", "path", "pos"],
            number=Running(F.sum, lit(1)),
        )
        .withColumn("feed_id", col("number") + last_feed_id)
        .select(*MARKET_FEED.names)
    )
    observation = Observation()
    numbered_df.observe(observation, count("*").alias("rows")).write.parquet(
        f"{run.additions}/market_feed.parquet"
    )
    run.commit()
    log.info("imported %d responses", observation.get["rows"])
