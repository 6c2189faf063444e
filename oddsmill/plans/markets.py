"""Market table jobs: ingestion and refresh from the market service feed, token lookups, and the up/down filter.

A market has two outcome tokens, ``token1`` for YES and ``token2`` for NO. ``markets`` is the service's listing,
and ``missing_markets`` holds the markets that were only found by looking up a traded token.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    max_by,
    min_by,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    split,
    stack,
    struct,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from oddsmill.functions.columns import iso_seconds, parse_json_strict
from oddsmill.operators.skew import (
    Frame,
    Lookup,
    Running,
    lookup_join,
    materialize_lookup,
    with_running_aggregates,
)
from oddsmill.plans.cleaning import CSV_OPTIONS, newest_rows
from oddsmill.schemas import FILLS, MARKET_FEED, MARKETS, STORED_MARKETS, UPDOWN_MARKETS
from oddsmill.settings import CASH_ASSET_ID, is_exchange_fill
from oddsmill.sources.files import compute_content_ids, list_data_files
from oddsmill.sources.snapshots import get_table_paths
from oddsmill.sources.staging import StagedRun, extract_file_tag

log = logging.getLogger(__name__)

# Sort key that orders responses from earliest to latest.
FEED_ORDER = ["fetched_at", "feed_id"]
# When several markets list a token, the one that ranks highest by these columns owns it.
TOKEN_PRIORITY_ORDER = ["is_recovered", "created_at", "market_id", "side"]

# All response fields are parsed as strings, so a type mismatch in one field can't corrupt the others, and
# an array parses the same whether it is a native JSON array or a JSON-encoded string.
TEXT_FIELDS = [
    "id",
    "question",
    "title",
    "conditionId",
    "slug",
    "volume",
    "createdAt",
    "endDate",
]
FLAG_FIELDS = ["closed", "active", "archived", "negRisk", "negRiskAugmented"]
LIST_FIELDS = ["outcomes", "outcomePrices", "clobTokenIds"]
RESPONSE_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in TEXT_FIELDS + FLAG_FIELDS + LIST_FIELDS + ["events"]
    ]
)

# Minimum final price of a closed market's winning token.
WINNING_PRICE_THRESHOLD = 0.99
QUOTED_NUMBER_PATTERN = r"""(?:'[0-9]+(?:\.[0-9]+)?'|"[0-9]+(?:\.[0-9]+)?")"""
PRICE_PAIR_PATTERN = (
    rf"^ *\[ *({QUOTED_NUMBER_PATTERN}) *, *({QUOTED_NUMBER_PATTERN}) *\] *\z"
)

# Maps each coin's label to a regex of its aliases. The first entry that matches a title determines the label.
COIN_PATTERNS = {
    "BTC": "bitcoin|btc",
    "ETH": "ethereum|eth",
    "SOL": "solana|sol",
    "XRP": "xrp|ripple",
    "BNB": "bnb",
    "DOGE": "doge|dogecoin",
}

# Period formats in titles: '3:15AM-3:30AM', '3AM ET' and 'on July 5'.
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
TIME_RANGE_PATTERN = r"(?i)(\d+):(\d+)[AP]M-(\d+):(\d+)[AP]M"
HOUR_PATTERN = r"(?i)\d+[AP]M ET"
DATE_PATTERN = rf"(?i)on {WORD_CHAR_PATTERN}+ \d+"
MINUTES_PER_HALF_DAY = 12 * 60


# Market service feed


def flatten_feed(feed: DataFrame) -> DataFrame:
    """Flatten the responses that are JSON objects into their feed columns followed by the market table columns.

    Missing fields default to '' or false, except ``active``, which defaults to true. Malformed arrays become empty.
    """
    responses = (
        feed.select(
            *FEED_ORDER,
            "asked_token",
            inline(parse_json_strict(col("payload"), RESPONSE_SCHEMA)),
        )
        .withColumns(
            {
                name: flatten(parse_json_strict(col(name), ArrayType(StringType())))
                for name in LIST_FIELDS
            }
        )
        .withColumn(
            "event",
            get(
                from_json(
                    "events", "array<struct<id string, slug string, title string>>"
                ),
                0,
            ),
        )
    )
    empty, quote = lit(""), lit("'")
    quoted_prices = transform(
        "outcomePrices", lambda price: concat(quote, price, quote)
    )
    return responses.select(
        *FEED_ORDER,
        "asked_token",
        coalesce("id", empty).alias("id"),
        coalesce(nullif("question", empty), "title", empty).alias("question"),
        coalesce(get("outcomes", 0), empty).alias("answer1"),
        coalesce(get("outcomes", 1), empty).alias("answer2"),
        coalesce(get("clobTokenIds", 0), empty).alias("token1"),
        coalesce(get("clobTokenIds", 1), empty).alias("token2"),
        coalesce("conditionId", empty).alias("condition_id"),
        (
            col("negRiskAugmented").eqNullSafe("true")
            | col("negRisk").eqNullSafe("true")
        ).alias("neg_risk"),
        coalesce("slug", empty).alias("slug"),
        coalesce("volume", empty).alias("volume"),
        coalesce("createdAt", empty).alias("created_at"),
        col("closed").eqNullSafe("true").alias("closed"),
        (~col("active").eqNullSafe("false")).alias("active"),
        col("archived").eqNullSafe("true").alias("archived"),
        coalesce("endDate", empty).alias("end_date"),
        concat(lit("["), concat_ws(", ", quoted_prices), lit("]")).alias(
            "outcome_prices"
        ),
        coalesce("event.id", empty).alias("event_id"),
        coalesce("event.slug", empty).alias("event_slug"),
        coalesce("event.title", empty).alias("event_title"),
    )


def flatten_market_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each valid response as a market row with its ``feed_id``, and log how many were skipped."""
    run = StagedRun(spark, data_dir, out_dir)
    feed = spark.read.schema(MARKET_FEED).parquet(*run.paths("market_feed"))

    write_metrics = Observation()
    flattened = flatten_feed(feed).select("feed_id", *MARKETS.names)
    flattened.observe(write_metrics, count("*").alias("rows")).write.parquet(
        f"{run.replacements}/flat_market_feed.parquet"
    )
    run.commit()

    log.info(
        "flattened %d responses and skipped %d",
        write_metrics.get["rows"],
        feed.count() - write_metrics.get["rows"],
    )
    return spark.read.schema(flattened.schema).parquet(*run.paths("flat_market_feed"))


def ingest_new_markets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_start: bool = False,
    preview: bool = True,
) -> DataFrame:
    """Append newly listed markets, using the earliest response for each.

    Reads the feed incrementally after the saved ``last_feed_id``. Returns the market table, with ``is_new``
    marking the appended rows.
    """
    run = StagedRun(spark, data_dir, out_dir)
    market_paths = run.paths("markets", required=False)
    markets = spark.read.schema(MARKETS).parquet(*market_paths)
    feed = spark.read.schema(MARKET_FEED).parquet(*run.paths("market_feed"))
    if not from_start and run.saved("last_feed_id") is not None:
        feed = feed.filter(col("feed_id") > run.saved("last_feed_id"))
    n_existing, n_new = markets.count(), 0

    (last_feed_id,) = feed.agg(F.max("feed_id")).first()
    if last_feed_id is not None:
        # Avoid an anti join: Catalyst would push it below the aggregation, sending all of a market's responses to one task.
        new_markets = (
            flatten_feed(feed.filter(col("asked_token").isNull()))
            .filter(col("id") != "")
            .groupBy("id")
            .agg(
                min_by(struct(*MARKETS.names), struct(*FEED_ORDER)).alias("first_seen")
            )
            .join(markets.select("id", lit(True).alias("is_known")), "id", "left")
            .filter(col("is_known").isNull())
            .select("first_seen.*")
        )
        if n_existing:
            # Align the new files with the existing table schema.
            new_markets = (
                spark.read.parquet(*market_paths)
                .limit(0)
                .unionByName(new_markets, allowMissingColumns=True)
            )
        write_metrics = Observation()
        new_markets.observe(write_metrics, count("*").alias("rows")).write.parquet(
            f"{run.additions}/markets.parquet"
        )
        n_new = write_metrics.get["rows"]
        market_paths.append(f"{run.additions}/markets.parquet")
        run.save("last_feed_id", last_feed_id)
    if preview:
        all_markets = spark.read.schema(MARKETS).parquet(*market_paths)
        newest_rows(all_markets, ["created_at", "id"]).write.csv(
            f"{run.previews}/markets", **CSV_OPTIONS
        )
    run.commit()

    log.info("%d markets in all, %d of them new", n_existing + n_new, n_new)
    stored = spark.read.schema(MARKETS).parquet(*run.paths("markets", required=False))
    return stored.withColumn("is_new", col("_metadata.file_name").startswith(run.stamp))


def refresh_open_markets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each open market from the latest lookup response for its token1, if the market id matches.

    Rows that a streaming job wrote from a newer response are left unchanged. Returns the market table with a
    ``status`` per row: 'kept', 'updated', or 'closed' if the update closed the market.
    """
    run = StagedRun(spark, data_dir, out_dir)
    market_paths = run.paths("markets")
    feed_paths = run.paths("market_feed")
    markets = spark.read.schema(STORED_MARKETS).parquet(*market_paths)
    feed = spark.read.schema(MARKET_FEED).parquet(*feed_paths)

    latest_responses = (
        flatten_feed(feed.filter(col("asked_token") != ""))
        .withColumn("updated_at", col("fetched_at"))
        .groupBy("asked_token")
        .agg(max_by(struct(*STORED_MARKETS.names), struct(*FEED_ORDER)).alias("fresh"))
        .select("fresh.id", col("asked_token").alias("token1"), "fresh")
    )
    is_stored_newer = struct(*FEED_ORDER) > struct(
        *(f"fresh.{name}" for name in FEED_ORDER)
    )
    skip_update = (
        col("closed").eqNullSafe(True) | col("fresh").isNull() | is_stored_newer
    )
    # Including the id makes the join key unique on both sides, even if many markets share a token.
    refreshed = (
        markets.join(latest_responses, ["id", "token1"], "left")
        .select(
            when(skip_update, struct(*STORED_MARKETS.names))
            .otherwise(col("fresh"))
            .alias("market"),
            when(skip_update, "kept")
            .when(col("fresh.closed"), "closed")
            .otherwise("updated")
            .alias("status"),
        )
        .select("market.*", "status")
        # The streaming job also treats a closed market with a null feed_id as final.
        .withColumn("feed_id", when(col("status") != "closed", col("feed_id")))
    )

    # A refresh can change a market's token, and therefore which lookups match. To keep reruns idempotent,
    # skip the refresh if neither the feed nor the markets have changed.
    feed_content_ids = set(
        compute_content_ids(spark, run.files("market_feed")).values()
    )
    if run.saved("last_refresh") == sorted(
        feed_content_ids | {file.write_id for file in run.files("markets")}
    ):
        log.info("the markets have already been refreshed from this feed")
        return (
            spark.read.schema(MARKETS)
            .parquet(*market_paths)
            .withColumn("status", extract_file_tag("status"))
        )

    refresh_metrics = Observation()
    status = col("status")
    staging_path = f"{run.replacements}/markets.parquet"
    refreshed.observe(
        refresh_metrics,
        count_if((status == "closed") | ~col("closed").eqNullSafe(True)).alias("open"),
        count_if(status != "kept").alias("updated"),
        count_if(status == "closed").alias("newly_closed"),
    ).write.parquet(staging_path, partitionBy="status")
    run.tag_files(staging_path)
    latest_markets = newest_rows(
        spark.read.schema(MARKETS).parquet(staging_path), ["created_at", "id"]
    )
    latest_markets.write.csv(f"{run.previews}/markets", **CSV_OPTIONS)
    run.save(
        "last_refresh",
        sorted(
            feed_content_ids
            | {file.write_id for file in list_data_files(spark, [staging_path])}
        ),
    )
    run.commit()

    log.info(
        "of %(open)d open markets, %(updated)d were updated and %(newly_closed)d have closed",
        refresh_metrics.get,
    )
    return (
        spark.read.schema(MARKETS)
        .parquet(*run.paths("markets"))
        .withColumn("status", extract_file_tag("status"))
    )


def market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from each market's responses, with ``valid_from`` and ``valid_to`` per version.

    A change of question, end date, closed flag or prices starts a new version.
    """
    feed = spark.read.schema(MARKET_FEED).parquet(
        *get_table_paths(spark, data_dir, "market_feed")
    )
    responses = (
        flatten_feed(feed)
        .filter(col("id") != "")
        .select(
            "id",
            *FEED_ORDER,
            struct("question", "end_date", "closed", "outcome_prices").alias("content"),
        )
    )
    numbered = with_running_aggregates(
        responses,
        ["id"],
        FEED_ORDER,
        previous=Running(F.max, struct(*FEED_ORDER, "content"), Frame.BEFORE),
        position=Running(F.sum, lit(1)),
        n_of_market=Running(F.sum, lit(1), Frame.WHOLE),
    )
    changes = numbered.filter(~col("content").eqNullSafe(col("previous.content"))).drop(
        "previous"
    )
    versions = with_running_aggregates(
        changes,
        ["id"],
        ["position"],
        version_no=Running(F.sum, lit(1)),
        successor=Running(F.min, struct("position", "fetched_at"), Frame.AFTER),
    )
    return versions.select(
        "id",
        col("version_no").cast("int"),
        "content.*",
        col("fetched_at").alias("valid_from"),
        col("successor.fetched_at").alias("valid_to"),
        (
            coalesce("successor.position", col("n_of_market") + 1) - col("position")
        ).alias("n_responses"),
    )


def overdue_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open markets that are past their end date as of the latest response, with their lookup counts.

    This is the backlog for the next refresh, which can't close a market that was never looked up.
    """
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )
    feed = spark.read.schema(MARKET_FEED).parquet(
        *get_table_paths(spark, data_dir, "market_feed")
    )

    as_of_ts = feed.agg(unix_seconds(F.max("fetched_at"))).scalar()
    overdue = (
        markets.filter(~col("closed").eqNullSafe(True))
        .select(
            "id",
            "token1",
            "end_date",
            (as_of_ts - iso_seconds(col("end_date"))).alias("overdue_seconds"),
        )
        .filter(col("overdue_seconds") > 0)
    )
    lookup_stats = (
        feed.filter(col("asked_token") != "")
        .groupBy(col("asked_token").alias("token1"))
        .agg(count("*").alias("n_lookups"), F.max("fetched_at").alias("last_lookup"))
    )
    return (
        lookup_join(overdue, materialize_lookup(lookup_stats), ["token1"], "left")
        .fillna(0, ["n_lookups"])
        .select(
            "id", "token1", "end_date", "overdue_seconds", "n_lookups", "last_lookup"
        )
    )


# Outcomes


def with_settlement(markets: DataFrame) -> DataFrame:
    """Add the final ``price1`` and ``price2``, and the ``winner`` of closed markets with exactly one price near 1."""
    price1, price2 = (
        btrim(
            regexp_extract("outcome_prices", PRICE_PAIR_PATTERN, side), lit("'\"")
        ).try_cast("double")
        for side in (1, 2)
    )
    token1_won = col("price1") >= WINNING_PRICE_THRESHOLD
    token2_won = col("price2") >= WINNING_PRICE_THRESHOLD
    winner = when(token1_won & ~token2_won, "token1").when(
        token2_won & ~token1_won, "token2"
    )
    with_prices = markets.withColumns({"price1": price1, "price2": price2})
    return with_prices.withColumn("winner", when(col("closed"), winner))


def market_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each market as 'open', 'settled' (has a winner), or 'unclear' (a draw or unparseable prices)."""
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )
    winner = col("winner")
    return with_settlement(markets).select(
        "id",
        when(winner.isNotNull(), "settled")
        .when(col("closed"), "unclear")
        .otherwise("open")
        .alias("status"),
        "price1",
        "price2",
        "winner",
        when(winner == "token1", col("answer1"))
        .when(winner == "token2", col("answer2"))
        .alias("winning_answer"),
    )


# Tokens


def explode_market_tokens(markets: DataFrame, recovered: DataFrame) -> DataFrame:
    """Unpivot stored and recovered markets to one row per market and ``side``, dropping empty tokens."""
    sides = stack(
        lit(2), lit("token1"), "token1", "answer1", lit("token2"), "token2", "answer2"
    )
    return (
        markets.withColumn("is_recovered", lit(False))
        .unionByName(recovered.withColumn("is_recovered", lit(True)))
        .withColumnRenamed("id", "market_id")
        .select("*", sides.alias("side", "token", "answer"))
        .filter(col("token") != "")
    )


def aggregate_traded_tokens(fills: DataFrame) -> DataFrame:
    """Aggregate exchange fills by token, returning the fill count and the first and last block."""
    token = when(
        col("maker_asset_id") != CASH_ASSET_ID, col("maker_asset_id")
    ).otherwise(col("taker_asset_id"))
    return (
        fills.filter(is_exchange_fill())
        .groupBy(token.alias("token"))
        .agg(
            count("*").alias("n_fills"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        .filter(~col("token").isin("", CASH_ASSET_ID))
    )


def find_unknown_tokens(
    fills: DataFrame, markets: DataFrame, recovered: DataFrame
) -> DataFrame:
    """Return the rows of ``aggregate_traded_tokens`` that have no matching market."""
    known_tokens = (
        explode_market_tokens(markets, recovered)
        .select("token", lit(True).alias("is_known"))
        .distinct()
    )
    # Avoid an anti join: Catalyst would push it below the aggregation, sending all fills of a hot token to one task.
    return (
        aggregate_traded_tokens(fills)
        .join(known_tokens, "token", "left")
        .filter(col("is_known").isNull())
        .drop("is_known")
    )


def missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traded tokens that match no known market and therefore need a lookup."""
    fills = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )
    recovered = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "missing_markets", required=False)
    )
    return find_unknown_tokens(fills, markets, recovered)


def recover_missing_markets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append to ``missing_markets`` the markets from the latest lookup responses for unknown traded tokens.

    Returns that table, with ``is_new`` marking the appended rows.
    """
    run = StagedRun(spark, data_dir, out_dir)
    fills = spark.read.schema(FILLS).parquet(*run.paths("order_fills"))
    markets = spark.read.schema(MARKETS).parquet(*run.paths("markets"))
    recovered = spark.read.schema(MARKETS).parquet(
        *run.paths("missing_markets", required=False)
    )
    feed = spark.read.schema(MARKET_FEED).parquet(
        *run.paths("market_feed", required=False)
    )

    unknown_tokens = materialize_lookup(
        find_unknown_tokens(fills, markets, recovered).select(
            col("token").alias("asked_token")
        )
    )
    new_markets = (
        flatten_feed(lookup_join(feed, unknown_tokens, ["asked_token"], "left_semi"))
        .filter(col("id") != "")
        .groupBy("asked_token")
        .agg(F.max(struct(*FEED_ORDER, *MARKETS.names)).alias("answer"))
        .groupBy(col("answer.id").alias("id"))
        .agg(F.max("answer").alias("answer"))
        .join(recovered.select("id", lit(True).alias("is_known")), "id", "left")
        .filter(col("is_known").isNull())
        .select("answer.*")
        .drop(*FEED_ORDER)
    )
    write_metrics = Observation()
    new_markets.observe(write_metrics, count("*").alias("rows")).write.parquet(
        f"{run.additions}/missing_markets.parquet"
    )
    run.commit()

    log.info(
        "recovered %d markets for %d unknown tokens",
        write_metrics.get["rows"],
        unknown_tokens.n_rows,
    )
    stored = spark.read.schema(MARKETS).parquet(*run.paths("missing_markets"))
    return stored.withColumn("is_new", col("_metadata.file_name").startswith(run.stamp))


def token_answer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owning market and answer for each requested token, and the number of markets that list it."""
    feed = spark.read.schema(MARKET_FEED).parquet(
        *get_table_paths(spark, data_dir, "market_feed")
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )
    recovered = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "missing_markets", required=False)
    )

    requested_tokens = (
        feed.select(col("asked_token").alias("token"))
        .filter(col("token") != "")
        .distinct()
    )
    owners = (
        explode_market_tokens(markets, recovered)
        .fillna("", ["answer"])
        .groupBy("token")
        .agg(
            F.max(struct(*TOKEN_PRIORITY_ORDER, "answer")).alias("owner"),
            count_distinct("market_id").alias("n_markets"),
        )
    )
    token_answers = requested_tokens.join(owners, "token", "left").select(
        "token", "owner.market_id", "owner.answer", "n_markets"
    )
    return token_answers.fillna(0, ["n_markets"])


def token_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens listed under multiple markets or sides, with the resolved owner and the affected fill count.

    If ``sides_differ`` is true, choosing the wrong owner inverts every YES price of the token.
    """
    fills = spark.read.schema(FILLS).parquet(
        *get_table_paths(spark, data_dir, "order_fills")
    )
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )
    recovered = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "missing_markets", required=False)
    )
    return (
        explode_market_tokens(markets, recovered)
        .groupBy("token")
        .agg(
            F.max(struct(*TOKEN_PRIORITY_ORDER)).alias("owner"),
            count_distinct("market_id").alias("n_markets"),
            (F.min("side") != F.max("side")).alias("sides_differ"),
        )
        .filter((col("n_markets") > 1) | col("sides_differ"))
        .join(aggregate_traded_tokens(fills), "token", "left")
        .select(
            "token",
            "owner.market_id",
            "owner.side",
            "n_markets",
            "sides_differ",
            "n_fills",
        )
        .fillna(0, ["n_fills"])
    )


def build_token_lookup(markets: DataFrame) -> Lookup:
    """Materialize the markets' distinct tokens as a lookup for ``flag_listed_fills``."""
    tokens = markets.select(explode(array("token1", "token2")).alias("token"))
    return materialize_lookup(tokens.filter(col("token") != "").distinct())


def flag_listed_fills(fills: DataFrame, tokens: Lookup) -> DataFrame:
    """Add ``is_listed``, which is true if either asset of the fill is in the lookup of distinct tokens.

    An OR condition would force a nested loop join, so each asset is joined separately. If the lookup is too
    large to broadcast, it is joined to the distinct asset pairs instead, so the fills are shuffled only once.
    """
    asset_cols = ["maker_asset_id", "taker_asset_id"]
    flagged = fills if tokens.fits_broadcast else fills.select(*asset_cols).distinct()
    for party in ("maker", "taker"):
        party_tokens = tokens.rows.select(
            col("token").alias(f"{party}_asset_id"), lit(True).alias(f"{party}_hit")
        )
        flagged = lookup_join(
            flagged, replace(tokens, rows=party_tokens), [f"{party}_asset_id"], "left"
        )
    if not tokens.fits_broadcast:
        flagged = lookup_join(fills, materialize_lookup(flagged), asset_cols, "left")
    return flagged.select(
        *fills.columns,
        coalesce("maker_hit", "taker_hit", lit(False)).alias("is_listed"),
    )


# Coin up/down market filter


def updown_markets(markets: DataFrame) -> DataFrame:
    """Filter to markets whose event slug or title matches 'up or down' and a coin, adding ``asset`` and ``period``."""
    slug = col("event_slug")
    title = col("event_title")
    for pattern in (r"up[^\n]or[^\n]down", "|".join(COIN_PATTERNS.values())):
        whole_word_pattern = (
            rf"(?iu)(?<!{WORD_CHAR_PATTERN})(?:{pattern})(?!{WORD_CHAR_PATTERN})"
        )
        markets = markets.filter(
            slug.rlike(whole_word_pattern) | title.rlike(whole_word_pattern)
        )

    # Unlike the whole-word filter above, labeling also matches a coin's name as a substring.
    labels = [
        when(title.rlike(f"(?i){coin_pattern}"), coin)
        for coin, coin_pattern in COIN_PATTERNS.items()
    ]

    # Parse each number digit by digit, applying the modulus at every step, so no title can cause an integer overflow.
    start_hour, start_minute, end_hour, end_minute = (
        aggregate(
            split(regexp_extract(title, TIME_RANGE_PATTERN, group), ""),
            lit(0),
            lambda acc, digit: (10 * acc + digit.cast("int")) % MINUTES_PER_HALF_DAY,
        )
        for group in (1, 2, 3, 4)
    )
    minutes = pmod(
        60 * (end_hour - start_hour) + end_minute - start_minute, MINUTES_PER_HALF_DAY
    )
    period = (
        when(
            title.rlike(TIME_RANGE_PATTERN), concat(minutes.cast("string"), lit("min"))
        )
        .when(title.rlike(HOUR_PATTERN), "hourly")
        .when(title.rlike(DATE_PATTERN), "daily")
        .otherwise("other")
    )
    return markets.withColumns(
        {"asset": coalesce(*labels, lit("OTHER")), "period": period}
    )


def build_updown_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Write the coin up/down markets as the filter table for the daily sync and other jobs configured to use it.

    With ``preview``, return the same markets and log their counts by asset and period without writing anything.
    """
    run = StagedRun(spark, data_dir, out_dir)
    markets = spark.read.schema(MARKETS).parquet(*run.paths("markets"))

    input_metrics = Observation()
    output_metrics = Observation()
    n_rows = count("*").alias("rows")
    filtered_markets = (
        updown_markets(markets.observe(input_metrics, n_rows))
        .select(*UPDOWN_MARKETS.names)
        .observe(output_metrics, n_rows)
    )
    if preview:
        filtered_markets.write.format("noop").mode("append").save()
        for asset, period, n_markets in sorted(
            updown_markets(markets).groupBy("asset", "period").count().collect()
        ):
            log.info("%s %s: %d markets", asset, period, n_markets)
    else:
        filtered_markets.write.parquet(f"{run.replacements}/updown_markets.parquet")
        run.commit()
        filtered_markets = spark.read.schema(UPDOWN_MARKETS).parquet(
            *run.paths("updown_markets")
        )

    n_matched = output_metrics.get["rows"]
    n_total = input_metrics.get["rows"]
    log.info(
        "the filter keeps %d of %d markets (%.1f%%)",
        n_matched,
        n_total,
        100 * n_matched / max(n_total, 1),
    )
    return filtered_markets


def lift_updown_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> None:
    """Truncate the filter table so that the jobs using it process all markets again."""
    run = StagedRun(spark, data_dir, out_dir)
    market_filter = spark.read.schema(UPDOWN_MARKETS).parquet(
        *run.paths("updown_markets", required=False)
    )
    market_filter.limit(0).write.parquet(f"{run.replacements}/updown_markets.parquet")
    run.commit()


def updown_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markets and tokens matching the up/down filter by asset and period, with their share of all markets."""
    markets = spark.read.schema(MARKETS).parquet(
        *get_table_paths(spark, data_dir, "markets")
    )
    n_total = markets.agg(count("*")).scalar()
    return (
        updown_markets(markets)
        .select(
            "asset",
            "period",
            posexplode(array("token1", "token2")).alias("side", "token"),
        )
        .groupBy("asset", "period")
        .agg(
            count_if(col("side") == 0).alias("n_markets"),
            count_distinct(nullif("token", lit(""))).alias("n_tokens"),
        )
        .withColumn("share_pct", 100 * col("n_markets") / n_total)
    )


def filter_updown_fills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    build_filter: bool = True,
    dry_run: bool = False,
) -> DataFrame:
    """Overwrite the fill table with the fills of coin up/down markets. The original is moved, not copied, to ``backups``.

    Requires an existing filter table unless ``build_filter`` is set. A dry run counts rows without writing.
    """
    run = StagedRun(spark, data_dir, out_dir)
    if build_filter:
        market_filter = build_updown_filter(
            spark, data_dir, run.out_dir, preview=dry_run
        )
    else:
        market_filter = spark.read.schema(UPDOWN_MARKETS).parquet(
            *run.paths("updown_markets")
        )
        if market_filter.isEmpty():
            raise ValueError(
                "the filter is empty, so no fill would be kept; build it first"
            )
    markets = spark.read.schema(MARKETS).parquet(*run.paths("markets"))
    fills = spark.read.schema(FILLS).parquet(*run.paths("order_fills"))
    n_total = fills.count()

    tokens = build_token_lookup(markets.join(market_filter, "id", "left_semi"))
    filtered_fills = (
        flag_listed_fills(fills, tokens).filter(col("is_listed")).drop("is_listed")
    )
    write_metrics = Observation()
    if not dry_run:
        filtered_fills.observe(write_metrics, count("*").alias("rows")).write.parquet(
            f"{run.replacements}/order_fills.parquet"
        )
        run.back_up("order_fills")
        run.commit(operation="filter")
        log.info(
            "the full table is kept as the version before; 'table-history' lists it"
        )
        filtered_fills = spark.read.schema(FILLS).parquet(*run.paths("order_fills"))

    n_matched = filtered_fills.count() if dry_run else write_metrics.get["rows"]
    log.info(
        "kept %d of %d fills (%.1f%%)",
        n_matched,
        n_total,
        100 * n_matched / max(n_total, 1),
    )
    return filtered_fills
