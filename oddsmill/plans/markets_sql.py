"""DuckDB SQL equivalents of the ``plans.markets`` queries."""

from oddsmill.plans.shared_sql import IS_EXCHANGE_FILL, MARKET_COLUMNS


def _json_string(path: str) -> str:
    return f"coalesce(json_extract_string(response, '$.{path}'), '')"


def _json_string_array(field: str) -> str:
    return f"""coalesce(try(from_json({_json_string(field)}, '["VARCHAR"]')), [])"""


PARSED_RESPONSES = f"""
SELECT feed_id, fetched_at, asked_token, {_json_string("id")} AS id,
       IF({_json_string("question")} = '', {_json_string("title")}, {_json_string("question")}) AS question,
       coalesce({_json_string_array("outcomes")}[1], '') AS answer1, coalesce({_json_string_array("outcomes")}[2], '') AS answer2,
       coalesce({_json_string_array("clobTokenIds")}[1], '') AS token1, coalesce({_json_string_array("clobTokenIds")}[2], '') AS token2,
       {_json_string("conditionId")} AS condition_id,
       'true' IN ({_json_string("negRiskAugmented")}, {_json_string("negRisk")}) AS neg_risk,
       {_json_string("slug")} AS slug, {_json_string("volume")} AS volume, {_json_string("createdAt")} AS created_at,
       {_json_string("closed")} = 'true' AS closed, {_json_string("active")} <> 'false' AS active,
       {_json_string("archived")} = 'true' AS archived, {_json_string("endDate")} AS end_date,
       concat('[', array_to_string(['''' || price || '''' FOR price IN {_json_string_array("outcomePrices")}], ', '), ']')
           AS outcome_prices,
       {_json_string("events[0].id")} AS event_id, {_json_string("events[0].slug")} AS event_slug,
       {_json_string("events[0].title")} AS event_title
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS response FROM market_feed)
WHERE json_type(response) = 'OBJECT'
"""

FLATTENED_FEED = f"SELECT feed_id, {MARKET_COLUMNS} FROM ({PARSED_RESPONSES})"

EXTENDED_MARKETS = f"""
SELECT *, false AS is_new FROM markets
UNION ALL
SELECT {MARKET_COLUMNS}, true FROM ({PARSED_RESPONSES})
WHERE asked_token IS NULL AND id <> '' AND id NOT IN (SELECT id FROM markets)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, feed_id) = 1
"""


def refreshed_markets_sql(markets: str) -> str:
    return f"""
    WITH latest AS (
        SELECT * FROM ({PARSED_RESPONSES}) WHERE asked_token <> ''
        QUALIFY row_number() OVER (PARTITION BY asked_token ORDER BY fetched_at DESC, feed_id DESC) = 1
    ), fresh AS (
        SELECT latest.* FROM ({markets}) AS stored JOIN latest ON asked_token = stored.token1 AND latest.id = stored.id
        WHERE NOT coalesce(stored.closed, false)
    )
    SELECT {MARKET_COLUMNS}, IF(closed, 'closed', 'updated') AS status FROM fresh
    UNION ALL
    SELECT {MARKET_COLUMNS}, 'kept' FROM ({markets}) WHERE id NOT IN (SELECT id FROM fresh)
    """


def updown_markets_sql(markets: str) -> str:
    def event_matches(keyword_pattern: str) -> str:
        pattern = rf"(?i)(^|[^\pL\pN_])({keyword_pattern})($|[^\pL\pN_])"
        return f"(regexp_matches(event_slug, '{pattern}') OR regexp_matches(event_title, '{pattern}'))"

    time_range_pattern = r"(\d+):(\d+)[ap]m-(\d+):(\d+)[ap]m"
    start_hour, start_minute, end_hour, end_minute = (
        f"regexp_extract(title, '{time_range_pattern}', {group})::HUGEINT"
        for group in (1, 2, 3, 4)
    )
    return rf"""
    SELECT id, event_slug, event_title, token1, token2, end_date, created_at,
           CASE WHEN 'bitcoin' IN title OR 'btc' IN title THEN 'BTC' WHEN 'eth' IN title THEN 'ETH'
                WHEN 'sol' IN title THEN 'SOL' WHEN 'xrp' IN title OR 'ripple' IN title THEN 'XRP'
                WHEN 'bnb' IN title THEN 'BNB' WHEN 'doge' IN title THEN 'DOGE' ELSE 'OTHER' END AS asset,
           CASE WHEN regexp_matches(title, '{time_range_pattern}')
                    THEN ((({end_hour} * 60 + {end_minute} - {start_hour} * 60 - {start_minute}) % 720 + 720) % 720) || 'min'
                WHEN regexp_matches(title, '\d+[ap]m et') THEN 'hourly'
                WHEN regexp_matches(title, 'on [\pL\pN_]+ \d+') THEN 'daily' ELSE 'other' END AS period
    FROM (SELECT *, lower(coalesce(event_title, '')) AS title FROM ({markets}))
    WHERE {event_matches("up.or.down")}
      AND {event_matches("bitcoin|btc|ethereum|eth|solana|sol|xrp|ripple|bnb|doge|dogecoin")}
    """


def market_tokens_sql(markets: str) -> str:
    return f"SELECT token FROM (SELECT unnest([token1, token2]) AS token FROM ({markets})) WHERE token <> ''"


def token_owners_sql(markets: str, recovered: str) -> str:
    return f"""
    SELECT *, count(DISTINCT id) OVER (PARTITION BY token) AS n_markets
    FROM (
        SELECT *, unnest([token1, token2]) AS token, unnest(['token1', 'token2']) AS side
        FROM (SELECT {MARKET_COLUMNS}, 0 AS source FROM ({markets})
              UNION ALL SELECT {MARKET_COLUMNS}, 1 FROM ({recovered}))
    ) WHERE token <> ''
    QUALIFY row_number() OVER (
        PARTITION BY token ORDER BY source DESC, created_at DESC NULLS LAST, id DESC, side DESC
    ) = 1
    """


def unknown_tokens_sql(fills: str, markets: str) -> str:
    return f"""
    SELECT IF(maker_asset_id = '0', taker_asset_id, maker_asset_id) AS token, count(*) AS n_fills,
           min(block_number) AS first_block, max(block_number) AS last_block
    FROM ({fills})
    WHERE {IS_EXCHANGE_FILL} AND token NOT IN ('', '0')
      AND token NOT IN ({market_tokens_sql(markets)}) AND token NOT IN ({market_tokens_sql("FROM missing_markets")})
    GROUP BY 1
    """


def recovered_markets_sql(fills: str, markets: str) -> str:
    return f"""
    SELECT *, false AS is_new FROM missing_markets
    UNION ALL
    SELECT {MARKET_COLUMNS}, true
    FROM (
        SELECT * FROM ({PARSED_RESPONSES})
        WHERE id <> '' AND asked_token IN (SELECT token FROM ({unknown_tokens_sql(fills, markets)}))
        QUALIFY row_number() OVER (PARTITION BY asked_token ORDER BY fetched_at DESC, feed_id DESC) = 1
    ) WHERE id NOT IN (SELECT id FROM missing_markets)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, feed_id DESC) = 1
    """


REFRESHED_MARKETS = refreshed_markets_sql("FROM markets")
UPDATED_MARKETS = refreshed_markets_sql(EXTENDED_MARKETS)
UNKNOWN_TOKENS = unknown_tokens_sql("FROM order_fills", "FROM markets")
RECOVERED_MARKETS = recovered_markets_sql("FROM order_fills", "FROM markets")
UPDOWN_MARKETS = updown_markets_sql("FROM markets")
UPDOWN_TOKENS = market_tokens_sql(UPDOWN_MARKETS)

IS_UPDOWN_FILL = (
    f"(maker_asset_id IN ({UPDOWN_TOKENS}) OR taker_asset_id IN ({UPDOWN_TOKENS}))"
)
UPDOWN_FILLS = f"SELECT * FROM order_fills WHERE {IS_UPDOWN_FILL}"

UPDOWN_SHARES = f"""
SELECT asset, period, count(*) AS n_markets,
       len(list_distinct([token FOR token IN list(token1) || list(token2) IF token <> ''])) AS n_tokens,
       100 * count(*) / (SELECT count(*) FROM markets) AS share_pct
FROM ({UPDOWN_MARKETS}) GROUP BY asset, period
"""

TOKEN_ANSWERS = f"""
SELECT token, id AS market_id,
       CASE side WHEN 'token1' THEN coalesce(answer1, '') WHEN 'token2' THEN coalesce(answer2, '') END AS answer,
       coalesce(n_markets, 0) AS n_markets
FROM (SELECT DISTINCT asked_token AS token FROM market_feed WHERE asked_token <> '')
LEFT JOIN ({token_owners_sql("FROM markets", "FROM missing_markets")}) USING (token)
"""

MARKET_VERSIONS = f"""
WITH marked AS (
    SELECT *, (question, end_date, closed, outcome_prices) IS DISTINCT FROM
              lag((question, end_date, closed, outcome_prices)) OVER (PARTITION BY id ORDER BY fetched_at, feed_id)
              AS is_change
    FROM ({PARSED_RESPONSES}) WHERE id <> ''
), numbered AS (
    SELECT *, (sum(is_change::INTEGER) OVER (PARTITION BY id ORDER BY fetched_at, feed_id))::INTEGER AS version_no
    FROM marked
)
SELECT id, version_no, question, end_date, closed, outcome_prices, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS n_responses
FROM numbered GROUP BY id, version_no, question, end_date, closed, outcome_prices
"""

_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_QUOTED_NUMBER_PATTERN = f"""(?:''{_NUMBER_PATTERN}''|"{_NUMBER_PATTERN}")"""

SETTLEMENTS = rf"""
WITH priced AS (
    SELECT *, CASE WHEN regexp_full_match(outcome_prices, ' *\[ *{_QUOTED_NUMBER_PATTERN} *, *{_QUOTED_NUMBER_PATTERN} *\] *')
                   THEN regexp_extract_all(outcome_prices, '{_NUMBER_PATTERN}')::DOUBLE[] END AS prices
    FROM markets
)
SELECT id,
       CASE WHEN NOT coalesce(closed, false) THEN 'open'
            WHEN (prices[1] >= 0.99) <> (prices[2] >= 0.99) THEN 'settled' ELSE 'unclear' END AS status,
       prices[1] AS price1, prices[2] AS price2,
       CASE WHEN status = 'settled' THEN IF(price1 >= 0.99, 'token1', 'token2') END AS winner,
       CASE WHEN status = 'settled' THEN IF(price1 >= 0.99, answer1, answer2) END AS winning_answer
FROM priced
"""

END_TS = r"""
CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
     THEN epoch(try_strptime(end_date, '%Y-%m-%dT%H:%M:%SZ'))::BIGINT END"""

OVERDUE_MARKETS = f"""
SELECT id, token1, end_date,
       (SELECT floor(epoch(max(fetched_at)))::BIGINT FROM market_feed) - {END_TS} AS overdue_seconds,
       count(feed_id) AS n_lookups, max(fetched_at) AS last_lookup
FROM markets LEFT JOIN market_feed ON asked_token = token1 AND token1 <> ''
WHERE NOT coalesce(closed, false) GROUP BY id, token1, end_date HAVING overdue_seconds > 0
"""

CONFLICTING_TOKENS = f"""
SELECT token, id AS market_id, side, n_markets,
       token IN (SELECT token1 FROM markets UNION SELECT token1 FROM missing_markets) IS TRUE
           AND token IN (SELECT token2 FROM markets UNION SELECT token2 FROM missing_markets) IS TRUE AS sides_differ,
       (SELECT count(*) FROM order_fills
        WHERE {IS_EXCHANGE_FILL} AND token = IF(maker_asset_id = '0', taker_asset_id, maker_asset_id)) AS n_fills
FROM ({token_owners_sql("FROM markets", "FROM missing_markets")}) WHERE n_markets > 1 OR sides_differ
"""
