"""DuckDB reference queries for the ``analytics.network`` results that can be expressed in SQL."""

from oddsmill.plans.shared_sql import TRADE_LEGS

MARKET_OVERLAPS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY market_id) AS size FROM (SELECT DISTINCT market_id, wallet FROM ({TRADE_LEGS}))
    QUALIFY size >= 10
)
SELECT a.market_id AS market_a, b.market_id AS market_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS jaccard
FROM members AS a JOIN members AS b ON a.wallet = b.wallet AND a.market_id < b.market_id
GROUP BY a.market_id, b.market_id, a.size, b.size HAVING jaccard >= 0.4
"""
