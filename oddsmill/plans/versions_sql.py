"""DuckDB SQL reference queries for ``plans.versions``."""

from oddsmill.plans.markets_sql import IS_UPDOWN_FILL
from oddsmill.plans.merging_sql import DEDUPLICATED_FILLS


def _version_stats_sql(version_no: int, operation: str, before: str, after: str) -> str:
    return f"""
    SELECT {version_no} AS version_no, '{operation}' AS operation, count(*) AS n_rows,
           count(DISTINCT (transaction_hash, log_index)) AS n_fills,
           (SELECT count(*) FROM (FROM {after} EXCEPT ALL FROM {before})) AS rows_added,
           (SELECT count(*) FROM (FROM {before} EXCEPT ALL FROM {after})) AS rows_removed
    FROM {after}
    """


FILL_TABLE_VERSIONS = f"""
WITH nothing AS (FROM order_fills LIMIT 0),
     merged AS MATERIALIZED (SELECT * EXCLUDE (origin) FROM ({DEDUPLICATED_FILLS})),
     filtered AS MATERIALIZED (FROM merged WHERE {IS_UPDOWN_FILL})
{_version_stats_sql(0, "load", "nothing", "order_fills")} UNION ALL {_version_stats_sql(1, "merge", "order_fills", "merged")}
UNION ALL {_version_stats_sql(2, "filter", "merged", "filtered")} UNION ALL {_version_stats_sql(3, "restore", "filtered", "merged")}
"""
