"""DuckDB SQL equivalents of the ``redirects`` jobs."""

from firmscope.plans.common_sql import host

LANDING_PAGES = """
WITH RECURSIVE hops AS (
    SELECT from_url, last(to_url ORDER BY seen_at, hop_id) AS to_url
    FROM redirect_hops GROUP BY from_url
), walks AS (
    SELECT from_url, from_url AS url, 0 AS n FROM hops
    UNION ALL
    SELECT walks.from_url, to_url, n + 1 FROM walks JOIN hops ON hops.from_url = url
    WHERE to_url IS NOT NULL AND n <= 30
)
SELECT from_url, if(max(n) <= 30, 'resolved', 'too_many_redirects') AS outcome,
    if(max(n) <= 30, arg_max(url, n), NULL) AS final_url, if(max(n) <= 30, max(n), NULL) AS n_hops
FROM walks GROUP BY from_url"""

ALIAS_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT {host("from_url")} AS a, {host("to_url")} AS b FROM redirect_hops
), arcs AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), labels(host, group_host) USING KEY (host) AS (
    SELECT DISTINCT a, a FROM arcs WHERE a IS NOT NULL
    UNION ALL
    SELECT b, min(changed.group_host)
    FROM labels changed JOIN arcs ON a = changed.host JOIN recurring.labels held ON held.host = b
    WHERE changed.group_host < held.group_host GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_host) AS group_size FROM labels"""
