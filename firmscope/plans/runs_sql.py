"""DuckDB SQL equivalents of the ``runs`` jobs."""

from firmscope.plans.answers_sql import CALL_OUTCOMES, ROUTED_ATTEMPTS, USED_ATTEMPTS
from firmscope.plans.common_sql import expand_template, null_if_missing
from firmscope.plans.enrichment_sql import LOOKUPS
from firmscope.plans.lists_sql import ROW_ROUTES
from firmscope.plans.sites_sql import RESOLVED_FETCHES

_ROUTED_LISTS = f"""
SELECT 'domain_list' AS list_name, row_id, route FROM ({ROW_ROUTES})
UNION ALL
SELECT 'signups', row_id, if({null_if_missing("domain")} IS NULL, 'no_domain', 'todo') FROM signups"""

_ENTRIES = """
SELECT DISTINCT fetch_id, row_id, domain, run_name, fetched_at, strlen(body) AS n_bytes
FROM fetch_log
UNION ALL BY NAME
SELECT DISTINCT reply_id, row_id, domain, run_name, started, ended FROM reply_log"""

LIST_PROGRESS = f"""
SELECT list_name, count(route) AS n_rows, count(*) FILTER (route = 'done') AS n_done,
    count(*) FILTER (route = 'no_domain') AS n_no_domain,
    count(failed) FILTER (route = 'todo') AS n_processed,
    n_rows - n_done - n_no_domain - n_processed AS n_waiting,
    count(*) FILTER (route = 'todo' AND failed) AS n_failed,
    ((2000 * n_processed + n_rows) // nullif(2 * n_rows, 0)) / 10 AS percent_processed
FROM (VALUES ('domain_list'), ('signups')) AS lists(list_name)
LEFT JOIN ({_ROUTED_LISTS}) USING (list_name) LEFT JOIN ({LOOKUPS}) USING (row_id)
GROUP BY list_name"""

WORK_STATES = f"""
WITH listed AS (
    SELECT * FROM ({_ROUTED_LISTS}) QUALIFY list_name = min(list_name) OVER (PARTITION BY row_id)
), logged AS (
    SELECT row_id, count(fetch_id) AS fetches, count(reply_id) AS tries
    FROM ({_ENTRIES}) GROUP BY ALL
)
SELECT row_id, list_name,
    CASE WHEN list_name IS NULL THEN 'unlisted'
         WHEN route <> 'todo' THEN if(fetches IS NULL, 'skipped', 'needless')
         WHEN website_status IS NULL THEN 'needs_fetch' WHEN outcome IS NULL THEN 'needs_call'
         WHEN outcome = 'waiting' THEN 'needs_retry' ELSE 'complete' END AS work_state,
    coalesce(fetches, 0) AS n_fetches, coalesce(tries, 0) AS n_tries
FROM (FROM listed FULL JOIN logged USING (row_id))
LEFT JOIN ({RESOLVED_FETCHES}) USING (row_id) LEFT JOIN ({CALL_OUTCOMES}) USING (row_id)"""

CALL_LATENCIES = f"""
WITH spans AS (
    SELECT row_id, first(started ORDER BY attempt) AS started, last(ended ORDER BY attempt) AS ended
    FROM ({USED_ATTEMPTS}) GROUP BY row_id
)
SELECT row_id, outcome, tries_used, started, ended,
    round((epoch_us(ended) - epoch_us(started)) * 0.000001, 2)::DOUBLE AS seconds
FROM ({CALL_OUTCOMES}) JOIN spans USING (row_id) WHERE outcome <> 'waiting'"""

RETRY_YIELDS = f"""
SELECT first_route, count(*) AS n_calls, count(*) FILTER (outcome = 'ok') AS n_answered,
    count(*) FILTER (outcome = 'ok' AND tries_used = 3) AS n_answered_last,
    sum(backoff_seconds) / nullif(n_answered, 0) AS seconds_per_answer
FROM ({CALL_OUTCOMES})
JOIN (SELECT row_id, arg_min(route, attempt) AS first_route FROM ({USED_ATTEMPTS}) GROUP BY ALL)
    USING (row_id)
WHERE tries_used > 1 AND outcome <> 'waiting' GROUP BY first_route"""

RUN_DURATIONS = f"""
SELECT run_name, min(least(fetched_at, started, ended)) AS run_start,
    max(greatest(fetched_at, started, ended)) AS run_end,
    (epoch_us(run_end) - epoch_us(run_start)) / 1e6 AS elapsed_seconds,
    count(fetch_id) AS n_fetches, count(reply_id) AS n_tries, count(DISTINCT row_id) AS n_rows,
    3600 * n_rows / nullif(elapsed_seconds, 0) AS rows_per_hour
FROM ({_ENTRIES}) GROUP BY run_name"""

WASTED_CALLS = f"""
WITH domains AS (
    SELECT domain, count(DISTINCT row_id) AS n_rows,
        count(fetch_id) FILTER (avoidable) AS avoidable_fetches,
        count(reply_id) FILTER (avoidable) AS avoidable_tries,
        coalesce(sum(n_bytes) FILTER (avoidable), 0)::BIGINT AS avoidable_bytes,
        count(*) FILTER (avoidable) AS waste
    FROM (SELECT *, row_id > min(row_id) OVER (PARTITION BY domain) AS avoidable FROM ({_ENTRIES}))
    GROUP BY domain HAVING n_rows > 1
)
SELECT domain, row_number() OVER (ORDER BY waste DESC, domain)::INTEGER AS place, n_rows,
    avoidable_fetches, avoidable_tries, avoidable_bytes, waste / sum(waste) OVER () AS waste_share
FROM domains QUALIFY place <= 100"""

KEY_USAGE = f"""
SELECT key_name, run_name, count(*) AS n_tries,
    {expand_template("count(*) FILTER (route = '@') AS n_@", ["ok", "quota", "disabled", "empty", "fatal"])},
    first_quota_at,
    count(*) FILTER (
        route = 'ok' AND (first_quota_at IS NULL OR started < first_quota_at)) AS ok_before_quota
FROM (
    SELECT *, min(started) FILTER (route = 'quota')
        OVER (PARTITION BY key_name, run_name) AS first_quota_at
    FROM ({ROUTED_ATTEMPTS}))
GROUP BY key_name, run_name, first_quota_at"""

QUOTA_OUTAGES = f"""
WITH tries AS ({ROUTED_ATTEMPTS}), gaps AS (
    SELECT *, epoch_us(started)
        - epoch_us(lag(started) OVER (PARTITION BY key_name ORDER BY started)) AS gap
    FROM tries WHERE route = 'quota'
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300_000_000)
        OVER (PARTITION BY key_name ORDER BY started) AS outage_no
    FROM gaps
), outages AS (
    SELECT key_name, min(started) AS first_error_at, max(started) AS last_error_at,
        count(*) AS n_tries, count(DISTINCT row_id) AS n_rows
    FROM numbered GROUP BY key_name, outage_no
)
SELECT outages.*, ok.started AS recovered_at
FROM outages ASOF LEFT JOIN (FROM tries WHERE route = 'ok') ok
    ON ok.key_name = outages.key_name AND last_error_at < ok.started"""
